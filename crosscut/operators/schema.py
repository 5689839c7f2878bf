"""Schema enforcement and helpers for adding constant, null and load timestamp columns."""

from functools import reduce
from operator import and_
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from crosscut.functions.columns import get_column_by_position
from crosscut.functions.parsing import parse_as
from crosscut.sources.tables import as_struct


class ValidationResult(NamedTuple):
    """The rows that passed validation, and the rejected rows in their original form."""

    accepted: DataFrame
    rejected: DataFrame

    def quarantine(self, path: str) -> DataFrame:
        """Write the rejected rows to ``path`` as Parquet and return the accepted rows."""
        self.rejected.write.parquet(path)
        return self.accepted


def conform_to_schema(df: DataFrame, schema: StructType | str) -> ValidationResult:
    """Rename and cast columns by position, rejecting rows where a non-null value cannot be cast."""
    target_schema = as_struct(schema)
    if len(df.columns) != len(target_schema):
        raise ValueError(
            f"Expected {len(target_schema)} columns, found {len(df.columns)}: {df.columns}"
        )
    renamed_df = df.toDF(*target_schema.names)
    cast_cols, checks = [], []
    for position, (source_field, target_field) in enumerate(
        zip(df.schema, target_schema)
    ):
        value = get_column_by_position(renamed_df, position)
        is_string = isinstance(source_field.dataType, StringType)
        cast_value = (
            parse_as(value, target_field.dataType)
            if is_string
            else value.try_cast(target_field.dataType)
        )
        cast_cols.append(cast_value.alias(target_field.name))
        checks.append(value.isNull() | cast_value.isNotNull())
    is_valid = reduce(and_, checks)
    return ValidationResult(
        renamed_df.filter(is_valid).select(cast_cols),
        renamed_df.filter(~is_valid).toDF(*df.columns),
    )


def with_constants(df: DataFrame, **constants: Any) -> DataFrame:
    """Add a literal column for each keyword argument."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def with_null_columns(df: DataFrame, **column_types: str) -> DataFrame:
    """Add typed null columns for a downstream job to populate."""
    return df.withColumns(
        {name: F.lit(None).cast(data_type) for name, data_type in column_types.items()}
    )


def with_load_timestamp(df: DataFrame, date_col: str, timestamp_col: str) -> DataFrame:
    """Add the query start timestamp, and its date in the session time zone, to every row."""
    return df.withColumns(
        {date_col: F.current_date(), timestamp_col: F.current_timestamp()}
    )
