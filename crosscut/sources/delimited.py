"""Delimited file I/O. Headerless files are read as strings; files with headers use schema validation or inference."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from crosscut.functions.columns import get_column_by_position
from crosscut.functions.parsing import empty_to_null, is_blank, parse_as, split_fields
from crosscut.operators.schema import ValidationResult
from crosscut.sources.files import TextFiles
from crosscut.sources.tables import as_struct

FILE_RECORDS = 500_000

# Candidate types for schema inference, narrowest first.
INFERRED_TYPES = (IntegerType(), LongType(), DoubleType(), StringType())


def write_headerless(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` as headerless, double-quoted CSV files, preserving whitespace and line breaks.

    These files are not splittable, so each is limited to ``FILE_RECORDS`` records.
    """
    writer = df.write.option("maxRecordsPerFile", FILE_RECORDS)
    writer.csv(
        output_dir,
        quoteAll=True,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_headerless(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str],
    multi_line: bool = False,
) -> DataFrame:
    """Read headerless CSV files as string columns named by position; empty fields are null.

    A record with the wrong field count fails the job with an error naming its file. ``multi_line``
    allows line breaks inside quotes, but makes the files non-splittable.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in (*column_names, "_malformed")]
    )
    line_options = {"multiLine": True, "lineSep": "\n"} if multi_line else {}
    raw_df = spark.read.csv(
        path, schema, columnNameOfCorruptRecord="_malformed", **line_options
    )
    # Referencing every field in the message also prevents column pruning, which would hide field count mismatches.
    error_message = F.format_string(
        f"Expected {len(column_names)} columns in %s near: %s",
        "_metadata.file_path",
        F.concat_ws(",", *column_names),
    )
    # Embed the check in every column; otherwise a pushed-down filter could drop a short record before validation.
    raise_if_malformed = F.when(F.isnotnull("_malformed"), F.raise_error(error_message))
    validated_df = raw_df.filter(raise_if_malformed.otherwise(True))
    return validated_df.select(
        [
            raise_if_malformed.otherwise(get_column_by_position(validated_df, i)).alias(
                name
            )
            for i, name in enumerate(column_names)
        ]
    )


def round_trip_headerless(df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``df`` as headerless CSV files and read them back."""
    write_headerless(df, output_dir)
    return read_headerless(df.sparkSession, output_dir, df.columns, multi_line=True)


def validate_lines(
    lines: DataFrame, schema: StructType | str, separator: str = ","
) -> DataFrame:
    """Parse ``(file_name, line, is_header)`` rows by field position and assign each non-blank line a ``status``.

    A data line is ``accepted`` if it has one field per ``schema`` column and each field is empty or parses
    as that column's type. Only accepted lines populate the typed columns. ``header`` and ``rejected`` lines
    keep their raw ``line`` instead, and rejected lines report their first validation error in ``problem``.
    """
    columns = as_struct(schema).fields
    fields = F.col("fields")
    raw_values = [
        empty_to_null(F.get(fields, position)) for position in range(len(columns))
    ]
    parsed_values = [
        parse_as(raw_value, column.dataType)
        for raw_value, column in zip(raw_values, columns)
    ]
    rejection_reason = F.when(F.size(fields) != len(columns), "wrong number of fields")
    for raw_value, parsed_value, column in zip(raw_values, parsed_values, columns):
        rejection_reason = rejection_reason.when(
            raw_value.isNotNull() & parsed_value.isNull(), f"invalid {column.name}"
        )
    is_accepted = F.col("status") == "accepted"
    return (
        lines.filter(F.col("is_header") | ~is_blank(F.col("line")))
        .withColumn("fields", split_fields(F.col("line"), separator))
        .withColumn("problem", F.when(~F.col("is_header"), rejection_reason))
        .withColumn(
            "status",
            F.expr(
                "IF(is_header, 'header', IF(problem IS NULL, 'accepted', 'rejected'))"
            ),
        )
        .select(
            "file_name",
            F.when(~is_accepted, F.col("line")).alias("line"),
            "problem",
            *(
                F.when(is_accepted, parsed_value).alias(column.name)
                for parsed_value, column in zip(parsed_values, columns)
            ),
            "status",
        )
    )


def split_by_status(validated_df: DataFrame) -> ValidationResult:
    """Split ``validate_lines`` output into accepted typed rows and rejected ``(file_name, line, problem)`` rows."""
    return ValidationResult(
        accepted=validated_df.filter("status = 'accepted'").drop(
            "file_name", "line", "problem", "status"
        ),
        rejected=validated_df.filter("status = 'rejected'").select(
            "file_name", "line", "problem"
        ),
    )


def load_validated(
    lines: DataFrame, schema: StructType | str, output_dir: str
) -> ValidationResult:
    """Write the ``status=accepted`` and ``status=rejected`` (quarantine) partitions to ``output_dir`` in one pass."""
    validated_df = validate_lines(lines, schema)
    validated_df.write.partitionBy("status").parquet(output_dir)
    return split_by_status(
        lines.sparkSession.read.schema(validated_df.schema).parquet(output_dir)
    )


def infer_types(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Infer the narrowest type for each column of each file from ``(file_name, line, is_header)`` rows.

    Each value maps to the narrowest type it parses as, and the column takes the widest of those. This
    needs only one scan and one small aggregation, regardless of the number of files.
    """
    value = empty_to_null(F.col("value"))
    is_header = F.col("is_header")
    type_rank = F.coalesce(
        *(
            F.when(parse_as(value, data_type).isNotNull(), rank)
            for rank, data_type in enumerate(INFERRED_TYPES)
        )
    )
    type_names = F.lit([data_type.simpleString() for data_type in INFERRED_TYPES])
    return (
        lines.filter(is_header | ~is_blank(F.col("line")))
        .select(
            "file_name",
            "is_header",
            F.posexplode(split_fields(F.col("line"), separator)).alias(
                "index", "value"
            ),
        )
        .groupBy("file_name", (F.col("index") + 1).alias("column_position"))
        .agg(
            F.bool_or(is_header).alias("in_header"),
            F.get(F.collect_list(F.when(is_header, value)), 0).alias("column_name"),
            F.ifnull(
                F.get(type_names, F.max(F.when(~is_header, type_rank))), F.lit("string")
            ).alias("inferred_type"),
            F.count(F.when(~is_header, value)).alias("value_count"),
        )
        .filter("in_header")
        .drop("in_header")
    )


def read_inferred(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read a file with a header, inferring the narrowest type for each header column."""
    tables = read_inferred_tables(TextFiles.open(spark, {path: path}), separator)
    if not tables:
        raise ValueError(f"{path} is empty, and so has no header")
    return tables[path]


def read_inferred_tables(
    files: TextFiles, separator: str = ","
) -> dict[str, DataFrame]:
    """Read each named table in ``files`` like ``read_inferred``, inferring all schemas in a single full scan.

    Blank lines are skipped, missing fields are null and extra fields are ignored.
    """
    inferred_columns = (
        infer_types(files.marked_lines(), separator)
        .fillna("", ["column_name"])
        .collect()
    )
    columns_by_table: dict[str, list[Column]] = {}
    for table_name, position, column_name, type_name, _ in sorted(inferred_columns):
        raw_value = empty_to_null(F.get("fields", position - 1))
        columns_by_table.setdefault(table_name, []).append(
            raw_value.cast(type_name).alias(column_name)
        )

    def read_typed_table(table_name: str) -> DataFrame:
        data_lines = (
            files.named(table_name)
            .marked_lines()
            .filter(~F.col("is_header") & ~is_blank(F.col("line")))
        )
        return data_lines.select(
            split_fields(F.col("line"), separator).alias("fields")
        ).select(columns_by_table[table_name])

    return {table_name: read_typed_table(table_name) for table_name in columns_by_table}
