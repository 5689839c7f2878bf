"""Row filtering helpers."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_in_list(column: Column, values: Sequence[Any]) -> Column:
    """Check whether ``column`` is in ``values``. The result is never null, so a negated filter keeps null values."""
    return F.ifnull(column.isin(*values), F.lit(False))


def stack_selections(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Emit each row once per matching condition in a single scan, with the condition's name in ``label_col``."""
    labels = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return df.select(F.explode(labels).alias(label_col), "*").filter(
        F.isnotnull(label_col)
    )


def query_view(df: DataFrame, view: str, sql: str, **parameters: Any) -> DataFrame:
    """Register ``df`` as the temp view ``view`` and run ``sql``, binding ``:name`` markers to ``parameters``."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql, args=parameters)
