"""Exact profiling statistics for tables and columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscut.operators.inclusion.table_set import TableSet


def profile_tables(tables: TableSet) -> DataFrame:
    """Return ``(table, column_count, row_count, ragged_rows, null_cells)`` for every table, including empty ones."""
    counts = tables.rows.groupBy("first_id").agg(
        F.count("*").alias("row_count"),
        F.expr("count_if(size(fields) != width) AS ragged_rows"),
        F.expr(
            "sum(width - size(filter(slice(fields, 1, width), field -> field != ''))) AS null_cells"
        ),
    )
    column_counts = tables.layout.selectExpr(
        "first_id", "file_name AS table", "size(names) AS column_count"
    )
    return column_counts.join(counts, "first_id", "left").drop("first_id").fillna(0)


def profile_columns(tables: TableSet) -> DataFrame:
    """Return each column's counts, min and max values in code point order, max length and candidate key flag."""
    statistics = (
        tables.value_counts()
        .groupBy("column_id")
        .agg(
            F.expr("sum(count) FILTER (WHERE value IS NOT NULL) AS value_count"),
            F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
            F.count("value").alias("distinct_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.max(F.length("value")).alias("max_length"),
        )
    )
    return (
        tables.columns.drop("first_id")
        .join(statistics, "column_id", "left")
        .fillna(0, ["value_count", "null_count", "distinct_count"])
        .withColumn(
            "is_key",
            F.expr(
                "value_count > 0 AND null_count = 0 AND distinct_count = value_count"
            ),
        )
    )
