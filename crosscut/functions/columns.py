"""Helpers for accessing columns whose names come from the data."""

from pyspark.sql import Column, DataFrame


def get_column_by_position(df: DataFrame, position: int) -> Column:
    """Return the column at a zero-based position, even if its name contains dots or backticks."""
    return df["`" + df.columns[position].replace("`", "``") + "`"]
