"""Value signatures, the basis of inclusion dependency discovery.

A value's *signature* is the set of columns that contain it. Grouping cells by value is the only shuffle that
scales with the data; it uses map-side aggregation, so a frequent value costs one row per task. Later steps
operate on the small set of distinct signatures and on column pairs.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BITMAP_COLUMNS = 512


@dataclass(frozen=True)
class Signatures:
    """Encodes sets of column ids below ``column_count``.

    Up to ``MAX_BITMAP_COLUMNS`` columns, a set is a bitmap, which Spark aggregates in generated code. Beyond that
    a bitmap would be sparse, so a sorted array of ids is used instead.
    """

    column_count: int

    def aggregate(self, column_id: str = "column_id") -> Column:
        """Aggregate a group's non-null ids into a signature. ``column_id`` is a SQL expression."""
        if self.column_count > MAX_BITMAP_COLUMNS:
            return F.expr(f"sort_array(collect_set({column_id}))")
        bitmap_words = (
            f"bit_or(IF(({column_id}) div 64 = {word_index}, shiftleft(1L, ({column_id}) % 64), 0L))"
            for word_index in range(max(1, math.ceil(self.column_count / 64)))
        )
        return F.expr(f"array({', '.join(bitmap_words)})")

    def members(self, signature: str = "signature") -> Column:
        """Return the column ids in a signature, in ascending order."""
        if self.column_count > MAX_BITMAP_COLUMNS:
            return F.col(signature)
        ids_expr = f"sequence(0, {max(self.column_count - 1, 0)})"
        return F.expr(
            f"filter({ids_expr}, id -> getbit({signature}[id div 64], id % 64) = 1)"
        )

    def contains(self, column_id: str, signature: str = "signature") -> Column:
        """Return whether a signature contains the given column id."""
        if self.column_count > MAX_BITMAP_COLUMNS:
            return F.array_contains(signature, F.col(column_id))
        return F.expr(f"getbit({signature}[{column_id} div 64], {column_id} % 64) = 1")

    def attach(self, distinct_cells: DataFrame) -> DataFrame:
        """Join each cell to its value's ``signature``. A value occurs at most once per column, which avoids skew."""
        return distinct_cells.join(self._by_value(distinct_cells), "value")

    def _by_value(self, cells: DataFrame) -> DataFrame:
        return cells.groupBy("value").agg(self.aggregate().alias("signature"))

    def count(self, cells: DataFrame) -> DataFrame:
        """Return ``(columns, value_count)``, counting the distinct values that occur in exactly those columns."""
        return (
            self._by_value(cells)
            .groupBy("signature")
            .agg(F.count("*").alias("value_count"))
            .select(self.members().alias("columns"), "value_count")
        )


def compute_overlaps(
    signature_counts: DataFrame, ref_limit: int | None = None
) -> DataFrame:
    """Return ``(dep_id, ref_id, dep_values, shared_values)`` for columns that share a value, including self-pairs.

    If ``ref_limit`` is set, columns with an id at or above it are treated only as dependents.
    """
    refs_expr = (
        "columns" if ref_limit is None else f"filter(columns, id -> id < {ref_limit})"
    )
    refs_with_self_expr = (
        "refs" if ref_limit is None else "array_union(refs, array(dep_id))"
    )
    return (
        signature_counts.withColumn("refs", F.expr(refs_expr))
        .withColumn("dep_id", F.explode_outer("columns"))
        .withColumn("ref_id", F.explode_outer(F.expr(refs_with_self_expr)))
        .groupBy("dep_id", "ref_id")
        .agg(F.sum("value_count").alias("shared_values"))
        .withColumn(
            "dep_values", F.max("shared_values").over(Window.partitionBy("dep_id"))
        )
        .select("dep_id", "ref_id", "dep_values", "shared_values")
    )


def find_inclusions(
    signature_counts: DataFrame, ref_limit: int | None = None
) -> DataFrame:
    """Return ``(dep_id, ref_id, dep_values)`` for pairs where all values of one column occur in another."""
    overlaps = compute_overlaps(signature_counts, ref_limit)
    return overlaps.filter("dep_id != ref_id AND shared_values = dep_values").drop(
        "shared_values"
    )
