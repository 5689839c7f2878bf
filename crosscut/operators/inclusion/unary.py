"""Unary inclusion dependencies. Results refer to columns by id; ``TableSet.locate`` resolves the names."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscut.functions.text import normalize_key
from crosscut.operators.inclusion.signatures import (
    Signatures,
    find_inclusions,
    compute_overlaps,
)
from crosscut.operators.inclusion.table_set import TableSet
from crosscut.operators.joins import broadcast_if_small
from crosscut.storage import materialize


def count_signatures(tables: TableSet) -> DataFrame:
    return Signatures(tables.column_count).count(tables.cells())


def find_exact_inclusions(tables: TableSet) -> DataFrame:
    """Return ``(dep_id, ref_id, dep_values)`` for every inclusion dependency. Empty columns are excluded."""
    return find_inclusions(count_signatures(tables))


def find_partial_inclusions(tables: TableSet, min_containment: Fraction) -> DataFrame:
    """Return the column pairs whose containment is at least ``min_containment``.

    Containment is the fraction of the dependent column's distinct values found in the referenced column.
    """
    meets_threshold = (
        F.col("shared_values") * min_containment.denominator
        >= F.col("dep_values") * min_containment.numerator
    )
    return (
        compute_overlaps(count_signatures(tables))
        .filter((F.col("dep_id") != F.col("ref_id")) & meets_threshold)
        .withColumn("containment", F.col("shared_values") / F.col("dep_values"))
    )


def find_counterexamples(tables: TableSet, min_containment: Fraction) -> DataFrame:
    """Return ``(dep_id, ref_id, missing_value, row_count)`` for each unmatched value of a partial dependency."""
    violated_pairs = broadcast_if_small(
        find_partial_inclusions(tables, min_containment).filter(
            "shared_values < dep_values"
        )
    )
    signatures = Signatures(tables.column_count)
    return (
        signatures.attach(tables.value_counts().dropna())
        .join(violated_pairs, F.col("column_id") == F.col("dep_id"))
        .filter(~signatures.contains("ref_id"))
        .selectExpr("dep_id", "ref_id", "value AS missing_value", "count AS row_count")
    )


def find_normalized_inclusions(tables: TableSet) -> DataFrame:
    """Return ``(dep_id, ref_id, holds_exactly)`` for the dependencies that hold after ``normalize_key``.

    Each column shares a shuffle with its normalized copy, so unchanged values are shuffled only once.
    """
    num_cols = tables.column_count
    stacked_cells = (
        tables.cells()
        .withColumn("normalized", normalize_key(F.col("value")))
        .selectExpr(
            f"stack(2, column_id, value, column_id + {num_cols}, normalized) AS (column_id, value)"
        )
        .filter("value != ''")
    )
    return (
        find_inclusions(Signatures(2 * num_cols).count(stacked_cells))
        .filter(f"(dep_id < {num_cols}) = (ref_id < {num_cols})")
        .selectExpr(
            f"dep_id % {num_cols} AS dep_id",
            f"ref_id % {num_cols} AS ref_id",
            f"dep_id < {num_cols} AS exact",
        )
        .groupBy("dep_id", "ref_id")
        .agg(
            F.bool_or("exact").alias("holds_exactly"),
            F.bool_and("exact").alias("only_exactly"),
        )
        .filter("NOT only_exactly")
        .drop("only_exactly")
    )


def compute_minimal_cover(dependencies: DataFrame) -> DataFrame:
    """Return the fewest ``(dep_id, ref_id, link_kind)`` edges that imply a transitively closed dependency set.

    Columns with identical value sets get an ``equal`` edge to their representative, the smallest id among
    them. The ``within`` edges are the transitive reduction of the dependencies between representatives.
    """
    edges = materialize(dependencies.select("dep_id", "ref_id"))
    mutual_edges = edges.intersect(edges.select("ref_id", "dep_id"))
    equal_edges = (
        mutual_edges.filter("ref_id < dep_id")
        .groupBy("dep_id")
        .agg(F.min("ref_id").alias("ref_id"))
    )
    duplicate_ids = equal_edges.select("dep_id")
    subset_edges = edges.join(duplicate_ids, "dep_id", "left_anti").join(
        duplicate_ids.toDF("ref_id"), "ref_id", "left_anti"
    )
    subset_edges = materialize(subset_edges.select("dep_id", "ref_id"))
    transitive_edges = subset_edges.toDF("dep_id", "between").join(
        subset_edges.toDF("between", "ref_id"), "between"
    )
    direct_edges = subset_edges.join(
        transitive_edges, ["dep_id", "ref_id"], "left_anti"
    )
    return equal_edges.withColumn("link_kind", F.lit("equal")).unionByName(
        direct_edges.withColumn("link_kind", F.lit("within"))
    )


def find_violations(dependent_df: DataFrame, referenced_df: DataFrame) -> DataFrame:
    """Return ``(missing_value, row_count)`` for non-null values in ``dependent_df`` but not ``referenced_df``.

    Both inputs must have a single column.
    """
    value_counts = (
        dependent_df.toDF("missing_value")
        .dropna()
        .groupBy("missing_value")
        .agg(F.count("*").alias("row_count"))
    )
    return value_counts.join(
        referenced_df.toDF("missing_value").distinct(), "missing_value", "left_anti"
    )
