"""Conditional inclusion dependencies, which hold only for rows with a given value in a low-cardinality column.

A *slice* is the subset of a column that satisfies a condition. Slices are assigned their own column ids,
following the real ones, and are processed in the same shuffle as full columns.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosscut.operators.inclusion.signatures import Signatures, find_inclusions
from crosscut.operators.inclusion.table_set import TableSet
from crosscut.operators.joins import lookup_join, measure_for_broadcast
from crosscut.storage import materialize


def find_conditional_inclusions(
    tables: TableSet, max_cardinality: int = 10, min_values: int = 10
) -> DataFrame:
    """Return ``(dep_id, ref_id, condition_position, condition_value, dep_values)`` for slices included in a column.

    A condition column has 2 to ``max_cardinality`` distinct values. A slice is reported if it has at least
    ``min_values`` distinct values and the dependency does not already hold for the full column.
    """
    slice_plan, slice_count = _plan_slices(tables, max_cardinality, min_values)
    slice_cells = (
        lookup_join(tables.rows, slice_plan, "first_id")
        .selectExpr(
            "first_slice - 1 + int(nullif(array_position(kinds, get(fields, condition_index)), 0)) AS column_id",
            "nullif(get(fields, whole_id - first_id), '') AS value",
        )
        .dropna()
    )
    signature_counts = Signatures(tables.column_count + slice_count).count(
        tables.cells().unionByName(slice_cells)
    )
    inclusions = materialize(
        find_inclusions(signature_counts, ref_limit=tables.column_count)
    )
    slices = slice_plan.selectExpr(
        "*", "posexplode(kinds) AS (kind_no, condition_value)"
    ).selectExpr(
        "first_slice + kind_no AS dep_id",
        "whole_id",
        "condition_index + 1 AS condition_position",
        "condition_value",
    )
    return (
        inclusions.join(slices, "dep_id")
        .filter(
            (F.col("dep_values") >= min_values) & (F.col("ref_id") != F.col("whole_id"))
        )
        .selectExpr(
            "whole_id AS dep_id",
            "ref_id",
            "condition_position",
            "condition_value",
            "dep_values",
        )
        .join(inclusions, ["dep_id", "ref_id"], "left_anti")
    )


def _plan_slices(
    tables: TableSet, max_cardinality: int, min_values: int
) -> tuple[DataFrame, int]:
    """Return the slice plan and the total number of slices.

    The plan has one ``(first_id, whole_id, condition_index, kinds, first_slice)`` row per pair of sliced column
    and condition column.
    """
    columns = materialize(
        _take_distinct_values(tables, max(max_cardinality, min_values) + 1).join(
            tables.columns, "column_id"
        )
    )
    sliceable = columns.filter(F.size("values") > min_values).groupBy("first_id")
    conditions = (
        columns.filter(F.size("values").between(2, max_cardinality))
        .join(
            sliceable.agg(F.sort_array(F.collect_list("column_id")).alias("wholes")),
            "first_id",
        )
        .withColumn("wholes", F.array_remove("wholes", F.col("column_id")))
        .withColumn("slices", F.size("wholes") * F.size("values"))
        .withColumn(
            "earlier",
            F.sum("slices").over(Window.orderBy("column_id")) - F.col("slices"),
        )
    )
    slice_plan = conditions.selectExpr(
        "*", "posexplode(wholes) AS (whole_no, whole_id)"
    ).selectExpr(
        "first_id",
        "whole_id",
        "position - 1 AS condition_index",
        "values AS kinds",
        f"int({tables.column_count} + earlier + whole_no * size(values)) AS first_slice",
    )
    slice_plan, metrics = measure_for_broadcast(
        slice_plan, slices=F.zeroifnull(F.sum(F.size("kinds")))
    )
    return slice_plan, metrics["slices"]


def _take_distinct_values(tables: TableSet, count: int) -> DataFrame:
    """Return the sorted distinct ``values`` of each column, limited to the first ``count``."""
    row_number = F.row_number().over(Window.partitionBy("column_id").orderBy("value"))
    first_values = (
        tables.cells()
        .distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= count)
    )
    return first_values.groupBy("column_id").agg(
        F.sort_array(F.collect_list("value")).alias("values")
    )
