"""Top-N rows, ranks and running totals, without a window over an entire table or group.

Ranks and totals range-partition the values into blocks at approximate quantiles. Each block is windowed
separately and then offset by the totals of the preceding blocks. The quantiles only balance the load; the
results are exact.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosscut.functions.numbers import is_known, numeric_array_literal
from crosscut.operators.partitioning import get_shuffle_partition_count

MAX_RANGE_BOUNDARIES = 20_000


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column | str], count: int, place: str
) -> DataFrame:
    """Return the first ``count`` rows by ``order_by``, with a 1-based row number in the ``place`` column.

    Each task emits only its local top rows.
    """
    top_df = df.orderBy(*order_by).limit(count)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(place), "*"
    )


def get_top_per_group(
    df: DataFrame, group_col: str, value_col: str, max_rank: int, rank_col: str
) -> DataFrame:
    """Return each group's rows ranked up to ``max_rank`` by descending ``value_col``, including ties.

    Values that fail ``is_known`` are excluded. Ranks are computed on distinct values and joined back, so a
    large set of tied rows is never collected in one task.
    """
    valid_df = df.filter(is_known(value_col))
    rank_window = Window.partitionBy("_group").orderBy(F.desc("_level"))
    top_values = (
        valid_df.groupBy(
            F.col(group_col).alias("_group"), F.col(value_col).alias("_level")
        )
        .count()
        .withColumn("step", F.row_number().over(rank_window))
        .filter(F.col("step") <= max_rank)
        .select(
            "_group",
            "_level",
            (F.sum("count").over(rank_window) - F.col("count") + 1).alias(rank_col),
        )
        .filter(F.col(rank_col) <= max_rank)
    )
    join_condition = F.col(group_col).eqNullSafe(F.col("_group")) & (
        F.col(value_col) == F.col("_level")
    )
    return valid_df.join(top_values, join_condition).select(
        F.col(rank_col).cast("int"), *df.columns
    )


def with_global_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Sort and rank all rows by descending ``value_col``. Null and NaN tie for the last rank.

    ``df`` is read more than once, so it should be a scan or a checkpoint.
    """
    keyed_df = df.withColumn(
        "_key", F.ifnull(-F.col(value_col).cast("double"), F.lit(math.nan))
    )
    blocked_df, num_blocks = _assign_range_blocks(keyed_df, "_key")
    block_sizes = dict(blocked_df.groupBy("_block").count().collect())
    offsets = numeric_array_literal(
        accumulate(
            (block_sizes.get(block, 0) for block in range(num_blocks)), initial=0
        ),
        "bigint",
    )
    # All rows in a single-value block tie, so salt by input partition to keep them distributed.
    salt = F.expr("IF(_block % 2 = 1, spark_partition_id(), 0)")
    block_window = Window.partitionBy("_block", "_lane").orderBy("_key")
    return (
        blocked_df.withColumn("_lane", salt)
        .repartitionByRange("_block", "_lane")
        .withColumn(rank_col, F.get(offsets, "_block") + F.rank().over(block_window))
        .orderBy("_block", "_lane", "_key")
        .select(rank_col, *df.columns)
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_cols: Sequence[str]
) -> DataFrame:
    """Add each group's inclusive running sum by ``value_col`` (``<weight>_through``) and total (``<weight>_total``).

    ``df`` must have one row per ``keys`` and non-null ``value_col``, and should be checkpointed.
    """
    blocked_df = _assign_range_blocks(df, value_col)[0].withColumn(
        "_group", F.struct(*keys)
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_totals = (
        blocked_df.groupBy("_group", "_block")
        .agg(*(F.sum(weight).alias(weight) for weight in weight_cols))
        .select(
            "_group",
            "_block",
            *(
                F.zeroifnull(F.sum(weight).over(preceding_window)).alias(
                    f"{weight}_through"
                )
                for weight in weight_cols
            ),
            *(
                F.sum(weight).over(group_window).alias(f"{weight}_total")
                for weight in weight_cols
            ),
        )
    )
    block_window = (
        Window.partitionBy("_group", "_block")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{weight}_through": F.col(f"{weight}_through")
        + F.sum(weight).over(block_window)
        for weight in weight_cols
    }
    return (
        blocked_df.join(block_totals, ["_group", "_block"])
        .withColumns(running_totals)
        .drop("_group", "_block")
    )


def _assign_range_blocks(df: DataFrame, value_col: str) -> tuple[DataFrame, int]:
    """Return ``df`` with a ``_block`` index that increases with ``value_col``, and the number of blocks.

    Odd blocks hold exactly one boundary value, and even blocks hold the values between boundaries.
    Frequent values are guaranteed to be boundaries, and NaN is always the last one.
    """
    num_ranges = min(
        4 * get_shuffle_partition_count(df.sparkSession), MAX_RANGE_BOUNDARIES
    )
    quantiles = df.approxQuantile(
        value_col, [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )
    boundaries = sorted(set(quantiles))
    search_depth = len(boundaries).bit_length()
    boundary_array = numeric_array_literal(
        boundaries + [math.nan] * (2**search_depth - len(boundaries)), "double"
    )

    def advance_search(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) < F.col(value_col), index + step
        ).otherwise(index)

    def to_block_index(index: Column) -> Column:
        return 2 * index + (F.get(boundary_array, index) == F.col(value_col)).cast(
            "int"
        )

    # Run the binary search in ``aggregate``. As chained columns, the expression would triple in size with
    # each step wherever Spark inlines it into a filter.
    steps = numeric_array_literal(
        [*(2**power for power in reversed(range(search_depth))), 0], "int"
    )
    return (
        df.withColumn(
            "_block", F.aggregate(steps, F.lit(0), advance_search, to_block_index)
        ),
        2 * len(boundaries) + 2,
    )
