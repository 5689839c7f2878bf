"""Joins that handle skewed keys.

A side is broadcast only when Spark or ``broadcast_if_small`` has determined that it is small.
Otherwise both sides are shuffled.
"""

import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosscut.operators.partitioning import get_shuffle_partition_count
from crosscut.storage import materialize_with_metrics

TILE_SIDE = 1_000
MAX_BROADCAST_BYTES = 64_000_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint ``table``, estimate its size, and add a broadcast hint if it is small.

    Adaptive query execution would also detect this, but only after shuffling the large side.
    """
    return measure_for_broadcast(table)[0]


def measure_for_broadcast(
    table: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``broadcast_if_small``, but also return the named metrics, computed in the same pass."""
    size_expr = F.expr("sum(octet_length(string(struct(*))) + 32)")
    materialized_df, metrics = materialize_with_metrics(
        table, size=size_expr, **metric_exprs
    )
    return (
        F.broadcast(materialized_df)
        if (metrics["size"] or 0) <= MAX_BROADCAST_BYTES
        else materialized_df
    ), metrics


def lookup_join(
    df: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join a possibly skewed ``df`` to an aggregated lookup ``table`` with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
    which an aggregate on the join key does not. Adding the key's hash as a join key forces that shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    left_df, right_df = (
        side.withColumn("_key_hash", F.hash(*keys)) for side in (df, table)
    )
    return left_df.join(right_df, [*keys, "_key_hash"], how).drop("_key_hash")


def _filter_by_keys(
    df: DataFrame, key_col: str, keys: DataFrame, how: str
) -> DataFrame:
    return lookup_join(df, keys.toDF(key_col).dropna().distinct(), key_col, how).select(
        df.columns
    )


def semi_join_keys(df: DataFrame, key_col: str, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key_col`` is in the single-column DataFrame ``keys``. Null keys never match."""
    return _filter_by_keys(df, key_col, keys, "left_semi")


def anti_join_keys(df: DataFrame, key_col: str, keys: DataFrame) -> DataFrame:
    """Return the rows that ``semi_join_keys`` excludes, including those with a null key."""
    return _filter_by_keys(df, key_col, keys, "left_anti")


def tiled_cross_join(
    left_df: DataFrame, right_df: DataFrame, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Cross join two DataFrames, with the columns of ``left_df`` first.

    The right rows are collected into arrays of about ``tile_side``, and each left row is joined to each array.
    """
    num_tiles = max(1, math.ceil(right_df.count() / tile_side))
    tiles = right_df.groupBy(
        F.pmod(F.hash(*right_df.columns), F.lit(num_tiles)).alias("_tile")
    ).agg(F.collect_list(F.struct(*right_df.columns)).alias("_options"))
    replicated_df = left_df.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1)))
    )
    return lookup_join(replicated_df, tiles, "_tile").select(
        *left_df.columns, F.inline("_options")
    )


def generate_pairs_within_groups(
    df: DataFrame,
    group_col: str,
    member: str,
    unlike: str | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return ``(<group_col>, left, right)`` pairs with ``left < right``, given distinct group/member rows.

    Use this when the pairs themselves are the required output. Large groups are split into blocks of about
    ``tile_side`` members, with one tile per pair of blocks, so no task has to hold an entire group.
    Rows with the same non-null value in the ``unlike`` column are never paired.
    """
    df = df.withColumn("kind", F.array(unlike or F.lit(None).cast("int")))
    block_counts = df.groupBy(group_col, "kind").agg(
        F.ceil(F.count("*") / tile_side).alias("own")
    )
    num_blocks = running_total = total = F.col("own")
    if unlike:
        group_window = Window.partitionBy(group_col)
        running_total = F.sum(num_blocks).over(group_window.orderBy("kind"))
        total = F.sum(num_blocks).over(group_window)
    tiles = (
        lookup_join(
            df,
            block_counts.withColumns(
                {"first": running_total - num_blocks, "total": total}
            ),
            [group_col, "kind"],
        )
        .withColumn("other", F.expr("explode(sequence(0, total - 1))"))
        .filter("kind[0] IS NULL OR other < first OR other >= first + own")
        .withColumns(
            {
                "member": F.col(member),
                "block": F.col("first") + F.pmod(F.xxhash64(member), num_blocks),
            }
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        # Fix the partition count, or Spark would coalesce partitions by input size rather than output size.
        .repartition(
            get_shuffle_partition_count(df.sparkSession), group_col, "low", "high"
        )
        .groupBy(group_col, "low", "high")
        .agg(
            F.expr("collect_list(member) FILTER (WHERE block = low) AS lows"),
            F.expr("collect_list(member) FILTER (WHERE block = high) AS highs"),
        )
    )
    return (
        tiles.withColumn("one", F.explode("lows"))
        .withColumn("another", F.explode("highs"))
        .filter("IF(low < high, one != another, one < another)")
        .select(
            group_col,
            F.least("one", "another").alias("left"),
            F.greatest("one", "another").alias("right"),
        )
    )


def both_directions(pairs: DataFrame) -> DataFrame:
    """Return each row twice: once unchanged and once with ``left`` and ``right`` swapped."""
    other_cols = [column for column in pairs.columns if column not in ("left", "right")]
    return pairs.select(
        *other_cols, F.expr("stack(2, left, right, right, left) AS (left, right)")
    )
