"""Sketch-based estimates that shuffle at most a fixed-size summary per task and column."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosscut.functions.columns import get_column_by_position
from crosscut.operators.inclusion.signatures import Signatures, find_inclusions
from crosscut.operators.inclusion.table_set import TableSet
from crosscut.operators.joins import broadcast_if_small
from crosscut.operators.partitioning import get_shuffle_partition_count

# Sketches keep 2**14 entries, for a standard error under 1%.
SKETCH_BITS = 14

# A column's values are hashed into 2**6 bins in each of three rounds, and each bin's min and max hashes are sampled
# as witnesses: about 200 values of a large column, and almost certainly all of a small one. If 10% of the values are
# missing from another column, the probability of sampling none of them is below 1e-7.
BIN_BITS = 6
NUM_HASH_ROUNDS = 3


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return ``(column_name, value_count, distinct_estimate)`` for each string column, using a single scan."""

    def summarize_column(name: str, column: Column) -> Column:
        # Hash the values first, because the sketch would otherwise ignore empty strings.
        sketch = F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(column).alias("value_count"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    summaries = [
        summarize_column(name, get_column_by_position(df, position))
        for position, (name, data_type) in enumerate(df.dtypes)
        if data_type == "string"
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def estimate_similarity(tables: TableSet) -> DataFrame:
    """Estimate the Jaccard index for each pair of non-empty columns from different tables.

    Returns ``(left_id, right_id, similarity)``.
    """
    sketches = (
        tables.cells()
        .groupBy("column_id")
        .agg(F.theta_sketch_agg("value", SKETCH_BITS).alias("sketch"))
    )
    last_column_id = F.max("column_id").over(Window.partitionBy("table"))
    pairs = (
        tables.columns.select(
            F.col("column_id").alias("left_id"),
            (last_column_id + 1).alias("next_table"),
        )
        .filter(F.col("next_table") < tables.column_count)
        .selectExpr(
            "left_id",
            f"explode(sequence(next_table, {tables.column_count - 1})) AS right_id",
        )
    )
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("left", "right"))
    union_size = F.theta_sketch_estimate(F.theta_union("left", "right", SKETCH_BITS))
    return (
        pairs.repartition(get_shuffle_partition_count(tables.spark))
        .join(sketches.toDF("left_id", "left"), "left_id")
        .join(sketches.toDF("right_id", "right"), "right_id")
        .select(
            "left_id",
            "right_id",
            F.least(intersection_size / union_size, F.lit(1.0)).alias("similarity"),
        )
    )


def screen_inclusions(tables: TableSet) -> DataFrame:
    """Return ``(dep_id, ref_id)`` for every inclusion dependency. Near-inclusions may appear as false positives.

    The first scan samples witness values from each column with a fixed-size aggregate. The second looks up only
    those values in all columns, and keeps a pair unless one of them is a counterexample.
    """
    hashed_cells = tables.cells().select(
        "column_id", F.xxhash64("value").alias("value")
    )
    sampled_cells = hashed_cells.join(
        broadcast_if_small(sample_witnesses(hashed_cells)), "value", "left_semi"
    )
    return find_inclusions(Signatures(tables.column_count).count(sampled_cells)).drop(
        "dep_values"
    )


def sample_witnesses(hashed_cells: DataFrame) -> DataFrame:
    """Sample the min and max hash per column and bin from ``(column_id, value)`` rows, regardless of frequency."""
    bin_exprs = (
        f"shiftright(value, {hash_round * BIN_BITS}) & {2**BIN_BITS - 1} | {hash_round << BIN_BITS}"
        for hash_round in range(NUM_HASH_ROUNDS)
    )
    return (
        hashed_cells.selectExpr(
            "*", f"stack({NUM_HASH_ROUNDS}, {', '.join(bin_exprs)}) AS bin"
        )
        .groupBy("column_id", "bin")
        .agg(F.array(F.min("value"), F.max("value")).alias("extremes"))
        .select(F.explode("extremes").alias("value"))
        .distinct()
    )
