"""Partitioning helpers for workloads whose cost is not proportional to input size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, raised to the default parallelism to avoid idle cores."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def compute_partition_count(total_size: int, max_partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, -(-total_size // max_partition_size))


def repartition_evenly(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition round-robin and add each row's partition id as ``partition_no``."""
    return df.repartition(num_partitions).withColumn(
        "partition_no", F.spark_partition_id()
    )


def count_input_splits(df: DataFrame) -> int:
    """Return the number of input partitions in a file scan."""
    return df.rdd.getNumPartitions()


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan only if it has fewer input splits than the cluster has cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if count_input_splits(df) < num_cores else df
