"""Inclusion dependency discovery over a stream of cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crosscut.operators.inclusion.signatures import find_inclusions
from crosscut.sources.batch_log import BatchLog, format_batch_name
from crosscut.streaming.job import StreamJob, commit_batch_state


class InclusionMonitor(StreamJob):
    """Publishes the inclusion dependencies that hold after each micro-batch of ``TableSet.cells``.

    Spark's state store tracks each value's signature: the columns that contain it. A new cell changes its value's
    signature, and only those deltas are applied to the stored signature counts, so the cost of a batch is
    proportional to its size. A violated dependency is restored as soon as its missing values arrive.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._signatures = BatchLog(
            spark, f"{folder}/signatures", "columns array<int>, value_count bigint"
        )
        self.published = BatchLog(
            spark, f"{folder}/dependencies", "dep_id int, ref_id int, dep_values bigint"
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # In a streaming query, current_timestamp() is the batch timestamp, which is stable across retries.
        changes_df = (
            stream_df.dropDuplicates()
            .withColumn("since", F.current_timestamp())
            .groupBy("value")
            .agg(F.collect_list(F.struct("column_id", "since")).alias("holders"))
            .withColumn("now", F.current_timestamp())
            .selectExpr(
                "sort_array(filter(holders, holder -> holder.since != now).column_id) AS before",
                "sort_array(holders.column_id) AS after",
            )
        )
        return changes_df.writeStream.outputMode("update").foreachBatch(self._publish)

    def _publish(self, changes_df: DataFrame, batch_id: int) -> None:
        batch_name = format_batch_name(batch_id)
        signature_counts_df = (
            changes_df.selectExpr(
                "stack(2, before, -1L, after, 1L) AS (columns, value_count)"
            )
            .unionByName(self._signatures.latest(before=batch_name))
            .groupBy("columns")
            .agg(F.sum("value_count").alias("value_count"))
            .filter("value_count > 0")
        )
        if not self._signatures.append(batch_name, signature_counts_df):
            commit_batch_state(changes_df)
        self.published.append(batch_name, find_inclusions(self._signatures.latest()))

    def result(self) -> DataFrame:
        return self.published.latest()
