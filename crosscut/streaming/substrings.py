"""Longest common substrings over a stream of texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from crosscut.operators.substrings.store import MatchStore
from crosscut.streaming.job import StreamJob


class BestMatchTracker(StreamJob):
    """Merges each micro-batch of ``(id, text)`` rows into a ``MatchStore``, which ignores replayed batches."""

    def __init__(self, spark: SparkSession, folder: str, id_type: str = "string"):
        super().__init__(spark, folder)
        self.store = MatchStore(spark, folder, id_type)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self.store.merge(batch_df)
        )

    def result(self) -> DataFrame:
        return self.store.matches()
