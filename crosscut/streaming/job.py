"""Base class for streaming jobs, and helpers for replaying a table as a stream."""

import math
from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from crosscut import storage
from crosscut.operators.partitioning import count_input_splits


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under ``folder``.

    A new instance with the same ``folder`` and source resumes from the last checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer, leaving the checkpoint location and trigger unset."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(self, stream_df: DataFrame, **trigger_kwargs: Any) -> StreamingQuery:
        """Start the query, passing ``trigger_kwargs`` to ``DataStreamWriter.trigger``."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (writer.trigger(**trigger_kwargs) if trigger_kwargs else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()


def commit_batch_state(batch_df: DataFrame) -> None:
    """Evaluate a replayed micro-batch whose output is already written, so that Spark commits its state."""
    batch_df.write.format("noop").mode("append").save()


def build_stream_reader(
    spark: SparkSession, source_dir: str, num_batches: int
) -> DataStreamReader:
    """Build a reader that consumes the files currently in ``source_dir`` in about ``num_batches`` micro-batches."""
    num_files = len(storage.list_files(spark, source_dir))
    return spark.readStream.option(
        "maxFilesPerTrigger", math.ceil(num_files / num_batches) or 1
    )


def replay_as_stream(df: DataFrame, staging_dir: str, num_batches: int) -> DataFrame:
    """Copy a table to a new ``staging_dir`` and stream it in ``num_batches`` micro-batches, e.g. for a backfill."""
    df.repartition(
        num_batches * max(1, math.ceil(count_input_splits(df) / num_batches))
    ).write.parquet(staging_dir)
    return (
        build_stream_reader(df.sparkSession, staging_dir, num_batches)
        .schema(df.schema)
        .parquet(staging_dir)
    )
