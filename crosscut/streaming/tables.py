"""Streaming jobs that maintain tables through validated appends, upserts and running aggregates."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from crosscut.operators.aggregates import deduplicate_by_key
from crosscut.sources.batch_log import BatchLog, UpsertTable, format_batch_name
from crosscut.sources.delimited import validate_lines
from crosscut.sources.files import marked_lines
from crosscut.streaming.job import StreamJob, commit_batch_state


class ValidatedIngest(StreamJob):
    """Ingests a text stream of CSV files with headers; the streaming equivalent of ``load_validated``.

    Accepted and rejected lines share one file sink, so both are committed atomically for each micro-batch.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        super().__init__(spark, folder)
        self.schema = schema

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        validated_df = validate_lines(marked_lines(stream_df), self.schema)
        return (
            validated_df.writeStream.format("parquet")
            .partitionBy("status")
            .option("path", f"{self.folder}/lines")
        )

    def result(self) -> DataFrame:
        """Return all lines ingested so far, with the output schema of ``validate_lines``."""
        schema = f"file_name string, line string, problem string, {self.schema}, status string"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/lines")


class VersionedUpsert(StreamJob):
    """Keeps the row with the highest ``version`` for each key; rows with a null in any key column are quarantined.

    The target table resolves version conflicts, so the query is stateless and accepts arbitrarily late data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        version: Sequence[str],
    ):
        super().__init__(spark, folder)
        self.table = UpsertTable(
            BatchLog(spark, f"{folder}/table", schema), keys, precedence=version
        )
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", schema)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._merge)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        has_key = reduce(and_, map(F.isnotnull, self.table.keys))
        self.quarantine.append(format_batch_name(batch_id), batch_df.filter(~has_key))
        self.table.upsert(
            batch_id,
            deduplicate_by_key(
                batch_df.filter(has_key), self.table.keys, self.table.precedence
            ),
        )

    def result(self) -> DataFrame:
        return self.table.read()


class RunningAggregate(StreamJob):
    """Upserts the groups updated by each micro-batch of a streaming aggregation grouped by ``keys``.

    There is no watermark, so late-arriving rows always update their group.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        super().__init__(spark, folder)
        self.table = UpsertTable(BatchLog(spark, f"{folder}/table", schema), keys)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        if not self.table.upsert(batch_id, changes_df):
            commit_batch_state(changes_df)

    def result(self) -> DataFrame:
        return self.table.read()
