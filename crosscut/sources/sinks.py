"""Row sinks: user-supplied callbacks that run on the executors for their side effects."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, nullcontext
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosscut import storage

RowSink = Callable[[dict[str, Any]], Any]


def for_each_row(df: DataFrame, sink: RowSink) -> int:
    """Call ``sink`` on the executors with each row as a dict, and return the row count.

    A sink that is also a context manager is entered once per task, so it can open a connection and commit
    on exit. A retried task redelivers its rows, so sinks should commit idempotently, as ``FolderSink`` does.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_count = 0
        with sink if isinstance(sink, AbstractContextManager) else nullcontext():
            for batch in batches:
                for row in batch.to_pylist():
                    sink(row)
                row_count += len(batch)
        yield pa.record_batch({"delivered": [row_count]})

    return sum(
        task_result.delivered
        for task_result in df.mapInArrow(process_partition, "delivered long").collect()
    )


class FolderSink:
    """A row sink that writes each row exactly once to a shared directory.

    Each task attempt writes a hidden file and commits it on success by renaming it after the partition ID.
    Failed attempts are never visible, and repeated commits are no-ops. The directory is resolved the same way
    Spark resolves it, and is rejected if tasks cannot write to its file system.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        rows_per_write: int = 50_000,
    ):
        self.folder = folder
        self._uri = storage.prepare_arrow_folder(spark, folder)
        self.schema = schema
        self.rows_per_write = rows_per_write

    def __enter__(self) -> "FolderSink":
        self._files, self._root = FileSystem.from_uri(self._uri)
        self._draft = f"{self._root}/_attempt-{uuid.uuid4().hex}"
        self._writer = pq.ParquetWriter(
            self._draft, to_arrow_schema(self.schema), filesystem=self._files
        )
        self._buffer: list[dict[str, Any]] = []
        return self

    def __call__(self, row: dict[str, Any]) -> None:
        self._buffer.append(row)
        if len(self._buffer) >= self.rows_per_write:
            self._flush()

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        self._flush()
        self._writer.close()
        final_path = f"{self._root}/part-{TaskContext.get().partitionId():06d}.parquet"
        if exc_type is None and not self._files.get_file_info(final_path).is_file:
            self._files.move(self._draft, final_path)

    def _flush(self) -> None:
        if self._buffer:
            self._writer.write_table(
                pa.Table.from_pylist(self._buffer, self._writer.schema)
            )
            self._buffer.clear()

    def recorded(
        self, spark: SparkSession, expected_rows: int | None = None
    ) -> DataFrame:
        """Return all committed rows. Raise ``OSError`` if ``expected_rows`` is given and the row count differs."""
        df = spark.read.schema(self.schema).parquet(self.folder)
        if expected_rows is not None and (actual_rows := df.count()) != expected_rows:
            raise OSError(
                f"{self.folder} holds {actual_rows} of {expected_rows} rows; do all executors share it?"
            )
        return df
