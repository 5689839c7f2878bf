"""Parquet tables bucketed and sorted by a key, so that joins on that key do not shuffle them."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crosscut.operators.partitioning import get_shuffle_partition_count
from crosscut.storage import make_folder, qualify_path


def get_default_num_buckets(spark: SparkSession) -> int:
    """Return the shuffle partition count, capped at Spark's maximum number of buckets."""
    return min(
        get_shuffle_partition_count(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


@dataclass(frozen=True)
class BucketedTable:
    """An append-only table that needs no metastore: it is registered in the catalog only for each read or append."""

    spark: SparkSession
    folder: str
    schema: str
    key: str
    buckets: int

    def read(self) -> DataFrame:
        """Return a snapshot of the table; later appends are not visible in the result."""
        with self._in_catalog() as table_name:
            return self.spark.table(table_name)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by position. Each task writes one file per bucket in its partition."""
        with self._in_catalog() as table_name:
            df.write.insertInto(table_name)

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        make_folder(self.spark, self.folder)
        table_name = f"crosscut_{uuid.uuid4().hex}"
        location = (
            qualify_path(self.spark, self.folder)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE EXTERNAL TABLE {table_name} ({self.schema}) USING parquet OPTIONS (compression 'zstd') "
            f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
