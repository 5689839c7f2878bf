"""Parquet tables with exactly-once batch writes, for incremental and streaming jobs.

Each write attempt goes to its own directory and becomes visible only after a commit marker is added.
This requires no atomic rename, so it is safe on object stores. Data is never overwritten or deleted;
cleanup of uncommitted attempts and superseded batches is left to the owner's retention policy.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crosscut import storage
from crosscut.operators.aggregates import deduplicate_by_key
from crosscut.sources.tables import as_struct

_COMMIT_MARKER = "_COMMITTED"
_SNAPSHOT_SUFFIX = "-snapshot"


def format_batch_name(batch_id: int) -> str:
    """Zero-pad a streaming batch ID so that batch names sort in numeric order."""
    return f"{batch_id:012d}"


def find_committed_attempt(spark: SparkSession, base_path: str) -> str | None:
    """Return the attempt path that ``write_once`` committed under ``base_path``, or None if there is none."""
    markers = storage.glob_paths(spark, base_path, f"attempt=*/{_COMMIT_MARKER}")
    return markers[-1].removesuffix(f"/{_COMMIT_MARKER}") if markers else None


def write_once(
    spark: SparkSession, base_path: str, write_fn: Callable[[str], None]
) -> bool:
    """Call ``write_fn`` with a new path under ``base_path`` and commit. Skip and return False if already committed."""
    if find_committed_attempt(spark, base_path):
        return False
    attempt_path = f"{base_path}/attempt={uuid.uuid4().hex}"
    write_fn(attempt_path)
    storage.touch(spark, f"{attempt_path}/{_COMMIT_MARKER}")
    return True


@dataclass(frozen=True)
class BatchLog:
    """An append-only table of named batches."""

    spark: SparkSession
    folder: str
    schema: StructType | str

    def batches(self) -> dict[str, str]:
        """Map each committed batch's name to its path, sorted by name."""
        markers = storage.glob_paths(
            self.spark, self.folder, f"batch=*/attempt=*/{_COMMIT_MARKER}"
        )
        paths = (marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers)
        return dict(
            sorted((path.split("/")[-2].removeprefix("batch="), path) for path in paths)
        )

    def append(self, name: str, df: DataFrame) -> bool:
        """Write ``df`` as batch ``name``. Skip and return False if that batch is already committed."""
        if not re.fullmatch(r"[\w.-]+", name, re.ASCII):
            raise ValueError(
                f"A batch name may hold only letters, digits, '_', '.' and '-': {name!r}"
            )
        return write_once(self.spark, f"{self.folder}/batch={name}", df.write.parquet)

    def read(self, before: str | None = None) -> DataFrame:
        """Read committed batches with a ``batch`` column, optionally only those with names less than ``before``."""
        return self.scan(self._folders(before))

    def latest(self, before: str | None = None) -> DataFrame:
        """Read the last committed batch by name, optionally among those with names less than ``before``."""
        return self.scan(self._folders(before)[-1:]).drop("batch")

    def _folders(self, before: str | None) -> list[str]:
        return [
            path
            for name, path in self.batches().items()
            if before is None or name < before
        ]

    def scan(self, paths: list[str]) -> DataFrame:
        """Read a subset of the paths returned by ``batches``."""
        schema = (
            StructType(list(as_struct(self.schema)))
            .add("batch", "string")
            .add("attempt", "string")
        )
        reader = self.spark.read.schema(schema)
        if paths:
            reader = reader.option("basePath", self.folder)
        return reader.parquet(*map(storage.escape_glob, paths)).drop("attempt")


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per key: the highest by ``precedence`` (default: latest batch).

    Each batch writes only its changes. Every ``snapshot_every`` batches, a compacted snapshot is
    written instead, so readers never merge more than that many batches.
    """

    log: BatchLog
    keys: Sequence[str]
    precedence: Sequence[str] = ("batch",)
    snapshot_every: int = 20

    def upsert(self, batch_id: int, changes: DataFrame) -> bool:
        """Upsert ``changes``. Skip and return False if this batch has already been applied."""
        if self.has_applied(batch_id):
            return False
        name = format_batch_name(batch_id)
        live_batches = self._live_batches()
        if len(live_batches) < self.snapshot_every:
            return self.log.append(name, changes)
        versions = changes.withColumn("batch", F.lit(name)).unionByName(
            self.log.scan(list(live_batches.values()))
        )
        return self.log.append(
            name + _SNAPSHOT_SUFFIX,
            deduplicate_by_key(versions, self.keys, self.precedence).drop("batch"),
        )

    def has_applied(self, batch_id: int) -> bool:
        return max(self.log.batches(), default="") >= format_batch_name(batch_id)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return deduplicate_by_key(self.versions(), self.keys, self.precedence).drop(
            "batch"
        )

    def versions(self) -> DataFrame:
        """Return the current rows and any uncompacted superseded versions. Skips deduplication to avoid a shuffle."""
        return self.log.scan(list(self._live_batches().values()))

    def _live_batches(self) -> dict[str, str]:
        batches = self.log.batches()
        latest_snapshot = max(
            (name for name in batches if name.endswith(_SNAPSHOT_SUFFIX)), default=""
        )
        return {name: path for name, path in batches.items() if name >= latest_snapshot}
