"""Incremental exact deduplication against a persistent index of text digests.

The index is bucketed and sorted by digest. Each batch is aggregated to one row per digest, a sort-merge anti-join
removes the digests already indexed, and the rest are appended. This shuffles neither the index nor any text, and a
text with millions of duplicates contributes only one row per task.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscut import storage
from crosscut.llm.frames import (
    document_key,
    materialize_with_row_ids,
    select_unique_documents,
    text_hash,
    text_or_empty,
)
from crosscut.operators.joins import lookup_join
from crosscut.sources.bucketed import BucketedTable, get_default_num_buckets
from crosscut.sources.tables import stage_table

# Characters ignored when comparing texts.
ASCII_WHITESPACE = "\t\n\x0b\x0c\r "


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text`` with ASCII whitespace removed."""
    for char in ASCII_WHITESPACE:
        text = F.replace(text, F.lit(char))
    return F.unhex(F.sha2(text, 256))


class DigestIndex:
    """Persistent index that maps the digest of each ingested text to its canonical document.

    The index is stored at ``path`` and can be reopened by later sessions, but supports only one writer at a time.
    ``buckets`` applies only when the index is created.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        if existing_paths := storage.glob_paths(spark, path, "buckets-*"):
            buckets = int(existing_paths[0].rpartition("-")[2])
        buckets = buckets or get_default_num_buckets(spark)
        schema = "digest binary, keep_id long, delivery string"
        self._table = BucketedTable(
            spark, f"{path}/buckets-{buckets}", schema, "digest", buckets
        )

    def entries(self) -> DataFrame:
        """Return one ``(digest, keep_id, delivery)`` row per digest, where ``delivery`` is the batch id."""
        return self._table.read()

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose ``digest`` is not in the index."""
        return df.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, docs: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Index ``docs`` and return ``(doc_id, keep_id, group_size, kept, text_sha256, text_hash)`` for each row.

        Texts are compared ignoring ASCII whitespace, with null treated as empty. A text indexed by an earlier batch
        keeps its canonical document. Among new duplicates, the text with the most code points is kept, with ties
        broken by the lowest ``doc_id`` (nulls last). Only one copy of an identical row is marked ``kept``.
        ``group_size`` counts rows in this batch. Other columns are ignored, and empty input produces empty output.

        Retrying with the same ``batch_id``, e.g. after a crash, is idempotent: it appends only the missing entries
        and returns the same results.
        """
        batch_id = F.lit(batch_id or uuid.uuid4().hex)
        text = text_or_empty()
        digests, _ = materialize_with_row_ids(
            docs.select(
                "doc_id",
                text_hash(),
                text_digest(text).alias("digest"),
                F.length(text).alias("length"),
            ),
            "digests",
        )
        best = F.min(F.struct(-F.col("length"), document_key(), "row_no"))
        groups = digests.groupBy("digest").agg(
            best.key.doc_id.cast("long"), best.row_no, F.count("*")
        )
        # Materialize, or Spark would push a small-index anti-join below the aggregate and shuffle every duplicate.
        groups = stage_table(
            groups.toDF("digest", "best_id", "best_row", "size"), "digest-groups"
        )
        self._append_unseen(groups.select("digest", "best_id", batch_id))
        kept_row = F.when(F.col("delivery") == batch_id, F.col("best_row")).alias(
            "stays"
        )
        canonical = groups.join(self.entries().hint("merge"), "digest").select(
            "digest", "keep_id", "size", kept_row
        )
        return lookup_join(digests, canonical, "digest").select(
            "doc_id",
            "keep_id",
            F.col("size").alias("group_size"),
            F.equal_null("row_no", "stays").alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            "text_hash",
        )

    def deduplicate(self, docs: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Index ``docs`` and return the rows that ``add`` marks as kept, with all their columns."""
        return select_unique_documents(docs, self.add(docs, batch_id).filter("kept"))

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Return a compacted copy at a new ``path``, with one sorted file per bucket. This index is not modified.

        Every batch adds a file to each bucket, and a growing corpus eventually needs more ``buckets``. Retrying
        the call, e.g. after a crash, copies only the missing entries.
        """
        new_index = DigestIndex(self._table.spark, path, buckets or self._table.buckets)
        new_index._append_unseen(self.entries())
        return new_index

    def _append_unseen(self, entries: DataFrame) -> None:
        self._table.append(
            self.unseen(entries).repartition(self._table.buckets, "digest")
        )
