"""Persistent text store that incrementally updates longest common substring matches as batches are merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscut.functions.text import fingerprint
from crosscut.operators.aggregates import deduplicate_by_key
from crosscut.operators.joins import broadcast_if_small
from crosscut.operators.substrings.corpus import (
    ASKS,
    DEFAULT_SIZES,
    OFFERS,
    Corpus,
    TaskSizes,
)
from crosscut.operators.substrings.nearest import longest_matches
from crosscut.sources.batch_log import BatchLog, UpsertTable, format_batch_name
from crosscut.storage import materialize_with_metrics


class MatchStore:
    """Stores ``(id, text)`` rows in ``base_dir``, along with the longest substring each id shares with another id.

    A new text can improve the match of any stored id, so a merge scans all stored texts. To avoid shuffling them,
    the batch is broadcast, only matches involving a new text are extended, and only the few stored texts with a long
    match are shuffled. A batch too large to broadcast is sorted together with the stored texts instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        id_type: str = "string",
        sizes: TaskSizes = DEFAULT_SIZES,
    ):
        self._sizes = sizes
        self._texts = BatchLog(
            spark,
            f"{base_dir}/texts",
            f"id {id_type}, text string, digest binary, text_no long",
        )
        match_log = BatchLog(
            spark,
            f"{base_dir}/matches",
            f"id {id_type}, shared_text string, match_length int",
        )
        self.table = UpsertTable(match_log, ["id"])

    def matches(self) -> DataFrame:
        """Return the current ``(id, shared_text, match_length)`` rows, or no rows if there are fewer than two ids."""
        multiple_ids = (
            self.table.versions()
            .agg(F.expr("min(id) != max(id) AS several"))
            .filter("several")
        )
        return self.table.read().filter(multiple_ids.exists())

    def merge(self, batch: DataFrame) -> None:
        """Append a batch of non-null ``(id, text)`` rows and upsert new or longer matches.

        Idempotent: rows already in the store are skipped, so a batch can be replayed after a crash.
        """
        self._match_last_batch()
        existing = self._texts.read()
        incoming = (
            batch.select("id", "text")
            .distinct()
            .withColumn("digest", fingerprint("id", "text"))
        )
        next_text_no = existing.agg(F.ifnull(F.max("text_no") + 1, F.lit(0))).scalar()
        new_texts = incoming.join(existing, "digest", "left_anti").withColumn(
            "text_no", F.monotonically_increasing_id()
        )
        new_texts, metrics = materialize_with_metrics(
            new_texts, count=F.count("*"), characters=F.sum(F.length("text"))
        )
        if metrics["count"]:
            # Later merges scan these texts without repartitioning, using one task per file.
            num_files = self._sizes.tasks_for(
                metrics["characters"],
                batch.sparkSession.sparkContext.defaultParallelism,
            )
            numbered = new_texts.withColumn(
                "text_no", F.col("text_no") + next_text_no
            ).repartition(num_files, "digest")
            self._texts.append(format_batch_name(len(self._texts.batches())), numbered)
            self._match_last_batch()

    def _match_last_batch(self) -> None:
        batch_id = len(self._texts.batches()) - 1
        if batch_id < 0 or self.table.has_applied(batch_id):
            return
        role = (
            F.when(F.col("batch") == format_batch_name(batch_id), ASKS | OFFERS)
            .otherwise(OFFERS)
            .cast("tinyint")
        )
        texts = self._texts.read().withColumns(
            {"role": role, "holder": F.xxhash64("id")}
        )
        current_lengths = (
            self.table.versions()
            .groupBy("id")
            .agg(F.max("match_length").alias("current_length"))
        )
        corpus = Corpus.in_storage(texts, self._sizes)
        if batch_id:
            # Use each id's current match length as a lower bound, since only a longer match can replace it.
            lengths = texts.selectExpr("id", "text_no", "length(text) AS length").join(
                current_lengths, "id"
            )
            corpus = corpus.with_floors(
                lengths.selectExpr("text_no", "length", "current_length AS floor")
            )
        matches = longest_matches(corpus).select("text_no", "start", "depth")
        # Each new text defaults to an empty match in case no longer one is found.
        defaults = texts.filter(F.col("role") != OFFERS).selectExpr("text_no", "0", "0")
        best = deduplicate_by_key(
            matches.union(defaults).join(texts.select("text_no", "id"), "text_no"),
            ["id"],
            ["depth"],
        )
        improved = best.join(current_lengths, "id", "left").filter(
            "depth > ifnull(current_length, -1)"
        )
        updates = texts.join(
            broadcast_if_small(improved.select("text_no", "start", "depth")), "text_no"
        ).selectExpr(
            "id",
            "substring(text, start + 1, depth) AS shared_text",
            "depth AS match_length",
        )
        self.table.upsert(batch_id, updates)
