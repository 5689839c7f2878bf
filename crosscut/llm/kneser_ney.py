"""Interpolated modified Kneser-Ney language models (Chen and Goodman, 1998), one per language.

N-gram counts are stored in a distributed table with one row per context, so no node has to load a full model.
For scoring, the corpus is stored in blocks. The distinct contexts of each block are joined to the counts on the
context key, and the matching counts are shuffled back to their blocks; the texts are never shuffled. This limits
skew: even the most frequent context contributes one row per block rather than one per occurrence.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosscut.llm.batches import get_data_and_offsets, slices
from crosscut.llm.frames import text_hash, text_or_empty
from crosscut.llm.ngrams import (
    MAX_ORDER,
    family_keys,
    is_prediction_target,
    suffix,
    to_symbols,
    iter_ngram_windows,
)
from crosscut.operators.joins import lookup_join
from crosscut.sources.bucketed import BucketedTable, get_default_num_buckets
from crosscut.sources.tables import stage_table
from crosscut.storage import scratch_folder

ORDER = 5
BLOCK_BYTES = 24_000_000

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_UNIFORM_PROBABILITY = 1 / 256
# Log-probabilities are quantized to this step before summing, so a score does not depend on adjacent texts.
_LOG_UNIT = 2**-24
_BLOCKS_SCHEMA = "block long, doc_id long, text_hash long, lang string, symbols binary"
_SCORES_SCHEMA = "doc_id long, text_hash long, lang string, family_keys array<long>, n_symbols long, log_likelihood double"

Discounts = Mapping[int, Sequence[float]]


@dataclass(frozen=True)
class KneserNey:
    """Per-language Kneser-Ney models backed by a table of n-gram counts.

    ``counts`` has columns ``(lang, context, symbols, counts)``. ``discounts`` is keyed by language and n-gram length.
    """

    counts: DataFrame
    discounts: Mapping[str, Discounts]
    order: int

    @classmethod
    def fit(cls, training_docs: DataFrame, order: int = ORDER) -> "KneserNey":
        """Fit the models on ``(lang, text)`` rows, including duplicates. A null ``lang`` is treated as ``""``."""
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be between 1 and {MAX_ORDER}")
        symbol_count = F.struct(
            F.col("gram").bitwiseAND(0xFF).cast("short").alias("symbol"), "count"
        )
        counts_by_context = (
            _compute_adjusted_counts(_count_ngrams(training_docs, order), order)
            .groupBy("lang", "length", F.shiftright("gram", 8).alias("context"))
            .agg(F.sort_array(F.collect_list(symbol_count)).alias("followers"))
            .selectExpr(
                "lang",
                "length",
                "context",
                "followers.symbol AS symbols",
                "followers.count AS counts",
            )
        )
        counts = stage_table(counts_by_context, "ngram-counts")
        count_histograms = (
            counts.select("lang", "length", F.explode("counts").alias("count"))
            .groupBy("lang", "length")
            .agg(*(F.count_if(F.col("count") == count) for count in (1, 2, 3, 4)))
        )
        discounts: dict[str, dict[int, Sequence[float]]] = {}
        for lang, length, *counts_of_counts in count_histograms.collect():
            discounts.setdefault(lang, {})[length] = estimate_discounts(
                counts_of_counts
            )
        return cls(counts.drop("length"), discounts, order)

    def perplexities(
        self, docs: DataFrame, block_bytes: int = BLOCK_BYTES
    ) -> DataFrame:
        """Score each row of ``docs`` with the model for its ``lang``.

        Returns ``(doc_id, text_hash, lang, family_keys, n_symbols, perplexity)``. Perplexity is computed per symbol
        over the full text and is null for null or blank text. Languages without counts fall back to the uniform model
        (perplexity 256). Exact duplicates share all ``family_keys``; near-duplicates share some.
        """
        spark = docs.sparkSession
        order = self.order
        discounts = self.discounts

        def extract_contexts(block: pa.Table) -> pa.Table:
            return _extract_contexts(block, order)

        def score_block(block: pa.Table, context_counts: pa.Table) -> pa.Table:
            return _score_block(block, context_counts, discounts, order)

        with scratch_folder(spark, "text-blocks") as folder:
            blocks = BucketedTable(
                spark, folder, _BLOCKS_SCHEMA, "block", get_default_num_buckets(spark)
            )
            blocks.append(_build_symbol_blocks(docs, order, block_bytes))
            contexts = (
                blocks.read()
                .groupBy("block")
                .applyInArrow(extract_contexts, "block long, lang string, context long")
            )
            context_counts = lookup_join(
                contexts, self.counts.hint("merge"), ["lang", "context"]
            )
            scores = (
                blocks.read()
                .groupBy("block")
                .cogroup(context_counts.groupBy("block"))
                .applyInArrow(score_block, _SCORES_SCHEMA)
            )
            perplexity = F.exp(-F.try_divide("log_likelihood", "n_symbols"))
            return stage_table(
                scores.withColumn("perplexity", perplexity).drop("log_likelihood"),
                "perplexities",
            )


def estimate_discounts(counts_of_counts: Sequence[int]) -> Sequence[float]:
    """Estimate the three discounts from the number of n-grams with counts of 1, 2, 3 and 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    base_discount = counts_of_counts[0] / (
        counts_of_counts[0] + 2 * counts_of_counts[1]
    )
    discounts = tuple(
        k - (k + 1) * base_discount * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


class InterpolatedModel:
    """In-memory interpolated model built from a subset of one language's n-gram counts."""

    def __init__(self, rows: pa.Table, discounts: Discounts, order: int):
        contexts = rows["context"].to_numpy()
        context_indices = pc.list_parent_indices(rows["counts"]).to_numpy()
        counts = pc.list_flatten(rows["counts"]).to_numpy()
        ngrams = (
            contexts[context_indices] << 8 | pc.list_flatten(rows["symbols"]).to_numpy()
        )
        discounts_by_length = np.array(
            [discounts.get(length, FALLBACK_DISCOUNTS) for length in range(order + 1)]
        )
        ngram_discounts = discounts_by_length[
            np.searchsorted(256 ** np.arange(order), ngrams, "right"),
            np.minimum(counts, 3) - 1,
        ]
        context_totals = np.bincount(context_indices, counts)
        self._order = order
        self._grams = pd.Index(ngrams)
        self._contexts = pd.Index(contexts)
        # A lookup miss returns -1, which selects the appended sentinel: discounted probability 0, backoff weight 1.
        self._own = np.append(
            (counts - ngram_discounts) / context_totals[context_indices], 0.0
        )
        self._left_over = np.append(
            np.bincount(context_indices, ngram_discounts) / context_totals, 1.0
        )

    def __call__(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context."""
        probabilities = np.full(len(ngrams), _UNIFORM_PROBABILITY)
        for length in range(1, self._order + 1):
            suffixes = suffix(ngrams, length)
            backoff_weights = self._left_over[self._contexts.get_indexer(suffixes >> 8)]
            probabilities = (
                self._own[self._grams.get_indexer(suffixes)]
                + backoff_weights * probabilities
            )
        return probabilities


def _count_ngrams(training_docs: DataFrame, order: int) -> DataFrame:
    """Count the highest-order n-grams, returning ``(lang, gram, count)``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, rows in _group_by_language(pa.table(batch)):
                symbols = b"".join(
                    to_symbols(text.as_py(), order) for text in rows["text"]
                )
                counts = pd.Series(index=pd.Index([], np.int64), dtype=np.int64)
                for _, ngrams in iter_ngram_windows(
                    np.frombuffer(symbols, np.uint8), order
                ):
                    counts = counts.add(
                        pd.Series(ngrams[is_prediction_target(ngrams)]).value_counts(
                            sort=False
                        ),
                        fill_value=0,
                    )
                columns = [
                    pa.repeat(lang, len(counts)),
                    counts.index.to_numpy(),
                    counts.to_numpy(np.int64),
                ]
                yield pa.record_batch(columns, ["lang", "gram", "count"])

    texts = training_docs.select(
        text_or_empty("lang").alias("lang"), text_or_empty().alias("text")
    )
    partial_counts = texts.mapInArrow(
        count_partition, "lang string, gram long, count long"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _compute_adjusted_counts(raw_counts: DataFrame, order: int) -> DataFrame:
    """Return ``(lang, length, gram, count)`` for every n-gram length.

    Lower-order n-grams use continuation counts: the number of distinct symbols that precede them.
    """

    def ngram_suffix(length: int) -> Column:
        return F.col("gram").bitwiseAND(256 ** min(length, order) - 1)

    levels = [
        F.struct(
            F.lit(length).alias("length"),
            ngram_suffix(length).alias("tail"),
            ngram_suffix(length + 1).alias("longer"),
        )
        for length in range(1, order + 1)
    ]
    return (
        raw_counts.select("lang", "count", F.inline(F.array(*levels)))
        .groupBy("lang", "length", "tail", "longer")
        .agg(
            F.when(F.col("length") == order, F.sum("count")).otherwise(1).alias("count")
        )
        .groupBy("lang", "length", F.col("tail").alias("gram"))
        .agg(F.sum("count").alias("count"))
    )


def _build_symbol_blocks(docs: DataFrame, order: int, block_bytes: int) -> DataFrame:
    """Encode texts as symbols and assign them to blocks.

    Each task assigns its own block IDs, so storing the rows by block requires no shuffle.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        bytes_written = 0
        for batch in batches:
            for row_slice in slices(
                get_data_and_offsets(batch["text"])[1], max(1, block_bytes // 16)
            ):
                rows = batch[row_slice]
                symbols = pa.array(
                    [to_symbols(text, order) for text in rows["text"].to_pylist()],
                    pa.binary(),
                )
                block_ids = pa.repeat(
                    first_block_id + bytes_written // block_bytes, len(rows)
                )
                rows = (
                    rows.drop_columns("text")
                    .add_column(0, "block", block_ids)
                    .append_column("symbols", symbols)
                )
                bytes_written += rows.nbytes
                yield rows

    lang = text_or_empty("lang").alias("lang")
    text = text_or_empty().alias("text")
    return docs.select(
        F.col("doc_id").cast("long"), text_hash(), lang, text
    ).mapInArrow(encode_partition, _BLOCKS_SCHEMA)


def _extract_contexts(block: pa.Table, order: int) -> pa.Table:
    """Return the distinct contexts of every length for each language in a block."""
    context_tables = []
    for lang, rows in _group_by_language(block):
        full_contexts = np.empty(0, np.int64)
        for _, ngrams in iter_ngram_windows(
            get_data_and_offsets(rows["symbols"].combine_chunks())[0], order
        ):
            full_contexts = pd.unique(
                np.append(full_contexts, ngrams[is_prediction_target(ngrams)] >> 8)
            )
        contexts = np.unique(
            np.concatenate([suffix(full_contexts, length) for length in range(order)])
        )
        block_ids = pa.repeat(block["block"][0], len(contexts))
        langs = pa.repeat(lang, len(contexts))
        context_tables.append(
            pa.table({"block": block_ids, "lang": langs, "context": contexts})
        )
    return pa.concat_tables(context_tables)


def _score_block(
    block: pa.Table,
    context_counts: pa.Table,
    discounts: Mapping[str, Discounts],
    order: int,
) -> pa.Table:
    scores = []
    for lang, rows in _group_by_language(block):
        model = InterpolatedModel(
            context_counts.filter(pc.equal(context_counts["lang"], lang)),
            discounts.get(lang, {}),
            order,
        )
        symbols, offsets = get_data_and_offsets(rows["symbols"].combine_chunks())
        scaled_log_likelihoods = np.zeros(len(rows))
        for start, ngrams in iter_ngram_windows(symbols, order):
            codes, unique_ngrams = pd.factorize(ngrams)
            scaled_log_probs = np.round(
                np.log(model(unique_ngrams)) / _LOG_UNIT
            ) * is_prediction_target(unique_ngrams)
            prefix_sums = np.append(0, np.cumsum(scaled_log_probs[codes]))
            scaled_log_likelihoods += np.diff(
                prefix_sums[np.clip(offsets - start, 0, len(ngrams))]
            )
        result = rows.select(["doc_id", "text_hash", "lang"])
        result = result.append_column(
            "family_keys", [[family_keys(text.as_py()) for text in rows["symbols"]]]
        )
        result = result.append_column(
            "n_symbols", [np.maximum(0, np.diff(offsets) - (order - 1))]
        )
        scores.append(
            result.append_column("log_likelihood", [scaled_log_likelihoods * _LOG_UNIT])
        )
    return pa.concat_tables(scores)


def _group_by_language(rows: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    for lang in rows["lang"].unique().to_pylist():
        yield lang, rows.filter(pc.equal(rows["lang"], lang))
