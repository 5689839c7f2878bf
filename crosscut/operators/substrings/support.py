"""Longest common substrings by minimum support, the number of distinct ids that must share a substring."""

from bisect import bisect_left
from collections.abc import Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscut.functions.numbers import numeric_array_literal
from crosscut.functions.text import fingerprint
from crosscut.operators.substrings.blocks import MATCH, SEED, Block
from crosscut.operators.substrings.corpus import (
    DEFAULT_SIZES,
    Corpus,
    TaskSizes,
    first_copies,
)
from crosscut.operators.substrings.search import Search, pile_up
from crosscut.operators.substrings.suffixes import SuffixCutter

# The first pass may miss substrings of up to this many bytes; the fallback pass uses keys of this size.
_SHORT_BYTES = 16


def find_longest_by_support(
    texts: DataFrame, supports: Sequence[int], sizes: TaskSizes = DEFAULT_SIZES
) -> DataFrame:
    """Return the longest common substring for each support threshold as ``(min_support, shared_text, match_length)``.

    Values in ``supports`` that exceed the number of distinct ids are omitted.
    """
    supports = sorted(set(supports))
    if supports[0] < 2:
        raise ValueError("A shared substring has a support of at least 2")
    hashed_texts = texts.select("id", "text", fingerprint("text").alias("digest"))
    capped_copies = first_copies(hashed_texts, supports[-1]).select("id", "text")
    corpus = Corpus.of(capped_copies, F.col("id"), sizes)
    search = Search(corpus, reach=supports[-1])
    find_matches = partial(_find_deepest_runs, supports=supports)
    num_ids = corpus.texts.agg(F.count_distinct("id")).first()[0]

    matches, all_seeds = search.first_pass(
        find_matches, SuffixCutter(shared_bytes=_SHORT_BYTES + 1)
    )
    resolved = (
        matches.filter(F.col("depth") >= _SHORT_BYTES)
        .agg(F.collect_set("min_support"))
        .first()[0]
    )
    if unresolved := [
        support
        for support in supports
        if support <= num_ids and support not in resolved
    ]:
        find_short_matches = partial(_find_deepest_runs, supports=unresolved)
        short_matches = Search(corpus, reach=unresolved[-1]).short_pass(
            find_short_matches, SuffixCutter(_SHORT_BYTES)
        )
        matches = matches.filter(~F.col("min_support").isin(unresolved)).unionByName(
            short_matches
        )
    seeds = all_seeds
    while seeds.size and (step := search.next_step(seeds)):
        # Each longest match is now within one step of a known depth, so resume all seeds from those few depths.
        max_depths = (
            search.later_pass(seeds, step, find_matches)
            .groupBy("min_support")
            .agg(F.max("depth").alias("depth"))
        )
        depths = max_depths.agg(F.collect_set("depth")).scalar()
        resumed_seeds = (
            all_seeds.rows.withColumn("known", F.explode(depths))
            .withColumns(
                {
                    "depth": F.col("known"),
                    "rest": F.expr(f"least(depth + rest - known, {step})"),
                }
            )
            .filter("rest >= 0")
        )
        seeds = pile_up(resumed_seeds)[SEED]
    if seeds.size:
        matches = matches.unionByName(search.later_pass(seeds, None, find_matches))

    best_matches = (
        matches.groupBy("min_support")
        .agg(F.max(F.struct("depth", "text_no", "start")).alias("match"))
        .select("min_support", "match.*")
    )
    substrings = corpus.texts.join(F.broadcast(best_matches), "text_no").selectExpr(
        "min_support",
        "substring(text, start + 1, depth) AS shared_text",
        "depth AS match_length",
    )
    thresholds = texts.sparkSession.range(1).select(
        F.explode(numeric_array_literal(supports, "int")).alias("min_support")
    )
    result = thresholds.filter(F.col("min_support") <= num_ids).join(
        substrings, "min_support", "left"
    )
    return result.fillna({"shared_text": "", "match_length": 0})


def _find_deepest_runs(block: Block, supports: Sequence[int]) -> pa.Table:
    """For each support, return a MATCH for the longest prefix shared by suffixes from at least that many ids."""
    id_codes = (
        block.suffixes["holder"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    sort_order = np.sort(id_codes.astype(np.int64) << 32 | block.index) & 0xFFFFFFFF
    prev_occurrence = np.full(len(id_codes), -1)
    prev_occurrence[sort_order[1:]] = np.where(
        np.diff(id_codes[sort_order]) == 0, sort_order[:-1], -1
    )
    depths = np.unique(block.with_next[block.with_next > 0])

    @cache
    def find_max_support_run(depth: int) -> tuple[int, int]:
        """Return the distinct id count and start row of the run with the most distinct ids at this depth."""
        run_start = np.maximum.accumulate(
            np.where(np.r_[True, block.with_next < depth], block.index, 0)
        )
        id_counts = np.bincount(run_start[prev_occurrence < run_start])
        return id_counts.max(), id_counts.argmax()

    results = []
    for support in supports:
        if cutoff := bisect_left(
            depths,
            True,
            key=lambda depth, required=support: find_max_support_run(depth)[0]
            < required,
        ):
            depth = depths[cutoff - 1]
            results.append((find_max_support_run(depth)[1], depth, support))
    row_indices, depth, support = np.array(results, np.int64).reshape(-1, 3).T
    return block.findings(MATCH, row_indices, depth, min_support=support)
