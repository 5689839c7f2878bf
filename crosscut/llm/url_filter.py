"""Rule-based URL filtering that falls back to the likelihood ratio of two character-level language models.

URLs labelled by the rules train two Markov models, one for allowed and one for blocked URLs. Both interpolate
contexts up to a maximum length with Witten-Bell smoothing and ignore contexts below a minimum count, so the
effective order varies by character. A URL's score is its log-likelihood ratio per character, which is
calibrated to a probability on held-out URLs.

Everything is implemented with DataFrame expressions. Each distinct URL is scored once, and counts are partially
aggregated before the shuffle, so a host that dominates the crawl does not become a hot key.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosscut.llm.frames import text_or_empty
from crosscut.operators.joins import broadcast_if_small, lookup_join
from crosscut.operators.partitioning import ensure_min_parallelism
from crosscut.sources.tables import stage_table

ORDER = 5
MIN_CONTEXT_COUNT = 5
CALIBRATION_FOLDS = 5

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
# Base probability of any character when no context statistics are available.
_UNIFORM_PROBABILITY = 1 / 256
_MIN_VARIANCE = 1e-4
_CLASSES = ("allow", "block")


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], order: int = ORDER, threshold: float = 0.5
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``block_probability``.

    The longest matching rule applies, with ties broken by rule order. Unmatched URLs are blocked if their
    ``block_probability`` exceeds ``threshold``. A null URL is scored as an empty string, and a URL without ``://``
    has an empty host and path. Training needs both classes, so unless the rules allow at least one URL and block
    at least one, all unmatched URLs are allowed. All rows are preserved, but URLs are deduplicated for training.
    Existing columns with the same names as the added ones are overwritten.
    """
    rows = pages.select(F.struct("*").alias("row"), text_or_empty("url").alias("url"))
    urls = ensure_min_parallelism(
        stage_table(apply_rules(rows.select("url").distinct(), rules), "urls")
    )
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0
    counts = count_ngrams(
        urls.filter(F.col("verdict").isNotNull() & ~is_held_out), order
    )
    scored = stage_table(score_urls(urls, counts, order), "url-scores")
    probability = _calibrate(scored.filter("verdict IS NOT NULL"), is_held_out)
    prediction = F.when(probability > threshold, "block").otherwise("allow")
    classified = scored.withColumns(
        {"verdict": F.ifnull("verdict", prediction), "block_probability": probability}
    )
    row = F.col("row")
    for name in ("host", "path", "rule", "verdict", "score", "block_probability"):
        row = row.withField(name, F.col(name))
    return lookup_join(rows, classified, "url").select(row.alias("row")).select("row.*")


def apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host`` and ``path``, plus the matching ``rule`` and its ``verdict`` (both null if no rule matches)."""
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = urls.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.lit([rule.name, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    longest_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


def count_ngrams(labelled: DataFrame, order: int = ORDER) -> DataFrame:
    """Count n-grams of 1 to ``order`` characters in ``(url, verdict)`` rows, returning ``(gram, allow, block)``."""
    by_ngram = labelled.select("verdict", _grams(order)).groupBy("gram")
    counts = by_ngram.agg(
        *(F.count_if(F.col("verdict") == label).alias(label) for label in _CLASSES)
    )
    by_suffix = counts.select(
        _explode_suffixes(order).alias("gram"), *_CLASSES
    ).groupBy("gram")
    return stage_table(
        by_suffix.agg(*(F.sum(label).alias(label) for label in _CLASSES)), "url-grams"
    )


def score_urls(
    urls: DataFrame,
    counts: DataFrame,
    order: int = ORDER,
    min_context_count: int = MIN_CONTEXT_COUNT,
) -> DataFrame:
    """Add ``score``, the block-to-allow log-likelihood ratio in nats per character. ``urls`` must be distinct."""
    keyed = urls.withColumn("url_key", F.unhex(F.md5("url")))
    occurrences = keyed.select("url_key", _grams(order))
    ratios = _compute_log_ratios(
        occurrences.select("gram").distinct(), counts, order, min_context_count
    )
    by_url = lookup_join(occurrences, broadcast_if_small(ratios), "gram").groupBy(
        "url_key"
    )
    return keyed.join(
        by_url.agg(F.round(F.avg("log_ratio"), 9).alias("score")), "url_key"
    ).drop("url_key")


def _grams(order: int) -> Column:
    """Explode ``url`` into padded n-grams, one ending at each character and one at the end marker."""
    padded = F.concat(F.lit(_START * (order - 1)), "url", F.lit(_END))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order}}}))."))
    ).alias("gram")


def _explode_suffixes(order: int) -> Column:
    return F.explode(
        F.array(*(F.right("gram", F.lit(length)) for length in range(1, order + 1)))
    )


def _context(ngram_col: str) -> Column:
    return F.left(ngram_col, F.length(ngram_col) - 1).alias("context")


def _compute_log_ratios(
    ngrams: DataFrame, counts: DataFrame, order: int, min_context_count: int
) -> DataFrame:
    """Return ``(gram, log_ratio)``, the block-to-allow log-probability ratio of each n-gram's last character."""
    contexts = counts.groupBy(_context("gram")).agg(
        *(F.sum(label).alias(f"{label}_total") for label in _CLASSES),
        *(F.count_if(F.col(label) > 0).alias(f"{label}_kinds") for label in _CLASSES),
    )
    levels = ngrams.select("gram", _explode_suffixes(order).alias("suffix")).select(
        "*", _context("suffix")
    )
    levels = lookup_join(
        levels, counts.withColumnRenamed("gram", "suffix"), "suffix", "left"
    )
    levels = lookup_join(levels, contexts, "context", "left").fillna(0)
    level = F.struct(F.length("suffix"), *_CLASSES, *contexts.columns[1:])

    def estimate_probability(label: str) -> Column:
        def interpolate(lower_order_prob: Column, level: Column) -> Column:
            total = level[f"{label}_total"]
            distinct_count = level[f"{label}_kinds"]
            smoothed = (level[label] + distinct_count * lower_order_prob) / (
                total + distinct_count
            )
            return F.when(total >= max(1, min_context_count), smoothed).otherwise(
                lower_order_prob
            )

        return F.aggregate("levels", F.lit(_UNIFORM_PROBABILITY), interpolate)

    ngram_levels = levels.groupBy("gram").agg(
        F.array_sort(F.collect_list(level)).alias("levels")
    )
    return ngram_levels.select(
        "gram",
        F.log(estimate_probability("block") / estimate_probability("allow")).alias(
            "log_ratio"
        ),
    )


def _calibrate(labelled: DataFrame, is_held_out: Column) -> Column:
    """Convert ``score`` to a block probability, modelling held-out scores as Gaussians with a pooled variance.

    If the held-out scores are insufficient to separate the classes, the raw score is used as the log-odds.
    """
    held_out_score = F.when(is_held_out, F.col("score"))
    moments = labelled.groupBy("verdict").agg(
        F.count("*").alias("urls"),
        F.avg(held_out_score).alias("mean"),
        F.var_pop(held_out_score).alias("variance"),
    )
    class_stats = {row.verdict: row for row in moments.collect()}
    if len(class_stats) < len(_CLASSES):
        return F.lit(0.0)
    allow, block = (class_stats[label] for label in _CLASSES)
    log_odds = F.col("score")
    if None not in (allow.mean, block.mean) and block.mean > allow.mean:
        variance = (allow.variance * allow.urls + block.variance * block.urls) / (
            allow.urls + block.urls
        )
        slope = (block.mean - allow.mean) / max(variance, _MIN_VARIANCE)
        log_odds = slope * (log_odds - (allow.mean + block.mean) / 2) + math.log(
            block.urls / allow.urls
        )
    return F.round(1 / (1 + F.exp(-log_odds)), 6)
