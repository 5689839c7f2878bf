"""Perplexity-based quality filtering using a language model trained on trusted text.

Typical perplexity varies by language, so thresholds are derived from per-language quantiles. A plain quantile
cutoff would reject a fixed fraction of even a clean corpus, so the thresholds are widened by a tolerance factor and
only outliers with unusually high or low perplexity are rejected. The upper threshold is based on the median, which
is robust as long as low-quality text accounts for less than half of a language's observations. A single address or
key can dominate a short text's score, so each text also gets a fixed allowance of negative log-likelihood.

Near-duplicates of one text can outnumber the rest of a language, so each near-duplicate cluster (family) counts
once in the quantiles. Families large enough for the model to have memorized are exempt from the lower threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscut.llm.frames import exclude_documents
from crosscut.llm.kneser_ney import KneserNey
from crosscut.operators.joins import broadcast_if_small, lookup_join
from crosscut.sources.tables import stage_table

QUANTILES = (0.1, 0.5)
TOLERANCE = 2.0
SLACK_NATS = 100.0
DOMINANT_SHARE = 0.01


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` with at least one high-quality label and no low-quality or toxic label.

    ``labels`` has columns ``(doc_id, quality, toxic)``.
    """
    trusted_ids = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
        .filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return lookup_join(
        rows, broadcast_if_small(trusted_ids), "doc_id", "left_semi"
    ).select("row.*")


def evaluate_quality(
    docs: DataFrame,
    model: KneserNey,
    quantiles: tuple[float, float] = QUANTILES,
    tolerance: float = TOLERANCE,
    slack_nats: float = SLACK_NATS,
) -> DataFrame:
    """Return ``(doc_id, lang, perplexity, min_perplexity, max_perplexity, kept, text_hash)`` for each input row.

    The lower threshold is the lower quantile divided by ``tolerance``. The upper threshold is the upper quantile
    multiplied by ``tolerance * exp(slack_nats / n_symbols)``. Both are inclusive, so ties are kept together.
    Quantiles are exact to three decimals and use the minimum perplexity of each near-duplicate family in the
    language. Duplicate texts and rows get the same result and do not affect the quantiles. A multi-row family that
    exceeds ``DOMINANT_SHARE`` of its language has no lower threshold and is left to deduplication.

    Null or blank texts have null perplexity and are rejected. A null ``lang`` is treated as ``""``. If a language
    has no trusted text, all its texts get the same score and are kept. Other columns are ignored, and empty input
    produces empty output.
    """
    scores = with_families(model.perplexities(docs)).withColumn(
        "rounded", F.round("perplexity", 3)
    )
    in_dominant_family = F.array_contains("dominant_families", F.col("family"))
    within_limits = F.ifnull(
        F.col("rounded").between(F.col("min_perplexity"), F.col("max_perplexity")),
        F.lit(False),
    )
    return (
        lookup_join(
            scores,
            broadcast_if_small(
                _compute_perplexity_limits(scores, quantiles, tolerance)
            ),
            "lang",
        )
        .withColumn(
            "min_perplexity",
            F.when(in_dominant_family, 1.0).otherwise(F.col("min_perplexity")),
        )
        .withColumn(
            "max_perplexity",
            F.col("max_perplexity")
            * F.exp(F.try_divide(F.lit(slack_nats), "n_symbols")),
        )
        .select(
            "doc_id",
            "lang",
            "perplexity",
            "min_perplexity",
            "max_perplexity",
            within_limits.alias("kept"),
            "text_hash",
        )
    )


def filter_by_perplexity(docs: DataFrame, model: KneserNey, **kwargs) -> DataFrame:
    """Return the rows kept by ``evaluate_quality``, with all input columns. ``kwargs`` are forwarded to it."""
    return exclude_documents(
        docs, evaluate_quality(docs, model, **kwargs).filter("NOT kept")
    )


def with_families(scores: DataFrame) -> DataFrame:
    """Replace ``family_keys`` with ``family``, the key shared by the most distinct texts in the language.

    Edits change some of a text's keys, so always picking the same one would split near-duplicates across families.
    """
    keys = scores.select("lang", "text_hash", "family_keys").distinct()
    keys = keys.select("lang", "text_hash", F.explode("family_keys").alias("family"))
    shared_keys = (
        keys.groupBy("lang", "family")
        .agg(F.count("*").alias("texts"))
        .filter("texts > 1")
    )
    family_assignments = (
        lookup_join(keys, shared_keys, ["lang", "family"])
        .groupBy("lang", "text_hash")
        .agg(F.max_by("family", F.struct("texts", "family")).alias("family"))
    )
    family = F.coalesce("family", F.col("family_keys")[0])
    scores_with_family = lookup_join(
        scores, family_assignments, ["lang", "text_hash"], "left"
    ).withColumn("family", family)
    return stage_table(scores_with_family.drop("family_keys"), "families")


def _compute_perplexity_limits(
    scores: DataFrame, quantiles: tuple[float, float], tolerance: float
) -> DataFrame:
    """Compute ``min_perplexity``, ``max_perplexity`` and ``dominant_families`` for each ``lang``.

    Each language has fewer than ``1 / DOMINANT_SHARE`` dominant families.
    """
    family_stats = scores.groupBy("lang", "family").agg(
        F.min("rounded").alias("rounded"), F.count("*").alias("members")
    )
    lang_stats = family_stats.groupBy("lang").agg(
        F.percentile("rounded", list(quantiles)).alias("quantiles"),
        F.sum("members").alias("total"),
    )
    dominant_families = (
        lookup_join(family_stats.filter("members > 1"), lang_stats, "lang")
        .filter(F.col("members") > DOMINANT_SHARE * F.col("total"))
        .groupBy("lang")
        .agg(F.collect_list("family").alias("dominant_families"))
    )
    return lang_stats.join(dominant_families, "lang", "left").select(
        "lang",
        (F.col("quantiles")[0] / tolerance).alias("min_perplexity"),
        (F.col("quantiles")[1] * tolerance).alias("max_perplexity"),
        "dominant_families",
    )
