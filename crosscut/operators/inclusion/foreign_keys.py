"""Foreign key inference from inclusion dependencies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosscut.operators.inclusion.signatures import Signatures, compute_overlaps
from crosscut.operators.inclusion.table_set import TableSet
from crosscut.operators.inclusion.unary import count_signatures
from crosscut.storage import materialize

NUM_QUANTILES = 32

# Generic tokens that mark a column as a key without identifying what it references.
_KEY_WORDS = ["id", "key", "fk", "pk", "no", "nr", "ref"]

# Weights for matching only the referenced column name or containing a key token. A table name match has weight 1.
_COLUMN_NAME_WEIGHT = 0.75
_KEY_WORD_WEIGHT = 0.3


def rank_referenced_keys(tables: TableSet) -> DataFrame:
    """Return ``(dep_id, ref_id, coverage, target_rank)`` for dependencies that reference a unique, non-null column.

    ``coverage`` is the fraction of the key's values found in the dependent column. Higher coverage makes a
    foreign key more likely.
    """
    inclusions = materialize(
        compute_overlaps(count_signatures(tables)).filter("shared_values = dep_values")
    )
    row_counts = tables.rows.groupBy("first_id", "width").count()
    row_counts_by_column = row_counts.selectExpr(
        "explode(sequence(first_id, first_id + width - 1))", "count"
    )
    keys = (
        inclusions.filter("dep_id = ref_id")
        .selectExpr("ref_id", "dep_values AS ref_values")
        .intersect(row_counts_by_column)
    )
    return (
        inclusions.filter("dep_id != ref_id")
        .join(keys, "ref_id")
        .selectExpr("dep_id", "ref_id", "dep_values / ref_values AS coverage")
        .withColumn(
            "target_rank",
            F.rank().over(Window.partitionBy("dep_id").orderBy(F.desc("coverage"))),
        )
    )


def select_foreign_keys(
    tables: TableSet,
    min_containment: float = 0.9,
    min_uniqueness: float = 0.9,
    min_score: float = 0.5,
) -> DataFrame:
    """Score foreign key candidates and flag the best one for each dependent column as ``is_foreign_key``.

    To tolerate dirty exports, only ``min_containment`` of the non-null dependent rows must match, and the referenced
    column needs only ``min_uniqueness`` distinct values per row. The score is the mean of two signals from 0 to 1:

    * ``name_score``: how much of the dependent column's name occurs in the referenced column and table names.
      A generic key name, such as ``parent_id``, gets a small score.
    * ``spread_score``: one minus the Kolmogorov-Smirnov distance between the two value distributions. A foreign key
      is distributed like a sample of the referenced key; a quantity or line number clusters at the low end.

    A unique column may be included in another sequential id by chance, so its name must match the referenced
    table. If two columns reference each other, only the better direction is flagged.
    """
    value_counts = materialize(tables.value_counts())
    statistics = materialize(
        tables.describe(_column_statistics(value_counts), "column_id", "column")
    )
    dep_stats = statistics.select(
        F.col("column_id").alias("dep_id"), F.struct("*").alias("dep")
    )
    ref_stats = statistics.select(
        F.col("column_id").alias("ref_id"), F.struct("*").alias("ref")
    )
    scored_candidates = (
        _count_matched_rows(value_counts, tables.column_count)
        .join(dep_stats, "dep_id")
        .join(ref_stats.filter(F.col("ref.uniqueness") >= min_uniqueness), "ref_id")
        .withColumn("containment", F.col("resolved") / F.col("dep.value_count"))
        .filter(
            (F.col("containment") >= min_containment)
            & (F.col("dep_id") != F.col("ref_id"))
        )
        .withColumns(
            {
                "name_score": _name_score(min_uniqueness),
                "spread_score": _distribution_score(),
            }
        )
        .withColumn("score", (F.col("name_score") + F.col("spread_score")) / 2)
    )
    sort_order = [F.desc("score"), F.desc("containment"), "ref_id"]
    is_best_target = (
        F.row_number().over(Window.partitionBy("dep_id").orderBy(*sort_order)) == 1
    )
    pair_window = Window.partitionBy(
        F.least("dep_id", "ref_id"), F.greatest("dep_id", "ref_id")
    )
    is_best_direction = F.row_number().over(pair_window.orderBy(*sort_order)) == 1
    is_foreign_key = (F.col("score") > min_score) & is_best_target & is_best_direction
    return scored_candidates.select(
        "dep_id",
        "ref_id",
        "containment",
        "name_score",
        "spread_score",
        "score",
        is_foreign_key.alias("is_foreign_key"),
    )


def _count_matched_rows(value_counts: DataFrame, column_count: int) -> DataFrame:
    """Return ``(dep_id, ref_id, resolved)``, counting dependent rows whose value occurs in the referenced column."""
    signatures = Signatures(column_count)
    return (
        signatures.attach(value_counts.dropna())
        .groupBy(F.col("column_id").alias("dep_id"), "signature")
        .agg(F.sum("count").alias("count"))
        .withColumn("ref_id", F.explode(signatures.members()))
        .groupBy("dep_id", "ref_id")
        .agg(F.sum("count").alias("resolved"))
    )


def _column_statistics(value_counts: DataFrame) -> DataFrame:
    # Order values by the last number they contain, falling back to their hash if there is none.
    ordinal_expr = "ifnull(try_cast(regexp_extract(value, '([0-9]{1,18})[^0-9]*$') AS double), xxhash64(value))"
    probabilities = [(index + 0.5) / NUM_QUANTILES for index in range(NUM_QUANTILES)]
    return value_counts.groupBy("column_id").agg(
        F.expr("sum(count) FILTER (WHERE value IS NOT NULL) AS value_count"),
        F.expr("count(value) / sum(count) AS uniqueness"),
        F.percentile_approx(
            F.when(F.isnotnull("value"), F.expr(ordinal_expr)), probabilities, 1_000
        ).alias("quantiles"),
    )


def _tokenize_name(name: Column) -> Column:
    delimited_name = F.regexp_replace(
        F.ifnull(name, F.lit("")), r"(?<=\p{Ll})(?=\p{Lu})|(?<=\p{L}{3})(?=key\b)", " "
    )
    tokens = F.split(F.lower(delimited_name), r"[^\p{L}\p{N}]+")
    return F.filter(tokens, lambda token: F.length(token) > 1)


def _name_score(min_uniqueness: float) -> Column:
    all_tokens = _tokenize_name(F.col("dep.column.name"))
    tokens = F.array_except(all_tokens, F.lit(_KEY_WORDS))

    def token_match_ratio(name_column: str) -> Column:
        matched_tokens = F.filter(
            tokens, lambda token: F.lower(name_column).contains(token)
        )
        return F.size(matched_tokens) / F.greatest(F.size(tokens), F.lit(1))

    table_score = token_match_ratio("ref.column.table")
    column_score = token_match_ratio("ref.column.name")
    has_key_token = F.arrays_overlap(all_tokens, F.lit(_KEY_WORDS)).cast("double")
    return F.when(F.col("dep.uniqueness") >= min_uniqueness, table_score).otherwise(
        F.greatest(
            F.least(table_score + _COLUMN_NAME_WEIGHT * column_score, F.lit(1.0)),
            _KEY_WORD_WEIGHT * has_key_token,
        )
    )


def _distribution_score() -> Column:
    def cumulative_count_expr(side: str) -> str:
        return f"size(filter({side}.quantiles, quantile -> quantile <= point))"

    distances_expr = f"transform(dep.quantiles || ref.quantiles, point -> abs({cumulative_count_expr('dep')} - {cumulative_count_expr('ref')}))"
    return F.expr(f"1 - array_max({distances_expr}) / {NUM_QUANTILES}")
