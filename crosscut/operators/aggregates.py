"""Aggregations that use map-side partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from crosscut.functions.numbers import is_known


def max_valid(measure_col: str) -> Column:
    """Return the maximum value, ignoring nulls and NaNs."""
    return F.max(F.when(is_known(measure_col), F.col(measure_col)))


def argmax_valid(value_col: str, measure_col: str) -> Column:
    """Return ``value_col`` from the row with the ``max_valid`` measure. Ties go to the smallest value, nulls last."""
    sort_key = F.struct(
        -F.col(measure_col), F.isnull(value_col), F.col(value_col).alias("holder")
    )
    return F.min(F.when(is_known(measure_col), sort_key))["holder"]


def longest(text_col: str) -> Column:
    """Return the longest non-null string. Ties go to the lexicographically smallest."""
    return F.min(
        F.when(
            F.isnotnull(text_col),
            F.struct(-F.length(text_col), F.col(text_col).alias("text")),
        )
    )["text"]


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``order_cols`` values for each key. Nulls sort lowest."""
    other_cols = [column for column in df.columns if column not in (*keys, *order_cols)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("_row")
    )
    return max_rows.select(*keys, "_row.*").select(df.columns)


def concat_sorted_by_key(
    df: DataFrame, keys: list[str], text_col: str, separator: str = ","
) -> DataFrame:
    """Concatenate each group's non-null strings in ascending order, keeping duplicates.

    Returns ``(*keys, joined, entries)``. Duplicates are counted first, so each group shuffles only one row per
    distinct string.
    """
    value_counts = (
        df.filter(F.isnotnull(text_col))
        .groupBy(*keys, F.col(text_col).alias("_text"))
        .count()
    )
    runs = F.transform(
        F.sort_array(F.collect_list(F.struct("_text", "count"))),
        lambda run: F.concat(
            run["_text"],
            F.repeat(
                F.concat(F.lit(separator), run["_text"]), (run["count"] - 1).cast("int")
            ),
        ),
    )
    return value_counts.groupBy(*keys).agg(
        F.array_join(runs, separator).alias("joined"), F.sum("count").alias("entries")
    )


def _build_count_expressions(conditions: Mapping[str, Column]) -> list[Column]:
    first_match = F.coalesce(
        *(
            F.when(condition, index)
            for index, condition in enumerate(conditions.values())
        )
    )
    return [F.count_if(first_match == index) for index in range(len(conditions))]


def count_by_condition(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return ``(counter, count)`` for each named condition in one scan. Rows count toward their first match only.

    The counts are part of the task output, so task retries never double-count.
    """
    counts = F.map_from_arrays(
        F.lit(list(conditions)), F.array(*_build_count_expressions(conditions))
    )
    return df.agg(counts.alias("counts")).select(
        F.explode("counts").alias("counter", "count")
    )


def observe_condition_counts(
    df: DataFrame, conditions: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Return the rows unchanged, plus an ``Observation`` that collects the ``count_by_condition`` counts on write."""
    observation = Observation()
    counters = (
        counter.alias(name)
        for name, counter in zip(conditions, _build_count_expressions(conditions))
    )
    return df.observe(observation, *counters), observation
