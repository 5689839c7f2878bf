"""Discovery of composite (n-ary) inclusion dependencies and minimal keys.

Candidates are DataFrames throughout. Rows are parsed once, pruned to the relevant columns, deduplicated and
staged; ``lattice.search_lattice`` then scans them once per arity.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosscut.operators.inclusion.lattice import (
    search_lattice,
    filter_supersets,
    find_maximal_passing_sets,
    find_minimal_failing_sets,
)
from crosscut.operators.inclusion.table_set import TableSet
from crosscut.operators.inclusion.unary import find_exact_inclusions
from crosscut.operators.joins import (
    broadcast_if_small,
    lookup_join,
    measure_for_broadcast,
)
from crosscut.operators.partitioning import (
    compute_partition_count,
    get_shuffle_partition_count,
    ensure_min_parallelism,
)
from crosscut.sources.tables import stage_table, stage_table_with_count
from crosscut.storage import materialize

_HASHES_PER_TASK = 1_000_000


def find_composite_inclusions(tables: TableSet) -> DataFrame:
    """Return ``(dep_table, dep_positions, ref_table, ref_positions, arity)`` for the maximal composite inclusions.

    A candidate match pairs columns of one table with columns of another. It is valid if the dependent columns have
    at least one null-free tuple, every such tuple occurs in the referenced table, and all subsets of the match are
    also valid.
    """
    unary_inclusions = tables.describe(
        tables.describe(find_exact_inclusions(tables), "dep_id", "dep"), "ref_id", "ref"
    )
    column_pairs = stage_table(
        unary_inclusions.filter("dep.first_id != ref.first_id").selectExpr(
            "struct(dep.first_id AS dep, ref.first_id AS ref) AS scope",
            "struct(ref.position AS ref, dep.position AS dep) AS item",
        ),
        "column-pairs",
    )
    used_columns = column_pairs.selectExpr(
        "stack(2, scope.dep, item.dep, scope.ref, item.ref) AS (first_id, position)"
    )
    matches = find_maximal_passing_sets(
        search_lattice(
            column_pairs, partial(_test_matches, _distinct_rows(tables, used_columns))
        )
    ).selectExpr(
        "scope.dep AS dep_id",
        "scope.ref AS ref_id",
        "sort_array(transform(items, pair -> struct(pair.dep AS dep, pair.ref AS ref))) AS pairs",
    )
    inclusions = tables.locate(matches).selectExpr(
        "dep_table",
        "pairs.dep AS dep_positions",
        "ref_table",
        "pairs.ref AS ref_positions",
        "size(pairs) AS arity",
    )
    return inclusions.orderBy(inclusions.columns)


def find_minimal_keys(tables: TableSet) -> DataFrame:
    """Return ``(table, positions, distinct_rows)`` for each minimal key.

    A key is a set of non-null columns that uniquely identifies each distinct row.
    """
    rows = stage_table(_distinct_rows(tables, tables.columns), "spread-rows")
    row_counts = broadcast_if_small(
        rows.groupBy(F.col("first_id").alias("scope")).agg(
            F.count("*").alias("distinct_rows")
        )
    )
    non_null_columns = materialize(
        rows.selectExpr("first_id AS scope", "posexplode(fields) AS (index, value)")
        .groupBy("scope", (F.col("index") + 1).alias("item"), "value")
        .count()
        .groupBy("scope", "item")
        .agg(
            F.bool_and(F.isnotnull("value")).alias("is_filled"),
            (F.max("count") > 1).alias("repeats"),
        )
        .filter("is_filled")
    )

    # A sample of this size usually exposes duplicates. Only column sets that are unique in it need a full scan.
    is_sampled = F.pmod(F.xxhash64("fields"), "distinct_rows") < 8 * F.sqrt(
        "distinct_rows"
    )
    sample = materialize(
        lookup_join(
            rows, row_counts.toDF("first_id", "distinct_rows"), "first_id"
        ).filter(is_sampled)
    )

    full_scan_results: list[DataFrame] = []

    def check_candidates_for_duplicates(candidates: DataFrame) -> DataFrame:
        resolved = _check_duplicates(sample, candidates).filter("passes")
        if full_scan_results:
            # Any superset of a key is also unique.
            superkeys = filter_supersets(
                candidates,
                reduce(DataFrame.union, full_scan_results).filter("NOT passes"),
            )
            resolved = resolved.union(superkeys.withColumn("passes", F.lit(False)))
        resolved = stage_table(resolved, "settled-sets")
        unresolved = candidates.join(resolved, ["scope", "items"], "left_anti")
        full_scan_results.append(
            _check_duplicates_by_hash(rows, unresolved.join(row_counts, "scope"))
        )
        return resolved.union(full_scan_results[-1])

    composite_keys = find_minimal_failing_sets(
        search_lattice(
            non_null_columns.filter("repeats").select("scope", "item"),
            check_candidates_for_duplicates,
        )
    )
    keys = composite_keys.union(
        non_null_columns.filter("NOT repeats").select("scope", F.array("item"))
    ).join(row_counts, "scope")
    return tables.describe(keys, "scope", "first").selectExpr(
        "first.table", "items AS positions", "distinct_rows"
    )


def _distinct_rows(tables: TableSet, columns: DataFrame) -> DataFrame:
    """Return distinct ``(first_id, fields)`` rows for the ``(first_id, position)`` pairs in ``columns``.

    Empty fields and fields in other columns are set to null.
    """
    selected_positions = broadcast_if_small(
        columns.groupBy("first_id").agg(F.collect_set("position").alias("wanted"))
    )
    field_expr = "IF(array_contains(wanted, position), nullif(get(fields, position - 1), ''), NULL)"
    rows = lookup_join(tables.rows, selected_positions, "first_id").selectExpr(
        "first_id", f"transform(sequence(1, width), position -> {field_expr}) AS fields"
    )
    return ensure_min_parallelism(stage_table(rows.distinct(), "distinct-rows"))


def _project(rows: DataFrame, column_sets: DataFrame) -> DataFrame:
    """Return ``(first_id, positions, values)`` for each row and each ``(first_id, positions)`` of its table."""
    joined = lookup_join(rows, broadcast_if_small(column_sets.distinct()), "first_id")
    return joined.select(
        "first_id", "positions", _values_at_positions().alias("values")
    )


def _values_at_positions() -> Column:
    return F.transform("positions", lambda position: F.element_at("fields", position))


def _values_hash() -> Column:
    return F.xxhash64(_values_at_positions())


def _check_duplicates(rows: DataFrame, column_sets: DataFrame) -> DataFrame:
    """Check each column set for duplicate tuples in ``rows``; ``passes`` is true if it has any."""
    return _flag_duplicate_tuples(
        _project(rows, column_sets.toDF("first_id", "positions"))
    )


def _flag_duplicate_tuples(tuples: DataFrame) -> DataFrame:
    counts = tuples.groupBy("first_id", "positions", "values").count()
    return (
        counts.groupBy("first_id", "positions")
        .agg(F.max("count") > 1)
        .toDF("scope", "items", "passes")
    )


def _check_duplicates_by_hash(rows: DataFrame, column_sets: DataFrame) -> DataFrame:
    """Check nearly unique ``(scope, items, distinct_rows)`` column sets for duplicates, shuffling only hashes.

    Distinct hashes imply distinct tuples. Duplicate hashes are verified by comparing the values for the smallest
    one. If that turns out to be a hash collision, the column set falls back to ``_check_duplicates``.
    """
    indexed_sets = column_sets.toDF(
        "first_id", "positions", "distinct_rows"
    ).withColumn("set_no", F.monotonically_increasing_id())
    indexed_sets, metrics = measure_for_broadcast(
        indexed_sets, tuples=F.sum("distinct_rows")
    )
    assumed_unique = indexed_sets.selectExpr(
        "first_id AS scope", "positions AS items", "false AS passes"
    )
    if not metrics["tuples"]:
        return assumed_unique
    duplicate_hashes = (
        lookup_join(rows, indexed_sets, "first_id")
        .select("set_no", _values_hash().alias("hash"))
        .repartition(
            max(
                get_shuffle_partition_count(rows.sparkSession),
                compute_partition_count(metrics["tuples"], _HASHES_PER_TASK),
            ),
            "hash",
        )
        .groupBy("set_no", "hash")
        .count()
        .filter("count > 1")
        .groupBy("set_no")
        .agg(F.min("hash").alias("hash"))
    )
    candidates, metrics = measure_for_broadcast(
        duplicate_hashes.join(indexed_sets, "set_no"), count=F.count("*")
    )
    if not metrics["count"]:
        return assumed_unique
    matching_rows = lookup_join(rows, candidates, "first_id").filter(
        _values_hash() == F.col("hash")
    )
    results, confirmed_count = stage_table_with_count(
        _flag_duplicate_tuples(
            matching_rows.withColumn("values", _values_at_positions())
        ).filter("passes"),
        "no-keys",
    )
    if confirmed_count < metrics["count"]:
        candidate_sets = candidates.selectExpr(
            "first_id AS scope", "positions AS items"
        )
        unconfirmed_sets = candidate_sets.join(results, ["scope", "items"], "left_anti")
        results = results.union(
            stage_table(_check_duplicates(rows, unconfirmed_sets), "compared-sets")
        )
    return (
        results.union(assumed_unique)
        .groupBy("scope", "items")
        .agg(F.bool_or("passes").alias("passes"))
    )


def _test_matches(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Validate candidate matches and return ``(scope, items, passes)``.

    All subsets of a match hold if and only if the non-null part of every dependent tuple occurs in the referenced
    table. Both tables are projected in their own column order; only the distinct dependent tuples are permuted.
    Matches that use a column twice are omitted from the result.
    """
    matches = matches.filter(
        _has_distinct_elements("items.dep") & _has_distinct_elements("items.ref")
    ).select(
        "*",
        F.col("scope.dep").alias("first_id"),
        F.sort_array("items.dep").alias("positions"),
    )
    dep_tuples = _project(rows, matches.select("first_id", "positions")).distinct()
    cell_expr = "struct(pair.ref AS position, element_at(values, int(array_position(positions, pair.dep))) AS value)"
    probe_tuples = stage_table(
        lookup_join(dep_tuples, matches, ["first_id", "positions"])
        .withColumn(
            "cells",
            F.expr(
                f"filter(transform(items, pair -> {cell_expr}), cell -> cell.value IS NOT NULL)"
            ),
        )
        .selectExpr(
            "scope",
            "items",
            "scope.ref AS first_id",
            "cells.position AS positions",
            "cells.value AS values",
        ),
        "sought-tuples",
    ).filter("size(positions) > 1")
    ref_tuples = (
        _project(rows, probe_tuples.select("first_id", "positions"))
        .distinct()
        .withColumn("found", F.lit(True))
    )
    return (
        lookup_join(
            probe_tuples, ref_tuples, ["first_id", "positions", "values"], "left"
        )
        .groupBy("scope", "items")
        .agg(
            F.expr(
                "count(found) = count(*) AND max(size(positions)) = size(items) AS passes"
            )
        )
    )


def _has_distinct_elements(array_column: str) -> Column:
    return F.size(F.array_distinct(array_column)) == F.size(array_column)
