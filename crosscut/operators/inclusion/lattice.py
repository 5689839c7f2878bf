"""Level-wise lattice search for itemsets with a downward-closed property, one that all their subsets share.

Itemsets are extended one item at a time, a whole level per step, so a test that reads the data costs one scan per
level. Each node has a *head*, the itemset to extend, and a *tail*, the items that can still be added. Each step also
tests the union of head and tail, and prunes the node's subtree if it passes (Bayardo, *Efficiently Mining Long
Patterns from Databases*, 1998). Items are ordered by ascending support, which keeps rare items out of most tails.

Itemsets are sorted arrays in the ``items`` column, and only items with the same ``scope`` are combined.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosscut.operators.joins import lookup_join
from crosscut.sources.tables import stage_table, stage_table_with_count

_ITEMSET_COLUMNS = ["scope", "items"]


def search_lattice(
    singletons: DataFrame, evaluate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``(scope, items, passes)`` for the tested sets, including all maximal passing and minimal failing sets.

    ``singletons`` holds the ``(scope, item)`` rows that pass individually; they are not returned. ``evaluate`` adds
    a ``passes`` column to distinct ``(scope, items)`` rows.
    """
    results = [
        singletons.select(
            "scope", F.array("item").alias("items"), F.lit(True).alias("passes")
        ).limit(0)
    ]
    frontier = singletons.withColumns(
        {"head": F.slice(F.array("item"), 1, 0), "support": F.lit(0)}
    )
    while True:
        nodes, node_count = stage_table_with_count(
            _generate_child_nodes(frontier), "search-nodes"
        )
        if not node_count:
            return reduce(DataFrame.unionByName, results)
        lookahead_sets = nodes.withColumn("items", _union_with_head(F.col("tail")))
        results.append(
            stage_table(
                evaluate(
                    _generate_extensions(nodes)
                    .select(_ITEMSET_COLUMNS)
                    .union(lookahead_sets.select(_ITEMSET_COLUMNS))
                    .distinct()
                ),
                "verdicts",
            )
        )
        passing_sets = results[-1].filter("passes")
        frontier = _generate_extensions(
            lookahead_sets.join(passing_sets, _ITEMSET_COLUMNS, "left_anti")
        ).join(passing_sets, _ITEMSET_COLUMNS, "left_semi")
        level_items = passing_sets.filter(F.size("items") == len(results)).select(
            "scope", F.explode("items").alias("item")
        )
        support_counts = level_items.groupBy("scope", "item").agg(
            F.count("*").alias("support")
        )
        frontier = lookup_join(frontier, support_counts, ["scope", "item"])


def find_maximal_passing_sets(results: DataFrame) -> DataFrame:
    """Return ``(scope, items)`` for passing sets that have no passing proper superset."""
    passing_sets = results.filter("passes").select(_ITEMSET_COLUMNS).distinct()
    # Nearly all non-maximal sets are an immediate subset of another set, so an equi-join can prune them first.
    candidates = stage_table(
        passing_sets.join(
            passing_sets.select("scope", _explode_immediate_subsets().alias("items")),
            _ITEMSET_COLUMNS,
            "left_anti",
        ),
        "large-sets",
    )
    return candidates.join(
        _find_subset_pairs(candidates).selectExpr("scope", "smaller AS items"),
        _ITEMSET_COLUMNS,
        "left_anti",
    )


def find_minimal_failing_sets(results: DataFrame) -> DataFrame:
    """Return ``(scope, items)`` for failing sets that have no failing proper subset."""
    failing_sets = results.filter("NOT passes").select(_ITEMSET_COLUMNS).distinct()
    non_minimal_sets = failing_sets.withColumn(
        "part", _explode_immediate_subsets()
    ).join(failing_sets.toDF("scope", "part"), ["scope", "part"])
    candidates = stage_table(
        failing_sets.join(non_minimal_sets, _ITEMSET_COLUMNS, "left_anti"), "small-sets"
    )
    return candidates.join(
        _find_subset_pairs(candidates).selectExpr("scope", "larger AS items"),
        _ITEMSET_COLUMNS,
        "left_anti",
    )


def filter_supersets(itemsets: DataFrame, subsets: DataFrame) -> DataFrame:
    """Return ``(scope, items)`` for the ``itemsets`` that contain at least one of ``subsets``.

    Each subset is joined only to the itemsets that contain its first item.
    """
    exploded = itemsets.withColumn("item", F.explode("items"))
    candidate_pairs = lookup_join(
        exploded,
        subsets.selectExpr("scope", "items[0] AS item", "items AS part"),
        ["scope", "item"],
    )
    return (
        candidate_pairs.filter(F.size(F.array_except("part", "items")) == 0)
        .select(_ITEMSET_COLUMNS)
        .distinct()
    )


def _generate_child_nodes(frontier: DataFrame) -> DataFrame:
    """Return ``(scope, head, tail)`` nodes that extend each head by one item, with its later siblings as the tail."""
    return (
        frontier.groupBy("scope", "head")
        .agg(
            F.sort_array(F.collect_list(F.struct("support", "item")))["item"].alias(
                "siblings"
            )
        )
        .select("*", F.posexplode("siblings").alias("place", "item"))
        .select(
            "scope",
            F.array_append("head", F.col("item")).alias("head"),
            F.slice("siblings", F.col("place") + 2, F.size("siblings")).alias("tail"),
        )
        .filter(F.size("tail") > 0)
    )


def _generate_extensions(nodes: DataFrame) -> DataFrame:
    extensions = nodes.select("scope", "head", F.explode("tail").alias("item"))
    return extensions.withColumn("items", _union_with_head(F.array("item")))


def _union_with_head(items: Column) -> Column:
    return F.sort_array(F.concat("head", items))


def _explode_immediate_subsets() -> Column:
    return F.explode(F.transform("items", lambda item: F.array_remove("items", item)))


def _find_subset_pairs(itemsets: DataFrame) -> DataFrame:
    """Return ``(scope, smaller, larger)`` pairs where ``smaller`` is a proper subset of ``larger``.

    Each itemset is joined only to the larger itemsets that contain its first item.
    """
    smaller = itemsets.selectExpr(
        "scope", "items[0] AS item", "size(items) AS size", "items AS smaller"
    )
    larger = itemsets.selectExpr("scope", "explode(items) AS item", "items AS larger")
    larger = larger.selectExpr("*", "explode(sequence(1, size(larger) - 1)) AS size")
    return smaller.join(larger, ["scope", "item", "size"]).filter(
        F.size(F.array_except("smaller", "larger")) == 0
    )
