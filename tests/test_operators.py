import math
import random
from collections import Counter, defaultdict
from itertools import combinations, islice, permutations, product

import pytest
from pyspark.sql import functions as F

from crosscut.operators import aggregates, hooks, joins, ranking, sets
from crosscut.operators.components import connected_components
from crosscut.operators.schema import conform_to_schema
from crosscut.sources.tables import from_records
from tests.helpers import to_multiset, get_physical_plan, collect_rows, settings


def test_conform_to_schema_checks_column_count_and_keeps_rejected_rows_raw(spark):
    df = from_records(
        spark, [("1", "x"), ("1.0", "y"), (None, None)], "`a.b` string, c string"
    )
    with pytest.raises(ValueError, match="Expected 1 columns"):
        conform_to_schema(df, "number int")
    accepted_df, rejected_df = conform_to_schema(df, "number int, text string")
    assert collect_rows(accepted_df) == [(1, "x"), (None, None)]
    assert rejected_df.columns == ["a.b", "c"] and collect_rows(rejected_df) == [
        ("1.0", "y")
    ]


def test_lookup_join_splits_skewed_partition_when_too_large_to_broadcast(spark):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS load"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    }
    with settings(spark, skew_join_conf):
        joined_df = joins.lookup_join(df, df.groupBy("key").count(), "key")
        assert Counter(row["count"] for row in joined_df.collect()) == {
            20_000: 20_000,
            1: 40_000,
        }
        assert "skew=true" in get_physical_plan(joined_df)


def test_tiled_cross_join_returns_full_cartesian_product(spark):
    rows = [(1,), (1,), (None,)]
    topics = [(letter,) for letter in "aabcdefg"] + [(None,)]
    actual = joins.tiled_cross_join(
        from_records(spark, rows, "id int"),
        from_records(spark, topics, "topic string"),
        tile_side=2,
    )
    assert to_multiset(actual) == to_multiset(
        row + topic for row, topic in product(rows, topics)
    )


def test_generates_all_pairs_for_group_larger_than_tile(spark):
    members = [("hot", i) for i in range(40)] + [
        ("pair", 1),
        ("pair", 2),
        ("single", 1),
    ]
    pairs = joins.generate_pairs_within_groups(
        from_records(spark, members, "team string, id int"), "team", "id", tile_side=6
    )
    assert to_multiset(pairs) == to_multiset(
        [("pair", 1, 2), *(("hot", *pair) for pair in combinations(range(40), 2))]
    )


def test_members_with_same_non_null_category_are_not_paired(spark):
    members = [(0, i, i % 3 or None) for i in range(30)]
    pairs = joins.generate_pairs_within_groups(
        from_records(spark, members, "team int, id int, sort int"),
        "team",
        "id",
        "sort",
        4,
    )
    assert to_multiset(pairs) == to_multiset(
        (0, a, b)
        for (_, a, category_a), (_, b, category_b) in combinations(members, 2)
        if not category_a or category_a != category_b
    )


def test_rows_are_counted_under_first_matching_condition_only(spark):
    conditions = {
        "small": F.col("id") < 4,
        "even": F.col("id") % 2 == 0,
        "never": F.lit(None).cast("boolean"),
    }
    expected = {"small": 4, "even": 3, "never": 0}
    assert (
        dict(aggregates.count_by_condition(spark.range(10), conditions).collect())
        == expected
    )
    df, observation = aggregates.observe_condition_counts(spark.range(10), conditions)
    assert len(df.collect()) == 10 and observation.get == expected


def test_global_rank_is_sorted_and_distributes_ties_across_partitions(spark):
    rng = random.Random(0)
    values = (
        [7.0] * 2000
        + [rng.uniform(-50, 50) for _ in range(2000)]
        + [None, math.nan, math.inf, -math.inf, 0.0, -0.0]
    )
    rng.shuffle(values)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        ranked_df = ranking.with_global_rank(
            spark.createDataFrame([(value,) for value in values], "value double"),
            "value",
            "rank",
        )
        actual = ranked_df.withColumn("task", F.spark_partition_id()).collect()
    valid_values = sorted(
        (value for value in values if value is not None and not math.isnan(value)),
        reverse=True,
    )
    expected = [
        (
            (
                valid_values.index(value) + 1
                if value in valid_values
                else len(valid_values) + 1
            ),
            value,
        )
        for value in values
    ]
    assert to_multiset(row[:2] for row in actual) == to_multiset(expected)
    assert [row["rank"] for row in actual] == sorted(rank for rank, _ in expected)
    assert len({row.task for row in actual if row.value == 7}) > 1


def test_running_totals_accumulate_across_blocks(spark):
    rows = [
        (team, float(value), value % 5) for team in ("a", None) for value in range(300)
    ]
    totals_df = ranking.with_running_totals(
        from_records(spark, rows, "team string, value double, n int"),
        ["team"],
        "value",
        ["n"],
    )
    assert to_multiset(totals_df) == to_multiset(
        (*row, sum(value % 5 for value in range(int(row[1]) + 1)), 600) for row in rows
    )


def test_map_groups_passes_whole_group_across_arrow_batches(spark):
    df = spark.range(1000).selectExpr("nullif(id % 3, 0) AS key", "id")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 16}):
        sums_df = hooks.map_groups(
            df,
            "key",
            lambda key, group: {"key": key, "sum": sum(row["id"] for row in group)},
            "key long, sum long",
        )
        assert to_multiset(sums_df) == to_multiset(df.groupBy("key").sum("id"))


def test_map_groups_passes_large_group_as_sized_ordered_iterable(spark):
    def get_size_and_median(key, group):
        return {
            "key": key,
            "size": len(group),
            "value": next(islice(group, len(group) // 2, None))["value"],
        }

    df = spark.range(150_003).selectExpr(
        "IF(id < 3, 1D, double('NaN')) AS key", "-(id div 3) AS value"
    )
    actual = hooks.map_groups(
        df, "key", get_size_and_median, "key double, size long, value long"
    )
    assert to_multiset(actual) == to_multiset(
        [(1.0, 3, 0), (math.nan, 150_000, -25_000)]
    )


def test_fold_applies_initial_value_once_in_tree_reduction(spark):
    def add(acc, row):
        return {"id": acc["id"] + row["id"]}

    assert collect_rows(
        hooks.fold(spark.range(100, numPartitions=9), add, {"id": 1}, fan_in=3)
    ) == [(4951,)]
    assert collect_rows(hooks.fold(spark.range(0), add, {"id": 1})) == [(1,)]
    assert collect_rows(hooks.fold(spark.range(0), add)) == []


@pytest.fixture
def memberships():
    rng = random.Random(4)
    rows = [
        (f"set {rng.randrange(40)}", f"element {rng.randrange(60)}") for _ in range(150)
    ]
    return rows + [
        (f"set {set_id}", f"common {element_id}")
        for element_id in range(4)
        for set_id in range(55)
        if rng.random() < 0.5
    ]


def group_elements_by_set(memberships) -> dict[str, set[str]]:
    elements = defaultdict(set)
    for name, element in memberships:
        elements[name].add(element)
    return elements


@pytest.mark.parametrize("max_linked_sets", [1, 8, 200])
def test_closest_sets_are_exact_regardless_of_element_frequency(
    spark, memberships, max_linked_sets
):
    elements = group_elements_by_set([*memberships, ("apart", "own")])
    df = from_records(
        spark,
        [*memberships, ("apart", "own"), (None, "own")],
        "name string, element string",
    )
    actual = sets.find_closest_sets(df, max_linked_sets).collect()
    assert sorted(row.set for row in actual) == sorted(elements)
    for name, size, closest, overlap in actual:
        assert size == len(elements[name])
        assert overlap == max(
            len(elements[name] & elements[other]) for other in elements if other != name
        )
        assert (
            closest != name and len(elements[name] & elements[closest]) == overlap
            if overlap
            else closest is None
        )


def test_find_subsets_matches_brute_force(spark, memberships):
    elements = group_elements_by_set(memberships)
    expected = [
        (a, b, len(elements[a]), len(elements[b]))
        for a, b in permutations(elements, 2)
        if elements[a] <= elements[b]
    ]
    assert to_multiset(
        sets.find_subsets(
            from_records(spark, memberships, "name string, element string")
        )
    ) == to_multiset(expected)


def test_connected_components_of_chains_stars_and_isolated_nodes(spark):
    nodes = random.Random(1).sample(range(1000), 400)
    chain = nodes[:200]
    star = nodes[200:340]
    isolated = nodes[340:350]
    pairs = list(zip(nodes[350::2], nodes[351::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((node, star[0]) for node in star),
        *zip(isolated, isolated),
        *pairs,
    ]
    actual = connected_components(from_records(spark, edges, "a int, b int"))
    components = [chain, star, *pairs, *([node] for node in isolated)]
    assert to_multiset(actual) == to_multiset(
        (node, min(members), len(members)) for members in components for node in members
    )


def test_running_totals_plan_does_not_grow_with_block_count(spark):
    counts_df = spark.range(2_000).selectExpr(
        "0 AS slot", "nullif(double(id), -1) AS value", "1 AS weight"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 200}):
        totals_df = ranking.with_running_totals(
            counts_df, ["slot"], "value", ["weight"]
        )
        assert get_physical_plan(totals_df).count("CASE WHEN") < 20
        actual = collect_rows(
            totals_df.select("value", "weight_through", "weight_total")
        )
    assert sorted(actual) == [(value, value + 1, 2_000) for value in range(2_000)]
