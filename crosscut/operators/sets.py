"""Containment and overlap of sets given as ``(set, element)`` rows, such as courses and their students."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscut.operators.joins import (
    both_directions,
    broadcast_if_small,
    generate_pairs_within_groups,
    lookup_join,
)
from crosscut.storage import materialize, materialize_with_metrics

# An element in more sets than this is too frequent to enumerate every pair of its sets.
MAX_LINKED_SETS = 200


def _build_memberships(df: DataFrame) -> DataFrame:
    """Return distinct ``(element, set, reach)``, where ``reach`` is the number of sets containing the element."""
    memberships = df.toDF("set", "element").dropna().distinct()
    return lookup_join(
        memberships,
        memberships.groupBy("element").agg(F.count("*").alias("reach")),
        "element",
    )


def find_subsets(df: DataFrame) -> DataFrame:
    """Return ``(subset, superset, subset_size, superset_size)`` for each pair where one set contains the other.

    A superset must contain the subset's rarest element, so only sets with that element are candidates.
    """
    memberships = materialize(_build_memberships(df))
    set_stats = memberships.groupBy("set").agg(
        F.count("*").alias("size"),
        F.min(F.struct("reach", "element"))["element"].alias("element"),
    )
    superset_elements = memberships.selectExpr("set AS superset", "element")
    candidates = lookup_join(
        lookup_join(superset_elements, set_stats, "element").filter("set != superset"),
        set_stats.selectExpr("set AS superset", "size AS superset_size"),
        "superset",
    )
    candidates = broadcast_if_small(
        candidates.filter("size <= superset_size").drop("element")
    )
    return (
        memberships.join(candidates, "set")
        .join(superset_elements, ["superset", "element"], "left_semi")
        .groupBy("set", "superset", "size", "superset_size")
        .count()
        .filter("count = size")
        .selectExpr("set AS subset", "superset", "size AS subset_size", "superset_size")
    )


def find_closest_sets(
    df: DataFrame, max_linked_sets: int = MAX_LINKED_SETS
) -> DataFrame:
    """Return ``(set, size, closest, shared)``, matching each set to the other set it overlaps most, if any.

    Elements in at most ``max_linked_sets`` sets are expanded into set pairs and counted in the task that
    collected them. More frequent elements are counted per equivalence class of sets with the same frequent
    elements, so an element in a million sets produces one class instead of a trillion pairs.
    """
    memberships, metrics = materialize_with_metrics(
        _build_memberships(df), widest=F.max("reach")
    )
    is_frequent = F.col("reach") > max_linked_sets
    overlaps = (
        memberships.filter(~is_frequent & (F.col("reach") > 1))
        .groupBy("element")
        .agg(F.collect_list("set").alias("sets"))
        .withColumn("left", F.explode("sets"))
        .withColumn("right", F.explode("sets"))
        .filter("left < right")
        .groupBy("left", "right")
        .agg(F.count("*").alias("shared"))
        .transform(both_directions)
    )
    if (metrics["widest"] or 0) > max_linked_sets:
        overlaps = _add_common_elements(overlaps, memberships.filter(is_frequent))
    best_matches = overlaps.groupBy(F.col("left").alias("set")).agg(
        F.min(F.struct(-F.col("shared"), "right"))["right"].alias("closest"),
        F.max("shared").alias("shared"),
    )
    set_sizes = memberships.groupBy("set").agg(F.count("*").alias("size"))
    return set_sizes.join(best_matches, "set", "left").fillna(0, ["shared"])


def _add_common_elements(overlaps: DataFrame, frequent_df: DataFrame) -> DataFrame:
    """Add frequent elements to the overlap counts, and append each set's best match on those elements alone."""
    content_hash = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "element")) for seed in (1, 2))
    )
    set_classes = materialize(
        frequent_df.groupBy("set").agg(content_hash.alias("class"))
    )
    class_elements = materialize(
        lookup_join(frequent_df, set_classes, "set")
        .select("element", "class")
        .distinct()
    )
    inter_class = both_directions(
        generate_pairs_within_groups(class_elements, "element", "class")
        .groupBy("left", "right")
        .count()
    )
    intra_class = (
        class_elements.groupBy("class")
        .count()
        .selectExpr("count", "class AS left", "class AS right")
    )
    class_overlaps = materialize(
        inter_class.unionByName(intra_class).toDF("common", "left_class", "right_class")
    )

    left_classes = set_classes.toDF("left", "left_class")
    right_classes = set_classes.toDF("right", "right_class")
    classified_pairs = lookup_join(
        lookup_join(overlaps, left_classes, "left", "left"),
        right_classes,
        "right",
        "left",
    )
    combined_df = lookup_join(
        classified_pairs, class_overlaps, ["left_class", "right_class"], "left"
    )

    representatives = right_classes.groupBy("right_class").agg(
        F.min("right").alias("first"), F.max("right").alias("last")
    )
    closest_classes = (
        lookup_join(class_overlaps, representatives, "right_class")
        .filter("left_class != right_class OR first != last")
        .groupBy("left_class")
        .agg(F.min(F.struct(-F.col("common"), "first", "last", "common")).alias("best"))
    )
    frequent_only_matches = lookup_join(
        left_classes, closest_classes, "left_class"
    ).selectExpr(
        "left",
        "IF(best.first = left, best.last, best.first) AS right",
        "best.common AS shared",
    )
    return combined_df.selectExpr(
        "left", "right", "shared + ifnull(common, 0) AS shared"
    ).unionByName(frequent_only_matches)
