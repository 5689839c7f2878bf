"""Longest substring matches within groups, where an id may belong to any number of groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscut.operators.aggregates import deduplicate_by_key
from crosscut.operators.joins import semi_join_keys, anti_join_keys, lookup_join
from crosscut.operators.substrings.corpus import DEFAULT_SIZES, TaskSizes
from crosscut.operators.substrings.matches import best_match, probe
from crosscut.storage import materialize

# Up to this many groups, an id's texts are replicated to each group without skew handling.
_GROUP_COUNT_THRESHOLD = 8

_RESULT_COLUMNS = ("group", "id", "shared_text", "match_length")


def best_match_in_groups(
    texts: DataFrame, memberships: DataFrame, sizes: TaskSizes = DEFAULT_SIZES
) -> DataFrame:
    """Return each member's best match within its group as ``(group, id, shared_text, match_length)``.

    A member is included only if it and at least one other member of the group have a text.

    Replicating an id with a lot of text to many groups would multiply the data volume. Each such skewed id
    is instead searched once, as the ``host`` that all other members of its groups are probed against.
    """
    texts, memberships = (
        texts.distinct(),
        memberships.toDF("id", "group").dropna().distinct(),
    )
    memberships = materialize(semi_join_keys(memberships, "id", texts.select("id")))

    def match_members(members: DataFrame) -> DataFrame:
        return best_match(lookup_join(texts, members, "id"), ["group"], sizes).select(
            *_RESULT_COLUMNS
        )

    if (
        memberships.groupBy("id")
        .count()
        .filter(F.col("count") > _GROUP_COUNT_THRESHOLD)
        .isEmpty()
    ):
        return match_members(memberships)
    skewed_ids = materialize(_find_skewed_ids(texts, memberships))
    matches = match_members(anti_join_keys(memberships, "id", skewed_ids)).union(
        _match_skewed_ids(texts, memberships, skewed_ids, sizes)
    )
    return deduplicate_by_key(matches, ["group", "id"], ["match_length"])


def _find_skewed_ids(texts: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the ids above the group count threshold whose replicated text size exceeds their peers' total."""
    member_sizes = lookup_join(
        memberships,
        texts.groupBy("id").agg(F.sum(F.length("text")).alias("size")),
        "id",
    )
    return (
        lookup_join(
            member_sizes,
            member_sizes.groupBy("group").agg(F.sum("size").alias("total")),
            "group",
        )
        .groupBy("id")
        .agg(
            F.expr(
                f"count(*) > {_GROUP_COUNT_THRESHOLD} AND sum(size) > sum(total - size) AS is_host"
            )
        )
        .filter("is_host")
        .select("id")
    )


def _match_skewed_ids(
    texts: DataFrame, memberships: DataFrame, skewed_ids: DataFrame, sizes: TaskSizes
) -> DataFrame:
    """Match each skewed id against each of its peers, emitting a row for both ids in every group they share."""
    skewed_memberships = semi_join_keys(
        memberships, "id", skewed_ids
    ).withColumnRenamed("id", "host")
    pairs = materialize(
        lookup_join(memberships, skewed_memberships, "group").filter("id != host")
    )
    peer_texts = lookup_join(texts, pairs.select("id", "host").distinct(), "id")
    skewed_texts = semi_join_keys(texts, "id", skewed_ids).withColumn(
        "host", F.col("id")
    )
    best_matches = deduplicate_by_key(
        probe(peer_texts, skewed_texts, ["host"], sizes),
        ["host", "id"],
        ["match_length"],
    )
    return (
        lookup_join(pairs, best_matches, ["host", "id"])
        .withColumn("id", F.explode(F.array("host", "id")))
        .select(*_RESULT_COLUMNS)
    )
