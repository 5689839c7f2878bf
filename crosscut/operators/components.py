"""Connected components by randomised contraction.

In each iteration, every node is relabelled to the lowest-hashing node among itself and its neighbours, and nodes
with the same label are merged. This shrinks any graph, including a long chain, by a constant factor and repeats
until no edges remain. A high-degree node costs only a ``min`` with map-side aggregation. Each hash seed is used
for two iterations: a hub adopts the lowest-hashing label in its neighbourhood in the first, and that label
propagates to all its neighbours in the second.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosscut.operators.joins import lookup_join
from crosscut.operators.partitioning import compute_partition_count
from crosscut.sources.tables import stage_table, stage_table_with_count

EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for a two-column edge list. A component's id is its smallest node.

    Pass isolated nodes as self-loops.
    """
    active_edges, edge_count = stage_table_with_count(
        _normalize_edges(edges.toDF("left", "right")), "links"
    )
    label_maps: list[DataFrame] = []
    while edge_count or not label_maps:
        num_partitions = compute_partition_count(edge_count, EDGES_PER_TASK)
        label_map = stage_table(
            _find_min_neighbours(active_edges, seed=len(label_maps) // 2).coalesce(
                num_partitions
            ),
            "names",
        )
        label_maps.append(label_map)
        for endpoint in ("left", "right"):
            active_edges = (
                lookup_join(active_edges, label_map.toDF(endpoint, "name"), endpoint)
                .withColumn(endpoint, F.col("name"))
                .drop("name")
            )
        active_edges, edge_count = stage_table_with_count(
            _normalize_edges(active_edges.filter("left != right")).coalesce(
                num_partitions
            ),
            "links",
        )
    labels = stage_table(_resolve_final_labels(label_maps), "labels")
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, "label").select("node", "component", "size")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    ).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, name)``, mapping each endpoint to the lowest-hashing node among itself and its neighbours."""
    return (
        edges.selectExpr(
            "stack(4, left, left, left, right, right, left, right, right) AS (node, name)"
        )
        .groupBy("node")
        .agg(
            F.min(F.struct(F.xxhash64("name", F.lit(seed)), "name"))["name"].alias(
                "name"
            )
        )
    )


def _resolve_final_labels(label_maps: list[DataFrame]) -> DataFrame:
    """Compose the per-iteration mappings into final ``(node, label)`` rows, joining the smallest tables first."""
    labels = label_maps[-1].select("node", _step_scoped_label(len(label_maps) - 1))
    for step in reversed(range(len(label_maps) - 1)):
        joined = lookup_join(
            label_maps[step], labels.toDF("name", "label"), "name", "left"
        )
        labels = joined.select(
            "node", F.ifnull("label", _step_scoped_label(step)).alias("label")
        )
    return labels


def _step_scoped_label(step: int) -> Column:
    """Qualify a label with its step, since a label that drops out may be reused for other nodes in a later step."""
    return F.struct(F.lit(step).alias("step"), "name").alias("label")
