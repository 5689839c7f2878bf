"""Exact top-k inner product search using Fagin's threshold algorithm.

Candidates are partitioned into shards and queries into blocks. Each (block, shard) tile is searched separately,
after sorting the shard by every dimension. For each query, the sorted lists are scanned in lockstep, starting
from the end that contributes most to the score, and every new vector is scored. The values at the current depth
give an upper bound on the score of unseen vectors, and the scan stops once that bound falls below the k-th best
score. The per-shard results are then merged.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosscut.llm.frames import materialize_with_row_ids
from crosscut.operators.partitioning import (
    compute_partition_count,
    get_shuffle_partition_count,
)

SCALE = 1024
VECTORS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 4_096

_LONG = np.iinfo(np.int64)


def quantize(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return ``(vec_id, vector)``, quantizing each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Integer scores are independent of summation order. Rows with a null id, a null vector, or a null or
    non-finite component are dropped. Other columns are ignored.
    """
    components = F.col("embedding").cast("array<double>")
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        components, lambda x: F.abs(x) < float("inf")
    )
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    shard_vectors: int = VECTORS_PER_SHARD,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` candidates for each query as ``(query_id, rank, vec_id, score)``.

    Both inputs must come from ``quantize``. Ties are broken by the smaller ``vec_id``, and candidates with the
    query's own id are excluded. If fewer than ``k`` candidates remain, all are returned; if none, the query yields
    no rows. Inputs are not deduplicated: a duplicate candidate can take several ranks, and a duplicate query gets
    its own results. Short vectors are zero-padded, and scores are clipped to the int64 range.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, query_count = materialize_with_row_ids(
        queries.select("vec_id", "vector"), "queries"
    )
    candidates, candidate_count = materialize_with_row_ids(
        candidates.select("vec_id", "vector"), "candidates"
    )
    partition_counts = {
        "block": compute_partition_count(query_count, block_queries),
        "shard": compute_partition_count(candidate_count, shard_vectors),
    }

    def group_by_tile(df: DataFrame, hash_col: str, replicate_col: str):
        return (
            df.withColumn(
                hash_col, F.pmod(F.hash("row_no"), F.lit(partition_counts[hash_col]))
            )
            .withColumn(
                replicate_col,
                F.explode(
                    F.sequence(F.lit(0), F.lit(partition_counts[replicate_col] - 1))
                ),
            )
            # Set the partition count explicitly, since AQE would coalesce tiles by data size, not compute cost.
            .repartition(get_shuffle_partition_count(df.sparkSession), "block", "shard")
            .groupBy("block", "shard")
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k)

    rank_window = Window.partitionBy("row_no").orderBy(F.desc("score"), "vec_id")
    return (
        group_by_tile(queries, "block", "shard")
        .cogroup(group_by_tile(candidates, "shard", "block"))
        .applyInArrow(search, "row_no long, query_id long, vec_id long, score long")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


class SortedDimensionIndex:
    """Index over integer vectors that stores, for each dimension, the row indices sorted by ascending value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._lists = np.argsort(vectors.T, axis=1).astype(np.int32)
        self._largest = np.abs(vectors.astype(float)).max(axis=0, initial=0)

    def search(
        self, query: np.ndarray, k: int, skip_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top ``k`` vectors, by descending score, and the scan depth reached."""
        if np.abs(query.astype(float)) @ self._largest >= _LONG.max / 2:
            query = query.astype(object)
        dimensions = np.arange(len(query))
        size = len(self._ids)
        ascending_dims = dimensions[query < 0]
        descending_dims = dimensions[query >= 0]
        scan_dims = np.concatenate([ascending_dims, descending_dims])
        unseen = self._ids != skip_id
        ids = scores = np.empty(0, np.int64)
        depth = 0
        while unseen.any():
            # The depth doubles each iteration, so the scan goes at most twice as deep as necessary.
            step = slice(depth, depth := min(size, max(k, 2 * depth)))
            rows = np.concatenate(
                [
                    self._lists[ascending_dims, step],
                    self._lists[:, ::-1][descending_dims, step],
                ]
            )
            seen = np.zeros(size, bool)
            seen[rows] = True
            new_rows = np.flatnonzero(seen & unseen)
            unseen[new_rows] = False
            ids = np.append(ids, self._ids[new_rows])
            scores = np.append(scores, _clip_to_int64(self._vectors[new_rows] @ query))
            ids, scores = _select_top_k(ids, scores, k)
            upper_bound = int(self._vectors[rows[:, -1], scan_dims] @ query[scan_dims])
            if len(ids) == k and max(upper_bound, _LONG.min) < int(scores[-1]):
                break
        return ids, scores, depth


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    num_dims = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py() or 0
            for table in (block, shard)
        ),
    )
    index = SortedDimensionIndex(
        shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], num_dims)
    )
    results = [np.empty((4, 0), np.int64)]
    queries = zip(
        block["row_no"].to_numpy(),
        block["vec_id"].to_numpy(),
        _to_matrix(block["vector"], num_dims),
    )
    for row_no, query_id, query in queries:
        ids, scores, _ = index.search(query, k, query_id)
        results.append(np.stack(np.broadcast_arrays(row_no, query_id, ids, scores)))
    return pa.table(list(np.hstack(results)), ["row_no", "query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[np.arange(num_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, _LONG.min, _LONG.max).astype(np.int64)


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        meets_threshold = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_threshold]
        scores = scores[meets_threshold]
    order = np.lexsort((ids, ~scores))[:k]
    return ids[order], scores[order]
