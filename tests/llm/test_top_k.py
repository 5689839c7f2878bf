"""Test the top-k threshold algorithm against brute-force search."""

import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from crosscut.llm import jobs, jobs_sql
from crosscut.llm.top_k import SortedDimensionIndex, quantize, top_k
from crosscut.sources.tables import from_records
from tests.helpers import assert_matches_sql, to_multiset
from tests.llm.samples import with_conflicting_columns


def embeddings(spark, rows):
    return quantize(
        with_conflicting_columns(
            from_records(spark, rows, "vec_id long, embedding array<double>")
        )
    )


def brute_force_top_k(query, candidates, k: int) -> list[tuple[int, int]]:
    scores = [
        (vec_id, sum(a * b for a, b in zip(query, vector)))
        for vec_id, vector in candidates
    ]
    clamped_scores = [
        (vec_id, max(-(2**63), min(score, 2**63 - 1))) for vec_id, score in scores
    ]
    return sorted(clamped_scores, key=lambda hit: (-hit[1], hit[0]))[:k]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.integers(-3, 3) | st.sampled_from([2**40, -(2**62)])] * 3),
        min_size=1,
        max_size=50,
    ),
    st.integers(1, 4),
)
def test_search_handles_ties_zeros_and_overflow(vectors, k):
    vec_ids = list(reversed(range(len(vectors))))
    ids, scores, _ = SortedDimensionIndex(np.array(vec_ids), np.array(vectors)).search(
        np.array(vectors[0]), k, vec_ids[0]
    )
    assert list(zip(ids, scores)) == brute_force_top_k(
        vectors[0], list(zip(vec_ids, vectors))[1:], k
    )


def test_search_terminates_early_at_threshold():
    vectors = np.random.default_rng(0).integers(-1_000, 1_000, (20_000, 3))
    ids, scores, depth = SortedDimensionIndex(np.arange(len(vectors)), vectors).search(
        np.array([5, -3, 1]), 10
    )
    assert list(zip(ids, scores)) == brute_force_top_k(
        [5, -3, 1], enumerate(vectors.tolist()), 10
    )
    assert depth < len(vectors) / 5


def test_top_k_handles_edge_cases_across_shards_and_query_blocks(spark):
    rng = random.Random(2)
    valid_rows = [
        (vec_id, [rng.choice([-0.7, 0.0, 0.3001, 1.0]) for _ in range(4)])
        for vec_id in range(120)
    ]
    valid_rows += [
        valid_rows[0],
        valid_rows[5],
        (1, [9.0] * 4),
        (200, []),
        (201, [0.5]),
        (202, [0.1] * 9),
    ]
    invalid_rows = [
        (None, [1.0]),
        (300, None),
        *((301, [1.0, value]) for value in (None, math.nan, -math.inf)),
    ]
    quantized_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in valid_rows
    ]
    expected = [
        (vec_id, rank, *hit)
        for vec_id, query in quantized_rows
        for rank, hit in enumerate(
            brute_force_top_k(
                query, [row for row in quantized_rows if row[0] != vec_id], 5
            ),
            1,
        )
    ]
    vectors_df = embeddings(spark, valid_rows + invalid_rows)
    assert to_multiset(
        top_k(vectors_df, vectors_df, 5, shard_vectors=30, block_queries=50)
    ) == to_multiset(expected)


def test_top_k_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = embeddings(spark, [(1, [1.0]), (2, [-1.0])])
    empty_df = embeddings(spark, [])
    assert to_multiset(top_k(vectors_df, vectors_df)) == to_multiset(
        [(1, 1, 2, -(2**20)), (2, 1, 1, -(2**20))]
    )
    assert (
        top_k(vectors_df, empty_df).isEmpty() and top_k(empty_df, vectors_df).isEmpty()
    )


def test_nearest_embeddings_job_matches_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.nearest_embeddings(spark, medium_dir),
        jobs_sql.NEAREST_EMBEDDINGS,
        medium_dir,
    )
