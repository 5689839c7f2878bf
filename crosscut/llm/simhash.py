"""Near-duplicate detection using SimHash, with a byte-position inverted index and count filtering.

Two 64-bit fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The index
maps each (position, byte) to a posting list of fingerprints. Fingerprints in the same list form candidate pairs,
which are filtered by their number of matching bytes and then verified by Hamming distance.

A single-byte posting list holds 1/256 of the corpus, too many for pairwise comparison. Any pair that can still reach
the minimum must also match on a later byte, so lists can be split by the byte at each later position without losing
pairs. Spark distributes the lists once they fit in a task, and tasks split them further. A list that is still
oversized with all guaranteed bytes fixed is tiled across several tasks. Identical fingerprints are deduplicated,
already connected members of long lists are not compared, and each task emits a spanning forest instead of all pairs.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from crosscut.llm.frames import (
    document_key,
    select_unique_documents,
    text_hash,
    text_or_empty,
)
from crosscut.operators.components import connected_components
from crosscut.operators.joins import lookup_join, measure_for_broadcast
from crosscut.operators.partitioning import compute_partition_count
from crosscut.sources.tables import stage_table, stage_table_with_count

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
POSTINGS_PER_TASK = 200_000

_NUM_BYTE_POSITIONS = 8
_SHORT_LIST_THRESHOLD = 32
_LONG_LIST_THRESHOLD = 256
_SHINGLE_BATCH_SIZE = 2**16
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)

Pairs = tuple[np.ndarray, np.ndarray]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates, returning ``(doc_id, fingerprint, component_id, kept, text_hash)`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest ``doc_id``
    in the connected component (null only if all its IDs are null), and that document is marked ``kept``. Null and
    blank texts have fingerprint zero, which is matched like any other. Duplicate rows get the same result, while
    rows that share only an ID are distinct documents. Other columns are ignored, and empty input produces empty output.
    """
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    hashed_docs = stage_table(
        docs.select("doc_id", text_hash(), fingerprint), "fingerprints"
    )
    first_docs, num_fingerprints = stage_table_with_count(
        hashed_docs.groupBy("fingerprint").agg(F.min(document_key()).alias("first")),
        "distinct",
    )
    edges = find_spanning_edges(
        first_docs.select("fingerprint"), num_fingerprints, max_distance
    )
    components = connected_components(edges).select(
        F.col("node").alias("fingerprint"), "component"
    )
    canonical_docs = (
        first_docs.join(components, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    canonical_lookup = first_docs.join(
        lookup_join(components, canonical_docs, "component"), "fingerprint", "left"
    )
    return lookup_join(
        hashed_docs,
        canonical_lookup.select(
            "fingerprint", F.ifnull("leader", "first").alias("leader")
        ),
        "fingerprint",
    ).select(
        "doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("leader") == document_key()).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster: the one with the smallest ID, with all its columns."""
    return select_unique_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance).filter("kept")
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text`` as a long.

    A bit is set if it is set in more than half of the word shingles' XXH64 hashes. Only A-Z are lowercased, and words
    are split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a single shingle.
    """

    @F.arrow_udf("long")
    def compute_fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return compute_fingerprint(text.cast("binary"))


def find_spanning_edges(
    fingerprints: DataFrame,
    num_fingerprints: int,
    max_distance: int = MAX_DISTANCE,
    postings_per_task: int = POSTINGS_PER_TASK,
) -> DataFrame:
    """Return ``(left, right)`` edges that form the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` holds ``num_fingerprints`` distinct values.
    """
    if not 0 <= max_distance < _NUM_BYTE_POSITIONS:
        raise ValueError(
            f"Equal bytes are guaranteed only for distances from 0 to {_NUM_BYTE_POSITIONS - 1}"
        )
    positions_by_mask = {
        _build_byte_mask(positions): positions
        for depth in range(1, _NUM_BYTE_POSITIONS - max_distance + 1)
        for positions in combinations(range(max_distance + depth), depth)
    }
    tile_id = F.xxhash64(
        "bytes", F.least("block", "other"), F.greatest("block", "other")
    )
    shard_id = F.pmod(
        F.xxhash64("bytes"),
        F.lit(compute_partition_count(num_fingerprints, postings_per_task)),
    )
    sharded_postings = (
        build_posting_lists(fingerprints, max_distance, postings_per_task)
        .withColumn("blocks", F.ceil(2 * F.col("count") / postings_per_task))
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), "blocks"))
        .withColumn("other", F.explode_outer(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .filter("blocks IS NULL OR block != other")
        .select(
            "mask",
            F.when(F.isnull("blocks"), shard_id).otherwise(tile_id).alias("shard"),
            "fingerprint",
        )
    )

    def find_shard_edges(group: pa.Table) -> pa.Table:
        simhashes = np.unique(group["fingerprint"].to_numpy())
        positions = positions_by_mask[group["mask"][0].as_py()]
        nodes = np.arange(len(simhashes))
        candidate_batches = _iter_candidate_pairs(
            simhashes, nodes, positions, max_distance
        )
        roots = _find_component_roots(
            len(simhashes),
            (
                _filter_close_pairs(simhashes, pairs, max_distance)
                for pairs in candidate_batches
            ),
        )
        return pa.table({"left": simhashes[roots], "right": simhashes}).filter(
            roots != nodes
        )

    return sharded_postings.groupBy("mask", "shard").applyInArrow(
        find_shard_edges, "left long, right long"
    )


def build_posting_lists(
    fingerprints: DataFrame, max_distance: int, postings_per_task: int
) -> DataFrame:
    """Build the inverted index, keying each ``fingerprint`` by a ``mask`` and the ``bytes`` it selects.

    Every pair within ``max_distance`` shares at least one posting list. Lists longer than ``postings_per_task`` are
    split on later bytes, so a fingerprint has at most 70 postings regardless of corpus size. For lists that are
    still oversized, ``count`` holds the list size.
    """
    min_shared_bytes = _NUM_BYTE_POSITIONS - max_distance
    initial_depth = min(2, min_shared_bytes)
    initial_masks = map(
        _build_byte_mask,
        combinations(range(max_distance + initial_depth), initial_depth),
    )
    postings = fingerprints
    masks = F.array(*(F.lit(mask).cast("long") for mask in initial_masks))
    for depth in range(initial_depth, min_shared_bytes + 1):
        postings = postings.select("fingerprint", F.explode(masks).alias("mask"))
        postings = postings.withColumn("bytes", F.expr("fingerprint & mask"))
        oversized_lists = (
            postings.groupBy("mask", "bytes")
            .count()
            .filter(F.col("count") > postings_per_task)
        )
        oversized_lists, metrics = measure_for_broadcast(
            oversized_lists, lists=F.count("*")
        )
        postings = lookup_join(postings, oversized_lists, ["mask", "bytes"], "left")
        if not metrics["lists"]:
            break
        next_offsets_sql = f"filter(sequence(0, {8 * (depth + max_distance)}, 8), bit -> shiftright(mask, bit) = 0)"
        masks = F.expr(
            f"IF(count IS NULL, array(mask), transform({next_offsets_sql}, bit -> mask | shiftleft(255L, bit)))"
        )
    return postings


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros((_NUM_BYTE_POSITIONS, 8))
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        hash_bytes = (
            hashes[start : start + _SHINGLE_BATCH_SIZE]
            .view(np.uint8)
            .reshape(-1, _NUM_BYTE_POSITIONS)
        )
        byte_counts = np.bincount(
            (hash_bytes + 256 * np.arange(_NUM_BYTE_POSITIONS)).ravel(),
            minlength=256 * _NUM_BYTE_POSITIONS,
        )
        bit_counts += byte_counts.reshape(_NUM_BYTE_POSITIONS, 256) @ _BYTE_TO_BITS
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _build_byte_mask(positions: tuple[int, ...]) -> int:
    return int.from_bytes(
        bytes(0xFF * (i in positions) for i in range(_NUM_BYTE_POSITIONS)),
        "little",
        signed=True,
    )


def _iter_candidate_pairs(
    simhashes: np.ndarray,
    nodes: np.ndarray,
    positions: tuple[int, ...],
    max_distance: int,
) -> Iterator[Pairs]:
    """Yield candidate pairs of ``nodes`` with matching bytes at ``positions``, in batches of at most ``len(nodes)``."""
    nodes = nodes[np.argsort(simhashes[nodes] & _build_byte_mask(positions))]
    _, starts, sizes = np.unique(
        simhashes[nodes] & _build_byte_mask(positions),
        return_index=True,
        return_counts=True,
    )
    ends = np.repeat(starts + sizes, sizes)
    should_split = np.repeat(sizes > _SHORT_LIST_THRESHOLD, sizes) & (
        len(positions) < _NUM_BYTE_POSITIONS - max_distance
    )
    if should_split.any():
        # A near-duplicate pair has at most ``max_distance`` mismatched bytes before its next matching byte.
        for position in range(positions[-1] + 1, len(positions) + max_distance + 1):
            yield from _iter_candidate_pairs(
                simhashes, nodes[should_split], (*positions, position), max_distance
            )
    is_long_list = (sizes > _LONG_LIST_THRESHOLD) & ~should_split[starts]
    for start, size in zip(starts[is_long_list], sizes[is_long_list]):
        yield _build_spanning_forest(
            simhashes, nodes[start : start + size], max_distance
        )
    indices = np.flatnonzero(~should_split & ~np.repeat(is_long_list, sizes))
    for offset in count(1):
        indices = indices[indices + offset < ends[indices]]
        if not len(indices):
            return
        yield nodes[indices], nodes[indices + offset]


def _build_spanning_forest(
    simhashes: np.ndarray, nodes: np.ndarray, max_distance: int
) -> Pairs:
    """Build a spanning forest for one posting list, comparing each node only against unvisited nodes."""
    unvisited = nodes
    unvisited_hashes = simhashes[nodes]
    frontier, sources, targets = [], [], []
    while len(unvisited):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
            unvisited_hashes = unvisited_hashes[1:]
        node = frontier.pop()
        if len(
            match_indices := _verify_hamming_distance(
                unvisited_hashes ^ simhashes[node], max_distance
            )
        ):
            neighbours = unvisited[match_indices].tolist()
            frontier += neighbours
            targets += neighbours
            sources += [node] * len(neighbours)
            unvisited = np.delete(unvisited, match_indices)
            unvisited_hashes = np.delete(unvisited_hashes, match_indices)
    return np.array(sources, np.int64), np.array(targets, np.int64)


def _filter_close_pairs(
    simhashes: np.ndarray, pairs: Pairs, max_distance: int
) -> Pairs:
    left, right = pairs
    match_indices = _verify_hamming_distance(
        simhashes[left] ^ simhashes[right], max_distance
    )
    return left[match_indices], right[match_indices]


def _verify_hamming_distance(xor_values: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the indices of pairs within Hamming distance ``max_distance``, prefiltering by matching byte count."""
    xor_values = xor_values.view(np.uint64)
    shared_bytes = np.bitwise_count((xor_values.view(np.uint8) == 0).view(np.uint64))
    candidates = np.flatnonzero(shared_bytes >= _NUM_BYTE_POSITIONS - max_distance)
    return candidates[np.bitwise_count(xor_values[candidates]) <= max_distance]


def _find_component_roots(num_nodes: int, edge_batches: Iterable[Pairs]) -> np.ndarray:
    """Return the smallest node index in each node's connected component, using union-find."""
    roots = np.arange(num_nodes)
    for left, right in edge_batches:
        while (roots[left] != roots[right]).any():
            np.minimum.at(
                roots,
                np.maximum(roots[left], roots[right]),
                np.minimum(roots[left], roots[right]),
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
    return roots
