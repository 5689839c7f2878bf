"""Pack tokenized documents into training sequences using large-item matching and best-fit decreasing.

Only documents longer than a sequence are split. At most two pieces larger than a third of the capacity fit in one
sequence, so these are paired greedily. Smaller pieces are then placed, longest first, in the smallest gap that fits.
Pieces are hash-partitioned into shards, each with a representative length distribution, and every shard is packed
independently. Packing uses only the lengths; token IDs are joined to the assignments afterwards.
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscut.llm.batches import (
    build_binary_array,
    get_data_and_offsets,
    cache_per_worker,
    slices,
)
from crosscut.llm.frames import materialize_with_row_ids, text_or_empty
from crosscut.llm.tokens import TextEncoder, read_tokenizer_definition
from crosscut.operators.partitioning import compute_partition_count

MAX_SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1
PIECES_PER_SHARD = 65_536


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eod_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize and pack ``docs`` into training sequences, returning ``(sequence_id, length, ids, pieces)``.

    ``ids`` holds unpadded little-endian uint32 token IDs. ``pieces`` lists the document spans in order, for building
    attention masks. Null, empty and duplicate rows are handled as in ``tokenize_into_pieces``.
    """
    assigned_pieces = assign_pieces_to_sequences(
        tokenize_into_pieces(docs, tokenizer_file, capacity, eod_id), capacity
    )
    return assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.array_sort(
            F.collect_list(F.struct("offset", "length", "doc_id", "piece"))
        ).alias("pieces"),
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eod_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each text, append ``eod_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``. A null or empty text produces only ``eod_id``. Each row is a
    separate document, even if its ``doc_id`` is null or duplicated. Other columns are ignored, and empty input
    produces empty output.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, TextEncoder, read_tokenizer_definition(tokenizer_file)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(get_data_and_offsets(batch["text"])[1]):
                token_ids, offsets = get_encoder().encode(batch["text"][row_slice])
                ids_with_eod = np.insert(token_ids, offsets[1:], eod_id).astype("<u4")
                yield _pieces(
                    batch["doc_id"][row_slice],
                    ids_with_eod,
                    np.diff(offsets) + 1,
                    capacity,
                )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_pieces_to_sequences(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Each ``length`` must be between 1 and ``capacity``. Sequences are filled contiguously from offset 0. Duplicate
    rows are assigned separately, and pieces of equal length are assigned in input order. Existing ``sequence_id``
    and ``offset`` columns are overwritten.
    """
    indexed_pieces, num_pieces = materialize_with_row_ids(
        pieces.select(F.struct("*").alias("piece")), "pieces"
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("row_no")
        bin_ids, offsets = pack_bins(shard["length"].to_pylist(), capacity)
        sequence_ids = np.array(bin_ids) + (shard["shard"][0].as_py() << 32)
        return pa.table(
            {"row_no": shard["row_no"], "sequence_id": sequence_ids, "offset": offsets}
        )

    shard_id = F.pmod(
        F.xxhash64("row_no"),
        F.lit(compute_partition_count(num_pieces, pieces_per_shard)),
    )
    assignments = (
        indexed_pieces.select("row_no", "piece.length", shard_id.alias("shard"))
        .groupBy("shard")
        .applyInArrow(pack_shard, "row_no long, sequence_id long, offset long")
    )
    assigned_piece = (
        F.col("piece")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        indexed_pieces.join(assignments, "row_no")
        .select(assigned_piece.alias("piece"))
        .select("piece.*")
    )


def pack_bins(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack items into bins and return each item's bin ID and offset within that bin."""
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"Every length must be between 1 and {capacity}")
    sorted_items = sorted(range(len(lengths)), key=lambda item: -lengths[item])
    num_large = sum(3 * length > capacity for length in lengths)
    bin_ids = [0] * len(lengths)
    offsets = [0] * len(lengths)
    bin_loads = []

    def assign_to_bin(item: int, bin_id: int) -> None:
        if bin_id == len(bin_loads):
            bin_loads.append(0)
        bin_ids[item], offsets[item] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += lengths[item]

    for bin_id, matched_items in enumerate(
        _pair_longest_items(sorted_items[:num_large], lengths, capacity)
    ):
        for item in matched_items:
            assign_to_bin(item, bin_id)
    gaps = sorted(
        (capacity - load, bin_id)
        for bin_id, load in enumerate(bin_loads)
        if load < capacity
    )
    for item in sorted_items[num_large:]:
        best_fit_index = bisect_left(gaps, (lengths[item], 0))
        bin_id = (
            gaps.pop(best_fit_index)[1]
            if best_fit_index < len(gaps)
            else len(bin_loads)
        )
        assign_to_bin(item, bin_id)
        if bin_loads[bin_id] < capacity:
            insort(gaps, (capacity - bin_loads[bin_id], bin_id))
    return bin_ids, offsets


def _pair_longest_items(
    sorted_items: list[int], lengths: Sequence[int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Greedily pair the longest unmatched item with the longest item that fits, producing a maximum matching.

    ``sorted_items`` must be in descending order of length.
    """
    remaining, candidates = deque(sorted_items), []
    while remaining or candidates:
        item = remaining.popleft() if remaining else candidates.pop()
        while remaining and lengths[item] + lengths[remaining[-1]] <= capacity:
            candidates.append(remaining.pop())
        yield (item, candidates.pop()) if candidates else (item,)


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    piece_lengths = np.minimum(
        capacity, doc_lengths[doc_indices] - piece_indices * capacity
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": build_binary_array(
                token_ids, token_ids.itemsize * np.append(0, np.cumsum(piece_lengths))
            ).cast(pa.binary()),
        }
    )
