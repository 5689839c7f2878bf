"""Byte-pair encoding and decoding of a text column, with a given vocabulary.

Both are narrow transformations: nothing is shuffled, and only the tokenizer file is broadcast.
"""

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscut.llm.batches import get_data_and_offsets, cache_per_worker, slices
from crosscut.llm.frames import text_or_empty
from crosscut.llm.tokens import BYTE_SYMBOLS, TextEncoder, read_tokenizer_definition

IDS_PER_SLICE = 2**19

# Sentinel for a symbol removed by a merge, and for positions past either end of a word.
_REMOVED_ID = -1


def encode(
    df: DataFrame,
    tokenizer_file: str | None = None,
    text_col: str = "text",
    ids_col: str = "ids",
) -> DataFrame:
    """Tokenize ``text_col`` without truncation and add the token ids as the ``array<int>`` column ``ids_col``.

    No special tokens are added, but any that appear literally in the text map to their ids. Null or empty text
    yields an empty array. All rows are preserved, including duplicates; an existing ``ids_col`` is overwritten.
    """
    get_encoder = cache_per_worker(
        df.sparkSession, queue_encoder, read_tokenizer_definition(tokenizer_file)
    )

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encode_batches(get_encoder(), batches)

    return df.withColumn(ids_col, encode_udf(text_or_empty(text_col)))


def decode(
    df: DataFrame,
    tokenizer_file: str | None = None,
    ids_col: str = "ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Decode the token ids in ``ids_col``, including special tokens, into the string column ``text_col``.

    A byte-level decoder restores the original text. If the tokenizer file has no decoder, tokens are joined with
    spaces. Null and out-of-vocabulary ids are skipped, and a null array yields an empty string. An existing
    ``text_col`` is overwritten.
    """
    get_vocabulary = cache_per_worker(
        df.sparkSession, Vocabulary, read_tokenizer_definition(tokenizer_file)
    )

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in slices(id_lists.offsets.to_numpy(), IDS_PER_SLICE):
                yield get_vocabulary().decode(id_lists[chunk])

    return df.withColumn(
        text_col, decode_udf(F.coalesce(ids_col, F.array().cast("array<int>")))
    )


def encode_and_decode(
    df: DataFrame, tokenizer_file: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add ``ids`` and ``decoded`` columns. Equivalent to ``encode`` then ``decode``, but uses one Python worker."""
    definition = read_tokenizer_definition(tokenizer_file)
    get_codec = cache_per_worker(
        df.sparkSession,
        lambda spec: (queue_encoder(spec), Vocabulary(spec)),
        definition,
    )

    @F.arrow_udf("ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, vocabulary = get_codec()
        for ids in _encode_batches(encoder, batches):
            yield pa.StructArray.from_arrays(
                [ids, vocabulary.decode(ids)], ["ids", "decoded"]
            )

    round_trip_df = df.withColumn("ids", round_trip_udf(text_or_empty(text_col)))
    return round_trip_df.withColumns(
        {"decoded": F.col("ids.decoded"), "ids": F.col("ids.ids")}
    )


def _encode_batches(
    encoder: TextEncoder, batches: Iterator[pa.Array]
) -> Iterator[pa.ListArray]:
    for texts in batches:
        for chunk in slices(get_data_and_offsets(texts)[1]):
            values, offsets = encoder.encode(texts[chunk])
            yield pa.ListArray.from_arrays(offsets, values)


def queue_encoder(definition: str) -> TextEncoder:
    """Build an encoder that uses the priority-queue merge algorithm of ``MergeRules``."""
    return TextEncoder(definition, MergeRules(json.loads(definition)["model"]).merge)


class MergeRules:
    """The ranked merges of a BPE model."""

    def __init__(self, model: dict):
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(
            model.get(option) for option in unsupported_options
        ):
            raise ValueError(
                f"Only plain BPE models are supported, without {', '.join(unsupported_options)}"
            )
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._inner_ids = {symbol: vocab[symbol] for symbol in BYTE_SYMBOLS}
        self._final_ids = {
            symbol: vocab[symbol + word_suffix] for symbol in BYTE_SYMBOLS
        }
        self._merged_ids = [vocab[left + right] for left, right in pairs]
        # Indexed by left id, then right id. The last entry stays empty so that _REMOVED_ID never matches.
        self._ranks: list[dict[int, int]] = [{} for _ in range(max(vocab.values()) + 2)]
        for rank, (left, right) in enumerate(pairs):
            self._ranks[vocab[left]][vocab[right]] = rank

    def merge(self, pre_token: str) -> list[int]:
        """Apply BPE merges to one pre-token and return its token ids, in O(n log n).

        Symbols form a doubly linked list, and mergeable pairs are held in a min-heap ordered by rank, then position.
        The heap uses lazy deletion: entries invalidated by an adjacent merge are skipped when popped.
        """
        ranks = self._ranks
        merged_ids = self._merged_ids
        length = len(pre_token)
        ids = [
            *map(self._inner_ids.__getitem__, pre_token[:-1]),
            self._final_ids[pre_token[-1]],
            _REMOVED_ID,
        ]
        prev_links = list(range(-1, length))
        next_links = list(range(1, length + 1))
        heap = [
            (rank, left)
            for left in range(length - 1)
            if (rank := ranks[ids[left]].get(ids[left + 1], -1)) >= 0
        ]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_links[left]
            if ranks[ids[left]].get(ids[right]) != rank:
                continue
            ids[left] = token_id = merged_ids[rank]
            ids[right] = _REMOVED_ID
            prev_pos = prev_links[left]
            next_pos = next_links[right]
            next_links[left], prev_links[next_pos] = next_pos, left
            if (rank := ranks[ids[prev_pos]].get(token_id)) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := ranks[token_id].get(ids[next_pos])) is not None:
                heappush(heap, (rank, left))
        return [token_id for token_id in ids if token_id != _REMOVED_ID]


class Vocabulary:
    """Mapping from token ids to the strings produced by the tokenizer's decoder."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        decoder_type = (config["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"The decoder {decoder_type} is not supported")
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(BYTE_SYMBOLS)}
        id_to_bytes = {
            token_id: (
                bytes(symbol_to_byte[symbol] for symbol in token)
                if decoder_type
                else token.encode()
            )
            for token, token_id in config["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        # All unknown ids map to the last entry, which is null.
        self._strings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )
        self._separator = b"" if decoder_type else b" "

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to a string. Invalid UTF-8 bytes become replacement characters."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._strings) - 1
        tokens = self._strings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        null_indices = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
        token_lists = pa.ListArray.from_arrays(
            offsets - np.searchsorted(null_indices, offsets), tokens.drop_null()
        )
        byte_strings = pc.binary_join(token_lists, self._separator).to_pylist()
        return pa.array(
            [raw.decode(errors="replace") for raw in byte_strings], pa.string()
        )
