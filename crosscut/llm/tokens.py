"""Batch tokenization for byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library.

Words repeat heavily in a corpus, so each batch is split into words without copying, and only distinct words
missing from the worker's cache are tokenized. The caller can supply a custom BPE merge function.
"""

import json
import os
import re
import string
from array import array
from codecs import charmap_decode
from collections.abc import Callable
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from crosscut.llm.batches import build_binary_array, get_data_and_offsets

DEFAULT_VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 650_000
LONGEST_CACHED_WORD = 64

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
BYTE_SYMBOLS = "".join(
    chr(byte if byte in _PRINTABLE else 256 + _UNPRINTABLE.index(byte))
    for byte in range(256)
)

_SPACE, _OPENER, _LETTER, _MARK = 1, 2, 4, 8
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Matches words made of UTF-8 encoded Latin-1 letters.
_PLAIN_WORD_PATTERN = re.compile(
    rb"[ \n]?((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]){1,64})"
)
_PROBE_TEXT = "It's  a Probe, with 12345 Straßen...\n\nÉté\tand  more!\n x_y/z\nEnd. "


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text("utf-8")


class TextEncoder:
    """Batch encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding.

    ``merge_fn`` converts one pre-token, encoded with ``BYTE_SYMBOLS``, to ids and defaults to the tokenizer's model.
    Tokenizers whose tokens span words, or that rewrite the start of a word, are rejected.
    """

    def __init__(
        self, definition: str, merge_fn: Callable[[str], list[int]] | None = None
    ):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenize = tokenizer.model.tokenize
        self._merge = merge_fn or (
            lambda pre_token: [token.id for token in tokenize(pre_token)]
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = {
            token["content"]: token["id"]
            for token in json.loads(definition)["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._folds_case = self._normalize("A") == "a"
        self._drops_space = self._pieces(" a") == ["a"]
        self._byte_classes = _byte_classes(
            "".join(self._special).encode(), {t.encode()[0] for t in self._special}
        )
        self._cache = _WordCache(self._encode_word)
        if (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist()
            != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError("This tokenizer cannot be applied word by word")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets delimiting each text. ``texts`` must not contain nulls."""
        data, offsets = get_data_and_offsets(texts)
        boundaries = self._cuts(data, offsets)
        words = build_binary_array(data, boundaries).dictionary_encode()
        packed_ids = list(
            map(
                self._cache.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)
            )
        )
        ids, word_offsets = get_data_and_offsets(
            pa.array(packed_ids, pa.large_binary()).take(words.indices)
        )
        return (
            ids.view(np.int32),
            word_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find boundaries that no token spans: before a word's leading space, and between a letter and punctuation."""
        classes = np.frombuffer(data.tobytes().translate(self._byte_classes), np.uint8)
        pair_flags = classes[:-1] & (classes[1:] >> 1)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(pair_flags)] = pair_flags & _SPACE
        is_boundary[offsets - 1] = False
        is_boundary[1 : len(pair_flags) + 1] |= pair_flags & _LETTER > 0
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_word(self, word: bytes) -> bytes:
        """Return a word's packed ids. A plain word is one pre-token, so it skips the normalizer and pre-tokenizer."""
        plain_match = _PLAIN_WORD_PATTERN.fullmatch(word)
        if plain_match and (self._drops_space or word[0] != 0x0A):
            pre_token = plain_match[1] if self._drops_space else word
            if self._folds_case:
                pre_token = pre_token.decode().lower().encode()
            if self._drops_space and word != (canonical_word := b" " + pre_token):
                return self._cache[canonical_word]
            return array(
                "I", self._merge(charmap_decode(pre_token, "strict", BYTE_SYMBOLS)[0])
            ).tobytes()
        ids = array("I")
        for part in self._special_pattern.split(word.decode(errors="replace")):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for pre_token in self._pieces(part):
                    ids.extend(self._merge(pre_token))
        return ids.tobytes()

    def _pieces(self, text: str) -> list[str]:
        return [pre_token for pre_token, _ in self._split(self._normalize(text))]


def _byte_classes(special_bytes: bytes, special_lead_bytes: set[int]) -> bytes:
    """Build a table of class flags per byte. In each pair forming a boundary, the second class is one bit higher."""
    return bytes(
        _SPACE * (chr(byte) in string.whitespace)
        + _OPENER
        * (
            byte > 0x20
            and byte not in _UNICODE_SPACE_LEAD_BYTES
            and byte not in special_lead_bytes
        )
        + _LETTER * (chr(byte) in string.ascii_letters)
        + _MARK * (chr(byte) in string.punctuation and byte not in special_bytes)
        for byte in range(256)
    )


class _WordCache(dict):
    """Cache of packed token ids by word. Evicts the newer half when full, since frequent words appear early."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: bytes) -> bytes:
        packed_ids = self._encode(word)
        if len(self) >= CACHED_WORDS:
            oldest_entries = list(islice(self.items(), CACHED_WORDS // 2))
            self.clear()
            self.update(oldest_entries)
        if len(word) <= LONGEST_CACHED_WORD:
            self[word] = packed_ids
        return packed_ids
