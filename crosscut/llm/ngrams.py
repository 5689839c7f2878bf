"""Encoding of texts as symbol sequences and n-grams as integers.

Symbols are the UTF-8 bytes of the lowercased text, so models need no vocabulary and work with any script. Each
n-gram is packed into a single integer. Symbols are never zero, so n-grams of different lengths cannot collide.
Dropping the lowest byte gives the context; dropping the highest gives the next lower-order n-gram.
"""

from collections.abc import Iterator

import numpy as np

MAX_ORDER = 7
WINDOW_SIZE = 2**19
NUM_FAMILY_KEYS = 8

# Marker bytes that never occur in valid UTF-8.
START, END, DITTO = b"\xff", b"\xfe", b"\xfd"

_DIGIT_NORMALIZATION_TABLE = bytes.maketrans(b"123456789", b"000000000")
# Arbitrary odd hash multipliers, one per 8 bytes of a shingle.
_PASSAGE_WEIGHTS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93],
    np.uint64,
)
# One odd multiplier per text segment and family key; each defines a different MinHash permutation.
_KEY_WEIGHTS = np.random.PCG64(0).random_raw((3, NUM_FAMILY_KEYS, 1)) | 1


def to_symbols(text: str, order: int) -> bytes:
    """Normalize case, digits and whitespace, and add start and end markers. Return ``b""`` if there are no words.

    A word that repeats the previous word is replaced with ``DITTO``. Contexts are shorter than words, so without
    this marker the model could not learn that consecutive repeats are rare in trusted text.
    """
    words = text.lower().encode().replace(b"\0", b" ").split()
    if not words:
        return b""
    tokens = [
        words[0],
        *[
            DITTO if word == previous else word
            for previous, word in zip(words, words[1:])
        ],
    ]
    return (
        START * (order - 1)
        + b" ".join(tokens)
        .replace(b" " + DITTO, DITTO)
        .translate(_DIGIT_NORMALIZATION_TABLE)
        + END
    )


def family_keys(symbols: bytes) -> np.ndarray:
    """Compute ``NUM_FAMILY_KEYS`` locality-sensitive hashes. Near-duplicates almost always share at least one.

    Each key combines three independent MinHashes, one per third of the text, over 32-byte shingles that start at
    word boundaries. Texts share a key only if they share shingles in every third, so one common line is not enough.
    """
    width = _PASSAGE_WEIGHTS.nbytes
    padded = b" " + symbols + bytes(width)
    shingles = np.ndarray(len(padded) - width, f"V{width}", padded, strides=(1,))
    word_starts = np.flatnonzero(np.frombuffer(padded, np.uint8) == ord(" "))
    hashes = (
        shingles[word_starts].view("<u8").reshape(len(word_starts), -1)
        @ _PASSAGE_WEIGHTS
    )
    hashes ^= hashes >> 32
    # A word and its repeats belong to every segment they overlap, so no segment is empty.
    boundaries = word_starts.searchsorted(
        [len(symbols) * i // 3 for i in range(4)], "right"
    ).tolist()
    segments = (
        hashes[start - 1 : end] for start, end in zip(boundaries, boundaries[1:])
    )
    return sum(
        (weights * segment).min(axis=1)
        for weights, segment in zip(_KEY_WEIGHTS, segments)
    ).view(np.int64)


def iter_ngram_windows(
    symbols: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(start_offset, ngrams)`` for each window of ``symbols``, with one n-gram ending at each symbol."""
    for start in range(0, len(symbols), WINDOW_SIZE):
        overlap = min(start, 7)
        padded = np.concatenate(
            [
                np.zeros(7 - overlap, np.uint8),
                symbols[start - overlap : start + WINDOW_SIZE],
            ]
        )
        yield start, suffix(
            np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,)), order
        )


def suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & (256**length - 1)


def is_prediction_target(ngrams: np.ndarray) -> np.ndarray:
    """Return a mask that excludes n-grams ending in a start marker, which is only used as context."""
    return suffix(ngrams, 1) != START[0]
