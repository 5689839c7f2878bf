"""Row-wise longest common substring of two columns."""

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Direct search is faster than sorting when either string is at most this long.
_MAX_SEARCH_LENGTH = 1_500
_TAIL_LENGTH = 12


def longest_common_substring(first: Column | str, second: Column | str) -> Column:
    """Return the longest common substring, or null if either input is null.

    Ties resolve to the earliest match in ``second``. Pairs where one string is a prefix or suffix of the
    other, including empty and equal strings, are resolved in the JVM without sending their text to Python.
    """
    first, second = (
        F.col(column) if isinstance(column, str) else column
        for column in (first, second)
    )
    affix_match = F.when(first.startswith(second) | first.endswith(second), second)
    affix_match = affix_match.when(
        second.startswith(first) | second.endswith(first), first
    )
    needs_udf = first.isNotNull() & second.isNotNull() & affix_match.isNull()
    return F.ifnull(
        affix_match,
        F.arrow_udf(_match_batch, StringType())(
            F.when(needs_udf, first), F.when(needs_udf, second)
        ),
    )


def _match_batch(firsts: pa.Array, seconds: pa.Array) -> pa.Array:
    return pa.array(
        map(_match_pair, firsts.to_pylist(), seconds.to_pylist()),
        pa.string(),
        size=len(firsts),
    )


def _match_pair(first: str | None, second: str | None) -> str | None:
    if first is None or second is None:
        return None
    start, length = (
        by_searching
        if min(len(first), len(second)) <= _MAX_SEARCH_LENGTH
        else by_ranking
    )(first, second)
    return second[start : start + length]


def by_searching(first: str, second: str) -> tuple[int, int]:
    """Return ``(start in second, length)`` of the longest common substring using a sliding window.

    The window moves over ``second`` and is always one character longer than the best match so far.
    """
    best_start = best_length = start = 0
    while (end := start + best_length + 1) <= len(second):
        if best_length > _TAIL_LENGTH and second[end - _TAIL_LENGTH : end] not in first:
            start = end - _TAIL_LENGTH
        elif second[start:end] in first:
            candidate_ends = range(end, len(second) + 1)
            best_length += bisect_left(
                candidate_ends,
                True,
                key=lambda stop, begin=start: second[begin:stop] not in first,
            )
            best_start = start
        start += 1
    return best_start, best_length


def by_ranking(first: str, second: str) -> tuple[int, int]:
    """Return the same result as ``by_searching`` in O(n log^2 n) using prefix doubling.

    Substrings of each length are ranked from the ranks of shorter substrings.
    """
    code_points = np.frombuffer((first + second).encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    ranks = np.insert(code_points + 1, len(first), 0)

    def find_match_starts(substring_ranks: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            np.isin(
                substring_ranks[len(first) + 1 :],
                substring_ranks[: len(first)],
                kind="table",
            )
        )

    if not len(find_match_starts(ranks)):
        return 0, 0
    length, step, is_doubling = 1, 1, True
    while step:
        next_ranks = np.unique(ranks[:-step] << 32 | ranks[step:], return_inverse=True)[
            1
        ]
        if len(find_match_starts(next_ranks)):
            ranks, length = next_ranks, length + step
        else:
            is_doubling = False
        step = length if is_doubling else step // 2
    return int(find_match_starts(ranks)[0]), length
