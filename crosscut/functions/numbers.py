"""Numeric expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_known(number: Column | str) -> Column:
    """Check that a number is neither null nor NaN. Spark sorts NaN above every other value."""
    return F.isnotnull(number) & ~F.isnan(number)


def is_finite(number: Column) -> Column:
    """Check that a number is not null, NaN or infinite."""
    return number.isNotNull() & (F.abs(number) < float("inf"))


def scale_and_shift(number: Column, factor: float, offset: float) -> Column:
    """Compute ``number * factor + offset`` in double precision to avoid integer overflow."""
    return number.cast("double") * factor + offset


def deterministic_uniform(key: Column | str, seed: int) -> Column:
    """Hash ``key`` to a pseudorandom number in [0, 1) that is stable across runs, partitionings and retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(2**53)


def numeric_array_literal(numbers: Iterable[float], element_type: str) -> Column:
    """Build a constant, non-empty array from a single literal; ``lit`` would create one literal per element."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(
        f"array<{element_type}>"
    )
