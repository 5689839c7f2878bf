"""Expressions for formatting, normalizing and hashing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, DoubleType, FloatType

FINGERPRINT_BYTES = 16

# A number format with enough decimal places for the smallest double.
_ALL_DIGITS = "0.0" + "#" * 339


def sentence(*parts: str | Column) -> Column:
    """Concatenate string literals and column values, rendering null values as ``null``."""
    return F.concat(
        *(
            (
                F.lit(part)
                if isinstance(part, str)
                else F.ifnull(part.cast("string"), F.lit("null"))
            )
            for part in parts
        )
    )


def format_record(record: Column, type_name: str, fields: list[str]) -> Column:
    """Format a struct as ``Type(field=value, ...)``, returning null for a null record."""
    assignments = F.concat_ws(
        ", ", *(sentence(f"{field}=", record[field]) for field in fields)
    )
    return F.when(record.isNotNull(), sentence(f"{type_name}(", assignments, ")"))


def to_canonical_string(value: Column, data_type: DataType) -> Column:
    """Convert a value to a canonical string for comparison across data types.

    Floating-point numbers have at least one decimal place and never use scientific notation.
    """
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    text = value.cast("string")
    if not isinstance(data_type, (FloatType, DoubleType)):
        return text
    fixed_point = F.call_function(
        "format_number", text.cast("double"), F.lit(_ALL_DIGITS)
    )
    return F.when(text.contains("E"), fixed_point).otherwise(text)


def normalize_key(value: Column) -> Column:
    """Trim spaces, lowercase ASCII letters and strip leading zeros from all-digit keys."""
    lowercased = F.translate(
        F.trim(value), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.regexp_replace(lowercased, r"\A(?=[0-9]++\z)0+(?=[0-9])", "")


def pseudonym(name: Column) -> Column:
    """Pseudonymize a name with a stable 32-bit Murmur3 hash. This is not cryptographically secure."""
    return F.hash(name)


def fingerprint_hex(*cols: Column | str) -> Column:
    """Return ``fingerprint`` as a hexadecimal string."""
    halves = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *cols)), FINGERPRINT_BYTES, "0")
        for seed in (1, 2)
    )
    return F.concat(*halves)


def fingerprint(*cols: Column | str) -> Column:
    """Compute a 128-bit hash, wide enough to make collisions negligible across trillions of inputs."""
    return F.unhex(fingerprint_hex(*cols))
