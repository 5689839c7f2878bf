"""Strict parsing of raw input text.

Spark's casts accept padding and suffixes such as ``5d``. That is too lenient for separating valid lines from
malformed ones, so every parser here validates the format first and returns null for invalid input.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegerType, IntegralType

INTEGER = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_LINE_BREAK_ESCAPES = {"n": "\n", "r": "\r"}


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed or out of range."""
    if isinstance(data_type, IntegralType):
        return F.when(is_full_match(text, INTEGER), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return F.when(
            is_full_match(text, f"NaN|{DECIMAL_PATTERN}"), text.try_cast(data_type)
        )
    return text.try_cast(data_type)


def parse_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, returning null if invalid or out of range."""
    return parse_as(text, IntegerType())


def split_fields(line: Column, separator: str, escaped_breaks: bool = False) -> Column:
    r"""Split a line on a single-character separator into a variable-length array of fields.

    A field may be enclosed in double quotes, inside which a backslash escapes a quote or a backslash. With
    ``escaped_breaks``, ``\n`` and ``\r`` in quoted fields are decoded as line breaks. Fields are not trimmed.
    """
    sep_regex = re.escape(separator)
    # Fast path: most lines do not need their quotes, and stripping them first halves the time to split.
    is_simple = is_full_match(
        line, rf'(?:(?:"[^"\\{sep_regex}]*+"|[^"{sep_regex}]*+)(?:{sep_regex}|\z))*+'
    )
    field_regex = rf'(?s)("(?:[^"\\]++|\\.)*+"|[^{sep_regex}]*+){sep_regex}'
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(field_regex), 1
    )
    unquoted = F.transform(raw_fields, lambda field: _unquote(field, escaped_breaks))
    return F.when(is_simple, F.split(F.replace(line, F.lit('"')), sep_regex)).otherwise(
        unquoted
    )


def join_fields(fields: Iterable[Column], separator: str) -> Column:
    """Join fields into a line that ``split_fields`` can parse with ``escaped_breaks``. Nulls become empty fields."""

    def quote_field(field: Column) -> Column:
        text = F.regexp_replace(field, r'["\\]', r"\\$0")
        for letter, line_break in _LINE_BREAK_ESCAPES.items():
            text = F.replace(text, F.lit(line_break), F.lit(f"\\{letter}"))
        return F.ifnull(F.concat(F.lit('"'), text, F.lit('"')), F.lit(""))

    return F.concat_ws(separator, *map(quote_field, fields))


def _unquote(field: Column, escaped_breaks: bool) -> Column:
    text = field.substr(F.lit(2), F.length(field) - 2)
    if escaped_breaks:
        for letter, line_break in _LINE_BREAK_ESCAPES.items():
            text = F.regexp_replace(
                text, rf"(?<!\\)((?:\\\\)*+)\\{letter}", f"$1{line_break}"
            )
    return F.when(
        field.like('"%"'), F.regexp_replace(text, r'\\(["\\])', "$1")
    ).otherwise(field)
