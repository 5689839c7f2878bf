"""DuckDB SQL fragments shared by the ``_sql`` modules."""

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def try_cast_integer(expr: str, sql_type: str = "INTEGER") -> str:
    """Build SQL that casts ``expr`` to an integer if it is an optional sign followed by digits, else yields null."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {sql_type}) END"


def is_decimal(expr: str) -> str:
    return f"regexp_full_match({expr}, 'NaN|{DECIMAL_PATTERN}')"


def fields(line: str, separator: str) -> str:
    """Build SQL that splits a delimited line into a list of unquoted fields, with empty fields as null."""
    return rf"""[
        nullif(CASE WHEN field LIKE '"%"' THEN regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g') ELSE field END, '')
        FOR field IN regexp_extract_all({line} || '{separator}', '("(?:[^"\\]|\\.)*"|[^{separator}]*){separator}', 1)
    ]"""
