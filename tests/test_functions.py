import math
import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from crosscut.functions.parsing import join_fields, parse_as, split_fields
from crosscut.functions.text import to_canonical_string, normalize_key, pseudonym
from tests.helpers import to_multiset


def assert_column_function_outputs(
    spark, column_func, cases: dict, input_type: str = "string"
) -> None:
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"given {input_type}"
    )
    assert [
        row[0] for row in input_df.select(column_func(F.col("given"))).collect()
    ] == list(cases.values())


def test_parse_integer_accepts_optional_sign_and_ascii_digits_within_range(spark):
    valid_cases = {"+29": 29, "052": 52, "-2147483648": -(2**31), "0" * 30 + "7": 7}
    invalid_cases = dict.fromkeys(
        ["41.0", " 5", "5\n", "", "2147483648", "٤", "1e3", None]
    )
    assert_column_function_outputs(
        spark, lambda text: parse_as(text, IntegerType()), valid_cases | invalid_cases
    )


def test_parse_double_accepts_only_decimals_or_nan(spark):
    texts_df = spark.createDataFrame(
        [(text,) for text in ("6.25E4", "-.5", "NaN", "nan", "5d", " 1", "Infinity")],
        "text string",
    )
    assert to_multiset(
        texts_df.select(parse_as(F.col("text"), DoubleType()))
    ) == to_multiset([(62500.0,), (-0.5,), (math.nan,), *[(None,)] * 4])


def test_split_fields_ignores_quoted_delimiters(spark):
    cases = {
        "a;;b;": ["a", "", "b", ""],
        '"a;b";"";" "': ["a;b", "", " "],
        '"a";b\\;""': ["a", "b\\", ""],
        '5" disk;"a"b': ['5" disk', '"a"b'],
        r'"say \"x\";";"ends\\";raw\\': ['say "x";', "ends\\", r"raw\\"],
        '"' + r"\"x" * 20_000 + '"': ['"x' * 20_000],
    }
    assert_column_function_outputs(spark, lambda line: split_fields(line, ";"), cases)


def test_formats_doubles_without_scientific_notation(spark):
    rng = random.Random(0)
    numbers = [1.0, 1e7, -1.25e10, 12345678.9, 1e-4, -1.5e-7, 0.001, 0.0]
    numbers += [
        float(f"{rng.randrange(1, 10**6)}e{rng.randrange(-15, 9)}") for _ in range(200)
    ]
    cases = {number: np.format_float_positional(number, trim="0") for number in numbers}
    assert_column_function_outputs(
        spark, lambda number: to_canonical_string(number, DoubleType()), cases, "double"
    )


def test_key_normalization(spark):
    cases = {
        " 007 ": "7",
        "000": "0",
        "0a0": "0a0",
        "DP-É": "dp-É",
        "\t1": "\t1",
        "-01": "-01",
        "  ": "",
    }
    assert_column_function_outputs(spark, normalize_key, cases)


def test_pseudonyms_are_stable(spark):
    assert_column_function_outputs(
        spark, pseudonym, {"Kaluna": -726034657, "Spark": 228093765, None: 42}
    )


def test_joined_fields_round_trip_as_single_line(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product('n,"\\\n\r', repeat=length)
    ]
    input_df = spark.createDataFrame(
        list(zip(texts, reversed(texts))), "a string, b string"
    )
    line = join_fields([input_df["a"], input_df["b"]], ",")
    for first, second, serialized, parsed in input_df.select(
        "*", line, split_fields(line, ",", escaped_breaks=True)
    ).collect():
        assert parsed == [first, second] and not set(serialized) & set("\r\n")
