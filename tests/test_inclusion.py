"""Tests for inclusion dependency (IND) discovery, using Python sets as the reference."""

import csv
import random
import re
from datetime import datetime
from itertools import combinations, permutations, product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crosscut.operators import joins
from crosscut.operators.inclusion import composite, sketches, unary
from crosscut.operators.inclusion.incremental import IncrementalValueStore
from crosscut.operators.inclusion.table_set import TableSet
from crosscut.plans import profiling
from crosscut.sources.batch_log import BatchLog
from crosscut.sources.tables import from_records
from tests.helpers import (
    to_multiset,
    get_physical_plan,
    collect_rows,
    read_stored_rows,
    parametrize_concurrently,
)


def make_table_set(spark, tables: dict[str, list[tuple]]) -> TableSet:
    headers = [
        (name, ";".join(["column"] * len(rows[0]))) for name, rows in tables.items()
    ]
    lines = [
        (name, ";".join("" if v is None else str(v) for v in row))
        for name, rows in tables.items()
        for row in rows
    ]
    return TableSet.from_lines(
        *(
            from_records(spark, records, "file_name string, line string")
            for records in (headers, lines)
        )
    )


def read_exported_tables(data_dir: str) -> dict[str, list[tuple]]:
    def parse_line(line: str) -> list[str]:
        return next(
            csv.reader([line], delimiter=";", escapechar="\\", doublequote=False)
        )

    column_counts = {
        name: len(parse_line(header))
        for name, header in read_stored_rows(data_dir, "export_files")
    }
    tables = {}
    for name, _, line in read_stored_rows(data_dir, "export_lines"):
        if line.strip(" "):
            fields = parse_line(line) + [""] * column_counts[name]
            tables.setdefault(name, []).append(
                tuple(field or None for field in fields[: column_counts[name]])
            )
    return tables


@pytest.fixture(scope="module")
def value_sets(medium_dir) -> dict[tuple[str, int], set[str]]:
    return {
        (name, position): set(values) - {None}
        for name, rows in read_exported_tables(medium_dir).items()
        for position, values in enumerate(zip(*rows), 1)
        if any(values)
    }


def test_discovers_inds_in_folder(spark, tmp_path):
    (tmp_path / "dept.csv").write_text(
        '"id";"code";"note"\n"1";"01";\n"2";"02";\n"3";"03";\n'
    )
    (tmp_path / "staff").write_text("id;dept;boss\r\n1;1;\r\n2;1;1\r\n3;2;1")
    (tmp_path / "empty.csv").touch()
    actual = profiling.discover_inds_in_folder(spark, str(tmp_path)).selectExpr(
        "dep_column", "ref_file", "ref_column"
    )
    id_columns = [("dept.csv", "id"), ("staff", "id")]
    assert to_multiset(actual) == to_multiset(
        [
            ("boss", "staff", "dept"),
            *((dep, *ref) for dep in ("id", "dept", "boss") for ref in id_columns),
        ]
    )


def test_reads_plain_text_files_with_underscore_prefix_or_gz_suffix(spark, tmp_path):
    (tmp_path / "_a.csv").write_text("id\n1\n")
    (tmp_path / "a.gz").write_text("key\n1\n2\n")
    assert collect_rows(profiling.discover_inds_in_folder(spark, str(tmp_path))) == [
        ("_a.csv", 1, "id", "a.gz", 1, "key")
    ]


def test_discovers_inds_in_files_with_same_name_and_different_delimiters(
    spark, tmp_path
):
    dep_path, ref_path = paths = [
        f"{tmp_path}/{folder}/t.csv" for folder in ("one", "other")
    ]
    for path, content in zip(map(Path, paths), ("a;b\n1;x,y\n", "c,d\n1,3\n2,4\n")):
        path.parent.mkdir()
        path.write_text(content)
        path.with_name("unlisted.csv").write_text(content)
    assert collect_rows(profiling.discover_inds_in_files(spark, paths, [";", ","])) == [
        (dep_path, 1, "a", ref_path, 1, "c")
    ]
    assert profiling.discover_inds_in_files(spark, []).isEmpty()


def test_ind_discovery_scales_to_many_tables(spark):
    headers = spark.range(120_000).selectExpr(
        "string(id) AS file_name", "'key' AS line"
    )
    tables = TableSet.from_lines(
        headers,
        headers.selectExpr("file_name", "string(int(file_name) % 119999) AS line"),
    )
    actual = tables.locate(unary.find_exact_inclusions(tables)).select(
        "dep_table", "ref_table"
    )
    assert to_multiset(actual) == to_multiset([("0", "119999"), ("119999", "0")])


def test_missing_folder_returns_empty_results(spark, tmp_path):
    assert profiling.discover_inds_in_folder(spark, f"{tmp_path}/missing").isEmpty()
    assert profiling.profile_folder(spark, f"{tmp_path}/missing").isEmpty()


@pytest.mark.parametrize("columnar", [[], ["typed", "texts"]])
def test_typed_values_are_compared_as_strings(spark, columnar):
    typed_df = from_records(
        spark,
        [(1, 1.0, 1e7, datetime(2024, 1, 2, 3, 4, 5, 600_000), [1])],
        "whole int, one double, large double, `a.t` timestamp_ntz, nested array<int>",
    )
    strings_df = from_records(
        spark,
        [("1", "1.0", "10000000.0", "2024-01-02 03:04:05.6")],
        "a string, b string, c string, d string",
    )
    blanks_df = from_records(spark, [("", "", None, None)], strings_df.schema)
    tables = TableSet.from_frames(
        {"typed": typed_df, "texts": strings_df.union(blanks_df)}, columnar
    )
    assert unary.find_exact_inclusions(tables).count() == 8
    actual = (
        tables.locate(unary.find_exact_inclusions(tables))
        .where("dep_table = 'typed'")
        .select("dep_column", "ref_column")
    )
    assert to_multiset(actual) == to_multiset(
        [("whole", "a"), ("one", "b"), ("large", "c"), ("a.t", "d")]
    )


@pytest.mark.parametrize("width", [130, 600])
def test_handles_schemas_wider_than_bitmap_word_or_bitmap_limit(spark, width):
    rng = random.Random(width)
    columns = [rng.choices(range(i % 50, i % 50 + 4), k=4) for i in range(width)]
    expected = [
        (a, b, len(set(columns[a])))
        for a, b in permutations(range(width), 2)
        if set(columns[a]) <= set(columns[b])
    ]
    assert to_multiset(
        unary.find_exact_inclusions(
            make_table_set(spark, {"wide": list(zip(*columns))})
        )
    ) == to_multiset(expected)


def brute_force_maximal_inds(tables: dict[str, list[tuple]]) -> list[tuple]:
    def project_non_null(name: str, positions) -> set[tuple]:
        return {
            values
            for row in tables[name]
            if None not in (values := tuple(row[pos - 1] for pos in positions))
        }

    def is_valid_ind(dep: str, ref: str, ind) -> bool:
        left, right = zip(*ind)
        return len(set(left)) == len(set(right)) == len(
            ind
        ) and set() < project_non_null(dep, left) <= project_non_null(ref, right)

    results = []
    for dep, ref in permutations(tables, 2):
        dep_columns, ref_columns = (
            range(1, len(tables[name][0]) + 1) for name in (dep, ref)
        )
        valid_inds, level = set(), {frozenset()}
        while level:
            extensions = {
                ind | {pair}
                for ind in level
                for pair in product(dep_columns, ref_columns)
            } - level
            candidates = [
                ind for ind in extensions if all(ind - {pair} in level for pair in ind)
            ]
            level = {ind for ind in candidates if is_valid_ind(dep, ref, ind)}
            valid_inds |= level
        for ind in valid_inds:
            if len(ind) > 1 and not any(ind < other for other in valid_inds):
                left, right = map(list, zip(*sorted(ind)))
                results.append((dep, left, ref, right, len(ind)))
    return sorted(results)


@parametrize_concurrently("seed", {f"seed {seed}": seed for seed in range(4)})
def test_composite_inds_match_brute_force(spark, seed):
    rng = random.Random(seed)
    parent = [
        tuple(rng.randrange(2 + column) for column in range(5)) for _ in range(14)
    ]
    child = [
        tuple(None if rng.random() < 0.2 else value for value in reversed(row))
        for row in parent[:8]
    ]
    tables = {
        "parent": parent,
        "child": [*child, (None, 0, 1, 2, None)],
        "other": [row[1:] for row in parent[:3]],
    }
    assert collect_rows(
        composite.find_composite_inclusions(make_table_set(spark, tables))
    ) == brute_force_maximal_inds(tables)


def test_row_with_null_can_violate_ind_satisfied_by_complete_rows(spark):
    parent = [
        (f"a{a}", f"b{b}", f"c{c}", f"d{(a + b + c) % 2}", "e")
        for a in (0, 1)
        for b in (0, 1)
        for c in (0, 1)
    ]
    tables = {"parent": parent, "child": [parent[0], ("a0", "b0", "c0", "d1", None)]}
    assert collect_rows(
        composite.find_composite_inclusions(make_table_set(spark, tables))
    ) == brute_force_maximal_inds(tables)


def test_finds_high_arity_ind_without_enumerating_subsets(spark):
    rows = [tuple(f"{column}-{i}" for column in range(22)) for i in range(4)]
    positions = list(range(1, 23))
    actual = composite.find_composite_inclusions(
        make_table_set(spark, {"all": rows, "some": rows[:2]})
    )
    assert collect_rows(actual) == [("some", positions, "all", positions, 22)]


def test_one_hot_columns_match_in_every_permutation(spark):
    rows = [
        tuple(int(column == active_column) for column in range(7))
        for active_column in range(7)
    ]
    actual = composite.find_composite_inclusions(
        make_table_set(spark, {"all": [*rows, (2,) * 7], "some": rows})
    )
    positions = range(1, 8)
    assert collect_rows(actual) == [
        ("some", list(positions), "all", list(order), 7)
        for order in permutations(positions)
    ]


def test_composite_inds_of_exported_tables_match_brute_force(spark, small_dir):
    expected = [
        (dep, ",".join(map(str, left)), ref, ",".join(map(str, right)), arity)
        for dep, left, ref, right, arity in brute_force_maximal_inds(
            read_exported_tables(small_dir)
        )
    ]
    assert to_multiset(profiling.ind_nary(spark, small_dir)) == to_multiset(expected)


def test_minimal_keys_of_exported_tables_match_brute_force(spark, small_dir):
    expected = []
    for name, rows in read_exported_tables(small_dir).items():
        keys, non_null_columns = [], [
            position for position, values in enumerate(zip(*rows), 1) if all(values)
        ]
        for columns in (
            columns
            for arity in range(len(non_null_columns))
            for columns in combinations(non_null_columns, arity + 1)
        ):
            is_key = len(
                {tuple(row[pos - 1] for pos in columns) for row in rows}
            ) == len(set(rows))
            if is_key and not any(set(key) < set(columns) for key in keys):
                keys.append(columns)
        expected += [
            (name, ",".join(map(str, key)), len(key), len(set(rows))) for key in keys
        ]
    assert to_multiset(profiling.minimal_keys(spark, small_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "collide", [False, True], ids=["distinct hashes", "colliding hashes"]
)
def test_hash_based_duplicate_check_is_exact(spark, monkeypatch, collide):
    if collide:
        monkeypatch.setattr(
            composite,
            "_values_hash",
            lambda: F.xxhash64(composite._values_at_positions()) % 7,
        )
    rows = [[str(i % 20), str(i // 20), str(min(i, 398))] for i in range(400)]
    df = from_records(
        spark, [(0, row) for row in rows], "first_id int, fields array<string>"
    )
    candidates = [(0, [1, 2], 400), (0, [1, 3], 400), (0, [2, 3], 400)]
    actual = composite._check_duplicates_by_hash(
        df, from_records(spark, candidates, "scope int, items array<int>, size long")
    )
    assert sorted(collect_rows(actual)) == [
        (0, [1, 2], False),
        (0, [1, 3], False),
        (0, [2, 3], True),
    ]


def test_witness_sample_is_bounded_and_uses_no_python_udfs(spark):
    witnesses = sketches.sample_witnesses(
        spark.range(100_000).selectExpr("0 AS column_id", "xxhash64(id) AS value")
    )
    assert (
        not re.search("Python|Arrow|Pandas", get_physical_plan(witnesses))
        and 128 <= witnesses.count() <= 384
    )


@pytest.mark.parametrize("max_broadcast", [0, 10**8])
def test_approximate_inds_have_full_recall_and_high_containment(
    spark, monkeypatch, medium_dir, value_sets, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast)
    containment = {
        (*a, *b): len(value_sets[a] & value_sets[b]) / len(value_sets[a])
        for a, b in permutations(value_sets, 2)
    }
    actual = to_multiset(profiling.ind_approximate(spark, medium_dir))
    assert all(actual[pair] == 1 for pair, ratio in containment.items() if ratio == 1)
    assert all(containment[pair] >= 0.9 for pair in actual)


def test_column_overlap_approximates_jaccard_similarity(spark, medium_dir, value_sets):
    expected = {
        (*a, *b): len(value_sets[a] & value_sets[b])
        / len(value_sets[a] | value_sets[b])
        for a, b in permutations(value_sets, 2)
        if a[0] < b[0]
    }
    actual = profiling.approx_column_overlap(spark, medium_dir).collect()
    assert len(actual) == len(expected) and {
        row[:4]: row.similarity for row in actual
    } == pytest.approx(expected, abs=0.05)


def test_sketches_stay_accurate_at_high_cardinality(spark):
    dfs = {
        "a": spark.range(300_000).selectExpr("string(id)"),
        "b": spark.range(100_000, 400_000).selectExpr("string(id)"),
    }
    assert sketches.estimate_similarity(
        TableSet.from_frames(dfs)
    ).first().similarity == pytest.approx(0.5, abs=0.02)
    assert sketches.estimate_distinct(
        dfs["a"]
    ).first().distinct_estimate == pytest.approx(300_000, rel=0.03)


def test_foreign_key_selection_excludes_spurious_inds(spark, medium_dir):
    foreign_keys_df = profiling.foreign_key_selection(spark, medium_dir).where(
        "is_foreign_key"
    )
    referencing_files = {
        ("zones.csv", "zone_id"): ["depots.csv"],
        ("depots.csv", "depot_id"): [
            "makers.csv",
            "buyers.csv",
            "buyers_backup",
            "offers.csv",
            "positions.csv",
        ],
        ("makers.csv", "maker_id"): ["offers.csv", "positions.csv"],
        ("buyers.csv", "buyer_id"): ["buyers_backup", "purchases.csv", "returns.txt"],
        ("articles.csv", "article_id"): ["offers.csv", "positions.csv", "returns.txt"],
        ("purchases.csv", "purchase_id"): ["positions.csv", "returns.txt"],
    }
    assert set(
        collect_rows(
            foreign_keys_df.select("dep_file", "dep_column", "ref_file", "ref_column")
        )
    ) == {
        *(
            (file, column, ref_file, column)
            for (ref_file, column), files in referencing_files.items()
            for file in files
        ),
        ("offers.csv", "depot code", "depots.csv", "code"),
        ("makers.csv", "parent_id", "makers.csv", "maker_id"),
        ("articles.csv", "successor_id", "articles.csv", "article_id"),
    }


def test_value_store_is_not_broadcast_when_merging_batch(spark, tmp_path, monkeypatch):
    store = IncrementalValueStore(spark, str(tmp_path), ["id"])
    appended_dfs = []
    store.merge("2024-01", spark.range(100))
    monkeypatch.setattr(BatchLog, "append", lambda _, name, df: appended_dfs.append(df))
    store.merge("2024-02", spark.range(98, 102))
    assert sorted(value for _, value in collect_rows(appended_dfs[0]) if value) == [
        "100",
        "101",
    ]
    assert "Broadcast" not in get_physical_plan(appended_dfs[0])


def test_value_store_resumes_and_ignores_duplicate_batch(spark, tmp_path):
    def make_keys_df(*keys):
        return from_records(spark, [(key,) for key in keys], "key string")

    IncrementalValueStore(spark, str(tmp_path), ["key"]).merge(
        "2024-01", make_keys_df("a", "a", None)
    )
    resumed_store = IncrementalValueStore(spark, str(tmp_path), ["key"])
    resumed_store.merge("2024-01", make_keys_df("ignored"))
    resumed_store.merge("2024-03", make_keys_df("a"))
    resumed_store.merge("2024-04", make_keys_df("a", "stray"))
    with pytest.raises(ValueError, match="older"):
        resumed_store.merge("2024-02", make_keys_df("late"))
    history = resumed_store.history({"keys": make_keys_df("a", "b")}).select(
        "delivery", "dep_values", "missing_values", "holds"
    )
    assert sorted(collect_rows(history)) == [
        ("2024-01", 1, 0, True),
        ("2024-03", 1, 0, True),
        ("2024-04", 2, 1, False),
    ]
