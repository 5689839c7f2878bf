"""Tests for job behavior that SQL cannot verify: implementation-defined results, ordering, side outputs, plans, CLI."""

import re
from collections import Counter
from datetime import datetime

import pytest

from crosscut import cli
from crosscut.functions.text import pseudonym
from crosscut.plans import campus, campus_sql, genes, profiling, staff, suite
from crosscut.sources.tables import from_records
from tests import awkward_tables
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    get_physical_plan,
    read_stored_rows,
    write_tables,
)


@pytest.mark.parametrize("job", [staff.salary_ranking, staff.company_top_earners])
def test_rankings_are_sorted_by_rank(spark, medium_dir, job):
    ranks = [row.salary_rank for row in job(spark, medium_dir).collect()]
    assert ranks == sorted(ranks)


def test_senior_top_salaries_accepts_custom_sql(spark, small_dir):
    actual = staff.senior_top_salaries(
        spark, small_dir, "SELECT * FROM employee WHERE age = 30"
    )
    assert {row.age for row in actual.collect()} == {30}


def test_company_pay_summaries_handle_null_salaries(spark, tmp_path, small_dir):
    employees = [
        *[("x", 1, None, "unpaid")] * 20,
        *[("x", 1, None, "one paid")] * 20,
        ("x", 1, 5.0, "one paid"),
    ]
    actual = staff.company_pay_summaries(
        spark, write_tables(tmp_path, small_dir, employees=employees)
    )
    assert to_multiset(actual) == to_multiset(
        [("unpaid", 20, None, None), ("one paid", 21, 5.0, None)]
    )


def test_enrollment_load_counts_rejects_and_writes_typed_valid_rows(
    spark, tmp_path, small_dir
):
    rows = [
        ("1", "KV", "+6"),
        ("1", "KV", "+6"),
        ("", None, "x"),
        ("2", "", "x"),
        ("3", "KV", "7.5"),
    ]
    data_dir = write_tables(
        tmp_path, small_dir, enrollments=[(*row, None, None) for row in rows]
    )
    counters = campus.enrollment_load_counters(spark, data_dir, f"{tmp_path}/table")
    assert dict(counters.collect()) == {
        "no_student": 1,
        "no_course": 1,
        "bad_credits": 1,
        "written": 2,
    }
    assert to_multiset(spark.read.parquet(f"{tmp_path}/table")) == {
        ("1", "KV", 6, None, None): 2
    }


def test_pseudonymizes_senior_student_names(spark, tmp_path, small_dir):
    students = awkward_tables.build_tables()["students"]
    seniors = [
        (name or None, supervisor or None)
        for _, name, semester, supervisor in students
        if semester in ("4", "07", "+4", "2147483647")
    ]
    expected = from_records(spark, seniors, "name string, supervisor string")
    actual = campus.student_pseudonyms(
        spark, write_tables(tmp_path, small_dir, students=students)
    )
    assert to_multiset(actual) == to_multiset(
        expected.select(pseudonym(expected["name"]), "supervisor")
    )


def test_all_rows_share_one_load_timestamp(spark, small_dir):
    start_time = datetime.now()
    rows = campus.add_load_metadata(spark, small_dir).collect()
    [(load_date, load_timestamp, note)] = {row[2:] for row in rows}
    assert (
        start_time <= load_timestamp <= datetime.now()
        and load_date == load_timestamp.date()
        and note is None
    )
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        read_stored_rows(small_dir, "students", "id", "name")
    )


def test_preview_returns_ten_source_rows(spark, small_dir):
    preview = to_multiset(campus.preview_rows(spark, small_dir))
    assert preview.total() == 10 and preview <= to_multiset(
        read_stored_rows(small_dir, "enrollments")
    )


def test_duplicate_rows_are_partitioned_evenly(spark, tmp_path, small_dir):
    data_dir = write_tables(
        tmp_path, small_dir, student_genes=[("1", None, None, "ACGT")] * 6400
    )
    sizes = Counter(
        row.partition_no for row in genes.spread_genes(spark, data_dir).collect()
    )
    assert (
        sorted(sizes) == list(range(32))
        and sizes.total() == 6400
        and max(sizes.values()) <= 250
    )


def test_approx_distinct_counts_are_within_tolerance(spark, medium_dir):
    actual = campus.approx_distinct_values(spark, medium_dir).collect()
    assert len(actual) == 15
    for table, column, value_count, estimate in actual:
        values = [
            value
            for (value,) in read_stored_rows(medium_dir, table, column)
            if value is not None
        ]
        assert value_count == len(values) and estimate == pytest.approx(
            len(set(values)), rel=0.05, abs=2
        )


def test_monthly_merge_resumes_from_saved_state(spark, tmp_path, small_dir):
    tables = {
        name: awkward_tables.build_tables()[name]
        for name in ("students", "courses", "enrollments")
    }
    january_rows = [
        row for row in tables["enrollments"] if row[4] and row[4].month == 1
    ]
    campus.ind_incremental(
        spark,
        write_tables(tmp_path, small_dir, **tables | {"enrollments": january_rows}),
        f"{tmp_path}/state",
    )
    data_dir = write_tables(tmp_path, small_dir, **tables)
    assert_matches_sql(
        campus.ind_incremental(spark, data_dir, f"{tmp_path}/state"),
        campus_sql.IND_INCREMENTAL,
        data_dir,
    )


@pytest.mark.parametrize(
    "job",
    [
        staff.name_list_screening,
        staff.company_counters,
        staff.record_greetings,
        campus.dates_fill_and_shift,
        profiling.ind_partial,
    ],
)
def test_plan_has_single_scan_and_no_python_udfs(spark, small_dir, job):
    plan = get_physical_plan(job(spark, small_dir))
    assert plan.count("FileScan") == 1 and not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "job",
    [
        campus.student_topic_grid,
        campus.supervisor_peer_pairs,
        profiling.approx_column_overlap,
        genes.lcs_threshold_pairs,
    ],
)
def test_pair_generation_uses_equi_joins(spark, small_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop", get_physical_plan(job(spark, small_dir))
    )


def test_senior_top_salaries_pushes_down_filter_and_avoids_full_sort(spark, small_dir):
    plan = get_physical_plan(staff.senior_top_salaries(spark, small_dir))
    assert (
        "GreaterThan(age,95)" in plan
        and "TakeOrderedAndProject" in plan
        and "Exchange" not in plan
    )


def test_suite_writes_every_job_result(spark, tmp_path, small_dir):
    report = suite.run_all_jobs(spark, small_dir, str(tmp_path)).collect()
    assert [(row.run_order, row.job) for row in report] == list(
        enumerate((job.__name__ for job in suite.MAIN_JOBS), 1)
    )
    for row in report:
        assert (
            row.result_rows == spark.read.parquet(f"{tmp_path}/{row.job}").count() > 0
            and row.elapsed_ms >= 0
        )


def test_cli_parses_options():
    options = cli.parse_args(
        [
            "stray",
            "--cores",
            "3",
            "--par",
            "1",
            "--path",
            "data",
            "--partitions",
            "5",
            "--verbose",
        ]
    )
    assert (options.path, options.master, options.partitions) == ("data", "local[3]", 5)
    assert (
        cli.parse_args(["--path", "data", "--cores", "3", "--master", "yarn"]).master
        == "yarn"
    )


def test_cli_runs_jobs_on_input_files(spark, tmp_path, capsys):
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "pairs").write_text("a;b\n1;1\n2;1\n")
    cli.run(
        spark,
        cli.parse_args(
            ["--export", f"{tmp_path}/export", "--output", f"{tmp_path}/out"]
        ),
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/out/export")) == to_multiset(
        [("pairs", 2, "b", "pairs", 1, "a")]
    )
    assert "elapsed_ms" in capsys.readouterr().out
