"""Every job that has SQL beside it gives the same table as that SQL."""

from functools import partial
from importlib import import_module

import pytest

from crosscut.plans import (
    profiling,
    profiling_sql,
    staff,
    staff_sql,
    streams,
    streams_sql,
)
from crosscut.plans.profiling import WAREHOUSE_TABLES
from crosscut.sources import lines
from tests import awkward_tables
from tests.helpers import (
    assert_matches_sql,
    check_concurrently,
    read_stored_rows,
    write_tables,
)


def _jobs_with_sql():
    for module in ("staff", "campus", "profiling", "genes", "trees", "streams"):
        jobs = import_module(f"crosscut.plans.{module}")
        statements = import_module(f"crosscut.plans.{module}_sql")
        for name, sql in vars(statements).items():
            if (
                name.isupper()
                and not name.startswith("_")
                and hasattr(jobs, name.lower())
            ):
                yield pytest.param(getattr(jobs, name.lower()), sql, id=name.lower())


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory, small_dir):
    warehouse = {}
    for name in WAREHOUSE_TABLES:
        rows = read_stored_rows(small_dir, name)[:20]
        warehouse[name] = [
            *rows,
            tuple("" if isinstance(value, str) else None for value in rows[0]),
        ]
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        small_dir,
        **awkward_tables.build_tables(),
        **warehouse,
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, small_dir):
    tables = {name: [] for name in (*awkward_tables.build_tables(), *WAREHOUSE_TABLES)}
    return write_tables(tmp_path_factory.mktemp("empty"), small_dir, **tables)


@pytest.mark.parametrize(("job", "sql"), list(_jobs_with_sql()))
def test_job_matches_its_sql(spark, small_dir, awkward_dir, empty_dir, job, sql):
    def check(data_dir: str) -> None:
        assert_matches_sql(job(spark.newSession(), data_dir), sql, data_dir)

    check_concurrently(
        {
            data_dir: partial(check, data_dir)
            for data_dir in (small_dir, awkward_dir, empty_dir)
        }
    )


def test_restoring_files_in_many_volumes_changes_no_result(
    spark, awkward_dir, monkeypatch
):
    def check(job, sql: str) -> None:
        assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)

    monkeypatch.setattr(lines, "MIN_VOLUME_LINES", 1)
    statements = {
        staff.employee_csv_load: staff_sql.EMPLOYEE_CSV_LOAD,
        streams.stream_employee_ingest: streams_sql.STREAM_EMPLOYEE_INGEST,
        profiling.ind_discover_folder: profiling_sql.IND_DISCOVER_FOLDER,
        profiling.folder_inventory: profiling_sql.FOLDER_INVENTORY,
        profiling.text_line_search: profiling_sql.TEXT_LINE_SEARCH,
    }
    check_concurrently(
        {job.__name__: partial(check, job, sql) for job, sql in statements.items()}
    )
