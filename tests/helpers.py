"""Test helpers for building small tables and comparing results."""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial, wraps
from inspect import Signature, signature
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison, treating NaNs as equal."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple("<NaN>" if isinstance(v, float) and math.isnan(v) else v for v in row)
        for row in rows
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns) or None
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def write_tables(output_dir: Path, reference_dir: str, **tables: list[tuple]) -> str:
    """Write rows as Parquet tables, using the schemas of the same-named tables in ``reference_dir``."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{reference_dir}/{name}.parquet").remove_metadata()
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as running ``sql`` in DuckDB."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows, expected_rows = (
        to_multiset(row.values() for row in table.to_pylist())
        for table in (actual, expected)
    )
    assert not actual_rows - expected_rows and not expected_rows - actual_rows, (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    )


def check_concurrently(checks: dict[str, Callable[[], None]]) -> None:
    """Run named checks concurrently, since Spark jobs on small tables spend most of their time waiting."""
    with ThreadPoolExecutor(len(checks)) as pool:
        futures = {name: pool.submit(check) for name, check in checks.items()}
    for name, future in futures.items():
        if error := future.exception():
            raise AssertionError(f"Failed for {name}") from error


def parametrize_concurrently(arg_name: str, cases: dict[str, object]):
    """Like ``pytest.mark.parametrize``, but run the named cases concurrently within a single test."""

    def decorator(test_func):
        @wraps(test_func)
        def wrapper(**kwargs):
            check_concurrently(
                {
                    name: partial(test_func, **kwargs, **{arg_name: case})
                    for name, case in cases.items()
                }
            )

        parameters = [
            parameter
            for name, parameter in signature(test_func).parameters.items()
            if name != arg_name
        ]
        wrapper.__signature__ = Signature(parameters)
        return wrapper

    return decorator


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. The plan is final only after ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(job: Callable[[], DataFrame]) -> list[int]:
    """Run ``job`` and return the bytes written by each shuffle in its checkpoint and result plans."""
    with patch.object(
        ClassicFrame, "checkpoint", autospec=True, side_effect=ClassicFrame.checkpoint
    ) as checkpoint_spy:
        result_df = job()
    result_df.collect()
    dfs = [result_df, *(call.args[0] for call in checkpoint_spy.call_args_list)]
    nodes = [df._jdf.queryExecution().executedPlan() for df in dfs]
    shuffle_bytes = []
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        nodes += map(children.apply, range(children.size()))
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange":
            shuffle_bytes.append(node.metrics().apply("shuffleBytesWritten").value())
    return shuffle_bytes


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
