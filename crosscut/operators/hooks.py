"""Hooks that run user-defined Python functions on the executors.

Rows are transferred to Python in Arrow batches and passed to the function as dicts. Prefer native column
expressions where possible.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosscut.sources.tables import as_struct

Record = dict[str, Any]

ROWS_PER_BATCH = 10_000
FOLD_FAN_IN = 256


def _map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[Record]], Iterable[Record]],
    schema: StructType | str,
) -> DataFrame:
    spark_schema = as_struct(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(func(row for batch in batches for row in batch.to_pylist()))
        while chunk := list(islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(map_batches, spark_schema)


def map_rows(
    df: DataFrame, func: Callable[[Record], Record], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each row. The returned rows must match ``schema``."""
    return _map_partitions(df, lambda partition: map(func, partition), schema)


def filter_rows(df: DataFrame, predicate: Callable[[Record], Any]) -> DataFrame:
    """Return the rows that satisfy ``predicate``, unchanged."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                pa.array(
                    [bool(predicate(row)) for row in batch.to_pylist()], pa.bool_()
                )
            )

    return df.mapInArrow(filter_batches, df.schema)


class Group:
    """Single-pass iterable over the rows for one key, sorted ascending by all columns with nulls first.

    ``len`` is known up front, so medians and other order statistics do not require materializing the rows.
    """

    def __init__(self, size: int, entries: Iterator[Record]):
        self._size, self._entries = size, entries

    def __len__(self) -> int:
        return self._size

    def __iter__(self) -> Iterator[Record]:
        return (dict(row) for row, count in self.counted() for _ in range(count))

    def counted(self) -> Iterator[tuple[Record, int]]:
        """Return an iterator of ``(row, count)`` pairs, one per distinct row."""
        return map(itemgetter("row", "repeats"), self._entries)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Any, Group], Record],
    schema: StructType | str,
) -> DataFrame:
    """Call ``func(key_value, group)`` for each value of ``key``, including null, to produce one ``schema`` row each.

    Duplicate rows are first counted in a distributed aggregation, so a task receives only a group's distinct rows.
    Spark sorts them, spilling to disk if needed, and streams them to ``func``. All columns must be sortable.
    """
    row_counts = (
        df.select(F.col(key).alias("key"), F.struct("*").alias("row"))
        .groupBy("key", "row")
        .agg(F.count("*").alias("repeats"))
        .withColumn("size", F.sum("repeats").over(Window.partitionBy("key")))
        .sortWithinPartitions("key", "row")
    )

    def apply_to_groups(partition: Iterator[Record]) -> Iterator[Record]:
        # Compare keys by repr, because NaN does not equal itself in Python.
        for _, group in groupby(partition, lambda entry: repr(entry["key"])):
            first = next(group)
            yield func(first["key"], Group(first["size"], chain([first], group)))

    return _map_partitions(row_counts, apply_to_groups, schema)


def fold(
    df: DataFrame,
    merge_fn: Callable[[Record, Record], Record],
    initial: Record | None = None,
    fan_in: int = FOLD_FAN_IN,
) -> DataFrame:
    """Reduce all rows to one with an associative, commutative ``merge_fn``, applying ``initial`` exactly once.

    Each partition is reduced locally, then the partial results are tree-reduced ``fan_in`` at a time.
    """

    def fold_partition(partition: Iterator[Record]) -> list[Record]:
        first = next(partition, None)
        return [] if first is None else [reduce(merge_fn, partition, first)]

    def fold_with_initial(partition: Iterator[Record]) -> list[Record]:
        return fold_partition(chain([] if initial is None else [initial], partition))

    partials = _map_partitions(df, fold_partition, df.schema)
    num_partitions = df.rdd.getNumPartitions()
    while (num_partitions := math.ceil(num_partitions / fan_in)) > 1:
        partials = _map_partitions(
            partials.repartition(num_partitions), fold_partition, df.schema
        )
    return _map_partitions(partials.repartition(1), fold_with_initial, df.schema)
