"""Helpers for processing Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

Built = TypeVar("Built")

SLICE_SIZE = 2**21


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], Built], source: Any
) -> Callable[[], Built]:
    """Return a task-side getter that lazily computes and caches ``factory(source)`` once per Python worker.

    ``source`` is broadcast, so it must be plain data of a bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(state["source"])
        return state["built"]

    return get_or_create


def get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer (zero-copy) and value offsets of a string or binary array that has no nulls."""
    _, offsets, data = (binary_array := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose values are delimited by byte ``offsets``, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slices(offsets: np.ndarray, target_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of whole values spanning about ``target_size`` each, to bound memory use for any batch size."""
    start = 0
    while start < len(offsets) - 1:
        stop = min(
            int(np.searchsorted(offsets, int(offsets[start]) + target_size)),
            len(offsets) - 1,
        )
        yield slice(start, stop)
        start = stop
