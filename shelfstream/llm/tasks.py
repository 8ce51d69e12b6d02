"""Utilities for operators that run Python code inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BATCH_SIZE_BYTES = 2 << 20


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the directory the driver imported this library from to the workers' ``PYTHONPATH``.

    This works for a checkout on a single machine or a shared mount. On other clusters, install the
    library on the executors or submit it with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def make_arrow_udf(function: Callable, result_type: str) -> Callable[..., Column]:
    """Create a UDF that runs ``function`` on Arrow arrays.

    The UDF is marked nondeterministic only so that filtering on its result does not run it twice.
    """
    add_library_to_worker_path(SparkSession.active())
    return F.arrow_udf(function, result_type).asNondeterministic()


def slices(array: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of at most a few megabytes, or a single value, to bound memory usage."""
    if len(array) <= 1 or array.nbytes <= _BATCH_SIZE_BYTES:
        yield array
    else:
        yield from slices(array[: len(array) // 2])
        yield from slices(array[len(array) // 2 :])


def values(array: pa.Array) -> Iterator:
    """Yield the array's values as Python objects."""
    for chunk in slices(array):
        yield from chunk.to_pylist()


def batch_by_size(
    items: Iterable, size_of: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Batch items in order, flushing each batch once its total size reaches ``target_size``."""
    batch, current_size = [], 0
    for item in items:
        batch.append(item)
        current_size += size_of(item)
        if current_size >= target_size:
            yield batch
            batch, current_size = [], 0
    if batch:
        yield batch
