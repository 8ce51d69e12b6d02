"""Materialize intermediate results in the cluster's shared storage.

Everything is written under ``spark.checkpoint.dir``, so data survives executor loss. Job results
are read lazily from there, so cleanup is left to the directory's retention policy. Only streaming
and iterative jobs, whose storage would grow without bound, delete results they no longer need.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfstream.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared scratch directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfstream-"))
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{shared_folder(spark)}/shelfstream/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if ``path`` already exists."""
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to an intermediate table (a *step*) in shared storage, truncating its lineage.

    Unlike ``DataFrame.checkpoint``, a written table gives the planner accurate size statistics and
    supports column pruning. ``options`` are passed to the Parquet writer.
    """
    path = new_workspace(df.sparkSession, "step")
    materialized_df = write_table(df, path, **options)
    if (cleanup := _cleanup.get()) is not None:
        cleanup.callback(Folder(df.sparkSession, path).remove)
    return materialized_df


def materialize_measured(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df``, collecting its row count (``rows``) and ``metrics`` in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(
        df.observe(observation, F.expr("count(*) AS rows"), *metric_cols)
    )
    return materialized_df, observation.get


def materialize_large_rows(df: DataFrame) -> DataFrame:
    """Materialize rows with full message payloads for reuse, as zstd-compressed Parquet.

    Caching would store each input split decompressed, as one block many times the split's size.
    A materialized table is read back in bounded splits and uses about as much disk as the input.
    """
    return materialize(df, compression="zstd")


def cache_or_materialize(df: DataFrame) -> DataFrame:
    """Cache or materialize ``df`` for reuse, choosing the cheapest option its lifetime allows.

    Inside :func:`temporary_steps` it is cached until exit, and lost blocks are recomputed.
    Elsewhere it would never be unpersisted, so it is materialized instead. For rows with full
    message payloads, use :func:`materialize_large_rows`.
    """
    cleanup = _cleanup.get()
    return materialize(df) if cleanup is None else cleanup.enter_context(cached(df))


@contextmanager
def temporary_steps() -> Iterator[ExitStack]:
    """On exit, delete only the intermediate tables that this thread materialized in the context.

    To defer cleanup, take ownership by calling ``pop_all()`` on the yielded ``ExitStack``.
    """
    with ExitStack() as cleanup:
        token = _cleanup.set(cleanup)
        try:
            yield cleanup
        finally:
            _cleanup.reset(token)


class IterationMaterializer:
    """Manages intermediate tables for loops where each iteration reads only the previous one's."""

    def __init__(self) -> None:
        self._last_steps = ExitStack()

    @contextmanager
    def next(self) -> Iterator[None]:
        """Run an iteration, then delete the previous iteration's intermediate tables."""
        with temporary_steps() as cleanup:
            yield
            self._last_steps.close()
            self._last_steps = cleanup.pop_all()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` across actions and unpersist it on exit. Lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def default_settings(spark: SparkSession, wanted: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the ``wanted`` settings that are not already set on the session."""
    unset_keys = [name for name in wanted if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, wanted[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
