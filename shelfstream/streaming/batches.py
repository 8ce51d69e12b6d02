"""Run a function on every micro-batch of a stream."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfstream.sources.files import Folder
from shelfstream.workspace import default_settings, materialize, temporary_steps

ZERO_INTERVAL = "0 seconds"
"""Trigger: start each batch as soon as the previous one finishes, until the job is stopped."""

AVAILABLE_NOW = "available-now"
"""Trigger: process all available data, then stop."""

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Batch(NamedTuple):
    """One micro-batch. Its ``label`` is unique and stable across retries."""

    rows: DataFrame
    number: int
    label: str


def start_batches(
    stream: DataFrame,
    handler: Callable[[Batch], None],
    checkpoint: str,
    trigger: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each batch to ``handler`` and then commits it to ``checkpoint``.

    ``trigger`` is an interval such as ``"30 seconds"``, ``ZERO_INTERVAL`` or ``AVAILABLE_NOW``.
    After a failure, the uncommitted batch is retried with the same rows and label.
    Anything ``handler`` materializes is cleaned up when it returns.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so it survives restarts.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_steps():
            handler(Batch(batch_df, batch_id, f"{query_id}-{batch_id}"))

    trigger_options = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger_options).foreachBatch(process_batch).start()


def start_stateful_batches(
    stream: DataFrame,
    handler: Callable[[Batch], None],
    checkpoint: str,
    trigger: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Like :func:`start_batches`, for a stream that uses Spark's state store.

    Uses RocksDB unless the session configures a provider, so a batch's cost depends only on the
    keys it touches. ``handler`` must read each batch once, or skip it if its label is committed.
    """
    spark = stream.sparkSession
    may_be_retry = "offsets" in Folder(spark, checkpoint).names()

    def process_stateful_batch(batch: Batch) -> None:
        # Spark commits state only if the batch is read, and the handler might skip a retried one.
        nonlocal may_be_retry
        handler(batch._replace(rows=materialize(batch.rows)) if may_be_retry else batch)
        may_be_retry = False

    with default_settings(spark, _STATE_STORE_CONF):
        return start_batches(
            stream, process_stateful_batch, checkpoint, trigger, output_mode
        )


def state_path(checkpoint: str, name: str) -> str:
    """Return the path of a job's state table, inside its checkpoint so both are reset together."""
    return f"{checkpoint}/tables/{name}"
