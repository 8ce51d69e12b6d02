"""Deduplicate streams by keeping the first row per key, across batches and restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.text import quoted
from shelfstream.operators.latest import earliest
from shelfstream.sources.keyed_table import filter_by_keys
from shelfstream.streaming.batches import Batch, state_path
from shelfstream.streaming.history import StateTable
from shelfstream.workspace import materialize


def get_first_row_per_key(
    stream: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Return the first row per key as a stream for output mode ``update``.

    Null keys are treated as equal. The row with the lowest ``order`` in the earliest batch is kept.
    This is an aggregation in Spark's state store, so hot keys are partially aggregated before the
    shuffle. Spark emits every key that a batch updated; a key is new if all of its rows have the
    same batch timestamp.
    """
    value_columns_sql = ", ".join(
        quoted(name) for name in stream.columns if name not in keys
    )
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            F.expr(f"min_by(struct({value_columns_sql}), {quoted(order)}) AS _row"),
            F.expr("min(_batch_time) = max(_batch_time) AS _is_new"),
        )
        .filter("_is_new")
        .select(*keys, "_row.*")
    )


def make_deduplicating_handler(
    handler: Callable[[Batch], None],
    keys: Sequence[str],
    order: Sequence[str],
    checkpoint: str,
) -> Callable[[Batch], None]:
    """Wrap a batch handler so that it receives each key only once across all batches.

    Null keys are treated as equal. Use this instead of :func:`get_first_row_per_key` when the
    ``order`` columns are only available inside the batch handler.
    """

    def process_new_keys(batch: Batch) -> None:
        keys_df = batch.rows.select(*keys)
        path = state_path(checkpoint, "seen")
        state_table = StateTable(
            keys_df.sparkSession, path, keys, lambda df: df.distinct(), keys_df.schema
        )
        seen_keys_df = state_table.recall(keys_df, batch.label)
        new_df = materialize(
            filter_by_keys(earliest(batch.rows, keys, order), seen_keys_df, "left_anti")
        )
        handler(batch._replace(rows=new_df))
        state_table.save(new_df.select(*keys), batch.label)

    return process_new_keys


def deduplicate_stream(
    stream: DataFrame,
    keys: Sequence[str],
    time_column: str | None = None,
    within: str = "1 day",
) -> DataFrame:
    """Deduplicate by key using Spark's state store, for streams with downstream operators.

    Within a batch, the row kept for each key is nondeterministic. With a ``time_column``, ``within``
    is the watermark delay: keys expire that long after they are seen, which bounds the state, and
    rows that arrive later than that are dropped. Without one, keys are retained indefinitely.
    """
    if time_column is None:
        return stream.dropDuplicates(list(keys))
    timestamped_df = stream.withColumn("_instant", F.col(time_column).cast("timestamp"))
    watermarked_df = timestamped_df.withWatermark("_instant", within)
    return watermarked_df.dropDuplicatesWithinWatermark(list(keys)).drop("_instant")
