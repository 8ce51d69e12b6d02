"""Flag late messages whose event time lags their partition's high watermark."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfstream.functions.text import decode_utf8
from shelfstream.operators.ordered import Scan, Timeline
from shelfstream.sources.journal import Journal
from shelfstream.streaming.batches import (
    ZERO_INTERVAL,
    Batch,
    start_batches,
    state_path,
)
from shelfstream.streaming.history import StateTable

_PARTITION_KEYS = ["partition_no"]
_PARTITION_AND_KEY_COLUMNS = ["partition_no", "key"]


def start_late_message_flags(
    messages: DataFrame,
    output: Journal,
    checkpoint: str,
    trigger: str = ZERO_INTERVAL,
    tolerance: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Append late messages to ``output``.

    A message is late if it was sent more than ``tolerance`` before ``high_mark``, the maximum
    ``sent_at`` at any lower offset in its partition. ``follows_newer`` indicates whether one of
    those offsets has a newer message for the same key, which the load job would overwrite.
    Each partition's messages must arrive in offset order.
    """
    previous_max_sent_at = Scan(F.col("sent_at"), F.max)

    def process_batch(batch: Batch) -> None:
        watermark_tables = [
            _open_high_watermark_table(batch.rows, keys, checkpoint)
            for keys in (_PARTITION_KEYS, _PARTITION_AND_KEY_COLUMNS)
        ]
        # Stored watermarks have a null offset, so they sort before the batch's messages.
        history_df = batch.rows
        for table in watermark_tables:
            history_df = history_df.unionByName(
                table.recall(batch.rows, batch.label), True
            )
        key_timeline = Timeline(history_df, _PARTITION_AND_KEY_COLUMNS, ["offset_no"])
        partition_timeline = Timeline(history_df, _PARTITION_KEYS, ["offset_no"])
        with_watermark_df = partition_timeline.scan(
            history_df, high_mark=previous_max_sent_at
        )
        late_df = (
            key_timeline.scan(with_watermark_df, key_mark=previous_max_sent_at)
            .filter("offset_no IS NOT NULL")
            .filter(F.col("high_mark") - F.col("sent_at") > F.lit(tolerance))
            .select(
                "partition_no",
                "offset_no",
                decode_utf8("key").alias("key"),
                "sent_at",
                "high_mark",
                F.expr(
                    "coalesce(key IS NOT NULL AND key_mark > sent_at, false) AS follows_newer"
                ),
            )
        )
        output.append(late_df, batch.label)
        for table in watermark_tables:
            table.save(batch.rows, batch.label)

    metadata_df = messages.select("partition_no", "offset_no", "key", "sent_at")
    return start_batches(metadata_df, process_batch, checkpoint, trigger)


def _open_high_watermark_table(
    messages: DataFrame, keys: list[str], checkpoint: str
) -> StateTable:
    """Open the state table that tracks the maximum ``sent_at`` per ``keys``."""

    def get_max_sent_at(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(F.max("sent_at").alias("sent_at"))

    path = state_path(checkpoint, f"clock_by_{keys[-1]}")
    schema = messages.select(*keys, "sent_at").schema
    return StateTable(messages.sparkSession, path, keys, get_max_sent_at, schema)
