"""Detect items that are republished repeatedly within a short period."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfstream.catalog.documents import filter_item_messages
from shelfstream.functions.text import digest
from shelfstream.operators.ordered import Scan, Timeline
from shelfstream.sources.keyed_table import KeyedTable
from shelfstream.streaming.batches import ZERO_INTERVAL, Batch, start_batches

_BUCKET_KEYS = ["key", "cell", "digest"]
_BUCKET_SCHEMA = (
    "key string, cell timestamp_ntz, digest binary,"
    " first_at timestamp_ntz, last_at timestamp_ntz, messages bigint"
)


class BurstDetector:
    """Sessionize each item's messages; inactivity longer than ``gap`` starts a new session.

    The stream counts messages per key, value and time bucket (``cell``) of length ``gap``. A bucket
    never spans two sessions, so sessions can be built from buckets at any time. Unlike a session
    window, this needs no watermark and no per-session set of values: a message is counted no
    matter how late it arrives, and it may merge two sessions into one.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(minutes=30)
    ):
        self._cells = KeyedTable(
            spark, f"{path}/cells", _BUCKET_KEYS, _merge_time_buckets, _BUCKET_SCHEMA
        )
        self._checkpoint = f"{path}/checkpoint"
        self._gap = gap

    def start(
        self, messages: DataFrame, trigger: str = ZERO_INTERVAL
    ) -> StreamingQuery:
        """Start a query that counts item messages per key, value and time bucket."""
        time_window = F.window(
            "sent_at", f"{self._gap // timedelta(microseconds=1)} microseconds"
        )
        buckets_df = filter_item_messages(messages).select(
            "key",
            time_window.start.alias("cell"),
            digest("value").alias("digest"),
            F.col("sent_at").alias("first_at"),
            F.col("sent_at").alias("last_at"),
            F.expr("1L AS messages"),
        )

        def process_batch(batch: Batch) -> None:
            self._cells.save(batch.rows, batch.label)

        return start_batches(buckets_df, process_batch, self._checkpoint, trigger)

    def bursts(self, min_messages: int = 3) -> DataFrame:
        """Return the sessions with at least ``min_messages`` messages, including open sessions."""
        buckets_df = self._cells.scan()
        timeline = Timeline(buckets_df, ["key"], ["first_at", "digest"])
        with_previous_end_df = timeline.scan(
            buckets_df, busy_until=Scan(F.col("last_at"), F.max)
        )
        is_same_session = F.col("first_at") - F.col("busy_until") <= F.lit(self._gap)
        session_start = F.when(is_same_session, None).otherwise(F.col("first_at"))
        return (
            timeline.scan(
                with_previous_end_df,
                started_at=Scan(session_start, F.max, inclusive=True),
            )
            .groupBy("key", "started_at")
            .agg(
                F.max("last_at").alias("ended_at"),
                F.sum("messages").alias("messages"),
                F.count_distinct("digest").alias("distinct_values"),
            )
            .filter(F.col("messages") >= min_messages)
        )


def _merge_time_buckets(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*_BUCKET_KEYS).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("messages").alias("messages"),
    )
