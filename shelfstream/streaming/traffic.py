"""Hourly traffic metrics per topic, including how many messages the load job filters out."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfstream.catalog.documents import ITEM_MARKER
from shelfstream.operators.latest import latest
from shelfstream.sources.keyed_table import KeyedTable
from shelfstream.streaming.batches import ZERO_INTERVAL, Batch, start_stateful_batches

_HOURLY_KEYS = ["topic", "hour_start"]
_TRAFFIC_AGGREGATES = {
    "messages": "count(*)",
    "null_keys": "count_if(key IS NULL)",
    "null_values": "count_if(value IS NULL)",
    "filtered_out": f"count_if(value IS NULL OR NOT contains(string(value), '{ITEM_MARKER}'))",
    "value_bytes": "coalesce(sum(octet_length(value)), 0)",
}


def aggregate_hourly_traffic(messages: DataFrame) -> DataFrame:
    """Aggregate batch or streaming messages by ``topic`` and hourly window of ``sent_at``."""
    return (
        messages.groupBy("topic", F.window("sent_at", "1 hour"))
        .agg(
            *(
                F.expr(f"{agg_expr} AS {name}")
                for name, agg_expr in _TRAFFIC_AGGREGATES.items()
            )
        )
        .selectExpr("topic", "window.start AS hour_start", *_TRAFFIC_AGGREGATES)
    )


class TrafficMonitor:
    """Maintains a table of :func:`aggregate_hourly_traffic` results from a stream.

    There is no watermark, so a message is counted in its event-time hour however late it arrives.
    The state is one small row per topic and hour.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "topic string, hour_start timestamp_ntz, " + ", ".join(
            f"{name} bigint" for name in _TRAFFIC_AGGREGATES
        )
        keep_highest_count = partial(latest, keys=_HOURLY_KEYS, order=["messages"])
        self._totals = KeyedTable(
            spark, f"{path}/totals", _HOURLY_KEYS, keep_highest_count, schema
        )
        self._checkpoint = f"{path}/checkpoint"

    def start(
        self, messages: DataFrame, trigger: str = ZERO_INTERVAL
    ) -> StreamingQuery:
        """Start aggregating a message stream. Each batch upserts the hourly totals it changed."""

        def upsert_batch(batch: Batch) -> None:
            self._totals.save(batch.rows, batch.label)

        totals = aggregate_hourly_traffic(messages)
        return start_stateful_batches(
            totals, upsert_batch, self._checkpoint, trigger, "update"
        )

    def totals(self) -> DataFrame:
        """Return the totals as of the last completed batch."""
        return self._totals.scan()
