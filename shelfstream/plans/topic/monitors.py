"""Streaming checks on the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstream.operators.messages import decode
from shelfstream.plans.inputs import read_item_stream
from shelfstream.sources.datasets import stream_table
from shelfstream.sources.journal import Journal
from shelfstream.sources.topics import FolderTopic
from shelfstream.streaming.batches import AVAILABLE_NOW
from shelfstream.streaming.bursts import BurstDetector
from shelfstream.streaming.changes import (
    OUT_OF_ORDER_SCHEMA,
    build_price_alert_job,
    build_resend_filter_job,
)
from shelfstream.streaming.lateness import start_late_message_flags
from shelfstream.streaming.log_order import OffsetOrderedJob
from shelfstream.streaming.traffic import TrafficMonitor
from shelfstream.streaming.warehouse import UpdateMatcher
from shelfstream.workspace import new_workspace


def monitor_topic_traffic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return hourly totals per topic: messages, bytes and messages the load job filters out."""
    monitor = TrafficMonitor(spark, output or new_workspace(spark, "traffic"))
    monitor.start(
        stream_table(spark, data_dir, "topic_messages"), AVAILABLE_NOW
    ).awaitTermination()
    return monitor.totals()


def drop_resent_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    more_to_come: bool = False,
) -> DataFrame:
    """Copy the item topic to a second topic, deduplicating publisher retries; return the copy.

    With ``more_to_come``, messages ahead of the slowest partition are buffered for a later run.
    Any that still arrive too late are copied without deduplication and logged in ``out_of_order``.
    """
    output = output or new_workspace(spark, "resends")
    deduplicated = FolderTopic(spark, f"{output}/topic", "itemDetailOnce")
    late_journal = Journal(spark, f"{output}/out_of_order", OUT_OF_ORDER_SCHEMA)
    job = build_resend_filter_job(
        read_item_stream(spark, data_dir),
        deduplicated,
        late_journal,
        f"{output}/checkpoint",
    )
    _work_off(job, more_to_come)
    return decode(deduplicated.read()).select(
        "partition_no", "offset_no", "sent_at", "key", "value"
    )


def alert_price_jumps(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    more_to_come: bool = False,
) -> DataFrame:
    """Return alerts for messages that at least double or halve an item's regular price.

    With ``more_to_come``, messages ahead of the slowest partition are buffered for a later run.
    Any that still arrive too late raise no alert and are logged in ``out_of_order``.
    """
    output = output or new_workspace(spark, "alerts")
    alerts = Journal(spark, f"{output}/alerts")
    late_journal = Journal(spark, f"{output}/out_of_order", OUT_OF_ORDER_SCHEMA)
    job = build_price_alert_job(
        read_item_stream(spark, data_dir), alerts, late_journal, f"{output}/checkpoint"
    )
    _work_off(job, more_to_come)
    return alerts.read()


def flag_late_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return item messages over ten minutes behind their partition's latest event time so far."""
    output = output or new_workspace(spark, "lateness")
    late_journal = Journal(spark, f"{output}/late")
    messages = read_item_stream(spark, data_dir)
    query = start_late_message_flags(
        messages, late_journal, f"{output}/checkpoint", AVAILABLE_NOW
    )
    query.awaitTermination()
    return late_journal.read()


def detect_update_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return sessions (30-minute gap) in which an item was published at least three times."""
    detector = BurstDetector(spark, output or new_workspace(spark, "bursts"))
    detector.start(read_item_stream(spark, data_dir), AVAILABLE_NOW).awaitTermination()
    return detector.bursts()


def match_updates_to_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check whether each ``product_updates`` row was followed by an item message within an hour."""
    matcher = UpdateMatcher(spark, output or new_workspace(spark, "matches"))
    updates = stream_table(spark, data_dir, "product_updates")
    matcher.start(
        updates, read_item_stream(spark, data_dir), AVAILABLE_NOW
    ).awaitTermination()
    return matcher.results()


def _work_off(job: OffsetOrderedJob, more_to_come: bool) -> None:
    if more_to_come:
        job.start(AVAILABLE_NOW).awaitTermination()
    else:
        job.finish(uncapped=True)
