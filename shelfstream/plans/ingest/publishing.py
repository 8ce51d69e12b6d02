"""Jobs that publish to a topic, plus a serialization round trip of the message format."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.catalog.documents import ITEM_MARKER, to_item_messages, parse_items
from shelfstream.catalog.items import get_latest_items
from shelfstream.catalog.schema import ITEM_TOPIC, KEPT_FIELDS
from shelfstream.functions.clock import timestamp_literal
from shelfstream.operators.messages import filter_containing
from shelfstream.operators.reshape import eval_once
from shelfstream.operators.skew import repartition_for_cores
from shelfstream.sources.csv_files import small_file_tuning
from shelfstream.sources.datasets import read_table, stream_table
from shelfstream.sources.feed_replay import FeedReplay
from shelfstream.sources.topics import FolderTopic
from shelfstream.streaming.batches import AVAILABLE_NOW
from shelfstream.streaming.publish import (
    start_distinct_feed_publisher,
    start_feed_publisher,
    start_first_arrival_publisher,
    start_row_publisher,
)
from shelfstream.workspace import materialize, new_workspace


def publish_item_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deliver the files of ``feed_lines`` to a watched folder and publish every record.

    Returns the topic: each record's id as ``key`` and its nested JSON document as ``value``.
    """
    output = output or new_workspace(spark, "publish")
    feed = FeedReplay(read_table(spark, data_dir, "feed_lines"), f"{output}/feed")
    feed.deliver()
    topic = FolderTopic(spark, f"{output}/topic", ITEM_TOPIC)
    _publish_pending_files(spark, feed, topic, output)
    return _cast_messages_to_string(topic.read())


def publish_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    stopped_at: datetime = datetime(2024, 3, 16),
    output: str | None = None,
) -> DataFrame:
    """Publish the files that landed before ``stopped_at``, then restart and publish the rest.

    The restarted job reads only new file names, so a file overwritten in between is not
    republished. Returns the topic, with the ``run_no`` that published each message.
    """
    output = output or new_workspace(spark, "publish")
    deliveries = read_table(spark, data_dir, "feed_files")
    feed = FeedReplay(
        read_table(spark, data_dir, "feed_lines"), f"{output}/feed", deliveries
    )
    topic = FolderTopic(spark, f"{output}/topic", ITEM_TOPIC)
    is_before_stop = F.col("landed_at") < timestamp_literal(stopped_at)

    feed.deliver(is_before_stop)
    _publish_pending_files(spark, feed, topic, output)
    restart_offset = topic.end_offset()
    feed.deliver(~is_before_stop)
    _publish_pending_files(spark, feed, topic, output)
    return _cast_messages_to_string(
        topic.read(), f"IF(offset_no < {restart_offset}, 1, 2) AS run_no"
    )


def deduplicate_watched_feed(
    spark: SparkSession,
    data_dir: str,
    stopped_at: datetime = datetime(2024, 3, 16),
    output: str | None = None,
) -> DataFrame:
    """Publish one record per item id from a watched folder, with a restart at ``stopped_at``.

    Files missing from ``feed_files`` are delivered after the stop. Returns the topic, with the
    ``run_no`` that published each message and an empty ``key`` for the one record without an id.
    """
    output = output or new_workspace(spark, "publish")
    lines = read_table(spark, data_dir, "feed_lines")
    landing_times = read_table(spark, data_dir, "feed_files").select(
        "file_id", "landed_at"
    )
    deliveries = (
        lines.select("file_id").distinct().join(landing_times, "file_id", "left")
    )
    feed = FeedReplay(lines, f"{output}/feed", deliveries)
    topic = FolderTopic(spark, f"{output}/topic", ITEM_TOPIC)

    def deliver_and_publish(file_filter: Column) -> int:
        feed.deliver(file_filter)
        with small_file_tuning(spark):
            start_distinct_feed_publisher(
                spark, feed.folder, topic, f"{output}/checkpoint", AVAILABLE_NOW
            ).awaitTermination()
        return topic.end_offset()

    is_before_stop = F.coalesce(
        F.col("landed_at") < timestamp_literal(stopped_at), F.lit(False)
    )
    restart_offset = deliver_and_publish(is_before_stop)
    deliver_and_publish(~is_before_stop)
    messages = _cast_messages_to_string(
        topic.read(), f"IF(offset_no < {restart_offset}, 1, 2) AS run_no"
    )
    return messages.selectExpr("coalesce(key, '') AS key", "run_no", "value")


def publish_product_updates(
    spark: SparkSession,
    data_dir: str,
    key: str = "PRODUCTID",
    output: str | None = None,
) -> DataFrame:
    """Publish the ``product_updates`` stream as JSON keyed by ``key`` and return the topic."""
    output = output or new_workspace(spark, "publish")
    topic = FolderTopic(spark, f"{output}/topic", "productUpdates")
    updates = stream_table(spark, data_dir, "product_updates")
    job = start_row_publisher(
        updates, key, topic, f"{output}/checkpoint", AVAILABLE_NOW
    )
    job.awaitTermination()
    return _cast_messages_to_string(topic.read())


def publish_first_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish only the first row per id in ``item_rows``; return the topic with ``row_id``."""
    output = output or new_workspace(spark, "publish")
    topic = FolderTopic(spark, f"{output}/topic", ITEM_TOPIC)
    rows = stream_table(spark, data_dir, "item_rows")
    job = start_first_arrival_publisher(
        rows, topic, f"{output}/checkpoint", AVAILABLE_NOW
    )
    job.awaitTermination()
    return _cast_messages_to_string(topic.read(), "offset_no AS row_id")


def get_changed_items(item_rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Return a message for each current item that is ``new`` or ``changed`` versus ``documents``.

    Fields are compared after parsing, so JSON formatting, key order and unknown keys are ignored.
    ``changed_fields`` is the number of fields that differ.
    """
    stored = parse_items(documents.select("key", "value"), KEPT_FIELDS).selectExpr(
        "key AS _id", f"struct({', '.join(KEPT_FIELDS)}) AS stored"
    )
    matches_sql = ", ".join(f"{name} <=> stored.{name}" for name in KEPT_FIELDS)
    compared = (
        get_latest_items(item_rows, KEPT_FIELDS)
        .join(stored, "_id", "left")
        .selectExpr(
            *KEPT_FIELDS,
            "IF(stored IS NULL, 'new', 'changed') AS change",
            f"IF(stored IS NULL, NULL, size(array_remove(array({matches_sql}), true))) AS changed_fields",
        )
    )
    changed_items = compared.filter("NOT changed_fields <=> 0")
    messages = to_item_messages(changed_items, keep=["change", "changed_fields"])
    return messages.select("key", "change", "changed_fields", "value")


def publish_changed_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the current items that differ from ``stored_documents``, and return them."""
    output = output or new_workspace(spark, "publish")
    documents = read_table(spark, data_dir, "stored_documents")
    changes = materialize(
        get_changed_items(read_table(spark, data_dir, "item_rows"), documents)
    )
    FolderTopic(spark, f"{output}/topic", ITEM_TOPIC).publish_news(changes)
    return changes


def round_trip_item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize, filter, parse and flatten ``item_rows`` to show what a subscriber receives.

    Unpublished fields come back null, and the load job's filter drops most rows without an id.
    """
    messages = to_item_messages(
        repartition_for_cores(read_table(spark, data_dir, "item_rows")), keep=["row_id"]
    )
    serialized = messages.select("row_id", eval_once(F.col("value")).alias("value"))
    return parse_items(filter_containing(serialized, ITEM_MARKER))


def _publish_pending_files(
    spark: SparkSession, feed: FeedReplay, topic: FolderTopic, output: str
) -> None:
    checkpoint = f"{output}/checkpoint"
    with small_file_tuning(spark):
        start_feed_publisher(
            spark,
            feed.folder,
            topic,
            checkpoint,
            trigger=AVAILABLE_NOW,
            file_order="name",
        ).awaitTermination()


def _cast_messages_to_string(messages: DataFrame, *leading_exprs: str) -> DataFrame:
    return messages.selectExpr(
        *leading_exprs, "CAST(key AS string)", "CAST(value AS string)"
    )
