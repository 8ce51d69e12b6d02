"""Item topic maintenance: compaction, rekeying, and checks for stale overwrites and skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.catalog.documents import has_item_marker
from shelfstream.catalog.schema import ITEM_TOPIC
from shelfstream.functions.text import digest, decode_utf8
from shelfstream.operators.latest import latest
from shelfstream.operators.messages import decode
from shelfstream.plans.inputs import read_accepted_messages, open_item_topic
from shelfstream.sources.topics import LOG_ORDER, FolderTopic
from shelfstream.streaming.load import with_verdict
from shelfstream.workspace import materialize, new_workspace


def get_compacted_messages(messages: DataFrame) -> DataFrame:
    """Return the latest item message and the latest tombstone for each key.

    A new subscriber gets the same table from these as from the full topic, whether or not it
    applies deletes. Broker log compaction keeps the latest message regardless of content, so an
    invalid message could erase an item.
    """
    is_delete = F.col("value").isNull()
    writes = messages.filter(F.col("key").isNotNull() & (is_delete | has_item_marker()))
    latest_writes = latest(
        writes.withColumn("is_delete", is_delete), ["key", "is_delete"], LOG_ORDER
    )
    return latest_writes.drop("is_delete")


def compact_item_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a compacted copy of the item topic, preserving offsets.

    A rerun appends only retained messages not yet copied, and returns the current compacted set.
    """
    compacted_topic = FolderTopic(
        spark, output or new_workspace(spark, "compacted"), ITEM_TOPIC
    )
    retained = get_compacted_messages(open_item_topic(spark, data_dir).read())
    existing = compacted_topic.read()
    compacted_topic.publish(retained.join(existing, LOG_ORDER, "left_anti"))
    current = (
        compacted_topic.read()
        if existing.isEmpty()
        else get_compacted_messages(compacted_topic.read())
    )
    return decode(current).select(
        "partition_no", "offset_no", "sent_at", "key", "value"
    )


def get_miskeyed_documents(messages: DataFrame) -> DataFrame:
    """Return items whose latest document was sent with a null key or one other than its ``_id``.

    Each row has the correct ``key`` and the original ``sent_key``. Documents that were later
    superseded or deleted are excluded, since republishing them would revert that change.
    """
    documents = with_verdict(messages).filter(
        "item_id IS NOT NULL OR verdict = 'null_value'"
    )
    # Correctly keyed documents are only needed for ranking, so null their values before shuffling.
    candidates = decode(documents).selectExpr(
        "partition_no",
        "offset_no",
        "key AS sent_key",
        "coalesce(item_id, key) AS key",
        "IF(verdict = 'loaded', NULL, value) AS value",
    )
    return latest(candidates, ["key"], LOG_ORDER).filter("value IS NOT NULL")


def rekey_misfiled_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish miskeyed item documents to a repair topic, keyed by document id, and return them."""
    repairs = materialize(
        get_miskeyed_documents(open_item_topic(spark, data_dir).read())
    )
    topic = FolderTopic(spark, output or new_workspace(spark, "repairs"), "itemRepairs")
    topic.publish_news(repairs.select("key", "value"))
    return repairs


def get_stale_overwrites(messages: DataFrame) -> DataFrame:
    """Return keys whose highest-offset message is older than their newest and differs in value.

    The load job stores the highest-offset message. Includes the position and timestamp of both.
    """
    message_struct = "struct(partition_no, offset_no, sent_at, digest)"
    metadata_columns = ["partition_no", "offset_no", "sent_at"]
    return (
        messages.withColumn("digest", digest("value"))
        .groupBy("key")
        .agg(
            F.expr(
                f"max_by({message_struct}, struct(offset_no, partition_no)) AS stored"
            ),
            F.expr(
                f"max_by({message_struct}, struct(sent_at, offset_no, partition_no)) AS newest"
            ),
        )
        .filter("stored.sent_at < newest.sent_at AND stored.digest != newest.digest")
        .selectExpr(
            "key",
            *(f"stored.{name} AS stored_{name}" for name in metadata_columns),
            *(f"newest.{name} AS newest_{name}" for name in metadata_columns),
        )
    )


def find_stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items overwritten with stale data by a late message or one in another partition."""
    return get_stale_overwrites(read_accepted_messages(spark, data_dir))


def compute_partition_stats(messages: DataFrame) -> DataFrame:
    """Compute message, byte and key counts per partition, plus its busiest key and that key's count.

    ``split_keys`` counts keys that also occur in another partition of the topic and so have no
    ordering guarantee. Ties for the busiest key go to the smallest key.
    """
    key_stats = materialize(
        messages.groupBy("topic", "partition_no", "key").agg(
            F.expr("count(*) AS messages"),
            F.expr("sum(octet_length(value)) AS value_bytes"),
        )
    )
    # Each key has at most one row per partition here, so the join cannot be skewed.
    partitions_per_key = key_stats.groupBy("topic", "key").agg(
        F.expr("count(*) AS partitions")
    )
    busiest = "min(IF(key IS NULL, NULL, struct(-messages AS rank, key, messages)))"
    return (
        key_stats.join(
            partitions_per_key.filter("partitions > 1"), ["topic", "key"], "left"
        )
        .groupBy("topic", "partition_no")
        .agg(
            F.expr("sum(messages) AS messages"),
            F.expr("coalesce(sum(value_bytes), 0) AS value_bytes"),
            F.expr("count(key) AS keys"),
            F.expr("count(partitions) AS split_keys"),
            F.expr(f"{busiest}.key AS busiest_key"),
            F.expr(f"{busiest}.messages AS busiest_key_messages"),
        )
        .withColumn("busiest_key", decode_utf8("busiest_key"))
    )


def report_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how evenly the item topic's messages and keys are distributed across partitions."""
    return compute_partition_stats(open_item_topic(spark, data_dir).read())
