"""Repartition the item topic and migrate the resume offsets of a stopped load job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.catalog.schema import ITEM_TOPIC
from shelfstream.functions.text import decode_utf8
from shelfstream.operators.messages import decode
from shelfstream.operators.ordered import row_number_scan, apply_scans
from shelfstream.operators.skew import summary_join
from shelfstream.plans.inputs import read_item_resume_offsets, open_item_topic
from shelfstream.sources.topics import LOG_ORDER, FolderTopic
from shelfstream.workspace import new_workspace, write_table


def with_pending_flag(messages: DataFrame, resume_offsets: DataFrame) -> DataFrame:
    """Add ``pending``: whether the message, or an earlier one with the same key, is unread.

    Messages after a key's first unread one are replayed to preserve last-write-wins semantics.
    """
    offsets = resume_offsets.select("partition_no", "resume_at")
    position = F.struct(*LOG_ORDER)
    flagged = summary_join(messages, offsets, ["partition_no"], "left").withColumns(
        {
            "unread": F.expr("coalesce(offset_no >= resume_at, true)"),
            "text_key": decode_utf8("key"),
        }
    )
    first_unread = (
        flagged.filter("unread AND key IS NOT NULL")
        .groupBy("text_key")
        .agg(F.min(position).alias("first_unread"))
    )
    pending = F.coalesce(position >= F.col("first_unread"), "unread").alias("pending")
    joined = summary_join(flagged, first_unread, ["text_key"], "left")
    return joined.select(*messages.columns, pending)


def assign_partitions_and_offsets(
    messages: DataFrame, num_partitions: int
) -> DataFrame:
    """Add ``new_partition_no`` and a zero-based ``new_offset_no``, with pending messages last.

    Messages are hash partitioned by key; those with a null key are distributed evenly.
    """
    if num_partitions < 1:
        raise ValueError("A topic needs at least one partition.")
    partition_hash = F.when(F.col("key").isNull(), F.xxhash64(*LOG_ORDER)).otherwise(
        F.xxhash64(decode_utf8("key"))
    )
    assigned = messages.withColumn(
        "new_partition_no", F.pmod(partition_hash, num_partitions)
    )
    numbered = apply_scans(
        assigned,
        ["new_partition_no"],
        ["pending", *LOG_ORDER],
        number=row_number_scan(),
    )
    return numbered.selectExpr(*assigned.columns, "number - 1 AS new_offset_no")


def repartition_item_topic(
    spark: SparkSession,
    data_dir: str,
    num_partitions: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Copy the item topic into ``num_partitions`` partitions by key, preserving per-key order.

    Writes the ``topic`` and a ``start`` offsets table to the new folder ``output``. A subscription
    can use that table to resume where ``load_checkpoints`` left off. Returns each message with its
    old and new position, its ``pending`` flag and its partition's ``start_offset``.
    """
    output = output or new_workspace(spark, "repartition")
    messages = with_pending_flag(
        open_item_topic(spark, data_dir).read(),
        read_item_resume_offsets(spark, data_dir),
    )
    reassigned = assign_partitions_and_offsets(messages, num_partitions)
    all_partitions = spark.range(num_partitions).selectExpr(
        "id AS partition_no", "true AS pending"
    )
    start_offsets = (
        all_partitions.union(reassigned.select("new_partition_no", "pending"))
        .groupBy("partition_no")
        .agg(F.expr("count_if(NOT pending) AS resume_at"))
    )
    start_offsets = write_table(start_offsets, f"{output}/start")
    topic = FolderTopic(spark, f"{output}/topic", ITEM_TOPIC)
    topic.publish(
        reassigned.selectExpr(
            *["key", "value", "sent_at"],
            "concat(partition_no, ':', offset_no) AS source",
            "new_partition_no AS partition_no",
            "new_offset_no AS offset_no",
        )
    )
    return summary_join(
        decode(topic.read()), start_offsets, ["partition_no"]
    ).selectExpr(
        "bigint(split_part(source, ':', 1)) AS partition_no",
        "bigint(split_part(source, ':', 2)) AS offset_no",
        *["sent_at", "key", "value"],
        "offset_no >= resume_at AS pending",
        "partition_no AS new_partition_no",
        "offset_no AS new_offset_no",
        "resume_at AS start_offset",
    )
