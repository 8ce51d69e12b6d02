"""Jobs that subscribe to the item topic.

A complete archive is processed fastest in a single batch, so ``max_messages`` defaults to no limit
unless the job is specifically about batching. Results do not depend on the batch size.
"""

from __future__ import annotations

import math
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.catalog.schema import DOCUMENT_SCHEMA
from shelfstream.functions.text import decode_utf8
from shelfstream.plans.inputs import (
    read_item_resume_offsets,
    open_item_topic,
    open_document_table,
)
from shelfstream.sources.datasets import read_table
from shelfstream.sources.document_table import DocumentTable
from shelfstream.sources.journal import Journal
from shelfstream.sources.topics import Subscription
from shelfstream.streaming.batches import AVAILABLE_NOW, Batch
from shelfstream.streaming.load import start_loader, start_strict_loader
from shelfstream.streaming.subscriber import start_subscriber
from shelfstream.workspace import new_workspace


def load_item_topic(
    spark: SparkSession,
    data_dir: str,
    max_messages: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert the item messages into the table of ``stored_documents`` and return the table."""
    output = output or new_workspace(spark, "load")
    table = open_document_table(spark, data_dir, f"{output}/table")
    rejects = Journal(spark, f"{output}/rejects")
    _load_backlog(spark, data_dir, table, output, max_messages, rejects=rejects)
    return table.scan().select("key", "value")


def load_parsed_documents(
    spark: SparkSession,
    data_dir: str,
    max_messages: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the item messages into a table of typed documents, so readers need not parse JSON.

    Returns ``key`` and the 41 declared fields, with ``dimension`` and ``options`` still nested.
    """
    output = output or new_workspace(spark, "load")
    table = DocumentTable.open_or_create(
        spark, f"{output}/table", parsed_as=DOCUMENT_SCHEMA
    )
    _load_backlog(spark, data_dir, table, output, max_messages)
    return table.scan().select("key", "value.*")


def load_resume_from_checkpoint(
    spark: SparkSession,
    data_dir: str,
    max_messages: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Resume loading after the last committed batch in ``load_checkpoints``.

    Returns the table, with the partition and offset of each document's source message, if any.
    """
    output = output or new_workspace(spark, "load")
    table = open_document_table(spark, data_dir, f"{output}/table")
    start_offsets = read_item_resume_offsets(spark, data_dir)
    progress = Journal(spark, f"{output}/progress")
    _load_backlog(
        spark, data_dir, table, output, max_messages, start_offsets, progress=progress
    )
    return table.scan().selectExpr(
        "key", "value", "partition_no", "sequence_no AS offset_no"
    )


def load_with_deletes(
    spark: SparkSession,
    data_dir: str,
    max_messages: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the topic, applying tombstones (messages with no value) as deletes; return the table.

    ``origin`` is ``stored`` for an untouched document, otherwise ``replaced`` or ``added``.
    """
    output = output or new_workspace(spark, "load")
    table = open_document_table(spark, data_dir, f"{output}/table")
    _load_backlog(spark, data_dir, table, output, max_messages, deletes=True)
    initial_keys = read_table(spark, data_dir, "stored_documents").selectExpr(
        "key", "true AS was_stored"
    )
    origin_sql = (
        "IF(origin != 'topic', 'stored', IF(was_stored, 'replaced', 'added')) AS origin"
    )
    return (
        table.scan()
        .join(initial_keys, "key", "left")
        .selectExpr("key", "value", origin_sql)
    )


def capture_table_changes(
    spark: SparkSession,
    data_dir: str,
    max_messages: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the topic, including deletes, and return the change feed for ``stored_documents``.

    Caches and search indexes can apply these rows instead of rescanning the table. Each run
    returns the changes since the last captured version and appends them to ``changes`` in
    ``output`` with the table's ``version``.
    """
    output = output or new_workspace(spark, "load")
    table = open_document_table(spark, data_dir, f"{output}/table")
    _load_backlog(spark, data_dir, table, output, max_messages, deletes=True)
    change_log = Journal(spark, f"{output}/changes")
    version = table.version()
    last_captured_version = max(
        (int(commit.label) for commit in change_log.commits()), default=0
    )
    changes = table.changes_since(last_captured_version)
    if version == last_captured_version:
        return changes
    commit = change_log.append(
        changes.withColumn("version", F.lit(version)), str(version)
    )
    return change_log.read([commit]).drop("version")


def rebuild_table_from_topic(
    spark: SparkSession,
    data_dir: str,
    restore_time: datetime = datetime(2024, 3, 16),
    max_messages: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build a new table by replaying the messages that were sent before ``restore_time``.

    Returns each document with its message timestamp and the number of ``writes`` to its key.
    """
    output = output or new_workspace(spark, "rebuild")
    table = DocumentTable.create(spark, f"{output}/table")
    _load_backlog(
        spark, data_dir, table, output, max_messages, sent_before=restore_time
    )
    return table.scan().selectExpr("key", "value", "written_at AS sent_at", "writes")


def load_strict_with_dead_letters(
    spark: SparkSession,
    data_dir: str,
    max_messages: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load only valid item documents into a table and route the rest to a dead-letter journal.

    Returns each message's ``verdict`` and whether the non-strict load job would accept its value.
    """
    output = output or new_workspace(spark, "load")
    position_schema = "partition_no bigint, offset_no bigint"
    schema = f"{position_schema}, key string, verdict string, passes_substring boolean"
    verdicts = Journal(spark, f"{output}/verdicts", schema)
    start_strict_loader(
        open_item_topic(spark, data_dir),
        DocumentTable.open_or_create(spark, f"{output}/table"),
        Subscription(f"{output}/checkpoint", max_messages),
        Journal(spark, f"{output}/dead_letters"),
        verdicts=verdicts,
        trigger=AVAILABLE_NOW,
    ).awaitTermination()
    return verdicts.read()


def drain_topic_in_capped_batches(
    spark: SparkSession,
    data_dir: str,
    max_messages: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Consume the item topic in offset order and return each message with its batch number.

    The default batch limit is 1,000 messages or an eighth of the backlog, whichever is larger.
    """
    output = output or new_workspace(spark, "drain")
    topic = open_item_topic(spark, data_dir)
    if max_messages is None:
        max_messages = max(1000, math.ceil(topic.read().count() / 8))
    subscription = Subscription(f"{output}/checkpoint", max_messages)
    schema = "partition_no bigint, offset_no bigint, key string, batch_no bigint"
    drained = Journal(spark, f"{output}/drained", schema)

    def process_batch(batch: Batch) -> None:
        batch_columns = {
            "key": decode_utf8("key"),
            "batch_no": F.expr(f"{batch.number}L"),
        }
        drained.append(batch.rows.withColumns(batch_columns), batch.label)

    columns = ("partition_no", "offset_no", "key")
    start_subscriber(
        topic, subscription, process_batch, AVAILABLE_NOW, columns
    ).awaitTermination()
    return drained.read()


def _load_backlog(
    spark: SparkSession,
    data_dir: str,
    table: DocumentTable,
    output: str,
    max_messages: int | None,
    start_offsets: DataFrame | None = None,
    **options: Any,
) -> None:
    """Load all available messages, passing ``options`` to :func:`start_loader`."""
    topic = open_item_topic(spark, data_dir)
    subscription = Subscription(f"{output}/checkpoint", max_messages, start_offsets)
    start_loader(
        topic, table, subscription, trigger=AVAILABLE_NOW, **options
    ).awaitTermination()
