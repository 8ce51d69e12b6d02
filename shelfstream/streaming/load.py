"""Jobs that load a topic or any other stream into the document table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfstream.catalog.documents import has_item_marker
from shelfstream.functions.clock import timestamp_literal
from shelfstream.functions.json_text import (
    is_valid_object,
    parse_partial,
    get_string_field,
)
from shelfstream.functions.text import decode_utf8
from shelfstream.operators.messages import decode
from shelfstream.operators.reshape import eval_once
from shelfstream.sources.document_table import DocumentTable
from shelfstream.sources.journal import Journal
from shelfstream.sources.topics import ReadableTopic, Subscription
from shelfstream.streaming.batches import ZERO_INTERVAL, Batch, start_batches
from shelfstream.streaming.progress import compute_batch_progress
from shelfstream.streaming.subscriber import start_subscriber
from shelfstream.workspace import materialize_large_rows


def start_loader(
    topic: ReadableTopic,
    table: DocumentTable,
    subscription: Subscription,
    *,
    trigger: str = ZERO_INTERVAL,
    deletes: bool = False,
    sent_before: datetime | None = None,
    rejects: Journal | None = None,
    progress: Journal | None = None,
) -> StreamingQuery:
    """Upsert every message value that contains the item marker, keyed by the message key.

    For each key, the highest offset wins, then the highest partition, regardless of batch
    boundaries. With ``deletes``, a tombstone (null value) deletes its key. ``sent_before``
    excludes messages sent at or after that time. Otherwise eligible messages with a null key go to
    ``rejects``, and ``progress`` records the end offsets of each batch.
    """
    load_condition = has_item_marker()
    if deletes:
        load_condition |= F.col("value").isNull()
    if sent_before is not None:
        load_condition &= F.col("sent_at") < timestamp_literal(sent_before)

    def process_batch(batch: Batch) -> None:
        filtered_df = batch.rows.filter(load_condition)
        store_messages(filtered_df, table, batch.label)
        if rejects is not None:
            rejects.append(filtered_df.filter("key IS NULL"), batch.label)
        if progress is not None:
            progress.append(
                compute_batch_progress(batch.rows, batch.number), batch.label
            )

    return start_subscriber(topic, subscription, process_batch, trigger)


def start_strict_loader(
    topic: ReadableTopic,
    table: DocumentTable,
    subscription: Subscription,
    dead_letters: Journal,
    *,
    verdicts: Journal | None = None,
    trigger: str = ZERO_INTERVAL,
) -> StreamingQuery:
    """Load valid item documents and write all other messages, byte for byte, to ``dead_letters``.

    ``verdicts`` receives one row per message with its validation result, without the payload.
    """

    def process_batch(batch: Batch) -> None:
        validated_df = materialize_large_rows(with_verdict(batch.rows))
        store_messages(validated_df.filter("verdict = 'loaded'"), table, batch.label)
        dead_letters.append(validated_df.filter("verdict != 'loaded'"), batch.label)
        if verdicts is not None:
            verdicts.append(
                validated_df.withColumn("key", decode_utf8("key")).drop("value"),
                batch.label,
            )

    return start_subscriber(topic, subscription, process_batch, trigger)


def start_document_sink(
    stream: DataFrame,
    table: DocumentTable,
    checkpoint: str,
    *,
    id_column: str = "_id",
    version_column: str | None = None,
    rejects: Journal | None = None,
    trigger: str = ZERO_INTERVAL,
) -> StreamingQuery:
    """Upsert each row of a stream as a document keyed by ``id_column``.

    For each id, the row with the highest integer in ``version_column`` is kept, regardless of
    arrival order. Without a version column, later batches overwrite earlier ones.
    """

    def process_batch(batch: Batch) -> None:
        if version_column is None:
            table.save(batch.rows, id_column, rejects=rejects, label=batch.label)
        else:
            table.save_versions(
                batch.rows, id_column, version_column, rejects, batch.label
            )

    return start_batches(stream, process_batch, checkpoint, trigger)


def start_inserter(
    submissions: DataFrame,
    table: DocumentTable,
    checkpoint: str,
    *,
    rejects: Journal | None = None,
    trigger: str = ZERO_INTERVAL,
) -> StreamingQuery:
    """Insert a stream of submitted documents into the table with exactly-once semantics."""

    def process_batch(batch: Batch) -> None:
        table.insert(batch.rows, rejects, batch.label)

    return start_batches(submissions, process_batch, checkpoint, trigger)


def store_messages(
    messages: DataFrame, table: DocumentTable, label: str | None = None
) -> None:
    """Upsert a batch of messages into the table, each versioned by its position in the topic."""
    column_mapping = {"offset_no": "sequence_no", "sent_at": "written_at"}
    table.upsert(decode(messages).withColumnsRenamed(column_mapping), "topic", label)


def with_verdict(messages: DataFrame) -> DataFrame:
    """Validate messages, adding the ``verdict``, ``item_id`` and ``passes_substring`` columns.

    An item document is a JSON object whose ``_id`` and ``type`` are strings; ``item_id`` is null
    for other values. ``verdict`` is ``loaded`` if ``item_id`` equals the key, and otherwise names
    the first failed check. ``passes_substring`` is true if the non-strict loader accepts the value.
    """
    parsed_value = F.col("_skimmed")
    derived_columns = {
        "_key": decode_utf8("key"),
        "_is_object": is_valid_object(parsed_value),
        "_id": get_string_field(parsed_value, "_id"),
        "_type": get_string_field(parsed_value, "type"),
        "passes_substring": has_item_marker().eqNullSafe(True),
    }
    verdict_sql = """CASE
        WHEN key IS NULL THEN 'null_key'
        WHEN value IS NULL THEN 'null_value'
        WHEN NOT _is_object THEN 'not_object'
        WHEN _id IS NULL THEN 'no_id'
        WHEN _id != _key THEN 'key_mismatch'
        WHEN _type IS NULL THEN 'no_type'
        ELSE 'loaded'
    END AS verdict"""
    item_id_sql = "IF(_type IS NULL, NULL, _id) AS item_id"
    return (
        messages.select(
            "*",
            eval_once(parse_partial(decode_utf8("value"), ["_id", "type"])).alias(
                "_skimmed"
            ),
        )
        .withColumns(derived_columns)
        .selectExpr(*messages.columns, verdict_sql, item_id_sql, "passes_substring")
    )
