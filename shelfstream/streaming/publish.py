"""Jobs that publish feed files, typed items or arbitrary streams to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfstream.catalog.documents import to_item_messages
from shelfstream.catalog.records import validate_records, parse_records, with_id
from shelfstream.catalog.schema import KEPT_FIELDS
from shelfstream.operators.messages import to_messages
from shelfstream.operators.numbering import number_rows
from shelfstream.sources.csv_files import (
    get_relative_path,
    stream_lines,
    stream_records,
)
from shelfstream.sources.journal import Journal
from shelfstream.sources.topics import Topic
from shelfstream.streaming.batches import (
    ZERO_INTERVAL,
    Batch,
    start_batches,
    start_stateful_batches,
)
from shelfstream.streaming.first_arrivals import (
    make_deduplicating_handler,
    get_first_row_per_key,
)

PUBLISH_TRIGGER = "30 seconds"

_FILE_ORDERS = {"arrival": ["landed_at", "path"], "name": ["path"]}


def start_feed_publisher(
    spark: SparkSession,
    input_dir: str,
    topic: Topic,
    checkpoint: str,
    *,
    trigger: str = PUBLISH_TRIGGER,
    file_order: str = "arrival",
    max_files: int | None = None,
    first_arrivals: bool = False,
    quarantine: Journal | None = None,
) -> StreamingQuery:
    """Watch ``input_dir`` and publish every record of each new CSV file as an item document.

    Files are tracked by path and read once, so overwriting one publishes nothing. Record order is
    preserved, and ``file_order`` sorts the files in a batch by ``arrival`` or by ``name``.
    ``max_files`` limits the number of files per batch.

    ``first_arrivals`` deduplicates by id, keeping the first record, which also discards updates.
    If ``quarantine`` is set, invalid lines are written there. Otherwise they are parsed on a
    best-effort basis and published.
    """
    if file_order not in _FILE_ORDERS:
        raise ValueError(
            f"Files go by one of {list(_FILE_ORDERS)}, not by {file_order!r}."
        )
    if file_order == "name" and max_files is not None:
        raise ValueError(
            "Limited batches take files by arrival, so they cannot go by name."
        )

    source_path = get_relative_path(spark, input_dir, F.col("path"))

    def publish_batch(batch: Batch) -> None:
        topic.publish(batch.rows, batch.label)

    if first_arrivals:
        publish_batch = make_deduplicating_handler(
            publish_batch, ["key"], ["sequence_no"], checkpoint
        )

    def process_batch(batch: Batch) -> None:
        lines = number_rows(
            batch.rows, _FILE_ORDERS[file_order], "split_start", skip_header=True
        )
        lines = lines.withColumn("source", source_path)
        if quarantine is None:
            records = parse_records(lines)
        else:
            validated_df = validate_records(lines)
            invalid_df = validated_df.filter("reason IS NOT NULL")
            quarantine.append(
                invalid_df.select("source", "line", "bad_field", "reason"), batch.label
            )
            records = validated_df.filter("reason IS NULL")
        publish_batch(
            batch._replace(
                rows=to_item_messages(records, keep=["source", "sequence_no"])
            )
        )

    return start_batches(
        stream_lines(spark, input_dir, max_files), process_batch, checkpoint, trigger
    )


def start_distinct_feed_publisher(
    spark: SparkSession,
    input_dir: str,
    topic: Topic,
    checkpoint: str,
    trigger: str = PUBLISH_TRIGGER,
) -> StreamingQuery:
    """Watch ``input_dir`` and publish one record per item id, deduplicating across all batches.

    Null ids count as a single id. An arbitrary record is kept from the first batch containing the
    id. This needs no row numbering, so the job is a single streaming plan from the files to the
    topic, and only the deduplicated records are parsed into typed columns.
    """

    def publish_batch(batch: Batch) -> None:
        topic.publish(batch.rows, batch.label)

    records = with_id(stream_records(spark, input_dir)).withColumn(
        "draw", F.xxhash64("line")
    )
    messages = to_item_messages(
        parse_records(get_first_row_per_key(records, ["_id"], "draw").select("line"))
    )
    return start_stateful_batches(
        messages, publish_batch, checkpoint, trigger, "update"
    )


def start_row_publisher(
    df: DataFrame,
    key_col: str,
    topic: Topic,
    checkpoint: str,
    trigger: str = ZERO_INTERVAL,
) -> StreamingQuery:
    """Publish a stream of any schema as JSON rows, keyed by ``key_col`` cast to a string."""

    def publish_batch(batch: Batch) -> None:
        topic.publish(to_messages(batch.rows, key_col), batch.label)

    return start_batches(df, publish_batch, checkpoint, trigger)


def start_first_arrival_publisher(
    item_rows: DataFrame, topic: Topic, checkpoint: str, trigger: str = ZERO_INTERVAL
) -> StreamingQuery:
    """Publish the first row per item id from a stream that arrives in ``row_id`` order.

    In a file-backed topic, a message's offset is its ``row_id``.
    """

    def publish_batch(batch: Batch) -> None:
        items = batch.rows.withColumnRenamed("row_id", "offset_no")
        topic.publish(to_item_messages(items, keep=["offset_no"]), batch.label)

    deduplicated_df = get_first_row_per_key(
        item_rows.selectExpr("row_id", *KEPT_FIELDS), ["_id"], "row_id"
    )
    return start_stateful_batches(
        deduplicated_df, publish_batch, checkpoint, trigger, "update"
    )
