"""Write to the document table without the load job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstream.catalog.documents import to_item_documents, to_item_messages
from shelfstream.catalog.records import filter_data_lines, parse_records, with_id
from shelfstream.operators.inference import (
    MAX_COLUMNS,
    MAX_STRUCT_FIELDS,
    to_typed_table,
)
from shelfstream.operators.latest import latest
from shelfstream.plans.inputs import open_item_topic, open_document_table
from shelfstream.sources.datasets import read_table, stream_table
from shelfstream.sources.document_table import DocumentTable
from shelfstream.sources.journal import Journal
from shelfstream.sources.topics import Subscription
from shelfstream.streaming.batches import AVAILABLE_NOW
from shelfstream.streaming.load import start_document_sink, start_inserter, start_loader
from shelfstream.workspace import materialize, new_workspace, write_table


def insert_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply ``document_inserts`` to the ``stored_documents`` table, rejecting invalid inserts.

    Returns the table, with the ``insert_id`` that wrote each document, if any.
    """
    output = output or new_workspace(spark, "insert")
    table = open_document_table(spark, data_dir, f"{output}/table")
    rejects = Journal(spark, f"{output}/rejects")
    table.insert(read_table(spark, data_dir, "document_inserts"), rejects)
    return table.scan().selectExpr("key", "value", "sequence_no AS insert_id")


def save_item_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the latest ``item_rows`` row per id as a nested document and return the table.

    Bulk loads a new table in a single batch, bypassing the topic. Rows without an id are
    rejected.
    """
    output = output or new_workspace(spark, "save")
    table = DocumentTable.open_or_create(spark, f"{output}/table")
    documents = to_item_documents(
        read_table(spark, data_dir, "item_rows"), keep=["row_id"]
    )
    rejects = Journal(spark, f"{output}/rejects")
    table.save(documents, "_id", order=["row_id"], rejects=rejects, omit=["row_id"])
    return table.scan().select("key", "value")


def stream_updates_to_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert ``product_updates`` as one document per product and return the table.

    Keeps the highest ``update_id``, even with late or duplicate rows. Rows without a product id
    are rejected.
    """
    output = output or new_workspace(spark, "updates")
    table = DocumentTable.open_or_create(spark, f"{output}/table")
    start_document_sink(
        stream_table(spark, data_dir, "product_updates"),
        table,
        f"{output}/checkpoint",
        id_column="PRODUCTID",
        version_column="update_id",
        rejects=Journal(spark, f"{output}/rejects"),
        trigger=AVAILABLE_NOW,
    ).awaitTermination()
    return table.scan().select("key", "value")


def backfill(table: DocumentTable, lines: DataFrame, rejects: Journal) -> None:
    """Insert the latest feed record for each id that is missing from the table.

    Records without an id are rejected. Deduplication runs first, so only the latest records are
    parsed and encoded.
    """
    records = with_id(filter_data_lines(lines))
    rejects.append_new(records.filter("_id IS NULL").drop("_id"))
    latest_records = latest(
        records.filter("_id IS NOT NULL"), ["_id"], ["file_id", "line_no"]
    )
    table.add_missing(to_item_messages(parse_records(latest_records.select("line"))))


def backfill_table_from_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill ``stored_documents`` from ``feed_lines``; return it with an ``added`` flag."""
    output = output or new_workspace(spark, "backfill")
    table = open_document_table(spark, data_dir, f"{output}/table")
    backfill(
        table,
        read_table(spark, data_dir, "feed_lines"),
        Journal(spark, f"{output}/rejects"),
    )
    return table.scan().selectExpr("key", "value", "origin = 'backfill' AS added")


def compact_document_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the stored documents, item messages and inserts into one snapshot.

    Returns each current document with its ``origin``, write time and number of ``superseded``
    versions. Both input streams are checkpointed, so no version is counted twice.
    """
    output = output or new_workspace(spark, "compact")
    table = open_document_table(spark, data_dir, f"{output}/table")
    topic = open_item_topic(spark, data_dir)
    subscription = Subscription(f"{output}/load", None)
    start_loader(topic, table, subscription, trigger=AVAILABLE_NOW).awaitTermination()
    inserts = stream_table(spark, data_dir, "document_inserts")
    start_inserter(
        inserts, table, f"{output}/insert", trigger=AVAILABLE_NOW
    ).awaitTermination()
    table.compact()
    snapshot = table.scan()
    return snapshot.selectExpr(
        "key", "value", "origin", "written_at", "writes - 1 AS superseded"
    )


def migrate_to_inferred_schema(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_columns: int = MAX_COLUMNS,
    max_struct_fields: int = MAX_STRUCT_FIELDS,
) -> DataFrame:
    """Infer a schema from all stored and inserted documents and rewrite them as a typed table.

    Returns one row per key; see :func:`to_typed_table` for the columns and both limits.
    """
    output = output or new_workspace(spark, "migrate")
    table = open_document_table(spark, data_dir, f"{output}/table")
    table.insert(read_table(spark, data_dir, "document_inserts"))
    documents = materialize(table.scan().select("key", "value"))
    return write_table(
        to_typed_table(documents, max_columns, max_struct_fields), f"{output}/typed"
    )
