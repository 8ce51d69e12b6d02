"""Serve data loaded from the item topic through id lookups and a keyword search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstream.plans.ingest.loading import load_item_topic
from shelfstream.plans.inputs import read_item_stream
from shelfstream.plans.table.reads import join_requests_to_documents
from shelfstream.sources.datasets import read_table
from shelfstream.sources.document_table import DocumentTable
from shelfstream.streaming.batches import AVAILABLE_NOW
from shelfstream.streaming.search_index import SearchIndex
from shelfstream.workspace import new_workspace


def serve_lookups_after_load(
    spark: SparkSession,
    data_dir: str,
    max_messages: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the item topic, then serve ``lookup_requests`` from the resulting table.

    The reader opens the table by path and merges only the requested keys.
    """
    output = output or new_workspace(spark, "serve")
    load_item_topic(spark, data_dir, max_messages, output)
    requests = read_table(spark, data_dir, "lookup_requests")
    table = DocumentTable(spark, f"{output}/table")
    return join_requests_to_documents(
        requests, table.lookup(requests.selectExpr("doc_id AS key"))
    )


def maintain_search_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index ``stored_documents``, apply updates from the item topic, and return the postings."""
    index = SearchIndex(spark, output or new_workspace(spark, "index"))
    index.fill(read_table(spark, data_dir, "stored_documents"))
    index.start(read_item_stream(spark, data_dir), AVAILABLE_NOW).awaitTermination()
    return index.postings()
