"""Shared helpers for reading job inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstream.catalog.documents import filter_item_messages
from shelfstream.catalog.schema import ITEM_TOPIC
from shelfstream.sources.datasets import read_table, table_path
from shelfstream.sources.document_table import DocumentTable
from shelfstream.sources.topics import ArchivedTopic
from shelfstream.streaming.progress import get_resume_offsets


def open_item_topic(spark: SparkSession, data_dir: str) -> ArchivedTopic:
    """Open the item topic archived in ``topic_messages``."""
    return ArchivedTopic(spark, table_path(data_dir, "topic_messages"), ITEM_TOPIC)


def read_item_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entire item topic as a stream with no batch size limit."""
    return open_item_topic(spark, data_dir).stream()


def read_item_resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the load job's resume offset for each item topic partition from ``load_checkpoints``."""
    progress = read_table(spark, data_dir, "load_checkpoints")
    return get_resume_offsets(progress.filter(progress["topic"] == ITEM_TOPIC))


def read_accepted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the item topic messages that the load job accepts."""
    return filter_item_messages(open_item_topic(spark, data_dir).read())


def open_document_table(spark: SparkSession, data_dir: str, path: str) -> DocumentTable:
    """Open the document table at ``path``, seeding it from ``stored_documents`` if it is new."""
    documents = read_table(spark, data_dir, "stored_documents")
    return DocumentTable.open_or_create(spark, path, documents)
