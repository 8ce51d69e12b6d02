"""Batch and streaming readers for the Parquet tables in a data folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from shelfstream.catalog.schema import FEED_SCHEMA
from shelfstream.sources.files import Folder

_FEED_COLUMNS = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in FEED_SCHEMA
)

TABLE_SCHEMAS = {
    # Files delivered to the landing folder; ids increase in arrival order.
    "feed_files": "file_id bigint, file_name string, landed_at timestamp_ntz",
    # The raw lines of those CSV files.
    "feed_lines": "file_id bigint, line_no bigint, line string",
    # Whole CSV files in the spreadsheet dialect.
    "shop_exports": "export_id bigint, landed_at timestamp_ntz, content string",
    # Items delivered as typed rows; ids increase in arrival order.
    "item_rows": f"row_id bigint, exported_at timestamp_ntz, {_FEED_COLUMNS}",
    # The message log of all topics, as received by a subscriber.
    "topic_messages": (
        "topic string, partition_no bigint, offset_no bigint, sent_at timestamp_ntz,"
        " timestamp_type int, key binary, value binary"
    ),
    # The end offsets of each load batch; a null committed_at means the batch never finished.
    "load_checkpoints": (
        "batch_id bigint, topic string, partition_no bigint, next_offset bigint,"
        " committed_at timestamp_ntz"
    ),
    # A snapshot of the document table.
    "stored_documents": "key string, value string",
    # Schemaless documents, submitted by id.
    "document_inserts": "insert_id bigint, doc_id string, body string, inserted_at timestamp_ntz",
    # Document lookups by id; may contain duplicate requests.
    "lookup_requests": "request_id bigint, doc_id string, requested_at timestamp_ntz",
    # Warehouse rows; may contain duplicates.
    "product_updates": (
        "update_id bigint, PRODUCTID bigint, changed_at timestamp_ntz, depot string, quantity int,"
        " unit_cost decimal(10,2), is_active boolean, marks array<string>,"
        " slot struct<aisle:string,shelf:int>, remark string"
    ),
}

NO_FILE_EXPIRY_OPTIONS = {"maxFileAge": "36500d"}
"""By default a file stream tracks seen files for a week and skips files with older timestamps."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which is a single Parquet file or a folder of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data folder."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table from the data folder: existing files first, then any added later."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: object
) -> DataFrame:
    """Read a Parquet file or folder as a stream."""
    if Folder(spark, path).is_file():
        # A file stream requires a folder or a glob, so wrap a single file's name in a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return (
        spark.readStream.schema(schema)
        .options(**NO_FILE_EXPIRY_OPTIONS, **options)
        .parquet(path)
    )
