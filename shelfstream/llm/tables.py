"""Schemas and a reader for the Parquet tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstream.sources.datasets import table_path

CORPUS_SCHEMAS = {
    # Plain-text documents; n_chars counts code points.
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Raw crawled web pages.
    "pages": "page_id bigint, url string, html string",
    # Chat conversations, one row per turn.
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, keeping only the columns in its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(table_path(data_dir, name))
