"""Query the stored documents: full scans, lookups by id, CSV export and facet counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.catalog.documents import parse_items
from shelfstream.catalog.schema import ATTRIBUTES
from shelfstream.functions.json_text import as_string, members
from shelfstream.functions.text import entries, normalize_text
from shelfstream.operators.reshape import eval_once
from shelfstream.operators.skew import JoinSalter, summary_join
from shelfstream.sources.csv_files import export_csv
from shelfstream.sources.datasets import read_table, stream_table
from shelfstream.sources.journal import Journal
from shelfstream.streaming.batches import AVAILABLE_NOW
from shelfstream.streaming.warehouse import start_update_enrichment
from shelfstream.workspace import materialize, new_workspace


def with_document_shapes(documents: DataFrame) -> DataFrame:
    """Add ``is_object``, the embedded ``doc_id``, ``shape`` and a ``same_shape`` document count.

    A shape is a JSON object's sorted keys. All non-object values share one shape. Each value is
    parsed once; shapes are then counted from two narrow columns of the materialized result.
    """
    parsed = F.col("parsed")
    sorted_keys = F.array_join(F.sort_array(F.map_keys(parsed)), ",")
    annotated = materialize(
        documents.select(
            "key", "value", eval_once(members(F.col("value"))).alias("parsed")
        ).select(
            "key",
            "value",
            parsed.isNotNull().alias("is_object"),
            as_string(parsed["_id"]).alias("doc_id"),
            F.coalesce(sorted_keys, F.lit("")).alias("members"),
        )
    )
    shape_columns = ["is_object", "members"]
    shape_counts = annotated.groupBy(*shape_columns).agg(
        F.count("*").alias("same_shape")
    )
    return summary_join(annotated, shape_counts, shape_columns, "left").selectExpr(
        "key",
        "value",
        "is_object",
        "doc_id",
        "IF(is_object, members, NULL) AS shape",
        "same_shape",
    )


def scan_document_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ``stored_documents``, including malformed ones, with their JSON shapes."""
    return with_document_shapes(read_table(spark, data_dir, "stored_documents"))


def join_requests_to_documents(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Left join distinct requests to documents on exact ``doc_id`` and add a ``found`` flag."""
    salter = JoinSalter(requests, ["doc_id"])
    salted_requests = salter.split(requests.select("request_id", "doc_id").distinct())
    salted_documents = salter.copy(documents.selectExpr("key AS doc_id", "value"))
    return salted_requests.join(
        salted_documents, ["doc_id", *salter.columns], "left"
    ).selectExpr("request_id", "doc_id", "value IS NOT NULL AS found", "value")


def lookup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each request from ``lookup_requests`` in ``stored_documents``."""
    documents = read_table(spark, data_dir, "stored_documents")
    return join_requests_to_documents(
        read_table(spark, data_dir, "lookup_requests"), documents
    )


def enrich_product_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add SKU, name and price from ``stored_documents`` to the stream of ``product_updates``."""
    output = output or new_workspace(spark, "enriched")
    enriched = Journal(spark, f"{output}/enriched")
    start_update_enrichment(
        stream_table(spark, data_dir, "product_updates"),
        read_table(spark, data_dir, "stored_documents"),
        enriched,
        f"{output}/checkpoint",
        AVAILABLE_NOW,
    ).awaitTermination()
    return enriched.read()


def export_catalog_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export stored documents that have an id and a type as 51-column CSV, and read them back."""
    parsed = parse_items(
        read_table(spark, data_dir, "stored_documents").select("value")
    )
    items = parsed.filter("_id IS NOT NULL AND type IS NOT NULL")
    return export_csv(items, output or new_workspace(spark, "export"))


def compute_attribute_facets(documents: DataFrame) -> DataFrame:
    """Count published items, in total and in stock, per lowercased attribute and value."""
    fields = [
        f"{prefix}{suffix}" for prefix in ATTRIBUTES for suffix in ("Name", "Values")
    ]
    items = parse_items(documents.select("value"), ["isPublished", "InStock", *fields])

    def build_facets(prefix: str) -> Column:
        name = normalize_text(f"{prefix}Name").alias("attribute")
        values = entries(f"{prefix}Values")
        return F.transform(
            values, lambda v: F.struct(name, F.lower(v).alias("attribute_value"))
        )

    return (
        items.filter("isPublished = 1")
        .select(
            "InStock",
            F.inline(F.array_distinct(F.concat(*map(build_facets, ATTRIBUTES)))),
        )
        .filter("attribute IS NOT NULL")
        .groupBy("attribute", "attribute_value")
        .agg(
            F.expr("count(*) AS item_count"),
            F.expr("count_if(InStock = 1) AS in_stock_count"),
        )
    )


def count_attribute_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored items per attribute and value, for use as storefront filters."""
    return compute_attribute_facets(read_table(spark, data_dir, "stored_documents"))
