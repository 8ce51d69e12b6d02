"""Reconcile the stored documents with the topic, lookup requests and warehouse stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.catalog.documents import parse_items
from shelfstream.functions.text import digest, normalize_text
from shelfstream.operators.latest import latest
from shelfstream.operators.skew import lookup_join
from shelfstream.plans.inputs import read_accepted_messages
from shelfstream.sources.datasets import read_table
from shelfstream.sources.topics import LOG_ORDER
from shelfstream.workspace import materialize_measured


def reconcile(documents: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each key in either input with its ``status``, message count and latest position.

    A key is ``missing`` from the table, ``table_only``, ``in_sync`` with its latest message,
    ``stale`` if its value matches an earlier message, or ``diverged`` if it matches none. The
    inputs are unioned and aggregated by value hash to avoid a join and a shuffle of full values.
    """
    value_hash = digest("value").alias("digest")
    published = messages.select(
        "key", value_hash, F.struct(*LOG_ORDER).alias("position")
    )
    stored = documents.select("key", value_hash, F.lit(True).alias("is_stored"))
    status_sql = """CASE
        WHEN is_stored IS NULL THEN 'missing'
        WHEN messages = 0 THEN 'table_only'
        WHEN stored_position = position THEN 'in_sync'
        WHEN stored_position IS NOT NULL THEN 'stale'
        ELSE 'diverged'
    END AS status"""
    shared_aggs = [
        F.max("is_stored").alias("is_stored"),
        F.max("position").alias("position"),
    ]
    return (
        published.unionByName(stored, allowMissingColumns=True)
        .groupBy("key", "digest")
        .agg(*shared_aggs, F.expr("count(position) AS messages"))
        .groupBy("key")
        .agg(
            *shared_aggs,
            F.expr("sum(messages) AS messages"),
            F.expr("max(IF(is_stored, position, NULL)) AS stored_position"),
        )
        .selectExpr(
            "key", status_sql, "messages", "position.partition_no", "position.offset_no"
        )
    )


def reconcile_table_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ``stored_documents`` with the item topic by key."""
    documents = read_table(spark, data_dir, "stored_documents")
    return reconcile(documents, read_accepted_messages(spark, data_dir))


def classify_lookup_misses(
    requests: DataFrame, documents: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return each unmatched ``doc_id`` with its number of ``requests`` and the likely ``cause``.

    The first matching cause applies: ``null_id``; ``not_loaded``, if ``messages`` has the id;
    ``misspelled``, if a ``similar_key`` differs only in case, padding or leading zeros; otherwise
    ``unknown``.
    """
    stored_keys = documents.selectExpr("key AS doc_id")
    normalized_id = F.ltrim(normalize_text("doc_id"), F.lit("0"))
    request_stats = requests.groupBy("doc_id").agg(
        F.count_distinct("request_id").alias("requests"),
        F.max("requested_at").alias("last_requested_at"),
    )
    misses, metrics = materialize_measured(
        request_stats.join(stored_keys, "doc_id", "left_anti").withColumn(
            "loose", normalized_id
        )
    )
    similar_keys = stored_keys.groupBy(normalized_id.alias("loose")).agg(
        F.min("doc_id").alias("similar_key")
    )
    published_keys = messages.selectExpr(
        "key AS doc_id", "true AS is_published"
    ).distinct()
    cause_sql = """CASE
        WHEN doc_id IS NULL THEN 'null_id'
        WHEN is_published THEN 'not_loaded'
        WHEN similar_key IS NOT NULL THEN 'misspelled'
        ELSE 'unknown'
    END AS cause"""
    return (
        lookup_join(misses, similar_keys, ["loose"], "left", metrics["rows"])
        .join(published_keys, "doc_id", "left")
        .selectExpr("doc_id", cause_sql, "similar_key", "requests", "last_requested_at")
    )


def explain_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the misses in ``lookup_requests`` by cause, such as load lag or incorrect ids."""
    return classify_lookup_misses(
        read_table(spark, data_dir, "lookup_requests"),
        read_table(spark, data_dir, "stored_documents"),
        read_accepted_messages(spark, data_dir),
    )


def compute_stock_on_hand(updates: DataFrame) -> DataFrame:
    """Compute each product's number of reporting ``depots``, units ``on_hand`` and last update.

    A depot's stock is its latest non-null quantity, or zero if that update is inactive or
    negative. Updates without a product, depot or timestamp are ignored.
    """
    stock_keys = ["PRODUCTID", "depot"]
    stock_updates = updates.select(
        *stock_keys, "changed_at", "update_id", "quantity", "is_active"
    )
    valid_updates = stock_updates.dropna(subset=[*stock_keys, "changed_at", "quantity"])
    return (
        latest(valid_updates, stock_keys, ["changed_at", "update_id"])
        .groupBy("PRODUCTID")
        .agg(
            F.expr("count(*) AS depots"),
            F.expr("sum(IF(NOT is_active, 0, greatest(quantity, 0))) AS on_hand"),
            F.expr("max(changed_at) AS counted_at"),
        )
    )


def get_stock_mismatches(updates: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the stored items whose ``InStock`` flag disagrees with warehouse stock.

    An item is ``oversold`` if it is flagged in stock with no units on hand, and ``hidden`` if it
    is flagged out of stock with units on hand.
    """
    items = parse_items(documents.select("key", "value"), ["SKU", "InStock"])
    stock = compute_stock_on_hand(updates).withColumn(
        "key", F.col("PRODUCTID").cast("string")
    )
    mismatch_sql = """CASE
        WHEN InStock = 1 AND on_hand = 0 THEN 'oversold'
        WHEN InStock = 0 AND on_hand > 0 THEN 'hidden'
    END AS mismatch"""
    return (
        stock.join(items, "key")
        .selectExpr("key", "SKU", mismatch_sql, "on_hand", "depots", "counted_at")
        .filter("mismatch IS NOT NULL")
    )


def reconcile_stock_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``stored_documents`` whose stock flag disagrees with ``product_updates``."""
    documents = read_table(spark, data_dir, "stored_documents")
    return get_stock_mismatches(
        read_table(spark, data_dir, "product_updates"), documents
    )
