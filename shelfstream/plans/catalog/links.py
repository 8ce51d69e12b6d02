"""Graph analysis of the catalog's groups, upsells, cross-sells and shared SKUs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.catalog.items import get_latest_items, build_item_links
from shelfstream.functions.text import normalize_text
from shelfstream.operators.graph import (
    connected_components,
    find_nearest_goals,
    page_rank,
    shortest_paths,
)
from shelfstream.operators.skew import lookup_join
from shelfstream.sources.datasets import read_table
from shelfstream.workspace import materialize, materialize_measured


def resolve_group_members(item_rows: DataFrame) -> DataFrame:
    """Return each group's direct and transitive members, excluding itself, with their ``depth``.

    ``is_leaf`` flags members with no children. ``leads_back`` flags cycles back to the group.
    """
    items = materialize(get_latest_items(item_rows, ["SKU", "GroupedProducts"]))
    edges = materialize(build_item_links(items, ["GroupedProducts"]))
    paths = shortest_paths(edges)
    groups = edges.selectExpr("source AS target", "true AS is_group").distinct()
    reverse_paths = paths.selectExpr(
        "target AS source", "source AS target", "true AS returns"
    )
    return (
        lookup_join(paths, groups, ["target"], "left")
        .join(reverse_paths, ["source", "target"], "left")
        .selectExpr(
            "source AS group_id",
            "target AS member_id",
            "depth",
            "is_group IS NULL AS is_leaf",
            "returns IS NOT NULL AS leads_back",
        )
    )


def expand_grouped_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively expand grouped products into all their member items."""
    return resolve_group_members(read_table(spark, data_dir, "item_rows"))


def find_substitutes(item_rows: DataFrame) -> DataFrame:
    """Match each out-of-stock item to the nearest available item by upsell ``hops``, if any."""
    items = materialize(
        get_latest_items(item_rows, ["SKU", "Upsells", "InStock", "isPublished"])
    )
    available = items.filter("InStock = 1 AND isPublished = 1").selectExpr(
        "_id AS node"
    )
    nearest = find_nearest_goals(build_item_links(items, ["Upsells"]), available)
    substitutes = nearest.selectExpr("node AS _id", "goal AS substitute_id", "hops")
    return items.filter("InStock = 0").select("_id").join(substitutes, "_id", "left")


def find_in_stock_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each out-of-stock item, follow upsell links to the nearest published, in-stock item."""
    return find_substitutes(read_table(spark, data_dir, "item_rows"))


def compute_link_ranks(item_rows: DataFrame) -> DataFrame:
    """Compute each current item's PageRank and link counts in the upsell and cross-sell graph."""
    link_fields = ["Upsells", "CrossSells"]
    items = materialize(get_latest_items(item_rows, ["SKU", *link_fields]))
    edges = build_item_links(items, link_fields).filter("source != target")
    return page_rank(items.selectExpr("_id AS node"), edges).withColumnRenamed(
        "node", "_id"
    )


def rank_linked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by PageRank over upsell and cross-sell links."""
    return compute_link_ranks(read_table(spark, data_dir, "item_rows"))


def resolve_identities(item_rows: DataFrame) -> DataFrame:
    """Map every item ID to the smallest ID connected to it through shared SKUs, past or present.

    Each ID is linked only to the smallest ID of each of its SKUs, so the edge count is linear
    rather than quadratic in the number of IDs per SKU.
    """
    id_sku_pairs, metrics = materialize_measured(
        item_rows.filter("_id IS NOT NULL")
        .select("_id", normalize_text("SKU").alias("sku"))
        .distinct()
    )
    ids_with_sku = id_sku_pairs.filter("sku IS NOT NULL")
    skus = ids_with_sku.groupBy("sku").agg(F.min("_id").alias("first_id"))
    edges = lookup_join(ids_with_sku, skus, ["sku"], size=metrics["rows"])
    components = connected_components(
        edges.selectExpr("_id AS source", "first_id AS target")
    )

    # Count each SKU once, on its smallest ID, which is in the same component as its other IDs.
    nodes = materialize(
        id_sku_pairs.selectExpr("_id AS node", "0 AS skus")
        .union(skus.selectExpr("first_id", "1"))
        .groupBy("node")
        .agg(F.sum("skus").alias("skus"))
        .join(components, "node", "left")
        .selectExpr("node AS _id", "coalesce(component, node) AS component", "skus")
    )
    component_stats = nodes.groupBy("component").agg(
        F.expr("min(_id) AS identity_id"),
        F.expr("count(*) AS id_count"),
        F.expr("sum(skus) AS sku_count"),
    )
    joined = lookup_join(nodes, component_stats, ["component"], size=metrics["rows"])
    return joined.select("_id", "identity_id", "id_count", "sku_count")


def trace_item_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve product identities across SKU renames and relistings under new IDs."""
    return resolve_identities(read_table(spark, data_dir, "item_rows"))
