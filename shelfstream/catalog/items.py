"""Derive the current catalog state from the item rows ingested so far."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.text import entries
from shelfstream.operators.latest import latest
from shelfstream.operators.skew import lookup_join


def get_latest_items(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``_id``, ``row_id`` and ``fields`` from each item's latest row by arrival order."""
    selected_cols = dict.fromkeys(["_id", "row_id", *fields])
    return latest(
        df.filter("_id IS NOT NULL").selectExpr(*selected_cols), ["_id"], ["row_id"]
    )


def resolve_skus(items_df: DataFrame) -> DataFrame:
    """Resolve each SKU to one item, choosing the latest to arrive when several share it."""
    return latest(items_df.filter("SKU IS NOT NULL"), ["SKU"], ["row_id"])


def build_item_links(items_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build distinct (``source``, ``target``) item id pairs from the SKU lists in ``fields``.

    SKUs that match no item are ignored. An item can link to itself.
    """
    linked_skus = F.array_distinct(F.concat(*map(entries, fields)))
    references_df = items_df.select(
        F.col("_id").alias("source"), F.explode(linked_skus).alias("SKU")
    )
    lookup_df = resolve_skus(items_df.select("SKU", "row_id", "_id")).selectExpr(
        "SKU", "_id AS target"
    )
    return lookup_join(references_df, lookup_df, ["SKU"]).select("source", "target")
