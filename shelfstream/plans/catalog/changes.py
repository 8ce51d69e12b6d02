"""Track changes across successive rows of each item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstream.catalog.schema import FEED_FIELDS, NUMERIC_FIELDS
from shelfstream.operators.ordered import lag_scan, apply_scans
from shelfstream.operators.sequences import runs
from shelfstream.sources.datasets import read_table, stream_table
from shelfstream.streaming.batches import AVAILABLE_NOW
from shelfstream.streaming.field_merge import FieldMerger
from shelfstream.streaming.live_counts import LiveCounts
from shelfstream.workspace import new_workspace

_TEXT_FIELDS = [
    name for name in FEED_FIELDS if name != "_id" and name not in NUMERIC_FIELDS
]


def detect_field_changes(item_rows: DataFrame) -> DataFrame:
    """Return one row per field that changed since the item's previous row, in arrival order."""
    packed = item_rows.filter("_id IS NOT NULL").selectExpr(
        "_id",
        "row_id",
        f"array({', '.join(_TEXT_FIELDS)}) AS texts",
        f"array({', '.join(f'double({name})' for name in NUMERIC_FIELDS)}) AS numbers",
    )
    lagged = apply_scans(
        packed, ["_id"], ["row_id"], before=lag_scan("row_id", "texts", "numbers")
    )

    def text_expr(prefix: str) -> str:
        return f"get({prefix}texts, place)"

    def number_expr(prefix: str) -> str:
        return f"get({prefix}numbers, place - {len(_TEXT_FIELDS)})"

    field_names = [*_TEXT_FIELDS, *NUMERIC_FIELDS]
    is_unchanged = f"{text_expr('before.')} <=> {text_expr('')} AND {number_expr('before.')} <=> {number_expr('')}"
    return (
        lagged.filter("before IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {len(field_names) - 1})) AS place")
        .filter(f"NOT ({is_unchanged})")
        .selectExpr(
            "row_id",
            f"array({', '.join(map(repr, field_names))})[place] AS field",
            "_id",
            "before.row_id AS previous_row_id",
            f"{text_expr('before.')} AS old_text",
            f"{text_expr('')} AS new_text",
            f"{number_expr('before.')} AS old_number",
            f"{number_expr('')} AS new_number",
        )
    )


def capture_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a field-level change log from ``item_rows``, with old and new values."""
    return detect_field_changes(read_table(spark, data_dir, "item_rows"))


def find_stockouts(item_rows: DataFrame) -> DataFrame:
    """Return each item's out-of-stock intervals by export time; ongoing ones have a null end."""
    order_by = ["exported_at", "row_id"]
    stock_flags = item_rows.select("_id", "InStock", *order_by)
    observations = stock_flags.filter("_id IS NOT NULL AND InStock IN (0, 1)")
    stockouts = runs(observations, ["_id"], order_by, "InStock").filter("InStock = 0")
    # In-stock and out-of-stock runs alternate, so every other run is a stockout.
    return stockouts.selectExpr(
        "_id",
        "(run_no + 1) DIV 2 AS spell_no",
        "exported_at AS started_at",
        "next_start AS ended_at",
        "bigint(next_start - exported_at) AS seconds",
        "run_length AS observations",
    )


def measure_stock_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when and for how long each item was out of stock, from its ``item_rows`` history."""
    return find_stockouts(read_table(spark, data_dir, "item_rows"))


def merge_partial_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert streamed ``item_rows`` into a table of each field's latest value and return it."""
    path = output or new_workspace(spark, "merged")
    merger = FieldMerger(spark, path, key="_id", order=["exported_at", "row_id"])
    merger.start(
        stream_table(spark, data_dir, "item_rows"), AVAILABLE_NOW
    ).awaitTermination()
    return merger.scan().selectExpr(*FEED_FIELDS, "exported_at")


def maintain_live_catalog_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate streamed ``item_rows`` into running totals per item type and return them."""
    counts = LiveCounts(spark, output or new_workspace(spark, "counts"))
    counts.start(
        stream_table(spark, data_dir, "item_rows"), AVAILABLE_NOW
    ).awaitTermination()
    return counts.totals()
