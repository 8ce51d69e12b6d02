"""Jobs that relate product variations to their ``Parent`` products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.catalog.items import get_latest_items, resolve_skus
from shelfstream.catalog.schema import MEASUREMENT_FIELDS
from shelfstream.functions.numbers import positive_or_null
from shelfstream.functions.text import entries
from shelfstream.operators.ordered import Timeline, row_number_scan
from shelfstream.operators.skew import lookup_join
from shelfstream.sources.datasets import read_table, stream_table
from shelfstream.streaming.batches import AVAILABLE_NOW
from shelfstream.streaming.holds import VariationBuffer
from shelfstream.workspace import materialize_measured, new_workspace

INHERITED_FIELDS = ["Description", "Categories", "Images", *MEASUREMENT_FIELDS]
_OPTION_COLUMNS = {"value1": "attribute1Values", "value2": "attribute2Values"}


def get_resolved_variations(item_rows: DataFrame) -> DataFrame:
    """Return each current variation with its ``parent_id``, filling null fields from the parent."""
    items, metrics = materialize_measured(
        get_latest_items(item_rows, ["SKU", "Parent", *INHERITED_FIELDS])
    )
    parents = resolve_skus(items.drop("Parent")).selectExpr(
        "SKU AS Parent",
        "_id AS parent_id",
        f"struct({', '.join(INHERITED_FIELDS)}) AS inherited",
    )
    variations = items.filter("Parent IS NOT NULL")
    return lookup_join(
        variations, parents, ["Parent"], "left", metrics["rows"]
    ).selectExpr(
        "_id",
        "Parent",
        "parent_id",
        *(f"coalesce({name}, inherited.{name}) AS {name}" for name in INHERITED_FIELDS),
    )


def resolve_variations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join variations to their parents to fill null fields; orphans get a null ``parent_id``."""
    return get_resolved_variations(read_table(spark, data_dir, "item_rows"))


def aggregate_product_families(
    item_rows: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Return each current parent item with its variations, their price range and availability.

    Each row must fit in one task's memory. For families with millions of variations, ``page_size``
    splits the list across rows numbered by ``page_no``, with aggregates computed per page.
    """
    items, metrics = materialize_measured(
        get_latest_items(
            item_rows, ["SKU", "name", "Parent", "Position", "RegularPrice", "InStock"]
        )
    )
    order_by = ["unplaced", "Position", "_id"]
    variations = items.filter("Parent IS NOT NULL").withColumn(
        "unplaced", F.isnull("Position")
    )
    page_cols = []
    if page_size is not None:
        page_cols = ["page_no"]
        timeline = Timeline(variations, ["Parent"], order_by, metrics["rows"])
        variations = timeline.scan(variations, place=row_number_scan()).withColumn(
            "page_no", F.expr(f"(place - 1) DIV {page_size:d} + 1")
        )
    sortable_entry = f"struct({', '.join(order_by)}, struct(_id, SKU, RegularPrice, InStock) AS entry)"
    families = variations.groupBy(F.col("Parent").alias("SKU"), *page_cols).agg(
        F.expr("count(*) AS variation_count"),
        F.expr("count_if(InStock = 1) AS in_stock_count"),
        F.min(positive_or_null("RegularPrice")).alias("min_price"),
        F.max(positive_or_null("RegularPrice")).alias("max_price"),
        F.expr(f"sort_array(collect_list({sortable_entry})).entry AS variations"),
    )
    products = resolve_skus(items.select("SKU", "row_id", "_id", "name"))
    return families.join(products, "SKU").select(
        "_id", "SKU", "name", *families.columns[1:]
    )


def build_product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest all variations of a product into one family document."""
    return aggregate_product_families(read_table(spark, data_dir, "item_rows"))


def get_missing_variations(item_rows: DataFrame) -> DataFrame:
    """Return each variable product's option combinations that none of its variations cover.

    An empty string means "attribute has no options" in a combination and "any" in a variation.
    """
    items, metrics = materialize_measured(
        get_latest_items(
            item_rows, ["type", "SKU", "Parent", *_OPTION_COLUMNS.values()]
        )
    )

    def parse_options(field: str) -> Column:
        values = F.array_distinct(entries(field))
        return F.when(F.size(values) > 0, values).otherwise(F.array(F.lit("")))

    product_options = items.select(
        "_id",
        "SKU",
        "row_id",
        "type",
        *(parse_options(f).alias(alias) for alias, f in _OPTION_COLUMNS.items()),
    )
    variations = items.filter("Parent IS NOT NULL").selectExpr(
        "Parent AS SKU", *_OPTION_COLUMNS.values()
    )
    option_exprs = [
        f"IF({alias} = array(''), '', coalesce(trim({field}), '')) AS {alias}"
        for alias, field in _OPTION_COLUMNS.items()
    ]
    covered_combinations, _ = materialize_measured(
        lookup_join(
            variations.distinct(),
            resolve_skus(product_options),
            ["SKU"],
            size=metrics["rows"],
        )
        .selectExpr("_id", *option_exprs)
        .distinct()
    )
    return (
        product_options.filter(
            "type = 'variable' AND (value1 != array('') OR value2 != array(''))"
        )
        .join(
            covered_combinations.filter("value1 = '' AND value2 = ''"),
            "_id",
            "left_anti",
        )
        .selectExpr("_id", "explode(value1) AS value1", "value2")
        .join(
            covered_combinations.filter("value2 = ''"), ["_id", "value1"], "left_anti"
        )
        .repartition("_id", "value1")
        .selectExpr("_id", "value1", "explode(value2) AS value2")
        .join(
            covered_combinations.filter("value1 = ''"), ["_id", "value2"], "left_anti"
        )
        .join(covered_combinations, ["_id", "value1", "value2"], "left_anti")
    )


def find_missing_variations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find option combinations of variable products that have no matching variation."""
    return get_missing_variations(read_table(spark, data_dir, "item_rows"))


def hold_variations_for_parent(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream ``item_rows``, buffering variations until their parent arrives.

    The result shows which variations passed through, were released or are still held.
    """
    buffer = VariationBuffer(spark, output or new_workspace(spark, "holds"))
    buffer.start(
        stream_table(spark, data_dir, "item_rows"), AVAILABLE_NOW
    ).awaitTermination()
    return buffer.output.read().unionByName(buffer.held())
