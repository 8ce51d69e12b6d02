"""Build the storefront's category tree, image manifest and price list from the current catalog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.catalog.items import get_latest_items
from shelfstream.functions.numbers import positive_or_null
from shelfstream.functions.text import entries
from shelfstream.sources.datasets import read_table

_SALE_DATE_COLUMNS = ["DateSalePriceStarts", "DateSalePriceEnds"]


def compute_category_tree(item_rows: DataFrame) -> DataFrame:
    """Aggregate current item counts and prices per category node, including its descendants."""

    def get_path_prefixes(levels: Column) -> Column:
        return F.transform(levels, lambda _, index: F.slice(levels, 1, index + 1))

    paths = F.transform(entries("Categories"), lambda path: entries(path, ">"))
    nodes = F.array_distinct(F.flatten(F.transform(paths, get_path_prefixes)))
    return (
        get_latest_items(item_rows, ["Categories", "InStock", "RegularPrice"])
        .withColumn("price", positive_or_null("RegularPrice"))
        .withColumn("levels", F.explode(nodes))
        .groupBy("levels")
        .agg(
            F.expr("count(*) AS item_count"),
            F.expr("count_if(InStock = 1) AS in_stock_count"),
            F.expr("min(price) AS min_price"),
            F.expr("avg(price) AS mean_price"),
            F.expr("max(price) AS max_price"),
        )
        .selectExpr(
            "array_join(levels, ' > ') AS path",
            "size(levels) AS depth",
            "nullif(array_join(slice(levels, 1, size(levels) - 1), ' > '), '') AS parent_path",
            "* EXCEPT (levels)",
        )
    )


def roll_up_category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current catalog's category tree, with item counts and prices at every level."""
    return compute_category_tree(read_table(spark, data_dir, "item_rows"))


def compute_image_manifest(item_rows: DataFrame) -> DataFrame:
    """Return each image ``url`` with its ``host``, item count and primary (first image) count."""
    host = "lower(get(regexp_extract_all(url, '(?i)^https?://([^/?#]*)'), 0))"
    return (
        get_latest_items(item_rows, ["Images"])
        .select(
            "_id",
            F.posexplode(F.array_distinct(entries("Images"))).alias("place", "url"),
        )
        .groupBy("url")
        .agg(
            F.expr("count(*) AS item_count"),
            F.expr("count_if(place = 0) AS primary_count"),
            F.expr("min(_id) AS first_item_id"),
        )
        .selectExpr("url", f"{host} AS host", "* EXCEPT (url)")
    )


def build_image_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every image in the current catalog with the number of items that reference it."""
    return compute_image_manifest(read_table(spark, data_dir, "item_rows"))


def compute_price_list(item_rows: DataFrame, day: date) -> DataFrame:
    """Return the ``price`` on ``day`` of each current, published item with a valid regular price.

    ``sale_status`` is ``none``, ``invalid``, ``upcoming``, ``ended`` or ``active``. A sale date
    must either be empty (unbounded) or start with a valid YYYY-MM-DD date.
    """
    regular = F.col("RegularPrice")
    sale = F.col("SalePrice")
    start_date, end_date = map(_parse_sale_date, _SALE_DATE_COLUMNS)
    bad_start, bad_end = (
        (F.trim(name) != "") & _parse_sale_date(name).isNull()
        for name in _SALE_DATE_COLUMNS
    )
    status = (
        F.when(sale.isNull(), "none")
        .when(
            (sale < 0)
            | (sale >= regular)
            | bad_start
            | bad_end
            | (start_date > end_date),
            "invalid",
        )
        .when(start_date > F.lit(day), "upcoming")
        .when(end_date < F.lit(day), "ended")
        .otherwise("active")
    )
    price = F.when(F.col("sale_status") == "active", sale).otherwise(regular)
    return (
        get_latest_items(
            item_rows,
            ["SKU", "isPublished", "RegularPrice", "SalePrice", *_SALE_DATE_COLUMNS],
        )
        .filter(
            (F.col("isPublished") == 1) & positive_or_null("RegularPrice").isNotNull()
        )
        .withColumn("sale_status", status)
        .select("_id", "SKU", "RegularPrice", "sale_status", price.alias("price"))
    )


def build_price_list(
    spark: SparkSession, data_dir: str, day: date = date(2024, 3, 20)
) -> DataFrame:
    """Compute each published item's effective price on ``day``, using its free-text sale dates."""
    return compute_price_list(read_table(spark, data_dir, "item_rows"), day)


def _parse_sale_date(name: str) -> Column:
    """Parse the leading YYYY-MM-DD date of a string column; return null if missing or invalid."""
    date_prefix = F.regexp_substr(
        F.trim(name), F.lit("^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    )
    return date_prefix.try_cast("date")
