"""Data quality checks for missing, invalid or ambiguous catalog values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.catalog.items import get_latest_items
from shelfstream.catalog.schema import FEED_FIELDS, FLAG_FIELDS, MEASUREMENT_FIELDS
from shelfstream.functions.text import entries, normalize_text, null_if_empty
from shelfstream.operators.reshape import presence_flags
from shelfstream.operators.skew import lookup_join
from shelfstream.operators.spelling import find_closest_words
from shelfstream.sources.datasets import read_table
from shelfstream.workspace import materialize, materialize_measured

_PRICE_FIELDS = ["RegularPrice", "SalePrice"]
_SKU_LIST_FIELDS = ["GroupedProducts", "Upsells", "CrossSells"]
_INFINITY = "double('inf')"

# Tuples of (rule name, reported field, violation predicate). Spark orders NaN above infinity.
RULES = [
    *(
        ("missing", name, f"coalesce(trim({name}), '') = ''")
        for name in ("type", "SKU", "name")
    ),
    ("missing", "Parent", "type = 'variation' AND coalesce(trim(Parent), '') = ''"),
    *(("not_a_flag", name, f"{name} NOT IN (0, 1)") for name in FLAG_FIELDS),
    *(
        ("bad_price", name, f"{name} < 0 OR {name} >= {_INFINITY}")
        for name in _PRICE_FIELDS
    ),
    *(
        ("bad_measure", name, f"{name} <= 0 OR {name} >= {_INFINITY}")
        for name in MEASUREMENT_FIELDS
    ),
    (
        "sale_above_regular",
        "SalePrice",
        f"-{_INFINITY} < RegularPrice AND RegularPrice < SalePrice AND SalePrice < {_INFINITY}",
    ),
]


def flag_field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each field of every row in ``item_rows`` as 1 if populated or 0 if null."""
    item_rows = read_table(spark, data_dir, "item_rows").selectExpr(
        "row_id", *FEED_FIELDS
    )
    return presence_flags(item_rows, FEED_FIELDS)


def get_rule_violations(item_rows: DataFrame) -> DataFrame:
    """Return violations of ``RULES``, one row per current item, ``rule`` and ``field``.

    Rules are evaluated before selecting the latest rows, so only one bit per rule is shuffled.
    """
    bitmask = " | ".join(
        f"IF({predicate}, {1 << i}L, 0L)" for i, (_, _, predicate) in enumerate(RULES)
    )
    rule_structs = ", ".join(
        f"struct('{rule}' AS rule, '{field}' AS field)" for rule, field, _ in RULES
    )
    flagged = item_rows.selectExpr("_id", "row_id", f"{bitmask} AS broken")
    return (
        get_latest_items(flagged, ["broken"])
        .filter("broken != 0")
        .selectExpr(
            "_id", "broken", f"posexplode(array({rule_structs})) AS (bit, names)"
        )
        .filter("getbit(broken, bit) = 1")
        .select("_id", "names.*")
    )


def validate_catalog_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current catalog values that match the schema but violate data quality rules."""
    return get_rule_violations(read_table(spark, data_dir, "item_rows"))


def get_sku_conflicts(item_rows: DataFrame) -> DataFrame:
    """Return current items sharing a SKU (ignoring case and padding), with each SKU's newest ID."""
    keyed = get_latest_items(item_rows, ["SKU"]).withColumn(
        "sku_key", normalize_text("SKU")
    )
    items, metrics = materialize_measured(keyed.filter("sku_key IS NOT NULL"))
    duplicate_skus = (
        items.groupBy("sku_key")
        .agg(
            F.count("*").alias("item_count"),
            F.max_by("_id", "row_id").alias("newest_id"),
        )
        .filter("item_count > 1")
    )
    conflicts = lookup_join(items, duplicate_skus, ["sku_key"], size=metrics["rows"])
    return conflicts.select("_id", "SKU", "sku_key", "item_count", "newest_id")


def report_sku_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current items with duplicate SKUs, which make references to those SKUs ambiguous."""
    return get_sku_conflicts(read_table(spark, data_dir, "item_rows"))


def get_dangling_references(item_rows: DataFrame) -> DataFrame:
    """Return references that match no current SKU, suggesting a SKU one edit away, if any."""
    items = materialize(
        get_latest_items(item_rows, ["SKU", "Parent", *_SKU_LIST_FIELDS])
    )
    map_args = [F.lit("Parent"), F.array_compact(F.array(null_if_empty("Parent")))]
    for name in _SKU_LIST_FIELDS:
        map_args += [F.lit(name), F.array_distinct(entries(name))]
    references = items.select(
        "_id", F.explode(F.create_map(*map_args)).alias("field", "words")
    )
    references = references.selectExpr("_id", "field", "explode(words) AS word")
    skus = items.filter("SKU != ''").selectExpr("SKU AS word").distinct()

    dangling, metrics = materialize_measured(
        lookup_join(references, skus, ["word"], "left_anti")
    )
    suggestions = find_closest_words(dangling, skus)
    return lookup_join(
        dangling, suggestions, ["word"], "left", metrics["rows"]
    ).selectExpr("_id", "field", "word AS reference", "match AS suggested_sku", "edits")


def repair_dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched parent, group member, upsell and cross-sell SKUs with suggested fixes."""
    return get_dangling_references(read_table(spark, data_dir, "item_rows"))
