"""Load CSV feed files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.catalog.records import (
    validate_records,
    find_field_indexes,
    filter_data_lines,
    parse_records,
    cast_numeric_fields,
)
from shelfstream.catalog.schema import FEED_FIELDS
from shelfstream.functions.csv_text import (
    normalize_labels,
    parse_spreadsheet_fields,
    split_spreadsheet_records,
)
from shelfstream.operators.reshape import eval_once
from shelfstream.sources.datasets import read_table
from shelfstream.workspace import new_workspace, write_table


def land_item_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load ``feed_lines`` into a table with each record's file, line number and 51 typed fields."""
    records = parse_records(
        filter_data_lines(read_table(spark, data_dir, "feed_lines"))
    )
    return write_table(records, output or new_workspace(spark, "landed"))


def quarantine_feed_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split ``feed_lines`` into valid, typed records and quarantined records; return the latter.

    Both are written in one pass, as the ``kind=clean`` and ``kind=quarantine`` partitions of
    ``output``. Quarantined records include the raw line and the rejection ``reason``.
    """
    output = output or new_workspace(spark, "checked")
    validated = validate_records(
        filter_data_lines(read_table(spark, data_dir, "feed_lines"))
    )
    routed = validated.withColumns(
        {
            "line": F.expr("IF(reason IS NULL, NULL, line)"),
            "kind": F.expr("IF(reason IS NULL, 'clean', 'quarantine')"),
        }
    )
    routed.write.partitionBy("kind").parquet(output)
    quarantine = (
        spark.read.schema(routed.schema).parquet(output).filter("kind = 'quarantine'")
    )
    return quarantine.select(
        "file_id", "line_no", "line", "field_count", "bad_field", "reason"
    )


def parse_spreadsheet_exports(exports: DataFrame) -> DataFrame:
    """Parse whole spreadsheet files (``export_id``, ``content``) into typed feed records.

    Each field maps to the leftmost column with a matching header, or is null if there is none.
    Records are repartitioned before field parsing to distribute large files across tasks.
    """
    labels = normalize_labels(parse_spreadsheet_fields(F.get("records", 0)))
    records = (
        exports.select(
            "export_id",
            eval_once(split_spreadsheet_records(F.col("content"))).alias("records"),
        )
        .select("*", eval_once(labels).alias("labels"))
        .select(
            "export_id",
            "records",
            eval_once(find_field_indexes(F.col("labels"))).alias("columns"),
        )
        .selectExpr(
            "export_id", "columns", "posexplode(records) AS (record_no, record)"
        )
        .filter("record_no > 0")
        .repartition("export_id", "record_no")
        .select(
            "*", eval_once(parse_spreadsheet_fields(F.col("record"))).alias("fields")
        )
    )
    field_exprs = [
        f"get(fields, columns[{i}]) AS {name}" for i, name in enumerate(FEED_FIELDS)
    ]
    return cast_numeric_fields(
        records.selectExpr("export_id", "bigint(record_no) AS record_no", *field_exprs)
    )


def import_exports_by_header(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load ``shop_exports`` into a typed table, matching columns by header rather than position."""
    items = parse_spreadsheet_exports(read_table(spark, data_dir, "shop_exports"))
    return write_table(items, output or new_workspace(spark, "imported"))
