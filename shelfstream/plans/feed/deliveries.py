"""File-level checks for feed errors that the publish job does not detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.catalog.records import (
    extract_header_labels,
    filter_data_lines,
    drop_blank_lines,
    with_id,
)
from shelfstream.catalog.schema import FEED_FIELDS, HEADER_KEYS
from shelfstream.functions.csv_text import field_count
from shelfstream.functions.text import digest, string_array_literal
from shelfstream.operators.ordered import row_number_scan, apply_scans
from shelfstream.operators.skew import lookup_join
from shelfstream.sources.datasets import read_table
from shelfstream.workspace import materialize_measured

_BLOCK_LINES = 100_000


def audit_deliveries(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each feed file's header status, record counts and whether its name is reused.

    ``header_status`` is ``ok``, ``reordered``, ``different`` or ``empty`` (no header).
    ``misshapen`` counts malformed records, which have too few or too many fields.
    """
    expected_header = string_array_literal(HEADER_KEYS)
    status = (
        F.when(F.col("labels") == expected_header, "ok")
        .when(F.sort_array("labels") == F.sort_array(expected_header), "reordered")
        .otherwise("different")
    )
    headers = extract_header_labels(lines).select(
        "file_id", status.alias("header_status")
    )
    counts = (
        with_id(filter_data_lines(lines))
        .withColumn("is_misshapen", field_count(F.col("line")) != len(FEED_FIELDS))
        .groupBy("file_id")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(is_misshapen) AS misshapen"),
            F.expr("count_if(_id IS NULL) AS missing_ids"),
            F.expr("count(DISTINCT _id) AS distinct_ids"),
        )
    )
    first_file_ids = deliveries.groupBy("file_name").agg(
        F.min("file_id").alias("file_id")
    )
    return (
        deliveries.join(headers, "file_id", "left")
        .join(counts, "file_id", "left")
        .join(
            first_file_ids.selectExpr("file_id", "true AS is_first_use"),
            "file_id",
            "left",
        )
        .selectExpr(
            "file_id",
            "file_name",
            "coalesce(header_status, 'empty') AS header_status",
            *(f"coalesce({name}, 0) AS {name}" for name in counts.columns[1:]),
            "is_first_use IS NULL AS name_reused",
        )
    )


def audit_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit ``feed_files`` for header mismatches, malformed records and reused file names."""
    deliveries = read_table(spark, data_dir, "feed_files")
    return audit_deliveries(deliveries, read_table(spark, data_dir, "feed_lines"))


def compute_content_fingerprints(lines: DataFrame) -> DataFrame:
    """Return the record count and an order-sensitive SHA-256 tree hash for each file with records.

    Hashes each line, then each block of line hashes, then each file's block hashes, so no step
    holds more than a small part of a large file in memory.
    """
    hashed = drop_blank_lines(lines).select(
        "file_id", "line_no", digest("line").alias("hash")
    )
    records = apply_scans(
        hashed, ["file_id"], ["line_no"], place=row_number_scan()
    ).filter("place > 1")
    ordered_hashes = "array_join(sort_array(collect_list(struct(place, hex(hash) AS hash))).hash, '')"
    combined_hash = digest(F.expr(ordered_hashes))
    return (
        records.groupBy("file_id", F.expr(f"place DIV {_BLOCK_LINES} AS block"))
        .agg(combined_hash.alias("hash"), F.count("*").alias("records"))
        .withColumnRenamed("block", "place")
        .groupBy("file_id")
        .agg(combined_hash.alias("fingerprint"), F.sum("records").alias("records"))
    )


def get_redelivered_files(lines: DataFrame) -> DataFrame:
    """Return files whose records duplicate an earlier file's, with the original file's ID.

    The comparison ignores headers and blank lines but is sensitive to record order and whitespace.
    """
    fingerprints, metrics = materialize_measured(compute_content_fingerprints(lines))
    originals = fingerprints.groupBy("fingerprint").agg(
        F.min("file_id").alias("original_file_id")
    )
    return (
        lookup_join(fingerprints, originals, ["fingerprint"], size=metrics["rows"])
        .filter("file_id != original_file_id")
        .select("file_id", "original_file_id", "records")
    )


def find_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files in ``feed_lines`` that would overwrite newer data with stale records."""
    return get_redelivered_files(read_table(spark, data_dir, "feed_lines"))
