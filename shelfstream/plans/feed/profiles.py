"""Feed profiling: per-field statistics and duplicate ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from shelfstream.catalog.records import (
    filter_data_lines,
    parse_records,
    with_string_fields,
)
from shelfstream.catalog.schema import FEED_FIELDS, FEED_SCHEMA, KEPT_FIELDS
from shelfstream.functions.json_text import encode
from shelfstream.functions.numbers import safe_cast_sql
from shelfstream.functions.text import digest, string_array_literal
from shelfstream.sources.datasets import read_table


def compute_field_profile(records: DataFrame) -> DataFrame:
    """Compute each field's non-null count, cardinality, maximum length and numeric statistics.

    Values are pre-aggregated, so each distinct value is measured and cast only once.
    """
    unpivot_sql = f"posexplode(array({', '.join(FEED_FIELDS)})) AS (position, text)"
    # A zero-weight row per field keeps all fields in the profile when the input is empty.
    placeholders = records.sparkSession.range(
        len(FEED_FIELDS), numPartitions=1
    ).selectExpr("int(id)", "string(NULL)", "0")
    value_counts = (
        with_string_fields(records.select("line"))
        .selectExpr(unpivot_sql, "1 AS weight")
        .union(placeholders)
        .groupBy("position", "text")
        .agg(F.sum("weight").alias("weight"))
    )
    field_types = string_array_literal(
        [field.dataType.simpleString() for field in FEED_SCHEMA]
    )
    number_sql = f"""CASE type
        WHEN 'int' THEN double({safe_cast_sql("text", IntegerType())})
        WHEN 'double' THEN {safe_cast_sql("text", DoubleType())}
    END"""
    return (
        value_counts.withColumn("type", F.get(field_types, "position"))
        .withColumn("number", F.expr(number_sql))
        .groupBy("position", "type")
        .agg(
            F.expr("sum(weight) AS records"),
            F.expr("sum(IF(text IS NULL, 0, weight)) AS filled"),
            F.expr("count(text) AS distinct_values"),
            F.expr("max(length(text)) AS max_length"),
            F.expr("sum(IF(number IS NULL, 0, weight)) AS numbers"),
            F.expr("min(number) AS min_number"),
            F.expr("max(number) AS max_number"),
        )
        .select(
            F.get(string_array_literal(FEED_FIELDS), "position").alias("field"),
            F.expr("position + 1 AS field_no"),
            "records",
            "filled",
            "distinct_values",
            "max_length",
            F.expr("IF(type = 'string', NULL, filled - numbers) AS bad_numbers"),
            "min_number",
            "max_number",
        )
    )


def profile_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 51 fields over all records of ``feed_lines``."""
    return compute_field_profile(
        filter_data_lines(read_table(spark, data_dir, "feed_lines"))
    )


def get_duplicate_ids(records: DataFrame) -> DataFrame:
    """Return ids with multiple parsed records, and whether their first and last records differ.

    Records count as the same *version* if all their published fields are equal.
    """
    # Adding zero normalizes -0.0 to 0.0; the two compare equal but serialize differently.
    fields_sql = ", ".join(
        f"{name} + 0D AS {name}" if FEED_SCHEMA[name].dataType == DoubleType() else name
        for name in KEPT_FIELDS
    )
    version_hash = digest(encode(F.expr(f"struct({fields_sql})")))
    first, last = (
        f"{agg}(version, struct(file_id, line_no))" for agg in ("min_by", "max_by")
    )
    return (
        records.filter("_id IS NOT NULL")
        .select("_id", "file_id", "line_no", version_hash.alias("version"))
        .groupBy("_id")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count(DISTINCT file_id) AS files"),
            F.expr("min(file_id) AS first_file_id"),
            F.expr("max(file_id) AS last_file_id"),
            F.expr("count(DISTINCT version) AS versions"),
            F.expr(f"{first} != {last} AS first_differs_from_last"),
        )
        .filter("records > 1")
    )


def report_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate item ids in ``feed_lines``, within or across files."""
    return get_duplicate_ids(
        parse_records(filter_data_lines(read_table(spark, data_dir, "feed_lines")))
    )
