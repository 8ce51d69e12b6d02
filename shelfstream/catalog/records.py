"""Extract, parse and validate CSV feed records from raw file lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.catalog.schema import (
    FEED_FIELDS,
    FEED_SCHEMA,
    HEADER_KEYS,
    NUMERIC_FIELDS,
)
from shelfstream.functions.csv_text import (
    field_count,
    is_blank,
    normalize_labels,
    split_raw_fields,
    parse_feed_line,
)
from shelfstream.functions.numbers import safe_cast_sql
from shelfstream.functions.text import string_array_literal
from shelfstream.operators.latest import earliest
from shelfstream.operators.reshape import expand_struct_once, eval_once
from shelfstream.operators.skew import broadcast_if_small


def drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines from a DataFrame of ``file_id``, ``line_no`` and ``line``."""
    return lines_df.filter(~is_blank(F.col("line")))


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and each file's header, which is its first non-blank line.

    Headers are anti-joined on file and line number, so a very large file causes no task skew.
    """
    non_blank_df = drop_blank_lines(lines_df)
    headers_df = non_blank_df.groupBy("file_id").agg(F.min("line_no").alias("line_no"))
    return non_blank_df.join(
        broadcast_if_small(headers_df), ["file_id", "line_no"], "left_anti"
    )


def extract_header_labels(lines_df: DataFrame) -> DataFrame:
    """Return ``file_id``, ``line_no`` and the normalized ``labels`` of each file's header."""
    headers_df = earliest(drop_blank_lines(lines_df), ["file_id"], ["line_no"])
    labels = normalize_labels(split_raw_fields(F.col("line")))
    return headers_df.select("file_id", "line_no", eval_once(labels).alias("labels"))


def find_field_indexes(labels: Column) -> Column:
    """Return the index of the first matching normalized label for each feed field, or -1."""
    indexes = F.transform(
        string_array_literal(HEADER_KEYS), lambda key: F.array_position(labels, key) - 1
    )
    return indexes.cast("array<int>")


def with_id(records_df: DataFrame) -> DataFrame:
    """Add only ``_id`` from ``line``, so records can be filtered before full parsing."""
    return records_df.select(
        "*", expand_struct_once(parse_feed_line(F.col("line"), ["_id"]))
    )


def with_string_fields(records_df: DataFrame) -> DataFrame:
    """Add the 51 feed fields from ``line`` as unquoted string columns."""
    return records_df.select(
        "*", expand_struct_once(parse_feed_line(F.col("line"), FEED_FIELDS))
    )


def cast_numeric_fields(raw_df: DataFrame) -> DataFrame:
    """Cast the numeric fields from strings; a malformed number nulls only that field."""
    cast_exprs = {name: f"{_cast_field_sql(name)} AS {name}" for name in NUMERIC_FIELDS}
    return raw_df.selectExpr(*(cast_exprs.get(name, name) for name in raw_df.columns))


def parse_records(records_df: DataFrame) -> DataFrame:
    """Replace ``line`` with the 51 typed feed fields. No record is rejected."""
    return cast_numeric_fields(with_string_fields(records_df).drop("line"))


def validate_records(records_df: DataFrame) -> DataFrame:
    """Add the typed fields, ``field_count``, ``bad_field`` and ``reason`` (null if valid).

    ``bad_field`` names the first malformed numeric field. ``reason`` is the first match among
    ``too_few_fields``, ``too_many_fields``, ``bad_number``, ``missing_id`` and ``missing_type``.
    """
    bad_number_clauses = " ".join(
        f"WHEN {name} IS NOT NULL AND {_cast_field_sql(name)} IS NULL THEN '{name}'"
        for name in NUMERIC_FIELDS
    )
    reason_sql = f"""CASE
        WHEN field_count < {len(FEED_FIELDS)} THEN 'too_few_fields'
        WHEN field_count > {len(FEED_FIELDS)} THEN 'too_many_fields'
        WHEN bad_field IS NOT NULL THEN 'bad_number'
        WHEN _id IS NULL THEN 'missing_id'
        WHEN type IS NULL THEN 'missing_type'
    END"""
    counted_df = records_df.select(
        "*", eval_once(field_count(F.col("line"))).alias("field_count")
    )
    raw_df = with_string_fields(counted_df).withColumn(
        "bad_field", F.expr(f"CASE {bad_number_clauses} END")
    )
    return cast_numeric_fields(raw_df.withColumn("reason", F.expr(reason_sql)))


def _cast_field_sql(name: str) -> str:
    return safe_cast_sql(name, FEED_SCHEMA[name].dataType)
