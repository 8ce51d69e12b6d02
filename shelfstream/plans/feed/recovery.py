"""Recover items lost or corrupted by a faulty delivery, as messages ready to publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.catalog.documents import to_item_messages
from shelfstream.catalog.records import (
    find_field_indexes,
    extract_header_labels,
    filter_data_lines,
    drop_blank_lines,
    parse_records,
    with_id,
)
from shelfstream.catalog.schema import FEED_FIELDS
from shelfstream.functions.csv_text import (
    close_quote,
    count_commas,
    has_unclosed_quote,
    field_count,
    split_raw_fields,
)
from shelfstream.operators.ordered import lead_scan, apply_scans
from shelfstream.operators.reshape import eval_once
from shelfstream.operators.skew import summary_join
from shelfstream.plans.feed.deliveries import get_redelivered_files
from shelfstream.sources.datasets import read_table
from shelfstream.workspace import materialize

_FIELD_COUNT = len(FEED_FIELDS)
_FUSED_RECORD_STRIDE = _FIELD_COUNT - 1
_LINE_KEYS = ["file_id", "line_no"]


def split_fused_records(records: DataFrame) -> DataFrame:
    """Split each multi-record ``line`` into parsed records, numbered by ``piece_no``.

    Adjacent fused records share a field: the first record's last value is concatenated with the
    second record's id. Ids are numeric, so that field's trailing digits are treated as the id.
    """
    id_field = FEED_FIELDS[0]
    last_field = FEED_FIELDS[-1]
    exploded = (
        records.filter(count_commas(F.col("line")) >= 2 * _FUSED_RECORD_STRIDE)
        .select("*", eval_once(split_raw_fields(F.col("line"))).alias("fields"))
        .withColumn(
            "pieces", F.expr(f"int((size(fields) - 1) DIV {_FUSED_RECORD_STRIDE})")
        )
        .filter(f"pieces >= 2 AND size(fields) = pieces * {_FUSED_RECORD_STRIDE} + 1")
        .withColumn("piece_no", F.expr("explode(sequence(1, pieces))"))
    )
    slice_sql = (
        f"slice(fields, (piece_no - 1) * {_FUSED_RECORD_STRIDE} + 1, {_FIELD_COUNT})"
    )
    lines = exploded.withColumn("line", F.expr(f"array_join({slice_sql}, ',')")).drop(
        "fields"
    )

    def strip_trailing_digits(name: str) -> str:
        return f"trim(TRAILING '0123456789' FROM {name})"

    trailing_digits = (
        f"substr({id_field}, length({strip_trailing_digits(id_field)}) + 1)"
    )
    boundary_fields = {
        id_field: F.expr(
            f"IF(piece_no > 1, nullif({trailing_digits}, ''), {id_field})"
        ),
        last_field: F.expr(
            f"IF(piece_no < pieces, nullif({strip_trailing_digits(last_field)}, ''), {last_field})"
        ),
    }
    return parse_records(lines).withColumns(boundary_fields).drop("pieces")


def recover_fused_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a message for each record in ``feed_lines`` fused to another by a missing newline."""
    records = split_fused_records(
        filter_data_lines(read_table(spark, data_dir, "feed_lines"))
    )
    return to_item_messages(records, keep=[*_LINE_KEYS, "piece_no"])


def rejoin_split_lines(records: DataFrame) -> DataFrame:
    """Reassemble each record split in two by a quoted newline into a single ``line``.

    Adjacent lines are concatenated if the first has an unclosed quote and they have the expected
    field count only when combined. For well-formed records, only the position is shuffled.
    """
    line = F.col("line")
    fragments = materialize(
        records.withColumn("line", F.when(field_count(line) != _FIELD_COUNT, line))
    )
    paired = apply_scans(
        fragments, ["file_id"], ["line_no"], tail=lead_scan("line_no", "line")
    )
    merged_line = F.concat(line, F.lit("\n"), "tail.line")
    return (
        paired.filter(has_unclosed_quote(line))
        .select(
            *_LINE_KEYS,
            F.col("tail.line_no").alias("last_line_no"),
            merged_line.alias("line"),
        )
        .filter((field_count(line) == _FIELD_COUNT) & ~has_unclosed_quote(line))
    )


def rejoin_broken_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a message for each record in ``feed_lines`` that is split across two lines."""
    lines = rejoin_split_lines(
        filter_data_lines(read_table(spark, data_dir, "feed_lines"))
    )
    return to_item_messages(parse_records(lines), keep=[*_LINE_KEYS, "last_line_no"])


def realign_columns(lines: DataFrame) -> DataFrame:
    """Return records that positional parsing misreads, each as a ``line`` in feed column order.

    A file's first line is a header if it names most fields. If its column positions differ from
    the feed schema, all the file's records are remapped by label, with ``fault`` set to
    ``moved_columns``. A first line wrongly skipped as a header gets ``taken_for_header``.
    """
    matched_count = "size(array_remove(columns, -1))"
    moved_count = (
        "size(filter(columns, (found, expected) -> found NOT IN (-1, expected)))"
    )
    fault_sql = f"""CASE
        WHEN 2 * {matched_count} < {_FIELD_COUNT} THEN 'taken_for_header'
        WHEN {moved_count} > 0 THEN 'moved_columns'
    END AS fault"""
    faulty_files = (
        extract_header_labels(lines)
        .select("*", eval_once(find_field_indexes(F.col("labels"))).alias("columns"))
        .selectExpr("file_id", "line_no AS first_line_no", "columns", fault_sql)
        .filter("fault IS NOT NULL")
    )
    realigned = "array_join(transform(columns, column -> get(fields, column)), ',', '')"
    return (
        summary_join(drop_blank_lines(lines), faulty_files, ["file_id"])
        .filter("(fault = 'taken_for_header') = (line_no = first_line_no)")
        .select(
            "*", eval_once(split_raw_fields(close_quote(F.col("line")))).alias("fields")
        )
        .selectExpr(
            *_LINE_KEYS,
            "fault",
            f"IF(fault = 'moved_columns', {realigned}, line) AS line",
        )
    )


def realign_misread_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages for ``feed_lines`` records affected by moved columns or a missing header."""
    lines = realign_columns(read_table(spark, data_dir, "feed_lines"))
    return to_item_messages(parse_records(lines), keep=[*_LINE_KEYS, "fault"])


def get_records_to_restore(records: DataFrame, bad_files: DataFrame) -> DataFrame:
    """For each id overwritten by one of ``bad_files``, return its latest record from a good file.

    ``overwritten_by`` identifies the bad file. An id is skipped if it occurs only in bad files
    (nothing to restore) or if both records have the same line (nothing to repair).
    """
    bad_flags = bad_files.selectExpr("file_id", "true AS is_bad")
    flagged = summary_join(
        with_id(records).filter("_id IS NOT NULL"), bad_flags, ["file_id"], "left"
    )
    record = "struct(file_id, line_no, line)"
    return (
        flagged.groupBy("_id")
        .agg(
            F.expr(f"max({record}) AS last"),
            F.expr(f"max(IF(is_bad, NULL, {record})) AS good"),
        )
        .filter("last.line != good.line")
        .selectExpr("last.file_id AS overwritten_by", "good.*")
    )


def revert_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that restore newer items overwritten by redeliveries in ``feed_lines``."""
    lines = read_table(spark, data_dir, "feed_lines")
    restored = get_records_to_restore(
        filter_data_lines(lines), get_redelivered_files(lines)
    )
    return to_item_messages(
        parse_records(restored), keep=["overwritten_by", *_LINE_KEYS]
    )
