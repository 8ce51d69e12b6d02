"""Deduplicate passages by hashing sliding windows of consecutive lines.

Windows overlap, so a duplicate passage at least one window long is removed in full, while a single
common line, such as a heading, is kept. Only hashes and positions are shuffled to find duplicates.
Each window's first occurrence is found by aggregation and joined back with salting, so even a
passage shared by a third of all documents does not cause task skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.expressions import (
    bind,
    count_below,
    document_key,
    empty_if_null,
    unique_column_name,
)
from shelfstream.operators.skew import broadcast_if_small, summary_join
from shelfstream.workspace import materialize

_PADDING = " \t\r\x0b\x0c"
_WINDOW_HASH = ["hash_high", "hash_low"]
_SPANS = "array<struct<first:int,last:int>>"


def remove_repeated_lines(
    docs: DataFrame,
    window_lines: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines covered by any window that occurred earlier, keeping every input row.

    Lines are split on ``\\n`` and trimmed before comparison. Blank lines are excluded from windows
    and are removed only when they fall inside a removed window. Occurrences are ordered by id
    (nulls last), then by line number, so duplicates within a document are also removed. Different
    texts with the same id are ordered by hash. Rows with the same id and text are treated as one
    document and get the same result.

    Adds or replaces ``removed_spans`` (merged, zero-based line ranges from ``first`` to ``last``)
    and ``n_removed_lines``. A text that is null, empty or shorter than a window is unchanged, and a
    fully duplicated text becomes empty. There is no limit on text length.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line.")
    key_column = unique_column_name(docs, "document")
    spans_column = unique_column_name(docs, "spans")
    doc_key = document_key(id_column, text_column)
    lines = F.split(empty_if_null(text_column), "\n")
    # Use two selects; a single one would recompute the key from the full text for every window.
    hashed = docs.select(
        doc_key.alias("document"), _hash_windows(lines, window_lines).alias("windows")
    )
    windows = hashed.select("document", F.inline_outer("windows")).filter(
        "last IS NOT NULL"
    )
    duplicate_spans = broadcast_if_small(
        _find_duplicate_spans(materialize(windows)).toDF(key_column, spans_column)
    )

    spans = F.coalesce(spans_column, F.array().cast(_SPANS))
    deduplicated_text = F.array_join(
        _drop_lines_in_spans(lines, F.col(spans_column)), "\n"
    )
    output_columns = {
        text_column: F.when(F.col(spans_column).isNull(), F.col(text_column)).otherwise(
            deduplicated_text
        ),
        "removed_spans": spans,
        "n_removed_lines": F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["last"] - span["first"] + 1,
        ),
    }
    with_spans = docs.withColumn(key_column, doc_key).join(
        duplicate_spans, key_column, "left"
    )
    return with_spans.withColumns(output_columns).drop(key_column, spans_column)


def _hash_windows(lines: Column, window_lines: int) -> Column:
    """Return a 128-bit hash and the ``first`` and ``last`` line of each window of non-blank lines."""
    trimmed = F.transform(lines, lambda line: F.btrim(line, F.lit(_PADDING)))
    hashed = F.transform(
        trimmed,
        lambda line, i: F.when(
            line != "", F.struct(i.alias("n"), F.xxhash64(line).alias("hash"))
        ),
    )

    def build_windows(non_blank_lines: Column) -> Column:
        def hash_window(line: Column, start: Column) -> Column:
            members = [F.get(non_blank_lines, start + i) for i in range(window_lines)]
            hashes = [member["hash"] for member in members]
            hash_halves = [
                F.xxhash64(F.lit(name), *hashes).alias(name) for name in _WINDOW_HASH
            ]
            return F.struct(
                *hash_halves, line["n"].alias("first"), members[-1]["n"].alias("last")
            )

        return F.filter(
            F.transform(non_blank_lines, hash_window),
            lambda window: window["last"].isNotNull(),
        )

    return bind(F.array_compact(hashed), build_windows)


def _find_duplicate_spans(windows: DataFrame) -> DataFrame:
    """Return each ``document`` that has duplicate windows, with the merged ``spans`` they cover."""
    position = F.struct("document", "first")
    first_occurrences = (
        windows.groupBy(*_WINDOW_HASH)
        .agg(F.min(position).alias("original"), F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
        .drop("occurrences")
    )
    duplicates = summary_join(windows, first_occurrences, _WINDOW_HASH).filter(
        position != F.col("original")
    )
    # collect_set bounds the array by the document's line count, even if its row is duplicated.
    spans = F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans")
    return (
        duplicates.groupBy("document")
        .agg(spans)
        .withColumn("spans", bind(F.col("spans"), _merge))
    )


def _merge(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""

    def has_gap_before(index: Column) -> Column:
        has_gap = F.get(spans, index)["first"] > F.get(spans, index - 1)["last"] + 1
        return F.coalesce(has_gap, F.lit(True))

    starts = F.filter(spans["first"], lambda _, index: has_gap_before(index))
    ends = F.filter(spans["last"], lambda _, index: has_gap_before(index + 1))
    return F.arrays_zip(starts, ends).cast(_SPANS)


def _drop_lines_in_spans(lines: Column, spans: Column) -> Column:
    """Drop the lines covered by any span.

    A line is outside all spans if an even number of span boundaries fall at or before it.
    """
    boundaries = F.flatten(
        F.transform(spans, lambda span: F.array(span["first"], span["last"] + 1))
    )
    return bind(
        boundaries,
        lambda bounds: F.filter(
            lines, lambda _, i: count_below(bounds, i + 1) % 2 == 0
        ),
    )
