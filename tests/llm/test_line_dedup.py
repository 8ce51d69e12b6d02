"""Line deduplication tests against reference SQL and handwritten cases (one character per line)."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfstream.llm.jobs import DEDUPLICATED_LINES_SQL, deduplicate_lines
from shelfstream.llm.line_dedup import remove_repeated_lines
from tests.support import DataFolder, assert_same_rows, get_physical_plan


def run_line_dedup(spark, *texts: str, window_lines: int = 3) -> list[tuple]:
    rows = [(doc_id, "\n".join(text)) for doc_id, text in enumerate(texts)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string")
    result = sorted(remove_repeated_lines(docs, window_lines).collect())
    return [(row.text.replace("\n", ""), row.removed_spans) for row in result]


def test_matches_reference_sql(spark, corpus):
    expected = corpus.sql(DEDUPLICATED_LINES_SQL).to_pylist()
    assert_same_rows(deduplicate_lines(spark, corpus.path), expected)


def test_matches_reference_sql_with_many_duplicates(spark, tmp_path, as_if_large):
    rng = random.Random(1)
    lines = [*"abcdefg", "a\r", " b", "", "\t"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 25))) for _ in range(150)]
    folder = DataFolder.of(
        tmp_path, {"documents": pa.table({"doc_id": range(150), "text": texts})}
    )
    expected = folder.sql(DEDUPLICATED_LINES_SQL).to_pylist()
    assert_same_rows(deduplicate_lines(spark, folder.path), expected)


def test_removes_later_duplicate_windows_and_merges_removed_spans(spark):
    texts = [
        "abcde",
        "xabcdey",
        "abzcd",
        "cdeabc",
        "abcqcde",
        "a b c ",
        "klmklm",
        "nnnnn",
        "ab",
    ]
    assert run_line_dedup(spark, *texts) == [
        ("abcde", []),
        ("xy", [(1, 5)]),
        ("abzcd", []),
        ("", [(0, 5)]),
        ("q", [(0, 2), (4, 6)]),
        (" ", [(0, 4)]),
        ("klm", [(3, 5)]),
        ("n", [(1, 4)]),
        ("ab", []),
    ]


def test_fully_deduplicates_very_long_document(spark):
    lines_sql = (
        "array_join(transform(sequence(id, 99999), n -> lpad(n, 60, '-')), '\\n')"
    )
    docs = spark.range(2).selectExpr(
        "id AS doc_id", f"concat({lines_sql}, '\\n', id) AS text"
    )
    result = remove_repeated_lines(docs).filter("doc_id = 1")
    assert result.collect() == [(1, "1", [(0, 99_998)], 99_999)]


def test_window_size_is_configurable(spark):
    assert run_line_dedup(spark, "ab", "bca", window_lines=1) == [
        ("ab", []),
        ("c", [(0, 0), (2, 2)]),
    ]
    with pytest.raises(ValueError):
        run_line_dedup(spark, "ab", window_lines=0)


def test_keeps_exactly_one_occurrence_with_duplicate_doc_ids(spark):
    docs = spark.createDataFrame(
        [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")], "doc_id int, text string"
    )
    assert sorted(
        row.n_removed_lines for row in remove_repeated_lines(docs).collect()
    ) == [0, 3]


def test_preserves_extra_columns_that_conflict_with_internal_names(spark):
    conflicting_cols = dict.fromkeys(
        ["document", "spans", "first", "hash_high"], F.lit("mine")
    )
    docs = spark.createDataFrame(zip("pq", ["a\nb\nc"] * 2), "name string, body string")
    result = remove_repeated_lines(
        docs.withColumns(conflicting_cols), id_column="name", text_column="body"
    )
    assert result.columns == [
        "name",
        "body",
        *conflicting_cols,
        "removed_spans",
        "n_removed_lines",
    ]
    assert max(result.collect()) == ("q", "", *["mine"] * 4, [(0, 2)], 3)
    assert "EvalPython" not in get_physical_plan(result)
