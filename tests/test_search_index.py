"""Tests for the search index: rows processed per batch, term skew and document edge cases."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from shelfstream.operators.skew import SLICE_ROWS_SETTING
from shelfstream.sources.topics import MESSAGE_SCHEMA, ArchivedTopic
from shelfstream.streaming import search_index
from shelfstream.streaming.batches import AVAILABLE_NOW
from shelfstream.streaming.history import BUCKET_ROWS_SETTING
from shelfstream.streaming.search_index import SearchIndex
from tests.support import settings

KEYS = [str(key) for key in range(1000)]


@pytest.fixture(autouse=True)
def small_buckets(spark, as_if_large):
    with settings(spark, {BUCKET_ROWS_SETTING: "1000", SLICE_ROWS_SETTING: "100"}):
        yield


def item(name: str | None, **fields: str | None) -> str:
    return json.dumps({"_id": "x", "name": name, **fields})


def filled(spark, base_dir, documents: list[tuple]) -> SearchIndex:
    index = SearchIndex(spark, f"{base_dir}/index")
    index.fill(spark.createDataFrame(documents, "key string, value string").coalesce(1))
    return index


def index_messages(spark, base_dir, index: SearchIndex, messages: list[tuple]) -> None:
    """Index one batch of ``(partition, offset, key, value)`` messages."""
    rows = [
        (
            "items",
            partition,
            offset,
            None,
            *(None if s is None else s.encode() for s in key_value),
        )
        for partition, offset, *key_value in messages
    ]
    topic = ArchivedTopic(spark, f"{base_dir}/topic", "items")
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(
        topic.path, "append"
    )
    index.start(topic.stream(), AVAILABLE_NOW).awaitTermination()


def track_input_rows(spark, monkeypatch, func_name: str):
    """Return an accumulator counting an indexing step's input rows, including recomputations."""
    row_count = spark.sparkContext.accumulator(0)
    original = getattr(search_index, func_name)
    count_udf = F.udf(
        lambda key: row_count.add(1) is None, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        search_index, func_name, lambda df: original(df.filter(count_udf("key")))
    )
    return row_count


def test_initial_load_aggregates_documents_once_except_for_sampling(
    spark, tmp_path, monkeypatch
):
    document_count = track_input_rows(spark, monkeypatch, "_newest")
    occurrence_count = track_input_rows(spark, monkeypatch, "_add_up")
    filled(spark, tmp_path, [(key, item("oak")) for key in KEYS])
    assert document_count.value == len(KEYS)
    assert len(KEYS) <= occurrence_count.value < 1.1 * len(KEYS)


def test_batch_skips_aggregation_for_documents_with_unchanged_terms(
    spark, tmp_path, monkeypatch
):
    occurrence_count = track_input_rows(spark, monkeypatch, "_add_up")
    index = filled(spark, tmp_path, [(key, item("oak")) for key in KEYS])
    occurrence_count.value = 0
    index_messages(
        spark,
        tmp_path,
        index,
        [(0, int(key), key, item("OAK", SKU=key)) for key in KEYS],
    )
    assert occurrence_count.value == 0
    assert index.search("oak").count() == len(KEYS)


def test_skewed_term_additions_and_removals_are_written_by_multiple_tasks(
    spark, tmp_path
):
    text = " ".join(f"word{i}" for i in range(30))
    index = filled(
        spark, tmp_path, [(key, item(None, Description=text)) for key in KEYS]
    )
    for partition, name in enumerate(["sale", None]):
        value = item(name, Description=text)
        index_messages(
            spark, tmp_path, index, [(partition, int(key), key, value) for key in KEYS]
        )
    _, add_commit, remove_commit = sorted((tmp_path / "index/postings").iterdir())
    for commit in (add_commit, remove_commit):
        assert len(list(commit.glob("bucket=*/*.parquet"))) > 2
    assert index.search("sale").collect() == []


def test_handles_malformed_documents_and_late_or_duplicate_messages(spark, tmp_path):
    # Synthetic test case: a truncated JSON document.
    truncated = item("lost")[:-1]
    stored = [
        (None, item("keyless")),
        *[("twice", item("oak", Description="oak"))] * 2,
        *[(key, item("old")) for key in ("moved", "cut", "kept", "tied")],
        ("null", None),
        ("blank", ""),
        ("mended", truncated),
    ]
    first_batch = [
        *[(0, 5, "moved", item(None, Description="old"))] * 2,
        (0, 6, "cut", truncated),
        (0, 7, "twice", None),
        (0, 8, None, item("ignored")),
        (0, 9, "kept", item("old")),
        (1, 10, "tied", item("middle")),
        (None, 11, "", item("empty")),
    ]
    second_batch = [
        *first_batch,
        (0, 1, "kept", item("late")),
        (0, 2, "mended", item("whole")),
        (2, 10, "tied", item("highest")),
        (0, None, "", item("unplaced")),
    ]
    index = filled(spark, tmp_path, stored)
    for messages in (first_batch, [], second_batch, [(0, 10, "tied", item("lowest"))]):
        index_messages(spark, tmp_path, index, messages)
    assert sorted(index.postings().collect()) == [
        ("empty", "", 1, True),
        ("highest", "tied", 1, True),
        ("keyless", None, 1, True),
        ("oak", "twice", 2, True),
        ("old", "kept", 1, True),
        ("old", "moved", 1, False),
        ("whole", "mended", 1, True),
    ]
