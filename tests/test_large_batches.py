"""Check that no single task caches an entire backlog that is small on disk but large decompressed."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfstream import workspace
from shelfstream.plans.ingest import loading
from shelfstream.plans.topic import monitors
from shelfstream.sources.document_table import DocumentTable
from shelfstream.sources.journal import Journal
from shelfstream.sources.topics import MESSAGE_SCHEMA
from tests.support import settings

SPLIT_BYTES = 1 << 20
NOON = datetime(2024, 3, 1, 12)
KEYS = range(50)


def make_message_values(key: int) -> list[bytes]:
    """Return synthetic payloads: an item, a duplicate, an update doubling its price, and truncated JSON."""
    item = {"_id": str(key), "type": "simple", "Description": "soft " * 4000}
    original, updated = (
        json.dumps({**item, "RegularPrice": price}).encode() for price in (10, 20)
    )
    return [original, original, updated, updated[:-1] + b"\xff"]


@pytest.fixture
def run_on_backlog(spark, tmp_path, monkeypatch):
    """Run a job on 4 MB of messages in one split, checking cached partition sizes and file cleanup."""
    rows = [
        ("itemDetail", 0, 4 * key + index, NOON, str(key).encode(), value)
        for key in KEYS
        for index, value in enumerate(make_message_values(key))
    ]
    messages_df = spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1)
    messages_df.write.parquet(f"{tmp_path}/topic_messages.parquet")
    block_sizes = []
    original_persist = type(messages_df).persist

    def persist_spy(df, *args, **kwargs):
        size = F.expr("sum(octet_length(string(struct(*)))) AS size")
        blocks_df = df.groupBy(F.spark_partition_id()).agg(size)
        block_sizes.extend(block.size for block in blocks_df.collect())
        return original_persist(df, *args, **kwargs)

    def run_job(job):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES)}):
            result = job(spark, str(tmp_path), output=f"{tmp_path}/output").collect()
        assert max(block_sizes, default=0) < SPLIT_BYTES
        assert not list(tmp_path.glob("shared/**/*.parquet"))
        return result

    monkeypatch.setattr(type(messages_df), "persist", persist_spy)
    monkeypatch.setattr(workspace, "shared_folder", lambda _: f"{tmp_path}/shared")
    return run_job


def test_strict_loader_does_not_cache_decompressed_split(
    spark, tmp_path, run_on_backlog
):
    load_results = run_on_backlog(loading.load_strict_with_dead_letters)

    assert sorted((row.offset_no, row.verdict) for row in load_results) == list(
        enumerate(["loaded", "loaded", "loaded", "not_object"] * len(KEYS))
    )
    dead_letters = Journal(spark, f"{tmp_path}/output/dead_letters").read().collect()
    assert sorted((row.offset_no, row.value) for row in dead_letters) == [
        (4 * key + 3, make_message_values(key)[3]) for key in KEYS
    ]
    stored_rows = DocumentTable(spark, f"{tmp_path}/output/table").scan().collect()
    assert sorted((int(row.key), row.value.encode()) for row in stored_rows) == [
        (key, make_message_values(key)[2]) for key in KEYS
    ]


def test_price_alerts_do_not_cache_decompressed_split(run_on_backlog):
    alerts = run_on_backlog(monitors.alert_price_jumps)

    assert sorted(alerts) == [
        (0, 4 * key + 2, str(key), NOON, 10.0, 20.0) for key in KEYS
    ]


def test_message_deduplication_does_not_cache_decompressed_split(
    spark, tmp_path, run_on_backlog
):
    deduplicated_rows = run_on_backlog(monitors.drop_resent_messages)

    expected = [
        (4 * key + index, make_message_values(key)[index])
        for key in KEYS
        for index in (0, 2, 3)
    ]
    assert sorted((row.offset_no, row.value) for row in deduplicated_rows) == [
        (offset, value.decode(errors="replace")) for offset, value in expected
    ]
    output_rows = Journal(spark, f"{tmp_path}/output/topic").read().collect()
    assert sorted((row.offset_no, row.value) for row in output_rows) == expected
