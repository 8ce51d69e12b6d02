"""Tests for journals, keyed tables and the document table."""

from __future__ import annotations

import shutil
from datetime import datetime
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfstream.sources import keyed_table
from shelfstream.sources.document_table import ORIGINS, DocumentTable, save_documents
from shelfstream.sources.files import Folder
from shelfstream.sources.journal import Journal
from shelfstream.streaming.history import BUCKET_ROWS_SETTING, StateTable
from shelfstream.workspace import (
    IterationMaterializer,
    materialize,
    shared_folder,
    temporary_steps,
    write_table,
)
from tests.support import get_physical_plan, settings

VERSIONED_SCHEMA = (
    "key string, value string, sequence_no long, written_at timestamp_ntz"
)
NOON = datetime(2024, 3, 1, 12)
EVENING = datetime(2024, 3, 1, 18)


def read_table_contents(table: DocumentTable) -> dict:
    return dict(table.scan().select("key", "value").collect())


@pytest.fixture
def table(spark, tmp_path) -> DocumentTable:
    documents = spark.createDataFrame(
        [("a", "old a"), ("b", "old b")], "key string, value string"
    )
    return DocumentTable.create(
        spark, str(tmp_path / "a table, with odd=name"), documents
    )


@pytest.fixture
def counters(spark, tmp_path) -> StateTable:
    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    return StateTable(spark, str(tmp_path), ["k"], sum_by_key, "k string, n long")


def make_stub_session(master: str, checkpoint_dir: str | None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        shared_folder(make_stub_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session(master, None))


def test_write_table_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious").read_text() == "keep"


def input_files_exist(df) -> bool:
    return all(Path(urlparse(file).path).exists() for file in df.inputFiles())


def test_iteration_materializer_retains_only_latest_iteration(spark):
    steps = [materialize(spark.range(3))]
    materializer = IterationMaterializer()
    for _ in range(3):
        with materializer.next():
            steps.append(materialize(steps[-1]))
    assert [input_files_exist(step) for step in steps] == [True, False, False, True]


def test_temporary_steps_removes_only_intermediates_created_in_scope(spark, tmp_path):
    before = materialize(spark.range(3))
    with temporary_steps():
        step = materialize(before)
        output = write_table(step, str(tmp_path / "output"))
    after = materialize(output)
    assert [input_files_exist(df) for df in (before, step, output, after)] == [
        True,
        False,
        True,
        True,
    ]


def test_journal_appends_are_idempotent_and_atomic(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"), "id long")
    assert journal.read().collect() == []
    journal.append(spark.range(2), "first")
    journal.append(spark.range(2), "first")
    with pytest.raises(Exception, match="made-up failure"):
        failing_expr = "IF(id = 9, raise_error('made-up failure'), id) AS id"
        journal.append(spark.range(2, 10).selectExpr(failing_expr), "second")
    journal.append(spark.range(2, 3), "second")
    assert sorted(row.id for row in journal.read().collect()) == [0, 1, 2]


def test_auto_compaction_does_not_double_count(spark, counters, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_LIVE_COMMITS", 4)
    increments = spark.sql("SELECT explode(array('a', NULL)) AS k, 1L AS n")
    for batch_id in range(11):
        counters.save(increments, f"batch-{batch_id}")
        assert len(counters.journal.live()) <= 4
    counters.save(increments, "batch-0")
    assert dict(counters.scan().collect()) == {"a": 11, None: 11}
    previous_state = counters.recall(increments.filter("k IS NULL"), before="batch-10")
    assert dict(previous_state.collect()) == {None: 10}


@pytest.mark.parametrize("large", [False, True])
def test_scan_avoids_shuffling_large_table_with_few_changes(
    spark, counters, monkeypatch, large
):
    monkeypatch.setattr(keyed_table, "LARGE_COMMIT_BYTES", 0 if large else 1 << 30)
    counters.save(spark.sql("SELECT explode(array('a', 'b', NULL)) AS k, 1L AS n"))
    counters.save(spark.sql("SELECT explode(array('b', 'c', NULL)) AS k, 2L AS n"))
    assert ("LeftAnti" in get_physical_plan(counters.scan())) == large
    assert dict(counters.scan().collect()) == {"a": 1, "b": 3, "c": 2, None: 3}


def test_table_creation_is_explicit_and_fails_if_table_exists(spark, tmp_path):
    path = str(tmp_path / "table")
    df = spark.sql("SELECT 7 AS _id, 'x' AS name")
    with pytest.raises(FileNotFoundError):
        save_documents(df, path)
    assert not Path(path).exists()
    assert read_table_contents(save_documents(df, path, create=True)) == {
        "7": '{"_id":7,"name":"x"}'
    }
    with pytest.raises(FileExistsError):
        DocumentTable.create(spark, path)


def test_save_replaces_entire_documents_and_rejects_null_ids(spark, table, tmp_path):
    rejects = Journal(spark, str(tmp_path / "rejects"))
    table.save(spark.sql("SELECT 'a' AS code, 9 AS n, 'gone' AS note"), "code")
    df = spark.createDataFrame([("a", 10), ("a", 2), (None, 3)], "code string, n int")
    table.save(df, "code", order=["n"], rejects=rejects)
    assert read_table_contents(table) == {"a": '{"code":"a","n":10}', "b": "old b"}
    assert rejects.read().collect() == [(None, 3)]


def test_upsert_orders_by_sequence_within_origin_and_timestamp_across_origins(
    spark, table
):
    table.upsert(
        spark.createDataFrame([("a", "higher", 2, NOON)], VERSIONED_SCHEMA), "topic"
    )
    table.upsert(
        spark.createDataFrame([("a", "later", 1, EVENING)], VERSIONED_SCHEMA), "topic"
    )
    assert read_table_contents(table)["a"] == "higher"
    table.upsert(
        spark.createDataFrame([("a", "inserted", 0, NOON)], VERSIONED_SCHEMA), "insert"
    )
    assert read_table_contents(table)["a"] == "inserted"


@pytest.mark.parametrize("seed", range(3))
def test_table_unaffected_by_batching_order_replay_and_compaction(
    spark, table, monkeypatch, seed
):
    rng, origins = Random(seed), ORIGINS[2:]
    monkeypatch.setattr(keyed_table, "MAX_LIVE_COMMITS", (2, 4, 16)[seed])
    timestamps = [NOON.replace(hour=hour) for hour in range(4)]
    writes = {
        origin: [
            (
                str(key),
                rng.choice([None, *[f"{origin} {n}"] * 3]),
                n,
                rng.choice(timestamps),
            )
            for key in range(300)
            for n in rng.sample(range(9), rng.randrange(4))
        ]
        for origin in origins
    }
    batches = [
        (origin, rows[start::2]) for origin, rows in writes.items() for start in (0, 1)
    ]
    batches.append(rng.choice(batches))
    for origin, rows in rng.sample(batches, len(batches)):
        table.upsert(spark.createDataFrame(rows, VERSIONED_SCHEMA).coalesce(1), origin)
        if rng.random() < 0.25:
            table.compact()

    candidates = []
    for rank, origin in enumerate(origins):
        latest_by_key = {
            row[0]: row for row in sorted(writes[origin], key=lambda row: row[2])
        }
        candidates += [
            (ts, rank, key, value) for key, value, _, ts in latest_by_key.values()
        ]
    resolved = {
        key: value for *_, key, value in sorted(candidates, key=lambda row: row[:2])
    }
    expected = {key: value for key, value in resolved.items() if value is not None}
    assert read_table_contents(table) == {"a": "old a", "b": "old b", **expected}


def test_save_versions_ignores_stale_and_duplicate_versions(spark, table):
    def save_version(version: int) -> None:
        table.save_versions(
            spark.sql(f"SELECT 'a' AS code, {version} AS n"), "code", "n"
        )

    save_version(2)
    save_version(1)
    assert read_table_contents(table)["a"] == '{"code":"a","n":2}'
    table.save(spark.sql("SELECT 'a' AS _id"))
    save_version(2)
    assert read_table_contents(table)["a"] == '{"_id":"a"}'


def test_state_table_lookup_prunes_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_LIVE_COMMITS", 2)
    with settings(spark, {BUCKET_ROWS_SETTING: "100"}):
        state = StateTable(spark, str(tmp_path), ["id"], lambda df: df.distinct())
    for start, end in [(0, 700), (500, 1000), (1000, 1010)]:
        state.save(spark.range(start, end))
    lookup_keys = spark.range(5, 2000, 500)
    assert sorted(row.id for row in state.recall(lookup_keys).collect()) == [
        5,
        505,
        1005,
    ]
    assert (
        state.buckets_of(lookup_keys).count() < 4 * 100 and state.scan().count() == 1010
    )


def test_tombstone_survives_compaction_replay_and_backfill(spark, table):
    stale_df = spark.createDataFrame([("a", "replayed", 1, NOON)], VERSIONED_SCHEMA)
    table.upsert(
        spark.createDataFrame([("a", None, 2, NOON)], VERSIONED_SCHEMA), "topic"
    )
    table.compact()
    table.upsert(stale_df, "topic")
    table.add_missing(stale_df.select("key", "value"))
    assert read_table_contents(table) == {"b": "old b"}


def test_snapshot_supersedes_earlier_commits_only_once_committed(
    spark, table, monkeypatch
):
    table.upsert(
        spark.createDataFrame([("a", "new a", 1, NOON)], VERSIONED_SCHEMA), "topic"
    )
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "rename", lambda *_: None)
        table.compact()
    assert table.superseded_paths() == []
    assert not any("_staged" in file for file in table.scan().inputFiles())

    table.compact()
    table.compact()
    assert len(table.superseded_paths()) == 2
    assert all("snapshot" in file for file in table.scan().inputFiles())
    assert "Exchange" not in get_physical_plan(table.scan())
    assert read_table_contents(table) == {"a": "new a", "b": "old b"}


def test_time_travel_and_change_feed_survive_compaction(spark, table):
    first_batch = [("a", "new a", 1, NOON), ("c", "c", 1, NOON), ("d", "d", 1, NOON)]
    second_batch = [("a", "new a", 2, NOON), ("b", None, 2, NOON), ("d", None, 2, NOON)]
    for rows in (first_batch, second_batch):
        table.upsert(spark.createDataFrame(rows, VERSIONED_SCHEMA), "topic")
    table.compact()
    assert table.version() == 2
    assert {row.value for row in table.scan(version=1).collect()} == {
        "new a",
        "old b",
        "c",
        "d",
    }
    assert sorted(table.changes_since(0).collect()) == [
        ("a", "replaced", "old a", "new a"),
        ("b", "deleted", "old b", None),
        ("c", "added", None, "c"),
    ]
    assert {row.key for row in table.changes_since(1).collect()} == {"b", "d"}
    assert table.changes_since(2).isEmpty()


def test_scan_raises_for_version_with_missing_commits(spark, table):
    table.upsert(
        spark.createDataFrame([("a", "new a", 1, NOON)], VERSIONED_SCHEMA), "topic"
    )
    table.compact()
    shutil.rmtree(table.superseded_paths()[0].removeprefix("file:"))
    for version in (0, 2):
        with pytest.raises(LookupError):
            table.scan(version)


def test_scan_avoids_shuffle_after_single_load_into_new_table(spark, tmp_path):
    table = DocumentTable.create(spark, str(tmp_path))
    table.upsert(
        spark.createDataFrame([("a", "new a", 1, NOON)], VERSIONED_SCHEMA), "topic"
    )
    assert "Exchange" not in get_physical_plan(table.scan())


def test_lookup_matches_exact_keys_and_pushes_down_filter(spark, table):
    table.upsert(
        spark.createDataFrame([("a", "new a", 1, NOON)], VERSIONED_SCHEMA), "topic"
    )
    ids = ["a", "B", "b "]
    for lookup_keys in (
        ids,
        spark.createDataFrame(zip([*ids, "a", None]), "key string"),
    ):
        assert table.lookup(lookup_keys).select("key", "value").collect() == [
            ("a", "new a")
        ]
    assert "EqualTo(key,a)" in get_physical_plan(table.lookup(["a"]))


def test_parsed_table_stores_structs(spark, tmp_path):
    DocumentTable.create(
        spark, str(tmp_path), parsed_as=StructType.fromDDL("_id string, n int")
    )
    table = DocumentTable(spark, str(tmp_path))
    rows = [("a", '{"_id":"a","n":1}'), ("b", "oops _id"), ("c", None)]
    table.upsert(spark.createDataFrame(rows, "key string, value string"), "topic")
    assert read_table_contents(table) == {"a": ("a", 1), "b": (None, None)}
