"""Streaming job results are independent of batching, restarts and failures."""

from __future__ import annotations

from contextlib import contextmanager, nullcontext
from datetime import datetime
from functools import partial
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfstream.plans import get_equivalent_sql
from shelfstream.plans.catalog import changes, variations
from shelfstream.plans.ingest import loading, publishing
from shelfstream.plans.table import reads, serving, writes
from shelfstream.plans.topic import monitors, upkeep
from shelfstream.sources import keyed_table
from shelfstream.sources.document_table import DocumentTable
from shelfstream.sources.files import Folder
from shelfstream.sources.journal import Journal
from shelfstream.sources.topics import MESSAGE_SCHEMA
from shelfstream.streaming.holds import VariationBuffer
from shelfstream.streaming.progress import get_resume_offsets
from tests import models
from tests.support import DataFolder, assert_same_rows, collect_rows
from tests.test_publish_jobs import assert_drained_under_cap

SQL = get_equivalent_sql()
WAVES = 3
MAX_RESTARTS = 12
NOON = datetime(2024, 3, 1, 12)

# Sort columns that set each table's arrival order. Input is sorted only for jobs that require it.
IN_LOG_ORDER = {"topic_messages": ["offset_no", "partition_no"]}
IN_ROW_ORDER = {"item_rows": ["row_id"]}
SHUFFLED_MESSAGES = {"topic_messages": []}
SHUFFLED_ROWS = {"item_rows": []}
SHUFFLED_UPDATES = {"product_updates": []}

JOBS = {
    loading.load_item_topic: SHUFFLED_MESSAGES,
    loading.load_resume_from_checkpoint: SHUFFLED_MESSAGES,
    loading.load_with_deletes: SHUFFLED_MESSAGES,
    loading.load_parsed_documents: SHUFFLED_MESSAGES,
    loading.load_strict_with_dead_letters: SHUFFLED_MESSAGES,
    publishing.publish_first_arrivals: IN_ROW_ORDER,
    publishing.publish_product_updates: SHUFFLED_UPDATES,
    monitors.monitor_topic_traffic: SHUFFLED_MESSAGES,
    monitors.flag_late_messages: IN_LOG_ORDER,
    monitors.detect_update_bursts: SHUFFLED_MESSAGES,
    monitors.match_updates_to_messages: SHUFFLED_MESSAGES | SHUFFLED_UPDATES,
    reads.enrich_product_updates: SHUFFLED_UPDATES,
    writes.stream_updates_to_table: SHUFFLED_UPDATES,
    writes.compact_document_table: SHUFFLED_MESSAGES | {"document_inserts": []},
    serving.maintain_search_index: SHUFFLED_MESSAGES,
    changes.merge_partial_updates: SHUFFLED_ROWS,
    changes.maintain_live_catalog_counts: SHUFFLED_ROWS,
    variations.hold_variations_for_parent: IN_ROW_ORDER,
}


def simulate_arrivals(
    source: DataFolder, target: Path, sort_columns: dict[str, list[str]]
):
    """Copy a data folder, appending one chunk per iteration to each table in ``sort_columns``."""
    target.mkdir()
    static_tables = {
        path.stem for path in Path(source.path).iterdir()
    } - sort_columns.keys()
    folder = DataFolder.of(target, {name: source.table(name) for name in static_tables})
    for wave in range(WAVES):
        for name, columns in sort_columns.items():
            table = source.table(name)
            if columns:
                table = table.sort_by([(column, "ascending") for column in columns])
            size = len(table) // WAVES + 1
            table_dir = target / f"{name}.parquet"
            table_dir.mkdir(exist_ok=True)
            pq.write_table(
                table.slice(wave * size, size), table_dir / f"{wave}.parquet"
            )
        yield folder


@contextmanager
def failing_after_a_commit(monkeypatch):
    """Inject a failure immediately after the first commit to each output."""
    original_rename = Folder.rename
    committed_paths = set()

    def rename_and_fail(folder: Folder, name: str, new_name: str) -> None:
        original_rename(folder, name, new_name)
        is_output = "/shelfstream/" not in folder.path and "-snapshot" not in new_name
        if is_output and folder.path not in committed_paths:
            committed_paths.add(folder.path)
            raise OSError("made-up failure")

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "rename", rename_and_fail)
        yield


def run_with_restarts(run_job) -> int:
    """Restart a job after each made-up failure; return the number of failures."""
    for failures in range(MAX_RESTARTS):
        try:
            run_job()
            return failures
        except (OSError, StreamingQueryException) as error:
            assert "made-up failure" in str(error)
    pytest.fail("The job makes no progress from one restart to the next.")


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_incremental_runs_with_failures_match_single_run(
    spark, odd, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(keyed_table, "MAX_LIVE_COMMITS", 2)

    def run():
        return job(spark, str(tmp_path / "data"), output=str(tmp_path / "output"))

    for wave, _ in enumerate(simulate_arrivals(odd, tmp_path / "data", JOBS[job])):
        if wave == 1:
            with failing_after_a_commit(monkeypatch):
                assert run_with_restarts(run) > 0
        else:
            run()

    name = job.__name__
    expected = (
        odd.sql(SQL[name]).to_pylist()
        if name in SQL
        else collect_rows(job(spark, odd.path))
    )
    assert_same_rows(run(), expected)


@pytest.mark.parametrize(
    "job",
    [
        loading.load_item_topic,
        loading.load_resume_from_checkpoint,
        loading.rebuild_table_from_topic,
    ],
    ids=lambda job: job.__name__,
)
def test_batch_size_limit_does_not_affect_result(spark, odd, tmp_path, job):
    result = job(spark, odd.path, max_messages=40, output=str(tmp_path))
    assert_same_rows(result, odd.sql(SQL[job.__name__]).to_pylist())
    message_count = len(models.decode_item_messages(odd.rows("topic_messages")))
    assert (
        DocumentTable(spark, f"{tmp_path}/table").version()
        >= message_count // 40 // 2
        > 1
    )


@pytest.mark.parametrize(
    "job",
    [
        loading.drain_topic_in_capped_batches,
        loading.load_item_topic,
        loading.load_resume_from_checkpoint,
        loading.load_with_deletes,
        loading.load_parsed_documents,
        loading.load_strict_with_dead_letters,
    ],
    ids=lambda job: job.__name__,
)
def test_job_with_batch_size_limit_resumes_after_failures(
    spark, odd, tmp_path, monkeypatch, job
):
    def run():
        return job(
            spark,
            str(tmp_path / "data"),
            max_messages=45,
            output=str(tmp_path / "output"),
        )

    for wave, _ in enumerate(simulate_arrivals(odd, tmp_path / "data", IN_LOG_ORDER)):
        with failing_after_a_commit(monkeypatch) if wave == 1 else nullcontext():
            run_with_restarts(run)

    name, result = job.__name__, collect_rows(run())
    if job is loading.drain_topic_in_capped_batches:
        assert_drained_under_cap(
            result, models.decode_item_messages(odd.rows("topic_messages")), 45
        )
    else:
        expected = (
            odd.sql(SQL[name]).to_pylist()
            if name in SQL
            else collect_rows(job(spark, odd.path))
        )
        assert_same_rows(result, expected)


def test_each_run_captures_changes_since_previous_run(
    spark, odd, tmp_path, monkeypatch
):
    def run():
        return loading.capture_table_changes(
            spark, str(tmp_path / "data"), 60, str(tmp_path)
        )

    for wave, _ in enumerate(simulate_arrivals(odd, tmp_path / "data", IN_LOG_ORDER)):
        with failing_after_a_commit(monkeypatch) if wave == 1 else nullcontext():
            run_with_restarts(run)
    assert run().collect() == []

    replica = {row["key"]: row["value"] for row in odd.rows("stored_documents")}
    changes = Journal(spark, f"{tmp_path}/changes").read().orderBy("version").collect()
    for change in changes:
        assert replica.pop(change.key, None) == change.old_value != change.new_value
        replica |= {} if change.change == "deleted" else {change.key: change.new_value}
    assert replica == {
        r["key"]: r["value"] for r in odd.sql(SQL["load_with_deletes"]).to_pylist()
    }
    added, deleted = (
        {c.key for c in changes if c.change == kind} for kind in ("added", "deleted")
    )
    assert added & deleted


@pytest.mark.parametrize(
    "job", [monitors.alert_price_jumps, monitors.drop_resent_messages]
)
def test_partition_lag_and_failures_do_not_affect_result(
    spark, odd, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(keyed_table, "MAX_LIVE_COMMITS", 2)
    table = odd.table("topic_messages").sort_by("offset_no")
    batches = [[], [], []]
    item_messages = [row for row in table.to_pylist() if row["topic"] == "itemDetail"]
    # Two split points per partition. Omit the single-message partition, which would stall the rest.
    for partition, (first, second) in {0: (100, 110), 1: (5, 80), 2: (30, 31)}.items():
        records = [row for row in item_messages if row["partition_no"] == partition]
        for batch, rows in zip(
            batches, (records[:first], records[first:second], records[second:])
        ):
            batch += rows

    run = partial(job, spark, str(tmp_path), f"{tmp_path}/output")
    (tmp_path / "topic_messages.parquet").mkdir()
    for batch_id, rows in enumerate(batches):
        file = tmp_path / "topic_messages.parquet" / f"{batch_id}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, table.schema), file)
        with failing_after_a_commit(monkeypatch) if batch_id == 1 else nullcontext():
            run_with_restarts(partial(run, more_to_come=True))
    with failing_after_a_commit(monkeypatch):
        assert run_with_restarts(run) > 0

    assert_same_rows(run(), DataFolder(tmp_path).sql(SQL[job.__name__]).to_pylist())
    assert Journal(spark, f"{tmp_path}/output/out_of_order").read().collect() == []


@pytest.mark.parametrize(
    "job", [monitors.alert_price_jumps, monitors.drop_resent_messages]
)
def test_reports_out_of_order_message_for_key(spark, tmp_path, job):
    for batch in ([(0, 1, 10), (0, 3, 10)], [(1, 2, 30)]):
        rows = [
            (
                "itemDetail",
                partition,
                offset,
                NOON,
                b"k",
                b'{"_id":"k","RegularPrice":%d}' % price,
            )
            for partition, offset, price in batch
        ]
        messages = spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1)
        messages.write.mode("append").parquet(f"{tmp_path}/topic_messages.parquet")
        job(spark, str(tmp_path), f"{tmp_path}/output")
    assert Journal(spark, f"{tmp_path}/output/out_of_order").read().collect() == [
        (1, 2, b"k")
    ]


@pytest.mark.parametrize(
    "job, written",
    [
        (writes.insert_documents, "rejects"),
        (writes.save_item_rows, "rejects"),
        (writes.backfill_table_from_feed, "rejects"),
        (publishing.publish_changed_items, "topic"),
        (upkeep.rekey_misfiled_messages, "."),
        (upkeep.compact_item_topic, "."),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_rerun_is_idempotent(spark, odd, tmp_path, job, written):
    first, second = (
        collect_rows(job(spark, odd.path, output=str(tmp_path))) for _ in range(2)
    )
    assert_same_rows(second, first)
    first_commit, second_commit = Journal(spark, f"{tmp_path}/{written}").commits()
    assert first_commit.rows > second_commit.rows == 0


def test_dead_letters_are_written_exactly_once(spark, odd, tmp_path, monkeypatch):
    def run():
        data_dir = str(tmp_path / "data")
        return loading.load_strict_with_dead_letters(
            spark, data_dir, output=str(tmp_path)
        )

    for _ in simulate_arrivals(odd, tmp_path / "data", SHUFFLED_MESSAGES):
        with failing_after_a_commit(monkeypatch):
            run_with_restarts(run)

    position = itemgetter("offset_no", "partition_no")
    verdicts = {position(row): row["verdict"] for row in collect_rows(run())}
    messages = [
        row for row in odd.rows("topic_messages") if row["topic"] == "itemDetail"
    ]
    tagged = [
        {**row, "verdict": verdicts[position(row)]}
        for row in sorted(messages, key=position)
    ]
    columns = ["partition_no", "offset_no", "key", "value", "verdict"]
    assert_same_rows(
        Journal(spark, f"{tmp_path}/dead_letters").read().select(*columns),
        [
            {name: row[name] for name in columns}
            for row in tagged
            if row["verdict"] != "loaded"
        ],
    )
    stored = DocumentTable(spark, f"{tmp_path}/table").scan().collect()
    assert {row.key.encode(): row.value.encode() for row in stored} == {
        row["key"]: row["value"] for row in tagged if row["verdict"] == "loaded"
    }


def test_rejects_item_messages_with_null_key(spark, odd, tmp_path):
    loading.load_item_topic(spark, odd.path, output=str(tmp_path))
    messages = models.decode_item_messages(odd.rows("topic_messages"))
    expected = [
        m["value"] for m in messages if m["key"] is None and "_id" in (m["value"] or "")
    ]
    rejects = Journal(spark, f"{tmp_path}/rejects").read().collect()
    assert sorted(row.value.decode() for row in rejects) == sorted(expected)


def test_resumed_load_commits_new_offsets(spark, shop, tmp_path):
    loading.load_resume_from_checkpoint(
        spark, shop.path, max_messages=1000, output=str(tmp_path)
    )
    partitions = models.group_rows(
        models.decode_item_messages(shop.rows("topic_messages")), "partition_no"
    )
    end_offsets = {
        p: max(m["offset_no"] for m in rows) + 1 for p, rows in partitions.items()
    }
    resume_offsets = get_resume_offsets(Journal(spark, f"{tmp_path}/progress").read())
    assert (
        dict(resume_offsets.select("partition_no", "resume_at").collect())
        == end_offsets
    )


def test_variation_is_not_emitted_before_parent(spark, odd, tmp_path):
    for folder in simulate_arrivals(odd, tmp_path / "data", IN_ROW_ORDER):
        variations.hold_variations_for_parent(spark, folder.path, str(tmp_path))
        expected = folder.sql(SQL["hold_variations_for_parent"]).to_pylist()
        emitted = VariationBuffer(spark, str(tmp_path)).output.read()
        assert_same_rows(emitted, [row for row in expected if row["status"] != "held"])


def test_retracted_price_leaves_no_rounding_error_in_mean(spark, tmp_path):
    schema = "row_id long, _id string, RegularPrice double, type string, isPublished int, InStock int"
    batches = [
        [(1, "a", 0.1), (2, "b", 1e308), (3, "c", 5e-324)],
        [(4, "b", 0.3), (5, "c", None)],
    ]
    for batch in batches:
        df = spark.createDataFrame([(*row, "simple", 1, 1) for row in batch], schema)
        df.write.mode("append").parquet(f"{tmp_path}/item_rows.parquet")
        totals = changes.maintain_live_catalog_counts(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
    assert totals.first().mean_price == 0.2
