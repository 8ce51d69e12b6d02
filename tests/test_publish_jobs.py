"""Test the topic publishing jobs and end-to-end ingestion against pure-Python reference models."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime
from decimal import Decimal
from operator import itemgetter

import pytest

from shelfstream.plans.ingest import end_to_end, loading, publishing
from shelfstream.plans.topic import migration
from shelfstream.sources.topics import FolderTopic
from tests import models
from tests.models import PUBLISHED_FIELD_NAMES
from tests.support import assert_same_rows, collect_rows, parse_json_values


def test_publishes_each_record_as_document(spark, data):
    expected = [
        models.message(r["item"])
        for r in models.parse_feed_records(data.rows("feed_lines"))
    ]
    assert_same_rows(
        parse_json_values(publishing.publish_item_feed(spark, data.path)), expected
    )


def test_replaying_archive_to_same_output_raises(spark, odd, tmp_path):
    publishing.publish_item_feed(spark, odd.path, output=str(tmp_path))
    with pytest.raises(FileExistsError):
        publishing.publish_item_feed(spark, odd.path, output=str(tmp_path))


def test_restart_publishes_only_files_with_new_names(spark, data):
    lines_by_file = models.group_rows(data.rows("feed_lines"), "file_id")
    files = sorted(data.rows("feed_files"), key=itemgetter("file_id"))
    expected, processed_names = [], set()
    for run_no in (1, 2):
        landed_files = [
            f
            for f in files
            if (f["landed_at"] < datetime(2024, 3, 16)) == (run_no == 1)
        ]
        lines_by_name = {
            f["file_name"]: lines_by_file[f["file_id"]]
            for f in landed_files
            if lines_by_file[f["file_id"]]
        }
        for name in lines_by_name.keys() - processed_names:
            records = models.parse_feed_records(lines_by_name[name])
            expected += [
                {"run_no": run_no, **models.message(r["item"])} for r in records
            ]
        processed_names.update(lines_by_name)
    assert_same_rows(
        parse_json_values(publishing.publish_resume_after_stop(spark, data.path)),
        expected,
    )


def test_publishes_each_id_once_from_its_earliest_run(spark, data):
    files = data.rows("feed_files")
    first_run_file_ids = {
        file["file_id"] for file in files if file["landed_at"] < datetime(2024, 3, 16)
    }
    candidates_by_key = {}
    for file_id, lines in models.group_rows(data.rows("feed_lines"), "file_id").items():
        for message in (
            models.message(record["item"])
            for record in models.parse_feed_records(lines)
        ):
            values_by_run = candidates_by_key.setdefault(message["key"] or "", {})
            values_by_run.setdefault(
                1 if file_id in first_run_file_ids else 2, []
            ).append(message["value"])
    published_rows = parse_json_values(
        publishing.deduplicate_watched_feed(spark, data.path)
    )
    assert sorted(row["key"] for row in published_rows) == sorted(candidates_by_key)
    for row in published_rows:
        assert row["run_no"] == min(candidates_by_key[row["key"]])
        assert row["value"] in candidates_by_key[row["key"]][row["run_no"]]


def test_topic_repartition_colocates_keys_preserves_order_and_translates_offsets(
    spark, data
):
    commits = sorted(data.rows("load_checkpoints"), key=itemgetter("batch_id"))
    commits = [
        row for row in commits if row["topic"] == "itemDetail" and row["committed_at"]
    ]
    resume_offsets = {row["partition_no"]: row["next_offset"] for row in commits}
    get_source_fields = itemgetter(
        "offset_no", "partition_no", "sent_at", "key", "value"
    )
    migrated_rows = sorted(
        collect_rows(migration.repartition_item_topic(spark, data.path)),
        key=get_source_fields,
    )
    assert list(map(get_source_fields, migrated_rows)) == sorted(
        map(get_source_fields, models.decode_item_messages(data.rows("topic_messages")))
    )

    latest_by_key = {}
    for row in migrated_rows:
        previous = latest_by_key.get(row["key"]) if row["key"] is not None else None
        is_unconsumed = row["offset_no"] >= resume_offsets.get(
            row["partition_no"], -math.inf
        )
        assert row["pending"] == (
            is_unconsumed or bool(previous and previous["pending"])
        )
        assert row["pending"] == (row["new_offset_no"] >= row["start_offset"])
        if previous:
            assert row["new_partition_no"] == previous["new_partition_no"]
            assert row["new_offset_no"] > previous["new_offset_no"]
        latest_by_key[row["key"]] = row
    for partition_no, rows in models.group_rows(
        migrated_rows, "new_partition_no"
    ).items():
        assert (
            partition_no in range(3) and len({row["start_offset"] for row in rows}) == 1
        )
        assert sorted(row["new_offset_no"] for row in rows) == list(range(len(rows)))
        assert (
            len(latest_by_key) < 500
            or len({row["key"] for row in rows}) >= len(latest_by_key) / 4
        )


def test_publishes_entire_rows_with_arbitrary_schema(spark, data):
    def to_json_value(value):
        if isinstance(value, dict):
            return {
                name: to_json_value(member)
                for name, member in value.items()
                if member is not None
            }
        if isinstance(value, datetime):
            return value.isoformat(timespec="milliseconds")
        return float(value) if isinstance(value, Decimal) else value

    expected = [
        {
            "key": None if row["PRODUCTID"] is None else str(row["PRODUCTID"]),
            "value": to_json_value(row),
        }
        for row in data.rows("product_updates")
    ]
    assert_same_rows(
        parse_json_values(publishing.publish_product_updates(spark, data.path)),
        expected,
    )


def test_publishes_only_earliest_row_per_id(spark, data):
    rows_by_id = models.group_rows(data.rows("item_rows"), "_id")
    earliest_rows = [
        min(rows, key=itemgetter("row_id")) for rows in rows_by_id.values()
    ]
    expected = [
        {"row_id": row["row_id"], **models.message(row)} for row in earliest_rows
    ]
    assert_same_rows(
        parse_json_values(publishing.publish_first_arrivals(spark, data.path)), expected
    )


def test_publishes_only_new_and_changed_items(spark, data, tmp_path):
    stored_items = {
        row["key"]: models.parse_item(row["value"])
        for row in data.rows("stored_documents")
    }
    expected = []
    for key, item in models.get_current_items(data.rows("item_rows")).items():
        changed_count = (
            sum(item[name] != stored_items[key][name] for name in PUBLISHED_FIELD_NAMES)
            if key in stored_items
            else None
        )
        if changed_count != 0:
            change = {
                "change": "changed" if changed_count else "new",
                "changed_fields": changed_count,
            }
            expected.append(
                {"key": key, **change, "value": models.build_document(item)}
            )

    result_df = publishing.publish_changed_items(spark, data.path, str(tmp_path))
    assert_same_rows(parse_json_values(result_df), expected)
    topic_df = FolderTopic(spark, f"{tmp_path}/topic", "itemDetail").read()
    published_df = topic_df.selectExpr("string(key) AS key", "string(value) AS value")
    assert_same_rows(published_df, collect_rows(result_df.select("key", "value")))


def test_end_to_end_ingest_stores_latest_record_per_item(spark, data):
    latest_by_id = {
        r["item"]["_id"]: r["item"]
        for r in models.parse_feed_records(data.rows("feed_lines"))
    }
    latest_by_id.pop(None, None)
    expected = [
        {name: item[name] for name in PUBLISHED_FIELD_NAMES}
        for item in latest_by_id.values()
    ]
    assert_same_rows(end_to_end.ingest_catalog_end_to_end(spark, data.path), expected)


def test_measures_end_to_end_latency_for_each_file(spark, data):
    lines_by_file = models.group_rows(data.rows("feed_lines"), "file_id")
    report = collect_rows(end_to_end.measure_live_freshness(spark, data.path))
    assert not spark.streams.active
    assert sorted(map(itemgetter("file_id"), report)) == sorted(
        data.table("feed_files")["file_id"].to_pylist()
    )
    for file in report:
        file_lines = lines_by_file[file["file_id"]]
        assert file["records"] == len(models.parse_feed_records(file_lines))
        if file["records"]:
            assert file["status"] == "visible"
            assert file["delivered_at"] < file["published_at"] < file["visible_at"]
            latency_seconds = (
                file["visible_at"] - file["delivered_at"]
            ).total_seconds()
            assert math.isclose(file["freshness_seconds"], latency_seconds)
            assert math.isclose(
                file["publish_seconds"] + file["load_seconds"], latency_seconds
            )
        else:
            assert file["status"] == ("no_records" if file_lines else "no_lines")
            assert file["freshness_seconds"] is None


def assert_drained_under_cap(
    drained_rows: list[dict], messages: list[dict], max_batch_size: int
) -> None:
    get_message_id = itemgetter("partition_no", "offset_no", "key")
    assert Counter(map(get_message_id, drained_rows)) == Counter(
        map(get_message_id, messages)
    )
    batch_sizes = Counter(row["batch_no"] for row in drained_rows)
    assert sorted(batch_sizes) == list(range(len(batch_sizes)))
    assert all(size <= max_batch_size for size in batch_sizes.values())
    assert len(batch_sizes) <= 2 * math.ceil(len(messages) / max_batch_size)
    for rows in models.group_rows(drained_rows, "partition_no").values():
        batch_numbers = [
            row["batch_no"] for row in sorted(rows, key=itemgetter("offset_no"))
        ]
        assert batch_numbers == sorted(batch_numbers)


def test_drains_backlog_in_order_with_default_batch_limit(spark, data):
    messages = models.decode_item_messages(data.rows("topic_messages"))
    drained_rows = collect_rows(loading.drain_topic_in_capped_batches(spark, data.path))
    assert_drained_under_cap(
        drained_rows, messages, max(1000, math.ceil(len(messages) / 8))
    )


def test_drains_backlog_in_order_with_small_batch_limit(spark, odd):
    drained_rows = collect_rows(
        loading.drain_topic_in_capped_batches(spark, odd.path, max_messages=31)
    )
    assert_drained_under_cap(
        drained_rows, models.decode_item_messages(odd.rows("topic_messages")), 31
    )
