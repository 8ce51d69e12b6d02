"""Test the CSV feed jobs against the pure-Python reference implementation."""

from __future__ import annotations

import csv
import io
import re

from shelfstream.plans.feed import deliveries, landing, profiles, recovery
from tests import models
from tests.models import FIELD_TYPES, PUBLISHED_FIELD_NAMES, FIELD_NAMES
from tests.support import assert_same_rows, parse_json_values


def read_feed_records(data) -> list[dict]:
    return models.parse_feed_records(data.rows("feed_lines"))


def place(record: dict) -> dict:
    return {"file_id": record["file_id"], "line_no": record["line_no"]}


def test_landing_casts_every_record_to_feed_schema(spark, data):
    expected = [place(record) | record["item"] for record in read_feed_records(data)]
    assert_same_rows(landing.land_item_feed(spark, data.path), expected)


def test_splits_records_into_quarantine_and_clean_tables(spark, data, tmp_path):
    expected_quarantined, expected_clean = [], []
    for record in read_feed_records(data):
        item, field_count = record["item"], len(record["fields"])
        bad_fields = [
            n
            for n, text in models.bind_fields_by_position(record["fields"]).items()
            if text and item[n] is None
        ]
        violations = {
            "too_few_fields": field_count < 51,
            "too_many_fields": field_count > 51,
            "bad_number": bad_fields,
            "missing_id": item["_id"] is None,
            "missing_type": item["type"] is None,
        }
        reason = next(
            (reason for reason, applies in violations.items() if applies), None
        )
        if reason:
            error_details = {
                "field_count": field_count,
                "bad_field": bad_fields[0] if bad_fields else None,
                "reason": reason,
            }
            expected_quarantined.append(
                {**place(record), "line": record["line"], **error_details}
            )
        else:
            expected_clean.append(place(record) | item)

    output = str(tmp_path / "checked")
    assert_same_rows(
        landing.quarantine_feed_records(spark, data.path, output), expected_quarantined
    )
    if expected_clean:
        clean_df = spark.read.parquet(f"{output}/kind=clean")
        assert_same_rows(clean_df.select(*expected_clean[0]), expected_clean)


def test_exports_bind_columns_by_header(spark, data):
    expected = []
    for export in data.rows("shop_exports"):
        # Mask lone carriage returns, which Python's CSV reader would treat as record terminators.
        text = re.sub("\r(?!\n)", "\x01", export["content"].removeprefix("﻿"))
        header, *records = [
            row for row in csv.reader(io.StringIO(text, newline="")) if row
        ] or [[]]
        labels = [models.normalize_label(label) for label in header]
        for record_no, record in enumerate(records, 1):
            cells_by_label = dict(
                reversed(list(zip(labels, record + [""] * len(labels))))
            )
            ordered_cells = [
                cells_by_label.get(models.normalize_label(name), "")
                for name in FIELD_NAMES
            ]
            raw_values = [cell.replace("\x01", "\r") or None for cell in ordered_cells]
            record_key = {"export_id": export["export_id"], "record_no": record_no}
            expected.append(record_key | models.typed(raw_values))
    assert_same_rows(landing.import_exports_by_header(spark, data.path), expected)


def test_splits_concatenated_records_at_trailing_digits_of_boundary_field(spark, data):
    expected = []
    for record in read_feed_records(data):
        segment_count, remainder = divmod(len(record["fields"]) - 1, 50)
        for segment_index in range(
            segment_count if segment_count > 1 and not remainder else 0
        ):
            fields = record["fields"][50 * segment_index : 50 * segment_index + 51]
            if segment_index > 0:
                fields[0] = re.search("[0-9]*$", fields[0] or "")[0] or None
            if segment_index < segment_count - 1:
                fields[-1] = (fields[-1] or "").rstrip("0123456789") or None
            message = models.message(models.typed(fields))
            expected.append({**place(record), "piece_no": segment_index + 1, **message})
    assert_same_rows(
        parse_json_values(recovery.recover_fused_records(spark, data.path)), expected
    )


def test_feed_file_audit(spark, data):
    files = data.rows("feed_files")
    lines_by_file = models.get_nonblank_lines_by_file(data.rows("feed_lines"))
    records_by_file = models.group_rows(read_feed_records(data), "file_id")
    expected_labels = [models.normalize_label(name) for name in FIELD_NAMES]

    def get_header_status(file_id: int) -> str:
        if not lines_by_file[file_id]:
            return "empty"
        labels = [
            models.normalize_label(label)
            for label in models.split_line(lines_by_file[file_id][0]["line"])
        ]
        if labels == expected_labels:
            return "ok"
        return "reordered" if sorted(labels) == sorted(expected_labels) else "different"

    def build_audit_row(file_id: int, file_name: str, landed_at) -> dict:
        ids = [record["item"]["_id"] for record in records_by_file[file_id]]
        return {
            "file_id": file_id,
            "file_name": file_name,
            "header_status": get_header_status(file_id),
            "records": len(ids),
            "misshapen": sum(
                len(record["fields"]) != 51 for record in records_by_file[file_id]
            ),
            "missing_ids": ids.count(None),
            "distinct_ids": len(set(ids) - {None}),
            "name_reused": any(
                f["file_name"] == file_name and f["file_id"] < file_id for f in files
            ),
        }

    assert_same_rows(
        deliveries.audit_feed_files(spark, data.path),
        [build_audit_row(**f) for f in files],
    )


def test_fingerprints_of_files_spanning_multiple_blocks(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(deliveries, "_BLOCK_LINES", 3)
    contents = {1: "habcdefg", 2: "H abc defg", 3: "hdefabcg", 4: "habcdefgg"}
    rows = [
        (file_id, n, line)
        for file_id, text in contents.items()
        for n, line in enumerate(text)
    ]
    lines_df = spark.createDataFrame(rows, "file_id long, line_no long, line string")
    fingerprints = dict(
        deliveries.compute_content_fingerprints(lines_df)
        .select("file_id", "fingerprint")
        .collect()
    )
    assert fingerprints[1] == fingerprints[2]
    assert len({fingerprints[1], fingerprints[3], fingerprints[4]}) == 3


def test_field_profile(spark, data):
    records = [
        models.bind_fields_by_position(record["fields"])
        for record in read_feed_records(data)
    ]
    expected = []
    for field_no, (name, field_type) in enumerate(FIELD_TYPES.items(), 1):
        raw_values = [record[name] for record in records if record[name] is not None]
        cast_values = [
            models.cast_value(text, field_type)
            for text in raw_values
            if field_type is not str
        ]
        numbers = [float(value) for value in cast_values if value is not None]
        expected.append(
            {
                "field": name,
                "field_no": field_no,
                "records": len(records),
                "filled": len(raw_values),
                "distinct_values": len(set(raw_values)),
                "max_length": max(map(len, raw_values), default=None),
                "bad_numbers": None if field_type is str else cast_values.count(None),
                "min_number": min(numbers, default=None),
                "max_number": max(numbers, default=None),
            }
        )
    assert_same_rows(profiles.profile_feed_fields(spark, data.path), expected)


def test_reports_duplicate_ids(spark, data):
    records_by_id = models.group_rows(
        (place(r) | r["item"] for r in read_feed_records(data)), "_id"
    )
    expected = []
    for item_id, records in records_by_id.items():
        file_ids = [record["file_id"] for record in records]
        versions = [
            tuple(record[name] for name in PUBLISHED_FIELD_NAMES) for record in records
        ]
        if item_id is not None and len(records) > 1:
            expected.append(
                {
                    "_id": item_id,
                    "records": len(records),
                    "files": len(set(file_ids)),
                    "first_file_id": file_ids[0],
                    "last_file_id": file_ids[-1],
                    "versions": len(set(versions)),
                    "first_differs_from_last": versions[0] != versions[-1],
                }
            )
    assert_same_rows(profiles.report_repeated_ids(spark, data.path), expected)
