"""Tests for recovering malformed feed files. Inline test data is synthetic and deliberately corrupt."""

from __future__ import annotations

from itertools import pairwise

from shelfstream.catalog.records import filter_data_lines, parse_records
from shelfstream.plans import get_equivalent_sql
from shelfstream.plans.feed import recovery
from tests import models
from tests.models import FIELD_NAMES
from tests.support import assert_same_rows, parse_json_values

NORMALIZED_LABELS = [models.normalize_label(name) for name in FIELD_NAMES]


def make_lines_df(spark, *files: list[str]):
    rows = [
        (file_id, 7 * i, line)
        for file_id, lines in enumerate(files)
        for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, "file_id long, line_no long, line string")


def make_expected_message(line: dict, fields: list, **extra_columns) -> dict:
    position = {"file_id": line["file_id"], "line_no": line["line_no"]}
    return {**position, **extra_columns, **models.message(models.typed(fields))}


def ends_in_quote(line: str) -> bool:
    return len(models.split_line(line + ",")) == len(models.split_line(line))


def test_rejoins_records_split_across_lines(spark, data):
    expected = []
    for lines in models.get_nonblank_lines_by_file(data.rows("feed_lines")).values():
        for head, tail in pairwise(lines[1:]):
            texts = [head["line"], tail["line"], f"{head['line']}\n{tail['line']}"]
            has_all_fields = [
                len(models.split_line(text)) == len(FIELD_NAMES) for text in texts
            ]
            closes_quote = ends_in_quote(texts[0]) and not ends_in_quote(texts[2])
            if closes_quote and has_all_fields == [False, False, True]:
                fields = models.split_line(texts[2])
                expected.append(
                    make_expected_message(head, fields, last_line_no=tail["line_no"])
                )
    assert_same_rows(
        parse_json_values(recovery.rejoin_broken_records(spark, data.path)), expected
    )


def test_rejoin_preserves_newline_and_respects_file_boundaries(spark, as_if_large):
    tail = 'lines, one name"' + "," * 47
    valid_line = "2,simple" + "," * 49
    lines_df = make_lines_df(
        spark,
        [
            "header",
            *[valid_line] * 30,
            '1,simple,,"two',
            " ",
            tail,
            '3,simple,,"cut',
            valid_line,
            '4,,,"end',
        ],
        ["header", tail],
    )
    rejoined_df = parse_records(
        recovery.rejoin_split_lines(filter_data_lines(lines_df))
    )
    assert rejoined_df.select("_id", "name").collect() == [
        ("1", "two\nlines, one name")
    ]


def test_realigns_misread_files_by_header_labels(spark, data):
    expected = []
    for first_line, *records in models.get_nonblank_lines_by_file(
        data.rows("feed_lines")
    ).values():
        labels = [
            models.normalize_label(label)
            for label in models.split_line(first_line["line"])
        ]
        column_mapping = {
            i: labels.index(key)
            for i, key in enumerate(NORMALIZED_LABELS)
            if key in labels
        }
        if len(column_mapping) <= len(NORMALIZED_LABELS) // 2:
            fields = models.split_line(first_line["line"])
            expected.append(
                make_expected_message(first_line, fields, fault="taken_for_header")
            )
        elif any(i != source_index for i, source_index in column_mapping.items()):
            for record in records:
                values_by_index = dict(enumerate(models.split_line(record["line"])))
                fields = [
                    values_by_index.get(column_mapping.get(i))
                    for i in range(len(NORMALIZED_LABELS))
                ]
                expected.append(
                    make_expected_message(record, fields, fault="moved_columns")
                )
    assert_same_rows(
        parse_json_values(recovery.realign_misread_files(spark, data.path)), expected
    )


def test_realigned_field_with_unclosed_quote_does_not_consume_other_fields(spark):
    lines_df = make_lines_df(
        spark,
        [
            ",".join(["extra", "SKU", "_id", "type", *FIELD_NAMES[4:]]),
            'x,a-1,1,"cut, here',
        ],
        ["2,simple,b-2", "3,simple,c-3"],
        [",".join([*FIELD_NAMES, "extra"]), "4,simple,d-4"],
    )
    realigned_df = parse_records(recovery.realign_columns(lines_df))
    assert sorted(
        realigned_df.select("_id", "type", "SKU", "name", "fault").collect()
    ) == [
        ("1", "cut, here", "a-1", None, "moved_columns"),
        ("2", "simple", "b-2", None, "taken_for_header"),
    ]


def test_revert_restores_latest_record_excluding_redelivered_files(spark, data):
    redelivered_ids = data.sql(get_equivalent_sql()["find_redelivered_files"])[
        "file_id"
    ].to_pylist()
    records = [
        {**r, "_id": r["item"]["_id"]}
        for r in models.parse_feed_records(data.rows("feed_lines"))
    ]
    expected = []
    for key, history in models.group_rows(records, "_id").items():
        valid_records = [
            record for record in history if record["file_id"] not in redelivered_ids
        ]
        if key is not None and valid_records[-1]["line"] != history[-1]["line"]:
            restored = make_expected_message(
                valid_records[-1], valid_records[-1]["fields"]
            )
            expected.append({"overwritten_by": history[-1]["file_id"], **restored})
    assert_same_rows(
        parse_json_values(recovery.revert_redelivered_files(spark, data.path)), expected
    )


def test_restores_only_items_last_overwritten_by_bad_file(spark):
    old_lines = ["header", "1,old", "2,old", "3,old", ",old"]
    new_lines = ["header", "1,new", "2,new", ",new"]
    lines_df = make_lines_df(
        spark, old_lines, new_lines, [*old_lines, "4,only here"], ["header", "2,last"]
    )
    restored_df = recovery.get_records_to_restore(
        filter_data_lines(lines_df), spark.sql("SELECT 2L AS file_id")
    )
    assert restored_df.select("overwritten_by", "file_id", "line").collect() == [
        (2, 1, "1,new")
    ]
