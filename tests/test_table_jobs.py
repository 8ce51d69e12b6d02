"""Check document table jobs that have no SQL equivalent against Python reference models."""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pytest

from shelfstream.operators.inference import to_typed_table
from shelfstream.operators.reshape import flatten
from shelfstream.plans import get_equivalent_sql
from shelfstream.plans.ingest import loading
from shelfstream.plans.table import reads, writes
from shelfstream.sources.journal import Journal
from shelfstream.streaming.search_index import SearchIndex
from tests import models
from tests.support import assert_same_rows, collect_rows, parse_json_values


def test_export_round_trips_every_item(spark, data, tmp_path):
    items = [models.parse_item(row["value"]) for row in data.rows("stored_documents")]
    expected = [
        {name: None if value == "" else value for name, value in item.items()}
        for item in items
        if item["_id"] is not None and item["type"] is not None
    ]
    assert_same_rows(
        reads.export_catalog_csv(spark, data.path, f"{tmp_path}/csv"), expected
    )
    headers = {
        file.read_bytes().split(b"\n")[0].decode()
        for file in tmp_path.glob("csv/*.csv")
    }
    assert headers == {",".join(models.FIELD_NAMES)}


def test_backfill_inserts_only_missing_keys(spark, data, tmp_path):
    stored = {row["key"]: row["value"] for row in data.rows("stored_documents")}
    items = [
        record["item"] for record in models.parse_feed_records(data.rows("feed_lines"))
    ]
    missing_items = {
        item["_id"]: item for item in items if item["_id"] not in (None, *stored)
    }

    result = collect_rows(
        writes.backfill_table_from_feed(spark, data.path, str(tmp_path))
    )
    assert {row["key"]: row["value"] for row in result if not row["added"]} == stored
    assert_same_rows(
        parse_json_values(row for row in result if row["added"]),
        [{**models.message(item), "added": True} for item in missing_items.values()],
    )
    rejects = Journal(spark, f"{tmp_path}/rejects").read()
    assert rejects.count() == sum(item["_id"] is None for item in items)


def test_rejects_invalid_inserts_with_reason(spark, odd, tmp_path):
    writes.insert_documents(spark, odd.path, str(tmp_path))
    expected = [
        {**row, "reason": "null_id" if row["doc_id"] is None else "not_object"}
        for row in odd.rows("document_inserts")
        if row["doc_id"] is None or models.parse_json_object(row["body"]) is None
    ]
    assert_same_rows(Journal(spark, f"{tmp_path}/rejects").read(), expected)


def holds(typed, original) -> bool:
    """Return whether a value in the typed table is equivalent to the original JSON value."""
    if isinstance(typed, str) and not isinstance(original, str):
        return models.parse_json_object(f'{{"v":{typed}}}') == {"v": original}
    if isinstance(typed, Decimal):
        return typed == Decimal(str(original))
    if isinstance(original, list):
        same_length = isinstance(typed, list) and len(typed) == len(original)
        return same_length and all(map(holds, typed, original))
    if not isinstance(original, dict) or not isinstance(typed, dict):
        return typed == original
    typed_fields = {name: value for name, value in typed.items() if value is not None}
    json_fields = {name: value for name, value in original.items() if value is not None}
    return len(typed_fields) == len(json_fields) and all(
        any(
            column.startswith(re.sub(r"\W", "_", name)) and holds(value, json_value)
            for column, value in typed_fields.items()
        )
        for name, json_value in json_fields.items()
    )


def test_migration_preserves_all_document_fields(spark, data):
    source_rows = data.sql(get_equivalent_sql()["insert_documents"]).to_pylist()
    migrated = writes.migrate_to_inferred_schema(spark, data.path)
    typed_by_key = {row.pop("key"): row for row in collect_rows(migrated)}
    assert len(typed_by_key) == len(source_rows)
    for row in source_rows:
        document = models.parse_json_object(row["value"])
        expected_fields = {"_unparsed": row["value"]} if document is None else document
        assert holds(typed_by_key[row["key"]], expected_fields)


def test_infers_column_types_and_names(spark):
    values = [
        '{"n": 1, "x": 1, "mixed": 1, "Key": "k", "list": [{"a b": 1.5}],'
        ' "none": null, "empty": {}}',
        '{"n": 2, "x": 2.5, "mixed": "one", "N": true}',
    ]
    typed_df = to_typed_table(
        spark.createDataFrame(zip("ab", values), "key string, value string")
    )
    assert dict(typed_df.dtypes) == {
        "key": "string",
        "mixed": "string",
        "n": "bigint",
        "x": "decimal(21,1)",
        "Key_2": "string",
        "N_2": "boolean",
        "empty": "string",
        "list": "array<struct<a_b:double>>",
        "none": "string",
        "_unparsed": "string",
    }


def test_wide_schema_is_fully_typed_or_raises_above_max_columns(spark):
    rows = [
        (str(n), json.dumps({f"m{n}": n, "specs": {f"s{n}": [n]}})) for n in range(1200)
    ]
    documents = spark.createDataFrame(rows, "key string, value string").coalesce(1)
    typed_df = to_typed_table(documents)
    types = dict(typed_df.dtypes)
    assert types["specs"] == "map<string,array<bigint>>"
    assert {types[f"m{n}"] for n in range(1200)} == {"bigint"}
    assert typed_df.filter("key = '7'").select("m7", "m8", "specs").first() == (
        7,
        None,
        {"s7": [7]},
    )
    with pytest.raises(ValueError, match="max_columns"):
        to_typed_table(documents, max_columns=1000)


def test_saves_item_rows_as_nested_documents(spark, data, tmp_path):
    rows = data.rows("item_rows")
    saved = writes.save_item_rows(spark, data.path, str(tmp_path))
    assert_same_rows(
        parse_json_values(saved),
        map(models.message, models.get_current_items(rows).values()),
    )
    rejected = Journal(spark, f"{tmp_path}/rejects").read().select("row_id")
    assert_same_rows(
        rejected, [{"row_id": row["row_id"]} for row in rows if row["_id"] is None]
    )


def test_stores_latest_update_per_product(spark, data):
    updates = models.group_rows(data.rows("product_updates"), "PRODUCTID")
    updates.pop(None, None)
    expected = {
        str(key): max(row["update_id"] for row in rows) for key, rows in updates.items()
    }
    stored = parse_json_values(writes.stream_updates_to_table(spark, data.path))
    assert {row["key"]: row["value"]["update_id"] for row in stored} == expected


def test_parsed_documents_match_latest_message_per_key(spark, data):
    messages = models.decode_item_messages(data.rows("topic_messages"))
    messages.sort(key=lambda message: (message["offset_no"], message["partition_no"]))
    latest_by_key = {
        m["key"]: m["value"] for m in messages if "_id" in (m["value"] or "")
    }
    latest_by_key.pop(None, None)
    parsed = loading.load_parsed_documents(spark, data.path)
    assert len(parsed.columns) == 42 and parsed.columns[-2:] == ["dimension", "options"]
    expected = [
        {"key": key, **models.parse_item(value)} for key, value in latest_by_key.items()
    ]
    assert_same_rows(flatten(parsed).select("key", *models.FIELD_NAMES), expected)


def test_search_returns_documents_matching_all_terms(spark, tmp_path):
    names = {"1": "Oak table, oak legs", "2": "oak chair", "3": "Table"}
    documents = [(key, json.dumps({"name": name})) for key, name in names.items()]
    index = SearchIndex(spark, str(tmp_path))
    index.fill(spark.createDataFrame(documents, "key string, value string").coalesce(1))
    assert index.search("table OAK oak").collect() == [("1", 3)]
    assert index.search("?").collect() == []
