"""Pure-Python reference implementation of the feed and document rules, used to verify Spark jobs."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable
from operator import itemgetter

from shelfstream.catalog.schema import FEED_SCHEMA

_PYTHON_TYPES = {"string": str, "integer": int, "double": float}
FIELD_TYPES = {
    field.name: _PYTHON_TYPES[field.dataType.typeName()] for field in FEED_SCHEMA
}
FIELD_NAMES = list(FIELD_TYPES)
PUBLISHED_FIELD_NAMES = FIELD_NAMES[:14] + FIELD_NAMES[15:33] + FIELD_NAMES[38:]
FIELD_PARENT_PATHS = {
    **dict.fromkeys(FIELD_NAMES, ()),
    **dict.fromkeys(FIELD_NAMES[17:21], ("dimension",)),
    **dict.fromkeys(FIELD_NAMES[38:42], ("options", "attribute1")),
    **dict.fromkeys(FIELD_NAMES[42:46], ("options", "attribute2")),
}


def group_rows(rows: Iterable[dict], *key_columns: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*key_columns)(row)].append(row)
    return groups


def split_line(line: str) -> list[str | None]:
    """Split a feed line into fields, scanning one character at a time."""
    fields, pos = [], 0
    while True:
        while line[pos : pos + 1] in (" ", "\t"):
            pos += 1
        if line[pos : pos + 1] == '"':
            characters, pos = [], pos + 1
            while pos < len(line) and line[pos] != '"':
                pos += line[pos : pos + 2] in ('\\"', "\\\\")
                characters.append(line[pos])
                pos += 1
            text = "".join(characters)
            end = line.find(",", pos)
        else:
            end = line.find(",", pos)
            text = line[pos : end if end >= 0 else None].rstrip(" \t")
        fields.append(text or None)
        if end < 0:
            return fields
        pos = end + 1


def cast_value(text: str | None, field_type: type):
    if text is None or field_type is str:
        return text
    if set(text) - set("0123456789+-.eE"):
        return None
    try:
        number = field_type(text)
    except ValueError:
        return None
    return number if field_type is float or -(2**31) <= number < 2**31 else None


def bind_fields_by_position(fields: list[str | None]) -> dict:
    return dict(zip(FIELD_NAMES, fields + [None] * len(FIELD_NAMES)))


def typed(fields: list[str | None]) -> dict:
    return {
        name: cast_value(text, FIELD_TYPES[name])
        for name, text in bind_fields_by_position(fields).items()
    }


def normalize_label(label: str | None) -> str:
    return re.sub("[^A-Za-z0-9]", "", label or "").lower()


def get_nonblank_lines_by_file(lines: list[dict]) -> dict[int, list[dict]]:
    """Group non-blank lines by file, ordered by file ID and line number."""
    sorted_lines = sorted(lines, key=itemgetter("file_id", "line_no"))
    return group_rows(
        (line for line in sorted_lines if line["line"].strip(" \t")), "file_id"
    )


def parse_feed_records(lines: list[dict]) -> list[dict]:
    """Return each data line with its parsed ``fields`` and typed ``item``, in feed order."""
    records = [
        line
        for file_lines in get_nonblank_lines_by_file(lines).values()
        for line in file_lines[1:]
    ]
    split_records = [
        {**record, "fields": split_line(record["line"])} for record in records
    ]
    return [{**record, "item": typed(record["fields"])} for record in split_records]


def build_document(item: dict) -> dict:
    top_level = {}
    nested = {"dimension": {}, "options": {"attribute1": {}, "attribute2": {}}}
    for name in PUBLISHED_FIELD_NAMES:
        target = nested if FIELD_PARENT_PATHS[name] else top_level
        for key in FIELD_PARENT_PATHS[name]:
            target = target[key]
        value = item[name]
        if isinstance(value, float) and not math.isfinite(value):
            value = json.dumps(value)
        if value is not None:
            target[name] = value
    return top_level | nested


def message(item: dict) -> dict:
    return {"key": item["_id"], "value": build_document(item)}


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def parse_item(text: str) -> dict:
    document, item = parse_json_object(text), {}
    for name, field_type in FIELD_TYPES.items():
        value = document
        for key in (*FIELD_PARENT_PATHS[name], name):
            value = value.get(key) if isinstance(value, dict) else None
        if field_type is int:
            value = value if type(value) is int and -(2**31) <= value < 2**31 else None
        elif field_type is float:
            value = float(value) if type(value) in (int, float) else None
        elif value is not None and not isinstance(value, str):
            value = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        item[name] = value
    return item


def decoded(value: bytes | None) -> str | None:
    return None if value is None else value.decode(errors="replace")


def decode_item_messages(messages: list[dict]) -> list[dict]:
    return [
        {**row, "key": decoded(row["key"]), "value": decoded(row["value"])}
        for row in messages
        if row["topic"] == "itemDetail"
    ]


def split_entries(text: str | None) -> list[str]:
    return [entry.strip(" ") for entry in (text or "").split(",") if entry.strip(" ")]


def get_current_items(rows: list[dict]) -> dict[str, dict]:
    sorted_rows = sorted(rows, key=itemgetter("row_id"))
    return {row["_id"]: row for row in sorted_rows if row["_id"] is not None}


def resolve_sku_references(items: dict[str, dict], *fields: str) -> dict[str, set[str]]:
    id_by_sku = {
        item["SKU"]: item["_id"]
        for item in sorted(items.values(), key=itemgetter("row_id"))
    }
    return {
        item_id: {
            id_by_sku[sku]
            for field in fields
            for sku in split_entries(item[field])
            if sku in id_by_sku
        }
        for item_id, item in items.items()
    }


def distances(neighbors: dict, start) -> dict:
    """Return the shortest path length from ``start`` to every reachable node, including itself."""
    depths, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in neighbors.get(node, ()):
            if neighbor not in depths:
                depths[neighbor] = depths[node] + 1
                queue.append(neighbor)
    return depths


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]
