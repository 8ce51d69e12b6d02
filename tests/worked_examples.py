"""Synthetic edge-case inputs and hand-calculated expected results for each job with SQL."""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from typing import NamedTuple


class Example(NamedTuple):
    """Input tables (populated columns only) and expected rows for selected output columns."""

    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]


def at(minutes: float) -> datetime:
    return datetime(2024, 3, 16) + timedelta(minutes=minutes)


def make_document(item_id: object = "a", **fields: object) -> str:
    return json.dumps({"_id": item_id, **fields})


def table(name: str, columns: str, *rows: tuple) -> dict[str, list[dict]]:
    return {name: [dict(zip(columns.split(), row, strict=True)) for row in rows]}


def items(columns: str, *rows: tuple) -> dict[str, list[dict]]:
    """Build item rows with sequential ``row_id`` values starting at 1."""
    return table(
        "item_rows", f"row_id {columns}", *((n, *row) for n, row in enumerate(rows, 1))
    )


def make_messages_with_offsets(*rows: tuple) -> dict[str, list[dict]]:
    """Build item messages from (partition, offset, minute, key, value) tuples."""
    encoded = [
        (
            "itemDetail",
            partition,
            offset,
            at(minute),
            *(text and text.encode() for text in texts),
        )
        for partition, offset, minute, *texts in rows
    ]
    return table(
        "topic_messages", "topic partition_no offset_no sent_at key value", *encoded
    )


def sent(*rows: tuple) -> dict[str, list[dict]]:
    """Build item messages from (minute, key, value) tuples in partition 0, starting at offset 1."""
    return make_messages_with_offsets(
        *((0, offset, *row) for offset, row in enumerate(rows, 1))
    )


def stored(*rows: tuple) -> dict[str, list[dict]]:
    return table("stored_documents", "key value", *rows)


def requests(*rows: tuple) -> dict[str, list[dict]]:
    request_rows = (
        (request_id, doc_id, at(minute)) for request_id, doc_id, minute in rows
    )
    return table("lookup_requests", "request_id doc_id requested_at", *request_rows)


def checkpoints(*rows: tuple) -> dict[str, list[dict]]:
    columns = "topic batch_id partition_no next_offset committed_at"
    return table("load_checkpoints", columns, *(("itemDetail", *row) for row in rows))


def make_inserts(*rows: tuple) -> dict[str, list[dict]]:
    return table("document_inserts", "insert_id doc_id body inserted_at", *rows)


def make_facet_document(name: str, values: str, **fields: object) -> str:
    attribute = {"attribute2Name": name, "attribute2Values": values}
    return make_document(options={"attribute2": attribute}, **fields)


X, Y, Z = "x_id", "y_id", "z_id"

_CATALOG_EXAMPLES = {
    "build_image_manifest": Example(
        items(
            "_id Images",
            ("9", "old"),
            ("9", " ,HTTP://A.b?c, x,x"),
            ("10", "x"),
            (None, "x"),
        ),
        "url host item_count primary_count first_item_id",
        [("HTTP://A.b?c", "a.b", 1, 1, "9"), ("x", None, 2, 1, "10")],
    ),
    "build_price_list": Example(
        items(
            "_id isPublished RegularPrice SalePrice DateSalePriceStarts DateSalePriceEnds",
            ("one day", 1, 9, 0, " 2024-03-20 23:59", "2024-03-20"),
            ("soon", 1, 9, 5, "2024-03-21", ""),
            ("over", 1, 9, 5, None, "2024-03-19"),
            ("no lower", 1, 9, 9, None, None),
            ("no date", 1, 9, 5, "2024-02-30", None),
            ("no sale", 1, 9, None, "junk", None),
            ("free", 1, 0, None, None, None),
            ("hidden", 0, 9, None, None, None),
        ),
        "_id sale_status price",
        [
            *[("one day", "active", 0), ("soon", "upcoming", 9), ("over", "ended", 9)],
            *[
                ("no lower", "invalid", 9),
                ("no date", "invalid", 9),
                ("no sale", "none", 9),
            ],
        ],
    ),
    "build_product_families": Example(
        items(
            "_id SKU Parent Position RegularPrice InStock",
            ("p", "P", None, None, 1, 1),
            ("last", None, "P", None, 0, 1),
            ("9", None, "P", 2, 7, 2),
            ("10", None, "P", 2, 3, 0),
            ("orphan", None, "p", 1, 1, 1),
        ),
        "_id variation_count in_stock_count min_price max_price variations",
        [
            (
                "p",
                3,
                1,
                3,
                7,
                [("10", None, 3, 0), ("9", None, 7, 2), ("last", None, 0, 1)],
            )
        ],
    ),
    "find_missing_variations": Example(
        items(
            "_id type SKU Parent attribute1Values attribute2Values",
            ("p", "variable", "P", None, "red, blue,red,", "S,M"),
            ("any size", None, None, "P", "red", ""),
            ("one size", None, None, "P", " blue ", "S"),
            ("wrong case", None, None, "P", "blue", "m"),
            ("no options", "variable", "Q", None, " ", None),
        ),
        "_id value1 value2",
        [("p", "blue", "M")],
    ),
    "flag_field_presence": Example(
        items("_id name InStock SalePrice", (None, "", 0, math.nan)),
        "row_id _id name InStock SalePrice SKU",
        [(1, 0, 1, 1, 1, 0)],
    ),
    "hold_variations_for_parent": Example(
        items(
            "SKU Parent",
            (None, "P"),
            ("P", "P"),
            ("P", None),
            (None, "P"),
            (None, "P "),
        ),
        "row_id parent_row_id status",
        [(1, 2, "released"), (2, 2, "passed"), (4, 2, "passed"), (5, None, "held")],
    ),
    "maintain_live_catalog_counts": Example(
        items(
            "_id type isPublished InStock RegularPrice",
            *[("a", "gone", 1, 1, 50), ("a", None, 1, 2, 4), ("b", "", 0, 1, math.inf)],
            (None, "nameless", 1, 1, 1),
        ),
        "type item_count published_count in_stock_count mean_price",
        [("", 2, 1, 1, 4)],
    ),
    "measure_stock_outs": Example(
        items(
            "_id InStock exported_at",
            *[("a", 0, at(1)), ("a", 1, at(2.01)), ("a", 0, at(0)), ("a", 2, at(0.5))],
            *[("a", 0, at(5)), ("a", 1, at(5)), ("a", 0, at(5))],
        ),
        "spell_no started_at ended_at seconds observations",
        [
            (1, at(0), at(2.01), 120, 2),
            (2, at(5), at(5), 0, 1),
            (3, at(5), None, None, 1),
        ],
    ),
    "merge_partial_updates": Example(
        items(
            "_id name SKU Tags exported_at",
            *[("a", "named", "S", None, at(1)), ("a", "", None, None, at(1))],
            *[("a", "late", "late", "only", at(0)), (None, "x", "x", "x", at(2))],
        ),
        "_id name SKU Tags type exported_at",
        [("a", "", "S", "only", None, at(1))],
    ),
    "report_sku_conflicts": Example(
        items(
            "_id SKU",
            ("z", "Ä "),
            ("b", " ä"),
            ("c", "ä"),
            ("c", "new"),
            ("d", " "),
            ("e", ""),
        ),
        "_id SKU sku_key item_count newest_id",
        [("z", "Ä ", "ä", 2, "b"), ("b", " ä", "ä", 2, "b")],
    ),
    "resolve_variations": Example(
        items(
            "_id SKU Parent Description Images weightInLbs",
            *[("top", "T", None, "top", "top", 1), ("mid", "M", "T", "mid", None, 2)],
            *[("low", None, "M", None, None, 0), ("orphan", None, "m", None, "", None)],
        ),
        "_id parent_id Description Images weightInLbs",
        [
            ("mid", "top", "mid", "top", 2),
            ("low", "mid", "mid", None, 0),
            ("orphan", None, None, "", None),
        ],
    ),
    "roll_up_category_tree": Example(
        items(
            "_id Categories RegularPrice",
            ("1", "A>B,A> >C", 2),
            ("2", "A,a", 4),
            ("3", ">", 8),
        ),
        "path depth parent_path item_count mean_price",
        [
            *[("A", 1, None, 2, 3), ("a", 1, None, 1, 4)],
            *[("A > B", 2, "A", 1, 2), ("A > C", 2, "A", 1, 2)],
        ],
    ),
    "validate_catalog_rules": Example(
        items(
            "_id type SKU name InStock Position RegularPrice SalePrice weightInLbs",
            ("fine", "simple", "s", "n", 1, 7, 0, 0, None),
            ("a", "variation", " ", "n", 2, None, 1, 2, 0),
            ("b", "simple", "s", "n", None, None, 1, math.inf, 1),
        ),
        "_id rule field",
        [
            *[
                ("a", "missing", "SKU"),
                ("a", "missing", "Parent"),
                ("a", "not_a_flag", "InStock"),
            ],
            *[
                ("a", "sale_above_regular", "SalePrice"),
                ("a", "bad_measure", "weightInLbs"),
            ],
            ("b", "bad_price", "SalePrice"),
        ],
    ),
    "find_redelivered_files": Example(
        table(
            "feed_lines",
            "file_id line_no line",
            *(
                (file_id, file_id * n, line)
                for file_id, lines in enumerate(
                    ["hab", " Ha\tb", "hba", "habb", "h", "h"], 1
                )
                for n, line in enumerate(lines)
            ),
        ),
        "file_id original_file_id records",
        [(2, 1, 2)],
    ),
    "round_trip_item_rows": Example(
        items(
            "_id name Stock",
            ("a", ' "é"\n', "5"),
            (None, "my_id", None),
            (None, "_ID", None),
        ),
        "row_id _id name Stock",
        [(1, "a", ' "é"\n', None), (2, None, "my_id", None)],
    ),
}

_WRITES_AND_DELETES = stored(
    ("gone", "1"), ("same", X), ("back", "3"), ("still", "4")
) | sent(
    *[
        (0, "gone", None),
        (0, "gone", "junk"),
        (0, "same", X),
        (0, "back", None),
        (0, "back", Y),
    ],
    *[(0, "new", Z), (0, "unknown", None), (0, None, Z)],
)

_TABLE_EXAMPLES = {
    "capture_table_changes": Example(
        _WRITES_AND_DELETES,
        "key change old_value new_value",
        [
            ("gone", "deleted", "1", None),
            ("back", "replaced", "3", Y),
            ("new", "added", None, Z),
        ],
    ),
    "load_with_deletes": Example(
        _WRITES_AND_DELETES,
        "key value origin",
        [
            *[("same", X, "replaced"), ("back", Y, "replaced")],
            *[("still", "4", "stored"), ("new", Z, "added")],
        ],
    ),
    "serve_lookups_after_load": Example(
        _WRITES_AND_DELETES
        | requests((1, "gone", 0), *[(2, "new", -9)] * 2, (3, "New", 0), (4, None, 0)),
        "request_id found value",
        [(1, True, "1"), (2, True, Z), (3, False, None), (4, False, None)],
    ),
    "load_item_topic": Example(
        stored(("a", "old"), ("b", "old"))
        | make_messages_with_offsets(
            (0, 2, 9, "a", X),
            (1, 2, 0, "a", Y),
            (2, 1, 9, "a", Z),
            (0, 3, 0, "b", "_ID"),
        ),
        "key value",
        [("a", Y), ("b", "old")],
    ),
    "load_resume_from_checkpoint": Example(
        stored(("a", "old"))
        | checkpoints(
            (1, 0, 9, at(0)), (2, 0, 5, at(1)), (3, 0, 6, None), (3, 1, 9, None)
        )
        | make_messages_with_offsets(
            (0, 4, 0, "a", X), (0, 5, 0, "b", Y), (1, 0, 0, "c", Z)
        ),
        "key value partition_no offset_no",
        [("a", "old", None, None), ("b", Y, 0, 5), ("c", Z, 1, 0)],
    ),
    "load_strict_with_dead_letters": Example(
        sent(
            *[
                (0, None, None),
                (0, "a", None),
                (0, "a", make_document()[:-1]),
                (0, "1", make_document(1, type="t")),
            ],
            *[
                (0, "A", make_document(type="t")),
                (0, "a", make_document(Type="t")),
                (0, "a", make_document(type="")),
            ],
        ),
        "offset_no verdict passes_substring",
        [
            *[
                (1, "null_key", False),
                (2, "null_value", False),
                (3, "not_object", True),
            ],
            *[(4, "no_id", True), (5, "key_mismatch", True), (6, "no_type", True)],
            (7, "loaded", True),
        ],
    ),
    "rebuild_table_from_topic": Example(
        sent(
            (-1, "a", X),
            (5, "a", Z),
            (-2, "a", Y),
            (0, "a", Z),
            (-1, "a", None),
            (0, "b", Z),
        ),
        "key value sent_at writes",
        [("a", Y, at(-2), 2)],
    ),
    "compact_document_table": Example(
        stored(("tie", "old"), ("alone", "old"))
        | sent((9, "tie", X), (1, "tie", Y), (1, "late", Z))
        | make_inserts(
            (1, "tie", "{}", at(1)), (2, "late", "{}", at(9)), (3, "late", "{ }", at(0))
        ),
        "key value origin written_at superseded",
        [
            ("tie", "{}", "insert", at(1), 3),
            ("alone", "old", "base", None, 0),
            ("late", Z, "topic", at(1), 2),
        ],
    ),
    "insert_documents": Example(
        stored(("a", "old"), ("b", "no JSON"))
        | make_inserts(
            *[
                (1, "a", "{}", at(9)),
                (2, "a", make_document("other"), at(0)),
                (3, "a", "[]", at(9)),
            ],
            *[(4, "b", "{", at(0)), (5, None, "{}", at(0))],
        ),
        "key value insert_id",
        [("a", make_document("other"), 2), ("b", "no JSON", None)],
    ),
    "count_attribute_facets": Example(
        stored(
            (
                "1",
                make_facet_document(" Color", "Red, red ,", isPublished=1, InStock=1),
            ),
            ("2", make_facet_document("color", "RED", isPublished=1, InStock=2)),
            ("3", make_facet_document("color", "red", isPublished="1")),
            ("4", make_facet_document(" ", "red", isPublished=1)),
        ),
        "attribute attribute_value item_count in_stock_count",
        [("color", "red", 2, 1)],
    ),
    "enrich_product_updates": Example(
        stored(
            ("7", make_document(SKU="s", RegularPrice="9")),
            ("8", "{"),
            ("09", make_document(SKU="s")),
        )
        | table(
            "product_updates",
            "update_id PRODUCTID",
            *[(1, 7)] * 2,
            (2, 8),
            (3, 9),
            (4, None),
        ),
        "update_id found SKU RegularPrice",
        [
            (1, True, "s", None),
            (2, True, None, None),
            *((n, False, None, None) for n in (3, 4)),
        ],
    ),
    "explain_lookup_misses": Example(
        stored(("7a", "{}"))
        | sent((0, "b", X), (0, "c", "junk"))
        | requests(
            (1, "7a", 0), *[(2, " 07A", 0)] * 2, (3, "b", 0), (4, "c", 0), (5, None, 0)
        ),
        "doc_id cause similar_key requests",
        [
            *[(" 07A", "misspelled", "7a", 1), ("b", "not_loaded", None, 1)],
            *[("c", "unknown", None, 1), (None, "null_id", None, 1)],
        ],
    ),
    "lookup_documents": Example(
        stored(("7", ""))
        | requests(*[(1, "7", 0)] * 2, (2, "7", 0), (3, "07", 0), (4, None, 0)),
        "request_id found value",
        [(1, True, ""), (2, True, ""), (3, False, None), (4, False, None)],
    ),
    "maintain_search_index": Example(
        stored(
            ("a", make_document(name="old oak")),
            ("b", make_document(name="gone")),
            ("c", make_document(Description="É2_é2")),
        )
        | sent(
            (0, "a", make_document(name="New", Description="oak-new")),
            (0, "b", X),
            (0, "c", None),
        ),
        "term key occurrences in_name",
        [("new", "a", 2, True), ("oak", "a", 1, False), ("é2", "c", 2, False)],
    ),
    "reconcile_stock_with_catalog": Example(
        stored(
            ("1", make_document(InStock=1)),
            ("2", make_document(InStock=0)),
            ("3", make_document(InStock=1)),
        )
        | table(
            "product_updates",
            "update_id PRODUCTID depot changed_at quantity is_active",
            *[(1, 1, "n", at(1), -2, True), (2, 1, "n", at(0), 9, True)],
            *[(3, 1, "s", at(0), 9, False), (4, 2, "n", at(0), 3, None)],
            *[(5, 2, "n", at(1), None, True), (6, 3, "n", at(0), 1, True)],
        ),
        "key mismatch on_hand depots",
        [("1", "oversold", 0, 2), ("2", "hidden", 3, 1)],
    ),
    "reconcile_table_with_topic": Example(
        stored(("same", X), ("old", X), ("other", Z), ("only", X))
        | sent(
            (0, "same", X), (0, "old", X), (0, "old", Y), (0, "other", X), (0, "new", X)
        ),
        "key status messages offset_no",
        [
            *[
                ("same", "in_sync", 1, 1),
                ("old", "stale", 2, 3),
                ("other", "diverged", 1, 4),
            ],
            *[("new", "missing", 1, 5), ("only", "table_only", 0, None)],
        ],
    ),
    "scan_document_table": Example(
        stored(
            *zip("1234", ['{"_id":"x","B":null}', ' {"\\u0042":1,"_id":2}', "{}", "[]"])
        ),
        "key is_object doc_id shape same_shape",
        [
            *[("1", True, "x", "B,_id", 2), ("2", True, None, "B,_id", 2)],
            *[("3", True, None, "", 1), ("4", False, None, None, 1)],
        ],
    ),
}

_TOPIC_EXAMPLES = {
    "alert_price_jumps": Example(
        sent(
            *(
                (0, "a", make_document(RegularPrice=price))
                for price in [10, 20, 0, "90", 10.5, 5.25]
            )
        ),
        "offset_no old_price new_price",
        [(2, 10, 20), (6, 10.5, 5.25)],
    ),
    "build_item_history": Example(
        sent((1, "a", X), (2, "a", Y), (2, "a", X), (0, "a", X), (3, "a", None)),
        "version_no value messages valid_from valid_to",
        [(1, X, 2, at(0), at(2)), (2, Y, 1, at(2), at(2)), (3, X, 1, at(2), None)],
    ),
    "compact_item_topic": Example(
        sent(*((0, "a", value) for value in [X, None, None, Y, "junk"]), (0, None, X)),
        "offset_no key value",
        [(3, "a", None), (4, "a", Y)],
    ),
    "detect_update_bursts": Example(
        sent(
            *((minute, "a", X) for minute in [0, 60, 90.001, 91]),
            (30, "a", Y),
            (92, "a", None),
        ),
        "key started_at ended_at messages distinct_values",
        [("a", at(0), at(60), 3, 2)],
    ),
    "drop_resent_messages": Example(
        sent(
            *[
                (20, "a", X),
                (10, "a", X),
                (0, "a", X),
                (10.001, "a", X),
                (11, "a", None),
            ],
            *[(11, "a", None), (11, "a", X), (11, None, X), (11, None, X)],
        ),
        "offset_no",
        [(1,), (4,), (5,), (7,), (8,), (9,)],
    ),
    "find_stale_overwrites": Example(
        sent(
            (1, "a", X),
            (0, "a", Y),
            (1, "b", X),
            (0, "b", X),
            (0, "tie", X),
            (0, "tie", Y),
        ),
        "key stored_offset_no newest_offset_no",
        [("a", 2, 1)],
    ),
    "flag_late_messages": Example(
        sent(
            (20, None, None),
            (10, "a", X),
            (9, "a", X),
            (9, "b", X),
            (9, "b", X),
            (0, None, X),
        ),
        "offset_no high_mark follows_newer",
        [(3, at(20), True), (4, at(20), False), (5, at(20), False), (6, at(20), False)],
    ),
    "lookup_as_of_request": Example(
        sent((5, "a", X), (5, "a", Y), (1, "a", Z), (6, "a", None))
        | requests(
            (1, "a", 0), (2, "a", 4), *[(3, "a", 5)] * 2, (4, "a", 9), (5, None, 9)
        ),
        "request_id sent_at value",
        [(1, None, None), (2, at(1), Z), (3, at(5), Y), (4, at(5), Y), (5, None, None)],
    ),
    "match_updates_to_messages": Example(
        sent((61, "7", X), (60, "7", X), (30, "7", None))
        | table(
            "product_updates",
            "update_id PRODUCTID changed_at",
            *[
                (1, 7, at(0)),
                (2, 7, at(61)),
                (3, 7, at(-0.001)),
                (4, 7, at(62)),
                (5, 7, None),
            ],
        ),
        "update_id published_at status",
        [
            *[(1, at(60), "published"), (2, at(61), "published"), (3, None, "missed")],
            *[(4, None, "missed"), (5, None, "incomplete")],
        ],
    ),
    "monitor_topic_traffic": Example(
        sent((60, "a", "é_id"), (0, None, None), (59.999, "a", "_ID")),
        "hour_start messages null_keys null_values filtered_out value_bytes",
        [(at(0), 2, 1, 1, 2, 3), (at(60), 1, 0, 0, 0, 5)],
    ),
    "rekey_misfiled_messages": Example(
        sent(
            *[
                (0, "a", None),
                (0, "wrong", make_document("a", type="t")),
                (0, "wrong", None),
            ],
            *[(0, None, make_document("deleted", type="t")), (0, "deleted", None)],
            *[
                (0, None, make_document("replaced", type="t")),
                (0, "replaced", make_document("replaced", type="t")),
            ],
        ),
        "offset_no sent_key key",
        [(2, "wrong", "a")],
    ),
    "report_load_lag": Example(
        make_messages_with_offsets(
            (0, 1, 0, "a", X),
            (0, 5, 3, None, None),
            (0, 8, 1, "a", X),
            (0, 9, 4, "a", X),
        )
        | checkpoints((1, 0, 5, at(3)), (2, 0, 10, at(9)), (3, 0, 0, None)),
        "batch_id backlog oldest_sent_at",
        [(1, 2, at(1)), (2, 0, None)],
    ),
    "report_lost_offsets": Example(
        make_messages_with_offsets(
            *(
                (*position, 0, None, None)
                for position in [(0, 1), (0, 6), (1, 4), (2, 1), (2, 3)]
            )
        )
        | checkpoints((1, 0, 5, at(0)), (1, 1, 2, at(0)), (1, 2, 9, None)),
        "partition_no first_missing last_missing missing unread",
        [(0, 2, 5, 4, 1), (1, 2, 3, 2, 2), (2, 2, 2, 1, 1)],
    ),
    "report_partition_balance": Example(
        make_messages_with_offsets(
            (0, 1, 0, "b", "é"),
            (0, 2, 0, "a", None),
            (1, 1, 0, "b", X),
            (2, 1, 0, None, None),
        ),
        "partition_no messages value_bytes keys split_keys busiest_key",
        [(0, 2, 2, 2, 1, "a"), (1, 1, 4, 1, 1, "b"), (2, 1, 0, 0, 0, None)],
    ),
}

EXAMPLES = _CATALOG_EXAMPLES | _TABLE_EXAMPLES | _TOPIC_EXAMPLES
