"""Small tables of edge-case test data. All data, including the corrupted text, is synthetic.

Values are sampled from short lists so that ties, duplicates and cross-table references are common.
Keys are skewed: one hot key in each table accounts for about a third of its rows.
"""

from __future__ import annotations

import csv
import io
import json
import math
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pyarrow as pa

from tests.models import FIELD_TYPES, build_document

TIMESTAMP_TYPE = pa.timestamp("us")
_ARROW_TYPES = {str: pa.string(), int: pa.int32(), float: pa.float64()}

IDS = [
    None,
    "",
    " ",
    "101 ",
    "0101",
    "A",
    "a",
    "é",
    "\U0001f600",
    "～",
    "-5",
    "999",
    "1000",
]
IDS += [str(n) for n in range(1, 40)]
SKUS = [
    None,
    "",
    " ",
    "hub",
    "HUB",
    " hub",
    "hubs",
    "hu",
    "Éa",
    "éa",
    "\U0001f600a",
    "a",
    "b",
    "A",
]
SKUS += [f"sku-{n}" for n in range(25)]
TEXTS = [None, None, "", " ", " padded ", "a, b", 'say "hi"', "back\\slash\\"]
TEXTS += ["user_id", "#1", "\t"]
TEXTS += ["two\nlines", "cr\rlf\r\n", "né \U0001f600", " x ", "null", '"', "﻿mark"]
NUMBERS = [None, 0.0, -0.0, -1.5, 0.8, 2.0, 4.0, 8.0, 12.5, 1e7, 1e-5]
NUMBERS += [math.nan, math.inf, -math.inf]
DATES = [
    None,
    "",
    " ",
    "2024-03-19",
    "2024-03-20",
    " 2024-03-21 10:00",
    "2024-02-30",
    "2024-3-2",
]
DATES += ["soon", "2024-03-201", "0000-01-01"]
CATEGORIES = [
    "Garden",
    "Garden > Patio",
    "garden>Patio > ",
    " > Toys",
    "A > B > A",
    ">",
    "Kitchen",
]
IMAGES = [
    "https://A.example/1.jpg",
    "HTTP://b.example?x",
    "http://",
    "ftp://c.example/2",
    "3.jpg",
]
OPTIONS = ["S", "s", "M", " L ", "Écru"]
CELLS = [
    "",
    " ",
    '""',
    '" "',
    "plain",
    " pad\t",
    '"a, b"',
    ' " in " ',
    '"q\\"q"',
    '"b\\\\"',
]
CELLS += ['in"ch', "a\\b", '"a\\b"', "né \U0001f600", " x ", "#x", "user_id", "﻿x"]
NUMBER_CELLS = ["", "0", "1", "1", "+2", "-0", "007", '"1"', " 1 "]
BAD_NUMBER_CELLS = [
    "n/a",
    "1.0",
    ".8",
    "0.8",
    "7.",
    "1e2",
    "2147483648",
    "-",
    ".",
    "0x10",
    '"1,5"',
]
LABELS = [name.replace("_id", "ID") for name in FIELD_TYPES]


def build(seed: int) -> dict[str, pa.Table]:
    rng = _RandomDataGenerator(seed)
    file_ids = [-3, 2, 9, 10, 11, 12, 13, 14, 15, 16, 100, 1 << 40]
    return {
        "feed_files": _make_feed_files(rng, file_ids[1:] + [77]),
        "feed_lines": _make_feed_lines(rng, file_ids),
        "shop_exports": _make_shop_exports(rng),
        "item_rows": _make_item_rows(rng),
        "topic_messages": _make_topic_messages(rng),
        "load_checkpoints": _make_load_checkpoints(rng),
        "stored_documents": _make_stored_documents(rng),
        "document_inserts": _make_document_inserts(rng),
        "lookup_requests": _make_lookup_requests(rng),
        "product_updates": _make_product_updates(rng),
    }


class _RandomDataGenerator(Random):
    def id(self) -> str | None:
        return "101" if self.random() < 1 / 3 else self.choice(IDS)

    def sku(self) -> str | None:
        return "hub" if self.random() < 1 / 4 else self.choice(SKUS)

    def time(self) -> datetime:
        """Sample a five-minute boundary near midnight or a DST change, with microsecond jitter."""
        start = self.choice(
            [datetime(2024, 3, 10), datetime(2024, 3, 15, 22), datetime(2024, 3, 17)]
        )
        return start + timedelta(
            minutes=5 * self.randrange(48), microseconds=self.choice([0, 0, 1])
        )

    def listed(self, values: list) -> str | None:
        entries = [self.choice(values) or "" for _ in range(self.randrange(4))]
        return self.choice([",", " , "]).join(entries) if entries else None

    def item(self) -> dict:
        values_by_type = {str: TEXTS, int: [None, 0, 0, 1, 1, 1, 2, -1], float: NUMBERS}
        item = {
            name: self.choice(values_by_type[field_type])
            for name, field_type in FIELD_TYPES.items()
        }
        if self.random() < 0.6:
            positive_fields = (
                "weightInLbs",
                "lengthInInch",
                "widthInInch",
                "heightInInch",
                "RegularPrice",
            )
            item.update({name: self.randrange(1, 60) / 2 for name in positive_fields})
        return item | {
            "_id": self.id(),
            "type": self.choice(
                [None, "", "simple", "variable", "variable", "variation"]
            ),
            "SKU": self.choice(SKUS),
            "Parent": self.choice([None, self.sku()]),
            "DateSalePriceStarts": self.choice(DATES),
            "DateSalePriceEnds": self.choice(DATES),
            "Categories": self.listed(CATEGORIES),
            "Images": self.listed(IMAGES),
            **{
                name: self.listed(SKUS)
                for name in ("GroupedProducts", "Upsells", "CrossSells")
            },
            **{
                name: self.listed(OPTIONS)
                for name in ("attribute1Values", "attribute2Values")
            },
        }

    def document(self, key: str | None) -> str:
        if self.random() < 0.15:
            invalid_documents = [
                "",
                "null",
                "17",
                "oops _id",
                '[{"_id":"1"}]',
                "{}",
                ' {"clerk_id": 3}\n',
            ]
            invalid_documents += [
                '{"_id":"1","SKU":"x","dimension":{"weightInLbs":tru}}',
                '{"":1,"a,b":2}',
            ]
            return self.choice(invalid_documents)
        item = {**self.item(), "_id": key if self.random() < 0.9 else self.id()}
        json_safe_fields = {
            n: v
            for n, v in item.items()
            if not isinstance(v, float) or math.isfinite(v)
        }
        document = build_document(dict.fromkeys(FIELD_TYPES) | json_safe_fields)
        names = [
            "_id",
            "_ID",
            "type",
            "SKU",
            "isPublished",
            "RegularPrice",
            "dimension",
            "extra",
        ]
        values = [None, 1, 1.0, 2.5, "1", True, [1], {"a": {}}, 10**20, 1 << 31]
        for _ in range(self.randrange(3)):
            self.choice([document, document["options"]])[self.choice(names)] = (
                self.choice(values)
            )
        text = json.dumps(
            document, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        return text[: self.randrange(len(text))] if self.random() < 0.08 else text

    def record(self) -> str:
        number_cells = NUMBER_CELLS + (BAD_NUMBER_CELLS if self.random() < 0.3 else [])
        cells = [
            self.choice(CELLS if field_type is str else number_cells)
            for field_type in FIELD_TYPES.values()
        ]
        cells[0], cells[-1] = self.id() or "", self.choice(["", "file.zip", "v2"])
        return ",".join(cells)

    def line(self) -> str:
        record = self.record()
        malformed_lines = [
            "",
            " \t",
            ",".join(LABELS),
            "﻿7,simple",
            record + ",more,fields",
            record + self.record(),
            record + self.record() + self.record(),
            *(
                f"{self.id() or ''},simple,{end}"
                for end in ("", '"', '"cut, here ', '"cut\\')
            ),
        ]
        return self.choice(malformed_lines) if self.random() < 0.4 else record


def _table(
    rng: _RandomDataGenerator, rows: list[tuple], **column_types: pa.DataType
) -> pa.Table:
    rng.shuffle(rows)
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )


def _make_feed_files(rng: _RandomDataGenerator, file_ids: list[int]) -> pa.Table:
    file_names = ["a.csv", "A.csv", "_b.csv", "../c d.csv", "", "[e]*:.csv"]
    timestamps = [datetime(2024, 3, 15), datetime(2024, 3, 16), datetime(2024, 3, 17)]
    rows = [
        (file_id, rng.choice(file_names), rng.choice(timestamps))
        for file_id in file_ids
    ]
    return _table(
        rng, rows, file_id=pa.int64(), file_name=pa.string(), landed_at=TIMESTAMP_TYPE
    )


def _make_feed_lines(rng: _RandomDataGenerator, file_ids: list[int]) -> pa.Table:
    header = ",".join(LABELS)
    records = [rng.record() for _ in range(6)]
    contents = [
        ["", header, *(rng.line() for _ in range(90))],
        [",".join(f'" {label.upper()}?"' for label in LABELS), *records],
        [",".join(reversed(LABELS)), " ", *records, ""],
        [header, *reversed(records)],
        [header + ",extra", *records[:-1], records[-1] + " "],
        [rng.record(), *records],
        [header],
        ["", "\t"],
        [
            header,
            "55,simple," + "x," * 30_000,
            '56,simple,"' + 'long \\" ' * 9_000 + '"',
        ],
    ]
    contents += [
        [header, *(rng.line() for _ in range(25))] for _ in file_ids[len(contents) :]
    ]
    rng.shuffle(contents)
    rows = []
    for file_id, lines in zip(file_ids, contents):
        first_line_no, step = rng.choice([-4, 1, 1 << 35]), rng.choice([1, 1000])
        rows += [
            (file_id, first_line_no + n * step, line) for n, line in enumerate(lines)
        ]
    return _table(rng, rows, file_id=pa.int64(), line_no=pa.int64(), line=pa.string())


def _make_shop_exports(rng: _RandomDataGenerator) -> pa.Table:
    contents = ["", "﻿\r\n", "ID,Name", 'Name,ID\n""\n \nlone\rreturn,7']
    for _ in range(8):
        labels = rng.sample(
            [*LABELS, "Regular_price", "I D", "unknown", "a,\nb", ""], 45
        )
        buffer = io.StringIO()
        line_ending = rng.choice(["\n", "\r\n"])
        writer = csv.writer(
            buffer, lineterminator=line_ending, quoting=rng.choice([0, csv.QUOTE_ALL])
        )
        buffer.write(rng.choice(["", "﻿", "﻿\n"]))
        writer.writerow(labels)
        for _ in range(rng.randrange(9)):
            values = [*TEXTS, "1", "0", "2.5", "+3", ".5e1", " 4"]
            writer.writerow(
                rng.choice(values) for _ in range(rng.choice([45, 45, 10, 50]))
            )
            buffer.write(rng.choice(["", "", line_ending]))
        contents.append(buffer.getvalue())
    rows = [(n, rng.time(), content) for n, content in enumerate(contents)]
    return _table(
        rng, rows, export_id=pa.int64(), landed_at=TIMESTAMP_TYPE, content=pa.string()
    )


def _make_item_rows(rng: _RandomDataGenerator) -> pa.Table:
    items = [rng.item() for _ in range(130)]
    items += rng.choices(items, k=15) + [dict.fromkeys(FIELD_TYPES)]
    rng.shuffle(items)
    rows = [(3 * n - 20, rng.time(), *item.values()) for n, item in enumerate(items)]
    column_types = {
        name: _ARROW_TYPES[field_type] for name, field_type in FIELD_TYPES.items()
    }
    return _table(
        rng, rows, row_id=pa.int64(), exported_at=TIMESTAMP_TYPE, **column_types
    )


def _make_topic_messages(rng: _RandomDataGenerator) -> pa.Table:
    rows, last_message_by_key = [], {}
    for partition, offset, count in [
        (0, -3, 120),
        (1, 20, 90),
        (2, 1 << 33, 40),
        (7, 5, 1),
    ]:
        for _ in range(count):
            offset += rng.choice([1] * 8 + [2, 70])
            key = rng.id()
            value, sent_at = (
                None if rng.random() < 0.1 else rng.document(key)
            ), rng.time()
            if key in last_message_by_key and rng.random() < 0.4:
                value, sent_at = last_message_by_key[key]
                sent_at += rng.choice([-1, 0, 1]) * timedelta(0, 600, rng.randrange(2))
            last_message_by_key[key] = value, sent_at
            encoded = [None if text is None else text.encode() for text in (key, value)]
            rows.append(("itemDetail", partition, offset, sent_at, 0, *encoded))
    binary_payloads = [
        None,
        b"",
        b"101",
        b"\xff_id",
        b"\xe2\x82",
        b"\xed\xa0\x80",
        b"\xf0\x9f_id\xc0\xaf",
    ]
    for offset in range(0, 40, 2):
        rows.append(
            ("scannerLog", 0, offset, rng.time(), 1, *rng.choices(binary_payloads, k=2))
        )
    position_types = dict.fromkeys(["partition_no", "offset_no"], pa.int64())
    message_types = {
        "sent_at": TIMESTAMP_TYPE,
        "timestamp_type": pa.int32(),
        "key": pa.binary(),
        "value": pa.binary(),
    }
    return _table(rng, rows, topic=pa.string(), **position_types, **message_types)


def _make_load_checkpoints(rng: _RandomDataGenerator) -> pa.Table:
    partitions = [("itemDetail", n) for n in (0, 1, 2, 9)] + [
        ("scannerLog", 0),
        ("other", 7),
    ]
    rows = [
        (
            batch_id,
            *partition,
            rng.randrange(-10, 400),
            rng.choice([None, rng.time(), rng.time()]),
        )
        for partition in partitions
        for batch_id in range(60 if partition == ("itemDetail", 0) else 6)
    ]
    position_types = dict.fromkeys(["partition_no", "next_offset"], pa.int64())
    return _table(
        rng,
        rows,
        batch_id=pa.int64(),
        topic=pa.string(),
        **position_types,
        committed_at=TIMESTAMP_TYPE,
    )


def _make_stored_documents(rng: _RandomDataGenerator) -> pa.Table:
    keys = ["101", "maker-1", *rng.sample(IDS[1:], 40)]
    rows = [(key, rng.document(key)) for key in keys]
    return _table(rng, rows, key=pa.string(), value=pa.string())


def _make_document_inserts(rng: _RandomDataGenerator) -> pa.Table:
    rows = [
        (n, key := rng.id(), None if n % 17 == 0 else rng.document(key), rng.time())
        for n in range(-5, 55)
    ]
    document_types = dict.fromkeys(["doc_id", "body"], pa.string())
    return _table(
        rng, rows, insert_id=pa.int64(), **document_types, inserted_at=TIMESTAMP_TYPE
    )


def _make_lookup_requests(rng: _RandomDataGenerator) -> pa.Table:
    rows = [(n, rng.id(), rng.time()) for n in range(120)]
    rows += rng.choices(rows, k=20)
    return _table(
        rng,
        rows,
        request_id=pa.int64(),
        doc_id=pa.string(),
        requested_at=TIMESTAMP_TYPE,
    )


def _make_product_updates(rng: _RandomDataGenerator) -> pa.Table:
    rows = [
        (
            n,
            rng.choice([None, 101, 101, -5, 1 << 40, rng.randrange(40)]),
            rng.choice(
                [None, rng.time(), rng.time(), rng.time() + timedelta(0, 0, 999_999)]
            ),
            rng.choice(TEXTS),
            rng.choice([None, -2, 7]),
            rng.choice([None, Decimal("0.00"), Decimal("12345678.90")]),
            rng.choice([None, True, False]),
            rng.choice([None, [], ["a", None]]),
            rng.choice(
                [None, {"aisle": None, "shelf": None}, {"aisle": "A", "shelf": 3}]
            ),
            rng.choice(TEXTS),
        )
        for n in range(100)
    ]
    return _table(
        rng,
        rows + rng.choices(rows, k=20),
        update_id=pa.int64(),
        PRODUCTID=pa.int64(),
        changed_at=TIMESTAMP_TYPE,
        depot=pa.string(),
        quantity=pa.int32(),
        unit_cost=pa.decimal128(10, 2),
        is_active=pa.bool_(),
        marks=pa.list_(pa.string()),
        slot=pa.struct({"aisle": pa.string(), "shelf": pa.int32()}),
        remark=pa.string(),
    )
