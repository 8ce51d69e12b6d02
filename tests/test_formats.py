"""Example-based and property-based tests for CSV and JSON parsing and serialization."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfstream.catalog.documents import filter_item_messages, to_item_messages
from shelfstream.catalog.records import parse_records
from shelfstream.catalog.schema import DOCUMENT_SCHEMA, FEED_SCHEMA, KEPT_FIELDS
from shelfstream.functions.csv_text import (
    field_count,
    split_raw_fields,
    parse_feed_line,
)
from shelfstream.functions.json_text import encode, is_object, parse_object
from shelfstream.functions.text import entries, decode_utf8
from shelfstream.sources.csv_files import export_csv, read_csv
from tests import models

UTF8_BOUNDARY_BYTES = b"a\x80\xa0\xbf\xc2\xe0\xed\xf0\xf4\xff"
# Each example is a batch of rows, so a few Spark jobs cover thousands of cases.
batch_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def batch_strategy(elements):
    return st.lists(elements, min_size=60, max_size=100)


@st.composite
def feed_lines(draw) -> str:
    padding = st.sampled_from(["", " ", "\t "])
    tokens = st.lists(
        st.sampled_from(["a", "é", ",", " ", '\\"', "\\\\", "\\n"]), max_size=4
    )
    quoted = st.builds('{}"{}"{}'.format, padding, tokens.map("".join), padding)
    unquoted = st.sampled_from(["", " ", "a b", ' 5" ', "\\", "﻿", " "])
    line = ",".join(draw(st.lists(quoted | unquoted, min_size=1, max_size=4)))
    return line[: draw(st.integers(0, len(line)))] if draw(st.booleans()) else line


@batch_settings
@given(lines=batch_strategy(feed_lines()))
def test_line_splitting_matches_reference_model_at_any_truncation_point(spark, lines):
    line = F.col("line")
    split_df = spark.createDataFrame(zip(lines), "line string").select(
        line, parse_feed_line(line, "abc"), field_count(line), split_raw_fields(line)
    )
    for text, fields, count, raw_fields in split_df.collect():
        expected = models.split_line(text)
        assert list(fields) == (expected + [None] * 3)[:3]
        assert count == len(raw_fields) == len(expected)
        assert ",".join(raw_fields) == text


@batch_settings
@given(
    texts=batch_strategy(st.text(' ,"\\\r\n\t#é\U0001f600﻿', min_size=1, max_size=6))
)
def test_csv_export_round_trips_special_characters(spark, tmp_path_factory, texts):
    df = spark.createDataFrame(zip(texts, reversed(texts)), "a string, b string")
    exported_df = export_csv(df, str(tmp_path_factory.mktemp("export") / "csv"))
    assert sorted(exported_df.collect()) == sorted(df.collect())


@batch_settings
@given(
    rows=batch_strategy(
        st.tuples(st.none() | st.text(max_size=6), st.floats(allow_nan=False))
    )
)
def test_json_encoding_round_trips(spark, rows):
    df = spark.createDataFrame(rows, "text string, number double")
    decoded_df = df.select(parse_object(encode(F.struct("*")), df.schema))
    assert [row[0] for row in decoded_df.collect()] == rows


@batch_settings
@given(values=batch_strategy(st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES)).map(bytes)))
def test_invalid_utf8_bytes_are_replaced_per_unicode_standard(spark, values):
    decoded_df = spark.createDataFrame(zip(values), "value binary").select(
        decode_utf8("value")
    )
    assert [row[0] for row in decoded_df.collect()] == [
        models.decoded(value) for value in values
    ]


def test_invalid_utf8_keys_are_accepted_with_replacement_characters(spark):
    rows = [(b"\xff", b"\xe2_id"), (b"a", b"_i\x80d")]
    messages_df = spark.createDataFrame(rows, "key binary, value binary")
    assert filter_item_messages(messages_df).collect() == [("�", "�_id")]


def test_schemas_have_expected_field_counts():
    types = [field.dataType.typeName() for field in FEED_SCHEMA]
    assert [types.count(name) for name in ("string", "integer", "double")] == [
        32,
        13,
        6,
    ]
    assert (len(KEPT_FIELDS), len(DOCUMENT_SCHEMA)) == (45, 41)


def test_record_serializes_to_expected_message(spark):
    line = (
        '45, variable ,mug-1,"Mug, 12\\"",1,0,visible,Short,Long é,2024-03-01,2024-03-09,'
        "taxable,low,1,17,0,0,.8,10,n/a,3e0,1,Thanks,9.5,12,Kitchen > Cups,gift,bulky,a.jpg,"
        "2,30,mugs,a,b,c,d,Buy,"
        '4,Color,"Blue, Red",1,0,,,,,1,Guide,g.pdf,Extra,x.pdf'
    )
    message = to_item_messages(
        parse_records(spark.createDataFrame([(line,)], "line string"))
    ).first()
    assert message == (
        "45",
        '{"_id":"45","type":"variable","SKU":"mug-1","name":"Mug, 12\\"","isPublished":1,'
        '"IsFeatured":0,"VisibilityInCatalog":"visible","ShortDescription":"Short",'
        '"Description":"Long é",'
        '"DateSalePriceStarts":"2024-03-01","DateSalePriceEnds":"2024-03-09",'
        '"TaxStatus":"taxable","TaxClass":"low","InStock":1,"IsBackordersAllowed":0,'
        '"IsSoldIndividually":0,"isCustomerReviewsAllowed":1,'
        '"PurchaseNote":"Thanks","SalePrice":9.5,'
        '"RegularPrice":12.0,"Categories":"Kitchen > Cups","Tags":"gift","ShippingClass":"bulky",'
        '"Images":"a.jpg","DownloadLimit":2,"DownloadExpiryDays":"30","Parent":"mugs",'
        '"GroupedProducts":"a","wpcomIsMarkdown":1,"download1Name":"Guide","download1URL":"g.pdf",'
        '"download2Name":"Extra","download2URL":"x.pdf",'
        '"dimension":{"weightInLbs":0.8,"lengthInInch":10.0,"heightInInch":3.0},'
        '"options":{"attribute1":{"attribute1Name":"Color","attribute1Values":"Blue, Red",'
        '"attribute1visible":1,"attribute1global":0},"attribute2":{}}}',
    )


def test_json_fields_parse_independently_and_malformed_json_returns_null(spark):
    # The malformed inputs are synthetic.
    cases = {
        '{"s":"a","i":2,"unknown":1}': ("a", 2, None),
        '{"S":"a","i":"2","g":{"d":3}}': (None, None, (3.0,)),
        '{"s":[1, true],"i":2147483648,"g":{"d":"3"}}': ("[1,true]", None, (None,)),
        '\n {"g":[], "i":1.0, "s":""}': ("", None, None),
        '{"s":"a","g":{"d":tru},"i":2}': None,
        '{"s":"a","i":': None,
        '[{"s":"a"}]': None,
        "{'s':'a'}": None,
        "null": None,
        "": None,
        None: None,
    }
    schema = StructType.fromDDL("s string, i int, g struct<d:double>")
    text = F.col("text")
    df = spark.createDataFrame(zip(cases), "text string")
    for row in df.select(text, parse_object(text, schema), is_object(text)).collect():
        assert row[1:] == (cases[row.text], cases[row.text] is not None)


def test_list_parsing_trims_spaces_and_drops_empty_entries(spark):
    texts = [None, "", " , ", " a b ,,\tc , "]
    lists_df = spark.createDataFrame(zip(texts), "text string").select(
        F.to_json(entries("text"))
    )
    assert [json.loads(row[0]) for row in lists_df.collect()] == [
        [],
        [],
        [],
        ["a b", "\tc"],
    ]


CSV_SCHEMA = "k string, n string, q int, w double"


def test_read_csv_maps_columns_by_position_and_tolerates_malformed_lines(
    spark, tmp_path
):
    lines = [
        "Any,Old,Labels,Here",
        "",
        "1, aa ,3,.8",
        '2,"b, c",x,2',
        "3,short",
        "4,long,1,1,5,6",
    ]
    (tmp_path / "feed.csv").write_text("\n".join(lines))
    assert read_csv(spark, str(tmp_path), StructType.fromDDL(CSV_SCHEMA)).collect() == [
        ("1", "aa", 3, 0.8),
        ("2", "b, c", None, 2.0),
        ("3", "short", None, None),
        ("4", "long", 1, 1.0),
    ]


def test_read_csv_optionally_validates_header(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("n,k,q,w\na,1,2,3\n")
    with pytest.raises(Exception, match="header does not conform"):
        schema = StructType.fromDDL(CSV_SCHEMA)
        read_csv(spark, str(tmp_path), schema, enforceSchema=False).collect()
