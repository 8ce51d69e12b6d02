"""Tests for WARC round trips, third-party archives and corruption. All records are synthetic."""

from __future__ import annotations

import base64
import hashlib
import tracemalloc
from itertools import chain, repeat
from random import Random
from urllib.parse import unquote

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfstream.llm.jobs import ARCHIVED_PAGES_SQL, archive_pages
from shelfstream.llm.tables import read_corpus
from shelfstream.llm.warc import read_warc, write_warc
from shelfstream.llm.warc_format import (
    EMPTY_FRAME,
    FRAME_MAGIC,
    compress_archive,
    read_archive,
    serialize_record,
)
from tests.llm.odd_corpus import generate_prose
from tests.support import assert_same_rows, settings

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2024-03-01T12:00:00Z",
    "WARC-Target-URI": "https://example.org/",
}
VALID_RECORD = serialize_record(HEADERS, b"payload")
PAYLOADS = [generate_prose(seed).encode() for seed in range(60)]
RECORDS = [serialize_record(HEADERS, payload) for payload in PAYLOADS]
DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")


def read(data: bytes, max_record_bytes: int = 1 << 24) -> list:
    return list(read_archive([data], max_record_bytes))


def test_archived_pages_match_reference_sql(spark, corpus):
    assert_same_rows(
        archive_pages(spark, corpus.path), corpus.sql(ARCHIVED_PAGES_SQL).to_pylist()
    )


def test_payloads_and_urls_round_trip_across_multiple_archives(
    spark, odd_folder, tmp_path
):
    conflicting_cols = {
        name: F.lit("mine") for name in ("payload", "digest", "size", "response")
    }
    pages = read_corpus(spark, odd_folder.path, "pages").withColumns(conflicting_cols)
    write_warc(pages, f"{tmp_path}/archives", archive_bytes=4000)
    assert len(list(tmp_path.glob("archives/*.warc.zst"))) > 3

    records = read_warc(spark, str(tmp_path)).collect()
    payloads_by_id = {
        record.headers["warc-record-id"]: record.payload for record in records
    }
    actual = []
    for headers in (record.headers for record in records):
        response_id = headers.get("warc-refers-to", headers["warc-record-id"])
        actual.append(
            (unquote(headers["warc-target-uri"]), payloads_by_id[response_id].decode())
        )
    rows = odd_folder.rows("pages")
    assert sorted(actual) == sorted(
        (row["url"] or "about:blank", row["html"] or "") for row in rows
    )
    revisits = [
        record for record in records if record.headers["warc-type"] == "revisit"
    ]
    assert len(revisits) == 41 and not any(record.payload for record in revisits)


def test_standard_zstd_reader_decompresses_archive_with_embedded_dictionary():
    data = compress_archive(RECORDS)
    assert data.startswith(DICTIONARY_MAGIC)
    compressed_dict = data[8 : 8 + int.from_bytes(data[4:8], "little")]
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(compressed_dict))
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    reader = decompressor.stream_reader(data + EMPTY_FRAME, read_across_frames=True)
    assert reader.read() == b"".join(RECORDS)
    frames = [data[record.offset :][: record.frame_bytes] for record in read(data)]
    assert list(map(decompressor.decompress, frames)) == RECORDS


@pytest.mark.parametrize("with_dictionary", [True, False])
def test_reads_third_party_archives_with_optional_dictionary_and_no_content_size(
    with_dictionary,
):
    dictionary = (
        zstandard.train_dictionary(2048, RECORDS, k=64, d=8)
        if with_dictionary
        else None
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    data = b"\x57\x2a\x4d\x18\x02\0\0\0hi".join(map(compressor.compress, RECORDS))
    if with_dictionary:
        dict_bytes = dictionary.as_bytes()
        assert all(record.error for record in read(data))
        data = (
            DICTIONARY_MAGIC + len(dict_bytes).to_bytes(4, "little") + dict_bytes + data
        )
    assert [record.payload for record in read(data)] == PAYLOADS


@given(
    st.lists(
        st.binary()
        | st.sampled_from(
            [zstandard.compress(VALID_RECORD), bytes(300_000), VALID_RECORD]
        )
    )
)
def test_arbitrary_payloads_round_trip(payloads):
    data = compress_archive(
        [serialize_record(HEADERS, payload) for payload in payloads]
    )
    assert [record.payload for record in read(data)] == payloads


def test_accepts_folded_headers_mixed_case_names_and_base32_digests():
    digest = base64.b32encode(hashlib.sha1(b"payload").digest()).decode()
    extra_headers = {"warc-block-DIGEST": f"sha1:{digest}", "Note": "a\r\n\tb"}
    serialized = serialize_record(HEADERS | extra_headers, b"payload")
    (record,) = read(zstandard.compress(serialized.replace(b"WARC/1.1", b"WARC/1.0")))
    assert (record.error, record.headers["note"]) == (None, "a b")


@pytest.mark.parametrize(
    "broken, complaint",
    [
        (VALID_RECORD.replace(b"WARC/1.1", b"WARC/9"), "version"),
        (VALID_RECORD.replace(b"WARC-Date", b"Date"), "warc-date"),
        (VALID_RECORD.replace(b"<urn:example:1>", b"1"), "warc-record-id"),
        (VALID_RECORD.replace(b"WARC-Target-URI", b"URI"), "warc-target-uri"),
        (VALID_RECORD.replace(b"WARC-Type: ", b"WARC-Type "), "no field"),
        (VALID_RECORD.replace(b"Length: 7", b"Length: -7"), "content-length"),
        (VALID_RECORD.replace(b"Length: 7", b"Length: 6"), "Content-Length"),
        (VALID_RECORD.replace(b"Length: 7", b"Length: 8"), "Content-Length"),
        (VALID_RECORD + VALID_RECORD, "Content-Length"),
        (serialize_record({**HEADERS, "Content-Length": "7"}, b"payload"), "repeated"),
        (
            serialize_record({**HEADERS, "WARC-Payload-Digest": "sha256:00"}, b"x"),
            "does not match",
        ),
        (serialize_record(HEADERS, bytes(2000)), "more than 1000 bytes"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_invalid_record_and_reads_adjacent_records(broken, complaint):
    before, invalid, after = read(
        b"".join(map(zstandard.compress, [VALID_RECORD, broken, VALID_RECORD])), 1000
    )
    assert complaint in invalid.error and before.payload == after.payload == b"payload"


def test_corrupt_frame_byte_affects_only_that_record():
    data = compress_archive(RECORDS[:12])
    target = read(data)[5]
    for offset in range(target.offset, target.offset + target.frame_bytes):
        records = read(
            data[:offset] + bytes([data[offset] ^ 0xFF]) + data[offset + 1 :]
        )
        assert [r.payload for r in records if not r.error] == PAYLOADS[:5] + PAYLOADS[
            6:12
        ]
        assert (
            records[5].error and read(data[: offset or 1])[-1].offset <= target.offset
        )


def test_corrupt_record_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.zst").write_bytes(compress_archive(RECORDS)[:-1])
    (tmp_path / "empty.warc.zst").write_bytes(b"")
    with pytest.raises(Exception, match="cut.warc.zst at .* cut off"):
        read_warc(spark, str(tmp_path)).collect()
    errors = [
        record.error
        for record in read_warc(spark, str(tmp_path), strict=False).collect()
    ]
    assert errors == [None] * 59 + ["the frame is cut off"]


@given(st.integers(1, 300), st.integers(0, 5000), st.binary(max_size=9))
def test_corrupt_archive_parsing_is_independent_of_chunk_boundaries(
    chunk_size, offset, garbage
):
    archive = b"".join(map(zstandard.compress, RECORDS[:8]))
    data = archive[:offset] + garbage + archive[offset:]
    chunks = [
        data[start : start + chunk_size] for start in range(0, len(data), chunk_size)
    ]
    assert list(read_archive(chunks, 1 << 24)) == read(data)


def test_peak_memory_is_bounded_despite_large_archive_garbage_and_invalid_length():
    frame = zstandard.compress(serialize_record(HEADERS, Random(0).randbytes(50_000)))
    invalid_header = EMPTY_FRAME[:4] + b"\xff" * 4
    garbage = bytes(50_000)
    chunks = chain(
        repeat(frame, 500), [invalid_header], repeat(garbage, 500), repeat(frame, 500)
    )
    tracemalloc.start()
    try:
        error_flags = [bool(record.error) for record in read_archive(chunks, 1 << 20)]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert error_flags == [False] * 500 + [True] + [False] * 500
    assert peak < 2 << 20


def test_spark_streams_every_byte_of_a_file_in_order(spark, tmp_path):
    # Random bytes are incompressible, so the nested frame appears verbatim in the archive.
    noise = Random(0).randbytes(60_000)
    nested = serialize_record(
        HEADERS, noise[:30_000] + zstandard.compress(VALID_RECORD) + noise[30_000:]
    )
    assert zstandard.compress(VALID_RECORD) in zstandard.compress(nested)
    archives = {
        "dictionary": compress_archive(RECORDS) + EMPTY_FRAME,
        "nested": zstandard.compress(nested) * 3,
        "many": zstandard.compress(VALID_RECORD) * 50,
        "ends-in-magic": zstandard.compress(VALID_RECORD) + FRAME_MAGIC * 2,
        "ends-in-half": zstandard.compress(VALID_RECORD) + FRAME_MAGIC[:2],
    }
    for name, data in archives.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(data)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "16k",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    name = F.regexp_extract("archive", r"([^/]*)\.warc\.zst$", 1)
    with settings(spark, small_partition_conf):
        actual = (
            read_warc(spark, str(tmp_path), strict=False)
            .withColumn("archive", name)
            .collect()
        )
    for name, data in archives.items():
        assert [row[1:] for row in actual if row.archive == name] == read(data)
    assert [row.error for row in actual if row.archive == "nested"] == [None] * 3
