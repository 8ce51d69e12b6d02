"""Read and write Zstandard-compressed WARC archives.

Spark lists, reads and commits the files, so any file system it supports works and task retries
leave no partial output. Archives are streamed frame by frame, so they can be of any size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfstream.llm import warc_format
from shelfstream.llm.expressions import empty_if_null, encode_utf8
from shelfstream.llm.tasks import batch_by_size, add_library_to_worker_path, values
from shelfstream.operators.skew import summary_join
from shelfstream.sources.files import Folder

SUFFIX = ".warc.zst"
PAGE_ID_HEADER = "Page-ID"

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_BATCH_BYTES, _HEADER_BYTES = 4 << 20, 1024
_RENAMING_THREADS = 32

# Spark's binary source loads entire files, but its text source streams raw bytes split on any
# separator. Hadoop's passthrough codec prevents it from decompressing or splitting the file.
_FRAME_SPLIT_OPTIONS = {
    "lineSep": warc_format.FRAME_MAGIC.decode("latin-1"),
    "encoding": "ISO-8859-1",
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".zst",
    # The same setting under the key used by the shaded Hadoop client bundled with Spark.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".zst",
}

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def read_warc(
    spark: SparkSession, path: str, strict: bool = True, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Recursively read ``.warc.zst`` files of any size from ``path``, one row per record.

    Each row contains the ``archive`` path, the frame's ``offset`` and ``frame_bytes``, ``headers``
    with lowercase names, ``http_head`` if the block is an HTTP message, and the ``payload``.
    The frame checksum, version, mandatory headers, Content-Length and digests are validated.
    A corrupt record, or one larger than ``max_record_bytes``, fails the job. If ``strict`` is
    false, it instead produces a row with an ``error`` and reading resumes at the next frame.
    Empty files and directories produce no records.
    """
    add_library_to_worker_path(spark)
    reader = spark.read.options(**_FRAME_SPLIT_OPTIONS)
    fragments = reader.text(
        path, pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    ).select(
        "_metadata.file_path", "_metadata.file_size", F.col("value").cast("binary")
    )
    read_partition = partial(_read_archives, strict, max_record_bytes)
    return fragments.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 64 << 20,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per ``page_id, url, html`` row to archives in the new directory ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated. The first page by id
    (nulls last), then URL, is written as a ``response``. The others become ``revisit`` records that
    reference it and store no payload. Duplicate rows produce duplicate records. Archives roll over
    once they reach ``archive_bytes`` before compression; larger pages are written in full.

    Null html is treated as empty, a null or empty URL becomes ``about:blank``, and a null id omits
    the ``Page-ID`` header. Invalid URI characters are percent-encoded. Other columns are ignored.
    """
    spark = pages.sparkSession
    add_library_to_worker_path(spark)
    timestamp = (captured_at or datetime.now()).astimezone(timezone.utc)
    build = partial(
        _build_archives, timestamp.strftime("%Y-%m-%dT%H:%M:%SZ"), archive_bytes
    )
    archives = _plan_records(pages, min_revisit_bytes).mapInArrow(
        build, "archive binary"
    )
    # Spark has no binary sink, but its text sink writes bytes unchanged. Each row becomes a file,
    # and the required line separator is an empty frame that every Zstandard reader skips.
    archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(path, compression="none", lineSep=warc_format.EMPTY_FRAME.decode("ascii"))
    folder = Folder(spark, path)
    stems = [
        name.removesuffix(".txt") for name in folder.names() if name.endswith(".txt")
    ]
    with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
        list(pool.map(lambda stem: folder.rename(f"{stem}.txt", stem + SUFFIX), stems))


def header(name: str) -> Column:
    """Return a header value from :func:`read_warc` output, or null if it is missing."""
    return F.try_element_at("headers", F.lit(name.lower()))


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Compute each page's record fields, including the original response's id for revisits."""
    records = pages.select(
        "page_id", "url", encode_utf8("html").alias("payload")
    ).withColumns({"size": F.octet_length("payload"), "digest": F.sha2("payload", 256)})
    records = records.withColumn(
        "record_id", _record_id(F.struct("page_id", "url", "digest"))
    )
    precedence = F.struct(
        F.col("page_id").isNull(), "page_id", empty_if_null("url"), "record_id"
    )
    responses = (
        records.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(precedence)["record_id"].alias("response"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    refers_to = F.nullif("response", "record_id")
    return summary_join(records, responses, ["digest"], "left").select(
        F.col("page_id").cast("string"),
        *["url", "size", "digest", "record_id"],
        refers_to.alias("refers_to"),
        F.when(refers_to.isNull(), F.col("payload")).alias("payload"),
    )


def _record_id(record_key: Column) -> Column:
    """Generate a name-based UUID so a record can be referenced before it is written."""
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(
        F.md5(F.to_json(record_key)), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_archives(
    date: str, archive_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in values(batch.to_struct_array()))
    for records in batch_by_size(
        (_build_page_record(date, page) for page in pages), len, archive_bytes
    ):
        yield pa.record_batch({"archive": [warc_format.compress_archive(records)]})


def _build_page_record(date: str, page: dict) -> bytes:
    headers = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers_to"]:
        headers |= {
            "WARC-Refers-To": page["refers_to"],
            "WARC-Profile": _REVISIT_PROFILE,
        }
    if page["page_id"] is not None:
        headers[PAGE_ID_HEADER] = quote(page["page_id"])
    block = _HTTP_HEAD.format(page["size"]).encode() + (page["payload"] or b"")
    return warc_format.serialize_record(headers, block)


def _read_archives(
    strict: bool, max_record_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[dict]:
        fragments = (
            fragment
            for batch in batches
            for fragment in zip(*map(values, batch.columns))
        )
        for (path, file_size), file_fragments in groupby(fragments, itemgetter(0, 1)):
            chunks = _restore_separators(map(itemgetter(2), file_fragments), file_size)
            for record in warc_format.read_archive(chunks, max_record_bytes):
                if strict and record.error:
                    raise warc_format.ArchiveError(
                        f"{path} at {record.offset}: {record.error}"
                    )
                yield {"archive": path, **record._asdict()}

    def estimate_row_size(row: dict) -> int:
        return _HEADER_BYTES + len(row["payload"] or b"")

    for rows in batch_by_size(iter_rows(), estimate_row_size, _BATCH_BYTES):
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _restore_separators(fragments: Iterable[bytes], file_size: int) -> Iterator[bytes]:
    """Yield a file's original bytes, restoring the separator after each fragment except at EOF."""
    remaining = file_size
    for fragment in fragments:
        chunk = (fragment + warc_format.FRAME_MAGIC)[:remaining]
        remaining -= len(chunk)
        yield chunk
