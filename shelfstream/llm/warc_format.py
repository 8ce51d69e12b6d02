"""Serialize and parse Zstandard-compressed WARC files (WARC 1.1 and the IIPC's Zstandard annex).

A file may start with a skippable frame containing an optionally compressed dictionary. Each record
is stored in one standard frame. Other skippable frames contain no records and are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import zstandard

FRAME_MAGIC = zstandard.FRAME_HEADER
"""The four-byte magic number that starts every standard frame. It can also occur within a frame."""

EMPTY_FRAME = b"\x50\x2a\x4d\x18" + bytes(4)
"""An empty skippable frame."""

_DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
_SKIPPABLE_MAGIC = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")
_SKIPPABLE_HEADER_BYTES = 8
_MAX_FRAME_HEADER_BYTES = 18
_BLOCK_HEADER_BYTES, _CHECKSUM_BYTES = 3, 4
_RUN_LENGTH_BLOCK = 1

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_BLANK_LINE = b"\r\n\r\n"
_FIELD = re.compile(r"([-!#$%&'*+.^_`|~0-9A-Za-z]+):([^\r\n]*)")
_MANDATORY_FIELDS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<[^\s<>]+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,19}"),
}
_TYPES_WITH_TARGET = {
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class Record(NamedTuple):
    """An archive frame with either its parsed record or an error message."""

    offset: int
    frame_bytes: int
    headers: dict[str, str] | None = None
    http_head: str | None = None
    payload: bytes | None = None
    error: str | None = None


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize headers and a content block as a WARC record, adding Content-Length."""
    fields = [f"{name}: {value}" for name, value in headers.items()]
    header_text = "\r\n".join([_VERSIONS[-1], *fields, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def compress_archive(
    records: Sequence[bytes], level: int = 3, dictionary_bytes: int = 65536
) -> bytes:
    """Compress records into an archive, using a dictionary if there are enough to train one.

    The dictionary is trained on the prefixes of at most 512 evenly spaced records.
    """
    samples = [record[:8192] for record in records[:: len(records) // 512 + 1]]
    try:
        dictionary = zstandard.train_dictionary(
            dictionary_bytes, samples, k=256, d=8, level=level
        )
    except zstandard.ZstdError:
        dictionary, dict_frame = None, b""
    else:
        plain_compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        compressed_dict = plain_compressor.compress(dictionary.as_bytes())
        dict_frame = (
            _DICTIONARY_MAGIC
            + len(compressed_dict).to_bytes(4, "little")
            + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )
    return b"".join([dict_frame, *map(compressor.compress, records)])


def read_archive(chunks: Iterable[bytes], max_record_bytes: int) -> Iterator[Record]:
    """Yield an archive's records from ``chunks``, which may be split at arbitrary byte offsets.

    One frame is buffered at a time. After an error, reading resumes at the next frame.
    """
    decompressor = zstandard.ZstdDecompressor()
    buffer = _LookaheadBuffer(chunks)
    while buffer.has(1):
        start = buffer.offset
        try:
            frame = buffer.peek(0, _frame_length(buffer, max_record_bytes))
            if start == 0 and frame.startswith(_DICTIONARY_MAGIC):
                decompressor = _make_dictionary_decompressor(
                    frame[_SKIPPABLE_HEADER_BYTES:], max_record_bytes
                )
            elif not _SKIPPABLE_MAGIC.match(frame):
                raw_record = _decompress(decompressor, frame, max_record_bytes)
                yield Record(start, len(frame), *_parse_record(raw_record))
            buffer.skip(len(frame))
        except (ArchiveError, zstandard.ZstdError) as error:
            # Length fields in a corrupt frame are unreliable, so scan for the next magic number.
            buffer.skip(1)
            buffer.skip_to(FRAME_MAGIC)
            yield Record(start, buffer.offset - start, error=str(error))


class _LookaheadBuffer:
    """A buffer of an archive's bytes from ``offset`` onward that fetches chunks on demand."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = iter(chunks)
        self._held = bytearray()
        self.offset = 0

    def has(self, size: int) -> bool:
        """Return whether at least ``size`` bytes remain, filling the buffer as needed."""
        while (
            len(self._held) < size and (chunk := next(self._chunks, None)) is not None
        ):
            self._held += chunk
        return len(self._held) >= size

    def peek(self, start: int, size: int) -> bytes:
        """Return up to ``size`` bytes at relative offset ``start`` without consuming them."""
        self.has(start + size)
        return bytes(self._held[start : start + size])

    def skip(self, size: int) -> None:
        """Consume ``size`` bytes that are already buffered."""
        del self._held[:size]
        self.offset += size

    def skip_to(self, marker: bytes) -> None:
        """Advance to the next ``marker``, or to EOF if there is none."""
        while marker not in self._held:
            self.skip(max(len(self._held) - len(marker), 0))
            if not self.has(len(self._held) + 1):
                self.skip(len(self._held))
                return
        self.skip(self._held.index(marker))


def _frame_length(buffer: _LookaheadBuffer, limit: int) -> int:
    """Compute the length of the next frame from its block sizes."""
    header = buffer.peek(0, _MAX_FRAME_HEADER_BYTES)
    if _SKIPPABLE_MAGIC.match(header):
        end = _SKIPPABLE_HEADER_BYTES + int.from_bytes(
            header[4:_SKIPPABLE_HEADER_BYTES], "little"
        )
    elif header.startswith(FRAME_MAGIC):
        end = zstandard.frame_header_size(header)
        is_last = False
        while not is_last and end <= limit and buffer.has(end):
            block_header = int.from_bytes(
                buffer.peek(end, _BLOCK_HEADER_BYTES), "little"
            )
            is_last = block_header & 1
            block_type = block_header >> 1 & 3
            size = block_header >> 3
            end += _BLOCK_HEADER_BYTES + (
                1 if block_type == _RUN_LENGTH_BLOCK else size
            )
        end += _CHECKSUM_BYTES * zstandard.get_frame_parameters(header).has_checksum
    else:
        raise ArchiveError("no Zstandard frame starts here")
    if end > limit:
        raise ArchiveError(f"the frame takes more than {limit} bytes")
    if not buffer.has(end):
        raise ArchiveError("the frame is cut off")
    return end


def _make_dictionary_decompressor(
    content: bytes, limit: int
) -> zstandard.ZstdDecompressor:
    if content.startswith(zstandard.FRAME_HEADER):
        content = _decompress(zstandard.ZstdDecompressor(), content, limit)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, limit: int
) -> bytes:
    if zstandard.frame_content_size(frame) > limit:
        raise ArchiveError(f"the frame holds more than {limit} bytes")
    return decompressor.decompress(frame, max_output_size=limit)


def _parse_record(raw_record: bytes) -> tuple[dict[str, str], str | None, bytes]:
    raw_headers, _, rest = raw_record.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers.decode(errors="replace"))
    length = int(headers["content-length"])
    block, trailer = rest[:length], rest[length:]
    if trailer != _BLANK_LINE:
        raise ArchiveError("the record does not end where Content-Length says")
    _check_digest(headers, "warc-block-digest", block)

    http_head, payload = None, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_lines, _, payload = block.partition(_BLANK_LINE)
        http_head = http_lines.decode("latin-1")
    # The payload digest of a revisit or segmented record covers bytes stored in other records.
    if headers["warc-type"] != "revisit" and "warc-segment-number" not in headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, http_head, payload


def _parse_headers(header_text: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header_text).split("\r\n")
    if version not in _VERSIONS:
        raise ArchiveError("the record does not start with a known WARC version")
    headers: dict[str, str] = {}
    for line in lines:
        if not (field := _FIELD.fullmatch(line)):
            raise ArchiveError("a header line is no field")
        name = field[1].lower()
        value = field[2].strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name, pattern in _MANDATORY_FIELDS.items():
        if not pattern.fullmatch(headers.get(name, "")):
            raise ArchiveError(f"{name} is missing, repeated or malformed")
    if headers["warc-type"] in _TYPES_WITH_TARGET and not headers.get(
        "warc-target-uri"
    ):
        raise ArchiveError("warc-target-uri is missing")
    return headers


def _check_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    """Verify a hex or Base32 digest if the header is present and its algorithm is supported."""
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != _base32(digest):
            raise ArchiveError(f"{name} does not match")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().rstrip("=").lower()
