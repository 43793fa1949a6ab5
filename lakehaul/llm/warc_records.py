"""Serialize and parse WARC 1.1 records, and recover valid records from corrupt files."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_LINE_REGEX = re.compile(rb"WARC/1\.[01]\r\n")
_CANDIDATE_START_REGEX = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE_REGEX.pattern
)
_BLANK_LINE = b"\r\n\r\n"
_READ_BUFFER_BYTES = 1 << 13
_MAX_HEADER_BYTES = 1 << 22


class Record(NamedTuple):
    """A valid record, with lowercased header names and the file offsets of the record or its gzip member."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class Gap(NamedTuple):
    """A byte range containing no valid record, with its first validation error."""

    start: int
    end: int
    problem: str


class _CorruptRecordError(Exception):
    """Raised when a gzip member or record fails validation."""


def digest(data: bytes) -> str:
    """Return the base32-encoded SHA-1 of ``data``, as used after ``sha1:`` in WARC headers."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(
    headers: Mapping[str, str | None], block: bytes, level: int | None
) -> bytes:
    """Serialize a record with its length and block digest, as a gzip member unless ``level`` is None."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *[f"{name}: {value}" for name, value in fields.items() if value is not None],
    ]
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    if level is None:
        return record
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def recover_records(
    file: pa.NativeFile, max_record_bytes: int
) -> Iterator[Record | Gap]:
    """Yield the valid records and the gaps between them, which together cover every byte of the file.

    After a validation failure, try each subsequent gzip signature or version line until one parses.
    """
    position, gap = 0, None
    while position < file.size():
        try:
            records = _read_records_at(file, position, max_record_bytes)
        except _CorruptRecordError as error:
            next_start = _find_next_candidate_start(file, position + 1)
            gap, position = (gap or Gap(position, next_start, str(error)))._replace(
                end=next_start
            ), next_start
            continue
        if gap:
            yield gap
        yield from records
        position, gap = records[-1].end, None
    if gap:
        yield gap


def _read_range(file: pa.NativeFile, position: int, num_bytes: int) -> bytes:
    return file.read_at(min(num_bytes, file.size() - position), position)


def _find_next_candidate_start(file: pa.NativeFile, position: int) -> int:
    overlap = len("WARC/1.1\r\n")
    for start in range(position, file.size(), _READ_BUFFER_BYTES):
        if match := _CANDIDATE_START_REGEX.search(
            _read_range(file, start, _READ_BUFFER_BYTES + overlap)
        ):
            return start + match.start()
    return file.size()


def _read_records_at(file: pa.NativeFile, start: int, max_bytes: int) -> list[Record]:
    if _read_range(file, start, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        return [_parse_record(file, start, max_bytes)]
    content, end = _decompress_member(file, start, max_bytes)
    member_reader = pa.BufferReader(content)
    records = [_parse_record(member_reader, 0, max_bytes)]
    while records[-1].end < len(content):
        records.append(_parse_record(member_reader, records[-1].end, max_bytes))
    return [record._replace(start=start, end=end) for record in records]


def _decompress_member(
    file: pa.NativeFile, position: int, max_bytes: int
) -> tuple[bytes, int]:
    """Return the CRC-verified content and end offset of the gzip member at ``position``."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    size = 0
    while not decompressor.eof:
        if not (data := _read_range(file, position, _READ_BUFFER_BYTES)):
            raise _CorruptRecordError("truncated gzip member")
        try:
            chunks.append(decompressor.decompress(data))
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        position = position + len(data)
        size = size + len(chunks[-1])
        if size > max_bytes:
            raise _CorruptRecordError("record too large")
    return b"".join(chunks), position - len(decompressor.unused_data)


def _parse_record(file: pa.NativeFile, start: int, max_bytes: int) -> Record:
    headers, block_start = _parse_header(file, start)
    if (
        not re.fullmatch("[0-9]{1,18}", headers.get("content-length", ""))
        or "warc-type" not in headers
    ):
        raise _CorruptRecordError("missing type or length")
    length = int(headers["content-length"])
    end = block_start + length + len(_BLANK_LINE)
    if end > file.size():
        raise _CorruptRecordError("truncated record")
    if _read_range(file, block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong length")
    if length > max_bytes:
        raise _CorruptRecordError("record too large")
    block = _read_range(file, block_start, length)
    if not _has_digest(block, headers.get("warc-block-digest", "")):
        raise _CorruptRecordError("wrong digest")
    return Record(start, end, headers, block)


def _parse_header(file: pa.NativeFile, start: int) -> tuple[dict[str, str], int]:
    """Parse the header at ``start`` and return its fields and the offset of the content block."""
    buffer = _read_range(file, start, _READ_BUFFER_BYTES)
    if not _VERSION_LINE_REGEX.match(buffer):
        raise _CorruptRecordError("no version line")
    while (length := buffer.find(_BLANK_LINE)) < 0:
        if len(buffer) >= min(_MAX_HEADER_BYTES, file.size() - start):
            raise _CorruptRecordError("unfinished header")
        buffer = _read_range(file, start, 2 * len(buffer))
    headers = {}
    unfolded = re.sub("\r\n[ \t]+", " ", buffer[:length].decode(errors="replace"))
    for line in unfolded.split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        # A second WARC-Type means this header was truncated and runs into the next record.
        if not colon or (name.lower() == "warc-type" and "warc-type" in headers):
            raise _CorruptRecordError("malformed header")
        headers[name.lower()] = value.strip(" \t")
    return headers, start + length + len(_BLANK_LINE)


def _has_digest(block: bytes, expected_digest: str) -> bool:
    """Check the block against a base32 or hex digest. A missing digest or unknown algorithm passes."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    actual = hashlib.new(algorithm, block).digest()
    return value.rstrip("=") in (
        base64.b32encode(actual).decode().lower().rstrip("="),
        actual.hex(),
    )
