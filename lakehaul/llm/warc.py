"""Write WARC archives with deduplicated payloads, and read them with recovery from corruption."""

import base64
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, first, isnull, lit, sha2, struct

from lakehaul import storage
from lakehaul.defaults import MIB
from lakehaul.llm.frames import iter_block_slices, map_batches, materialize
from lakehaul.llm.warc_records import (
    Gap,
    Record,
    digest,
    format_record,
    recover_records,
)
from lakehaul.operators.joins import join_lookup_table
from lakehaul.sources.task_files import (
    list_folder,
    open_file,
    publish,
    resolve_task_path,
)

RESPONSE = "response"
REVISIT = "revisit"
GAP = "gap"
WARC_SUFFIXES = (".warc", ".warc.gz")
MAX_RECORD_BYTES = 256 * MIB

ENTRY_COLUMNS = {
    "path": "string",
    "start": "bigint",
    "end": "bigint",
    "record_type": "string",
    "problem": "string",
    "record_id": "string",
    "refers_to_id": "string",
    "page_id": "string",
    "url": "string",
    "date": "string",
    "payload_bytes": "bigint",
    "payload_digest": "string",
    "payload": "binary",
}

# Columns copied directly from WARC header fields. The page id is an extension field.
_COLUMN_TO_HEADER = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_id": "warc-refers-to",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_BATCH_BYTES = 8 * MIB


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    gzip_level: int | None = 3,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per distinct (``page_id``, ``url``, ``html``) to a new shared folder.

    Among pages with the same payload, the one with the lowest id is written as a response and the
    rest as revisit records that refer to it. Null ids sort last and ties are broken by URL.
    Null HTML becomes an empty payload, a missing URL becomes ``about:blank``, and whitespace
    and control characters in URLs are percent-encoded. Other columns are ignored.

    Each task publishes one complete file, so task retries do not create duplicates. Returns the
    ``path`` and number of ``records`` of each file. Empty input produces no archive files.

    Args:
        gzip_level: Compression level of each record's gzip member, or None for no compression.
        captured_at: Capture timestamp of the records. Defaults to the current time.
    """
    spark = pages.sparkSession
    if storage.exists(spark, folder):
        raise FileExistsError(folder)
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        sha2(payload, 256).alias("content"),
        struct(isnull("page_id").alias("lacks_id"), "page_id", "url").alias("page"),
        payload.alias("payload"),
    )
    # Partial aggregation deduplicates map-side, so a hot payload is shuffled only once per task.
    responses = hashed_pages.groupBy("content").agg(
        F.min("page").alias("page"), first("payload").alias("payload")
    )
    metadata = hashed_pages.selectExpr(
        "content", "page", "length(payload) AS size", "sha1(payload) AS sha1"
    )
    distinct_metadata = materialize(metadata.distinct(), "pages")
    originals = distinct_metadata.groupBy("content").agg(
        F.min("page").alias("original")
    )
    revisits = join_lookup_table(distinct_metadata, originals, ["content"]).filter(
        "page <> original"
    )

    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    write_partition = partial(
        _write_file, resolve_task_path(spark, folder), gzip_level, date
    )
    records = responses.unionByName(revisits, allowMissingColumns=True)
    written_files = materialize(
        map_batches(records, write_partition, "path string, records bigint"), "archives"
    )
    storage.touch(spark, f"{folder}/_SUCCESS")
    return written_files


def read_archives(
    spark: SparkSession,
    folder: str,
    *,
    payloads: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the valid records and corrupt byte ranges of all ``.warc`` and ``.warc.gz`` files under a folder.

    Each record's gzip member, version line, header, length and block digest are validated. After a
    failure, the reader scans for the next valid member or version line and reports the skipped
    bytes as a ``gap`` row with the reason in ``problem``. The ``start`` and ``end`` offsets of a
    file's rows therefore cover all of its bytes, and an empty file produces no rows.

    Each file is streamed by one task. See :data:`ENTRY_COLUMNS` for the schema. Payload sizes and
    digests are computed from the bytes read, so they are null for revisits until
    :func:`resolve_revisits` is applied.

    Args:
        payloads: Whether to return payloads in addition to their sizes and digests.
        max_record_bytes: Larger records or gzip members are reported as gaps instead of being loaded.
    """
    root_df = storage.create_single_row_df(
        spark, folder=resolve_task_path(spark, folder)
    )
    paths = materialize(map_batches(root_df, _list_archives, "path string"), "paths")
    partitioned_paths = paths.repartitionByRange(max(paths.count(), 1), "path")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in ENTRY_COLUMNS.items()
    )
    return map_batches(
        partitioned_paths, partial(_read_files, payloads, max_record_bytes), schema
    )


def get_quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the ``path``, ``start``, ``end`` and ``problem`` of each gap found by :func:`read_archives`."""
    return entries.filter("problem IS NOT NULL").select(
        "path", "start", "end", "problem"
    )


def resolve_revisits(entries: DataFrame) -> DataFrame:
    """Return the valid records, filling in each revisit's payload size and digest from its original.

    Adds ``refers_to``, the original record's page id. All three columns are null if the original is
    missing. ``entries`` is scanned twice, so materialize it first.
    """
    records = entries.filter("problem IS NULL")
    is_revisit = col("record_type") == REVISIT
    originals = (
        records.filter(~is_revisit)
        .groupBy(col("record_id").alias("refers_to_id"))
        .agg(
            expr(
                "min(struct(payload_bytes, payload_digest, page_id AS refers_to)) AS original"
            )
        )
        .select("refers_to_id", "original.*")
    )
    revisits = records.filter(is_revisit).drop("payload_bytes", "payload_digest")
    resolved = join_lookup_table(revisits, originals, ["refers_to_id"], "left")
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _write_file(
    folder: str, level: int | None, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    chunks = (
        batch[row_slice].to_pylist()
        for batch in batches
        for row_slice in iter_block_slices(batch["payload"])
    )
    rows = chain.from_iterable(chunks)
    if (first_row := next(rows, None)) is None:
        return
    path = f"{folder}/pages-{TaskContext.get().partitionId():06d}{WARC_SUFFIXES[level is not None]}"
    record_count = 0
    with publish(path) as stream:
        for row in chain([first_row], rows):
            stream.write(_format_page_record(row, date, level))
            record_count += 1
    yield {"path": [path], "records": [record_count]}


def _format_page_record(row: dict, date: str, level: int | None) -> bytes:
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _make_record_id(page, row["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_value(page["url"] or _PLACEHOLDER_URL),
        "WARC-Page-ID": (
            None if page["lacks_id"] else _escape_header_value(str(page["page_id"]))
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        headers["WARC-Payload-Digest"] = f"sha1:{digest(payload)}"
        return format_record(
            headers, _HTTP_HEADER.format(len(payload)).encode() + payload, level
        )
    headers |= {
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['sha1'])).decode()}",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, row["content"]),
        "WARC-Refers-To-Target-URI": _escape_header_value(
            original["url"] or _PLACEHOLDER_URL
        ),
        "WARC-Refers-To-Date": date,
    }
    return format_record(headers, _HTTP_HEADER.format(row["size"]).encode(), level)


def _make_record_id(page: dict, content_hash: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((page['page_id'], page['url'], content_hash))).urn}>"


def _escape_header_value(value: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), value)


def _list_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for folder in batch["folder"].to_pylist():
            names = [
                name
                for name, entry in list_folder(folder, recursive=True).items()
                if entry.is_file
            ]
            yield {
                "path": [
                    f"{folder}/{name}" for name in names if name.endswith(WARC_SUFFIXES)
                ]
            }


def _read_files(
    payloads: bool, max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(path, mapped=True) as file:
            for entry in recover_records(file, max_record_bytes):
                rows.append(_entry_to_row(path, entry, payloads))
                buffered_bytes += 1024 + len(rows[-1].get("payload") or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield _rows_to_columns(rows)
                    rows, buffered_bytes = [], 0
    yield _rows_to_columns(rows)


def _entry_to_row(path: str, entry: Record | Gap, include_payload: bool) -> dict:
    row = {"path": path, "start": entry.start, "end": entry.end}
    if isinstance(entry, Gap):
        return row | {"record_type": GAP, "problem": entry.problem}
    row |= {
        column: entry.headers.get(header)
        for column, header in _COLUMN_TO_HEADER.items()
    }
    if row["record_type"] == REVISIT:
        return row
    payload = entry.payload
    payload_metadata = {
        "payload_bytes": len(payload),
        "payload_digest": digest(payload),
    }
    return row | payload_metadata | {"payload": payload if include_payload else None}


def _rows_to_columns(rows: list[dict]) -> dict:
    return {column: [row.get(column) for row in rows] for column in ENTRY_COLUMNS}
