"""Parse JSON checkpoint documents, one per session, into session and ledger rows.

Input rows have ``file_name`` and ``body``. A document is valid if its name ends in ``.json`` and its
body is a single JSON object with string fields ``session_id``, ``bucket`` and ``prefix`` and a
numeric ``created_at``. The optional ``files`` field maps object keys to entries. Each entry requires
string fields ``local_path`` and ``s3_key`` and an integer ``size``, and may only contain
:data:`ENTRY_FIELDS`. One invalid entry invalidates the whole document, but an invalid document never
fails a job.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    forall,
    json_object_keys,
    left,
    length,
    map_keys,
    map_values,
    when,
)

from lakehaul.functions.chunks import chunks_or_empty, chunk_list_bytes, has_upload_id
from lakehaul.functions.formatting import format_timestamp
from lakehaul.functions.strict_json import (
    json_boolean,
    json_integer,
    json_number,
    json_string,
    with_json_object,
)
from lakehaul.operators.ledger import aggregate_progress
from lakehaul.schemas import CHUNKS

CHECKPOINT_SUFFIX = ".json"

# Checkpoint schema: the fields of a document, a file entry and a completed part.
DOCUMENT_FIELDS = {
    "session_id": "variant",
    "bucket": "variant",
    "prefix": "variant",
    "created_at": "variant",
    "files": "map<string, map<string, variant>>",
}
ENTRY_FIELDS = ("local_path", "s3_key", "size", "upload_id", "completed_parts", "done")
PART_FIELDS = "PartNumber int, ETag string, Size bigint"

SESSION_COLUMNS = ["file_name", "session_id", "bucket_name", "key_prefix", "created_at"]
CLAIM_COLUMNS = [
    "file_name",
    "session_id",
    "bucket_name",
    "s3_key",
    "upload_id",
    "done",
]


def parse_checkpoint_entries(documents: DataFrame) -> DataFrame:
    """Explode each valid document into one ledger row per entry, with the :data:`SESSION_COLUMNS`.

    ``object_key`` is the entry's key in the ``files`` map, and ``s3_key`` is the field in the entry.
    A document without entries produces one row with null ledger columns, to preserve its session.
    """
    entry = col("entry")
    chunks = (
        entry["completed_parts"].try_cast(f"array<struct<{PART_FIELDS}>>").cast(CHUNKS)
    )
    has_entry = entry.isNotNull()
    return (
        _parse_documents(documents)
        .filter("is_valid")
        .select(*SESSION_COLUMNS, explode_outer("entries").alias("object_key", "entry"))
        .select(
            *SESSION_COLUMNS,
            "object_key",
            entry["s3_key"].try_cast("string").alias("s3_key"),
            entry["local_path"].try_cast("string").alias("local_path"),
            entry["size"].try_cast("bigint").alias("size_bytes"),
            json_string(entry["upload_id"]).alias("upload_id"),
            when(has_entry, chunks_or_empty(chunks)).alias("chunks"),
            when(has_entry, json_boolean(entry["done"]).eqNullSafe(True)).alias("done"),
        )
    )


def find_corrupt_sessions(documents: DataFrame) -> DataFrame:
    """Return the ``session_id`` of each corrupt checkpoint, derived from its file name."""
    stem = left("file_name", length("file_name") - len(CHECKPOINT_SUFFIX))
    return (
        _parse_documents(documents)
        .filter("NOT is_valid")
        .select(stem.alias("session_id"))
    )


def summarize_checkpoints(entries: DataFrame) -> DataFrame:
    """Summarize session progress per document from the output of :func:`parse_checkpoint_entries`."""
    totals = aggregate_progress(
        entries, "file_name", "session_id", "bucket_name", "created_at"
    )
    return (
        totals.withColumn("created_at", format_timestamp("created_at", "minute"))
        .withColumnRenamed("created_at", "created")
        .drop("open_files")
    )


def get_claimed_uploads(entries: DataFrame) -> DataFrame:
    """Return the multipart uploads of unfinished entries, using ``s3_key`` as the object key."""
    return entries.filter(_is_open()).selectExpr(
        "file_name", "upload_id", "bucket_name", "s3_key AS object_key"
    )


def build_cleanup_report(entries: DataFrame, uploads: DataFrame) -> DataFrame:
    """Report open files, aborted uploads and freed bytes per document, matched on ``aborted_by``."""
    sessions = entries.groupBy("file_name", "session_id").agg(
        count_if(_is_open()).alias("open_files")
    )
    abort_totals = uploads.groupBy(col("aborted_by").alias("file_name")).agg(
        count("*").alias("aborted"),
        F.sum(chunk_list_bytes("chunks")).alias("freed_bytes"),
    )
    return sessions.join(abort_totals, "file_name", "left").fillna(0)


def _parse_documents(documents: DataFrame) -> DataFrame:
    json_documents = documents.filter(col("file_name").endswith(CHECKPOINT_SUFFIX))
    document = col("document")
    entries = col("document.files")
    header = {
        "session_id": json_string(document["session_id"]),
        "bucket_name": json_string(document["bucket"]),
        "key_prefix": json_string(document["prefix"]),
        "created_at": json_number(document["created_at"]).try_cast("timestamp"),
    }
    has_valid_header = reduce(and_, [value.isNotNull() for value in header.values()])
    # A missing "files" key and "files": null both parse as null, but only the former is valid.
    is_files_key_missing = ~array_contains(json_object_keys("body"), "files")
    has_valid_files = coalesce(
        forall(map_values(entries), _is_valid_entry), is_files_key_missing
    )
    return with_json_object(
        json_documents, "body", DOCUMENT_FIELDS, "document"
    ).withColumns(
        {**header, "entries": entries, "is_valid": has_valid_header & has_valid_files}
    )


def _is_valid_entry(entry: Column) -> Column:
    return (
        json_string(entry["local_path"]).isNotNull()
        & json_string(entry["s3_key"]).isNotNull()
        & json_integer(entry["size"]).isNotNull()
        & forall(map_keys(entry), lambda key: key.isin(*ENTRY_FIELDS))
    )


def _is_open() -> Column:
    return ~col("done") & has_upload_id()
