"""Multipart upload operators: routing, byte ranges, and reconciling the ledger with the object store.

File rows have ``size_bytes`` and the chunk size, ``chunk_bytes``. ``uploads`` are the store's
incomplete multipart uploads; see ``schemas.OPEN_UPLOADS``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_max,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    every,
    explode,
    expr,
    inline,
    inline_outer,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from lakehaul.functions.chunks import (
    chunk_count,
    chunk_length,
    chunks_or_empty,
    chunk_list_bytes,
    chunk_list_length,
    chunk_offset,
    has_upload_id,
)
from lakehaul.functions.costs import storage_cost
from lakehaul.operators.joins import join_lookup_table

UPLOAD_KEY_COLUMNS = ["upload_id", "bucket_name", "object_key"]


def route_transfers(files: DataFrame) -> DataFrame:
    """Add ``route`` and ``chunk_count``.

    A file is ``multipart`` if its size is at least ``chunk_bytes`` or it already has an open upload.
    All other files are uploaded in a ``single`` request and have no chunks.
    """
    is_multipart = col("size_bytes") >= col("chunk_bytes")
    if "upload_id" in files.columns:
        is_multipart |= has_upload_id()
    return files.withColumns(
        {
            "route": when(is_multipart, "multipart").otherwise("single"),
            "chunk_count": when(
                is_multipart, chunk_count("size_bytes", "chunk_bytes")
            ).otherwise(0),
        }
    )


def plan_chunks(files: DataFrame) -> DataFrame:
    """Explode each multipart file into one row per ``chunk_no``, with byte ranges covering it exactly."""
    multipart_files = route_transfers(files).filter("route = 'multipart'")
    return with_ranges(
        multipart_files.withColumn("chunk_no", explode(_expected_chunk_numbers()))
    )


def missing_chunks(files: DataFrame) -> DataFrame:
    """Return the byte range of each planned chunk that is missing from a file's ``chunks``.

    ``is_gap`` is true if a higher-numbered chunk is already stored.
    """
    return (
        files.withColumn("last_stored", array_max("chunks.chunk_no"))
        .withColumn("chunk_no", explode(missing_chunk_numbers()))
        .transform(with_ranges)
        .withColumn("is_gap", expr("coalesce(chunk_no < last_stored, false)"))
        .drop("chunks", "last_stored")
    )


def missing_chunk_numbers() -> Column:
    """Return the planned chunk numbers that are missing from a file's ``chunks``."""
    return array_except(
        _expected_chunk_numbers(), chunks_or_empty("chunks")["chunk_no"]
    )


def with_ranges(chunks: DataFrame) -> DataFrame:
    """Add the ``offset_bytes`` and ``length_bytes`` of each ``chunk_no``."""
    return chunks.withColumns(
        {
            "offset_bytes": chunk_offset("chunk_no", "chunk_bytes"),
            "length_bytes": chunk_length("chunk_no", "size_bytes", "chunk_bytes"),
        }
    )


def reconcile_chunks(open_files: DataFrame, uploads: DataFrame) -> DataFrame:
    """Replace each open file's ledger chunk list with the store's, and count the differences.

    ``action`` is ``resume`` if the store still has the upload, even without chunks. Otherwise it
    is ``restart`` and the upload id is cleared.
    """
    store_uploads = uploads.select(*UPLOAD_KEY_COLUMNS, col("chunks").alias("held"))
    upload_exists = col("held").isNotNull()
    ledger_chunks = chunks_or_empty("chunks")
    store_chunks = chunks_or_empty("held")

    def to_chunk_ids(chunks: Column) -> Column:
        return transform(
            chunks, lambda chunk: _chunk_identifier(chunk["chunk_no"], chunk["etag"])
        )

    common_count = chunk_list_length(
        array_intersect(ledger_chunks["chunk_no"], store_chunks["chunk_no"])
    )
    unchanged_count = chunk_list_length(
        array_intersect(to_chunk_ids(ledger_chunks), to_chunk_ids(store_chunks))
    )
    reconciled_columns = {
        "action": when(upload_exists, "resume").otherwise("restart"),
        "upload_id": when(upload_exists, col("upload_id")),
        "chunks": store_chunks,
        "ledger_chunks": chunk_list_length(ledger_chunks),
        "store_chunks": chunk_list_length(store_chunks),
        "gained_chunks": chunk_list_length(store_chunks) - common_count,
        "lost_chunks": chunk_list_length(ledger_chunks) - common_count,
        "changed_chunks": common_count - unchanged_count,
        "store_bytes": chunk_list_bytes(store_chunks),
    }
    return (
        join_lookup_table(open_files, store_uploads, UPLOAD_KEY_COLUMNS, "left")
        .withColumns(reconciled_columns)
        .drop("held")
    )


def completion_manifest(uploads: DataFrame, results: DataFrame) -> DataFrame:
    """Merge stored and newly uploaded chunks into the ordered list needed to complete each upload.

    For each chunk number, the latest result takes precedence over earlier results and the stored
    chunk. Chunks are deduplicated by number before they are collected, so each list is bounded by
    the upload's chunk count.
    """
    key_columns = ["upload_id", "object_key"]
    stored_chunks = uploads.select(*key_columns, inline_outer("chunks"))
    uploaded_chunks = join_lookup_table(
        results.filter(has_upload_id()),
        uploads.select(*key_columns),
        key_columns,
        "left_semi",
    ).select(*key_columns, "ended_at", "result_id", inline("chunks"))
    latest_chunks = (
        stored_chunks.unionByName(uploaded_chunks, allowMissingColumns=True)
        .groupBy(*key_columns, "chunk_no")
        .agg(
            max_by("etag", struct("ended_at", "result_id")).alias("etag"),
            every(col("result_id").isNotNull()).alias("is_new"),
        )
    )
    chunk_struct = struct(
        "chunk_no", _chunk_identifier("chunk_no", "etag").alias("receipt")
    )
    sorted_chunks = sort_array(
        collect_list(when(col("chunk_no").isNotNull(), chunk_struct))
    )
    return latest_chunks.groupBy(*key_columns).agg(
        count("chunk_no").alias("chunk_count"),
        count_if("is_new").alias("new_chunks"),
        array_join(sorted_chunks["receipt"], ",").alias("chunk_list"),
        F.max("chunk_no").eqNullSafe(count("chunk_no")).alias("is_contiguous"),
    )


def orphan_uploads(uploads: DataFrame, claims: DataFrame) -> DataFrame:
    """Return uploads that match no open file on id, bucket and key, with their monthly storage cost."""
    orphans = uploads.join(
        claims.select(*UPLOAD_KEY_COLUMNS).distinct(), UPLOAD_KEY_COLUMNS, "left_anti"
    )
    return orphans.select(
        *UPLOAD_KEY_COLUMNS,
        "initiated_at",
        chunk_list_length("chunks").alias("chunk_count"),
        chunk_list_bytes("chunks").alias("stored_bytes"),
    ).withColumn("monthly_cost", storage_cost("stored_bytes"))


def mark_aborted_uploads(
    uploads: DataFrame, claims: DataFrame, owner_column: str
) -> DataFrame:
    """Add ``aborted_by``: the minimum ``owner_column`` of an upload's claims, or null if not aborted."""
    upload_owners = claims.groupBy(*UPLOAD_KEY_COLUMNS).agg(
        F.min(owner_column).alias("aborted_by")
    )
    return uploads.join(upload_owners, UPLOAD_KEY_COLUMNS, "left")


def _expected_chunk_numbers() -> Column:
    num_chunks = chunk_count("size_bytes", "chunk_bytes").cast("int")
    return when(num_chunks > 0, sequence(lit(1), num_chunks))


def _chunk_identifier(chunk_no: Column | str, etag: Column | str) -> Column:
    return concat_ws(":", chunk_no, etag)
