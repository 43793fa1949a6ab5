"""Multipart uploads: byte range planning and reconciliation of the ledger with the object store."""

from pyspark.sql import DataFrame, SparkSession

from lakehaul.operators import chunks
from lakehaul.operators.checkpoints import get_claimed_uploads
from lakehaul.operators.ledger import FILE_KEY_COLUMNS, incomplete_files, with_session
from lakehaul.plans.checkpoints import CHECKPOINT_CTES, read_checkpoint_entries
from lakehaul.sources.tables import read_table
from lakehaul.storage import save_table, new_scratch_path

__all__ = [
    "completion_manifest",
    "missing_chunks",
    "orphan_uploads",
    "plan_chunks",
    "reconcile_chunks",
]

PENDING_CTES = """
pending AS (
    SELECT f.*, s.bucket_name, s.chunk_bytes, u.chunks AS held
    FROM session_files f JOIN upload_sessions s USING (session_id)
    LEFT JOIN open_uploads u USING (upload_id, bucket_name, object_key)
    WHERE NOT done),
ranges AS (
    SELECT *, (chunk_no - 1) * chunk_bytes AS offset_bytes,
           least(chunk_bytes, size_bytes - offset_bytes) AS length_bytes
    FROM (SELECT *, unnest(generate_series(1, (size_bytes + chunk_bytes - 1) // chunk_bytes))::INT
                        AS chunk_no
          FROM pending))
"""


def plan_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each incomplete large file into numbered byte ranges that can be uploaded independently."""
    ranges = chunks.plan_chunks(_read_pending_files(spark, data_dir))
    return ranges.select(*FILE_KEY_COLUMNS, "chunk_no", "offset_bytes", "length_bytes")


PLAN_CHUNKS_SQL = f"""
WITH {PENDING_CTES}
SELECT session_id, object_key, chunk_no, offset_bytes, length_bytes
FROM ranges WHERE size_bytes >= chunk_bytes OR upload_id <> ''
"""


def reconcile_chunks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decide whether to resume or restart each open upload, and save the store's chunk lists."""
    reconciled = _read_reconciled_chunks(spark, data_dir).select(
        *FILE_KEY_COLUMNS,
        "action",
        "upload_id",
        "chunks",
        "ledger_chunks",
        "store_chunks",
        "gained_chunks",
        "lost_chunks",
        "changed_chunks",
        "store_bytes",
    )
    return save_table(
        reconciled, out_dir or new_scratch_path(spark, "resume-info")
    ).drop("chunks")


RECONCILE_CHUNKS_SQL = f"""
WITH {PENDING_CTES},
lists AS (
    SELECT *, coalesce(chunks, []) AS ours, coalesce(held, []) AS theirs,
           [c.chunk_no FOR c IN ours] AS our_numbers, [c.chunk_no FOR c IN theirs] AS their_numbers
    FROM pending WHERE upload_id <> '')
SELECT session_id, object_key, if(held IS NULL, 'restart', 'resume') AS action,
       if(held IS NULL, NULL, upload_id) AS upload_id,
       len(ours) AS ledger_chunks, len(theirs) AS store_chunks,
       len([n FOR n IN their_numbers IF NOT list_contains(our_numbers, n)]) AS gained_chunks,
       len([n FOR n IN our_numbers IF NOT list_contains(their_numbers, n)]) AS lost_chunks,
       len([c FOR c IN ours IF c.etag <> theirs[list_position(their_numbers, c.chunk_no)].etag])
           AS changed_chunks,
       coalesce(list_sum([c.size_bytes FOR c IN theirs]), 0)::BIGINT AS store_bytes
FROM lists
"""


def missing_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the byte ranges missing from interrupted uploads, including gaps between stored chunks."""
    ranges = chunks.missing_chunks(_read_reconciled_chunks(spark, data_dir))
    return ranges.select(
        *FILE_KEY_COLUMNS, "chunk_no", "offset_bytes", "length_bytes", "is_gap"
    )


MISSING_CHUNKS_SQL = f"""
WITH {PENDING_CTES}
SELECT session_id, object_key, chunk_no, offset_bytes, length_bytes,
       coalesce(list_max(numbers) > chunk_no, false) AS is_gap
FROM (SELECT *, [c.chunk_no FOR c IN coalesce(held, [])] AS numbers FROM ranges)
WHERE upload_id <> '' AND NOT list_contains(numbers, chunk_no)
"""


def completion_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored and newly uploaded chunks into the ordered list needed to complete each upload."""
    return chunks.completion_manifest(
        read_table(spark, data_dir, "open_uploads"),
        read_table(spark, data_dir, "transfer_results"),
    )


COMPLETION_MANIFEST_SQL = """
WITH offered AS (
    SELECT upload_id, object_key, ended_at, result_id, unnest(chunks) AS chunk FROM transfer_results
    UNION ALL
    SELECT upload_id, object_key, NULL, NULL, unnest(chunks) FROM open_uploads),
kept AS (
    SELECT upload_id, object_key, chunk.chunk_no, count(*) = count(result_id) AS is_new,
           first(chunk.etag ORDER BY ended_at DESC NULLS LAST, result_id DESC) AS etag
    FROM offered GROUP BY ALL)
SELECT upload_id, object_key, count(chunk_no) AS chunk_count, count(*) FILTER (is_new) AS new_chunks,
       coalesce(string_agg(chunk_no || ':' || etag, ',' ORDER BY chunk_no), '') AS chunk_list,
       coalesce(min(chunk_no) = 1 AND max(chunk_no) = count(chunk_no), false) AS is_contiguous
FROM open_uploads LEFT JOIN kept USING (upload_id, object_key) GROUP BY ALL
"""


def orphan_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open uploads that no session will resume or abort, with their monthly storage cost."""
    ledger_uploads = _read_pending_files(spark, data_dir, open_only=True)
    checkpoint_uploads = get_claimed_uploads(read_checkpoint_entries(spark, data_dir))
    claimed_uploads = ledger_uploads.select(*chunks.UPLOAD_KEY_COLUMNS).union(
        checkpoint_uploads.select(*chunks.UPLOAD_KEY_COLUMNS)
    )
    return chunks.orphan_uploads(
        read_table(spark, data_dir, "open_uploads"), claimed_uploads
    )


ORPHAN_UPLOADS_SQL = f"""
WITH {PENDING_CTES}, {CHECKPOINT_CTES},
claims AS (
    SELECT upload_id, bucket_name, object_key FROM pending
    UNION SELECT upload_id, bucket_name, s3_key FROM entries WHERE NOT done)
SELECT upload_id, bucket_name, object_key, initiated_at, len(chunks) AS chunk_count,
       coalesce(list_sum([c.size_bytes FOR c IN chunks]), 0)::BIGINT AS stored_bytes,
       stored_bytes / 1073741824 * 0.023 AS monthly_cost
FROM open_uploads ANTI JOIN claims USING (upload_id, bucket_name, object_key)
"""


def _read_pending_files(
    spark: SparkSession, data_dir: str, open_only: bool = False
) -> DataFrame:
    pending = incomplete_files(read_table(spark, data_dir, "session_files"), open_only)
    sessions = read_table(spark, data_dir, "upload_sessions")
    return with_session(pending, sessions, "bucket_name", "chunk_bytes")


def _read_reconciled_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return chunks.reconcile_chunks(
        _read_pending_files(spark, data_dir, open_only=True),
        read_table(spark, data_dir, "open_uploads"),
    )
