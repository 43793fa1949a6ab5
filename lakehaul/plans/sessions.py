"""Upload session and ledger queries: session creation, progress tracking and resume planning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col

from lakehaul.functions.chunks import chunk_list_length
from lakehaul.operators import ledger
from lakehaul.plans.manifests import MANIFEST_CTES, read_deduplicated_manifest
from lakehaul.sources.tables import read_table
from lakehaul.storage import save_table, new_scratch_path
from lakehaul.transfer.state import StateFolder

__all__ = [
    "balanced_batches",
    "incomplete_files",
    "latest_session",
    "ledger_progress",
    "merge_ledger",
    "open_sessions",
    "resume_plan",
    "session_conflict_groups",
]


def read_session_jobs(
    spark: SparkSession, data_dir: str, how: str = "inner"
) -> DataFrame:
    """Read the sessions joined with their job options."""
    sessions = read_table(spark, data_dir, "upload_sessions")
    return ledger.join_session_jobs(
        sessions, read_table(spark, data_dir, "upload_jobs"), how
    )


def open_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Open a session in a state folder for each job that has files, and return the ledger."""
    state = StateFolder(spark, out_dir or new_scratch_path(spark, "state"))
    state.open_job_sessions(
        read_table(spark, data_dir, "upload_jobs"),
        read_deduplicated_manifest(spark, data_dir),
    )
    return ledger.with_session(
        state.ledger(), state.sessions(), "job_id", "bucket_name"
    ).select(
        "job_id",
        "object_key",
        "session_id",
        "bucket_name",
        "local_path",
        "size_bytes",
        "upload_id",
        "done",
    )


def latest_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest session to resume for each destination, flagging the latest overall."""
    return ledger.get_latest_session_per_destination(
        read_table(spark, data_dir, "upload_sessions"),
        read_table(spark, data_dir, "session_files"),
    )


LATEST_SESSION_SQL = """
WITH backlog AS (
    SELECT session_id, count(*) AS files, sum(size_bytes)::BIGINT AS bytes
    FROM session_files WHERE NOT done GROUP BY session_id)
SELECT bucket_name, key_prefix, session_id, created_at, count(*) OVER destination AS open_sessions,
       coalesce(files, 0) AS pending_files, coalesce(bytes, 0) AS pending_bytes,
       row_number() OVER (ORDER BY created_at DESC, session_id) = 1 AS is_latest
FROM upload_sessions LEFT JOIN backlog USING (session_id)
WINDOW destination AS (PARTITION BY bucket_name, key_prefix)
QUALIFY row_number() OVER (destination ORDER BY created_at DESC, session_id) = 1
"""


def ledger_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's progress and backlog in files and bytes, including partial uploads."""
    sessions = read_table(spark, data_dir, "upload_sessions").select("session_id")
    return ledger.with_session_progress(
        sessions, read_table(spark, data_dir, "session_files")
    )


LEDGER_PROGRESS_SQL = """
SELECT session_id, count(object_key) AS total_files, count(*) FILTER (done) AS done_files,
       count(*) FILTER (NOT done AND upload_id <> '') AS open_files,
       coalesce(100 * done_files / nullif(total_files, 0), 0) AS percent_done,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       coalesce(sum(if(done, size_bytes, list_sum([c.size_bytes FOR c IN chunks]))), 0)::BIGINT
           AS completed_bytes
FROM upload_sessions LEFT JOIN session_files USING (session_id) GROUP BY session_id
"""


def incomplete_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's incomplete files with the bytes remaining to upload."""
    return ledger.compute_remaining_work(read_table(spark, data_dir, "session_files"))


INCOMPLETE_FILES_SQL = """
SELECT session_id, object_key, local_path, size_bytes, coalesce(upload_id <> '', false) AS is_open,
       greatest(size_bytes - list_sum([0] || [c.size_bytes FOR c IN recorded]), 0)::BIGINT
           AS remaining_bytes
FROM (SELECT *, coalesce(if(upload_id <> '', chunks, NULL), []) AS recorded FROM session_files)
WHERE NOT done
"""


def merge_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the transfer results into the ledger, save it, and return each row's resulting state."""
    merged = ledger.merge_ledger(
        read_table(spark, data_dir, "session_files"),
        read_table(spark, data_dir, "transfer_results"),
    )
    return save_table(merged, out_dir or new_scratch_path(spark, "ledger")).select(
        "session_id",
        "object_key",
        "size_bytes",
        "done",
        "upload_id",
        chunk_list_length("chunks").alias("chunk_count"),
        array_max("chunks")["etag"].alias("last_etag"),
        col("last_result_id").isNotNull().alias("updated"),
    )


MERGED_LEDGER_CTES = """
updates AS (
    SELECT DISTINCT ON (session_id, object_key) *,
           bool_or(status = 'done') OVER (PARTITION BY session_id, object_key) AS any_done
    FROM transfer_results WHERE status = 'done' OR (status = 'failed' AND upload_id <> '')
    ORDER BY ended_at DESC, result_id DESC),
merged AS (
    SELECT session_id, object_key, f.size_bytes, done OR coalesce(any_done, false) AS done,
           if(result_id IS NULL, f.upload_id, u.upload_id) AS upload_id,
           coalesce(if(result_id IS NULL, f.chunks, u.chunks), []) AS chunks, result_id
    FROM session_files f LEFT JOIN updates u USING (session_id, object_key))
"""

MERGE_LEDGER_SQL = f"""
WITH {MERGED_LEDGER_CTES}
SELECT session_id, object_key, size_bytes, done, upload_id, len(chunks) AS chunk_count,
       list_sort(chunks)[-1].etag AS last_etag, result_id IS NOT NULL AS updated
FROM merged
"""


def resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each session's pending keys with a fresh scan to find resumable and missing files."""
    pending = ledger.with_session(
        ledger.incomplete_files(read_table(spark, data_dir, "session_files")),
        read_session_jobs(spark, data_dir),
        "job_id",
    )
    return ledger.build_resume_manifest(
        pending, read_deduplicated_manifest(spark, data_dir), "job_id"
    ).select(
        "session_id", "object_key", "state", "ledger_bytes", "local_path", "size_bytes"
    )


RESUME_PLAN_SQL = f"""
WITH {MANIFEST_CTES}
SELECT session_id, object_key,
       CASE WHEN w.size_bytes IS NULL THEN 'gone'
            WHEN w.size_bytes <> f.size_bytes THEN 'changed' ELSE 'unchanged' END AS state,
       f.size_bytes AS ledger_bytes, w.local_path, w.size_bytes
FROM session_files f JOIN upload_sessions USING (session_id) JOIN jobs USING (job_id)
LEFT JOIN winners w USING (job_id, object_key)
WHERE NOT done
"""


def balanced_batches(
    spark: SparkSession, data_dir: str, batches: int = 32
) -> DataFrame:
    """Split incomplete files into batches of similar byte size, for separate workers or time slots."""
    return ledger.balanced_batches(
        read_table(spark, data_dir, "session_files"), batches
    )


def session_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sessions that would write the same objects; sessions in a group must run serially."""
    return ledger.find_conflict_groups(
        read_table(spark, data_dir, "upload_sessions"),
        read_table(spark, data_dir, "session_files"),
    )


SESSION_CONFLICT_GROUPS_SQL = """
WITH RECURSIVE claims AS (
    SELECT session_id, bucket_name, object_key
    FROM session_files JOIN upload_sessions USING (session_id) WHERE NOT done),
conflicts AS (
    SELECT a.session_id, b.session_id AS rival, object_key
    FROM claims a JOIN claims b USING (bucket_name, object_key) WHERE a.session_id <> b.session_id),
reach(session_id, member) AS (
    SELECT session_id, session_id FROM upload_sessions
    UNION
    SELECT reach.session_id, rival
    FROM reach JOIN (SELECT DISTINCT session_id, rival FROM conflicts) c ON member = c.session_id)
SELECT session_id, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(DISTINCT object_key) FROM conflicts c WHERE c.session_id = reach.session_id)
           AS contested_keys
FROM reach GROUP BY session_id
"""
