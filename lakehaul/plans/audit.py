"""Jobs that validate, reconcile and report on the audit logs."""

from pyspark.sql import DataFrame, SparkSession

from lakehaul.operators import audit_checks
from lakehaul.operators.checkpoints import find_corrupt_sessions
from lakehaul.plans.checkpoints import CHECKPOINT_CTES, read_checkpoint_entries
from lakehaul.plans.inventory import OBJECTS_CTE
from lakehaul.plans.logs import EVENTS_CTES
from lakehaul.sources.tables import read_table
from lakehaul.storage import save_table, new_scratch_path

__all__ = [
    "approx_speed_quantiles",
    "audit_log_health",
    "audit_run_reconciliation",
    "checkpoint_drift",
    "file_attempt_history",
    "recover_done_flags",
    "user_activity",
    "verify_logged_uploads",
]


def audit_log_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run data quality checks on every log and write malformed lines to a quarantine table."""
    health_report, malformed_lines = audit_checks.check_log_health(
        _read_audit_lines(spark, data_dir)
    )
    save_table(malformed_lines, out_dir or new_scratch_path(spark, "quarantine"))
    return health_report


AUDIT_LOG_HEALTH_SQL = f"""
WITH {EVENTS_CTES}
SELECT log_name, count(*) AS line_count, sum(l.copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (trim(l.line_text, ' ' || chr(9)) = '') AS blank_lines,
       count(position) AS event_lines, line_count - blank_lines - event_lines AS bad_lines,
       event_lines - count(*) FILTER (label IS NOT NULL OR event = 'file_start') AS unknown_events,
       event_lines - count(event_time) AS bad_timestamps
FROM lines l LEFT JOIN events USING (log_name, line_no) GROUP BY log_name
"""


def audit_run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each log's declared totals with its file events and flag unfinished runs."""
    return audit_checks.reconcile_runs(_read_audit_lines(spark, data_dir))


TALLIES_CTE = """
tallies AS (
    SELECT log_name, count(*) FILTER (event = 'file_done') AS done_events,
           count(*) FILTER (event = 'file_error') AS error_events,
           count(*) FILTER (event = 'file_skipped') AS skipped_events,
           coalesce(sum(size) FILTER (event = 'file_done'), 0)::BIGINT AS done_bytes
    FROM events GROUP BY log_name)
"""

AUDIT_RUN_RECONCILIATION_SQL = f"""
WITH {EVENTS_CTES}, {TALLIES_CTE},
endings AS (
    SELECT DISTINCT ON (log_name) * FROM events WHERE event = 'session_end' ORDER BY line_no DESC)
SELECT tallies.*, h.total_files AS planned_files,
       planned_files - done_events - error_events - skipped_events AS unaccounted_files,
       CASE WHEN e.line_no IS NULL THEN 'unfinished'
            WHEN e.completed_files = done_events AND e.failed_files = error_events
                 AND e.skipped_files = skipped_events THEN 'consistent'
            ELSE 'mismatch' END AS verdict
FROM tallies LEFT JOIN headers h USING (log_name) LEFT JOIN endings e USING (log_name)
"""


def file_attempt_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each file's attempts, failures and final result across all runs of its session."""
    return audit_checks.file_attempt_history(_read_audit_lines(spark, data_dir))


FILE_ATTEMPT_HISTORY_SQL = f"""
WITH {EVENTS_CTES}
SELECT session_id, s3_key, count(*) AS attempts, count(*) FILTER (event = 'file_error') AS failures,
       count(DISTINCT log_name) AS runs, last(event ORDER BY log_name, line_no) AS last_event,
       max(log_name) AS last_log,
       last("error" ORDER BY log_name, line_no) FILTER (event = 'file_error') AS last_error,
       failures > 0 AND last_event = 'file_done' AS recovered
FROM events
WHERE event IN ('file_done', 'file_error', 'file_skipped')
  AND session_id IS NOT NULL AND s3_key IS NOT NULL
GROUP BY session_id, s3_key
"""


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate upload activity by user, host, bucket and day for compliance reporting."""
    return audit_checks.user_activity(_read_audit_lines(spark, data_dir))


USER_ACTIVITY_SQL = f"""
WITH {EVENTS_CTES}, {TALLIES_CTE}
SELECT coalesce("user", '?') AS user_name, coalesce(hostname, '?') AS hostname,
       coalesce(bucket, '?') AS bucket_name, coalesce(strftime(event_time, '%Y-%m-%d'), '?') AS run_day,
       count(*) AS runs, count(*) FILTER (resume) AS resumed_runs,
       sum(done_events)::BIGINT AS done_files, sum(error_events)::BIGINT AS failed_files,
       sum(skipped_events)::BIGINT AS skipped_files, sum(done_bytes)::BIGINT AS done_bytes
FROM headers JOIN tallies USING (log_name) GROUP BY 1, 2, 3, 4
"""


def verify_logged_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each logged upload is in the object store at the logged size, and report its user."""
    objects = read_table(spark, data_dir, "bucket_objects")
    return audit_checks.verify_logged_uploads(
        _read_audit_lines(spark, data_dir), objects
    )


VERIFY_LOGGED_UPLOADS_SQL = f"""
WITH {EVENTS_CTES}, {OBJECTS_CTE},
logged AS (
    SELECT DISTINCT ON (h.bucket, e.s3_key) h.bucket AS bucket_name, e.s3_key AS object_key,
           log_name, h."user" AS user_name, e.size AS logged_bytes
    FROM events e JOIN headers h USING (log_name)
    WHERE e.event = 'file_done' AND e.s3_key IS NOT NULL AND h.bucket IS NOT NULL
    ORDER BY log_name DESC, e.line_no DESC)
SELECT logged.*, size_bytes AS stored_bytes,
       CASE WHEN size_bytes IS NULL THEN 'missing' WHEN logged_bytes IS NULL THEN 'unverified'
            WHEN logged_bytes <> size_bytes THEN 'size_differs' ELSE 'ok' END AS verdict
FROM logged LEFT JOIN objects USING (bucket_name, object_key)
"""


def recover_done_flags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the ledger from the logs for sessions with a corrupt checkpoint, and save it."""
    corrupt_sessions = find_corrupt_sessions(
        read_table(spark, data_dir, "checkpoint_files")
    )
    ledger = audit_checks.rebuild_ledger_from_logs(
        _read_audit_lines(spark, data_dir), corrupt_sessions
    )
    return save_table(ledger, out_dir or new_scratch_path(spark, "recovered-ledger"))


RECOVER_DONE_FLAGS_SQL = f"""
WITH {EVENTS_CTES}, {CHECKPOINT_CTES}
SELECT session_id, s3_key AS object_key,
       last(local_path ORDER BY log_name, line_no) FILTER (local_path IS NOT NULL) AS local_path,
       last(size ORDER BY log_name, line_no) FILTER (size IS NOT NULL) AS size_bytes,
       bool_or(event = 'file_done') AS done, last(event ORDER BY log_name, line_no) AS last_event
FROM events
WHERE event IN ('file_start', 'file_done', 'file_error', 'file_skipped') AND s3_key IS NOT NULL
  AND session_id || '.json' IN (SELECT file_name FROM parsed ANTI JOIN checkpoints USING (file_name))
GROUP BY session_id, s3_key
"""


def checkpoint_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose checkpoint and logs disagree, which a resumed run would re-upload or miss."""
    entries = read_checkpoint_entries(spark, data_dir)
    return audit_checks.checkpoint_drift(entries, _read_audit_lines(spark, data_dir))


CHECKPOINT_DRIFT_SQL = f"""
WITH {EVENTS_CTES}, {CHECKPOINT_CTES},
logged AS (SELECT session_id, s3_key, list(event) AS kinds FROM events GROUP BY ALL)
SELECT file_name, session_id, object_key, size_bytes,
       CASE WHEN list_contains(kinds, 'file_done') THEN if(done, NULL, 'unrecorded')
            WHEN done THEN 'unlogged'
            WHEN list_contains(kinds, 'file_skipped') THEN 'skipped' END AS drift
FROM entries LEFT JOIN logged USING (session_id, s3_key) WHERE drift IS NOT NULL
"""


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the logged per-file speed for each endpoint."""
    return audit_checks.compute_speed_percentiles(_read_audit_lines(spark, data_dir))


def _read_audit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_lines")
