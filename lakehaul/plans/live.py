"""Streaming jobs, backfilled from the batch tables.

Each function sets up a job in ``out_dir`` that can resume with new files arriving in its input
directory, and returns the job's current output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakehaul.functions.chunks import chunk_list_length
from lakehaul.plans.logs import EVENTS_CTES
from lakehaul.plans.progress import SPEEDS_CTES
from lakehaul.plans.runs import RESULTS_CTE
from lakehaul.plans.sessions import MERGED_LEDGER_CTES
from lakehaul.sources.tables import read_table
from lakehaul.storage import create_mounted_scratch_folder, new_scratch_path
from lakehaul.stores import FolderStore
from lakehaul.streaming import arrivals, audit, progress, results
from lakehaul.streaming.backfill import backfill
from lakehaul.streaming.live_table import StreamJob
from lakehaul.transfer.digests import compute_object_digests
from lakehaul.transfer.options import UploadOptions

__all__ = [
    "stream_activity_bursts",
    "stream_audit_events",
    "stream_bucket_throughput",
    "stream_ledger_merge",
    "stream_run_counters",
    "stream_speed",
    "stream_unfinished_files",
    "stream_upload_arrivals",
]

# Files ingested as table rows are small, so use a small chunk size.
ARRIVAL_OPTIONS = UploadOptions(prefix="corpus", exclude=("*.tmp",), chunk_bytes=4096)


def stream_run_counters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain per-run counts of done, failed and skipped files and of transferred bytes."""
    history = read_table(spark, data_dir, "transfer_results")
    return _backfill_and_read(history, results.stream_run_counters, out_dir)


STREAM_RUN_COUNTERS_SQL = f"""
WITH {RESULTS_CTE}
SELECT run_id, count(*) FILTER (status = 'done') AS done_files,
       count(*) FILTER (status = 'failed') AS failed_files,
       count(*) FILTER (status = 'skipped') AS skipped_files,
       sum(transferred_bytes)::BIGINT AS transferred_bytes, max(ended_at) AS last_ended_at
FROM results GROUP BY run_id
"""


def stream_bucket_throughput(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate throughput and failure rate per bucket in five-minute tumbling windows."""
    sessions = read_table(spark, data_dir, "upload_sessions")
    make_job = partial(results.stream_bucket_throughput, sessions=sessions)
    return _backfill_and_read(
        read_table(spark, data_dir, "transfer_results"), make_job, out_dir
    )


STREAM_BUCKET_THROUGHPUT_SQL = f"""
WITH {RESULTS_CTE}
SELECT coalesce(bucket_name, '(unknown)') AS bucket_name,
       to_timestamp(epoch_us(ended_at) // 300000000 * 300) AS window_start,
       count(*) FILTER (status = 'done') AS done_files,
       count(*) FILTER (status = 'failed') AS failed_files, sum(sent_bytes)::BIGINT AS sent_bytes,
       sum(sent_bytes) / 300 AS bytes_per_sec, failed_files / count(*) AS failure_rate
FROM results LEFT JOIN upload_sessions USING (session_id) WHERE status <> 'skipped' GROUP BY 1, 2
"""


def stream_ledger_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge transfer results into the ledger as they arrive, so an interrupted run can always resume."""
    make_job = partial(
        results.stream_ledger_merge, ledger=read_table(spark, data_dir, "session_files")
    )
    merged = _backfill_and_read(
        read_table(spark, data_dir, "transfer_results"), make_job, out_dir
    )
    chunk_count = chunk_list_length("chunks").alias("chunk_count")
    return merged.select(
        "session_id", "object_key", "done", "upload_id", chunk_count, "last_result_id"
    )


STREAM_LEDGER_MERGE_SQL = f"""
WITH {MERGED_LEDGER_CTES}
SELECT session_id, object_key, done, upload_id, len(chunks) AS chunk_count, result_id AS last_result_id
FROM merged
"""


def stream_audit_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest shipped log lines into a typed event table, each exactly once."""
    events = _backfill_and_read(
        read_table(spark, data_dir, "audit_lines"), audit.stream_audit_events, out_dir
    )
    return events.select(
        "log_name",
        "line_no",
        "event",
        "event_time",
        "session_id",
        "s3_key",
        "size_bytes",
        "error_text",
    )


STREAM_AUDIT_EVENTS_SQL = f"""
WITH {EVENTS_CTES}
SELECT log_name, line_no, event, event_time AT TIME ZONE 'UTC' AS event_time, session_id, s3_key,
       size AS size_bytes, "error" AS error_text
FROM events
"""


def stream_unfinished_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track files that have started but have no result yet, to detect hung or killed runs."""
    return _backfill_and_read(
        read_table(spark, data_dir, "audit_lines"),
        audit.stream_unfinished_files,
        out_dir,
    )


STREAM_UNFINISHED_FILES_SQL = f"""
WITH {EVENTS_CTES}
SELECT log_name, s3_key, count(*) FILTER (event = 'file_start') AS starts,
       count(*) FILTER (event IN ('file_done', 'file_error')) AS ends,
       max(line_no) FILTER (event = 'file_start') AS last_start_line,
       last(size ORDER BY line_no) FILTER (event = 'file_start') AS size_bytes
FROM events WHERE s3_key IS NOT NULL GROUP BY log_name, s3_key HAVING starts > ends
"""


def stream_speed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each run's total bytes, five-second rolling speed and peak speed."""
    history = read_table(spark, data_dir, "progress_samples")
    return _backfill_and_read(
        history, progress.stream_speed, out_dir, in_order_of="t_us"
    )


STREAM_SPEED_SQL = f"""
WITH {SPEEDS_CTES}
SELECT run_id, count(*) AS sample_count, sum(bytes_delta)::BIGINT AS total_bytes,
       max(t_us) AS last_t_us, last(bytes_per_sec ORDER BY t_us, sample_id) AS last_bytes_per_sec,
       max(bytes_per_sec) AS peak_bytes_per_sec
FROM speeds GROUP BY run_id
"""


def stream_activity_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each run's progress samples into bursts separated by stalls of over five seconds."""
    history = read_table(spark, data_dir, "progress_samples")
    return _backfill_and_read(history, progress.stream_activity_bursts, out_dir)


STREAM_ACTIVITY_BURSTS_SQL = """
WITH gaps AS (
    SELECT *, t_us - lag(t_us) OVER (PARTITION BY run_id ORDER BY t_us, sample_id) AS gap
    FROM (SELECT DISTINCT * FROM progress_samples)),
numbered AS (
    SELECT *, count(*) FILTER (gap > 5000000) OVER (PARTITION BY run_id ORDER BY t_us) AS burst
    FROM gaps)
SELECT run_id, min(t_us) AS start_us, max(t_us) AS end_us, count(*) AS sample_count,
       sum(bytes_delta)::BIGINT AS total_bytes, max(gap) FILTER (gap > 5000000) AS stall_before_us
FROM numbered GROUP BY run_id, burst
"""


def stream_upload_arrivals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store: FolderStore | None = None,
    options: UploadOptions = ARRIVAL_OPTIONS,
) -> DataFrame:
    """Upload ``file_bodies`` rows as they arrive, then list the objects in the destination store."""
    store = store or FolderStore(create_mounted_scratch_folder(spark, "bucket"))
    make_job = partial(arrivals.stream_upload_arrivals, store=store, options=options)
    ledger = _backfill_and_read(
        read_table(spark, data_dir, "file_bodies"), make_job, out_dir
    )
    objects = compute_object_digests(spark, store).join(
        ledger.drop("size_bytes"), "object_key", "left"
    )
    return objects.select("object_key", "root_idx", "size_bytes", "md5")


STREAM_UPLOAD_ARRIVALS_SQL = """
SELECT DISTINCT ON (rel_path)
       'corpus/' || rel_path AS object_key, root_idx, octet_length(body) AS size_bytes, md5(body) AS md5
FROM file_bodies WHERE NOT ends_with(rel_path, '.tmp') ORDER BY root_idx DESC
"""


def _backfill_and_read(
    history: DataFrame,
    make_job: Callable[[DataFrame, str], StreamJob],
    out_dir: str | None,
    in_order_of: str | None = None,
) -> DataFrame:
    job_dir = out_dir or new_scratch_path(history.sparkSession, "live")
    return backfill(history, make_job, job_dir, in_order_of=in_order_of).read()
