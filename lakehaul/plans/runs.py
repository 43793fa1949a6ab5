"""Run summaries, error reports and performance metrics from ``transfer_results``."""

from pyspark.sql import DataFrame, SparkSession

from lakehaul.operators import runs
from lakehaul.plans.manifests import format_size_sql
from lakehaul.sources.tables import read_table

__all__ = [
    "approx_distinct_objects",
    "approx_failing_folders",
    "error_breakdown",
    "error_report",
    "peak_concurrency",
    "readable_results",
    "run_summary",
    "slow_transfers",
]

RESULTS_CTE = """
results AS (
    SELECT DISTINCT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds,
           transferred_bytes - resumed_bytes AS sent_bytes
    FROM transfer_results)
"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run: file counts by status, bytes, wall time and average speed."""
    return runs.run_summary(_read_transfer_results(spark, data_dir)).drop(
        "session_id", "started_at", "ended_at"
    )


RUN_SUMMARY_SQL = f"""
WITH {RESULTS_CTE}
SELECT run_id, count(*) AS total_files, count(*) FILTER (status = 'done') AS done_files,
       count(*) FILTER (status = 'failed') AS failed_files,
       count(*) FILTER (status = 'skipped') AS skipped_files, sum(size_bytes)::BIGINT AS total_bytes,
       sum(transferred_bytes)::BIGINT AS transferred_bytes,
       sum(resumed_bytes)::BIGINT AS resumed_bytes,
       (epoch_us(max(ended_at)) - epoch_us(min(coalesce(started_at, ended_at)))) / 1e6 AS elapsed_s,
       if(elapsed_s > 0, sum(transferred_bytes) / elapsed_s, 0) AS avg_bytes_per_sec,
       failed_files > 0 AS with_errors
FROM results GROUP BY run_id
"""


def error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 errors of each run in completion order, with a count of those omitted."""
    return runs.error_report(_read_transfer_results(spark, data_dir))


ERROR_REPORT_SQL = f"""
WITH {RESULTS_CTE}
SELECT run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY ended_at, object_key, result_id)::INT
           AS position,
       local_path, error_text, count(*) OVER (PARTITION BY run_id) AS total_errors,
       greatest(total_errors - 20, 0) AS more_errors
FROM results WHERE status = 'failed' QUALIFY position <= 20
"""


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by bucket and error class, including how many later succeeded on retry."""
    return runs.error_breakdown(
        _read_transfer_results(spark, data_dir), _read_upload_sessions(spark, data_dir)
    )


ERROR_BREAKDOWN_SQL = f"""
WITH {RESULTS_CTE},
failures AS (
    SELECT *, EXISTS (
               FROM results later
               WHERE later.status = 'done' AND later.session_id = r.session_id
                 AND later.object_key = r.object_key AND later.ended_at > r.ended_at) AS is_healed
    FROM results r WHERE status = 'failed')
SELECT coalesce(bucket_name, '(unknown)') AS bucket_name,
       coalesce(nullif(trim(split_part(error_text, ':', 1), ' '), ''), '(none)') AS error_class,
       count(*) AS failures, count(DISTINCT run_id) AS runs, count(DISTINCT object_key) AS files,
       count(*) FILTER (is_healed) AS healed, min(ended_at) AS first_at, max(ended_at) AS last_at
FROM failures LEFT JOIN upload_sessions USING (session_id) GROUP BY 1, 2
"""


def readable_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each result's size, duration, speed and end time for reports and logs."""
    return runs.readable_results(_read_transfer_results(spark, data_dir))


READABLE_RESULTS_SQL = f"""
WITH {RESULTS_CTE},
measured AS (
    SELECT *, floor(seconds)::BIGINT AS s, make_timestamp(epoch_us(ended_at)) AS ended,
           if(seconds > 0, transferred_bytes / seconds, 0) AS bytes_per_sec
    FROM results)
SELECT result_id, {format_size_sql("size_bytes")} AS size_human,
       CASE WHEN s >= 3600 THEN printf('%dh %02dm %02ds', s // 3600, s // 60 % 60, s % 60)
            WHEN s >= 60 THEN printf('%dm %02ds', s // 60, s % 60)
            WHEN s >= 0 THEN s || 's' ELSE '—' END AS elapsed_human,
       bytes_per_sec, {format_size_sql("bytes_per_sec")} || '/s' AS speed_human,
       strftime(ended, '%Y-%m-%dT%H:%M:%SZ') AS ended_iso,
       strftime(ended, '%Y%m%d_%H%M%S') AS ended_stamp
FROM measured
"""


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run's peak and mean concurrent transfers, for tuning the concurrency setting."""
    return runs.peak_concurrency(_read_transfer_results(spark, data_dir))


PEAK_CONCURRENCY_SQL = f"""
WITH {RESULTS_CTE},
levels AS (
    SELECT run_id, instant, count(*) FILTER (step = 1) AS starts,
           sum(sum(step)) OVER by_time AS active,
           epoch_us(lead(instant) OVER by_time) - epoch_us(instant) AS span_us
    FROM (SELECT run_id, unnest([started_at, ended_at]) AS instant, unnest([1, -1]) AS step
          FROM results WHERE seconds > 0)
    GROUP BY run_id, instant WINDOW by_time AS (PARTITION BY run_id ORDER BY instant))
SELECT run_id, sum(starts)::BIGINT AS transfers, max(active)::BIGINT AS peak_active,
       first(instant ORDER BY active DESC, instant) AS peak_at, sum(span_us) / 1e6 AS busy_s,
       sum(span_us * active) / sum(span_us) AS mean_active
FROM levels WHERE active > 0 GROUP BY run_id
"""


def slow_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stragglers: completed transfers slower than half their bucket's median speed."""
    return runs.slow_transfers(
        _read_transfer_results(spark, data_dir), _read_upload_sessions(spark, data_dir)
    )


SLOW_TRANSFERS_SQL = f"""
WITH {RESULTS_CTE}
SELECT result_id, run_id, bucket_name, object_key, sent_bytes / seconds AS bytes_per_sec,
       median(bytes_per_sec) OVER (PARTITION BY bucket_name) AS median_bytes_per_sec
FROM results JOIN upload_sessions USING (session_id)
WHERE status = 'done' AND seconds > 0 AND sent_bytes >= 1048576
QUALIFY bytes_per_sec < median_bytes_per_sec / 2
"""


def approx_distinct_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct objects written per bucket, to measure re-uploads."""
    return runs.count_distinct_objects_by_day(
        _read_transfer_results(spark, data_dir), _read_upload_sessions(spark, data_dir)
    )


def approx_failing_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the source folders that account for at least 0.2 percent of all failures."""
    return runs.find_top_failing_folders(_read_transfer_results(spark, data_dir))


def _read_transfer_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transfer_results")


def _read_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_sessions")
