"""Network link speeds, and time and cost estimates for each upload job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from lakehaul.functions.columns import sum_if
from lakehaul.operators import estimates, manifest
from lakehaul.operators.inventory import flag_existing
from lakehaul.operators.profiles import summarize_scan
from lakehaul.plans.manifests import (
    JOBS_CTE,
    MANIFEST_CTES,
    read_candidates,
    read_deduplicated_manifest,
)
from lakehaul.plans.sessions import read_session_jobs
from lakehaul.sources.tables import read_table

__all__ = ["dry_run_report", "estimate_accuracy", "incremental_estimate", "link_stats"]

PUTS_CTES = """
puts AS (
    SELECT DISTINCT *, size_bytes / elapsed_s AS speed FROM link_probes
    WHERE kind = 'put' AND succeeded AND elapsed_s > 0),
speeds AS (SELECT endpoint, avg(speed) AS bytes_per_sec FROM puts GROUP BY endpoint)
"""


def link_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency and upload speed of each recorded network benchmark."""
    return estimates.link_stats(read_table(spark, data_dir, "link_probes"))


LINK_STATS_SQL = """
SELECT benchmark_id, endpoint,
       coalesce(1000 * avg(elapsed_s) FILTER (kind = 'latency'), 0) AS latency_ms,
       count(speed) AS usable_puts, coalesce(avg(speed), 0) AS bytes_per_sec,
       bytes_per_sec * 8 / 1048576 AS upload_mbps,
       bool_or(kind = 'put' AND NOT succeeded) AS put_failed
FROM (SELECT DISTINCT *,
             if(kind = 'put' AND succeeded AND elapsed_s > 0, size_bytes / elapsed_s, NULL) AS speed
      FROM link_probes)
GROUP BY benchmark_id, endpoint
"""


def dry_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's upload totals, largest file, and estimated time and cost.

    Jobs with a missing root or no files are excluded because they would not start.
    """
    jobs = read_table(spark, data_dir, "upload_jobs")
    roots = manifest.check_roots(jobs, read_table(spark, data_dir, "fs_entries"))
    return (
        summarize_scan(read_candidates(spark, data_dir))
        .join(manifest.flag_runnable_jobs(roots), "job_id")
        .filter("job_runnable AND file_count > 0")
        .join(_read_job_speeds(spark, data_dir), "job_id")
        .transform(estimates.estimate_time)
        .transform(estimates.estimate_cost)
        .drop("job_runnable", "concurrency", "estimate_s")
    )


DRY_RUN_REPORT_SQL = f"""
WITH {MANIFEST_CTES}, {PUTS_CTES},
totals AS (
    SELECT job_id, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
           first(object_key ORDER BY size_bytes DESC, object_key) AS largest_key,
           max(size_bytes) AS largest_bytes
    FROM manifest GROUP BY job_id),
skips AS (SELECT job_id, count(skip_reason) AS skipped_files FROM candidates GROUP BY job_id)
SELECT job_id, file_count, total_bytes, skipped_files, largest_key, largest_bytes,
       file_count > 100 OR total_bytes > 1073741824 AS is_large, bytes_per_sec,
       total_bytes / nullif(bytes_per_sec, 0) / least(concurrency, 4) AS optimistic_s,
       optimistic_s / 0.7 AS conservative_s, file_count / 1000 * 0.005 AS put_cost,
       total_bytes / 1073741824 * 0.023 AS storage_cost
FROM totals JOIN skips USING (job_id) JOIN jobs USING (job_id) LEFT JOIN speeds USING (endpoint)
WHERE job_id NOT IN (
    SELECT job_id FROM roots ANTI JOIN fs_entries ON entry_path = source_path AND kind <> 'broken')
"""


def incremental_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time and cost of an incremental upload that skips existing objects."""
    files = flag_existing(
        read_deduplicated_manifest(spark, data_dir),
        read_table(spark, data_dir, "bucket_objects"),
    )
    is_stored = col("is_stored")
    totals = files.groupBy("job_id").agg(
        count_if(is_stored).alias("existing_files"),
        sum_if(is_stored, "size_bytes").alias("existing_bytes"),
        count_if(~is_stored).alias("send_files"),
        sum_if(~is_stored, "size_bytes").alias("send_bytes"),
    )
    return (
        _read_job_speeds(spark, data_dir)
        .join(totals, "job_id", "left")
        .fillna(0, totals.columns)
        .transform(estimates.estimate_time, "send_bytes")
        .transform(estimates.estimate_cost, "send_files", "send_bytes")
        .select(*totals.columns, "estimate_s", "put_cost", "storage_cost")
    )


INCREMENTAL_ESTIMATE_SQL = f"""
WITH {MANIFEST_CTES}, {PUTS_CTES},
files AS (
    SELECT job_id, size_bytes, last_modified IS NOT NULL AS is_stored
    FROM winners LEFT JOIN (SELECT DISTINCT * FROM bucket_objects)
        USING (bucket_name, object_key, size_bytes))
SELECT job_id, count(*) FILTER (is_stored) AS existing_files,
       coalesce(sum(size_bytes) FILTER (is_stored), 0)::BIGINT AS existing_bytes,
       count(*) FILTER (NOT is_stored) AS send_files,
       coalesce(sum(size_bytes) FILTER (NOT is_stored), 0)::BIGINT AS send_bytes,
       send_bytes / nullif(bytes_per_sec, 0) / (0.75 * least(concurrency, 4)) AS estimate_s,
       send_files / 1000 * 0.005 AS put_cost, send_bytes / 1073741824 * 0.023 AS storage_cost
FROM jobs LEFT JOIN files USING (job_id) LEFT JOIN speeds USING (endpoint)
GROUP BY job_id, concurrency, bytes_per_sec
"""


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's actual duration with the dry-run estimate from the latest prior benchmark."""
    return estimates.estimate_accuracy(
        read_table(spark, data_dir, "transfer_results"),
        read_session_jobs(spark, data_dir),
        read_table(spark, data_dir, "link_probes"),
    )


ESTIMATE_ACCURACY_SQL = f"""
WITH {JOBS_CTE}, {PUTS_CTES},
benchmarks AS (
    SELECT endpoint, benchmark_id, avg(speed) AS speed, max(probed_at) AS probed_at
    FROM puts WHERE size_bytes > 0 GROUP BY ALL),
runs AS (
    SELECT run_id, endpoint, concurrency, min(started_at) AS began_at,
           (epoch_us(max(ended_at)) - epoch_us(min(started_at))) / 1e6 AS actual_s,
           sum(if(status = 'skipped', 0, size_bytes)) AS total_bytes
    FROM (SELECT DISTINCT * FROM transfer_results)
    JOIN upload_sessions USING (session_id) JOIN jobs USING (job_id)
    GROUP BY ALL HAVING began_at IS NOT NULL)
SELECT run_id, actual_s, benchmark_id, total_bytes / speed / least(concurrency, 4) AS optimistic_s,
       optimistic_s / 0.7 AS conservative_s,
       CASE WHEN actual_s < optimistic_s THEN 'faster' WHEN actual_s > conservative_s THEN 'slower'
            WHEN benchmark_id IS NOT NULL THEN 'within' END AS verdict
FROM runs LEFT JOIN benchmarks ON runs.endpoint = benchmarks.endpoint AND probed_at <= began_at
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY probed_at DESC, benchmark_id DESC) = 1
"""


def _read_job_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    jobs = manifest.resolve_options(read_table(spark, data_dir, "upload_jobs"))
    speeds = estimates.compute_endpoint_speeds(
        read_table(spark, data_dir, "link_probes")
    )
    return jobs.join(speeds, "endpoint", "left").select(
        "job_id", "concurrency", "bytes_per_sec"
    )
