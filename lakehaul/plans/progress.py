"""Throughput and progress queries over ``progress_samples``."""

from pyspark.sql import DataFrame, SparkSession

from lakehaul.operators import throughput
from lakehaul.plans.runs import RESULTS_CTE
from lakehaul.sources.tables import read_table

__all__ = ["file_progress", "peak_speed", "rolling_speed", "run_progress"]

SPEEDS_CTES = """
samples AS (
    SELECT *, (sum(bytes_delta) OVER (PARTITION BY run_id ORDER BY t_us, sample_id))::BIGINT
                  AS sent_bytes,
           if(t_us > 0, sent_bytes / (t_us / 1e6), 0) AS overall_bytes_per_sec
    FROM (SELECT DISTINCT * FROM progress_samples)),
frames AS (
    SELECT s.sample_id, count(*) AS frame_samples, sum(e.bytes_delta)::BIGINT AS frame_bytes,
           (max(e.t_us) - min(e.t_us)) / 1e6 AS span
    FROM samples s JOIN samples e
        ON e.run_id = s.run_id AND e.t_us BETWEEN s.t_us - 5000000 AND s.t_us
    WHERE e.t_us < s.t_us OR e.sample_id <= s.sample_id
    GROUP BY s.sample_id),
speeds AS (
    SELECT *, CASE WHEN frame_samples = 1 THEN overall_bytes_per_sec
                   WHEN span > 0 THEN frame_bytes / span ELSE 0 END AS bytes_per_sec
    FROM samples JOIN frames USING (sample_id))
"""


def rolling_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-second rolling speed at each progress sample of each run."""
    return throughput.rolling_speed(_read_progress_samples(spark, data_dir)).drop(
        "bytes_delta", "sent_bytes"
    )


ROLLING_SPEED_SQL = f"""
WITH {SPEEDS_CTES}
SELECT sample_id, run_id, t_us, frame_samples, frame_bytes, bytes_per_sec FROM speeds
"""


def peak_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's peak rolling speed and overall speed."""
    return throughput.peak_speed(_read_progress_samples(spark, data_dir))


PEAK_SPEED_SQL = f"""
WITH {SPEEDS_CTES}
SELECT run_id, count(*) AS sample_count, sum(bytes_delta)::BIGINT AS total_bytes,
       max(bytes_per_sec) AS peak_bytes_per_sec,
       if(max(t_us) > 0, total_bytes / (max(t_us) / 1e6), 0) AS overall_bytes_per_sec
FROM speeds GROUP BY run_id
"""


def run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative bytes, percent complete, speed and ETA at each sample of a run."""
    results = read_table(spark, data_dir, "transfer_results")
    return throughput.run_progress(_read_progress_samples(spark, data_dir), results)


RUN_PROGRESS_SQL = f"""
WITH {SPEEDS_CTES}, {RESULTS_CTE},
totals AS (
    SELECT run_id, sum(size_bytes)::BIGINT AS total_bytes,
           sum(size_bytes) FILTER (status = 'skipped')::BIGINT AS skipped_bytes
    FROM results GROUP BY run_id)
SELECT sample_id, run_id, sent_bytes, sent_bytes + coalesce(skipped_bytes, 0) AS advanced_bytes,
       total_bytes, 100 * advanced_bytes / nullif(total_bytes, 0) AS percent_done,
       overall_bytes_per_sec,
       if(total_bytes IS NULL, NULL, greatest(total_bytes - advanced_bytes, 0))
           / nullif(bytes_per_sec, 0) AS eta_s
FROM speeds LEFT JOIN totals USING (run_id)
"""


def file_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's cumulative bytes and percent complete at each of its samples."""
    results = read_table(spark, data_dir, "transfer_results")
    return throughput.file_progress(_read_progress_samples(spark, data_dir), results)


FILE_PROGRESS_SQL = """
WITH sizes AS (
    SELECT run_id, object_key, max(size_bytes) AS size_bytes FROM transfer_results GROUP BY ALL)
SELECT sample_id, run_id, object_key, row_number() OVER so_far AS step,
       (sum(bytes_delta) OVER so_far)::BIGINT AS sent_bytes, size_bytes,
       if(size_bytes = 0, 100, 100 * sent_bytes / size_bytes) AS percent_done
FROM (SELECT DISTINCT * FROM progress_samples WHERE object_key IS NOT NULL)
LEFT JOIN sizes USING (run_id, object_key)
WINDOW so_far AS (PARTITION BY run_id, object_key ORDER BY t_us, sample_id)
"""


def _read_progress_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "progress_samples")
