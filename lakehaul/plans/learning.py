"""Models trained on the transfer history."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakehaul.models import durations, error_templates, failure_risk
from lakehaul.plans.runs import RESULTS_CTE
from lakehaul.plans.sessions import read_session_jobs
from lakehaul.sources.tables import read_table
from lakehaul.storage import new_scratch_path

__all__ = [
    "fit_transfer_time",
    "learn_error_templates",
    "predict_failures",
    "predict_run_time",
]

# Default train/test cutoff: models train on rows before this timestamp and score the rest.
DEFAULT_SPLIT = datetime(2025, 3, 22, tzinfo=timezone.utc)


def fit_transfer_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each endpoint's per-file overhead and seconds per MiB from completed transfers."""
    results = read_table(spark, data_dir, "transfer_results")
    return durations.fit_transfer_time(results, read_session_jobs(spark, data_dir))


FIT_TRANSFER_TIME_SQL = f"""
WITH {RESULTS_CTE},
points AS (
    SELECT endpoint, sent_bytes / 1048576 AS x, seconds AS y
    FROM results JOIN upload_sessions USING (session_id) JOIN upload_jobs USING (job_id)
    WHERE status = 'done' AND started_at IS NOT NULL),
fitted AS (
    SELECT endpoint, regr_intercept(y, x) AS overhead_s, regr_slope(y, x) AS seconds_per_mib
    FROM points GROUP BY endpoint HAVING count(DISTINCT x) > 1)
SELECT endpoint, count(*) AS transfers, overhead_s, seconds_per_mib,
       sqrt(avg((y - overhead_s - seconds_per_mib * x) ** 2)) AS rmse_s
FROM points LEFT JOIN fitted USING (endpoint) GROUP BY endpoint, overhead_s, seconds_per_mib
"""


def predict_failures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Train and save a failure model on transfers that ended before ``split``; score the rest."""
    results = read_table(spark, data_dir, "transfer_results")
    attempts = failure_risk.get_transfer_attempts(
        results, read_session_jobs(spark, data_dir)
    )
    is_train = col("ended_at") < lit(split)
    out_dir = out_dir or new_scratch_path(spark, "failure-model")
    model = failure_risk.train_failure_model(attempts.filter(is_train), out_dir)
    predictions = failure_risk.score_failures(model, attempts.filter(~is_train))
    return predictions.select("result_id", "failed", "risk")


def predict_run_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Train and save a duration model on runs that started before ``split``; score the rest."""
    results = read_table(spark, data_dir, "transfer_results")
    runs = durations.get_run_durations(results, read_session_jobs(spark, data_dir))
    is_train = col("started_at") < lit(split)
    out_dir = out_dir or new_scratch_path(spark, "run-time-model")
    model = durations.train_run_time_model(runs.filter(is_train), out_dir)
    predictions = durations.predict_run_time(model, runs.filter(~is_train))
    return predictions.select(
        "run_id", "file_count", "total_bytes", "actual_s", "predicted_s"
    )


def learn_error_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring templates from all error messages, flagging rare and new ones."""
    messages = error_templates.extract_error_messages(
        read_table(spark, data_dir, "transfer_results"),
        read_table(spark, data_dir, "audit_lines"),
    )
    return error_templates.learn_templates(messages)
