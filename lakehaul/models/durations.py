"""Regression models that estimate transfer and run durations from historical results."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, greatest, least, log

from lakehaul.defaults import MIB
from lakehaul.functions.times import seconds_between
from lakehaul.models.features import fit_and_save, hash_features
from lakehaul.operators.ledger import with_session
from lakehaul.operators.runs import deduplicate_results, newly_sent_bytes
from lakehaul.operators.statistics import fit_linear_regression
from lakehaul.storage import create_single_row_df

# Baseline estimates of link performance, which the run time model corrects for each endpoint.
_ESTIMATED_SECONDS_PER_FILE = 0.1
_ESTIMATED_SECONDS_PER_MIB = 0.1


def fit_transfer_time(results: DataFrame, session_jobs: DataFrame) -> DataFrame:
    """Fit each endpoint's fixed per-file ``overhead_s`` and ``seconds_per_mib`` by least squares."""
    completed = results.filter(
        "status = 'done' AND started_at IS NOT NULL"
    ).withColumns(
        {"x": newly_sent_bytes() / MIB, "y": seconds_between("started_at", "ended_at")}
    )
    points = with_session(
        deduplicate_results(completed, "session_id", "x", "y"), session_jobs, "endpoint"
    )
    return fit_linear_regression(points, ["endpoint"]).selectExpr(
        "endpoint",
        "points AS transfers",
        "intercept AS overhead_s",
        "slope AS seconds_per_mib",
        "rmse AS rmse_s",
    )


def get_run_durations(results: DataFrame, session_jobs: DataFrame) -> DataFrame:
    """Return the planned workload, start time and duration (``actual_s``) of each run of a known job."""
    started = results.filter("started_at IS NOT NULL")
    runs = (
        deduplicate_results(
            started, "run_id", "session_id", "size_bytes", "started_at", "ended_at"
        )
        .groupBy("run_id", "session_id")
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("size_bytes").alias("largest_bytes"),
            F.min("started_at").alias("started_at"),
            seconds_between(F.min("started_at"), F.max("ended_at")).alias("actual_s"),
        )
    )
    return with_session(
        runs.filter("actual_s > 0"), session_jobs, "endpoint", "concurrency"
    )


def train_run_time_model(runs: DataFrame, path: str) -> LinearRegressionModel:
    """Fit and save a regression on the log ratio of actual run time to the baseline estimate.

    Huber loss limits the influence of outliers such as stalled and cancelled runs. With no training
    data, the model applies no correction and predicts the baseline.
    """
    features = _feature_columns()
    training_df = runs.withColumns(features).select(
        *features, log(col("actual_s") / _estimate_baseline_seconds()).alias("label")
    )
    prior = create_single_row_df(runs.sparkSession, label=0.0)
    smoothed = training_df.unionByName(prior, allowMissingColumns=True)
    return fit_and_save(LinearRegression(loss="huber", epsilon=1.1), smoothed, path)


def predict_run_time(model: LinearRegressionModel, runs: DataFrame) -> DataFrame:
    """Add ``predicted_s``, based on the sizes, endpoint and concurrency of each run."""
    features = _feature_columns()
    scored = model.transform(hash_features(runs.withColumns(features), features))
    predicted_s = _estimate_baseline_seconds() * exp("prediction")
    return scored.select(*runs.columns, predicted_s.alias("predicted_s"))


def _estimate_serial_seconds(file_count: Column | int, bytes_column: str) -> Column:
    return (
        col(bytes_column) / MIB * _ESTIMATED_SECONDS_PER_MIB
        + file_count * _ESTIMATED_SECONDS_PER_FILE
    )


def _estimate_baseline_seconds() -> Column:
    """Estimate run time as serial time divided by concurrency, but at least the largest file's time."""
    parallel_seconds = _estimate_serial_seconds(col("file_count"), "total_bytes") / col(
        "concurrency"
    )
    return greatest(parallel_seconds, _estimate_serial_seconds(1, "largest_bytes"))


def _feature_columns() -> dict[str, Column]:
    overhead_seconds = col("file_count") * _ESTIMATED_SECONDS_PER_FILE
    return {
        "link": col("endpoint"),
        "overhead_share": overhead_seconds
        / _estimate_serial_seconds(col("file_count"), "total_bytes"),
        "connections": log(least("concurrency", "file_count")),
        "files": log("file_count"),
        "guess": log(_estimate_baseline_seconds()),
    }
