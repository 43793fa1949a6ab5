"""Predict the probability that a transfer fails, using features available when it starts."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour, log1p, substring_index

from lakehaul.defaults import MIB
from lakehaul.functions.paths import file_extension
from lakehaul.functions.times import to_utc_timestamp_ntz
from lakehaul.models.features import fit_and_save, hash_features
from lakehaul.operators.ledger import with_session
from lakehaul.operators.runs import deduplicate_results


def get_transfer_attempts(results: DataFrame, session_jobs: DataFrame) -> DataFrame:
    """Return the transfers that actually started, with a ``failed`` label and their endpoint if known."""
    started = results.filter("status IN ('done', 'failed') AND started_at IS NOT NULL")
    labelled = started.withColumn("failed", col("status") == "failed")
    attempts = deduplicate_results(
        labelled,
        "session_id",
        "local_path",
        "size_bytes",
        "started_at",
        "ended_at",
        "failed",
    )
    return with_session(attempts, session_jobs, "endpoint", how="left")


def train_failure_model(attempts: DataFrame, path: str) -> LogisticRegressionModel:
    """Fit and save a logistic regression. With no training data, it predicts 0.5 for every transfer."""
    features = _feature_columns()
    training_df = attempts.withColumns(features).select(
        *features, col("failed").cast("double").alias("label")
    )
    # Add one featureless example per class as a Laplace prior. This also ensures both classes are present.
    prior = attempts.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label"
    )
    smoothed = training_df.unionByName(prior, allowMissingColumns=True)
    return fit_and_save(LogisticRegression(), smoothed, path)


def score_failures(model: LogisticRegressionModel, transfers: DataFrame) -> DataFrame:
    """Add a ``risk`` score using only ``endpoint``, ``local_path``, ``size_bytes`` and ``started_at``."""
    features = _feature_columns()
    scored = model.transform(hash_features(transfers.withColumns(features), features))
    return scored.select(
        *transfers.columns, vector_to_array("probability")[1].alias("risk")
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "link": col("endpoint"),
        "mount": substring_index("local_path", "/", 3),
        "extension": file_extension("local_path"),
        "hour": hour(to_utc_timestamp_ntz("started_at")).cast("string"),
        "bulk": log1p(col("size_bytes") / (8 * MIB)),
    }
