"""Feature hashing and training helpers shared by the transfer models."""

from collections.abc import Iterable

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from lakehaul import storage

# Feature hashing avoids a pass to index categories and handles categories unseen during training.
NUM_HASH_FEATURES = 4096
# Training converges when an iteration's relative improvement in loss falls below this threshold.
TOLERANCE = 1e-6
# Spark ML also requires an iteration limit. Reaching it raises instead of returning an unconverged model.
DIVERGED_PASSES = 100_000


def hash_features(df: DataFrame, input_cols: Iterable[str]) -> DataFrame:
    """Add a hashed ``features`` vector. Strings are treated as categorical and nulls are ignored."""
    hasher = FeatureHasher(
        inputCols=list(input_cols), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return hasher.transform(df)


def fit_and_save(estimator: Estimator, training_df: DataFrame, path: str) -> Model:
    """Fit a linear model of ``label`` on all other columns, save it, and return the reloaded model.

    Regularization acts as a standard normal prior on each weight, so it weakens as the training set grows.
    """
    input_cols = [name for name in training_df.columns if name != "label"]
    training_df, observation = storage.observe(training_df, rows=count("*"))
    training_df = hash_features(storage.materialize(training_df), input_cols)
    estimator.setRegParam(1 / observation.get["rows"]).setStandardization(False)
    model = estimator.setTol(TOLERANCE).setMaxIter(DIVERGED_PASSES).fit(training_df)
    if model.summary.totalIterations >= DIVERGED_PASSES:
        raise ArithmeticError(
            f"The model did not converge in {DIVERGED_PASSES} passes."
        )
    model.save(path)
    # A freshly fitted model references its training data and session, so it cannot be serialized to tasks.
    return type(model).load(path)
