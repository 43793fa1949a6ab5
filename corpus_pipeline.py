"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where the data directory ``sf_dir`` contains the ``labels``
and ``benchmark`` tables. All but the last return the retained documents with the input columns.
Every stage returns empty output for empty input, processes text of any length without truncation,
and accepts extra columns with any name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from lakehaul.llm import decontamination, packing, secret_scan, simhash, toxicity
from lakehaul.llm.frames import materialize, unique_column_prefix
from lakehaul.llm.queries import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop those it classifies as toxic.

    Each row, including duplicates, is scored on its text alone. Null or empty text gets the base
    rate, and a score equal to the threshold is dropped. Rows with a null id are excluded from
    training but are still scored.
    """
    model = toxicity.train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Null, empty and blank texts form one cluster. Null ids sort last, ties on id are broken by a
    hash of the text, and only one copy of a duplicate row is kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Each row, including duplicates, is evaluated on its text alone. Null and empty texts are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` where the text changes.

    All rows are kept, including duplicates, and null or empty texts are unchanged. Overlapping
    secrets are merged into one placeholder.
    """
    model = secret_scan.train_secret_model(secret_scan.build_training_samples(docs))
    redacted_col = unique_column_prefix(docs)
    n_chars = when(col(redacted_col) != col("text"), length(redacted_col)).otherwise(
        col("n_chars")
    )
    redacted_df = docs.withColumn(redacted_col, secret_scan.redacted("text", model))
    return redacted_df.withColumns(
        {"n_chars": n_chars, "text": col(redacted_col)}
    ).drop(redacted_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and split them into segments packed into 2,048-token sequences.

    Null or empty text produces only an end token. Null ids sort first, ties on id are broken by a
    hash of the text, and duplicate rows are packed once.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
