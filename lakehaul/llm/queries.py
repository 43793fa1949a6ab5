"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and returns a report on a full table.

The data directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
Jobs that train a model hold out a fixed fraction of the documents, so their output also evaluates it.
Large outputs such as texts and token ids are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from lakehaul import storage
from lakehaul.llm import (
    decontamination,
    language_id,
    ngram_model,
    packing,
    quality,
    secret_scan,
    simhash,
    substring_dedup,
    toxicity,
    warc,
)
from lakehaul.llm.frames import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with one fifth of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed by dropping all repeated 200-byte substrings."""
    return substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each document's log probability under a trigram model.

    The model is trained with one seventh of the documents held out and is saved to ``out_dir``.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model_dir = out_dir or storage.new_scratch_path(spark, "ngram-model")
    model, scores = ngram_model.train_and_score(docs, held_out, model_dir)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        expr("pow(10, -score / n_tokens) AS perplexity"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained with a quarter of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    models = language_id.train_language_models(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, models)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and report the position of each document chunk."""
    return packing.pack_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: match counts per pattern, a digest of those matches, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.train_secret_model(secret_scan.build_training_samples(docs))
    pattern_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        formatted = transform(
            secrets,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(formatted, ",")

    return secret_scan.find_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents pass the weighted rule vote. Very short or repetitive ones always fail."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    signals = materialize(quality.add_quality_signals(docs).drop("text"), "signals")
    base_failed = expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return quality.score_quality(signals, quality.fit_label_model(signals)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        col("quality").alias("quality_probability"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark items, with a digest of the item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in ``out_dir``, then read them back and report each record."""
    archive_dir = out_dir or storage.new_scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = materialize(
        warc.read_archives(spark, archive_dir, payloads=False), "entries"
    )
    return warc.resolve_revisits(records).selectExpr(
        "bigint(page_id) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(refers_to) AS refers_to",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))
