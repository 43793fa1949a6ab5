"""Streaming aggregations over transfer results, which may be late, duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, window

from lakehaul.operators.ledger import (
    MERGED_LEDGER_SCHEMA,
    fold_ledger,
    get_ledger_updates,
)
from lakehaul.operators.runs import newly_sent_bytes, status_counts, with_bucket_label
from lakehaul.streaming.live_table import LiveTable, StreamJob, upsert_by_key

_COUNTER_SCHEMA = """
    run_id string, done_files bigint, failed_files bigint, skipped_files bigint,
    transferred_bytes bigint, last_ended_at timestamp
"""
_WINDOW_SCHEMA = """
    bucket_name string, window_start timestamp, done_files bigint, failed_files bigint,
    sent_bytes bigint
"""


def stream_run_counters(results: DataFrame, folder: str) -> StreamJob:
    """Track each run's done, failed and skipped file counts and its transferred bytes."""
    table = LiveTable(
        results.sparkSession,
        f"{folder}/counters",
        _COUNTER_SCHEMA,
        upsert_by_key("run_id"),
    )
    counters_df = (
        results.select("result_id", "run_id", "status", "transferred_bytes", "ended_at")
        .dropDuplicates(["result_id"])
        .groupBy("run_id")
        .agg(
            *status_counts(),
            F.sum("transferred_bytes").alias("transferred_bytes"),
            F.max("ended_at").alias("last_ended_at"),
        )
    )
    return StreamJob.per_batch(counters_df, folder, table.commit, table.read)


def stream_bucket_throughput(
    results: DataFrame, folder: str, sessions: DataFrame, window_seconds: int = 300
) -> StreamJob:
    """Track throughput and failure rate per bucket and tumbling window, including late results.

    Each result is attributed entirely to the window in which it ended. Skipped files are excluded.
    """

    def aggregate_by_bucket_window(df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("done_files", "failed_files", "sent_bytes")
        ]
        return df.groupBy("bucket_name", "window_start").agg(*sum_exprs)

    table = LiveTable(
        results.sparkSession,
        f"{folder}/windows",
        _WINDOW_SCHEMA,
        aggregate_by_bucket_window,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by session so that a high-volume session contributes only a few rows to the join.
        window_start = window("ended_at", f"{window_seconds} seconds")["start"].alias(
            "window_start"
        )
        session_totals_df = (
            batch_df.select("*", window_start)
            .groupBy("session_id", "window_start")
            .agg(*status_counts(), F.sum("sent_bytes").alias("sent_bytes"))
        )
        table.commit(
            aggregate_by_bucket_window(with_bucket_label(session_totals_df, sessions)),
            batch_id,
        )

    def read() -> DataFrame:
        return table.read().withColumns(
            {
                "bytes_per_sec": col("sent_bytes") / window_seconds,
                "failure_rate": expr("failed_files / (done_files + failed_files)"),
            }
        )

    transfers_df = results.filter("status <> 'skipped'").select(
        "result_id",
        "session_id",
        "status",
        "ended_at",
        newly_sent_bytes().alias("sent_bytes"),
    )
    return StreamJob.per_batch(
        transfers_df.dropDuplicates(["result_id"]), folder, process_batch, read
    )


def stream_ledger_merge(
    results: DataFrame, folder: str, ledger: DataFrame
) -> StreamJob:
    """Merge results into a copy of ``ledger``, so that stopping at any time leaves resumable state.

    The merge is ordered by each result's end time, so the job needs no deduplication state.
    """
    table = LiveTable(
        results.sparkSession, f"{folder}/ledger", MERGED_LEDGER_SCHEMA, fold_ledger
    )
    table.seed(ledger)
    return StreamJob.per_batch(
        get_ledger_updates(results), folder, table.commit, table.read
    )
