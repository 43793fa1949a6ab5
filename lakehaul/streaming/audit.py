"""Streaming views of audit log lines, which may be late, duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, when

from lakehaul.operators.audit_events import to_event_table, parse_events
from lakehaul.streaming.live_table import LiveTable, StreamJob, upsert_by_key

_LINE_KEY_COLUMNS = ["log_name", "line_no"]
_FILE_STATE_SCHEMA = """
    log_name string, s3_key string, starts bigint, ends bigint, last_start_line bigint,
    size_bytes bigint
"""


def stream_audit_events(lines: DataFrame, folder: str) -> StreamJob:
    """Append each event to a typed table exactly once, skipping malformed lines."""
    events_df = to_event_table(parse_events(lines)).dropDuplicates(_LINE_KEY_COLUMNS)
    spark = lines.sparkSession
    path = f"{folder}/events"
    writer = events_df.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{folder}/progress"
    )
    return StreamJob(
        spark, writer, lambda: spark.read.schema(events_df.schema).parquet(path)
    )


def stream_unfinished_files(lines: DataFrame, folder: str) -> StreamJob:
    """Track files with more start events than end events in a log, to detect hung or killed runs."""
    key_columns = ["log_name", "s3_key"]
    table = LiveTable(
        lines.sparkSession,
        f"{folder}/files",
        _FILE_STATE_SCHEMA,
        upsert_by_key(*key_columns),
    )
    start_line = when(col("event") == "file_start", col("line_no"))
    file_state_df = (
        parse_events(
            lines, ["s3_key", "size"], ["file_start", "file_done", "file_error"]
        )
        .filter("s3_key IS NOT NULL")
        .drop("line_text")
        .dropDuplicates(_LINE_KEY_COLUMNS)
        .groupBy(*key_columns)
        .agg(
            count(start_line).alias("starts"),
            count_if(start_line.isNull()).alias("ends"),
            F.max(start_line).alias("last_start_line"),
            max_by("size", start_line).alias("size_bytes"),
        )
    )
    return StreamJob.per_batch(
        file_state_df,
        folder,
        table.commit,
        lambda: table.read().filter("starts > ends"),
    )
