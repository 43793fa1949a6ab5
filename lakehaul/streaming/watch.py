"""Monitor a running lakehaul upload using only its log and progress samples."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from lakehaul.functions.columns import coalesce_zero
from lakehaul.operators.audit_events import LOG_SUFFIX, parse_events
from lakehaul.sources.tables import read_table_stream
from lakehaul.streaming.live_table import LiveTable, StreamJob, upsert_by_key
from lakehaul.streaming.progress import stream_speed
from lakehaul.transfer.state import StateFolder

WATCHED_FILES_SCHEMA = """
    object_key string, size_bytes bigint, sample_count bigint, sent_bytes bigint, last_event string
"""

_FILE_EVENTS = ("file_start", "file_skipped", "file_done", "file_error")


class RunMonitor(NamedTuple):
    """The two streaming jobs that monitor a run.

    Attributes:
        files: Each file's size, sample count, bytes sent and ``last_event``. The event remains
            ``file_start`` until the file has a result, which identifies the files left unfinished
            by a hung or killed run.
        speed: The run's total bytes, rolling speed and peak speed.
    """

    files: StreamJob
    speed: StreamJob


def watch_run(
    spark: SparkSession, state_dir: str, run_id: str, folder: str
) -> RunMonitor:
    """Create the monitoring jobs for a run that has already started, storing their state in ``folder``."""
    state = StateFolder(spark, state_dir)
    samples_df = read_table_stream(spark, state.samples_dir(run_id), "progress_samples")
    raw_log_df = spark.readStream.text(state.log_dir(run_id), recursiveFileLookup=True)
    log_lines_df = raw_log_df.select(
        lit(run_id + LOG_SUFFIX).alias("log_name"), col("value").alias("line_text")
    )
    return RunMonitor(
        _stream_file_progress(log_lines_df, samples_df, f"{folder}/files"),
        stream_speed(samples_df, f"{folder}/speed", in_order=False),
    )


def _stream_file_progress(
    log_lines_df: DataFrame, samples_df: DataFrame, folder: str
) -> StreamJob:
    table = LiveTable(
        log_lines_df.sparkSession,
        f"{folder}/table",
        WATCHED_FILES_SCHEMA,
        upsert_by_key("object_key"),
    )
    parsed_df = parse_events(log_lines_df, ["s3_key", "size"], _FILE_EVENTS)
    events_df = parsed_df.selectExpr("s3_key AS object_key", "event", "size")
    byte_deltas_df = samples_df.dropDuplicates(["sample_id"]).select(
        "object_key", "bytes_delta"
    )
    file_progress_df = (
        events_df.unionByName(byte_deltas_df, allowMissingColumns=True)
        .groupBy("object_key")
        .agg(
            F.max("size").alias("size_bytes"),
            count("bytes_delta").alias("sample_count"),
            coalesce_zero(F.sum("bytes_delta")).alias("sent_bytes"),
            expr(
                "coalesce(max(nullif(event, 'file_start')), max(event)) AS last_event"
            ),
        )
    )
    return StreamJob.per_batch(file_progress_df, folder, table.commit, table.read)
