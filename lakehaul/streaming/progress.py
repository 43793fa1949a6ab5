"""Streaming aggregations over progress samples.

Spark's keyed state would route all samples of a run through one task, and a single run can dominate
the stream. To avoid this skew, these jobs keep their state in tables and update it with the batch
operators, which split a hot key across tasks.
"""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, max_by, struct, when

from lakehaul import storage
from lakehaul.operators.joins import broadcast_if_small, join_lookup_table
from lakehaul.operators.ordering import running_max, with_running_aggregates
from lakehaul.operators.throughput import (
    FRAME_SECONDS,
    SAMPLE_COLUMNS,
    compute_activity_spans,
    frame_seconds_to_micros,
    merge_spans,
    rolling_speed,
)
from lakehaul.streaming.live_table import (
    LiveTable,
    StreamJob,
    overwrite_group_by_key,
    upsert_by_key,
)

# The samples in a run's latest window frame, plus one row that aggregates all earlier samples.
_FRAME_SCHEMA = """
    run_id string, sample_id bigint, t_us bigint, bytes_delta bigint, sample_count bigint,
    last_bytes_per_sec double, peak_bytes_per_sec double
"""
_METRIC_COLUMNS = ["sample_count", "last_bytes_per_sec", "peak_bytes_per_sec"]
# A burst that was merged into another leaves a tombstone row (null end_us) until the next snapshot.
_BURST_SCHEMA = "run_id string, start_us bigint, end_us bigint, sample_count bigint, total_bytes bigint"


def stream_speed(
    samples: DataFrame,
    folder: str,
    seconds: float = FRAME_SECONDS,
    *,
    in_order: bool = True,
) -> StreamJob:
    """Track each run's total bytes, rolling speed and peak speed, retaining only its latest frame of samples.

    Args:
        in_order: Whether a run's samples arrive in order across batches. If true, a sample that is
            not newer than the last one from an earlier batch is dropped as a duplicate. If false,
            the job keeps all sample IDs in state for deduplication and treats a late sample as if
            it came immediately after that last one.
    """
    spark = samples.sparkSession
    frame_us = frame_seconds_to_micros(seconds)
    frames_table = LiveTable(
        spark, f"{folder}/frames", _FRAME_SCHEMA, overwrite_group_by_key("run_id")
    )
    sort_key = struct("t_us", "sample_id")
    is_saved = col("batch_id").isNotNull()

    def aggregate_samples(rows: DataFrame, *group_cols: str) -> DataFrame:
        return rows.groupBy("run_id", *group_cols).agg(
            max_by("sample_id", sort_key).alias("sample_id"),
            F.max("t_us").alias("t_us"),
            F.sum("bytes_delta").alias("bytes_delta"),
            F.sum("sample_count").alias("sample_count"),
            max_by("last_bytes_per_sec", sort_key).alias("last_bytes_per_sec"),
            F.max("peak_bytes_per_sec").alias("peak_bytes_per_sec"),
        )

    def compute_updated_frames(incoming_df: DataFrame, batch_id: int) -> DataFrame:
        combined_df = incoming_df.unionByName(
            frames_table.changes(batch_id), allowMissingColumns=True
        )
        run_bounds_df = combined_df.groupBy("run_id").agg(
            F.max("batch_id").alias("saved_in"),
            F.max(when(is_saved, sort_key)).alias("saved_until"),
            F.max(when(~is_saved, col("t_us"))).alias("arrived_until_us"),
        )
        combined_df = join_lookup_table(
            combined_df,
            broadcast_if_small(run_bounds_df.filter("arrived_until_us IS NOT NULL")),
            ["run_id"],
        )
        if not in_order:
            earliest_us = when(~is_saved, col("saved_until.t_us") + 1)
            combined_df = combined_df.withColumn("t_us", greatest("t_us", earliest_us))
        is_new = col("saved_until").isNull() | (sort_key > col("saved_until"))
        current_df = combined_df.filter(
            is_new | (col("batch_id") == col("saved_in"))
        ).withColumn(
            "in_last_frame",
            col("t_us") >= greatest("saved_until.t_us", "arrived_until_us") - frame_us,
        )
        speed_df = rolling_speed(
            current_df, seconds, carry=[*_METRIC_COLUMNS, "in_last_frame"]
        ).withColumns(
            {
                "sample_count": coalesce("sample_count", lit(1)),
                "last_bytes_per_sec": coalesce("last_bytes_per_sec", "bytes_per_sec"),
                "peak_bytes_per_sec": coalesce("peak_bytes_per_sec", "bytes_per_sec"),
                "kept_sample": when(col("in_last_frame"), sort_key),
            }
        )
        return aggregate_samples(speed_df, "kept_sample").drop("kept_sample")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            nullcontext(batch_df) if in_order else _in_main_session(spark, batch_df)
        ) as incoming_df:
            frames_table.commit(compute_updated_frames(incoming_df, batch_id), batch_id)

    def read() -> DataFrame:
        return aggregate_samples(frames_table.read()).selectExpr(
            "run_id",
            "sample_count",
            "bytes_delta AS total_bytes",
            "t_us AS last_t_us",
            *_METRIC_COLUMNS[1:],
        )

    stream_df = samples if in_order else samples.dropDuplicates(["sample_id"])
    return StreamJob.per_batch(
        stream_df.select(*SAMPLE_COLUMNS), folder, process_batch, read
    )


def stream_activity_bursts(
    samples: DataFrame, folder: str, gap_seconds: float = FRAME_SECONDS
) -> StreamJob:
    """Sessionize each run's samples into activity bursts and track the stalls between them.

    Samples may be late, duplicated or out of order; a late sample can merge two bursts. A batch
    rewrites only the bursts within ``gap_seconds`` of the time range it covers for each run.
    """
    spark = samples.sparkSession
    gap_us = frame_seconds_to_micros(gap_seconds)
    burst_key_cols = ["run_id", "start_us"]
    upsert = upsert_by_key(*burst_key_cols)
    bursts_table = LiveTable(
        spark,
        f"{folder}/bursts",
        _BURST_SCHEMA,
        lambda rows: upsert(rows).dropna(subset="end_us"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _in_main_session(
            spark, compute_activity_spans(batch_df, gap_seconds)
        ) as spans_df:
            bounds_df = spans_df.groupBy("run_id").agg(
                (F.min("start_us") - gap_us).alias("from_us"),
                (F.max("end_us") + gap_us).alias("until_us"),
            )
            bounds_df = broadcast_if_small(bounds_df)
            existing_df = join_lookup_table(
                bursts_table.read(batch_id, bounds_df.select("run_id")),
                bounds_df,
                ["run_id"],
            )
            overlapping_df = existing_df.filter(
                "end_us >= from_us AND start_us <= until_us"
            ).select(*spans_df.columns)
            merged_df = merge_spans(spans_df.union(overlapping_df), gap_seconds).select(
                *spans_df.columns
            )
            bursts_table.commit(
                merged_df.join(
                    overlapping_df.select(*burst_key_cols), burst_key_cols, "full"
                ),
                batch_id,
            )

    def read() -> DataFrame:
        with_previous_end_df = with_running_aggregates(
            bursts_table.read(),
            ["run_id"],
            ["start_us"],
            before=running_max("end_us", include_own=False),
        )
        return with_previous_end_df.withColumn(
            "stall_before_us", col("start_us") - col("before")
        ).drop("before")

    deduplicated_df = samples.select(*SAMPLE_COLUMNS).dropDuplicates(["sample_id"])
    return StreamJob.per_batch(deduplicated_df, folder, process_batch, read)


@contextmanager
def _in_main_session(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Reload rows in the main session, since stateful micro-batches lack the AQE needed to split hot keys."""
    with storage.temporary_folder(spark, "batch") as temp_dir:
        rows.write.parquet(f"{temp_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")
