"""Compute speed and progress over time from progress samples.

See ``schemas.PROGRESS_SAMPLES``. A run's samples are ordered by ``t_us``, then ``sample_id``.
Samples that were delivered more than once are deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    least,
    lit,
    try_divide,
    when,
)

from lakehaul.functions.columns import (
    ColumnOrName,
    column,
    coalesce_zero,
    percent,
    sum_if,
)
from lakehaul.functions.times import MICROS_PER_SECOND, transfer_rate
from lakehaul.operators.joins import join_lookup_table
from lakehaul.operators.ordering import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from lakehaul.operators.runs import deduplicate_results
from lakehaul.storage import materialize, observe

# Length of the trailing window frame used to compute rolling speed.
FRAME_SECONDS = 5

SAMPLE_COLUMNS = ["sample_id", "run_id", "t_us", "bytes_delta"]


def rolling_speed(
    samples: DataFrame, seconds: float = FRAME_SECONDS, carry: Sequence[str] = ()
) -> DataFrame:
    """Compute each sample's speed over the trailing ``seconds`` and the run's cumulative ``sent_bytes``.

    The speed is the window frame's bytes divided by the time between its oldest and newest samples.
    A frame with one sample falls back to the run's overall speed. Columns in ``carry`` pass through.

    Each sample is exploded into two boundary events, one for the start of its frame and one for the
    end. Frame totals are the difference between the running totals at those events, so the cost is
    linear regardless of frame size, and a frame can span any number of partitions.
    """
    is_frame_end = col("closes")
    deduped, observation = observe(
        samples.select(*SAMPLE_COLUMNS, *carry).distinct(), rows=count("*")
    )
    boundaries = (
        materialize(deduped)
        .withColumn("closes", explode(lit([False, True])))
        .withColumn(
            "at_us",
            col("t_us")
            - when(is_frame_end, 0).otherwise(frame_seconds_to_micros(seconds)),
        )
    )
    running_totals = with_running_aggregates(
        boundaries,
        ["run_id"],
        ["at_us", "closes", "sample_id"],
        2 * observation.get["rows"],
        samples_so_far=running_sum(is_frame_end.cast("int")),
        bytes_so_far=running_sum(when(is_frame_end, col("bytes_delta"))),
        next_sample_us=running_min(when(is_frame_end, col("t_us")), reverse=True),
    )
    sign = when(is_frame_end, 1).otherwise(-1)
    frames = running_totals.groupBy(*deduped.columns).agg(
        F.sum(sign * col("samples_so_far")).alias("frame_samples"),
        F.sum(sign * col("bytes_so_far")).alias("frame_bytes"),
        sum_if(is_frame_end, "bytes_so_far").alias("sent_bytes"),
        F.min("next_sample_us").alias("oldest_us"),
    )
    speed = when(
        col("frame_samples") > 1,
        _bytes_per_second("frame_bytes", col("t_us") - col("oldest_us")),
    ).otherwise(_bytes_per_second("sent_bytes", "t_us"))
    return frames.withColumn("bytes_per_sec", speed).drop("oldest_us")


def frame_seconds_to_micros(seconds: float) -> int:
    """Convert a frame length from seconds to microseconds, the unit of ``t_us``."""
    return round(seconds * MICROS_PER_SECOND)


def peak_speed(samples: DataFrame, seconds: float = FRAME_SECONDS) -> DataFrame:
    """Return each run's maximum :func:`rolling_speed` and its overall speed."""
    return (
        rolling_speed(samples, seconds)
        .groupBy("run_id")
        .agg(
            count("*").alias("sample_count"),
            F.max("sent_bytes").alias("total_bytes"),
            F.max("bytes_per_sec").alias("peak_bytes_per_sec"),
            _bytes_per_second(F.max("sent_bytes"), F.max("t_us")).alias(
                "overall_bytes_per_sec"
            ),
        )
    )


def run_progress(samples: DataFrame, results: DataFrame) -> DataFrame:
    """Compute run progress at each sample: cumulative bytes, percent done, overall speed and ETA.

    Skipped files count as progress from the start. The ETA is based on the rolling speed.
    """
    totals = (
        deduplicate_results(results, "run_id", "status", "size_bytes")
        .groupBy("run_id")
        .agg(
            F.sum("size_bytes").alias("total_bytes"),
            sum_if(col("status") == "skipped", "size_bytes").alias("skipped_bytes"),
        )
    )
    processed_bytes = col("sent_bytes") + coalesce_zero("skipped_bytes")
    remaining_bytes = col("total_bytes") - least(processed_bytes, "total_bytes")
    return join_lookup_table(rolling_speed(samples), totals, ["run_id"], "left").select(
        "sample_id",
        "run_id",
        "sent_bytes",
        processed_bytes.alias("advanced_bytes"),
        "total_bytes",
        percent(processed_bytes, "total_bytes").alias("percent_done"),
        _bytes_per_second("sent_bytes", "t_us").alias("overall_bytes_per_sec"),
        try_divide(remaining_bytes, "bytes_per_sec").alias("eta_s"),
    )


def file_progress(samples: DataFrame, results: DataFrame) -> DataFrame:
    """Compute each file's progress at each of its samples. Progress resets to zero for every run."""
    key_cols = ["run_id", "object_key"]
    running_totals = with_running_aggregates(
        samples.filter("object_key IS NOT NULL").distinct(),
        key_cols,
        ["t_us", "sample_id"],
        step=running_sum(lit(1)),
        sent_bytes=running_sum("bytes_delta"),
    )
    file_sizes = results.groupBy(*key_cols).agg(F.max("size_bytes").alias("size_bytes"))
    percent_done = when(col("size_bytes") == 0, 100.0).otherwise(
        percent("sent_bytes", "size_bytes")
    )
    return join_lookup_table(running_totals, file_sizes, key_cols, "left").select(
        "sample_id",
        *key_cols,
        "step",
        "sent_bytes",
        "size_bytes",
        percent_done.alias("percent_done"),
    )


def compute_activity_spans(
    samples: DataFrame, gap_seconds: float = FRAME_SECONDS
) -> DataFrame:
    """Aggregate samples into one span per run and tumbling window of ``gap_seconds``.

    The samples must already be deduplicated.
    """
    window_index = expr(f"t_us div {frame_seconds_to_micros(gap_seconds)} AS stretch")
    spans = samples.groupBy("run_id", window_index).agg(
        F.min("t_us").alias("start_us"),
        F.max("t_us").alias("end_us"),
        count("*").alias("sample_count"),
        F.sum("bytes_delta").alias("total_bytes"),
    )
    return spans.drop("stretch")


def merge_spans(spans: DataFrame, gap_seconds: float = FRAME_SECONDS) -> DataFrame:
    """Merge each run's spans into bursts separated by more than ``gap_seconds`` of inactivity.

    Bursts are also valid input spans, so they can be merged incrementally with new spans.
    """
    agg_exprs = [
        F.max("end_us").alias("end_us"),
        F.sum("sample_count").alias("sample_count"),
        F.sum("total_bytes").alias("total_bytes"),
    ]
    spans_with_prev_end = with_running_aggregates(
        materialize(spans.groupBy("run_id", "start_us").agg(*agg_exprs)),
        ["run_id"],
        ["start_us"],
        reached_us=running_max("end_us", include_own=False),
    )
    gap_us = col("start_us") - col("reached_us")
    is_new_burst = gap_us.isNull() | (gap_us > frame_seconds_to_micros(gap_seconds))
    burst_start = running_max(when(is_new_burst, col("start_us")))
    return (
        with_running_aggregates(
            spans_with_prev_end, ["run_id"], ["start_us"], burst_start=burst_start
        )
        .groupBy("run_id", "burst_start")
        .agg(*agg_exprs, F.max(when(is_new_burst, gap_us)).alias("stall_before_us"))
        .withColumnRenamed("burst_start", "start_us")
    )


def _bytes_per_second(byte_count: ColumnOrName, elapsed_us: ColumnOrName) -> Column:
    return transfer_rate(byte_count, column(elapsed_us) / MICROS_PER_SECOND)
