"""Reports on transfer results: run summaries, errors, concurrency and stragglers.

See ``schemas.TRANSFER_RESULTS``. Every report deduplicates results that were delivered more than once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    substring_index,
    timestamp_micros,
    trim,
    unix_micros,
    when,
    xxhash64,
)

from lakehaul.defaults import MIB
from lakehaul.functions.formatting import (
    format_duration,
    format_size,
    format_speed,
    format_timestamp,
)
from lakehaul.functions.paths import parent_folder
from lakehaul.functions.times import (
    MICROS_PER_SECOND,
    seconds_between,
    transfer_rate,
    to_utc_timestamp_ntz,
)
from lakehaul.operators.joins import broadcast_if_small, join_lookup_table
from lakehaul.operators.ledger import FILE_KEY_COLUMNS, with_session
from lakehaul.operators.ordering import (
    running_sum,
    top_n_per_group,
    with_running_aggregates,
)
from lakehaul.operators.statistics import exact_median
from lakehaul.storage import materialize

# Maximum number of errors shown in a run summary.
MAX_DISPLAYED_ERRORS = 20

UNKNOWN_BUCKET = "(unknown)"
NO_ERROR_TEXT = "(none)"

# HyperLogLog sketches of 2^14 registers have a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def deduplicate_results(results: DataFrame, *columns: str) -> DataFrame:
    """Select ``result_id`` and ``columns`` and drop duplicates. Only these columns are shuffled."""
    return results.select("result_id", *columns).distinct()


def status_counts() -> list[Column]:
    """Return aggregate expressions for ``done_files``, ``failed_files`` and ``skipped_files``."""
    return [
        count_if(col("status") == status).alias(f"{status}_files")
        for status in ("done", "failed", "skipped")
    ]


def newly_sent_bytes() -> Column:
    """Return the bytes a transfer sent over the network, excluding resumed chunks."""
    return col("transferred_bytes") - col("resumed_bytes")


def run_summary(results: DataFrame) -> DataFrame:
    """Summarize each run: file counts by status, bytes, start and end, wall time and average speed.

    Transferred bytes include resumed chunks and the chunks of files that later failed.
    """
    columns = ["status", "size_bytes", "transferred_bytes", "resumed_bytes"]
    totals = (
        deduplicate_results(
            results, "run_id", "session_id", "started_at", "ended_at", *columns
        )
        .groupBy("run_id")
        .agg(
            F.max("session_id").alias("session_id"),
            F.min(coalesce("started_at", "ended_at")).alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            count("*").alias("total_files"),
            *status_counts(),
            F.sum("size_bytes").alias("total_bytes"),
            F.sum("transferred_bytes").alias("transferred_bytes"),
            F.sum("resumed_bytes").alias("resumed_bytes"),
        )
    )
    elapsed_s = seconds_between("started_at", "ended_at")
    return totals.withColumns(
        {
            "elapsed_s": elapsed_s,
            "avg_bytes_per_sec": transfer_rate("transferred_bytes", elapsed_s),
            "with_errors": col("failed_files") > 0,
        }
    )


def error_report(results: DataFrame, limit: int = MAX_DISPLAYED_ERRORS) -> DataFrame:
    """Return each run's first ``limit`` failures in completion order, with the number omitted."""
    failures = _get_failed_results(
        results, "run_id", "object_key", "local_path", "ended_at", "error_text"
    )
    totals = failures.groupBy("run_id").agg(count("*").alias("total_errors"))
    first_failures = top_n_per_group(
        failures, ["run_id"], ["ended_at", "object_key", "result_id"], limit
    )
    return first_failures.join(totals, "run_id").select(
        "run_id",
        "position",
        "local_path",
        "error_text",
        "total_errors",
        greatest(col("total_errors") - limit, lit(0)).alias("more_errors"),
    )


def error_breakdown(results: DataFrame, sessions: DataFrame) -> DataFrame:
    """Aggregate failures by bucket and ``error_class`` (the error text before the first colon).

    A failure counts as ``healed`` if the same session later uploaded that key successfully.
    """
    latest_successes = (
        results.filter("status = 'done'")
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(F.max("ended_at").alias("done_at"))
    )
    failures = _get_failed_results(
        results, "run_id", *FILE_KEY_COLUMNS, "ended_at", "error_text"
    )
    error_prefix = trim(substring_index("error_text", ":", 1))
    return (
        with_bucket_label(
            join_lookup_table(failures, latest_successes, FILE_KEY_COLUMNS, "left"),
            sessions,
        )
        .withColumn(
            "error_class",
            when(error_prefix != "", error_prefix).otherwise(NO_ERROR_TEXT),
        )
        .groupBy("bucket_name", "error_class")
        .agg(
            count("*").alias("failures"),
            count_distinct("run_id").alias("runs"),
            count_distinct("object_key").alias("files"),
            count_if(col("done_at") > col("ended_at")).alias("healed"),
            F.min("ended_at").alias("first_at"),
            F.max("ended_at").alias("last_at"),
        )
    )


def with_bucket_label(results: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the session's ``bucket_name``, or a placeholder if the session is unknown."""
    joined = with_session(results, sessions, "bucket_name", how="left")
    return joined.fillna({"bucket_name": UNKNOWN_BUCKET})


def readable_results(results: DataFrame) -> DataFrame:
    """Format each result's size, duration, speed and end time for reports and logs."""
    elapsed_s = seconds_between("started_at", "ended_at")
    return (
        deduplicate_results(
            results, "size_bytes", "transferred_bytes", "started_at", "ended_at"
        )
        .withColumn("bytes_per_sec", transfer_rate("transferred_bytes", elapsed_s))
        .select(
            "result_id",
            format_size("size_bytes").alias("size_human"),
            format_duration(elapsed_s).alias("elapsed_human"),
            "bytes_per_sec",
            format_speed("bytes_per_sec").alias("speed_human"),
            format_timestamp("ended_at", "iso").alias("ended_iso"),
            format_timestamp("ended_at", "stamp").alias("ended_stamp"),
        )
    )


def peak_concurrency(results: DataFrame) -> DataFrame:
    """Compute each run's peak number of concurrent transfers and the mean over its busy time.

    Intervals are half-open: a transfer that ends exactly when another starts does not overlap it.
    """
    intervals = deduplicate_results(results, "run_id", "started_at", "ended_at")
    deltas = (
        intervals.filter("started_at < ended_at")
        .selectExpr(
            "run_id", "stack(2, started_at, 1, ended_at, -1) AS (instant, step)"
        )
        .groupBy("run_id", unix_micros("instant").alias("at_us"))
        .agg(F.sum("step").alias("change"), count_if(col("step") > 0).alias("starts"))
    )
    counts = with_running_aggregates(
        materialize(deltas), ["run_id"], ["at_us"], active=running_sum("change")
    )
    # The total duration of the intervals is sum(ends) - sum(starts), which avoids a lag or lead.
    # Cast to decimal because sums of epoch microseconds overflow a bigint.
    at_us = col("at_us").cast("decimal(20, 0)")
    is_busy_end = col("active") == 0
    is_busy_start = col("active") == col("change")
    busy_us = F.sum(when(is_busy_end, at_us).when(is_busy_start, -at_us)).cast("double")
    active_us = F.sum(-at_us * col("change")).cast("double")
    earliest_peak_us = F.min(struct(-col("active"), "at_us"))["at_us"]
    return counts.groupBy("run_id").agg(
        F.sum("starts").alias("transfers"),
        F.max("active").alias("peak_active"),
        timestamp_micros(earliest_peak_us).alias("peak_at"),
        (busy_us / MICROS_PER_SECOND).alias("busy_s"),
        (active_us / busy_us).alias("mean_active"),
    )


def slow_transfers(
    results: DataFrame,
    sessions: DataFrame,
    median_fraction: float = 0.5,
    min_bytes: int = MIB,
) -> DataFrame:
    """Return completed transfers slower than ``median_fraction`` of their bucket's exact median speed.

    Transfers that sent fewer than ``min_bytes`` are excluded because latency dominates their timing.
    """
    eligible = results.filter("status = 'done' AND started_at < ended_at").filter(
        newly_sent_bytes() >= min_bytes
    )
    speed = transfer_rate(newly_sent_bytes(), seconds_between("started_at", "ended_at"))
    speeds = deduplicate_results(
        eligible.withColumn("bytes_per_sec", speed),
        "run_id",
        *FILE_KEY_COLUMNS,
        "bytes_per_sec",
    )
    speeds = materialize(with_session(speeds, sessions, "bucket_name"))
    median_col = "median_bytes_per_sec"
    medians = exact_median(speeds, ["bucket_name"], "bytes_per_sec", median_col)
    return (
        join_lookup_table(speeds, broadcast_if_small(medians), ["bucket_name"])
        .filter(col("bytes_per_sec") < col(median_col) * median_fraction)
        .select(
            "result_id",
            "run_id",
            "bucket_name",
            "object_key",
            "bytes_per_sec",
            median_col,
        )
    )


def count_distinct_objects_by_day(results: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count uploads per bucket and UTC day, with approximate daily and cumulative distinct keys.

    Each day is aggregated into one HyperLogLog sketch, so the window that unions the sketches
    processes only one row per bucket and day.
    """
    completed = results.filter("status = 'done'").withColumns(
        {
            "key_hash": xxhash64("object_key"),
            "upload_day": to_utc_timestamp_ntz("ended_at").cast("date"),
        }
    )
    daily_sketches = (
        deduplicate_results(completed, "session_id", "key_hash", "upload_day")
        .transform(with_session, sessions, "bucket_name")
        .groupBy("bucket_name", "upload_day")
        .agg(
            count("*").alias("uploads"),
            hll_sketch_agg("key_hash", _HLL_LG_CONFIG_K).alias("keys"),
        )
    )
    running_sketch = hll_union_agg("keys").over(
        Window.partitionBy("bucket_name").orderBy("upload_day")
    )
    return daily_sketches.select(
        "bucket_name",
        "upload_day",
        "uploads",
        hll_sketch_estimate("keys").alias("keys_that_day"),
        hll_sketch_estimate(running_sketch).alias("keys_to_date"),
    )


def find_top_failing_folders(results: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return source folders with at least ``min_share`` of all failures, with approximate counts.

    A fixed-size frequent-items sketch avoids counting every folder. Its error is below a quarter
    of ``min_share``, so no folder with less than half of ``min_share`` is reported.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(20 / min_share)
    folders = _get_failed_results(
        results.withColumn("folder", parent_folder("local_path")), "folder"
    )
    sketch = folders.agg(
        count("*").alias("failures"),
        expr(f"approx_top_k(folder, {top_k}, {max_items_tracked})").alias("top"),
    )
    return (
        sketch.select("failures", inline("top").alias("folder_path", "approx_failures"))
        .filter(col("approx_failures") >= col("failures") * (0.75 * min_share))
        .drop("failures")
    )


def _get_failed_results(results: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_results(results.filter("status = 'failed'"), *columns)
