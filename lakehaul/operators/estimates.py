"""Compute network throughput from benchmark probes, and estimate transfer time and cost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    least,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from lakehaul.defaults import MIB
from lakehaul.functions.columns import coalesce_zero, sum_if
from lakehaul.functions.costs import (
    REQUEST_PRICE,
    STORAGE_PRICE,
    request_cost,
    storage_cost,
)
from lakehaul.functions.times import seconds_between
from lakehaul.operators.joins import join_lookup_table
from lakehaul.operators.ordering import running_max, with_running_aggregates
from lakehaul.operators.runs import deduplicate_results
from lakehaul.storage import materialize

# Assumed cap on the speedup from parallel transfers, and the fractions of measured speed achieved.
MAX_SPEEDUP = 4
EXPECTED_EFFICIENCY = 0.75
CONSERVATIVE_EFFICIENCY = 0.7


def link_stats(probes: DataFrame) -> DataFrame:
    """Compute latency and upload speed per benchmark, each defaulting to 0 without a valid probe.

    Failed latency probes are included because they still measure the wait for a response. Speed is
    the mean of the individual PUT speeds, not total bytes divided by total time.
    """
    avg_latency_s = avg(when(col("kind") == "latency", col("elapsed_s")))
    avg_speed = coalesce_zero(avg(_put_speed()))
    return (
        probes.distinct()
        .groupBy("benchmark_id", "endpoint")
        .agg(
            coalesce_zero(avg_latency_s * 1000).alias("latency_ms"),
            count(_put_speed()).alias("usable_puts"),
            avg_speed.alias("bytes_per_sec"),
            (avg_speed * 8 / MIB).alias("upload_mbps"),
            expr("bool_or(kind = 'put' AND NOT succeeded)").alias("put_failed"),
        )
    )


def compute_endpoint_speeds(probes: DataFrame) -> DataFrame:
    """Compute ``bytes_per_sec`` per endpoint as the mean speed of its valid PUT probes."""
    return (
        _get_valid_put_probes(probes)
        .groupBy("endpoint")
        .agg(avg("speed").alias("bytes_per_sec"))
    )


def estimate_time(totals: DataFrame, byte_count: str = "total_bytes") -> DataFrame:
    """Add ``optimistic_s``, ``estimate_s`` and ``conservative_s`` for transferring ``byte_count``.

    Requires ``bytes_per_sec`` and ``concurrency``. All estimates are null if the speed is zero or null.
    """
    serial_s = try_divide(byte_count, "bytes_per_sec")
    speedup = least("concurrency", lit(MAX_SPEEDUP))
    return totals.withColumns(
        {
            "optimistic_s": serial_s / speedup,
            "estimate_s": serial_s / (speedup * EXPECTED_EFFICIENCY),
            "conservative_s": serial_s / speedup / CONSERVATIVE_EFFICIENCY,
        }
    )


def estimate_cost(
    totals: DataFrame,
    file_count: str = "file_count",
    byte_count: str = "total_bytes",
    *,
    request_price: float = REQUEST_PRICE,
    storage_price: float = STORAGE_PRICE,
) -> DataFrame:
    """Add ``put_cost``, assuming one request per file, and the monthly ``storage_cost``."""
    return totals.withColumns(
        {
            "put_cost": request_cost(file_count, request_price),
            "storage_cost": storage_cost(byte_count, storage_price),
        }
    )


def estimate_accuracy(
    results: DataFrame, session_jobs: DataFrame, probes: DataFrame
) -> DataFrame:
    """Compare each run's duration with the estimate from the latest benchmark as of its start."""
    runs = (
        deduplicate_results(
            results,
            "run_id",
            "session_id",
            "status",
            "size_bytes",
            "started_at",
            "ended_at",
        )
        .groupBy("run_id", "session_id")
        .agg(
            F.min("started_at").alias("started_at"),
            seconds_between(F.min("started_at"), F.max("ended_at")).alias("actual_s"),
            sum_if(col("status") != "skipped", "size_bytes").alias("total_bytes"),
        )
        .filter("started_at IS NOT NULL")
    )
    session_options = session_jobs.select("session_id", "endpoint", "concurrency")
    runs_with_benchmark = _with_latest_benchmark(
        join_lookup_table(runs, session_options, ["session_id"]), probes
    )
    verdict = (
        when(col("actual_s") < col("optimistic_s"), "faster")
        .when(col("actual_s") > col("conservative_s"), "slower")
        .when(col("benchmark_id").isNotNull(), "within")
    )
    return estimate_time(runs_with_benchmark).select(
        "run_id",
        "actual_s",
        "benchmark_id",
        "optimistic_s",
        "conservative_s",
        verdict.alias("verdict"),
    )


def _with_latest_benchmark(runs: DataFrame, probes: DataFrame) -> DataFrame:
    """As-of join runs to benchmarks: union both and forward-fill the latest benchmark per endpoint."""
    last_probe_us = unix_micros(F.max("probed_at"))
    benchmark_struct = struct(
        last_probe_us, "benchmark_id", avg("speed").alias("bytes_per_sec")
    )
    benchmarks = (
        _get_valid_put_probes(probes.filter("size_bytes > 0"))
        .groupBy("endpoint", "benchmark_id")
        .agg(last_probe_us.alias("at_us"), benchmark_struct.alias("benchmark"))
    )
    run_starts = runs.withColumn("at_us", unix_micros("started_at"))
    # Benchmarks have a null run_id and nulls sort first, so one at a run's exact start time matches it.
    forward_filled = with_running_aggregates(
        materialize(benchmarks.unionByName(run_starts, allowMissingColumns=True)),
        ["endpoint"],
        ["at_us", "run_id", "benchmark_id"],
        last=running_max("benchmark"),
    )
    return forward_filled.filter("run_id IS NOT NULL").select(
        *runs.columns, "last.benchmark_id", "last.bytes_per_sec"
    )


def _put_speed() -> Column:
    is_valid_put = expr("kind = 'put' AND succeeded AND elapsed_s > 0")
    return when(is_valid_put, try_divide("size_bytes", "elapsed_s"))


def _get_valid_put_probes(probes: DataFrame) -> DataFrame:
    put_probes = probes.filter("kind = 'put'").select(
        "probe_id", "benchmark_id", "endpoint", "probed_at", _put_speed().alias("speed")
    )
    return put_probes.filter("speed IS NOT NULL").distinct()
