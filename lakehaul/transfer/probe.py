"""Benchmark network latency and throughput between the executors and a store."""

import secrets
import time
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, raise_error, when, xxhash64

from lakehaul.defaults import MIB
from lakehaul.operators.estimates import link_stats
from lakehaul.operators.joins import spread
from lakehaul.sources.requests import map_requests
from lakehaul.storage import materialize, create_single_row_df
from lakehaul.stores import Store

# Payload sizes for one benchmark: five latency probes, then PUTs of 1 and 4 MiB.
PROBE_SIZES_BYTES = (0, 0, 0, 0, 0, 1 * MIB, 4 * MIB)

_BENCHMARK_SCHEMA = """
    region_name string,
    probes array<struct<
        probe_no int, kind string, size_bytes bigint, elapsed_s double,
        succeeded boolean, probed_at timestamp>>
"""


class LinkMetrics(NamedTuple):
    """Latency and throughput of a single connection to an endpoint."""

    latency_ms: float
    bytes_per_sec: float
    upload_mbps: float


def probe_link(spark: SparkSession, store: Store) -> DataFrame:
    """Run one benchmark on an executor and return it as ``schemas.LINK_PROBES`` rows."""
    destination_df = create_single_row_df(
        spark, endpoint=store.endpoint, bucket_name=store.bucket
    )
    return probe_links(destination_df, lambda endpoint, bucket_name: store).drop(
        "bucket_name", "probe_no"
    )


def probe_links(
    destinations_df: DataFrame, open_store: Callable[[str, str], Store]
) -> DataFrame:
    """Benchmark each distinct ``endpoint`` and ``bucket_name`` from the executors, one request at a time.

    Returns ``schemas.LINK_PROBES`` rows with ``bucket_name`` and ``probe_no``. Each test object is
    deleted right after its PUT. A failed PUT has a null duration and ends that destination's benchmark.
    """
    targets_df = spread(
        destinations_df.select("endpoint", "bucket_name").distinct(),
        "endpoint",
        "bucket_name",
    )
    benchmarks_df = map_requests(
        targets_df, partial(_run_benchmark, open_store), _BENCHMARK_SCHEMA, threads=1
    )
    benchmark_id = xxhash64(lit(secrets.token_hex()), "endpoint", "bucket_name")
    probes_or_raise = when(col("error_text").isNull(), col("probes")).otherwise(
        raise_error(col("error_text"))
    )
    probes_df = benchmarks_df.select(
        benchmark_id.alias("benchmark_id"),
        *targets_df.columns,
        "region_name",
        inline(probes_or_raise)
    )
    return materialize(
        probes_df.withColumn("probe_id", xxhash64("benchmark_id", "probe_no"))
    )


def compute_link_metrics(probes_df: DataFrame, endpoint: str) -> LinkMetrics | None:
    """Aggregate all probes for ``endpoint`` as a single benchmark, or return None if there are none."""
    endpoint_probes_df = probes_df.filter(col("endpoint") == endpoint).withColumn(
        "benchmark_id", lit(0)
    )
    row = link_stats(endpoint_probes_df).select(*LinkMetrics._fields).first()
    return LinkMetrics(*row) if row else None


def _run_benchmark(
    open_store: Callable[[str, str], Store], endpoint: str, bucket_name: str
) -> dict:
    store = open_store(endpoint, bucket_name)
    probes = []
    for probe_no, size_bytes in enumerate(PROBE_SIZES_BYTES, start=1):
        probed_us = time.time_ns() // 1000
        elapsed_s, succeeded = (
            _time_put(store, size_bytes) if size_bytes else _time_check(store)
        )
        probes.append(
            (
                probe_no,
                "put" if size_bytes else "latency",
                size_bytes,
                elapsed_s,
                succeeded,
                probed_us,
            )
        )
        if size_bytes and not succeeded:
            break
    return {"region_name": store.region, "probes": probes}


def _time_check(store: Store) -> tuple[float, bool]:
    """Time a store check. A rejected request is still a round trip, so its latency is recorded too."""
    start_time = time.perf_counter()
    try:
        store.check()
    except OSError:
        return time.perf_counter() - start_time, False
    return time.perf_counter() - start_time, True


def _time_put(store: Store, size_bytes: int) -> tuple[float | None, bool]:
    try:
        return store.time_put(size_bytes), True
    except Exception:
        return None, False
