"""Split a run into waves: batches that each complete their uploads and log their results."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, greatest, lit, when

from lakehaul import storage
from lakehaul.defaults import GIB
from lakehaul.functions.columns import coalesce_zero, sum_if
from lakehaul.operators.ordering import running_sum, with_running_aggregates
from lakehaul.transfer.options import UploadOptions

# Sized to keep every connection busy for several minutes, which amortizes the cost of finalizing a wave.
WAVE_FILES_PER_CONNECTION = 20_000
WAVE_BYTES_PER_CONNECTION = 4 * GIB


class Workload(NamedTuple):
    """File, request and byte counts for a transfer plan or one of its waves."""

    files: int
    total_bytes: int
    multipart_files: int
    requests: int
    send_bytes: int


def workload_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that compute a transfer plan's :class:`Workload`."""
    requires_upload = _requires_upload()
    return {
        "files": count("*"),
        "total_bytes": coalesce_zero(F.sum("size_bytes")),
        "multipart_files": count_if(col("action") == "multipart"),
        "requests": sum_if(requires_upload, greatest("chunk_count", lit(1))),
        "send_bytes": sum_if(requires_upload, "size_bytes"),
    }


def split_into_waves(
    plan: DataFrame, workload: Workload, options: UploadOptions
) -> Iterator[tuple[DataFrame, Workload]]:
    """Split a materialized plan, in key order, into waves sized by the file and byte limits."""
    spark = plan.sparkSession
    max_files = options.wave_files or options.concurrency * WAVE_FILES_PER_CONNECTION
    max_bytes = options.wave_bytes or options.concurrency * WAVE_BYTES_PER_CONNECTION
    if workload.files <= max_files and workload.send_bytes <= max_bytes:
        yield plan, workload
        return

    # Weight each upload at least ceil(max_bytes / max_files), so one running sum enforces both limits.
    min_weight = -(-max_bytes // max_files)
    weight = when(_requires_upload(), greatest("size_bytes", lit(min_weight)))
    weighted_plan = with_running_aggregates(
        plan, [], ["object_key"], wave=running_sum(weight)
    )
    wave_index = floor((col("wave") - coalesce_zero(weight)) / (min_weight * max_files))
    scratch_dir = storage.new_scratch_path(spark, "waves")
    weighted_plan.withColumn("wave", wave_index).write.partitionBy("wave").parquet(
        scratch_dir
    )

    waves = spark.read.schema(weighted_plan.schema).parquet(scratch_dir)
    agg_exprs = [expr.alias(name) for name, expr in workload_aggregates().items()]
    for wave_number, *totals in sorted(waves.groupBy("wave").agg(*agg_exprs).collect()):
        yield waves.filter(col("wave") == wave_number).drop("wave"), Workload(*totals)


def _requires_upload() -> Column:
    return col("action").isin("single", "multipart")
