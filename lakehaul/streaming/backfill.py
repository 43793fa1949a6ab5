"""Bring a live job up to date from a table that already exists."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
)

from lakehaul import storage
from lakehaul.streaming.live_table import StreamJob

DEFAULT_NUM_BATCHES = 3


def backfill(
    history_df: DataFrame,
    job_factory: Callable[[DataFrame, str], StreamJob],
    folder: str,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    in_order_of: str | None = None,
) -> StreamJob:
    """Replay ``history_df`` into a new job through ``<folder>/inbox`` and return the job.

    The job stops after each batch and restarts from its checkpoint, as it will for files that
    arrive in the inbox later. Batches are of similar size. If the job requires ordered input, set
    ``in_order_of`` to range-partition the batches by that column.
    """
    spark = history_df.sparkSession
    inbox_dir = f"{folder}/inbox"
    storage.touch(spark, f"{inbox_dir}/_created")
    job = job_factory(
        spark.readStream.schema(history_df.schema).parquet(inbox_dir), f"{folder}/job"
    )
    batched_df = storage.materialize(
        history_df.withColumn("_batch", _batch_number(history_df, batches, in_order_of))
    )
    state_partitions = max(
        spark.sparkContext.defaultParallelism, batched_df.rdd.getNumPartitions()
    )
    for batch_no in range(batches):
        batched_df.filter(col("_batch") == batch_no).drop("_batch").write.parquet(
            inbox_dir, "append"
        )
        job.catch_up(state_partitions)
    return job


def _batch_number(
    history_df: DataFrame, batches: int, in_order_of: str | None
) -> Column:
    if in_order_of is None or batches == 1:
        return pmod(monotonically_increasing_id(), batches)
    quantiles = [batch_no / batches for batch_no in range(1, batches)]
    boundaries = (
        history_df.agg(percentile_approx(in_order_of, quantiles)).first()[0] or []
    )
    return sum(
        ((col(in_order_of) > boundary).cast("int") for boundary in boundaries), lit(0)
    )
