"""Join and repartitioning helpers for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json, xxhash64

from lakehaul.defaults import MIB
from lakehaul.functions.columns import coalesce_zero
from lakehaul.storage import materialize, observe

# Maximum size of a broadcast table, measured as the length of its rows serialised to JSON.
BROADCAST_THRESHOLD_BYTES = 16 * MIB


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup_df`` with few rows per key.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution splits
    the skewed partitions, but only if neither of the join's shuffles is shared with an upstream or
    downstream aggregation on the same keys. Adding a hash of the keys to the join keys gives the
    join its own partitioning without changing the result.
    """
    key_hash = xxhash64(*keys)
    return (
        df.withColumn("_key_hash", key_hash)
        .join(lookup_df.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and add a broadcast hint if its size is within the broadcast threshold.

    Spark otherwise learns an aggregate's size only after also shuffling the other side of the join.
    """
    df, metrics = observe(
        df, size=coalesce_zero(F.sum(octet_length(to_json(struct(*df.columns)))))
    )
    df = materialize(df)
    return broadcast(df) if metrics.get["size"] <= BROADCAST_THRESHOLD_BYTES else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` to the default parallelism, only if it has fewer partitions than that."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
