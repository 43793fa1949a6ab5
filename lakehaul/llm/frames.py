"""DataFrame helpers for the corpus operators: batched Arrow UDFs and materialization of intermediate tables."""

from collections.abc import Callable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, shiftright, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from lakehaul import storage
from lakehaul.defaults import MIB
from lakehaul.llm.arrays import split_by_weight, run_offsets
from lakehaul.operators.joins import broadcast_if_small
from lakehaul.operators.ordering import with_sliced_running_aggregates, running_sum

# NumPy needs tens of bytes per byte of text, so this block size keeps worker memory usage low.
BLOCK_BYTES = 1 << 19
# Spark's default is about ten times this, and both the JVM and the Python worker buffer several batches.
BATCH_BYTES = 6 * MIB

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Split a column into slices of whole texts that exceed ``block_bytes`` by at most one text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    return (
        slice(start, stop) for start, stop in split_by_weight(sizes + 1, block_bytes)
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes a block of texts and returns one value per text.

    Null texts are replaced with empty strings. Any additional columns are passed after the texts.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        texts, *extra_columns = columns
        results = [
            func(
                pc.fill_null(texts[block_slice], ""),
                *[col[block_slice] for col in extra_columns],
            ).cast(arrow_type)
            for block_slice in iter_block_slices(texts, block_bytes)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    _set_arrow_batch_limit(SparkSession.active())
    # Mark as nondeterministic, or Spark would inline the UDF into a later filter and process every text twice.
    return arrow_udf(apply_in_blocks, spark_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts mapping column names to arrays or lists."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(columns, arrow_schema).to_batches()
        pa.default_memory_pool().release_unused()

    _set_arrow_batch_limit(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rechunk batches sorted by integer ``keys`` so that no group is split across output tables."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        last_group_start = int(
            run_offsets(*[table[key].to_numpy() for key in keys])[-2]
        )
        if last_group_start:
            yield table.slice(0, last_group_start)
        pending = table.slice(last_group_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def map_groups(
    df: DataFrame,
    key: str,
    num_groups: int,
    func: Callable[[pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that groups are bounded in size.

    ``key`` is an ``int`` column of group ids from 0 to ``num_groups - 1``. Groups are assigned to
    partitions round-robin, which causes less skew than hash partitioning on so few keys.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(func(group), arrow_schema)

    num_partitions = min(
        num_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        df.repartitionById(num_partitions, key)
        .groupBy(key)
        .applyInArrow(process_group, schema)
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Build an Arrow list array by grouping ``values`` by ``row_indices``, which must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)), values
    )


def unique_column_prefix(df: DataFrame) -> str:
    """Return a prefix for temporary columns that no existing column name starts with."""
    prefixes = (f"_work{number}_" for number in count())
    return next(
        prefix
        for prefix in prefixes
        if not any(name.lower().startswith(prefix) for name in df.columns)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing any with the same name."""
    temp_col = unique_column_prefix(df)
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def row_key() -> Column:
    """Return a composite key of ``doc_id`` and text hash, which works even with null or duplicate ids."""
    return F.struct("doc_id", text_hash())


def text_hash() -> Column:
    """Return a 64-bit hash of ``text``, aliased as ``text_hash``. Null is hashed as an empty string."""
    return xxhash64(coalesce("text", lit(""))).alias("text_hash")


def materialize(df: DataFrame, label: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` as compressed Parquet to shared scratch storage, or under ``folder``, and read it back.

    The table survives executor loss, so the upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = f"{folder}/{label}" if folder else storage.new_scratch_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def sample_by_label(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Return a stratified sample of ``text`` and ``label`` with up to ``max_per_label`` distinct texts per label.

    ``labels`` maps each :func:`text_hash` to a low-cardinality ``label``. The smallest hashes are selected,
    so the sample does not depend on partitioning, and only the sampled texts are shuffled.
    """
    labelled_df = (
        labels.select("text_hash", "label").where("label IS NOT NULL").distinct()
    )
    # The top 10 bits of the hash split even the largest class evenly into 1024 slices.
    sliced_df = materialize(
        labelled_df.withColumn("slice", shiftright("text_hash", 54)), "labels"
    )
    aggregates = {"rank": running_sum(lit(1))}
    ranked_df = with_sliced_running_aggregates(
        sliced_df, ["label"], ["slice"], ["text_hash"], sliced_df, aggregates
    )
    sampled_df = broadcast_if_small(
        ranked_df.where(F.col("rank") <= max_per_label).select("text_hash", "label")
    )
    texts_df = (
        docs.select("text", text_hash())
        .fillna("", "text")
        .join(sampled_df, "text_hash")
    )
    return texts_df.select("text", "label").distinct()


def _set_arrow_batch_limit(spark: SparkSession) -> None:
    """Limit Arrow batches to :data:`BATCH_BYTES` unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
