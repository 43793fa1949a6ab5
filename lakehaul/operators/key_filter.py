"""A Bloom filter over an object listing, stored as a DataFrame so it need not fit on one machine.

The filter is split into blocks of eight 64-bit words (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). An object sets one bit in each word of one block, so building
is a grouped bitwise OR and probing is an equi-join on the block number. At 24 objects per block the
filter uses 3 bytes per object and has a false positive rate of about 3 in 10,000.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
)

from lakehaul.operators.joins import join_lookup_table

OBJECTS_PER_BLOCK = 24

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_BLOCK_SCHEMA = ", ".join(f"{name} bigint" for name in ["block", *_WORD_COLUMNS])
_KEY_COLUMNS = ("bucket_name", "object_key", "size_bytes")


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter on bucket, object key and size. It has no false negatives."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, objects: DataFrame) -> "KeyFilter":
        """Build a filter from an inventory. Duplicate rows do not affect correctness."""
        block_count = objects.count() // OBJECTS_PER_BLOCK + 1
        word_aggs = [bit_or(mask).alias(word) for word, mask in _bit_masks().items()]
        return cls(
            _with_bloom_hashes(objects, block_count).groupBy("block").agg(*word_aggs),
            block_count,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KeyFilter":
        """Load a filter written by :meth:`save`."""
        block_count = (
            spark.read.schema("block_count bigint").json(f"{path}/shape").first()[0]
        )
        return cls(
            spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks"), block_count
        )

    def save(self, path: str) -> None:
        """Write the filter to a new folder."""
        self.blocks.write.parquet(f"{path}/blocks")
        single_row_df = self.blocks.sparkSession.range(1, numPartitions=1)
        single_row_df.select(lit(self.block_count).alias("block_count")).write.json(
            f"{path}/shape"
        )

    def screen(self, files: DataFrame) -> DataFrame:
        """Probe the filter and add ``maybe_exists``. Only files where it is true need an exact check."""
        all_bits_set = least(
            *[col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks().items()]
        )
        probed = join_lookup_table(
            _with_bloom_hashes(files, self.block_count), self.blocks, ["block"], "left"
        )
        return probed.select(
            *files.columns, coalesce(all_bits_set, lit(False)).alias("maybe_exists")
        )


def _with_bloom_hashes(df: DataFrame, block_count: int) -> DataFrame:
    return df.withColumns(
        {
            "block": pmod(xxhash64(*_KEY_COLUMNS), block_count),
            "bit_hash": xxhash64(lit("bits"), *_KEY_COLUMNS),
        }
    )


def _bit_masks() -> dict[str, Column]:
    """Return a single-bit mask per word column, each derived from six bits of ``bit_hash``."""
    return {
        word: expr(
            f"shiftleft(1L, CAST(shiftright(bit_hash, {6 * index}) & 63 AS int))"
        )
        for index, word in enumerate(_WORD_COLUMNS)
    }
