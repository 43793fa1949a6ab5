"""Skew handling for word pairs with too many successors to fit in one shard of an n-gram model.

N-grams that start with such a pair are also partitioned by their third word. No single shard then
has the pair's count or back-off weight, so the model stores these in one small lookup table.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakehaul.llm.arrays import lengths_to_offsets, mix_hash64, sort_rows, unpack_ints
from lakehaul.llm.files import memory_map_table, write_table
from lakehaul.llm.vocabulary import map_blocks, decode_word_lookups

# Upper bound on the table size: a frequent pair must occur more than once per MAX_PAIRS tokens.
MAX_PAIRS = 1 << 20


class FrequentPairs(NamedTuple):
    """Word ids and corpus counts of frequent pairs, sorted by :func:`hash_pairs`."""

    hashes: np.ndarray
    first: np.ndarray
    second: np.ndarray
    first_word_counts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, blocks: DataFrame, total_tokens: int, more_than: int
    ) -> "FrequentPairs":
        """Find pairs that occur more than ``more_than`` times in tokenised blocks totalling ``total_tokens``."""
        more_than = max(more_than, total_tokens // MAX_PAIRS)
        block_counts_df = map_blocks(
            blocks.select("tokens", "lengths", "word_replies"),
            partial(_count_pairs, more_than),
            "first bigint, second bigint, first_word_count bigint, n bigint",
        )
        totals_df = block_counts_df.groupBy("first", "second", "first_word_count").agg(
            F.sum("n").alias("n")
        )
        columns = [
            column.to_numpy()
            for column in totals_df.filter(col("n") > more_than).toArrow().columns
        ]
        hashes = hash_pairs(*columns[:2])
        order = np.argsort(hashes)
        return cls(hashes[order], *[column[order] for column in columns])

    @classmethod
    def read(cls, path: str) -> "FrequentPairs":
        """Memory-map a file written by :meth:`write`."""
        return cls(*[column.to_numpy() for column in memory_map_table(path).columns])

    def write(self, path: str) -> None:
        """Write the table to ``path`` for tasks to read."""
        write_table(pa.table(self._asdict()), path)

    def find(
        self, first: np.ndarray, second: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up word id pairs and return the input indices of the matches and their positions in the table."""
        candidates = np.flatnonzero(np.isin(first, self.first))
        positions = np.searchsorted(
            self.hashes[:-1], hash_pairs(first[candidates], second[candidates])
        )
        is_match = (self.first[positions] == first[candidates]) & (
            self.second[positions] == second[candidates]
        )
        return candidates[is_match], positions[is_match]


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each pair of non-negative integers."""
    return mix_hash64(mix_hash64(first) + second.astype(np.uint64))


def _count_pairs(more_than: int, block: dict) -> dict:
    """Count only the pairs of frequent words in a block, as a pair cannot be more frequent than either word."""
    word_ids, word_counts = decode_word_lookups(block["word_replies"])
    tokens = unpack_ints(block["tokens"])
    is_frequent = (word_counts > more_than)[tokens]
    is_pair_start = is_frequent[:-1] & is_frequent[1:]
    is_pair_start[lengths_to_offsets(unpack_ints(block["lengths"]))[1:-1] - 1] = False
    starts = np.flatnonzero(is_pair_start)
    order, offsets = sort_rows([tokens[starts], tokens[starts + 1]])
    unique_starts = starts[order[offsets[:-1]]]
    first = tokens[unique_starts]
    second = tokens[unique_starts + 1]
    return {
        "first": word_ids[first],
        "second": word_ids[second],
        "first_word_count": word_counts[first],
        "n": np.diff(offsets),
    }
