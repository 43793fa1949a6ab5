"""Near-duplicate detection by Hamming distance between SimHash fingerprints.

Fingerprints within Hamming distance ``d`` share at least ``8 - d`` of their bytes. An inverted index
from (byte position, byte value) to fingerprints counts the shared bytes of each pair. Pairs that
reach this minimum are candidates and are verified by their exact distance.

A single index would have only 2,048 posting lists, each growing with the corpus. It is therefore
sharded on three bytes at a time, chosen so that every candidate pair is co-located in at least one
shard. Oversized shards are split into tiles, and each task emits only a spanning forest of the
edges it finds, so a dense group produces at most a few rows per member.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    struct,
)

from lakehaul.llm.arrays import (
    offsets_to_run_ids,
    split_by_weight,
    concat_ranges,
    run_offsets,
)
from lakehaul.llm.frames import (
    map_batches,
    row_key,
    materialize,
    make_text_udf,
    unique_column_prefix,
    align_batches_to_groups,
)
from lakehaul.llm.texts import Texts, with_trailing_spaces
from lakehaul.operators.graphs import connected_components
from lakehaul.operators.joins import broadcast_if_small, join_lookup_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_FINGERPRINTS = 512

_SEED = 42
_FINGERPRINT_BYTES = 8
_SHARD_BYTES = 3
_PAIR_BATCH_SIZE = 1 << 19
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_TILE_KEYS = ["mask", "shard", "low_part", "high_part"]


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text.

    Words are split on ASCII whitespace, and A to Z are lowercased. A bit is set if it is set in more
    than half of the XXH64 hashes of all shingles, including duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null text or text without words has fingerprint 0.
    """
    return make_text_udf(partial(_compute_fingerprints, shingle_words), "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in the connected component.

    The output has one row per input row, including duplicates, and other columns are ignored. Texts
    without words are matched like any others. Rows with null ids are matched too, but ``component_id``
    is null only if the group has no other id. Long texts are not truncated, tied bits are set to 0,
    and empty input gives empty output.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = members.groupBy("component").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return join_lookup_table(members, component_ids, ["component"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the minimum ``doc_id``, with all columns.

    Null ids sort last. Ties are broken by a hash of the text. If both id and hash are equal, an
    arbitrary one of those rows is kept.
    """
    min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    key_col = unique_column_prefix(docs)
    representatives = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("component")
        .agg(min_key.alias(key_col))
    )
    # Cast to the exact materialised key type so that the join reuses the dropDuplicates shuffle.
    deduplicated = docs.withColumn(
        key_col, row_key().cast(representatives.schema[key_col].dataType)
    ).dropDuplicates([key_col])
    return deduplicated.join(
        representatives.select(key_col), key_col, "left_semi"
    ).drop(key_col)


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_FINGERPRINTS,
) -> DataFrame:
    """Build ``node, other`` edges with the same connected components as all pairs within ``max_distance`` bits.

    Args:
        tile_size: Approximate number of fingerprints per part when a shard is split. Does not affect the groups.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 1}, not {max_distance}."
        )
    masks = array(
        *[
            lit(mask).cast("bigint")
            for mask in shard_masks(_FINGERPRINT_BYTES - max_distance)
        ]
    )
    entries = (
        materialize(fingerprints.select("fingerprint").distinct(), "fingerprints")
        .withColumn("mask", explode(masks))
        .withColumn("shard", expr("fingerprint & mask"))
    )
    num_parts = ceil(count("*") / tile_size).cast("int").alias("parts")
    oversized_shards = broadcast_if_small(
        entries.groupBy("mask", "shard").agg(num_parts).filter("parts > 1")
    )
    tiles = (
        join_lookup_table(entries, oversized_shards, ["mask", "shard"], "left")
        .fillna(1, "parts")
        .selectExpr(
            "*",
            "pmod(hash(fingerprint), parts) AS part",
            "explode(sequence(0, parts - 1)) AS other",
        )
        .withColumns(
            {"low_part": least("part", "other"), "high_part": greatest("part", "other")}
        )
        .select(*_TILE_KEYS, "part", "fingerprint")
    )
    sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
        "shard", *_TILE_KEYS
    )
    return map_batches(
        sorted_tiles,
        partial(_find_tile_edges, max_distance),
        "node bigint, other bigint",
    )


def shard_masks(shared_bytes: int) -> list[int]:
    """Greedily choose byte masks so that every set of ``shared_bytes`` positions contains at least one mask."""
    mask_size = min(_SHARD_BYTES, shared_bytes - 1)
    uncovered = [
        set(positions)
        for positions in combinations(range(_FINGERPRINT_BYTES), shared_bytes)
    ]
    masks = []
    while uncovered:
        candidates = map(set, combinations(range(_FINGERPRINT_BYTES), mask_size))
        best = max(
            candidates,
            key=lambda candidate: sum(
                candidate <= positions for positions in uncovered
            ),
        )
        uncovered = [positions for positions in uncovered if not best <= positions]
        masks.append(
            int.from_bytes(
                bytes(255 * (i in best) for i in range(_FINGERPRINT_BYTES)),
                "little",
                signed=True,
            )
        )
    return masks


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component`` (the minimum fingerprint in its group)."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(row_key().alias("key"), fingerprint), "simhash"
    )
    components = connected_components(
        build_similarity_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    members = join_lookup_table(fingerprints, components, ["fingerprint"], "left")
    return members.withColumn("component", coalesce("component", "fingerprint"))


def _compute_fingerprints(shingle_words: int, block: pa.Array) -> pa.Array:
    texts = Texts.of(block).lower()
    words = texts.words()
    joined = with_trailing_spaces(texts.spell(words))
    word_counts = np.diff(words.offsets)
    shingle_sizes = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_sizes + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    starts = joined.offsets[first_words]
    ends = joined.offsets[first_words + np.repeat(shingle_sizes, shingle_counts)] - 1
    buffer = joined.data.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hash_fn(buffer[a:b], _SEED) for a, b in zip(starts.data, ends.data)),
        "<u8",
        len(first_words),
    )

    bin_offsets = np.repeat(np.arange(len(texts)) << 8, shingle_counts)
    majority_bits = np.zeros((len(texts), _FINGERPRINT_BYTES, 8), bool)
    for position, byte_values in enumerate(
        hashes.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T
    ):
        histograms = np.bincount(
            bin_offsets | byte_values, minlength=len(texts) << 8
        ).reshape(-1, 256)
        majority_bits[:, position] = (
            2 * (histograms @ _BYTE_TO_BITS) > shingle_counts[:, None]
        )
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _find_tile_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for table in align_batches_to_groups(batches, _TILE_KEYS):
        tile_offsets = run_offsets(*[table[name].to_numpy() for name in _TILE_KEYS])
        for start, stop in split_by_weight(
            np.diff(tile_offsets) ** 2 // 2, _PAIR_BATCH_SIZE
        ):
            entries = table[tile_offsets[start] : tile_offsets[stop]]
            fingerprints = entries["fingerprint"].to_numpy()
            left, right = _find_candidate_pairs(
                entries,
                offsets_to_run_ids(tile_offsets[start : stop + 1]),
                _FINGERPRINT_BYTES - max_distance,
            )
            left = fingerprints[left]
            right = fingerprints[right]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield _build_spanning_forest(left[is_match], right[is_match])


def _find_candidate_pairs(
    entries: pa.Table, tile_ids: np.ndarray, min_shared_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs within each tile that agree in at least ``min_shared_bytes`` byte positions."""
    fingerprint_bytes, mask_bytes = (
        np.ascontiguousarray(entries[name].to_numpy())
        .view(np.uint8)
        .reshape(-1, _FINGERPRINT_BYTES)
        for name in ("fingerprint", "mask")
    )
    part_ids = entries["part"].to_numpy()
    is_diagonal_tile = entries["low_part"].to_numpy() == entries["high_part"].to_numpy()
    collisions = []
    for position in range(_FINGERPRINT_BYTES):
        rows = np.flatnonzero(mask_bytes[:, position] == 0)
        postings = np.sort(
            (tile_ids[rows] << 8 | fingerprint_bytes[rows, position]) << 24 | rows
        )
        rows = postings & 0xFFFFFF
        posting_offsets = run_offsets(postings >> 24)
        next_indices = np.arange(1, len(rows) + 1)
        pair_counts = (
            np.repeat(posting_offsets[1:], np.diff(posting_offsets)) - next_indices
        )
        left = np.repeat(rows, pair_counts)
        right = rows[concat_ranges(next_indices, pair_counts)]
        collisions.append(
            (left << 24 | right)[
                is_diagonal_tile[left] | (part_ids[left] != part_ids[right])
            ]
        )
    pairs, collision_counts = np.unique(np.concatenate(collisions), return_counts=True)
    left, right = pairs >> 24, pairs & 0xFFFFFF
    is_candidate = (
        collision_counts + np.count_nonzero(mask_bytes, axis=1)[left]
        >= min_shared_bytes
    )
    return left[is_candidate], right[is_candidate]


def _build_spanning_forest(left: np.ndarray, right: np.ndarray) -> dict:
    """Return an edge from each non-root fingerprint to the minimum fingerprint in its connected component."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    is_child = root != np.arange(len(nodes))
    return {"node": nodes[is_child], "other": nodes[root[is_child]]}
