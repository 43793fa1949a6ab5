"""Build a sharded vocabulary and look up the words of a dictionary-encoded corpus in it.

A *block* is a single row holding a few megabytes of complete documents. It stores a dictionary of
its distinct words and encodes its tokens as indices into that dictionary. Blocks and shards exchange
*packets*, one compressed row per (block, shard) pair, so each word is shuffled once per block
regardless of its frequency.

Text is split on ASCII whitespace, and only A to Z are lowercased. The empty string marks document
boundaries: it precedes the first token as context and is counted once, as the end-of-document token.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from lakehaul import storage
from lakehaul.llm.arrays import (
    chain,
    lengths_to_offsets,
    pack,
    split_by_weight,
    concat_ranges,
    run_offsets,
    sort_rows,
    unpack_ints,
)
from lakehaul.llm.files import memory_map_table, write_table
from lakehaul.llm.frames import iter_block_slices, map_batches, map_groups, materialize
from lakehaul.llm.ngram_trie import NO_WORD_ID
from lakehaul.llm.texts import RangeHashes, Texts, with_trailing_spaces

PACKET_SCHEMA = "block bigint, shard int"
# Approximate number of words or n-grams per shard lookup. Larger workloads are split across tasks.
LOOKUP_BATCH_SIZE = 1 << 20


def tokenize_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize documents into blocks. Materialize before use: ``block`` ids depend on partitioning."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_ids array<{id_type}>, lengths binary, tokens binary, words binary, counts binary"
    text_df = docs.select("doc_id", "text")
    blocks = map_batches(
        text_df,
        partial(_generate_block_rows, block_bytes),
        f"{schema}, token_count bigint",
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def write_vocabulary(blocks: DataFrame, folder: str, shards: int) -> int:
    """Write the word counts of all blocks to ``shards`` files and return the number of distinct words."""
    packets = _build_word_packets(blocks, shards).select("shard", "words", "counts")
    shard_sizes = map_shards(
        packets, shards, partial(_write_shard, folder), "size bigint"
    )
    with storage.temporary_folder(blocks.sparkSession, "vocabulary") as temp_dir:
        return materialize(shard_sizes, "sizes", temp_dir).agg(F.sum("size")).first()[0]


def with_word_lookups(blocks: DataFrame, folder: str, shards: int) -> DataFrame:
    """Replace each block's dictionary with ``word_replies``, the input to :func:`decode_word_lookups`."""
    lookup_fn = partial(_lookup_words_in_shard, folder, shards)
    schema = f"{PACKET_SCHEMA}, places binary, ids binary, counts binary"
    packets = _build_word_packets(blocks, shards).drop("counts")
    lookups = query_shards(packets, shards, blocks.count(), lookup_fn, schema)
    lookups_agg = expr("collect_list(struct(places, ids, counts)) AS word_replies")
    return blocks.drop("words", "counts").join(
        lookups.groupBy("block").agg(lookups_agg), "block"
    )


def decode_word_lookups(lookups: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary id and count of each word in a block's dictionary."""
    order, _ = sort_rows(
        [chain(np.cumsum(unpack_ints(lookup["places"])) for lookup in lookups)]
    )
    ids, counts = (
        chain(unpack_ints(lookup[name]) for lookup in lookups)
        for name in ("ids", "counts")
    )
    return ids[order], counts[order]


def map_blocks(
    blocks: DataFrame, block_fn: Callable[[dict], dict], schema: str
) -> DataFrame:
    """Apply ``block_fn`` to each block, passed as a dict of its columns, to produce zero or more rows."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                yield block_fn(batch.slice(row_index, 1).to_pylist()[0])

    return map_batches(blocks, process_batches, schema)


def map_shards(
    packets: DataFrame,
    shards: int,
    shard_fn: Callable[[int, list[dict]], dict],
    schema: str,
) -> DataFrame:
    """Call ``shard_fn`` with each shard's index and all of its packets, including for empty shards."""

    def process_group(group: pa.Table) -> dict:
        return shard_fn(group["shard"][0].as_py(), group.drop_null().to_pylist())

    all_shards = packets.sparkSession.range(shards).selectExpr("int(id) AS shard")
    padded = packets.unionByName(all_shards, allowMissingColumns=True)
    return map_groups(padded, "shard", shards, process_group, schema)


def query_shards(
    packets: DataFrame,
    shards: int,
    num_blocks: int,
    lookup_fn: Callable[[int, pa.RecordBatch], dict],
    schema: str,
) -> DataFrame:
    """Query already built shards by calling ``lookup_fn`` with a shard index and each batch of its packets.

    A packet's ``size`` is its number of lookup keys. Each packet is salted into one of as many buckets
    as its shard would need if all ``num_blocks`` blocks sent that many keys. This limits the expected
    load per bucket to :data:`LOOKUP_BATCH_SIZE`, even when a huge corpus queries a single-shard model.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for shard, shard_slice in slice_by_shard(batch["shard"].to_numpy()).items():
                for start, stop in split_by_weight(
                    batch["size"][shard_slice].to_numpy(), LOOKUP_BATCH_SIZE
                ):
                    yield lookup_fn(shard, batch[shard_slice][start:stop])

    num_partitions = min(
        max(shards, num_blocks),
        int(packets.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    salt = pmod(xxhash64("block"), ceil(col("size") * (num_blocks / LOOKUP_BATCH_SIZE)))
    partitioned = packets.repartitionById(
        num_partitions, ((col("shard") + salt) % num_partitions).cast("int")
    )
    return map_batches(
        partitioned.sortWithinPartitions("shard"), process_batches, schema
    )


def hash_to_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map each 64-bit hash to a shard index."""
    return (hashes >> np.uint64(32)).view(np.int64) * shards >> 32


def slice_by_shard(sorted_shards: np.ndarray) -> dict[int, slice]:
    """Return the row slice of each non-empty shard, given the sorted shard indices of the rows."""
    offsets = run_offsets(sorted_shards).tolist()
    return {
        int(sorted_shards[start]): slice(start, stop)
        for start, stop in pairwise(offsets)
    }


def _generate_block_rows(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        for block_slice in iter_block_slices(batch["text"], block_bytes):
            texts = Texts.of(batch["text"][block_slice]).lower()
            words = texts.words()
            encoded = texts.spell(words).dictionary_encode()
            doc_lengths = np.diff(words.offsets)
            dictionary = pa.concat_arrays(
                [encoded.dictionary, pa.array([b""], pa.large_binary())]
            )
            counts = np.append(np.bincount(encoded.indices.to_numpy()), len(texts))
            # Assign small ids to frequent words so that the tokens compress well.
            frequency_order, _ = sort_rows([counts.max() - counts])
            local_ids, _ = sort_rows([frequency_order])
            doc_offsets = lengths_to_offsets(doc_lengths + 2)
            tokens = np.full(doc_offsets[-1], local_ids[-1])
            tokens[concat_ranges(doc_offsets[:-1] + 1, doc_lengths)] = local_ids[
                encoded.indices.to_numpy()
            ]
            yield {
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(texts)], batch["doc_id"][block_slice]
                ),
                "lengths": [pack(doc_lengths + 2)],
                "tokens": [pack(tokens)],
                "words": [_pack_words(dictionary.take(frequency_order))],
                "counts": [pack(counts[frequency_order])],
                "token_count": [counts.sum()],
            }


def _build_word_packets(blocks: DataFrame, shards: int) -> DataFrame:
    def split_into_packets(block: dict) -> dict:
        words = _unpack_words(block["words"])
        counts = unpack_ints(block["counts"])
        shard_ids = hash_to_shard(_hash_words(words), shards)
        order, _ = sort_rows([shard_ids])
        indices_by_shard = {
            shard: order[rows]
            for shard, rows in slice_by_shard(shard_ids[order]).items()
        }
        return {
            "block": [block["block"]] * len(indices_by_shard),
            "shard": list(indices_by_shard),
            "size": [len(indices) for indices in indices_by_shard.values()],
            "places": [
                pack(np.diff(indices, prepend=0))
                for indices in indices_by_shard.values()
            ],
            "words": [
                _pack_words(words.take(indices))
                for indices in indices_by_shard.values()
            ],
            "counts": [pack(counts[indices]) for indices in indices_by_shard.values()],
        }

    schema = f"{PACKET_SCHEMA}, size int, places binary, words binary, counts binary"
    return map_blocks(
        blocks.select("block", "words", "counts"), split_into_packets, schema
    )


def _write_shard(folder: str, number: int, packets: list[dict]) -> dict:
    words = pa.chunked_array(
        [_unpack_words(packet["words"]) for packet in packets], pa.large_binary()
    )
    encoded = words.combine_chunks().dictionary_encode()
    totals = np.bincount(
        encoded.indices.to_numpy(),
        chain(unpack_ints(packet["counts"]) for packet in packets),
    )
    shard = pa.table({"word": encoded.dictionary, "count": totals.astype(np.int64)})
    write_table(
        shard.sort_by([("count", "descending"), ("word", "ascending")]),
        _shard_path(folder, number),
    )
    return {"size": [len(shard)]}


def _lookup_words_in_shard(
    folder: str, shards: int, number: int, packets: pa.RecordBatch
) -> dict:
    """Look up word ids and counts. Ids derive from rank within the shard, so frequent words get small ids."""
    query_words = [_unpack_words(packed) for packed in packets["words"].to_pylist()]
    offsets = lengths_to_offsets([len(words) for words in query_words])
    shard = memory_map_table(_shard_path(folder, number))
    ranks = (
        pc.index_in(pa.concat_arrays(query_words), shard["word"])
        .cast(pa.int64())
        .fill_null(-1)
        .to_numpy()
    )
    ids = np.where(ranks < 0, NO_WORD_ID, ranks * shards + number + 1)
    counts = np.append(shard["count"].to_numpy(), 0)[ranks]
    return {name: packets[name] for name in ("block", "shard", "places")} | {
        "ids": [pack(ids[start:stop]) for start, stop in pairwise(offsets)],
        "counts": [pack(counts[start:stop]) for start, stop in pairwise(offsets)],
    }


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/words/{shard:06d}.arrow"


def _hash_words(words: pa.Array) -> np.ndarray:
    chunks = (
        with_trailing_spaces(words[chunk_slice])
        for chunk_slice in iter_block_slices(words)
    )
    return np.concatenate(
        [
            RangeHashes(chunk.data).of(chunk.offsets[:-1], chunk.offsets[1:])
            for chunk in chunks
        ]
    )


def _pack_words(words: pa.Array) -> bytes:
    return zstandard.compress(with_trailing_spaces(words).data, 1)


def _unpack_words(packed: bytes) -> pa.Array:
    return pc.split_pattern(
        pa.array([zstandard.decompress(packed)], pa.large_binary()), " "
    ).flatten()[:-1]
