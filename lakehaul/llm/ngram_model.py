"""A sharded n-gram language model that is trained on a full corpus and scores full documents.

The model grows with the corpus, so a task never loads more than one shard. Each shard is an
Elias-Fano trie in its own file (see ``ngram_trie``). N-grams are hash-partitioned by their first
*two* words, which spreads the many successors of a frequent word across all shards. To avoid skew,
the third word is added to the key when that pair is itself frequent (see ``frequent_pairs``).

Training and scoring use the same shuffle. Each block of documents (see ``vocabulary``) sends its
distinct n-grams to their shards. A shard memory-maps its trie and responds with the quantised
values on each n-gram's path. During training it first counts the n-grams and writes that trie.
"""

import json
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline

from lakehaul import storage
from lakehaul.defaults import MIB
from lakehaul.llm.arrays import (
    chain,
    lengths_to_offsets,
    offsets_to_run_ids,
    pack,
    concat_ranges,
    run_offsets,
    run_sums,
    sort_rows,
    unpack_ints,
)
from lakehaul.llm.files import memory_map_table, write_table
from lakehaul.llm.frames import make_list_array, materialize, make_struct_array
from lakehaul.llm.frequent_pairs import FrequentPairs, hash_pairs
from lakehaul.llm.ngram_trie import (
    DEQUANTISATION_TABLE,
    NO_WORD_ID,
    Smoothing,
    unseen_ngram_codes,
    build_trie,
    quantise,
    search_trie,
)
from lakehaul.llm.vocabulary import (
    PACKET_SCHEMA,
    query_shards,
    map_blocks,
    map_shards,
    decode_word_lookups,
    hash_to_shard,
    slice_by_shard,
    tokenize_into_blocks,
    with_word_lookups,
    write_vocabulary,
)
from lakehaul.sources.task_files import resolve_task_path

BLOCK_BYTES = 6 * MIB

_SETTINGS_FILE = "model.json"
_PAIRS_FILE = "pairs/counts.arrow"
_PAIR_CODES_FILE = "pairs/codes.arrow"
_RESPONSE_SCHEMA = f"{PACKET_SCHEMA}, codes binary"


class NgramOptions(NamedTuple):
    """Training options for an n-gram model.

    Attributes:
        order: Maximum n-gram length.
        shard_tokens: Number of training tokens per shard.
        block_bytes: Bytes of text that a task processes at a time.

    Neither size affects the scores. The defaults suit workers with half a gigabyte of memory. For
    terabytes of input, raise both as far as memory allows, so that a block has many n-grams per shard.
    """

    order: int = 3
    smoothing: Smoothing = Smoothing()
    shard_tokens: int = 1_000_000
    block_bytes: int = BLOCK_BYTES


@dataclass(frozen=True)
class NgramModel:
    """A trained model: the location of its shards and the metadata needed to read them."""

    folder: str
    order: int
    smoothing: Smoothing
    shards: int
    train_tokens: int
    vocabulary_size: int

    def trie_path(self, shard: int) -> str:
        """Return the path of a shard's trie file."""
        return f"{self.folder}/tries/{shard:06d}.arrow"

    def frequent_pairs(self) -> FrequentPairs:
        """Load the frequent word pairs, whose n-grams are spread across multiple shards."""
        return FrequentPairs.read(f"{self.folder}/{_PAIRS_FILE}")


def train_ngram_model(
    docs: DataFrame, folder: str, options: NgramOptions = NgramOptions()
) -> NgramModel:
    """Count all n-grams in the ``text`` column and write the model to a new folder on shared storage.

    Rows are not deduplicated. A null text is treated as empty and contributes only an end token.
    Empty input produces a model with an empty vocabulary.
    """
    with storage.temporary_folder(docs.sparkSession, "ngrams") as temp_dir:
        return _train_model(docs, folder, options, temp_dir)[0]


def load_ngram_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load a model written by :func:`train_ngram_model`."""
    settings = json.loads(storage.read_text(spark, f"{folder}/{_SETTINGS_FILE}"))
    settings.update(
        folder=resolve_task_path(spark, folder),
        smoothing=Smoothing(*settings["smoothing"]),
    )
    return NgramModel(**settings)


def score_documents(
    docs: DataFrame, model: NgramModel, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score each ``text``, ignoring other columns. Return one row per input row with its ``doc_id`` and:

    - ``n_tokens``: the word count plus one end token, and ``n_known``: how many were seen in training;
    - ``base_score``: the log10 probability of these tokens under an add-one smoothed unigram model;
    - ``score``: the log10 probability under the full model, which backs off to those unigrams.

    A null text is treated as empty, and texts are never truncated. Duplicate rows and null ids are
    scored like any others, and empty input produces empty output. The input can be far larger than
    the training corpus, since many tasks can read the same shard.
    """
    with storage.temporary_folder(docs.sparkSession, "ngrams") as temp_dir:
        blocks = _encode_blocks(docs, model, block_bytes, temp_dir)
        return _score_blocks(
            blocks, _query_model_shards(blocks, model, temp_dir), model
        )


def train_and_score(
    docs: DataFrame,
    held_out: Column,
    folder: str,
    options: NgramOptions = NgramOptions(),
) -> tuple[NgramModel, DataFrame]:
    """Train on the rows that are not ``held_out`` and score all rows, shuffling each n-gram only once."""
    held_out = held_out.eqNullSafe(True)
    with storage.temporary_folder(docs.sparkSession, "ngrams") as temp_dir:
        model, train_blocks, responses = _train_model(
            docs.filter(~held_out), folder, options, temp_dir
        )
        test_blocks = _encode_blocks(
            docs.filter(held_out), model, options.block_bytes, temp_dir
        )
        # Block ids start at zero in both DataFrames, so make the held-out ids negative to avoid collisions.
        test_blocks = test_blocks.withColumn("block", -1 - col("block"))
        return model, _score_blocks(
            train_blocks.union(test_blocks),
            responses.union(_query_model_shards(test_blocks, model, temp_dir)),
            model,
        )


def _train_model(
    docs: DataFrame, folder: str, options: NgramOptions, temp_dir: str
) -> tuple[NgramModel, DataFrame, DataFrame]:
    """Train a model and return it with the encoded blocks and shard responses for ``docs``.

    The two DataFrames match what :func:`_encode_blocks` and :func:`_query_model_shards` would return.
    """
    spark = docs.sparkSession
    if options.order < 2:
        raise ValueError(f"order must be at least 2, not {options.order}.")
    if storage.exists(spark, folder):
        raise FileExistsError(folder)
    with storage.temporary_folder(spark, "words") as words_dir:
        blocks = materialize(
            tokenize_into_blocks(docs, options.block_bytes), "blocks", words_dir
        )
        num_tokens = blocks.agg(F.sum("token_count")).first()[0] or 0
        path = resolve_task_path(spark, folder)
        num_shards = 1 + num_tokens // options.shard_tokens
        vocabulary_size = write_vocabulary(blocks, path, num_shards)
        model = NgramModel(
            path,
            options.order,
            options.smoothing,
            num_shards,
            num_tokens,
            vocabulary_size,
        )
        blocks = materialize(
            with_word_lookups(blocks, path, num_shards), "training", temp_dir
        )
    # In a bigram model, a pair has no successors to spread across shards.
    pairs = FrequentPairs.of(
        blocks,
        num_tokens,
        options.shard_tokens // 4 if options.order > 2 else num_tokens,
    )
    pairs.write(f"{path}/{_PAIRS_FILE}")
    schema = f"{PACKET_SCHEMA}, size int, grams array<binary>, counts binary, first_word_counts binary"
    packets = map_blocks(blocks, partial(_build_count_packets, model), schema)
    schema = f"{_RESPONSE_SCHEMA}, spent array<struct<pair bigint, probability double>>"
    responses = materialize(
        map_shards(packets, num_shards, partial(_build_shard, model), schema),
        "built",
        temp_dir,
    )
    _write_pair_codes(model, pairs, responses.select(inline("spent")))
    storage.write_text(spark, f"{folder}/{_SETTINGS_FILE}", json.dumps(asdict(model)))
    return model, blocks, responses.drop("spent")


def _write_pair_codes(
    model: NgramModel, pairs: FrequentPairs, successor_mass: DataFrame
) -> None:
    """Write each frequent pair's quantised probability and back-off weight.

    The back-off weight is the probability mass not assigned to the pair's successors in any shard.
    """
    totals = (
        successor_mass.groupBy("pair")
        .agg(F.sum("probability").alias("probability"))
        .toArrow()
    )
    remaining_mass = np.ones(len(pairs.counts))
    remaining_mass[totals["pair"].to_numpy()] -= totals["probability"].to_numpy()
    codes = {
        "probability": quantise(
            model.smoothing.probability(pairs.counts, pairs.first_word_counts)
        ),
        "backoff": quantise(np.maximum(remaining_mass, model.smoothing.backoff_share)),
    }
    write_table(pa.table(codes), f"{model.folder}/{_PAIR_CODES_FILE}")


def _encode_blocks(
    docs: DataFrame, model: NgramModel, block_bytes: int, temp_dir: str
) -> DataFrame:
    """Tokenize documents into blocks and look up each word's id and count in the model's vocabulary."""
    with storage.temporary_folder(docs.sparkSession, "words") as words_dir:
        blocks = materialize(
            tokenize_into_blocks(docs, block_bytes), "blocks", words_dir
        )
        return materialize(
            with_word_lookups(blocks, model.folder, model.shards), "numbered", temp_dir
        )


def _query_model_shards(
    blocks: DataFrame, model: NgramModel, temp_dir: str
) -> DataFrame:
    """Look up each block's n-grams and return one response per block and queried shard."""
    queries = map_blocks(
        blocks,
        partial(_build_query_packets, model),
        f"{PACKET_SCHEMA}, size int, grams array<binary>",
    )
    responses = query_shards(
        queries,
        model.shards,
        blocks.count(),
        partial(_lookup_ngram_codes, model),
        _RESPONSE_SCHEMA,
    )
    return materialize(responses, "answers", temp_dir)


def _score_blocks(
    blocks: DataFrame, responses: DataFrame, model: NgramModel
) -> DataFrame:
    codes_in_shard_order = expr(
        "sort_array(collect_list(struct(shard, codes))).codes AS answers"
    )
    block_responses = responses.groupBy("block").agg(codes_in_shard_order)
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"doc_id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double"
    scores = map_blocks(
        blocks.join(block_responses, "block", "left"),
        partial(_compute_block_scores, model),
        schema,
    )
    return materialize(scores, "scores")


class _BlockNgrams:
    """The distinct n-grams of a block, sorted by shard.

    An n-gram starts wherever two in-vocabulary words are adjacent. N-gram ``i`` occurs at the token
    positions ``starts[runs[i]:runs[i + 1]]``.
    """

    def __init__(self, model: NgramModel, block: dict) -> None:
        ids, counts = decode_word_lookups(block["word_replies"])
        tokens, self.lengths = unpack_ints(block["tokens"]), unpack_ints(
            block["lengths"]
        )
        self.token_counts = counts[tokens]
        self.tokens_after = (-concat_ranges(1 - self.lengths, self.lengths)).astype(
            np.int32
        )

        # Dense ranks sort like the ids, but more of them can be packed into one integer.
        ids, ranks = np.unique(np.append(ids, NO_WORD_ID), return_inverse=True)
        tokens = ranks.astype(np.int32)[tokens]
        starts = np.flatnonzero(
            (self.tokens_after[:-1] > 0) & (tokens[:-1] > 0) & (tokens[1:] > 0)
        )
        remaining = self.tokens_after[starts]
        ngrams = [
            tokens.take(starts + offset, mode="clip") * (remaining >= offset)
            for offset in range(model.order)
        ]
        shards = _assign_ngram_shards(
            model, [ids.take(column) for column in ngrams[:3]]
        )
        sort_order, self.runs = sort_rows([shards, *ngrams])
        self.starts, unique_indices = starts[sort_order], sort_order[self.runs[:-1]]
        self.shares = slice_by_shard(shards[unique_indices])
        self.words = [ids.take(column[unique_indices]) for column in ngrams]

    def packets(self, block: int) -> dict:
        """Serialise each shard's n-grams for :func:`_unpack_ngrams`, delta-encoding the sorted first words."""
        shard_ngrams = [
            [column[shard_slice] for column in self.words]
            for shard_slice in self.shares.values()
        ]
        return {
            "block": [block] * len(shard_ngrams),
            "shard": list(self.shares),
            "size": [len(first) for first, *_ in shard_ngrams],
            "grams": [
                [pack(np.diff(first, prepend=0)), *map(pack, rest)]
                for first, *rest in shard_ngrams
            ],
        }


def _assign_ngram_shards(model: NgramModel, ngrams: list[np.ndarray]) -> np.ndarray:
    hashes = hash_pairs(ngrams[0], ngrams[1])
    frequent_rows, _ = model.frequent_pairs().find(ngrams[0], ngrams[1])
    if len(frequent_rows):
        hashes[frequent_rows] = hash_pairs(
            hashes[frequent_rows], ngrams[2][frequent_rows]
        )
    return hash_to_shard(hashes, model.shards)


def _unpack_ngrams(
    packets: list[list[bytes]], order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode packets into one column per n-gram position, and return the columns and packet offsets."""
    first = [np.cumsum(unpack_ints(columns[0])) for columns in packets]
    rest = [
        chain(unpack_ints(columns[position]) for columns in packets)
        for position in range(1, order)
    ]
    return [chain(first), *rest], lengths_to_offsets([len(words) for words in first])


def _build_count_packets(model: NgramModel, block: dict) -> dict:
    ngrams = _BlockNgrams(model, block)
    counts = np.diff(ngrams.runs)
    first_word_counts = ngrams.token_counts[ngrams.starts[ngrams.runs[:-1]]]
    return ngrams.packets(block["block"]) | {
        "counts": [pack(counts[shard_slice]) for shard_slice in ngrams.shares.values()],
        "first_word_counts": [
            pack(first_word_counts[shard_slice])
            for shard_slice in ngrams.shares.values()
        ],
    }


def _build_shard(model: NgramModel, shard: int, packets: list[dict]) -> dict:
    """Build and write a shard's trie, and return one response per packet.

    In one row, ``spent`` holds the probability mass of each frequent pair's successors in this shard.
    """
    ngrams, packet_offsets = _unpack_ngrams(
        [packet["grams"] for packet in packets], model.order
    )
    sort_order, runs = sort_rows(ngrams)
    unique_indices = sort_order[runs[:-1]]
    ngrams = [column[unique_indices] for column in ngrams]
    counts = run_sums(
        chain(unpack_ints(packet["counts"]) for packet in packets)[sort_order], runs
    )
    first_word_counts = chain(
        unpack_ints(packet["first_word_counts"]) for packet in packets
    )[unique_indices]
    pairs = model.frequent_pairs()
    pair_counts = np.zeros_like(counts)
    frequent_rows, pair_indices = pairs.find(ngrams[0], ngrams[1])
    pair_counts[frequent_rows] = pairs.counts[pair_indices]
    path = model.trie_path(shard)
    write_table(
        build_trie(ngrams, counts, [first_word_counts, pair_counts], model.smoothing),
        path,
    )

    unique_codes = search_trie(memory_map_table(path), ngrams)
    codes = unseen_ngram_codes(model.order, len(sort_order))
    codes[:, sort_order] = np.repeat(unique_codes, np.diff(runs), axis=1)
    mass = np.zeros(0)
    if len(frequent_rows):
        trigrams = run_offsets(pair_indices, ngrams[2][frequent_rows])[:-1]
        mass = np.bincount(
            pair_indices[trigrams],
            DEQUANTISATION_TABLE[unique_codes[2, frequent_rows[trigrams]]],
        )
    successor_mass = make_struct_array(
        pair=np.flatnonzero(mass), probability=mass[mass > 0]
    )
    return {
        "block": [packet["block"] for packet in packets],
        "shard": [shard] * len(packets),
        "codes": _pack_codes(codes, packet_offsets),
        "spent": make_list_array(
            successor_mass, np.zeros(len(successor_mass), np.int64), len(packets)
        ),
    }


def _build_query_packets(model: NgramModel, block: dict) -> dict:
    return _BlockNgrams(model, block).packets(block["block"])


def _lookup_ngram_codes(model: NgramModel, shard: int, packets: pa.RecordBatch) -> dict:
    ngrams, packet_offsets = _unpack_ngrams(packets["grams"].to_pylist(), model.order)
    # Sorting does not affect the results, but lets n-grams with a common prefix share a trie lookup.
    sort_order, _ = sort_rows([ngrams[0], ngrams[1] & 0xFFFFF])
    ngrams = [column[sort_order] for column in ngrams]
    codes = unseen_ngram_codes(model.order, len(sort_order))
    codes[:, sort_order] = search_trie(memory_map_table(model.trie_path(shard)), ngrams)
    return {
        "block": packets["block"],
        "shard": packets["shard"],
        "codes": _pack_codes(codes, packet_offsets),
    }


def _pack_codes(codes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [
        zstandard.compress(codes[:, start:stop].tobytes(), 1)
        for start, stop in pairwise(offsets)
    ]


def _compute_block_scores(model: NgramModel, block: dict) -> dict:
    ngrams = _BlockNgrams(model, block)
    # The extra last column holds the default codes for tokens at which no n-gram was looked up.
    codes = unseen_ngram_codes(model.order, len(ngrams.runs))
    for shard_slice, packed in zip(
        ngrams.shares.values(), block["answers"] or [], strict=True
    ):
        codes[:, shard_slice] = np.frombuffer(
            zstandard.decompress(packed), np.uint8
        ).reshape(len(codes), -1)
    frequent_rows, pair_indices = model.frequent_pairs().find(*ngrams.words[:2])
    for block_codes, pair_codes in zip(
        codes, memory_map_table(f"{model.folder}/{_PAIR_CODES_FILE}").columns
    ):
        block_codes[frequent_rows] = pair_codes.to_numpy()[pair_indices]
    counts = ngrams.token_counts
    ngram_ids = np.full(len(counts), -1)
    ngram_ids[ngrams.starts] = offsets_to_run_ids(ngrams.runs)

    unigram_probs = (counts + 1) / (model.train_tokens + model.vocabulary_size + 1)
    probs = unigram_probs.copy()
    backoff = 1 - model.smoothing.probability(counts, counts)
    for context_len in range(1, model.order):
        if context_len > 1:
            backoff = DEQUANTISATION_TABLE[codes[2 * context_len - 3][ngram_ids]]
        discounted = DEQUANTISATION_TABLE[
            codes[2 * context_len - 2][ngram_ids[:-context_len]]
        ]
        interpolated = discounted + backoff[:-context_len] * probs[context_len:]
        np.copyto(
            probs[context_len:],
            interpolated,
            where=ngrams.tokens_after[:-context_len] >= context_len,
        )

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        offsets = lengths_to_offsets(ngrams.lengths)
        values[offsets[:-1]] = 0
        return run_sums(values, offsets)

    return {
        "doc_id": block["doc_ids"],
        "n_tokens": ngrams.lengths - 1,
        "n_known": sum_per_document(counts > 0),
        "base_score": sum_per_document(np.log10(unigram_probs)),
        "score": sum_per_document(np.log10(probs)),
    }
