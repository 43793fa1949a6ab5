import math
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from lakehaul.llm.elias_fano import EliasFano, encode
from lakehaul.llm.files import memory_map_table
from lakehaul.llm.ngram_model import (
    NgramOptions,
    load_ngram_model,
    score_documents,
    train_and_score,
    train_ngram_model,
)
from lakehaul.llm.ngram_trie import DEQUANTISATION_TABLE, Smoothing, quantise
from lakehaul.llm.vocabulary import LOOKUP_BATCH_SIZE, query_shards
from tests.llm.support import (
    create_docs_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

BOUNDARY_TOKEN = b""
TRAINING_ROWS = [
    (doc_id, generate_text(doc_id % 50, 80, ["ka", "LO"])) for doc_id in range(60)
] + make_edge_case_rows(3_000)


def round_trip_quantise(probability):
    return DEQUANTISATION_TABLE[quantise(np.array(probability))]


class ReferenceNgramModel:
    """In-memory reference implementation of the n-gram model, computed directly from counts."""

    def __init__(self, rows, order, smoothing=Smoothing()):
        self.order = order
        self.smoothing = smoothing
        self.counts = Counter()
        for _, text in rows:
            tokens = self.tokens(text)
            self.counts.update((token,) for token in tokens[1:])
            for size in range(2, order + 1):
                self.counts.update(zip(*[tokens[offset:] for offset in range(size)]))
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(self.counts[word,] for word in self.words)
        self.direct, self.given = Counter(), Counter()
        for ngram, count in self.counts.items():
            if len(ngram) == 2 or (
                len(ngram) > 2 and count >= self.smoothing.min_count
            ):
                self.direct[ngram] = round_trip_quantise(
                    self.smoothing.probability(count, self.counts[ngram[:-1]])
                )
                self.given[ngram[:-1]] += self.direct[ngram]

    @staticmethod
    def tokens(text):
        return (BOUNDARY_TOKEN, *(text or "").encode().lower().split(), BOUNDARY_TOKEN)

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.total + len(self.words) + 1)
        if len(ngram) == 2:
            backoff = 1 - self.smoothing.probability(
                self.counts[ngram[:1]], self.counts[ngram[:1]]
            )
        else:
            backoff = round_trip_quantise(
                max(1 - self.given[ngram[:-1]], self.smoothing.backoff_share)
            )
        return self.direct[ngram] + backoff * self.probability(ngram[1:])

    def row(self, doc_id, text):
        tokens = self.tokens(text)
        ngrams = [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]
        num_known = sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams)
        base_score = sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams)
        return (
            doc_id,
            len(ngrams),
            num_known,
            base_score,
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 300) | st.integers(0, 2**50), min_size=1),
    st.lists(st.integers(0, 2**51)),
)
def test_elias_fano_matches_sorted_list(values, extra_targets):
    values.sort()
    encoded = EliasFano(encode(np.array(values)))
    targets = values + extra_targets + [value + 1 for value in values]
    assert encoded[np.arange(len(encoded))].tolist() == values
    indices, is_equal = encoded.successor(np.array(targets))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_equal.tolist() == [target in values for target in targets]


def test_elias_fano_overhead_is_two_bits_per_value():
    values = np.sort(np.random.default_rng(1).integers(0, 2**26, 2**16))
    assert 8 * len(encode(values)) / len(values) < 12.01


@pytest.mark.parametrize(
    ("order", "shard_tokens"), [(2, 10**6), (3, 1_500), (4, 5_000)]
)
def test_scores_match_reference_model_for_any_shard_count(
    spark, tmp_path, order, shard_tokens
):
    model_dir = str(tmp_path / "model é 100%")
    reference = ReferenceNgramModel(TRAINING_ROWS, order)
    options = NgramOptions(order, shard_tokens=shard_tokens, block_bytes=4000)
    trained_model = train_ngram_model(
        create_docs_df(spark, TRAINING_ROWS), model_dir, options
    )
    model = load_ngram_model(spark, model_dir)
    assert model == trained_model
    assert (model.train_tokens, model.vocabulary_size) == (
        reference.total,
        len(reference.words),
    )

    rows = TRAINING_ROWS[55:] + [
        (100, generate_text("new", 300, ["ka", "lo"])),
        (101, "never ka seen lo ka"),
        (102, "unknown"),
    ]
    scored_rows = sort_rows(
        score_documents(create_docs_df(spark, rows), model, block_bytes=100).collect()
    )
    assert scored_rows == [
        pytest.approx(row) for row in sort_rows(reference.row(*row) for row in rows)
    ]

    allocated_before = pa.total_allocated_bytes()
    trie = memory_map_table(model.trie_path(0))
    assert len(trie) == order and pa.total_allocated_bytes() <= allocated_before


@pytest.mark.parametrize("order", [3, 4])
def test_skewed_bigrams_are_balanced_across_shards_without_changing_scores(
    spark, tmp_path, order
):
    rows = [
        (doc_id, " ".join(f"of the w{doc_id // 3}x{i}" for i in range(20)))
        for doc_id in range(90)
    ]
    rows += [(doc_id, None) for doc_id in range(100, 400)] + [
        (402, "of the"),
        (406, "of the of the unseen"),
    ]
    reference = ReferenceNgramModel([row for row in rows if row[0] % 7], order)
    options = NgramOptions(order, shard_tokens=800, block_bytes=4000)
    model, scores_df = train_and_score(
        create_docs_df(spark, rows), expr("doc_id % 7 = 0"), f"{tmp_path}/m", options
    )
    assert sorted(scores_df.collect()) == [
        pytest.approx(reference.row(*row)) for row in rows
    ]

    hot_bigram_counts = [
        reference.counts[BOUNDARY_TOKEN, BOUNDARY_TOKEN],
        reference.counts[b"of", b"the"],
    ]
    assert sorted(model.frequent_pairs().counts) == hot_bigram_counts
    tries = [memory_map_table(model.trie_path(shard)) for shard in range(model.shards)]
    trigrams_per_shard = [len(trie["probabilities"][2].as_py()) for trie in tries]
    assert len(trigrams_per_shard) > 5 and max(trigrams_per_shard) < 1.3 * np.mean(
        trigrams_per_shard
    )


@pytest.mark.parametrize(
    ("smoothing", "trigrams"), [(Smoothing(), 5), (Smoothing(min_count=2), 1)]
)
def test_singleton_trigrams_are_kept_unless_pruning_is_enabled(
    spark, tmp_path, smoothing, trigrams
):
    rows = [(1, "ka lo mi"), (2, "ka lo ne")]
    options = NgramOptions(smoothing=smoothing)
    model, scores_df = train_and_score(
        create_docs_df(spark, rows), lit(False), f"{tmp_path}/m", options
    )
    assert (
        len(memory_map_table(model.trie_path(0))["probabilities"][2].as_py())
        == trigrams
    )
    reference = ReferenceNgramModel(rows, 3, smoothing)
    assert sorted(scores_df.collect()) == [
        pytest.approx(reference.row(*row)) for row in rows
    ]


def test_single_shard_lookups_are_split_across_tasks_in_bounded_batches(spark):
    def sum_request_sizes(shard, requests):
        return {"asked": [sum(requests["size"].to_pylist())]}

    size = LOOKUP_BATCH_SIZE // 4
    requests_df = spark.range(300).selectExpr(
        "id AS block", "0 AS shard", f"{size} AS size"
    )
    responses_df = query_shards(requests_df, 1, 300, sum_request_sizes, "asked bigint")
    task_stats = (
        responses_df.groupBy(spark_partition_id())
        .agg(F.sum("asked"), F.max("asked"))
        .collect()
    )
    assert sum(num_lookups for _, num_lookups, _ in task_stats) == 300 * size
    assert all(
        num_lookups < 150 * size and max_batch_size <= LOOKUP_BATCH_SIZE
        for _, num_lookups, max_batch_size in task_stats
    )


@pytest.mark.parametrize(
    "context",
    [
        (BOUNDARY_TOKEN,),
        (b"ka",),
        (b"ka", b"lo"),
        (b"unknown", b"ka"),
        (b"ka", b"unknown"),
    ],
)
def test_probabilities_sum_to_one_within_quantisation_error(context):
    model = ReferenceNgramModel(TRAINING_ROWS, 3)
    total = sum(
        model.probability((*context, word)) for word in [*model.words, b"any other"]
    )
    assert total == pytest.approx(1, abs=0.02)


def test_empty_tables(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    empty_df = create_docs_df(spark, [])
    model = train_ngram_model(empty_df, model_dir)
    assert score_documents(empty_df, model).collect() == []
    assert score_documents(
        create_docs_df(spark, [(1, "two words")]), model
    ).collect() == [(1, 3, 0, 0.0, 0.0)]
    with pytest.raises(FileExistsError):
        train_ngram_model(empty_df, model_dir)
