"""Elias-Fano trie storage for one shard of an n-gram model, following Pibiri and Venturini (2017).

Level ``n`` stores the n-grams in sorted order. Its *pointers* are the offsets at which the children
of each node in the previous level start. Its *words* are the last word ids, each added to the final
value of the preceding node's children, which makes the whole level monotonic. A child is found by
adding the same base value to its id and running a successor query. Probabilities and back-off
weights are quantised to one byte each.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lakehaul.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    run_offsets,
    run_sums,
)
from lakehaul.llm.elias_fano import EliasFano, encode

# Sentinel id for out-of-vocabulary words and for padding past the end of a text.
NO_WORD_ID = 0

# Maps each code to a value from 1 down to 2 ** -48, then 0. Steps are finest near 1, where errors matter most.
DEQUANTISATION_TABLE = np.append(np.exp2(-48 * (np.arange(255) / 254) ** 2), 0.0)
ONE, ZERO = 0, 255


class Smoothing(NamedTuple):
    """Two-stage smoothing: a Dirichlet prior from the next lower-order model, then interpolation with it.

    Attributes:
        prior_tokens: Weight of the prior, which keeps rare contexts close to the lower-order model.
        backoff_share: Fraction of every context's probability mass reserved for the lower-order model.
        min_count: N-grams of three or more words with a lower count are pruned, and their mass also
            goes to the lower-order model. The default prunes nothing.
    """

    prior_tokens: float = 4.0
    backoff_share: float = 0.6
    min_count: int = 1

    def probability(self, count: np.ndarray, context_count: np.ndarray) -> np.ndarray:
        """Return the discounted probability of a word given its context, excluding the back-off term."""
        return (1 - self.backoff_share) * count / (context_count + self.prior_tokens)


def quantise(values: np.ndarray) -> np.ndarray:
    """Quantise positive probabilities to the nearest one-byte codes."""
    scaled = np.sqrt(np.clip(-np.log2(values) / 48, 0, 1))
    return np.rint(254 * scaled).astype(np.uint8)


def build_trie(
    ngrams: Sequence[np.ndarray],
    counts: np.ndarray,
    prefix_counts: Sequence[np.ndarray],
    smoothing: Smoothing,
) -> pa.Table:
    """Build a trie with one row per level from distinct, sorted n-grams, given as one id column per position.

    ``prefix_counts`` holds the corpus-wide count of each n-gram's first word, first two words, and so
    on. Counts may be 0, and trailing levels omitted, where this shard holds all n-grams with that prefix.
    """
    levels: list[dict] = []
    parents = np.zeros(len(counts), np.int64)
    parent_counts = np.zeros(1)
    rows = np.arange(len(counts))
    for depth, column in enumerate(ngrams, 1):
        runs = run_offsets(parents, column[rows])
        words = column[rows[runs[:-1]]]
        node_counts = run_sums(counts[rows], runs)
        if depth <= len(prefix_counts):
            node_counts = np.maximum(
                node_counts, prefix_counts[depth - 1][rows[runs[:-1]]]
            )
        is_node = (words != NO_WORD_ID) & (
            node_counts >= (smoothing.min_count if depth > 2 else 1)
        )
        contexts = parents[runs[:-1]][is_node]
        words = words[is_node]
        node_counts = node_counts[is_node]

        gaps = np.where(
            np.diff(contexts, prepend=-1) == 0, np.diff(words, prepend=0), words
        )
        pointers = lengths_to_offsets(
            np.bincount(contexts, minlength=len(parent_counts))
        )
        level = {
            "pointers": encode(pointers),
            "words": encode(lengths_to_offsets(gaps)),
        }
        if depth > 1:
            codes = quantise(
                smoothing.probability(node_counts, parent_counts[contexts])
            )
            level["probabilities"] = codes.tobytes()
        if depth > 2:
            remaining_mass = 1 - np.bincount(
                contexts, DEQUANTISATION_TABLE[codes], len(parent_counts)
            )
            levels[-1]["backoffs"] = quantise(
                np.maximum(remaining_mass, smoothing.backoff_share)
            ).tobytes()
        levels.append(level)
        rows = rows[np.repeat(is_node, np.diff(runs))]
        parents = offsets_to_run_ids(lengths_to_offsets(np.diff(runs)[is_node]))
        parent_counts = node_counts
    fields = ("pointers", "words", "probabilities", "backoffs")
    return pa.Table.from_pylist(
        levels, pa.schema(dict.fromkeys(fields, pa.large_binary()))
    )


def search_trie(trie: pa.Table, ngrams: Sequence[np.ndarray]) -> np.ndarray:
    """Return the quantised values along each n-gram's path. Adjacent n-grams share prefix lookups.

    The rows of the result are the 2-gram probability and back-off weight, then those of the
    3-gram, and so on up to the probability of the full n-gram.
    """
    codes = unseen_ngram_codes(len(ngrams), len(ngrams[0]))
    rows = np.arange(len(ngrams[0]))
    nodes = np.zeros(len(ngrams[0]), np.int64)
    for depth, column in enumerate(ngrams):
        pointers, words = (
            EliasFano(trie[field][depth].as_buffer()) for field in ("pointers", "words")
        )
        runs = run_offsets(nodes, column[rows])
        children = _children(pointers, words, nodes[runs[:-1]], column[rows[runs[:-1]]])
        nodes = np.repeat(children, np.diff(runs))
        rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
        for code_index, field in enumerate(
            ("probabilities", "backoffs"), 2 * depth - 2
        ):
            if trie[field][depth].is_valid:
                codes[code_index, rows] = np.frombuffer(
                    trie[field][depth].as_buffer(), np.uint8
                )[nodes]
    return codes


def unseen_ngram_codes(order: int, count: int) -> np.ndarray:
    """Return the default :func:`search_trie` codes, for n-grams whose leading bigram is not in the trie."""
    return np.repeat(
        np.resize(np.uint8([ZERO, ONE]), (2 * order - 3, 1)), count, axis=1
    )


def _children(
    pointers: EliasFano, words: EliasFano, nodes: np.ndarray, word_ids: np.ndarray
) -> np.ndarray:
    """Return each node's child with the given word id, or -1 if there is none."""
    runs = run_offsets(nodes)
    start = pointers[nodes[runs[:-1]]]
    stop = pointers[nodes[runs[:-1]] + 1]
    has_children = start < stop
    base = np.zeros(len(start), np.int64)
    base[has_children] = words[start[has_children]]
    contexts = offsets_to_run_ids(runs)
    query_rows = np.flatnonzero(has_children[contexts] & (word_ids != NO_WORD_ID))
    # The level's values have a leading zero, so child i is stored at index i + 1.
    index, is_equal = words.successor(base[contexts[query_rows]] + word_ids[query_rows])
    children = np.full(len(nodes), -1)
    children[query_rows] = np.where(
        is_equal & (index <= stop[contexts[query_rows]]), index - 1, -1
    )
    return children
