"""Subword segmentation lattices and the forward and backward passes over them."""

import base64
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from lakehaul.llm.arrays import (
    chain,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
)
from lakehaul.llm.texts import Texts


@dataclass(frozen=True)
class PieceTrie:
    """A byte trie of vocabulary pieces. ``edges[i]`` is ``parent * 256 + byte`` and leads to node ``i + 1``."""

    edges: np.ndarray
    piece_at: np.ndarray
    size: int

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> "PieceTrie":
        """Build a trie from distinct pieces, which must include all 256 single bytes."""
        if sum(len(piece) == 1 for piece in pieces) != 256:
            raise ValueError("The vocabulary must have a piece for every byte.")
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        edges = [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
        piece_ids = np.full(len(nodes), -1, np.int32)
        piece_ids[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        return cls(np.array(edges, np.int32), piece_ids, len(pieces))

    @classmethod
    def read(cls, path: str) -> "PieceTrie":
        """Build a trie from a rank file with one base64-encoded piece and its rank per line."""
        with open(path, "rb") as rank_file:
            pieces = [base64.b64decode(line.split()[0]) for line in rank_file]
        return cls.of([piece for piece in pieces if piece])

    @cached_property
    def _bitmap(self) -> tuple[np.ndarray, np.ndarray]:
        bitmap = np.zeros(4 * len(self.piece_at), np.uint64)
        np.bitwise_or.at(
            bitmap, self.edges >> 6, np.uint64(1) << (self.edges & 63).astype(np.uint64)
        )
        return bitmap, lengths_to_offsets(np.bitwise_count(bitmap))

    def step(
        self, nodes: np.ndarray, byte_values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each node by one byte. Return the indices that have a matching child, and those children."""
        (bitmap, rank_offsets), edges = self._bitmap, nodes << 8 | byte_values
        prefix_bits = bitmap[edges >> 6] << (63 - (edges & 63)).view(np.uint64)
        matched = np.flatnonzero(prefix_bits.view(np.int64) < 0)
        return matched, rank_offsets[edges[matched] >> 6] + np.bitwise_count(
            prefix_bits[matched]
        )


class Lattice:
    """The segmentation lattice of a batch of words: nodes are byte boundaries, arcs are matching pieces."""

    def __init__(self, trie: PieceTrie, words: Texts) -> None:
        self.last = words.offsets[1:] + np.arange(len(words))
        self._depth = concat_ranges(np.zeros(len(words), np.int64), words.lengths + 1)
        byte_to_word = offsets_to_run_ids(words.offsets)
        arcs = []
        starts = np.arange(len(words.data))
        nodes = np.zeros(len(words.data), np.int64)
        length = 0
        while len(starts):
            active, nodes = trie.step(nodes, words.data[starts + length])
            starts, length = starts[active], length + 1
            word_ids = byte_to_word[starts]
            pieces = trie.piece_at[nodes]
            terminal = np.flatnonzero(pieces >= 0)
            sources = (starts + word_ids)[terminal]
            arcs.append(
                (sources, sources + length, pieces[terminal], word_ids[terminal])
            )
            active = np.flatnonzero(starts + length < words.offsets[word_ids + 1])
            starts, nodes = starts[active], nodes[active]
        self.sources, self.targets, self.pieces, self.words = map(chain, zip(*arcs))

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Return each node's log-sum-exp over paths from the start of its word, given arc log weights."""
        return _accumulate_path_sums(self.sources, self.targets, self._depth, weights)

    def backward(self, weights: np.ndarray) -> np.ndarray:
        """Return each node's log-sum-exp over paths to the end of its word."""
        return _accumulate_path_sums(self.targets, self.sources, -self._depth, weights)


def _accumulate_path_sums(
    tails: np.ndarray, heads: np.ndarray, levels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Accumulate log-space path sums in topological order, vectorised over all nodes of the same level."""
    log_sums = np.zeros((len(levels), *weights.shape[1:]))
    order = np.argsort(levels[heads] << 32 | heads)
    tails = tails[order]
    heads = heads[order]
    weights = weights.take(order, axis=0)
    head_offsets = run_offsets(heads)
    for start, stop in pairwise(run_offsets(levels[heads[head_offsets[:-1]]]).tolist()):
        run_starts = head_offsets[start:stop]
        arcs = slice(head_offsets[start], head_offsets[stop])
        path_weights = log_sums.take(tails[arcs], axis=0) + weights[arcs]
        log_sums[heads[run_starts]] = np.logaddexp.reduceat(
            path_weights, run_starts - run_starts[0]
        )
    return log_sums
