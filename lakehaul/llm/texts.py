"""Store a block of texts in one byte array for vectorised splitting and hashing."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakehaul.llm.arrays import lengths_to_offsets, concat_ranges, mix_hash64

# Mask of word bytes: all except space, tab, line feed, vertical tab, form feed and carriage return.
NOT_WHITE_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_HASH_BASE = 0x2545F4914F6CDD1D


class WordSpans(NamedTuple):
    """Byte ranges of all words in a block. ``offsets`` holds the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a block from an Arrow string or binary column, treating nulls as empty texts."""
        values = pc.fill_null(values.cast(pa.large_binary()), b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def arrow(self) -> pa.LargeBinaryArray:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data | (is_upper.view(np.uint8) << 5), self.offsets)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def words(self, word_bytes: np.ndarray = NOT_WHITE_SPACE) -> WordSpans:
        """Split each text into words, defined as maximal runs of ``word_bytes``."""
        in_word = np.frombuffer(
            self.data.tobytes().translate(word_bytes.tobytes()), bool
        )
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def spell(self, words: WordSpans) -> pa.LargeBinaryArray:
        """Extract the bytes of each word into an Arrow array."""
        boundaries = np.append(
            np.column_stack([words.starts, words.ends]), len(self.data)
        )
        return (
            Texts(self.data, boundaries)
            .arrow()
            .take(np.arange(0, len(boundaries) - 1, 2))
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Copy arbitrary byte ranges into a new block, with one text per range."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )


class RangeHashes:
    """Computes the 64-bit polynomial hash of any range of a byte array in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_powers(_HASH_BASE, len(data)) * data, out=self._sums[1:])
        self._shifts = _powers(pow(_HASH_BASE, -1, 2**64), len(data))

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hash the given non-empty ranges. Hashes depend only on content, not on position."""
        return mix_hash64(
            (self._sums[ends] - self._sums[starts]) * self._shifts[starts]
        )


def with_trailing_spaces(words: pa.LargeBinaryArray) -> Texts:
    """Append a space to each word so that consecutive words form one contiguous byte range."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    return Texts.of(pc.binary_join_element_wise(words, empty, space))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
