"""Elias-Fano encoding of sorted integers, with vectorised lookups directly on the encoded data.

The low bits of each value are bit-packed. The high bits are unary-coded: a one for each value and
a zero for each increment. This takes about ``2 + log2(largest / count)`` bits per value.
"""

import numpy as np

from lakehaul.llm.arrays import lengths_to_offsets

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = np.uint64(0x8080808080808080)
# For each byte value, the positions of its set bits, least significant first.
_SELECT_IN_BYTE_TABLE = np.argsort(
    1
    - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
    kind="stable",
).ravel()


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing array of non-negative integers, padded to whole 64-bit words."""
    low_width = max(((int(values[-1]) + 1) // len(values)).bit_length() - 1, 0)
    set_bit_positions = (values >> low_width) + np.arange(1, len(values) + 1)
    unary = np.zeros(set_bit_positions[-1] + 3, bool)
    unary[set_bit_positions] = True
    value_bytes = (
        values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : 1 + low_width // 8]
    )
    high = _pack_bit_vector(unary)
    low = _pack_bit_vector(
        np.unpackbits(value_bytes, axis=1, bitorder="little")[:, :low_width]
    )
    header = np.array(
        [len(values), low_width, int(values[-1]) >> low_width, len(high)], "<i8"
    )
    return header.tobytes() + high + low


class EliasFano:
    """A zero-copy view of an :func:`encode` result, which may be backed by a memory-mapped file."""

    def __init__(self, encoded: bytes | memoryview) -> None:
        header = np.frombuffer(encoded, "<i8", 4)
        self._count, self._low_width, self._last_bucket, high_bytes = header.tolist()
        self._high = np.frombuffer(encoded, "<u8", high_bytes // 8, header.nbytes)
        # Overlapping 64-bit words with a one-byte stride, so any value's low bits take a single read.
        low_start = header.nbytes + high_bytes
        self._low = np.ndarray(
            len(encoded) - low_start - 7, "<i8", encoded, low_start, (1,)
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._high))
        self._zeros_before = 64 * np.arange(len(self._high) + 1) - self._ones_before

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self._ones_before, indices, "right") - 1
        position = 64 * word + _select_in_word(
            self._high[word], indices - self._ones_before[word]
        )
        return (position - indices - 1) << self._low_width | self._low_bits(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether that value is an exact match."""
        buckets = np.minimum(targets >> self._low_width, self._last_bucket + 1)
        target_low_bits = targets & ((1 << self._low_width) - 1)
        starts = self._bucket_start(buckets)
        stops = self._bucket_start(buckets + 1)
        is_equal = np.zeros(len(targets), bool)
        active = np.flatnonzero(starts < stops)
        while len(active):
            low, high = starts[active], stops[active]
            middle = (low + high) >> 1
            diff = self._low_bits(middle) - target_low_bits[active]
            is_equal[active[diff == 0]] = True
            starts[active] = low = np.where(diff < 0, middle + 1, low)
            stops[active] = high = np.where(diff < 0, high, middle)
            active = active[low < high]
        return starts, is_equal

    def _bucket_start(self, buckets: np.ndarray) -> np.ndarray:
        """Return each bucket's start index, i.e. the number of values with smaller high bits."""
        word = np.searchsorted(self._zeros_before, buckets, "right") - 1
        return (
            64 * word
            + _select_in_word(~self._high[word], buckets - self._zeros_before[word])
            - buckets
        )

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._low_width
        return self._low[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self._low_width) - 1
        )


def _pack_bit_vector(bits: np.ndarray) -> bytes:
    packed = np.packbits(bits, bitorder="little").tobytes()
    return packed + bytes(8 + -len(packed) % 8)


def _select_in_word(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of the set bit with the given zero-based rank in each word."""
    ranks = ranks.astype(np.uint64)
    prefix_popcounts = (
        np.bitwise_count(words.view(np.uint8)).view("<u8") * _BYTE_LSB_MASK
    )
    skipped_bytes_mask = (
        (ranks * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - prefix_popcounts
    ) & _BYTE_MSB_MASK
    shifts = np.bitwise_count(skipped_bytes_mask).astype(np.uint64) << 3
    rank_in_byte = ranks - (prefix_popcounts << 8 >> shifts & 255)
    return (
        shifts.view(np.int64)
        + _SELECT_IN_BYTE_TABLE[
            ((words >> shifts & 255) << 3 | rank_in_byte).view(np.int64)
        ]
    )
