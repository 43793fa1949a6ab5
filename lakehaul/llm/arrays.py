"""NumPy utilities for the ragged arrays processed in tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import zstandard

# Arrays shorter than this are not worth the overhead of creating a compressor.
_COMPRESSION_THRESHOLD = 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def chain(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate integer arrays, returning an empty array if there are none."""
    return np.concatenate([np.zeros(0, np.int64), *arrays])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each run. Empty runs sum to 0."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split into index ranges whose total weight, excluding the last element, is below ``limit``."""
    return pairwise(run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist())


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def sort_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort rows of non-negative integers, and the run offsets of equal sorted rows.

    NumPy's ``sort`` is several times faster than ``argsort``, so as many columns as fit are packed
    into one integer key along with the row index. The keys are then sorted last to first (LSD radix sort).
    """
    order = positions = np.arange(len(columns[0]))
    index_bits = len(positions).bit_length()
    sort_keys, capacity = [], 0
    for values in columns:
        radix = int(values.max(initial=0)) + 1
        if radix << index_bits > 2**63:
            values = np.unique(values, return_inverse=True)[1]
            radix = len(positions)
        if radix <= capacity:
            sort_keys[-1], capacity = sort_keys[-1] * radix + values, capacity // radix
        else:
            sort_keys, capacity = [*sort_keys, values.astype(np.int64)], (
                2**63 >> index_bits
            ) // radix
    for key in reversed(sort_keys):
        order = order[
            np.sort(key[order] << index_bits | positions) & ((1 << index_bits) - 1)
        ]
    return order, run_offsets(*[key[order] for key in sort_keys])


def distinct_row_indices(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the index of the first occurrence of each distinct row, in :func:`sort_rows` order."""
    order, offsets = sort_rows(columns)
    return order[offsets[:-1]]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with a bijective mixer whose high bits are well distributed."""
    mixed = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers for a shuffle, one byte plane (bytes of equal significance) at a time."""
    if len(values) < _COMPRESSION_THRESHOLD:
        return b"\0" + values.astype("<i8").tobytes()
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = (
        (values >> 8 * byte_index).astype(np.uint8) for byte_index in range(width)
    )
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=width * len(values))
    chunks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([width]), *chunks, stream.flush()])


def unpack_ints(packed: bytes) -> np.ndarray:
    """Decode integers serialised by :func:`pack`."""
    if packed[0] == 0:
        return np.frombuffer(packed[1:], "<i8")
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()
