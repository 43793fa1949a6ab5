"""Helpers for spans: the half-open byte ranges that operators use to report unwanted passages in a text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from lakehaul.llm.arrays import merge_spans, lengths_to_offsets
from lakehaul.llm.frames import make_list_array, make_struct_array, make_text_udf
from lakehaul.llm.texts import Texts

SPANS_TYPE = "array<struct<start int, end int>>"


def spans_to_block_ranges(
    texts: Texts, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a :data:`SPANS_TYPE` column to start and end offsets in ``texts.data``. Nulls count as empty."""
    base_offsets = np.repeat(
        texts.offsets[:-1], pc.fill_null(pc.list_value_length(spans), 0).to_numpy()
    )
    starts, ends = spans.flatten().flatten()
    return starts.to_numpy() + base_offsets, ends.to_numpy() + base_offsets


def block_ranges_to_spans(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Convert non-empty ranges of ``texts.data`` to a :data:`SPANS_TYPE` column, merging overlapping or adjacent ones."""
    # Leave a one-byte gap between texts so that spans from adjacent rows are not merged.
    rows = texts.rows_at(starts)
    padded_offsets = texts.offsets + np.arange(len(texts) + 1)
    starts, ends = merge_spans(starts + rows, ends + rows)
    rows = np.searchsorted(padded_offsets, starts, "right") - 1
    return make_list_array(
        make_struct_array(
            start=starts - padded_offsets[rows], end=ends - padded_offsets[rows]
        ),
        rows,
        len(texts),
    )


def remove_byte_spans(texts: Texts, spans: pa.ListArray) -> Texts:
    """Remove the given byte spans from each text. Spans must be sorted and disjoint."""
    starts, ends = spans_to_block_ranges(texts, spans)
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_lengths = np.bincount(
        texts.rows_at(starts), ends - starts, len(texts)
    ).astype(np.int64)
    return Texts(
        texts.data[keep_mask], lengths_to_offsets(texts.lengths - removed_lengths)
    )


def remove_text_spans(text: Column | str, spans: Column | str) -> Column:
    """Remove sorted, disjoint spans from a text column. Partially covered multi-byte characters are dropped."""

    def remove_from_block(block: pa.Array, block_spans: pa.ListArray) -> pa.Array:
        remaining = remove_byte_spans(Texts.of(block), block_spans).arrow().to_pylist()
        return pa.array(
            [data.decode(errors="ignore") for data in remaining], pa.string()
        )

    return make_text_udf(remove_from_block, "string")(text, spans)
