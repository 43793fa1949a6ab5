"""Detect and remove evaluation benchmark passages in training documents.

Documents and benchmark items get the same normalisation: A-Z is lowercased, and words are runs of
ASCII letters, digits and non-ASCII characters. The hashes of all benchmark windows (word n-grams) are
broadcast as a set. Every document window is looked up in that set, and each hit is verified against
the benchmark's words to rule out hash collisions. The corpus is never shuffled.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    col,
    expr,
    floor,
    isnotnull,
    lit,
    when,
)

from lakehaul.defaults import MIB
from lakehaul.llm.arrays import (
    distinct_row_indices,
    merge_spans,
    lengths_to_offsets,
    split_by_weight,
    concat_ranges,
)
from lakehaul.llm.frames import (
    BLOCK_BYTES,
    make_list_array,
    materialize,
    make_struct_array,
    make_text_udf,
    unique_column_prefix,
    with_struct_fields,
)
from lakehaul.llm.spans import (
    SPANS_TYPE,
    block_ranges_to_spans,
    spans_to_block_ranges,
    remove_text_spans,
)
from lakehaul.llm.texts import RangeHashes, Texts, WordSpans, with_trailing_spaces
from lakehaul.operators.ordering import running_sum, with_running_aggregates

WINDOW_WORDS = 13
HIT_PERCENT = 5
INDEX_BYTES = 8 * MIB

_WORD_BYTES = np.array([value >= 128 or chr(value).isalnum() for value in range(256)])
_FINDINGS = (
    f"struct<n_words bigint, n_hit bigint, hits {SPANS_TYPE}, item_ids array<string>>"
)


class _BenchmarkIndex(NamedTuple):
    """Index of the distinct windows in a set of benchmark items, sorted by hash."""

    occupied: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    window_sizes: list[int]
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    hit_percent: float = HIT_PERCENT,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Check each document's full ``text`` for overlap with a benchmark of ``item_id`` and ``text`` rows.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. The
    following columns are added, replacing any with the same name; all other columns pass through:

    - ``n_words`` and ``n_hit``: the total word count, and the number of words covered by a matching window;
    - ``hits`` and ``item_ids``: the byte ranges of the matches, and the matched item ids, sorted as strings;
    - ``contaminated``: true if at least one word, and at least ``hit_percent`` percent of all words, match.

    Rows are evaluated independently, including duplicates. Null texts on either side have no words, and
    an empty benchmark matches nothing. Item ids are deduplicated, a window shared by several items lists
    all of them, and an item with a null id produces hits but is not listed. Long texts are never truncated,
    the ``hit_percent`` threshold is inclusive, and empty input produces empty output.

    Args:
        index_bytes: Approximate maximum size of the benchmark text indexed and broadcast at once. A
            larger benchmark requires multiple passes over the corpus but gives the same result.
    """
    scanned_df, findings_col = _scan_documents(
        docs, benchmark, window_words, index_bytes
    )
    findings = col(findings_col).withField(
        "contaminated", _is_contaminated(col(findings_col), hit_percent)
    )
    return with_struct_fields(scanned_df, findings).drop(findings_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    hit_percent: float = HIT_PERCENT,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, leaving the rest unchanged."""
    scanned_df, findings_col = _scan_documents(
        docs, benchmark, window_words, index_bytes
    )
    return scanned_df.filter(~_is_contaminated(col(findings_col), hit_percent)).drop(
        findings_col
    )


def remove_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Remove the ``hits`` spans from ``text``, keeping all rows. Null texts stay null."""
    scanned_df, findings_col = _scan_documents(
        docs, benchmark, window_words, index_bytes
    )
    cleaned_text = when(
        isnotnull("text"), remove_text_spans("text", f"{findings_col}.hits")
    )
    return scanned_df.withColumn("text", cleaned_text).drop(findings_col)


def _is_contaminated(found: Column, hit_percent: float) -> Column:
    return (found["n_hit"] > 0) & (
        100 * found["n_hit"] >= hit_percent * found["n_words"]
    )


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int, index_bytes: int
) -> tuple[DataFrame, str]:
    """Return ``docs`` with an added column of type :data:`_FINDINGS`, and the name of that column."""
    findings_col = unique_column_prefix(docs)
    findings = col(findings_col)
    scanned_df = docs.withColumn(findings_col, lit(None).cast(_FINDINGS))
    for pass_number, items in enumerate(_split_benchmark(benchmark, index_bytes)):
        if pass_number:
            # Materialize each pass before the next so that a worker holds only one index at a time.
            scanned_df = materialize(scanned_df, "decontamination")
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            tuple(_build_index(items, window_words))
        )
        search_udf = make_text_udf(partial(_search_index, broadcast_index), _FINDINGS)
        scanned_df = scanned_df.withColumn(
            findings_col, search_udf("text", findings["hits"], findings["item_ids"])
        )
    item_ids = array_sort(array_distinct(array_compact(findings["item_ids"])))
    return (
        scanned_df.withColumn(findings_col, findings.withField("item_ids", item_ids)),
        findings_col,
    )


def _split_benchmark(benchmark: DataFrame, index_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark items as Arrow tables that exceed ``index_bytes`` by at most one item."""
    items_df = (
        benchmark.selectExpr("string(item_id) AS item_id", "text")
        .filter("text <> ''")
        .distinct()
    )
    size = expr("octet_length(text) + coalesce(octet_length(item_id), 0)")
    total_bytes = items_df.agg(F.sum(size)).first()[0] or 0
    if total_bytes <= index_bytes:
        yield items_df.toArrow()
        return
    offsets_df = with_running_aggregates(
        items_df, [], ["item_id", "text"], end=running_sum(size)
    )
    parts_df = materialize(
        offsets_df.withColumn("part", floor((col("end") - size) / index_bytes)),
        "benchmark",
    )
    for part in range(-(-total_bytes // index_bytes)):
        if (
            table := parts_df.filter(col("part") == part)
            .select("item_id", "text")
            .toArrow()
        ):
            yield table


def _normalise_block(block: pa.Array) -> tuple[Texts, WordSpans, Texts]:
    texts = Texts.of(block).lower()
    words = texts.words(_WORD_BYTES)
    return texts, words, with_trailing_spaces(texts.spell(words))


def _hash_slots(hashes: np.ndarray, occupied: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - len(occupied).bit_length())).view(np.int64)


def _build_index(items: pa.Table, window_words: int) -> _BenchmarkIndex:
    _, words, normalised = _normalise_block(items["text"])
    word_counts = np.diff(words.offsets)
    window_sizes = np.minimum(word_counts, window_words)
    window_counts = np.where(word_counts > 0, word_counts - window_sizes + 1, 0)
    start_words = concat_ranges(words.offsets[:-1], window_counts)
    item_indices = np.repeat(np.arange(len(items)), window_counts)
    starts = normalised.offsets[start_words]
    ends = normalised.offsets[start_words + window_sizes[item_indices]]
    hashes = RangeHashes(normalised.data).of(starts, ends)

    order = np.argsort(hashes)
    raw_bytes = normalised.data.tobytes()
    id_by_text = {}
    window_texts = (
        raw_bytes[start:end] for start, end in zip(starts[order].data, ends[order].data)
    )
    window_ids = np.fromiter(
        (id_by_text.setdefault(text, len(id_by_text)) for text in window_texts),
        np.int64,
    )
    unique_windows = order[distinct_row_indices([window_ids])]
    unique_pairs = distinct_row_indices([window_ids, item_indices[order]])
    # A single-hash Bloom filter rejects almost all non-matching windows before the binary search on the hashes.
    occupied = np.zeros(16 << len(id_by_text).bit_length(), bool)
    occupied[_hash_slots(hashes, occupied)] = True
    return _BenchmarkIndex(
        occupied,
        hashes[unique_windows],
        starts[unique_windows],
        ends[unique_windows],
        normalised.data,
        np.unique(window_sizes[window_sizes > 0]).tolist(),
        lengths_to_offsets(np.bincount(window_ids[unique_pairs])),
        item_indices[order[unique_pairs]],
        items["item_id"].combine_chunks(),
    )


def _search_index(
    shared: Broadcast, block: pa.Array, earlier_hits: pa.Array, earlier_ids: pa.Array
) -> pa.Array:
    """Search a block against one broadcast index and merge the findings with those of previous passes."""
    index = _BenchmarkIndex(*shared.value)
    texts, words, normalised = _normalise_block(block)
    start_words, stop_words, window_ids = np.hstack(
        [np.zeros((3, 0), np.int64), *_find_verified_hits(index, words, normalised)]
    )
    item_ids = _collect_item_ids(
        index, texts.rows_at(words.starts[start_words]), window_ids, earlier_ids
    )

    starts, ends = spans_to_block_ranges(texts, earlier_hits)
    starts, ends = np.append(starts, words.starts[start_words]), np.append(
        ends, words.ends[stop_words - 1]
    )
    start_words, stop_words = (
        np.searchsorted(words.starts, offsets) for offsets in merge_spans(starts, ends)
    )
    return make_struct_array(
        n_words=np.diff(words.offsets),
        n_hit=np.diff(
            np.searchsorted(
                concat_ranges(start_words, stop_words - start_words), words.offsets
            )
        ),
        hits=block_ranges_to_spans(texts, starts, ends),
        item_ids=item_ids,
    )


def _collect_item_ids(
    index: _BenchmarkIndex,
    rows: np.ndarray,
    window_ids: np.ndarray,
    earlier_ids: pa.Array,
) -> pa.ListArray:
    """Return each text's item ids from previous passes, plus the ids of items whose windows it matches."""
    unique_indices = distinct_row_indices([rows, window_ids])
    starts = index.item_offsets[window_ids[unique_indices]]
    stops = index.item_offsets[window_ids[unique_indices] + 1]
    rows = np.repeat(rows[unique_indices], stops - starts)
    items = index.items[concat_ranges(starts, stops - starts)]
    unique_indices = distinct_row_indices([rows, items])
    earlier_rows = np.repeat(
        np.arange(len(earlier_ids)), pc.fill_null(pc.list_value_length(earlier_ids), 0)
    )
    rows = np.concatenate([earlier_rows, rows[unique_indices]])
    ids = pa.concat_arrays(
        [earlier_ids.flatten(), index.item_ids.take(items[unique_indices])]
    )
    order = np.argsort(rows)
    return make_list_array(ids.take(order), rows[order], len(earlier_ids))


def _find_verified_hits(
    index: _BenchmarkIndex, words: WordSpans, normalised: Texts
) -> Iterator[np.ndarray]:
    """Yield verified hits as arrays with three rows: start word, stop word (exclusive) and benchmark window id."""
    range_hashes = RangeHashes(normalised.data)
    benchmark = Texts(index.data, np.array([0, len(index.data)]))
    for size in index.window_sizes:
        start_words = concat_ranges(
            words.offsets[:-1], np.maximum(np.diff(words.offsets) - size + 1, 0)
        )
        hashes = range_hashes.of(
            normalised.offsets[start_words], normalised.offsets[start_words + size]
        )
        candidates = np.flatnonzero(index.occupied[_hash_slots(hashes, index.occupied)])
        low, high = (
            np.searchsorted(index.hashes, hashes[candidates], side)
            for side in ("left", "right")
        )
        start_words = np.repeat(start_words[candidates], high - low)
        window_ids = concat_ranges(low, high - low)
        hash_matches = np.stack([start_words, start_words + size, window_ids])
        for start, stop in split_by_weight(
            index.ends[window_ids] - index.starts[window_ids], BLOCK_BYTES
        ):
            batch = hash_matches[:, start:stop]
            doc_windows = normalised.cut(
                normalised.offsets[batch[0]], normalised.offsets[batch[1]]
            )
            benchmark_windows = benchmark.cut(
                index.starts[batch[2]], index.ends[batch[2]]
            )
            yield batch[
                :,
                pc.equal(doc_windows.arrow(), benchmark_windows.arrow()).to_numpy(
                    zero_copy_only=False
                ),
            ]
