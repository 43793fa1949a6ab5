"""Exact substring deduplication across a corpus, using suffix arrays.

A corpus-wide suffix array does not fit on one machine, so the sliding windows of ``min_bytes`` are
first partitioned such that identical windows land in the same bucket:

1. A window's *anchor* is its minimizer: the fixed-length substring with the smallest hash. Adjacent
   windows that share an anchor form a *segment*, and segments with the same anchor form a *bucket*.
2. Identical segments are counted and deduplicated, so any number of copies costs one bucket entry.
3. A suffix array is built for each bucket, in which duplicate windows are adjacent.
4. A bucket with many distinct segments, e.g. at the boundary of a widely quoted passage, is split
   recursively: its segments go through the same steps as separate texts, with longer anchors.

Only hashes are shuffled before step 3. Segments are treated as identical if their anchors and 64-bit
digests match; everything else is compared byte by byte.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    flatten,
    struct,
    when,
    xxhash64,
)

from lakehaul import storage
from lakehaul.llm.arrays import split_by_weight, concat_ranges, run_offsets
from lakehaul.llm.frames import (
    iter_block_slices,
    map_batches,
    materialize,
    make_struct_array,
    make_text_udf,
    text_hash,
    unique_column_prefix,
    align_batches_to_groups,
    with_struct_fields,
)
from lakehaul.llm.spans import (
    SPANS_TYPE,
    remove_byte_spans,
    block_ranges_to_spans,
    spans_to_block_ranges,
)
from lakehaul.llm.suffix_array import suffix_arrays
from lakehaul.llm.texts import RangeHashes, Texts
from lakehaul.operators.joins import join_lookup_table

MIN_BYTES = 200
BUCKET_SEGMENTS = 12

# A text is keyed by two hashes: a document's id and content hashes, or a segment's anchor and digest.
_TEXT_KEYS = ["name", "content"]
_SEGMENT_KEYS = ["anchor", "digest"]
_HASH_BLOCK_BYTES = 1 << 16
_SORT_BLOCK_BYTES = 1 << 20
_SORT_TASK_BYTES = 8 << 20


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    *,
    bucket_segments: int = BUCKET_SEGMENTS,
) -> DataFrame:
    """Remove every substring of ``text`` that is at least ``min_bytes`` long and occurs more than once.

    Adds ``removed`` (the maximal removed byte ranges) and ``kept`` (the remaining UTF-8 bytes),
    replacing existing columns with those names. Use ``spans.remove_text_spans("text", "removed")`` to
    get the remainder as a string. Other columns pass through, and empty input gives empty output.

    All occurrences are removed, so no tie-breaking is needed. Occurrences may overlap or be in the same
    document, but never cross document boundaries. Null text is treated as empty, and long texts are not
    truncated. Each row is a separate document, even if its ``doc_id`` is null or duplicated.

    Args:
        bucket_segments: Split buckets with more distinct segments than this. Does not affect the result.
    """
    if min_bytes < 1 or bucket_segments < 1:
        raise ValueError("min_bytes and bucket_segments must be positive.")
    key_cols = [xxhash64("doc_id").alias("name"), text_hash().alias("content")]
    spans = _find_duplicate_spans(
        docs.select(*key_cols, "text"),
        min_bytes,
        1 + 2 * min_bytes // 3,
        bucket_segments,
    )
    temp_col = unique_column_prefix(docs)
    spans = spans.select(
        struct(struct(*_TEXT_KEYS).alias("text"), "spans").alias(temp_col)
    )
    joined = docs.join(spans, struct(*key_cols) == col(f"{temp_col}.text"), "left")
    remove_spans_udf = make_text_udf(
        _remove_block_spans, f"struct<removed {SPANS_TYPE}, kept binary>"
    )
    return with_struct_fields(
        joined, remove_spans_udf("text", f"{temp_col}.spans")
    ).drop(temp_col)


def _find_duplicate_spans(
    texts: DataFrame, window: int, choices: int, bucket_segments: int
) -> DataFrame:
    """Return each text's ``spans`` of duplicate windows. ``choices`` is the anchor candidates per window."""
    with storage.temporary_folder(texts.sparkSession, "repeats") as temp_dir:
        segments = _find_colliding_segments(texts, window, choices, temp_dir)
        distinct = materialize(_deduplicate_segments(segments), "distinct", temp_dir)
        matches = distinct.filter("copies > 1").selectExpr(
            *_SEGMENT_KEYS, "array(struct(0 AS start, length AS end)) AS spans"
        )
        candidates = materialize(
            _with_segment_bytes(_filter_candidate_buckets(distinct), texts),
            "contested",
            temp_dir,
        )
        fits = col("bucket_size") <= bucket_segments
        sort_bytes, num_oversized = candidates.agg(
            F.sum(when(fits, col("length"))), count_if(~fits)
        ).first()
        if sort_bytes:
            matches = matches.union(
                _match_in_buckets(candidates.filter(fits), window, sort_bytes)
            )
        if num_oversized:
            oversized = (
                candidates.filter(~fits)
                .select(*_SEGMENT_KEYS, "text")
                .toDF(*_TEXT_KEYS, "text")
            )
            matches = matches.union(
                _find_duplicate_spans(
                    oversized, window, max(choices // 6, 1), bucket_segments
                )
            )

        spans = join_lookup_table(segments, matches, _SEGMENT_KEYS).selectExpr(
            *_TEXT_KEYS,
            "transform(spans, s -> struct(start + s.start AS start, start + s.end AS end)) AS spans",
        )
        return materialize(
            spans.groupBy(*_TEXT_KEYS).agg(
                flatten(collect_list("spans")).alias("spans")
            ),
            "spans",
        )


def _find_colliding_segments(
    texts: DataFrame, window: int, choices: int, temp_dir: str
) -> DataFrame:
    """Return the location of every segment that shares its anchor with another segment."""
    schema = "name bigint, content bigint, start int, length int, anchor bigint, digest bigint"
    segments = materialize(
        map_batches(texts, partial(_generate_segment_rows, window, choices), schema),
        "all",
        temp_dir,
    )
    shared_anchors = (
        segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return materialize(
        join_lookup_table(segments, shared_anchors, ["anchor"]), "shared", temp_dir
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return each distinct segment with its ``copies`` count and the location of an arbitrary copy."""
    location_cols = [
        F.first(name).alias(name) for name in (*_TEXT_KEYS, "start", "length")
    ]
    return segments.groupBy(*_SEGMENT_KEYS).agg(
        count("*").alias("copies"), *location_cols
    )


def _filter_candidate_buckets(distinct_segments: DataFrame) -> DataFrame:
    """Keep the buckets in which a segment with no exact duplicate may still share windows with others."""
    bucket_stats = distinct_segments.groupBy("anchor").agg(
        count("*").alias("bucket_size"), F.min("copies").alias("fewest_copies")
    )
    return join_lookup_table(
        distinct_segments,
        bucket_stats.filter("bucket_size > 1 AND fewest_copies = 1"),
        ["anchor"],
    )


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    request = struct(*_SEGMENT_KEYS, "bucket_size", "start", "length")
    requests = segments.groupBy(*_TEXT_KEYS).agg(
        collect_list(request).alias("requests")
    )
    schema = "anchor bigint, digest bigint, bucket_size bigint, length int, text binary"
    # Duplicate input rows each emit the same segments, so deduplicate the output.
    return map_batches(
        join_lookup_table(texts, requests, _TEXT_KEYS), _fetch_segment_bytes, schema
    ).distinct()


def _match_in_buckets(segments: DataFrame, window: int, total_bytes: int) -> DataFrame:
    parallelism = segments.sparkSession.sparkContext.defaultParallelism
    num_partitions = 1 + max(
        total_bytes // _SORT_TASK_BYTES,
        min(parallelism - 1, total_bytes // _SORT_BLOCK_BYTES),
    )
    # Batch buckets of similar size together so that no straggler holds up the vectorised suffix sort.
    ordered = segments.repartition(num_partitions, "anchor").sortWithinPartitions(
        "bucket_size", "anchor"
    )
    return map_batches(
        ordered,
        partial(_match_bucket_batches, window),
        f"anchor bigint, digest bigint, spans {SPANS_TYPE}",
    )


def _generate_segment_rows(
    window: int, choices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        texts = Texts.of(batch["text"])
        segments = [
            _extract_segments(texts, start, stop, window, choices)
            for start, stop in _iter_block_ranges(texts, window)
        ]
        if segments:
            starts, lengths, anchors, digests = map(np.concatenate, zip(*segments))
            rows = texts.rows_at(starts)
            yield {name: batch[name].take(rows) for name in _TEXT_KEYS} | {
                "start": starts - texts.offsets[rows],
                "length": lengths,
                # When the anchor is the whole window, bucket by digest so that no further split is needed.
                "anchor": anchors if choices > 1 else digests,
                "digest": digests,
            }


def _iter_block_ranges(texts: Texts, window: int) -> Iterator[tuple[int, int]]:
    """Yield short byte ranges that cover each window exactly once. Ranges overlap only in very long texts."""
    stride = 16 * _HASH_BLOCK_BYTES
    for first, stop in split_by_weight(texts.lengths, _HASH_BLOCK_BYTES):
        end = int(texts.offsets[stop])
        for start in range(texts.offsets[first], end - window + 1, stride):
            yield start, min(start + stride + window - 1, end)


def _extract_segments(
    texts: Texts, start: int, stop: int, window: int, choices: int
) -> tuple[np.ndarray, ...]:
    """Return the start, length, anchor and digest of each segment in ``texts.data[start:stop]``."""
    data = texts.data[start:stop]
    anchor_bytes = window - choices + 1
    hashes = RangeHashes(data).of(
        slice(len(data) - anchor_bytes + 1), slice(anchor_bytes, None)
    )
    # Pack the position into the low 32 bits so that the sliding minimum also locates the leftmost minimizer.
    minimizers = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < choices:
        step = min(covered, choices - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    first_row, last_row = texts.rows_at(np.array([start, stop - 1]))
    boundaries = np.clip(texts.offsets[first_row : last_row + 2], start, stop) - start
    window_starts = _window_starts(boundaries, window)
    minimizers = minimizers[window_starts]
    runs = run_offsets(minimizers)
    starts = window_starts[runs[:-1]]
    lengths = np.diff(runs) + window - 1
    raw = data.tobytes()
    digests = [
        xxhash.xxh3_64_intdigest(raw[pos : pos + n])
        for pos, n in zip(starts.tolist(), lengths.tolist())
    ]
    anchors = hashes[minimizers[runs[:-1]].astype(np.uint32)]
    return (
        starts + start,
        lengths,
        anchors.view(np.int64),
        np.array(digests, np.uint64).view(np.int64),
    )


def _window_starts(offsets: np.ndarray, window: int) -> np.ndarray:
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0))


def _fetch_segment_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for block in iter_block_slices(batch["text"]):
            texts = Texts.of(batch["text"][block])
            request_lists = batch["requests"][block]
            requests = pa.RecordBatch.from_struct_array(request_lists.flatten())
            starts = (
                np.repeat(texts.offsets[:-1], pc.list_value_length(request_lists))
                + requests["start"].to_numpy()
            )
            segments = texts.cut(starts, starts + requests["length"].to_numpy())
            yield dict(zip(requests.schema.names, requests.columns)) | {
                "text": segments.arrow()
            }


def _match_bucket_batches(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for table in align_batches_to_groups(batches, ["anchor"]):
        bucket_offsets = run_offsets(table["anchor"].to_numpy())
        bucket_bytes = np.add.reduceat(table["length"].to_numpy(), bucket_offsets[:-1])
        for first, stop in split_by_weight(bucket_bytes, _SORT_BLOCK_BYTES):
            rows = table[bucket_offsets[first] : bucket_offsets[stop]]
            segments = Texts.of(rows["text"])
            starts = _find_duplicate_windows(
                segments,
                bucket_offsets[first : stop + 1] - bucket_offsets[first],
                window,
            )
            spans = block_ranges_to_spans(segments, starts, starts + window)
            yield {"anchor": rows["anchor"], "digest": rows["digest"], "spans": spans}


def _find_duplicate_windows(
    segments: Texts, bucket_offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return the start of each window that equals an adjacent window in its bucket's suffix array."""
    order = suffix_arrays(Texts(segments.data, segments.offsets[bucket_offsets]))
    is_window_start = np.zeros(len(order), bool)
    is_window_start[_window_starts(segments.offsets, window)] = True
    order = order[is_window_start[order]]
    windows = sliding_window_view(segments.data, window).view(f"V{window}")[:, 0]
    is_duplicate = np.zeros(len(order), bool)
    step = 1 + _SORT_BLOCK_BYTES // window
    for first in range(0, len(order), step):
        sorted_windows = windows[order[first : first + step + 1]]
        matches = first + np.flatnonzero(sorted_windows[1:] == sorted_windows[:-1])
        is_duplicate[matches] = is_duplicate[matches + 1] = True
    return order[is_duplicate]


def _remove_block_spans(block: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    texts = Texts.of(block)
    removed = block_ranges_to_spans(texts, *spans_to_block_ranges(texts, spans))
    return make_struct_array(
        removed=removed, kept=remove_byte_spans(texts, removed).arrow()
    )
