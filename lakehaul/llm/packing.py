"""Order-preserving packing of documents into training sequences that end at sentence or document boundaries.

Dynamic programming chooses the split points that minimise total padding plus a penalty for each
split inside a document. The best predecessor of a split point is a sliding-window minimum, computed
with a monotonic queue, so the running time is linear in the number of boundaries.

The corpus is divided, in id order, into segments of a few megabytes that are packed in parallel.
This costs one partly filled sequence in several hundred, and is independent of input partitioning.
"""

from collections import deque
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    sort_array,
    struct,
)

from lakehaul.defaults import MIB
from lakehaul.llm.arrays import chain, concat_ranges
from lakehaul.llm.frames import (
    map_groups,
    row_key,
    materialize,
    make_struct_array,
    make_text_udf,
)
from lakehaul.llm.texts import Texts
from lakehaul.llm.tokenizing import SentenceTokenizer, get_tokenizer_path
from lakehaul.operators.ordering import running_sum, with_running_aggregates

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
SEGMENT_BYTES = 4 * MIB

_BLOCK_BYTES = 6 * MIB


class SplitPenalties(NamedTuple):
    """Penalties for splitting a document, expressed as an equivalent number of padding tokens.

    Attributes:
        between_sentences: Penalty for splitting after a sentence or line.
        within_sentence: Penalty for splitting elsewhere, allowed only in sentences longer than a sequence.
    """

    between_sentences: int = 16
    within_sentence: int = 64


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    *,
    end_id: int = END_OF_DOCUMENT_ID,
    penalties: SplitPenalties = SplitPenalties(),
    stretch_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split the ids into chunks assigned to sequences.

    Returns one row per chunk: ``doc_id``, ``start`` in the document, ``length``, ``ids`` as
    little-endian 32-bit integers, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Sequence ids increase in document order but are not consecutive.

    A null or empty text produces one chunk containing only ``end_id``. Documents are ordered by
    ``doc_id``, nulls first, then by text hash, and are deduplicated on that key. Ties between split
    points go to the later one. Other columns are ignored, and empty input produces empty output.
    """
    if sequence_tokens < 1 or min(penalties) < 0:
        raise ValueError("sequence_tokens must be positive, and no penalty negative.")
    size = (coalesce(octet_length("text"), lit(0)) + 1).alias("size")
    sizes = materialize(docs.select(row_key().alias("key"), size).distinct(), "sizes")
    segments = with_running_aggregates(
        sizes, [], ["key"], end=running_sum("size")
    ).selectExpr("key", "end", f"int((end - size) div {stretch_bytes}) AS stretch")
    num_segments = 1 + (sizes.agg(F.sum("size")).first()[0] or 0) // stretch_bytes

    tokenizer = SentenceTokenizer(tokenizer_path or get_tokenizer_path(TOKENIZER_FILE))
    # Use the narrowest dtype that fits the vocabulary to reduce the size of both shuffles.
    id_type = np.min_scalar_type(max(tokenizer.largest_id, end_id)).newbyteorder("<")
    # A broadcast value persists in its Python worker, so later tasks reuse the cache of encoded words.
    word_cache = docs.sparkSession.sparkContext.broadcast({})
    tokenize_udf = make_text_udf(
        partial(_tokenize_texts, tokenizer, word_cache, end_id, id_type),
        "struct<ids binary, ends binary>",
        _BLOCK_BYTES,
    )
    # Cast the join key to the exact stored type so that the join reuses the deduplication shuffle.
    key = row_key().cast(sizes.schema["key"].dataType).alias("key")
    tokenized = docs.select(key, tokenize_udf("text").alias("tokens")).dropDuplicates(
        ["key"]
    )
    segmented = tokenized.join(segments, "key").select(
        "stretch", "end", "key.doc_id", "tokens.*"
    )
    schema = f"""doc_id {docs.schema["doc_id"].dataType.simpleString()}, start bigint, length bigint,
        ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"""
    pack_segment = partial(_pack_segment, sequence_tokens, penalties, id_type)
    return map_groups(segmented, "stretch", num_segments, pack_segment, schema)


def build_padded_sequences(
    chunks: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per ``sequence_id``, with padded ``ids`` and the chunk ``lengths``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, 4 * sequence_tokens, lit(pad_id.to_bytes(4, "little")))
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id", padded.alias("ids"), col("pieces.length").alias("lengths")
    )


def choose_split_points(
    boundaries: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return the split points that minimise padding plus penalties, including the first and last boundary.

    Reaching boundary ``j`` from ``i`` costs ``window - (boundaries[j] - boundaries[i]) + penalties[j]``.
    Only ``cost[i] + boundaries[i]`` depends on ``i``, so the queue holds that value in ascending order
    for the boundaries within the window. Adjacent boundaries must be at most ``window`` apart.
    """
    predecessors = [0] * len(boundaries)
    queue = deque([(boundaries[0], boundaries[0] + window, 0)])
    for index in range(1, len(boundaries)):
        boundary = boundaries[index]
        while queue[0][1] < boundary:
            queue.popleft()
        min_value, _, predecessors[index] = queue[0]
        value = min_value + window + penalties[index]
        while queue[-1][0] >= value:
            queue.pop()
        queue.append((value, boundary + window, index))
    split_indices = [len(boundaries) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [boundaries[index] for index in reversed(split_indices)]


def _tokenize_texts(
    tokenizer: SentenceTokenizer,
    known: Broadcast,
    end_id: int,
    id_type: np.dtype,
    texts: pa.Array,
) -> pa.StructArray:
    end_bytes = end_id.to_bytes(id_type.itemsize, "little")
    ids = []
    ends = []
    for token_ids, sentence_ends in tokenizer.encode(texts, known.value):
        ids.append(token_ids.astype(id_type).tobytes() + end_bytes)
        ends.append(
            sentence_ends[sentence_ends < len(token_ids)].astype("<u4").tobytes()
        )
    return make_struct_array(
        ids=pa.array(ids, pa.binary()), ends=pa.array(ends, pa.binary())
    )


def _pack_segment(
    window: int, penalties: SplitPenalties, id_type: np.dtype, docs: pa.Table
) -> dict:
    docs = docs.sort_by("end")
    ids = Texts.of(docs["ids"])
    sentence_ends = Texts.of(docs["ends"])
    doc_starts = ids.offsets // id_type.itemsize

    no_boundary = -1
    penalty = np.full(doc_starts[-1] + 1, no_boundary, np.int32)
    ends = sentence_ends.data.view("<u4") + np.repeat(
        doc_starts[:-1], sentence_ends.lengths // 4
    )
    penalty[ends] = penalties.between_sentences
    penalty[doc_starts] = 0
    boundaries = np.flatnonzero(penalty != no_boundary)
    oversized = np.flatnonzero(np.diff(boundaries) > window)
    penalty[
        concat_ranges(boundaries[oversized] + 1, np.diff(boundaries)[oversized] - 1)
    ] = penalties.within_sentence
    boundaries = np.flatnonzero(penalty != no_boundary)
    splits = np.array(
        choose_split_points(boundaries.tolist(), penalty[boundaries].tolist(), window)
    )

    chunk_offsets = np.unique(chain([splits, doc_starts]))
    starts = chunk_offsets[:-1]
    doc_index, sequence_index = (
        np.searchsorted(offsets, starts, "right") - 1
        for offsets in (doc_starts, splits)
    )
    return {
        "doc_id": docs["doc_id"].take(doc_index),
        "start": starts - doc_starts[doc_index],
        "length": np.diff(chunk_offsets),
        "ids": Texts(
            ids.data.view(id_type).astype("<u4").view(np.uint8), 4 * chunk_offsets
        ).arrow(),
        "doc_tokens": np.diff(doc_starts)[doc_index],
        "sequence_id": docs["stretch"][0].as_py() << 32 | sequence_index,
        "offset": starts - splits[sequence_index],
    }
