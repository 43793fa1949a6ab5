import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakehaul.llm.spans import remove_text_spans
from lakehaul.llm.substring_dedup import remove_duplicate_substrings
from lakehaul.llm.suffix_array import suffix_arrays
from lakehaul.llm.texts import Texts
from tests.llm.support import (
    assert_extra_columns_unchanged,
    create_docs_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def brute_force_dedup(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[i : i + window_size]
        for data in texts
        for i in range(len(data) - window_size + 1)
    )
    for (doc_id, _), data in zip(rows, texts):
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if window_counts[data[i : i + window_size]] > 1:
                duplicate_mask[i : i + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def collect_dedup_results(result_df):
    rows = result_df.select("doc_id", "removed", "kept").collect()
    return sort_rows(
        (doc_id, [tuple(span) for span in removed], bytes(kept))
        for doc_id, removed, kept in rows
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.binary(max_size=30) | st.text("ab", max_size=80).map(str.encode), max_size=6
    )
)
def test_suffix_arrays_equal_sorted_suffixes(values):
    texts = Texts.of(pa.array(values, pa.binary()))
    expected = [
        offset + start
        for offset, data in zip(texts.offsets, values)
        for _, start in sorted((data[start:], start) for start in range(len(data)))
    ]
    assert suffix_arrays(texts).tolist() == expected


def test_near_duplicates_shared_passages_and_edge_cases_match_brute_force(spark):
    passage = generate_text("passage", 60)
    original = generate_text("original", 400)
    rows = [
        (i, f"{generate_text(i, 40)} {passage} {generate_text(-i, 40)}")
        for i in range(30)
    ]
    rows += [
        (100 + i, original[:position] + "é" + original[position:])
        for i, position in enumerate(range(0, 2000, 97))
    ]
    rows += [
        (200, "a" * 201),
        (201, "b" * 200),
        (202, "cd" * 500),
        (203, generate_text("self", 50) * 2),
        *make_edge_case_rows(),
    ]
    result_df = remove_duplicate_substrings(create_docs_df(spark, rows))
    assert collect_dedup_results(result_df) == sort_rows(brute_force_dedup(rows, 200))
    assert_extra_columns_unchanged(result_df, "kept")


def test_matches_require_200_bytes_and_do_not_cross_document_boundaries(spark):
    first, second, third = (generate_text(seed, 80)[:200] for seed in "xyz")
    long_text = generate_text("megabyte", 180_000)
    # The shared passage spans the boundary where very long texts are split for hashing.
    passage_start = 2**20 - 100
    rows = [
        (0, long_text),
        (1, f"<{first}>"),
        (2, f"[{first}]"),
        (3, f"<{second[:199]}>"),
        (4, f"[{second[:199]}]"),
        (5, third[:100]),
        (6, third[100:]),
        (7, third),
        (8, long_text[passage_start : passage_start + 400]),
    ]
    result_df = remove_duplicate_substrings(create_docs_df(spark, rows)).filter(
        "size(removed) > 0"
    )
    assert sorted(result_df.selectExpr("doc_id", "inline(removed)").collect()) == [
        (0, passage_start, passage_start + 400),
        (1, 1, 201),
        (2, 1, 201),
        (8, 0, 400),
    ]


@pytest.mark.parametrize("bucket_segments", [1, 1000])
def test_bucket_splitting_does_not_change_results(spark, bucket_segments):
    rng = random.Random(5)
    rows = [
        (doc_id, "".join(rng.choices("abé", k=rng.randrange(200))))
        for doc_id in range(40)
    ]
    result_df = remove_duplicate_substrings(
        create_docs_df(spark, rows), 12, bucket_segments=bucket_segments
    )
    assert collect_dedup_results(result_df) == sort_rows(brute_force_dedup(rows, 12))
    for kept_bytes, text in result_df.select(
        "kept", remove_text_spans("text", "removed")
    ).collect():
        assert text == kept_bytes.decode(errors="ignore")


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_docs_df(spark, [])).collect() == []
