import random
import re

import numpy as np
import pytest

from lakehaul.llm import decontamination
from lakehaul.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_benchmark_passages,
)
from lakehaul.llm.texts import RangeHashes
from tests.llm.support import (
    assert_extra_columns_unchanged,
    create_docs_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df

BENCHMARK_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


class CollidingHashes(RangeHashes):
    def of(self, starts, ends):
        return super().of(starts, ends) & np.uint64(3 << 62)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items, window_words=13):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window_words + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window_words]), set()
            ).add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        sorted_ids = sorted(map(str, matched_ids - {None}))
        yield doc_id, len(words), len(hit_positions), sorted_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def test_contamination_matches_brute_force(spark):
    question = generate_text("question", 30)
    items = [
        (10, question),
        (9, question),
        (9, question),
        (2, "École ß"),
        (3, None),
        (4, " ?! "),
        (None, "x"),
    ]
    items.append((5, " ".join(generate_text("long", 30_000).split()[-13:])))
    overlap_13, overlap_12 = (
        " - ".join(question.upper().split()[3:stop]) for stop in (16, 15)
    )
    rows = [
        (1, f"{overlap_13} {'zz ' * 247}"),
        (2, f"{overlap_13} {'zz ' * 248}"),
        (3, overlap_12),
        (4, "École, ß!"),
    ]
    rows += [(5, "école ß"), (6, "École"), (7, "ß"), *make_edge_case_rows()]
    docs_df = create_docs_df(spark, rows)
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, items)

    result_df = find_contamination(docs_df, benchmark_df)
    assert sort_rows(result_df.select(*RESULT_COLUMNS).collect()) == sort_rows(
        brute_force_contamination(rows, items)
    )
    assert result_df.filter("doc_id = 1").select(*RESULT_COLUMNS).first() == (
        1,
        260,
        13,
        ["10", "9"],
        True,
    )
    assert_extra_columns_unchanged(result_df, "hits")

    clean_df = drop_contaminated(docs_df, benchmark_df)
    expected = [row for row in rows if row[0] not in (1, 4, 9004)]
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(expected)
    assert_extra_columns_unchanged(clean_df)


@pytest.mark.parametrize(
    ("index_bytes", "hashes"), [(100, RangeHashes), (10_000, CollidingHashes)]
)
def test_results_are_unaffected_by_multiple_passes_or_hash_collisions(
    spark, monkeypatch, index_bytes, hashes
):
    monkeypatch.setattr(decontamination, "RangeHashes", hashes)
    rng = random.Random(8)
    items = [
        (item_id, " ".join(rng.choices("abcd", k=rng.randint(3, 9))))
        for item_id in range(20)
    ]
    rows = [(doc_id, " ".join(rng.choices("abcd", k=doc_id))) for doc_id in range(60)]
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, items)
    result_df = find_contamination(
        create_docs_df(spark, rows),
        benchmark_df,
        window_words=5,
        index_bytes=index_bytes,
    )
    assert sort_rows(result_df.select(*RESULT_COLUMNS).collect()) == sort_rows(
        brute_force_contamination(rows, items, 5)
    )


def test_removes_benchmark_passages(spark):
    rows = [(1, "Né: ONE, two... three! End one two"), (2, None), (3, "one two three")]
    cleaned_df = remove_benchmark_passages(
        create_docs_df(spark, rows),
        create_df(spark, BENCHMARK_SCHEMA, [(1, "one two three")]),
    )
    assert sort_rows(cleaned_df.select("doc_id", "text").collect()) == [
        (1, "Né: ! End one two"),
        (2, None),
        (3, ""),
    ]
    assert_extra_columns_unchanged(cleaned_df)


def test_empty_tables(spark):
    assert drop_contaminated(
        create_docs_df(spark, make_edge_case_rows(10)),
        create_df(spark, BENCHMARK_SCHEMA, []),
    ).count() == len(make_edge_case_rows(10))
    assert (
        find_contamination(
            create_docs_df(spark, []), create_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
