import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lakehaul.llm import arrays
from lakehaul.llm.frames import sample_by_label, text_hash, align_batches_to_groups
from lakehaul.llm.texts import RangeHashes, Texts
from tests.llm.support import create_docs_df, generate_text
from tests.support import to_sorted_tuples


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_integer_packing_round_trips(values):
    assert (
        arrays.unpack_ints(arrays.pack(np.array(values, np.int64))).tolist() == values
    )


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**40, 2**62])] * 3)))
def test_distinct_rows_are_sorted_even_if_composite_key_overflows(rows):
    indices = arrays.distinct_row_indices(
        list(np.array(rows, np.int64).reshape(-1, 3).T)
    )
    assert indices.tolist() == [rows.index(row) for row in sorted(set(rows))]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aZé@[ \n\x0b\x1c")))
def test_word_splitting_respects_text_boundaries(values):
    texts = Texts.of(pa.array(["skipped", *values], pa.string())[1:]).lower()
    words = texts.words()
    actual = pa.LargeListArray.from_arrays(words.offsets, texts.spell(words))
    assert actual.to_pylist() == [
        (value or "").encode().lower().split() for value in values
    ]


def test_range_hashes_are_position_independent():
    hashes = RangeHashes(np.frombuffer(b"abcxabcab", np.uint8)).of(
        np.array([0, 4, 5]), np.array([3, 7, 8])
    )
    assert hashes[0] == hashes[1] != hashes[2]


def test_groups_are_not_split_across_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3, 4], [4])
    ]
    assert [
        table["key"].to_pylist()
        for table in align_batches_to_groups(iter(batches), ["key"])
    ] == [
        [1],
        [2, 2, 2, 2, 3],
        [4, 4],
    ]


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    docs_df = create_docs_df(
        spark, [(doc_id, generate_text(doc_id % 40, 5)) for doc_id in range(120)]
    )

    def collect_sample(df):
        labels_df = df.select(text_hash(), (df.doc_id % 40 < 2).alias("label"))
        return to_sorted_tuples(sample_by_label(df, labels_df, 5), "label", "text")

    assert [label for label, _ in collect_sample(docs_df)] == [False] * 5 + [True] * 2
    assert collect_sample(docs_df) == collect_sample(docs_df.repartition(5))
