from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakehaul.llm.packing import (
    TOKENIZER_FILE,
    SplitPenalties,
    choose_split_points,
    pack_documents,
    build_padded_sequences,
)
from lakehaul.llm.tokenizing import SentenceTokenizer, get_tokenizer_path
from tests.llm.support import (
    create_docs_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_sorted_tuples

FRAGMENTS = [
    *"aZÉßÿİΣ漢7'.,!$|<> \n\t\x1c\xa0̸́̌",
    "'s",
    "'LL",
    "J",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def tokenizers(request):
    path = get_tokenizer_path(request.param)
    return SentenceTokenizer(path), Tokenizer.from_file(path)


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_reference_tokenizer(tokenizers, texts):
    tokenizer, reference = tokenizers
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids, _ in tokenizer.encode(pa.array(texts))] == expected


def test_latin1_characters_match_reference_tokenizer(tokenizers):
    tokenizer, reference = tokenizers
    text = " ".join(
        f"{chr(code_point)} x{chr(code_point)}y." for code_point in range(256)
    )
    assert (
        next(tokenizer.encode(pa.array([text])))[0].tolist()
        == reference.encode(text, add_special_tokens=False).ids
    )


def test_sentences_end_at_punctuation_and_line_breaks(tokenizers):
    (_, first_text_ends), (_, second_text_ends) = tokenizers[0].encode(
        pa.array(["one two. three 1.5 four\nfive! six", "\nseven"])
    )
    # Only one of the two tokenizers emits a token for the line break.
    assert (
        first_text_ends.tolist() in ([3, 8, 10], [3, 8, 11])
        and len(second_text_ends) == 0
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=40)
)
def test_split_cost_matches_naive_dynamic_programming(segments):
    window = 10
    boundaries = list(accumulate([0] + [length for length, _ in segments]))
    penalties = dict(zip(boundaries, [0] + [penalty for _, penalty in segments]))
    min_cost = {0: 0}
    for end in boundaries[1:]:
        candidate_costs = [
            cost + window - (end - start)
            for start, cost in min_cost.items()
            if end - start <= window
        ]
        min_cost[end] = min(candidate_costs) + penalties[end]
    splits = choose_split_points(boundaries, list(penalties.values()), window)
    assert (splits[0], splits[-1]) == (0, boundaries[-1]) and max(
        np.diff(splits)
    ) <= window
    assert (
        sum(window - (end - start) + penalties[end] for start, end in pairwise(splits))
        == min_cost[boundaries[-1]]
    )


def test_every_token_is_packed_exactly_once_in_order(spark):
    rows = [(doc_id, generate_text(doc_id, 5 * doc_id)) for doc_id in range(40)]
    rows += [(50, "ka " * 500), *make_edge_case_rows(5_000)]
    docs_df = create_docs_df(spark, rows)
    packed_df = pack_documents(docs_df, sequence_tokens=128, stretch_bytes=8_000)
    pieces = packed_df.orderBy("sequence_id", "offset").collect()

    documents = []
    for piece in pieces:
        if piece.start == 0:
            documents.append((piece.doc_id, [], piece.doc_tokens))
        assert (piece.doc_id, piece.start) == (documents[-1][0], len(documents[-1][1]))
        documents[-1][1].extend(decode_token_ids(piece.ids))
    reference = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    encoded = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text in set(rows)
    ]
    assert sort_rows(documents) == sort_rows(
        (doc_id, ids, len(ids)) for doc_id, ids in encoded
    )
    doc_ids = [doc_id for doc_id, _, _ in documents]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]

    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(packed_df, 128, pad_id=7).collect()
    }
    for sequence_id, group in groupby(pieces, lambda piece: piece.sequence_id):
        sequence_pieces = list(group)
        ids = [
            token for piece in sequence_pieces for token in decode_token_ids(piece.ids)
        ]
        assert [piece.offset for piece in sequence_pieces] + [len(ids)] == [
            0,
            *accumulate(piece.length for piece in sequence_pieces),
        ]
        assert decode_token_ids(sequences[sequence_id].ids) == ids + [7] * (
            128 - len(ids)
        )
    repacked_df = pack_documents(
        docs_df.repartition(7), sequence_tokens=128, stretch_bytes=8_000
    )
    assert repacked_df.orderBy("sequence_id", "offset").collect() == pieces


@pytest.mark.parametrize(
    ("penalty", "expected"),
    [
        (3, [(0, 1, 7), (0, 2, 3), (1, 2, 4), (1, 3, 6)]),
        (11, [(0, 1, 7), (1, 2, 7), (2, 3, 6)]),
    ],
)
def test_splits_between_sentences_only_if_padding_saved_exceeds_penalty(
    spark, penalty, expected
):
    docs_df = create_docs_df(
        spark, [(1, "a b c d e f"), (2, "a b. c d."), (3, "a b c d e")]
    )
    pieces_df = pack_documents(
        docs_df, sequence_tokens=10, penalties=SplitPenalties(between_sentences=penalty)
    )
    assert to_sorted_tuples(pieces_df, "sequence_id", "doc_id", "length") == expected


def test_empty_table_produces_no_pieces(spark):
    assert pack_documents(create_docs_df(spark, [])).collect() == []
