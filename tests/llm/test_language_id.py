import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakehaul.llm.language_id import identify_languages, train_language_models
from lakehaul.llm.lattice import Lattice, PieceTrie
from lakehaul.llm.texts import Texts
from tests.llm.support import (
    DOCS_SCHEMA,
    SYLLABLES,
    assert_extra_columns_unchanged,
    create_docs_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"
# Synthetic languages. The first two share the same alphabet.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": [syllable[::-1] for syllable in SYLLABLES],
    "cc": "жо ны ка 漢 字".split(),
}
PIECES = [bytes([value]) for value in range(256)] + [
    b"ab",
    b"aba",
    b"bb",
    b"abab",
    b"baaaa",
]
TRIE = PieceTrie.of(PIECES)
WEIGHTS = np.log(np.random.default_rng(3).random(len(PIECES)))


def sum_over_segmentations(word):
    prefix_matches = [
        (piece, weight)
        for piece, weight in zip(PIECES, WEIGHTS)
        if word.startswith(piece)
    ]
    return (
        sum(
            math.exp(weight) * sum_over_segmentations(word[len(piece) :])
            for piece, weight in prefix_matches
        )
        or 1
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, generate_text(n, 40, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for n in range(30)
    ]
    edge_case_rows = [
        (None, None, "aa"),
        (1, generate_text(1, 40, LANGUAGES["cc"]), None),
        rows[0],
    ]
    return create_docs_df(spark, rows + edge_case_rows, LABELLED_DOCS_SCHEMA)


@pytest.fixture(scope="module")
def models(training):
    return train_language_models(training, texts_per_language=20)


@settings(deadline=None, max_examples=50)
@given(
    st.lists(
        st.text("ab", min_size=1, max_size=9).map(str.encode), min_size=1, max_size=4
    )
)
def test_forward_and_backward_passes_sum_over_all_segmentations(words):
    texts = Texts.of(pa.array(words))
    lattice = Lattice(TRIE, texts)
    expected = [math.log(sum_over_segmentations(word)) for word in words]
    assert lattice.forward(WEIGHTS[lattice.pieces])[lattice.last] == pytest.approx(
        expected
    )
    assert lattice.backward(WEIGHTS[lattice.pieces])[
        lattice.last - texts.lengths
    ] == pytest.approx(expected)


def test_predicts_language_of_short_held_out_texts(models):
    for lang, syllables in LANGUAGES.items():
        predictions = models.predict(
            pa.array(
                [generate_text(seed, 4, syllables).upper() for seed in range(100, 200)]
            )
        )
        assert set(predictions.field("lang_pred").to_pylist()) == {lang}


def test_more_training_passes_increase_likelihood(training, models):
    words = pa.array(
        [" " + word.strip(".,") for word in generate_text("new", 200).split()]
    )
    single_pass_models = train_language_models(
        training, texts_per_language=20, passes=1
    )
    assert (
        models.word_likelihoods(words)[:, 0].sum()
        > single_pass_models.word_likelihoods(words)[:, 0].sum()
    )
    assert np.exp(models.log_probabilities, dtype=float).sum(axis=0) == pytest.approx(
        1, abs=1e-5
    )


def test_edge_case_rows(spark, models):
    rows = [row for row in make_edge_case_rows() if row[0] not in (9004, 9005)] + [
        (1, "жоны" * 5_000)
    ]
    result_df = identify_languages(create_docs_df(spark, rows), models)
    expected = [
        (
            (
                doc_id,
                "cc" if doc_id == 1 else "aa",
                1.0,
            )
            if any(map(str.isalpha, text or ""))
            else (doc_id, "und", 0.0)
        )
        for doc_id, text in rows
    ]
    assert sort_rows(
        result_df.select("doc_id", "lang_pred", "score").collect()
    ) == sort_rows(expected)
    assert_extra_columns_unchanged(result_df, "score")


def test_ties_are_broken_alphabetically(spark):
    same_text_df = create_docs_df(
        spark, [(1, "kalo", "zz"), (2, "kalo", "yy")], LABELLED_DOCS_SCHEMA
    )
    predictions = train_language_models(same_text_df, passes=1).predict(
        pa.array(["loka"])
    )
    assert predictions.to_pylist() == [{"lang_pred": "yy", "score": 0.5}]


def test_empty_training_set_predicts_undetermined_language(spark):
    empty_df = create_docs_df(spark, [], LABELLED_DOCS_SCHEMA)
    models = train_language_models(empty_df, passes=1)
    assert identify_languages(empty_df, models).collect() == []
    assert models.predict(pa.array(["kalo"])).to_pylist() == [
        {"lang_pred": "und", "score": 0.0}
    ]
