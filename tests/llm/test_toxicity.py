import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from lakehaul.llm import toxicity
from tests.llm.support import (
    assert_extra_columns_unchanged,
    create_docs_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic words that stand in for real insults.
TOXIC_WORDS = ["grxwump", "zqölpf"]


def rude(seed, ending=""):
    return f"{generate_text(seed, 15)} {TOXIC_WORDS[seed % 2]}{ending}, {generate_text(-seed, 15)}"


def train_with_edge_cases(spark):
    rows = [
        (doc_id, rude(doc_id) if doc_id < 60 else generate_text(doc_id, 30))
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(300)]
    edge_case_labels = [(0, 0), (1, 1), (None, 1), (9001, 0), (9005, None), (404, 1)]
    docs_df = create_docs_df(spark, rows + rows[:5] + make_edge_case_rows(10))
    return toxicity.train_toxicity_model(
        docs_df, create_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_with_edge_cases(spark)


def test_classifies_held_out_texts_with_unseen_suffixes(model):
    texts = [rude(seed, "ish").upper() for seed in range(500, 550)]
    texts += [generate_text(seed, 30) for seed in range(550, 650)]
    assert (model.probabilities(pa.array(texts)).to_numpy() >= 0.5).tolist() == [
        True
    ] * 50 + [False] * 100


def test_features_are_scaled_by_their_log_count_ratio(model):
    _, feature_indices, _ = model.features.values_in(pa.array([TOXIC_WORDS[0]]))
    # The space-padded word yields 7 + 6 + 5 + 4 n-grams, which occur in 30 of 60 toxic and 0 of 241 clean texts.
    assert model.features.ratios[feature_indices] == pytest.approx(
        [np.log((31 / 62) / (1 / 243))] * 22
    )


def test_near_duplicate_toxic_texts_do_not_displace_other_toxic_features(spark):
    # The duplicated text has its own synthetic insult and thousands of n-grams found in no other text.
    duplicated_text = (
        generate_text("copied", 400, "fa ge hi jo pu wa xe yi zo cu".split())
        + " vlurchk"
    )
    rows = [
        (doc_id, rude(doc_id) if doc_id < 60 else generate_text(doc_id, 30))
        for doc_id in range(300)
    ]
    rows += [(doc_id, f"{duplicated_text} {doc_id}") for doc_id in range(300, 450)]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(not 60 <= doc_id < 300)) for doc_id in range(450)],
    )
    model = toxicity.train_toxicity_model(create_docs_df(spark, rows), labels_df)
    texts = [
        duplicated_text,
        *map(rude, range(500, 550)),
        *[generate_text(seed, 30) for seed in range(550, 650)],
    ]
    assert (model.probabilities(pa.array(texts)).to_numpy() >= 0.5).tolist() == [
        True
    ] * 51 + [False] * 100


def test_training_data_is_partitioned_without_shuffle_and_yields_same_model(
    spark, model, monkeypatch
):
    captured = {}
    original_fit = toxicity.LogisticRegression.fit

    def spy_fit(estimator, training_df):
        captured["plan"] = training_df._jdf.queryExecution().executedPlan().toString()
        captured["shares"] = np.bincount(
            training_df.selectExpr("spark_partition_id()").toArrow()[0]
        )
        return original_fit(estimator, training_df)

    monkeypatch.setattr(toxicity.LogisticRegression, "fit", spy_fit)
    monkeypatch.setattr(toxicity, "_ROWS_PER_FIT_TASK", 160)
    partitioned_model = train_with_edge_cases(spark)
    assert "Exchange" not in captured["plan"]
    assert (len(captured["shares"]), sum(captured["shares"])) == (2, 301) and max(
        captured["shares"]
    ) <= 220
    assert partitioned_model.features.hashes.tolist() == model.features.hashes.tolist()
    assert [partitioned_model.intercept, *partitioned_model.weights] == pytest.approx(
        [model.intercept, *model.weights], abs=1e-6
    )


def test_detects_toxicity_at_end_of_long_text(model):
    clean_text = generate_text("long", 20_000)
    scores = model.probabilities(
        pa.array([clean_text, clean_text + f" {TOXIC_WORDS[0]}" * 300])
    ).to_pylist()
    assert scores[0] < 0.5 < scores[1]


@pytest.mark.parametrize("before", [0, 7_000, 7_020, 7_040, 20_000])
def test_detects_single_toxic_passage_anywhere_in_long_text(model, before):
    prefix = generate_text("start", before)
    suffix = generate_text("end", 20_000 - before)
    scores = model.probabilities(
        pa.array([f"{prefix} {suffix}", f"{prefix} {rude(900)} {suffix}", ""])
    ).to_pylist()
    assert [score >= 0.5 for score in scores] == [False, True, False]


@pytest.mark.parametrize("characters", [1, 5, 64])
def test_chunk_size_does_not_change_scores(model, monkeypatch, characters):
    texts = pa.array(
        [
            rude(800),
            "",
            TOXIC_WORDS[1] * 30,
            *[text or "" for _, text in make_edge_case_rows(50)],
            rude(801),
        ]
    )
    expected = model.probabilities(texts)
    monkeypatch.setattr(toxicity, "_STRETCH_CHARACTERS", characters)
    assert model.probabilities(texts) == expected


def test_peak_memory_per_character_is_bounded_for_long_text(model):
    text = generate_text("long", 10_000) * 150
    tracemalloc.start()
    try:
        model.probabilities(pa.array([text]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20 * len(text)


def test_batch_scores_match_single_row_scores_for_edge_cases(spark, model):
    rows = make_edge_case_rows() + [(1, rude(700))]
    scored_df = toxicity.score_toxicity(create_docs_df(spark, rows), model)
    expected = [
        (doc_id, model.probabilities(pa.array([text or ""]))[0].as_py())
        for doc_id, text in rows
    ]
    assert sort_rows(scored_df.select("doc_id", "score").collect()) == sort_rows(
        expected
    )
    assert_extra_columns_unchanged(scored_df, "score")

    filtered_df = toxicity.drop_toxic(create_docs_df(spark, rows), model)
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        make_edge_case_rows()
    )
    assert_extra_columns_unchanged(filtered_df)


def test_toxicity_threshold_is_inclusive(spark, model):
    base_rate = model.probabilities(pa.array([""]))[0].as_py()
    assert toxicity.drop_toxic(
        create_docs_df(spark, [(1, "")]), model, base_rate
    ).isEmpty()


@pytest.mark.parametrize(
    ("rows", "score"), [([], 1 / 3), ([(1, "a"), (2, "b")], 1 / 5)]
)
def test_model_trained_without_toxic_examples_predicts_clean(spark, rows, score):
    docs_df = create_docs_df(spark, rows)
    model = toxicity.train_toxicity_model(
        docs_df, create_df(spark, LABELS_SCHEMA, [(1, 0), (2, 0)])
    )
    assert model.probabilities(pa.array([rude(1)])).to_pylist() == pytest.approx(
        [score]
    )
    assert toxicity.drop_toxic(docs_df, model).count() == len(rows)
