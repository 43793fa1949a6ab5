import random
import re
from collections import Counter

import pytest

from lakehaul.llm.quality import (
    BAD,
    Rule,
    fit_label_model,
    score_quality,
    add_quality_signals,
)
from tests.llm.support import (
    assert_extra_columns_unchanged,
    create_docs_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import index_by_key, create_df

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force_counts(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_brute_force_without_python_udfs(spark):
    rng = random.Random(4)
    fragments = ["a ", "b ", "a ", "b\n", "\n", " ", "<é📁>\r\n"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(150)
    ]
    rows += [
        (200, "a " * 8),
        (201, "a " * 9),
        (202, "ka lo " * 50_000),
        *make_edge_case_rows(),
    ]
    signals_df = add_quality_signals(create_docs_df(spark, rows))
    expected = [(doc_id, *brute_force_counts(text or "")) for doc_id, text in rows]
    assert sort_rows(
        signals_df.select("doc_id", *COUNT_COLUMNS).collect()
    ) == sort_rows(expected)

    scored_df = score_quality(signals_df, fit_label_model(signals_df))
    assert scored_df.where("quality BETWEEN 0 AND 1").count() == len(rows)
    assert not re.search(
        "Python|Pandas|Arrow", scored_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_extra_columns_unchanged(scored_df, "kept")


def test_label_model_learns_accuracies_unsupervised_and_beats_all_must_pass_baseline(
    spark,
):
    rng = random.Random(6)
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.8, "d": 0.55}

    def simulate_vote(label, accuracy):
        return None if rng.random() < 0.2 else label == (rng.random() < accuracy)

    labels = [rng.random() < 0.7 for _ in range(8_000)]
    rows = [
        (label, *[simulate_vote(label, accuracy) for accuracy in accuracies.values()])
        for label in labels
    ]
    signals_df = create_df(
        spark, ", ".join(f"{name} boolean" for name in ["truth", *accuracies]), rows
    )
    model = fit_label_model(
        signals_df, [Rule(name, f"NOT {name}", name) for name in accuracies]
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.03)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    baseline_correct = sum(label == (False not in votes) for label, *votes in rows)
    model_correct = score_quality(signals_df, model).where("kept = truth").count()
    assert model_correct > 0.92 * len(rows) > 1.3 * baseline_correct


def test_rejects_low_quality_documents_but_tolerates_one_weak_negative_vote(spark):
    def generate_low_quality_text(seed):
        words = generate_text(seed, 100).split()
        return [
            " | ".join(words),
            "!! ".join(words).upper(),
            "$$$ ".join(words),
            "ka ka lo\n" * 40,
        ][seed % 4]

    rows = [(doc_id, generate_text(doc_id, 10 + doc_id)) for doc_id in range(200)]
    rows += [
        (doc_id, generate_low_quality_text(doc_id)) for doc_id in range(200, 240)
    ] + [(240, None), (241, "")]
    signals_df = add_quality_signals(create_docs_df(spark, rows))
    scored_by_id = index_by_key(
        score_quality(signals_df, fit_label_model(signals_df)), "doc_id"
    )
    assert sorted(doc_id for doc_id, row in scored_by_id.items() if row.kept) == list(
        range(200)
    )
    assert scored_by_id[0].votes.count(BAD) == 1


def test_empty_table_falls_back_to_prior_and_ties_are_kept(spark):
    empty_df = add_quality_signals(create_docs_df(spark, []))
    model = fit_label_model(empty_df, [Rule("never", "false")])
    assert score_quality(empty_df, model).collect() == []
    assert score_quality(spark.range(1), model).select("quality", "kept").collect() == [
        (0.5, True)
    ]
