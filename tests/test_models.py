"""Test the models for held-out accuracy and target leakage."""

import math
import random

import pytest
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel

from lakehaul.models import durations, error_templates, failure_risk
from lakehaul.plans import learning
from tests.support import (
    timestamp_at,
    index_by_key,
    create_df,
    run_sql,
    to_sorted_tuples,
    write_tables,
)

SECONDS_PER_DAY = 86_400


def area_under_roc(predictions):
    ranks = predictions["risk"].rank()
    failed = predictions["failed"]
    return (ranks[failed].mean() - (failed.sum() + 1) / 2) / (~failed).sum()


@pytest.mark.parametrize(
    ("folder", "least"), [("large_data_dir", 0.70), ("data_dir", 0.55)]
)
def test_failure_risk_meets_minimum_holdout_auc(spark, request, folder, least):
    predictions = learning.predict_failures(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    assert (
        predictions["result_id"].is_unique and predictions["risk"].between(0, 1).all()
    )
    assert area_under_roc(predictions) >= least


@pytest.mark.parametrize(
    ("folder", "least"), [("large_data_dir", 1 / 2), ("data_dir", 1 / 3)]
)
def test_run_times_are_predicted_within_a_factor_of_two(spark, request, folder, least):
    predictions = learning.predict_run_time(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    assert (predictions["predicted_s"] / predictions["actual_s"]).between(
        0.5, 2
    ).mean() >= least


@pytest.mark.parametrize(
    ("job", "regression"),
    [
        (learning.predict_failures, LogisticRegression),
        (learning.predict_run_time, LinearRegression),
    ],
)
def test_training_loss_converges(spark, data_dir, monkeypatch, job, regression):
    losses, original_fit = [], regression.fit

    def fit_and_record_losses(self, train_df):
        model = original_fit(self, train_df)
        losses.extend(model.summary.objectiveHistory)
        return model

    monkeypatch.setattr(regression, "fit", fit_and_record_losses)
    job(spark, data_dir)
    assert losses[-1] == pytest.approx(losses[-2], rel=1e-6)


def make_synthetic_history():
    """Generate single-file runs against a fast, reliable endpoint and a slow, flaky one."""
    rng = random.Random(5)
    results = []
    for result_id in range(400):
        endpoint = rng.choice(["sound", "flaky"])
        size = rng.choice([0, 2**20, 2**26])
        start = (
            rng.uniform(0, 20) if result_id < 300 else rng.uniform(22, 30)
        ) * SECONDS_PER_DAY
        is_flaky = endpoint == "flaky"
        seconds = (
            (1 + size / 2**20)
            * (3 if is_flaky else 0.01)
            * rng.choice([0.8, 1, 1.2, 1.2, 50])
        )
        results.append(
            {
                "result_id": result_id,
                "run_id": str(result_id),
                "session_id": endpoint,
                "local_path": rng.choice(["", "/m/a/two\nlines.PDF"]),
                "size_bytes": size,
                "status": (
                    "failed" if rng.random() < (0.7 if is_flaky else 0.03) else "done"
                ),
                "started_at": timestamp_at(start),
                "ended_at": timestamp_at(start + seconds),
            }
        )
    return results


def write_history(folder, results):
    endpoints = list(enumerate(["sound", "flaky"]))
    tables = {
        "upload_jobs": [
            {"job_id": job_id, "endpoint": name} for job_id, name in endpoints
        ],
        "upload_sessions": [
            {"job_id": job_id, "session_id": name} for job_id, name in endpoints
        ],
        "transfer_results": results + results[:40],
    }
    folder.mkdir()
    return write_tables(folder, tables)


def test_models_learn_synthetic_pattern_without_target_leakage(spark, tmp_path):
    history = make_synthetic_history()
    altered_outcome = {
        "status": "failed",
        "ended_at": timestamp_at(99 * SECONDS_PER_DAY),
        "transferred_bytes": 1,
        "error_text": "x",
    }
    altered_history = [
        row | altered_outcome if row["started_at"] > learning.DEFAULT_SPLIT else row
        for row in history
    ]
    folders = [
        write_history(tmp_path / "true", history),
        write_history(tmp_path / "altered", altered_history),
    ]

    def get_predictions(job, sort_key):
        return [job(spark, folder).orderBy(sort_key).toPandas() for folder in folders]

    risks, altered_risks = get_predictions(learning.predict_failures, "result_id")
    assert len(risks) == 100 and area_under_roc(risks) > 0.8
    assert list(altered_risks["risk"]) == pytest.approx(list(risks["risk"]))

    run_times, altered_run_times = get_predictions(learning.predict_run_time, "run_id")
    assert (run_times["predicted_s"] / run_times["actual_s"]).between(
        0.5, 2
    ).mean() > 0.7
    assert list(altered_run_times["predicted_s"]) == pytest.approx(
        list(run_times["predicted_s"])
    )


@pytest.mark.parametrize(
    "split", [timestamp_at(300), timestamp_at(-1)], ids=["some history", "no history"]
)
def test_saved_failure_model_scores_planned_transfers(
    spark, awkward_dir, tmp_path, split
):
    predictions = learning.predict_failures(
        spark, awkward_dir, str(tmp_path / "model"), split
    ).toPandas()
    expected_sql = f"""
        SELECT DISTINCT result_id FROM transfer_results
        WHERE status <> 'skipped' AND started_at IS NOT NULL AND ended_at >= '{split}'"""
    assert len(predictions) == run_sql(awkward_dir, expected_sql).num_rows
    assert predictions["risk"].between(0, 1).all()

    schema = (
        "endpoint string, local_path string, size_bytes bigint, started_at timestamp"
    )
    planned_df = create_df(spark, schema, [(None, "never seen", 0, timestamp_at(0))])
    model = LogisticRegressionModel.load(str(tmp_path / "model"))
    assert 0 < failure_risk.score_failures(model, planned_df).first().risk < 1


@pytest.mark.parametrize(
    "split", [timestamp_at(20), timestamp_at(-1)], ids=["some history", "no history"]
)
def test_saved_run_time_model_scores_planned_runs(spark, awkward_dir, tmp_path, split):
    predictions = learning.predict_run_time(
        spark, awkward_dir, str(tmp_path / "model"), split
    ).collect()
    assert predictions and all(0 < run.predicted_s < math.inf for run in predictions)

    schema = """file_count bigint, total_bytes bigint, largest_bytes bigint, started_at timestamp,
        endpoint string, concurrency int"""
    planned_df = create_df(spark, schema, [(3, 0, 0, timestamp_at(0), "never seen", 4)])
    model = LinearRegressionModel.load(str(tmp_path / "model"))
    assert (
        0 < durations.predict_run_time(model, planned_df).first().predicted_s < math.inf
    )


def test_templates_apply_masking_rules_learn_wildcards_and_flag_new_errors(spark):
    # Synthetic error messages.
    old_errors = [
        "[Errno 13] refused: '/mnt/a b/it's.txt'",
        "[Errno 2] refused: '/mnt/two\nlines'",
        "no answer: https://store.example.test/b/new folder/k",
        "gave up after 9 tries, request 36F913A321",
        "gave up after 12 tries, request ABCDEFABCD",
        *[f"host {name} is down" for name in ("ash", "elm", "fir", "oak")],
        "page\n" + "not ready\n" * 500 + "the end",
        None,
        " ",
    ]
    rows = [(text, timestamp_at(0), False) for text in old_errors] + [
        ("quota exceeded", timestamp_at(20 * SECONDS_PER_DAY), True)
    ]
    messages_df = create_df(
        spark, "error_text string, seen_at timestamp, is_logged boolean", rows
    )
    assert to_sorted_tuples(
        error_templates.learn_templates(messages_df),
        "template",
        "occurrences",
        "is_new",
    ) == [
        ("(none)", 2, False),
        ("[Errno <n>] refused: <path>", 2, False),
        ("gave up after <n> tries, request <n>", 2, False),
        ("host <*> is down", 4, False),
        ("no answer: <url>", 1, False),
        ("page not ready the end", 1, False),
        ("quota exceeded", 1, True),
    ]


def test_small_template_set_covers_all_errors(spark, large_data_dir):
    templates = index_by_key(
        learning.learn_error_templates(spark, large_data_dir), "template"
    ).values()
    failures_sql = (
        "SELECT DISTINCT result_id FROM transfer_results WHERE status = 'failed'"
    )
    assert (
        sum(row.in_results for row in templates)
        == run_sql(large_data_dir, failures_sql).num_rows
    )
    assert sum(row.share for row in templates) == pytest.approx(1)
    assert len(templates) < 20
