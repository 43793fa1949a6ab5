import json
from datetime import datetime, timezone

import pytest

from lakehaul import StateFolder
from lakehaul.sources.audit_logs import read_audit_logs
from lakehaul.transfer.run import recover_sessions
from tests.support import create_df, to_sorted_tuples

STARTED_AT = datetime(2025, 3, 1, tzinfo=timezone.utc)


def test_killed_runs_are_recovered_and_closed_without_iterating_over_sessions(
    spark, tmp_path, monkeypatch
):
    # Synthetic sessions whose killed runs each completed the same two keys but logged only one.
    state = StateFolder(spark, tmp_path / "state")
    run_id_by_session = {f"s{i}": state.open_run(f"s{i}", STARTED_AT) for i in range(4)}
    for run_id, key in zip(run_id_by_session.values(), "abab"):
        state.log_line(run_id, json.dumps({"event": "file_done", "s3_key": key}))
    completed_files = [(*run, key) for run in run_id_by_session.items() for key in "ab"]
    files_df = create_df(
        spark, "session_id string, run_id string, object_key string", completed_files
    )
    sessions_df = create_df(
        spark,
        "session_id string",
        [(session_id,) for session_id in [*run_id_by_session, "without-files"]],
    )
    state.open_sessions(
        sessions_df,
        files_df.selectExpr("*", "5L size_bytes", "true done", "now() ended_at"),
    )

    with monkeypatch.context() as patch:
        patch.setattr(
            type(files_df),
            "toLocalIterator",
            lambda _: pytest.fail("sessions are taken one by one"),
        )
        recover_sessions(state, state.sessions())
        state.close_sessions(state.sessions().filter("session_id <> 's0'"))

    results = to_sorted_tuples(
        state.results(),
        "session_id",
        "run_id",
        "object_key",
        "transferred_bytes",
        "step",
    )
    assert results == [(*file, 5, 1) for file in completed_files]
    log_entries = to_sorted_tuples(
        read_audit_logs(spark, state.logs_dir, ["s3_key"]), "log_name", "s3_key"
    )
    assert log_entries == [(f"{run_id}.log", key) for _, run_id, key in completed_files]
    assert not any(map(state.unsettled_runs, run_id_by_session))
    assert to_sorted_tuples(state.sessions(), "session_id") == [("s0",)]
    assert state.sessions(include_closed=True).count() == 5
