"""Tests for state folders that mix batched sessions (shared files) with per-session directories."""

from lakehaul import StateFolder
from tests.support import BASE_TIMESTAMP, create_df, to_sorted_tuples

ENTRIES_SCHEMA = "session_id string, object_key string, upload_id string"


def test_state_path_count_does_not_grow_with_batched_session_count(spark, tmp_path):
    def count_state_paths(num_sessions):
        state = StateFolder(spark, tmp_path / str(num_sessions))
        files_df = spark.range(num_sessions, numPartitions=2).selectExpr(
            "string(id) session_id", "'k' object_key"
        )
        state.open_sessions(files_df, files_df)
        state.record_many(files_df.selectExpr("*", "true done"), 1)
        state.close_sessions(files_df.filter("session_id <> '7'"))
        assert to_sorted_tuples(state.ledger(), "session_id", "done", "step") == [
            ("7", True, 1)
        ]
        assert (
            state.sessions(include_closed=True).count(),
            state.journal().count(),
        ) == (num_sessions, 2 * num_sessions)
        return len(list((tmp_path / str(num_sessions)).rglob("[!._]*")))

    assert (
        count_state_paths(200)
        <= count_state_paths(20) + spark.sparkContext.defaultParallelism
    )


def test_ledger_returns_latest_entry_across_single_and_batched_writes(spark, tmp_path):
    state = StateFolder(spark, tmp_path)
    files_df = create_df(
        spark, ENTRIES_SCHEMA, [("a", "k", "first"), ("b", "k", "first")]
    )
    state.open_sessions(files_df, files_df)
    standalone_id = state.open_session(files_df.limit(1), "bucket", "p", 8)
    state.record_many(
        create_df(
            spark,
            ENTRIES_SCHEMA,
            [(sid, "k", "second") for sid in ("a", "b", standalone_id)],
        ),
        1,
    )
    state.record("a", create_df(spark, ENTRIES_SCHEMA, [("a", "k", "third")]))
    state.open_run("b", BASE_TIMESTAMP)

    latest_upload_ids = dict(
        to_sorted_tuples(state.ledger(), "session_id", "upload_id")
    )
    assert latest_upload_ids == {"a": "third", "b": "second", standalone_id: "second"}
    assert to_sorted_tuples(state.journal("a"), "step", "upload_id") == [
        (0, "first"),
        (1, "second"),
        (2, "third"),
    ]
    assert to_sorted_tuples(state.journal(standalone_id), "step", "upload_id") == [
        (0, "first"),
        (1, "second"),
    ]
    assert to_sorted_tuples(
        state.find_unsettled_runs(files_df), "session_id", "next_step"
    ) == [("b", 2)]

    state.close_session("a")
    state.close_sessions(
        create_df(spark, "session_id string", [("a",), (standalone_id,)])
    )
    assert (
        to_sorted_tuples(state.sessions(), "session_id")
        == to_sorted_tuples(state.ledger(), "session_id")
        == [("b",)]
    )
    assert state.sessions(include_closed=True).count() == 3
