"""Test operators against hand-computed cases, and check the side outputs that jobs write."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from lakehaul import StateFolder, schemas
from lakehaul.defaults import GIB, MIB
from lakehaul.operators import (
    audit_views,
    chunks,
    estimates,
    inventory,
    ledger,
    manifest,
    profiles,
    throughput,
)
from lakehaul.operators.audit_events import parse_distinct_events
from lakehaul.plans.catalog import JOBS
from lakehaul.plans.manifests import MANIFEST_CTES
from lakehaul.sources.tables import read_table
from tests.support import assert_same_table, create_df, run_sql, to_sorted_tuples


def test_filter_globs_matches_basename_and_prioritizes_excludes(spark):
    expected = {
        "a.pdf": None,
        ".h.pdf": None,
        "draft/b.pdf": None,
        "A.PDF": "not_included",
        "draft1.pdf": "excluded",
        "locked.pdf": "unreadable",
    }
    rows = [(path, None if "locked" in path else 1) for path in expected]
    files_df = create_df(spark, "rel_path string, size_bytes bigint", rows)
    result_df = manifest.filter_globs(files_df, ["*.pdf"], ["draft*"])
    assert dict(to_sorted_tuples(result_df, "rel_path", "skip_reason")) == expected


def test_union_keeps_duplicates_and_dedupe_prefers_last_root(spark):
    schema = "rel_path string, size_bytes bigint"
    first_df = create_df(spark, schema, [("a", 9), ("b", 9)])
    second_df = create_df(spark, schema, [("a", 2)])
    union_df = manifest.build_keys(manifest.union_manifests(first_df, second_df), "p")
    columns = ("object_key", "root_idx", "size_bytes")
    assert to_sorted_tuples(union_df, *columns) == [
        ("p/a", 0, 9),
        ("p/a", 1, 2),
        ("p/b", 0, 9),
    ]
    assert to_sorted_tuples(manifest.dedupe_keys(union_df, by=[]), *columns) == [
        ("p/a", 1, 2),
        ("p/b", 0, 9),
    ]
    assert to_sorted_tuples(profiles.get_largest_file(union_df), *columns) == [
        ("p/a", 0, 9)
    ]
    assert profiles.get_largest_file(union_df.limit(0)).isEmpty()


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.sets(st.tuples(st.integers(0, 70), st.integers(1, 9)), min_size=40))
def test_planned_chunks_cover_large_files_exactly(spark, files):
    scale = 2**33
    scaled_files = [
        (size * scale, chunk_size * scale) for size, chunk_size in sorted(files)
    ]
    chunks_df = chunks.plan_chunks(
        create_df(spark, "size_bytes bigint, chunk_bytes bigint", scaled_files)
    )
    assert to_sorted_tuples(
        chunks_df,
        "size_bytes",
        "chunk_bytes",
        "chunk_no",
        "offset_bytes",
        "length_bytes",
    ) == [
        (
            size,
            chunk_size,
            offset // chunk_size + 1,
            offset,
            min(chunk_size, size - offset),
        )
        for size, chunk_size in scaled_files
        if size >= chunk_size
        for offset in range(0, size, chunk_size)
    ]


def test_session_progress_uses_file_counts_and_includes_recorded_chunks(spark):
    files = [
        ("s", "a", "/a", 10, None, [(1, "e", 4)], True),
        ("s", "b", "/b", 20, "u", [(1, "e", 8), (2, "e", None)], False),
    ]
    sessions_df = create_df(spark, "session_id string", [("s",), ("without files",)])
    progress_df = ledger.with_session_progress(
        sessions_df, create_df(spark, schemas.SESSION_FILES, files)
    )
    assert to_sorted_tuples(progress_df) == [
        ("s", 2, 1, 1, 50.0, 30, 18),
        ("without files", 0, 0, 0, 0.0, 0, 0),
    ]


def test_link_speed_is_mean_of_probe_speeds(spark):
    put_probe = {"benchmark_id": 1, "endpoint": "", "kind": "put", "succeeded": True}
    probes = [
        {**put_probe, "probe_id": 1, "size_bytes": MIB, "elapsed_s": 1.0},
        {**put_probe, "probe_id": 2, "size_bytes": 4 * MIB, "elapsed_s": 2.0},
    ]
    stats_df = estimates.link_stats(create_df(spark, schemas.LINK_PROBES, probes))
    assert to_sorted_tuples(stats_df, "bytes_per_sec", "upload_mbps") == [
        (1_572_864, 12)
    ]


def test_time_and_cost_estimates(spark):
    schema = (
        "total_bytes bigint, file_count bigint, bytes_per_sec double, concurrency int"
    )
    totals_df = create_df(
        spark, schema, [(8400, 1, 100.0, 8), (10 * GIB, 2000, 0.0, 1)]
    )
    time_row, cost_row = estimates.estimate_cost(
        estimates.estimate_time(totals_df)
    ).collect()
    assert (
        time_row.optimistic_s,
        time_row.estimate_s,
        time_row.conservative_s,
    ) == pytest.approx((21, 28, 30))
    assert (cost_row.put_cost, cost_row.storage_cost) == pytest.approx((0.01, 0.23))
    assert cost_row.estimate_s is None


def test_rolling_speed_handles_ties_window_boundaries_and_gaps(spark):
    trace = [(1, 100), (1, 100), (3, 200), (6, 100), (7, 300), (20, 200)]
    rows = [
        (sample_id, "r", None, second * 10**6, size)
        for sample_id, (second, size) in enumerate(trace)
    ]
    samples_df = create_df(spark, schemas.PROGRESS_SAMPLES, rows)
    speeds = to_sorted_tuples(
        throughput.rolling_speed(samples_df), "sample_id", "bytes_per_sec"
    )
    assert speeds == list(enumerate([100, 0, 200, 100, 150, 50]))
    assert to_sorted_tuples(throughput.peak_speed(samples_df)) == [
        ("r", 6, 1000, 200, 50)
    ]


def test_select_logs_matches_by_index_then_name_then_substring(spark):
    logs_df = audit_views.index_logs(
        create_df(spark, "log_name string", [("b_7.log",), ("a_1.log",)])
    )
    selected_df = audit_views.select_logs(
        logs_df, ["1", "7", "a_", "a_1.log", "%", "9" * 30, "1"]
    )
    assert to_sorted_tuples(selected_df, "selector", "matched_by", "log_name") == [
        ("%", "none", None),
        ("1", "index", "b_7.log"),
        ("7", "substring", "b_7.log"),
        ("9" * 30, "none", None),
        ("a_", "substring", "a_1.log"),
        ("a_1.log", "name", "a_1.log"),
    ]


@pytest.mark.parametrize(
    ("count", "labels"), [(2, ["SESSION END"]), (0, ["OK", "SESSION END"])]
)
def test_hidden_events_count_toward_tail_limit(spark, count, labels):
    event_types = ["file_done", "file_start", "session_end"]
    rows = [
        ("a.log", line_no, f'{{"event": "{event_type}"}}')
        for line_no, event_type in enumerate(event_types)
    ]
    events_df = parse_distinct_events(create_df(spark, schemas.AUDIT_LINES, rows))
    timeline_df = audit_views.build_audit_timeline(
        audit_views.tail_events(events_df, count)
    )
    assert [label for (label,) in to_sorted_tuples(timeline_df, "label")] == labels


def test_incremental_ledger_merge_with_replay_matches_full_merge(spark, awkward_dir):
    files_df = read_table(spark, awkward_dir, "session_files")
    results_df = read_table(spark, awkward_dir, "transfer_results")
    incremental_df = files_df
    for predicate in ("result_id >= 500", "result_id < 500", "result_id >= 500"):
        incremental_df = ledger.merge_ledger(
            incremental_df, results_df.filter(predicate)
        )
    assert sorted(incremental_df.collect()) == sorted(
        ledger.merge_ledger(files_df, results_df).collect()
    )


def test_upsert_inventory_is_idempotent(spark, awkward_dir):
    first_upsert_df = JOBS["upsert_inventory"](spark, awkward_dir)
    second_upsert_df = inventory.upsert_inventory(
        first_upsert_df,
        read_table(spark, awkward_dir, "transfer_results"),
        read_table(spark, awkward_dir, "upload_sessions"),
    )
    assert to_sorted_tuples(second_upsert_df) == to_sorted_tuples(
        first_upsert_df.withColumn("action", lit("kept"))
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_batches_are_balanced_and_independent_of_row_order(
    spark, request, tiny_slices, folder
):
    folder = request.getfixturevalue(folder)
    files_df = read_table(spark, folder, "session_files")
    assignments = to_sorted_tuples(JOBS["balanced_batches"](spark, folder))
    assert [row[:3] for row in assignments] == to_sorted_tuples(
        files_df.filter("NOT done"), *ledger.FILE_KEY_COLUMNS, "size_bytes"
    )
    bytes_per_batch = Counter()
    for _, _, size, batch_no, _ in assignments:
        bytes_per_batch[batch_no] += size
    assert set(bytes_per_batch) <= set(range(32))
    assert all(
        batch_bytes == bytes_per_batch[batch_no]
        for *_, batch_no, batch_bytes in assignments
    )
    assert max(bytes_per_batch.values()) <= bytes_per_batch.total() / 32 + max(
        row[2] for row in assignments
    )
    assert (
        to_sorted_tuples(
            ledger.balanced_batches(files_df.repartition(5, "local_path"), 32)
        )
        == assignments
    )


def test_open_sessions_registers_deduplicated_files_and_preserves_existing_sessions(
    spark, awkward_dir, tmp_path
):
    first_run = JOBS["open_sessions"](spark, awkward_dir, str(tmp_path)).toArrow()
    expected_sql = f"""
        WITH {MANIFEST_CTES}
        SELECT job_id, object_key, bucket_name, local_path, size_bytes,
               NULL::VARCHAR AS upload_id, false AS done
        FROM winners"""
    assert_same_table(
        first_run.drop_columns("session_id"), run_sql(awkward_dir, expected_sql)
    )
    job_id_by_session = dict(
        to_sorted_tuples(
            StateFolder(spark, tmp_path).sessions(), "session_id", "job_id"
        )
    )
    assert sorted(job_id_by_session.values()) == [1, 2, 3, 4, 5]
    assert all(
        re.fullmatch("[0-9a-f]{12}", session_id) for session_id in job_id_by_session
    )

    combined_df = JOBS["open_sessions"](spark, awkward_dir, str(tmp_path))
    assert combined_df.count() == 2 * first_run.num_rows
    assert_same_table(
        combined_df.filter(col("session_id").isin(*job_id_by_session)).toArrow(),
        first_run,
    )


def test_cleanup_leaves_only_corrupt_checkpoints_and_orphaned_uploads(
    spark, awkward_dir, tmp_path
):
    report = JOBS["cleanup_sessions"](spark, awkward_dir, str(tmp_path)).collect()

    def get_removed_rows(table):
        before_df = read_table(spark, awkward_dir, table)
        after_df = read_table(spark, tmp_path, table)
        assert after_df.exceptAll(before_df).isEmpty()
        return before_df.exceptAll(after_df).collect()

    assert {row.file_name for row in get_removed_rows("checkpoint_files")} == {
        row.file_name for row in report
    }
    assert (
        len(get_removed_rows("open_uploads")) == sum(row.aborted for row in report) > 0
    )
    assert JOBS["cleanup_sessions"](spark, str(tmp_path)).isEmpty()


def test_bad_lines_are_quarantined_with_source_location(spark, awkward_dir, tmp_path):
    health_df = JOBS["audit_log_health"](spark, awkward_dir, str(tmp_path / "bad"))
    quarantine_df = spark.read.parquet(str(tmp_path / "bad"))
    bad_line_counts_df = health_df.filter("bad_lines > 0").select(
        "log_name", "bad_lines"
    )
    assert to_sorted_tuples(
        quarantine_df.groupBy("log_name").count()
    ) == to_sorted_tuples(bad_line_counts_df)
    assert quarantine_df.exceptAll(
        read_table(spark, awkward_dir, "audit_lines")
    ).isEmpty()


def test_resume_info_uses_chunk_lists_from_object_store(spark, awkward_dir, tmp_path):
    JOBS["reconcile_chunks"](spark, awkward_dir, str(tmp_path / "info"))
    resumed_df = spark.read.parquet(str(tmp_path / "info")).filter("action = 'resume'")
    chunks_by_upload = dict(
        read_table(spark, awkward_dir, "open_uploads")
        .select("upload_id", "chunks")
        .collect()
    )
    assert not resumed_df.isEmpty()
    assert all(
        row.chunks == chunks_by_upload[row.upload_id] for row in resumed_df.collect()
    )


def test_job_does_not_overwrite_existing_output_folder(spark, awkward_dir, tmp_path):
    (tmp_path / "precious").write_text("kept")
    with pytest.raises(AnalysisException, match="already exists"):
        JOBS["build_manifest"](spark, awkward_dir, str(tmp_path))
    assert (tmp_path / "precious").read_text() == "kept"
