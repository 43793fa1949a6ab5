import json
import os

import pytest
from pyspark.errors import PythonException

from lakehaul import logs, scan_files, schemas, status, storage, summarise_logs
from lakehaul.operators.audit_checks import reconcile_runs
from lakehaul.plans.catalog import JOBS
from lakehaul.sources import audit_logs, checkpoints
from lakehaul.sources.crawl import BUDGET_SETTING
from lakehaul.sources.tables import read_table
from tests.support import (
    timestamp_at,
    create_df,
    settings,
    to_sorted_tuples,
    write_tables,
    write_tree,
)

TOP_LEVEL_FILES = {
    "a.txt": b"abc",
    ".env": b"x",
    "_u": b"x",
    "nil": b"",
    "g[1] 100%:\n": b"x",
    "f._COPYING_": b"x",
}
NESTED_FILES = {
    "sub/b.PDF": b"xy",
    "_d/c": b"",
    ".git/d": b"x",
    "k=v/1/2/3/4/5/📁": b"x",
}


@pytest.fixture
def awkward_tree(tmp_path):
    root = write_tree(tmp_path / "root", TOP_LEVEL_FILES | NESTED_FILES)
    for name, target in {
        "link": "a.txt",
        "folder-link": "sub",
        "broken": "gone",
        "loop": "loop",
    }.items():
        os.symlink(target, f"{root}/{name}")
    os.mkfifo(f"{root}/pipe")
    os.mkdir(f"{root}/nothing")
    return root


@pytest.mark.parametrize(
    ("recursive", "budget"), [(True, 50_000), (True, 2), (False, 2)]
)
def test_scan_returns_only_regular_files(spark, awkward_tree, recursive, budget):
    expected = TOP_LEVEL_FILES | {"link": b"abc"} | (NESTED_FILES if recursive else {})
    with settings(spark, {BUDGET_SETTING: budget}):
        files_df = scan_files(spark, [awkward_tree], recursive)
    assert to_sorted_tuples(files_df, "rel_path", "local_path", "size_bytes") == sorted(
        (path, f"{awkward_tree}/{path}", len(body)) for path, body in expected.items()
    )


def test_scan_resolves_symlink_roots_and_accepts_file_roots(spark, awkward_tree):
    roots = [
        f"{awkward_tree}/{name}" for name in ("link", "pipe", "nothing", "folder-link/")
    ]
    assert to_sorted_tuples(scan_files(spark, roots), "root_idx", "rel_path") == [
        (0, "a.txt"),
        (3, "b.PDF"),
    ]
    with pytest.raises(FileNotFoundError):
        scan_files(spark, [awkward_tree, f"{awkward_tree}/broken"])


def test_scan_reports_null_size_for_non_utf8_and_overlong_paths(
    spark, tmp_path, monkeypatch
):
    monkeypatch.chdir(tmp_path)
    open(b"latin-\xe9", "wb").close()
    while len(os.getcwd()) < os.pathconf(".", "PC_PATH_MAX") - 200:
        os.mkdir("d" * 100)
        os.chdir("d" * 100)
    open("too-deep" * 30, "wb").close()
    files_df = scan_files(spark, [str(tmp_path)]).selectExpr(
        "right(rel_path, 10)", "size_bytes"
    )
    assert to_sorted_tuples(files_df) == [("eptoo-deep", None), ("latin-\\xe9", None)]


@pytest.fixture
def log_lines(spark):
    line_counts = {
        "long.log": 3000,
        "a b+100%.log": 2,
        "k=v.log": 1,
        "_at 10:45.log": 1,
        ".c.log": 1,
    }
    rows = [
        (
            name,
            line_no,
            json.dumps(
                {"event": "é" * (line_no % 9), "size": line_no}, ensure_ascii=False
            ),
        )
        for name, count in line_counts.items()
        for line_no in range(1, count + 1)
    ]
    return create_df(spark, schemas.AUDIT_LINES, rows[::-1])


@pytest.mark.parametrize("is_mounted", [True, False])
def test_log_round_trip_preserves_line_order_across_partitions(
    spark, log_lines, tiny_slices, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(storage, "mounted_path", lambda spark, path: None)
    log_dir = str(tmp_path / "log folder é")
    multi_partition_conf = {
        audit_logs.RANGE_BYTES_SETTING: 5000,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, multi_partition_conf):
        audit_logs.write_logs(log_lines, log_dir, ["line_no"])
        assert to_sorted_tuples(
            audit_logs.read_log_lines(spark, log_dir)
        ) == to_sorted_tuples(log_lines)
    assert os.path.isfile(f"{log_dir}/_at 10:45.log") == is_mounted
    assert os.listdir(tmp_path) == ["log folder é"]


@pytest.mark.parametrize("range_bytes", [1, 2, 7, 20_000])
def test_lines_are_read_exactly_once_across_byte_range_boundaries(
    spark, tmp_path, range_bytes
):
    lines = ["", "", "é", "abcde", "x" * 2 * range_bytes, "", "last"]
    files = {
        "open.log": "\n".join(lines).encode(),
        "closed.log": "\n".join([*lines, ""]).encode(),
    }
    with settings(spark, {audit_logs.RANGE_BYTES_SETTING: range_bytes}):
        lines_df = audit_logs.read_log_lines(spark, write_tree(tmp_path, files))
    assert to_sorted_tuples(lines_df) == [
        (name, *line) for name in sorted(files) for line in enumerate(lines, 1)
    ]


def test_failed_log_write_leaves_no_partial_output(spark, tmp_path):
    lines_df = create_df(
        spark, schemas.AUDIT_LINES, [("a.log", 1, "{}"), ("b/../../out.log", 1, "{}")]
    )
    with pytest.raises(PythonException, match="plain file name"):
        audit_logs.write_logs(lines_df, str(tmp_path / "logs"), ["line_no"])
    assert os.listdir(tmp_path) == []


def test_summarise_logs_handles_special_characters_in_file_names(spark, tmp_path):
    names = ["log_name=a%2F.log", "a%20[1].log", "_b.log", "12:30.log", ".c.log"]
    files = dict.fromkeys(names, b'{"event": "a"}\n{"event": "b"}\n') | {
        "empty.log": b"",
        "old/x.log": b"{}",
    }
    summary_df = summarise_logs(spark, write_tree(tmp_path, files))
    assert to_sorted_tuples(
        summary_df, "log_index", "log_name", "size_bytes", "event_count", "last_event"
    ) == [
        (1, names[0], 30, 2, "b"),
        (2, "empty.log", 0, 0, None),
        *[(index, name, 30, 2, "b") for index, name in enumerate(names[1:], 3)],
    ]


@pytest.mark.parametrize("fields", [[], ["size"]])
def test_event_validity_is_independent_of_selected_fields(spark, tmp_path, fields):
    log_dir = write_tree(
        tmp_path, {"a.log": b'{"event": "file_done", "size": {"a": 1, "a": 2}}'}
    )
    events_df = audit_logs.read_audit_logs(spark, log_dir, fields)
    assert to_sorted_tuples(events_df, "event", *fields) == [
        ("file_done", *[None] * len(fields))
    ]


@pytest.fixture
def damaged_logs(tmp_path):
    # Synthetic data with intentionally malformed lines.
    lines = [
        b'{"event": "session_start", "user": "op", "source_paths": ["/a", "/b"], "total_files": "2"}\r',
        b"",
        b"[1]",
        b"\xff\xfe noise",
        b'{"event": "file_done", "s3_key": "k", "timestamp": "2025-03-01T00:00:05Z", "more": null}',
        b"{}",
        b'{"event": "session_end", "completed_fi',
    ]
    files = {"b_1.log": b"\n".join(lines), "a_2.log": b"{}\n", "empty.log": b""}
    return write_tree(
        tmp_path / "logs", files | {"c.LOG": b"{}", "d.log.gz": b"not gzip"}
    )


def test_imports_malformed_logs_into_typed_table(spark, damaged_logs, tmp_path):
    events_df = audit_logs.import_audit_logs(
        spark, damaged_logs, str(tmp_path / "events")
    )
    assert to_sorted_tuples(
        events_df,
        "log_name",
        "line_no",
        "event",
        "user_name",
        "total_files",
        "event_time",
    ) == [
        ("a_2.log", 1, None, None, None, None),
        ("b_1.log", 1, "session_start", "op", None, None),
        ("b_1.log", 2, "file_done", None, None, timestamp_at(5)),
        ("b_1.log", 3, None, None, None, None),
    ]


def test_logs_lists_files_and_selects_by_index_or_name(spark, damaged_logs):
    catalog_df = logs(spark, damaged_logs).select("log_index", "log_name")
    assert catalog_df.collect() == [(1, "empty.log"), (2, "b_1.log"), (3, "a_2.log")]
    assert logs(spark, damaged_logs, "2").drop("log_name").collect() == [
        (
            1,
            "SESSION START",
            "",
            "op@?",
            "/a, /b",
            "? files (?) to ? at ?, concurrency ?, ? MB chunks",
        ),
        (2, "OK", "00:00:05", "k", "", "? in ?s"),
    ]
    raw_df = logs(spark, damaged_logs, "b_", tail=2, as_json=True)
    tail_events = [json.loads(row.line_text) for row in raw_df.collect()]
    assert [list(event) for event in tail_events] == [
        ["event", "s3_key", "timestamp", "more"],
        [],
    ]
    with pytest.raises(LookupError):
        logs(spark, damaged_logs, "c.LOG")


@pytest.mark.parametrize("is_mounted", [True, False])
def test_export_drops_exact_duplicates_and_keeps_tied_or_null_line_numbers(
    spark, tiny_slices, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(storage, "mounted_path", lambda spark, path: None)
    # Synthetic data: a long log, events with tied or null line numbers, and malformed lines.
    long_log = [
        ("long.log", line_no, f'{{"n": {line_no}}}') for line_no in range(1, 201)
    ]
    texts = ['{"a": 1}', '{"b": 2}', ' {"a": 1}', '{"a": 1} ']
    tied = [("tied.log", line_no, text) for line_no in (None, 7) for text in texts]
    malformed = [
        (None, 1, "{}"),
        ("none.log", 1, None),
        ("none.log", 2, ""),
        ("long.log", 0, '{"n'),
    ]
    tables_dir = write_tables(
        tmp_path, {"audit_lines": (long_log + tied + malformed) * 2 + long_log[::3]}
    )
    exported_df = JOBS["export_logs_json"](spark, tables_dir, str(tmp_path / "export"))
    rows = to_sorted_tuples(exported_df, "log_name", "position", "json_text")
    assert rows[:200] == long_log
    assert [row[:2] for row in rows[200:]] == [
        ("tied.log", position) for position in range(1, 9)
    ]
    for tied_rows in (rows[200:204], rows[204:]):
        assert sorted(text for *_, text in tied_rows) == sorted(map(str.strip, texts))


def test_written_events_match_schema_of_event_type(spark, tmp_path):
    def make_result(result_id, status, **extra):
        file_fields = {
            "object_key": f"k{result_id}",
            "local_path": "/f",
            "size_bytes": 1280,
            "resumed_bytes": 0,
        }
        return {
            "result_id": result_id,
            "run_id": "r",
            "session_id": "s",
            "status": status,
            **file_fields,
            **extra,
        }

    tables = {
        "upload_jobs": [
            (1, "", "other", None, ["/m"], True, None, None, None, None, True)
        ],
        "upload_sessions": [("s", 1, "b", "p", timestamp_at(0), 16 * 2**20)],
        "transfer_results": [
            make_result(
                1,
                "done",
                transferred_bytes=1280,
                started_at=timestamp_at(1),
                ended_at=timestamp_at(1.0625),
            ),
            make_result(
                2,
                "failed",
                transferred_bytes=0,
                ended_at=timestamp_at(62.125),
                error_text='no\n"way"',
            ),
            make_result(3, "skipped", transferred_bytes=0, ended_at=timestamp_at(0)),
        ],
    }
    JOBS["write_audit_logs"](
        spark, write_tables(tmp_path, tables), str(tmp_path / "logs")
    )
    events = [
        json.loads(line) for line in (tmp_path / "logs/r.log").read_text().splitlines()
    ]
    assert [event.pop("session_id") for event in events] == ["s"] * 7
    assert [event.pop("timestamp")[14:] for event in events] == [
        f"{time}Z"
        for time in ("00:00", "00:01", "01:02", "00:00", "00:01", "01:02", "01:02")
    ]
    common_fields = {"local_path": "/f", "size": 1280, "size_human": "1.2 KB"}
    assert events == [
        {
            "event": "session_start",
            "bucket": "b",
            "endpoint": "AWS (default)",
            "prefix": "p",
            "source_paths": ["/m"],
            "total_files": 3,
            "total_bytes": 3840,
            "total_size_human": "3.8 KB",
            "concurrency": 4,
            "chunk_size_mb": 16,
            "dry_run": False,
        },
        {"event": "file_start", "s3_key": "k1", **common_fields},
        {"event": "file_start", "s3_key": "k2", **common_fields},
        {
            "event": "file_skipped",
            "local_path": "/f",
            "s3_key": "k3",
            "reason": "already exists in S3",
        },
        {
            "event": "file_done",
            "status": "success",
            "s3_key": "k1",
            **common_fields,
            "elapsed_seconds": 0.062,
            "speed_bytes_sec": 20480,
            "speed_human": "20.0 KB/s",
        },
        {
            "event": "file_error",
            "status": "failed",
            "local_path": "/f",
            "s3_key": "k2",
            "error": 'no\n"way"',
        },
        {
            "event": "session_end",
            "completed_files": 1,
            "failed_files": 1,
            "skipped_files": 1,
            "transferred_bytes": 1280,
            "transferred_human": "1.2 KB",
            "elapsed_seconds": 62.12,
            "elapsed_human": "1m 02s",
            "avg_speed_bytes_sec": 21,
            "avg_speed_human": "20 B/s",
        },
    ]
    reconciled_df = reconcile_runs(
        audit_logs.read_log_lines(spark, str(tmp_path / "logs"))
    )
    assert to_sorted_tuples(reconciled_df, "verdict", "unaccounted_files") == [
        ("consistent", 0)
    ]


def test_write_audit_logs_drops_exact_duplicates_and_keeps_nulls_and_shared_ids(
    spark, tmp_path
):
    def make_result(result_id, key, status, **extra):
        file_fields = {
            "object_key": key,
            "status": status,
            "size_bytes": 5,
            "transferred_bytes": 0,
        }
        return {
            "result_id": result_id,
            "run_id": "r",
            "ended_at": timestamp_at(result_id or 0),
            **file_fields,
            **extra,
        }

    same_id = [
        make_result(1, "a", "done"),
        make_result(1, "a", "done", transferred_bytes=5),
    ]
    with_nulls = [
        make_result(None, None, "failed"),
        make_result(2, "b", None),
        make_result(3, "c", "skipped"),
    ]
    tables_dir = write_tables(
        tmp_path, {"transfer_results": (same_id + with_nulls) * 2}
    )
    events_df = JOBS["write_audit_logs"](spark, tables_dir, str(tmp_path / "logs"))
    assert to_sorted_tuples(
        events_df, "position", "event", "s3_key", "byte_count", "file_count"
    ) == [
        (1, "session_start", None, 25, 5),
        (2, "file_start", None, 5, None),
        (3, "file_start", "a", 5, None),
        (4, "file_start", "a", 5, None),
        (5, "file_start", "b", 5, None),
        (6, "file_skipped", "c", None, None),
        (7, "file_error", None, None, None),
        (8, "file_done", "a", 5, None),
        (9, "file_done", "a", 5, None),
        (10, "session_end", None, 5, 2),
    ]


def test_checkpoint_directory_matches_checkpoint_table(spark, awkward_dir, tmp_path):
    rows = read_table(spark, awkward_dir, "checkpoint_files").collect()
    documents = {name: body.encode() for name, body in rows}
    checkpoint_dir = write_tree(
        tmp_path / "checkpoints", documents | {"binary.json": b"\xff\xfe"}
    )
    sessions_df = JOBS["session_status"](spark, awkward_dir)
    assert to_sorted_tuples(
        status(spark, checkpoint_dir, json_checkpoints=True)
    ) == to_sorted_tuples(sessions_df)
    assert {
        name
        for (name,) in to_sorted_tuples(sessions_df, "file_name")
        if not name.startswith("0")
    } == {
        ".hidden copy.json",
        "no-files.json",
        "empty-files.json",
    }

    checkpoints_df = checkpoints.read_checkpoints(spark, checkpoint_dir)
    tables = checkpoints.import_checkpoints(checkpoints_df, str(tmp_path / "out"))
    assert (tables.sessions.count(), tables.ledger.count()) == (6, 40)
    assert tables.chunks.count() == sum(
        len(row.chunks) for row in tables.ledger.collect()
    )
    assert set(to_sorted_tuples(tables.chunks, "chunk_no", "etag", "size_bytes")) == {
        (1, "e", 8),
        (3, "e", None),
    }
