"""Test the built-in jobs on small synthetic inputs against hand-computed results.

The cases cover ties, nulls and boundary values, so changing a tie-breaker or comparison changes the output.
"""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from lakehaul.defaults import GIB, MIB
from lakehaul.plans.catalog import JOBS
from tests.support import timestamp_at, to_sorted_tuples, write_tables


def job(job_id, *source_paths, **options):
    defaults = {
        "endpoint": "",
        "bucket_name": "b",
        "is_recursive": True,
        "skip_existing": False,
    }
    return {"job_id": job_id, "source_paths": list(source_paths), **defaults, **options}


def file(path, size, second=None):
    return path, "file", size, None if second is None else timestamp_at(second), None


def folder(path, link_target=None):
    return path, "dir", None, None, link_target


def stored(key, size, second=0, bucket="b"):
    return bucket, key, size, timestamp_at(second)


def session(session_id, second=0, prefix="", job_id=1):
    return session_id, job_id, "b", prefix, timestamp_at(second), 10


def chunks(*chunk_numbers, etag="e"):
    return [
        {"chunk_no": chunk_no, "etag": etag, "size_bytes": 10}
        for chunk_no in chunk_numbers
    ]


def make_pending_upload(
    key, size, done=False, upload_id=None, recorded=None, session_id="s"
):
    return session_id, key, "/old", size, upload_id, recorded, done


def upload(upload_id, key, *chunk_numbers, bucket="b"):
    return upload_id, bucket, key, timestamp_at(0), chunks(*chunk_numbers)


def result(result_id, status, start, end, **overrides):
    timestamps = {
        "started_at": None if start is None else timestamp_at(start),
        "ended_at": timestamp_at(end),
    }
    defaults = {
        "run_id": "r",
        "session_id": "s",
        "object_key": "k",
        "local_path": f"/{result_id}",
        "size_bytes": 0,
    }
    return {
        "result_id": result_id,
        "status": status,
        **timestamps,
        **defaults,
        **overrides,
    }


def put(probe_id, benchmark_id, size, duration_seconds, second=0, succeeded=True):
    return (
        probe_id,
        benchmark_id,
        "",
        "region",
        "put",
        size,
        duration_seconds,
        succeeded,
        timestamp_at(second),
    )


def make_log_rows(log_name, *events):
    lines = [event if isinstance(event, str) else json.dumps(event) for event in events]
    return [(log_name, line_no, line) for line_no, line in enumerate(lines)]


def event(event_type, key, **fields):
    return {"event": f"file_{event_type}", "s3_key": key, "session_id": "s", **fields}


def start(**fields):
    return {"event": "session_start", **fields}


def checkpoint(file_name, **entries):
    files = {
        key: {"local_path": "/old", "s3_key": key, "size": 1, **overrides}
        for key, overrides in entries.items()
    }
    return file_name, json.dumps(
        {
            "session_id": "s",
            "bucket": "b",
            "prefix": "",
            "created_at": 0,
            "files": files,
        }
    )


EXAMPLES = {
    "validate_jobs": (
        {
            "upload_jobs": [
                job(1, "/a", "/a", chunk_size_mb=0, concurrency=0),
                job(
                    2,
                    "/f",
                    "/broken",
                    chunk_size_mb=5,
                    concurrency=9,
                    key_prefix="p",
                    endpoint="e",
                ),
                job(3),
            ],
            "fs_entries": [
                folder("/a"),
                file("/f", None),
                ("/broken", "broken", None, None, "/x"),
            ],
        },
        [
            (1, 0, "/a", "dir", True, 8 * MIB, 4, "", "AWS (default)"),
            (1, 1, "/a", "dir", True, 8 * MIB, 4, "", "AWS (default)"),
            (2, 0, "/f", "file", False, 5 * MIB, 9, "p", "e"),
            (2, 1, "/broken", "missing", False, 5 * MIB, 9, "p", "e"),
        ],
    ),
    "key_collisions": (
        {
            "upload_jobs": [job(1, "/z", "/a"), job(2, "/a/k", "/a/k"), job(3, "/z")],
            "fs_entries": [
                file("/z/k", 7),
                file("/a/k", 2),
                file("/z/twin", 1),
                file("/a/TWIN", 1),
            ],
        },
        [(1, "k", 2, 1, "/a/k", 2, 7, True), (2, "k", 2, 1, "/a/k", 2, 2, False)],
    ),
    "uncovered_folders": (
        {
            "upload_jobs": [job(1, "/a", is_recursive=False, exclude_globs=["*"])],
            "fs_entries": [
                file("/a/x", 1),
                file("/a/d/x", 2, 5),
                file("/a/d/y", None, 6),
                file("/a-old/x", None),
            ],
        },
        [("/a-old", 1, 0, None), ("/a/d", 2, 2, timestamp_at(6))],
    ),
    "chunk_size_tradeoff": (
        {
            "upload_jobs": [job(1, "/a"), job(2, "/none")],
            "fs_entries": [
                file("/a/0", 0),
                file("/a/8", 8 * MIB),
                file("/a/16", 16 * MIB + 1),
            ],
        },
        [
            (1, 5, 1, 2, 6, 4, 11, 0.000055),
            (1, 8, 1, 2, 4, 3, 9, 0.000045),
            (1, 16, 2, 1, 2, 2, 6, 0.00003),
            (1, 64, 3, 0, 0, 0, 3, 0.000015),
            (1, 256, 3, 0, 0, 0, 3, 0.000015),
        ],
    ),
    "folder_rollup": (
        {
            "fs_entries": [
                *[
                    folder("/a"),
                    folder("/a/b"),
                    folder("/a/empty"),
                    folder("/a/link", "/a/b"),
                ],
                *[
                    file("/a/x", 3, 9),
                    file("/a/b/y", 4),
                    file("/a/b/z", None, 2),
                    file("/a-old/x", 100, 99),
                ],
            ]
        },
        [
            ("/a", 1, 3, 1, 1, 7, timestamp_at(9)),
            ("/a/b", 2, 2, 2, 1, 4, timestamp_at(2)),
            ("/a/empty", 2, 0, 0, 0, 0, None),
        ],
    ),
    "incremental_estimate": (
        {
            "upload_jobs": [
                job(1, "/a", concurrency=16),
                job(2, "/none", endpoint="unprobed"),
            ],
            "fs_entries": [file("/a/same", 5), file("/a/grown", 3 * GIB)],
            "bucket_objects": [stored("same", 5)] * 2
            + [
                stored("grown", 1),
                stored("grown", 3 * GIB, bucket="c"),
            ],
            "link_probes": [
                put(1, 1, GIB, 1),
                put(2, 1, 3 * GIB, 1),
                put(3, 1, 9, 0),
                put(4, 1, 9, 1, 0, False),
            ],
        },
        [(1, 1, 5, 1, 3 * GIB, 0.5, 0.000005, 0.069), (2, 0, 0, 0, 0, None, 0.0, 0.0)],
    ),
    "estimate_accuracy": (
        {
            "upload_jobs": [job(1, concurrency=2)],
            "upload_sessions": [session("s")],
            "link_probes": [
                put(1, 1, 1, 1, 10),
                put(2, 2, 10, 1, 10),
                put(3, 3, 1, 1, 10.000001),
            ],
            "transfer_results": [
                result(1, "done", 9, 10, run_id="early"),
                result(2, "done", 10, 17, run_id="exact", size_bytes=140),
                result(3, "skipped", None, 11, run_id="exact", size_bytes=999),
                result(4, "failed", 10, 16.5, run_id="fast", size_bytes=140),
                result(5, "done", 10, 20.5, run_id="slow", size_bytes=140),
                result(6, "done", 10, 20, run_id="tight", size_bytes=140),
            ],
        },
        [
            ("early", 1.0, None, None, None, None),
            ("exact", 7.0, 2, 7.0, 10.0, "within"),
            ("fast", 6.5, 2, 7.0, 10.0, "faster"),
            ("slow", 10.5, 2, 7.0, 10.0, "slower"),
            ("tight", 10.0, 2, 7.0, 10.0, "within"),
        ],
    ),
    "keys_exist": (
        {
            "upload_sessions": [session("s")],
            "session_files": [
                make_pending_upload("k", 1),
                make_pending_upload("K", 1, True),
                make_pending_upload("k", 1, session_id="unknown"),
            ],
            "bucket_objects": [
                stored("k", 99),
                stored("k", 99),
                stored("K", 1, bucket="c"),
            ],
        },
        [
            ("s", "K", "b", True, False),
            ("s", "k", "b", False, True),
            ("unknown", "k", None, False, None),
        ],
    ),
    "sync_diff": (
        {
            "upload_jobs": [job(1, "/none", "/old"), job(2, "/a")],
            "fs_entries": [
                *[file("/old/changed", 1), file("/a/changed", 2, 9), file("/a/new", 1)],
                *[
                    file("/a/same", 1, 5),
                    file("/a/stale", 1, 5.000001),
                    file("/a/undated", 1),
                ],
            ],
            "bucket_objects": [
                stored(key, 1, 5)
                for key in ("changed", "same", "same", "stale", "undated", "z")
            ],
        },
        [
            ("b", "changed", "changed", 2, 2, 1),
            ("b", "new", "new", 2, 1, None),
            ("b", "same", "same", 2, 1, 1),
            ("b", "stale", "stale", 2, 1, 1),
            ("b", "undated", "same", 2, 1, 1),
            ("b", "z", "orphan", None, None, 1),
        ],
    ),
    "bucket_usage": (
        {
            "bucket_objects": [stored("a/b/c", GIB)] * 2
            + [stored("a/", 0, 7), stored("top", 2 * GIB, 3, "c")]
        },
        [
            ("all", "*", "*", 3, 3 * GIB, 2 * GIB, timestamp_at(7), 0.069),
            ("bucket", "b", "*", 2, GIB, GIB, timestamp_at(7), 0.023),
            ("bucket", "c", "*", 1, 2 * GIB, 2 * GIB, timestamp_at(3), 0.046),
            ("prefix", "b", "a/", 2, GIB, GIB, timestamp_at(7), 0.023),
            ("prefix", "c", "", 1, 2 * GIB, 2 * GIB, timestamp_at(3), 0.046),
        ],
    ),
    "latest_session": (
        {
            "upload_sessions": [
                session("a", 1),
                session("c", 2),
                session("b", 2),
                session("d", 2, "p"),
            ],
            "session_files": [
                make_pending_upload("k", 5, session_id="b"),
                make_pending_upload("l", 7, True, session_id="b"),
            ],
        },
        [
            ("b", "", "b", timestamp_at(2), 3, 1, 5, True),
            ("b", "p", "d", timestamp_at(2), 1, 0, 0, False),
        ],
    ),
    "incomplete_files": (
        {
            "session_files": [
                make_pending_upload("done", 5, True),
                make_pending_upload("half", 25, upload_id="u", recorded=chunks(2)),
                make_pending_upload("no upload", 25, upload_id="", recorded=chunks(2)),
                make_pending_upload("shrunk", 5, upload_id="u", recorded=chunks(1)),
            ]
        },
        [
            ("s", "half", "/old", 25, True, 15),
            ("s", "no upload", "/old", 25, False, 25),
            ("s", "shrunk", "/old", 5, True, 0),
        ],
    ),
    "resume_plan": (
        {
            "upload_jobs": [job(1, "/z", "/a")],
            "fs_entries": [
                file("/z/k", 1),
                file("/a/k", 2),
                file("/a/same", 1),
                file("/a/done", 9),
                file("/a/G", 1),
            ],
            "upload_sessions": [session("s"), session("jobless", job_id=None)],
            "session_files": [
                *[
                    make_pending_upload("k", 1),
                    make_pending_upload("same", 1),
                    make_pending_upload("g", 1),
                ],
                *[
                    make_pending_upload("done", 1, True),
                    make_pending_upload("k", 1, session_id="jobless"),
                ],
            ],
        },
        [
            ("s", "g", "gone", 1, None, None),
            ("s", "k", "changed", 1, "/a/k", 2),
            ("s", "same", "unchanged", 1, "/a/same", 1),
        ],
    ),
    "missing_chunks": (
        {
            "upload_sessions": [session("s")],
            "session_files": [
                make_pending_upload("gaps", 21, upload_id="u", recorded=chunks(1, 3)),
                make_pending_upload("lost", 10, upload_id="v"),
                make_pending_upload("whole", 20, upload_id="w"),
                make_pending_upload("not begun", 20, upload_id=""),
            ],
            "open_uploads": [
                upload("u", "gaps", 2),
                upload("v", "lost", 1, bucket="c"),
                upload("w", "whole", 1, 2),
            ],
        },
        [
            ("s", "gaps", 1, 0, 10, True),
            ("s", "gaps", 3, 20, 1, False),
            ("s", "lost", 1, 0, 10, False),
        ],
    ),
    "completion_manifest": (
        {
            "open_uploads": [
                upload("u", "k", 2, 1),
                upload("v", "k", 10, 2),
                upload("w", "other key"),
            ],
            "transfer_results": [
                result(
                    9, "failed", 0, 1, upload_id="u", chunks=chunks(2, 3, etag="early")
                ),
                result(
                    1, "failed", 0, 2, upload_id="u", chunks=chunks(2, 3, etag="low")
                ),
                result(2, "done", 0, 2, upload_id="u", chunks=chunks(3, etag='"high"')),
                result(3, "done", 0, 2, upload_id="w", chunks=chunks(1)),
            ],
        },
        [
            ("u", "k", 3, 1, '1:e,2:low,3:"high"', True),
            ("v", "k", 2, 0, "2:e,10:e", False),
            ("w", "other key", 0, 0, "", False),
        ],
    ),
    "orphan_uploads": (
        {
            "upload_sessions": [session("s")],
            "session_files": [
                make_pending_upload("a", 1, upload_id="a"),
                make_pending_upload("b", 1, True, "b"),
                make_pending_upload("c", 1, upload_id="c"),
            ],
            "checkpoint_files": [checkpoint("s.json", d={"upload_id": "d"})],
            "open_uploads": [
                upload("a", "a"),
                upload("b", "b", 1, 5),
                upload("c", "c", bucket="x"),
                upload("d", "d"),
            ],
        },
        [
            ("b", "b", "b", timestamp_at(0), 2, 20, 20 / GIB * 0.023),
            ("c", "x", "c", timestamp_at(0), 0, 0, 0.0),
        ],
    ),
    "error_report": (
        {
            "transfer_results": [
                *[result(3, "failed", 0, 1, object_key="Z")] * 2,
                result(2, "failed", 0, 1, object_key="a", error_text=""),
                result(1, "failed", 0, 1, object_key="a", error_text="why"),
                result(0, "done", 0, 0),
                *[result(100 - second, "failed", 0, second) for second in range(4, 22)],
            ]
        },
        [
            ("r", 1, "/3", None, 21, 1),
            ("r", 2, "/1", "why", 21, 1),
            ("r", 3, "/2", "", 21, 1),
            *[
                ("r", position, f"/{100 - position}", None, 21, 1)
                for position in range(4, 21)
            ],
        ],
    ),
    "error_breakdown": (
        {
            "upload_sessions": [session("s")],
            "transfer_results": [
                result(1, "failed", 0, 4, error_text=" Timeout : a:b"),
                result(2, "failed", 0, 5, error_text="Timeout", run_id="again"),
                result(3, "done", 0, 5),
                result(4, "failed", 0, 1, session_id="unknown"),
            ],
        },
        [
            ("(unknown)", "(none)", 1, 1, 1, 0, timestamp_at(1), timestamp_at(1)),
            ("b", "Timeout", 2, 2, 1, 1, timestamp_at(4), timestamp_at(5)),
        ],
    ),
    "peak_concurrency": (
        {
            "transfer_results": [
                *[
                    result(1, "done", 0, 2),
                    result(2, "failed", 2, 4),
                    result(3, "done", 3, 4),
                    result(3, "done", 3, 4),
                ],
                *[
                    result(4, "done", 6, 7),
                    result(5, "done", 6, 7),
                    result(6, "done", 3, 3),
                    result(7, "skipped", None, 3),
                ],
            ]
        },
        [("r", 5, 2, timestamp_at(3), 5.0, 1.4)],
    ),
    "run_progress": (
        {
            "progress_samples": [
                (2, "r", "k", 0, 10),
                (1, "r", "k", 2_000_000, 30),
                (3, "r", "k", 2_000_000, 60),
            ]
            + [(4, "alone", None, 500_000, 5)] * 2,
            "transfer_results": [
                result(1, "done", 0, 1, size_bytes=80),
                result(2, "skipped", None, 1, size_bytes=20),
            ],
        },
        [
            (1, "r", 40, 60, 100, 60.0, 20.0, 2.0),
            (2, "r", 10, 30, 100, 30.0, 0.0, None),
            (3, "r", 100, 120, 100, 120.0, 50.0, 0.0),
            (4, "alone", 5, 5, None, None, 10.0, None),
        ],
    ),
    "file_progress": (
        {
            "progress_samples": [
                *[
                    (3, "r", "k", 0, 5),
                    (2, "r", "k", 1, 10),
                    (1, "r", "k", 1, 10),
                    (1, "r", "k", 1, 10),
                ],
                *[
                    (4, "r", "empty", 0, 0),
                    (5, "next", "k", 0, 1),
                    (6, "r", None, 0, 1),
                ],
            ],
            "transfer_results": [
                *[
                    result(1, "failed", 0, 1, size_bytes=20),
                    result(2, "done", 0, 2, size_bytes=10),
                ],
                result(3, "done", 0, 1, object_key="empty"),
            ],
        },
        [
            (1, "r", "k", 2, 15, 20, 75.0),
            (2, "r", "k", 3, 25, 20, 125.0),
            (3, "r", "k", 1, 5, 20, 25.0),
            (4, "r", "empty", 1, 0, 0, 100.0),
            (5, "next", "k", 1, 1, None, None),
        ],
    ),
    "log_catalog": (
        {
            "audit_lines": make_log_rows(
                "B.log",
                '{"timestamp":"2025-03-01T10:59:59Z"}',
                '{"timestamp":"2025-03-32T00:00:00Z"}',
            )
            + make_log_rows("a.log", "é", "") * 2
            + make_log_rows("c.LOG", "{}")
        },
        [("B.log", 2, 2, 74, "2025-03-01 10:59"), ("a.log", 1, 2, 4, None)],
    ),
    "export_logs_json": (
        {
            "audit_lines": make_log_rows(
                "a.log", ' {"b":null,"event":7,"B":1} ', "{}{}", "{}", '{"event":"x"}'
            )
            * 2
        },
        [
            ("a.log", 1, None, "B,b,event", '{"b":null,"event":7,"B":1}'),
            ("a.log", 2, None, "", "{}"),
            ("a.log", 3, "x", "event", '{"event":"x"}'),
        ],
    ),
    "file_attempt_history": (
        {
            "audit_lines": make_log_rows(
                "B.log",
                event("start", "k"),
                event("error", "k", error="old"),
                event("error", "k"),
            )
            + make_log_rows(
                "a.log",
                event("done", "k"),
                event("done", "l"),
                event("error", "l", error="why"),
            )
            + make_log_rows("b.log", event("skipped", "l"), event("done", 7))
        },
        [
            ("s", "k", 3, 2, 2, "file_done", "a.log", None, True),
            ("s", "l", 3, 1, 2, "file_skipped", "b.log", "why", False),
        ],
    ),
    "user_activity": (
        {
            "audit_lines": make_log_rows(
                "1.log",
                event("done", "k", size=5),
                start(user="u", resume=True),
                start(user="v"),
            )
            + make_log_rows(
                "2.log",
                start(user="u", resume="true"),
                event("done", "k", size="5"),
                event("error", "k"),
            )
            + make_log_rows(
                "3.log",
                start(user="U", timestamp="2025-03-01T23:59:59Z"),
                event("skipped", "k"),
            )
            + make_log_rows("4.log", event("done", "k", size=5))
        },
        [
            ("U", "?", "?", "2025-03-01", 1, 0, 0, 0, 1, 0),
            ("u", "?", "?", "?", 2, 1, 2, 1, 0, 5),
        ],
    ),
    "verify_logged_uploads": (
        {
            "audit_lines": make_log_rows(
                "1.log",
                start(bucket="b", user="u"),
                "",
                event("done", "k", size=9),
                event("done", "m"),
            )
            + make_log_rows(
                "2.log",
                start(bucket="b"),
                event("done", "k", size=1),
                event("done", "d", size=2),
                event("done", "u"),
            )
            + make_log_rows(
                "3.log", start(), start(bucket="b"), event("done", "k", size=3)
            ),
            "bucket_objects": [
                stored("k", 1),
                stored("k", 1),
                stored("d", 1),
                stored("u", 1),
                stored("m", 1, 0, "c"),
            ],
        },
        [
            ("b", "d", "2.log", None, 2, 1, "size_differs"),
            ("b", "k", "2.log", None, 1, 1, "ok"),
            ("b", "m", "1.log", "u", None, None, "missing"),
            ("b", "u", "2.log", None, None, 1, "unverified"),
        ],
    ),
    "recover_done_flags": (
        {
            "checkpoint_files": [
                ("s.json", '{"session_id": "s", '),
                checkpoint("sound.json"),
            ],
            "audit_lines": make_log_rows(
                "1.log",
                event("done", "k", size=5, local_path="/a"),
                event("skipped", "l"),
            )
            + make_log_rows(
                "2.log",
                event("error", "k", local_path="/b"),
                event("done", "m", session_id="sound"),
            ),
        },
        [
            ("s", "k", "/b", 5, True, "file_error"),
            ("s", "l", None, None, False, "file_skipped"),
        ],
    ),
    "checkpoint_drift": (
        {
            "checkpoint_files": [
                checkpoint(
                    "s.json", a={}, b={}, c={"done": True}, d={"done": True}, e={}
                )
            ],
            "audit_lines": make_log_rows(
                "1.log",
                *[event("skipped", key) for key in "abc"],
                event("done", "a"),
                event("done", "d"),
            )
            + make_log_rows("2.log", event("done", "e", session_id="another")),
        },
        [
            ("s.json", "s", "a", 1, "unrecorded"),
            ("s.json", "s", "b", 1, "skipped"),
            ("s.json", "s", "c", 1, "unlogged"),
        ],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Return a future for each selected job. Jobs run concurrently because each spends most of its time waiting."""

    def run_job(name, data_dir):
        return to_sorted_tuples(JOBS[name](spark, data_dir))

    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.path == request.path
    ]
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), EXAMPLES[name][0])
        for name in job_names
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_job, name, data_dir)
            for name, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected_rows(outcomes, name):
    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=0) if isinstance(value, float) else value
        )

    assert outcomes[name].result() == [
        tuple(map(approx_if_float, row)) for row in EXAMPLES[name][1]
    ]
