import json
import os
import time
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from itertools import accumulate
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

import lakehaul
from lakehaul import FolderStore, Run, StateFolder, StoreError, UploadOptions
from lakehaul.operators.audit_checks import reconcile_runs
from lakehaul.sources.audit_logs import read_audit_logs, read_log_lines
from lakehaul.streaming.audit import stream_unfinished_files
from lakehaul.streaming.backfill import backfill
from lakehaul.transfer.copier import copy_files
from tests.support import index_by_key, read_tree, to_sorted_tuples, write_tree

OPTIONS = UploadOptions(prefix="p", chunk_bytes=8)
FILES = {
    ".hidden": b"h",
    "empty": b"",
    "one chunk": b"12345678",
    "sub/two\nlines 100%": b"1234567",
    "sub/deep/large": bytes(range(41)),
}
LARGE_FILE_KEY = "p/sub/deep/large"


class FaultyStore(FolderStore):
    """Raises StoreError for the listed requests, each given as an operation and a key or chunk number."""

    def __init__(self, root, *failing_requests):
        super().__init__(root)
        self.refused = failing_requests

    def admit(self, *request):
        if request in self.refused:
            raise StoreError(f"refused: {request[0]}")

    def put(self, key, data):
        self.admit("put", key)
        super().put(key, data)

    def begin(self, key):
        self.admit("begin", key)
        return super().begin(key)

    def put_chunk(self, key, upload_id, chunk_no, offset, data):
        self.admit("chunk", chunk_no)
        return super().put_chunk(key, upload_id, chunk_no, offset, data)

    def list_chunks(self, key, upload_id):
        self.admit("list", key)
        return super().list_chunks(key, upload_id)

    def complete(self, key, upload_id, chunks):
        self.admit("complete", key)
        super().complete(key, upload_id, chunks)
        self.admit("completed", key)

    def abort(self, key, upload_id):
        self.admit("abort", key)
        return super().abort(key, upload_id)


class CrashingStore(FaultyStore):
    """Kills the worker process the first time it receives each listed request."""

    def admit(self, *request):
        marker = Path(self.root).with_name(f"died-in-{request[0]}")
        if request in self.refused and not marker.exists():
            marker.touch()
            os._exit(1)


class HangingStore(FaultyStore):
    """Blocks the listed requests until the ``go on`` marker file exists, then kills the worker if ``die`` exists."""

    def admit(self, *request):
        if request in self.refused:
            wait_until(Path(self.root).with_name("go on").exists)
            if Path(self.root).with_name("die").exists():
                os._exit(1)


class SlowStore(FaultyStore):
    """Adds latency to every request and logs its start and end times."""

    def admit(self, *request):
        start_time = time.time()
        time.sleep(0.25)
        with open(Path(self.root).with_name("requests"), "a") as request_log:
            print(start_time, time.time(), file=request_log)


def wait_until(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.05)


class SimulatedInterrupt(Exception):
    pass


def stop(run):
    raise SimulatedInterrupt


class UploadHarness:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.roots = [write_tree(folder / "source", FILES)]
        self.state = StateFolder(spark, folder / "state")

    def store(self, *failing_requests):
        return FaultyStore(self.folder / "bucket", *failing_requests)

    def upload(self, *failing_requests, options=OPTIONS, **how):
        return lakehaul.upload(
            self.spark,
            self.roots,
            self.store(*failing_requests),
            self.state.path,
            options,
            **how,
        )

    def stored(self):
        return read_tree(self.folder / "bucket/objects/p")

    def open_uploads(self):
        staged_paths = (self.folder / "bucket/staging").rglob("*.data")
        return sum(not path.with_suffix(".aborted").exists() for path in staged_paths)

    def logged(self, event):
        events_df = read_audit_logs(
            self.spark, self.state.logs_dir, ["s3_key", "error"]
        )
        return to_sorted_tuples(
            events_df.filter(events_df.event == event), "s3_key", "error"
        )

    def verdicts(self):
        reconciled_df = reconcile_runs(read_log_lines(self.spark, self.state.logs_dir))
        return [
            verdict
            for _, verdict in to_sorted_tuples(reconciled_df, "log_name", "verdict")
        ]


@pytest.fixture
def site(spark, tmp_path):
    return UploadHarness(spark, tmp_path)


def test_upload_end_to_end(spark, site):
    newer_files = {"empty": b"the last root wins", "scratch.tmp": b"x"}
    site.roots.append(write_tree(site.folder / "newer", newer_files))
    run = site.upload(options=replace(OPTIONS, exclude=["*.tmp"]))

    expected = FILES | {"empty": newer_files["empty"]}
    total_bytes = sum(map(len, expected.values()))
    assert site.stored() == expected
    assert read_tree(site.folder / "source") == FILES
    assert site.state.sessions().isEmpty() and site.open_uploads() == 0

    summary = run.summary().first()
    assert (summary.done_files, summary.transferred_bytes, summary.with_errors) == (
        5,
        total_bytes,
        False,
    )
    assert summary.peak_bytes_per_sec > 0
    assert run.samples().selectExpr("count(*)", "sum(bytes_delta)").first() == (
        12,
        total_bytes,
    )

    events = read_audit_logs(spark, site.state.logs_dir).orderBy("line_no").collect()
    expected_event_types = [
        "session_start",
        *["file_start"] * 5,
        *["file_done"] * 5,
        "session_end",
    ]
    assert [event.event for event in events] == expected_event_types
    assert {(event.log_name, event.session_id) for event in events} == {
        (f"{run.run_id}.log", run.session_id)
    }
    assert (
        events[0].source_paths == site.roots
        and events[0].user
        and events[0].resume is False
    )


def test_writes_nothing_when_root_is_missing_or_no_files_match(site):
    assert site.upload(options=replace(OPTIONS, include=["*.none"])) is None
    site.roots.append(str(site.folder / "gone"))
    with pytest.raises(FileNotFoundError):
        site.upload()
    assert os.listdir(site.folder) == ["source"]


def test_dry_run_returns_report_without_writing(site):
    report = site.upload(options=replace(OPTIONS, exclude=["empty"]), dry_run=True)
    columns = (
        "file_count",
        "total_bytes",
        "skipped_files",
        "largest_key",
        "is_large",
        "optimistic_s",
    )
    assert to_sorted_tuples(report.summary, *columns) == [
        (4, 57, 1, LARGE_FILE_KEY, False, None)
    ]
    assert to_sorted_tuples(report.extensions) == [
        ("(no ext)", 1, 3, 56),
        (".hidden", 2, 1, 1),
    ]
    assert to_sorted_tuples(report.files, "position", "object_key")[0] == (
        1,
        "p/.hidden",
    )
    assert to_sorted_tuples(report.problems, "problem") == [("control_character",)]
    assert os.listdir(site.folder) == ["source"]


def test_probe_link_provides_estimates_and_leaves_no_objects(spark, site):
    probes_df = lakehaul.probe_link(spark, site.store())
    assert to_sorted_tuples(probes_df.groupBy("kind", "succeeded").count()) == [
        ("latency", True, 5),
        ("put", True, 2),
    ]
    assert site.open_uploads() == 0 and read_tree(site.folder / "bucket") == {}
    summary = site.upload(dry_run=True, probes=probes_df).summary.first()
    assert 0 < summary.optimistic_s < summary.conservative_s
    site.upload(probes=probes_df)
    assert lakehaul.logs(spark, site.state.logs_dir, "1").collect()[1].label == "BENCH"


def test_file_failures_are_isolated_and_resume_uploads_only_remaining_data(spark, site):
    first_run = site.upload(
        ("put", "p/.hidden"), ("begin", "p/one chunk"), ("chunk", 3)
    )
    results = index_by_key(first_run.results(), "object_key")
    assert {
        key: row.transferred_bytes
        for key, row in results.items()
        if row.status == "failed"
    } == {
        "p/.hidden": 0,
        "p/one chunk": 0,
        LARGE_FILE_KEY: 33,
    }
    assert len(results) == 5 and set(site.stored()) == {"empty", "sub/two\nlines 100%"}
    progress_df = lakehaul.status(spark, site.state.path)
    assert to_sorted_tuples(
        progress_df, "session_id", "done_files", "open_files", "completed_bytes"
    ) == [(first_run.session_id, 2, 1, 40)]

    write_tree(
        site.folder / "source", {"new": b"not in the session", "empty": b"already done"}
    )
    second_run = site.upload(options=replace(OPTIONS, chunk_bytes=1000), resume=True)
    assert (
        second_run.session_id == first_run.session_id
        and second_run.totals["total_files"] == 3
    )
    uploaded_chunks_df = second_run.receipts().filter(
        f"object_key = '{LARGE_FILE_KEY}' AND NOT resumed"
    )
    assert to_sorted_tuples(uploaded_chunks_df, "chunk_no") == [(3,)]
    assert site.stored() == FILES
    assert site.verdicts() == ["consistent", "consistent"]
    assert site.state.sessions().isEmpty() and site.open_uploads() == 0


@pytest.mark.parametrize(
    "body", [b"!" * 50, b"!" * 41, b""], ids=["grown", "same size", "emptied"]
)
def test_resume_restarts_modified_file(site, body):
    site.upload(("complete", LARGE_FILE_KEY))
    write_tree(site.folder / "source", {"sub/deep/large": body})
    assert to_sorted_tuples(
        site.upload(resume=True).results(), "status", "resumed_bytes"
    ) == [("done", 0)]
    assert site.stored()["sub/deep/large"] == body and site.open_uploads() == 0


def test_multipart_upload_survives_failed_chunk_listing_and_restarts_after_abort(site):
    def get_upload_id(run):
        return index_by_key(run.results(), "object_key")[LARGE_FILE_KEY].upload_id

    original_upload_id = get_upload_id(site.upload(("chunk", 6)))
    assert (
        get_upload_id(site.upload(("list", LARGE_FILE_KEY), resume=True))
        == original_upload_id
    )
    site.store().abort(LARGE_FILE_KEY, original_upload_id)
    assert get_upload_id(site.upload(resume=True)) != original_upload_id
    assert site.stored() == FILES


def test_interrupted_run_keeps_completed_batches(site):
    with pytest.raises(SimulatedInterrupt):
        site.upload(options=replace(OPTIONS, wave_files=3), on_progress=stop)
    assert set(site.stored()) == {".hidden", "empty", "one chunk"}
    resumed_run = site.upload(options=replace(OPTIONS, wave_bytes=16), resume=True)
    assert (resumed_run.totals["total_files"], resumed_run.totals["done_files"]) == (
        2,
        2,
    )
    assert site.stored() == FILES
    assert site.verdicts() == ["unfinished", "consistent"]
    assert site.state.sessions().isEmpty()


def test_resume_ignores_uncommitted_writes(site):
    session_id = site.upload(("chunk", 2)).session_id
    # Simulate the temporary files Spark leaves behind when it crashes before a commit.
    uncommitted_dirs = [
        "sessions/session_id=cut",
        f"journal/session_id={session_id}/step=4",
    ]
    write_tree(
        site.folder / "state",
        {f"{folder}/_temporary/0/part": b"torn" for folder in uncommitted_dirs},
    )
    assert site.upload(resume=True).session_id == session_id
    assert site.stored() == FILES and site.state.sessions().isEmpty()


def test_resume_closes_session_interrupted_after_last_file(site):
    with pytest.raises(SimulatedInterrupt):
        site.upload(on_progress=stop)
    assert site.upload(resume=True) is None
    assert site.state.sessions().isEmpty()


def test_resume_ignores_sessions_with_other_prefixes(site):
    pending_session_id = site.upload(("put", "p/empty")).session_id
    assert (
        site.upload(options=replace(OPTIONS, prefix="q"), resume=True).session_id
        != pending_session_id
    )
    assert to_sorted_tuples(site.state.sessions(), "session_id") == [
        (pending_session_id,)
    ]
    input_files = (
        lakehaul.status(site.spark, site.state.path).inputFiles()
        + site.state.ledger().inputFiles()
    )
    assert input_files and all(
        f"session_id={pending_session_id}/" in path for path in input_files
    )


def test_resume_fails_files_under_unmounted_root_and_keeps_their_multipart_uploads(
    site,
):
    source_root = site.roots[0]
    other_root = write_tree(site.folder / "other", {"here": b"x"})
    site.roots = [source_root, other_root]
    site.upload(("put", "p/here"), ("chunk", 6))
    site.roots = [write_tree(site.folder / "unmounted", {}), other_root]
    run = site.upload(resume=True)
    assert to_sorted_tuples(run.results(), "object_key", "status") == [
        ("p/here", "done"),
        (LARGE_FILE_KEY, "failed"),
    ]
    assert (LARGE_FILE_KEY, "no longer found under the roots") in site.logged(
        "file_error"
    )
    assert site.state.sessions().count() == site.open_uploads() == 1

    site.roots = [source_root, other_root]
    assert to_sorted_tuples(
        site.upload(resume=True).results(), "status", "resumed_bytes"
    ) == [("done", 40)]
    assert site.state.sessions().isEmpty()


def test_unreadable_folder_fails_and_is_scanned_on_resume_once_readable(
    site, monkeypatch
):
    # Simulate a network share that denies permission to list one folder.
    original_list_children = lakehaul.sources.tree._children

    def list_children_or_deny(folder, recursive):
        if folder.rel_path == "sub":
            raise PermissionError(13, "Permission denied")
        return original_list_children(folder, recursive)

    options = replace(OPTIONS, exclude=["sub", "two*"])
    with monkeypatch.context() as patch:
        patch.setattr(lakehaul.sources.tree, "_children", list_children_or_deny)
        assert site.upload(options=options).totals["failed_files"] == 1
        assert site.upload(options=options, resume=True).totals["failed_files"] == 1
    assert (
        site.logged("file_error")
        == [("p/sub/", "cannot list the folder: Permission denied")] * 2
    )
    assert to_sorted_tuples(
        site.upload(options=options, resume=True).results(), "object_key"
    ) == [(LARGE_FILE_KEY,)]
    assert len(site.stored()) == 4 and site.state.sessions().isEmpty()


@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [
        (Run, "_send", 1),
        (Run, "_record_results", 1),
        (StateFolder, "log_lines", 2),
        (StateFolder, "log_line", 2),
    ],
)
def test_interrupt_at_any_step_loses_no_audit_events(
    site, monkeypatch, owner, step, call
):
    original, calls = getattr(owner, step), []

    def interrupt_on_nth_call(*args):
        calls.append(step)
        return stop(None) if len(calls) == call else original(*args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(owner, step, interrupt_on_nth_call)
        site.upload()
    site.upload(resume=True)
    assert site.stored() == FILES and site.state.sessions().isEmpty()
    assert site.logged("file_done") == sorted((f"p/{name}", None) for name in FILES)
    assert site.state.results().count() == len(FILES)


def test_cleanup_completes_audit_log_of_killed_run(spark, site, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(Run, "_record_results", lambda run, results: stop(run))
        site.upload()
    lakehaul.cleanup_sessions(spark, site.state.path, site.store())
    assert (
        site.logged("file_done")
        == sorted((f"p/{name}", None) for name in site.stored())
        != []
    )


def test_run_can_be_monitored_and_keeps_reported_progress_when_killed(spark, site):
    store = HangingStore(site.folder / "bucket", ("completed", LARGE_FILE_KEY))
    run_future = Future()
    (site.folder / "die").touch()
    with ThreadPoolExecutor(1) as pool:
        upload_args = (spark, site.roots, store, site.state.path, OPTIONS)
        upload_future = pool.submit(
            lakehaul.upload, *upload_args, on_start=run_future.set_result
        )
        try:
            run = run_future.result(120)
            wait_until(lambda: site.state.ledger().filter("done").count() == 4)
            monitor = lakehaul.watch_run(
                spark, site.state.path, run.run_id, str(site.folder / "watch")
            )
            for stream in monitor:
                stream.catch_up(state_partitions=2)
        finally:
            (site.folder / "go on").touch()
        assert isinstance(upload_future.exception(), Py4JJavaError)
    assert index_by_key(monitor.files.read(), "object_key")[LARGE_FILE_KEY] == (
        LARGE_FILE_KEY,
        41,
        6,
        41,
        "file_start",
    )
    assert to_sorted_tuples(
        monitor.speed.read(), "run_id", "sample_count", "total_bytes"
    ) == [(run.run_id, 10, 57)]
    lines_df = read_log_lines(spark, site.state.logs_dir)
    assert (
        backfill(
            lines_df, stream_unfinished_files, str(site.folder / "hung"), batches=1
        )
        .read()
        .count()
        == 5
    )

    # The large file was copied but its result was never recorded, so it is the only file re-uploaded.
    assert site.stored() == FILES
    assert to_sorted_tuples(
        site.upload(resume=True).results(), "object_key", "status"
    ) == [(LARGE_FILE_KEY, "done")]
    assert site.stored() == FILES and len(site.logged("file_done")) == 5


def test_cancelled_run_finishes_in_flight_request_and_stops_gracefully(spark, site):
    class CancelOnFirstPutStore(FaultyStore):
        def admit(self, operation, key):
            if operation == "put":
                next(Path(self.root).parent.glob("state/runs/*/*")).joinpath(
                    "stop"
                ).touch()

    store = CancelOnFirstPutStore(site.folder / "bucket")
    (run,) = lakehaul.upload_until_done(
        spark, site.roots, store, site.state.path, replace(OPTIONS, concurrency=1)
    )
    stored_keys = {f"p/{name}" for name in site.stored()}
    assert run.is_cancelled and len(stored_keys - {LARGE_FILE_KEY, "p/one chunk"}) == 1
    assert site.logged("file_done") == sorted((key, None) for key in stored_keys)
    remaining_keys = sorted({f"p/{name}" for name in FILES} - stored_keys)
    assert site.logged("file_error") == [
        (key, "Cancelled by user") for key in remaining_keys
    ]
    assert site.verdicts() == ["consistent"]

    def cancel_externally(run):
        assert lakehaul.cancel(spark, site.state.path, run.session_id) == [run.run_id]

    assert site.upload(resume=True, on_start=cancel_externally).totals[
        "failed_files"
    ] == len(remaining_keys)
    site.upload(resume=True)
    assert site.stored() == FILES and site.open_uploads() == 0


@pytest.mark.parametrize("tasks", [2, 100])
def test_concurrency_limit_applies_across_all_tasks(spark, site, monkeypatch, tasks):
    monkeypatch.setattr(lakehaul.transfer.copier, "task_count", lambda *args: tasks)
    write_tree(site.folder / "source", {str(i): b"" for i in range(20)})
    store = SlowStore(site.folder / "bucket")
    options = replace(OPTIONS, concurrency=3)
    lakehaul.upload(spark, site.roots, store, site.state.path, options)
    intervals = [
        line.split() for line in (site.folder / "requests").read_text().splitlines()
    ]
    events = sorted(
        event
        for start, end in intervals
        for event in [(float(start), 1), (float(end), -1)]
    )
    assert max(accumulate(delta for _, delta in events)) == 3


def test_repair_uploads_only_missing_or_mismatched_files(spark, site):
    bad_objects = {
        ".hidden": b"",
        "sub/deep/large": bytes(range(40)) + b"?",
        "stray": b"s",
    }
    write_tree(
        site.folder / "bucket/objects/p",
        {"empty": b"", "one chunk": b"12345678"} | bad_objects,
    )
    repair_args = (spark, site.roots, site.store(("put", "p/.hidden")), site.state.path)
    result = lakehaul.repair(
        *repair_args,
        str(site.folder / "findings"),
        replace(OPTIONS, skip_existing=True),
    )
    assert to_sorted_tuples(result.findings, "object_key", "finding") == [
        ("p/.hidden", "size_differs"),
        ("p/empty", "ok"),
        ("p/one chunk", "ok"),
        ("p/stray", "extra"),
        (LARGE_FILE_KEY, "content_differs"),
        ("p/sub/two\nlines 100%", "missing"),
    ]
    assert result.run.totals["total_files"] == 3
    assert to_sorted_tuples(result.unproven, "object_key", "finding") == [
        ("p/.hidden", "size_differs")
    ]
    assert site.stored() == FILES | {".hidden": b"", "stray": b"s"}


def test_file_modified_during_run_fails_instead_of_uploading_inconsistent_data(site):
    def modify_large_file(run):
        write_tree(site.folder / "source", {"sub/deep/large": b"?" * 41})

    run = site.upload(
        options=replace(OPTIONS, wave_files=3), on_progress=modify_large_file
    )
    assert run.errors().first().error_text.startswith("changed since the scan")
    assert set(FILES) - set(site.stored()) == {"sub/deep/large"}


def test_upload_survives_worker_crash_in_every_stage(spark, site):
    store = CrashingStore(
        site.folder / "bucket",
        ("begin", LARGE_FILE_KEY),
        ("chunk", 4),
        ("completed", LARGE_FILE_KEY),
    )
    run = lakehaul.upload(spark, site.roots, store, site.state.path, OPTIONS)
    assert len(list(site.folder.glob("died-in-*"))) == 3
    assert run.totals["done_files"] == run.results().count() == 5
    assert site.stored() == FILES


def test_upload_until_done_stops_when_run_completes_no_files(spark, site):
    store = site.store(("put", "p/empty"), ("complete", LARGE_FILE_KEY))

    def clear_large_file_fault(run):
        store.refused = [("put", "p/empty")]

    runs = lakehaul.upload_until_done(
        spark,
        site.roots,
        store,
        site.state.path,
        OPTIONS,
        on_run=clear_large_file_fault,
    )
    outcomes = [(run.totals["done_files"], run.totals["failed_files"]) for run in runs]
    assert outcomes == [(3, 2), (1, 1), (0, 1)]
    assert site.verdicts() == ["consistent"] * 3
    assert to_sorted_tuples(site.state.sessions(), "session_id") == [
        (runs[0].session_id,)
    ]


def test_cleanup_aborts_uploads_and_keeps_session_when_abort_fails(spark, site):
    session_id = site.upload(
        ("complete", LARGE_FILE_KEY), ("complete", "p/one chunk")
    ).session_id

    def run_cleanup(*failing_requests, only=None):
        return to_sorted_tuples(
            lakehaul.cleanup_sessions(
                spark, site.state.path, site.store(*failing_requests), only
            )
        )

    assert run_cleanup(only=["another"]) == run_cleanup(only=[]) == []
    assert run_cleanup(("abort", LARGE_FILE_KEY)) == [(session_id, 2, 1, 1)]
    assert run_cleanup(only=[session_id]) == [(session_id, 2, 1, 0)]
    assert run_cleanup() == [] and site.open_uploads() == 0


def test_resumes_session_imported_from_json_checkpoint(spark, site):
    store = site.store()
    body = FILES["sub/deep/large"]
    upload_id = store.begin(LARGE_FILE_KEY)
    store.put_chunk(LARGE_FILE_KEY, upload_id, 2, 8, body[8:16])
    store.put_chunk(LARGE_FILE_KEY, upload_id, 6, 40, b"of another size")
    files = {
        LARGE_FILE_KEY: {
            "local_path": "/old",
            "s3_key": LARGE_FILE_KEY,
            "size": 41,
            "upload_id": upload_id,
        },
        "p/empty": {"local_path": "/old", "s3_key": "p/empty", "size": 0, "done": True},
    }
    header = {
        "session_id": "000000001e10",
        "bucket": store.bucket,
        "prefix": "p",
        "created_at": 1.5,
    }
    checkpoint = json.dumps({**header, "files": files}).encode()
    checkpoint_dir = write_tree(
        site.folder / "old", {"000000001e10.json": checkpoint, "copy.json": checkpoint}
    )

    assert (
        lakehaul.adopt_checkpoints(spark, checkpoint_dir, site.state.path, 8).count()
        == 1
    )
    progress_df = lakehaul.status(spark, site.state.path)
    assert to_sorted_tuples(progress_df, "session_id", "percent_done") == [
        ("000000001e10", 50)
    ]
    assert to_sorted_tuples(
        site.upload(resume=True).results(), "object_key", "resumed_bytes"
    ) == [(LARGE_FILE_KEY, 8)]
    assert site.stored() == {"sub/deep/large": body}
    assert lakehaul.adopt_checkpoints(
        spark, checkpoint_dir, site.state.path, 8
    ).isEmpty()


def test_resumes_multiple_sessions_in_one_job(spark, site):
    def make_checkpoint(session_id, bucket, prefix, created_at, *keys):
        files = {
            key: {"local_path": "/old", "s3_key": key, "size": 1, "upload_id": "lost"}
            for key in keys
        }
        header = {
            "session_id": session_id,
            "bucket": str(site.folder / bucket),
            "prefix": prefix,
        }
        return json.dumps({**header, "created_at": created_at, "files": files}).encode()

    checkpoints = {
        "a.json": make_checkpoint("a", "bucket", "p", 1, "p/empty"),
        "newer a.json": make_checkpoint("a", "bucket", "/p", 2, LARGE_FILE_KEY),
        "tied a.json": make_checkpoint("a", "bucket", "p", 2, "p/.hidden"),
        "b.json": make_checkpoint("b", "bucket", "p", 1, LARGE_FILE_KEY, "p/EMPTY"),
        "c.json": make_checkpoint("c", "other", "", 1, "empty"),
        "d.json": make_checkpoint("d", "other", "", 1),
    }
    lakehaul.adopt_checkpoints(
        spark, write_tree(site.folder / "old", checkpoints), site.state.path, 8
    )
    results_df = lakehaul.resume_sessions(
        spark, site.roots, FolderStore, site.state.path
    )
    assert to_sorted_tuples(results_df, "session_id", "object_key", "status") == [
        ("a", LARGE_FILE_KEY, "done"),
        ("b", "p/EMPTY", "failed"),
        ("b", LARGE_FILE_KEY, "done"),
        ("c", "empty", "done"),
    ]
    assert site.stored() == {"sub/deep/large": FILES["sub/deep/large"]}
    assert read_tree(site.folder / "other/objects") == {"empty": b""}
    assert to_sorted_tuples(site.state.ledger(), "session_id", "done") == [
        ("b", False),
        ("b", True),
    ]
    assert site.verdicts() == ["consistent"] * 3


def test_copies_files_without_session(spark, site):
    files_df = lakehaul.scan_files(spark, site.roots).selectExpr(
        "*", "concat('p/', rel_path) AS object_key"
    )
    copy_output = copy_files(
        files_df, site.store(), str(site.folder / "record"), OPTIONS
    )
    assert site.stored() == FILES
    assert to_sorted_tuples(copy_output.results.groupBy("status").count()) == [
        ("done", 5)
    ]
    assert copy_output.samples.count() == copy_output.receipts.count() == 10


@pytest.mark.parametrize(
    "mistake", [{"chunk_bytes": 0}, {"concurrency": -1}, {"exclude": "*.tmp"}]
)
def test_rejects_invalid_options(mistake):
    with pytest.raises(ValueError):
        UploadOptions(**mistake)
