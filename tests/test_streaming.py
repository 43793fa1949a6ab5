"""Tests that streaming jobs match the batch operators across restarts and micro-batch replays."""

import random
import re
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from lakehaul import FolderStore, UploadOptions, storage
from lakehaul.operators import ledger, runs, throughput
from lakehaul.operators.audit_events import parse_distinct_events, to_event_table
from lakehaul.schemas import TABLES
from lakehaul.sources.tables import read_table, read_table_stream
from lakehaul.streaming import arrivals, audit, progress, results
from lakehaul.streaming.backfill import backfill
from lakehaul.streaming.live_table import LiveTable, upsert_by_key
from tests import awkward_tables
from tests.support import (
    create_arrow_table,
    timestamp_at,
    create_df,
    read_tree,
    to_sorted_tuples,
)

MICROS_PER_SECOND = 10**6


class StreamingJobHarness:
    """Feeds table rows to a streaming job, restarting the job for each input batch."""

    def __init__(self, spark, folder, table_name, job_factory):
        self.spark = spark
        self.folder = folder
        self.table = table_name
        self.make_job = job_factory
        self.deliveries = 0
        (folder / "inbox").mkdir()

    def deliver(self, rows):
        self.deliveries += 1
        path = self.folder / f"inbox/{self.deliveries}.parquet"
        pq.write_table(create_arrow_table(TABLES[self.table], rows), path)
        return self.catch_up()

    def deliver_with_a_crash(self, rows):
        """Inject a failure after the micro-batch's first commit, so the restarted job must replay the batch."""
        original_commit = LiveTable.commit

        def commit_then_fail(table, changes, batch_id):
            original_commit(table, changes, batch_id)
            raise RuntimeError("killed")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(LiveTable, "commit", commit_then_fail)
            self.deliver(rows)
        return self.catch_up()

    def deliver_in_thirds(self, rows):
        batch_size = len(rows) // 3
        self.deliver(rows[:batch_size])
        self.deliver_with_a_crash(rows[batch_size : 2 * batch_size])
        return self.deliver(rows[2 * batch_size :])

    def catch_up(self):
        stream_df = read_table_stream(
            self.spark, str(self.folder / "inbox"), self.table
        )
        job = self.make_job(stream_df, str(self.folder / "job"))
        job.catch_up(state_partitions=2)
        return job.read()

    def delivered(self):
        return self.spark.read.parquet(str(self.folder / "inbox"))


@pytest.fixture
def feed(spark, tmp_path):
    return lambda table_name, job_factory: StreamingJobHarness(
        spark, tmp_path, table_name, job_factory
    )


@pytest.fixture(scope="module")
def tables():
    return awkward_tables.build()


def test_run_counters_match_batch_summary(feed, tables):
    harness = feed("transfer_results", results.stream_run_counters)
    counters_df = harness.deliver_in_thirds(tables["transfer_results"])
    summary_df = runs.run_summary(harness.delivered()).withColumnRenamed(
        "ended_at", "last_ended_at"
    )
    assert to_sorted_tuples(counters_df) == to_sorted_tuples(
        summary_df, *counters_df.columns
    )


def test_backfilled_job_processes_new_files(spark, awkward_dir, tmp_path):
    history_df = read_table(spark, awkward_dir, "transfer_results")
    job = backfill(
        history_df.filter("status = 'done'"),
        results.stream_run_counters,
        str(tmp_path),
        batches=1,
    )
    history_df.write.parquet(str(tmp_path / "inbox"), "append")
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    columns = ("run_id", "done_files", "failed_files", "skipped_files")
    assert to_sorted_tuples(job.read(), *columns) == to_sorted_tuples(
        runs.run_summary(history_df), *columns
    )


def test_ledger_merge_matches_batch_merge(spark, feed, tables, awkward_dir):
    files_df = read_table(spark, awkward_dir, "session_files")
    harness = feed(
        "transfer_results", partial(results.stream_ledger_merge, ledger=files_df)
    )
    merged_df = harness.deliver_in_thirds(tables["transfer_results"])
    assert sorted(merged_df.collect()) == sorted(
        ledger.merge_ledger(files_df, harness.delivered()).collect()
    )


def test_late_result_updates_throughput_window(spark, feed):
    def make_row(result_id, end_seconds, status="done", session_id="s"):
        metrics = {
            "transferred_bytes": 900,
            "resumed_bytes": 300,
            "ended_at": timestamp_at(end_seconds),
        }
        return {
            "result_id": result_id,
            "session_id": session_id,
            "status": status,
            **metrics,
        }

    sessions_df = create_df(
        spark, "session_id string, bucket_name string", [("s", "b")]
    )
    harness = feed(
        "transfer_results",
        partial(results.stream_bucket_throughput, sessions=sessions_df),
    )
    harness.deliver(
        [
            make_row(1, 0),
            make_row(2, 300),
            make_row(3, 0, "skipped"),
            make_row(4, 90_000, session_id="?"),
        ]
    )
    assert to_sorted_tuples(
        harness.deliver_with_a_crash(
            [make_row(1, 0), make_row(5, 299.999999, "failed")]
        )
    ) == [
        ("(unknown)", timestamp_at(90_000), 1, 0, 600, 2, 0),
        ("b", timestamp_at(0), 1, 1, 1200, 4, 0.5),
        ("b", timestamp_at(300), 1, 0, 600, 2, 0),
    ]


def test_audit_events_are_deduplicated_across_batches(feed, tables):
    harness = feed("audit_lines", audit.stream_audit_events)
    lines = tables["audit_lines"]
    harness.deliver(lines[:600])
    events_df = harness.deliver(lines[300:])
    assert to_sorted_tuples(events_df) == to_sorted_tuples(
        to_event_table(parse_distinct_events(harness.delivered()))
    )


def test_unfinished_files_are_retracted_on_terminal_event(feed):
    def make_line(log_name, line_no, event, key):
        return (
            log_name,
            line_no,
            f'{{"event": "{event}", "s3_key": "{key}", "size": {line_no}}}',
        )

    harness = feed("audit_lines", audit.stream_unfinished_files)
    first_batch = [
        make_line("a.log", 1, "file_start", "slow"),
        make_line("a.log", 9, "file_done", "early end"),
    ]
    assert to_sorted_tuples(harness.deliver(first_batch)) == [
        ("a.log", "slow", 1, 0, 1, 1)
    ]
    second_batch = [
        *first_batch,
        make_line("a.log", 2, "file_start", "early end"),
        make_line("a.log", 3, "file_start", "hung"),
        make_line("a.log", 4, "file_start", "hung"),
        make_line("a.log", 5, "file_done", "hung"),
        make_line("a.log", 6, "file_error", "slow"),
        make_line("b.log", 1, "file_done", "hung"),
    ]
    assert to_sorted_tuples(harness.deliver_with_a_crash(second_batch)) == [
        ("a.log", "hung", 2, 1, 4, 4)
    ]


def test_streaming_speed_matches_batch_and_evicts_old_samples(
    spark, feed, tables, tmp_path
):
    harness = feed("progress_samples", progress.stream_speed)
    sorted_samples = sorted(
        tables["progress_samples"], key=lambda sample: (sample[3], sample[0])
    )
    harness.deliver_in_thirds(sorted_samples)
    speed_df = harness.deliver(random.Random(3).sample(sorted_samples, 50))

    last_speed = max_by("bytes_per_sec", struct("t_us", "sample_id"))
    expected_df = (
        throughput.rolling_speed(harness.delivered())
        .groupBy("run_id")
        .agg(
            F.count("*"),
            F.sum("bytes_delta"),
            F.max("t_us"),
            last_speed,
            F.max("bytes_per_sec"),
        )
    )
    assert to_sorted_tuples(speed_df) == to_sorted_tuples(expected_df)
    state_df = spark.read.parquet(str(tmp_path / "job/frames/epoch=0/batch_id=2"))
    outside_window_df = state_df.join(speed_df, "run_id").filter(
        f"last_t_us - t_us > {5 * MICROS_PER_SECOND}"
    )
    assert {
        count
        for _, count in to_sorted_tuples(outside_window_df.groupBy("run_id").count())
    } == {1}


def test_out_of_order_samples_are_deduplicated_and_treated_as_latest(feed):
    harness = feed("progress_samples", partial(progress.stream_speed, in_order=False))
    harness.deliver(
        [(1, "r", None, 0, 10), (2, "r", None, 2 * MICROS_PER_SECOND - 1, 10)]
    )
    late_samples = [
        (3, "r", None, MICROS_PER_SECOND, 30),
        (2, "r", None, 9 * MICROS_PER_SECOND, 10),
    ]
    assert to_sorted_tuples(harness.deliver_with_a_crash(late_samples)) == [
        ("r", 3, 50, 2 * MICROS_PER_SECOND, 25, 25)
    ]


def test_micro_batch_rewrites_only_adjacent_bursts_and_cleans_up_scratch_dirs(
    spark, feed, tmp_path
):
    harness = feed("progress_samples", progress.stream_activity_bursts)
    harness.deliver([(i, "r", None, i * 20 * MICROS_PER_SECOND, 1) for i in range(50)])
    scratch_pattern = f"{spark.conf.get(storage.CHECKPOINT_DIR)}/*"
    paths_before = storage.glob(spark, scratch_pattern)
    assert harness.deliver([(50, "r", None, 41 * MICROS_PER_SECOND, 1)]).count() == 50
    assert (
        spark.read.parquet(str(tmp_path / "job/bursts/epoch=0/batch_id=1")).count() == 1
    )
    assert storage.glob(spark, scratch_pattern) == paths_before


def test_late_sample_merges_adjacent_bursts(feed):
    def make_samples(*times_us):
        return [(t_us, "r", None, t_us, 10) for t_us in times_us]

    harness = feed("progress_samples", progress.stream_activity_bursts)
    assert to_sorted_tuples(
        harness.deliver(
            make_samples(0, 10 * MICROS_PER_SECOND, 15 * MICROS_PER_SECOND + 1)
        )
    ) == [
        ("r", 0, 0, 1, 10, None),
        (
            "r",
            10 * MICROS_PER_SECOND,
            10 * MICROS_PER_SECOND,
            1,
            10,
            10 * MICROS_PER_SECOND,
        ),
        (
            "r",
            15 * MICROS_PER_SECOND + 1,
            15 * MICROS_PER_SECOND + 1,
            1,
            10,
            5 * MICROS_PER_SECOND + 1,
        ),
    ]
    assert to_sorted_tuples(
        harness.deliver_with_a_crash(make_samples(0, 5 * MICROS_PER_SECOND))
    ) == [
        ("r", 0, 10 * MICROS_PER_SECOND, 3, 30, None),
        (
            "r",
            15 * MICROS_PER_SECOND + 1,
            15 * MICROS_PER_SECOND + 1,
            1,
            10,
            5 * MICROS_PER_SECOND + 1,
        ),
    ]


def test_bursts_of_long_run_match_reference_sessionisation(feed, tiny_slices):
    rng = random.Random(4)
    samples = [
        (sample_id, "hot", None, rng.randrange(1200) * MICROS_PER_SECOND, 1)
        for sample_id in range(400)
    ]
    bursts = []
    for t_us in sorted(sample[3] for sample in samples):
        if not bursts or t_us - bursts[-1][-1] > 5 * MICROS_PER_SECOND:
            bursts.append([])
        bursts[-1].append(t_us)
    actual_df = feed(
        "progress_samples", progress.stream_activity_bursts
    ).deliver_in_thirds(samples + samples[:50])
    assert to_sorted_tuples(actual_df, "start_us", "end_us", "sample_count") == [
        (b[0], b[-1], len(b)) for b in bursts
    ]


def test_highest_root_index_takes_precedence_regardless_of_arrival_order(
    feed, tmp_path
):
    store = FolderStore(tmp_path / "bucket")
    options = UploadOptions("p", exclude=["*.tmp"], chunk_bytes=4)
    harness = feed(
        "file_bodies",
        partial(arrivals.stream_upload_arrivals, store=store, options=options),
    )
    objects_dir = tmp_path / "bucket/objects/p"

    harness.deliver(
        [(1, 2, "a", b"winner first"), (2, 0, "b", b"loser"), (3, 0, "x.tmp", b"x")]
    )
    original_mtime_ns = (objects_dir / "a").stat().st_mtime_ns
    late_rows = [(1, 2, "a", b"winner first"), (4, 1, "a", b"loser"), (5, 1, "b", b"")]
    uploads_df = harness.deliver_with_a_crash(
        [*late_rows, (6, 0, "a/blocked", b"12345")]
    )
    assert read_tree(objects_dir) == {"a": b"winner first", "b": b""}
    assert (objects_dir / "a").stat().st_mtime_ns == original_mtime_ns
    assert to_sorted_tuples(uploads_df, "object_key", "root_idx", "done") == [
        ("p/a", 2, True),
        ("p/a/blocked", 0, False),
        ("p/b", 1, True),
    ]


def test_live_table_ignores_uncommitted_batches_and_reads_from_latest_snapshot(
    spark, tmp_path
):
    schema = "key int, value int"
    table = LiveTable(
        spark, str(tmp_path), schema, upsert_by_key("key"), snapshot_every=3
    )
    assert table.read().isEmpty()
    for batch_id in range(4):
        table.commit(create_df(spark, schema, [(batch_id % 2, batch_id)]), batch_id)
    create_df(spark, schema, [(0, 99)]).write.parquet(
        str(tmp_path / "epoch=1/batch_id=4/commit=unfinished")
    )

    assert to_sorted_tuples(table.read()) == [(0, 2), (1, 3)]
    assert to_sorted_tuples(table.read(before=2)) == [(0, 0), (1, 1)]
    partitions = {
        re.search(r"epoch=(\d+)/batch_id=(\d+)", path).groups()
        for path in table.read().inputFiles()
    }
    assert partitions == {("1", "2"), ("1", "3")}

    # Simulate a crash that left the latest-epoch pointer file empty.
    storage.write_text(spark, f"{tmp_path}/_LATEST_EPOCH", "", replace=True)
    assert to_sorted_tuples(table.read()) == [(0, 2), (1, 3)]


def test_live_table_listing_cost_is_constant_after_first_snapshot(
    spark, tmp_path, monkeypatch
):
    schema = "key int"
    listed_paths = []
    original_glob = storage.glob
    table = LiveTable(spark, str(tmp_path), schema, upsert_by_key("key"))

    def save_without_spark(rows, path):
        pq.write_to_dataset(create_arrow_table(schema, [(1,)]), path)

    def spy_glob(spark, pattern):
        listed_paths.extend(matches := original_glob(spark, pattern))
        return matches

    monkeypatch.setattr(storage, "save_table", save_without_spark)
    monkeypatch.setattr(storage, "glob", spy_glob)
    paths_per_read = []
    for batch_id in range(200):
        table.commit(None, batch_id)
        if batch_id % table.snapshot_every == 7:
            listed_paths.clear()
            assert table.read().count() == 1
            paths_per_read.append(len(listed_paths))
    assert paths_per_read == [8] + [9] * 6
    assert [path[-7:] for path in table.obsolete_folders()] == [
        f"epoch={epoch}" for epoch in range(5)
    ]
