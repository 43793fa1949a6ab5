"""Upload state persisted across runs, stored as append-only Parquet tables under one directory.

::

    sessions/   one record per open session
    closed/     records of finished or cleaned-up sessions
    journal/    file state changes, partitioned by session and step
    bulk/       the same three tables for bulk operations, in files shared by many sessions
    runs/       receipts, progress samples and the cancellation marker, per session and run
    logs/       one audit log per run

Step 0 of a journal registers the session's files, and the ledger is the latest entry for each file.
Nothing is rewritten, so the cost of saving progress is proportional to the progress made. Entries are
self-contained, so a crash during a step loses only the entries not yet written. Closing a session moves
only its record, and operations on open sessions never list the directories of closed ones.

Directories are far more expensive than rows, so bulk operations do not create one per session. A session's
journal is the union of its own directory and its rows in ``bulk/``. A session stored in ``bulk/`` is closed
by writing a tombstone with its ID.
"""

import fnmatch
import secrets
import uuid
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    current_timestamp,
    lit,
    sha1,
    substring,
)
from pyspark.sql.types import StructType

from lakehaul import storage
from lakehaul.operators.audit_events import LOG_SUFFIX
from lakehaul.operators.joins import join_lookup_table, spread
from lakehaul.operators.ledger import FILE_KEY_COLUMNS
from lakehaul.operators.manifest import resolve_options
from lakehaul.operators.ordering import top_n_per_group
from lakehaul.schemas import TRANSFER_RESULTS, UPLOAD_SESSIONS
from lakehaul.sources.requests import execute_requests, flat_map_requests
from lakehaul.sources.task_files import (
    exists,
    list_folder,
    move_folder,
    publish,
    resolve_task_path,
    touch,
)

SESSION_ID_DIGITS = 12

_JOURNAL_SCHEMA = (
    f"{TRANSFER_RESULTS}, root_idx int, modified_at timestamp, done boolean, step int"
)


def new_session_id() -> str:
    """Generate a random lowercase hex session ID."""
    return secrets.token_hex(SESSION_ID_DIGITS // 2)


class StateFolder:
    """State store rooted at ``path``. Concurrent runs on the same session are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.logs_dir = f"{self.path}/logs"

    def sessions(self, include_closed: bool = False) -> DataFrame:
        """Return the open sessions, or all sessions if ``include_closed`` is set."""
        per_session_df = self._read_records("sessions")
        bulk_df = self._read_bulk("sessions", UPLOAD_SESSIONS)
        if include_closed:
            return per_session_df.union(self._read_records("closed")).union(bulk_df)
        closed_df = self._read_bulk("closed", "session_id string, part string")
        return per_session_df.union(bulk_df.join(closed_df, "session_id", "left_anti"))

    def ledger(self, session_id: str | None = None) -> DataFrame:
        """Return the latest entry for each file in one session, or in all open sessions."""
        entries = (
            self.journals(self.sessions())
            if session_id is None
            else self.journal(session_id)
        )
        return top_n_per_group(
            entries, FILE_KEY_COLUMNS, ["step"], 1, "_rank", reverse=True
        ).drop("_rank")

    def journal(self, session_id: str | None = None) -> DataFrame:
        """Return all journal entries for one session, or for all sessions including closed ones."""
        bulk_df = self._read_bulk("journal", _JOURNAL_SCHEMA)
        if session_id is None:
            return storage.load_table(
                self.spark, f"{self.path}/journal", _JOURNAL_SCHEMA
            ).unionByName(bulk_df)
        entries = storage.load_table(
            self.spark, self._journal_dir(session_id), _JOURNAL_SCHEMA
        )
        per_session_df = entries.withColumn("session_id", lit(session_id))
        return per_session_df.unionByName(
            bulk_df.filter(col("session_id") == session_id)
        )

    def journals(self, sessions: DataFrame) -> DataFrame:
        """Return all journal entries for each ``session_id`` in ``sessions``."""
        ids = sessions.select("session_id")
        bulk_df = join_lookup_table(
            self._read_bulk("journal", _JOURNAL_SCHEMA),
            ids,
            ["session_id"],
            "left_semi",
        )
        if not (journal_dirs := self._find_journal_dirs(ids)):
            return bulk_df
        per_session_df = (
            self.spark.read.schema(_JOURNAL_SCHEMA)
            .option("basePath", f"{self.path}/journal")
            .parquet(*journal_dirs)
        )
        return per_session_df.unionByName(bulk_df)

    def results(self, session_id: str | None = None) -> DataFrame:
        """Return the journal entries that are transfer results, as input for ``operators.runs``."""
        return self.journal(session_id).filter("status IS NOT NULL")

    def open_session(
        self, files: DataFrame, bucket: str, prefix: str, chunk_bytes: int
    ) -> str:
        """Register ``files`` (one row per key) in a new session and return its ID."""
        session_id = new_session_id()
        self._write_step(f"{self._journal_dir(session_id)}/step=0", files)
        record = storage.create_single_row_df(
            self.spark,
            bucket_name=bucket,
            key_prefix=prefix,
            created_at=datetime.now(timezone.utc),
            chunk_bytes=chunk_bytes,
        )
        _conform_to_schema(record, UPLOAD_SESSIONS).drop("session_id").write.parquet(
            self._record_dir(session_id)
        )
        return session_id

    def open_sessions(self, sessions: DataFrame, files: DataFrame) -> None:
        """Open sessions in bulk. Session records are written last, so readers never see a partial session."""
        self.record_many(files, 0)
        _conform_to_schema(sessions, UPLOAD_SESSIONS).write.parquet(
            self._bulk_dir("sessions"), "append"
        )

    def open_job_sessions(self, jobs: DataFrame, files: DataFrame) -> None:
        """Open a session for each job in ``files``, a manifest with one row per job and key."""
        digest = sha1(concat_ws("/", lit(new_session_id()), "job_id"))
        files = storage.materialize(
            files.withColumn("session_id", substring(digest, 1, SESSION_ID_DIGITS))
        )
        sessions = resolve_options(jobs).join(
            files.select("job_id", "session_id").distinct(), "job_id"
        )
        self.open_sessions(
            sessions.withColumn("created_at", current_timestamp()), files
        )

    def close_session(self, session_id: str) -> None:
        """Mark a session as closed. Its journal is retained for later analysis."""
        if storage.exists(self.spark, record_dir := self._record_dir(session_id)):
            storage.rename(
                self.spark, record_dir, self._record_dir(session_id, "closed")
            )
        else:
            self.close_sessions(
                storage.create_single_row_df(self.spark, session_id=session_id)
            )

    def close_sessions(self, sessions: DataFrame) -> None:
        """Distributed version of :meth:`close_session`, applied to each ``session_id``."""
        ids = storage.materialize(_distinct_session_ids(sessions))
        bulk_df = self._read_bulk("sessions", UPLOAD_SESSIONS)
        # Write to a unique partition, because concurrent appends to one directory conflict on commit.
        partition_dir = f"{self._bulk_dir('closed')}/part={uuid.uuid4().hex}"
        ids.join(bulk_df, "session_id", "left_semi").write.parquet(partition_dir)
        execute_requests(
            ids.join(bulk_df, "session_id", "left_anti"),
            partial(_close_session, self._top),
        )

    def new_step(self, session_id: str) -> str:
        """Create and return the next step's directory. Parquet files written there become part of the journal."""
        journal_dir = self._journal_dir(session_id)
        step_dir = f"{journal_dir}/step={self._step_after(journal_dir, self._bulk_dir('journal'))}"
        storage.touch(self.spark, f"{step_dir}/_begun")
        return step_dir

    def record(self, session_id: str, files: DataFrame) -> DataFrame:
        """Append the new state of ``files`` as the session's next step and return the persisted entries."""
        return self._write_step(self.new_step(session_id), files).withColumn(
            "session_id", lit(session_id)
        )

    def record_many(self, files: DataFrame, step: int | Column) -> None:
        """Append entries for many sessions. ``step`` must be greater than each session's existing steps."""
        entries = _conform_to_schema(
            files.withColumn("step", lit(step)), _JOURNAL_SCHEMA
        ).fillna({"done": False})
        # Sorting lets reads that filter on one session skip the Parquet pages of other sessions.
        sorted_entries = entries.sortWithinPartitions("step", "session_id")
        sorted_entries.write.parquet(self._bulk_dir("journal"), "append", "step")

    def open_run(self, session_id: str, started_at: datetime) -> str:
        """Create a run and return its ID, based on the start time and advanced one second per collision."""
        while storage.exists(
            self.spark,
            self.log_dir(run_id := f"{started_at:%Y%m%d_%H%M%S}_{session_id}"),
        ):
            started_at += timedelta(seconds=1)
        for directory in (self.log_dir(run_id), self.samples_dir(run_id)):
            storage.touch(self.spark, f"{directory}/_begun")
        return run_id

    def settle_run(self, run_id: str) -> None:
        """Mark a run as finalized, meaning its results and audit log cover all the work it did."""
        storage.touch(self.spark, f"{self._run_dir(run_id)}/settled")

    def unsettled_runs(self, session_id: str) -> list[str]:
        """Return the IDs of a session's unfinalized runs, which are either still active or were interrupted."""
        run_dirs = storage.glob(self.spark, f"{self.path}/runs/{session_id}/*")
        return [
            run_dir.rpartition("/")[2]
            for run_dir in run_dirs
            if not storage.exists(self.spark, f"{run_dir}/settled")
        ]

    def settle_runs(self, runs: DataFrame) -> None:
        """Distributed version of :meth:`settle_run`, applied to each ``session_id`` and ``run_id``."""
        execute_requests(
            runs.select("session_id", "run_id"), partial(_mark_run_finalized, self._top)
        )

    def find_unsettled_runs(self, sessions: DataFrame) -> DataFrame:
        """Return the unfinalized runs of each ``session_id``, with their next journal step and log part."""
        schema = "session_id string, run_id string, next_step int, log_name string, next_part string"
        find_runs = partial(
            _find_unfinalized_runs,
            self._top,
            self._step_after(self._bulk_dir("journal")),
        )
        return flat_map_requests(_distinct_session_ids(sessions), find_runs, schema)

    def receipts_dir(self, run_id: str) -> str:
        """Return the directory of a run's receipts, one per single-part upload or chunk."""
        return f"{self._run_dir(run_id)}/receipts"

    def samples_dir(self, run_id: str) -> str:
        """Return the directory where a run's tasks write ``schemas.PROGRESS_SAMPLES`` while uploading."""
        return f"{self._run_dir(run_id)}/samples"

    def stop_file(self, run_id: str) -> str:
        """Return the path of a run's cancellation marker, resolved for use in tasks."""
        return resolve_task_path(self.spark, f"{self._run_dir(run_id)}/stop")

    def log_dir(self, run_id: str) -> str:
        """Return the path of a run's audit log, a directory of numbered parts."""
        return f"{self.logs_dir}/{run_id}{LOG_SUFFIX}"

    def log_lines(self, run_id: str, lines: DataFrame) -> None:
        """Append already sorted lines to a run's log."""
        lines.select("line_text").write.text(self._next_log_part(run_id))

    def log_line(self, run_id: str, text: str) -> None:
        """Append one line to a run's log without triggering a Spark job."""
        with publish(
            resolve_task_path(self.spark, self._next_log_part(run_id))
        ) as stream:
            stream.write(f"{text}\n".encode())

    @property
    def _top(self) -> str:
        return resolve_task_path(self.spark, self.path)

    def _next_log_part(self, run_id: str) -> str:
        parts = storage.glob(self.spark, f"{self.log_dir(run_id)}/[0-9]*")
        return f"{self.log_dir(run_id)}/{len(parts) + 1:06d}"

    def _run_dir(self, run_id: str) -> str:
        return f"{self.path}/runs/{run_id.split('_', 2)[2]}/{run_id}"

    def _journal_dir(self, session_id: str) -> str:
        return f"{self.path}/journal/session_id={session_id}"

    def _record_dir(self, session_id: str, table: str = "sessions") -> str:
        return f"{self.path}/{table}/session_id={session_id}"

    def _bulk_dir(self, table: str) -> str:
        return f"{self.path}/bulk/{table}"

    def _find_journal_dirs(self, sessions: DataFrame) -> list[str]:
        """Return the existing per-session journal directories, checking for them on the executors."""
        if not storage.exists(self.spark, f"{self.path}/journal"):
            return []
        found_ids = flat_map_requests(
            _distinct_session_ids(sessions),
            partial(_find_journal, self._top),
            "session_id string",
        )
        return [self._journal_dir(session_id) for (session_id,) in found_ids.collect()]

    def _step_after(self, *journal_dirs: str) -> int:
        step_dirs = [
            step_dir
            for journal_dir in journal_dirs
            for step_dir in storage.glob(self.spark, f"{journal_dir}/step=*")
        ]
        return (
            max(
                (int(step_dir.rpartition("=")[2]) for step_dir in step_dirs), default=-1
            )
            + 1
        )

    def _write_step(self, step: str, files: DataFrame) -> DataFrame:
        entries = (
            _conform_to_schema(files, _JOURNAL_SCHEMA)
            .drop("session_id", "step")
            .fillna({"done": False})
        )
        entries.write.parquet(step, "append")
        return self.spark.read.schema(entries.schema).parquet(step)

    def _read_bulk(self, table: str, schema: str) -> DataFrame:
        return storage.load_table(self.spark, self._bulk_dir(table), schema)

    def _read_records(self, table: str) -> DataFrame:
        if not storage.exists(self.spark, f"{self.path}/{table}"):
            return storage.create_empty_df(self.spark, UPLOAD_SESSIONS)
        # A concurrent upload may close its session between the file listing and the read.
        reader = self.spark.read.schema(UPLOAD_SESSIONS).option(
            "ignoreMissingFiles", True
        )
        return _conform_to_schema(
            reader.parquet(f"{self.path}/{table}"), UPLOAD_SESSIONS
        )


def _distinct_session_ids(sessions: DataFrame) -> DataFrame:
    return spread(sessions.select("session_id").distinct(), "session_id")


def _find_journal(top: str, session_id: str) -> dict:
    return {
        "found": (
            [(session_id,)] if exists(f"{top}/journal/session_id={session_id}") else []
        )
    }


def _find_unfinalized_runs(top: str, least_step: int, session_id: str) -> dict:
    runs_dir = f"{top}/runs/{session_id}"
    unfinalized_runs = []
    for run_id in _list_matching_names(runs_dir):
        if not exists(f"{runs_dir}/{run_id}/settled"):
            steps = _list_matching_names(
                f"{top}/journal/session_id={session_id}", "step=*"
            )
            next_step = max(
                [least_step, *[int(step.removeprefix("step=")) + 1 for step in steps]]
            )
            log_parts = _list_matching_names(
                f"{top}/logs/{run_id}{LOG_SUFFIX}", "[0-9]*"
            )
            unfinalized_runs.append(
                (
                    session_id,
                    run_id,
                    next_step,
                    run_id + LOG_SUFFIX,
                    f"{len(log_parts) + 1:06d}",
                )
            )
    return {"found": unfinalized_runs}


def _list_matching_names(directory: str, pattern: str = "[!.]*") -> list[str]:
    return fnmatch.filter(list_folder(directory), pattern) if exists(directory) else []


def _mark_run_finalized(top: str, session_id: str, run_id: str) -> None:
    touch(f"{top}/runs/{session_id}/{run_id}/settled")


def _close_session(top: str, session_id: str) -> None:
    move_folder(
        f"{top}/sessions/session_id={session_id}",
        f"{top}/closed/session_id={session_id}",
    )


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *[
            f"CAST({field.name if field.name in existing_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for field in StructType.fromDDL(schema)
        ]
    )
