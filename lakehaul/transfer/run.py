"""Execute one run of an upload session in waves (batches), persisting results and audit logs."""

import logging
import platform
import socket
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, xxhash64

from lakehaul import storage
from lakehaul.defaults import CANCELLED_MESSAGE, DEFAULT_ENDPOINT_LABEL
from lakehaul.functions.columns import coalesce_zero
from lakehaul.functions.times import MICROS_PER_SECOND
from lakehaul.operators import audit_lines
from lakehaul.operators.estimates import estimate_time
from lakehaul.operators.joins import join_lookup_table
from lakehaul.operators.runs import error_report, run_summary
from lakehaul.operators.throughput import peak_speed
from lakehaul.sources.audit_logs import append_to_logs, read_run_logs
from lakehaul.sources.task_files import exists, resolve_task_path, touch
from lakehaul.stores import Store
from lakehaul.transfer.copier import RECEIPTS, Copier
from lakehaul.transfer.options import UploadOptions
from lakehaul.transfer.probe import LinkMetrics
from lakehaul.transfer.reporting import FILE_COLUMNS, ProgressReporter, read_samples
from lakehaul.transfer.state import StateFolder
from lakehaul.transfer.waves import Workload, split_into_waves

logger = logging.getLogger(__name__)


class Run:
    """Handle to an active or finished upload run.

    ``totals`` counts ``total_files``, ``done_files``, ``failed_files``, ``skipped_files``,
    ``total_bytes`` and ``transferred_bytes``. The methods read the details from the persisted state.
    """

    def __init__(
        self, state: StateFolder, store: Store, session_id: str, options: UploadOptions
    ) -> None:
        self.state = state
        self.store = store
        self.session_id = session_id
        self.options = options
        self.started_at = datetime.now(timezone.utc)
        self.run_id = state.open_run(session_id, self.started_at)
        self.totals: Counter[str] = Counter()
        self._stop_file = state.stop_file(self.run_id)

    def __str__(self) -> str:
        template = (
            "{done_files} done, {failed_files} failed and {skipped_files} skipped"
            " of {total_files} files, {transferred_bytes} of {total_bytes} bytes"
        )
        return f"Run {self.run_id}: {template.format_map(self.totals)}"

    def cancel(self) -> None:
        """Request a graceful shutdown. Safe to call from any thread or a signal handler.

        In-flight requests finish, no new file or chunk is started, and the remaining files
        fail as cancelled. The run then exits normally, and its session can be resumed.
        """
        touch(self._stop_file)

    @property
    def is_cancelled(self) -> bool:
        """Whether this or another process has requested cancellation."""
        return exists(self._stop_file)

    def results(self) -> DataFrame:
        """Return exactly one result per file in the run."""
        return self.state.results(self.session_id).filter(col("run_id") == self.run_id)

    def receipts(self) -> DataFrame:
        """Return one receipt per single-part upload or chunk."""
        return storage.load_table(
            self.state.spark, self.state.receipts_dir(self.run_id), RECEIPTS
        )

    def samples(self) -> DataFrame:
        """Return the progress samples written so far, as input for ``operators.throughput``."""
        return read_samples(self.state.spark, self.state.samples_dir(self.run_id))

    def summary(self) -> DataFrame:
        """Return the run summary: file counts by status, bytes, duration, and average and peak speed."""
        peak_df = peak_speed(self.samples()).select("run_id", "peak_bytes_per_sec")
        return run_summary(self.results()).join(peak_df, "run_id", "left")

    def errors(self) -> DataFrame:
        """Return the first errors in completion order."""
        return error_report(self.results()).orderBy("position")

    def execute(
        self,
        plan: DataFrame,
        workload: Workload,
        *,
        roots: Sequence[str],
        resumed: bool = False,
        link: LinkMetrics | None = None,
        on_start: Callable[["Run"], None] | None = None,
        on_progress: Callable[["Run"], None] | None = None,
    ) -> None:
        """Execute a materialized transfer plan, and close the session if no file failed.

        ``on_start`` is called once all files are queued, and ``on_progress`` after each wave.
        """
        self.totals.update(total_files=workload.files, total_bytes=workload.total_bytes)
        self._log_start(roots, resumed, link)
        self._log_queue(plan)
        if on_start is not None:
            on_start(self)
        for wave_number, (wave, wave_workload) in enumerate(
            split_into_waves(plan, workload, self.options)
        ):
            results = self._record_results(self._send(wave, wave_workload, wave_number))
            self.state.log_lines(
                self.run_id, audit_lines.build_finished_lines(results, in_order=True)
            )
            logger.info("%s", self)
            if on_progress is not None:
                on_progress(self)
        self._log_line(
            audit_lines.build_session_end_lines(
                self._as_row(ended_at=datetime.now(timezone.utc))
            )
        )
        self.state.settle_run(self.run_id)
        if self.totals["failed_files"]:
            logger.warning(
                "%s. Session %s stays open: upload again with resume.",
                self,
                self.session_id,
            )
        else:
            self.state.close_session(self.session_id)

    def _send(self, wave: DataFrame, workload: Workload, wave_number: int) -> DataFrame:
        if workload.requests == 0 or self.is_cancelled:
            return _build_unsent_results(wave)
        spark = self.state.spark
        reporter = ProgressReporter(
            self.run_id,
            round(self.started_at.timestamp() * MICROS_PER_SECOND),
            resolve_task_path(spark, self.state.samples_dir(self.run_id)),
            stop_file=self._stop_file,
        )
        copier = Copier.sized_for(
            spark,
            self.store,
            self.options,
            reporter,
            workload.requests,
            workload.send_bytes,
        )
        persisted_uploads = None
        if workload.multipart_files:
            # Persist upload IDs before sending any chunk, so a crash cannot leave orphaned chunks.
            uploads = copier.open_uploads(wave.filter("action = 'multipart'"))
            persisted_uploads = self.state.record(self.session_id, uploads)
        copier = copier.recording_in(
            resolve_task_path(spark, self.state.new_step(self.session_id))
        )
        receipts = storage.save_table(
            copier.send(wave.filter("action = 'single'"), persisted_uploads),
            f"{self.state.receipts_dir(self.run_id)}/wave={wave_number}",
        )
        unsent_results = _build_unsent_results(
            wave.filter("action IN ('skip', 'fail')")
        )
        return copier.finish(receipts).unionByName(
            unsent_results, allowMissingColumns=True
        )

    def _record_results(self, results: DataFrame) -> DataFrame:
        status = col("status")
        entries, observation = storage.observe(
            to_journal_entries(results.withColumn("run_id", lit(self.run_id))),
            done_files=count_if(status == "done"),
            failed_files=count_if(status == "failed"),
            skipped_files=count_if(status == "skipped"),
            transferred_bytes=coalesce_zero(F.sum("transferred_bytes")),
        )
        persisted_entries = self.state.record(self.session_id, entries)
        self.totals.update(observation.get)
        return persisted_entries

    def _log_start(
        self, roots: Sequence[str], resumed: bool, link: LinkMetrics | None
    ) -> None:
        header = self._as_row(
            **get_client_info(self.state.spark),
            bucket_name=self.store.bucket,
            endpoint_label=self.store.endpoint or DEFAULT_ENDPOINT_LABEL,
            key_prefix=self.options.prefix,
            source_paths=list(roots),
            concurrency=self.options.concurrency,
            chunk_bytes=self.options.chunk_bytes,
            resume=resumed,
            **(link._asdict() if link else {}),
        )
        self._log_line(audit_lines.build_session_start_lines(header))
        if link:
            self._log_line(audit_lines.build_benchmark_lines(estimate_time(header)))

    def _log_queue(self, plan: DataFrame) -> None:
        id_columns = {"run_id": lit(self.run_id), "session_id": lit(self.session_id)}
        queued_entries = to_journal_entries(
            _build_unsent_results(plan).withColumns(id_columns)
        )
        self.state.log_lines(
            self.run_id, audit_lines.build_queued_lines(queued_entries, in_order=True)
        )

    def _log_line(self, line_df: DataFrame) -> None:
        self.state.log_line(self.run_id, line_df.first()["line_text"])

    def _as_row(self, **columns: object) -> DataFrame:
        return storage.create_single_row_df(
            self.state.spark,
            run_id=self.run_id,
            session_id=self.session_id,
            started_at=self.started_at,
            **self.totals,
            **columns,
        )


def get_client_info(spark: SparkSession) -> dict[str, str]:
    """Return the ``user``, ``hostname`` and ``platform`` for the first line of an audit log."""
    user = spark.sparkContext.sparkUser()
    return {
        "user": user,
        "hostname": socket.gethostname(),
        "platform": platform.platform(),
    }


def to_journal_entries(results: DataFrame) -> DataFrame:
    """Add ``result_id`` and the ledger's ``done`` flag to transfer results."""
    return results.withColumns(
        {
            "result_id": xxhash64("run_id", "object_key"),
            "done": col("status") != "failed",
        }
    )


def recover_interrupted_runs(state: StateFolder, session_id: str) -> None:
    """Backfill missing results and log lines for files that a session's interrupted runs finished.

    No ``session_end`` line is written, so the log still shows that the run was interrupted.
    """
    if state.unsettled_runs(session_id):
        # Other sessions may be writing concurrently, so write only to this session's journal directory.
        session_df = storage.create_single_row_df(state.spark, session_id=session_id)
        _recover_runs(state, session_df, partial(state.record, session_id))


def recover_sessions(state: StateFolder, sessions: DataFrame) -> None:
    """Bulk version of :func:`recover_interrupted_runs`, for open sessions where a run has finished a file.

    All runs are recovered in one batch, so the number of Spark jobs does not grow with the number of runs.
    """
    started_sessions = (
        state.ledger().filter("run_id IS NOT NULL").select("session_id").distinct()
    )
    started_sessions = storage.materialize(
        started_sessions.join(sessions, "session_id", "left_semi")
    )
    if not started_sessions.isEmpty():
        _recover_runs(
            state, started_sessions, partial(state.record_many, step=col("next_step"))
        )


def _recover_runs(
    state: StateFolder,
    sessions: DataFrame,
    write_entries: Callable[[DataFrame], object],
) -> None:
    runs = state.find_unsettled_runs(sessions)
    if runs.isEmpty():
        return
    join_keys = ["log_name", "object_key"]
    entries = storage.materialize(
        join_lookup_table(state.journals(runs), runs, ["session_id", "run_id"])
    )
    results = entries.filter("status IS NOT NULL")
    missing_results = entries.join(
        results.select(*join_keys), join_keys, "left_anti"
    ).dropDuplicates(join_keys)
    result_columns = {
        "status": lit("done"),
        "transferred_bytes": col("size_bytes"),
        "resumed_bytes": lit(0),
    }
    recovered_results = storage.materialize(
        to_journal_entries(missing_results.withColumns(result_columns))
    )
    write_entries(recovered_results)

    events = read_run_logs(runs, state.logs_dir, ["s3_key"])
    logged_keys = events.filter("event IN ('file_done', 'file_error')").selectExpr(
        "log_name", "s3_key object_key"
    )
    unlogged_results = results.unionByName(recovered_results).join(
        logged_keys, join_keys, "left_anti"
    )
    lines = storage.materialize(audit_lines.build_finished_lines(unlogged_results))
    append_to_logs(lines, runs, state.logs_dir, audit_lines.LINE_SORT_COLUMNS)
    state.settle_runs(runs)


def _build_unsent_results(plan: DataFrame) -> DataFrame:
    """Build results for files that are not sent because they are skipped, unreadable or cancelled."""
    return plan.selectExpr(
        *FILE_COLUMNS,
        "if(action = 'skip', 'skipped', 'failed') AS status",
        "if(action = 'skip', NULL, upload_id) AS upload_id",
        f"if(action = 'skip', NULL, coalesce(error_text, '{CANCELLED_MESSAGE}')) AS error_text",
        "0L AS transferred_bytes",
        "0L AS resumed_bytes",
        "timestamp(NULL) AS started_at",
        "current_timestamp() AS ended_at",
    )
