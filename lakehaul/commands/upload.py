"""Resumable, audit-logged upload of mounted files and directories to a store."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lakehaul.operators.ledger import incomplete_files, latest_session
from lakehaul.sources.task_files import touch
from lakehaul.sources.tree import resolve_roots
from lakehaul.stores import Store
from lakehaul.transfer.dry_run import DryRun, describe_upload
from lakehaul.transfer.options import UploadOptions
from lakehaul.transfer.planning import (
    prepare_first_attempt,
    prepare_resume_attempt,
    build_recovered_folder_entries,
    select_files_to_process,
    plan_run,
    scan_candidates,
)
from lakehaul.transfer.probe import compute_link_metrics
from lakehaul.transfer.run import Run, recover_interrupted_runs
from lakehaul.transfer.state import StateFolder


def upload(
    spark: SparkSession,
    roots: Sequence[str],
    store: Store,
    state_dir: str,
    options: UploadOptions = UploadOptions(),
    *,
    resume: bool = False,
    dry_run: bool = False,
    probes: DataFrame | None = None,
    inventory: DataFrame | None = None,
    on_start: Callable[[Run], None] | None = None,
    on_progress: Callable[[Run], None] | None = None,
) -> Run | DryRun | None:
    """Scan ``roots`` and upload the matching files. On a key collision, the last root takes precedence.

    Each file ends up done, failed or skipped, and a failure does not affect other files. Unreadable
    files and directories are marked as failed, as are incomplete files that are missing on resume.
    The session is closed if nothing failed; it stays open after a failure or if the job is killed.

    Args:
        roots: Files or directories, mounted at the same path on all executors.
        store: The destination store.
        state_dir: A shared directory for sessions, results and audit logs.
        resume: Resume the latest open session for this bucket and prefix, if any. Only its
            incomplete keys are uploaded, using their current content, and stored chunks are reused.
        dry_run: Report the plan without writing any objects, sessions or logs.
        probes: Network probe results, recorded or from ``probe_link``, used to estimate duration.
        inventory: A table of existing objects, so ``skip_existing`` need not list the bucket.
        on_start: Called with the run once its files are queued, for monitoring or later cancellation.
        on_progress: Called with the run each time results are logged.

    Returns:
        The finished run, the dry run, or None if there was nothing to upload.

    Raises:
        FileNotFoundError: If a root is missing.
        StoreError: If the destination is unreachable. Nothing is written in either case.
    """
    roots = resolve_roots(roots)
    if not dry_run:
        store.check()
    link_metrics = (
        compute_link_metrics(probes, store.endpoint) if probes is not None else None
    )
    candidates = scan_candidates(spark, roots, options)
    if dry_run:
        return describe_upload(candidates, options, link_metrics)

    state = StateFolder(spark, state_dir)
    files = select_files_to_process(candidates)
    session = (
        latest_session(state.sessions(), store.bucket, options.prefix).first()
        if resume
        else None
    )
    if session is None:
        plan, workload = plan_run(
            prepare_first_attempt(files), store, options, inventory
        )
        if workload.files == 0:
            return None
        session_id = state.open_session(
            plan, store.bucket, options.prefix, options.chunk_bytes
        )
    else:
        session_id = session.session_id
        options = replace(options, chunk_bytes=session.chunk_bytes)
        pending = _get_pending_files(state, session_id, candidates)
        plan, workload = plan_run(
            prepare_resume_attempt(files, pending), store, options, inventory
        )
        if workload.files == 0:
            state.close_session(session_id)
            return None

    run = Run(state, store, session_id, options)
    callbacks = {"on_start": on_start, "on_progress": on_progress}
    run.execute(
        plan,
        workload,
        roots=roots,
        resumed=session is not None,
        link=link_metrics,
        **callbacks,
    )
    return run


def upload_until_done(
    spark: SparkSession,
    roots: Sequence[str],
    store: Store,
    state_dir: str,
    options: UploadOptions = UploadOptions(),
    *,
    resume: bool = False,
    on_start: Callable[[Run], None] | None = None,
    on_run: Callable[[Run], None] | None = None,
) -> list[Run]:
    """Upload, then resume until a run has no failures, completes no files or is cancelled.

    ``on_run`` is called after each run and can be used to report progress or back off.
    """
    runs: list[Run] = []
    upload_args = (spark, roots, store, state_dir, options)
    while run := upload(*upload_args, resume=resume or bool(runs), on_start=on_start):
        runs.append(run)
        if on_run is not None:
            on_run(run)
        if (
            not run.totals["failed_files"]
            or not run.totals["done_files"]
            or run.is_cancelled
        ):
            break
    return runs


def cancel(spark: SparkSession, state_dir: str, session_id: str) -> list[str]:
    """Signal a session's runs to stop, like ``Run.cancel`` but from any process. Returns their ids."""
    state = StateFolder(spark, state_dir)
    run_ids = state.unsettled_runs(session_id)
    for run_id in run_ids:
        touch(state.stop_file(run_id))
    return run_ids


def _get_pending_files(
    state: StateFolder, session_id: str, candidates: DataFrame
) -> DataFrame:
    ledger = state.ledger(session_id)
    # Recover after reading the ledger, so recovery sees everything in it even if old tasks are still writing.
    recover_interrupted_runs(state, session_id)
    if (new_entries := build_recovered_folder_entries(candidates, ledger)) is not None:
        state.record(session_id, new_entries)
        ledger = state.ledger(session_id)
    return incomplete_files(ledger)
