"""Show and clean up upload sessions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from lakehaul.functions.formatting import format_timestamp
from lakehaul.operators import checkpoints
from lakehaul.operators.chunks import mark_aborted_uploads
from lakehaul.operators.joins import join_lookup_table
from lakehaul.operators.ledger import incomplete_files, with_session_progress
from lakehaul.sources.checkpoints import read_checkpoints
from lakehaul.storage import materialize, save_table
from lakehaul.stores import Store
from lakehaul.transfer.copier import abort_uploads
from lakehaul.transfer.run import recover_sessions
from lakehaul.transfer.state import StateFolder


class CleanupResult(NamedTuple):
    """Per-session cleanup report, with the remaining checkpoint documents and open uploads."""

    report: DataFrame
    documents: DataFrame
    uploads: DataFrame


def status(
    spark: SparkSession, folder: str, *, json_checkpoints: bool = False
) -> DataFrame:
    """Return the progress of each open session without modifying any state.

    ``folder`` is the upload state directory or, with ``json_checkpoints``, a directory of checkpoint
    documents. Corrupt documents are skipped.
    """
    if json_checkpoints:
        entries = checkpoints.parse_checkpoint_entries(read_checkpoints(spark, folder))
        return checkpoints.summarize_checkpoints(entries)
    state = StateFolder(spark, folder)
    created = format_timestamp("created_at", "minute").alias("created")
    sessions = state.sessions().select(
        "session_id", "bucket_name", "key_prefix", created
    )
    return with_session_progress(sessions, state.ledger())


def cleanup_sessions(
    spark: SparkSession,
    state_dir: str,
    store: Store,
    session_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Abort open uploads and close the given sessions, or all sessions in the store's bucket.

    Returns ``open_files``, ``aborted`` and ``failed_aborts`` per session. A failed abort does not
    block the others, but its session stays open because it holds the only record of that upload.
    """
    state = StateFolder(spark, state_dir)
    sessions = (
        state.sessions().filter(col("bucket_name") == store.bucket).select("session_id")
    )
    if session_ids is not None:
        sessions = sessions.filter(col("session_id").isin(*session_ids))
    recover_sessions(state, sessions)
    open_files = join_lookup_table(
        incomplete_files(state.ledger(), open_only=True), sessions, ["session_id"]
    )
    abort_counts = (
        abort_uploads(open_files.select("session_id", "object_key", "upload_id"), store)
        .groupBy("session_id")
        .agg(
            count("*").alias("open_files"),
            count_if("aborted").alias("aborted"),
            count("error_text").alias("failed_aborts"),
        )
    )
    report = materialize(sessions.join(abort_counts, "session_id", "left").fillna(0))
    state.close_sessions(report.filter("failed_aborts = 0"))
    return report


def cleanup_checkpoints(
    documents: DataFrame, uploads: DataFrame, out_dir: str
) -> CleanupResult:
    """Clean up the checkpoint document and open upload tables, and write the remaining rows of both.

    Every valid document is removed, along with the uploads referenced by its incomplete entries.
    Corrupt documents and unrelated uploads are kept. An upload referenced by several documents is
    attributed to the one with the lowest file name.
    """
    entries = materialize(
        checkpoints.parse_checkpoint_entries(documents).select(
            *checkpoints.CLAIM_COLUMNS
        )
    )
    marked_uploads = mark_aborted_uploads(
        uploads, checkpoints.get_claimed_uploads(entries), "file_name"
    )
    remaining_documents = documents.join(
        entries.select("file_name").distinct(), "file_name", "left_anti"
    )
    remaining_uploads = marked_uploads.filter("aborted_by IS NULL").select(
        *uploads.columns
    )
    return CleanupResult(
        checkpoints.build_cleanup_report(entries, marked_uploads),
        save_table(remaining_documents, f"{out_dir}/checkpoint_files.parquet"),
        save_table(remaining_uploads, f"{out_dir}/open_uploads.parquet"),
    )
