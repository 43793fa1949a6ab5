"""Session and ledger operators for tracking progress, merging results and planning resumes.

The ledger has one row per ``session_id`` and ``object_key``; see ``schemas.SESSION_FILES``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from lakehaul.functions.chunks import chunks_or_empty, chunk_list_bytes, has_upload_id
from lakehaul.functions.columns import coalesce_zero, percent
from lakehaul.operators.graphs import connected_components
from lakehaul.operators.joins import join_lookup_table
from lakehaul.operators.manifest import resolve_options
from lakehaul.operators.ordering import with_row_number
from lakehaul.schemas import SESSION_FILES
from lakehaul.storage import materialize

FILE_KEY_COLUMNS = ["session_id", "object_key"]

# Records the latest result merged into each row, so late-arriving results cannot overwrite it.
MERGED_LEDGER_SCHEMA = f"{SESSION_FILES}, updated_at timestamp, last_result_id bigint"


def with_session(
    rows: DataFrame, sessions: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add ``columns`` from each row's session. An inner join drops rows with no matching session."""
    return join_lookup_table(
        rows, sessions.select("session_id", *columns), ["session_id"], how
    )


def join_session_jobs(
    sessions: DataFrame, jobs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the resolved options of each session's job. The session's own values take precedence."""
    options = resolve_options(jobs).drop("bucket_name", "key_prefix", "chunk_bytes")
    return join_lookup_table(sessions, options, ["job_id"], how)


def incomplete_files(ledger: DataFrame, open_only: bool = False) -> DataFrame:
    """Return rows that are not done; with ``open_only``, only those with an open multipart upload."""
    pending = ledger.filter("NOT done")
    return pending.filter(has_upload_id()) if open_only else pending


def compute_remaining_work(ledger: DataFrame) -> DataFrame:
    """Return the :func:`incomplete_files` with the number of bytes each has left to upload."""
    uploaded_bytes = when(has_upload_id(), chunk_list_bytes("chunks")).otherwise(0)
    return incomplete_files(ledger).select(
        *FILE_KEY_COLUMNS,
        "local_path",
        "size_bytes",
        has_upload_id().alias("is_open"),
        greatest(col("size_bytes") - uploaded_bytes, lit(0)).alias("remaining_bytes"),
    )


def aggregate_progress(ledger: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate file and byte progress per group. A null ``object_key`` represents an empty session.

    ``percent_done`` is based on file counts. ``completed_bytes`` includes the chunks of partially
    uploaded files.
    """
    is_done = col("done")
    completed_bytes = when(is_done, col("size_bytes")).otherwise(
        chunk_list_bytes("chunks")
    )
    return ledger.groupBy(*group_cols).agg(
        count("object_key").alias("total_files"),
        count_if(is_done).alias("done_files"),
        count_if(~is_done & has_upload_id()).alias("open_files"),
        coalesce_zero(percent(count_if(is_done), count("object_key"))).alias(
            "percent_done"
        ),
        coalesce_zero(F.sum("size_bytes")).alias("total_bytes"),
        F.sum(completed_bytes).alias("completed_bytes"),
    )


def with_session_progress(sessions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the :func:`aggregate_progress` totals to each session, with zeros if it has no files."""
    totals = aggregate_progress(ledger, "session_id")
    return sessions.join(totals, "session_id", "left").fillna(0, totals.columns)


def latest_session(
    sessions: DataFrame, bucket: str | None = None, prefix: str | None = None
) -> DataFrame:
    """Return the latest session, optionally for one destination. The smallest id breaks ties."""
    if bucket is not None:
        sessions = sessions.filter(col("bucket_name") == bucket)
    if prefix is not None:
        sessions = sessions.filter(col("key_prefix") == prefix)
    return sessions.orderBy(desc("created_at"), "session_id").limit(1)


def get_latest_session_per_destination(
    sessions: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the latest session (the one to resume) and its backlog for each bucket and prefix."""
    newest_first = struct(-unix_micros("created_at"), "session_id")
    latest_sessions = sessions.groupBy("bucket_name", "key_prefix").agg(
        min_by("session_id", newest_first).alias("session_id"),
        F.max("created_at").alias("created_at"),
        count("*").alias("open_sessions"),
    )
    backlog = (
        incomplete_files(ledger)
        .groupBy("session_id")
        .agg(
            count("*").alias("pending_files"),
            F.sum("size_bytes").alias("pending_bytes"),
        )
    )
    global_latest_id = latest_session(sessions).select("session_id").scalar()
    return (
        latest_sessions.join(backlog, "session_id", "left")
        .fillna(0)
        .select(*latest_sessions.columns, "pending_files", "pending_bytes")
        .withColumn("is_latest", col("session_id") == global_latest_id)
    )


def build_resume_manifest(
    pending: DataFrame, rescanned: DataFrame, *join_keys: str
) -> DataFrame:
    """Join incomplete ledger rows to a new scan and add ``state``: gone, changed or unchanged.

    ``rescanned`` must be unique on ``join_keys`` and ``object_key``. Files that the session never
    registered are excluded. ``local_path`` and ``size_bytes`` come from the new scan, and
    ``ledger_bytes`` is the previously recorded size.
    """
    registered = pending.drop("local_path").withColumnRenamed(
        "size_bytes", "ledger_bytes"
    )
    state = (
        when(col("local_path").isNull(), "gone")
        .when(col("size_bytes") != col("ledger_bytes"), "changed")
        .otherwise("unchanged")
    )
    return join_lookup_table(
        registered, rescanned, [*join_keys, "object_key"], "left"
    ).withColumn("state", state)


def get_ledger_updates(results: DataFrame) -> DataFrame:
    """Return ledger updates for completed transfers and for failures that left an upload open."""
    is_done = col("status") == "done"
    return results.filter(
        is_done | ((col("status") == "failed") & has_upload_id())
    ).select(
        *FILE_KEY_COLUMNS,
        "upload_id",
        chunks_or_empty("chunks").alias("chunks"),
        is_done.alias("done"),
        col("ended_at").alias("updated_at"),
        col("result_id").alias("last_result_id"),
    )


def fold_ledger(rows: DataFrame) -> DataFrame:
    """Reduce a union of ledger rows and :func:`get_ledger_updates` to one row per registered file.

    The latest update overwrites ``upload_id`` and ``chunks``, even with null or empty values, and
    ``done`` never reverts to false. Updates for unregistered files have no path and are dropped.
    """
    version_cols = ["updated_at", "last_result_id"]
    merged = rows.groupBy(*FILE_KEY_COLUMNS).agg(
        F.max("local_path").alias("local_path"),
        F.max("size_bytes").alias("size_bytes"),
        bool_or("done").alias("done"),
        max_by(
            struct("upload_id", "chunks", *version_cols), struct(*version_cols)
        ).alias("latest"),
    )
    return merged.filter("local_path IS NOT NULL").select(
        *FILE_KEY_COLUMNS,
        "local_path",
        "size_bytes",
        "latest.upload_id",
        "latest.chunks",
        "done",
        "latest.updated_at",
        "latest.last_result_id",
    )


def merge_ledger(ledger: DataFrame, results: DataFrame) -> DataFrame:
    """Merge transfer results into the ledger. Idempotent and order-independent; never inserts rows."""
    return fold_ledger(
        ledger.unionByName(get_ledger_updates(results), allowMissingColumns=True)
    )


def balanced_batches(ledger: DataFrame, num_batches: int) -> DataFrame:
    """Assign incomplete files to ``num_batches`` batches of nearly equal bytes and file counts.

    Files are assigned largest first in snake (alternating round-robin) order, so no batch exceeds
    the mean batch size by more than the largest file. The assignment is deterministic.
    """
    files = incomplete_files(ledger).select(*FILE_KEY_COLUMNS, "size_bytes")
    cycle_index = (col("position") - 1) % (2 * num_batches)
    assigned = materialize(
        with_row_number(
            files, [], ["size_bytes", *FILE_KEY_COLUMNS], reverse=True
        ).select(
            *files.columns,
            least(cycle_index, 2 * num_batches - 1 - cycle_index)
            .cast("int")
            .alias("batch_no"),
        )
    )
    batch_sizes = assigned.groupBy("batch_no").agg(
        F.sum("size_bytes").alias("batch_bytes")
    )
    return join_lookup_table(
        assigned, batch_sizes.limit(num_batches), ["batch_no"]
    ).select(*assigned.columns, "batch_bytes")


def find_conflict_groups(sessions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Group sessions whose pending writes conflict on an object, directly or transitively.

    Each session writing an object is linked only to the smallest session id writing it. This gives
    the same connected components as linking all pairs, with just one edge per pending write.
    """
    object_key_cols = ["bucket_name", "object_key"]
    pending_writes = with_session(
        incomplete_files(ledger).select(*FILE_KEY_COLUMNS), sessions, "bucket_name"
    )
    conflicting_keys = (
        pending_writes.groupBy(*object_key_cols)
        .agg(F.min("session_id").alias("other"), count("*").alias("claimants"))
        .filter("claimants > 1")
    )
    edges = materialize(
        join_lookup_table(pending_writes, conflicting_keys, object_key_cols)
        .groupBy(col("session_id").alias("node"), "other")
        .agg(count("*").alias("keys"))
    )
    members = (
        sessions.select(col("session_id").alias("node"))
        .join(connected_components(edges), "node", "left")
        .join(edges.groupBy("node").agg(F.sum("keys").alias("keys")), "node", "left")
        .withColumn("group_id", coalesce("component", "node"))
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_lookup_table(members, group_sizes, ["group_id"]).select(
        col("node").alias("session_id"),
        "group_id",
        "group_size",
        coalesce_zero("keys").alias("contested_keys"),
    )
