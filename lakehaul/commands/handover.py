"""Import sessions from another host and resume multiple sessions in a single job."""

from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    startswith,
    struct,
    substr,
    unix_micros,
    when,
)

from lakehaul import storage
from lakehaul.defaults import CHUNK_SIZE_MB, CONCURRENCY, MIB, SOURCE_MISSING_MESSAGE
from lakehaul.functions.chunks import has_upload_id
from lakehaul.functions.paths import object_key
from lakehaul.operators import checkpoints
from lakehaul.operators.audit_lines import LINE_SORT_COLUMNS, build_audit_log_lines
from lakehaul.operators.joins import join_lookup_table
from lakehaul.operators.ledger import FILE_KEY_COLUMNS, incomplete_files, with_session
from lakehaul.operators.ordering import top_n_per_group
from lakehaul.operators.runs import run_summary
from lakehaul.schemas import TRANSFER_RESULTS
from lakehaul.sources.audit_logs import add_logs
from lakehaul.sources.checkpoints import read_checkpoints
from lakehaul.sources.tree import resolve_roots
from lakehaul.stores import Store
from lakehaul.stores.buckets import BucketRouter
from lakehaul.transfer.copier import abort_uploads, copy_files
from lakehaul.transfer.options import UploadOptions
from lakehaul.transfer.planning import select_files_to_process, scan_candidates
from lakehaul.transfer.run import to_journal_entries, get_client_info, recover_sessions
from lakehaul.transfer.state import StateFolder

_SOURCE_COLUMNS = ["root_idx", "local_path", "size_bytes", "modified_at"]


def adopt_checkpoints(
    spark: SparkSession,
    checkpoint_dir: str,
    state_dir: str,
    chunk_bytes: int = CHUNK_SIZE_MB * MIB,
) -> DataFrame:
    """Import sessions from a directory of JSON checkpoints without modifying it.

    If a session has several valid checkpoints, the most recently created is used, with ties broken
    by lowest file name. Checkpoints don't record a chunk size, so the caller must supply it. Sessions
    already in the state directory, open or closed, are skipped. Returns the imported sessions.
    """
    state = StateFolder(spark, state_dir)
    existing_ids = state.sessions(include_closed=True).select("session_id")
    entries = checkpoints.parse_checkpoint_entries(
        read_checkpoints(spark, checkpoint_dir)
    )
    entries = storage.materialize(
        join_lookup_table(entries, existing_ids, ["session_id"], "left_anti")
    )
    documents = entries.select(
        *checkpoints.SESSION_COLUMNS, (-unix_micros("created_at")).alias("age")
    )
    latest_docs = storage.materialize(
        top_n_per_group(documents.distinct(), ["session_id"], ["age", "file_name"], 1)
    )
    if invalid_row := latest_docs.filter(
        ~col("session_id").rlike(r"\A[\w.-]+\z")
    ).first():
        raise ValueError(
            f"{invalid_row.file_name} has a session id that cannot name a folder: {invalid_row.session_id!r}"
        )
    sessions = latest_docs.drop("file_name", "age", "position").withColumn(
        "chunk_bytes", lit(chunk_bytes)
    )
    files = join_lookup_table(
        entries.filter("object_key IS NOT NULL"),
        latest_docs,
        ["file_name"],
        "left_semi",
    )
    state.open_sessions(sessions, files)
    return sessions


def resume_sessions(
    spark: SparkSession,
    roots: Sequence[str],
    store_factory: Callable[[str], Store],
    state_dir: str,
    concurrency: int = CONCURRENCY,
) -> DataFrame:
    """Upload the incomplete files of all open sessions, routing each to its session's bucket.

    The roots are scanned once, recursively, and object keys are derived from each session's prefix.
    An object pending in several sessions is uploaded once. Each session with incomplete files gets a
    run with results and an audit log; files no longer under the roots are marked as failed. Sessions
    with no remaining files are closed. Progress is only persisted at the end, so use ``upload``
    instead for multi-terabyte sessions.

    Returns the results with the ``schemas.TRANSFER_RESULTS`` schema.
    """
    state = StateFolder(spark, state_dir)
    roots = resolve_roots(roots)
    sessions = storage.materialize(state.sessions())
    recover_sessions(state, sessions)
    ledger, observation = storage.observe(state.ledger(), last_step=F.max("step"))
    pending = with_session(
        incomplete_files(storage.materialize(ledger)), sessions, *sessions.columns[1:]
    )
    sources = select_files_to_process(scan_candidates(spark, roots, UploadOptions()))
    transfers = storage.materialize(_match_sources(pending, sources))

    results = _build_failed_results(transfers.filter("error_text IS NOT NULL"))
    valid_transfers = transfers.filter("error_text IS NULL")
    for (chunk_bytes,) in valid_transfers.select("chunk_bytes").distinct().collect():
        options = UploadOptions(chunk_bytes=chunk_bytes, concurrency=concurrency)
        batch_results = _send(
            valid_transfers.filter(col("chunk_bytes") == chunk_bytes),
            BucketRouter(store_factory),
            options,
        )
        results = results.unionByName(batch_results, allowMissingColumns=True)
    run_id = concat(lit(f"{datetime.now(timezone.utc):%Y%m%d_%H%M%S}_"), "session_id")
    results = storage.materialize(
        to_journal_entries(results.withColumn("run_id", run_id))
    )

    # Write audit logs before state, so a crash in between retries a file instead of losing its event.
    header = {
        **get_client_info(spark),
        "source_paths": roots,
        "concurrency": concurrency,
        "resume": True,
    }
    runs = join_lookup_table(
        run_summary(results), sessions, ["session_id"]
    ).withColumns(
        {name: lit(value) for name, value in {**header, "endpoint_label": None}.items()}
    )
    add_logs(
        storage.materialize(build_audit_log_lines(results, runs)),
        state.logs_dir,
        LINE_SORT_COLUMNS,
    )
    state.record_many(results, (observation.get["last_step"] or 0) + 1)
    incomplete_sessions = results.filter("NOT done").select("session_id").distinct()
    state.close_sessions(sessions.join(incomplete_sessions, "session_id", "left_anti"))
    return results.select(*storage.create_empty_df(spark, TRANSFER_RESULTS).columns)


def _match_sources(pending: DataFrame, sources: DataFrame) -> DataFrame:
    """Join ledger rows to their current source files, adding ``error_text`` and an ``is_stale`` upload flag."""
    normalized_prefix = object_key("key_prefix", lit(""))
    rel_path = when(
        startswith("object_key", normalized_prefix),
        substr("object_key", length(normalized_prefix) + 1),
    )
    current_sources = sources.select(
        col("object_key").alias("rel_path"),
        struct(*_SOURCE_COLUMNS, "error_text").alias("now"),
    )
    # Force a sort-merge join: Spark estimates the scan's size from its list of roots and would broadcast the full listing.
    joined = join_lookup_table(
        pending.withColumn("rel_path", rel_path),
        current_sources.hint("merge"),
        ["rel_path"],
        "left",
    )
    error = when(col("now").isNull(), SOURCE_MISSING_MESSAGE).otherwise(
        col("now.error_text")
    )
    is_stale = expr(
        "size_bytes <> now.size_bytes OR size_bytes = 0 OR modified_at <> now.modified_at"
    )
    return joined.select(
        *FILE_KEY_COLUMNS,
        *[
            when(error.isNull(), col("now")[name]).otherwise(col(name)).alias(name)
            for name in _SOURCE_COLUMNS
        ],
        BucketRouter.key().alias("target"),
        "chunk_bytes",
        when(has_upload_id(), col("upload_id")).alias("upload_id"),
        "chunks",
        is_stale.eqNullSafe(True).alias("is_stale"),
        error.alias("error_text"),
    )


def _build_failed_results(transfers: DataFrame) -> DataFrame:
    return transfers.selectExpr(
        *FILE_KEY_COLUMNS,
        *_SOURCE_COLUMNS,
        "upload_id",
        "chunks",
        "error_text",
        "'failed' AS status",
        "0L AS transferred_bytes",
        "0L AS resumed_bytes",
        "timestamp(NULL) AS started_at",
        "current_timestamp() AS ended_at",
    )


def _send(
    transfers: DataFrame, store: BucketRouter, options: UploadOptions
) -> DataFrame:
    """Upload each target object once, resuming at most one multipart upload and aborting the rest."""
    objects = transfers.groupBy("target", *_SOURCE_COLUMNS).agg(
        expr("min(if(is_stale, NULL, upload_id)) AS upload_id")
    )
    uploads = transfers.select("target", "upload_id").filter(has_upload_id())
    unused_uploads = uploads.subtract(
        objects.select(*uploads.columns)
    ).withColumnRenamed("target", "object_key")
    storage.materialize(abort_uploads(unused_uploads, store, options.concurrency))

    scratch_path = storage.new_scratch_path(transfers.sparkSession, "copies")
    copy_output = copy_files(
        objects.withColumnRenamed("target", "object_key"), store, scratch_path, options
    )
    results = copy_output.results.withColumnRenamed("object_key", "target").hint(
        "merge"
    )
    return join_lookup_table(
        transfers.select(*FILE_KEY_COLUMNS, "target"), results, ["target"]
    ).drop("target")
