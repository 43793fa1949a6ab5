"""Data quality checks, reconciliations and usage reports computed from raw audit log lines.

Timestamps have one-second precision and are not monotonic, so events are ordered by log name and
line number. A log's header is its first ``session_start`` event.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    btrim,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from lakehaul.functions.columns import ColumnOrName, sum_if
from lakehaul.functions.formatting import format_timestamp
from lakehaul.functions.times import parse_timestamp
from lakehaul.operators.audit_events import (
    EVENT_TYPES,
    parse_distinct_events,
    parse_events,
    parse_lines,
)
from lakehaul.operators.audit_views import MISSING_PLACEHOLDER
from lakehaul.operators.inventory import OBJECT_KEY_COLUMNS, deduplicate_objects
from lakehaul.operators.joins import join_lookup_table
from lakehaul.operators.statistics import approx_percentiles
from lakehaul.storage import materialize

_OUTCOME_EVENT_TYPES = ("file_done", "file_error", "file_skipped")


def extract_log_headers(lines: DataFrame, *fields: str) -> DataFrame:
    """Return the given header ``fields`` for each log that has a header."""
    start_events = parse_events(lines, fields, ["session_start"])
    headers = start_events.groupBy("log_name").agg(
        min_by(struct(*fields), "line_no").alias("header")
    )
    return headers.select("log_name", "header.*")


def check_log_health(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return data quality counts per log, and the malformed lines (neither blank nor an event)."""
    is_event = col("is_event")
    is_blank = btrim("line_text", lit(" \t")) == ""
    is_known_type = coalesce(col("event").isin(*EVENT_TYPES), lit(False))
    quality_flags = {
        "blank_lines": is_blank,
        "event_lines": is_event,
        "bad_lines": ~is_event & ~is_blank,
        "unknown_events": is_event & ~is_known_type,
        "bad_timestamps": is_event & parse_timestamp("timestamp").isNull(),
    }
    per_line = (
        parse_lines(lines, ["event", "timestamp"])
        .withColumns(quality_flags)
        .groupBy(
            "log_name",
            "line_no",
            expr("if(bad_lines, line_text, NULL) AS text"),
            *quality_flags,
        )
        .agg((count("*") - 1).alias("repeated_rows"))
    )
    # Compute both outputs in one pass: aggregate valid lines per log, keep a row per malformed line.
    partial_counts = materialize(
        per_line.groupBy(
            "log_name", expr("if(bad_lines, line_no, NULL) AS line_no"), "text"
        ).agg(
            count("*").alias("line_count"),
            F.sum("repeated_rows").alias("repeated_rows"),
            *[count_if(name).alias(name) for name in quality_flags],
        )
    )
    totals = [
        F.sum(name).alias(name)
        for name in ("line_count", "repeated_rows", *quality_flags)
    ]
    bad_lines = partial_counts.filter("bad_lines > 0").selectExpr(
        "log_name", "line_no", "text AS line_text"
    )
    return partial_counts.groupBy("log_name").agg(*totals), bad_lines


def reconcile_runs(lines: DataFrame) -> DataFrame:
    """Reconcile each log's declared totals with its file event counts.

    The ``verdict`` is ``unfinished`` if there is no ``session_end``, ``consistent`` if the last
    ``session_end`` matches the event counts, and ``mismatch`` otherwise.
    """
    declared_fields = ["completed_files", "failed_files", "skipped_files"]
    logs = (
        parse_distinct_events(lines, ["size", "total_files", *declared_fields])
        .groupBy("log_name")
        .agg(
            *_outcome_aggregates("done_events", "error_events", "skipped_events"),
            min_by("total_files", _event_line_number("session_start")).alias(
                "planned_files"
            ),
            max_by(array(*declared_fields), _event_line_number("session_end")).alias(
                "declared"
            ),
        )
    )
    event_counts = array("done_events", "error_events", "skipped_events")
    verdict = (
        when(col("declared").isNull(), "unfinished")
        .when(col("declared") == event_counts, "consistent")
        .otherwise("mismatch")
    )
    unaccounted_files = expr(
        "planned_files - done_events - error_events - skipped_events"
    )
    return logs.withColumns(
        {"unaccounted_files": unaccounted_files, "verdict": verdict}
    ).drop("declared")


def file_attempt_history(lines: DataFrame) -> DataFrame:
    """Summarize each file's attempts, failures and final outcome across the runs of its session."""
    is_error = col("event") == "file_error"
    event_order = struct("log_name", "line_no")
    return (
        parse_distinct_events(
            lines, ["session_id", "s3_key", "error"], _OUTCOME_EVENT_TYPES
        )
        .filter("session_id IS NOT NULL AND s3_key IS NOT NULL")
        .groupBy("session_id", "s3_key")
        .agg(
            count("*").alias("attempts"),
            count_if(is_error).alias("failures"),
            count_distinct("log_name").alias("runs"),
            max_by("event", event_order).alias("last_event"),
            F.max("log_name").alias("last_log"),
            max_by("error", when(is_error, event_order)).alias("last_error"),
        )
        .withColumn("recovered", expr("failures > 0 AND last_event = 'file_done'"))
    )


def user_activity(lines: DataFrame) -> DataFrame:
    """Aggregate upload activity by the user, host, bucket and day in each log's header."""
    header_fields = ["user", "hostname", "bucket", "timestamp", "resume"]
    count_columns = ["done_files", "failed_files", "skipped_files"]
    logs = (
        parse_distinct_events(
            lines, ["size", *header_fields], ["session_start", *_OUTCOME_EVENT_TYPES]
        )
        .groupBy("log_name")
        .agg(
            min_by(struct(*header_fields), _event_line_number("session_start")).alias(
                "header"
            ),
            *_outcome_aggregates(*count_columns),
        )
    )
    return (
        logs.filter("header IS NOT NULL")
        .groupBy(
            _fill_missing("header.user").alias("user_name"),
            _fill_missing("header.hostname").alias("hostname"),
            _fill_missing("header.bucket").alias("bucket_name"),
            _fill_missing(
                format_timestamp(parse_timestamp("header.timestamp"), "day")
            ).alias("run_day"),
        )
        .agg(
            count("*").alias("runs"),
            count_if("header.resume").alias("resumed_runs"),
            *[F.sum(name).alias(name) for name in (*count_columns, "done_bytes")],
        )
    )


def verify_logged_uploads(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Verify the latest logged upload of each key against the object store, and report its user.

    The ``verdict`` is ``missing``, ``unverified`` (no size was logged), ``size_differs`` or ``ok``.
    """
    headers = extract_log_headers(lines, "bucket", "user").filter("bucket IS NOT NULL")
    uploads = parse_events(lines, ["s3_key", "size"], ["file_done"]).filter(
        "s3_key IS NOT NULL"
    )
    latest_uploads = (
        join_lookup_table(uploads, headers, ["log_name"])
        .groupBy(col("bucket").alias("bucket_name"), col("s3_key").alias("object_key"))
        .agg(F.max(struct("log_name", "line_no", "user", "size")).alias("last"))
        .selectExpr(
            *OBJECT_KEY_COLUMNS,
            "last.log_name",
            "last.user AS user_name",
            "last.size AS logged_bytes",
        )
    )
    stored_objects = deduplicate_objects(objects).drop("stored_at")
    verdict = (
        when(col("stored_bytes").isNull(), "missing")
        .when(col("logged_bytes").isNull(), "unverified")
        .when(col("logged_bytes") != col("stored_bytes"), "size_differs")
        .otherwise("ok")
    )
    return latest_uploads.join(stored_objects, OBJECT_KEY_COLUMNS, "left").withColumn(
        "verdict", verdict
    )


def rebuild_ledger_from_logs(lines: DataFrame, sessions: DataFrame) -> DataFrame:
    """Rebuild the ledger rows of ``sessions`` from their file events.

    A file is done if it has any ``file_done`` event. A later error does not reset the flag, and a
    skip does not set it.
    """
    fields = ["session_id", "s3_key", "local_path", "size"]
    events = parse_events(lines, fields, ["file_start", *_OUTCOME_EVENT_TYPES]).filter(
        "s3_key IS NOT NULL"
    )

    def last_non_null(name: str) -> Column:
        return max_by(name, when(col(name).isNotNull(), struct("log_name", "line_no")))

    return (
        join_lookup_table(
            events, sessions.select("session_id"), ["session_id"], "left_semi"
        )
        .groupBy("session_id", col("s3_key").alias("object_key"))
        .agg(
            last_non_null("local_path").alias("local_path"),
            last_non_null("size").alias("size_bytes"),
            bool_or(col("event") == "file_done").alias("done"),
            last_non_null("event").alias("last_event"),
        )
    )


def checkpoint_drift(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the checkpoint entries that are inconsistent with the logs, with their ``drift`` type.

    ``unrecorded`` files were logged as done and ``skipped`` files as already stored, but neither is
    marked done, so a resume would upload them again. ``unlogged`` files are marked done but have no
    ``file_done`` event.
    """
    logged_files = (
        parse_events(lines, ["session_id", "s3_key"], ["file_done", "file_skipped"])
        .groupBy("session_id", "s3_key")
        .agg(bool_or(col("event") == "file_done").alias("was_sent"))
    )
    is_done = col("done")
    was_sent = col("was_sent")
    drift = (
        when(~is_done & was_sent, "unrecorded")
        .when(~is_done & ~was_sent, "skipped")
        .when(is_done & ~was_sent.eqNullSafe(True), "unlogged")
    )
    return (
        join_lookup_table(entries, logged_files, ["session_id", "s3_key"], "left")
        .select(
            "file_name", "session_id", "object_key", "size_bytes", drift.alias("drift")
        )
        .filter("drift IS NOT NULL")
    )


def compute_speed_percentiles(
    lines: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Compute approximate percentiles of per-file upload speed, grouped by the header's endpoint."""
    speeds = parse_distinct_events(lines, ["speed_bytes_sec"], ["file_done"])
    endpoint_speeds = join_lookup_table(
        speeds, extract_log_headers(lines, "endpoint"), ["log_name"], "left"
    ).select(
        _fill_missing("endpoint").alias("endpoint"),
        col("speed_bytes_sec").alias("bytes_per_sec"),
    )
    return approx_percentiles(
        endpoint_speeds, ["endpoint"], "bytes_per_sec", percentiles, "file_count"
    )


def _outcome_aggregates(*count_aliases: str) -> list[Column]:
    event = col("event")
    counts = [
        count_if(event == outcome).alias(name)
        for outcome, name in zip(_OUTCOME_EVENT_TYPES, count_aliases)
    ]
    return [*counts, sum_if(event == "file_done", "size").alias("done_bytes")]


def _event_line_number(event_type: str) -> Column:
    return when(col("event") == event_type, col("line_no"))


def _fill_missing(value: ColumnOrName) -> Column:
    return coalesce(value, lit(MISSING_PLACEHOLDER))
