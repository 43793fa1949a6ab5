"""Queries for the log viewer: the log catalog, log selection, event timelines and log tails."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    format_string,
    get,
    length,
    lit,
    map_from_arrays,
    octet_length,
    struct,
    substring,
    when,
)

from lakehaul.functions.columns import ColumnOrName, column, coalesce_zero
from lakehaul.functions.formatting import format_decimal, format_timestamp
from lakehaul.functions.times import parse_timestamp
from lakehaul.operators.audit_events import parse_distinct_events, parse_lines
from lakehaul.operators.joins import broadcast_if_small, join_lookup_table
from lakehaul.operators.ordering import (
    distinct_top_n_candidates,
    with_row_number,
    top_n_per_group,
)
from lakehaul.storage import materialize

# Display labels for the event types the viewer shows, and the placeholder for missing values.
EVENT_LABELS = {
    "session_start": "SESSION START",
    "file_done": "OK",
    "file_error": "FAIL",
    "file_skipped": "SKIP",
    "session_end": "SESSION END",
    "benchmark": "BENCH",
}
MISSING_PLACEHOLDER = "?"

TIMELINE_FIELDS = (
    "timestamp",
    "user",
    "hostname",
    "source_paths",
    "s3_key",
    "speed_human",
    "error",
    "reason",
    "completed_files",
    "failed_files",
    "skipped_files",
    "transferred_human",
    "latency_ms",
    "upload_mbps",
)


def index_logs(logs: DataFrame) -> DataFrame:
    """Add a 1-based ``log_index`` by descending name. Names start with a timestamp, so 1 is newest."""
    return with_row_number(logs, [], ["log_name"], "log_index", reverse=True)


def log_catalog(lines: DataFrame) -> DataFrame:
    """List each log with its index, line count, file size and latest event time."""
    line_stats = parse_lines(lines, ["timestamp"]).select(
        "log_name",
        "line_no",
        (octet_length("line_text") + 1).alias("line_bytes"),
        parse_timestamp("timestamp").alias("event_time"),
    )
    logs = (
        line_stats.distinct()
        .groupBy("log_name")
        .agg(
            count("*").alias("line_count"),
            F.sum("line_bytes").alias("size_bytes"),
            format_timestamp(F.max("event_time"), "minute").alias("modified"),
        )
    )
    return index_logs(logs).select(
        "log_name", "log_index", "line_count", "size_bytes", "modified"
    )


def select_logs(indexed_logs: DataFrame, selectors: Sequence[str]) -> DataFrame:
    """Resolve each selector against the output of :func:`index_logs`.

    ``matched_by`` is the first rule that matches: a valid ``index``, an exact ``name``, then a
    ``substring`` of the name (the newest such log is chosen). It is ``none`` if no rule matches.
    """
    exploded_selectors = explode(lit(list(dict.fromkeys(selectors))))
    selector = col("selector")
    log_name = col("log_name")
    selector_index = when(selector.rlike(r"\A[0-9]+\z"), selector.try_cast("bigint"))
    match_priority = (
        when(selector_index == col("log_index"), 0)
        .when(log_name == selector, 1)
        .when(log_name.contains(selector), 2)
    )
    best_matches = (
        indexed_logs.withColumn("selector", exploded_selectors)
        .filter(match_priority.isNotNull())
        .groupBy("selector")
        .agg(
            F.min(struct(match_priority.alias("rule"), "log_index", "log_name")).alias(
                "best"
            )
        )
    )
    matched_by = get(lit(["index", "name", "substring"]), "best.rule")
    selectors_df = indexed_logs.sparkSession.range(1, numPartitions=1).select(
        exploded_selectors.alias("selector")
    )
    return selectors_df.join(best_matches, "selector", "left").select(
        "selector",
        coalesce(matched_by, lit("none")).alias("matched_by"),
        "best.log_name",
        "best.log_index",
    )


def with_event_count(logs: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``event_count`` to rows with a non-null ``log_name``. Only those logs are parsed."""
    logs = materialize(logs)
    selected_lines = join_lookup_table(
        lines, broadcast_if_small(logs.select("log_name")), ["log_name"], "left_semi"
    )
    counts = (
        parse_distinct_events(selected_lines, [])
        .groupBy("log_name")
        .agg(count("*").alias("event_count"))
    )
    event_count = when(col("log_name").isNotNull(), coalesce_zero("event_count"))
    return logs.join(counts, "log_name", "left").select(
        *logs.columns, event_count.alias("event_count")
    )


def tail_events(events: DataFrame, limit: int) -> DataFrame:
    """Return the last ``limit`` distinct events of each log, numbered by ``from_end``.

    All events are returned if ``limit`` is zero or negative. Call this before building the timeline,
    since hidden events also count toward the limit.
    """
    events = distinct_top_n_candidates(
        events, ["log_name"], ["line_no"], limit, reverse=True
    )
    if limit <= 0:
        return with_row_number(
            events, ["log_name"], ["line_no"], "from_end", reverse=True
        )
    return top_n_per_group(
        events, ["log_name"], ["line_no"], limit, "from_end", reverse=True
    )


def label_visible_events(events: DataFrame) -> DataFrame:
    """Keep the events that the viewer shows, and add their ``label``."""
    label_map = map_from_arrays(
        lit(list(EVENT_LABELS)), lit(list(EVENT_LABELS.values()))
    )
    visible_events = events.filter(col("event").isin(*EVENT_LABELS))
    return visible_events.withColumn("label", label_map[col("event")])


def build_audit_timeline(events: DataFrame, *extra_columns: Column) -> DataFrame:
    """Build ``label``, ``time_text``, ``subject``, ``detail`` and ``extra_columns`` per visible event.

    Requires the :data:`TIMELINE_FIELDS`. Session events show the full timestamp; other events show
    only the time of day.
    """
    event = col("event")
    timestamp = _to_display_string("timestamp", "")
    show_full_timestamp = event.startswith("session_") | (length(timestamp) < 19)
    counts = [
        _to_display_string(name)
        for name in ("completed_files", "failed_files", "skipped_files")
    ]
    subject = (
        when(
            event == "session_start",
            concat_ws("@", _to_display_string("user"), _to_display_string("hostname")),
        )
        .when(event == "session_end", concat_ws("/", *counts))
        .when(event == "benchmark", format_decimal("latency_ms", 1))
        .otherwise(col("s3_key"))
    )
    detail = (
        when(event == "session_start", concat_ws(", ", "source_paths"))
        .when(event == "file_done", _to_display_string("speed_human", ""))
        .when(event == "file_error", col("error"))
        .when(event == "file_skipped", col("reason"))
        .when(event == "session_end", col("transferred_human"))
        .otherwise(format_decimal("upload_mbps", 1))
    )
    return label_visible_events(events).select(
        "log_name",
        "line_no",
        "label",
        when(show_full_timestamp, timestamp)
        .otherwise(substring(timestamp, 12, 8))
        .alias("time_text"),
        _to_display_string(subject).alias("subject"),
        _to_display_string(detail).alias("detail"),
        *extra_columns,
    )


def event_notes() -> Column:
    """Build the timeline's ``notes`` column. Requires all event fields.

    It holds additional details for ``session_start``, ``file_done`` and ``session_end`` events.
    """

    def format_fields(template: str, *fields: str) -> Column:
        return format_string(template, *map(_to_display_string, fields))

    start_notes = concat_ws(
        ", ",
        format_fields(
            "%s files (%s) to %s at %s",
            "total_files",
            "total_size_human",
            "bucket",
            "endpoint",
        ),
        format_fields("concurrency %s, %s MB chunks", "concurrency", "chunk_size_mb"),
        when(col("resume"), "resumed"),
    )
    event = col("event")
    return (
        when(event == "session_start", start_notes)
        .when(
            event == "file_done",
            format_fields("%s in %ss", "size_human", "elapsed_seconds"),
        )
        .when(
            event == "session_end",
            format_fields("in %s at %s", "elapsed_human", "avg_speed_human"),
        )
        .otherwise("")
        .alias("notes")
    )


def _to_display_string(
    value: ColumnOrName, missing: str = MISSING_PLACEHOLDER
) -> Column:
    return coalesce(column(value).cast("string"), lit(missing))
