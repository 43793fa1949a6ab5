"""Browsing, exporting and writing audit logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    json_object_keys,
    sort_array,
)

from lakehaul.operators import audit_views
from lakehaul.operators.audit_events import filter_log_files, parse_events
from lakehaul.operators.audit_lines import LINE_SORT_COLUMNS, build_audit_log_lines
from lakehaul.operators.joins import join_lookup_table
from lakehaul.operators.runs import run_summary
from lakehaul.plans.runs import RESULTS_CTE
from lakehaul.plans.sessions import read_session_jobs
from lakehaul.sources.audit_logs import export_audit_json, read_audit_logs, write_logs
from lakehaul.sources.tables import read_table
from lakehaul.storage import materialize, observe, new_scratch_path

__all__ = [
    "export_logs_json",
    "log_catalog",
    "select_log",
    "tail_logs",
    "view_logs",
    "write_audit_logs",
]

# Two valid indexes, an invalid index, a date, an hour, and a selector that matches no log.
EXAMPLE_SELECTORS = ("1", "7", "0", "20250310", "_02", "no-such-log")


def _fields_sql(names: str, json_types: str, sql_type: str) -> str:
    return ", ".join(
        f"if(json_type(doc, '$.{name}') IN ({json_types}), doc ->> '$.{name}', NULL)::{sql_type}"
        f' AS "{name}"'
        for name in names.split()
    )


_TEXT_FIELDS = """event timestamp session_id user hostname bucket endpoint local_path s3_key
    speed_human reason error transferred_human"""
_INTEGER_FIELDS = (
    "size total_files completed_files failed_files skipped_files transferred_bytes"
)
_NUMBER_FIELDS = "elapsed_seconds speed_bytes_sec latency_ms upload_mbps"

EVENTS_CTES = rf"""
lines AS (
    SELECT log_name, line_no, line_text, count(*) AS copies,
           if(json_valid(line_text), line_text, 'null')::JSON AS doc
    FROM audit_lines WHERE ends_with(log_name, '.log') GROUP BY ALL),
fields AS (
    SELECT *, {_fields_sql(_TEXT_FIELDS, "'VARCHAR'", "VARCHAR")},
           {_fields_sql(_INTEGER_FIELDS, "'BIGINT', 'UBIGINT'", "BIGINT")},
           {_fields_sql(_NUMBER_FIELDS, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")},
           {_fields_sql("resume", "'BOOLEAN'", "BOOLEAN")},
           {_fields_sql("source_paths", "'ARRAY'", "JSON::VARCHAR[]")}
    FROM lines WHERE json_type(doc) = 'OBJECT'),
events AS (
    SELECT *, row_number() OVER (PARTITION BY log_name ORDER BY line_no) AS position,
           if(regexp_full_match("timestamp", '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ'),
              try_strptime("timestamp", '%Y-%m-%dT%H:%M:%SZ'), NULL) AS event_time,
           CASE event WHEN 'session_start' THEN 'SESSION START' WHEN 'file_done' THEN 'OK'
                WHEN 'file_error' THEN 'FAIL' WHEN 'file_skipped' THEN 'SKIP'
                WHEN 'session_end' THEN 'SESSION END' WHEN 'benchmark' THEN 'BENCH' END AS label
    FROM fields),
headers AS (
    SELECT DISTINCT ON (log_name) * FROM events WHERE event = 'session_start' ORDER BY line_no)
"""


def log_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all audit logs, numbered in descending name order (newest first)."""
    return audit_views.log_catalog(read_table(spark, data_dir, "audit_lines"))


LOG_CATALOG_SQL = f"""
WITH {EVENTS_CTES}
SELECT log_name, row_number() OVER (ORDER BY log_name DESC) AS log_index, count(*) AS line_count,
       sum(strlen(lines.line_text) + 1)::BIGINT AS size_bytes,
       strftime(max(event_time), '%Y-%m-%d %H:%M') AS modified
FROM lines LEFT JOIN events USING (log_name, line_no) GROUP BY log_name
"""


def select_log(
    spark: SparkSession, data_dir: str, selectors: Sequence[str] | None = None
) -> DataFrame:
    """Resolve each selector to a log by index, exact name or name substring.

    ``selectors`` defaults to :data:`EXAMPLE_SELECTORS` plus the oldest log's name.
    """
    lines = read_table(spark, data_dir, "audit_lines")
    log_names, observation = observe(
        filter_log_files(lines).select("log_name").distinct(), oldest=F.min("log_name")
    )
    indexed_logs = audit_views.index_logs(materialize(log_names))
    if selectors is None:
        selectors = [*EXAMPLE_SELECTORS, *filter(None, [observation.get["oldest"]])]
    return audit_views.with_event_count(
        audit_views.select_logs(indexed_logs, selectors), lines
    )


SELECT_LOG_SQL = f"""
WITH {EVENTS_CTES},
logs AS (
    SELECT log_name, row_number() OVER (ORDER BY log_name DESC) AS log_index,
           count(*) FILTER (json_type(doc) = 'OBJECT') AS event_count
    FROM lines GROUP BY log_name),
selectors AS (
    SELECT unnest(['1', '7', '0', '20250310', '_02', 'no-such-log']) AS selector
    UNION (SELECT log_name FROM logs ORDER BY log_name LIMIT 1)),
hits AS (
    SELECT selector, 'index' AS rule, logs.* FROM selectors JOIN logs ON selector = log_index::VARCHAR
    UNION ALL SELECT selector, 'name', logs.* FROM selectors JOIN logs ON selector = log_name
    UNION ALL SELECT selector, 'substring', logs.* FROM selectors JOIN logs ON selector IN log_name)
SELECT DISTINCT ON (selector)
       selector, coalesce(rule, 'none') AS matched_by, log_name, log_index, event_count
FROM selectors LEFT JOIN hits USING (selector) ORDER BY rule, log_index
"""


def view_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the raw events of every log as a human-readable timeline."""
    lines = read_table(spark, data_dir, "audit_lines")
    events = parse_events(
        lines, audit_views.TIMELINE_FIELDS, list(audit_views.EVENT_LABELS)
    )
    return audit_views.build_audit_timeline(events).distinct()


VIEW_LOGS_SQL = f"""
WITH {EVENTS_CTES}
SELECT log_name, line_no, label,
       coalesce(if(event LIKE 'session%' OR length("timestamp") < 19,
                   "timestamp", "timestamp"[12:19]), '') AS time_text,
       coalesce(CASE event
           WHEN 'session_start' THEN coalesce("user", '?') || '@' || coalesce(hostname, '?')
           WHEN 'session_end' THEN array_to_string(
               [coalesce(n::VARCHAR, '?') FOR n IN [completed_files, failed_files, skipped_files]], '/')
           WHEN 'benchmark' THEN printf('%.1f', latency_ms) ELSE s3_key END, '?') AS subject,
       coalesce(CASE event
           WHEN 'session_start' THEN coalesce(array_to_string(source_paths, ', '), '')
           WHEN 'file_done' THEN coalesce(speed_human, '') WHEN 'file_error' THEN "error"
           WHEN 'file_skipped' THEN reason WHEN 'session_end' THEN transferred_human
           ELSE printf('%.1f', upload_mbps) END, '?') AS detail
FROM events WHERE label IS NOT NULL
"""


def tail_logs(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Take the last ``count`` events of each log and return those that the log viewer displays."""
    events = parse_events(read_table(spark, data_dir, "audit_lines"), ["s3_key"]).drop(
        "line_text"
    )
    visible_events = audit_views.label_visible_events(
        audit_views.tail_events(events, count)
    )
    return visible_events.select("log_name", "line_no", "from_end", "label", "s3_key")


TAIL_LOGS_SQL = f"""
WITH {EVENTS_CTES}
SELECT log_name, line_no,
       row_number() OVER (PARTITION BY log_name ORDER BY line_no DESC)::INT AS from_end, label, s3_key
FROM events QUALIFY from_end <= 20 AND label IS NOT NULL
"""


def export_logs_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all parseable events as JSON Lines for external tools, then read the export back."""
    out_dir = out_dir or new_scratch_path(spark, "log-export")
    events = parse_events(read_table(spark, data_dir, "audit_lines"), [])
    export_audit_json(events, out_dir)
    field_names = sort_array(array_distinct(json_object_keys("line_text")))
    return read_audit_logs(spark, out_dir, []).select(
        "log_name",
        col("line_no").alias("position"),
        "event",
        array_join(field_names, ",").alias("field_names"),
        col("line_text").alias("json_text"),
    )


EXPORT_LOGS_JSON_SQL = f"""
WITH {EVENTS_CTES}
SELECT log_name, position, event,
       coalesce(array_to_string(list_sort(json_keys(doc)), ','), '') AS field_names,
       trim(line_text, ' ' || chr(9)) AS json_text
FROM events
"""


def write_audit_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one audit log per run from its transfer results, then read back each event's main fields."""
    out_dir = out_dir or new_scratch_path(spark, "audit-logs")
    results = (
        read_table(spark, data_dir, "transfer_results")
        .drop("upload_id", "chunks")
        .distinct()
    )
    session_jobs = read_session_jobs(spark, data_dir, "left")
    runs = join_lookup_table(run_summary(results), session_jobs, ["session_id"], "left")
    write_logs(
        materialize(build_audit_log_lines(results, runs)), out_dir, LINE_SORT_COLUMNS
    )

    byte_fields = ["size", "total_bytes", "transferred_bytes"]
    file_fields = ["total_files", "completed_files"]
    return read_audit_logs(
        spark, out_dir, ["timestamp", "s3_key", *byte_fields, *file_fields]
    ).select(
        "log_name",
        col("line_no").alias("position"),
        "event",
        col("timestamp").alias("timestamp_text"),
        "s3_key",
        coalesce(*byte_fields).alias("byte_count"),
        coalesce(*file_fields).alias("file_count"),
    )


WRITE_AUDIT_LOGS_SQL = f"""
WITH {RESULTS_CTE},
logged(run_id, phase, result_id, event, instant, s3_key, byte_count, file_count) AS (
    SELECT run_id, 1, NULL, 'session_start', min(coalesce(started_at, ended_at)), NULL,
           sum(size_bytes), count(*)
    FROM results GROUP BY run_id
    UNION ALL
    SELECT run_id, 2, result_id, 'file_skipped', ended_at, object_key, NULL, NULL
    FROM results WHERE status = 'skipped'
    UNION ALL
    SELECT run_id, 2, result_id, 'file_start', coalesce(started_at, ended_at), object_key,
           size_bytes, NULL
    FROM results WHERE status <> 'skipped'
    UNION ALL
    SELECT run_id, 3, result_id, if(status = 'done', 'file_done', 'file_error'), ended_at,
           object_key, if(status = 'done', size_bytes, NULL), NULL
    FROM results WHERE status <> 'skipped'
    UNION ALL
    SELECT run_id, 4, NULL, 'session_end', max(ended_at), NULL, sum(transferred_bytes),
           count(*) FILTER (status = 'done')
    FROM results GROUP BY run_id)
SELECT run_id || '.log' AS log_name,
       row_number() OVER (
           PARTITION BY run_id
           ORDER BY phase, if(phase = 2, s3_key, ''), if(phase = 3, instant, NULL), result_id
       ) AS position,
       event, strftime(make_timestamp(epoch_us(instant)), '%Y-%m-%dT%H:%M:%SZ') AS timestamp_text,
       s3_key, byte_count::BIGINT AS byte_count, file_count
FROM logged
"""
