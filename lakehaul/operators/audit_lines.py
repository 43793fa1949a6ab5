"""Serialize runs and their transfer results as JSON audit log lines.

Every builder returns ``log_name``, ``line_text`` and the :data:`LINE_SORT_COLUMNS`. A log contains
the session start, the queued files in key order, their outcomes in completion order, and the session
end. Each line includes only the fields of its event type and omits null fields.

If ``into`` is given, a builder instead keeps all input rows and adds the line as a struct column
with that name.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    floor,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from lakehaul.defaults import ALREADY_EXISTS_MESSAGE, MIB
from lakehaul.functions.columns import ColumnOrName, column
from lakehaul.functions.formatting import (
    format_decimal,
    format_duration,
    format_size,
    format_speed,
    format_timestamp,
)
from lakehaul.functions.times import seconds_between, transfer_rate
from lakehaul.operators.audit_events import LOG_SUFFIX

LINE_SORT_COLUMNS = ["phase", "sort_us", "sort_key", "sort_id"]

_START, _BENCHMARK, _QUEUED, _FINISHED, _END = range(5)
_FILE_FIELD_COLUMNS = {"local_path": "local_path", "s3_key": "object_key"}


def build_audit_log_lines(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Build complete logs from deduplicated ``results`` and the summaries and options in ``runs``.

    Both lines for a row are built in one pass so that neither input is computed twice. Keeping a
    file's two lines adjacent also improves shuffle compression, since they share a path and key.
    """
    run_lines = build_session_end_lines(
        build_session_start_lines(runs, into="_opening"), into="_closing"
    )
    file_lines = build_finished_lines(
        build_queued_lines(results, into="_opening"), into="_closing"
    )
    exploded_lines = inline(array("_opening", "_closing"))
    return (
        run_lines.select(exploded_lines)
        .unionByName(file_lines.select(exploded_lines))
        .filter("line_text IS NOT NULL")
    )


def build_session_start_lines(runs: DataFrame, *, into: str | None = None) -> DataFrame:
    """Build a ``session_start`` line for each run.

    The ``user``, ``hostname``, ``platform`` and ``resume`` columns are optional.
    """
    missing_columns = {"user", "hostname", "platform", "resume"}.difference(
        runs.columns
    )
    return _build_run_lines(
        runs.withColumns(dict.fromkeys(missing_columns, lit(None))),
        _session_start_json(),
        _START,
        into,
    )


def build_queued_lines(
    results: DataFrame, *, in_order: bool = False, into: str | None = None
) -> DataFrame:
    """Build a ``file_skipped`` or ``file_start`` line for each result.

    ``in_order`` sorts the rows before serializing them, so the JSON text is not shuffled.
    """
    return _project_lines(
        _with_sort_columns(results, _QUEUED, "0L", "object_key", in_order),
        _queued_event_json(),
        into,
    )


def build_finished_lines(
    results: DataFrame, *, in_order: bool = False, into: str | None = None
) -> DataFrame:
    """Build a ``file_done`` or ``file_error`` line for each result that was not skipped.

    With ``into``, skipped results are kept and have a null ``line_text``.
    """
    is_attempted = col("status") != "skipped"
    df = results if into else results.filter(is_attempted)
    sortable_df = _with_sort_columns(
        df, _FINISHED, "unix_micros(ended_at)", "''", in_order
    )
    return _project_lines(
        _with_speed(sortable_df, "size_bytes"),
        when(is_attempted, _finished_event_json()),
        into,
    )


def build_session_end_lines(runs: DataFrame, *, into: str | None = None) -> DataFrame:
    """Build a ``session_end`` line with the final totals for each run."""
    return _build_run_lines(
        _with_speed(runs, "transferred_bytes"), _session_end_json(), _END, into
    )


def build_benchmark_lines(runs: DataFrame) -> DataFrame:
    """Build a ``benchmark`` line with each run's pre-run network measurements and time estimates."""
    line_text = _event_to_json(
        "benchmark",
        "started_at",
        latency_ms=_round_decimal("latency_ms", 1),
        upload_mbps=_round_decimal("upload_mbps", 1),
        est_time_optimistic=format_duration("optimistic_s"),
        est_time_conservative=format_duration("conservative_s"),
    )
    return _build_run_lines(runs, line_text, _BENCHMARK)


# Cached because these expressions take hundreds of JVM calls to build and every wave reuses them.
@cache
def _session_start_json() -> Column:
    return _event_to_json(
        "session_start",
        "started_at",
        user="user",
        hostname="hostname",
        platform="platform",
        bucket="bucket_name",
        endpoint="endpoint_label",
        prefix="key_prefix",
        source_paths="source_paths",
        total_files="total_files",
        total_bytes="total_bytes",
        total_size_human=format_size("total_bytes"),
        concurrency="concurrency",
        chunk_size_mb=floor(col("chunk_bytes") / MIB),
        dry_run=lit(False),
        resume="resume",
    )


@cache
def _queued_event_json() -> Column:
    skipped_json = _event_to_json(
        "file_skipped",
        "ended_at",
        **_FILE_FIELD_COLUMNS,
        reason=lit(ALREADY_EXISTS_MESSAGE),
    )
    start_json = _event_to_json(
        "file_start", coalesce("started_at", "ended_at"), **_file_fields_with_size()
    )
    return when(col("status") == "skipped", skipped_json).otherwise(start_json)


@cache
def _finished_event_json() -> Column:
    done_json = _event_to_json(
        "file_done",
        "ended_at",
        status=lit("success"),
        **_file_fields_with_size(),
        elapsed_seconds=_round_decimal("seconds", 3),
        speed_bytes_sec=_round_decimal("speed", 0),
        speed_human=format_speed("speed"),
    )
    error_json = _event_to_json(
        "file_error",
        "ended_at",
        status=lit("failed"),
        **_FILE_FIELD_COLUMNS,
        error="error_text",
    )
    return when(col("status") == "done", done_json).otherwise(error_json)


@cache
def _session_end_json() -> Column:
    return _event_to_json(
        "session_end",
        "ended_at",
        completed_files="done_files",
        failed_files="failed_files",
        skipped_files="skipped_files",
        transferred_bytes="transferred_bytes",
        transferred_human=format_size("transferred_bytes"),
        elapsed_seconds=_round_decimal("seconds", 2),
        elapsed_human=format_duration("seconds"),
        avg_speed_bytes_sec=_round_decimal("speed", 0),
        avg_speed_human=format_speed("speed"),
    )


def _file_fields_with_size() -> dict[str, ColumnOrName]:
    return {
        **_FILE_FIELD_COLUMNS,
        "size": "size_bytes",
        "size_human": format_size("size_bytes"),
    }


def _with_speed(df: DataFrame, bytes_column: str) -> DataFrame:
    seconds = seconds_between(coalesce("started_at", "ended_at"), "ended_at")
    return df.withColumns(
        {"seconds": seconds, "speed": transfer_rate(bytes_column, seconds)}
    )


def _event_to_json(
    event_type: str, event_time: ColumnOrName, **fields: ColumnOrName
) -> Column:
    event_fields = {
        "event": lit(event_type),
        **fields,
        "timestamp": format_timestamp(event_time),
        "session_id": "session_id",
    }
    event_struct = struct(
        *[column(value).alias(name) for name, value in event_fields.items()]
    )
    return to_json(event_struct, {"ignoreNullFields": "true"})


def _with_sort_columns(
    results: DataFrame, phase: int, sort_us: str, sort_key: str, in_order: bool
) -> DataFrame:
    sort_exprs = [
        f"{phase} AS phase",
        f"{sort_us} AS sort_us",
        f"{sort_key} AS sort_key",
        "result_id AS sort_id",
    ]
    sortable_df = results.selectExpr("*", *sort_exprs)
    return (
        sortable_df.orderBy("run_id", *LINE_SORT_COLUMNS) if in_order else sortable_df
    )


def _build_run_lines(
    runs: DataFrame, line_text: Column, phase: int, into: str | None = None
) -> DataFrame:
    sort_exprs = [
        f"{phase} AS phase",
        "0L AS sort_us",
        "'' AS sort_key",
        "0L AS sort_id",
    ]
    return _project_lines(runs.selectExpr("*", *sort_exprs), line_text, into)


def _project_lines(df: DataFrame, line_text: Column, into: str | None) -> DataFrame:
    log_name = concat("run_id", lit(LOG_SUFFIX)).alias("log_name")
    line_columns = [log_name, *LINE_SORT_COLUMNS, line_text.alias("line_text")]
    return (
        df.withColumn(into, struct(*line_columns)).drop(*LINE_SORT_COLUMNS)
        if into
        else df.select(*line_columns)
    )


def _round_decimal(value: ColumnOrName, places: int) -> Column:
    return format_decimal(value, places).cast("double")
