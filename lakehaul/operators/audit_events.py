"""Parse raw audit log lines into typed events.

Input rows have ``log_name``, ``line_no`` and ``line_text``. An event is a line of a ``.log`` file
that contains exactly one JSON object. A field that is missing, null or of the wrong JSON type is
parsed as null without affecting the event's other fields.
"""

from collections.abc import Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lakehaul.functions.strict_json import (
    json_boolean,
    json_integer,
    json_number,
    json_string,
    json_strings,
    with_json_object,
)
from lakehaul.functions.times import parse_timestamp

LOG_SUFFIX = ".log"

# Audit log schema: the event types, and a typed JSON parser for each field across all of them.
EVENT_TYPES = (
    "session_start",
    "file_start",
    "file_done",
    "file_skipped",
    "file_error",
    "session_end",
    "benchmark",
)
FIELD_PARSERS = {
    "event": json_string,
    "timestamp": json_string,
    "session_id": json_string,
    "user": json_string,
    "hostname": json_string,
    "platform": json_string,
    "bucket": json_string,
    "endpoint": json_string,
    "prefix": json_string,
    "source_paths": json_strings,
    "total_files": json_integer,
    "total_bytes": json_integer,
    "total_size_human": json_string,
    "concurrency": json_integer,
    "chunk_size_mb": json_integer,
    "dry_run": json_boolean,
    "resume": json_boolean,
    "status": json_string,
    "local_path": json_string,
    "s3_key": json_string,
    "size": json_integer,
    "size_human": json_string,
    "elapsed_seconds": json_number,
    "speed_bytes_sec": json_number,
    "speed_human": json_string,
    "reason": json_string,
    "error": json_string,
    "completed_files": json_integer,
    "failed_files": json_integer,
    "skipped_files": json_integer,
    "transferred_bytes": json_integer,
    "transferred_human": json_string,
    "elapsed_human": json_string,
    "avg_speed_bytes_sec": json_number,
    "avg_speed_human": json_string,
    "latency_ms": json_number,
    "upload_mbps": json_number,
    "est_time_optimistic": json_string,
    "est_time_conservative": json_string,
}
ALL_FIELDS = tuple(FIELD_PARSERS)

# Fields whose names clash with SQL keywords or functions are renamed in stored tables.
_COLUMN_RENAMES = {
    "timestamp": "timestamp_text",
    "user": "user_name",
    "size": "size_bytes",
    "error": "error_text",
}


def filter_log_files(df: DataFrame) -> DataFrame:
    """Keep only the rows that come from ``.log`` files."""
    return df.filter(col("log_name").endswith(LOG_SUFFIX))


def parse_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse every log line, adding ``is_event`` and the given event ``fields``."""
    variant_schema = dict.fromkeys(fields, "variant")
    parsed = with_json_object(
        filter_log_files(lines), "line_text", variant_schema, "_object"
    )
    is_event = col("_object").isNotNull().alias("is_event")
    return parsed.select(*lines.columns, is_event, *map(_parse_field, fields))


def parse_events(
    lines: DataFrame,
    fields: Sequence[str] = ALL_FIELDS,
    event_types: Sequence[str] = (),
) -> DataFrame:
    """Return event lines with ``event`` and ``fields`` parsed, filtered to ``event_types`` if given."""
    fields = list(dict.fromkeys(["event", *fields]))
    if not event_types:
        return parse_lines(lines, fields).filter("is_event").drop("is_event")
    # Prefilter before parsing: a matching line has the event type verbatim or uses Unicode escapes.
    text = col("line_text")
    may_match = reduce(
        or_,
        [
            text.contains(token)
            for token in (*event_types, r"\u005", r"\u006", r"\u007")
        ],
    )
    parsed = parse_lines(lines.filter(may_match), fields)
    return parsed.filter(col("event").isin(*event_types)).drop("is_event")


def parse_distinct_events(
    lines: DataFrame,
    fields: Sequence[str] = ALL_FIELDS,
    event_types: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate the output of :func:`parse_events`, dropping the raw text before the shuffle."""
    return parse_events(lines, fields, event_types).drop("line_text").distinct()


def to_event_table(events: DataFrame) -> DataFrame:
    """Prepare events for storage: add ``event_time``, drop the raw text and use SQL-safe column names."""
    with_event_time = events.withColumn("event_time", parse_timestamp("timestamp"))
    return with_event_time.drop("line_text").withColumnsRenamed(_COLUMN_RENAMES)


@cache
def _parse_field(name: str) -> Column:
    return FIELD_PARSERS[name](col(f"_object.{name}")).alias(name)
