"""Browse bucket contents and audit logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, max_by

from lakehaul.functions.formatting import format_size, format_timestamp
from lakehaul.operators import audit_views
from lakehaul.operators.audit_events import ALL_FIELDS
from lakehaul.operators.inventory import LISTING_LIMIT, list_prefix
from lakehaul.sources.audit_logs import list_logs, read_audit_logs
from lakehaul.storage import create_single_row_df
from lakehaul.stores import Store, list_objects


def ls(
    spark: SparkSession, store: Store, prefix: str = "", limit: int = LISTING_LIMIT
) -> DataFrame:
    """List the first ``limit`` objects under a prefix in key order, with formatted sizes and times."""
    request_df = create_single_row_df(
        spark, bucket_name=store.bucket, key_prefix=prefix
    )
    return list_prefix(
        list_objects(spark, store, prefix, limit), request_df, limit
    ).orderBy("position")


def logs(
    spark: SparkSession,
    logs_dir: str,
    show: str | None = None,
    *,
    tail: int = 0,
    as_json: bool = False,
) -> DataFrame:
    """List the audit logs, newest first, or return the timeline of a single log.

    Args:
        show: The log to show, selected by list index, name or name substring.
        tail: If positive, return only the last ``tail`` events.
        as_json: Return the raw JSON events in ``line_text`` instead of a timeline.

    Raises:
        LookupError: If no log matches ``show``.
    """
    catalog = audit_views.index_logs(list_logs(spark, logs_dir))
    if show is None:
        return catalog.orderBy("log_index").select(
            "log_index",
            "log_name",
            format_size("size_bytes").alias("size_human"),
            format_timestamp("modified_at", "minute").alias("modified"),
        )
    log_name = audit_views.select_logs(catalog, [show]).first()["log_name"]
    if log_name is None:
        raise LookupError(f"No log matches {show!r}.")
    fields = () if as_json else ALL_FIELDS
    events = read_audit_logs(spark, logs_dir, fields, log_name)
    if tail > 0:
        events = audit_views.tail_events(events, tail)
    if as_json:
        return events.select("log_name", "line_no", "line_text").orderBy("line_no")
    return audit_views.build_audit_timeline(events, audit_views.event_notes()).orderBy(
        "line_no"
    )


def summarise_logs(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Read every log and return its index, size, modification time, event count and last event."""
    catalog = audit_views.index_logs(list_logs(spark, logs_dir))
    event_stats = (
        read_audit_logs(spark, logs_dir, [])
        .groupBy("log_name")
        .agg(
            count("*").alias("event_count"),
            max_by("event", "line_no").alias("last_event"),
        )
    )
    modified = format_timestamp("modified_at", "minute").alias("modified")
    log_metadata = catalog.select("log_name", "log_index", "size_bytes", modified)
    return log_metadata.join(event_stats, "log_name", "left").fillna(0, "event_count")
