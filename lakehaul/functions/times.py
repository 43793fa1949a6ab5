"""Column functions for timestamps, durations and rates, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    timestamp_add,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)

from lakehaul.functions.columns import ColumnOrName, column

MICROS_PER_SECOND = 1_000_000

_ISO_UTC_REGEX = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def transfer_rate(byte_count: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Return bytes per second, or 0 if ``seconds`` is null or not positive."""
    seconds = column(seconds)
    return when(seconds > 0, try_divide(byte_count, seconds)).otherwise(0.0)


def to_utc_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    """Convert ``timestamp`` to a ``TIMESTAMP_NTZ`` in UTC, truncated to the second."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ssZ`` timestamp. Other formats and invalid dates or times return null."""
    text = column(text)
    return when(text.rlike(_ISO_UTC_REGEX), text.try_cast("timestamp"))
