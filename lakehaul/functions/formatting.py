"""Human-readable formatting of sizes, durations, speeds and timestamps for reports and logs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    floor,
    format_string,
    get,
    least,
    length,
    lit,
    regexp_replace,
    when,
)

from lakehaul.functions.columns import ColumnOrName, column
from lakehaul.functions.times import to_utc_timestamp_ntz

# Size units in powers of 1024, and the placeholder for an unknown duration.
SIZE_UNITS = ("B", "KB", "MB", "GB", "TB", "PB")
UNKNOWN_DURATION = "—"

# Regex replacement templates; $1 to $6 are year, month, day, hour, minute and second.
TIMESTAMP_STYLES = {
    "iso": "$1-$2-$3T$4:$5:$6Z",
    "stamp": "$1$2$3_$4$5$6",
    "minute": "$1-$2-$3 $4:$5",
    "day": "$1-$2-$3",
    "time": "$4:$5:$6",
}


def format_decimal(value: ColumnOrName, places: int) -> Column:
    """Format ``value`` with a fixed number of decimal places, rounding exact ties half to even.

    ``round``, ``bround`` and ``%.1f`` all convert to a decimal string first, causing double rounding.
    """
    pattern = "0." + "0" * places if places else "0"
    return call_function("format_number", column(value), lit(pattern))


def format_size(byte_count: ColumnOrName) -> Column:
    """Format a byte count as e.g. ``1023 B`` or ``1.2 KB``. Null or negative input returns null."""
    size = column(byte_count)
    whole_bytes = floor(size)
    exponent = least(
        floor((length(F.bin(whole_bytes)) - 1) / 10), lit(len(SIZE_UNITS) - 1)
    )
    number = when(size < 1024, whole_bytes.cast("string")).otherwise(
        format_decimal(size / F.pow(1024.0, exponent), 1)
    )
    unit = get(lit(list(SIZE_UNITS)), exponent.cast("int"))
    return when(size >= 0, concat_ws(" ", number, unit))


def format_speed(bytes_per_sec: ColumnOrName) -> Column:
    """Format a transfer rate as e.g. ``45.2 MB/s``."""
    return concat(format_size(bytes_per_sec), lit("/s"))


def format_duration(seconds: ColumnOrName) -> Column:
    """Format whole seconds as ``59s``, ``2m 03s`` or ``25h 00m 04s``; a dash if null, negative or non-finite."""
    seconds = column(seconds)
    total_secs = floor(seconds)
    hours = floor(total_secs / 3600)
    minutes = floor(total_secs / 60) % 60
    secs = total_secs % 60
    formatted = (
        when(total_secs >= 3600, format_string("%dh %02dm %02ds", hours, minutes, secs))
        .when(total_secs >= 60, format_string("%dm %02ds", minutes, secs))
        .otherwise(format_string("%ds", secs))
    )
    return when((seconds >= 0) & (seconds < float("inf")), formatted).otherwise(
        UNKNOWN_DURATION
    )


def format_timestamp(timestamp: ColumnOrName, style: str = "iso") -> Column:
    """Format ``timestamp`` in UTC using one of the :data:`TIMESTAMP_STYLES`."""
    pattern = r"(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)"
    return regexp_replace(
        to_utc_timestamp_ntz(timestamp).cast("string"), pattern, TIMESTAMP_STYLES[style]
    )
