"""Column functions for paths and object keys. Names are never trimmed, escaped or normalised."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    instr,
    left,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_extract,
    replace,
    substring_index,
)

from lakehaul.functions.columns import ColumnOrName, column


def base_name(path: ColumnOrName) -> Column:
    """Return the part of ``path`` after the last slash."""
    return substring_index(path, "/", -1)


def parent_folder(path: ColumnOrName) -> Column:
    """Return the part of ``path`` before the last slash, or an empty string if it has no slash."""
    return path_segments(path, path_depth(path))


def path_depth(path: ColumnOrName) -> Column:
    """Return the number of slashes in ``path``."""
    return octet_length(path) - octet_length(replace(path, lit("/")))


def path_segments(path: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the first ``count`` path segments, or the last ones if ``count`` is negative."""
    return call_function("substring_index", column(path), lit("/"), column(count))


def file_extension(path: ColumnOrName) -> Column:
    """Return the lowercase extension including its dot; empty if the base name has no dot or ends in one."""
    return lower(regexp_extract(base_name(path), r"\.[^.]+\z", 0))


def object_key(prefix: ColumnOrName, rel_path: ColumnOrName) -> Column:
    """Build the object key ``prefix/rel_path``, stripping leading slashes.

    A prefix with a trailing slash produces a double slash. This is preserved for backward
    compatibility with objects already stored under such keys.
    """
    return ltrim(concat_ws("/", prefix, rel_path), lit("/"))


def top_prefix(key: ColumnOrName) -> Column:
    """Return ``key`` up to and including its first slash, or an empty string if it has no slash."""
    return left(key, instr(key, "/"))
