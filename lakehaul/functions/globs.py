"""Glob matching. Globs are translated to regexes with Spark expressions, so they can come from a column.

``*`` matches any text, ``?`` matches one character, and ``[a-z]`` and ``[!a-z]`` are character classes.
Everything else is literal, including braces, backslashes and unclosed brackets. Matching is case-sensitive.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    format_string,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    substring,
    transform,
    when,
)

from lakehaul.functions.columns import ColumnOrName

_GLOB_TOKEN_REGEX = r"(?s)\[!?+\]?+[^\]]*\]|."
_CHAR_CLASS_ITEM_REGEX = r"(?s).-.|."


def globs_to_regex(globs: ColumnOrName) -> Column:
    """Combine ``globs`` into one regex that matches any of them; null if there are no globs."""
    return nullif(array_join(transform(globs, _translate_glob), "|"), lit(""))


def matches_glob_regex(name: ColumnOrName, regex: ColumnOrName) -> Column:
    """Return whether ``name`` matches a regex from :func:`globs_to_regex`; null if there are no globs."""
    # Unlike rlike, regexp_instr only recompiles a non-literal pattern when its value changes.
    return regexp_instr(name, regex) > 0


def first_matching_glob(name: ColumnOrName, globs: ColumnOrName) -> Column:
    """Return the first of ``globs`` that matches ``name``, or null if none does."""
    return get(
        F.filter(globs, lambda glob: matches_glob_regex(name, _translate_glob(glob))), 0
    )


def _translate_glob(glob: Column) -> Column:
    # Each * opens an atomic group to avoid catastrophic backtracking on patterns with many wildcards.
    fragments = transform(
        regexp_extract_all(glob, lit(_GLOB_TOKEN_REGEX), 0),
        lambda token: when(token == "*", ")(?>.*?")
        .when(token == "?", ".")
        .when(length(token) > 1, _translate_char_class(token))
        .otherwise(_escape(token)),
    )
    return format_string(r"\A(?s)(?>%s\z)", array_join(fragments, ""))


def _translate_char_class(token: Column) -> Column:
    items = regexp_extract_all(
        regexp_extract(token, r"(?s)\[!?(.*)\]", 1), lit(_CHAR_CLASS_ITEM_REGEX), 0
    )
    ranges = array_join(transform(items, _translate_range), "")
    lookahead = when(token.startswith("[!"), "!").otherwise("=")
    # \P{all} matches nothing. It keeps the class valid when every range is reversed and therefore dropped.
    return format_string(r"(?%s[\P{all}%s]).", lookahead, ranges)


def _translate_range(item: Column) -> Column:
    low = substring(item, 1, 1)
    high = substring(item, -1, 1)
    return when(low <= high, concat_ws("-", _escape(low), _escape(high)))


def _escape(character: Column) -> Column:
    return format_string(r"\x{%x}", F.ascii(character))
