"""Mine recurring templates from free-text error messages to detect new failure types.

Paths, URLs, ids and numbers are masked with regexes. Other variable tokens are learned: a position
is variable if enough messages differ only at that position (see Jiang et al., "Abstracting
Execution Logs to Execution Events", 2008). A message with too few such variants keeps all its tokens.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    regexp_replace,
    sha1,
    split,
    timestamp_micros,
    transform,
    trim,
    unix_micros,
    when,
    xxhash64,
)

from lakehaul import storage
from lakehaul.functions.times import parse_timestamp, seconds_between
from lakehaul.operators.audit_events import parse_distinct_events
from lakehaul.operators.joins import join_lookup_table
from lakehaul.operators.runs import NO_ERROR_TEXT, deduplicate_results

# Applied in order. Paths may contain spaces, so an unquoted path matches to the end of the message.
_MASK_PATTERNS = {
    r"(?s)(?<!\w)(['\"])(?:/|[A-Za-z]:\\).*?\1(?!\w)": "<path>",
    r"(?s)\b[a-z][a-z0-9]*://.*": "<url>",
    r"(?s)(?<![^\s(=])/\S.*": "<path>",
    r"\b\p{XDigit}{8,}(?:-\p{XDigit}{4,})*+\b|\b\d[\w.]*\b": "<n>",
}
_WILDCARD_TOKEN = "<*>"
_SECONDS_PER_DAY = 86_400


def extract_error_messages(results: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Return ``error_text``, ``seen_at`` and ``is_logged`` for every failure in the results and logs."""
    failed_results = deduplicate_results(
        results.filter("status = 'failed'"), "error_text", "ended_at"
    )
    logged_errors = parse_distinct_events(
        log_lines, ["error", "timestamp"], ["file_error"]
    )
    return failed_results.selectExpr(
        "error_text", "ended_at AS seen_at", "false AS is_logged"
    ).union(logged_errors.select("error", parse_timestamp("timestamp"), lit(True)))


def mask_message(text: Column) -> Column:
    """Mask known variable patterns, deduplicate lines and normalize whitespace."""
    for pattern, mask in _MASK_PATTERNS.items():
        text = regexp_replace(text, pattern, mask)
    normalized = trim(
        regexp_replace(concat_ws(" ", array_distinct(split(text, "\n"))), r"\s+", " ")
    )
    return regexp_replace(normalized, r"\A\z", NO_ERROR_TEXT)


def learn_templates(
    messages: DataFrame, min_variants: int = 4, new_days: float = 3
) -> DataFrame:
    """Return one row per ``template`` with its counts, ``share``, first and last seen times and an example.

    A token becomes a wildcard when at least ``min_variants`` messages differ only at its position.
    ``is_new`` flags templates first seen within ``new_days`` of the latest error.
    """
    masked = messages.groupBy(mask_message(col("error_text")).alias("message")).agg(
        count("*").alias("occurrences"),
        count_if("is_logged").alias("in_logs"),
        F.min("seen_at").alias("first_at"),
        F.max("seen_at").alias("last_at"),
        F.min("error_text").alias("example"),
    )
    masked, observation = storage.observe(
        masked, errors=F.sum("occurrences"), latest_us=unix_micros(F.max("last_at"))
    )
    masked = storage.materialize(masked)
    template_tokens = transform(
        split("message", " "),
        lambda token, position: when(
            array_contains("variable", position), _WILDCARD_TOKEN
        ).otherwise(token),
    )
    latest_error_at = timestamp_micros(lit(observation.get["latest_us"]).cast("bigint"))
    is_new = (
        seconds_between(F.min("first_at"), latest_error_at)
        <= new_days * _SECONDS_PER_DAY
    )
    return (
        masked.withColumn("digest", sha1("message"))
        .join(_find_variable_positions(masked, min_variants), "digest", "left")
        .groupBy(array_join(template_tokens, " ").alias("template"))
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum(col("occurrences") - col("in_logs")).alias("in_results"),
            F.sum("in_logs").alias("in_logs"),
            (F.sum("occurrences") / lit(observation.get["errors"])).alias("share"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            is_new.eqNullSafe(True).alias("is_new"),
            F.min("example").alias("example"),
        )
    )


def _find_variable_positions(masked: DataFrame, min_variants: int) -> DataFrame:
    """Return the positions of each message's variable tokens in the ``variable`` column.

    A message's hash is the XOR of its token hashes, so excluding one token takes a single extra XOR.
    Variants can then be found by grouping on that hash instead of comparing messages pairwise.
    """
    token_hashes = transform(
        split("message", " "), lambda token, position: xxhash64(position, token)
    )
    message_hash = aggregate(
        "word_hashes", lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    contexts = (
        masked.select(
            sha1("message").alias("digest"), token_hashes.alias("word_hashes")
        )
        .withColumn("whole", message_hash)
        .select(
            "digest", "whole", posexplode("word_hashes").alias("place", "word_hash")
        )
        .select("digest", "place", expr("whole ^ word_hash AS context"))
    )
    frequent_contexts = (
        contexts.groupBy("context").count().filter(col("count") >= min_variants)
    )
    variable_positions = join_lookup_table(
        contexts, frequent_contexts, ["context"], "left_semi"
    )
    return variable_positions.groupBy("digest").agg(
        collect_list("place").alias("variable")
    )
