"""Strict JSON parsing for input that may be truncated, concatenated or wrongly typed.

``from_json`` alone is too lenient for audit data: it accepts single quotes, ignores trailing content
after the first value, and coerces numbers to strings. This module parses fields as variants, which
preserve their JSON type, and its accessors return null on a type mismatch.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    schema_of_variant,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex[:12]}"


def with_json_object(
    df: DataFrame, json_col: str, fields: Mapping[str, str], output_col: str
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``, which is null unless the input is exactly one JSON object.

    ``fields`` maps field names to SQL types. A ``variant`` accepts any value; a mismatch on any other
    type also makes the struct null.

    The input is parsed as the first element of an array whose second element is a randomly named sentinel.
    Trailing content displaces the sentinel, and the random name prevents the input from forging it.
    """
    # Without this, a duplicate key nested in a field would invalidate the record only when that field is read.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    fields_ddl = "".join(f"`{name}` {sql_type}, " for name, sql_type in fields.items())
    schema = f"{_SENTINEL_FIELD} array<struct<{fields_ddl}{_SENTINEL_FIELD} boolean>>, corrupt string"
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['),
        json_col,
        lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    items = col(f"{output_col}.{_SENTINEL_FIELD}")
    is_valid = col(f"{output_col}.corrupt").isNull() & get(items, 1)[_SENTINEL_FIELD]
    # Spark scales its size estimate by row width in a projection, but not in a generator. If the generator
    # produced the wide variants, dropping them later would make any table look small enough to broadcast.
    array_df = df.withColumn(
        output_col, array(from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS))
    )
    # The generator blocks predicate pushdown, which would parse the same JSON a second time.
    # It must be an outer generator, or Spark infers such a filter from the generator itself.
    parsed_df = array_df.withColumn(output_col, explode_outer(output_col))
    return parsed_df.withColumn(output_col, when(is_valid, get(items, 0)))


def json_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string; otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON number with no fraction or exponent; otherwise return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is any JSON number; otherwise return null."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def json_boolean(value: Column) -> Column:
    """Cast a variant to boolean if it is ``true`` or ``false``; otherwise return null."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_strings(value: Column) -> Column:
    """Cast a variant to a string array if it is a JSON array of only strings; otherwise return null."""
    items = transform(value.try_cast("array<variant>"), json_string)
    return when(forall(items, isnotnull), items)
