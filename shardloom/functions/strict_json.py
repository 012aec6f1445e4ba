"""Strict JSON (RFC 8259) parsing on top of Spark's variant type.

Strictness matters here: wrongly accepting or rejecting one line shifts the number of every later
article in its shard. Spark's parser rejects very long strings, keys and numbers, as well as very
deep nesting. Rejected text that is long enough to have hit those limits falls back to the slower
expressions in ``oversized_json``. All parsing runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from shardloom.functions import evaluate_once
from shardloom.functions.oversized_json import (
    is_oversized_value_sql,
    shallow_record_sql,
)


def with_json_object(df: DataFrame, text_col: str) -> DataFrame:
    """Parse a text column as JSON, adding ``json_status`` and ``record`` columns.

    The status is ``ok`` for exactly one object, ``not_object`` for any other single value, and
    ``malformed`` otherwise. The record is a variant, and is null unless the status is ``ok``. For
    duplicate keys the last value is kept; this requires ``spark.sql.variant.allowDuplicateKeys``,
    which is enabled on the session as a side effect. In records that exceed Spark's limits,
    non-string values preserve only their type and whether they are empty.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark ignores trailing content after the first value, so parse [text, hash(text)]. The hash is
    # the second element only if the text is one complete value, as no text contains its own hash.
    wrapped = f"try_parse_json('[' || {text_col} || ',' || xxhash64({text_col}) || ']')"
    is_single_value = (
        f"try_variant_get(_wrapped, '$[1]', 'bigint') = xxhash64({text_col})"
    )
    status = rf"""
        CASE WHEN ({is_single_value} OR {is_oversized_value_sql(text_col)}) IS NOT TRUE THEN 'malformed'
             WHEN startswith(trim(LEADING ' \t\r\n' FROM {text_col}), '{{') THEN 'ok'
             ELSE 'not_object' END"""
    record = f"""
        CASE WHEN json_status = 'ok'
             THEN coalesce(try_variant_get(_wrapped, '$[0]'), {shallow_record_sql(text_col)}) END"""
    return (
        df.withColumn("_wrapped", evaluate_once(expr(wrapped)))
        .withColumn("json_status", evaluate_once(expr(status)))
        .withColumn("record", evaluate_once(expr(record)))
        .drop("_wrapped")
    )


def json_string(variant: str, path: str = "$") -> Column:
    """Extract the string at ``path`` from a variant column, or null if missing or not a string."""
    return expr(_string_sql(variant, path))


def json_type(variant: str, path: str = "$") -> Column:
    """Return the JSON type name at ``path``, or null if the path is missing.

    The name is one of ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``.
    """
    first_character = f"left({_json_sql(variant, path)}, 1)"
    type_map = (
        "map('{', 'object', '[', 'array', 't', 'boolean', 'f', 'boolean', 'n', 'null')"
    )
    return expr(
        f"""CASE WHEN {_string_sql(variant, path)} IS NOT NULL THEN 'string'
                 WHEN try_variant_get({variant}, '{path}') IS NOT NULL
                 THEN coalesce(try_element_at({type_map}, {first_character}), 'number') END"""
    )


def is_truthy(variant: str, path: str = "$") -> Column:
    """Check if ``path`` has a value other than null, false, zero, ``""``, ``[]`` or ``{}``."""
    falsy_literals = "'null', 'false', '0', '0.0', '-0.0', '[]', '{}'"
    string_value = _string_sql(variant, path)
    json_value = _json_sql(variant, path)
    return expr(
        f"coalesce({string_value} != '', {json_value} NOT IN ({falsy_literals}), false)"
    )


def _string_sql(variant: str, path: str) -> str:
    # Every JSON value can be cast to a string, but only a string can be cast to binary.
    return f"string(try_variant_get({variant}, '{path}', 'binary'))"


def _json_sql(variant: str, path: str) -> str:
    return f"to_json(try_variant_get({variant}, '{path}'))"
