"""SQL expressions for JSON that exceeds the non-configurable limits of ``parse_json``.

``from_json`` accepts higher limits, but overflows the stack when it builds a deeply nested value.
It is therefore only used to validate syntax (by skipping the value) and to decode single strings.
"""

from __future__ import annotations

# Spark's lowest parser limit, which applies to both number length and nesting depth.
_MIN_OVERSIZED_LENGTH = 1000
_NO_LIMIT = 2**31 - 1
_OPTIONS = f"""map('maxNestingDepth', '{_NO_LIMIT}', 'maxNumLen', '{_NO_LIMIT}',
                   'maxStringLen', '{_NO_LIMIT}',
                   'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"""

# Use possessive quantifiers, which Java matches iteratively rather than recursively.
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
# A token is either one bracket of a non-empty array or object, or the text between such brackets.
_TOKEN_PATTERN = rf'(?:[^"\[\]{{}}]++|{_STRING_PATTERN}|\[\s*+\]|\{{\s*+\}})++|.'
_MEMBER_PATTERN = rf"({_STRING_PATTERN})\s*+:\s*+({_STRING_PATTERN}|[^,]++)"


def is_oversized_value_sql(text: str) -> str:
    """Build SQL that checks if the text is exactly one JSON value, long enough to exceed a limit."""
    # Blank out all strings, since no option raises the limit on key length.
    blanked_sql = f"""regexp_replace({text}, r'{_STRING_PATTERN}', '""')"""

    def build_parse_check(prefix: str, suffix: str) -> str:
        wrapped_sql = f"""'{{"skipped":{prefix}' || {blanked_sql} || '{suffix},"reached":true}}'"""
        return (
            f"from_json({wrapped_sql}, 'reached boolean', {_OPTIONS}).reached IS TRUE"
        )

    # Only a single value parses both as an object field's value and inside an array.
    return f"""(octet_length({text}) >= {_MIN_OVERSIZED_LENGTH} AND is_valid_utf8({text})
                AND {build_parse_check("", "")} AND {build_parse_check("[", "]")})"""


def shallow_record_sql(text: str) -> str:
    """Build SQL that parses the top level of a valid JSON object into a variant.

    Nested values and oversized numbers are replaced with small placeholders.
    """
    keys, values = (
        f"regexp_extract_all(read.top, r'{_MEMBER_PATTERN}', {group})"
        for group in (1, 2)
    )
    members = f"""sort_array(transform(
        zip_with({keys}, {values}, (k, v) -> struct({_decode_string_sql("k")} AS key, v AS json)),
        (m, place) -> struct(m.key AS key, place AS place, m.json AS json)))"""
    record = f"""transform(array({members}), sorted -> to_variant_object(map_from_entries(transform(
        filter(sorted, (m, place) -> m.key IS DISTINCT FROM get(sorted, place + 1).key),
        m -> struct(m.key AS key, {_parse_value_sql("m.json")} AS value)))))[0]"""
    # Keep only the top level, reducing each non-empty array or object to its opening bracket.
    return f"""aggregate(
        regexp_extract_all({text}, r'{_TOKEN_PATTERN}', 0),
        struct(0 AS depth, '' AS top),
        (read, piece) -> struct(
            read.depth + int(piece IN ('[', '{{')) - int(piece IN (']', '}}')) AS depth,
            if(read.depth = 1 AND piece != '}}', read.top || piece, read.top) AS top),
        read -> {record})"""


def _decode_string_sql(string: str) -> str:
    return f"from_json('[' || {string} || ']', 'array<string>', {_OPTIONS})[0]"


def _parse_value_sql(json: str) -> str:
    placeholder = f"""CASE left({json}, 1) WHEN '[' THEN '[0]' WHEN '{{' THEN '{{"":0}}'
                        ELSE if(double({json}) = 0, '0', '1') END"""
    return f"""if(left({json}, 1) = '"', CAST({_decode_string_sql(json)} AS variant),
                  coalesce(try_parse_json({json}), parse_json({placeholder})))"""
