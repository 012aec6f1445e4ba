"""Column expressions for text and text spans. All of them run inside the JVM.

A span is a struct of zero-based code point offsets: ``start`` (inclusive) and ``end`` (exclusive).
"""

from __future__ import annotations

import operator
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    element_at,
    get,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from shardloom.functions import ColumnOrName

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHUNK_CHARACTERS = 1024


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def text_bytes(text: ColumnOrName) -> Column:
    return sanitize_text(text).cast("binary")


def word_count(text: ColumnOrName) -> Column:
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("bigint")


def ascii_lower(text: ColumnOrName) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return get(transform(array(value), body), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers.

    Uses a Hillis-Steele scan, which doubles the offset at each step. Appending to an array one
    element at a time would take quadratic time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(acc, lambda x, i: combine(x, _get_or_zero(acc, i - offset)))

    def scan(initial: Column) -> Column:
        last_step = log2(size(initial) + 1).cast("int")
        return aggregate(sequence(lit(0), last_step), initial, scan_step)

    return let(values, scan)


def _get_or_zero(values: Column, index: Column) -> Column:
    return coalesce(get(values, index), lit(0))


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a pattern as spans.

    Each span also includes the matched ``value`` and the text ``before`` and ``after`` it, up to
    the adjacent match.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        strides = transform(
            matches, lambda value, i: length(get(gaps, i)) + length(value)
        )
        return transform(
            prefix_scan(strides, operator.add),
            lambda end, i: named_struct(
                start=end - length(get(matches, i)),
                end=end,
                value=get(matches, i),
                before=get(gaps, i),
                after=get(gaps, i + 1),
            ),
        )

    def build_spans_if_any(matches: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans_if_any)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Spans must be sorted by start."""

    def merge(max_ends: Column) -> Column:
        def is_group_start(i: Column) -> Column:
            return coalesce(get(spans, i)["start"] > get(max_ends, i - 1), lit(True))

        first_spans = F.filter(spans, lambda span, i: is_group_start(i))
        ends = F.filter(max_ends, lambda end, i: is_group_start(i + 1))
        return zip_with(
            first_spans,
            ends,
            lambda span, end: named_struct(start=span["start"], end=end),
        )

    return let(prefix_scan(spans["end"], greatest), merge)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with ``replacement(span)``. Spans must be sorted by start.

    Overlapping spans are replaced as one, using the first span's replacement. Seeking to a string
    offset requires a linear scan, so the text is first split into fixed-size chunks.
    """

    def rebuild_text(chunks: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first, last = (
                (offset / _CHUNK_CHARACTERS).cast("int") for offset in (start, end)
            )
            covering_chunks = transform(sequence(first, last), lambda i: get(chunks, i))
            return array_join(covering_chunks, "").substr(
                start % _CHUNK_CHARACTERS + 1, end - start
            )

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = _get_or_zero(max_ends, i - 1)
            segment = concat(slice_text(prev_end, span["start"]), replacement(span))
            return when(span["start"] >= prev_end, segment)

        suffix = slice_text(element_at(max_ends, -1), size(chunks) * _CHUNK_CHARACTERS)
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def replace_if_any(sorted_spans: Column) -> Column:
        rebuilt = let(
            regexp_extract_all(
                sanitize_text(text), lit(f"(?s).{{1,{_CHUNK_CHARACTERS}}}+"), 0
            ),
            lambda chunks: let(
                prefix_scan(sorted_spans["end"], greatest),
                lambda max_ends: rebuild_text(chunks, sorted_spans, max_ends),
            ),
        )
        return when(size(sorted_spans) > 0, rebuilt).otherwise(text)

    return let(spans, replace_if_any)
