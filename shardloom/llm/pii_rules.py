"""Rule-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    length,
    lit,
    regexp_replace,
    sequence,
    transform,
    translate,
    when,
)

from shardloom.llm.columns import let, find_match_spans, named_struct

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    def add_digit(acc: Column, position: Column) -> Column:
        digit = digits.substr(-position, lit(1))
        doubled = translate(digit, "0123456789", "0246813579")
        return acc + when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    return aggregate(sequence(lit(1), length(digits)), lit(0), add_digit) % 10 == 0


def _is_card(value: Column) -> Column:
    return let(
        _digits(value),
        lambda digits: when(length(digits).between(14, 19), _passes_luhn(digits)),
    )


# Regex and validator for each kind. Quantifiers are possessive and a match never starts inside a
# run of matching characters, so long runs take linear time and cannot overflow the stack.
_FORMATS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": (
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"),
    ),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_digits(value)).between(10, 15),
    ),
}

KINDS = tuple(_FORMATS)


def may_contain_pii(text: Column) -> Column:
    """Check for a digit or an @, as a cheap prefilter before running the full regexes."""
    return text.rlike("[0-9@]")


def rule_spans(text: Column) -> Column:
    """Return the spans matched by the format rules, grouped by kind.

    Matches of the same kind do not overlap. A match that fails validation is dropped, and its
    substrings are not retried.
    """

    def find_spans(kind: str) -> Column:
        pattern, is_valid = _FORMATS[kind]
        return transform(
            F.filter(
                find_match_spans(text, pattern), lambda match: is_valid(match["value"])
            ),
            lambda match: named_struct(
                start=match["start"],
                end=match["end"],
                kind=lit(kind),
                learned=lit(False),
            ),
        )

    return when(may_contain_pii(text), concat(*map(find_spans, KINDS))).otherwise(
        array()
    )
