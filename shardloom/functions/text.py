"""Column expressions for tokenizing text and extracting URL hosts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    when,
)

from shardloom.functions import ColumnOrName


def terms(text: ColumnOrName) -> Column:
    """Tokenize lowercased text into maximal runs of Unicode letters and numbers; never null."""
    lowercased = lower(coalesce(text, lit("")))
    return regexp_extract_all(lowercased, lit(r"[\p{L}\p{N}]+"), 0)


def url_host(url: ColumnOrName) -> Column:
    """Extract the lowercased host between the first ``://`` and the port, path, query or fragment."""
    host = lower(regexp_extract(url, r"://([^/?#:]*)", 1))
    return when(contains(url, lit("://")), host)
