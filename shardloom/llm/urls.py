"""Column functions for parsing URLs and extracting canonical and redirect targets from HTML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    trim,
    when,
)

from shardloom.functions import ColumnOrName
from shardloom.llm.columns import ascii_lower

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched only to skip the tags inside them.
_LINK_OR_META_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
# Tracking parameters identify the traffic source and do not affect page content.
_TRACKING_PARAMS_PATTERN = r"(?i)(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*&?"


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host is the text after the first ``://``, up to the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path, up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def extract_host_path_query(url: ColumnOrName) -> Column:
    """Return the concatenated host, path and query, or null if the URL has no host."""
    path = regexp_replace(extract_path(url), r"\A\z", "/")
    return when(
        _extract_url_part(url, 1) != "",
        concat(extract_host(url), path, _extract_url_part(url, 3)),
    )


def guess_redirect_target(url: ColumnOrName) -> Column:
    """Guess a URL's redirect target from common canonicalization conventions.

    Strips a leading ``www.`` or ``m.``, an index page, a trailing slash and tracking parameters.
    """
    host = regexp_replace(extract_host(url), r"^(?:www|m)\.(?=[^.]+\.)", "")
    path = regexp_replace(extract_path(url), r"/(?:index\.(?:html?|php))?\z", "")
    query = regexp_replace(
        regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAMS_PATTERN, ""),
        r"[?&]\z",
        "",
    )
    return concat(lit("https://"), host, path, query)


def extract_declared_targets(url: ColumnOrName, html: ColumnOrName) -> Column:
    """Extract a page's canonical link and meta refresh targets as absolute URLs."""

    def extract_reference(tag: Column) -> Column:
        is_canonical = tag.rlike("(?i)^link") & _extract_attribute(tag, "rel").rlike(
            r"(?i)\bcanonical\b"
        )
        is_refresh = lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        refresh_url = regexp_extract(
            _extract_attribute(tag, "content"), r"(?i)url\s*=\s*['\"]?([^'\"]*)", 1
        )
        target = when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )
        return replace(trim(target), lit("&amp;"), lit("&"))

    tags = regexp_extract_all(coalesce(html, lit("")), lit(_LINK_OR_META_PATTERN), 1)
    references = F.filter(
        transform(array_remove(tags, ""), extract_reference), lambda ref: ref != ""
    )
    return transform(array_distinct(references), lambda ref: _resolve_url(ref, url))


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
    return btrim(value, lit("\"'"))


def _resolve_url(reference: Column, base: ColumnOrName) -> Column:
    """Resolve a possibly relative reference against the ``base`` URL."""
    origin = concat(lit("https://"), extract_host(base))
    path = concat(
        _folder(extract_path(base)), lit("/"), regexp_extract(reference, "^[^?#]*", 0)
    )
    query_and_fragment = regexp_extract(reference, r"(?s)[?#].*", 0)
    return (
        when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), concat(lit("https:"), reference))
        .when(reference.startswith("/"), concat(origin, reference))
        .when(reference.startswith("?"), concat(origin, extract_path(base), reference))
        .when(
            reference.startswith("#"),
            concat(origin, extract_path(base), _extract_url_part(base, 3)),
        )
        .otherwise(concat(origin, _remove_dot_segments(path), query_and_fragment))
    )


def _folder(path: Column) -> Column:
    return regexp_extract(path, r"(?s)^(.*)/", 1)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "/.", acc)
            .when(segment == "/..", _folder(acc))
            .otherwise(concat(acc, segment))
        )

    terminated_path = regexp_replace(path, r"/\.\.?\z", "$0/")
    return aggregate(
        regexp_extract_all(terminated_path, lit("/[^/]*"), 0), lit(""), apply_segment
    )
