"""Tests for URL filtering. All URLs and pages are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from urllib.parse import urljoin

import pytest

from shardloom.llm import corpus, queries
from shardloom.llm.url_filter import RULES_SCHEMA, apply_url_rules
from shardloom.llm.urls import extract_declared_targets
from tests.llm import support
from tests.llm.support import create_df, with_conflicting_columns

PAGE_SCHEMA = corpus.SCHEMAS["pages"]


def reference_rule_match(url, rules):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (support.ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (-len(domain + prefix), action, domain + prefix)
        for domain, prefix, action in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, action, rule = min(matching_rules, default=(0, "allow", None))
    return host, path, rule, action


def make_canonical_link_html(url):
    return f'<html><head><link href="{url}" rel="canonical"></head></html>'


def test_sample_pages_use_longest_matching_rule(spark, sample_tables):
    pages = support.read_sample_rows(sample_tables, "pages", "page_id", "url")
    result = queries.url_verdicts(spark, sample_tables).collect()
    expected = [
        (page_id, *reference_rule_match(url, corpus.URL_RULES))
        for page_id, url in pages
    ]
    assert sorted(row[:5] for row in result) == sorted(expected)


def test_edge_case_urls_with_rules_above_broadcast_threshold(spark, tiny_broadcasts):
    rules = [
        *corpus.URL_RULES,
        ("a.org", "/x", "block"),
        ("org", "/x/y", "allow"),
        *((f"site{i}.test", "/" + "p" * i, "block") for i in range(30)),
    ]
    urls = [
        *(
            None,
            None,
            "",
            "example.net/en/",
            "://",
            "http:///x",
            "http://net",
            "http://net/",
        ),
        *(
            "HTTP://A.Example.NET/EN/",
            "x://notexample.net/en/",
            "http://example.net:80/en/",
        ),
        *(
            "http://example.com?/de/",
            "http://example.com/de/#a?b",
            "http://É.org/fr/\n",
        ),
        *(
            "http://a.org/x/y",
            "http://a.org/x/z",
            "http://x.site7.test/" + "p" * 100_000,
        ),
    ]
    pages = [(i % 5 or None, url, None) for i, url in enumerate(urls)] * 2
    ignored_rules = [(None, "/", "block"), ("org", "/", None)]

    result = apply_url_rules(
        with_conflicting_columns(create_df(spark, pages, PAGE_SCHEMA)),
        create_df(spark, rules + rules[:2] + ignored_rules, RULES_SCHEMA),
        assume_customary=False,
    ).collect()

    expected = [
        (page_id, *reference_rule_match(url, rules)) for page_id, url, _ in pages
    ]
    # A bare host has no path for a rule to match, but it is an alias of the host's root page.
    expected = [
        (*row[:4], "block") if row[1:3] == ("net", "") else row for row in expected
    ]
    assert Counter(row[:5] for row in result) == Counter(expected)


def test_block_propagates_to_aliases_unless_one_is_allowed(spark):
    refresh_html = "<META HTTP-EQUIV=Refresh content='0; URL=//mirror.test/a'>"
    pages = {
        "mirror": (
            "http://mirror.test/a#top",
            make_canonical_link_html("https://bad.test/a"),
            "block",
        ),
        "refresh": ("http://hop.test/", refresh_html, "block"),
        "customary": ("http://www.mirror.test/a/?utm_source=x", "", "block"),
        "far": ("http://short.test/0", None, "block"),
        "commented": (
            "http://c.test/",
            f"<!-- {make_canonical_link_html('http://bad.test/a')} -->",
            "allow",
        ),
        "allowed": (
            "http://good.test/b",
            make_canonical_link_html("http://bad.test/b"),
            "allow",
        ),
        "vouched for": (
            "http://other.test/b",
            make_canonical_link_html("http://bad.test/b"),
            "allow",
        ),
        "blocked itself": ("http://bad.test/b", "x" * 1_000_000, "block"),
        "no url": (None, make_canonical_link_html("http://bad.test/a"), "allow"),
    }
    chain = [(f"http://short.test/{i}", f"http://short.test/{i + 1}") for i in range(3)]
    redirects = [
        *chain,
        (chain[-1][1], "http://bad.test/c"),
        (None, "http://bad.test/"),
    ]
    rules = [("bad.test", None, "block"), ("good.test", "/", "allow")]

    result = apply_url_rules(
        create_df(
            spark,
            [(i, *page[:2]) for i, page in enumerate(pages.values())],
            PAGE_SCHEMA,
        ),
        create_df(spark, rules, RULES_SCHEMA),
        create_df(spark, redirects, "source string, target string"),
    ).collect()

    rows_by_case = {list(pages)[row.page_id]: row for row in result}
    assert {name: row.verdict for name, row in rows_by_case.items()} == {
        name: page[2] for name, page in pages.items()
    }
    assert (rows_by_case["far"].rule, rows_by_case["far"].alias_rule) == (
        None,
        "bad.test",
    )


def test_random_alias_graph_matches_reference(spark):
    rng = random.Random(0)
    rules = [("bad.test", "/", "block"), ("good.test", "/", "allow")]
    hosts = rng.choices(["bad.test", "good.test", "other.test"], [4, 1, 25], k=600)
    urls = [f"http://{host}/{n}" for n, host in enumerate(hosts)]
    canonical_urls = {url: rng.choice(urls) for url in rng.sample(urls[:400], 150)}
    redirects = [tuple(rng.sample(urls, 2)) for _ in range(150)]
    pages = [
        (n, url, make_canonical_link_html(canonical_urls.get(url, url)))
        for n, url in enumerate(urls[:400])
    ]

    result_df = apply_url_rules(
        create_df(spark, pages, PAGE_SCHEMA).repartition(4),
        create_df(spark, rules, RULES_SCHEMA),
        create_df(spark, redirects, "source string, target string"),
    )

    roots = support.find_connected_components(
        [*canonical_urls.items(), *redirects, *zip(urls, urls)]
    )
    direct_actions = {
        url: reference_rule_match(url, rules)[3]
        for url in urls
        if reference_rule_match(url, rules)[2]
    }

    def get_expected_verdict(url):
        alias_actions = {
            action
            for alias, action in direct_actions.items()
            if roots[alias] == roots[url]
        }
        return direct_actions.get(
            url, "block" if alias_actions == {"block"} else "allow"
        )

    rows = sorted(result_df.collect())
    assert [row.verdict for row in rows] == [
        get_expected_verdict(url) for url in urls[:400]
    ]
    assert {row.alias_rule for row in rows} == {None, "bad.test/", "good.test/"}


def test_relative_link_resolution_matches_urljoin(spark):
    base_url = "https://a.test/b/c/d?q"
    hrefs = [
        "g",
        "./g",
        "g/",
        "/g",
        "//g/h",
        "?y",
        "g?y/../x",
        "..",
        "../g",
        "../../../g",
    ]
    pages_df = create_df(
        spark,
        [(0, base_url, make_canonical_link_html(href)) for href in hrefs],
        PAGE_SCHEMA,
    )
    resolved = pages_df.select(extract_declared_targets("url", "html")).collect()
    assert [row[0] for row in resolved] == [[urljoin(base_url, href)] for href in hrefs]


def test_handles_empty_input_and_rejects_unknown_actions(spark):
    empty_df = create_df(spark, [], PAGE_SCHEMA)
    assert not apply_url_rules(empty_df, create_df(spark, [], RULES_SCHEMA)).collect()
    with pytest.raises(Exception, match="action must be"):
        apply_url_rules(
            empty_df, create_df(spark, [("a.test", "/", "deny")], RULES_SCHEMA)
        )
