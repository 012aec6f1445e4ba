"""URL filtering with block and allow rules that propagate to every alias of a URL.

URLs are aliases if they are in the same connected component of the undirected graph of redirects
and canonical links. This stops a blocked site from bypassing the filter via a short link or mirror.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    sha2,
    size,
    substring_index,
    unhex,
    when,
    zeroifnull,
)

from shardloom.llm.columns import ascii_lower, let
from shardloom.llm.components import connected_components
from shardloom.llm.joins import with_group_aggregates
from shardloom.llm.urls import (
    extract_host_path_query,
    guess_redirect_target,
    extract_declared_targets,
    extract_host,
    extract_path,
)
from shardloom.operators.skew import lookup
from shardloom.runtime.workspace import materialize, stored

RULES_SCHEMA = "host string, path string, action string"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    assume_customary: bool = True,
) -> DataFrame:
    """Assign an ``allow`` or ``block`` verdict to each row of ``pages`` (page_id, url, html).

    A rule (host, path, action) matches URLs on its host or a subdomain by path prefix. The longest
    matching rule applies, with ties resolved in favor of allow. A page with no matching rule
    inherits from its aliases: it is allowed if a rule allows any of them, otherwise blocked if a
    rule blocks any, and allowed by default. Aliases do not have to appear in ``pages``.

    Edges come from the HTML and from ``redirects`` (source, target), e.g. a crawler log. With
    ``assume_customary``, pages that declare no target fall back to ``guess_redirect_target``.

    Returns page_id, host, path, rule, verdict and alias_rule (the rule inherited from an alias).
    Other columns are dropped. Duplicate rows and null IDs are evaluated normally. A URL without a
    host has no rule or alias. Rules without a host or action are ignored, rules without a path
    match every path, and an unknown action raises an error.
    """
    targets = extract_declared_targets("url", "html")
    if assume_customary:
        fallback = array(guess_redirect_target("url"))
        targets = let(
            targets,
            lambda declared: when(size(declared) > 0, declared).otherwise(fallback),
        )
    row_id = monotonically_increasing_id()
    with stored(
        pages.select("page_id", "url", row_id.alias("row"), targets.alias("targets"))
    ) as parsed:
        edges = parsed.selectExpr("url AS source", "explode(targets) AS target")
        if redirects is not None:
            edges = edges.unionByName(redirects.select("source", "target"))
        edges = edges.filter(
            extract_host_path_query("source") != extract_host_path_query("target")
        )
        roots = connected_components(
            edges.select(_hash_url("source"), _hash_url("target"))
        )

        edge_urls = edges.selectExpr("explode(array(source, target)) AS url")
        urls = parsed.drop("targets").unionByName(edge_urls, allowMissingColumns=True)
        with_rules = _with_most_specific_rule(urls, rules).withColumn(
            "node", _hash_url("url")
        )
        with_roots = materialize(
            lookup(with_rules, roots, ["node"], "left")
            .withColumn("root", coalesce("root", "node"))
            .drop("node")
        )
    # 'allow' sorts before 'block', which gives it precedence among aliases.
    with_inherited = with_group_aggregates(
        with_roots, ["root"], F.min("own").alias("inherited")
    )
    return with_inherited.filter("row IS NOT NULL").select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "own.rule",
        expr("coalesce(own.action, inherited.action, 'allow') AS verdict"),
        expr("if(own IS NULL, inherited.rule, NULL) AS alias_rule"),
    )


def _hash_url(url: str) -> Column:
    """Hash a URL's host, path and query into a fixed-size 16-byte key."""
    return unhex(
        sha2(coalesce(extract_host_path_query(url), lit("")), 256).substr(1, 32)
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    action = when(col("action").isin("allow", "block"), col("action")).otherwise(
        raise_error("a rule's action must be 'allow' or 'block'")
    )
    valid_rules = rules.filter("host != '' AND action IS NOT NULL")
    group_keys = ascii_lower("host").alias("domain"), expr(
        "coalesce(path, '') AS prefix"
    )
    return valid_rules.groupBy(*group_keys).agg(F.min(action).alias("action"))


def _with_most_specific_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Deduplicate rows and add ``own``, the most specific matching (action, rule), or null.

    Each URL is joined on its host and parent domains, with its path truncated to each prefix length
    in that domain's rules. The cost per URL therefore does not grow with the number of rules.
    """
    rules = materialize(_deduplicate_rules(rules))
    prefix_lengths = materialize(
        rules.groupBy("domain").agg(collect_set(length("prefix")).alias("lengths"))
    )
    max_labels = (
        rules.agg(F.max(regexp_count("domain", lit(r"\.")) + 1)).first()[0] or 1
    )
    domains = let(
        extract_host("url"),
        lambda host: array_distinct(
            array(*(substring_index(host, ".", -n) for n in range(1, max_labels + 1)))
        ),
    )
    with_domains = lookup(
        urls.withColumn("domain", explode(domains)), prefix_lengths, ["domain"], "left"
    )
    with_lengths = with_domains.select(
        *urls.columns, "domain", explode_outer("lengths").alias("n")
    )
    with_prefixes = with_lengths.withColumn(
        "prefix", left(extract_path("url"), zeroifnull("n"))
    )
    candidates = lookup(with_prefixes, rules, ["domain", "prefix"], "left")
    best_match = expr("""min_by(struct(action, concat(domain, prefix) AS rule),
                  struct(-length(domain) - length(prefix), action, -length(domain)))
           FILTER (WHERE action IS NOT NULL)""")
    return candidates.groupBy(*urls.columns).agg(best_match.alias("own"))
