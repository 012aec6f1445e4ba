from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, xxhash64

from shardloom.llm import corpus, queries
from shardloom.llm.mixing import ANY, Mixture, allocate_quotas, mix_sources
from tests.llm import support
from tests.llm.support import create_df, with_conflicting_columns

SCHEMA = "doc_id bigint, domain string, lang string, source string, n_tokens bigint"


def collect_quotas(spark, token_counts, mixture):
    leaves = create_df(spark, token_counts.items(), "path array<string>, supply bigint")
    return {
        tuple(row.path): row.quota for row in allocate_quotas(leaves, mixture).collect()
    }


def reference_quotas(token_counts, mixture, budget, parent=()):
    """Recursively allocate a budget by weight, redistributing any excess over a child's capacity."""
    if len(parent) == len(mixture.levels):
        return {parent: budget}

    def weight(node):
        paths = [p for p in mixture.weights if len(p) == len(node)]
        matches = [
            p
            for p in paths
            if all(part in (ANY, value) for part, value in zip(p, node))
        ]
        return mixture.weights.get(
            min(matches, key=lambda p: p.count(ANY), default=None), 1
        )

    capacity, shares = Counter(), {}
    for path, n_tokens in token_counts.items():
        if path[: len(parent)] == parent:
            capacity[path[: len(parent) + 1]] += int(n_tokens * mixture.max_epochs)
    while capacity:
        rate = Fraction(budget - sum(shares.values()), sum(map(weight, capacity)))
        capped = [
            child for child in capacity if capacity[child] <= rate * weight(child)
        ]
        shares |= {
            child: min(capacity.pop(child), rate * weight(child))
            for child in capped or [*capacity]
        }
    child_quotas = (
        reference_quotas(token_counts, mixture, share, child)
        for child, share in shares.items()
    )
    return {leaf: quota for quotas in child_quotas for leaf, quota in quotas.items()}


@pytest.mark.parametrize("share", [0.2, 1.1])
def test_random_tree_quotas_match_reference(spark, share):
    rng = random.Random(share)
    paths = {tuple(rng.choices("abcde", k=3)): None for _ in range(70)}
    token_counts = {path: int(10 ** rng.uniform(2, 6)) for path in paths}
    weights = {path[: rng.randint(1, 3)]: rng.randint(1, 9) for path in paths}
    mixture = Mixture(
        weights=weights, tokens=int(share * sum(token_counts.values())), max_epochs=1.5
    )

    expected = reference_quotas(token_counts, mixture, mixture.tokens)

    # Each of the three levels rounds to whole tokens.
    assert collect_quotas(spark, token_counts, mixture) == pytest.approx(
        expected, abs=3
    )


def test_sample_corpus_meets_leaf_quotas_within_one_document(spark, sample_tables):
    domains = {
        source: name
        for name, sources in corpus.CURATED_SOURCES.items()
        for source in sources
    }
    doc_lengths = defaultdict(list)
    columns = ("text", "lang", "source")
    for text, lang, source in support.read_sample_rows(
        sample_tables, "documents", *columns
    ):
        doc_lengths[domains.get(source, "web"), lang, source].append(
            len(support.split_words(text))
        )
    token_counts = {leaf: sum(lengths) for leaf, lengths in doc_lengths.items()}
    budget = round(corpus.MIXTURE.corpus_share * sum(token_counts.values()))

    sampled_tokens = Counter()
    for row in queries.source_mixture(spark, sample_tables).collect():
        sampled_tokens[row.domain, row.lang, row.source] += row.n_tokens

    for leaf, quota in reference_quotas(token_counts, corpus.MIXTURE, budget).items():
        assert quota - 3 <= sampled_tokens[leaf] < quota + 3 + max(doc_lengths[leaf])


def test_unused_quota_is_redistributed_to_siblings_first(spark):
    token_counts = {
        ("web", "en", "small"): 50,
        ("web", "en", "large"): 10_000,
        ("web", "de", "large"): 10_000,
        ("books", "en", "small"): 20,
        ("books", None, "large"): 10_000,
        ("books", None, "banned"): 10_000,
        ("code", "en", "small"): 100,
    }
    weights = {("web",): 2, (ANY, "en"): 3, ("books", None, "banned"): 0}

    quotas = collect_quotas(
        spark, token_counts, Mixture(weights=weights, tokens=1400, max_epochs=2)
    )

    assert quotas == {
        ("code", "en", "small"): 200,
        ("web", "en", "small"): 100,
        ("web", "en", "large"): 500,
        ("web", "de", "large"): 200,
        ("books", "en", "small"): 40,
        ("books", None, "large"): 360,
    }


def test_quotas_sum_to_budget_or_available_tokens(spark):
    token_counts = {(str(i),): 10**12 + i for i in range(7)}
    assert (
        sum(
            collect_quotas(spark, token_counts, Mixture(("a",), tokens=10**12)).values()
        )
        == 10**12
    )
    assert (
        collect_quotas(spark, token_counts, Mixture(("a",), corpus_share=3))
        == token_counts
    )


def test_samples_each_leaf_in_seeded_epoch_order_until_quota_is_met(
    spark, tiny_broadcasts
):
    rows = [
        (i, "web", "en", "hot" if i % 10 else None, 1 + i % 17) for i in range(3000)
    ]
    docs = with_conflicting_columns(create_df(spark, rows, SCHEMA))
    mixture = Mixture(tokens=14_000, max_epochs=4, seed=5)

    sampled_rows = mix_sources(docs, mixture).collect()

    hash_cols = [xxhash64(lit(5), lit(epoch), "doc_id") for epoch in range(4)]
    queues = defaultdict(list)
    for doc_id, source, n, *sort_keys in docs.select(
        "doc_id", "source", "n_tokens", *hash_cols
    ).collect():
        queues[source] += [
            (epoch, sort_key, doc_id, n) for epoch, sort_key in enumerate(sort_keys)
        ]
    expected = []
    for queue in queues.values():
        remaining_quota = 7000
        for epoch, _, doc_id, n in sorted(queue):
            if remaining_quota > 0:
                expected.append((doc_id, epoch))
                remaining_quota -= n
    assert sorted((row.doc_id, row.epoch) for row in sampled_rows) == sorted(expected)
    assert {row.epoch for row in sampled_rows} == {0, 1, 2}
    support.assert_columns_preserved(sampled_rows[0], "epoch")


def test_edge_cases(spark):
    expected = [(1, None, None, None, 5)] * 2 + [
        (None, "a", "b", "c", n) for n in (None, -3, 10**9)
    ]
    rows = [*expected, (2, "no", "tokens", "here", 0)]
    result = mix_sources(create_df(spark, rows, SCHEMA), Mixture()).drop("epoch")
    assert Counter(result.collect()) == Counter(expected)
    assert not mix_sources(create_df(spark, [], SCHEMA), Mixture()).collect()


def test_sample_corpus_mixture_matches_domain_weights(spark, sample_tables):
    texts = support.read_sample_rows(sample_tables, "documents", "text")
    budget = corpus.MIXTURE.corpus_share * sum(
        len(support.split_words(text)) for (text,) in texts
    )

    result = queries.source_mixture(spark, sample_tables)

    shares = Counter()
    for row in result.collect():
        shares[row.domain] += row.n_tokens / budget
    for domain, target in {"web": 0.5, "news": 0.3, "books": 0.2}.items():
        assert target - 1e-4 <= shares[domain] <= 1.25 * target
    assert not support.uses_python_udf(result)


@pytest.mark.parametrize(
    "settings", [{"weights": {("a",): -1}}, {"weights": {(): 1}}, {"tokens": -1}]
)
def test_rejects_invalid_mixture_settings(settings):
    with pytest.raises(ValueError):
        Mixture(**settings)
