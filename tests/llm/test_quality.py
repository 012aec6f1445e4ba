from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shardloom.llm import corpus, queries
from shardloom.llm.decision_list import DecisionList
from shardloom.llm.quality import apply_quality_rules, learn_quality_rules, measure
from tests.llm import support
from tests.llm.support import create_documents_df, generate_text, create_df
from tests.support.compare import get_physical_plan

LABEL_SCHEMA = "doc_id bigint, quality int"


def reference_counts(text):
    words = support.split_words(text)
    lines = (text or "").split("\n")
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_indices = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(
            bool(support.split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_indices),
    )


def reference_decision_list(examples):
    """Learn rules from (features, is_target) pairs by sequential covering, trying every condition."""

    def filter_covered(rule, subset):
        return [
            e
            for e in subset
            if all((e[0][f] > threshold) == above for f, above, threshold in rule)
        ]

    def count_positives(subset):
        return sum(is_target for _, is_target in subset)

    def foil_gain(condition, subset):
        covered = filter_covered([condition], subset)
        n = count_positives(covered)
        return n and n * math.log2(
            n / len(covered) / (count_positives(subset) / len(subset))
        )

    conditions = [
        (f, above, n + 0.5) for f in "abc" for above in (True, False) for n in range(5)
    ]
    rules = []
    while count_positives(examples):
        class_counts, grow_set, prune_set, rule = Counter(), [], [], []
        for example in examples:
            class_counts[example[1]] += 1
            (grow_set if class_counts[example[1]] % 3 else prune_set).append(example)
        while (
            foil_gain(
                best := max(conditions, key=lambda c: foil_gain(c, grow_set)), grow_set
            )
            > 0
        ):
            rule.append(best)
            grow_set = filter_covered(rule, grow_set)
        prefixes = [rule[:n] for n in range(1, len(rule) + 1)]
        rule = max(
            prefixes,
            key=lambda prefix: sum(
                2 * e[1] - 1 for e in filter_covered(prefix, prune_set)
            ),
        )
        prune_matches = filter_covered(rule, prune_set)
        if not prune_matches or count_positives(prune_matches) < 0.75 * len(
            prune_matches
        ):
            break
        if count_positives(filter_covered(rule, examples)) < 3:
            break
        rules.append(tuple(rule))
        examples = [
            example for example in examples if not filter_covered(rule, [example])
        ]
    return tuple(rules)


@given(st.lists(st.text("ab é😀#| \n\n\r\x0b\x1c\u00a0", max_size=80), min_size=1))
def test_text_statistics_match_reference(texts):
    texts += ["a b a b a", *texts]
    actual = [tuple(row.values())[:5] for row in measure(pa.array(texts)).to_pylist()]
    assert actual == [reference_counts(text) for text in texts]


@pytest.mark.parametrize("seed", range(3))
def test_learned_rules_match_reference_sequential_covering(seed):
    rng = np.random.default_rng(seed)
    examples = np.rec.fromarrays(
        rng.integers(6, size=(3, 1500)).astype(float), names="a,b,c"
    )
    true_labels = (examples.a > 3) & (examples.b < 3) | (examples.c > 4) & (
        examples.a < 2
    )
    is_target = true_labels ^ (rng.random(1500) < 0.05)

    expected = reference_decision_list(
        [(dict(zip("abc", e)), t) for e, t in zip(examples, is_target)]
    )

    assert (
        len(expected) >= 2 and DecisionList.learn(examples, is_target).rules == expected
    )


def test_sample_corpus_statistics_are_computed_without_shuffle(spark, sample_tables):
    texts = dict(support.read_sample_rows(sample_tables, "documents", "doc_id", "text"))
    result = queries.quality_verdicts(spark, sample_tables)
    assert "Exchange" not in get_physical_plan(result)
    rows = result.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row[1:6] == reference_counts(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.rule is None)


def test_learned_rules_generalize_to_held_out_documents(spark, sample_tables):
    docs = corpus.read_corpus_table(spark, sample_tables, "documents")
    labels = corpus.read_corpus_table(spark, sample_tables, "labels")
    rules = learn_quality_rules(docs, labels.filter("doc_id % 3 != 0"))

    held_out_df = apply_quality_rules(
        docs.join(labels.filter("doc_id % 3 = 0"), "doc_id"), rules
    )
    confusion_matrix = Counter(
        held_out_df.filter("NOT base_failed").select("quality", "kept").collect()
    )

    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]


def test_conjunctions_are_recovered_from_noisy_labels():
    rng = np.random.default_rng(0)
    examples = np.rec.fromarrays(rng.random((4, 6000)), names="a,b,c,noise")
    true_labels = (examples.a > 0.7) & (examples.b <= 0.4) | (examples.c > 0.9)

    model = DecisionList.learn(examples, true_labels ^ (rng.random(6000) < 0.03))

    rules = [
        {(c.feature, c.above, round(c.value, 1)) for c in rule} for rule in model.rules
    ]
    assert sorted(rules, key=len) == [
        {("c", True, 0.9)},
        {("a", True, 0.7), ("b", False, 0.4)},
    ]
    assert DecisionList.learn(examples, np.ones(6000, bool)) == DecisionList()


def test_edge_case_documents_and_labels(spark):
    uppercase_docs = [(100 + i, generate_text(70, i).upper()) for i in range(20)]
    lowercase_docs = [(200 + i, generate_text(70, i)) for i in range(20)]
    edge_cases = support.make_edge_case_documents()
    labels = [(i, 0) for i, _ in uppercase_docs[:15]] + [
        (i, 1) for i, _ in lowercase_docs
    ]
    labels += [(100, 1), (None, 0), (6, None), (999, 0), (8, 1), (1, 1)]
    docs = create_documents_df(spark, edge_cases + lowercase_docs + uppercase_docs)

    rules = learn_quality_rules(
        docs, create_df(spark, labels, LABEL_SCHEMA), max_examples=32
    )
    result = apply_quality_rules(docs, rules).collect()

    assert [row.stats[:5] for row in result[: len(edge_cases)]] == [
        reference_counts(t) for _, t in edge_cases
    ]
    assert [row.doc_id for row in result if row.base_failed] == [
        1,
        2,
        3,
        4,
        5,
        None,
        -9,
    ]
    assert [row.doc_id for row in result if row.rule] == [i for i, _ in uppercase_docs]
    assert result[-1].rule.startswith("capital_share > ")
    support.assert_columns_preserved(result[0], "stats", "rule", "kept")


def test_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    rules = learn_quality_rules(empty_df, create_df(spark, [], LABEL_SCHEMA))
    assert rules == DecisionList()
    assert not apply_quality_rules(empty_df, rules).collect()
