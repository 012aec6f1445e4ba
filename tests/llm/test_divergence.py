from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa

from shardloom.llm import divergence, queries
from shardloom.llm.divergence import audit_sources, partial_counts
from tests.llm import support
from tests.llm.support import generate_text, create_df, with_conflicting_columns

DOC_SCHEMA = "text string, lang string, source string"


def reference_audit(rows, min_docs, n_terms):
    term_freqs = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", support.ascii_lower(text)
        )
        term_freqs[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def smoothed_probs(counts, vocab):
        total = sum(counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}

    def term_divergence(p, q):
        return (p - q) ** 2 // (p + q)

    result = []
    for lang, sources in term_freqs.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_docs]
        q = smoothed_probs(sum(sources.values(), Counter()), vocab)
        probs = {
            source: smoothed_probs(counts, vocab) for source, counts in sources.items()
        }
        for source, p in probs.items():
            pairs = {
                o: sum(term_divergence(p[t], probs[o][t]) for t in vocab)
                for o in probs
                if o != source
            }
            terms = {
                t: term_divergence(p[t], q[t])
                for t in vocab
                if sources[source][t] and p[t] > q[t]
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, n_terms),
            ):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                result += [
                    (lang, source, part, i, scores[i], n)
                    for n, i in enumerate(ranked, 1)
                ]
    return sorted(result)


def test_sample_corpus_matches_sql(spark, sample_tables):
    expected = support.fetch_sql_rows(queries.SOURCE_DIVERGENCES_SQL, sample_tables)
    assert (
        sorted(queries.source_divergences(spark, sample_tables).collect()) == expected
    )


def test_edge_cases_match_reference_across_shards(spark, tiny_broadcasts):
    sources = ["hot", "hot", None, "", "é", "😀", "￿"]
    texts = [text for _, text in support.make_edge_case_documents()] + [
        generate_text(300, n) for n in range(40)
    ]
    rows = [
        (text, [None, "", "en"][n % 3], sources[n % 7]) for n, text in enumerate(texts)
    ]
    rows += [
        (None, "en", "silent"),
        ("12 ?", "none kept", "a"),
        ("once", "none kept", "b"),
    ]
    rows += [
        ("Tie_tye É é", "tied", "a"),
        ("other", "tied", "b"),
        ("x", "alone", "a"),
    ] * 3

    result = audit_sources(
        with_conflicting_columns(create_df(spark, rows, DOC_SCHEMA)),
        3,
        4,
        shard_cells=50,
    )

    assert sorted(result.collect()) == reference_audit(rows, 3, 4)


def test_partial_counts_flush_at_buffer_limit():
    batch = pa.record_batch(
        {"lang": ["en"] * 2, "source": ["s"] * 2, "text": ["A a, b", "a"]}
    )

    def collect_counts(max_buffer_bytes):
        table = pa.Table.from_batches(
            partial_counts(iter([batch] * 3), max_buffer_bytes)
        )
        return sorted(tuple(row.values())[2:] for row in table.to_pylist())

    assert collect_counts(1 << 20) == [("a", 9, 6), ("b", 3, 3)]
    assert collect_counts(1) == [("a", 3, 2)] * 3 + [("b", 1, 1)] * 3


def test_probabilities_are_exact_for_large_counts(spark):
    term_freq, total = 3 * 10**13 + 1, 7 * 10**13
    counts = spark.sql(
        f"SELECT 'en' lang, 's' source, 'the' term, {term_freq} n_uses, {term_freq} lang_uses"
    )
    totals = spark.sql(
        f"SELECT 'en' lang, 's' source, {total} total, {total} lang_total, 5L n_kept, 1L n_sources"
    )
    row = (
        divergence._shard_term_probabilities(counts, totals, 100)
        .filter("term = 'the'")
        .first()
    )
    assert row.p == row.q == 1 + 10**9 * (term_freq + 2) // (total + 10)


def test_empty_input(spark):
    assert not audit_sources(create_df(spark, [], DOC_SCHEMA)).collect()
