from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from shardloom.llm import queries
from shardloom.llm.ball_tree import BallTreeNode, TopKSearch
from shardloom.llm.lexical_search import rank_documents
from shardloom.operators.terms.sparse import SparseRows
from tests.llm import support
from tests.llm.support import create_documents_df, generate_text


def reference_term_counts(text):
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    return Counter(re.findall(pattern, support.ascii_lower(text)))


def reference_ranking(asked, docs, k):
    doc_tfs = [
        (doc_id, tfs) for doc_id, text in docs if (tfs := reference_term_counts(text))
    ]
    n_docs = len(doc_tfs)
    n_terms = sum(tfs.total() for _, tfs in doc_tfs)
    doc_freqs = Counter(term for _, tfs in doc_tfs for term in tfs)

    def bm25_score(query, tfs):
        length_norm = 75 + 25 * tfs.total() * n_docs // n_terms
        return sum(
            query[term]
            * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * tfs[term] // (1000 * tfs[term] + 12 * length_norm))
            for term in query.keys() & tfs.keys()
        )

    hits = []
    for query_id, text in asked:
        query = reference_term_counts(text)
        top_k = sorted(
            (-bm25_score(query, tfs), i) for i, tfs in doc_tfs if i is not None
        )[:k]
        hits += [
            (query_id, n, i, -neg_score)
            for n, (neg_score, i) in enumerate(top_k, 1)
            if neg_score
        ]
    return sorted(hits)


def create_queries_df(spark, rows):
    return create_documents_df(spark, rows).withColumnRenamed("doc_id", "query_id")


def search_matrix(matrix, query, k, leaf_docs):
    rows, columns = np.nonzero(matrix)
    vectors = SparseRows(np.bincount(rows), columns, matrix[rows, columns])
    search = TopKSearch(np.flatnonzero(query), query[query > 0], k)
    search.descend(BallTreeNode.around(np.arange(len(matrix)), vectors, leaf_docs))
    top_k = sorted(enumerate((matrix @ query).tolist()), key=lambda hit: -hit[1])[:k]
    assert search.hits() == [hit for hit in top_k if hit[1]]
    return search


def test_sample_corpus_matches_sql(spark, sample_tables):
    expected = support.fetch_sql_rows(queries.BEST_MATCHES_SQL, sample_tables)
    assert sorted(queries.benchmark_matches(spark, sample_tables).collect()) == expected


def test_edge_cases_match_reference_across_blocks(spark):
    docs = support.make_edge_case_documents()
    docs += [
        (100 + n, generate_text(30, n) if n % 3 else "one A-b, c9") for n in range(600)
    ]
    query_rows = [
        *enumerate([None, "", "?", "unheard", "ONE one", "École 😀 école x y", "c9 b"])
    ]
    query_rows += [
        (-1, generate_text(80, 1)),
        (9, generate_text(90, 2)),
        (10, generate_text(50_000, 5)),
    ]

    hits = rank_documents(
        create_queries_df(spark, [*query_rows, query_rows[4], (6, "a"), (None, "one")]),
        create_documents_df(spark, docs),
        k=7,
        block_bytes=150_000,
    )

    assert sorted(hits.collect()) == reference_ranking(query_rows, docs, 7)


@given(
    arrays(np.int64, (30, 5), elements=st.sampled_from([0, 1, 2, 999_999, 1_000_000])),
    arrays(np.int64, 5, elements=st.sampled_from([0, 1, 3, 10**12, 10**12 + 1])),
)
def test_rounding_never_prunes_hits_or_ties(matrix, query):
    matrix[:, 0] += ~matrix.any(axis=1)
    search_matrix(matrix, query, k=3, leaf_docs=1)


def test_prunes_distant_subtrees_containing_query_terms():
    rng = np.random.default_rng(0)
    centroids = 1000 * (rng.random((16, 200)) < 0.1)
    matrix = centroids[rng.integers(16, size=2000)] + rng.integers(1, 30, (2000, 200))
    assert search_matrix(matrix, centroids[0], k=10, leaf_docs=16).n_scored < 400


def test_empty_input(spark):
    rows = [(1, "one")]
    for query_rows, docs in [
        ([], rows),
        (rows, []),
        ([(1, None)], rows),
        (rows, [(1, None)]),
    ]:
        assert not rank_documents(
            create_queries_df(spark, query_rows), create_documents_df(spark, docs), 3
        ).collect()
