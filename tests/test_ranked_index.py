from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shardloom.operators.terms.block_max import BlockMaxSearch, PostingBlocks
from shardloom.operators.terms.inverted_index import hash_to_bucket
from shardloom.operators.terms.ranked_index import RankedIndex
from shardloom.sources.tables import read_table


def make_posting_blocks(weights, doc_ids):
    """Split each column of a document-term matrix into blocks of up to three postings."""
    rows = [
        dict(term=str(term), block_no=block_no, doc_ids=ids, weights=column[ids])
        | {"max_weight": column[ids].max()}
        for term, column in enumerate(weights.T)
        for block_no, ids in enumerate(
            np.split(doc_ids[column[doc_ids] > 0], range(3, 99, 3))
        )
        if len(ids)
    ]
    return PostingBlocks.from_arrow(pa.RecordBatch.from_pylist(rows[::-1]))


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 12))
def test_block_skipping_preserves_top_k_including_ties(seed, k):
    rng = np.random.default_rng(seed)
    weights = rng.choice([0, 0, 0, 0.1, 0.2, 0.3, 0.3 + 1e-8, 0.9], (60, 5))
    query_weights = rng.choice([0.1, 0.5, 1], 5)
    search = BlockMaxSearch(
        {str(term): weight for term, weight in enumerate(query_weights)}, k
    )

    for partition in range(3):
        search.run(make_posting_blocks(weights, np.arange(partition, 60, 3)))

    scores = weights @ query_weights
    assert (
        search.doc_ids.tolist()
        == np.argsort(-scores.round(6), kind="stable")[:k].tolist()
    )
    assert np.allclose(search.scores, scores[search.doc_ids], rtol=1e-12)


def test_common_term_blocks_are_scored_only_where_rare_term_matches(spark, tmp_path):
    text_expr = "concat_ws(' ', 'w' || id, if(id > 999, 'common', ''), if(id % 999 = 500, 'rare', ''))"
    index = RankedIndex.build(
        spark.range(5000).selectExpr("id doc_id", f"{text_expr} text"), tmp_path
    )
    query_terms = spark.createDataFrame([("common",), ("rare",)], "term string")
    required_buckets = {
        f"bucket={row[0]}"
        for row in query_terms.select(hash_to_bucket("term", 8)).collect()
    }
    for file in tmp_path.glob("blocks/bucket=*/*.parquet"):
        if file.parent.name not in required_buckets:
            file.write_bytes(b"damaged on purpose, so that reading it would fail")

    ranking = index.search(
        spark.sql("SELECT 1L query_id, 'Rare common' query_text"), k=2
    )

    assert [hit.doc_id for hit in sorted(ranking.hits.collect())] == [1499, 2498]
    assert (ranking.n_blocks_scored, ranking.n_blocks_skipped) == (1 + 4, 32 - 4)
