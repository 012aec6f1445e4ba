"""High-level search operators: site-restricted search, text search, range search and rank fusion."""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, size

from shardloom.encoders import HASH_64, EncoderSpec
from shardloom.encoders.hashing import HashingEncoder
from shardloom.functions.text import terms, url_host
from shardloom.operators.embedding import embed
from shardloom.operators.search.nearest import (
    Scoring,
    top_k_hits,
    nearest,
    nearest_in_cells,
)
from shardloom.operators.skew import fetch, lookup
from shardloom.runtime import storage
from shardloom.runtime.batches import Batches, from_matrix, map_batches, to_matrix
from shardloom.runtime.workspace import new_scratch_location, ship_package
from shardloom.sources.tables import write_table

# The damping constant of reciprocal rank fusion (Cormack et al., 2009).
RRF_RANK_CONSTANT = 60

_FUSION_DECIMALS = 9
_QUERIES_PER_CHUNK = 256


def with_urls(hits: DataFrame, docs: DataFrame) -> DataFrame:
    """Look up the url of each hit, which is cheaper than carrying every url through a search."""
    joined = fetch(hits, docs.select("doc_id", "url"), ["doc_id"])
    return joined.select("query_id", "hit_rank", "doc_id", "url", "score")


def search_sites(queries: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """For each query with a ``site``, return the top ``k`` documents whose url has that host.

    The site filter is applied before ranking, so documents from other sites never displace a hit.
    """
    site_queries = queries.filter("site IS NOT NULL").selectExpr(
        "*", "array(lower(site)) AS cells"
    )
    sites = site_queries.selectExpr("cells[0] AS cell").distinct()
    site_docs = lookup(docs.withColumn("cell", url_host("url")), sites, ["cell"])
    return nearest_in_cells(site_queries, site_docs, k)


def search_texts(
    queries: DataFrame, docs: DataFrame, spec: EncoderSpec, k: int
) -> DataFrame:
    """Embed each query_text that has terms and each document's text, and rank by inner product.

    hash-64 produces many tied scores, which floating-point error would order arbitrarily. Its
    vectors are therefore represented as rationals, so each inner product is rounded only once.
    """
    queries = queries.filter(size(terms("query_text")) > 0)
    if spec.model_name != HASH_64 or spec.model_dir or spec.float16:
        return nearest(embed(queries, spec, "query_text"), embed(docs, spec), k)
    ship_package(docs.sparkSession)

    @arrow_udf("array<smallint>")
    def encode_rational(texts: pa.Array) -> pa.Array:
        sums, counts = HashingEncoder().sums_and_counts(texts.fill_null("").to_pylist())
        return from_matrix(
            np.column_stack([sums, np.maximum(counts, 1)]).astype(np.int16)
        )

    return nearest(
        queries.withColumn("embedding", encode_rational("query_text")),
        docs.withColumn("embedding", encode_rational("text")),
        k,
        Scoring(score=_rational_inner_products, decimals=None),
    )


def _rational_inner_products(queries: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Compute inner products of vectors whose last column is the denominator of the others."""
    return queries[:, :-1] @ docs[:, :-1].T / np.outer(queries[:, -1], docs[:, -1])


def find_close_matches(
    queries: DataFrame, vectors: DataFrame, min_ratio: float
) -> DataFrame:
    """Return the distinct (query_id, doc_id) pairs that exceed a relative similarity threshold.

    A vector matches if its inner product with the query exceeds ``min_ratio`` times the query's
    squared norm. ``vectors`` may be a streaming DataFrame. Tasks read the queries from shared
    storage in batches, so the number of queries is not limited by memory.
    """
    queries_path = new_scratch_location(queries.sparkSession, "queries")
    write_table(queries.select("query_id", "embedding"), queries_path)

    def match_batches(batches: Batches) -> Batches:
        for batch in batches:
            doc_vectors = to_matrix(batch["embedding"])
            for query_batch in storage.iter_parquet_batches(
                queries_path, _QUERIES_PER_CHUNK
            ):
                query_vectors = to_matrix(query_batch["embedding"])
                thresholds = min_ratio * np.square(query_vectors).sum(axis=1)
                doc_idx, query_idx = np.nonzero(
                    doc_vectors @ query_vectors.T > thresholds
                )
                ids = [
                    query_batch["query_id"].take(query_idx),
                    batch["doc_id"].take(doc_idx),
                ]
                yield pa.record_batch(ids, ["query_id", "doc_id"])

    candidates = vectors.select("doc_id", "embedding")
    return map_batches(
        candidates, match_batches, "query_id bigint, doc_id bigint"
    ).distinct()


def fuse_rankings(k: int, **rankings: DataFrame) -> DataFrame:
    """Apply reciprocal rank fusion, keeping each hit_rank in a column named after its keyword."""
    all_hits = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (
            hits.selectExpr("query_id", "doc_id", f"hit_rank AS {name}")
            for name, hits in rankings.items()
        ),
    )
    score = " + ".join(
        f"coalesce(1 / ({RRF_RANK_CONSTANT} + {name}), 0)" for name in rankings
    )
    fused = (
        all_hits.repartition("query_id")
        .groupBy("query_id", "doc_id")
        .agg(*(F.min(name).alias(name) for name in rankings))
    )
    return top_k_hits(fused.withColumn("score", expr(score)), k, _FUSION_DECIMALS)
