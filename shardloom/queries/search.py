"""Queries that run the saved searches, find related documents and evaluate retrieval quality."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from shardloom.encoders import HASH_64, HASH_768, EncoderSpec
from shardloom.functions.text import terms
from shardloom.operators.embedding import embed
from shardloom.operators.members import MEMBER_KEY
from shardloom.operators.search.compressed_index import CompressedIndex
from shardloom.operators.search.nearest import nearest
from shardloom.operators.search.quality import half_precision_loss, score_hits
from shardloom.operators.search.related import related_by_vector
from shardloom.operators.search.retrieval import (
    fuse_rankings,
    search_sites,
    search_texts,
    with_urls,
)
from shardloom.operators.search.vector_codes import VectorCoder
from shardloom.operators.search.vector_index import train_centroids
from shardloom.operators.skew import fetch
from shardloom.operators.terms.ranked_index import RankedIndex
from shardloom.operators.terms.search import search_terms
from shardloom.plans.embed import embed_members
from shardloom.plans.export import export_tables
from shardloom.plans.vector_store import train_index
from shardloom.queries import definitions as sql
from shardloom.queries import inputs
from shardloom.runtime.batches import use_small_batches
from shardloom.runtime.workspace import checkpoint, new_scratch_location
from shardloom.sources.tables import VECTOR_DIMENSION, read_table, write_table

N_HITS = 10
FUSION_DEPTH = 100

_log = logging.getLogger(__name__)


def _read_embedded_corpus(
    spark: SparkSession, tables_dir: str, dimension: int
) -> DataFrame:
    docs = read_table(spark, tables_dir, "corpus_docs").select("doc_id", "url")
    return inputs.read_document_vectors(spark, tables_dir, dimension).join(
        docs, "doc_id"
    )


_CORPUS_VECTORS = "(SELECT * FROM vectors JOIN corpus_docs USING (doc_id))"
_HITS_WITH_URLS = """
SELECT query_id, hit_rank, doc_id, url, score FROM hits JOIN corpus_docs USING (doc_id)"""


def exact_search(
    spark: SparkSession, tables_dir: str, dimension: int = VECTOR_DIMENSION
) -> DataFrame:
    """Return the top 10 documents per query by inner product."""
    queries = inputs.read_vector_queries(spark, tables_dir, dimension)
    hits = nearest(queries, _read_embedded_corpus(spark, tables_dir, dimension), N_HITS)
    return with_urls(hits, read_table(spark, tables_dir, "corpus_docs"))


EXACT_HITS_SQL = f"""
WITH {sql.VECTORS}, {sql.VALID_QUERIES}, {sql.top_k_cte("hits", sql.inner_products_query(_CORPUS_VECTORS), 10)}
{_HITS_WITH_URLS}
"""


def site_search(
    spark: SparkSession, tables_dir: str, dimension: int = VECTOR_DIMENSION
) -> DataFrame:
    """Return the top 10 documents by inner product for each site-restricted query."""
    queries = inputs.read_vector_queries(spark, tables_dir, dimension)
    hits = search_sites(
        queries, _read_embedded_corpus(spark, tables_dir, dimension), N_HITS
    )
    return with_urls(hits, read_table(spark, tables_dir, "corpus_docs"))


_SITE_JOIN_CONDITION = (
    "url LIKE '%://%' AND lower(regexp_extract(url, '://([^/?#:]*)', 1)) = lower(site)"
)

SITE_HITS_SQL = f"""
WITH {sql.VECTORS}, {sql.VALID_QUERIES}, {sql.top_k_cte("hits", sql.inner_products_query(_CORPUS_VECTORS, _SITE_JOIN_CONDITION), 10)}
{_HITS_WITH_URLS}
"""


def text_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embed documents and queries with hash-64, and return the top 10 documents per query."""
    queries = read_table(spark, tables_dir, "search_queries")
    hits = search_texts(
        queries, inputs.read_corpus(spark, tables_dir), EncoderSpec(HASH_64), N_HITS
    )
    return with_urls(hits, read_table(spark, tables_dir, "corpus_docs"))


TEXT_HITS_SQL = f"""
WITH {sql.hash_embedding_cte("docs", "corpus_docs")}, {sql.hash_embedding_cte("asked", "search_queries", "query_text")},
    scored AS (
        SELECT query_id, doc_id, list_inner_product(asked.sums::DOUBLE[], docs.sums::DOUBLE[])
                                 / (asked.n_used * docs.n_used) AS score
        FROM asked, docs WHERE len(asked.hashes) > 0),
    {sql.top_k_cte("hits", "FROM scored", 10, order="score")}
{_HITS_WITH_URLS}
"""


def tfidf_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 documents per query by TF-IDF cosine similarity."""
    queries = read_table(spark, tables_dir, "search_queries")
    hits = search_terms(queries, inputs.read_corpus(spark, tables_dir), N_HITS)
    return with_urls(hits, read_table(spark, tables_dir, "corpus_docs"))


_COSINE_CTES = f"""{sql.CORPUS_WEIGHTS},
    {sql.term_counts_cte("query_counts", "search_queries", "query_id", "query_text")},
    query_units AS (
        SELECT query_id, term, tf * idf AS w, w / sqrt(sum(w * w) OVER (PARTITION BY query_id)) AS q
        FROM query_counts JOIN vocabulary USING (term) WHERE idf > 0),
    doc_units AS (
        SELECT doc_id, term, tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY doc_id)) AS d
        FROM weights WHERE idf > 0),
    cosines AS (
        SELECT query_id, doc_id, sum(q * d) AS score
        FROM query_units JOIN doc_units USING (term) GROUP BY ALL)"""

TERM_HITS_SQL = f"""
WITH {_COSINE_CTES}, {sql.top_k_cte("hits", "FROM cosines", 10)}
{_HITS_WITH_URLS}
"""


def term_index_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run TF-IDF search on a stored inverted index, pruning blocks that cannot affect the hits."""
    index = RankedIndex.build(
        inputs.read_corpus(spark, tables_dir), new_scratch_location(spark, "ranked")
    )
    queries = read_table(spark, tables_dir, "search_queries")
    hits, n_scored, n_skipped = index.search(queries, N_HITS)
    _log.info("the searches scored %d blocks and skipped %d", n_scored, n_skipped)
    return hits


INDEXED_TERM_HITS_SQL = f"SELECT * EXCLUDE (url) FROM ({TERM_HITS_SQL})"


def hybrid_search(
    spark: SparkSession, tables_dir: str, dimension: int = VECTOR_DIMENSION
) -> DataFrame:
    """Return each query's top 10 by reciprocal rank fusion of its top 100 term and vector hits."""
    text_queries = read_table(spark, tables_dir, "search_queries")
    vector_queries = inputs.read_vector_queries(spark, tables_dir, dimension)
    return fuse_rankings(
        N_HITS,
        term_rank=search_terms(
            text_queries, inputs.read_corpus(spark, tables_dir), FUSION_DEPTH
        ),
        vector_rank=nearest(
            vector_queries,
            _read_embedded_corpus(spark, tables_dir, dimension),
            FUSION_DEPTH,
        ),
    )


FUSED_HITS_SQL = f"""
WITH {_COSINE_CTES}, {sql.VECTORS}, {sql.VALID_QUERIES},
    {sql.top_k_cte("by_terms", "FROM cosines", 100)},
    {sql.top_k_cte("by_vector", sql.inner_products_query(_CORPUS_VECTORS), 100)},
    fused AS (
        SELECT query_id, doc_id, by_terms.hit_rank AS term_rank, by_vector.hit_rank AS vector_rank,
               coalesce(1 / (60 + term_rank), 0) + coalesce(1 / (60 + vector_rank), 0) AS score
        FROM by_terms FULL JOIN by_vector USING (query_id, doc_id)),
    {sql.top_k_cte("hits", "FROM fused", 10, order="round(score, 9)")}
SELECT query_id, hit_rank, doc_id, term_rank, vector_rank, score FROM hits
"""


def retrieval_quality(
    spark: SparkSession, tables_dir: str, dimension: int = VECTOR_DIMENSION
) -> DataFrame:
    """Evaluate each query's exact top 10 against the relevance judgments."""
    queries = inputs.read_vector_queries(spark, tables_dir, dimension)
    hits = nearest(
        queries, inputs.read_document_vectors(spark, tables_dir, dimension), N_HITS
    )
    return score_hits(
        queries, hits, read_table(spark, tables_dir, "query_judgments"), N_HITS
    )


RETRIEVAL_METRICS_SQL = f"""
WITH {sql.VECTORS}, {sql.VALID_QUERIES}, {sql.top_k_cte("hits", sql.inner_products_query(), 10)},
    relevant AS (
        SELECT query_id, doc_id, max(grade) AS gain,
               row_number() OVER (PARTITION BY query_id ORDER BY max(grade) DESC) AS place
        FROM query_judgments GROUP BY query_id, doc_id HAVING max(grade) > 0)
SELECT query_id, count(*) AS n_relevant, count(hit_rank) / 10 AS precision_at_10,
       coalesce(1 / min(hit_rank), 0) AS reciprocal_rank,
       coalesce(sum(gain / log2(hit_rank + 1)), 0)
       / sum(gain / log2(place + 1)) FILTER (place <= 10) AS ndcg_at_10
FROM relevant SEMI JOIN asked USING (query_id) LEFT JOIN hits USING (query_id, doc_id)
GROUP BY query_id
"""


def half_precision_search_loss(
    spark: SparkSession, tables_dir: str, dimension: int = VECTOR_DIMENSION
) -> DataFrame:
    """Measure how storing document vectors at half precision would affect each query's top 10."""
    vectors = checkpoint(inputs.read_document_vectors(spark, tables_dir, dimension))
    return half_precision_loss(
        inputs.read_vector_queries(spark, tables_dir, dimension), vectors, N_HITS
    )


HALF_PRECISION_LOSS_SQL = f"""
WITH {sql.VECTORS}, {sql.VALID_QUERIES},
    halves AS (
        SELECT doc_id, half AS v, list_transform(half, lambda x, i: whole[i] - x) AS lost
        FROM (SELECT doc_id, v AS whole, {sql.half_precision("whole")} AS half FROM vectors)),
    {sql.top_k_cte("hits", sql.inner_products_query(), 10)},
    {sql.top_k_cte("half_hits", sql.inner_products_query("halves"), 10)}
SELECT query_id, count(half_hits.hit_rank)::INT AS n_shared,
       (count(*) FILTER (hits.hit_rank = half_hits.hit_rank))::INT AS n_same_rank,
       max(abs(list_inner_product(asked.v, lost))) AS max_score_error
FROM asked LEFT JOIN hits USING (query_id) LEFT JOIN halves USING (doc_id)
     LEFT JOIN half_hits USING (query_id, doc_id)
GROUP BY query_id
"""


def index_search(
    spark: SparkSession,
    tables_dir: str,
    n_probe: int | None = None,
    dimension: int = VECTOR_DIMENSION,
) -> DataFrame:
    """Train and store an IVF index, then search it by probing the lists nearest each query."""
    raw_vectors = read_table(spark, tables_dir, "doc_vectors")
    index = train_index(raw_vectors, new_scratch_location(spark, "index"), dimension)
    return index.search(
        inputs.read_vector_queries(spark, tables_dir, dimension), N_HITS, n_probe
    )


def shards_to_search(
    spark: SparkSession, tables_dir: str, model_name: str = HASH_768
) -> DataFrame:
    """Embed the shards, export and index the vectors, and run the saved text queries."""
    spec = EncoderSpec(model_name)
    export_dir = new_scratch_location(spark, "tables")
    members = read_table(spark, tables_dir, "shard_members")
    embeddings_dir = new_scratch_location(spark, "embeddings")
    export_tables(
        embed_members(members, spec, embeddings_dir, skip_bad_members=True), export_dir
    )

    dummy_doc = spark.range(1).withColumn("text", lit(""))
    dimension = len(embed(dummy_doc, spec).first().embedding)
    vectors = read_table(spark, export_dir, "doc_vectors")
    text_queries = read_table(spark, tables_dir, "search_queries").filter(
        size(terms("query_text")) > 0
    )
    vector_queries = checkpoint(embed(text_queries, spec, "query_text"))
    index = train_index(
        vectors,
        new_scratch_location(spark, "index"),
        dimension,
        questions=vector_queries,
    )
    hits = index.search(vector_queries, N_HITS)
    doc_metadata = read_table(spark, export_dir, "corpus_docs").select(
        "doc_id", *MEMBER_KEY, "url"
    )
    with use_small_batches(spark):
        enriched_hits = fetch(hits, doc_metadata, ["doc_id"])
    return enriched_hits.select("query_id", "hit_rank", *MEMBER_KEY, "url", "score")


def compressed_index_search(
    spark: SparkSession, tables_dir: str, dimension: int = VECTOR_DIMENSION
) -> DataFrame:
    """Search 8-byte quantized codes, then rerank each query's candidates with the full vectors."""
    vectors = checkpoint(inputs.read_document_vectors(spark, tables_dir, dimension))
    quantizer = VectorCoder.for_offsets(vectors, train_centroids(vectors))
    index = CompressedIndex.build(
        vectors, quantizer, new_scratch_location(spark, "codes")
    )
    return index.search(
        inputs.read_vector_queries(spark, tables_dir, dimension), vectors, N_HITS
    )


def related_documents(
    spark: SparkSession, tables_dir: str, dimension: int = VECTOR_DIMENSION
) -> DataFrame:
    """Write and return each document's 10 approximate nearest neighbors, excluding itself."""
    vectors = checkpoint(inputs.read_document_vectors(spark, tables_dir, dimension))
    return write_table(
        related_by_vector(vectors, N_HITS), new_scratch_location(spark, "related")
    )
