"""Queries for embedding coverage, embedding quality and vector index training and maintenance."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from shardloom.functions import array_literal
from shardloom.operators.projection import Projection
from shardloom.operators.search.compressed_index import CompressedIndex
from shardloom.operators.search.list_upkeep import rebalance_lists
from shardloom.operators.search.quality import recall_by_probes
from shardloom.operators.search.quantizer import Quantizer
from shardloom.operators.search.vector_codes import (
    VectorCoder,
    unpack_code,
    train_codebooks,
)
from shardloom.operators.search.vector_index import VectorIndex, train_centroids
from shardloom.operators.vectors import (
    compute_component_stats,
    compute_coverage_by_shard,
    compute_vector_status,
)
from shardloom.plans import vector_store
from shardloom.queries import definitions as sql
from shardloom.queries import inputs
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import checkpoint, new_scratch_location
from shardloom.sources.tables import VECTOR_DIMENSION, read_table, write_table

_log = logging.getLogger(__name__)


def embedding_coverage(
    spark: SparkSession,
    tables_dir: str,
    dimension: int = VECTOR_DIMENSION,
    to_embed: Location | None = None,
) -> DataFrame:
    """Return coverage per shard and write documents without a valid vector to ``to_embed``."""
    docs = read_table(spark, tables_dir, "corpus_docs")
    doc_vectors = read_table(spark, tables_dir, "doc_vectors")
    statuses = checkpoint(compute_vector_status(docs, doc_vectors, dimension))
    unembedded_docs = statuses.filter("in_corpus AND status != 'embedded'")
    to_embed = to_embed or new_scratch_location(spark, "to-embed")
    write_table(unembedded_docs.select("doc_id", "shard", "status"), to_embed)
    return compute_coverage_by_shard(statuses)


COVERAGE_SQL = f"""
WITH delivered AS (
        SELECT doc_id, count(DISTINCT vector_id) FILTER ({sql.is_valid_vector()}) AS n_usable
        FROM doc_vectors GROUP BY doc_id)
SELECT coalesce(shard, '(unknown)') AS shard, count(*) AS n_docs,
       count(*) FILTER (n_usable > 0) AS n_embedded, count(*) FILTER (n_usable = 0) AS n_unusable,
       count(*) FILTER (n_usable IS NULL) AS n_missing, count(*) FILTER (n_usable > 1) AS n_redone
FROM corpus_docs FULL JOIN delivered USING (doc_id) GROUP BY 1
"""


def embedding_component_stats(
    spark: SparkSession, tables_dir: str, dimension: int = VECTOR_DIMENSION
) -> DataFrame:
    """Return summary statistics per vector component, for full and half precision separately."""
    return compute_component_stats(
        read_table(spark, tables_dir, "doc_vectors"), dimension
    )


COMPONENT_STATS_SQL = """
WITH components AS (
        SELECT half_precision, unnest(range(64))::INT AS component, unnest(embedding)::DOUBLE AS x
        FROM (SELECT DISTINCT ON (vector_id) * FROM doc_vectors WHERE len(embedding) = 64))
SELECT half_precision, component, count(finite) AS n_finite, count(*) - count(finite) AS n_bad,
       avg(finite) AS mean_value, stddev_pop(finite) AS stddev_value,
       min(finite) AS min_value, max(finite) AS max_value
FROM (SELECT *, CASE WHEN isfinite(x) THEN x END AS finite FROM components) GROUP BY ALL
"""


def reduce_embeddings(
    spark: SparkSession, tables_dir: str, dimension: int = VECTOR_DIMENSION
) -> DataFrame:
    """Fit and save a 16-component PCA projection, then apply it to each document's vector."""
    location = new_scratch_location(spark, "projection")
    vectors = checkpoint(inputs.read_document_vectors(spark, tables_dir, dimension))
    Projection.fit(vectors, dimension, n_components=16).save(location)
    return (
        Projection.load(location).apply(vectors).select("doc_id", "reduced", "sq_error")
    )


def train_index(
    spark: SparkSession, tables_dir: str, dimension: int = VECTOR_DIMENSION
) -> DataFrame:
    """Train and save a vector index, and return its entries."""
    doc_vectors = read_table(spark, tables_dir, "doc_vectors")
    index = vector_store.train_index(
        doc_vectors, new_scratch_location(spark, "index"), dimension
    )
    return index.entries().select("doc_id", "vector_id", "list_id", "sq_distance")


def purge_vector_index(
    spark: SparkSession, tables_dir: str, dimension: int = VECTOR_DIMENSION
) -> DataFrame:
    """Build a 16-list index, purge deleted documents, and return the remaining entries."""
    vectors = checkpoint(inputs.read_document_vectors(spark, tables_dir, dimension))
    centroids = Quantizer.from_first(vectors, "doc_id", size=16)
    index = VectorIndex.build(vectors, centroids, new_scratch_location(spark, "index"))
    purge_result = index.purge(read_table(spark, tables_dir, "corpus_docs"))
    n_removed = get(
        array_literal(purge_result.n_removed.tolist(), "array<bigint>"), "list_id"
    )
    remaining = purge_result.index.entries().select(
        "doc_id", "vector_id", "embedding", "list_id"
    )
    return remaining.withColumn("n_removed", n_removed)


PURGED_ENTRIES_SQL = f"""
WITH {sql.VECTORS},
    centroids AS (
        SELECT (row_number() OVER (ORDER BY doc_id) - 1)::INT AS list_id, v AS c
        FROM vectors QUALIFY list_id < 16),
    filed AS (
        SELECT doc_id, vector_id, v::FLOAT[] AS embedding, list_id,
               doc_id IN (SELECT doc_id FROM corpus_docs) AS stays,
               list_sum(list_transform(v, lambda x, i: (x - c[i]) * (x - c[i]))) AS sq_distance
        FROM vectors, centroids
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY sq_distance, list_id) = 1)
SELECT doc_id, vector_id, embedding, list_id,
       count(*) FILTER (NOT stays) OVER (PARTITION BY list_id) AS n_removed
FROM filed QUALIFY stays
"""


def rebalance_vector_index(
    spark: SparkSession, tables_dir: str, dimension: int = VECTOR_DIMENSION
) -> DataFrame:
    """Upsert all vectors into 16 lists, rebalance them, and return each entry's old and new list.

    An inverted list is balanced if it holds between 2.5% and 10% of the entries.
    """
    vectors = checkpoint(inputs.read_document_vectors(spark, tables_dir, dimension))
    centroids = Quantizer.from_first(vectors, "doc_id", size=16)
    n = vectors.count()
    index = VectorIndex.build(
        vectors.limit(0), centroids, new_scratch_location(spark, "index")
    )
    index.upsert(vectors)
    old_assignments = checkpoint(
        index.entries().selectExpr("doc_id", "list_id AS old_list_id")
    )
    index = rebalance_lists(
        index, min_size=n // 40, max_size=max(math.ceil(n / 10), 1)
    ).index
    _log.info("searches of the evened index: %s", index.probing)
    entries = index.entries().join(old_assignments, "doc_id")
    return entries.select("doc_id", "vector_id", "embedding", "old_list_id", "list_id")


def train_compressed_index(
    spark: SparkSession, tables_dir: str, dimension: int = VECTOR_DIMENSION
) -> DataFrame:
    """Train and save codebooks, and return each document's eight codes and quantization error."""
    vectors = checkpoint(inputs.read_document_vectors(spark, tables_dir, dimension))
    coder = VectorCoder(train_centroids(vectors), train_codebooks(vectors))
    index = CompressedIndex.build(vectors, coder, new_scratch_location(spark, "codes"))
    return index.codes.select(
        "doc_id", "vector_id", unpack_code().alias("codes"), "sq_error"
    )


def _train_deterministic_centroids(vectors: DataFrame) -> Quantizer:
    """Train 16 deterministic centroids: 10 iterations, initialized from the first documents."""
    return Quantizer.from_first(vectors, "doc_id", size=16).refine(
        vectors, iterations=10
    )


def index_centroids(
    spark: SparkSession, tables_dir: str, dimension: int = VECTOR_DIMENSION
) -> DataFrame:
    """Return deterministic coarse centroids with each inverted list's size and squared error."""
    vectors = checkpoint(inputs.read_document_vectors(spark, tables_dir, dimension))
    centroids = _train_deterministic_centroids(vectors)
    _, counts, errors = centroids.tally(vectors)
    list_stats = zip(
        centroids.codebooks[0].tolist(),
        counts[0].astype(int).tolist(),
        errors[0].tolist(),
    )
    return spark.createDataFrame(
        [(list_id, *stats) for list_id, stats in enumerate(list_stats)],
        "list_id int, centroid array<double>, n_vectors bigint, sq_error double",
    )


def index_probe_recall(
    spark: SparkSession, tables_dir: str, dimension: int = VECTOR_DIMENSION
) -> DataFrame:
    """Measure search cost and recall for the saved queries when probing 1, 2, 4, 8 or 16 lists."""
    vectors = checkpoint(inputs.read_document_vectors(spark, tables_dir, dimension))
    queries = inputs.read_vector_queries(spark, tables_dir, dimension)
    centroids = _train_deterministic_centroids(vectors)
    return recall_by_probes(queries, vectors, centroids, probes=(1, 2, 4, 8, 16), k=10)
