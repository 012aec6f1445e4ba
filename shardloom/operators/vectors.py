"""Validate and deduplicate embedding vectors, which may be invalid, duplicated or recomputed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, max_by, struct, when

from shardloom.functions.vectors import vector_validation_error

UNKNOWN_SHARD = "(unknown)"
RECENCY_COLUMNS = ("embedded_at", "vector_id")


def filter_valid_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    """Return rows whose ``embedding`` has the expected dimension and only finite components."""
    return vectors.filter(isnull(vector_validation_error("embedding", dimension)))


def filter_invalid_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    """Return rows that fail validation, with a reason, deduplicated by vector_id."""
    validated = vectors.withColumn(
        "reason", vector_validation_error("embedding", dimension)
    )
    return validated.filter("reason IS NOT NULL").dropDuplicates(["vector_id"])


def newest(vectors: DataFrame) -> DataFrame:
    """Return the latest row for each document by embedded_at, breaking ties by vector_id."""
    value_cols = [name for name in vectors.columns if name != "doc_id"]
    latest = max_by(struct(*value_cols), struct(*RECENCY_COLUMNS))
    return vectors.groupBy("doc_id").agg(latest.alias("row")).select("doc_id", "row.*")


def get_latest_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    """Return the latest valid vector for each document, even if a later rerun is invalid."""
    return newest(filter_valid_vectors(vectors, dimension))


def compute_vector_status(
    docs: DataFrame, vectors: DataFrame, dimension: int
) -> DataFrame:
    """Return each doc_id's shard, status (embedded, unusable or missing) and re-embedding flag.

    Vectors with no matching row in ``docs`` are assigned to ``UNKNOWN_SHARD`` with in_corpus false.
    """
    valid_id = when(
        isnull(vector_validation_error("embedding", dimension)), col("vector_id")
    )
    statuses = (
        vectors.select("doc_id", valid_id.alias("usable_id"))
        .groupBy("doc_id")
        .agg(
            expr("if(count(usable_id) > 0, 'embedded', 'unusable') AS status"),
            expr("min(usable_id) < max(usable_id) AS redone"),
        )
    )
    return (
        docs.select("doc_id", "shard")
        .join(statuses, "doc_id", "full")
        .withColumn("in_corpus", isnotnull("shard"))
        .fillna({"shard": UNKNOWN_SHARD, "status": "missing", "redone": False})
    )


def compute_coverage_by_shard(statuses: DataFrame) -> DataFrame:
    return statuses.groupBy("shard").agg(
        expr("count(*) AS n_docs"),
        expr("count_if(status = 'embedded') AS n_embedded"),
        expr("count_if(status = 'unusable') AS n_unusable"),
        expr("count_if(status = 'missing') AS n_missing"),
        expr("count_if(redone) AS n_redone"),
    )


def compute_component_stats(vectors: DataFrame, dimension: int) -> DataFrame:
    """Compute summary statistics by component and precision for vectors of the given dimension."""
    components = (
        vectors.filter(f"size(embedding) = {dimension}")
        .dropDuplicates(["vector_id"])
        .selectExpr("half_precision", "posexplode(embedding) AS (component, raw)")
        .selectExpr(
            "*", "if(abs(raw) < float('inf'), CAST(raw AS double), NULL) AS value"
        )
    )
    return components.groupBy("half_precision", "component").agg(
        expr("count(value) AS n_finite"),
        expr("count(*) - count(value) AS n_bad"),
        expr("avg(value) AS mean_value"),
        expr("stddev_pop(value) AS stddev_value"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
    )
