"""Vector storage jobs: upsert vectors, refresh embeddings from newer dumps, and build indexes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit, max_by, sha2, struct

from shardloom.encoders import EncoderSpec
from shardloom.operators.embedding import embed
from shardloom.operators.search.vector_index import (
    VectorIndex,
    train_centroids,
    with_nearest_centroid,
)
from shardloom.operators.skew import fetch
from shardloom.operators.vectors import (
    RECENCY_COLUMNS,
    get_latest_vectors,
    newest,
    filter_invalid_vectors,
)
from shardloom.runtime import storage
from shardloom.runtime.batches import use_small_batches
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import checkpoint, materialize
from shardloom.sources.tables import SCHEMAS
from shardloom.sources.versioned_table import VersionedTable, last_write_wins

_PAGES_SCHEMA = "url string, digest string, embedding array<float>, deleted boolean"


def open_vector_quarantine(spark: SparkSession, folder: Location) -> VersionedTable:
    """Open the table of vectors rejected by the store or index in ``folder``, with reasons."""
    schema = f"{SCHEMAS['doc_vectors']}, reason string"
    return VersionedTable(spark, storage.join(folder, "quarantine"), schema)


def train_index(
    doc_vectors: DataFrame,
    output_dir: Location,
    dimension: int,
    n_lists: int | None = None,
    questions: DataFrame | None = None,
) -> VectorIndex:
    """Train centroids and index each document's latest valid vector under the nearest one.

    The number of probes is tuned on the queries in ``questions``, if any, or else on the documents.
    """
    # An exported table has one file per shard; materialize it so each is opened only once.
    doc_vectors = materialize(doc_vectors)
    open_vector_quarantine(doc_vectors.sparkSession, output_dir).add_new(
        filter_invalid_vectors(doc_vectors, dimension)
    )
    vectors = checkpoint(get_latest_vectors(doc_vectors, dimension))
    with use_small_batches(vectors.sparkSession):
        centroids = train_centroids(vectors, n_lists)
        return VectorIndex.build(vectors, centroids, output_dir, questions=questions)


def refresh_index(
    index: VectorIndex, doc_vectors: DataFrame, dimension: int
) -> VectorIndex:
    """Sync a stored index with a vector table in which some shards were reprocessed.

    Entries no longer in the table are purged, and rows missing from the index are upserted. Only
    ids and timestamps are compared, so no other vectors are moved and the centroids are unchanged.
    The table is read once. An interrupted refresh is safe to rerun.
    """
    join_keys = ["doc_id", *RECENCY_COLUMNS]
    doc_vectors = materialize(doc_vectors)
    index = index.purge(doc_vectors, on=join_keys).index
    missing_keys = (
        doc_vectors.select(join_keys)
        .join(index.entries(), join_keys, "left_anti")
        .distinct()
    )
    new_rows = checkpoint(fetch(missing_keys, doc_vectors, join_keys))
    open_vector_quarantine(index.table.spark, index.folder).add_new(
        filter_invalid_vectors(new_rows, dimension)
    )
    vectors = checkpoint(get_latest_vectors(new_rows, dimension))
    if vectors.isEmpty():
        return index
    if index.centroids.size:
        index.upsert(vectors)
        return index
    # An index built from empty input has no centroids, so train them now.
    centroids = train_centroids(vectors)
    index.replace_lists(
        [], checkpoint(with_nearest_centroid(vectors, centroids)), centroids
    )
    return VectorIndex.load(index.table.spark, index.folder).remeasure()


@dataclass(frozen=True)
class VectorStore:
    """A persistent table with the latest valid vector for each document."""

    spark: SparkSession
    folder: Location
    dimension: int

    def merge(self, doc_vectors: DataFrame) -> None:
        """Upsert vectors. Merges are idempotent and independent of input order and batching.

        The latest vector is resolved at read time, so a merge never scans the stored table.
        """
        open_vector_quarantine(self.spark, self.folder).add_new(
            filter_invalid_vectors(doc_vectors, self.dimension)
        )
        self._table().commit(get_latest_vectors(doc_vectors, self.dimension))

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> VersionedTable:
        folder = storage.join(self.folder, "vectors")
        return VersionedTable(self.spark, folder, SCHEMAS["doc_vectors"], newest)


@dataclass(frozen=True)
class PageEmbeddings:
    """A persistent table with one embedding per url, all produced by the encoder ``spec``."""

    spark: SparkSession
    folder: Location
    spec: EncoderSpec

    def refresh(self, pages: DataFrame) -> DataFrame:
        """Sync the table with ``pages``, which must have one row per url with its text.

        Only new and changed texts are encoded, and only changes are written. Switching encoders
        marks every text as changed. Returns the action taken for each url: insert, update, delete
        or keep.
        """
        existing = self.read().selectExpr("url", "digest AS stored_digest")
        action = """CASE WHEN stored_digest IS NULL THEN 'insert' WHEN digest IS NULL THEN 'delete'
                         WHEN digest = stored_digest THEN 'keep' ELSE 'update' END"""
        diff = checkpoint(
            pages.withColumn(
                "digest", sha2(concat(lit(f"{self.spec.label}\n"), "text"), 256)
            )
            .join(existing, "url", "full")
            .withColumn("action", expr(action))
            .selectExpr(
                "url", "action", "digest", "if(action = 'keep', NULL, text) AS text"
            )
        )
        changes = diff.filter("action != 'keep'").withColumn(
            "deleted", expr("action = 'delete'")
        )
        if not changes.isEmpty():
            upserts = embed(changes.filter("NOT deleted"), self.spec)
            tombstones = changes.filter("deleted")
            self._table().commit(
                upserts.unionByName(tombstones, allowMissingColumns=True)
            )
        return diff.select("url", "action")

    def read(self) -> DataFrame:
        return self._table().read().drop("deleted")

    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.folder, _PAGES_SCHEMA, last_write_wins("url")
        )


def get_latest_pages(docs: DataFrame, *order: str) -> DataFrame:
    """Return each url with its latest non-null text, as determined by the ``order`` columns."""
    valid_docs = docs.filter("url IS NOT NULL AND text IS NOT NULL")
    return valid_docs.groupBy("url").agg(max_by("text", struct(*order)).alias("text"))
