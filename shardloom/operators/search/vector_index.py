"""An inverted file (IVF) index (Jegou et al., 2011) that partitions vectors by nearest centroid."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnull, lit, struct

from shardloom.operators.reduce import sample_by_hash
from shardloom.operators.search.nearest import (
    RECALL_SAMPLE_SIZE,
    nearest,
    nearest_in_cells,
)
from shardloom.operators.search.quantizer import Quantizer
from shardloom.operators.skew import fits_broadcast
from shardloom.operators.vectors import RECENCY_COLUMNS, newest
from shardloom.runtime import storage
from shardloom.runtime.batches import to_matrix, with_vector_columns
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import checkpoint
from shardloom.sources.tables import range_partition_for_write
from shardloom.sources.versioned_table import VersionedTable, last_write_wins

# The recall@10 that an index's default number of probes is tuned to reach.
TARGET_RECALL_AT_10 = 0.98

_MAX_ITERATIONS = 10
_MIN_GAIN = 0.025
_PROBE_ROWS = 128
_ENTRY_KEY = ("list_id", "doc_id")
_ENTRIES_SCHEMA = (
    "doc_id bigint, vector_id bigint, embedded_at timestamp, embedding array<float>, "
    "sq_distance double, deleted boolean, list_id int"
)
_DIRECTORY_SCHEMA = (
    "doc_id bigint, vector_id bigint, embedded_at timestamp, list_id int, part int"
)
# Ranges of consecutive ids share a directory partition, so a batch of a few shards or of new
# documents touches few partitions. The ranges are hashed to avoid skew for any id distribution.
_DIRECTORY_PARTITIONS = 1024
_DIRECTORY_PARTITION_EXPR = (
    f"int(pmod(xxhash64(shiftright(doc_id, 16)), {_DIRECTORY_PARTITIONS}))"
)


def build_partition_filter(column: str, values: Iterable[int]) -> str:
    """Build a partition pruning predicate as a SQL string, so it reaches the JVM in one call."""
    return f"{column} IN ({', '.join(map(str, values)) or 'NULL'})"


def filter_probed_lists(entries: DataFrame, query_probes: DataFrame) -> DataFrame:
    """Return the entries of lists probed by any materialized query, with list_id as ``cell``."""
    list_rows = query_probes.selectExpr("explode(cells)").distinct().collect()
    probed = entries.where(
        build_partition_filter("list_id", (row[0] for row in list_rows))
    )
    return probed.selectExpr("*", "bigint(list_id) AS cell")


def train_centroids(vectors: DataFrame, n_lists: int | None = None) -> Quantizer:
    """Fit at most ``n_lists`` centroids to materialized vectors (default: sqrt of the count)."""
    n_vectors = vectors.count()
    initial = Quantizer.from_sample(
        vectors, n_vectors, n_lists or math.ceil(math.sqrt(n_vectors))
    )
    return initial.refine(vectors, _MAX_ITERATIONS, _MIN_GAIN)


def with_nearest_centroid(vectors: DataFrame, centroids: Quantizer) -> DataFrame:
    """Add the list_id of each vector's nearest centroid, and its sq_distance to it."""

    def assign_lists(points: np.ndarray) -> tuple:
        codes, errors = centroids.assign(points)
        return codes[:, 0], errors[:, 0]

    return with_vector_columns(
        vectors, assign_lists, list_id="int", sq_distance="double"
    )


def list_sizes(entries: DataFrame, centroids: Quantizer) -> np.ndarray:
    """Count the vectors in each inverted list."""
    sizes = np.zeros(centroids.size, np.int64)
    for list_id, size in entries.groupBy("list_id").count().collect():
        sizes[list_id] = size
    return sizes


def with_probes(
    queries: DataFrame, centroids: Quantizer, sizes: np.ndarray, n_probe: int, k: int
) -> DataFrame:
    """Add a ``cells`` column with the ``n_probe`` lists whose centroids score highest per query.

    If those lists hold fewer than ``k`` vectors, more lists are added until ``k`` is reached.
    """

    def select_probes(scores: np.ndarray) -> np.ndarray:
        top_lists = np.argpartition(-scores, min(n_probe, len(scores)) - 1)[:n_probe]
        if sizes[top_lists].sum() >= k:
            return top_lists
        order = np.argsort(-scores)
        return order[: np.searchsorted(sizes[order].cumsum(), k) + 1]

    def assign_probes(points: np.ndarray) -> tuple:
        chunks = np.split(points, range(_PROBE_ROWS, len(points), _PROBE_ROWS))
        centroid_matrix = centroids.codebooks.reshape(-1, points.shape[1]).T
        return (
            pa.array(
                [select_probes(row) for c in chunks for row in c @ centroid_matrix]
            ),
        )

    if n_probe < 1:
        raise ValueError("n_probe must be positive")
    return with_vector_columns(queries, assign_probes, cells="array<bigint>")


class ProbeTuning(NamedTuple):
    """The number of lists to probe, with the measured recall and fraction of vectors scored."""

    n_probe: int
    recall: float = math.nan
    share_scored: float = math.nan


def tune_probes(
    entries: DataFrame,
    centroids: Quantizer,
    sizes: np.ndarray,
    recall_at_10: float,
    questions: DataFrame | None = None,
) -> ProbeTuning:
    """Estimate the number of lists to probe to reach the target ``recall_at_10``.

    This depends on how well the vectors cluster and on the query distribution, so it is measured.
    An exact search is run for a sample of the materialized queries in ``questions``, or of the
    indexed vectors by default. The probe rank of each true neighbour's list then gives the number
    of probes needed to find it.
    """
    self_query = questions is None
    queries = (
        entries.withColumnRenamed("doc_id", "query_id") if self_query else questions
    )
    n_queries = sizes.sum() if self_query else queries.count()
    if not (sizes.any() and n_queries):
        return ProbeTuning(max(centroids.size, 1))
    sample = sample_by_hash(queries, "query_id", RECALL_SAMPLE_SIZE, n_queries)
    eval_set = (
        sample.groupBy("embedding").agg(F.min("query_id").alias("query_id")).toArrow()
    )
    hits = nearest(
        entries.sparkSession.createDataFrame(eval_set), entries, 10 + self_query
    )
    hits = hits.where("doc_id != query_id") if self_query else hits
    true_lists = (
        entries.join(broadcast(hits), "doc_id").select("query_id", "list_id").toPandas()
    )
    points = dict(
        zip(eval_set["query_id"].to_pylist(), to_matrix(eval_set["embedding"]))
    )
    probe_ranks = [1]
    for query_id, list_ids in true_lists.groupby("query_id")["list_id"]:
        scores = centroids.codebooks[0] @ points[query_id]
        probe_ranks.extend((scores >= scores[list_ids.to_numpy(), None]).sum(axis=1))
    n_probe = int(np.quantile(probe_ranks, recall_at_10, method="higher"))
    probed = (
        np.argsort(centroids.codebooks[0] @ -point)[:n_probe]
        for point in points.values()
    )
    scan_ratio = np.mean([sizes[list_ids].sum() for list_ids in probed]) / sizes.sum()
    return ProbeTuning(
        n_probe, float(np.mean(np.array(probe_ranks) <= n_probe)), float(scan_ratio)
    )


class PurgeResult(NamedTuple):
    """The purged index, the number of entries removed per list, and folders safe to delete."""

    index: VectorIndex
    n_removed: np.ndarray
    removable: list[str]


@dataclass(frozen=True)
class VectorIndex:
    """A persisted IVF index, partitioned by list so a search reads only the lists it probes.

    The list ``sizes`` and the default ``probing`` are computed when the index is built.
    Upserts do not update them; call ``remeasure`` to refresh them.
    """

    centroids: Quantizer
    sizes: np.ndarray
    probing: ProbeTuning
    table: VersionedTable

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        centroids: Quantizer,
        folder: Location,
        recall_at_10: float = TARGET_RECALL_AT_10,
        questions: DataFrame | None = None,
    ) -> VectorIndex:
        """Index one vector per doc_id using the given centroids, in a folder without an index.

        If queries are distributed differently from the documents, pass a sample as ``questions``
        to tune the number of probes.
        """
        spark = vectors.sparkSession
        table = _open_entry_table(spark, folder)
        if table.version >= 0:
            raise FileExistsError(f"{folder} already holds an index")
        entries = checkpoint(with_nearest_centroid(vectors, centroids))
        centroids.save(storage.join(folder, "centroids.parquet"))
        compute_index_stats(entries, centroids, folder, recall_at_10, questions)
        table.commit(
            range_partition_for_write(entries, *_ENTRY_KEY).withColumn(
                "deleted", lit(False)
            )
        )
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: Location) -> VectorIndex:
        table = _open_entry_table(spark, folder)
        if table.version < 0:
            raise FileNotFoundError(f"{folder} holds no finished index")
        centroids = Quantizer.load(storage.join(folder, "centroids.parquet"))
        stats = storage.read_json(storage.join(folder, "index.json"))
        # Lists may have been added or removed since the stats were computed.
        sizes = np.array(stats.pop("sizes") + [0] * centroids.size, np.int64)[
            : centroids.size
        ]
        return cls(centroids, sizes, ProbeTuning(**stats), table)

    @property
    def folder(self) -> str:
        return storage.parent(self.table.folder)

    def entries(self) -> DataFrame:
        return self.table.read().drop("deleted")

    def search(
        self, queries: DataFrame, k: int, n_probe: int | None = None
    ) -> DataFrame:
        """Return each query's top ``k`` vectors within its probed lists, with exact scores."""
        n_probe = self.probing.n_probe if n_probe is None else n_probe
        query_probes = checkpoint(
            with_probes(queries, self.centroids, self.sizes, n_probe, k)
        )
        return nearest_in_cells(
            query_probes, filter_probed_lists(self.entries(), query_probes), k
        )

    def upsert(self, vectors: DataFrame) -> None:
        """Upsert valid vectors that are newer than their document's entry, without retraining.

        A document that changes lists leaves a tombstone in the old one, so each list can still be
        read independently. Current assignments come from a doc_id-to-list directory, created on
        the first upsert, rather than from scanning the lists. Only the directory partitions that
        contain the incoming documents are read.
        """
        incoming = checkpoint(with_nearest_centroid(newest(vectors), self.centroids))
        directory = self._directory()
        partition = expr(_DIRECTORY_PARTITION_EXPR)
        if directory.version != self.table.version:
            snapshot = (
                self.entries().withColumn("part", partition).hint("rebalance", "part")
            )
            directory.commit(
                snapshot, self.table.version, replace=range(_DIRECTORY_PARTITIONS)
            )

        ids = incoming.select("doc_id")
        partition_ids = [row[0] for row in ids.select(partition).distinct().collect()]
        directory_rows = directory.read(
            only=broadcast(ids) if fits_broadcast(ids) else ids
        )
        existing = directory_rows.where(
            build_partition_filter("part", partition_ids)
        ).select(
            "doc_id",
            struct(*RECENCY_COLUMNS).alias("old_recency"),
            col("list_id").alias("old_list"),
        )
        entry = "struct(list_id, false AS deleted)"
        tombstone = "struct(old_list AS list_id, true AS deleted)"
        changes_sql = (
            f"if(old_list != list_id, array({entry}, {tombstone}), array({entry}))"
        )
        changes = checkpoint(
            incoming.join(existing, "doc_id", "left")
            .where(
                isnull("old_recency") | (struct(*RECENCY_COLUMNS) > col("old_recency"))
            )
            .selectExpr("* EXCEPT (list_id)", f"inline({changes_sql})")
            .withColumn("embedding", expr("if(deleted, NULL, embedding)"))
        )
        self.table.commit(range_partition_for_write(changes, *_ENTRY_KEY))
        upserts = (
            changes.where("NOT deleted")
            .withColumn("part", partition)
            .hint("rebalance", "part")
        )
        directory.commit(upserts, self.table.version)

    def purge(
        self, existing: DataFrame, on: Sequence[str] = ("doc_id",)
    ) -> PurgeResult:
        """Delete entries with no matching row in ``existing``. The centroids are unchanged.

        Rows are matched on the join keys ``on``. Only lists with deletions are rewritten, in a
        single commit. Their old folders are deleted if this process wrote them. Folders from
        earlier runs are never read again and are returned as ``removable``. Purging is
        idempotent.
        """
        entries = self.entries()
        valid_keys = existing.select(*on)
        orphans = checkpoint(
            entries.join(valid_keys, list(on), "left_anti").select(*_ENTRY_KEY)
        )
        n_removed = list_sizes(orphans, self.centroids)
        if affected := np.flatnonzero(n_removed).tolist():
            ids = orphans.select("doc_id")
            ids = broadcast(ids) if fits_broadcast(ids) else ids
            retained = entries.where(build_partition_filter("list_id", affected)).join(
                ids, "doc_id", "left_anti"
            )
            retained = checkpoint(retained.withColumn("deleted", lit(False)))
            # Save sizes first: if the commit fails, underestimated sizes only cause extra probes.
            sizes = np.where(
                n_removed > 0, list_sizes(retained, self.centroids), self.sizes
            )
            _save_index_stats(self.folder, sizes, self.probing)
            self.table.commit(
                range_partition_for_write(retained, *_ENTRY_KEY), replace=affected
            )
        return PurgeResult(
            self.load(self.table.spark, self.folder), n_removed, self.table.vacuum()
        )

    def replace_lists(
        self, dropped_lists: list[int], new_entries: DataFrame, centroids: Quantizer
    ) -> list:
        """Drop lists and add materialized entries in one commit; return the removable folders.

        New centroids are saved before the commit and obsolete ones are dropped after it, so every
        non-empty list has a centroid even if this is interrupted. Reload the index afterwards.
        """
        location = storage.join(self.folder, "centroids.parquet")
        centroids.save(location)
        entries = range_partition_for_write(new_entries, *_ENTRY_KEY).withColumn(
            "deleted", lit(False)
        )
        self.table.commit(entries, replace=dropped_lists)
        centroids.replacing(dropped_lists, np.nan).save(location)
        return self.table.vacuum()

    def _directory(self) -> VersionedTable:
        """Open the lookup table of each document's list and recency.

        It is up to date if its version matches that of the entry table.
        """
        folder = storage.join(self.folder, "lists_by_doc")
        merge = last_write_wins("part", "doc_id")
        return VersionedTable(
            self.table.spark, folder, _DIRECTORY_SCHEMA, merge, ("part",)
        )

    def remeasure(
        self,
        recall_at_10: float = TARGET_RECALL_AT_10,
        questions: DataFrame | None = None,
    ) -> VectorIndex:
        """Recompute and save the list sizes and number of probes for the current entries."""
        compute_index_stats(
            self.entries(), self.centroids, self.folder, recall_at_10, questions
        )
        return self.load(self.table.spark, self.folder)


def compute_index_stats(
    entries: DataFrame,
    centroids: Quantizer,
    folder: Location,
    recall_at_10: float,
    questions: DataFrame | None = None,
) -> None:
    """Compute and save the list sizes and the number of probes needed for the target recall."""
    sizes = list_sizes(entries, centroids)
    _save_index_stats(
        folder, sizes, tune_probes(entries, centroids, sizes, recall_at_10, questions)
    )


def _save_index_stats(folder: Location, sizes: np.ndarray, tuning: ProbeTuning) -> None:
    stats = {
        name: value for name, value in tuning._asdict().items() if not math.isnan(value)
    }
    storage.write_json(
        storage.join(folder, "index.json"), {"sizes": sizes.tolist(), **stats}
    )


def _open_entry_table(spark: SparkSession, folder: Location) -> VersionedTable:
    merge = last_write_wins(*_ENTRY_KEY)
    return VersionedTable(
        spark, storage.join(folder, "lists"), _ENTRIES_SCHEMA, merge, ("list_id",)
    )
