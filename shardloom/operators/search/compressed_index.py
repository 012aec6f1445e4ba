"""An index of quantized vectors. Full vectors are read only to rerank a candidate shortlist."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from shardloom.functions.vectors import inner_product
from shardloom.operators.reduce import sample_by_hash, sum_arrays
from shardloom.operators.search.nearest import (
    RECALL_SAMPLE_SIZE,
    Scoring,
    top_k_hits,
    nearest,
    nearest_in_cells,
)
from shardloom.operators.search.vector_codes import VectorCoder
from shardloom.operators.search.vector_index import (
    TARGET_RECALL_AT_10,
    filter_probed_lists,
    compute_index_stats,
    with_probes,
)
from shardloom.operators.skew import fetch
from shardloom.runtime import storage
from shardloom.runtime.batches import to_matrix
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import checkpoint
from shardloom.sources.tables import range_partition_for_write, write_table

_MIN_CANDIDATES_PER_HIT = 3
_RECALL_K = 10
_CODES_SCHEMA = (
    "doc_id bigint, vector_id bigint, code binary, sq_error double, list_id int"
)
_ENTRY_EXPR = "struct(list_id, code)"


def estimate_candidates_per_hit(
    encoded_df: DataFrame, coder: VectorCoder, target_recall: float
) -> int:
    """Estimate how many candidates per hit a shortlist needs to reach ``target_recall``.

    An exact search using a sample of the stored vectors as queries gives the ground truth. One pass
    over all codes then counts the documents that outrank each true neighbour by approximate score.
    """
    sample_df = sample_by_hash(
        encoded_df, "doc_id", RECALL_SAMPLE_SIZE, encoded_df.count()
    )
    queries = (
        sample_df.groupBy("embedding").agg(F.min("doc_id").alias("query_id")).toArrow()
    )
    if not len(queries):
        return _MIN_CANDIDATES_PER_HIT
    exact_hits = nearest(
        encoded_df.sparkSession.createDataFrame(queries), encoded_df, _RECALL_K
    )
    entries = encoded_df.selectExpr("doc_id", f"{_ENTRY_EXPR} AS entry")
    ground_truth = (
        entries.join(broadcast(exact_hits), "doc_id").toArrow().sort_by("query_id")
    )
    query_vectors = to_matrix(queries.sort_by("query_id")["embedding"])
    true_ids = ground_truth["doc_id"].to_numpy().reshape(len(query_vectors), -1, 1)
    decoded = coder.decode(ground_truth["entry"]).reshape(
        len(query_vectors), -1, query_vectors.shape[1]
    )
    scoring = Scoring()
    thresholds = scoring.comparable(decoded @ query_vectors[:, :, None])

    def count_higher_ranked(batch: pa.RecordBatch) -> np.ndarray:
        doc_ids = batch["doc_id"].to_numpy()
        candidates = coder.decode(batch["entry"])
        counts = []
        for query_vector, threshold, ids in zip(query_vectors, thresholds, true_ids):
            scores = scoring.comparable(candidates @ query_vector)
            counts.append(
                ((scores > threshold) | (scores == threshold) & (doc_ids < ids)).sum(
                    axis=1
                )
            )
        return np.array(counts)

    ranks = sum_arrays(entries, count_higher_ranked, thresholds.shape[:2])
    n_candidates = np.quantile(ranks, target_recall, method="higher") + 1
    return max(math.ceil(n_candidates / _RECALL_K), _MIN_CANDIDATES_PER_HIT)


@dataclass(frozen=True)
class CompressedIndex:
    """A persisted coder and per-document codes, grouped into inverted lists by coarse centroid.

    ``sizes`` and ``n_probe`` are computed at build time, as for a ``VectorIndex``.
    ``candidates_per_hit`` is also computed at build time and sets the default shortlist size.
    """

    coder: VectorCoder
    codes: DataFrame
    sizes: np.ndarray
    n_probe: int
    candidates_per_hit: int

    @classmethod
    def build(
        cls, vectors: DataFrame, coder: VectorCoder, folder: Location
    ) -> CompressedIndex:
        encoded_df = checkpoint(coder.encode(vectors))
        codes = encoded_df.select("doc_id", "vector_id", "code", "sq_error", "list_id")
        write_table(
            range_partition_for_write(codes, "list_id", "doc_id"),
            storage.join(folder, "codes"),
            "list_id",
        )
        coder.save(folder)
        candidates_per_hit = estimate_candidates_per_hit(
            encoded_df, coder, TARGET_RECALL_AT_10
        )
        storage.write_json(
            storage.join(folder, "codes.json"),
            {"candidates_per_hit": candidates_per_hit},
        )
        compute_index_stats(encoded_df, coder.centroids, folder, TARGET_RECALL_AT_10)
        return cls.load(vectors.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: Location) -> CompressedIndex:
        index_stats = storage.read_json(storage.join(folder, "index.json"))
        return cls(
            VectorCoder.load(folder),
            spark.read.schema(_CODES_SCHEMA).parquet(storage.join(folder, "codes")),
            np.array(index_stats["sizes"], np.int64),
            index_stats["n_probe"],
            storage.read_json(storage.join(folder, "codes.json"))["candidates_per_hit"],
        )

    def search(
        self,
        queries: DataFrame,
        vectors: DataFrame,
        k: int,
        short_list: int | None = None,
    ) -> DataFrame:
        """Shortlist candidates per query using only the codes, then rerank with full ``vectors``.

        Only the probed inverted lists are read. Shortlists are held as rows and can be any length.
        """
        if short_list is None:
            short_list = max(k, _RECALL_K) * self.candidates_per_hit
        centroids = self.coder.centroids
        query_probes = checkpoint(
            with_probes(queries, centroids, self.sizes, self.n_probe, k)
        )
        codes = filter_probed_lists(self.codes, query_probes).withColumn(
            "embedding", expr(_ENTRY_EXPR)
        )
        scoring = Scoring(read_candidates=self.coder.decode)
        candidates = nearest_in_cells(query_probes, codes, max(short_list, k), scoring)
        rescored_df = (
            fetch(candidates.select("query_id", "doc_id"), vectors, ["doc_id"])
            .join(queries.selectExpr("query_id", "embedding AS query"), "query_id")
            .select(
                "query_id", "doc_id", inner_product("query", "embedding").alias("score")
            )
        )
        return top_k_hits(rescored_df, k)
