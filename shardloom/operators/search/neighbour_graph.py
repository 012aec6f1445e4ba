"""Build an approximate k-nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

A neighbour's neighbour is likely to be a neighbour too. In each iteration, every document's forward
and reverse neighbours form a neighbourhood. Its members are compared pairwise, and each keeps its
best neighbours so far. Only pairs involving a fresh edge (one added in the previous iteration) are
compared, so iterations get cheaper as the graph converges.

The work per document in an iteration depends on the graph degree, not on the corpus size. For a
document with high in-degree, the reverse neighbours are salted across several neighbourhoods, each
of which also contains all of its forward neighbours.

Nearby neighbourhoods share most of their members, so the vectors are partitioned into cells by
k-means and each cell's neighbourhoods are processed together. A vector is then shuffled to a few
nearby cells instead of once per neighbourhood. Cells do not affect which pairs are compared.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    mode,
    pmod,
    xxhash64,
)

from shardloom.functions import array_literal
from shardloom.operators.ordering import number_rows
from shardloom.operators.reduce import sample_by_hash
from shardloom.operators.search.local_join import Neighbourhoods, Edges
from shardloom.operators.search.nearest import (
    RECALL_SAMPLE_SIZE,
    SCORE_TOLERANCE,
    nearest,
)
from shardloom.operators.search.vector_index import (
    train_centroids,
    with_nearest_centroid,
)
from shardloom.operators.skew import lookup
from shardloom.runtime.batches import (
    Batches,
    from_matrix,
    map_groups,
    to_matrix,
    with_vector_columns,
)
from shardloom.runtime.workspace import (
    checkpoint,
    checkpoint_preserving_partitioning,
    estimate_task_count,
)

_INITIAL_ORDERINGS = 6
_SIGN_BITS = 62
# Multiples of the degree: the size of an initial neighbourhood, and reverse edges in a later one.
_INITIAL_PER_FORWARD = 4
_REVERSE_PER_FORWARD = 2
# Budget for the vector components a task holds in memory for one block of neighbourhoods.
_BLOCK_COMPONENTS = 1 << 26
_EDGES_PER_MERGE = 1 << 17
# Below this document count, clustering into cells costs more than it saves.
_MIN_DOCS_FOR_CELLS = 1 << 14
# Increase the degree if an iteration closes less than this fraction of the gap to full recall.
_MIN_PROGRESS = 0.1
_DEGREE_GROWTH_FACTOR = 1.5
_GRAPH_SCHEMA = "doc_id bigint, ids array<bigint>, scores array<double>, fresh array<boolean>, n_pairs bigint"
_CANDIDATES_SCHEMA = (
    "doc_id bigint, ids array<bigint>, scores array<double>, n_pairs bigint"
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN graph. ``links`` holds each doc_id's neighbour ``ids`` and ``scores``, best first.

    ``recall`` is recall@k measured on a sample of documents, and ``n_pairs`` is the total number
    of inner products computed across all iterations.
    """

    links: DataFrame
    recall: float
    n_pairs: int

    @classmethod
    def build(cls, vectors: DataFrame, k: int, recall: float) -> NeighbourGraph:
        """Build an inner-product graph of materialized vectors, iterating to the target recall."""
        n_docs, dimension = vectors.selectExpr(
            "count(*)", "max(size(embedding))"
        ).first()
        empty_columns = (
            "array() AS ids",
            "array() AS scores",
            "array() AS fresh",
            "0L AS n_pairs",
        )
        graph = vectors.selectExpr("doc_id", *empty_columns)
        graph = (
            vectors.sparkSession.createDataFrame([], _GRAPH_SCHEMA)
            .limit(0)
            .union(graph)
        )
        if n_docs < 2:
            return cls(graph, 1.0, 0)

        recall_sample = _RecallSample.of(vectors, n_docs, min(k, n_docs - 1))
        degree = math.ceil(_DEGREE_GROWTH_FACTOR * k)
        current_recall = 0.0
        descent = _NNDescent.of(
            vectors.select("doc_id", "embedding"), n_docs, dimension, degree
        )
        neighbourhoods = descent.first_circles(degree)
        for iteration in count(1):
            graph = descent.improve(graph, neighbourhoods, degree)
            prev_recall, (current_recall, n_pairs) = (
                current_recall,
                recall_sample.measure(graph),
            )
            _log.info(
                "round %d: recall %.3f, %d pairs a document",
                iteration,
                current_recall,
                n_pairs / n_docs,
            )
            if current_recall >= recall or n_docs <= degree:
                return cls(
                    graph.select("doc_id", "ids", "scores"), current_recall, n_pairs
                )
            if iteration > 1 and current_recall - prev_recall < _MIN_PROGRESS * min(
                prev_recall, 1 - prev_recall
            ):
                # Reinitializing the neighbourhoods also bridges disconnected components.
                degree = math.ceil(_DEGREE_GROWTH_FACTOR * degree)
                neighbourhoods = descent.first_circles(degree)
                current_recall = 0.0
            else:
                neighbourhoods = descent.circles_around(graph, degree)


@dataclass(frozen=True)
class _NNDescent:
    """The steps of an NN-descent iteration. Neighbourhoods have key, cell, members and n_fresh."""

    vectors: DataFrame
    n_docs: int
    dimension: int
    n_cells: int

    @classmethod
    def of(
        cls, vectors: DataFrame, n_docs: int, dimension: int, degree: int
    ) -> _NNDescent:
        """Assign cells and checkpoint the vectors, partitioned by doc_id for later joins."""
        spark = vectors.sparkSession
        assigned = vectors.withColumn("list_id", lit(0))
        n_cells = 1
        if n_docs >= _MIN_DOCS_FOR_CELLS:
            components_per_hub = (1 + _REVERSE_PER_FORWARD) * degree * dimension
            n_cells = max(
                estimate_task_count(spark),
                math.ceil(n_docs * components_per_hub / _BLOCK_COMPONENTS),
            )
            assigned = with_nearest_centroid(vectors, train_centroids(vectors, n_cells))
        partitioned = assigned.selectExpr(
            "doc_id", "embedding", "list_id AS cell"
        ).repartition(estimate_task_count(spark, 8 * n_docs * dimension), "doc_id")
        checkpointed = checkpoint_preserving_partitioning(
            partitioned.sortWithinPartitions("doc_id")
        )
        return cls(checkpointed, n_docs, dimension, n_cells)

    def first_circles(self, degree: int) -> DataFrame:
        """Build initial neighbourhoods from adjacent documents in several SimHash orderings."""
        size = _INITIAL_PER_FORWARD * degree
        shape = (self.dimension, _INITIAL_ORDERINGS * _SIGN_BITS)
        hyperplanes = np.random.default_rng(size).standard_normal(shape)

        def compute_hashes(points: np.ndarray) -> tuple:
            bits = (points @ hyperplanes > 0).reshape(
                len(points), _INITIAL_ORDERINGS, _SIGN_BITS
            )
            return (from_matrix(bits @ (1 << np.arange(_SIGN_BITS))),)

        hashed = with_vector_columns(
            self.vectors, compute_hashes, codes="array<bigint>"
        )
        exploded = hashed.selectExpr(
            "doc_id", "cell", "posexplode(codes) AS (order_no, code)"
        )
        ranked, _ = number_rows(
            checkpoint(exploded), ["order_no", "code", "doc_id"], "rank"
        )
        n_buckets = max(self.n_docs // size, 1)
        bucket_expr = f"least(rank % {self.n_docs} div {size}, {n_buckets - 1})"
        return ranked.groupBy(
            expr(f"order_no * {n_buckets}L + {bucket_expr} AS key")
        ).agg(
            mode("cell", deterministic=True).alias("cell"),
            collect_list("doc_id").alias("members"),
            F.count("*").cast("int").alias("n_fresh"),
        )

    def circles_around(self, graph: DataFrame, degree: int) -> DataFrame:
        """Build neighbourhoods from each document's forward and reverse neighbours, fresh first."""
        edges = graph.selectExpr(
            "doc_id", "inline(arrays_zip(ids, fresh)) AS (hub, fresh)"
        )
        n_salts = expr(f"ceil(count(*) / {_REVERSE_PER_FORWARD * degree}) AS n_circles")
        skewed_hubs = checkpoint(
            edges.groupBy("hub").agg(n_salts).where("n_circles > 1")
        )
        reverse_neighbours = (
            lookup(edges, skewed_hubs, ["hub"], "left")
            .groupBy(
                "hub", expr("pmod(xxhash64(doc_id, hub), nvl(n_circles, 1)) AS circle")
            )
            .agg(
                expr("collect_list(if(fresh, doc_id, NULL)) AS fresh_linking"),
                expr("collect_list(doc_id) AS linking"),
            )
        )
        fresh_expr = (
            "array_union(filter(ids, (id, n) -> fresh[n]), nvl(fresh_linking, array()))"
        )
        members_expr = "array_union(fresh_members, concat(ids, nvl(linking, array())))"
        return (
            graph.join(self.vectors.select("doc_id", "cell").hint("merge"), "doc_id")
            .withColumnRenamed("doc_id", "hub")
            .join(skewed_hubs.hint("merge"), "hub", "left")
            .withColumn("circle", expr("explode(sequence(0L, nvl(n_circles, 1) - 1))"))
            .join(reverse_neighbours.hint("merge"), ["hub", "circle"], "left")
            .selectExpr(
                "xxhash64(hub, circle) AS key", f"{fresh_expr} AS fresh_members", "*"
            )
            .selectExpr(
                "key",
                "cell",
                f"{members_expr} AS members",
                "size(fresh_members) AS n_fresh",
            )
            .where("n_fresh > 0")
        )

    def improve(
        self, graph: DataFrame, neighbourhoods: DataFrame, degree: int
    ) -> DataFrame:
        """Run the local join and checkpoint each document's top edges, existing or new.

        Each vector is shuffled once to every block that needs it, along with the score threshold
        that a new edge must exceed, so few candidate edges have to be shuffled back.
        """
        neighbourhoods, n_blocks = self.in_blocks(checkpoint(neighbourhoods))
        blocks_by_doc = neighbourhoods.selectExpr(
            "block", "explode(members) AS doc_id"
        ).groupBy("doc_id")
        threshold_expr = f"coalesce(get(scores, {degree - 1}), double('-inf')) AS floor"
        block_vectors = (
            blocks_by_doc.agg(collect_set("block").alias("blocks"))
            .join(graph.selectExpr("doc_id", threshold_expr).hint("merge"), "doc_id")
            .join(self.vectors.hint("merge"), "doc_id")
            .selectExpr("explode(blocks) AS block", "doc_id", "floor", "embedding")
        )
        blocks = block_vectors.unionByName(
            neighbourhoods.drop("key", "cell"), allowMissingColumns=True
        )
        compare, merge = (
            partial(func, degree=degree) for func in (_compare, _merge_neighbours)
        )
        candidates = map_groups(
            blocks, ["block"], compare, _CANDIDATES_SCHEMA, tasks=2 * n_blocks
        )
        n_merges = max(
            estimate_task_count(graph.sparkSession),
            self.n_docs * degree // _EDGES_PER_MERGE,
        )
        combined = graph.unionByName(candidates, allowMissingColumns=True).selectExpr(
            "* EXCEPT (fresh)",
            "fresh IS NULL AS is_offer",
            f"pmod(xxhash64(doc_id), {n_merges}) AS block",
        )
        return checkpoint(
            map_groups(combined, ["block"], merge, _GRAPH_SCHEMA, tasks=n_merges)
        )

    def in_blocks(self, neighbourhoods: DataFrame) -> tuple[DataFrame, int]:
        """Add ``block`` to materialized neighbourhoods and return them with the block count.

        Each cell is one block, unless it exceeds a task's memory or one core's share of the work.
        """
        sizes = np.zeros(self.n_cells, np.int64)
        for cell, size in (
            neighbourhoods.groupBy("cell").agg(F.sum(F.size("members"))).collect()
        ):
            sizes[cell] = size
        tasks_per_cell = (
            sizes
            * estimate_task_count(neighbourhoods.sparkSession)
            // max(sizes.sum(), 1)
        )
        n_splits = np.maximum(
            1 + sizes * self.dimension // _BLOCK_COMPONENTS, tasks_per_cell
        )
        salt = pmod(
            xxhash64("key"),
            array_literal(n_splits.tolist(), "array<bigint>")[col("cell")],
        )
        return neighbourhoods.withColumn(
            "block", salt * self.n_cells + col("cell")
        ), int(n_splits.sum())


def _compare(block: pa.RecordBatch, degree: int) -> Batches:
    """Yield each document's top candidate edges. The first row holds the block's pair count."""
    docs, neighbourhoods = (
        block.filter(block[column].is_valid()) for column in ("doc_id", "members")
    )
    neighbourhoods = Neighbourhoods.of(
        pc.index_in(neighbourhoods["members"].flatten(), docs["doc_id"]).to_numpy(),
        neighbourhoods["members"].value_lengths().to_numpy(),
        neighbourhoods["n_fresh"].to_numpy(),
    )
    points = to_matrix(
        docs["embedding"], docs["embedding"].type.value_type.to_pandas_dtype()
    )
    edges = neighbourhoods.join(
        docs["doc_id"].to_numpy(), points, docs["floor"].to_numpy(), degree
    )
    candidates = _to_record_batch(docs["doc_id"], edges, neighbourhoods.n_pairs)
    yield candidates.filter(
        pc.greater(pc.add(candidates["ids"].value_lengths(), candidates["n_pairs"]), 0)
    )


def _merge_neighbours(block: pa.RecordBatch, degree: int) -> Batches:
    block = block.sort_by("is_offer")
    docs = block["doc_id"].dictionary_encode()
    parent_rows = pc.list_parent_indices(block["ids"])
    columns = (
        docs.indices.take(parent_rows),
        block["ids"].flatten(),
        block["scores"].flatten(),
    )
    edges = Edges(*(column.to_numpy() for column in columns))
    indices = edges.best(degree)
    best = edges.take(indices)
    is_fresh = block["is_offer"].take(parent_rows.take(indices))
    merged = _to_record_batch(docs.dictionary, best, pc.sum(block["n_pairs"]).as_py())
    yield merged.add_column(3, "fresh", best.per_row(is_fresh, len(merged)))


def _to_record_batch(doc_ids: pa.Array, edges: Edges, n_pairs: int) -> pa.RecordBatch:
    counts = np.where(np.arange(len(doc_ids)) == 0, n_pairs, 0)
    ids, scores = (edges.per_row(values, len(doc_ids)) for values in edges[1:])
    return pa.record_batch(
        {"doc_id": doc_ids, "ids": ids, "scores": scores, "n_pairs": counts}
    )


@dataclass(frozen=True)
class _RecallSample:
    """Up to ``RECALL_SAMPLE_SIZE`` documents, each with its exact ``k``-th neighbour's score."""

    bars: DataFrame
    k: int

    @classmethod
    def of(cls, vectors: DataFrame, n_docs: int, k: int) -> _RecallSample:
        sample = sample_by_hash(vectors, "doc_id", RECALL_SAMPLE_SIZE, n_docs)
        hits = nearest(
            checkpoint(sample.withColumnRenamed("doc_id", "query_id")), vectors, k + 1
        )
        threshold_expr = f"sort_array(collect_list(score), false)[{k - 1}] - {SCORE_TOLERANCE} AS bar"
        thresholds = (
            hits.where("doc_id != query_id")
            .groupBy("query_id")
            .agg(expr(threshold_expr))
        )
        return cls(checkpoint(thresholds.withColumnRenamed("query_id", "doc_id")), k)

    def measure(self, graph: DataFrame) -> tuple[float, int]:
        """Return the sample's recall and the number of pairs compared so far in the whole graph."""
        n_found_expr = (
            f"size(filter(slice(scores, 1, {self.k}), score -> score >= bar))"
        )
        recall_expr = f"avg({n_found_expr} / {self.k}) FILTER (WHERE bar IS NOT NULL)"
        with_thresholds = graph.join(broadcast(self.bars), "doc_id", "left")
        return tuple(with_thresholds.selectExpr(recall_expr, "sum(n_pairs)").first())
