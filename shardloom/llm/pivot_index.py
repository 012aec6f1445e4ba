"""Exact maximum inner product search with an iDistance pivot index (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. By the triangle
inequality, no vector in an annulus around a pivot is closer to a query than the annulus is. Since
q·x = (|q|² + |x|² - |q - x|²) / 2, this gives an upper bound on the scores in the annulus. A query
scans annuli by descending upper bound and stops at the first that cannot change its result.

Vectors are sorted by key and partitioned into tiles, so each tile holds few annuli. A query is
routed only to tiles containing an annulus with a high enough upper bound.

Vectors hold integers so that scores and ties are exact; see ``to_fixed_point``. Pruning depends on
how well the vectors cluster. On unclustered data, the search degrades to a blockwise full scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    raise_error,
    struct,
    transform,
    when,
    xxhash64,
)

from shardloom.functions import ColumnOrName
from shardloom.operators.ordering import number_rows
from shardloom.operators.search.nearest import top_k_indices
from shardloom.operators.skew import cogroup_in_tiles, lookup, top_k
from shardloom.runtime.batches import (
    Batches,
    map_batches,
    to_matrix,
    with_vector_columns,
)
from shardloom.runtime.workspace import materialize

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_NO_SCORE = -(2**63)
# Overflow sentinel: scores are clamped to this magnitude, preserving their sign.
_OVERFLOW = 2**63 - 1
_MAX_EXACT_DOUBLE = 2.0**52
_MAX_EXACT_LONG = 2.0**62
# Upper bounds are padded by this fraction of their squared terms, which exceeds any rounding error.
_TOLERANCE = 1e-6
_PIVOT_ITERATIONS = 8
_SAMPLES_PER_PIVOT = 8
_BATCH_ROWS = 512


def to_fixed_point(vector: ColumnOrName, scale: int) -> Column:
    """Convert each component x to floor(scale * x), or to null if x is not finite.

    A finite component that overflows a 64-bit integer raises an error; use a lower scale.
    """

    def convert(component: Column) -> Column:
        scaled = component.cast("double") * scale
        overflow_error = raise_error(
            f"a component overflows 64 bits at the scale {scale}"
        )
        quantized = when(F.abs(scaled) < 2.0**63, floor(scaled))
        return quantized.when(F.abs(component) < math.inf, overflow_error)

    return transform(vector, convert)


class Annuli(NamedTuple):
    """The inner radius, outer radius and maximum squared vector norm of each annulus."""

    inner: np.ndarray | Column
    outer: np.ndarray | Column
    squared_norm: np.ndarray | Column

    def ceilings(
        self,
        query_squared_norm: np.ndarray | Column,
        pivot_distance: np.ndarray | Column,
        maximum: Callable = np.maximum,
    ) -> np.ndarray | Column:
        """Return an upper bound on each annulus's scores, for NumPy arrays or Spark columns."""
        signed_distance = maximum(
            pivot_distance - self.outer, self.inner - pivot_distance
        )
        min_distance = maximum(signed_distance, 0 * signed_distance)
        sq_norm_sum = query_squared_norm + self.squared_norm
        return (sq_norm_sum - min_distance**2) / 2 + _TOLERANCE * (
            sq_norm_sum + pivot_distance**2 + self.outer**2
        )


@dataclass(frozen=True)
class PivotIndex:
    """The pivots, the bounding annulus of each pivot's vectors, and the vectors sorted by key."""

    pivots: np.ndarray
    extents: Annuli
    entries: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_pivots: int | None = None,
        max_sample_rows: int = 1 << 15,
    ) -> PivotIndex:
        """Index all (vec_id, embedding) rows. Only pivot selection uses a bounded sample.

        ``n_pivots`` defaults to the square root of the vector count, capped at the number of
        pivots that ``max_sample_rows`` can support.

        Rows with a null id, vector or component are dropped. Short vectors are zero-padded, and
        ids are deduplicated by keeping the smallest vector. Other columns are ignored.
        """
        valid_vectors = materialize(_filter_valid_vectors(vectors, "vec_id"))
        n_vectors, dimension = valid_vectors.selectExpr(
            "count(*)", "max(size(embedding))"
        ).first()
        padded = valid_vectors.select(
            col("vec_id").alias("doc_id"), _resize_embedding(dimension or 1)
        )
        n_pivots = (
            n_pivots
            or min(math.isqrt(n_vectors), max_sample_rows // _SAMPLES_PER_PIVOT)
            or 1
        )
        shuffled = padded.orderBy(xxhash64("doc_id"), "doc_id")
        sample = shuffled.limit(
            min(n_pivots * _SAMPLES_PER_PIVOT, max_sample_rows)
        ).toArrow()
        pivots = np.zeros((1, dimension or 1))
        if len(sample):
            pivots = _choose_pivots(to_matrix(sample["embedding"]), n_pivots)

        keyed = materialize(_with_pivot_key(padded, pivots))
        extents = np.zeros((3, len(pivots)))
        for pivot, *extent in (
            keyed.groupBy("pivot").agg(*_annulus_bound_columns()).collect()
        ):
            extents[:, pivot] = extent
        entries, _ = number_rows(keyed, ["pivot", "distance", "doc_id"], "place")
        return cls(pivots, Annuli(*extents), entries)

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = False,
        tile_rows: int = 4096,
        annulus_rows: int = 256,
    ) -> DataFrame:
        """Return the top ``k`` hits per (query_id, embedding) as (query_id, rank, vec_id, score).

        Ties are broken by the smaller vec_id. Queries are cleaned in the same way as indexed rows.
        If either side is empty, no rows are returned. Vectors of any magnitude are supported;
        overflow raises an error only if a returned hit's score does not fit in 64 bits.

        Each query first searches its most promising tile of ``tile_rows`` vectors. The k-th score
        there is a lower bound used to prune the remaining tiles. Neither side is broadcast.
        """
        if k < 1:
            raise ValueError("k must be positive")
        pivots = self.pivots
        tiled = self.entries.withColumn("cell", expr(f"place div {tile_rows}"))
        extents = tiled.groupBy("pivot", "cell").agg(*_annulus_bound_columns())
        annuli = collect_list(struct("cell", "inner", "outer", "largest")).alias(
            "annuli"
        )
        annuli_by_pivot = materialize(extents.groupBy("pivot").agg(annuli))
        valid_queries = _filter_valid_vectors(queries, "query_id").select(
            "query_id", _resize_embedding(pivots.shape[1])
        )
        valid_queries = materialize(_with_pivot_key(valid_queries, pivots))

        def search_tile(probes: pa.Table, entries: pa.Table) -> pa.Table:
            return expand_annuli(probes, entries, pivots, k, skip_own_id, annulus_rows)

        def probe_tiles(query_tiles: DataFrame) -> DataFrame:
            probes = materialize(
                query_tiles.join(
                    valid_queries.select("query_id", "embedding"), "query_id"
                )
            )
            return cogroup_in_tiles(probes, tiled, search_tile, _HITS_SCHEMA, tile_rows)

        def select_top_hits(hits: DataFrame) -> DataFrame:
            return top_k(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")

        best_tile = expr("max_by(cell, struct(ceiling, cell)) AS cell")
        initial_tiles = materialize(
            _with_upper_bounds(valid_queries, annuli_by_pivot)
            .groupBy("query_id")
            .agg(best_tile)
        )
        initial_hits = materialize(
            select_top_hits(
                probe_tiles(initial_tiles.withColumn("floor", lit(_NO_SCORE)))
            )
        )
        lower_bounds = initial_hits.filter(col("rank") == k).selectExpr(
            "query_id", "score AS floor"
        )
        bounded_queries = valid_queries.join(lower_bounds, "query_id", "left").fillna(
            {"floor": _NO_SCORE}
        )
        remaining_tiles = (
            _with_upper_bounds(self._pivots_in_reach(bounded_queries), annuli_by_pivot)
            .filter("ceiling >= floor")
            .select("query_id", "floor", "cell")
            .distinct()
            .join(initial_tiles, ["query_id", "cell"], "left_anti")
        )
        score_sql = f"if(abs(score) < {_OVERFLOW}, score, raise_error('a score overflows 64 bits'))"
        hits = select_top_hits(
            initial_hits.drop("rank").unionByName(probe_tiles(remaining_tiles))
        )
        return hits.selectExpr("query_id", "rank", "vec_id", f"{score_sql} AS score")

    def _pivots_in_reach(self, asked: DataFrame) -> DataFrame:
        """Return each query's distance to every pivot whose vectors may meet its lower bound."""
        pivots = self.pivots
        extents = self.extents
        query_columns = ["query_id", "floor", "squared_norm"]

        def prune_pivots(batches: Batches) -> Batches:
            for chunk in (chunk for batch in batches for chunk in _iter_batches(batch)):
                queries = to_matrix(chunk["embedding"])
                distances = _distances(queries, pivots)
                upper_bounds = extents.ceilings(
                    _squared_norms(queries)[:, None], distances
                )
                rows, pivot_ids = np.nonzero(
                    upper_bounds >= chunk["floor"].to_numpy()[:, None]
                )
                candidates = (
                    chunk.select(query_columns)
                    .take(rows)
                    .append_column("pivot", pa.array(pivot_ids))
                )
                yield candidates.append_column(
                    "distance", pa.array(distances[rows, pivot_ids])
                )

        schema = "query_id bigint, floor bigint, squared_norm double, pivot bigint, distance double"
        return map_batches(
            asked.select(*query_columns, "embedding"), prune_pivots, schema
        )


def _annulus_bound_columns() -> tuple[Column, ...]:
    inner = F.min("distance").alias("inner")
    outer = F.max("distance").alias("outer")
    return inner, outer, F.max("squared_norm").alias("largest")


def _with_upper_bounds(
    query_pivots: DataFrame, annuli_by_pivot: DataFrame
) -> DataFrame:
    """Expand each query-pivot pair to one row per tile of that pivot, with a score upper bound."""
    annuli = Annuli(col("inner"), col("outer"), col("largest"))
    upper_bound = annuli.ceilings(col("squared_norm"), col("distance"), greatest)
    joined = lookup(query_pivots, annuli_by_pivot, ["pivot"], store_rows=True)
    return joined.selectExpr("* EXCEPT (annuli)", "inline(annuli)").withColumn(
        "ceiling", upper_bound
    )


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    if dict(df.dtypes)["embedding"] in ("array<float>", "array<double>"):
        raise TypeError("vectors must hold integers; convert them with fixed_point")
    return (
        df.select(col(id_column).cast("bigint"), col("embedding").cast("array<bigint>"))
        .filter(col(id_column).isNotNull() & forall("embedding", isnotnull))
        .groupBy(id_column)
        .agg(F.min("embedding").alias("embedding"))
    )


def _resize_embedding(dimension: int) -> Column:
    zeros = f"array_repeat(0L, {dimension} - size(embedding))"
    return expr(f"slice(concat(embedding, {zeros}), 1, {dimension}) AS embedding")


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def _distances(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        _squared_norms(matrix)[:, None] + _squared_norms(pivots) - 2 * matrix @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _iter_batches(rows: np.ndarray | pa.RecordBatch) -> Iterator:
    return (
        rows[start : start + _BATCH_ROWS] for start in range(0, len(rows), _BATCH_ROWS)
    )


def _nearest_pivots(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.hstack(
        [_distances(batch, pivots).argmin(axis=1) for batch in _iter_batches(matrix)]
    )


def _choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Return k-means centroids of a shuffled sample. Pivot choice does not affect the results."""
    _, unique_indices = np.unique(sample, axis=0, return_index=True)
    pivots = sample[np.sort(unique_indices)[:n_pivots]]
    for _ in range(_PIVOT_ITERATIONS):
        nearest = _nearest_pivots(sample, pivots)
        pivots = np.array(
            [sample[nearest == cluster].mean(axis=0) for cluster in np.unique(nearest)]
        )
    return pivots


def _with_pivot_key(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    def assign_pivots(matrix: np.ndarray) -> tuple:
        nearest = _nearest_pivots(matrix, pivots)
        return (
            nearest,
            np.linalg.norm(matrix - pivots[nearest], axis=1),
            _squared_norms(matrix),
        )

    return with_vector_columns(
        df, assign_pivots, pivot="bigint", distance="double", squared_norm="double"
    )


def expand_annuli(
    probes: pa.Table,
    entries: pa.Table,
    pivots: np.ndarray,
    k: int,
    skip_own_id: bool,
    annulus_rows: int,
) -> pa.Table:
    """Return each query's top ``k`` hits within one tile. Runs on executors."""
    query_ids = probes["query_id"].to_numpy()
    lower_bounds = probes["floor"].to_numpy()
    best_ids = np.zeros((len(probes), k), np.int64)
    best_scores = np.full((len(probes), k), _NO_SCORE)
    if len(probes) and len(entries):
        entries = entries.sort_by([("pivot", "ascending"), ("distance", "ascending")])
        _, offsets, sizes = np.unique(
            entries["pivot"], return_index=True, return_counts=True
        )
        rings = [
            entries.slice(offset, size).slice(start, annulus_rows).sort_by("doc_id")
            for offset, size in zip(offsets, sizes)
            for start in range(0, size, annulus_rows)
        ]
        vectors = [to_matrix(ring["embedding"], np.int64) for ring in rings]
        int_queries, float_queries = (
            to_matrix(probes["embedding"], dtype) for dtype in (np.int64, float)
        )
        pivot_distances = _distances(
            float_queries, pivots[[ring["pivot"][0].as_py() for ring in rings]]
        )
        annuli = Annuli(*np.transpose([*map(_annulus_bounds, rings)]))
        upper_bounds = annuli.ceilings(
            _squared_norms(float_queries)[:, None], pivot_distances
        )
        for next_ring in np.argsort(-upper_bounds, axis=1).T:
            thresholds = np.maximum(lower_bounds, best_scores[:, -1])
            is_active = upper_bounds[np.arange(len(probes)), next_ring] >= thresholds
            if not is_active.any():
                break
            for ring in np.unique(next_ring[is_active]):
                rows = np.flatnonzero(is_active & (next_ring == ring))
                ids = rings[ring]["doc_id"].to_numpy()
                scores = _scores(int_queries[rows], vectors[ring])
                if skip_own_id:
                    scores[query_ids[rows, None] == ids] = _NO_SCORE
                best_ids[rows], best_scores[rows] = _merge_top_k(
                    best_ids[rows], best_scores[rows], ids, scores
                )
    is_hit = (best_scores > _NO_SCORE) & (best_scores >= lower_bounds[:, None])
    hit_query_ids = np.repeat(query_ids, is_hit.sum(axis=1))
    return pa.table(
        {
            "query_id": hit_query_ids,
            "vec_id": best_ids[is_hit],
            "score": best_scores[is_hit],
        }
    )


def _annulus_bounds(ring: pa.Table) -> tuple[float, float, float]:
    distances = ring["distance"].to_numpy()
    return distances.min(), distances.max(), ring["squared_norm"].to_numpy().max()


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products using the fastest dtype that avoids rounding and overflow."""
    left = queries.astype(float)
    right = vectors.astype(float)
    score_bound = math.sqrt(_squared_norms(left).max() * _squared_norms(right).max())
    if score_bound < _MAX_EXACT_DOUBLE:
        return (left @ right.T).astype(np.int64)
    if score_bound < _MAX_EXACT_LONG:
        return queries @ vectors.T
    exact_scores = queries.astype(object) @ vectors.astype(object).T
    return exact_scores.clip(-_OVERFLOW, _OVERFLOW).astype(np.int64)


def _merge_top_k(
    best_ids: np.ndarray, best_scores: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new scores into each query's running top-k hits. ``ids`` must be sorted ascending."""
    k = best_ids.shape[1]
    top_indices = top_k_indices(scores, k)
    ids = np.hstack([best_ids, ids[top_indices]])
    scores = np.hstack([best_scores, np.take_along_axis(scores, top_indices, 1)])
    order = np.lexsort((ids, ~scores))[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
