"""Top-k nearest neighbour search using matrix multiplication within each task.

Pairwise scores are never materialized as rows: each task keeps only the top ``k`` per query, and
Spark merges the partial results.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from shardloom.functions.vectors import SCORE_DECIMALS, rounded_desc
from shardloom.operators.skew import get_broadcast_budget, cogroup_in_tiles, top_k
from shardloom.runtime.batches import Batches, map_batches, to_matrix

TILE_ROWS = 8192
# Number of documents whose exact neighbours are computed to estimate approximate search recall.
RECALL_SAMPLE_SIZE = 512
# Scores that differ by less than this may round to the same value.
SCORE_TOLERANCE = 10.0**-SCORE_DECIMALS

_HITS_SCHEMA = "query_id bigint, doc_id bigint, score double"
_BYTES_PER_QUERY = 16 << 10
_BYTES_PER_HIT = 16
_SCORES_PER_CHUNK = 1 << 18
_HITS_PER_TILE = 1 << 22


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    return queries @ candidates.T


@dataclass(frozen=True)
class Scoring:
    """Configuration for reading embeddings, scoring them and comparing the scores.

    ``score`` receives a chunk of queries and all candidates in a batch, as returned by the readers.
    Pairs scored as negative infinity are never hits. Scores are compared to ``decimals`` places,
    or at full precision if it is None.
    """

    read_queries: Callable[[pa.ChunkedArray], Any] = to_matrix
    read_candidates: Callable[[pa.Array], Any] = to_matrix
    score: Callable[[Any, Any], np.ndarray] = _inner_products
    decimals: int | None = SCORE_DECIMALS

    def comparable(self, scores: np.ndarray) -> np.ndarray:
        if self.decimals is None:
            return scores
        scaled = scores * 10.0**self.decimals
        return np.rint(scaled, out=scaled)


INNER_PRODUCT = Scoring()


def top_k_hits(
    scored: DataFrame, k: int, decimals: int | None = SCORE_DECIMALS
) -> DataFrame:
    """Keep the top ``k`` rows per query and add hit_rank. Ties go to the smaller doc_id."""
    order = [rounded_desc("score", decimals), "doc_id"]
    ranked = top_k(scored, ["query_id"], order, k, "hit_rank")
    return ranked.selectExpr("query_id", "hit_rank", "* EXCEPT (query_id, hit_rank)")


def nearest(
    queries: DataFrame, candidates: DataFrame, k: int, scoring: Scoring = INNER_PRODUCT
) -> DataFrame:
    """Return the exact top ``k`` candidates per query as query_id, hit_rank, doc_id and score.

    Both inputs must have an ``embedding`` column in addition to their ID column.
    """
    single_cell_queries = queries.withColumn("cells", expr("array(0)"))
    return nearest_in_cells(
        single_cell_queries, candidates.withColumn("cell", lit(0)), k, scoring
    )


def nearest_in_cells(
    queries: DataFrame, candidates: DataFrame, k: int, scoring: Scoring = INNER_PRODUCT
) -> DataFrame:
    """Like ``nearest``, but only search candidates whose ``cell`` is in the query's ``cells``.

    If the queries fit the broadcast budget, they are sent to every task and the candidates are
    scanned once without being shuffled. Otherwise, both sides are shuffled.
    """
    queries = queries.select("query_id", "embedding", "cells")
    candidates = candidates.select("doc_id", "embedding", "cell").filter(
        "cell IS NOT NULL"
    )
    local_queries = _collect_if_broadcastable(queries, k)
    if local_queries is None:
        return nearest_by_shuffle(queries, candidates, k, scoring)

    query_rows_by_cell = defaultdict(list)
    for row, cells in enumerate(local_queries["cells"].to_pylist()):
        for cell in cells:
            query_rows_by_cell[cell].append(row)

    def search_partition(batches: Batches) -> Batches:
        top_hits = _TopKBuffer(local_queries, k, scoring)
        for batch in batches:
            for cell, cell_candidates in _split_by_cell(batch):
                if cell in query_rows_by_cell:
                    top_hits.offer(cell_candidates, np.array(query_rows_by_cell[cell]))
        yield from top_hits.to_table().to_batches()

    return top_k_hits(
        map_batches(candidates, search_partition, _HITS_SCHEMA), k, scoring.decimals
    )


def nearest_by_shuffle(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scoring: Scoring = INNER_PRODUCT,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Like ``nearest_in_cells``, using bounded tiles to handle any number of queries and hits."""
    tile_rows = min(tile_rows, max(_HITS_PER_TILE // k, math.isqrt(_HITS_PER_TILE)))

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        top_hits = _TopKBuffer(tile_queries, min(k, len(tile_candidates)), scoring)
        if len(tile_queries):
            for batch in tile_candidates.combine_chunks().to_batches():
                top_hits.offer(batch, np.arange(len(tile_queries)))
        return top_hits.to_table()

    cell_queries = queries.selectExpr("query_id", "embedding", "explode(cells) AS cell")
    cell_candidates = candidates.select("doc_id", "embedding", "cell")
    scored = cogroup_in_tiles(
        cell_queries, cell_candidates, search_tile, _HITS_SCHEMA, tile_rows
    )
    return top_k_hits(scored, k, scoring.decimals)


def _collect_if_broadcastable(queries: DataFrame, k: int) -> pa.Table | None:
    """Collect the queries, or return None if they and their hits exceed the broadcast budget."""
    budget = get_broadcast_budget(queries.sparkSession)
    max_queries = budget // (_BYTES_PER_QUERY + k * _BYTES_PER_HIT)
    collected = queries.limit(max_queries + 1).toArrow()
    return (
        collected
        if len(collected) <= max_queries and collected.nbytes <= budget
        else None
    )


def _split_by_cell(batch: pa.RecordBatch) -> Iterator[tuple[object, pa.RecordBatch]]:
    cells = batch["cell"].dictionary_encode()
    codes = cells.indices.to_numpy()
    groups = np.split(np.argsort(codes), np.cumsum(np.bincount(codes))[:-1])
    for cell, rows in zip(cells.dictionary.to_pylist(), groups):
        yield cell, batch.take(rows)


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's top ``k`` column indices in linear time. Ties go to the lower index."""
    n_rows, n_cols = scores.shape
    k = min(k, n_cols)
    kth_scores = np.partition(scores, n_cols - k, axis=1)[:, n_cols - k, None]
    keep = scores >= kth_scores
    if np.count_nonzero(keep) > n_rows * k:
        overflow_rows = np.flatnonzero(keep.sum(axis=1) > k)
        tied = scores[overflow_rows] == kth_scores[overflow_rows]
        tie_slots = k - (keep[overflow_rows] & ~tied).sum(axis=1, keepdims=True)
        keep[overflow_rows] &= ~tied | (tied.cumsum(axis=1) <= tie_slots)
    return (np.flatnonzero(keep) % n_cols).reshape(n_rows, k)


class _TopKBuffer:
    """The running top ``k`` candidates for each query within one task."""

    def __init__(self, queries: pa.Table, k: int, scoring: Scoring) -> None:
        self._query_ids = queries["query_id"].to_numpy()
        self._queries = scoring.read_queries(queries["embedding"])
        self._k = k
        self._scoring = scoring
        self._doc_ids = np.zeros((len(queries), k), np.int64)
        self._scores = np.full((len(queries), k), -np.inf)

    def offer(self, candidates: pa.RecordBatch, query_rows: np.ndarray) -> None:
        """Score candidates against the queries in ``query_rows`` and update their top ``k``."""
        if not len(candidates):
            return
        candidates = candidates.sort_by("doc_id")
        candidate_ids = candidates["doc_id"].to_numpy()
        vectors = self._scoring.read_candidates(candidates["embedding"])
        step = max(_SCORES_PER_CHUNK // len(candidates), 1)
        for chunk in np.split(query_rows, range(step, len(query_rows), step)):
            scores = self._scoring.score(self._queries[chunk], vectors)
            top_indices = top_k_indices(self._scoring.comparable(scores), self._k)
            doc_ids = np.hstack([self._doc_ids[chunk], candidate_ids[top_indices]])
            scores = np.hstack(
                [self._scores[chunk], np.take_along_axis(scores, top_indices, 1)]
            )
            order = np.lexsort((doc_ids, -self._scoring.comparable(scores)))[
                :, : self._k
            ]
            self._doc_ids[chunk] = np.take_along_axis(doc_ids, order, 1)
            self._scores[chunk] = np.take_along_axis(scores, order, 1)

    def to_table(self) -> pa.Table:
        is_hit = self._scores > -np.inf
        return pa.table(
            {
                "query_id": np.repeat(self._query_ids, is_hit.sum(axis=1)),
                "doc_id": self._doc_ids[is_hit],
                "score": self._scores[is_hit],
            }
        )
