"""Task-local maximum inner product search in a ball tree of sparse vectors (Ram and Gray, 2012).

All vectors in a subtree lie within radius r of its centroid c, so their score against a query q
is at most dot(q, c) + r|q|. Components are non-negative, so a term absent from the centroid is
absent from every vector, and |q| only needs to be computed over the centroid's terms.

Upper bounds are doubles, padded by far more than any rounding error. Scores are exact integers.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, field, replace
from itertools import count

import numpy as np

from shardloom.operators.terms.sparse import SparseRows

LEAF_SIZE = 32

_TOLERANCE = 1e-6
_SPLIT_ITERATIONS = 2


@dataclass(frozen=True)
class BallTreeNode:
    """A ball tree node. Leaves have no children and store document ``vectors``, one row per term."""

    terms: np.ndarray
    centroid: np.ndarray
    radius: float
    children: tuple[BallTreeNode, ...] = ()
    doc_ids: np.ndarray | None = None
    vectors: np.ndarray | None = None

    @classmethod
    def around(
        cls, doc_ids: np.ndarray, docs: SparseRows, leaf_size: int = LEAF_SIZE
    ) -> BallTreeNode:
        """Build a balanced tree from one or more vectors of non-negative integers."""
        return cls._build(
            doc_ids, docs, np.arange(docs.columns.max(initial=0) + 1), leaf_size
        )

    @classmethod
    def _build(
        cls, doc_ids: np.ndarray, docs: SparseRows, terms: np.ndarray, leaf_size: int
    ) -> BallTreeNode:
        # Reindex terms per subtree so that its cost does not depend on the full vocabulary size.
        present = np.bincount(docs.columns, minlength=len(terms)) > 0
        terms, docs = terms[present], replace(
            docs, columns=(present.cumsum() - 1)[docs.columns]
        )
        centroid = np.bincount(docs.columns, docs.values, len(terms)) / len(docs)
        sq_norms = docs.row_sums(np.square(docs.values, dtype=float))
        sq_dists = (sq_norms + centroid @ centroid) * (
            1 + _TOLERANCE
        ) - 2 * _dot_products(docs, centroid)
        node = cls(terms, centroid, math.sqrt(sq_dists.max()))
        if len(docs) > leaf_size:
            halves = _bisect_docs(docs, np.sqrt(sq_norms), len(terms))
            children = (
                cls._build(doc_ids[rows], docs[rows], terms, leaf_size)
                for rows in halves
            )
            return replace(node, children=tuple(children))
        vectors = np.zeros((len(terms), len(docs)), docs.values.dtype)
        vectors[docs.columns, docs.per_entry(np.arange(len(docs)))] = docs.values
        return replace(node, doc_ids=doc_ids, vectors=vectors)


def _dot_products(docs: SparseRows, dense: np.ndarray) -> np.ndarray:
    return docs.row_sums(docs.values * dense[docs.columns])


def _bisect_docs(docs: SparseRows, norms: np.ndarray, n_terms: int) -> list[np.ndarray]:
    """Split rows in half by similarity to the largest-norm vector, then refine as in 2-means."""
    assignments = np.arange(len(docs)) == norms.argmax()
    for _ in range(1 + _SPLIT_ITERATIONS):
        direction = np.bincount(
            docs.columns, docs.values * docs.per_entry(assignments), n_terms
        )
        order = np.argsort(_dot_products(docs, direction), kind="stable")
        assignments = np.where(order.argsort() < len(docs) // 2, -1.0, 1.0)
    return np.split(order, [len(docs) // 2])


@dataclass
class TopKSearch:
    """The running top ``k`` documents for a query. Hits from one tree help prune the next."""

    terms: np.ndarray
    weights: np.ndarray
    k: int
    n_scored: int = 0
    _best: list[tuple[int, int]] = field(default_factory=list)

    def hits(self) -> list[tuple[int, int]]:
        """Return (doc_id, score) pairs with positive scores, by descending score and then doc_id."""
        return [
            (-negated_id, score)
            for score, negated_id in sorted(self._best, reverse=True)
        ]

    def descend(self, tree: BallTreeNode) -> None:
        """Search the tree best-first by upper bound until no subtree can improve the top ``k``."""
        frontier, tie_breaker = [], count()

        def enqueue(node: BallTreeNode) -> None:
            indices = node.terms.searchsorted(self.terms)
            is_shared = node.terms.take(indices, mode="clip") == self.terms
            indices = indices[is_shared]
            weights = self.weights[is_shared]
            query = weights.astype(float)
            raw_bound = query.dot(node.centroid[indices]) + node.radius * math.sqrt(
                query.dot(query)
            )
            upper_bound = math.ceil(raw_bound * (1 + _TOLERANCE))
            heapq.heappush(
                frontier, (-upper_bound, next(tie_breaker), node, indices, weights)
            )

        enqueue(tree)
        while frontier and -frontier[0][0] >= self._floor():
            _, _, node, indices, weights = heapq.heappop(frontier)
            for child in node.children:
                enqueue(child)
            if not node.children:
                self._offer(node.doc_ids, weights.dot(node.vectors[indices]))

    def _floor(self) -> int:
        return self._best[0][0] if len(self._best) == self.k else 1

    def _offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        self.n_scored += len(scores)
        for row in (scores >= self._floor()).nonzero()[0]:
            push = heapq.heappushpop if len(self._best) == self.k else heapq.heappush
            push(self._best, (int(scores[row]), -int(doc_ids[row])))
