"""Task-local top-k retrieval over posting blocks, with block-max pruning.

Terms are processed in descending order of maximum score contribution (Turtle and Flood, 1995). Each
block records its maximum weight and doc_id range (Ding and Suel, 2011). A block is scored only if a
document in that range could still reach the top k, given its partial score and the upper bound of
the remaining terms.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shardloom.operators.search.nearest import INNER_PRODUCT, SCORE_TOLERANCE
from shardloom.operators.terms.sparse import SparseRows


@dataclass(frozen=True)
class PostingBlocks:
    """Posting blocks for one corpus partition. ``of_term`` maps each term to its row indices."""

    of_term: Mapping[str, np.ndarray]
    first_ids: np.ndarray
    last_ids: np.ndarray
    max_weights: np.ndarray
    postings: SparseRows

    @classmethod
    def from_arrow(cls, blocks: pa.RecordBatch) -> PostingBlocks:
        blocks = blocks.sort_by([("term", "ascending"), ("block_no", "ascending")])
        terms = pc.run_end_encode(blocks["term"])
        rows = np.split(np.arange(len(blocks)), terms.run_ends.to_numpy()[:-1])
        postings = SparseRows.from_arrow(
            blocks.select(["doc_ids", "weights"]).to_struct_array()
        )
        return cls(
            dict(zip(terms.values.to_pylist(), rows)),
            postings.columns[postings.ends - postings.lengths],
            postings.columns[postings.ends - 1],
            blocks["max_weight"].to_numpy(),
            postings,
        )


@dataclass
class BlockMaxSearch:
    """Running top-k results for one query. ``floor`` is a lower bound on the k-th best score."""

    weights: Mapping[str, float]
    k: int
    floor: float = 0.0
    n_scored: int = 0
    n_skipped: int = 0
    doc_ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.empty(0))

    def run(self, blocks: PostingBlocks) -> None:
        """Search another corpus partition, pruning with the threshold from earlier partitions."""
        terms = [
            (blocks.of_term[t], w)
            for t, w in self.weights.items()
            if t in blocks.of_term
        ]
        max_scores = np.array(
            [weight * blocks.max_weights[rows].max() for rows, weight in terms]
        )
        ids = self.doc_ids[:0]
        scores = self.scores[:0]
        max_remaining = max_scores.sum()
        for term_idx in np.argsort(-max_scores, kind="stable"):
            (rows, weight), max_remaining = (
                terms[term_idx],
                max_remaining - max_scores[term_idx],
            )
            max_partial = _max_in_ranges(
                ids, scores, blocks.first_ids[rows], blocks.last_ids[rows]
            )
            to_score = rows[
                self._may_rank(
                    max_partial + weight * blocks.max_weights[rows] + max_remaining
                )
            ]
            self.n_scored += len(to_score)
            self.n_skipped += len(rows) - len(to_score)
            if len(to_score):
                postings = blocks.postings[to_score]
                ids, inverse = np.unique(
                    np.append(ids, postings.columns), return_inverse=True
                )
                scores = np.bincount(
                    inverse, np.append(scores, weight * postings.values)
                )
                self._raise_floor(np.append(self.scores, scores))
            # This also prunes every document whose score is incomplete due to a skipped block.
            is_candidate = self._may_rank(scores + max_remaining)
            ids = ids[is_candidate]
            scores = scores[is_candidate]

        ids = np.append(self.doc_ids, ids)
        scores = np.append(self.scores, scores)
        top_idx = np.lexsort((ids, -INNER_PRODUCT.comparable(scores)))[: self.k]
        self.doc_ids, self.scores = ids[top_idx], scores[top_idx]

    def _may_rank(self, upper_bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the upper bounds that could still reach the top k.

        A score just below the threshold may tie after rounding and win the doc_id tiebreak.
        """
        return upper_bounds >= self.floor - 2 * SCORE_TOLERANCE

    def _raise_floor(self, scores: np.ndarray) -> None:
        if len(scores) >= self.k:
            self.floor = max(self.floor, np.partition(scores, -self.k)[-self.k])


def _max_in_ranges(
    ids: np.ndarray, scores: np.ndarray, first_ids: np.ndarray, last_ids: np.ndarray
) -> np.ndarray:
    """Return the maximum score in each id range, or zero if empty. Ranges must be ascending."""
    maxima = np.zeros(len(first_ids))
    range_idx = first_ids.searchsorted(ids, side="right") - 1
    in_range = (range_idx >= 0) & (ids <= last_ids[range_idx])
    np.maximum.at(maxima, range_idx[in_range], scores[in_range])
    return maxima
