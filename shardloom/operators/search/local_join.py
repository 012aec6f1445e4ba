"""NN-descent local join: score pairs within neighbourhoods in one task and keep the top edges."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_COMPONENTS_AT_ONCE = 1 << 18
_LINKS_AT_ONCE = 1 << 20


class Edges(NamedTuple):
    """Scored, directed edges from a source row index to a target document ID."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def best(self, degree: int) -> np.ndarray:
        """Return the indices of each row's top edges, ordered by row and descending score.

        Duplicate edges are dropped, keeping the first occurrence.
        """
        id_codes = pa.array(self.ids).dictionary_encode().indices.to_numpy()
        distinct = np.unique(
            self.rows.astype(np.int64) << 32 | id_codes, return_index=True
        )[1]
        distinct.sort()
        order = distinct[np.lexsort((-self.scores[distinct], self.rows[distinct]))]
        rows = self.rows[order]
        return order[np.arange(len(rows)) - rows.searchsorted(rows) < degree]

    def take(self, indices: np.ndarray) -> Edges:
        return Edges(*(column[indices] for column in self))

    def per_row(self, values: np.ndarray, n_rows: int) -> pa.ListArray:
        """Group per-edge values into one list per row. The edges must be sorted by row."""
        return pa.ListArray.from_arrays(
            self.rows.searchsorted(np.arange(n_rows + 1)), values
        )


class Neighbourhoods(NamedTuple):
    """Groups of documents as a padded matrix of row indices, with fresh (new) members first.

    Pairs with no fresh member have already been compared and are skipped.
    """

    members: np.ndarray
    sizes: np.ndarray
    n_fresh: np.ndarray

    @classmethod
    def of(
        cls, rows: np.ndarray, sizes: np.ndarray, n_fresh: np.ndarray
    ) -> Neighbourhoods:
        members = np.zeros((len(sizes), sizes.max()), np.int32)
        members[np.arange(sizes.max()) < sizes[:, None]] = rows
        order = np.lexsort((sizes, n_fresh))
        return cls(members[order], sizes[order], n_fresh[order])

    @property
    def n_pairs(self) -> int:
        return int((self.n_fresh * (2 * self.sizes - self.n_fresh - 1) // 2).sum())

    def join(
        self,
        ids: np.ndarray,
        points: np.ndarray,
        thresholds: np.ndarray,
        degree: int | None = None,
    ) -> Edges:
        """Return the edges within each neighbourhood that score above their source's threshold.

        Each row keeps its top ``degree`` edges (all by default). Thresholds rise as rows fill up,
        so the number of buffered edges does not grow with the number of pairs.
        """
        degree, thresholds, buffer, n_new = (
            degree or len(ids),
            thresholds.astype(float),
            [],
            0,
        )

        def flush_top_edges() -> Edges:
            edges = Edges(*map(np.concatenate, zip(*buffer)))
            buffer.clear()
            return edges.take(edges.best(degree))

        for sources, targets, scores in self._improvements(points, thresholds):
            buffer.append(Edges(sources, ids[targets], scores))
            if (n_new := n_new + len(sources)) >= _LINKS_AT_ONCE:
                buffer.append(best := flush_top_edges())
                counts = np.bincount(best.rows, minlength=len(ids))
                n_new = 0
                thresholds[counts == degree] = best.scores[
                    counts.cumsum()[counts == degree] - 1
                ]
        return flush_top_edges()

    def _improvements(
        self, points: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple]:
        step = max(_COMPONENTS_AT_ONCE // (self.members.shape[1] * points.shape[1]), 1)
        for start in range(0, len(self.sizes), step):
            members, sizes, n_fresh = (array[start : start + step] for array in self)
            members, fresh = members[:, : sizes.max()], members[:, : n_fresh.max()]
            vectors = points[members].astype(np.float64, copy=False)
            scores = vectors[:, : n_fresh.max()] @ vectors.transpose(0, 2, 1)
            i, j = np.indices(scores.shape[1:])
            is_new_pair = (
                (i < j) & (i < n_fresh[:, None, None]) & (j < sizes[:, None, None])
            )
            endpoints = fresh[:, :, None], members[:, None, :]
            for sources, targets in (endpoints, endpoints[::-1]):
                mask = is_new_pair & (scores > thresholds[sources])
                yield tuple(
                    array[mask]
                    for array in np.broadcast_arrays(sources, targets, scores)
                )
