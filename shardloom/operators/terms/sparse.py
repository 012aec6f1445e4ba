"""In-memory representation of a batch of sparse vectors within a task."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class SparseRows:
    """A CSR-like sparse matrix: entries in row-major order, plus the entry count of each row."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, vectors: pa.Array | pa.ChunkedArray) -> SparseRows:
        """Build a matrix from a struct column with the array fields term_ids and weights."""
        term_ids, weights = vectors.flatten()
        return cls(
            pc.list_value_length(term_ids).to_numpy(),
            pc.list_flatten(term_ids).to_numpy(),
            pc.list_flatten(weights).to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, rows: np.ndarray) -> SparseRows:
        lengths = self.lengths[rows]
        offsets = self.ends[rows] - lengths.cumsum()
        entry_indices = np.arange(lengths.sum()) + np.repeat(offsets, lengths)
        return SparseRows(
            lengths, self.columns[entry_indices], self.values[entry_indices]
        )

    @cached_property
    def ends(self) -> np.ndarray:
        return self.lengths.cumsum()

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per entry in that row."""
        return np.repeat(row_values, self.lengths)

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self))
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            entry_values, (self.ends - self.lengths)[non_empty]
        )
        return sums

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with few columns. Fastest when ``dense`` is column-major."""
        products = (column.take(self.columns) * self.values for column in dense.T)
        return np.array([self.row_sums(product) for product in products]).T

    def transposed_times(self, dense: np.ndarray, n_columns: int) -> np.ndarray:
        products = (self.per_entry(column) * self.values for column in dense.T)
        return np.array(
            [np.bincount(self.columns, p, n_columns) for p in products], np.float64
        ).T
