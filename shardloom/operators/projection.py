"""Dimensionality reduction with principal component analysis (PCA)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shardloom.operators.reduce import sum_arrays
from shardloom.runtime import storage
from shardloom.runtime.batches import from_matrix, to_matrix, with_vector_columns
from shardloom.runtime.storage import Location


@dataclass(frozen=True)
class Projection:
    """A PCA model: the mean and orthonormal ``directions`` (one per row) by decreasing variance."""

    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, dimension: int, n_components: int) -> Projection:
        """Fit PCA in two passes over materialized vectors: the mean, then the scatter matrix."""
        embeddings = vectors.select("embedding")

        def sum_and_count(batch: pa.RecordBatch) -> np.ndarray:
            return np.append(to_matrix(batch["embedding"]).sum(axis=0), len(batch))

        totals = sum_arrays(embeddings, sum_and_count, (dimension + 1,))
        mean = totals[:-1] / max(totals[-1], 1)

        def compute_scatter(batch: pa.RecordBatch) -> np.ndarray:
            centred = to_matrix(batch["embedding"]) - mean
            return centred.T @ centred

        _, eigenvectors = np.linalg.eigh(
            sum_arrays(embeddings, compute_scatter, (dimension, dimension))
        )
        directions = eigenvectors.T[::-1][:n_components]
        # Eigenvector signs are arbitrary; make the largest-magnitude entry positive for stability.
        largest_entries = np.take_along_axis(
            directions, np.abs(directions).argmax(axis=1)[:, None], 1
        )
        return cls(mean, directions * np.sign(largest_entries))

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Add the projection as ``reduced`` and squared reconstruction error as ``sq_error``."""

        def project(embeddings: np.ndarray) -> tuple:
            centred = embeddings - self.mean
            reduced = centred @ self.directions.T
            return from_matrix(reduced), np.square(
                centred - reduced @ self.directions
            ).sum(axis=1)

        return with_vector_columns(
            vectors, project, reduced="array<double>", sq_error="double"
        )

    def save(self, location: Location) -> None:
        params = {"mean": self.mean.tolist(), "directions": self.directions.tolist()}
        storage.write_json(location, params)

    @classmethod
    def load(cls, location: Location) -> Projection:
        params = storage.read_json(location)
        return cls(np.array(params["mean"]), np.array(params["directions"]))
