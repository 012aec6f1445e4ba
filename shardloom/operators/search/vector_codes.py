"""Product quantization (Jegou et al., 2011): compress each vector to one byte per subvector.

Codes are most accurate when they encode only the residual, the vector's offset from the centroid
of its inverted list. Residuals are first rotated onto their principal axes, which are allocated so
that the subvectors are uncorrelated and have roughly equal variance (Ge et al., 2013).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from shardloom.operators.reduce import sum_arrays
from shardloom.operators.search.quantizer import Quantizer
from shardloom.runtime import storage
from shardloom.runtime.batches import from_matrix, to_matrix, with_vector_columns
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import checkpoint

_N_CODEWORDS = 256
_MAX_ITERATIONS = 10
_MIN_GAIN = 0.025


def train_codebooks(vectors: DataFrame, n_bytes: int = 8) -> Quantizer:
    """Fit one codebook per byte to materialized vectors. ``n_bytes`` must divide the dimension."""
    initial = Quantizer.from_sample(vectors, vectors.count(), _N_CODEWORDS, n_bytes)
    return initial.refine(vectors, _MAX_ITERATIONS, _MIN_GAIN)


def unpack_code(code_col: str = "code") -> Column:
    """Unpack a binary code into an array of integers from 0 to 255."""
    byte_sql = f"int(conv(hex(substring({code_col}, place, 1)), 16, 10))"
    return expr(f"transform(sequence(1, length({code_col})), place -> {byte_sql})")


@dataclass(frozen=True)
class VectorCoder:
    """Encodes each vector as an inverted list id and a product quantization code.

    Without a rotation, codes represent whole vectors rather than residuals.
    """

    centroids: Quantizer
    codebooks: Quantizer
    rotation: np.ndarray | None = None

    @classmethod
    def for_offsets(
        cls, vectors: DataFrame, centroids: Quantizer, n_bytes: int = 8
    ) -> VectorCoder:
        """Train the rotation and the codebooks on the residuals of all materialized vectors."""
        dimension = centroids.codebooks.shape[2]
        if dimension % n_bytes:
            raise ValueError(
                f"{dimension} components cannot be cut into {n_bytes} equal pieces"
            )

        def compute_scatter(batch: pa.RecordBatch) -> np.ndarray:
            residuals = _compute_residuals(to_matrix(batch["embedding"]), centroids)[1]
            return residuals.T @ residuals

        scatter = sum_arrays(
            vectors.select("embedding"), compute_scatter, (dimension, dimension)
        )
        axis_order = np.arange(dimension).reshape(-1, n_bytes)
        axis_order[1::2] = axis_order[1::2, ::-1]
        rotation = np.linalg.eigh(scatter).eigenvectors[:, axis_order.T.ravel()]

        def rotate(points: np.ndarray) -> tuple:
            return (
                from_matrix(
                    (_compute_residuals(points, centroids)[1] @ rotation).astype(
                        np.float32
                    )
                ),
            )

        rotated = with_vector_columns(vectors, rotate, offset="array<float>")
        residuals = checkpoint(
            rotated.select("doc_id", col("offset").alias("embedding"))
        )
        return cls(centroids, train_codebooks(residuals, n_bytes), rotation)

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Add each vector's list_id, binary ``code`` and squared quantization error (sq_error)."""

        def encode_batch(points: np.ndarray) -> tuple:
            list_ids, residuals = _compute_residuals(points, self.centroids)
            inputs = points if self.rotation is None else residuals @ self.rotation
            codes, errors = self.codebooks.assign(inputs)
            buffer = pa.py_buffer(codes.astype(np.uint8))
            packed = pa.Array.from_buffers(
                pa.binary(codes.shape[1]), len(codes), [None, buffer]
            )
            return list_ids, packed.cast(pa.binary()), errors.sum(axis=1)

        output_types = {"list_id": "int", "code": "binary", "sq_error": "double"}
        return with_vector_columns(vectors, encode_batch, **output_types)

    def decode(self, entries: pa.StructArray | pa.ChunkedArray) -> np.ndarray:
        """Reconstruct approximate vectors from (list_id, code) structs."""
        list_ids, codes = (
            field.to_numpy(zero_copy_only=False) for field in entries.flatten()
        )
        packed = np.frombuffer(b"".join(codes), np.uint8)
        decoded = self.codebooks.decode(packed.reshape(len(codes), -1))
        if self.rotation is None:
            return decoded
        return self.centroids.codebooks[0, list_ids] + decoded @ self.rotation.T

    def save(self, folder: Location) -> None:
        self.centroids.save(storage.join(folder, "centroids.parquet"))
        self.codebooks.save(storage.join(folder, "codebooks.parquet"))
        if self.rotation is not None:
            rotation_table = pa.table({"row": from_matrix(self.rotation)})
            storage.write_parquet(
                storage.join(folder, "rotation.parquet"), rotation_table
            )

    @classmethod
    def load(cls, folder: Location) -> VectorCoder:
        path = storage.join(folder, "rotation.parquet")
        return cls(
            Quantizer.load(storage.join(folder, "centroids.parquet")),
            Quantizer.load(storage.join(folder, "codebooks.parquet")),
            (
                to_matrix(storage.read_parquet(path)["row"])
                if storage.stat(path)
                else None
            ),
        )


def _compute_residuals(
    points: np.ndarray, centroids: Quantizer
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's list id and its residual from that list's centroid."""
    list_ids = centroids.assign(points)[0][:, 0]
    return list_ids, points - centroids.codebooks[0, list_ids]
