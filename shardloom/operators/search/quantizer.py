"""k-means codebooks for the inverted lists of an index and for product quantization.

MLlib's k-means can neither start from given centroids nor fit several codebooks in one pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, try_divide

from shardloom.operators.reduce import sum_arrays
from shardloom.runtime import storage
from shardloom.runtime.batches import (
    Batches,
    from_matrix,
    map_groups,
    to_matrix,
    with_vector_columns,
)
from shardloom.runtime.storage import Location

# Every task receives the codebooks as one value, which Spark limits to twice this size.
MAX_CODEBOOK_BYTES = 1 << 30

_DISTANCES_PER_CHUNK = 1 << 17
_GROUP_SIZE = 256
_SEED_OVERSAMPLING = 4
_SEED_TRIALS = 4
# Each partition yields a few extra seeds, in case others yield too few or produce duplicates.
_SPARE_SEED_FACTOR = 1.2
# Each k-means++ round adds one seed per this many existing seeds.
_SEEDS_PER_NEW_SEED = 64
# Each pass over the vectors adds this many seeds per existing seed.
_DRAWS_PER_SEED = 3


@dataclass(frozen=True)
class Quantizer:
    """Codebooks of shape (subvectors, codewords, width), one per contiguous subvector.

    A codeword of NaNs marks an unused code: it is not saved, and no vector is assigned to it.
    """

    codebooks: np.ndarray

    def __post_init__(self) -> None:
        if self.codebooks.nbytes > MAX_CODEBOOK_BYTES:
            raise ValueError(f"codebooks may take at most {MAX_CODEBOOK_BYTES} bytes")

    @classmethod
    def from_first(cls, vectors: DataFrame, order: str, size: int) -> Quantizer:
        """Build one codebook from the first ``size`` vectors, sorted by a unique column."""
        first_rows = (
            vectors.select(order, "embedding").orderBy(order).limit(size).toArrow()
        )
        return cls(to_matrix(first_rows["embedding"])[None])

    @classmethod
    def from_sample(
        cls,
        vectors: DataFrame,
        n_vectors: int,
        size: int,
        n_subvectors: int = 1,
        per_task: int = 1024,
    ) -> Quantizer:
        """Initialize codebooks by running k-means++ on the subvectors of a deterministic sample.

        The sample has four vectors per seed and stays on the executors. It is hash-partitioned,
        each partition yields up to roughly ``per_task`` seeds, and only the seeds are collected.
        """
        n_partitions = max(math.ceil(size / per_task), 1)
        quota = min(size, math.ceil(_SPARE_SEED_FACTOR * size / n_partitions))

        def select_seeds(partition: pa.RecordBatch) -> Batches:
            points = to_matrix(
                partition.sort_by("draw")["embedding"][: _SEED_OVERSAMPLING * quota]
            )
            codebooks = [
                _init_kmeans_plus_plus(subvectors, quota)
                for subvectors in np.hsplit(points, n_subvectors)
            ]
            n_seeds = max(map(len, codebooks))
            width = codebooks[0].shape[1]
            seeds = from_matrix(
                np.hstack(
                    [np.resize(codebook, (n_seeds, width)) for codebook in codebooks]
                )
            )
            seed_order = (
                np.arange(n_seeds) * n_partitions + partition["part"][0].as_py()
            )
            yield pa.record_batch({"turn": seed_order, "seed": seeds})

        hashed = vectors.selectExpr(
            "embedding",
            "abs(xxhash64(doc_id) / power(2, 63)) AS draw",
            f"pmod(xxhash64(doc_id), {n_partitions}) AS part",
        )
        sample = hashed.filter(
            col("draw") <= 2 * _SEED_OVERSAMPLING * size / max(n_vectors, 1)
        )
        selected = map_groups(
            sample,
            ["part"],
            select_seeds,
            "turn bigint, seed array<double>",
            n_partitions,
        )
        seeds = to_matrix(selected.toArrow().sort_by("turn")["seed"])
        return cls(
            np.stack(
                np.hsplit(seeds[_first_occurrence_indices(seeds)[:size]], n_subvectors)
            )
        )

    @classmethod
    def from_draws(cls, vectors: DataFrame, size: int) -> Quantizer:
        """Build one codebook of at most ``size`` distinct seeds, sampled from all vectors.

        In each of a few passes, executors sample vectors with probability proportional to their
        squared distance from the nearest seed (Bahmani et al., 2012). Only seeds are collected.
        """
        seeds = cls.from_first(vectors, "doc_id", 1)
        while 0 < seeds.size < size:
            new_seeds = seeds._draw(
                vectors, min(_DRAWS_PER_SEED * seeds.size, size - seeds.size)
            )
            if not len(new_seeds):
                break
            seeds = cls(np.vstack([seeds.codebooks[0], new_seeds])[None])
        return seeds

    def _draw(self, vectors: DataFrame, n_seeds: int) -> np.ndarray:
        """Select seeds by priority sampling, taking the smallest keys (random number / weight)."""
        total_error = self.tally(vectors.select("embedding"))[2].sum()
        weighted = with_vector_columns(
            vectors, lambda v: (self.assign(v)[1][:, 0],), gap="double"
        )
        uniform = expr(f"abs(xxhash64(doc_id, {self.size}) / power(2, 63))")
        keyed = weighted.withColumn("time", try_divide(uniform * total_error, "gap"))
        # About t vectors have a key below t, so the rest can be filtered out before the shuffle.
        candidates = (
            keyed.filter(col("time") < 2 * n_seeds + 32)
            .groupBy("embedding")
            .min("time")
        )
        return to_matrix(
            candidates.orderBy("min(time)").limit(n_seeds).toArrow()["embedding"]
        )

    @property
    def size(self) -> int:
        return self.codebooks.shape[1]

    @property
    def in_use(self) -> np.ndarray:
        """Boolean mask of the codes that have a codeword."""
        return ~np.isnan(self.codebooks[0]).any(axis=1)

    def replacing(self, codes: list[int], codewords: np.ndarray | float) -> Quantizer:
        """Return a copy with the codewords at ``codes`` replaced, growing the codebooks if needed."""
        n_extra = max(max(codes, default=0) + 1 - self.size, 0)
        codebooks = np.pad(
            self.codebooks, [(0, 0), (0, n_extra), (0, 0)], constant_values=np.nan
        )
        codebooks[:, codes] = codewords
        return Quantizer(codebooks)

    def refine(
        self, vectors: DataFrame, iterations: int, min_gain: float = -np.inf
    ) -> Quantizer:
        """Run Lloyd's algorithm over all materialized vectors. Empty clusters keep their codeword.

        Stop early when the codewords no longer change, or when an iteration's relative error
        reduction is below ``min_gain``.
        """
        embeddings = vectors.select("embedding")
        quantizer, last_error = self, np.inf
        for _ in range(iterations):
            sums, counts, errors = quantizer.tally(embeddings)
            counts = counts[..., None]
            means = np.where(
                counts > 0, sums / np.maximum(counts, 1), quantizer.codebooks
            )
            if np.array_equal(means, quantizer.codebooks):
                break
            quantizer = Quantizer(means)
            if last_error - errors.sum() < min_gain * errors.sum():
                break
            last_error = errors.sum()
        return quantizer

    def tally(self, vectors: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Aggregate the sum, count and squared error of each codeword's subvectors in one pass."""
        n_subvectors, size, width = self.codebooks.shape

        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            points = to_matrix(batch["embedding"])
            codes, errors = self.assign(points)
            bins = (codes + np.arange(n_subvectors) * size).ravel()
            columns = [*points.reshape(-1, width).T, None, errors.ravel()]
            return np.column_stack(
                [np.bincount(bins, c, n_subvectors * size) for c in columns]
            )

        totals = sum_arrays(vectors, aggregate_batch, (n_subvectors, size, width + 2))
        return totals[..., :width], totals[..., width], totals[..., width + 1]

    def assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each subvector's nearest code and squared error. Ties go to the lowest code."""
        subvectors = points.reshape(len(points), len(self.codebooks), -1)
        codes = np.empty(subvectors.shape[:2], np.int32)
        for index, groups in enumerate(self._groups):
            codes[:, index] = groups.nearest(subvectors[:, index])
        residuals = subvectors - self.decode(codes).reshape(subvectors.shape)
        return codes, np.einsum("ijk,ijk->ij", residuals, residuals)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct a vector from each row of codes."""
        return self.codebooks[np.arange(len(self.codebooks)), codes].reshape(
            len(codes), -1
        )

    @cached_property
    def _groups(self) -> list[CodewordGroups]:
        return [CodewordGroups(codebook) for codebook in self.codebooks]

    def save(self, location: Location) -> None:
        """Write the codebooks to a Parquet file with the columns piece, code and codeword."""
        n_subvectors, size, width = self.codebooks.shape
        subspace, code = np.indices((n_subvectors, size), np.int32).reshape(
            2, n_subvectors * size
        )
        codewords = from_matrix(self.codebooks.reshape(n_subvectors * size, width))
        table = pa.table({"piece": subspace, "code": code, "codeword": codewords})
        storage.write_parquet(location, table.filter(self.in_use[code]))

    @classmethod
    def load(cls, location: Location) -> Quantizer:
        table = storage.read_parquet(location)
        subspace = table["piece"].to_numpy()
        code = table["code"].to_numpy()
        codewords = to_matrix(table["codeword"])
        shape = (
            subspace.max(initial=0) + 1,
            code.max(initial=-1) + 1,
            codewords.shape[1],
        )
        codebooks = np.full(shape, np.nan)
        codebooks[subspace, code] = codewords
        return cls(codebooks)


class CodewordGroups:
    """A codebook clustered into groups for exact nearest-codeword search.

    A point's distance to a group's centre, minus the group's radius, is a lower bound on its
    distance to any member. The nearest group is searched first, and this bound prunes the others.
    """

    def __init__(self, codebook: np.ndarray) -> None:
        # Deduplicate so that identical codewords always resolve to the lowest code.
        codes = _first_occurrence_indices(codebook)
        codes = codes[~np.isnan(codebook[codes]).any(axis=1)]
        self._codebook = codebook
        self._half_squares = np.square(codebook).sum(axis=1) / 2
        seeds = _init_kmeans_plus_plus(
            codebook[codes], math.ceil(len(codes) / _GROUP_SIZE)
        )
        group_ids = _sq_distances(codebook[codes], seeds).argmin(axis=1)
        self._members = [codes[group_ids == group] for group in np.unique(group_ids)]
        self._centres = np.array(
            [codebook[members].mean(axis=0) for members in self._members]
        )
        self._radii = [
            np.linalg.norm(codebook[members] - centre, axis=1).max()
            for members, centre in zip(self._members, self._centres)
        ]

    def nearest(self, points: np.ndarray) -> np.ndarray:
        codes = np.zeros(len(points), np.int32)
        best_scores = np.full(len(points), -np.inf)
        centre_distances = np.sqrt(_sq_distances(points, self._centres))
        nearest_group = centre_distances.argmin(axis=1)
        for group in np.unique(nearest_group):
            self._compare(
                points,
                np.flatnonzero(nearest_group == group),
                group,
                codes,
                best_scores,
            )
        sq_norms = np.square(points).sum(axis=1)
        upper_bound = np.sqrt((sq_norms - 2 * best_scores).clip(0)) + 1e-6 * np.sqrt(
            sq_norms
        )
        for group, radius in enumerate(self._radii):
            in_range = (
                centre_distances[:, group] <= (upper_bound + radius) * (1 + 1e-6)
            ) & (nearest_group != group)
            self._compare(points, np.flatnonzero(in_range), group, codes, best_scores)
        return codes

    def _compare(
        self,
        points: np.ndarray,
        rows: np.ndarray,
        group: int,
        codes: np.ndarray,
        best_scores: np.ndarray,
    ) -> None:
        """Score ``rows`` against one group, updating ``codes`` and ``best_scores`` in place."""
        members = self._members[group]
        step = max(_DISTANCES_PER_CHUNK // len(members), 64)
        for start in range(0, len(rows), step):
            chunk = rows[start : start + step]
            scores = (
                points[chunk] @ self._codebook[members].T - self._half_squares[members]
            )
            indices = scores.argmax(axis=1)
            new_codes = members[indices]
            new_scores = scores[np.arange(len(chunk)), indices]
            improved = (new_scores > best_scores[chunk]) | (
                new_scores == best_scores[chunk]
            ) & (new_codes < codes[chunk])
            codes[chunk[improved]], best_scores[chunk[improved]] = (
                new_codes[improved],
                new_scores[improved],
            )


def _sq_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_norm_sums = np.einsum("ij,ij->i", left, left)[:, None] + np.einsum(
        "ij,ij->i", right, right
    )
    return (sq_norm_sums - 2 * (left @ right.T)).clip(0)


def _first_occurrence_indices(rows: np.ndarray) -> np.ndarray:
    return np.sort(np.unique(rows, axis=0, return_index=True)[1])


def _init_kmeans_plus_plus(points: np.ndarray, size: int) -> np.ndarray:
    """Select up to ``size`` distinct points with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Seeds are sampled in batches proportional to the number already selected, which keeps the number
    of rounds low. Each round runs several trials and keeps the one with the lowest error.
    """
    points = points[_first_occurrence_indices(points)]
    if len(points) <= size:
        return points
    rng = np.random.default_rng(0)
    sq_norms = np.square(points).sum(axis=1)

    def update_errors(rows: np.ndarray, errors: np.ndarray) -> np.ndarray:
        for chunk in np.split(rows, range(64, len(rows), 64)):
            partial_errors = (sq_norms[chunk, None] - 2 * points[chunk] @ points.T).min(
                axis=0
            )
            errors = np.minimum(errors, (partial_errors + sq_norms).clip(1e-200))
        errors[rows] = 0
        return errors

    selected, errors = [0], update_errors(np.array([0]), np.inf)
    while len(selected) < size:
        n_new = min(max(len(selected) // _SEEDS_PER_NEW_SEED, 1), size - len(selected))
        probabilities = errors / errors.sum()
        trials = [
            rng.choice(len(points), n_new, False, probabilities)
            for _ in range(_SEED_TRIALS)
        ]
        errors, rows = min(
            ((update_errors(t, errors), t) for t in trials),
            key=lambda pair: pair[0].sum(),
        )
        selected.extend(rows)
    return points[selected]
