"""HyperMinHash (Yu and Weber, 2017): a MinHash sketch that uses two bytes per bucket.

A set's hashes are partitioned into buckets. Each register encodes its bucket's minimum hash like
a floating-point number, storing only the leading zero count and the bits after the first set bit.

Small sets leave buckets empty, so they would all collide on LSH bands of empty registers. To avoid
this, densification (Shrivastava, 2017) fills each empty bucket from another, using a per-bucket
probe sequence shared by all sets. Densified registers are flagged and excluded from estimates.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

N_BUCKETS = 256
REGISTER = np.dtype("<u2")

_MANTISSA_BITS = 10
_MAX_ZEROS = 31
_DENSIFIED_FLAG = 1 << 15
# A hash's low bits select the bucket. Only the high bits that fit in a double are compared.
_COMPARED_BITS = 53


@cache
def _build_densification_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's probe sequence, and the probe ranks indexed by [donor, bucket]."""
    probe_order = (
        np.random.RandomState(0).random_sample((N_BUCKETS, N_BUCKETS)).argsort(axis=1)
    )
    return probe_order, probe_order.argsort(axis=1).T.astype(np.uint8, order="C")


def sketch(set_indices: np.ndarray, hashes: np.ndarray, n_sets: int) -> np.ndarray:
    """Compute one row of registers per set, given each element's set index and hash."""
    empty_sentinel = 1 << _COMPARED_BITS
    min_hashes = np.full((n_sets, N_BUCKETS), empty_sentinel, np.uint64)
    flat_indices = set_indices.astype(np.int64) * N_BUCKETS + (
        hashes % N_BUCKETS
    ).astype(np.int64)
    np.minimum.at(min_hashes.reshape(-1), flat_indices, hashes >> (64 - _COMPARED_BITS))

    filled = min_hashes < empty_sentinel
    fractions, exponents = np.frexp(min_hashes[filled] / empty_sentinel)
    mantissas = ((2 * fractions % 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(min_hashes.shape, REGISTER)
    registers[filled] = np.minimum(-exponents, _MAX_ZEROS) << _MANTISSA_BITS | mantissas

    probe_order, probe_ranks = _build_densification_tables()
    for row in np.flatnonzero(filled.any(axis=1) & ~filled.all(axis=1)):
        empty_buckets = np.flatnonzero(~filled[row])
        donor_buckets = probe_order[
            empty_buckets, probe_ranks[filled[row]].min(axis=0)[empty_buckets]
        ]
        registers[row, empty_buckets] = registers[row, donor_buckets] | _DENSIFIED_FLAG
    return registers


class Sketches:
    """Registers and cardinalities of a batch of sets, for one-to-many similarity estimates."""

    def __init__(self, registers: np.ndarray, sizes: np.ndarray) -> None:
        self.registers, self.sizes = registers, sizes
        self._filled = registers < _DENSIFIED_FLAG
        # Probability distribution of the leading zero count of a bucket's minimum hash.
        survival_probs = (1 - 0.5 ** np.arange(_MAX_ZEROS + 2) / N_BUCKETS) ** sizes[
            :, None
        ]
        self._chances = np.diff(survival_probs, axis=1)

    @classmethod
    def from_arrow(cls, packed: pa.Array, sizes: pa.Array) -> Sketches:
        registers = np.frombuffer(b"".join(packed.to_pylist()), REGISTER)
        return cls(registers.reshape(-1, N_BUCKETS), sizes.to_numpy())

    def jaccard(
        self, row: int, other_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one set's estimated Jaccard similarity to others, and the bucket count for each.

        Different hashes can produce the same register, so the expected number of collisions for
        sets of these sizes is subtracted from the match count.
        """
        matches = (self.registers[other_rows] == self.registers[row]) & self._filled[
            row
        ]
        n_used = (self._filled[other_rows] | self._filled[row]).sum(
            axis=1, dtype=np.int16
        )
        expected_exponent_matches = N_BUCKETS * (
            self._chances[other_rows] @ self._chances[row]
        )
        expected_collisions = expected_exponent_matches / (1 << _MANTISSA_BITS)
        return (
            matches.sum(axis=1, dtype=np.int16) - expected_collisions
        ) / n_used, n_used
