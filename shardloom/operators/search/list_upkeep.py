"""Rebalance the inverted lists of a stored vector index after upserts and deletes have skewed them.

Lists outside the size bounds are dissolved, and only their entries are reassigned. New centroids
are seeded from those entries and refined by k-means together with the centroids of the retained
lists. This splits dense regions and merges sparse entries into nearby lists. However, k-means does
not enforce size bounds and cannot separate identical vectors. The entries are therefore ranked
within their clusters, and each list is assigned a rank range computed from the cluster sizes alone.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shardloom.operators.ordering import number_rows
from shardloom.operators.reduce import sum_arrays
from shardloom.operators.search.quantizer import Quantizer
from shardloom.operators.search.vector_index import (
    VectorIndex,
    build_partition_filter,
    list_sizes,
)
from shardloom.runtime.batches import (
    Batches,
    map_batches,
    to_matrix,
    with_vector_columns,
)
from shardloom.runtime.workspace import checkpoint

_SEED_ONLY_ITERATIONS = 2
_JOINT_ITERATIONS = 3


class RebalanceResult(NamedTuple):
    """The rebalanced index, the dissolved and created list IDs, and folders the caller may delete."""

    index: VectorIndex
    dissolved: list[int]
    created: list[int]
    removable: list[str]


def rebalance_lists(
    index: VectorIndex, min_size: int, max_size: int
) -> RebalanceResult:
    """Split and merge lists until each holds between ``min_size`` and ``max_size`` entries.

    Lists already within the bounds may gain entries, but their existing entries are not moved and
    their files are not rewritten. Leftover entries that are too few for a new list and do not fit
    in any other form a single undersized list. The operation is idempotent.
    """
    if max_size < max(2 * min_size - 1, 1):
        raise ValueError(
            "max_size must be positive, and so large that a split leaves min_size"
        )
    entries = index.entries()
    in_use = index.centroids.in_use
    sizes = list_sizes(entries, index.centroids)
    in_bounds = (min_size <= sizes) & (sizes <= max_size)
    retained, dissolved = (
        np.flatnonzero(in_use & mask).tolist() for mask in (in_bounds, ~in_bounds)
    )
    n_to_move = sizes[dissolved].sum()
    capacity = max_size - sizes[retained]
    cannot_merge = len(dissolved) == 1 and capacity.sum() < n_to_move < min_size
    if not dissolved or cannot_merge or not sizes.any():
        return RebalanceResult(index, [], [], [])

    reassigned = entries.limit(0)
    centroids = index.centroids
    created = []
    if n_to_move:
        to_move = checkpoint(
            entries.filter(build_partition_filter("list_id", dissolved)).drop("list_id")
        )
        sums = _sum_embeddings_by_list(
            entries.filter(build_partition_filter("list_id", retained)), centroids
        )[retained]
        seeds = Quantizer.from_draws(
            to_move, math.ceil(2 * n_to_move / (min_size + max_size))
        )
        cluster_centroids = _refine_centroids(
            to_move, seeds, sums, sizes[retained], min_size
        )
        ranked = _rank_by_cluster(to_move, cluster_centroids)
        cluster_sizes = list_sizes(ranked, cluster_centroids)
        plan = plan_moves(
            cluster_sizes, capacity, cluster_centroids.codebooks[0], min_size, max_size
        )

        unused_ids = (i for i in count() if i >= len(in_use) or not in_use[i])
        created = list(
            islice(unused_ids, max(plan.targets.max() + 1 - len(retained), 0))
        )
        list_ids = np.array(retained + created, np.int32)[plan.targets]
        reassigned, centroids = _assign_to_lists(
            ranked, plan.counts, list_ids, centroids, created
        )
    removable = index.replace_lists(dissolved, reassigned, centroids)
    rebalanced = VectorIndex.load(index.table.spark, index.folder).remeasure()
    return RebalanceResult(rebalanced, dissolved, created, removable)


def _sum_embeddings_by_list(entries: DataFrame, centroids: Quantizer) -> np.ndarray:
    shape = centroids.codebooks.shape[1:]

    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros(shape)
        np.add.at(sums, batch["list_id"].to_numpy(), to_matrix(batch["embedding"]))
        return sums

    return sum_arrays(entries.select("list_id", "embedding"), sum_batch, shape)


def _refine_centroids(
    to_move: DataFrame,
    seeds: Quantizer,
    sums: np.ndarray,
    sizes: np.ndarray,
    min_size: int,
) -> Quantizer:
    """Return the updated centroids of the retained lists, followed by those of the new clusters.

    Seeds are first refined on their own, since a single vector cannot compete with a list's mean.
    """
    new_centroids = seeds.refine(to_move, _SEED_ONLY_ITERATIONS).codebooks[0]
    centroids = np.vstack([sums / np.maximum(sizes, 1)[:, None], new_centroids])
    for _ in range(_JOINT_ITERATIONS):
        (totals,), (counts,), _ = Quantizer(centroids[None]).tally(
            to_move.select("embedding")
        )
        totals[: len(sums)] += sums
        counts[: len(sums)] += sizes
        means = np.divide(
            totals, counts[:, None], out=centroids.copy(), where=counts[:, None] > 0
        )
        centroids = means[counts >= min(min_size, counts.max())]
    return Quantizer(centroids[None])


def _rank_by_cluster(to_move: DataFrame, centroids: Quantizer) -> DataFrame:
    """Add the nearest centroid as list_id, then rank by list_id and a random projection."""
    direction = np.random.default_rng(0).standard_normal(centroids.codebooks.shape[2])

    def assign_and_project(points: np.ndarray) -> tuple:
        return centroids.assign(points)[0][:, 0], (points * direction).sum(axis=1)

    assigned = checkpoint(
        with_vector_columns(to_move, assign_and_project, list_id="int", along="double")
    )
    return number_rows(assigned, ["list_id", "along", "doc_id"], "rank")[0]


class MovePlan(NamedTuple):
    """The target list and entry count of each consecutive rank range."""

    targets: np.ndarray
    counts: np.ndarray


def plan_moves(
    cluster_sizes: np.ndarray,
    capacity: np.ndarray,
    centroids: np.ndarray,
    min_size: int,
    max_size: int,
) -> MovePlan:
    """Allocate each cluster's entries to lists, preferring those nearest to its centroid.

    The first centroids belong to existing lists, whose spare slots are given by ``capacity``. New
    lists are numbered after them in the targets. A cluster gets new lists if its surplus is large
    enough for one.
    """
    surplus = (
        cluster_sizes - np.pad(capacity, (0, len(cluster_sizes) - len(capacity)))
    ).clip(0)
    n_new = np.where(surplus >= min_size, -(-surplus // max_size), 0)
    while capacity.sum() + n_new.sum() * max_size < cluster_sizes.sum():
        n_new[(surplus - n_new * max_size).argmax()] += 1
    list_clusters = np.concatenate(
        [np.arange(len(capacity)), np.repeat(np.arange(len(cluster_sizes)), n_new)]
    )
    free_slots = np.concatenate([capacity, np.full(n_new.sum(), max_size)])
    remaining = cluster_sizes.copy()
    move_counts = Counter()

    def allocate(cluster: int, target: int, reserved: int = 0) -> None:
        if (n := min(remaining[cluster], free_slots[target] - reserved)) > 0:
            move_counts[cluster, target] += n
            remaining[cluster] -= n
            free_slots[target] -= n

    def find_nearest(
        cluster: int, candidates: np.ndarray, is_eligible: np.ndarray
    ) -> int:
        sq_distances = np.square(
            centroids[candidates[is_eligible]] - centroids[cluster]
        ).sum(axis=1)
        return np.flatnonzero(is_eligible)[sq_distances.argmin()]

    new_lists = range(len(capacity), len(list_clusters))
    slack = max_size - min_size
    for target in new_lists:
        allocate(list_clusters[target], target, slack)
    for target in new_lists:
        while free_slots[target] > slack and remaining.any():
            allocate(
                find_nearest(
                    list_clusters[target], np.arange(len(remaining)), remaining > 0
                ),
                target,
                slack,
            )
    for target in new_lists:
        allocate(
            list_clusters[target],
            target,
            max_size - surplus[list_clusters[target]] // n_new[list_clusters[target]],
        )
    for target, cluster in enumerate(list_clusters):
        allocate(cluster, target)
    for cluster in np.flatnonzero(remaining):
        while remaining[cluster]:
            allocate(cluster, find_nearest(cluster, list_clusters, free_slots > 0))
    return MovePlan(
        *np.array([(target, n) for (_, target), n in sorted(move_counts.items())]).T
    )


def _assign_to_lists(
    ranked: DataFrame,
    counts: np.ndarray,
    list_ids: np.ndarray,
    centroids: Quantizer,
    created: list[int],
) -> tuple[DataFrame, Quantizer]:
    """Return the reassigned entries and the centroids, updated with the means of the new lists."""
    range_ends = counts.cumsum()
    entries = ranked.drop("list_id", "sq_distance", "along")
    schema = f"{entries.schema.toDDL()}, list_id int, sq_distance double"

    def assign_entries(quantizer: Quantizer) -> DataFrame:
        def assign_batches(batches: Batches) -> Batches:
            for batch in filter(len, batches):
                target_ids = list_ids[
                    range_ends.searchsorted(batch["rank"].to_numpy(), side="right")
                ]
                residuals = (
                    to_matrix(batch["embedding"]) - quantizer.codebooks[0, target_ids]
                )
                batch = batch.append_column("list_id", pa.array(target_ids))
                yield batch.append_column(
                    "sq_distance", pa.array(np.square(residuals).sum(axis=1))
                )

        return map_batches(entries, assign_batches, schema)

    centroids = centroids.replacing(created, 0.0)
    sums = _sum_embeddings_by_list(assign_entries(centroids), centroids)[created]
    centroids = centroids.replacing(
        created, sums / np.bincount(list_ids, counts)[created, None]
    )
    return checkpoint(assign_entries(centroids)), centroids
