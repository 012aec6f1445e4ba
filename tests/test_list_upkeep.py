from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import assume, given
from hypothesis import strategies as st

from shardloom.operators.search.list_upkeep import plan_moves, rebalance_lists
from shardloom.operators.search.nearest import nearest
from shardloom.operators.search.quantizer import Quantizer
from shardloom.operators.search.vector_index import VectorIndex
from shardloom.sources.tables import SCHEMAS
from shardloom.sources.versioned_table import VersionedTable
from tests.support.compare import get_file_mtimes
from tests.support.made_up import NOON

CENTRES = 20 * np.eye(5, 6)


def create_doc_vectors_df(spark, points, first_id=0):
    rows = [
        (doc_id, doc_id, point, False, NOON)
        for doc_id, point in enumerate(points.tolist(), first_id)
    ]
    return spark.createDataFrame(rows, SCHEMAS["doc_vectors"])


def make_clustered_points(*sizes):
    points = np.repeat(CENTRES[: len(sizes)], sizes, axis=0)
    return points + np.random.default_rng(0).standard_normal(points.shape)


def test_rebalance_splits_or_merges_only_unbalanced_lists(spark, tmp_path):
    # Lists 3 and 4 are oversized: list 3 with distinct vectors, list 4 with duplicates of one.
    points = np.vstack(
        [make_clustered_points(40, 30, 3, 200), np.tile(CENTRES[4], (130, 1))]
    )
    points[70:73] += CENTRES[1] / 2
    index = VectorIndex.build(
        create_doc_vectors_df(spark, points[:73]), Quantizer(CENTRES[None]), tmp_path
    )
    index.upsert(create_doc_vectors_df(spark, points[73:], 73))
    balanced_list_mtimes = get_file_mtimes(tmp_path, "list_id=[01]/*")

    index, dropped_list_ids, new_list_ids, removable_dirs = rebalance_lists(
        index, min_size=15, max_size=50
    )

    entries = index.entries().toArrow().sort_by("doc_id")
    list_ids = entries["list_id"].to_numpy()
    assert (dropped_list_ids, removable_dirs) == ([2, 3, 4], []) and len(
        list_ids
    ) == len(points)
    assert list_ids[:73].tolist() == [0] * 40 + [1] * 33
    assert all(15 <= size <= 50 for size in np.unique(list_ids, return_counts=True)[1])
    assert balanced_list_mtimes.items() <= get_file_mtimes(tmp_path).items()
    stored_codes = pq.read_table(tmp_path / "centroids.parquet")["code"].to_pylist()
    assert stored_codes == sorted(set(list_ids)) == [0, 1, *new_list_ids]
    residuals = points - index.centroids.codebooks[0, list_ids]
    assert np.allclose(
        entries["sq_distance"], np.square(residuals).sum(axis=1), atol=1e-4
    )

    vectors = create_doc_vectors_df(spark, points)
    queries = vectors.selectExpr("doc_id AS query_id", "embedding")
    search_results = index.search(queries, 10), nearest(queries, vectors, 10)
    approx_hits, exact_hits = (
        set(hits.select("query_id", "doc_id").collect()) for hits in search_results
    )
    assert len(approx_hits & exact_hits) >= 0.9 * len(exact_hits)
    assert index.probing.recall >= 0.9 and index.probing.share_scored < 0.7

    all_mtimes = get_file_mtimes(tmp_path)
    assert (
        not rebalance_lists(index, 15, 50).dissolved
        and get_file_mtimes(tmp_path) == all_mtimes
    )
    updated_row = 999, 99, CENTRES[0].tolist(), False, NOON
    index.upsert(spark.createDataFrame([updated_row], SCHEMAS["doc_vectors"]))
    reassigned = index.entries().filter("doc_id = 99").select("vector_id", "list_id")
    assert reassigned.collect() == [(999, 0)]


def test_failed_rebalance_can_be_retried_without_data_loss(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*args, **kwargs):
        raise RuntimeError("crash made up for the test")

    vectors = create_doc_vectors_df(spark, make_clustered_points(30))
    index = VectorIndex.build(vectors, Quantizer(CENTRES[None, :1]), tmp_path)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(VersionedTable, "commit", fail_commit)
        rebalance_lists(index, 5, 20)

    index = rebalance_lists(VectorIndex.load(spark, tmp_path), 5, 20).index

    sizes = index.sizes[index.centroids.in_use]
    assert sizes.sum() == 30 and 5 <= sizes.min() <= sizes.max() <= 20
    with pytest.raises(ValueError, match="max_size"):
        rebalance_lists(index, 11, 20)


@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=6),
    st.lists(st.integers(0, 4), max_size=6),
    st.integers(0, 8),
    st.integers(0, 9),
)
def test_plan_moves_respects_size_bounds_when_feasible(
    supply, capacity, min_size, slack
):
    supply, capacity, max_size = (
        np.array(supply),
        np.array(capacity[: len(supply)], int),
        2 * min_size - 1 + slack,
    )
    assume(supply.any() and max_size > 0)
    centroids = np.random.default_rng(0).random((len(supply), 2))

    moves = plan_moves(supply, capacity, centroids, min_size, max_size)

    incoming_counts = np.bincount(moves.targets, moves.counts, len(capacity))
    assert (
        set(supply.cumsum()) - {0} <= set(moves.counts.cumsum())
        and incoming_counts.sum() == supply.sum()
    )
    assert (incoming_counts[: len(capacity)] <= capacity).all()
    lower_bound = (
        supply.sum() if capacity.sum() < supply.sum() < min_size else max(min_size, 1)
    )
    assert all(
        lower_bound <= size <= max_size for size in incoming_counts[len(capacity) :]
    )


def test_initial_centroids_cover_small_clusters(spark):
    points = np.repeat(CENTRES, [2000, 500, 3, 1, 1], axis=0)
    quantizer = Quantizer.from_draws(create_doc_vectors_df(spark, points), size=8)
    assert sorted(quantizer.codebooks[0].tolist()) == sorted(CENTRES.tolist())
