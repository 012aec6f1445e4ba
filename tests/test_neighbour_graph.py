from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa

from shardloom.operators.search import local_join, neighbour_graph
from shardloom.operators.search.local_join import Neighbourhoods, Edges
from shardloom.operators.search.neighbour_graph import NeighbourGraph
from shardloom.runtime.batches import from_matrix


def build(spark, points, k, recall):
    """Build and validate a k-NN graph, and return it with its recall over all documents.

    Document IDs are widely spaced and include negative values.
    """
    points = points.astype(np.float32)
    ids = (np.arange(len(points)) - 7) << 40
    vectors = spark.createDataFrame(
        pa.table({"doc_id": ids, "embedding": from_matrix(points)})
    )
    graph = NeighbourGraph.build(vectors, k, recall)

    adjacency = graph.links.toArrow().sort_by("doc_id").to_pydict()
    n_found = 0
    assert adjacency["doc_id"] == ids.tolist()
    for row, (neighbour_ids, scores) in enumerate(
        zip(adjacency["ids"], adjacency["scores"])
    ):
        exact_scores = np.where(
            ids == ids[row], -np.inf, points @ points[row].astype(float)
        )
        assert len(set(neighbour_ids)) == len(neighbour_ids) >= k and scores == sorted(
            scores, reverse=True
        )
        assert np.allclose(
            scores, exact_scores[ids.searchsorted(neighbour_ids)], rtol=1e-9
        )
        n_found += (scores[:k] >= np.partition(exact_scores, -k)[-k] - 1e-6).sum()
    return graph, n_found / (k * len(points))


def test_comparisons_per_document_grow_slowly_with_corpus_size(spark):
    points = np.random.default_rng(0).standard_normal((10_000, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)

    (small_graph, small_recall), (large_graph, large_recall) = (
        build(spark, points[:n], k=10, recall=0.97) for n in (1000, 10_000)
    )

    assert (
        min(small_recall, large_recall) >= 0.95
        and abs(large_graph.recall - large_recall) < 0.02
    )
    assert large_graph.n_pairs / 10_000 < 2 * small_graph.n_pairs / 1000


def test_hub_document_does_not_create_oversized_neighbourhood(spark):
    points = np.random.default_rng(1).random((2000, 8))
    points[5] *= 1000
    graph, recall = build(spark, points, k=4, recall=0.95)
    n_brute_force_pairs = 2000**2 / 2
    assert recall >= 0.9 and graph.n_pairs < n_brute_force_pairs / 3


def test_degree_increases_when_graph_converges_below_target_recall(spark):
    graph, recall = build(
        spark, np.random.default_rng(2).standard_normal((150, 64)), 3, 0.92
    )
    assert recall >= 0.92 and len(graph.links.first().ids) > 5


def test_local_join_compares_only_pairs_with_a_new_member():
    points = np.random.default_rng(3).random((7, 3))
    min_scores = np.array([0, 0, 9, 0, 0, 0, 0])
    neighbourhoods = Neighbourhoods.of(
        np.array([0, 1, 2, 3, 4, 5, 6, 0]), np.array([5, 3]), np.array([2, 1])
    )

    edges = neighbourhoods.join(np.arange(7) + 100, points, min_scores)

    compared_pairs = [pair for pair in permutations(range(5), 2) if min(pair) < 2]
    compared_pairs += [pair for pair in permutations([5, 6, 0], 2) if 5 in pair]
    assert neighbourhoods.n_pairs == len(compared_pairs) // 2
    assert sorted(zip(edges.rows, edges.ids - 100)) == sorted(
        pair for pair in compared_pairs if pair[0] != 2
    )
    assert np.allclose(
        edges.scores, (points[edges.rows] * points[edges.ids - 100]).sum(axis=1)
    )


def test_duplicate_edge_keeps_first_occurrence():
    rows = [1, 1, 0, 1, 1]
    ids = [7, 8, 7, 7, 9]
    scores = [2.0, 1.0, 5.0, 2.0, 3.0]
    assert Edges(*map(np.array, (rows, ids, scores))).best(2).tolist() == [2, 4, 0]


def test_vectors_are_shuffled_only_to_neighbouring_blocks(spark, monkeypatch):
    shuffled_counts = []
    map_groups = neighbour_graph.map_groups

    def map_groups_spy(df, *args, **kwargs):
        if "embedding" in df.columns:
            shuffled_counts.append(df.filter("embedding IS NOT NULL").count())
        return map_groups(df, *args, **kwargs)

    monkeypatch.setattr(neighbour_graph, "map_groups", map_groups_spy)
    points = np.random.default_rng(4).standard_normal((17_000, 6))
    _, recall = build(
        spark, points / np.linalg.norm(points, axis=1, keepdims=True), 4, 0.9
    )
    assert recall >= 0.87 and max(shuffled_counts) < 2.5 * len(points)


def test_early_pruning_preserves_top_edges(monkeypatch):
    rng = np.random.default_rng(5)
    members = np.concatenate([rng.permutation(50)[:10] for _ in range(40)])
    neighbourhoods = Neighbourhoods.of(members, np.full(40, 10), np.full(40, 6))
    join_args = np.arange(50), rng.random((50, 3)), np.full(50, -np.inf)
    all_edges = neighbourhoods.join(*join_args)
    monkeypatch.setattr(local_join, "_COMPONENTS_AT_ONCE", 1)
    monkeypatch.setattr(local_join, "_LINKS_AT_ONCE", 1)
    assert np.allclose(
        neighbourhoods.join(*join_args, degree=3), all_edges.take(all_edges.best(3))
    )
