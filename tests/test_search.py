from __future__ import annotations

from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from shardloom.encoders import HASH_64, EncoderSpec
from shardloom.operators.search.compressed_index import (
    CompressedIndex,
    estimate_candidates_per_hit,
)
from shardloom.operators.search.nearest import nearest, nearest_by_shuffle
from shardloom.operators.search.quantizer import CodewordGroups, Quantizer
from shardloom.operators.search.retrieval import search_texts
from shardloom.operators.search.vector_codes import VectorCoder, train_codebooks
from shardloom.operators.search.vector_index import VectorIndex, train_centroids
from shardloom.plans.vector_store import train_index, open_vector_quarantine
from shardloom.queries.search import exact_search
from shardloom.queries.vectors import embedding_coverage
from shardloom.sources.tables import SCHEMAS
from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.made_up import NOON, write_tables

CORNERS = [[4.0, 0.0], [5.0, 1.0], [0.0, 4.0], [1.0, 5.0]]


def create_embeddings_df(spark, id_col, points):
    return spark.createDataFrame(
        enumerate(points), f"{id_col} bigint, embedding array<float>"
    )


def create_doc_vectors_df(spark, points):
    rows = [(i, i, point, False, NOON) for i, point in enumerate(points)]
    return spark.createDataFrame(rows, SCHEMAS["doc_vectors"])


def test_both_strategies_break_ties_by_id(spark):
    points = np.random.default_rng(0).integers(-1, 2, (120, 3)).astype(float)
    queries = create_embeddings_df(spark, "query_id", points[:30].tolist())
    docs = create_embeddings_df(spark, "doc_id", points.tolist())
    expected = [
        (query_id, rank, doc_id, float(scores[doc_id]))
        for query_id, scores in enumerate(points[:30] @ points.T)
        for rank, doc_id in enumerate(
            np.argsort(-scores, kind="stable")[:7].tolist(), 1
        )
    ]
    assert_same_rows(nearest(queries, docs, 7).collect(), expected)
    single_cell_dfs = queries.selectExpr("*", "array(0) cells"), docs.selectExpr(
        "*", "0 cell"
    )
    assert_same_rows(
        nearest_by_shuffle(*single_cell_dfs, 7, tile_rows=16).collect(), expected
    )


def test_small_query_set_avoids_join(spark):
    hits = nearest(
        create_embeddings_df(spark, "query_id", CORNERS),
        create_embeddings_df(spark, "doc_id", CORNERS),
        9,
    )
    assert "Join" not in get_physical_plan(hits)
    assert hits.count() == 16


def test_text_search_works_with_any_encoder(spark):
    docs = spark.createDataFrame(
        enumerate(["spark", "index", None]), "doc_id bigint, text string"
    )
    queries = spark.createDataFrame(
        [(1, "Index"), (2, "?")], "query_id bigint, query_text string"
    )
    hits = search_texts(queries, docs, EncoderSpec(HASH_64, float16=True), k=1)
    assert hits.collect() == [(1, 1, 1, 1.0)]


def test_duplicate_centroid_is_assigned_no_vectors():
    codes, errors = Quantizer(np.array([[[9.0], [1.0], [1.0], [3.0]]])).assign(
        np.array([[2.0]])
    )
    assert (codes.tolist(), errors.tolist()) == ([[1]], [[1.0]])


def test_trains_requested_number_of_lists(spark):
    component_expr = "float(xxhash64(id, i) / 9e18)"
    vectors = spark.range(0, 8000, 1, 2).selectExpr(
        "id AS doc_id",
        f"transform(sequence(1, 768), i -> {component_expr}) AS embedding",
    )
    assert Quantizer.from_sample(vectors, 8000, 8000).codebooks.shape == (1, 8000, 768)


def test_distributed_seeds_are_distinct_deterministic_and_better_than_random(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 8)).repeat(50, axis=0) * 10 + rng.normal(
        size=(2000, 8)
    )
    points = np.vstack([points, points[:1].repeat(1000, axis=0)])
    rows = list(enumerate(points.tolist()))
    vectors = spark.createDataFrame(rows, "doc_id bigint, embedding array<double>")

    seeds = Quantizer.from_sample(vectors, len(points), 120, per_task=30)
    repartitioned_seeds = Quantizer.from_sample(
        vectors.repartition(3), len(points), 120, per_task=30
    )

    assert np.array_equal(seeds.codebooks, repartitioned_seeds.codebooks)
    assert len(set(map(tuple, seeds.codebooks[0])) & set(map(tuple, points))) == 120
    random_baseline = Quantizer(
        points[rng.choice(len(points), 120, replace=False)][None]
    )
    assert seeds.assign(points)[1].sum() < random_baseline.assign(points)[1].sum()


def test_many_lists_assign_nearest_centroid_with_low_error(spark):
    rng = np.random.default_rng(0)
    points = 6 * rng.standard_normal((40, 6))[rng.integers(40, size=4000)]
    points = (
        (points + rng.standard_normal(points.shape)).astype(np.float32).astype(float)
    )
    centroids = train_centroids(
        create_embeddings_df(spark, "doc_id", points.tolist()), n_lists=700
    )

    codes, errors = centroids.assign(points)

    assert centroids.size == 700
    assert (
        codes[:, 0] == brute.sq_distances(points, centroids.codebooks[0]).argmin(axis=1)
    ).all()
    assert errors.sum() <= 1.2 * brute.run_lloyd_kmeans(points, 700)[2].sum()


def test_distant_centroid_groups_are_pruned(monkeypatch):
    codebook = (
        np.random.default_rng(0).random((2048, 2)) + np.arange(2048)[:, None] // 256 * 9
    )
    row_counts = []
    original_compare = CodewordGroups._compare

    def spy_compare(groups, points, rows, *args):
        row_counts.append(len(rows))
        original_compare(groups, points, rows, *args)

    monkeypatch.setattr(CodewordGroups, "_compare", spy_compare)
    assert (CodewordGroups(codebook).nearest(codebook) == np.arange(2048)).all()
    assert sum(row_counts) == 2048


def test_builtin_queries_accept_dimension(spark, tmp_path):
    tables = {
        "corpus_docs": [(n, "s", n, "m", "u", "") for n in range(2)],
        "doc_vectors": [
            (n, n, [1.0] * dim, False, NOON) for n, dim in enumerate([768, 64])
        ],
        "search_queries": [(1, None, None, [0.5] * 768)],
    }
    hits = exact_search(spark, write_tables(tmp_path, tables), dimension=768)
    assert hits.collect() == [(1, 1, 0, "u", 384.0)]


def test_coverage_lists_documents_without_valid_vector(spark, tmp_path):
    tables = {
        "corpus_docs": [(n, "s", n, "m", "u", "") for n in range(3)],
        "doc_vectors": [
            (n, n, [1.0] * dim, False, NOON) for n, dim in enumerate([64, 3])
        ],
    }
    embedding_coverage(
        spark, write_tables(tmp_path, tables), to_embed=tmp_path / "list"
    )
    to_embed_df = spark.read.parquet(str(tmp_path / "list"))
    assert sorted(to_embed_df.collect()) == [(1, "s", "unusable"), (2, "s", "missing")]


@pytest.fixture
def index(spark, tmp_path):
    train_index(create_doc_vectors_df(spark, [*CORNERS, None]), tmp_path, dimension=2)
    return VectorIndex.load(spark, tmp_path)


def test_index_reads_only_probed_lists(spark, tmp_path, index):
    centroids = index.centroids.codebooks[0].tolist()
    assert sorted(centroids) == [[0.5, 4.5], [4.5, 0.5]]
    query = create_embeddings_df(spark, "query_id", CORNERS[:1])
    assert index.search(query, k=3, n_probe=1).count() == 3

    for file in tmp_path.rglob(f"list_id={centroids.index([0.5, 4.5])}/*.parquet"):
        file.write_bytes(b"damaged on purpose, so that reading it would fail")
    assert sorted(index.search(query, k=2, n_probe=1).collect()) == [
        (0, 1, 1, 20),
        (0, 2, 0, 16),
    ]
    with pytest.raises(Exception, match="(?i)parquet"):
        index.search(query, k=2, n_probe=2).collect()


def test_upsert_reassigns_document_and_ignores_stale_vectors(spark, index):
    def get_list_doc_ids(point):
        list_id = index.centroids.assign(np.array([point]))[0].item()
        return sorted(
            row.doc_id
            for row in index.entries().filter(f"list_id = {list_id}").collect()
        )

    day = timedelta(days=1)
    moved = (9, 0, [0.0, 9.0], False, NOON + day)
    stale = (10, 1, [0.0, 9.0], False, NOON - day)
    index.upsert(spark.createDataFrame([moved, stale], SCHEMAS["doc_vectors"]))
    assert (get_list_doc_ids([4, 0]), get_list_doc_ids([0, 4])) == ([1], [0, 2, 3])
    moved_back = (11, 0, [9.0, 0.0], False, NOON + day)
    index.upsert(spark.createDataFrame([moved_back, moved], SCHEMAS["doc_vectors"]))
    assert (get_list_doc_ids([4, 0]), get_list_doc_ids([0, 4])) == ([0, 1], [2, 3])


def test_upsert_of_adjacent_ids_reads_only_their_partition(spark, tmp_path, index):
    def upsert(vector_id, doc_ids, point):
        rows = [(vector_id, doc_id, point, False, NOON) for doc_id in doc_ids]
        index.upsert(spark.createDataFrame(rows, SCHEMAS["doc_vectors"]))

    upsert(8, range(0, 5 << 20, 1 << 20), [4.0, 0.5])
    partition_files = set(tmp_path.rglob("part=*/*.parquet"))
    other_files = {
        file
        for file in partition_files
        if 0 not in pq.read_table(file)["doc_id"].to_pylist()
    }
    assert len(other_files) == 4
    pruned_files = other_files.union(tmp_path.glob("lists/*/*/*.parquet"))
    original_contents = {file: file.read_bytes() for file in pruned_files}
    for file in original_contents:
        file.write_bytes(b"damaged on purpose, so that reading it would fail")
    upsert(9, [0, *range(4, 3000)], [0.0, 9.0])
    for file, content in original_contents.items():
        file.write_bytes(content)
    counts = dict(index.entries().groupBy("vector_id").count().collect())
    assert counts == {1: 1, 2: 1, 3: 1, 8: 4, 9: 2997}


def test_train_index_quarantines_invalid_vectors(spark, tmp_path, index):
    quarantined_df = (
        open_vector_quarantine(spark, tmp_path).read().select("vector_id", "reason")
    )
    assert quarantined_df.collect() == [(4, "missing")]


def test_building_existing_index_or_loading_missing_index_raises(
    spark, tmp_path, index
):
    with pytest.raises(FileExistsError):
        VectorIndex.build(
            create_doc_vectors_df(spark, CORNERS), index.centroids, tmp_path
        )
    with pytest.raises(FileNotFoundError):
        VectorIndex.load(spark, tmp_path / "elsewhere")


def test_saved_codebooks_encode_new_vectors(spark, tmp_path):
    vectors = create_doc_vectors_df(spark, CORNERS)
    coder = VectorCoder(train_centroids(vectors), train_codebooks(vectors, n_bytes=2))
    CompressedIndex.build(vectors, coder, tmp_path)
    coder = CompressedIndex.load(spark, tmp_path).coder
    row = coder.encode(create_embeddings_df(spark, "doc_id", [[5.5, 4.0]])).first()
    assert coder.codebooks.decode(np.array([list(row.code)])).tolist() == [[5, 4]]
    assert row.sq_error == 0.25


def test_rotated_residuals_reduce_quantization_error_and_shortlist_size(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    axes = (
        np.linalg.qr(rng.standard_normal((16, 16)))[0] * 0.7 ** np.arange(16)[:, None]
    )
    points = 3 * rng.standard_normal((12, 16))[rng.integers(12, size=6000)]
    points = (points + rng.standard_normal((6000, 16)) @ axes).astype(np.float32)
    vectors = create_doc_vectors_df(spark, points.tolist()).checkpoint()
    centroids = train_centroids(vectors, n_lists=24)
    VectorCoder.for_offsets(vectors, centroids, n_bytes=2).save(tmp_path)

    def evaluate_coder(coder):
        encoded_df = coder.encode(vectors).checkpoint()
        table = (
            encoded_df.orderBy("doc_id")
            .selectExpr("struct(list_id, code)", "sq_error")
            .toArrow()
        )
        errors = np.square(points - coder.decode(table[0])).sum(axis=1)
        assert np.allclose(errors, table["sq_error"])
        return np.array(
            [errors.mean(), estimate_candidates_per_hit(encoded_df, coder, 0.98)]
        )

    baseline = evaluate_coder(
        VectorCoder(centroids, train_codebooks(vectors, n_bytes=2))
    )
    assert (evaluate_coder(VectorCoder.load(tmp_path)) < 0.6 * baseline).all()


def test_default_shortlist_maintains_recall_with_coarse_codes(spark, tmp_path):
    points = np.random.default_rng(0).normal(size=(1530, 8)).tolist()
    vectors = create_doc_vectors_df(spark, points[30:])
    queries = create_embeddings_df(spark, "query_id", points[:30])
    sign_quantizer = Quantizer(np.array([[np.eye(8)[0], -np.eye(8)[0]]]))
    coder = VectorCoder(train_centroids(vectors, n_lists=1), sign_quantizer)
    index = CompressedIndex.build(vectors, coder, tmp_path)

    def collect_pairs(hits):
        return set(hits.select("query_id", "doc_id").collect())

    exact = collect_pairs(nearest(queries, vectors, 10))
    assert len(
        collect_pairs(index.search(queries, vectors, 10, short_list=120)) & exact
    ) < 0.5 * len(exact)
    assert len(collect_pairs(index.search(queries, vectors, 10)) & exact) >= 0.95 * len(
        exact
    )
    assert collect_pairs(index.search(queries, vectors, 10, short_list=10**9)) == exact
