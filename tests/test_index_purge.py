from __future__ import annotations

import pytest

from shardloom.operators.search.quantizer import Quantizer
from shardloom.operators.search.vector_index import VectorIndex
from shardloom.runtime import storage
from tests.support.compare import get_file_mtimes


@pytest.fixture
def vectors(spark):
    """Return nine document vectors in three clusters, so that list_id equals doc_id % 3."""
    return spark.range(0, 9, 1, 1).selectExpr(
        "id AS doc_id",
        "id AS vector_id",
        "timestamp_seconds(id) AS embedded_at",
        "array(float(100 * (id % 3)), float(id)) AS embedding",
    )


@pytest.fixture
def index(vectors, tmp_path):
    return VectorIndex.build(
        vectors, Quantizer.from_first(vectors, "doc_id", size=3), tmp_path
    )


def test_purge_rewrites_only_affected_lists(index, vectors, tmp_path):
    mtimes_before = [
        get_file_mtimes(tmp_path, f"list_id={list_id}/*") for list_id in range(3)
    ]
    live_docs = vectors.filter("doc_id NOT IN (1, 2, 5, 8)")

    result = index.purge(live_docs)

    mtimes_after = [
        get_file_mtimes(tmp_path, f"list_id={list_id}/*") for list_id in range(3)
    ]
    assert (
        mtimes_after[0] == mtimes_before[0]
        and mtimes_after[1].keys().isdisjoint(mtimes_before[1])
        and not mtimes_after[2]
    )
    assert (result.n_removed.tolist(), result.index.sizes.tolist()) == (
        [0, 1, 3],
        [3, 2, 0],
    )
    hits = result.index.search(
        vectors.selectExpr("doc_id AS query_id", "embedding"), k=9
    )
    assert {hit.doc_id for hit in hits.collect()} == {0, 3, 4, 6, 7}

    all_mtimes = get_file_mtimes(tmp_path)
    assert not result.index.purge(live_docs).n_removed.any()
    assert get_file_mtimes(tmp_path) == all_mtimes


def test_purge_reports_directories_from_previous_runs_without_deleting_them(
    index, vectors, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "_claimed", set())
    mtimes_before = get_file_mtimes(tmp_path, "list_id=*/*")

    result = index.purge(vectors.limit(0))

    assert get_file_mtimes(tmp_path, "list_id=*/*") == mtimes_before
    assert result.removable == sorted(
        {storage.qualify(path.parent) for path in mtimes_before}
    )
    assert result.index.entries().isEmpty()


def test_purged_document_can_be_reinserted(index, vectors):
    index.upsert(vectors)
    purged_index = index.purge(vectors.filter("doc_id > 1")).index
    purged_index.upsert(vectors.filter("doc_id = 1"))
    assert sorted(row.doc_id for row in purged_index.entries().collect()) == list(
        range(1, 9)
    )
