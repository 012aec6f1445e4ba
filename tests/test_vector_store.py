from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest

from shardloom.encoders import HASH_64, EncoderSpec
from shardloom.operators.projection import Projection
from shardloom.plans.vector_store import (
    PageEmbeddings,
    VectorStore,
    open_vector_quarantine,
)
from shardloom.sources.tables import SCHEMAS
from tests.support.brute_force import hash_embed_64
from tests.support.faults import read_encoded_texts, make_spy_encoder
from tests.support.made_up import NOON


def test_merge_keeps_latest_valid_vector_regardless_of_order(spark, tmp_path):
    later = NOON + timedelta(days=1)
    batch_a = [
        (1, 7, [1.0], False, later),
        (2, 8, [1.0], False, NOON),
        (3, 8, [], False, later),
    ]
    batch_b = [
        (4, 7, [2.0], False, NOON),
        (5, 8, [2.0], True, NOON),
        batch_a[2],
        batch_a[2],
    ]
    store = VectorStore(spark, tmp_path, dimension=1)
    for rows in (batch_a, batch_b, batch_a):
        store.merge(spark.createDataFrame(rows, SCHEMAS["doc_vectors"]))
    assert sorted(store.read().select("doc_id", "vector_id").collect()) == [
        (7, 1),
        (8, 5),
    ]
    quarantined_df = (
        open_vector_quarantine(spark, tmp_path).read().select("vector_id", "reason")
    )
    assert quarantined_df.collect() == [(3, "wrong_length")]


def test_refresh_encodes_and_writes_only_changed_pages(spark, tmp_path):
    def refresh(run_name, pages):
        store = PageEmbeddings(
            spark, tmp_path / "store", make_spy_encoder(tmp_path / run_name)
        )
        actions_df = store.refresh(
            spark.createDataFrame(pages.items(), "url string, text string")
        )
        stored = dict(store.read().select("url", "embedding").collect())
        assert stored == {url: hash_embed_64(text) for url, text in pages.items()}
        return dict(actions_df.collect()), read_encoded_texts(tmp_path / run_name)

    refresh("first", {"a": "same", "b": "old", "c": "gone"})
    updated_pages = {"a": "same", "b": "new", "d": "added"}
    actions, encoded_texts = refresh("second", updated_pages)
    assert actions == {"a": "keep", "b": "update", "c": "delete", "d": "insert"}
    assert encoded_texts == ["added", "new"]

    files_before = set((tmp_path / "store").rglob("*"))
    assert refresh("third", updated_pages) == (dict.fromkeys(updated_pages, "keep"), [])
    assert set((tmp_path / "store").rglob("*")) == files_before


def test_encoder_change_reencodes_all_pages(spark, tmp_path):
    pages_df = spark.createDataFrame([("a", "same")], "url string, text string")
    PageEmbeddings(spark, tmp_path, EncoderSpec(HASH_64)).refresh(pages_df)
    float16_store = PageEmbeddings(spark, tmp_path, EncoderSpec(HASH_64, float16=True))
    assert float16_store.refresh(pages_df).collect() == [("a", "update")]


def test_saved_projection_applies_to_new_vectors(spark, tmp_path):
    collinear_df = spark.range(3).selectExpr(
        "array(float(3 * id), float(4 * id)) AS embedding"
    )
    Projection.fit(collinear_df, dimension=2, n_components=1).save(
        tmp_path / "projection"
    )
    new_df = spark.createDataFrame([([10.0, 5.0],)], "embedding array<float>")
    row = Projection.load(tmp_path / "projection").apply(new_df).first()
    assert np.allclose(row.reduced, [5]) and row.sq_error == pytest.approx(25)
