from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from shardloom.encoders import HASH_64, EncoderSpec
from shardloom.plans import export
from shardloom.plans.embed import EmbeddingOutput, embed_corpus
from shardloom.plans.export import export_tables
from shardloom.plans.vector_store import refresh_index, train_index
from shardloom.sources.partitioned_tables import overwrite_partitions, overwrite_table
from shardloom.sources.tables import read_table
from tests.support.brute_force import hash_embed_64
from tests.support.compare import get_file_mtimes, get_physical_plan
from tests.support.made_up import document, make_tar_bytes, write_tree

SPEC = EncoderSpec(HASH_64)
EDGE_CASE_NAMES = ["007", "a=b:%20 [é]/#?", "_x"]


def write_shards(folder, **texts_by_shard):
    members = {
        name: [("m", document(text)) for text in texts]
        for name, texts in texts_by_shard.items()
    }
    return write_tree(
        folder, {f"data-{name}.tar": make_tar_bytes(members[name]) for name in members}
    )


def overwrite_and_read(spark, folder, df, emptied=()):
    partitions_df = spark.createDataFrame([(name,) for name in emptied], "shard string")
    overwrite_partitions(df, folder, {"ids": ["shard", "id"]}, partitions_df)
    return spark.read.schema("id bigint, shard string").parquet(str(folder / "ids"))


def test_overwrites_only_target_partitions(spark, tmp_path):
    tables_dir = tmp_path / "tables"
    small_df = spark.createDataFrame(
        enumerate(EDGE_CASE_NAMES), "id bigint, shard string"
    )
    overwrite_and_read(
        spark,
        tables_dir,
        small_df.union(spark.range(0, 90, 1, 3).selectExpr("*", "'large'")),
    )
    assert len(get_file_mtimes(tables_dir, "shard=large/*")) == 3
    write_tree(tables_dir, {"ids/shard=large/_notes": b"somebody else's file"})
    unaffected_mtimes = get_file_mtimes(tables_dir, "shard=[0a]*/*") | get_file_mtimes(
        tables_dir, "_notes"
    )

    result_df = overwrite_and_read(
        spark, tables_dir, spark.sql("SELECT 9L id, 'large' shard"), emptied=["_x"]
    )

    assert sorted(result_df.collect()) == [
        (0, EDGE_CASE_NAMES[0]),
        (1, EDGE_CASE_NAMES[1]),
        (9, "large"),
    ]
    assert (
        len(unaffected_mtimes) == 3
        and unaffected_mtimes.items() <= get_file_mtimes(tables_dir).items()
    )
    assert "PartitionFilters: [" in get_physical_plan(result_df.filter("shard = '007'"))
    assert list(tmp_path.iterdir()) == [tables_dir]


def test_failed_overwrite_leaves_table_unchanged(spark, tmp_path):
    for n_rows in (0, 9):
        overwrite_table(spark.range(0, n_rows, 1, 3), tmp_path / "tables", "ids")
        assert spark.read.parquet(str(tmp_path / "tables" / "ids")).count() == n_rows
    original_mtimes = get_file_mtimes(tmp_path / "tables")
    failing_df = spark.range(0, 9, 1, 3).selectExpr(
        "if(id < 8, -id, raise_error('made up')) AS id"
    )
    with pytest.raises(Exception, match="made up"):
        overwrite_table(failing_df, tmp_path / "tables", "ids")
    assert get_file_mtimes(tmp_path / "tables") == original_mtimes


def test_reprocessing_updates_tables_and_index_without_rewriting_other_shards(
    spark, tmp_path
):
    def read_doc_ids_by_text():
        return dict(
            read_table(spark, tables_dir, "corpus_docs")
            .select("text", "doc_id")
            .collect()
        )

    shards = write_shards(
        tmp_path / "in", b=["wrong", "false"], c=["kept", "too"], d=["doomed"]
    )
    tables_dir = tmp_path / "tables"
    export_tables(embed_corpus(spark, shards, SPEC), tables_dir)
    index = train_index(
        read_table(spark, tables_dir, "doc_vectors"), tmp_path / "index", 64
    )
    original_ids = read_doc_ids_by_text()
    unaffected_mtimes = get_file_mtimes(
        tables_dir, "shard=data-c.tar/*"
    ) | get_file_mtimes(tmp_path, "centroids.parquet")

    updated_shards = write_shards(tmp_path / "again", a=["added"], b=["right"])
    write_tree(updated_shards, {"data-d.tar": b"damaged on purpose"})
    output = embed_corpus(spark, updated_shards, SPEC, tmp_path / "in_embeddings")
    exported_shards_df = export_tables(output, tables_dir)
    index = refresh_index(index, read_table(spark, tables_dir, "doc_vectors"), 64)

    assert sorted(exported_shards_df.collect()) == [
        (f"data-{name}.tar",) for name in "abd"
    ]
    ids = read_doc_ids_by_text()
    assert (
        sorted(ids) == ["added", "kept", "right", "too"] and len(set(ids.values())) == 4
    )
    assert (ids["kept"], ids["too"]) == (original_ids["kept"], original_ids["too"])
    assert (
        len(unaffected_mtimes) == 3
        and unaffected_mtimes.items() <= get_file_mtimes(tmp_path).items()
    )
    entries = dict(index.entries().select("doc_id", "embedding").collect())
    assert entries == {doc_id: hash_embed_64(text) for text, doc_id in ids.items()}
    index_files = get_file_mtimes(tmp_path / "index" / "lists", "*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in index_files) == 4
    assert read_table(spark, tables_dir, "embed_runs").count() == 6

    partition_mtimes = get_file_mtimes(tables_dir, "shard=*/*")
    assert (
        export_tables(output, tables_dir).isEmpty()
        and get_file_mtimes(tables_dir, "shard=*/*") == partition_mtimes
    )


def test_interrupted_export_can_be_retried(spark, tmp_path, monkeypatch):
    def fail_after_first_table(df, folder, tables, partitions_df):
        overwrite_partitions(df, folder, dict([min(tables.items())]), partitions_df)
        raise RuntimeError("crash made up for the test")

    output = embed_corpus(
        spark, write_shards(tmp_path / "in", a=["one"], b=["two", "2"]), SPEC
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(export, "overwrite_partitions", fail_after_first_table)
        export_tables(output, tmp_path / "tables")

    assert export_tables(output, tmp_path / "tables").count() == 2
    table_names = "corpus_docs", "doc_vectors"
    docs_df, vectors_df = (
        read_table(spark, tmp_path / "tables", name) for name in table_names
    )
    joined_df = docs_df.join(vectors_df, "doc_id", "full").select("text", "embedding")
    assert sorted(joined_df.collect()) == [
        (text, hash_embed_64(text)) for text in ("2", "one", "two")
    ]
    with pytest.raises(ValueError, match="holds the export of"):
        export_tables(EmbeddingOutput(spark, tmp_path / "other"), tmp_path / "tables")


def test_export_does_not_overwrite_tables_from_another_source(spark, tmp_path):
    write_tree(tmp_path, {"doc_vectors.parquet": b""})
    with pytest.raises(FileExistsError):
        export_tables(EmbeddingOutput(spark, tmp_path / "out"), tmp_path)


def test_empty_index_trains_centroids_on_first_refresh(spark, tmp_path):
    vectors_df = spark.range(0, 4, 1, 1).selectExpr(
        "id AS vector_id",
        "id AS doc_id",
        "array(float(id)) AS embedding",
        "false AS half_precision",
        "timestamp_seconds(0) AS embedded_at",
    )
    index = refresh_index(train_index(vectors_df.limit(0), tmp_path, 1), vectors_df, 1)
    assert index.centroids.size == 2 and index.entries().count() == 4
