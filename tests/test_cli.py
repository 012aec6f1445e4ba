from __future__ import annotations

import pytest

from shardloom.cli import main
from shardloom.encoders import EncoderSpec
from shardloom.operators.embedding import embed
from shardloom.operators.search.vector_index import VectorIndex
from shardloom.plans.export import IDS_PER_SHARD
from shardloom.sources.embedding_shards import read_embedding_shards
from shardloom.sources.tar_index import MemberIndex
from tests.support.made_up import document, write_rows, write_tree


def test_end_to_end_from_dump_to_index_and_classifier(spark, tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    texts = {"AA/file": ["spark data", "spark", "data"], "AB/file": ["index shard"]}
    write_tree(
        tmp_path / "dump", {f: b"\n".join(map(document, t)) for f, t in texts.items()}
    )
    write_rows(
        tmp_path / "labels",
        "doc_topics",
        [(1, "engine"), (IDS_PER_SHARD + 1, "storage")],
    )
    commands = [
        "validate_dump --input dump --output dump_report",
        "prepare --input dump --output uneven",
        "validate_shards --input uneven --output shard_report",
        "rebalance --input uneven --output shards",
        "tfidf --tar_file shards/data-000001-000002.tar --output_dir terms",
        "embedding --input shards --model_name hash-64 --batch_size 1024 --float16",
        "embed_dump --input dump --output direct --model_name hash-64 --token_budget 3",
        "padding --input direct",
        "index_members --input shards --output offsets",
        "export --input shards_embeddings --output tables",
        "query --query monitoring.embedding_run_summary --input tables --output runs",
        "train_index --input tables/doc_vectors.parquet --output index",
        "refresh_index --input tables/doc_vectors.parquet --output index",
        "rebalance_index --input index --list_sizes 1 1",
        "similar --input tables/corpus_docs.parquet --output similar --threshold 0.7",
        "train_model --input tables/corpus_docs.parquet --labels labels --output classifier",
    ]
    for command in commands:
        assert main(["--mode", *command.split()]) == 0

    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    assert read_embedding_shards(spark, "direct").count() == 4
    assert (
        read_output("direct_reports/padding.parquet").count()
        == read_output("similar/links").count()
        == 2
    )
    assert MemberIndex.load(spark, "offsets").entries().count() == 4
    assert read_output("terms/weights").count() == 3
    assert all(
        row.half_precision
        for row in read_output("tables/doc_vectors.parquet").collect()
    )
    assert {row.status for row in read_output("runs").collect()} == {"complete"}
    query_df = spark.createDataFrame(
        [(1, "which shard")], "query_id bigint, text string"
    )
    hits_df = VectorIndex.load(spark, "index").search(
        embed(query_df, EncoderSpec("hash-64")), k=1
    )
    assert [hit.doc_id for hit in hits_df.collect()] == [IDS_PER_SHARD + 1]
    topics = [
        row.predicted for row in sorted(read_output("classifier/predictions").collect())
    ]
    assert topics == ["engine", "engine", "engine", "storage"]


def test_failed_shard_returns_nonzero_exit_code(spark, tmp_path, capsys):
    shards_dir = write_tree(tmp_path / "shards", {"data.tar": b""})
    assert (
        main(
            [
                "--mode",
                "embedding",
                "--input",
                str(shards_dir),
                "--model_name",
                "hash-64",
            ]
        )
        == 1
    )
    assert "zero_bytes" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("--mode unknown --input x", "invalid choice"),
        ("--mode embedding --input x --model_name unknown", "unknown model"),
        ("--mode query --input x --output y --query search", "unknown query"),
        ("--mode tfidf --input x", "needs --output"),
        ("--mode rebalance_index --input x", "needs --list_sizes"),
        ("--mode train_model --input x --output y", "needs --labels"),
    ],
)
def test_rejects_invalid_arguments(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert complaint in capsys.readouterr().err
