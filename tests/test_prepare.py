from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from shardloom.plans.prepare import (
    Dump,
    open_line_quarantine,
    pack_dump,
    prepare_corpus,
)
from shardloom.plans.waves import RunOptions
from tests.support.brute_force import read_tar
from tests.support.compare import assert_same_rows
from tests.support.made_up import document, write_tree

LINE = document("Größe")
SHARDS = [f"data-00000{shard_no}-000005.tar" for shard_no in (1, 2, 4, 5)]


@pytest.fixture
def dump(tmp_path):
    """Create a synthetic dump with a top-level file, an empty directory and invalid content."""
    files = {
        "AA/chunk9": LINE + b"\n",
        "AA/chunk10": b'{"text":7}\r{"text":""}\n\n[1]\n',
        "AA/latin": LINE + b"\n\xe9",
        "AB": None,
        "notes.txt": LINE,
        "part2/file": LINE + b"\r\n",
        "part10/file": LINE,
    }
    return write_tree(tmp_path / "dump", files)


def read_shard_contents(folder):
    return {path.name: read_tar(path.read_bytes()) for path in folder.iterdir()}


def test_prepare_corpus_writes_numbered_shards(spark, dump, tmp_path):
    summary = prepare_corpus(spark, dump, tmp_path / "new" / "out")
    assert read_shard_contents(tmp_path / "new" / "out") == {
        SHARDS[0]: [("AA_0.txt", b'{"text":7}\n'), ("AA_1.txt", LINE + b"\n")],
        SHARDS[1]: [],
        SHARDS[2]: [("part2_0.txt", LINE + b"\n")],
        SHARDS[3]: [("part10_0.txt", LINE)],
    }
    assert sorted(summary.collect())[:2] == [
        (SHARDS[0], "AA", 5, 2, 1, 2),
        (SHARDS[1], "AB", 0, 0, 0, 0),
    ]


def test_quarantine_is_idempotent_across_reruns(spark, dump, tmp_path):
    for _ in range(2):
        prepare_corpus(spark, dump, tmp_path / "out")
    assert_same_rows(
        open_line_quarantine(spark, tmp_path / "out").read().collect(),
        [
            ("AA", "chunk10", 2, "malformed", ""),
            ("AA", "chunk10", 3, "not_object", "[1]"),
            ("AA", "latin", None, "invalid_utf8", None),
        ],
    )


def test_rejects_output_directory_in_dump_root(spark, dump):
    with pytest.raises(ValueError, match="shard numbers"):
        prepare_corpus(spark, dump, dump / "out")


def test_failed_run_resumes_without_rewriting_completed_shards(spark, tmp_path):
    entries = spark.range(3).selectExpr("string(id) AS entry_name", "true AS is_dir")
    lines = spark.range(30).selectExpr(
        "string(id % 3) AS subfolder",
        "'f' AS file_name",
        "id AS line_no",
        "to_json(struct('a' AS text)) AS raw_line",
    )
    failing_expr = expr("if(line_no = 28, raise_error('made-up crash'), raw_line)")
    output_dir = tmp_path / "out"
    with pytest.raises(Exception, match="made-up crash"):
        options = RunOptions(shards_per_wave=1)
        pack_dump(
            Dump.in_tables(entries, lines.withColumn("raw_line", failing_expr)),
            output_dir,
            options,
        )
    (completed_shard,) = output_dir.iterdir()
    mtime_before = completed_shard.stat().st_mtime_ns

    resume_options = RunOptions(resume=True, shards_per_wave=1)
    summary = pack_dump(Dump.in_tables(entries, lines), output_dir, resume_options)
    assert sorted(row.subfolder for row in summary.collect()) == ["1", "2"]
    assert completed_shard.stat().st_mtime_ns == mtime_before
    assert [len(members) for members in read_shard_contents(output_dir).values()] == [
        10,
        10,
        10,
    ]
