from __future__ import annotations

import random

import pytest

from shardloom.plans.shards import list_dump_lines, validate_dump
from shardloom.runtime import workspace
from shardloom.runtime.batches import map_batches
from shardloom.sources import text_files
from shardloom.sources.text_files import scan_jsonl_tree, split_text_files
from tests.support.compare import assert_same_rows
from tests.support.made_up import document, write_tree


def expected_line_rows(files):
    return [
        (path, line_no, line.rstrip(b"\r\n").decode(), line.endswith((b"\r", b"\n")))
        for path, content in files.items()
        for line_no, line in enumerate(content.splitlines(keepends=True))
    ]


@pytest.fixture(scope="module")
def files():
    """Generate files mixing CR, LF and CRLF with characters that must not be treated as line endings."""
    fragments = ["\r", "\n", "\r\n", "a", "é", "🌍", "\u2028", "\x85", "\x0b", "\ufeff"]
    choose = random.Random(1).choices
    return {
        f"sub {n % 2}/_file{n}": "".join(choose(fragments, k=3 * n)).encode()
        for n in range(20)
    }


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 20])
def test_lines_are_independent_of_chunk_size(spark, tmp_path, files, chunk_bytes):
    scan = scan_jsonl_tree(spark, write_tree(tmp_path, files), chunk_bytes)
    assert_same_rows(scan.lines.collect(), expected_line_rows(files))
    assert scan.unreadable.isEmpty()


def test_files_in_dataframe_yield_same_lines(spark, files):
    files_df = spark.createDataFrame(files.items(), "file_path string, content binary")
    assert_same_rows(
        split_text_files(files_df).lines.collect(), expected_line_rows(files)
    )


def test_line_can_span_multiple_chunks(spark, tmp_path):
    files = {f"a/{n}": b"x" * (100_000 + 65_533 + n) + b"\r\nrest" for n in range(4)}
    scan = scan_jsonl_tree(spark, write_tree(tmp_path, files), chunk_bytes=100_000)
    assert_same_rows(scan.lines.collect(), expected_line_rows(files))


def test_one_invalid_chunk_rejects_the_whole_file(spark, tmp_path):
    root = write_tree(tmp_path, {"a/bad": b"good\n" * 9 + b"\xff", "a/good": b"line"})
    scan = scan_jsonl_tree(spark, root, chunk_bytes=8)
    assert scan.lines.collect() == [("a/good", 0, "line", False)]
    assert scan.unreadable.collect() == [("a/bad",)]


def test_reads_only_depth_two_and_reports_unreadable_files(spark, tmp_path):
    files = {
        "top": b"x",
        "a/.seen": b"x",
        "a/deep/unseen": b"x",
        "a/bad": b"\xff",
        "b": None,
    }
    lines = list_dump_lines(
        spark, write_tree(tmp_path / "dump", files), tmp_path / "report"
    )
    assert lines.collect() == [("a", ".seen", 0, "x")]
    assert spark.read.parquet(str(tmp_path / "report")).collect() == [("a", "bad")]


def test_validate_dump_reports_status_per_file(spark, tmp_path):
    mixed_content = document("kept") + b'\n{"text":"no url"}\n{}\n\n'
    files = {
        "top": b"",
        "a/mixed": mixed_content,
        "a/empty": b"",
        "a/bad": b"\xff",
        "a/deep/file": b"x",
    }
    null_counts = [None] * 5
    assert_same_rows(
        validate_dump(spark, write_tree(tmp_path, files)).collect(),
        [
            ("top", "misplaced", *null_counts),
            ("a/deep/file", "misplaced", *null_counts),
            ("a/bad", "invalid_utf8", *null_counts),
            ("a/empty", "ok", 0, 0, 0, 0, 0),
            ("a/mixed", "ok", 4, 1, 1, 2, 1),
        ],
    )


def test_task_count_scales_with_input_size_in_every_pass(spark, tmp_path, monkeypatch):
    (tmp_path / "AA").mkdir()
    (tmp_path / "AA" / "lines").write_bytes(b"123456789\n" * 120)
    monkeypatch.setattr(workspace, "TASK_BYTES", 100)
    task_counts = []

    def spy_map_batches(df, func, schema):
        if "start" in df.columns:
            task_counts.append(df.rdd.getNumPartitions())
        return map_batches(df, func, schema)

    monkeypatch.setattr(text_files, "map_batches", spy_map_batches)

    assert scan_jsonl_tree(spark, tmp_path, chunk_bytes=50).lines.count() == 120
    assert task_counts == [12, 12, 12]


def test_small_files_are_read_lazily(spark, tmp_path):
    scan = scan_jsonl_tree(
        spark, write_tree(tmp_path, {"a/one": b"1\n2", "a/two": b"\xff"})
    )
    write_tree(tmp_path, {"a/one": b"\xff\xff\xff", "a/two": b"3"})
    assert sorted(scan.rows.collect()) == [
        ("a/one", None, None, None),
        ("a/two", 0, "3", False),
    ]
