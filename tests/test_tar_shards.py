"""Reading and writing tars. The damaged archives here are made up for the tests."""

from __future__ import annotations

import bz2
import gzip
import lzma
import random
import tarfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from shardloom.plans.shards import list_shard_members, rebalance, validate_shard_folder
from shardloom.runtime import storage
from shardloom.sources.segmented_files import partition_into_segments, write_files
from shardloom.sources.tar_reader import scan_tar_shards
from shardloom.sources.tar_writer import build_member_header, write_tar_shards
from tests.support.brute_force import read_tar
from tests.support.compare import assert_same_rows
from tests.support.faults import fail_once
from tests.support.made_up import document, make_tar_bytes, write_tree

MEMBERS = [
    (
        "é" * (n * 7 % 120) + str(n % 25),
        None if n % 11 == 5 else random.Random(n).randbytes(n * 64),
    )
    for n in range(40)
]
MEMBER_SCHEMA = "shard string, member_pos bigint, member_name string, content binary"


def expected_scan_rows(shard, members):
    return [
        (shard, member_pos, name, content is not None, content, None)
        for member_pos, (name, content) in enumerate(members)
    ]


@pytest.mark.parametrize("range_bytes", [700, 6144, 1 << 24])
def test_members_are_independent_of_range_size(spark, tmp_path, range_bytes):
    pax_tar = make_tar_bytes(MEMBERS)
    nested_members = [("inner.tar", make_tar_bytes(MEMBERS[:9])), *MEMBERS[:3]]
    archives = {
        "data-pax.tar": pax_tar,
        "data-gnu.tar": make_tar_bytes(MEMBERS, tarfile.GNU_FORMAT),
        "data-gzip.tar": gzip.compress(pax_tar),
        "data-bzip2.tar": bz2.compress(pax_tar),
        "data-xz.tar": lzma.compress(pax_tar),
        "data-doubled.tar": pax_tar + pax_tar,
    }
    write_tree(
        tmp_path,
        {
            **archives,
            "data-nested.tar": make_tar_bytes(nested_members),
            "other.tar": pax_tar,
        },
    )
    expected = [row for name in archives for row in expected_scan_rows(name, MEMBERS)]
    members = scan_tar_shards(spark, tmp_path, range_bytes=range_bytes)
    assert_same_rows(
        members.collect(),
        expected + expected_scan_rows("data-nested.tar", nested_members),
    )


def test_large_archive_is_read_by_multiple_tasks(spark, tmp_path):
    write_tree(tmp_path, {"data.tar": make_tar_bytes(MEMBERS)})
    members = scan_tar_shards(spark, tmp_path / "data.tar", range_bytes=4096)
    n_tasks = members.select(spark_partition_id()).distinct().count()
    assert n_tasks >= min(4, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("range_bytes", [1024, 1 << 24])
def test_corrupt_archive_yields_only_fault_row(spark, tmp_path, range_bytes):
    members = [(f"m{n}", random.Random(n).randbytes(600)) for n in range(40)]
    valid_tar = make_tar_bytes(members)
    member_bytes = 1536
    corrupt_tar = valid_tar[:member_bytes] + b"?" + valid_tar[member_bytes + 1 :]
    fault_cases = {
        "data-header.tar": (valid_tar[: 5 * member_bytes + 100], "cut_or_damaged"),
        "data-content.tar": (valid_tar[: 5 * member_bytes + 800], "cut_or_damaged"),
        "data-garbled.tar": (corrupt_tar, "cut_or_damaged"),
        "data-gzip.tar": (gzip.compress(valid_tar)[:20_000], "cut_or_damaged"),
        "data-text.tar": (b"plain text\n" * 500, "not_a_tar"),
        "data-zero.tar": (b"", "zero_bytes"),
    }
    write_tree(tmp_path, {name: content for name, (content, _) in fault_cases.items()})
    write_tree(
        tmp_path,
        {
            "data-unended.tar": valid_tar[: 3 * member_bytes],
            "data.tar": make_tar_bytes([]),
        },
    )
    expected = [
        (name, None, None, None, None, fault)
        for name, (_, fault) in fault_cases.items()
    ]
    actual = scan_tar_shards(spark, tmp_path, range_bytes=range_bytes).collect()
    assert_same_rows(
        actual, expected + expected_scan_rows("data-unended.tar", members[:3])
    )


def test_unreadable_archives_are_reported_or_fail_the_job(spark, tmp_path):
    files = {
        "data-1.tar": make_tar_bytes([("a", document("x"))]),
        "data-2.tar": b"",
        "notes": b"",
    }
    shards_dir = write_tree(tmp_path / "shards", files)
    assert list_shard_members(spark, shards_dir, tmp_path / "report").count() == 1
    assert spark.read.parquet(str(tmp_path / "report")).collect() == [
        ("data-2.tar", "zero_bytes")
    ]
    statuses = dict(
        validate_shard_folder(spark, shards_dir).select("file_name", "status").collect()
    )
    assert statuses == {
        "data-1.tar": "ok",
        "data-2.tar": "unreadable",
        "notes": "skipped",
    }
    with pytest.raises(Exception, match="data-2.tar: zero_bytes"):
        rebalance(scan_tar_shards(spark, shards_dir), tmp_path / "even")
    with pytest.raises(FileExistsError):
        rebalance(scan_tar_shards(spark, shards_dir), shards_dir)


@settings(deadline=None, database=None)
@given(st.text(max_size=120), st.integers(0, 1 << 31))
def test_member_headers_match_stdlib_tarfile(name, size):
    header = tarfile.TarInfo(name)
    header.size = size
    assert build_member_header(name, size) == header.tobuf(tarfile.GNU_FORMAT, "utf-8")


@pytest.fixture
def member_rows(spark):
    rows = [
        ("big.tar", 3 * n - 9, name, data) for n, (name, data) in enumerate(MEMBERS)
    ]
    return spark.createDataFrame(
        [*reversed(rows), ("small.tar", 99, "only", b"x")], MEMBER_SCHEMA
    )


def test_segmented_writes_produce_identical_bytes(
    spark, tmp_path, member_rows, monkeypatch
):
    write_tar_shards(member_rows, tmp_path / "whole", segment_rows=1000)
    write_tar_shards(member_rows, tmp_path / "at_offsets", segment_rows=7)
    monkeypatch.setattr(storage, "mounted_path", lambda location: None)
    member_counts = write_tar_shards(member_rows, tmp_path / "in_turn", segment_rows=7)

    assert dict(member_counts.collect()) == {"big.tar": 40, "small.tar": 1}
    (content,) = {
        (output_dir / "big.tar").read_bytes() for output_dir in tmp_path.iterdir()
    }
    assert read_tar(content) == [(name, data or b"") for name, data in MEMBERS]


def test_write_overwrites_only_target_shards(spark, tmp_path, member_rows):
    output_dir = write_tree(
        tmp_path / "out", {"small.tar": b"old", "kept.txt": b"kept"}
    )
    shards = spark.createDataFrame([("empty.tar",), ("small.tar",)], "shard string")
    write_tar_shards(member_rows.filter("shard = 'small.tar'"), output_dir, shards)
    assert read_tar((output_dir / "small.tar").read_bytes()) == [("only", b"x")]
    assert read_tar((output_dir / "empty.tar").read_bytes()) == []
    assert (output_dir / "kept.txt").read_bytes() == b"kept"
    assert len(list(tmp_path.rglob("*"))) == 4


def create_segmented_df(spark, file_expr="'file'"):
    df = spark.range(100).selectExpr(f"{file_expr} AS file", "id")
    return partition_into_segments(df, "file", "id", 10).selectExpr(
        "file", "segment", "id", "id AS value"
    )


def test_failed_write_task_is_retried_cleanly(spark, tmp_path):
    inject_failure = fail_once(tmp_path / "failed")

    def encode(value):
        if value == 55:
            inject_failure()
        return bytes([value])

    write_files(create_segmented_df(spark), tmp_path / "out", encode, trailer=b"end")
    assert (tmp_path / "failed").exists()
    assert (tmp_path / "out" / "file").read_bytes() == bytes(range(100)) + b"end"


def test_failed_write_leaves_output_dir_unchanged(spark, tmp_path):
    output_dir = write_tree(tmp_path / "out", {"file": b"old"})
    with pytest.raises(Exception, match="ZeroDivisionError"):
        write_files(
            create_segmented_df(spark),
            output_dir,
            lambda value: bytes(1 // abs(value - 55)),
        )
    assert [(path.name, path.read_bytes()) for path in output_dir.iterdir()] == [
        ("file", b"old")
    ]


@pytest.mark.parametrize(
    ("segment", "position", "complaint"),
    [("0L", "-id", "out of order"), ("id % 2", "id", "did not lie together")],
)
def test_out_of_order_rows_are_rejected(spark, tmp_path, segment, position, complaint):
    df = spark.range(0, 4, 1, 1).selectExpr(
        "'file'", f"{segment} AS s", f"{position} AS p"
    )
    with pytest.raises(Exception, match=complaint):
        write_files(df, tmp_path / "out", bytes)
    assert not list((tmp_path / "out").iterdir())


def test_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(Exception, match="inside the output folder"):
        write_files(create_segmented_df(spark, "'../escaped'"), tmp_path / "out", bytes)
    assert not (tmp_path / "escaped").exists()
