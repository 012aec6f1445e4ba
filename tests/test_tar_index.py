from __future__ import annotations

import gzip
import os
import tarfile

import pytest
from pyspark.sql import datasource as ds

from shardloom.runtime import storage
from shardloom.sources import tar_index
from shardloom.sources.tar_index import MemberIndex
from shardloom.sources.tar_reader import scan_tar_shards
from shardloom.sources.tar_source import TarMemberReader
from tests.support.compare import assert_same_rows, get_file_mtimes
from tests.support.made_up import make_tar_bytes, write_tree

MEMBER_BYTES = 5000
LARGE_MEMBERS = [
    (f"{n}{'é' * 90 * (n % 3)}", bytes([n]) * MEMBER_BYTES) for n in range(200)
]
SMALL_MEMBERS = [("folder", None), ("twice", b"1"), ("twice", b""), ("n" * 200, b"3")]
# The last two archives are intentionally corrupt.
ARCHIVES = {
    "data-large.tar": make_tar_bytes(LARGE_MEMBERS),
    "data-gnu.tar": make_tar_bytes(SMALL_MEMBERS, tarfile.GNU_FORMAT),
    "data-zipped.tar": gzip.compress(make_tar_bytes(SMALL_MEMBERS + LARGE_MEMBERS[:5])),
    "data-empty.tar": make_tar_bytes([]),
    "other.tar": make_tar_bytes(SMALL_MEMBERS),
    "data-cut.tar": make_tar_bytes(LARGE_MEMBERS)[:9000],
    "data-zero.tar": b"",
}
COLUMNS = ["shard", "member_pos", "member_name", "is_file", "content"]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    """Build an index that scans the large shard in byte ranges and splits its entries across files."""
    shards_dir = write_tree(tmp_path_factory.mktemp("shards"), ARCHIVES)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tar_index, "ENTRIES_PER_FILE", 20)
        return MemberIndex.build(
            spark, shards_dir, tmp_path_factory.mktemp("index"), 100_000
        )


@pytest.fixture(scope="module")
def full_scan(spark, index):
    scan_df = scan_tar_shards(spark, index.shards_dir)
    return scan_df.filter("fault IS NULL").drop("fault").checkpoint()


@pytest.mark.parametrize(
    "condition",
    [
        "true",
        "shard > 'data-h' AND member_pos IN (0, 3, 7, 199, 500)",
        "shard NOT LIKE '%large%' AND member_pos != 1 AND member_name LIKE 'tw%'",
        "member_pos % 50 = 2 OR shard = 'data-gnu.tar'",
        "shard = 'data-none.tar'",
    ],
)
def test_table_and_fetch_match_full_scan(index, full_scan, condition):
    expected = full_scan.filter(condition).collect()
    assert_same_rows(
        index.table().filter(condition).select(COLUMNS).collect(), expected
    )
    assert_same_rows(index.fetch(condition).members.collect(), expected)


def test_scans_in_same_query_have_independent_filters(index):
    table = index.table()
    first_df, second_df = (table.filter(f"member_pos = {n}") for n in (50, 60))
    assert sorted(row.member_pos for row in first_df.union(second_df).collect()) == [
        50,
        60,
    ]


def test_unreadable_archives_are_reported(index):
    assert dict(index.unreadable().collect()) == {
        "data-cut.tar": "cut_or_damaged",
        "data-zero.tar": "zero_bytes",
    }


def test_position_filter_reads_only_matching_members(index):
    condition = "shard = 'data-large.tar' AND member_pos IN (1, 2, 100, 198)"
    fetch_result = index.fetch(condition)
    table = index.table()
    n_bytes = sum(row.bytes_read for row in table.filter(condition).collect())
    assert fetch_result.n_files == 1
    assert all(
        4 * MEMBER_BYTES < n < 4 * (MEMBER_BYTES + 2500)
        for n in (n_bytes, fetch_result.n_bytes)
    )
    assert table.count() == len(LARGE_MEMBERS) + 2 * len(SMALL_MEMBERS) + 5


def test_filter_pushdown_prunes_files(index, monkeypatch, tmp_path):
    reader = TarMemberReader(index.folder, str(tmp_path / "note"))
    opened_paths, open_read = [], storage.open_read
    supported_filters = [
        ds.EqualTo(("shard",), "data-large.tar"),
        ds.GreaterThan(("member_pos",), 198),
    ]
    unsupported_filters = [
        ds.EqualTo(("is_file",), True),
        ds.Not(ds.In(("member_pos",), (1, None))),
    ]
    assert (
        reader.pushFilters(supported_filters + unsupported_filters)
        == supported_filters + unsupported_filters
    )
    partitions = reader.partitions()

    monkeypatch.setattr(
        storage, "open_read", lambda path: opened_paths.append(path) or open_read(path)
    )
    assert (
        sum(len(batch) for partition in partitions for batch in reader.read(partition))
        == 1
    )
    assert [path for path in opened_paths if ".tar" in path] == [
        f"{index.shards_dir}/data-large.tar"
    ]
    assert len(partitions) <= 2 and index.catalog.select("file").distinct().count() > 10


def test_stale_offsets_of_replaced_shard_are_never_used(spark, tmp_path):
    old_members = [("a", b"1"), ("b", b"2" * 600)]
    new_members = [("a", b"3" * 600), ("b", b"4")]
    shards_dir = write_tree(
        tmp_path / "in", {f"data-{n}.tar": make_tar_bytes(old_members) for n in (1, 2)}
    )
    index = MemberIndex.build(spark, shards_dir, tmp_path / "index")
    write_tree(
        shards_dir, {f"data-{n}.tar": make_tar_bytes(new_members) for n in (2, 3)}
    )
    expected = {"data-1.tar": old_members[1][1], "data-2.tar": b"4", "data-3.tar": b"4"}

    def collect_contents(members):
        return dict(
            members.filter("member_pos = 1").select("shard", "content").collect()
        )

    assert collect_contents(index.table()) == expected
    with pytest.raises(Exception, match="has changed since it was indexed"):
        index.fetch("member_pos = 1")

    first_build_mtimes = get_file_mtimes(tmp_path / "index" / "entries")
    index = MemberIndex.build(spark, shards_dir, tmp_path / "index")
    assert collect_contents(index.fetch("member_pos = 1").members) == expected
    assert first_build_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert spark.read.parquet(str(tmp_path / "index" / "entries")).count() == 8

    # A replaced shard is detected even if its size and mtime are unchanged.
    shard_path = shards_dir / "data-1.tar"
    mtime_ns = shard_path.stat().st_mtime_ns
    shard_path.write_bytes(make_tar_bytes(new_members))
    os.utime(shard_path, ns=(mtime_ns, mtime_ns))
    with pytest.raises(Exception, match="has changed since it was indexed"):
        collect_contents(index.table())
