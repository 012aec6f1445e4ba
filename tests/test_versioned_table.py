from __future__ import annotations

import shutil

import pytest

from shardloom.sources.tables import write_table
from shardloom.sources.versioned_table import VersionedTable, last_write_wins

SCHEMA = "key int, value string, deleted boolean"


def test_last_write_wins_across_compaction(spark, tmp_path):
    table = VersionedTable(
        spark, tmp_path, SCHEMA, last_write_wins("key"), max_commits=3
    )
    assert table.read().isEmpty()
    expected = {}
    for step in range(7):
        upsert = (step % 4, f"v{step}", False)
        tombstone = ((step + 2) % 4, None, True)
        changes = [upsert, tombstone, (10 + step, "", False)]
        table.commit(spark.createDataFrame(changes, SCHEMA))
        expected.update({key: value for key, value, _ in changes})
        actual = table.read().select("key", "value").collect()
        assert sorted(actual) == sorted(
            item for item in expected.items() if item[1] is not None
        )
    assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) <= 3


def test_small_commits_do_not_rewrite_large_table(spark, tmp_path):
    table = VersionedTable(
        spark, tmp_path, SCHEMA, last_write_wins("key"), max_commits=3
    )
    initial_df = spark.range(5000).selectExpr(
        "int(id) AS key", "md5(string(id)) AS value"
    )
    table.commit(initial_df.selectExpr("*", "false AS deleted"))
    initial_files = set(table.read().inputFiles())
    for key in range(5):
        table.commit(spark.createDataFrame([(key, None, True)], SCHEMA))
    assert initial_files < set(table.read().inputFiles())
    assert table.read().count() == 4995


def test_compaction_preserves_partition_overwrites(spark, tmp_path):
    table = VersionedTable(
        spark, tmp_path, "id string, part int", None, ("part",), max_commits=2
    )
    table.commit(
        spark.range(6000).selectExpr("md5(string(id)) AS id", "int(id % 3) AS part")
    )
    table.commit(spark.sql("SELECT 'a' AS id, 0 AS part"), replace=[0, 1])
    table.commit(spark.sql("SELECT 'b' AS id, 0 AS part"))
    assert dict(table.read().groupBy("part").count().collect()) == {0: 2, 2: 2000}

    assert table.vacuum() == []
    assert {f"file://{f}" for f in tmp_path.rglob("*.parquet")} == set(
        table.read().inputFiles()
    )
    assert table.read().count() == 2002


def test_failed_commit_leaves_table_readable(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "id bigint")
    table.commit(spark.range(3))
    with pytest.raises(Exception, match="made up"):
        table.commit(
            spark.range(50).selectExpr("if(id < 49, id, raise_error('made up')) AS id")
        )
    assert table.read().count() == 3
    table.commit(spark.range(1))
    assert (table.version, table.read().count()) == (1, 4)


def test_commit_skips_replayed_versions(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "id bigint")
    for version in (0, 1, 1, 0):
        table.commit(spark.range(2), version)
    assert table.read().count() == 4


def test_add_new_skips_existing_rows_with_nulls(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "key int, value string")
    table.add_new(spark.createDataFrame([(1, None)], table.schema))
    table.add_new(spark.createDataFrame([(1, None), (1, "new")], table.schema))
    assert sorted(table.read().collect(), key=str) == [(1, "new"), (1, None)]


def test_write_table_does_not_overwrite_existing_table(spark, tmp_path):
    stored_df = write_table(spark.range(3), tmp_path / "table")
    with pytest.raises(Exception, match="already exists"):
        write_table(spark.range(5), tmp_path / "table")
    assert stored_df.count() == 3


def test_commit_directory_and_marker_counts_stay_bounded(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "id bigint", max_commits=3)
    for version in range(16):
        snapshot_df = table.read()
        table.commit(spark.range(version, version + 1, numPartitions=1))
        assert snapshot_df.count() == version
        assert len(list(tmp_path.glob("commit=*"))) <= 2 * table.max_commits
        assert len(list(tmp_path.glob("_commits/*"))) <= 2 * table.max_commits
    assert sorted(row.id for row in table.read().collect()) == list(range(16))


def test_vacuum_preserves_commits_from_other_processes(spark, tmp_path):
    source_table = VersionedTable(spark, tmp_path / "first", "id bigint", max_commits=2)
    source_table.commit(spark.range(1))
    copy_dir = shutil.copytree(source_table.folder, tmp_path / "copy")
    preexisting_paths = set(copy_dir.rglob("*"))

    table = VersionedTable(spark, copy_dir, "id bigint", max_commits=2)
    for _ in range(4):
        table.commit(spark.range(100))

    assert len(table.vacuum()) == 1 and preexisting_paths <= set(copy_dir.rglob("*"))
    assert table.read().count() == 401
