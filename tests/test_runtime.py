from __future__ import annotations

import gc
import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from shardloom.runtime import storage
from shardloom.runtime.workspace import (
    checkpoint,
    rolling_table,
    new_scratch_location,
    get_shared_dir,
)


def test_paths_are_qualified_consistently():
    assert set(map(storage.qualify, ["/a b/", "file:/a b", "file:///a b"])) == {
        "file:/a b"
    }
    assert storage.join("s3a://bucket/a/", "b") == "s3a://bucket/a/b"
    assert storage.mounted_path("hdfs://host:8020/a") is None


def test_temporary_folder_cleanup_preserves_other_directories(tmp_path):
    (tmp_path / "out").mkdir()
    with storage.temporary_folder(tmp_path / "out") as temp_dir:
        storage.write_bytes(storage.join(temp_dir, "file"), b"x")
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_scratch_location_is_under_checkpoint_dir(spark):
    checkpoint_dir = storage.qualify(spark.conf.get("spark.checkpoint.dir"))
    assert new_scratch_location(spark, "x").startswith(f"{checkpoint_dir}/")


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_unqualified_paths_resolve_to_default_filesystem(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.store.link./data", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://store/")
    try:
        assert storage.qualify("/data/a/") == "viewfs://store/data/a"
        assert storage.qualify("a").startswith("viewfs://store/user/")
        assert storage.qualify("file:/a") == "file:/a"
    finally:
        hadoop_conf.set("fs.defaultFS", "file:///")


def test_unreferenced_checkpoint_is_cleaned_up(spark):
    shared_dir = Path(storage.mounted_path(get_shared_dir(spark)))
    existing_checkpoints = set(shared_dir.glob("rdd-*"))
    df = checkpoint(spark.range(3))
    (checkpoint_path,) = set(shared_dir.glob("rdd-*")) - existing_checkpoints
    del df
    deadline = time.monotonic() + 30
    while checkpoint_path.exists() and time.monotonic() < deadline:
        spark.range(1).count()
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)
    assert not checkpoint_path.exists()


def test_rolling_table_keeps_only_latest_state(spark):
    shared_dir = Path(storage.mounted_path(get_shared_dir(spark)))
    with rolling_table() as materialize:
        state = materialize(materialize(spark.range(1)).selectExpr("id + 1 AS id"))
        assert state.collect() == [(1,)] and len(list(shared_dir.glob("table-*"))) == 1
    assert not list(shared_dir.glob("table-*"))
