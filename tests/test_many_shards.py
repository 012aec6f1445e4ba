"""Tests for tables partitioned by shard, with a large number of shards."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import udf

from shardloom.plans.vector_store import refresh_index, train_index
from shardloom.sources.tables import read_table


def test_partition_discovery_uses_one_task_per_core(spark, tmp_path):
    table = pa.table({"doc_id": range(80), "shard": [f"s{n}" for n in range(80)]})
    pq.write_to_dataset(table, tmp_path / "corpus_docs.parquet", ["shard"])
    tracker = spark.sparkContext.statusTracker()

    docs = read_table(spark, tmp_path, "corpus_docs")

    (listing_stage_id,) = tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds
    assert (
        tracker.getStageInfo(listing_stage_id).numTasks
        == spark.sparkContext.defaultParallelism
    )
    assert docs.count() == 80


def test_index_training_and_refresh_each_scan_input_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row(_):
        rows_read.add(1)
        return True

    def make_vectors(start, end):
        ids = spark.range(start, end).filter(count_row.asNondeterministic()("id"))
        return ids.selectExpr(
            "id AS vector_id",
            "id AS doc_id",
            "array(float(id), 1F) AS embedding",
            "false AS half_precision",
            "timestamp_seconds(0) AS embedded_at",
        )

    index = refresh_index(
        train_index(make_vectors(0, 20), tmp_path, 2), make_vectors(5, 25), 2
    )

    assert sorted(row.doc_id for row in index.entries().collect()) == list(range(5, 25))
    assert rows_read.value == 40
