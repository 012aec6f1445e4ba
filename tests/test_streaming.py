"""Tests for the streaming jobs. Each simulates a crash that replays a completed micro-batch."""

from __future__ import annotations

import math
from datetime import timedelta
from pathlib import Path

import numpy as np

from shardloom.operators.search.quantizer import Quantizer
from shardloom.operators.search.vector_index import VectorIndex
from shardloom.plans.vector_store import open_vector_quarantine
from shardloom.sources.tables import SCHEMAS
from shardloom.streaming.ingest import LineIngestJob, VocabularyUpdater, ShardWatcher
from shardloom.streaming.job import read_parquet_stream
from shardloom.streaming.monitoring import RunProgress, ThroughputWindows
from shardloom.streaming.vectors import IndexUpdater, StandingQueryMatcher
from tests.support.compare import to_tuples, assert_same_rows
from tests.support.faults import read_encoded_texts, make_spy_encoder
from tests.support.made_up import NOON, document, make_tar_bytes, write_rows, write_tree


def simulate_crash_before_commit(job):
    """Clear the checkpoint's commit log, as if the job had crashed after writing to its sink."""
    for commit_file in Path(job.folder, "_checkpoint", "commits").iterdir():
        commit_file.unlink()


def run_two_batches(job, table_name, first_batch, second_batch):
    input_dir = Path(job.folder).with_name("inbox")
    input_dir.mkdir()
    for batch_idx, rows in enumerate([first_batch, second_batch]):
        write_rows(input_dir / f"{batch_idx}.parquet", table_name, rows)
        job.start(
            read_parquet_stream(job.spark, input_dir, table_name), until_caught_up=True
        ).awaitTermination()
        if batch_idx == 0:
            simulate_crash_before_commit(job)


def test_lines_are_ingested_exactly_once(spark, tmp_path):
    lines = ['{"text":"a"}', "{", '{"text":"a"}', "{}", "1"]
    rows = [("AA", "f", line_no, line, NOON) for line_no, line in enumerate(lines)]
    job = LineIngestJob(spark, tmp_path / "job")
    run_two_batches(job, "dump_lines", rows[:2], rows[2:])
    assert job.accounts().collect() == [("AA", "f", 5, 2, 1, 2)]
    assert sorted(job.articles().collect()) == [rows[0][:4], rows[2][:4]]
    quarantined_df = job.quarantine().select("reason", "raw_line")
    assert sorted(quarantined_df.collect()) == [("malformed", "{"), ("not_object", "1")]


def test_vocabulary_does_not_double_count_replayed_batch(spark, tmp_path):
    rows = [
        ("s", n, "m", True, document(text)) for n, text in enumerate(["a a b", "", "a"])
    ]
    job = VocabularyUpdater(spark, tmp_path / "job")
    run_two_batches(job, "shard_members", rows[:2], rows[2:])
    statistics = job.statistics()
    assert statistics.n_docs == 3
    expected = [("a", 2, 3, math.log(4 / 3)), ("b", 1, 1, math.log(2))]
    assert_same_rows(statistics.terms.collect(), expected)


def test_each_new_shard_is_embedded_once(spark, tmp_path):
    input_dir = tmp_path / "watched"
    job = ShardWatcher(
        spark, tmp_path / "job", input_dir, make_spy_encoder(tmp_path / "log")
    )
    write_tree(
        input_dir,
        {"data-1.tar": make_tar_bytes([("m", document("one"))]), "data-2.tar": b""},
    )
    job.start(job.arrivals(), until_caught_up=True).awaitTermination()
    simulate_crash_before_commit(job)
    write_tree(
        input_dir,
        {"data-3.tar": b"?", "data-4.tar": make_tar_bytes([("m", document("four"))])},
    )
    job.start(job.arrivals(), until_caught_up=True).awaitTermination()

    assert read_encoded_texts(tmp_path / "log") == ["four", "one"]
    assert sorted(row.document for row in job.output.records().collect()) == [
        "four",
        "one",
    ]
    failed_shards = dict(job.output.failed_shards().collect())
    assert failed_shards == {"data-2.tar": "zero_bytes", "data-3.tar": "not_a_tar"}


def test_progress_counts_late_and_duplicate_reports_once(spark, tmp_path):
    runs = spark.createDataFrame(
        [(1, "s", 100, 10, False, "cpu", NOON)], SCHEMAS["embed_runs"]
    )
    on_time = (1, 4, 10, 1.0, NOON)
    late = (1, 3, 10, 0.5, NOON - timedelta(days=90))
    job = RunProgress(spark, tmp_path / "job", runs)
    run_two_batches(
        job, "batch_timings", [on_time, (2, 0, 1, 1.0, NOON)], [late, on_time]
    )
    assert_same_rows(job.read().collect(), [(1, 2, 5, 15.0, 50.0, 50 / 15)])


def test_late_report_updates_its_window(spark, tmp_path):
    later_time = NOON + timedelta(days=90)
    first_batch = [
        (1, 0, 60, 1.0, NOON),
        (1, 9, None, 1.0, later_time),
        (1, 5, 9, 1.0, None),
    ]
    second_batch = [
        (1, 1, 60, 1.0, NOON + timedelta(seconds=599)),
        (2, 0, 180, 1.0, NOON),
        first_batch[0],
    ]
    job = ThroughputWindows(spark, tmp_path / "job")
    run_two_batches(job, "batch_timings", first_batch, second_batch)
    windows = sorted(to_tuples(job.read().toArrow()))
    assert windows == [(NOON, 3, 2, 300, 0.5), (later_time, 1, 1, 0, 0)]


def test_index_updater_upserts_streamed_vectors(spark, tmp_path):
    empty_df = spark.createDataFrame([], SCHEMAS["doc_vectors"])
    index = VectorIndex.build(
        empty_df, Quantizer(np.array([[[0.0], [10.0]]])), tmp_path / "job"
    )
    first_batch = [
        (1, 7, [1.0], False, NOON),
        (2, 8, [1.0], False, NOON),
        (3, 7, None, False, NOON),
    ]
    second_batch = [(4, 7, [8.0], False, NOON), *first_batch]
    run_two_batches(
        IndexUpdater(spark, tmp_path / "job", dimension=1),
        "doc_vectors",
        first_batch,
        second_batch,
    )
    entries = index.entries().select("doc_id", "vector_id", "list_id", "sq_distance")
    assert sorted(entries.collect()) == [(7, 4, 1, 4), (8, 2, 0, 1)]
    assert open_vector_quarantine(spark, tmp_path / "job").read().count() == 1
    assert index.remeasure().sizes.tolist() == [1, 1]


def test_standing_query_alerts_once_per_document(spark, tmp_path):
    query_rows = [
        (1, None, None, [10.0]),
        (2, None, None, [0.0]),
        (3, None, None, None),
    ]
    queries = spark.createDataFrame(query_rows, SCHEMAS["search_queries"])
    first_batch = [(1, 7, [9.5], False, NOON), (2, 8, [9.0], False, NOON)]
    second_batch = [(3, 7, [11.0], False, NOON), (4, 9, [11.0], False, NOON)]
    job = StandingQueryMatcher(spark, tmp_path / "job", queries, dimension=1)
    run_two_batches(job, "doc_vectors", first_batch, second_batch)
    assert sorted(job.alerts().collect()) == [(1, 7), (1, 9)]
