from __future__ import annotations

import json
import os
import time

import pytest

from shardloom.encoders import HASH_64, HASH_768, EncoderSpec, register_encoder
from shardloom.encoders.hashing import HashingEncoder
from shardloom.operators.monitoring import (
    build_progress_log,
    summarize_runs,
    find_unfinished_shards,
)
from shardloom.plans import shard_encoding
from shardloom.plans.embed import EmbeddingOutput, embed_corpus
from shardloom.plans.embed_dump import embed_dump
from shardloom.plans.prepare import Dump, open_line_quarantine
from shardloom.plans.shards import decode_shards
from shardloom.plans.waves import RunOptions, run_in_waves
from shardloom.sources.embedding_shards import read_embedding_shards
from shardloom.sources.tables import SCHEMAS
from shardloom.sources.tar_reader import scan_tar_shards
from tests.support.brute_force import hash_embed_64, read_tar
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.faults import read_encoded_texts, fail_once, make_spy_encoder
from tests.support.made_up import NOON, document, make_tar_bytes, write_tree

SPEC = EncoderSpec(HASH_64, batch_size=2)


@pytest.fixture
def shards(tmp_path):
    """Write synthetic shards: two valid, one empty and two intentionally malformed."""
    archives = {
        "data-1.tar": make_tar_bytes(
            [("a.txt", document("one")), ("a.txt", document("")), ("d", None)]
        ),
        "data-2.tar": make_tar_bytes(
            [("b.txt", document("two")), ("bad.txt", b'{"text":"no url"}')]
        ),
        "data-3.tar": make_tar_bytes([]),
        "data-4.tar": b"",
        "data-5.tar": make_tar_bytes([("c.txt", document("five"))]),
        "notes.txt": b"",
    }
    return write_tree(tmp_path / "corpus", archives)


def list_output_shards(folder):
    return sorted(
        path.name.removesuffix("_embeddings.tar") for path in folder.iterdir()
    )


def test_embeds_valid_shards_and_reports_failure_reasons(spark, shards, tmp_path):
    output = embed_corpus(spark, shards, make_spy_encoder(tmp_path / "log"))

    output_dir = tmp_path / "corpus_embeddings"
    assert list_output_shards(output_dir) == ["data-1", "data-3", "data-5"]
    assert read_encoded_texts(tmp_path / "log") == ["", "five", "one"]
    (name, record), _ = read_tar((output_dir / "data-1_embeddings.tar").read_bytes())
    assert name == "a.txt.pth"
    assert list(json.loads(record).values())[:3] == [
        "https://a.example/",
        "one",
        hash_embed_64("one"),
    ]
    assert dict(output.failed_shards().collect()) == {
        "data-2.tar": "member 1 (bad.txt): bad_url",
        "data-4.tar": "zero_bytes",
    }

    logs = output.runs(), output.batch_timings()
    summary = summarize_runs(*logs).filter("shard = 'data-1.tar'").first()
    assert (
        summary.n_samples,
        summary.n_planned,
        summary.n_reported,
        summary.rows_done,
    ) == (3, 2, 2, 2)
    assert (summary.status, summary.device) == (
        "complete",
        "cpu",
    ) and summary.busy_seconds > 0
    assert sorted(row.shard for row in find_unfinished_shards(*logs).collect()) == [
        "data-2.tar",
        "data-4.tar",
    ]


def test_reprocessing_one_shard_overwrites_only_its_output(spark, shards, tmp_path):
    existing_outputs = {
        "data-1_embeddings.tar": b"kept",
        "data-2_embeddings.tar": b"stale",
    }
    output_dir = write_tree(tmp_path / "corpus_embeddings", existing_outputs)
    for _ in range(2):
        output = embed_corpus(spark, shards / "data-2.tar", SPEC, skip_bad_members=True)
    assert (output_dir / "data-1_embeddings.tar").read_bytes() == b"kept"
    records_df = read_embedding_shards(spark, output_dir / "data-2_embeddings.tar")
    assert records_df.select("member_name", "document").collect() == [("b.txt", "two")]
    assert output.quarantine.read().collect() == [
        ("data-2.tar", 1, "bad.txt", "bad_url", b'{"text":"no url"}')
    ]
    with pytest.raises(Exception, match="not_a_tar"):
        output.records().count()


@pytest.mark.parametrize(
    ("path", "output", "error"),
    [
        ("corpus/missing.tar", "out", FileNotFoundError),
        ("corpus/notes.txt", "out", ValueError),
        (".", "out", FileNotFoundError),
        ("corpus", "corpus", ValueError),
    ],
)
def test_invalid_paths_fail_before_writing_output(
    spark, shards, tmp_path, path, output, error
):
    with pytest.raises(error):
        embed_corpus(spark, tmp_path / path, SPEC, tmp_path / output)
    assert list(tmp_path.iterdir()) == [shards]


def test_resume_after_crash_keeps_and_skips_completed_shards(spark, tmp_path):
    texts_by_shard = {f"data-{n:02d}.tar": [f"text {n}"] for n in range(19)}
    texts_by_shard["data-19.tar"] = ["a", "b", "fatal"]
    shards = write_tree(
        tmp_path / "corpus",
        {
            name: make_tar_bytes(("m", document(text)) for text in texts)
            for name, texts in texts_by_shard.items()
        },
    )
    output_dir = tmp_path / "out"

    def crash_after_other_shards(text):
        if text == "fatal":
            deadline = time.monotonic() + 60
            while len(os.listdir(output_dir)) < 19 and time.monotonic() < deadline:
                time.sleep(0.05)
            os._exit(1)

    with pytest.raises(Exception, match="worker exited"):
        embed_corpus(
            spark,
            shards,
            make_spy_encoder(tmp_path / "first", crash_after_other_shards),
            output_dir,
        )

    assert list_output_shards(output_dir) == [f"data-{n:02d}" for n in range(19)]
    output = EmbeddingOutput(spark, output_dir)
    logs = output.runs(), output.batch_timings()
    assert [row.shard for row in find_unfinished_shards(*logs).collect()] == [
        "data-19.tar"
    ]
    stopped_runs_df = summarize_runs(*logs).filter("status = 'stopped'")
    assert stopped_runs_df.select("n_samples", "rows_done").collect() == [(3, 2)]

    spec = make_spy_encoder(tmp_path / "second")
    embed_corpus(spark, shards, spec, output_dir, RunOptions(resume=True))
    assert read_encoded_texts(tmp_path / "second") == ["a", "b", "fatal"]
    assert output.records().count() == 22


def test_completed_multi_segment_shard_survives_worker_crash(spark, tmp_path):
    members = [(f"{n}", document("w")) for n in range(17_000)]
    output_dir = tmp_path / "out"
    archives = {
        "data-1.tar": members,
        "data-2.tar": [*members[:9000], ("m", document("fatal"))],
    }
    shards = write_tree(
        tmp_path / "in",
        {name: make_tar_bytes(entries) for name, entries in archives.items()},
    )

    class CrashingEncoder(HashingEncoder):
        def encode(self, texts):
            deadline = time.monotonic() + 60
            while "fatal" in texts:
                if os.listdir(output_dir) or time.monotonic() > deadline:
                    os._exit(1)
                time.sleep(0.05)
            return HashingEncoder.encode(self, texts)

    register_encoder("dying", lambda float16: CrashingEncoder())
    with pytest.raises(Exception, match="worker exited"):
        embed_corpus(spark, shards, EncoderSpec("dying"), output_dir)

    assert list_output_shards(output_dir) == ["data-1"]
    records = read_tar((output_dir / "data-1_embeddings.tar").read_bytes())
    assert [name for name, _ in records] == [f"{name}.pth" for name, _ in members]


def test_shard_failing_on_rerun_is_excluded_until_reprocessed(spark, shards, tmp_path):
    def inject_failure(text):
        if text == "five":
            raise RuntimeError("made-up failure")

    def embed_and_collect_documents(log_name, on_text=None, options=RunOptions()):
        spec = make_spy_encoder(tmp_path / log_name, on_text)
        output = embed_corpus(spark, shards, spec, options=options)
        return sorted(row.document for row in output.records().collect())

    assert embed_and_collect_documents("first") == ["", "five", "one"]
    assert embed_and_collect_documents("second", inject_failure) == ["", "one"]
    output = EmbeddingOutput(spark, tmp_path / "corpus_embeddings")
    assert "made-up failure" in dict(output.failed_shards().collect())["data-5.tar"]
    assert embed_and_collect_documents("third", options=RunOptions(resume=True)) == [
        "",
        "five",
        "one",
    ]
    assert read_encoded_texts(tmp_path / "third") == ["five"]
    assert output.quarantine.read().count() == 1


def test_rejects_different_encoder_for_existing_output(spark, shards, tmp_path):
    output_dir = tmp_path / "out"
    other_spec = EncoderSpec(HASH_768)
    resume_options = RunOptions(resume=True)
    dump = Dump.on_disk(spark, write_tree(tmp_path / "dump", {"AA/f": document("one")}))
    embed_dump(dump, SPEC, output_dir)
    with pytest.raises(ValueError, match="were embedded by hash-64"):
        embed_corpus(spark, shards / "data-1.tar", other_spec, output_dir)
    with pytest.raises(ValueError, match="were embedded by hash-64"):
        embed_corpus(spark, shards, other_spec, output_dir, resume_options)
    with pytest.raises(ValueError, match="were embedded by hash-64"):
        embed_dump(dump, other_spec, output_dir, resume_options)


def test_shuffles_only_oversized_shards(spark, shards, tmp_path, monkeypatch):
    plans, original_write = [], EmbeddingOutput.write

    def capture_plan_and_write(output, members_df, *args):
        plans.append(get_physical_plan(members_df))
        original_write(output, members_df, *args)

    monkeypatch.setattr(EmbeddingOutput, "write", capture_plan_and_write)
    embed_corpus(spark, shards, SPEC)
    assert "hashpartitioning" not in plans[0] and "rangepartitioning" not in plans[0]

    n = 20_000
    monkeypatch.setattr(shard_encoding, "MAX_MEMBERS_JOINED_IN_TASK", n - 1)
    write_tree(
        shards,
        {"data-6.tar": make_tar_bytes((f"{i}", document(f"w{i}")) for i in range(n))},
    )
    spec = EncoderSpec(HASH_64, batch_size=1000)
    output = embed_corpus(spark, shards / "data-6.tar", spec, tmp_path / "out")
    records = read_tar((tmp_path / "out" / "data-6_embeddings.tar").read_bytes())
    assert "rangepartitioning" in plans[1]
    assert [name for name, _ in records] == [f"{i}.pth" for i in range(n)]
    assert [row.n_rows for row in output.batch_timings().collect()] == [1000] * 20


def test_waves_are_bounded_by_bytes(spark, tmp_path):
    sizes_df = spark.createDataFrame(
        zip("abcde", [60, 60, 500, 1, 1]), "shard string, n_bytes bigint"
    )
    options = RunOptions(bytes_per_core=100 // spark.sparkContext.defaultParallelism)
    waves = []

    def record_wave(wave):
        waves.append("".join(wave.rows["shard"].to_pylist()))
        return wave.shards

    run_in_waves(sizes_df, tmp_path, sizes_df.shard, options, record_wave)
    assert waves == ["ab", "c", "de"]


def test_task_retry_does_not_duplicate_records_or_timings(spark, shards, tmp_path):
    fail = fail_once(tmp_path / "failed")
    output = embed_corpus(
        spark, shards, make_spy_encoder(tmp_path / "log", lambda text: fail())
    )
    assert (tmp_path / "failed").exists()
    assert sorted(row.document for row in output.records().collect()) == [
        "",
        "five",
        "one",
    ]
    assert output.batch_timings().groupBy().sum("n_rows").first()[0] == 3


def test_decoding_quarantines_bad_input_or_raises_in_strict_mode(
    spark, shards, tmp_path
):
    documents_df, quarantine_df = decode_shards(
        scan_tar_shards(spark, shards), tmp_path / "lenient"
    )
    assert documents_df.count() == 4
    assert sorted(row.reason for row in quarantine_df.collect()) == [
        "bad_url",
        "zero_bytes",
    ]
    with pytest.raises(Exception, match="bad member bad.txt in data-2.tar: bad_url"):
        decode_shards(
            scan_tar_shards(spark, shards / "data-2.tar"), tmp_path / "strict", True
        )
    assert not (tmp_path / "strict" / "documents").exists()


def test_unembeddable_articles_still_consume_sequence_numbers(spark, tmp_path):
    raw_lines = [
        '{"text":"a"}',
        "{",
        '{"url":"u","text":1}',
        "{}",
        '{"url":"u","text":"a"}',
    ]
    lines_df = spark.createDataFrame(
        [("AA", "f", line_no, line) for line_no, line in enumerate(raw_lines)],
        "subfolder string, file_name string, line_no bigint, raw_line string",
    )
    entries_df = spark.createDataFrame(
        [("AA", True), ("AB", True)], SCHEMAS["dump_entries"]
    )
    embed_dump(Dump.in_tables(entries_df, lines_df), SPEC, tmp_path / "out")
    output_paths = sorted((tmp_path / "out").iterdir())
    assert [len(read_tar(path.read_bytes())) for path in output_paths] == [1, 0]
    assert (
        read_embedding_shards(spark, tmp_path / "out").first().record_name
        == "AA_2.txt.pth"
    )
    assert_same_rows(
        open_line_quarantine(spark, tmp_path / "out")
        .read()
        .select("raw_line", "reason")
        .collect(),
        zip(raw_lines, ["bad_url", "malformed", "bad_text"]),
    )


def test_progress_averages_throughput_after_warmup_and_can_exceed_100_percent(spark):
    runs_df = spark.createDataFrame(
        [(1, "s", 205, 10, False, "cpu", NOON)], SCHEMAS["embed_runs"]
    )
    timings = [
        (1, n, 10, 5.0 if n < 3 else 1.0 if n % 2 else 0.5, NOON) for n in range(21)
    ]
    progress_df = build_progress_log(
        runs_df, spark.createDataFrame(timings, SCHEMAS["batch_timings"])
    )
    assert_same_rows(
        progress_df.collect(), [(1, 21, 15.0, 21000 / 205, -5 / 15 / 60, "min")]
    )
