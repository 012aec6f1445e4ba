from __future__ import annotations

import json
import uuid
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shardloom.encoders import HASH_64, EncoderSpec, register_encoder
from shardloom.encoders.hashing import HashingEncoder
from shardloom.operators.embedding import embed
from shardloom.operators.monitoring import summarize_runs
from shardloom.operators.token_batches import pack_by_token_budget
from shardloom.plans.embed import embed_corpus, embed_table
from tests.support import brute_force as brute
from tests.support.made_up import document, make_tar_bytes, write_tree


@given(st.lists(st.integers(1, 40)), st.integers(1, 100))
def test_texts_are_packed_longest_first_and_exactly_once(lengths, budget):
    n_tokens = np.array(lengths, int)
    batches = list(pack_by_token_budget(n_tokens, budget))
    costs = [len(batch) * n_tokens[batch].max() for batch in batches]
    assert sorted(idx for batch in batches for idx in batch) == list(
        range(len(lengths))
    )
    assert costs == brute.longest_first_costs(lengths, budget)
    assert all(cost <= budget or len(batch) == 1 for cost, batch in zip(costs, batches))


def test_token_budget_must_be_positive():
    with pytest.raises(ValueError, match="token_budget"):
        EncoderSpec(HASH_64, token_budget=0)


@pytest.mark.parametrize("token_budget", [None, 600])
def test_neural_embeddings_are_independent_of_batching(
    spark, sample_tables, tmp_path, token_budget
):
    texts = [doc["text"] for doc in brute.read_rows(sample_tables, "corpus_docs")[:30]]
    texts += [None, "", "long " * 2000]
    model_dir = write_tree(tmp_path, brute.read_model_files(sample_tables))
    spec = EncoderSpec("mini-64", model_dir=model_dir, token_budget=token_budget)
    docs = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)

    vectors = [row.embedding for row in embed(docs, spec).collect()]

    n_tokens, expected = brute.encode_unbatched(sample_tables, texts)
    assert np.abs(vectors - expected).max() < 1e-4
    assert spec.load().count_tokens([text or "" for text in texts]).tolist() == n_tokens


def test_records_preserve_order_and_identify_executed_batches(spark, tmp_path):
    class SpyEncoder(HashingEncoder):
        def encode(self, texts):
            (tmp_path / f"{uuid.uuid4().hex}.batch").write_text(
                json.dumps(sorted(texts))
            )
            return HashingEncoder.encode(self, texts)

    register_encoder("batch-spy", lambda float16: SpyEncoder())
    texts = ["a", "b b b b b", "c c", "d d d d", "", "e"]
    members = [("folder", None), *(("m", document(text)) for text in texts)]
    shards_dir = write_tree(tmp_path / "in", {"data.tar": make_tar_bytes(members)})

    output = embed_corpus(
        spark, shards_dir, EncoderSpec("batch-spy", batch_size=2, token_budget=10)
    )

    records = output.records().collect()
    batches = defaultdict(list)
    assert [(r.document, r.embedding) for r in records] == [
        (t, brute.hash_embed_64(t)) for t in texts
    ]
    for record in records:
        batches[record.batch_no].append(record.document)
    executed_batches = sorted(
        json.loads(file.read_text()) for file in tmp_path.glob("*.batch")
    )
    assert (
        sorted(map(sorted, batches.values())) == executed_batches
        and len(executed_batches) == 2
    )
    assert output.report_padding().collect() == [("data.tar", 13, 2, 5, 17, 12)]
    summary = summarize_runs(output.runs(), output.batch_timings()).first()
    assert (summary.status, summary.n_reported, summary.rows_done) == ("complete", 4, 6)


def test_multi_segment_shard_batches_respect_token_budget(spark, tmp_path):
    docs = spark.range(20_000).selectExpr(
        "-id AS doc_id",
        "'s' AS shard",
        "id div 2 * 3 AS member_pos",
        "'m' AS member_name",
        "string(NULL) AS url",
        "repeat('w ', int(id % 9)) AS text",
    )
    records = embed_table(
        docs, EncoderSpec(HASH_64, token_budget=500), tmp_path / "out"
    ).records()

    pdf = records.select("record_pos", "doc_id", "batch_no", "n_tokens").toPandas()
    assert len(pdf) == 20_000 and (pdf.doc_id == -(pdf.record_pos ^ 1)).all()
    tokens_by_batch = pdf.groupby("batch_no").n_tokens
    assert (tokens_by_batch.size() * tokens_by_batch.max()).max() == 500
