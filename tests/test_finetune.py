from __future__ import annotations

import json

import numpy as np
import pytest

from shardloom.encoders import HASH_64, EncoderSpec, gradients
from shardloom.encoders.gradients import TrainableEncoder
from shardloom.encoders.onnx_graph import OnnxGraph
from shardloom.operators.models import finetuning
from shardloom.plans.finetune import TrainingSchedule, finetune_encoder
from shardloom.runtime.workspace import checkpoint
from tests.support import brute_force as brute
from tests.support.made_up import write_tree

EXAMPLE_SCHEMA = (
    "query_id bigint, doc_id bigint, grade int, query array<int>, doc array<int>"
)


@pytest.fixture
def model(sample_tables) -> bytes:
    return brute.read_model_files(sample_tables)["mini-64/model.onnx"]


@pytest.fixture
def base(sample_tables, tmp_path) -> EncoderSpec:
    model_dir = write_tree(tmp_path / "base", brute.read_model_files(sample_tables))
    return EncoderSpec("mini-64", model_dir=model_dir)


def make_example(query_id: int, doc_id: int, grade: int) -> dict:
    tokens = {"query": [2, 500 + query_id, 3], "doc": [2, 600 + doc_id, 700, 700, 3]}
    return {"query_id": query_id, "doc_id": doc_id, "grade": grade, **tokens}


def test_trainable_encoder_matches_runtime_embeddings(model, base):
    texts = ["", "two words", "Größe КНИГА 🌍", "long " * 2000]
    encoder = TrainableEncoder(OnnxGraph(model), first_token=True, normalize=False)
    vectors = [encoder.encode(ids)[0] for ids in base.load().token_ids(texts)]
    assert np.abs(vectors - base.load().encode(texts)).max() < 1e-4


def test_replacing_weights_preserves_rest_of_model_file(model):
    graph = OnnxGraph(model)
    doubled = OnnxGraph(graph.file_with(2 * graph.flat_weights()))
    assert np.array_equal(doubled.flat_weights(), 2 * graph.flat_weights())
    assert doubled.file_with(graph.flat_weights()) == model


@pytest.mark.parametrize(("first_token", "normalize"), [(True, False), (False, True)])
def test_gradients_match_finite_differences(model, first_token, normalize):
    graph = OnnxGraph(model)
    pairs = [
        make_example(1, 1, 2),
        make_example(1, 2, 1),
        make_example(1, 3, 0),
        make_example(2, 3, 1),
    ]

    def compute_loss_and_gradient(weights):
        encoder = TrainableEncoder(
            OnnxGraph(graph.file_with(weights)), first_token, normalize
        )
        return (
            finetuning.accumulate_batch_gradients(
                encoder, pairs, 0.1 if normalize else 8
            )[0],
            encoder.gradient,
        )

    weights = graph.flat_weights()
    for name, gradient in graph.by_tensor(
        compute_loss_and_gradient(weights)[1]
    ).items():
        delta = np.zeros(len(weights))
        grad_norm = np.linalg.norm(gradient)
        graph.by_tensor(delta)[name][...] = 2e-3 * gradient / grad_norm
        loss_diff = (
            compute_loss_and_gradient(weights + delta)[0]
            - compute_loss_and_gradient(weights - delta)[0]
        )
        assert loss_diff / 4e-3 == pytest.approx(grad_norm, rel=0.02, abs=1e-3), name


def test_skewed_query_is_split_across_batches_and_gradients_are_aggregated(
    spark, model
):
    pairs = [
        make_example(max(doc_id - 40, 1), doc_id, doc_id % 3) for doc_id in range(50)
    ]
    examples = spark.createDataFrame(pairs, EXAMPLE_SCHEMA)
    batches_df = checkpoint(
        finetuning.build_training_batches(examples, epoch=0, n_steps=3, batch_pairs=8)
    )
    batches = batches_df.toArrow()["pairs"].to_pylist()
    assert sorted(map(len, batches)) == [2] + [8] * 6
    assert sorted(sum(batches, []), key=lambda pair: pair["doc_id"]) == pairs

    gradient, loss = finetuning.mean_gradient(batches_df, model, True, False, 8)

    local_encoder = TrainableEncoder(OnnxGraph(model), True, False)
    total_loss, n_loss_terms = np.sum(
        [
            finetuning.accumulate_batch_gradients(local_encoder, batch, 8)
            for batch in batches
        ],
        0,
    )
    assert loss == pytest.approx(total_loss / n_loss_terms)
    assert np.allclose(gradient, local_encoder.gradient / n_loss_terms, atol=1e-6)


def test_resumed_run_matches_uninterrupted_run_regardless_of_held_out_grades(
    spark, base, tmp_path, monkeypatch
):
    texts = ["river stone", "cloud", None, "long " * 600]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    query_texts = {1: "stone", 2: "rain", 5: "river"}
    queries = spark.createDataFrame(
        list(query_texts.items()), "query_id bigint, query_text string"
    )
    grades = [
        (1, 0, 0),
        (1, 1, 2),
        (1, 1, None),
        (1, 3, 0),
        (2, 0, 2),
        (2, 1, 0),
        (2, 2, 1),
    ]

    def run(
        name,
        held_out_grade=0,
        schedule=TrainingSchedule(steps_per_epoch=2, batch_pairs=3),
    ):
        rows = [*grades, (5, 0, held_out_grade), (1, 99, 2), (99, 0, 2)]
        judgments = spark.createDataFrame(
            rows, "query_id bigint, doc_id bigint, grade int"
        )
        return finetune_encoder(
            judgments, queries, docs, base, tmp_path, name, 2, schedule
        )

    full_run = {
        (row.query_id, row.doc_id): row
        for row in run("whole", held_out_grade=2).collect()
    }
    calls = []
    original_mean_gradient = finetuning.mean_gradient

    def fail_on_fourth_step(*args):
        calls.append(args)
        if len(calls) == 4:
            raise RuntimeError("failure made up for the test")
        return original_mean_gradient(*args)

    monkeypatch.setattr(finetuning, "mean_gradient", fail_on_fourth_step)
    with pytest.raises(RuntimeError, match="made up"):
        run("resumed")
    assert not (tmp_path / "resumed").exists()
    with pytest.raises(ValueError, match="was started with"):
        run("resumed", schedule=TrainingSchedule())
    run("resumed")

    assert len(calls) == 5
    saved_graphs = (
        OnnxGraph((tmp_path / name / "model.onnx").read_bytes())
        for name in ("whole", "resumed")
    )
    assert np.allclose(*(graph.flat_weights() for graph in saved_graphs), atol=1e-6)
    losses = json.loads((tmp_path / "resumed_held_out.json").read_text())["losses"]
    assert sum(losses[2:]) < sum(losses[:2])
    query_vector, doc_vector = (
        EncoderSpec("whole", model_dir=tmp_path)
        .load()
        .encode([query_texts[1], texts[1]])
    )
    assert len(full_run) == 7 and full_run[1, 1].score == pytest.approx(
        query_vector @ doc_vector, abs=1e-3
    )
    assert (
        full_run[1, 1].score - full_run[1, 0].score
        > full_run[1, 1].base_score - full_run[1, 0].base_score
    )


def test_invalid_training_config_is_rejected_before_any_spark_job(
    base, model, tmp_path
):
    unsupported_model_dir = write_tree(
        tmp_path / "other", {"m/model.onnx": model.replace(b"Relu", b"Tanh")}
    )
    cases = {
        "must be an ONNX model": (EncoderSpec(HASH_64), tmp_path, "tuned"),
        "has Tanh": (
            EncoderSpec("m", model_dir=unsupported_model_dir),
            tmp_path,
            "tuned",
        ),
        "other than that of its base": (base, base.model_dir, base.model_name),
    }
    for expected_error, args in cases.items():
        with pytest.raises(ValueError, match=expected_error):
            finetune_encoder(None, None, None, *args)


@pytest.mark.parametrize(("first_token", "n_attending"), [(True, 1), (False, 200)])
def test_last_layer_computes_attention_only_for_pooled_tokens(
    model, monkeypatch, first_token, n_attending
):
    shapes = []
    softmax = gradients._OPERATIONS["Softmax"]

    def softmax_spy(scores):
        shapes.append(scores.shape)
        return softmax(scores)

    monkeypatch.setitem(gradients._OPERATIONS, "Softmax", softmax_spy)
    TrainableEncoder(OnnxGraph(model), first_token, normalize=False).encode(
        list(range(2, 202))
    )
    assert shapes == [(1, n_attending, 200)]
