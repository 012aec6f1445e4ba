"""Data-parallel training of a neural encoder on graded query-document pairs.

Each epoch shuffles the pairs into mini-batches and assigns the batches to steps. In each step,
tasks compute gradients for their batches and Spark sums them with a tree reduction. Tasks are
stateless between steps, so losing an executor only requires recomputing its part of one step.
Batch assignment is determined by the IDs, so the task count only affects floating-point rounding.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from shardloom.encoders import EncoderSpec
from shardloom.encoders.gradients import TrainableEncoder
from shardloom.encoders.onnx_graph import OnnxGraph
from shardloom.operators.ordering import number_rows
from shardloom.operators.reduce import sum_arrays
from shardloom.operators.skew import lookup
from shardloom.operators.token_batches import pack_by_token_budget
from shardloom.runtime.workspace import checkpoint, ship_package, estimate_task_count

_TEXTS_PER_CHUNK = 64
_TOKENS_PER_CHUNK = 512
_BATCHES_PER_TASK = 2048
# Standard Adam decay rates, and the RMS floor for tensors initialized near zero.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999
_MIN_TENSOR_RMS = 0.01


def with_token_ids(
    pairs: DataFrame, queries: DataFrame, docs: DataFrame, spec: EncoderSpec
) -> DataFrame:
    """Add ``query`` and ``doc`` token ID columns to each pair. Null texts are treated as empty."""
    ship_package(pairs.sparkSession)

    @arrow_udf("array<int>")
    def tokenize(texts: pa.Array) -> pa.Array:
        encoder = spec.load()
        texts = texts.fill_null("")
        ids = []
        for start in range(0, len(texts), _TEXTS_PER_CHUNK):
            ids += encoder.token_ids(texts.slice(start, _TEXTS_PER_CHUNK).to_pylist())
        return pa.array(ids, pa.list_(pa.int32()))

    query_tokens = queries.select("query_id", tokenize("query_text").alias("query"))
    labeled_docs = docs.join(pairs.select("doc_id").distinct(), "doc_id")
    doc_tokens = checkpoint(
        labeled_docs.select("doc_id", tokenize("text").alias("doc"))
    )
    return lookup(
        lookup(pairs, doc_tokens, ["doc_id"]), checkpoint(query_tokens), ["query_id"]
    )


def build_training_batches(
    examples: DataFrame, epoch: int, n_steps: int, batch_pairs: int
) -> DataFrame:
    """Return one row per batch, with its ``step`` and up to ``batch_pairs`` entries in ``pairs``.

    Each pair belongs to exactly one batch. Pairs are reshuffled every epoch but stay contiguous by
    query, so a query with many judgments fills many batches, distributed across steps and tasks.
    """
    keys = "query_id", "doc_id"
    hashed = examples.withColumns(
        {f"{key}_draw": xxhash64(key, lit(epoch)) for key in keys}
    )
    sort_cols = ["query_id_draw", "query_id", "doc_id_draw", "doc_id"]
    numbered, n_pairs = number_rows(hashed, sort_cols, "place")
    n_tasks = max(
        estimate_task_count(examples.sparkSession),
        n_pairs // (batch_pairs * _BATCHES_PER_TASK),
    )
    return (
        numbered.withColumn("batch", expr(f"place div {batch_pairs}"))
        .repartition(n_tasks, "batch")
        .groupBy("batch")
        .agg(
            sort_array(collect_list(struct(*keys, "grade", "query", "doc"))).alias(
                "pairs"
            )
        )
        .selectExpr("pairs", f"int(batch % {n_steps}) AS step")
    )


def mean_gradient(
    batches: DataFrame,
    model: bytes,
    first_token: bool,
    normalize: bool,
    temperature: float,
) -> tuple[np.ndarray, float | None]:
    """Compute the mean gradient and loss per pair over one step's materialized batches.

    Only valid pairs are counted: those whose batch has a lower-graded document for their query.
    The loss is None if there are no valid pairs.
    """

    def compute_partial_sums(rows: pa.RecordBatch) -> np.ndarray:
        encoder = TrainableEncoder(OnnxGraph(model), first_token, normalize)
        totals = [
            accumulate_batch_gradients(encoder, pairs.as_py(), temperature)
            for pairs in rows["pairs"]
        ]
        return np.concatenate([encoder.gradient, np.sum(totals, axis=0)])

    sums = sum_arrays(
        batches.select("pairs"),
        compute_partial_sums,
        (len(OnnxGraph(model).flat_weights()) + 2,),
    )
    loss, n_valid = sums[-2:]
    return sums[:-2] / max(n_valid, 1), float(loss / n_valid) if n_valid else None


def accumulate_batch_gradients(
    encoder: TrainableEncoder, pairs: list[dict], temperature: float
) -> tuple[float, int]:
    """Accumulate one batch's gradient in the encoder.

    Each pair's loss is the softmax cross-entropy of its document against in-batch negatives, the
    documents with a lower grade for its query. Documents not graded for that query in the batch
    are treated as irrelevant. Returns the total loss and the number of pairs that have a negative.
    """
    query_vectors, query_backward, query_idx = _encode_distinct(encoder, pairs, "query")
    doc_vectors, doc_backward, doc_idx = _encode_distinct(encoder, pairs, "doc")
    grades = np.zeros((len(query_vectors), len(doc_vectors)))
    grades[query_idx, doc_idx] = [pair["grade"] for pair in pairs]
    is_negative = grades[query_idx] < grades[query_idx, doc_idx][:, None]
    is_positive = np.arange(len(doc_vectors)) == doc_idx[:, None]

    similarities = query_vectors[query_idx] @ doc_vectors.T
    logits = np.where(is_negative | is_positive, similarities / temperature, -np.inf)
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    similarity_grad = np.zeros_like(grades)
    np.add.at(
        similarity_grad, query_idx, (np.exp(log_probs) - is_positive) / temperature
    )
    query_backward(similarity_grad @ doc_vectors)
    doc_backward(similarity_grad.T @ query_vectors)
    return -log_probs[is_positive].sum(), is_negative.any(axis=1).sum()


def _encode_distinct(encoder: TrainableEncoder, pairs: list[dict], side: str) -> tuple:
    """Encode a batch's distinct queries or documents, as selected by ``side``.

    Returns the vectors, a function that backpropagates their gradient, and each pair's row index.
    """
    ids = [pair[f"{side}_id"] for pair in pairs]
    _, unique_idx, inverse_idx = np.unique(ids, return_index=True, return_inverse=True)
    token_ids = [pairs[i][side] for i in unique_idx]
    chunks = list(
        pack_by_token_budget(np.array(list(map(len, token_ids))), _TOKENS_PER_CHUNK)
    )
    vectors, backward_fns = zip(
        *(encoder.encode_together([token_ids[i] for i in rows]) for rows in chunks)
    )

    def backward(gradient: np.ndarray) -> None:
        for rows, backward_fn in zip(chunks, backward_fns):
            if gradient[rows].any():
                backward_fn(gradient[rows])

    return (
        np.vstack(vectors).astype(float)[np.argsort(np.concatenate(chunks))],
        backward,
        inverse_idx,
    )


@dataclass(frozen=True)
class Adam:
    """Adam optimizer state: weights and first and second moment estimates (Kingma and Ba, 2015)."""

    weights: np.ndarray
    means: np.ndarray
    squares: np.ndarray

    @classmethod
    def start(cls, weights: np.ndarray) -> Adam:
        return cls(weights, np.zeros(len(weights)), np.zeros(len(weights)))

    def after(
        self, gradient: np.ndarray, learning_rates: np.ndarray, step: int
    ) -> Adam:
        """Return the optimizer state after one update. ``step`` is 1-based."""
        means = _MEAN_DECAY * self.means + (1 - _MEAN_DECAY) * gradient
        squares = _SQUARE_DECAY * self.squares + (1 - _SQUARE_DECAY) * np.square(
            gradient
        )
        denominator = np.sqrt(squares / (1 - _SQUARE_DECAY**step)) + 1e-8
        updates = learning_rates * means / (1 - _MEAN_DECAY**step) / denominator
        return Adam((self.weights - updates).astype(np.float32), means, squares)


def compute_tensor_rms(graph: OnnxGraph) -> np.ndarray:
    """Return the RMS of each weight's tensor, used to scale one learning rate to every layer."""
    tensors = graph.weights.values()
    rms_values = [
        max(np.sqrt(np.square(tensor).mean()), _MIN_TENSOR_RMS) for tensor in tensors
    ]
    return np.repeat(rms_values, [tensor.size for tensor in tensors])
