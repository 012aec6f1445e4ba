"""Executor-side forward and backward passes for an ONNX text encoder.

Each operation returns its output and a backward function that maps the output gradient to input
gradients. Only standard transformer layers are supported; graphs with other ops are rejected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from shardloom.encoders.onnx_graph import OnnxGraph, OnnxNode
from shardloom.encoders.pretrained import build_padded_inputs

ForwardResult = tuple[np.ndarray, Callable]


class _SparseGradient(NamedTuple):
    """A gradient for a subset of the rows in an embedding table."""

    rows: np.ndarray
    values: np.ndarray


def _gather(table: np.ndarray, rows: np.ndarray, axis: int = 0) -> ForwardResult:
    if axis:
        raise ValueError("only whole rows can be gathered")
    return table[rows], lambda g: [_SparseGradient(rows, g)]


def _matmul(a: np.ndarray, b: np.ndarray) -> ForwardResult:
    def multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * right if left.shape[-1] == 1 else left @ right

    def backward_2d(g: np.ndarray) -> list[np.ndarray]:
        g = g.reshape(len(a_2d), -1)
        return [(g @ b.T).reshape(a.shape), a_2d.T @ g]

    if b.ndim == 2:
        a_2d = a.reshape(-1, len(b))
        return (a_2d @ b).reshape(*a.shape[:-1], -1), backward_2d
    return a @ b, lambda g: [
        multiply(g, b.swapaxes(-1, -2)),
        multiply(a.swapaxes(-1, -2), g),
    ]


def _softmax(x: np.ndarray, axis: int = -1) -> ForwardResult:
    y = np.exp(x - x.max(axis, keepdims=True))
    y /= y.sum(axis, keepdims=True)
    return y, lambda g: [y * (g - (g * y).sum(axis, keepdims=True))]


def _layer_norm(
    x: np.ndarray,
    scale: np.ndarray,
    shift: np.ndarray = 0,
    axis: int = -1,
    epsilon: float = 1e-5,
) -> ForwardResult:
    def mean(values: np.ndarray) -> np.ndarray:
        return np.add.reduce(values, axes, keepdims=True) / size

    def backward(g: np.ndarray) -> list[np.ndarray]:
        scaled_g = g * scale
        return [
            (scaled_g - mean(scaled_g) - x_hat * mean(scaled_g * x_hat)) / std,
            g * x_hat,
            g,
        ]

    axes = tuple(range(axis % x.ndim, x.ndim))
    size = math.prod(x.shape[axis:])
    centered = x - mean(x)
    std = np.sqrt(mean(np.square(centered)) + epsilon)
    x_hat = centered / std
    return x_hat * scale + shift, backward


_OPERATIONS: dict[str, Callable[..., ForwardResult]] = {
    "Add": lambda a, b: (a + b, lambda g: [g, g]),
    "Cast": lambda x, to: (x.astype({1: np.float32, 7: np.int64}[to]), lambda g: [g]),
    "CumSum": lambda x, axis: (
        x.cumsum(axis),
        lambda g: [np.flip(np.flip(g).cumsum(axis))],
    ),
    "Gather": _gather,
    "LayerNormalization": _layer_norm,
    "MatMul": _matmul,
    "Mul": lambda a, b: (a * b, lambda g: [g * b, g * a]),
    "Relu": lambda x: (np.maximum(x, 0), lambda g: [g * (x > 0)]),
    "Softmax": _softmax,
    "Sub": lambda a, b: (a - b, lambda g: [g, -g]),
    "Transpose": lambda x, perm: (
        x.transpose(perm),
        lambda g: [g.transpose(np.argsort(perm))],
    ),
    "Unsqueeze": lambda x, axes: (
        np.expand_dims(x, tuple(axes)),
        lambda g: [g.reshape(x.shape)],
    ),
}


def _count_rowwise_inputs(node: OnnxNode) -> int:
    """Count the leading inputs for which each output row depends only on the same input row."""
    if node.kind in ("Add", "Cast", "Mul", "Relu", "Sub"):
        return len(node.inputs)
    if (
        node.kind in ("LayerNormalization", "Softmax")
        and node.options.get("axis", -1) == -1
    ):
        return len(node.inputs)
    return int(node.kind == "MatMul")


def _count_first_row_inputs(graph: OnnxGraph, first_token: bool) -> list[int]:
    """For each node, count the leading inputs where only the first row affects the embedding."""
    needs_all_rows = set() if first_token else {graph.output}
    counts = []
    for node in reversed(graph.steps):
        counts.append(
            0 if node.output in needs_all_rows else _count_rowwise_inputs(node)
        )
        needs_all_rows.update(node.inputs[counts[-1] :])
    return counts[::-1]


def _first_row(values: np.ndarray) -> np.ndarray:
    return values[..., :1, :] if values.ndim > 2 else values


class TrainableEncoder:
    """Encodes small batches of texts and accumulates weight gradients in ``gradient``.

    With first-token (CLS) pooling, the last layer computes attention only for that token.
    """

    def __init__(self, graph: OnnxGraph, first_token: bool, normalize: bool) -> None:
        self._graph = graph
        self._first_token = first_token
        self._normalize = normalize
        # Copy the weights: arrays in the file buffer are unaligned, which slows down matmul.
        weights = graph.flat_weights()
        self._tensors = graph.tensors | graph.by_tensor(weights)
        self.gradient = np.zeros(len(weights))
        self._by_weight = graph.by_tensor(self.gradient)
        self._steps = list(
            zip(graph.steps, _count_first_row_inputs(graph, first_token))
        )

    @staticmethod
    def check(graph: OnnxGraph) -> None:
        if unsupported_ops := {node.kind for node in graph.steps} - _OPERATIONS.keys():
            raise ValueError(
                f"cannot train a graph that has {', '.join(sorted(unsupported_ops))}"
            )

    def encode(self, token_ids: Sequence[int]) -> ForwardResult:
        """Return a text's embedding and a backward function that accumulates into ``gradient``."""
        vectors, backward = self.encode_together([token_ids])
        return vectors[0], lambda g: backward(g[None])

    def encode_together(self, sequences: Sequence[Sequence[int]]) -> ForwardResult:
        """Encode a batch, one row per sequence. Use similar lengths to minimize padding."""
        inputs = build_padded_inputs(sequences)
        states, graph_backward = self._trace(inputs)
        token_states = states.reshape(len(sequences), -1, states.shape[-1])
        pool_weights = inputs["attention_mask"][
            :, : token_states.shape[1], None
        ].astype(token_states.dtype)
        if self._first_token:
            pool_weights[:, 1:] = 0
        pool_weights /= pool_weights.sum(axis=1, keepdims=True)
        pooled = (pool_weights * token_states).sum(axis=1)
        norms = (
            np.linalg.norm(pooled, axis=1, keepdims=True).clip(1e-12)
            if self._normalize
            else 1
        )
        vectors = pooled / norms

        def backward(g: np.ndarray) -> None:
            if self._normalize:
                g = (g - vectors * (g * vectors).sum(axis=1, keepdims=True)) / norms
            graph_backward(
                (pool_weights * g[:, None].astype(token_states.dtype)).reshape(
                    states.shape
                )
            )

        return vectors, backward

    def _trace(self, model_inputs: dict[str, np.ndarray]) -> ForwardResult:
        values = self._tensors | model_inputs
        requires_grad, tape = set(self._by_weight), []
        for node, n_sliced in self._steps:
            inputs = [values[name] for name in node.inputs]
            inputs[:n_sliced] = map(_first_row, inputs[:n_sliced])
            values[node.output], grad_fn = _OPERATIONS[node.kind](
                *inputs, **node.options
            )
            if not requires_grad.isdisjoint(node.inputs):
                requires_grad.add(node.output)
                tape.append((node, n_sliced, grad_fn))

        def backward(g: np.ndarray) -> None:
            grads = self._by_weight | {self._graph.output: g}
            for node, n_sliced, grad_fn in reversed(tape):
                input_grads = (
                    grad_fn(grads.pop(node.output)) if node.output in grads else []
                )
                for i, (name, input_grad) in enumerate(zip(node.inputs, input_grads)):
                    if name in requires_grad:
                        if name not in grads:
                            grads[name] = np.zeros(
                                values[name].shape, values[name].dtype
                            )
                        total = grads[name]
                        _accumulate_gradient(
                            _first_row(total) if i < n_sliced else total, input_grad
                        )

        return values[self._graph.output], backward


def _accumulate_gradient(total: np.ndarray, grad: np.ndarray | _SparseGradient) -> None:
    """Add ``grad`` to ``total`` in place, summing over the input's broadcast axes."""
    if isinstance(grad, _SparseGradient):
        # np.add.at is several times faster with flat indices than with row indices.
        row_size = total[0].size
        flat_indices = grad.rows.reshape(-1, 1) * row_size + np.arange(row_size)
        np.add.at(
            total.reshape(-1),
            flat_indices.ravel(),
            grad.values.astype(total.dtype).ravel(),
        )
        return
    if grad.size == total.size:
        total += grad.reshape(total.shape)
        return
    shape = (1,) * (grad.ndim - total.ndim) + total.shape
    broadcast_axes = tuple(
        axis for axis, size in enumerate(shape) if size != grad.shape[axis]
    )
    total += grad.sum(broadcast_axes).reshape(total.shape)
