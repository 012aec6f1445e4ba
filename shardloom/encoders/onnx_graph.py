"""Parse the nodes and weights of an ONNX file, and serialize it with updated weights.

ONNX Runtime can run a graph but cannot expose or modify its weights. They are stored as raw
arrays, so they can be overwritten in place without changing any other bytes in the file.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from typing import NamedTuple

import numpy as np

# ONNX protobuf field numbers and tensor element types.
_MODEL_GRAPH = 7
_GRAPH_NODE = 1
_GRAPH_TENSOR = 5
_GRAPH_OUTPUT = 12
_NODE_INPUT = 1
_NODE_OUTPUT = 2
_NODE_KIND = 4
_NODE_ATTRIBUTE = 5
_NAME, _FLOAT, _INT, _INTS = 1, 2, 3, 8
_TENSOR_SHAPE = 1
_TENSOR_TYPE = 2
_TENSOR_NAME = 8
_TENSOR_BYTES = 9
_ELEMENT_TYPES = {1: "<f4", 6: "<i4", 7: "<i8"}


class OnnxNode(NamedTuple):
    kind: str
    inputs: list[str]
    output: str
    options: dict


class OnnxGraph:
    """A parsed ONNX graph. Non-scalar float tensors are weights; all others are constants."""

    def __init__(self, content: bytes) -> None:
        self._content = bytearray(content)
        graph = _fields(_fields(memoryview(self._content))[_MODEL_GRAPH][0])
        self.steps = [_parse_node(_fields(node)) for node in graph[_GRAPH_NODE]]
        self.tensors = dict(
            _parse_tensor(_fields(tensor)) for tensor in graph[_GRAPH_TENSOR]
        )
        self.weights = {
            n: t for n, t in self.tensors.items() if t.ndim and t.dtype.kind == "f"
        }
        self.output = _decode_utf8(_fields(graph[_GRAPH_OUTPUT][0])[_NAME][0])

    def flat_weights(self) -> np.ndarray:
        return np.concatenate([tensor.ravel() for tensor in self.weights.values()])

    def by_tensor(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat array into views with the names and shapes of the weight tensors."""
        parts = np.split(
            flat, np.cumsum([tensor.size for tensor in self.weights.values()])[:-1]
        )
        return {
            n: part.reshape(t.shape)
            for (n, t), part in zip(self.weights.items(), parts)
        }

    def file_with(self, flat_weights: np.ndarray) -> bytes:
        """Return the serialized model with its weights replaced by ``flat_weights``."""
        updated_graph = OnnxGraph(self._content)
        for name, values in updated_graph.by_tensor(flat_weights).items():
            updated_graph.weights[name][...] = values
        return bytes(updated_graph._content)


def _parse_node(node: dict) -> OnnxNode:
    options = {}
    for attribute in map(_fields, node[_NODE_ATTRIBUTE]):
        scalars = attribute[_INT] or [
            struct.unpack("<f", raw)[0] for raw in attribute[_FLOAT]
        ]
        options[_decode_utf8(attribute[_NAME][0])] = (
            scalars[0] if scalars else attribute[_INTS]
        )
    inputs = [_decode_utf8(name) for name in node[_NODE_INPUT]]
    return OnnxNode(
        _decode_utf8(node[_NODE_KIND][0]),
        inputs,
        _decode_utf8(node[_NODE_OUTPUT][0]),
        options,
    )


def _parse_tensor(tensor: dict) -> tuple[str, np.ndarray]:
    name = _decode_utf8(tensor[_TENSOR_NAME][0])
    dtype = _ELEMENT_TYPES.get(tensor[_TENSOR_TYPE][0])
    if not dtype or not tensor[_TENSOR_BYTES]:
        raise ValueError(
            f"tensor {name} is not held in the file as 32-bit floats or as integers"
        )
    return name, np.frombuffer(tensor[_TENSOR_BYTES][0], dtype).reshape(
        tensor[_TENSOR_SHAPE]
    )


def _decode_utf8(raw: memoryview) -> str:
    return str(raw, "utf-8")


def _fields(message: memoryview) -> dict[int, list]:
    """Parse a protobuf message into lists of integers or byte views, keyed by field number."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            fixed_size = {1: 8, 5: 4}.get(wire_type)
            size, offset = (
                (fixed_size, offset) if fixed_size else _read_varint(message, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: memoryview, start: int) -> tuple[int, int]:
    """Decode a signed 64-bit varint and return its value and end offset."""
    end = (
        next(offset for offset in range(start, len(message)) if message[offset] < 128)
        + 1
    )
    value = sum((byte & 127) << 7 * i for i, byte in enumerate(message[start:end]))
    return value - (value >> 63 << 64), end
