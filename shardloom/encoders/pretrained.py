"""Pretrained sentence encoders. Models are loaded from existing files and never downloaded."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import TaskContext

from shardloom.runtime import storage

# Approximate limit on the number of texts whose token IDs ``count_tokens`` caches for ``encode``.
_TOKEN_COUNT_BATCH_SIZE = 1 << 14


def _get_task_gpu() -> int:
    """Return the ID of the GPU that Spark assigned to this task, or 0 if none was assigned."""
    task_context = TaskContext.get()
    gpus = task_context.resources().get("gpu") if task_context else None
    return int(gpus.addresses[0]) if gpus else 0


class SentenceTransformerEncoder:
    """A model from the local cache of the optional ``sentence-transformers`` package."""

    def __init__(self, model_name: str, float16: bool) -> None:
        import torch
        from sentence_transformers import SentenceTransformer

        self.device = "cuda" if torch.cuda.is_available() else "cpu"
        torch_device = f"cuda:{_get_task_gpu()}" if self.device == "cuda" else "cpu"
        self._model = SentenceTransformer(
            model_name, device=torch_device, local_files_only=True
        )
        self._model.to(torch.float16 if float16 else torch.float32)

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        return self._model.encode(list(texts), batch_size=len(texts))

    def count_tokens(self, texts: Sequence[str]) -> np.ndarray:
        return np.asarray(self._model.tokenize(list(texts))["attention_mask"]).sum(
            axis=1
        )


def find_onnx_graph(folder: str, float16: bool = False) -> str | None:
    """Find the ONNX file in a model directory, preferring half precision if ``float16`` is set."""
    names = ["model_fp16.onnx", "model.onnx"] if float16 else ["model.onnx"]
    candidates = (
        storage.join(folder, prefix + name)
        for name in names
        for prefix in ("", "onnx/")
    )
    return next((path for path in candidates if storage.stat(path)), None)


def build_padded_inputs(
    token_ids: Sequence[Sequence[int]], pad_id: int = 0
) -> dict[str, np.ndarray]:
    """Build transformer inputs for a batch, padded to the longest sequence."""
    lengths = np.array(list(map(len, token_ids)), np.int64)
    is_token = np.arange(lengths.max(initial=0)) < lengths[:, None]
    ids = np.full(is_token.shape, pad_id, np.int64)
    for row, tokens in zip(ids, token_ids):
        row[: len(tokens)] = tokens
    mask = is_token.astype(np.int64)
    return {
        "input_ids": ids,
        "attention_mask": mask,
        "token_type_ids": np.zeros_like(ids),
    }


class OnnxEncoder:
    """A sentence encoder exported to ONNX, using the standard model directory layout.

    The directory contains the graph and ``tokenizer.json``. The maximum sequence length, pooling
    mode and L2 normalization are read from the model's config files, if present.
    """

    def __init__(self, folder: str, float16: bool) -> None:
        import onnxruntime
        from tokenizers import Tokenizer

        def read_config(name: str) -> dict | list:
            location = storage.join(folder, name)
            return storage.read_json(location) if storage.stat(location) else {}

        config = read_config("config.json")
        pooling = read_config("1_Pooling/config.json")
        self.first_token = pooling.get(
            "pooling_mode_cls_token", config.get("pooling") == "cls"
        )
        self.normalize = any(
            "Normalize" in module["type"] for module in read_config("modules.json")
        )
        tokenizer_bytes = storage.read_bytes(storage.join(folder, "tokenizer.json"))
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        length_limits = (
            read_config("sentence_bert_config.json").get("max_seq_length"),
            (self._tokenizer.truncation or {}).get("max_length"),
            read_config("tokenizer_config.json").get("model_max_length"),
            config.get("max_seq_length"),
            config.get("max_position_embeddings"),
        )
        # These configs use a very large sentinel value to mean "no limit".
        if max_length := next(
            (limit for limit in length_limits if limit and limit < 1 << 31), None
        ):
            self._tokenizer.enable_truncation(max_length)
        pad_id = (self._tokenizer.padding or {}).get(
            "pad_id", config.get("pad_token_id")
        )
        self._tokenizer.no_padding()
        self._pad_id, self._counted = pad_id or 0, {}

        has_cuda = "CUDAExecutionProvider" in onnxruntime.get_available_providers()
        providers = (
            [("CUDAExecutionProvider", {"device_id": _get_task_gpu()})]
            if has_cuda
            else []
        )
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = (
            TaskContext.get().cpus() if TaskContext.get() else 1
        )
        self._session = onnxruntime.InferenceSession(
            storage.read_bytes(find_onnx_graph(folder, float16)),
            options,
            [*providers, "CPUExecutionProvider"],
        )
        self.device = (
            "cuda"
            if "CUDAExecutionProvider" in self._session.get_providers()
            else "cpu"
        )

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        ids_by_text = {
            text: self._counted.pop(text) for text in texts if text in self._counted
        }
        uncached_texts = [text for text in texts if text not in ids_by_text]
        ids_by_text.update(zip(uncached_texts, self.token_ids(uncached_texts)))
        inputs = build_padded_inputs(
            [ids_by_text[text] for text in texts], self._pad_id
        )
        feed = {arg.name: inputs[arg.name] for arg in self._session.get_inputs()}
        vectors = self._pool(self._session.run(None, feed)[0], inputs["attention_mask"])
        if self.normalize:
            return vectors / np.maximum(
                np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12
            )
        return vectors

    def count_tokens(self, texts: Sequence[str]) -> np.ndarray:
        if len(self._counted) > _TOKEN_COUNT_BATCH_SIZE:
            self._counted.clear()
        ids = [np.array(tokens, np.int32) for tokens in self.token_ids(texts)]
        self._counted.update(zip(texts, ids))
        return np.array(list(map(len, ids)))

    def token_ids(self, texts: Sequence[str]) -> list[list[int]]:
        """Return the token IDs that ``encode`` uses for each text, without padding."""
        return [
            encoding.ids for encoding in self._tokenizer.encode_batch_fast(list(texts))
        ]

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> np.ndarray:
        states = states.astype(np.float32, copy=False)
        if states.ndim == 2:
            return states
        if self.first_token:
            return states[:, 0]
        pool_weights = mask / np.maximum(mask.sum(axis=1, keepdims=True), 1)
        return (pool_weights[:, None].astype(np.float32) @ states)[:, 0]
