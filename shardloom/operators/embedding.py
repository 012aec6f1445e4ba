"""Encode texts in batches on the executors. Only the text column is sent to Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shardloom.encoders import EncoderSpec
from shardloom.operators.token_batches import count_tokens, pack_by_token_budget
from shardloom.runtime.batches import from_matrix
from shardloom.runtime.workspace import ship_package

_FLOAT16_MAX = float(np.finfo(np.float16).max)


def to_half_precision(vectors: np.ndarray) -> np.ndarray:
    """Round to the nearest finite float16, stored as float32 since Spark has no float16 type."""
    return (
        np.clip(vectors, -_FLOAT16_MAX, _FLOAT16_MAX)
        .astype(np.float16)
        .astype(np.float32)
    )


def embed(docs: DataFrame, spec: EncoderSpec, text_col: str = "text") -> DataFrame:
    """Add an ``embedding`` column computed from ``text_col``. Null texts are treated as empty."""
    ship_package(docs.sparkSession)

    @arrow_udf("array<float>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encode(texts, spec)

    return docs.withColumn("embedding", encode(text_col))


def encode_batch(texts: Sequence[str], spec: EncoderSpec) -> np.ndarray:
    """Encode one batch at the precision configured in ``spec``. Runs inside a task."""
    vectors = spec.load().encode(texts)
    return to_half_precision(vectors) if spec.float16 else vectors.astype(np.float32)


def encode_in_batches(
    texts: Sequence[str], batches: Iterable[np.ndarray], spec: EncoderSpec
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts using batches of row indices. Return vectors and batch IDs in input order."""
    batches = list(batches)
    vectors = [encode_batch([texts[i] for i in indices], spec) for indices in batches]
    batch_ids = np.repeat(np.arange(len(batches)), list(map(len, batches)))
    input_order = np.argsort(np.concatenate(batches))
    return np.concatenate(vectors)[input_order], batch_ids[input_order]


def _encode(column: pa.Array, spec: EncoderSpec) -> pa.ListArray:
    texts = column.fill_null("").to_pylist()
    if spec.token_budget:
        batches = pack_by_token_budget(count_tokens(texts, spec), spec.token_budget)
    else:
        # Neural encoders pad each batch to its longest text, so sort by length to reduce padding.
        length_order = np.argsort(list(map(len, texts)), kind="stable")
        batches = np.split(
            length_order, range(spec.batch_size, len(texts), spec.batch_size)
        )
    return from_matrix(encode_in_batches(texts, batches, spec)[0])
