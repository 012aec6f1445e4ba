"""Token-budget batching and metrics on the padding it saves.

A neural encoder pads every text in a batch to the longest one. A batch therefore costs its document
count times its maximum token count, so texts of similar length should be batched together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shardloom.encoders.spec import DEFAULT_BATCH_SIZE, EncoderSpec


def count_tokens(texts: Sequence[str], spec: EncoderSpec) -> np.ndarray:
    """Return the number of tokens the encoder reads from each text. Runs inside a task."""
    starts = range(0, len(texts), DEFAULT_BATCH_SIZE)
    return np.hstack(
        [spec.load().count_tokens(texts[n : n + DEFAULT_BATCH_SIZE]) for n in starts]
    )


def pack_by_token_budget(n_tokens: np.ndarray, budget: int) -> Iterator[np.ndarray]:
    """Yield the row indices of each batch, packing the longest texts first up to the budget.

    Texts are never truncated to fit. A text that exceeds the budget gets its own batch.
    """
    sorted_indices = np.argsort(-n_tokens, kind="stable")
    start = 0
    while start < len(n_tokens):
        batch_size = max(budget // max(n_tokens[sorted_indices[start]], 1), 1)
        yield sorted_indices[start : start + batch_size]
        start += batch_size


def compute_padding_by_shard(
    records: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Compute token, batch and padding counts per shard from a token-budget job's records.

    plain_padding is the baseline: padding for batches of ``batch_size`` documents in input order.
    """
    batch_assignments = f"""array(struct(true AS packed, batch_no),
                        struct(false AS packed, record_pos div {batch_size} AS batch_no))"""
    return (
        records.filter("batch_no IS NOT NULL")
        .selectExpr("shard", "n_tokens", f"inline({batch_assignments})")
        .groupBy("shard", "packed", "batch_no")
        .agg(expr("sum(n_tokens) AS used"), expr("count(*) * max(n_tokens) AS cost"))
        .groupBy("shard")
        .agg(
            expr("sum(used) FILTER (WHERE packed) AS n_tokens"),
            expr("count_if(packed) AS n_batches"),
            expr("sum(cost - used) FILTER (WHERE packed) AS padding"),
            expr("sum(cost - used) FILTER (WHERE NOT packed) AS plain_padding"),
        )
        .withColumn("padding_saved", expr("plain_padding - padding"))
    )
