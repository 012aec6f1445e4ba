"""Per-key and global array sums, and deterministic sampling, for model training and inference."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from shardloom.runtime.batches import Batches, map_batches

_FAN_IN = 16
_MAX_COLLECT_BYTES = 128 << 20
_MAX_AGGREGATES = 48


def sum_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    array_col: str,
    width: int,
    scalar_expr: str,
    weight: str = "1D",
) -> DataFrame:
    """Aggregate by key: weighted ``array_col`` into ``sums`` and ``scalar_expr`` into ``total``.

    Null arrays are treated as zeros. Spark's code generation handles a limited number of aggregates
    at once, so long arrays are summed in chunks, which are then concatenated.
    """
    chunk_size = min(width, _MAX_AGGREGATES)
    sum_exprs = ", ".join(
        f"coalesce(sum({weight} * get({array_col}, _at + {i})), 0)"
        for i in range(chunk_size)
    )
    aggregates = (
        expr(f"CAST(array({sum_exprs}) AS array<double>) AS sums"),
        expr(f"coalesce(sum({scalar_expr}), 0) AS total"),
    )
    if chunk_size == width:
        return df.withColumn("_at", lit(0)).groupBy(*key_cols).agg(*aggregates)
    concat_expr = "flatten(sort_array(collect_list(struct(_at, sums))).sums)"
    return (
        df.withColumn("_at", expr(f"explode(sequence(0, {width - 1}, {chunk_size}))"))
        .groupBy(*key_cols, "_at")
        .agg(*aggregates)
        .groupBy(*key_cols)
        .agg(
            expr(f"slice({concat_expr}, 1, {width}) AS sums"),
            expr("max(total) AS total"),
        )
    )


def sum_arrays(
    frame: DataFrame,
    summand: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the results of ``summand`` over all batches of a materialized DataFrame.

    Each task sums its own partition, and the partial sums are merged by tree aggregation, so each
    process receives only a few of them regardless of the number of partitions.
    """

    def sum_partition(batches: Batches) -> Batches:
        yield _serialize_array(
            _sum_elementwise(map(summand, filter(len, batches)), shape)
        )

    def merge_sums(batches: Batches) -> Batches:
        yield _serialize_array(_sum_elementwise(_deserialize_arrays(batches), shape))

    partial_sums = map_batches(frame, sum_partition, "packed binary")
    n_partitions = frame.rdd.getNumPartitions()
    while n_partitions > max(
        min(_FAN_IN, _MAX_COLLECT_BYTES // (8 * math.prod(shape) or 1)), 1
    ):
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        partial_sums = map_batches(
            partial_sums.repartition(n_partitions), merge_sums, "packed binary"
        )
    return _sum_elementwise(
        _deserialize_arrays(partial_sums.toArrow().to_batches()), shape
    )


def sample_by_hash(
    frame: DataFrame, key: str, sample_size: int, n_rows: int
) -> DataFrame:
    """Sample up to ``sample_size`` of ``n_rows`` rows by key hash, independent of partitioning."""
    fraction = 2 * sample_size / max(n_rows, 1)
    hash_expr = f"abs(xxhash64({key}) / power(2, 63))"
    return (
        frame.filter(f"{hash_expr} <= {fraction}")
        .orderBy(expr(hash_expr))
        .limit(sample_size)
    )


def _sum_elementwise(
    arrays: Iterable[np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    total = np.zeros(shape)
    for array in arrays:
        total += array.reshape(shape)
    return total


def _serialize_array(array: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"packed": [array.tobytes()]})


def _deserialize_arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(packed.as_buffer())
        for batch in batches
        for packed in batch["packed"]
    )
