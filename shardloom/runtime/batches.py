"""Helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from shardloom.runtime.workspace import session_settings, ship_package

Batches = Iterator[pa.RecordBatch]

_BATCH_ROWS = 4096
_BATCH_BYTES = 8 << 20
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to 2 MiB for jobs on wide rows, unless the session already sets a limit.

    Spark's default is 64 MiB. A Python worker copies each batch several times and keeps the memory.
    """
    return session_settings(spark, _SMALL_BATCH_CONF, overrule=False)


def map_batches(
    frame: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``function`` with ``mapInArrow``."""
    ship_package(frame.sparkSession)
    return frame.mapInArrow(function, schema)


def map_groups(
    frame: DataFrame,
    key: Sequence[str],
    function: Callable[[pa.RecordBatch], Batches],
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Map each group like ``applyInArrow``, with far less per-group overhead and streaming output.

    The caller must bound the group size, and keys must be non-null. Spark sizes partitions by
    bytes; pass ``tasks`` to set their number when compute cost is disproportionate to data size.
    """

    def apply_to_groups(batches: Batches) -> Batches:
        for _, group_batches in group_batches_by_key(batches, key):
            yield from function(pa.concat_batches(list(group_batches)))

    shuffled_df = frame.repartition(tasks, *key) if tasks else frame.repartition(*key)
    sorted_df = shuffled_df.sortWithinPartitions(*key)
    return map_batches(
        sorted_df, lambda batches: coalesce_batches(apply_to_groups(batches)), schema
    )


def group_batches_by_key(
    batches: Batches, key: Sequence[str]
) -> Iterator[tuple[tuple, Batches]]:
    """Lazily yield ``(key values, batches)`` for each run of consecutive rows with the same key."""
    runs = (run for batch in batches if len(batch) for run in _split_by_key(batch, key))
    for key_values, group in groupby(runs, itemgetter(0)):
        yield key_values, map(itemgetter(1), group)


def _split_by_key(
    batch: pa.RecordBatch, key: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split a batch wherever the key changes and return ``(key values, slice)`` pairs."""
    key_changed = np.any(
        [pc.not_equal(batch[name][1:], batch[name][:-1]) for name in key], axis=0
    )
    starts = np.flatnonzero(np.r_[True, key_changed])
    keys = iter_rows([batch.select(key).take(starts)])
    return zip(keys, map(batch.slice, starts, np.diff(starts, append=len(batch))))


def coalesce_batches(
    batches: Batches, target_rows: int = _BATCH_ROWS, target_bytes: int = _BATCH_BYTES
) -> Batches:
    """Concatenate consecutive batches until they reach the target row count or byte size."""
    buffer, buffered_rows, buffered_bytes = [], 0, 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_rows = buffered_rows + len(batch)
        buffered_bytes = buffered_bytes + batch.nbytes
        if buffered_rows >= target_rows or buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows, buffered_bytes = [], 0, 0
    if buffer:
        yield pa.concat_batches(buffer)


def with_vector_columns(
    frame: DataFrame, function: Callable[[np.ndarray], tuple], **types: str
) -> DataFrame:
    """Add the columns that ``function`` computes from a matrix of the DataFrame's embeddings.

    ``types`` maps each new column's name to its type, in the order ``function`` returns them.
    """
    ship_package(frame.sparkSession)

    @arrow_udf(
        f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in types.items())}>"
    )
    def compute_columns(embeddings: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(function(to_matrix(embeddings)), list(types))

    return frame.withColumn("_new", compute_columns("embedding")).select(
        *frame.columns, "_new.*"
    )


def iter_rows(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[tuple]:
    """Yield rows as tuples, holding one batch in memory at a time."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batches(rows: Iterable[dict]) -> Batches:
    """Convert dict rows to Arrow batches. Rows must be small and contain no nulls."""
    rows = iter(rows)
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk)


def to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    width = int(lengths[0]) if len(lengths) else 0
    if (lengths != width).any():
        raise ValueError("vectors differ in length")
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(len(column), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one array per row."""
    n_rows, width = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
