"""Helpers for wrapping Python functions as Arrow UDFs with a bounded batch size."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shardloom.runtime.workspace import ship_package

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Processing a text uses tens of times its size in memory, and Python workers cannot spill to disk.
_BATCH_BYTES = 3 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def make_batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` once per batch."""
    ship_package(spark)
    limit_arrow_batch_size(spark)

    @arrow_udf(return_type)
    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    return apply


def make_elementwise_udf(
    spark: SparkSession, func: Callable[[Any], Any], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` once per value."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_elementwise(values: pa.Array) -> pa.Array:
        return pa.array([func(value) for value in values.to_pylist()], arrow_type)

    return make_batch_udf(spark, apply_elementwise, return_type)
