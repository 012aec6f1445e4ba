"""Resource usage metrics for Spark jobs run by tests."""

from __future__ import annotations

from pyspark.sql import SparkSession


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the session's cumulative shuffle write bytes across active executors."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    executors = context.statusStore().executorList(True)
    return sum(executors.apply(n).totalShuffleWrite() for n in range(executors.size()))
