"""Base class and shared utilities for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shardloom.runtime import storage
from shardloom.runtime.storage import Location
from shardloom.sources.tables import SCHEMAS

# By default Spark ignores a file that is a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_parquet_stream(
    spark: SparkSession,
    source_folder: Location,
    table: str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``source_folder``, using the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    reader = reader.options(recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(storage.qualify(source_folder))


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint in ``folder``.

    Restarting on the same folder resumes from the checkpoint without data loss or duplicates.
    """

    spark: SparkSession
    folder: Location

    def start(
        self,
        stream: DataFrame,
        until_caught_up: bool = False,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query. With ``until_caught_up``, it stops after processing the available data.

        Every micro-batch processes every state partition, and the partition count is fixed on the
        first start. ``partitions`` overrides the session's setting; one per core is typical.
        """
        writer = self._writer(stream).option(
            "checkpointLocation", self._place("_checkpoint")
        )
        session_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        self.spark.conf.set(_SHUFFLE_PARTITIONS_KEY, partitions or session_partitions)
        try:
            return (
                writer.trigger(availableNow=True) if until_caught_up else writer
            ).start()
        finally:
            self.spark.conf.set(_SHUFFLE_PARTITIONS_KEY, session_partitions)

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def _place(self, name: str) -> str:
        return storage.join(self.folder, name)
