"""Event log of an embedding job's runs (one per shard attempt) and their batches.

Each task appends JSON lines to its own files, so the log can be read while the job is running and
survives if the job is killed. Task retries may write duplicate events, which are merged on read.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    inline,
    struct,
    timestamp_micros,
)

from shardloom.operators.skew import lookup
from shardloom.runtime import storage

RUNS, BATCHES = "runs", "batches"

# Timestamps are microseconds since the Unix epoch.
_EVENT_SCHEMAS = {
    RUNS: "run_id bigint, shard string, n_samples bigint, batch_size int, half_precision boolean, "
    "device string, started_at bigint, n_documents bigint, n_bad bigint, encoder string, "
    "failure string, published boolean",
    BATCHES: "run_id bigint, batch_idx bigint, segment bigint, is_last boolean, n_rows bigint, "
    "seconds double, finished_at bigint",
}
# Files in remote storage are only visible once closed, so rotate them after this many seconds.
_REMOTE_FILE_SECONDS = 10


class EventWriter:
    """Appends events to new files in a directory, with a single write and flush per event."""

    def __init__(self, folder: str) -> None:
        self._folder = folder
        self._file = None
        self._opened = 0.0

    def write(self, **event: object) -> None:
        if self._file is None:
            self._file = storage.open_write(
                storage.join(self._folder, f"{uuid.uuid4().hex}.json")
            )
            self._opened = time.monotonic()
        self._file.write(json.dumps(event).encode() + b"\n")
        self._file.flush()
        rotation_due = time.monotonic() - self._opened > _REMOTE_FILE_SECONDS
        if rotation_due and storage.mounted_path(self._folder) is None:
            self.close()

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
            self._file = None


@dataclass(frozen=True)
class RunLog:
    """An event log at the URI ``folder``, exposed as the input tables for ``monitoring``."""

    folder: str

    def create(self) -> None:
        for event_type in _EVENT_SCHEMAS:
            storage.create_directory(storage.join(self.folder, event_type))

    def writer(self, event_type: str) -> EventWriter:
        return EventWriter(storage.join(self.folder, event_type))

    def runs(self, spark: SparkSession) -> DataFrame:
        """Return one row per run. A run has ended if it is ``published`` or has a ``failure``."""
        events = self._events(spark, RUNS)
        return (
            events.groupBy("run_id")
            .agg(*(F.min(name).alias(name) for name in events.columns[1:]))
            .withColumn("started_at", timestamp_micros("started_at"))
            .fillna({"published": False})
            .withColumn("failure", expr("if(published, NULL, failure)"))
        )

    def batch_timings(self, spark: SparkSession) -> DataFrame:
        """Return one timing row per batch.

        A run's last batch marks the run complete, so it is excluded until the output is published.
        """
        events = self._events(spark, BATCHES).filter("finished_at IS NOT NULL")
        published_runs = (
            self._events(spark, RUNS).filter("published").select("run_id", "published")
        )
        return (
            lookup(events, published_runs.distinct(), ["run_id"], "left")
            .filter("published OR NOT is_last")
            .repartition("run_id", "batch_idx")
            .groupBy("run_id", "batch_idx", "segment")
            .agg(F.max(struct("finished_at", "n_rows", "seconds")).alias("latest"))
            .groupBy("run_id", "batch_idx")
            .agg(
                F.sum("latest.n_rows").alias("n_rows"),
                F.sum("latest.seconds").alias("seconds"),
                timestamp_micros(F.max("latest.finished_at")).alias("finished_at"),
            )
        )

    def _events(self, spark: SparkSession, event_type: str) -> DataFrame:
        """Read the events logged so far, skipping partially written lines."""
        folder = storage.join(self.folder, event_type)
        if storage.stat(folder) is None:
            return spark.createDataFrame([], _EVENT_SCHEMAS[event_type])
        lines = spark.read.text(folder).filter(col("value").endswith("}"))
        events = lines.select(
            inline(array(from_json("value", _EVENT_SCHEMAS[event_type])))
        )
        return events.filter("run_id IS NOT NULL")
