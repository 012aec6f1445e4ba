"""Live metrics for embedding runs, computed from a stream of batch reports.

Reports can be duplicated and arrive arbitrarily late, so these jobs set no watermark. They keep
every report key in state for deduplication, and upsert a row whenever a report changes it.
"""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit, window
from pyspark.sql.streaming import DataStreamWriter

from shardloom.operators.monitoring import (
    HAS_WORK,
    REPORT_KEY,
    batch_rate,
    progress_columns,
)
from shardloom.runtime.workspace import cached
from shardloom.sources.versioned_table import VersionedTable, last_write_wins
from shardloom.streaming.job import StreamJob

_PROGRESS_SCHEMA = (
    "run_id bigint, n_reported bigint, batch_no bigint, examples_per_sec double, "
    "progress_pct double, seconds_left double"
)
_WINDOW_SCHEMA = (
    "window_start timestamp, n_batches bigint, n_runs bigint, n_documents bigint, "
    "documents_per_sec double"
)


class AggregateUpsertJob(StreamJob):
    """Upserts the updated rows of a streaming aggregation on each micro-batch."""

    def read(self) -> DataFrame:
        return self._table().read()

    @abstractmethod
    def _table(self) -> VersionedTable: ...

    @abstractmethod
    def _aggregate(self, reports: DataFrame) -> DataFrame: ...

    def _finish(self, updates: DataFrame) -> DataFrame:
        return updates

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        def upsert_batch(updates: DataFrame, batch_id: int) -> None:
            with cached(updates):
                # Force evaluation so the state store advances even for an already committed batch.
                updates.write.format("noop").mode("append").save()
                self._table().commit(self._finish(updates), batch_id)

        return (
            self._aggregate(stream)
            .writeStream.outputMode("update")
            .foreachBatch(upsert_batch)
        )


@dataclass(frozen=True)
class RunProgress(AggregateUpsertJob):
    """Tracks progress, throughput and time remaining for each run in ``runs`` that has reported."""

    runs: DataFrame

    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.spark,
            self._place("status"),
            _PROGRESS_SCHEMA,
            last_write_wins("run_id"),
        )

    def _aggregate(self, reports: DataFrame) -> DataFrame:
        # Keep rates in batches/sec until _finish, so only updated runs are joined, not all reports.
        deduplicated = reports.dropDuplicates(REPORT_KEY).withColumn(
            "batch_size", lit(1)
        )
        return deduplicated.groupBy("run_id").agg(
            expr("count(*) AS n_reported"),
            expr("max(batch_idx) + 1 AS batch_no"),
            avg(batch_rate()).alias("batches_per_sec"),
        )

    def _finish(self, updates: DataFrame) -> DataFrame:
        return (
            updates.join(self.runs.filter(HAS_WORK), "run_id")
            .withColumn("examples_per_sec", expr("batches_per_sec * batch_size"))
            .withColumns(progress_columns())
        )


@dataclass(frozen=True)
class ThroughputWindows(AggregateUpsertJob):
    """Counts batches, runs and documents across the cluster in tumbling event-time windows."""

    window_seconds: int = 600

    def _table(self) -> VersionedTable:
        merge = last_write_wins("window_start")
        return VersionedTable(self.spark, self._place("windows"), _WINDOW_SCHEMA, merge)

    def _aggregate(self, reports: DataFrame) -> DataFrame:
        # Streaming does not support distinct aggregates. To count runs exactly, emit an extra row
        # with a null batch_idx for each report; deduplication keeps one per window and run.
        window_start = window("finished_at", f"{self.window_seconds} seconds").start
        return (
            reports.filter("finished_at IS NOT NULL")
            .withColumn("window_start", window_start)
            .withColumn("batch_idx", expr("explode(array(batch_idx, NULL))"))
            .dropDuplicates(["window_start", *REPORT_KEY])
            .groupBy("window_start")
            .agg(
                expr("count(batch_idx) AS n_batches"),
                expr("count_if(batch_idx IS NULL) AS n_runs"),
                expr(
                    "sum(if(batch_idx IS NULL, 0, coalesce(n_rows, 0))) AS n_documents"
                ),
            )
            .withColumn("documents_per_sec", col("n_documents") / self.window_seconds)
        )
