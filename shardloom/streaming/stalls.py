"""Alerts for embedding runs that have stopped reporting.

Each unfinished run has a small state with an event-time timeout. The watermark is the latest
finished_at across all reports, so reports from other runs trigger a stalled run's timeout. State is
created when a run is registered and removed when it completes. A report with no matching state
therefore belongs to a completed or unknown run, and is ignored however late it arrives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shardloom.operators.monitoring import TIME_LIMIT_SECONDS
from shardloom.runtime import storage
from shardloom.runtime.batches import Batches, map_batches
from shardloom.sources.tables import SCHEMAS, get_column_names
from shardloom.sources.versioned_table import VersionedTable, last_write_wins
from shardloom.streaming.job import read_parquet_stream
from shardloom.streaming.monitoring import AggregateUpsertJob

_ALERT_SCHEMA = (
    "run_id bigint, shard string, last_seen timestamp, batch_no bigint, deleted boolean"
)
# Timestamps in events, state and change records are microseconds since the Unix epoch.
_REPORT_SCHEMA = "run_id bigint, first_idx bigint, last_idx bigint, last_seen bigint"
_STATE_SCHEMA = (
    "shard string, n_samples bigint, batch_size bigint, last_seen bigint, last_idx bigint, "
    "is_stalled boolean"
)
_CHANGE_SCHEMA = (
    "run_id bigint, shard string, last_seen bigint, batch_no bigint, deleted boolean"
)
_MIN_TIMESTAMP = -(1 << 62)
_MAX_TICK = (1 << 63) // 1000


@dataclass(frozen=True)
class StalledRunDetector(AggregateUpsertJob):
    """Maintains one active alert per unfinished run in ``runs`` that exceeds the idle timeout.

    An alert has the run_id, shard, last_seen and batch_no of its run. Later reports update or clear
    it. New runs are registered each time the job starts; reports processed before then are lost.
    """

    runs: DataFrame
    silence_seconds: int = TIME_LIMIT_SECONDS

    def read(self) -> DataFrame:
        return super().read().drop("deleted")

    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self._place("alerts"), _ALERT_SCHEMA, last_write_wins("run_id")
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        folder = self._place("announced")
        storage.create_directory(folder)
        registered_runs = self.spark.read.schema(SCHEMAS["embed_runs"]).parquet(folder)
        new_runs = self.runs.where("n_samples != 0").join(
            registered_runs, "run_id", "left_anti"
        )
        if not new_runs.isEmpty():
            new_runs.select(get_column_names("embed_runs")).write.mode(
                "append"
            ).parquet(folder)
        return super()._writer(stream)

    def _aggregate(self, reports: DataFrame) -> DataFrame:
        registrations = read_parquet_stream(
            self.spark, self._place("announced"), "embed_runs"
        ).select(
            "run_id",
            "shard",
            "n_samples",
            "batch_size",
            unix_micros("started_at").alias("since"),
        )
        events = _summarize_with_watermark(reports).unionByName(
            registrations, allowMissingColumns=True
        )
        # Fill nulls so that pandas does not cast integer columns to float.
        return (
            events.fillna(0)
            .groupBy("run_id")
            .applyInPandasWithState(
                partial(_update_run_state, silence=self.silence_seconds * 10**6),
                _CHANGE_SCHEMA,
                _STATE_SCHEMA,
                "update",
                GroupStateTimeout.EventTimeTimeout,
            )
        )

    def _finish(self, updates: DataFrame) -> DataFrame:
        return updates.withColumn("last_seen", timestamp_micros("last_seen"))


def _summarize_with_watermark(reports: DataFrame) -> DataFrame:
    """Summarize reports and advance the watermark without dropping late data.

    Each summary emits an extra ``tick`` row that only advances the watermark. The summary itself
    has a null event time, so it is never considered late. Watermarks have millisecond precision,
    so ``tick`` reinterprets microseconds as milliseconds to avoid losing precision.
    """
    seen_expr = f"coalesce(unix_micros(finished_at), {_MIN_TIMESTAMP}L) AS seen"
    summaries = map_batches(
        reports.selectExpr("run_id", "batch_idx", seen_expr),
        _summarize_reports,
        _REPORT_SCHEMA,
    )
    event_time_expr = f"timestamp_millis(least(greatest(last_seen, 0), {_MAX_TICK}L))"
    with_event_time = summaries.withColumn(
        "tick", expr(f"explode(array({event_time_expr}, NULL))")
    )
    return with_event_time.withWatermark("tick", "0 seconds").where("tick IS NULL")


def _summarize_reports(batches: Batches) -> Batches:
    """Pre-aggregate each Arrow batch by run to avoid skew from runs with many reports."""
    aggregations = [("batch_idx", "min"), ("batch_idx", "max"), ("seen", "max")]
    aliases = {
        "batch_idx_min": "first_idx",
        "batch_idx_max": "last_idx",
        "seen_max": "last_seen",
    }
    for batch in batches:
        summaries = (
            pa.table(batch)
            .group_by("run_id", use_threads=False)
            .aggregate(aggregations)
        )
        yield from summaries.rename_columns(aliases).to_batches()


class _RunState(NamedTuple):
    shard: str
    n_samples: int
    batch_size: int
    last_seen: int
    last_idx: int | None = None
    is_stalled: bool = False

    def ends_with(self, batch_idx: int) -> bool:
        return (batch_idx + 1) * self.batch_size >= self.n_samples

    def as_change(self, run_id: int) -> pd.DataFrame:
        batch_no = 0 if self.last_idx is None else self.last_idx + 1
        alert = dict(
            run_id=run_id, shard=self.shard, last_seen=self.last_seen, batch_no=batch_no
        )
        return pd.DataFrame([alert | {"deleted": not self.is_stalled}])


def _update_run_state(
    key: tuple, events: Iterator[pd.DataFrame], state: GroupState, silence: int
) -> Iterator[pd.DataFrame]:
    """Update a run's state and emit any alert change. On timeout, there are no events."""
    previous_run = run = _RunState(*state.get) if state.exists else None
    idx_bounds, last_seen = [], _MIN_TIMESTAMP
    for events_pdf in events:
        for event in events_pdf.to_dict("records"):
            if isinstance(event["shard"], str):
                run = run or _RunState(
                    *map(event.get, ("shard", "n_samples", "batch_size", "since"))
                )
            else:
                idx_bounds = [
                    min([*idx_bounds, event["first_idx"]]),
                    max([*idx_bounds, event["last_idx"]]),
                ]
                last_seen = max(last_seen, event["last_seen"])
    if run is None:
        return

    is_complete = any(map(run.ends_with, idx_bounds))
    last_seen = max(last_seen, run.last_seen)
    run = run._replace(
        last_seen=last_seen,
        last_idx=max({*idx_bounds, run.last_idx} - {None}, default=None),
        is_stalled=not is_complete
        and state.getCurrentWatermarkMs() > max(last_seen + silence, 1),
    )
    if is_complete:
        state.remove()
    else:
        state.update(tuple(run))
        if not run.is_stalled:
            state.setTimeoutTimestamp(max(last_seen + silence, 1))
    if run != previous_run and (
        run.is_stalled or (previous_run and previous_run.is_stalled)
    ):
        yield run.as_change(*key)
