from __future__ import annotations

from datetime import timedelta

from shardloom.sources.tables import SCHEMAS
from shardloom.streaming.job import read_parquet_stream
from shardloom.streaming.stalls import StalledRunDetector
from tests.support.compare import to_tuples
from tests.support.made_up import NOON, write_rows


def timestamp_at(minutes, microseconds=0):
    return NOON + timedelta(minutes=minutes, microseconds=microseconds)


def test_alerts_track_event_time_and_late_reports_across_restarts(spark, tmp_path):
    # Each run has three batches, except the last, which has no rows.
    rows = [
        (n, f"s{n}", 30 if n < 5 else 0, 10, False, None, NOON) for n in range(1, 6)
    ]
    runs = spark.createDataFrame(rows, SCHEMAS["embed_runs"])
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_detector(*reports):
        """Restart the job with new reports; return the alerts and the number of runs in state."""
        timings = [
            (run_id, batch_idx, 10, 1.0, event_time)
            for run_id, batch_idx, event_time in reports
        ]
        write_rows(
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            "batch_timings",
            timings,
        )
        job = StalledRunDetector(spark, tmp_path / "job", runs)
        query = job.start(
            read_parquet_stream(spark, input_dir, "batch_timings"), True, partitions=2
        )
        query.awaitTermination()
        (state_metrics,) = query.lastProgress.stateOperators
        return sorted(to_tuples(job.read().toArrow())), state_metrics.numRowsTotal

    assert run_detector(
        (1, 0, timestamp_at(1)),
        (2, 0, timestamp_at(0)),
        (3, 2, None),
        (99, 0, timestamp_at(30)),
    ) == ([], 3)
    # A report from an unknown run advances event time by one microsecond, firing two timers.
    assert run_detector((99, 1, timestamp_at(30, 1))) == (
        [(2, "s2", NOON, 1), (4, "s4", NOON, 0)],
        3,
    )
    # Late reports clear an alert but do not reopen a completed run.
    assert run_detector(
        (2, 1, timestamp_at(5)), (3, 0, timestamp_at(-99)), (4, 0, None)
    ) == ([(4, "s4", NOON, 1)], 3)
    expected = [(1, "s1", timestamp_at(1), 1), (2, "s2", timestamp_at(5), 2)]
    assert run_detector(
        (4, 2, timestamp_at(2)), (2, 1, timestamp_at(5)), (99, 2, timestamp_at(99))
    ) == (expected, 2)
