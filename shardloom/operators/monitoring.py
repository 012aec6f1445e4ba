"""Progress, throughput and status metrics for embedding runs.

The embedding job logs one row in ``runs`` per shard attempt and one in ``reports`` per completed
batch. Reports may be duplicated, missing or invalid. A batch's rate is the run's nominal batch size
divided by the batch duration. A run's throughput is the unweighted mean of those rates after
warm-up, which differs from total documents divided by total time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from shardloom.operators.ordering import BLOCK_ROWS, with_running_totals
from shardloom.operators.skew import lookup

# Batches excluded from throughput, batches between progress rows, and the time limit per run.
WARM_UP_BATCHES = 3
PROGRESS_INTERVAL_BATCHES = 20
TIME_LIMIT_SECONDS = 1800

REPORT_KEY = ["run_id", "batch_idx"]
HAS_WORK = "batch_size > 0 AND n_samples > 0"

# NaN sorts above infinity in Spark, so the upper bound excludes both.
_HAS_VALID_DURATION = "seconds > 0 AND seconds < double('inf')"


def batch_rate() -> Column:
    """Return examples per second for a report joined with its run.

    The rate is null during warm-up or if the duration is missing or invalid.
    """
    return expr(
        f"if(batch_idx >= {WARM_UP_BATCHES} AND {_HAS_VALID_DURATION}, batch_size / seconds, NULL)"
    )


def progress_columns() -> dict[str, Column]:
    """Return columns for percent complete and seconds remaining after ``batch_no``.

    A partial final batch yields more than 100 percent and a negative time remaining.
    """
    n_processed = "CAST(batch_no AS double) * batch_size"
    return {
        "progress_pct": expr(f"100 * {n_processed} / n_samples"),
        "seconds_left": expr(
            f"try_divide(n_samples - {n_processed}, examples_per_sec)"
        ),
    }


def _join_reports_with_runs(runs: DataFrame, reports: DataFrame) -> DataFrame:
    """Deduplicate reports, inner join them to their runs, and add the batch ``rate``."""
    joined_df = lookup(reports.dropDuplicates(REPORT_KEY), runs, ["run_id"])
    return joined_df.withColumn("rate", batch_rate())


def build_progress_log(
    runs: DataFrame, reports: DataFrame, interval: int = PROGRESS_INTERVAL_BATCHES
) -> DataFrame:
    """Return each run's running throughput, percent complete and ETA every ``interval`` batches."""
    batch_rates = _join_reports_with_runs(
        runs.filter(HAS_WORK).select("run_id", "batch_size", "n_samples"), reports
    )
    interval_stats = (
        batch_rates.filter("batch_idx > 0")
        .withColumn("step", expr(f"(batch_idx - 1) div {interval}"))
        .groupBy("run_id", "batch_size", "n_samples", "step")
        .agg(
            F.sum("rate").alias("rate_sum"),
            count("rate").alias("n_rates"),
            F.max("batch_idx").alias("last_idx"),
        )
        .withColumn("block", expr(f"step div {BLOCK_ROWS}"))
    )
    totals = {"sum_so_far": "rate_sum", "n_so_far": "n_rates"}
    return (
        with_running_totals(interval_stats, ["run_id"], ["block"], ["step"], totals)
        .filter(f"last_idx - step * {interval} = {interval}")
        .selectExpr(
            "*",
            "last_idx + 1 AS batch_no",
            "try_divide(sum_so_far, n_so_far) AS examples_per_sec",
        )
        .withColumns(progress_columns())
        .withColumn(
            "unit",
            expr(
                """CASE WHEN seconds_left >= 86400 THEN struct('days' AS name, 86400 AS seconds)
                        WHEN seconds_left >= 3600 THEN struct('hour' AS name, 3600 AS seconds)
                        WHEN seconds_left IS NOT NULL THEN struct('min' AS name, 60 AS seconds)
                   END"""
            ),
        )
        .selectExpr(
            "run_id",
            "batch_no",
            "examples_per_sec",
            "progress_pct",
            "seconds_left / unit.seconds AS eta",
            "unit.name AS eta_unit",
        )
    )


def summarize_runs(runs: DataFrame, reports: DataFrame) -> DataFrame:
    """Add batch and row counts, processing time, throughput and status to each run.

    The status is ``complete``, ``stopped`` or ``silent`` (no reports). A run is complete once it
    reports its last batch, even if earlier reports are missing.
    """
    is_last_batch = "(CAST(batch_idx AS decimal(19, 0)) + 1) * batch_size >= n_samples"
    run_stats = (
        _join_reports_with_runs(
            runs.select("run_id", "batch_size", "n_samples"), reports
        )
        .groupBy("run_id")
        .agg(
            expr("count(*) AS n_reported"),
            expr("sum(n_rows) AS rows_done"),
            expr(f"sum(seconds) FILTER (WHERE {_HAS_VALID_DURATION}) AS busy_seconds"),
            expr("avg(rate) AS examples_per_sec"),
            expr(f"bool_or({is_last_batch}) AS reached_end"),
        )
    )
    return (
        runs.join(run_stats, "run_id", "left")
        .fillna(0, ["n_reported", "rows_done", "busy_seconds"])
        .selectExpr(
            "* EXCEPT (reached_end)",
            "if(batch_size > 0, ceil(n_samples / batch_size), NULL) AS n_planned",
            """CASE WHEN n_samples = 0 OR reached_end THEN 'complete'
                    WHEN n_reported > 0 THEN 'stopped' ELSE 'silent' END AS status""",
        )
    )


def find_unfinished_shards(
    runs: DataFrame, reports: DataFrame, time_limit: float = TIME_LIMIT_SECONDS
) -> DataFrame:
    """Return shards with no complete run and the number of splits needed to fit ``time_limit``.

    The required time is estimated from the throughput of the shard's latest attempt.
    """
    estimated_seconds = "if(examples_per_sec > 0, n_samples / examples_per_sec, NULL)"
    return (
        summarize_runs(runs, reports)
        .groupBy("shard")
        .agg(
            expr("count(*) AS n_attempts"),
            expr("bool_or(status = 'complete') AS finished"),
            expr(
                f"max(struct(started_at, run_id, {estimated_seconds} AS needed_seconds)) AS latest"
            ),
        )
        .filter("NOT finished")
        .selectExpr(
            "shard",
            "n_attempts",
            "latest.run_id AS last_run_id",
            "latest.needed_seconds AS needed_seconds",
            f"ceil(latest.needed_seconds / {time_limit}) AS n_pieces",
        )
    )


def compute_rate_quantiles(runs: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute the batch rate mean and approximate quantiles by device, batch size and precision."""
    group_cols = ["device", "batch_size", "half_precision"]
    return (
        _join_reports_with_runs(
            runs.select("run_id", *group_cols).fillna({"device": "unknown"}), reports
        )
        .filter("rate IS NOT NULL")
        .groupBy(group_cols)
        .agg(
            expr("count(*) AS n_batches"),
            expr("avg(rate) AS mean_rate"),
            expr("percentile_approx(rate, array(0.05, 0.5, 0.95)) AS q"),
        )
        .selectExpr(
            *group_cols,
            "n_batches",
            "mean_rate",
            "q[0] AS p05",
            "q[1] AS p50",
            "q[2] AS p95",
        )
    )
