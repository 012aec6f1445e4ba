"""Queries on the logs of past embedding runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardloom.operators.monitoring import (
    build_progress_log,
    compute_rate_quantiles,
    summarize_runs,
    find_unfinished_shards,
)
from shardloom.queries import definitions as sql
from shardloom.sources.tables import read_table


def _read_logs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, tables_dir, "embed_runs"),
        read_table(spark, tables_dir, "batch_timings"),
    )


def embedding_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report throughput, percent complete and ETA every 20 batches of each run."""
    return build_progress_log(*_read_logs(spark, tables_dir))


PROGRESS_SQL = f"""
WITH {sql.REPORTS_WITH_RATES},
    running AS (
        SELECT *, batch_idx + 1 AS batch_no,
               avg(rate) OVER (PARTITION BY run_id ORDER BY batch_idx) AS examples_per_sec,
               (n_samples - batch_no * batch_size) / examples_per_sec AS remaining
        FROM rated WHERE batch_size > 0 AND n_samples > 0)
SELECT run_id, batch_no, examples_per_sec, 100 * batch_no * batch_size / n_samples AS progress_pct,
       remaining / CASE WHEN remaining >= 86400 THEN 86400 WHEN remaining >= 3600 THEN 3600
                        ELSE 60 END AS eta,
       CASE WHEN remaining >= 86400 THEN 'days' WHEN remaining >= 3600 THEN 'hour'
            WHEN remaining < 3600 THEN 'min' END AS eta_unit
FROM running WHERE batch_idx > 0 AND batch_idx % 20 = 0
"""


def embedding_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each run's planned and reported batches, busy time, throughput and status."""
    return summarize_runs(*_read_logs(spark, tables_dir)).select(
        "run_id",
        "shard",
        "n_planned",
        "n_reported",
        "rows_done",
        "busy_seconds",
        "examples_per_sec",
        "status",
    )


RUN_SUMMARY_SQL = f"""
WITH {sql.REPORTS_WITH_RATES}
SELECT run.run_id, run.shard,
       CASE WHEN run.batch_size > 0 THEN ceil(run.n_samples / run.batch_size)::BIGINT END
       AS n_planned,
       count(batch_idx) AS n_reported, coalesce(sum(n_rows), 0)::BIGINT AS rows_done,
       coalesce(sum(seconds) FILTER (seconds > 0 AND isfinite(seconds)), 0) AS busy_seconds,
       avg(rate) AS examples_per_sec,
       CASE WHEN run.n_samples = 0 OR bool_or((batch_idx + 1) * run.batch_size >= run.n_samples)
            THEN 'complete' WHEN count(batch_idx) > 0 THEN 'stopped' ELSE 'silent' END AS status
FROM embed_runs run LEFT JOIN rated USING (run_id)
GROUP BY run.run_id, run.shard, run.n_samples, run.batch_size
"""


def shards_to_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find shards with no completed run, and estimate how many 30-minute splits each needs."""
    return find_unfinished_shards(*_read_logs(spark, tables_dir))


UNFINISHED_SHARDS_SQL = f"""
SELECT shard, count(*) OVER attempts AS n_attempts, run_id AS last_run_id,
       CASE WHEN examples_per_sec > 0 THEN n_samples / examples_per_sec END AS needed_seconds,
       ceil(needed_seconds / 1800)::BIGINT AS n_pieces
FROM ({RUN_SUMMARY_SQL}) JOIN embed_runs USING (run_id, shard)
WINDOW attempts AS (PARTITION BY shard)
QUALIFY NOT bool_or(status = 'complete') OVER attempts
        AND row_number() OVER (attempts ORDER BY started_at DESC, run_id DESC) = 1
"""


def throughput_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute encoder throughput quantiles by device, batch size and precision."""
    return compute_rate_quantiles(*_read_logs(spark, tables_dir))
