"""Input readers and run options shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardloom.operators.vectors import get_latest_vectors, filter_valid_vectors
from shardloom.plans.prepare import Dump
from shardloom.plans.waves import DEFAULT_RUN_OPTIONS, RunOptions
from shardloom.sources.tables import (
    VECTOR_DIMENSION,
    read_table,
    repartition_small_scan,
)


def dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "dump_lines").drop("written_at")
    return repartition_small_scan(lines, "subfolder", "file_name", "line_no")


def load_dump(spark: SparkSession, tables_dir: str) -> Dump:
    entries = read_table(spark, tables_dir, "dump_entries")
    return Dump.in_tables(entries, dump_lines(spark, tables_dir))


def shard_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, tables_dir, "shard_members"), "shard", "member_pos"
    )


def read_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, tables_dir, "corpus_docs"), "doc_id"
    )


def read_document_vectors(
    spark: SparkSession, tables_dir: str, dimension: int = VECTOR_DIMENSION
) -> DataFrame:
    """Read the latest valid vector for each document."""
    return get_latest_vectors(read_table(spark, tables_dir, "doc_vectors"), dimension)


def read_vector_queries(
    spark: SparkSession, tables_dir: str, dimension: int = VECTOR_DIMENSION
) -> DataFrame:
    """Read the search queries that have a valid vector."""
    return filter_valid_vectors(
        read_table(spark, tables_dir, "search_queries"), dimension
    )


def partial_run_options(n_shards: int) -> RunOptions:
    """Return options for a run that times out after one wave.

    The wave size is capped at half of the shards, with a minimum of one.
    """
    wave_size = min(max(n_shards // 2, 1), DEFAULT_RUN_OPTIONS.shards_per_wave)
    return RunOptions(shards_per_wave=wave_size, time_limit=0)
