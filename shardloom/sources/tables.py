"""Schemas and I/O helpers for corpus tables, each stored as ``NAME.parquet`` in one folder."""

from __future__ import annotations

from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shardloom.runtime import storage
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import session_settings, estimate_task_count

# Default embedding dimension for doc_vectors and search_queries; jobs can override it.
VECTOR_DIMENSION = 64

SCHEMAS = {
    "dump_entries": "entry_name string, is_dir boolean",
    "dump_lines": (
        "subfolder string, file_name string, line_no bigint, raw_line string, written_at timestamp"
    ),
    "dump_files": "file_path string, is_dir boolean, content binary, written_at timestamp",
    "shard_archives": "file_name string, content binary, written_at timestamp",
    "shard_members": (
        "shard string, member_pos bigint, member_name string, is_file boolean, content binary"
    ),
    "corpus_docs": (
        "doc_id bigint, shard string, member_pos bigint, member_name string, url string, "
        "text string"
    ),
    "doc_vectors": (
        "vector_id bigint, doc_id bigint, embedding array<float>, half_precision boolean, "
        "embedded_at timestamp"
    ),
    "doc_topics": "doc_id bigint, topic string",
    "search_queries": "query_id bigint, query_text string, site string, embedding array<float>",
    "query_judgments": "query_id bigint, doc_id bigint, grade int",
    "embed_runs": (
        "run_id bigint, shard string, n_samples bigint, batch_size int, half_precision boolean, "
        "device string, started_at timestamp"
    ),
    "batch_timings": (
        "run_id bigint, batch_idx bigint, n_rows bigint, seconds double, finished_at timestamp"
    ),
}


def get_column_names(table_name: str) -> list[str]:
    return [column.split()[0] for column in SCHEMAS[table_name].split(", ")]


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit partition discovery to one task per core instead of one per folder."""
    conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            estimate_task_count(spark)
        )
    }
    return session_settings(spark, conf, overrule=False)


def read_table(spark: SparkSession, tables_dir: Location, table_name: str) -> DataFrame:
    """Read a partitioned or unpartitioned corpus table with its declared schema."""
    location = storage.join(tables_dir, f"{table_name}.parquet")
    with limit_listing_parallelism(spark):
        return (
            spark.read.schema(SCHEMAS[table_name])
            .parquet(location)
            .selectExpr(*get_column_names(table_name))
        )


def create_file_signatures_df(
    spark: SparkSession, signatures: dict[str, str], name_col: str
) -> DataFrame:
    """Create a DataFrame with file names in ``name_col`` and their signatures in ``stamp``."""
    columns = [
        pa.array(list(values), pa.string())
        for values in (signatures, signatures.values())
    ]
    return spark.createDataFrame(pa.table(columns, [name_col, "stamp"]))


def repartition_small_scan(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan with fewer partitions than cores before expensive per-row work.

    A large table already has enough partitions and is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *partition_cols)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def range_partition_for_write(df: DataFrame, *order: str) -> DataFrame:
    """Range-partition a materialized DataFrame for a write partitioned by ``order[0]``.

    Tasks get similarly sized ranges, so a small output partition becomes one file and a large one
    is split across tasks.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(max(num_cores, df.rdd.getNumPartitions()), *order)


def write_table(df: DataFrame, location: Location, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if the table already exists."""
    location = storage.qualify(location)
    df.write.mode("errorifexists").parquet(
        location, partitionBy=list(partition_by) or None
    )
    quoted_cols = ("`" + name.replace("`", "``") + "`" for name in df.columns)
    return df.sparkSession.read.schema(df.schema).parquet(location).select(*quoted_cols)
