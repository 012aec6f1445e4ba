"""Queries that validate, decode, profile and rebalance shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shardloom.encoders.spec import DEFAULT_BATCH_SIZE
from shardloom.functions.names import is_shard_name
from shardloom.operators.members import (
    MEMBER_KEY,
    count_members,
    compute_member_checksums,
)
from shardloom.operators.validation import check_shards
from shardloom.plans.shards import decode_shards, rebalance
from shardloom.queries import definitions as sql
from shardloom.queries import inputs
from shardloom.runtime.workspace import new_scratch_location
from shardloom.sources.tables import read_table, repartition_small_scan
from shardloom.sources.tar_reader import scan_tar_shards, unpack_archives


def validate_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each archive can be embedded, and locate its first error if not."""
    files = read_table(spark, tables_dir, "shard_archives").withColumnRenamed(
        "file_name", "shard"
    )
    members = unpack_archives(
        repartition_small_scan(files.filter(is_shard_name("shard")), "shard")
    )
    return check_shards(files, members)


def decode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode shard members into document and quarantine tables, and return each file's status."""
    members = inputs.shard_members(spark, tables_dir)
    documents, quarantine = decode_shards(
        members, new_scratch_location(spark, "decoded")
    )
    return (
        documents.withColumn("status", lit("ok"))
        .unionByName(
            quarantine.withColumnRenamed("reason", "status"), allowMissingColumns=True
        )
        .select(*MEMBER_KEY, "member_name", "status", "url", "text")
    )


MEMBER_STATUS_SQL = f"""
WITH {sql.SHARD_DOCUMENTS}
SELECT shard, member_pos, p.member_name,
       CASE WHEN content IS NOT NULL AND payload IS NULL THEN 'invalid_utf8'
            WHEN p.status != 'ok' THEN p.status
            WHEN p.url IS NULL THEN 'bad_url'
            WHEN p.text IS NULL THEN 'bad_text' ELSE 'ok' END AS status,
       d.url, d.text
FROM payloads p LEFT JOIN shard_documents d USING (shard, member_pos)
"""


def shard_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return member, batch and byte counts for each shard."""
    return count_members(
        read_table(spark, tables_dir, "shard_members"), DEFAULT_BATCH_SIZE
    )


SHARD_SIZES_SQL = """
SELECT shard, count(*) AS n_members, count(*) FILTER (is_file) AS n_files,
       ceil(count(*) / 128)::BIGINT AS n_batches,
       coalesce(sum(octet_length(content)) FILTER (is_file), 0)::BIGINT AS n_bytes,
       coalesce(max(octet_length(content)) FILTER (is_file), 0) AS max_bytes
FROM shard_members GROUP BY shard
"""


def rebalance_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redistribute files evenly across the same number of shards, and list the new members."""
    output_dir = new_scratch_location(spark, "even-shards")
    rebalance(read_table(spark, tables_dir, "shard_members"), output_dir)
    return compute_member_checksums(scan_tar_shards(spark, output_dir)).selectExpr(
        "shard AS new_shard", "member_pos AS new_pos", "member_name", "content_md5"
    )


REBALANCED_SHARDS_SQL = """
WITH files AS (
        SELECT *, row_number() OVER (ORDER BY shard, member_pos) - 1 AS place,
               count(*) OVER () AS n_files, count(DISTINCT shard) OVER () AS n_shards
        FROM shard_members WHERE is_file)
SELECT printf('data-%06d-%06d.tar', place * n_shards // n_files + 1, n_shards) AS new_shard,
       row_number() OVER (PARTITION BY new_shard ORDER BY place) - 1 AS new_pos,
       member_name, md5(coalesce(content, ''::BLOB)) AS content_md5
FROM files
"""
