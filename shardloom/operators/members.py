"""Decode, count and rebalance tar shard members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    lit,
    raise_error,
    spark_partition_id,
    when,
)

from shardloom.functions import evaluate_once
from shardloom.functions.names import shard_name
from shardloom.functions.strict_json import json_string, with_json_object
from shardloom.operators.ordering import number_rows

MEMBER_KEY = ("shard", "member_pos")

_STATUS_EXPR = """
    CASE WHEN is_file IS NOT TRUE THEN NULL
         WHEN NOT is_valid_utf8(payload) THEN 'invalid_utf8'
         WHEN json_status != 'ok' THEN json_status
         WHEN url IS NULL THEN 'bad_url'
         WHEN text IS NULL THEN 'bad_text'
         ELSE 'ok' END
"""


def decode_members(members: DataFrame, strict: bool = False) -> DataFrame:
    """Add status, url and text to each member, and set content to null for valid documents.

    A file is a valid document (status ``ok``) if it contains one strict UTF-8 JSON object with
    string url and text fields; the text may be empty. Other files get the first applicable status
    of invalid_utf8, malformed, not_object, bad_url and bad_text, or fail the job if ``strict`` is
    set. Members that are not files have a null status.
    """
    status = expr(_STATUS_EXPR)
    if strict:
        error = format_string("bad member %s in %s: %s", "member_name", "shard", status)
        status = when(status != "ok", raise_error(error)).otherwise(status)
    fields = ("url", "text")
    payloads = members.withColumn("payload", expr("CAST(content AS string)"))
    return (
        with_json_object(payloads, "payload")
        .withColumns({name: json_string("record", f"$.{name}") for name in fields})
        .withColumn("status", evaluate_once(status))
        .withColumns(
            {name: expr(f"if(status = 'ok', {name}, NULL)") for name in fields}
        )
        .withColumn("content", expr("if(status = 'ok', NULL, content)"))
        .drop("payload", "json_status", "record")
    )


def get_documents(decoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Return valid documents with their key columns, member_name, url, text and ``extra_cols``."""
    return decoded.filter("status = 'ok'").select(
        *MEMBER_KEY, "member_name", "url", "text", *extra_cols
    )


def get_bad_members(decoded: DataFrame) -> DataFrame:
    """Return files that failed validation, with their raw content and rejection reason."""
    invalid = decoded.filter("status != 'ok'")
    return invalid.selectExpr(*MEMBER_KEY, "member_name", "status AS reason", "content")


def compute_member_checksums(members: DataFrame) -> DataFrame:
    """Replace each member's content with its size (n_bytes) and checksum (content_md5)."""
    return members.selectExpr(
        "* EXCEPT (content)",
        "CAST(octet_length(content) AS bigint) AS n_bytes",
        "md5(content) AS content_md5",
    )


def count_members(members: DataFrame, batch_size: int) -> DataFrame:
    """Count members, files, batches and bytes per shard. Directories count toward batch size."""
    size_expr = "CAST(if(is_file, coalesce(octet_length(content), 0), 0) AS bigint)"
    return members.groupBy("shard").agg(
        expr("count(member_pos) AS n_members"),
        expr("count_if(is_file) AS n_files"),
        expr(f"(count(member_pos) + {batch_size - 1}) div {batch_size} AS n_batches"),
        expr(f"sum({size_expr}) AS n_bytes"),
        expr(f"max({size_expr}) AS max_bytes"),
    )


def rebalance_members(members: DataFrame, n_shards: int | None = None) -> DataFrame:
    """Reassign shard and member_pos so that file counts per shard differ by at most one.

    File order is preserved across shards. ``n_shards`` defaults to the current shard count. The
    result is partitioned into segments, ready for ``write_tar_segments``.
    """
    files = members.filter("is_file").select(*MEMBER_KEY, "member_name", "content")
    n_shards = n_shards or files.select("shard").distinct().count()
    ranked, n_files = number_rows(files, MEMBER_KEY, "rank")
    # Cast to decimal because the product of two large counts can overflow 64 bits.
    shard_index = f"CAST(rank AS decimal(19, 0)) * {n_shards}L div {n_files}L"
    first_rank = f"(CAST(index AS decimal(19, 0)) * {n_files}L + {n_shards - 1}L) div {n_shards}L"
    return ranked.withColumn("index", expr(shard_index)).select(
        shard_name(col("index") + 1, lit(n_shards)).alias("shard"),
        spark_partition_id().cast("bigint").alias("segment"),
        expr(f"rank - {first_rank} AS member_pos"),
        "member_name",
        "content",
    )
