"""Dry-run validation of dumps and shard directories, reporting data a job would drop or fail on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from shardloom.functions.names import is_shard_name
from shardloom.operators.articles import outcome_count_columns, parse_lines
from shardloom.operators.members import decode_members
from shardloom.sources.text_files import TextScan, is_dump_file


def check_dump_files(files: DataFrame, scan: TextScan) -> DataFrame:
    """Return a status per ``file_path``: misplaced, invalid_utf8, or ok with line outcome counts.

    ``scan`` covers the files at depth two. n_unembeddable counts the articles that would pass
    preparation but fail during embedding.
    """
    counts = (
        parse_lines(scan.lines)
        .groupBy("file_path")
        .agg(
            *outcome_count_columns(),
            expr("count_if(outcome = 'article' AND NOT embeddable) AS n_unembeddable"),
        )
    )
    unreadable = scan.unreadable.selectExpr("file_path", "'invalid_utf8' AS fault")
    status = when(is_dump_file(), expr("coalesce(fault, 'ok')")).otherwise("misplaced")
    return (
        files.select("file_path")
        .join(unreadable, "file_path", "left")
        .join(counts, "file_path", "left")
        .withColumn("status", status)
        .selectExpr(
            "file_path",
            "status",
            *(
                f"if(status = 'ok', coalesce({c}, 0), NULL) AS {c}"
                for c in counts.columns[1:]
            ),
        )
    )


def check_shards(files: DataFrame, members: DataFrame) -> DataFrame:
    """Return a status per ``shard`` in ``files``: skipped, unreadable, empty, bad_members or ok.

    ``members`` is the scan of the files that match the shard naming convention.
    """
    counts = (
        decode_members(members)
        .groupBy("shard")
        .agg(
            expr("count(fault) AS n_faults"),
            expr("count(member_pos) AS n_members"),
            expr("count_if(status = 'ok') AS n_documents"),
            expr("count_if(status != 'ok') AS n_bad"),
            expr("min(if(status != 'ok', member_pos, NULL)) AS first_bad_pos"),
            expr("count(member_pos) - count(DISTINCT member_name) AS n_repeated_names"),
        )
    )
    metric_cols = counts.columns[2:]
    status = expr(
        """CASE WHEN n_faults > 0 THEN 'unreadable' WHEN n_members = 0 THEN 'empty'
                WHEN n_bad > 0 THEN 'bad_members' ELSE 'ok' END"""
    )
    return (
        files.select("shard")
        .join(counts, "shard", "left")
        .fillna(0, [name for name in metric_cols if name != "first_bad_pos"])
        .withColumn("status", when(is_shard_name("shard"), status).otherwise("skipped"))
        .selectExpr(
            "shard AS file_name",
            "status",
            *(
                f"if(status IN ('skipped', 'unreadable'), NULL, {c}) AS {c}"
                for c in metric_cols
            ),
        )
    )
