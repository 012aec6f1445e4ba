"""Queries that validate and parse a raw dump, assign article ids and write tar shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shardloom.operators.articles import (
    LINE_KEY,
    filter_articles,
    build_manifest,
    number_articles,
    parse_lines,
)
from shardloom.operators.members import compute_member_checksums
from shardloom.operators.profiling import profile_fields
from shardloom.operators.validation import check_dump_files
from shardloom.plans.prepare import pack_dump
from shardloom.plans.shards import write_parsed_lines
from shardloom.plans.waves import RunOptions
from shardloom.queries import definitions as sql
from shardloom.queries import inputs
from shardloom.runtime.workspace import checkpoint, new_scratch_location
from shardloom.sources.tables import read_table, repartition_small_scan
from shardloom.sources.tar_reader import list_shards, scan_tar_shards
from shardloom.sources.text_files import is_dump_file, split_text_files


def validate_raw_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each dump file's validation status and line counts by outcome."""
    files = read_table(spark, tables_dir, "dump_files").filter("NOT is_dir")
    scan = split_text_files(
        repartition_small_scan(files.filter(is_dump_file()), "file_path")
    )
    return check_dump_files(files, scan)


FILE_VERDICTS_SQL = f"""
WITH {sql.FILE_LINES}, {sql.records("parsed", "file_lines", "raw_line")},
    counted AS (
        SELECT file_path, {sql.OUTCOME_COUNTS},
               count(*) FILTER (outcome = 'article' AND (url IS NULL OR text IS NULL))
               AS n_unembeddable
        FROM text_files LEFT JOIN parsed USING (file_path)
        WHERE decoded IS NOT NULL GROUP BY file_path)
SELECT file_path,
       CASE WHEN len(string_split(file_path, '/')) != 2 THEN 'misplaced'
            WHEN n_lines IS NULL THEN 'invalid_utf8' ELSE 'ok' END AS status,
       counted.* EXCLUDE (file_path)
FROM dump_files LEFT JOIN counted USING (file_path) WHERE NOT is_dir
"""


def dump_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the dump's JSON fields by name, type and frequency."""
    return profile_fields(inputs.dump_lines(spark, tables_dir))


FIELD_PROFILE_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT field_name, {sql.json_type("value")} AS json_type,
       count(*) AS n_records, count(DISTINCT subfolder) AS n_subfolders,
       count(*) / (SELECT count(*) FROM parsed WHERE status = 'ok') AS record_share
FROM (SELECT subfolder, file_name, line_no, field_name, arg_max(value, place) AS value
      FROM (SELECT subfolder, file_name, line_no, unnest(field_names) AS field_name,
                   unnest(field_values) AS value, unnest(range(len(field_names))) AS place
            FROM parsed)
      GROUP BY ALL)
GROUP BY 1, 2
"""


def parse_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each line into status, url and text. Rejected lines are quarantined unchanged."""
    parsed = parse_lines(inputs.dump_lines(spark, tables_dir))
    return write_parsed_lines(parsed, new_scratch_location(spark, "parsed")).drop(
        "raw_line"
    )


LINE_STATUS_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT subfolder, file_name, line_no, status, url, text FROM parsed
"""


def filter_nonempty_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the dump's articles, flagging whether each can be embedded."""
    articles = filter_articles(parse_lines(inputs.dump_lines(spark, tables_dir)))
    return articles.select(*LINE_KEY, "raw_line", "text_type", "embeddable")


ARTICLE_LINES_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT subfolder, file_name, line_no, raw_line, text_type,
       url IS NOT NULL AND text IS NOT NULL AS embeddable
FROM parsed WHERE outcome = 'article'
"""


def shard_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each dump directory to its shard number and name."""
    return build_manifest(read_table(spark, tables_dir, "dump_entries"))


MANIFEST_SQL = f"WITH {sql.manifest_cte('dump_entries')} SELECT * FROM manifest"


def assign_article_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign an id and a tar member name to each article."""
    articles = filter_articles(parse_lines(inputs.dump_lines(spark, tables_dir)))
    numbered = number_articles(checkpoint(articles.select(*LINE_KEY)))
    return numbered.select(*LINE_KEY, "article_id", "member_name")


ARTICLE_IDS_SQL = f"""
WITH {sql.PARSED_LINES}, {sql.ARTICLES}
SELECT subfolder, file_name, line_no, article_id, member_name FROM articles
"""


def write_tar_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the dump into tar shards, and list their members with size and checksum."""
    output_dir = new_scratch_location(spark, "shards")
    pack_dump(inputs.load_dump(spark, tables_dir), output_dir)
    return compute_member_checksums(scan_tar_shards(spark, output_dir)).drop(
        "is_file", "fault"
    )


PACKED_MEMBERS_SQL = f"""
WITH {sql.PARSED_LINES}, {sql.ARTICLES}, {sql.manifest_cte("dump_entries")}
SELECT shard, article_id AS member_pos, member_name,
       strlen(raw_line) + 1 AS n_bytes, md5(raw_line || chr(10)) AS content_md5
FROM articles JOIN manifest USING (subfolder)
"""


def prepare_corpus_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the dump in a partial run and a resumed run, then summarize each shard."""
    output_dir = new_scratch_location(spark, "shards")
    dump = inputs.load_dump(spark, tables_dir)
    partial_run = pack_dump(
        dump,
        output_dir,
        inputs.partial_run_options(dump.entries.filter("is_dir").count()),
    )
    resumed_run = pack_dump(dump, output_dir, RunOptions(resume=True))
    member_stats = (
        scan_tar_shards(spark, output_dir, "*")
        .groupBy("shard")
        .agg(
            expr("count(member_pos) AS n_members"),
            expr("sum(octet_length(content)) AS n_bytes"),
            expr("max_by(member_name, member_pos) AS last_member"),
        )
    )
    return (
        list_shards(output_dir, "*")
        .to_frame(spark)
        .select("shard")
        .join(partial_run.unionByName(resumed_run), "shard", "left")
        .join(member_stats, "shard", "left")
        .fillna(0)
        .select("subfolder", "n_members", "n_bytes", "last_member")
    )


SHARD_CONTENTS_SQL = f"""
WITH {sql.PARSED_LINES}, {sql.ARTICLES}, {sql.manifest_cte("dump_entries")}
SELECT subfolder, count(article_id) AS n_members,
       coalesce(sum(strlen(raw_line) + 1), 0)::BIGINT AS n_bytes,
       arg_max(member_name, article_id) AS last_member
FROM manifest LEFT JOIN articles USING (subfolder) GROUP BY subfolder
"""
