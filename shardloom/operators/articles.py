"""Parse dump lines into articles, assign article IDs and build the shard manifest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from shardloom.functions.names import member_name, natural_sort_key, shard_name
from shardloom.functions.strict_json import (
    is_truthy,
    json_string,
    json_type,
    with_json_object,
)
from shardloom.operators.ordering import number_rows, number_rows_by_group

LINE_KEY = ("subfolder", "file_name", "line_no")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` as strict JSON, adding these columns:

    - status: ok, not_object or malformed.
    - outcome: rejected unless the status is ok; empty if the text is missing or falsy;
      otherwise article. A truthy non-string text also counts as an article.
    - url and text: the string values of those keys, or null.
    - text_type: the JSON type of the text.
    - embeddable: whether url and text are both strings, as required for embedding.
    """
    outcome = (
        when(expr("status != 'ok'"), "rejected")
        .when(is_truthy("record", "$.text"), "article")
        .otherwise("empty")
    )
    fields = {
        "outcome": outcome,
        "url": json_string("record", "$.url"),
        "text": json_string("record", "$.text"),
        "text_type": json_type("record", "$.text"),
    }
    return (
        with_json_object(lines, "raw_line")
        .withColumnRenamed("json_status", "status")
        .withColumns(fields)
        .selectExpr(
            "* EXCEPT (record)", "url IS NOT NULL AND text IS NOT NULL AS embeddable"
        )
    )


def filter_articles(parsed: DataFrame) -> DataFrame:
    return parsed.filter("outcome = 'article'")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their source location and rejection reason."""
    return parsed.filter("status != 'ok'").selectExpr(
        *LINE_KEY, "status AS reason", "raw_line"
    )


def count_outcomes(parsed: DataFrame, *group_cols: str) -> DataFrame:
    """Count lines by outcome. n_lines is the sum of n_rejected, n_empty and n_articles."""
    return parsed.groupBy(*group_cols).agg(*outcome_count_columns())


def outcome_count_columns() -> list[Column]:
    return [
        expr("count(*) AS n_lines"),
        expr("count_if(outcome = 'rejected') AS n_rejected"),
        expr("count_if(outcome = 'empty') AS n_empty"),
        expr("count_if(outcome = 'article') AS n_articles"),
    ]


def number_articles(articles: DataFrame) -> DataFrame:
    """Add article_id and member_name, and partition each subfolder's articles into segments.

    IDs start at 0 in each subfolder and are ordered by file name and line number, so they are
    independent of file listing order and input partitioning.
    """
    numbered = number_rows_by_group(
        articles, ["subfolder"], ["file_name", "line_no"], "article_id"
    )
    return numbered.withColumn("member_name", member_name("subfolder", "article_id"))


def build_manifest(entries: DataFrame) -> DataFrame:
    """Return subfolder, shard_no, n_entries and shard name for each directory in a root listing.

    Entries are numbered from 1 in natural sort order. Regular files are also numbered and included
    in the total, so shard numbers can have gaps.
    """
    keyed = entries.select(
        "entry_name", "is_dir", natural_sort_key("entry_name").alias("key")
    )
    numbered, n_entries = number_rows(keyed, ["key", "entry_name"], "place")
    folders = numbered.filter("is_dir").selectExpr(
        "entry_name AS subfolder", "place + 1 AS shard_no", f"{n_entries}L AS n_entries"
    )
    return folders.withColumn("shard", shard_name("shard_no", "n_entries"))
