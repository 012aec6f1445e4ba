"""Data profiling for dumps and corpora: field coverage, size and encoder truncation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode_outer, size, try_divide

from shardloom.functions.strict_json import json_type, with_json_object
from shardloom.functions.text import terms
from shardloom.runtime.workspace import checkpoint

WHOLE_CORPUS = "(all)"

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count the records and subfolders containing each top-level key, by JSON type."""
    records = with_json_object(lines, "raw_line").filter("json_status = 'ok'")
    # Append a null entry so that its group gives the total record count in the same pass.
    entries = "array_append(map_entries(CAST(record AS map<string, variant>)), NULL)"
    counts = checkpoint(
        records.selectExpr("subfolder", f"inline({entries}) AS (field_name, value)")
        .groupBy("field_name", json_type("value").alias("json_type"))
        .agg(
            expr("count(*) AS n_records"),
            expr("count(DISTINCT subfolder) AS n_subfolders"),
        )
    )
    total_row = counts.filter("field_name IS NULL").first()
    record_share = col("n_records") / (total_row.n_records if total_row else 1)
    return counts.filter("field_name IS NOT NULL").withColumn(
        "record_share", record_share
    )


def summarize_shards(docs: DataFrame) -> DataFrame:
    """Compute exact counts and HyperLogLog sketches of terms and URLs for each shard."""
    # Count document-level values on the first term only. Documents without terms get a null term.
    occurrences = docs.select(
        "shard",
        expr("if(url IS NULL, NULL, xxhash64(url)) AS url_hash"),
        posexplode_outer(terms("text")).alias("place", "term"),
    )
    is_first = "coalesce(place, 0) = 0"
    return occurrences.groupBy("shard").agg(
        expr(f"count_if({is_first}) AS n_docs"),
        expr("count(term) AS n_terms"),
        expr(f"hll_sketch_agg(term, {_HLL_LG_CONFIG_K}) AS term_sketch"),
        expr(
            f"hll_sketch_agg(if({is_first}, url_hash, NULL), {_HLL_LG_CONFIG_K}) AS url_sketch"
        ),
    )


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct terms and URLs per shard and corpus-wide, using only the summaries."""
    corpus_summary = summaries.selectExpr(
        f"'{WHOLE_CORPUS}' AS shard",
        "coalesce(sum(n_docs), 0) AS n_docs",
        "coalesce(sum(n_terms), 0) AS n_terms",
        "hll_union_agg(term_sketch) AS term_sketch",
        "hll_union_agg(url_sketch) AS url_sketch",
    )
    return summaries.unionByName(corpus_summary).selectExpr(
        "shard",
        "n_docs",
        "n_terms",
        "hll_sketch_estimate(term_sketch) AS distinct_terms",
        "hll_sketch_estimate(url_sketch) AS distinct_urls",
    )


def measure_truncation(docs: DataFrame, input_limit: int) -> DataFrame:
    """Count the documents truncated and terms dropped by an encoder's input limit, per shard."""
    lengths = docs.select("shard", size(terms("text")).cast("bigint").alias("length"))
    return (
        lengths.groupBy("shard")
        .agg(
            expr("count(*) AS n_docs"),
            expr("count_if(length = 0) AS n_wordless"),
            expr(f"count_if(length > {input_limit}) AS n_truncated"),
            expr("sum(length) AS n_terms"),
            expr(f"sum(greatest(length - {input_limit}, 0)) AS n_terms_lost"),
            expr("max(length) AS max_terms"),
        )
        .withColumn("lost_share", try_divide("n_terms_lost", "n_terms"))
    )
