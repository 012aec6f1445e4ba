"""Queries that apply each operator to a full training corpus table with default settings.

Every query takes a SparkSession and the directory of the tables described by ``corpus.SCHEMAS``.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    transform,
)

from shardloom.llm import corpus
from shardloom.llm.columns import WORD_PATTERN
from shardloom.llm.corpus import read_corpus_table
from shardloom.llm.divergence import audit_sources
from shardloom.llm.language_model import UnigramModel, score_texts
from shardloom.llm.lexical_search import rank_documents
from shardloom.llm.minhash import similar_text_groups
from shardloom.llm.mixing import mix_sources
from shardloom.llm.pii import detect_pii
from shardloom.llm.pii_rules import KINDS
from shardloom.llm.pivot_index import PivotIndex, to_fixed_point
from shardloom.llm.ppm import PpmModel, bits_per_symbol
from shardloom.llm.quality import apply_quality_rules, learn_quality_rules
from shardloom.llm.sentence_dedup import remove_repeated_passages
from shardloom.llm.sharding import assign_shards, even_layout, shard_placement
from shardloom.llm.simhash import near_duplicate_groups
from shardloom.llm.tokenizer import round_trip
from shardloom.llm.url_filter import apply_url_rules
from shardloom.runtime.workspace import materialize

N_SHARDS = 16


def _matches_sql(pattern: str) -> str:
    """Build DuckDB SQL that extracts all matches of a pattern from ASCII-lowercased ``text``."""
    translate_args = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
    return f"regexp_extract_all(translate(coalesce(text, ''), {translate_args}), '{pattern}')"


def ppm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each text's log10 probability under a PPM model and a unigram baseline.

    Both models are trained on six sevenths of the documents; the rest are flagged ``held_out``.
    """
    held_out = expr("coalesce(crc32(string(doc_id)) % 7 = 2, false) AS held_out")
    docs = read_corpus_table(spark, tables_dir, "documents").select(
        "doc_id", "text", held_out
    )
    train_docs = docs.filter("NOT held_out")
    unigram_model = UnigramModel.fit(train_docs)
    return score_texts(docs, words=unigram_model, ppm=PpmModel.fit(train_docs)).select(
        "doc_id",
        "held_out",
        col("words.n_units").alias("n_tokens"),
        col("words.n_seen").alias("n_known"),
        lit(unigram_model.n_tokens).cast("bigint").alias("train_tokens"),
        col("words.log_p").alias("base_score"),
        col("ppm.log_p").alias("score"),
        bits_per_symbol(col("ppm")).alias("bits_per_byte"),
    )


def hash_tree_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard after scaling out by one shard.

    The initial shards fill two regions. The new shard is in a third, so rows move only to it.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_metadata = read_corpus_table(spark, tables_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(doc_metadata, even_layout(N_SHARDS)).select(
        *doc_metadata.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_placement("doc_id", even_layout(N_SHARDS + 1))["shard"].alias(
            "grown_shard"
        ),
        "region",
        "rack",
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by matching rules against its URL and aliases."""
    return apply_url_rules(
        read_corpus_table(spark, tables_dir, "pages"), corpus.url_rules(spark)
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest doc_id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, tables_dir, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all PII spans in each text, with counts and a digest of the rule-based matches."""
    rule_spans = F.filter("spans", lambda span: ~span["learned"])

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(rule_spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    return detect_pii(read_corpus_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *map(count_spans, KINDS),
        sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        size("spans").cast("bigint").alias("n_spans"),
    )


def sentence_span_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate passages across the corpus and return each text with its removed spans."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, tables_dir, "documents")
    )
    return deduplicated.selectExpr(
        "doc_id",
        "text",
        "size(removed) > 0 AS has_repeats",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed_chars",
        "to_json(removed) AS removed_spans",
    )


def sentencepiece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode each text, returning its token count and digests of both results."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return round_trip(docs, corpus.load_tokenizer()).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


HIGHEST_INNER_PRODUCTS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scored AS (
        SELECT q.vec_id AS query_id, c.vec_id,
               coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
        WHERE q.vec_id % 50 = 0
    )
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
           vec_id, score
    FROM scored QUALIFY rank <= 5
"""


def pivot_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the top five other vectors by fixed-point inner product for every fiftieth vector."""
    embeddings = read_corpus_table(spark, tables_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point("embedding", 256).alias("embedding")
    )
    queries = vectors.filter("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return PivotIndex.build(vectors).search(queries, k=5, skip_own_id=True)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample the default mixture, returning a document once per epoch in which it is sampled."""
    docs = read_corpus_table(spark, tables_dir, "documents").withColumns(
        corpus.mixing_columns()
    )
    token_counts = materialize(
        docs.select("doc_id", *corpus.MIXTURE.levels, "n_tokens")
    )
    return mix_sources(token_counts, corpus.MIXTURE)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each text's statistics, filter result and the learned rule that rejects it, if any."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    rules = learn_quality_rules(docs, read_corpus_table(spark, tables_dir, "labels"))
    stat_names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(docs, rules).select(
        "doc_id",
        *(f"stats.{name}" for name in stat_names),
        "base_failed",
        "kept",
        "rule",
    )


SOURCE_DIVERGENCES_SQL = """
    WITH docs AS (
        SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang,
               coalesce(source, '') AS source, {terms} AS terms
        FROM documents
    ), uses AS (
        SELECT doc, lang, source, unnest(terms) AS term FROM docs
    ), kept AS (
        SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 10
    ), overall AS (
        SELECT lang, term, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang) AS q
        FROM kept
    ), sources AS (
        SELECT DISTINCT lang, source FROM docs
    ), shares AS (
        SELECT lang, source, term, q, count(doc) AS n,
               1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
        FROM sources JOIN overall USING (lang) LEFT JOIN uses USING (lang, source, term)
        GROUP BY lang, source, term, q
    ), parts AS (
        SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
               coalesce(sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)), 0) AS value
        FROM (FROM sources LEFT JOIN shares USING (lang, source)) a
        JOIN (FROM sources LEFT JOIN shares USING (lang, source)) b
             ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source != b.source
        GROUP BY ALL
        UNION ALL
        SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
        FROM shares WHERE n > 0 AND p > q
    )
    SELECT lang, source, part, item, value::BIGINT AS value,
           row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT
           AS rank
    FROM parts QUALIFY part = 'pair' OR rank <= 10
""".format(terms=_matches_sql(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"))


def source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute pairwise source divergences per language and each source's most distinctive terms."""
    return audit_sources(read_corpus_table(spark, tables_dir, "documents"))


SHINGLE_GROUPS_SQL = """
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, unnest([w[i:i + 1] FOR i IN range(1, greatest(len(w), 2))]) AS s
        FROM (SELECT doc_id, {words} AS w FROM documents) WHERE len(w) > 0
    ), sizes AS (
        SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
    ), links AS (
        SELECT a.doc_id AS a, b.doc_id AS b
        FROM (FROM shingles JOIN sizes USING (doc_id)) a
        JOIN (FROM shingles JOIN sizes USING (doc_id)) b USING (s)
        GROUP BY a.doc_id, b.doc_id, a.n, b.n
        HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
    ), reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION
        SELECT doc_id, b FROM reached JOIN links ON other = a
    )
    SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
""".format(words=_matches_sql(WORD_PATTERN))


def minhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents at 80% Jaccard similarity of word bigrams and flag the ones to keep."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return similar_text_groups(docs, shingle_words=2, percent=80)


BEST_MATCHES_SQL = """
    WITH counts AS (
        SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n,
               count(*) OVER (PARTITION BY term) AS df
        FROM (SELECT doc_id, unnest({terms}) AS term FROM documents) GROUP BY doc_id, term
    ), corpus AS (
        SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM counts
    ), scored AS (
        SELECT item_id, doc_id,
               sum(floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
                   * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * n_docs // n_terms)))
               )::BIGINT AS score
        FROM (SELECT item_id, unnest({terms}) AS term FROM benchmark)
             JOIN counts USING (term), corpus
        GROUP BY ALL HAVING score > 0
    )
    SELECT item_id,
           row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
           doc_id, score
    FROM scored QUALIFY rank <= 20
""".format(terms=_matches_sql(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    queries = read_corpus_table(spark, tables_dir, "benchmark").toDF("query_id", "text")
    hits = rank_documents(
        queries, read_corpus_table(spark, tables_dir, "documents"), k=20
    )
    return hits.withColumnRenamed("query_id", "item_id")
