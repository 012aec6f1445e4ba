"""Queries that embed documents with the hash-64 encoder and store their vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from shardloom.encoders import HASH_64, EncoderSpec
from shardloom.encoders.hashing import MAX_INPUT_TOKENS
from shardloom.operators.articles import LINE_KEY, filter_articles, parse_lines
from shardloom.operators.embedding import embed
from shardloom.operators.profiling import measure_truncation
from shardloom.plans.embed import embed_members
from shardloom.plans.embed_dump import embed_dump
from shardloom.plans.vector_store import PageEmbeddings, get_latest_pages
from shardloom.plans.waves import RunOptions
from shardloom.queries import definitions as sql
from shardloom.queries import inputs
from shardloom.runtime.workspace import new_scratch_location
from shardloom.sources import embedding_shards
from shardloom.sources.tables import VECTOR_DIMENSION, read_table


def embed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embed each corpus document and return its member name, url, full text and vector."""
    return embed(
        inputs.read_corpus(spark, tables_dir), EncoderSpec(HASH_64)
    ).selectExpr(
        "doc_id", "shard", "member_name", "url", "text AS document", "embedding"
    )


DOCUMENT_EMBEDDINGS_SQL = f"""
WITH {sql.hash_embedding_cte("embedded", "corpus_docs")}
SELECT doc_id, shard, member_name, url, text AS document, embedding FROM embedded
"""


def embed_documents_fp16(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embed each corpus document at half precision."""
    spec = EncoderSpec(HASH_64, float16=True)
    return embed(inputs.read_corpus(spark, tables_dir), spec).select(
        "doc_id", "url", "embedding"
    )


HALF_PRECISION_EMBEDDINGS_SQL = f"""
WITH {sql.hash_embedding_cte("embedded", "corpus_docs")}
SELECT doc_id, url, {sql.half_precision("quotients")}::FLOAT[] AS embedding FROM embedded
"""


def encoder_truncation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much of each shard's text is truncated by the encoder's token limit."""
    return measure_truncation(inputs.read_corpus(spark, tables_dir), MAX_INPUT_TOKENS)


TRUNCATION_SQL = f"""
SELECT shard, count(*) AS n_docs, count(*) FILTER (n = 0) AS n_wordless,
       count(*) FILTER (n > 512) AS n_truncated, sum(n)::BIGINT AS n_terms,
       sum(greatest(n - 512, 0))::BIGINT AS n_terms_lost, max(n) AS max_terms,
       n_terms_lost / nullif(n_terms, 0) AS lost_share
FROM (SELECT shard, len({sql.terms("text")}) AS n FROM corpus_docs) GROUP BY shard
"""


def write_embedding_shards(
    spark: SparkSession, tables_dir: str, dimension: int = VECTOR_DIMENSION
) -> DataFrame:
    """Write documents with a valid precomputed vector to output shards, and read them back."""
    output_dir = new_scratch_location(spark, "embeddings")
    docs = read_table(spark, tables_dir, "corpus_docs").withColumnRenamed(
        "text", "document"
    )
    embedded = docs.join(
        inputs.read_document_vectors(spark, tables_dir, dimension), "doc_id"
    )
    embedding_shards.write_embedding_shards(
        embedded, output_dir, docs.select("shard").distinct()
    )
    return embedding_shards.read_embedding_shards(spark, output_dir).select(
        "output_shard", "record_pos", "record_name", "url", "document", "embedding"
    )


OUTPUT_RECORDS_SQL = f"""
WITH {sql.VECTORS}
SELECT replace(shard, '.tar', '_embeddings.tar') AS output_shard,
       row_number() OVER (PARTITION BY shard ORDER BY member_pos) - 1 AS record_pos,
       member_name || '.pth' AS record_name, url, text AS document, embedding
FROM corpus_docs JOIN vectors USING (doc_id)
"""


def embed_corpus_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embed the shards in a partial run and a resumed run, then read the output."""
    members = read_table(spark, tables_dir, "shard_members")
    spec = EncoderSpec(HASH_64)
    output_dir = new_scratch_location(spark, "embeddings")
    partial_options = inputs.partial_run_options(
        members.select("shard").distinct().count()
    )
    embed_members(members, spec, output_dir, partial_options, skip_bad_members=True)
    output = embed_members(
        members, spec, output_dir, RunOptions(resume=True), skip_bad_members=True
    )
    return output.records().select(
        "shard", "member_pos", "member_name", "url", "embedding"
    )


MEMBER_EMBEDDINGS_SQL = f"""
WITH {sql.SHARD_DOCUMENTS}, {sql.hash_embedding_cte("embedded", "shard_documents")}
SELECT shard, member_pos, member_name, url, embedding FROM embedded
"""


def dump_to_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embed a raw dump and return each valid article's member name, url and stored vector."""
    output_dir = new_scratch_location(spark, "embeddings")
    embed_dump(inputs.load_dump(spark, tables_dir), EncoderSpec(HASH_64), output_dir)
    subfolder = regexp_replace("member_name", r"_\d+\.txt\z", "").alias("subfolder")
    records = embedding_shards.read_embedding_shards(spark, output_dir)
    return records.select(subfolder, "member_name", "url", "embedding")


ARTICLE_EMBEDDINGS_SQL = f"""
WITH {sql.PARSED_LINES}, {sql.ARTICLES}, {sql.hash_embedding_cte("embedded", "articles")}
SELECT subfolder, member_name, url, embedding FROM embedded
WHERE url IS NOT NULL AND text IS NOT NULL
      AND subfolder IN (SELECT entry_name FROM dump_entries WHERE is_dir)
"""


def refresh_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embed the corpus, refresh it from the newer dump, and return each url's action and vector."""
    store = PageEmbeddings(
        spark, new_scratch_location(spark, "pages"), EncoderSpec(HASH_64)
    )
    store.refresh(
        get_latest_pages(read_table(spark, tables_dir, "corpus_docs"), "doc_id")
    )
    articles = filter_articles(parse_lines(inputs.dump_lines(spark, tables_dir)))
    actions = store.refresh(get_latest_pages(articles, *LINE_KEY))
    return actions.join(store.read().select("url", "embedding"), "url", "left")


REFRESHED_PAGES_SQL = f"""
WITH {sql.PARSED_LINES}, {sql.OLD_AND_NEW_PAGES}, {sql.hash_embedding_cte("embedded", "dumped")}
SELECT url,
       CASE WHEN old_text IS NULL THEN 'insert' WHEN text IS NULL THEN 'delete'
            WHEN text = old_text THEN 'keep' ELSE 'update' END AS action,
       embedding
FROM stored FULL JOIN embedded USING (url)
"""
