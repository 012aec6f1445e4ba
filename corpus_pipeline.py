"""Pipeline from raw documents to token IDs: filter, deduplicate, redact, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the corpus table directory. All
stages but the last return the ``documents`` schema. Extra columns are dropped regardless of their
names. Every stage processes texts without truncation and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shardloom.llm import corpus
from shardloom.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from shardloom.llm.mixing import mix_sources
from shardloom.llm.pii import redact
from shardloom.llm.quality import apply_quality_rules, learn_quality_rules
from shardloom.llm.simhash import drop_near_duplicates
from shardloom.llm.tokenizer import encode_texts
from shardloom.runtime import storage
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import new_scratch_location
from shardloom.sources.tables import write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the fixed quality rules or those learned from the labels.

    Null and empty texts fail. Duplicate rows get the same result, and other nulls pass through.
    """
    rules = learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    return apply_quality_rules(docs, rules).filter("kept").select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest doc_id in each group of near duplicates.

    Null and empty texts form one group. Duplicate rows are kept once, and a null doc_id sorts last.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No rows are dropped.

    Null and empty texts are unchanged, and duplicate rows are redacted identically.
    """
    redacted_df = redact(docs).withColumn("n_chars", length("text").cast("bigint"))
    return redacted_df.select(DOCUMENT_COLUMNS)


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones to match the target weights.

    A document sampled in two epochs intentionally produces two identical rows. Null and empty
    texts have no tokens. A null lang or source is treated as a regular value. Within a source, rows
    with the same or a null doc_id are sampled together.
    """
    sampled_df = mix_sources(docs.withColumns(corpus.mixing_columns()), corpus.MIXTURE)
    return sampled_df.select(DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing its text with token IDs.

    Null and empty texts produce no IDs. Duplicate rows are kept, and other nulls pass through.
    """
    encoded_df = encode_texts(docs, corpus.load_tokenizer())
    return encoded_df.selectExpr(
        "doc_id", "lang", "source", "bigint(size(ids)) AS n_tokens", "ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", draw_mixture),
    ("sentencepiece_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: Location | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final result.

    Each stage's result is written as a new Parquet table under ``output`` and read back. If
    ``output`` is omitted, the tables stay in the shared scratch directory until the process exits.
    """
    output = output or new_scratch_location(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), storage.join(output, name))
    return docs
