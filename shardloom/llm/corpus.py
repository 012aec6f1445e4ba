"""Table schemas and default preprocessing settings for a training corpus."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, when

from shardloom.functions import array_literal
from shardloom.llm.columns import word_count
from shardloom.llm.mixing import ANY, Mixture
from shardloom.llm.piece_model import PieceModel
from shardloom.runtime import storage
from shardloom.runtime.storage import Location

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
DOCUMENT_COLUMNS = [column.split()[0] for column in SCHEMAS["documents"].split(", ")]

TOKENIZER_FILE = "piece_bpe_32k.model"

# URL rules as (host, path, action) tuples.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# Sources by curated domain. All other sources default to the "web" domain.
CURATED_SOURCES = {
    "news": ["src12", "src13", "src14", "src15", "src16"],
    "books": ["src17", "src18", "src19"],
}
MIXTURE = Mixture(
    levels=("domain", "lang", "source"),
    weights={("web",): 5, ("news",): 3, ("books",): 2, (ANY, "en"): 3},
    corpus_share=0.8,
    max_epochs=2,
)


def read_corpus_table(
    spark: SparkSession, tables_dir: Location, name: str
) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        storage.join(tables_dir, f"{name}.parquet")
    )


def url_rules(spark: SparkSession) -> DataFrame:
    rule = explode(array_literal(URL_RULES, "array<array<string>>")).alias("rule")
    rules = spark.range(1).select(rule).selectExpr("rule[0]", "rule[1]", "rule[2]")
    return rules.toDF("host", "path", "action")


def load_tokenizer(folder: Location | None = None) -> PieceModel:
    """Load the default tokenizer from ``folder``, falling back to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return PieceModel.load(storage.join(folder, TOKENIZER_FILE))


def mixing_columns() -> dict[str, Column]:
    """Return the derived columns that ``MIXTURE`` requires. Word count approximates token count."""
    domain_cases = (
        when(col("source").isin(sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    )
    return {
        "domain": coalesce(*domain_cases, lit("web")),
        "n_tokens": word_count("text"),
    }
