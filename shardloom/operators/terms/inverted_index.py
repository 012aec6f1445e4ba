"""An inverted index from terms to the documents that contain them, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from shardloom.functions import ColumnOrName
from shardloom.operators.ordering import with_running_totals
from shardloom.operators.skew import lookup
from shardloom.operators.terms.counts import compute_term_frequencies
from shardloom.runtime import storage
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import checkpoint
from shardloom.sources.tables import write_table

BLOCK_SIZE = 128

_DOCS_PER_SLICE = 1 << 16
_MAX_SLICES = 4096
_MIN_BUCKETS = 8
_MAX_LISTED_TERMS = 1024
_BLOCKS_SCHEMA = "term string, block_no bigint, doc_ids array<bigint>, tfs array<bigint>, df bigint, bucket int"


def build_posting_blocks(
    docs: DataFrame, block_size: int = BLOCK_SIZE, n_slices: int = 1
) -> DataFrame:
    """Split each term's posting list, sorted by doc_id, into blocks of doc_ids and their tfs.

    A common term occurs in most documents, so to avoid skew its postings are numbered in
    ``n_slices`` doc_id ranges with roughly equal document counts.
    """
    postings = compute_term_frequencies(
        _with_slice(docs, n_slices), ["doc_id", "slice"]
    )
    numbered = with_running_totals(
        postings, ["term"], ["slice"], ["doc_id"], {"place": lit(1)}, group_size="df"
    )
    return (
        numbered.groupBy(
            "term", expr(f"(place - 1) div {block_size} AS block_no"), "df"
        )
        .agg(expr("sort_array(collect_list(struct(doc_id, tf))) AS block"))
        .selectExpr(
            "term", "block_no", "block.doc_id AS doc_ids", "block.tf AS tfs", "df"
        )
    )


def _slice_count(n_docs: int) -> int:
    return min(n_docs // _DOCS_PER_SLICE + 1, _MAX_SLICES)


def _with_slice(docs: DataFrame, n_slices: int) -> DataFrame:
    if n_slices == 1:
        return docs.withColumn("slice", lit(0))
    probabilities = [step / n_slices for step in range(1, n_slices)]
    quantiles = docs.approxQuantile("doc_id", probabilities, 0.1 / n_slices)
    splits = sorted({float("-inf"), 0.0, *quantiles, float("inf")})
    return Bucketizer(splits=splits, inputCol="doc_id", outputCol="slice").transform(
        docs
    )


def hash_to_bucket(term: ColumnOrName, n_buckets: int) -> Column:
    return pmod(xxhash64(term), lit(n_buckets)).cast("int")


def build_term_filter(terms: Sequence[str], n_buckets: int) -> Column:
    """Build a filter on ``terms`` that enables partition pruning and Parquet page skipping."""
    buckets = [hash_to_bucket(lit(term), n_buckets) for term in terms]
    return col("bucket").isin(buckets) & col("term").isin(list(terms))


@dataclass(frozen=True)
class TermIndex:
    """Persisted posting blocks, partitioned by term hash and sorted by term within each file."""

    blocks: DataFrame
    n_buckets: int

    @classmethod
    def build(
        cls, docs: DataFrame, folder: Location, block_size: int = BLOCK_SIZE
    ) -> TermIndex:
        n_docs = docs.count()
        return cls.store(
            build_posting_blocks(docs, block_size, _slice_count(n_docs)), folder, n_docs
        )

    @classmethod
    def store(cls, blocks: DataFrame, folder: Location, n_docs: int) -> TermIndex:
        """Write blocks as an index. Any schema with term and block_no columns is accepted."""
        n_buckets = max(_slice_count(n_docs), _MIN_BUCKETS)
        blocks = (
            blocks.withColumn("bucket", hash_to_bucket("term", n_buckets))
            .hint("rebalance", "bucket")
            .sortWithinPartitions("bucket", "term", "block_no")
        )
        write_table(blocks, storage.join(folder, "blocks"), "bucket")
        metadata = {"n_buckets": n_buckets, "schema": blocks.schema.toDDL()}
        storage.write_json(storage.join(folder, "index.json"), metadata)
        return cls.load(blocks.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: Location) -> TermIndex:
        metadata = storage.read_json(storage.join(folder, "index.json"))
        reader = spark.read.schema(metadata.get("schema", _BLOCKS_SCHEMA))
        return cls(
            reader.parquet(storage.join(folder, "blocks")), metadata["n_buckets"]
        )

    def look_up(self, terms: Sequence[str]) -> DataFrame:
        """Return the posting blocks for the given terms."""
        return self.blocks.filter(build_term_filter(terms, self.n_buckets))

    def look_up_all(self, asked: DataFrame) -> DataFrame:
        """Return the blocks for each distinct ``term`` in ``asked``, reading only their partitions.

        A small set of terms is pushed down as a filter, which also skips Parquet pages. A larger
        set is joined with the matching partitions.
        """
        terms = checkpoint(asked.select("term").distinct())
        term_rows = terms.limit(_MAX_LISTED_TERMS + 1).collect()
        if len(term_rows) <= _MAX_LISTED_TERMS:
            return self.look_up([row.term for row in term_rows])
        buckets = (
            terms.select(hash_to_bucket("term", self.n_buckets)).distinct().collect()
        )
        candidate_blocks = self.blocks.filter(
            col("bucket").isin([row[0] for row in buckets])
        )
        return lookup(candidate_blocks, terms, ["term"])
