"""Exact BM25 ranking (Robertson and Zaragoza, 2009) as a maximum inner product search.

Documents are sparse vectors of saturated term frequencies, and queries are sparse vectors of IDF
weights, both as fixed-point integers. Queries are processed in size-bounded blocks. For each block,
one pass counts the query terms in all texts and provides the corpus statistics. Each task then
indexes its own partition in ball trees, and only its top hits for each query are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from shardloom.llm.ball_tree import BallTreeNode, TopKSearch
from shardloom.llm.columns import text_bytes
from shardloom.llm.shingles import split_words
from shardloom.llm.udfs import make_batch_udf
from shardloom.operators.skew import top_k
from shardloom.operators.terms.sparse import SparseRows
from shardloom.runtime.batches import (
    Batches,
    rows_to_batches,
    coalesce_batches,
    map_batches,
)
from shardloom.runtime.workspace import materialize, stored

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_TERM_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
# Estimated task memory per query (excluding its text) and per hit.
_QUERY_BYTES = 512
_HIT_BYTES = 128
_TREE_DOCS = 4096
_TREE_BYTES = 16 << 20
_MAX_SATURATION = 10**6
_COUNTS_SCHEMA = "n_terms bigint, counts struct<term_ids: array<int>, tfs: array<int>>"
_HITS_SCHEMA = "query_id bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: k1 in tenths and b in percent."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 may not be negative, and b must lie between 0 and 100 percent"
            )

    @staticmethod
    def weight(doc_freq: int, n_docs: int) -> int:
        """Return a term's inverse document frequency, in thousandths."""
        return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def saturate(
        self, tfs: SparseRows, lengths: list, n_docs: int, n_terms: int
    ) -> SparseRows:
        """Compute tf / (tf + k1 * (1 - b + b * length / mean length)), in millionths."""
        b = self.b_percent
        length_norm = np.array(
            [100 - b + b * length * n_docs // n_terms for length in lengths]
        )
        scaled_tfs = 1000 * tfs.values.astype(np.int64)
        damping = self.k1_tenths * tfs.per_entry(length_norm)
        values = _MAX_SATURATION * scaled_tfs // (scaled_tfs + damping)
        return SparseRows(tfs.lengths, tfs.columns, values.astype(np.int32))


def rank_documents(
    queries: DataFrame,
    docs: DataFrame,
    k: int,
    bm25: Bm25 = Bm25(),
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return the top ``k`` documents per (query_id, text) as query_id, rank, doc_id and score.

    Terms are ASCII-lowercased runs of letters, digits and non-ASCII characters. Repeated query
    terms count once per occurrence. Only positive scores are returned, and ties are broken by
    ascending doc_id. Queries are sent to tasks in blocks of about ``block_bytes``, and the
    documents are scanned once per block.

    Long texts are not truncated. Null texts and texts without terms never match and are excluded
    from the document count. Duplicate documents are counted and ranked separately. Documents with
    a null doc_id contribute to the statistics but are never returned. Queries with a null ID are
    ignored, and duplicate query IDs keep the lexicographically greatest text. Other columns are
    ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    unique_queries = materialize(
        queries.filter("query_id IS NOT NULL")
        .groupBy("query_id")
        .agg(F.max(text_bytes("text")).alias("text"))
    )
    n_bytes = (
        unique_queries.agg(
            F.sum(F.length("text") + _QUERY_BYTES + k * _HIT_BYTES)
        ).first()[0]
        or 1
    )
    n_blocks = math.ceil(n_bytes / block_bytes)
    hits = [docs.sparkSession.createDataFrame([], _HITS_SCHEMA).limit(0)]
    for block_id in range(n_blocks):
        block = unique_queries.filter(
            f"pmod(xxhash64(query_id), {n_blocks}) = {block_id}"
        ).toArrow()
        if len(block):
            hits.append(_search_block(block, docs, k, bm25))
    order = [desc("score"), "doc_id"]
    top_hits = top_k(
        reduce(DataFrame.unionByName, hits), ["query_id"], order, k, "rank"
    )
    return top_hits.select("query_id", "rank", "doc_id", "score")


def _search_block(block: pa.Table, docs: DataFrame, k: int, bm25: Bm25) -> DataFrame:
    vocabulary = _extract_terms(block["text"])[0].unique()
    query_ids = block["query_id"].to_pylist()
    queries = SparseRows.from_arrow(
        count_terms(block["text"], vocabulary).field("counts")
    )

    count_udf = make_batch_udf(
        docs.sparkSession, partial(count_terms, vocabulary=vocabulary), _COUNTS_SCHEMA
    )
    counted = docs.select("doc_id", count_udf(text_bytes("text")).alias("found"))
    with stored(
        counted.selectExpr("bigint(doc_id) AS doc_id", "found.*")
    ) as term_counts:
        n_docs, n_terms = term_counts.selectExpr(
            "count_if(n_terms > 0)", "sum(n_terms)"
        ).first()
        weights = _term_weights(term_counts, len(vocabulary), n_docs, bm25)
        queries = SparseRows(
            queries.lengths, queries.columns, queries.values * weights[queries.columns]
        )
        if queries.row_sums(queries.values).max() * _MAX_SATURATION >= 2**63:
            raise OverflowError(
                "a query has so many terms that its scores may exceed 64 bits"
            )

        def search_partition(batches: Batches) -> Batches:
            per_query = (
                np.split(array, queries.ends[:-1])
                for array in (queries.columns, queries.values)
            )
            searches = [TopKSearch(*query, k) for query in zip(*per_query)]
            for batch in coalesce_batches(batches, _TREE_DOCS, _TREE_BYTES):
                tfs = SparseRows.from_arrow(batch["counts"])
                lengths = batch["n_terms"].to_pylist()
                vectors = bm25.saturate(tfs, lengths, n_docs, n_terms)
                tree = BallTreeNode.around(batch["doc_id"].to_numpy(), vectors)
                for query in searches:
                    query.descend(tree)
            return rows_to_batches(
                {"query_id": query_id, "doc_id": doc_id, "score": score}
                for query_id, query in zip(query_ids, searches)
                for doc_id, score in query.hits()
            )

        candidates = term_counts.filter(
            "doc_id IS NOT NULL AND size(counts.term_ids) > 0"
        )
        return materialize(map_batches(candidates, search_partition, _HITS_SCHEMA))


def _term_weights(
    term_counts: DataFrame, vocab_size: int, n_docs: int, bm25: Bm25
) -> np.ndarray:
    """Return the IDF of each term in a block, collecting only document frequencies to the driver."""
    frequencies = (
        term_counts.selectExpr("explode(counts.term_ids) AS id")
        .groupBy("id")
        .count()
        .toArrow()
    )
    weights = np.zeros(vocab_size, np.int64)
    weights[frequencies["id"].to_numpy()] = [
        bm25.weight(doc_freq, n_docs) for doc_freq in frequencies["count"].to_pylist()
    ]
    return weights


def _extract_terms(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    normalized = [text.translate(_TERM_TRANSLATION_TABLE) for text in texts.to_pylist()]
    return split_words(pa.array(normalized, pa.binary()).view(pa.string()))


def count_terms(
    texts: pa.Array | pa.ChunkedArray, vocabulary: pa.Array
) -> pa.StructArray:
    """Return each text's total term count and its frequencies for the terms in ``vocabulary``."""
    terms, rows = _extract_terms(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    keys, tfs = np.unique(
        (rows.astype(np.int64) << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    offsets = (keys >> 32).searchsorted(np.arange(len(texts) + 1))
    lists = [
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (keys, tfs)
    ]
    counts = pa.StructArray.from_arrays(lists, ["term_ids", "tfs"])
    lengths = np.bincount(rows, minlength=len(texts))
    return pa.StructArray.from_arrays([lengths, counts], ["n_terms", "counts"])
