"""Inverted index that ranks documents by TF-IDF cosine similarity without reading the corpus.

Documents are hash-partitioned into partitions of bounded size, and no posting block spans two
partitions. Each task can therefore score a partition independently, and the posting list of even
the most frequent term is spread across all tasks. A block is shuffled once per query group, and
each task emits only its top-k hits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, desc, expr, lit, pmod, xxhash64

from shardloom.operators.search.nearest import top_k_hits
from shardloom.operators.skew import get_broadcast_budget, lookup, top_k
from shardloom.operators.terms.block_max import BlockMaxSearch, PostingBlocks
from shardloom.operators.terms.counts import compute_term_frequencies
from shardloom.operators.terms.inverted_index import BLOCK_SIZE, TermIndex
from shardloom.operators.terms.statistics import TermStatistics
from shardloom.runtime.batches import (
    Batches,
    group_batches_by_key,
    map_batches,
    iter_rows,
)
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import checkpoint

DOCS_PER_PARTITION = 1 << 13

# Estimated task memory per query term and per hit.
_TERM_BYTES = 64
_HIT_BYTES = 16
_PARTIAL_RESULTS_SCHEMA = (
    "query_id bigint, doc_ids array<bigint>, scores array<double>, n_scored bigint, "
    "n_skipped bigint"
)


class Ranking(NamedTuple):
    """Search hits (query_id, hit_rank, doc_id, score) and block counts summed over all queries."""

    hits: DataFrame
    n_blocks_scored: int
    n_blocks_skipped: int


@dataclass(frozen=True)
class RankedIndex:
    """A ``TermIndex`` whose blocks store L2-normalized weights, their max_weight and the idf."""

    stored: TermIndex

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: Location,
        block_size: int = BLOCK_SIZE,
        docs_per_partition: int = DOCS_PER_PARTITION,
    ) -> RankedIndex:
        statistics = TermStatistics.fit(docs)
        n_partitions = max(math.ceil(statistics.n_docs / docs_per_partition), 1)
        l2_norm = "sqrt(sum(tfidf * tfidf) OVER (PARTITION BY doc_id))"
        block_starts = f"sequence(1, size(postings), {block_size})"
        block_slices = (
            f"transform({block_starts}, start -> slice(postings, start, {block_size}))"
        )
        blocks = (
            statistics.weigh_corpus(docs, ["doc_id"])
            .withColumn("weight", expr(f"coalesce(try_divide(tfidf, {l2_norm}), 0)"))
            .groupBy(
                "term", "idf", expr(f"pmod(xxhash64(doc_id), {n_partitions}) AS part")
            )
            .agg(expr("sort_array(collect_list(struct(doc_id, weight))) AS postings"))
            .selectExpr(
                "* EXCEPT (postings)",
                f"posexplode({block_slices}) AS (block_no, block)",
            )
            .selectExpr(
                "* EXCEPT (block)", "block.doc_id AS doc_ids", "block.weight AS weights"
            )
            .withColumn("max_weight", array_max("weights"))
        )
        return cls(TermIndex.store(blocks, folder, statistics.n_docs))

    @classmethod
    def load(cls, spark: SparkSession, folder: Location) -> RankedIndex:
        return cls(TermIndex.load(spark, folder))

    def search(self, queries: DataFrame, k: int) -> Ranking:
        """Return the same hits for each query_text as running ``search_terms`` on the corpus.

        Only the directories containing the query terms are read. Queries are sent to the tasks
        in groups whose estimated size fits the broadcast budget.
        """
        query_texts = queries.selectExpr("query_id", "query_text AS text")
        weighted_queries = checkpoint(
            self._weighed(
                checkpoint(compute_term_frequencies(query_texts, ["query_id"])), k
            )
        )
        n_bytes = f"octet_length(array_join(terms, '')) + {_TERM_BYTES} * size(terms)"
        total_bytes = (
            weighted_queries.selectExpr(f"sum({n_bytes} + {_HIT_BYTES * k})").first()[0]
            or 1
        )
        n_groups = math.ceil(total_bytes / get_broadcast_budget(queries.sparkSession))
        group_id = pmod(xxhash64("query_id"), lit(n_groups))
        group_results = (
            self._search_group(weighted_queries.filter(group_id == n), k)
            for n in range(n_groups)
        )
        results = reduce(DataFrame.union, map(checkpoint, group_results))
        explode_hits = "inline(arrays_zip(doc_ids, scores)) AS (doc_id, score)"
        counts = results.selectExpr(
            "zeroifnull(sum(n_scored))", "zeroifnull(sum(n_skipped))"
        )
        return Ranking(
            top_k_hits(results.selectExpr("query_id", explode_hits), k), *counts.first()
        )

    def _weighed(self, term_counts: DataFrame, k: int) -> DataFrame:
        """Return each query's terms, L2-normalized weights and a lower bound on its ``k``-th score.

        The top ``k`` blocks of any term contain ``k`` documents that attain their block's
        max_weight. This gives the bound without reading any postings, so tasks can prune blocks
        from the start.
        """
        block_maxima = self.stored.look_up_all(term_counts).select(
            "term", "idf", "max_weight"
        )
        term_bounds = checkpoint(
            top_k(
                block_maxima.filter("idf > 0"),
                ["term"],
                [desc("max_weight")],
                k,
                "place",
            )
            .groupBy("term", "idf")
            .agg(expr(f"max(if(place = {k}, max_weight, 0)) AS assured"))
        )
        l2_norm = "sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY query_id))"
        return (
            lookup(term_counts, term_bounds, ["term"])
            .withColumn("weight", expr(f"tf * idf / {l2_norm}"))
            .groupBy("query_id")
            .agg(
                expr("sort_array(collect_list(struct(term, weight))) AS entries"),
                expr("max(weight * assured) AS floor"),
            )
            .selectExpr(
                "query_id",
                "entries.term AS terms",
                "entries.weight AS weights",
                "floor",
            )
        )

    def _search_group(self, asked: DataFrame, k: int) -> DataFrame:
        blocks = self.stored.look_up_all(asked.selectExpr("explode(terms) AS term"))
        partitioned = (
            blocks.drop("idf", "bucket")
            .repartition("part")
            .sortWithinPartitions("part")
        )
        return map_batches(
            partitioned,
            partial(_search_partitions, asked=asked.toArrow(), k=k),
            _PARTIAL_RESULTS_SCHEMA,
        )


def _search_partitions(batches: Batches, asked: pa.Table, k: int) -> Batches:
    searches = {
        query_id: BlockMaxSearch(dict(zip(terms, weights)), k, min_score)
        for query_id, terms, weights, min_score in iter_rows([asked])
    }
    for _, partition_batches in group_batches_by_key(batches, ["part"]):
        blocks = PostingBlocks.from_arrow(pa.concat_batches(list(partition_batches)))
        for search in searches.values():
            search.run(blocks)
    if searches:
        fields = "doc_ids", "scores", "n_scored", "n_skipped"
        results = {
            name: [getattr(search, name) for search in searches.values()]
            for name in fields
        }
        yield pa.record_batch({"query_id": list(searches), **results})
