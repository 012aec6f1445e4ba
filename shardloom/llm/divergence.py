"""Divergence between the term distributions of a corpus's sources, per language.

Tasks count terms with Arrow compute kernels, so terms are never converted to Python objects and
only partial counts are shuffled. The merged counts are hash-partitioned by term into shards of
bounded size. Each shard becomes a source-by-term matrix and yields a partial sum per divergence.

The divergence is the triangular discrimination, the sum of (p - q)^2 / (p + q) over all terms. It
is within a constant factor of the Jensen-Shannon divergence (Topsøe, 2000) but needs no
logarithm, so it is computed in integer arithmetic and is independent of summation order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, row_number

from shardloom.llm.columns import sanitize_text
from shardloom.llm.udfs import limit_arrow_batch_size
from shardloom.operators.skew import lookup, top_k
from shardloom.runtime.batches import Batches, map_batches, map_groups
from shardloom.runtime.workspace import materialize, stored

# Fixed-point scale for probabilities, and the pseudocount added to every term for smoothing.
SCALE = 10**9
SMOOTHING = 2

# Terms are delimited by any ASCII character that is not a letter.
_TERM_SEPARATOR_PATTERN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Sentinel that is never a real term. In a shard it represents all terms absent from a source.
_UNUSED = ""
_GROUP_COLUMNS = ["lang", "source"]
_MAX_BUFFER_BYTES = 32 << 20
_BATCH_ROWS = 1 << 16
_COUNTS_SCHEMA = "lang string, source string, term string, n_uses bigint, n_docs bigint"
_PARTS_SCHEMA = "lang string, source string, part string, item string, value bigint"


def audit_sources(
    docs: DataFrame, min_docs: int = 10, n_terms: int = 10, shard_cells: int = 1 << 18
) -> DataFrame:
    """Compare sources within each ``lang``, returning lang, source, part, item, value and rank.

    Terms are runs of letters and non-ASCII characters, with A-Z lowercased. A language's
    vocabulary is the terms with a document frequency of at least ``min_docs``. Where ``part`` is
    ``pair``, the items are the language's other sources, with their divergence from this one.
    Where it is ``term``, they are the source's top ``n_terms`` overrepresented terms, by divergence
    from the language as a whole. Rows are ranked by descending value, then ascending item.

    A null text, lang or source is treated as empty. Sources with no terms are still compared, and
    all divergences are zero if the vocabulary is empty. Long texts are not truncated and rows are
    not deduplicated. Other columns are ignored, and empty input returns no rows.
    """
    docs = docs.select(
        *(sanitize_text(name).alias(name) for name in [*_GROUP_COLUMNS, "text"])
    )
    with stored(_count_frequent_terms(docs, min_docs)) as counts:
        shards = _shard_term_probabilities(
            counts, _source_totals(docs, counts), shard_cells
        )
        parts = materialize(
            map_groups(
                shards, ["lang", "shard"], _compute_shard_divergences, _PARTS_SCHEMA
            )
        )

    order = [desc("value"), "item"]
    pairs = (
        parts.filter("part = 'pair'")
        .groupBy(*_GROUP_COLUMNS, "part", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn(
            "rank", row_number().over(Window.partitionBy(_GROUP_COLUMNS).orderBy(order))
        )
    )
    return pairs.unionByName(
        top_k(parts.filter("part = 'term'"), _GROUP_COLUMNS, order, n_terms, "rank")
    )


def _count_frequent_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Count the occurrences of each term that meets ``min_docs``, per source and per language.

    Counts are pre-aggregated map-side, so even the most frequent term has few rows to shuffle.
    """
    limit_arrow_batch_size(docs.sparkSession)
    term_window = "OVER (PARTITION BY lang, term)"
    return (
        map_batches(docs, partial_counts, _COUNTS_SCHEMA)
        .repartition("lang", "term")
        .groupBy(*_GROUP_COLUMNS, "term")
        .agg(F.sum("n_uses").alias("n_uses"), F.sum("n_docs").alias("n_docs"))
        .selectExpr(
            "* EXCEPT (n_docs)",
            f"sum(n_docs) {term_window} AS lang_docs",
            f"sum(n_uses) {term_window} AS lang_uses",
            f"source = min(source) {term_window} AS is_first",
        )
        .filter(col("lang_docs") >= min_docs)
    )


def _source_totals(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Sum term counts per source, adding its language's total, vocabulary size and source count."""
    lang_window = "OVER (PARTITION BY lang)"
    return materialize(
        counts.selectExpr(*_GROUP_COLUMNS, "n_uses", "is_first")
        .union(docs.selectExpr(*_GROUP_COLUMNS, "0L", "false"))
        .groupBy(_GROUP_COLUMNS)
        .agg(F.sum("n_uses").alias("total"), count_if("is_first").alias("n_first"))
        .selectExpr(
            *_GROUP_COLUMNS,
            "total",
            f"sum(total) {lang_window} AS lang_total",
            f"sum(n_first) {lang_window} AS n_kept",
            f"count(*) {lang_window} AS n_sources",
        )
    )


def _shard_term_probabilities(
    counts: DataFrame, totals: DataFrame, shard_cells: int
) -> DataFrame:
    """Compute each term's probability in its source (p) and language (q), and assign its shard."""

    def probability_sql(count_sql: str, total_sql: str) -> str:
        # Cast to decimal, because a large count multiplied by SCALE overflows 64 bits.
        scaled = f"CAST({count_sql} + {SMOOTHING} AS decimal(19, 0)) * {SCALE}"
        return f"1 + {scaled} div greatest({total_sql} + {SMOOTHING} * n_kept, 1)"

    n_shards = f"greatest(ceil(n_kept * n_sources / {shard_cells}), 1)"
    observed = lookup(counts, totals, _GROUP_COLUMNS).selectExpr(
        *_GROUP_COLUMNS,
        "term",
        f"pmod(xxhash64(term), {n_shards}) AS shard",
        f"{probability_sql('n_uses', 'total')} AS p",
        f"{probability_sql('lang_uses', 'lang_total')} AS q",
    )
    unseen = totals.selectExpr(
        *_GROUP_COLUMNS,
        f"'{_UNUSED}' AS term",
        f"explode(sequence(0L, {n_shards} - 1)) AS shard",
        f"{probability_sql('0', 'total')} AS p",
    )
    return observed.unionByName(unseen, allowMissingColumns=True)


def partial_counts(batches: Batches, held_bytes: int = _MAX_BUFFER_BYTES) -> Batches:
    """Pre-aggregate term counts by source within a task, flushing the buffer at ``held_bytes``."""
    buffer = []
    for batch in batches:
        buffer.append(_count_terms(batch))
        if sum(table.nbytes for table in buffer) >= held_bytes:
            yield from _merge_counts(buffer)
            buffer = []
    if buffer:
        yield from _merge_counts(buffer)


def _count_terms(docs: pa.RecordBatch) -> pa.Table:
    tokens = pc.split_pattern_regex(
        pc.ascii_lower(docs["text"]), _TERM_SEPARATOR_PATTERN
    )
    encoded = {name: pc.dictionary_encode(docs[name]) for name in _GROUP_COLUMNS}
    terms = pc.dictionary_encode(pc.list_flatten(tokens))
    per_doc = (
        pa.table({"doc": pc.list_parent_indices(tokens), "term": terms.indices})
        .group_by(["doc", "term"], use_threads=False)
        .aggregate([([], "count_all")])
    )
    codes = {
        name: column.indices.take(per_doc["doc"]) for name, column in encoded.items()
    }
    per_source = (
        pa.table({**codes, "term": per_doc["term"], "n": per_doc["count_all"]})
        .group_by([*_GROUP_COLUMNS, "term"], use_threads=False)
        .aggregate([("n", "sum"), ("n", "count")])
    )
    encoded["term"] = terms
    decoded = {
        name: column.dictionary.take(per_source[name])
        for name, column in encoded.items()
    }
    counts = pa.table(
        {**decoded, "n_uses": per_source["n_sum"], "n_docs": per_source["n_count"]}
    )
    return counts.filter(pc.not_equal(counts["term"], ""))


def _merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    return (
        pa.concat_tables(counts)
        .group_by([*_GROUP_COLUMNS, "term"], use_threads=False)
        .aggregate([("n_uses", "sum"), ("n_docs", "sum")])
        .rename_columns({"n_uses_sum": "n_uses", "n_docs_sum": "n_docs"})
        .to_batches(_BATCH_ROWS)
    )


def _compute_shard_divergences(shard: pa.RecordBatch) -> Batches:
    """Yield a shard's overrepresented term scores and its partial divergence per source pair."""
    is_observed = pc.not_equal(shard["term"], _UNUSED)
    observed = shard.filter(is_observed)
    unseen = shard.filter(pc.invert(is_observed))

    def build_batch(
        part: str, sources: pa.Array, items: pa.Array, values: np.ndarray
    ) -> pa.RecordBatch:
        lang, part = (
            pa.repeat(value, len(items)) for value in (shard["lang"][0], part)
        )
        return pa.record_batch(
            dict(lang=lang, source=sources, part=part, item=items, value=values)
        )

    overrepresented = observed.filter(pc.greater(observed["p"], observed["q"]))
    scores = _triangular_discrimination(
        overrepresented["p"].to_numpy(), overrepresented["q"].to_numpy()
    )
    yield build_batch(
        "term", overrepresented["source"], overrepresented["term"], scores
    )

    sources = unseen["source"]
    terms = observed["term"].dictionary_encode()
    matrix = np.repeat(unseen["p"].to_numpy()[:, None], len(terms.dictionary), axis=1)
    matrix[
        pc.index_in(observed["source"], sources).to_numpy(), terms.indices.to_numpy()
    ] = observed["p"]
    for row, source in enumerate(sources):
        other_rows = np.delete(np.arange(len(sources)), row)
        partial_sums = _triangular_discrimination(matrix[row], matrix[other_rows]).sum(
            axis=1
        )
        yield build_batch(
            "pair",
            pa.repeat(source, len(other_rows)),
            sources.take(other_rows),
            partial_sums,
        )


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)
