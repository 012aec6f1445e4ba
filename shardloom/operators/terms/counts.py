"""Count terms within documents and across a corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_prepend, expr, sort_array

from shardloom.functions import evaluate_once
from shardloom.functions.text import terms

# A sentinel term that no text can contain. It is counted once per document, so its document
# frequency is the corpus size and its weight is zero. It also gives documents without terms a row.
DOC_COUNT_SENTINEL = ""
IS_REAL_TERM = f"term != '{DOC_COUNT_SENTINEL}'"

_RUN_ENDS_EXPR = (
    "filter(sequence(1, size(sorted)), n -> NOT get(sorted, n - 1) <=> get(sorted, n))"
)
_RUNS_EXPR = "arrays_zip(array_distinct(sorted), ends, slice(array_prepend(ends, 0), 1, size(ends)))"


def terms_with_sentinel() -> Column:
    """Return the terms of ``text`` with ``DOC_COUNT_SENTINEL`` prepended."""
    return array_prepend(terms("text"), DOC_COUNT_SENTINEL)


def compute_term_frequencies(
    docs: DataFrame, key_cols: Sequence[str], mark_documents: bool = False
) -> DataFrame:
    """Return the key columns, term and tf for each distinct term in each document's ``text``.

    Terms are sorted and counted within their row to avoid a shuffle. ``mark_documents``
    adds ``DOC_COUNT_SENTINEL`` to each document.
    """
    doc_terms = terms_with_sentinel() if mark_documents else terms("text")
    return (
        docs.select(*key_cols, evaluate_once(sort_array(doc_terms)).alias("sorted"))
        .withColumn("ends", evaluate_once(expr(_RUN_ENDS_EXPR)))
        .selectExpr(*key_cols, f"inline({_RUNS_EXPR}) AS (term, run_end, run_start)")
        .selectExpr(*key_cols, "term", "bigint(run_end - run_start) AS tf")
    )


def compute_term_totals(docs: DataFrame) -> DataFrame:
    """Compute df and n_occurrences for every term, including ``DOC_COUNT_SENTINEL``."""
    # Concatenate each document's distinct terms and all its occurrences to count both in one pass.
    return (
        docs.select(evaluate_once(terms_with_sentinel()).alias("found"))
        .withColumn("different", evaluate_once(array_distinct("found")))
        .selectExpr(
            "size(different) AS n_different", "concat(different, found) AS listed"
        )
        .selectExpr("n_different", "posexplode_outer(listed) AS (place, term)")
        .groupBy("term")
        .agg(
            expr("count_if(place < n_different) AS df"),
            expr("count_if(place >= n_different) AS n_occurrences"),
        )
    )


def add_totals(totals: DataFrame) -> DataFrame:
    """Sum the term totals of disjoint sets of documents."""
    return totals.groupBy("term").agg(
        *(F.sum(c).alias(c) for c in ("df", "n_occurrences"))
    )


def inverse_document_frequency(n_docs: int, doc_freq_col: str = "df") -> Column:
    """Return the smoothed inverse document frequency, as MLlib defines it."""
    return expr(f"ln({n_docs + 1}L / ({doc_freq_col} + 1))")
