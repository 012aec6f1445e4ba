"""Multinomial naive Bayes over the full vocabulary.

MLlib's implementation holds the topic-by-term matrix in a single process. Here it is a DataFrame
with one row per term: training is one aggregation, and scoring is a join and another aggregation.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    get,
    posexplode,
    transform,
    try_element_at,
    zeroifnull,
)

from shardloom.functions import array_literal, evaluate_once
from shardloom.functions.vectors import SCORE_DECIMALS
from shardloom.operators.models.labels import (
    N_FOLDS,
    count_topics,
    fold_of,
    topic_at,
    topic_index,
)
from shardloom.operators.reduce import sum_by_key
from shardloom.operators.skew import lookup
from shardloom.operators.terms.counts import (
    IS_REAL_TERM,
    terms_with_sentinel,
    compute_term_frequencies,
)
from shardloom.runtime import storage
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import checkpoint
from shardloom.sources.tables import write_table

_OFFSETS_SCHEMA = "array<struct<log_prior: double, log_total: double>>"


@dataclass(frozen=True)
class TopicTotals:
    """Document and term occurrence counts per topic, plus the vocabulary size."""

    n_docs: list[int]
    n_occurrences: list[int]
    n_terms: int

    def offsets(self, smoothing: float) -> list[dict]:
        """Return the term-independent parts of each topic's score. Unseen topics have no prior."""
        return [
            {
                "log_prior": math.log(n_docs / sum(self.n_docs)) if n_docs else None,
                "log_total": math.log(n_occurrences + smoothing * self.n_terms or 1),
            }
            for n_docs, n_occurrences in zip(self.n_docs, self.n_occurrences)
        ]


@dataclass(frozen=True)
class NaiveBayesModel:
    """A multinomial naive Bayes topic classifier.

    ``counts`` has one row per term, with an array of occurrence counts aligned with ``topics``.
    """

    topics: list[str]
    totals: TopicTotals
    smoothing: float
    counts: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, smoothing: float = 1.0) -> NaiveBayesModel:
        """Fit the model by counting the terms in ``text`` for each ``topic``."""
        topics = list(count_topics(train_df))
        counts = checkpoint(_count_by_topic(train_df, topics))
        return cls(topics, _totals(counts, len(topics))[0], smoothing, counts)

    def predict(self, docs: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Predict the most probable topic for each document.

        Returns the ``keep`` columns, which must form a unique key, plus ``predicted``,
        ``log_score`` and ``probability``. Out-of-vocabulary terms are ignored, ties go to the
        first topic, and a model trained on no documents returns no predictions.
        """
        evidence = _sum_log_counts(
            docs, keep, self.counts, len(self.topics), [self.smoothing]
        )
        offsets = array_literal(self.totals.offsets(self.smoothing), _OFFSETS_SCHEMA)
        return (
            _with_topic_scores(evidence.withColumn("offsets", offsets))
            .withColumn("predicted", topic_at(self.topics, col("best")))
            .selectExpr(
                *keep,
                "predicted",
                "scores[best] AS log_score",
                "1 / aggregate(scores, 0D, (sum, s) -> sum + exp(s - scores[best])) AS probability",
            )
        )

    def save(self, folder: Location) -> None:
        write_table(self.counts, storage.join(folder, "counts"))
        params = {
            "topics": self.topics,
            "totals": asdict(self.totals),
            "smoothing": self.smoothing,
        }
        storage.write_json(storage.join(folder, "model.json"), params)

    @classmethod
    def load(cls, spark: SparkSession, folder: Location) -> NaiveBayesModel:
        params = storage.read_json(storage.join(folder, "model.json"))
        reader = spark.read.schema("term string, counts array<bigint>")
        counts = reader.parquet(storage.join(folder, "counts"))
        return cls(
            params["topics"],
            TopicTotals(**params["totals"]),
            params["smoothing"],
            counts,
        )


def cross_validate(
    labelled_df: DataFrame, smoothing_grid: Sequence[float]
) -> DataFrame:
    """Return the accuracy for each smoothing value and fold.

    The value with the most correct predictions is marked ``chosen``; ties go to the larger value.
    Counts are additive, so each fold's model is the total minus that fold. All models are
    therefore trained in one pass over the texts and evaluated in a second.
    """
    topics = list(count_topics(labelled_df))
    n_topics = len(topics)
    docs = labelled_df.withColumns(
        {"fold": fold_of("doc_id"), "label": topic_index(topics)}
    )
    fold_counts = checkpoint(_count_by_fold(docs, topics))
    evidence = _sum_log_counts(
        docs,
        ["doc_id", "fold", "label"],
        fold_counts.drop("own"),
        n_topics,
        smoothing_grid,
    )
    offsets = [
        [totals.offsets(s) for s in smoothing_grid]
        for totals in _compute_out_of_fold_totals(fold_counts, n_topics)
    ]
    fold_offsets = get(
        array_literal(offsets, f"array<array<{_OFFSETS_SCHEMA}>>"), "fold"
    )
    trials = evidence.select(
        "*", posexplode(fold_offsets).alias("trial", "offsets")
    ).withColumns(
        {
            "evidence": expr(f"slice(evidence, trial * {n_topics} + 1, {n_topics})"),
            "smoothing": get(
                array_literal(list(smoothing_grid), "array<double>"), "trial"
            ),
        }
    )
    results = checkpoint(
        _with_topic_scores(trials)
        .groupBy("smoothing", "fold")
        .agg(expr("count(*) AS n_test"), expr("count_if(best = label) AS n_correct"))
    )
    correct_counts = results.groupBy("smoothing").agg(F.sum("n_correct")).collect()
    _, best_smoothing = max(
        ((n_correct, smoothing) for smoothing, n_correct in correct_counts),
        default=(0, 0),
    )
    return results.withColumns(
        {
            "accuracy": expr("n_correct / n_test"),
            "chosen": col("smoothing") == best_smoothing,
        }
    )


def _explode_terms() -> Column:
    return explode(terms_with_sentinel()).alias("term")


def _count_by_topic(docs: DataFrame, topics: Sequence[str], *by: str) -> DataFrame:
    """Count term occurrences per topic. ``DOC_COUNT_SENTINEL`` rows hold the document counts."""
    ordered_counts = transform(
        array_literal(list(topics), "array<string>"),
        lambda topic: zeroifnull(try_element_at("by_topic", topic)),
    )
    return (
        docs.select(*by, "topic", _explode_terms())
        .groupBy("term", *by, "topic")
        .count()
        .groupBy("term", *by)
        .agg(expr("map_from_entries(collect_list(struct(topic, count))) AS by_topic"))
        .select("term", *by, ordered_counts.alias("counts"))
    )


def _count_by_fold(docs: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Return in-fold (``own``) and out-of-fold ``counts`` for each observed (term, fold) pair."""
    merge_expr = "(total, fold) -> zip_with(total, fold, (m, n) -> m + n)"
    out_of_fold_expr = f"aggregate(folds, transform(own, n -> -n), {merge_expr})"
    return (
        _count_by_topic(docs, topics, "fold")
        .withColumnRenamed("counts", "own")
        .withColumn("folds", expr("collect_list(own) OVER (PARTITION BY term)"))
        .selectExpr("term", "fold", "own", f"{out_of_fold_expr} AS counts")
    )


def _totals(
    counts: DataFrame, n_topics: int, by: str = "0", counted: str = "true"
) -> dict[int, TopicTotals]:
    """Sum ``counts`` for each value of ``by``. n_terms includes only terms matching ``counted``."""
    sums = (
        counts.selectExpr(
            f"{by} AS part",
            f"{IS_REAL_TERM} AS is_real",
            f"{counted} AS counted",
            "posexplode(counts) AS (label, n)",
        )
        .groupBy("part", "label")
        .agg(
            expr("sum(if(is_real, 0, n))"),
            expr("sum(if(is_real, n, 0))"),
            expr("count_if(is_real AND counted)"),
        )
    )
    totals = defaultdict(lambda: TopicTotals([0] * n_topics, [0] * n_topics, 0))
    for group_key, rows in groupby(sorted(sums.collect()), itemgetter(0)):
        _, _, n_docs, n_occurrences, n_terms = map(list, zip(*rows))
        totals[group_key] = TopicTotals(n_docs, n_occurrences, n_terms[0])
    return totals


def _compute_out_of_fold_totals(
    fold_counts: DataFrame, n_topics: int
) -> list[TopicTotals]:
    """For each fold, return the totals over all other folds."""
    in_fold_counts = fold_counts.withColumnsRenamed(
        {"counts": "others", "own": "counts"}
    )
    in_fold_totals = _totals(
        in_fold_counts, n_topics, by="fold", counted="array_max(others) = 0"
    )
    n_terms = fold_counts.filter(IS_REAL_TERM).select("term").distinct().count()

    def sum_other_folds(test_fold: int) -> TopicTotals:
        train_totals = [
            totals for fold, totals in in_fold_totals.items() if fold != test_fold
        ]
        return TopicTotals(
            [sum(totals.n_docs[i] for totals in train_totals) for i in range(n_topics)],
            [
                sum(totals.n_occurrences[i] for totals in train_totals)
                for i in range(n_topics)
            ],
            n_terms - in_fold_totals[test_fold].n_terms,
        )

    return [sum_other_folds(fold) for fold in range(N_FOLDS)]


def _sum_log_counts(
    docs: DataFrame,
    keep: Sequence[str],
    counts: DataFrame,
    n_topics: int,
    smoothing_grid: Sequence[float],
) -> DataFrame:
    """Sum each document's smoothed log counts into ``evidence``, by smoothing value and topic.

    ``n_known`` is the document's number of in-vocabulary term occurrences.
    """
    if min(smoothing_grid) <= 0:
        raise ValueError("smoothing must be positive")
    join_keys = [name for name in counts.columns if name != "counts"]
    log_exprs = ", ".join(
        f"transform(counts, n -> ln(n + {smoothing}D))" for smoothing in smoothing_grid
    )
    vocabulary = counts.filter(f"{IS_REAL_TERM} AND array_max(counts) > 0")
    log_counts = vocabulary.selectExpr(*join_keys, f"concat({log_exprs}) AS logs")
    joined_df = lookup(
        compute_term_frequencies(docs, keep, mark_documents=True),
        log_counts,
        join_keys,
        "left",
        store_rows=True,
    )
    known_tf = "if(logs IS NULL, 0, tf)"
    sums = sum_by_key(
        joined_df, keep, "logs", n_topics * len(smoothing_grid), known_tf, weight="tf"
    )
    return sums.withColumnsRenamed({"sums": "evidence", "total": "n_known"})


def _with_topic_scores(evidence: DataFrame) -> DataFrame:
    """Add per-topic ``scores`` and their argmax as ``best``; drop rows with no non-null score."""
    scores = (
        "zip_with(evidence, offsets, (e, o) -> o.log_prior + e - n_known * o.log_total)"
    )
    rounded_scores = f"transform(scores, score -> rint(score * 1e{SCORE_DECIMALS}))"
    best_index = (
        f"int(array_position({rounded_scores}, array_max({rounded_scores})) - 1)"
    )
    return (
        evidence.withColumn("scores", evaluate_once(expr(scores)))
        .filter("array_max(scores) IS NOT NULL")
        .withColumn("best", evaluate_once(expr(best_index)))
    )
