"""Multinomial logistic regression topic classifiers for embeddings and TF-IDF features.

Both train on the documents where ``in_training`` is true. ``predict`` returns one row per document
with the ``keep`` columns (which must form a unique key), the most probable topic as ``predicted``,
and its ``probability``. A model trained on no documents returns no predictions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from shardloom.operators.models.labels import count_topics, topic_at, topic_index
from shardloom.operators.reduce import sum_arrays
from shardloom.operators.terms.cells import TermCells
from shardloom.operators.terms.sparse import SparseRows
from shardloom.operators.terms.statistics import TermStatistics, unit_vectors
from shardloom.runtime import storage
from shardloom.runtime.batches import from_matrix, to_matrix, with_vector_columns
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import checkpoint, rolling_table

# Scales cosine similarity with a topic's mean vector into the term classifier's initial logit.
_PRIOR_SCALE = 40.0
_MOMENTUM = 0.7
_STEP_TOLERANCE = 0.01


@dataclass(frozen=True)
class EmbeddingClassifier:
    """Logistic regression on the ``embedding`` column, with one row of coefficients per topic."""

    topics: list[str]
    coefficients: list[list[float]]
    intercepts: list[float]

    @classmethod
    def fit(
        cls, docs: DataFrame, regularization: float = 15.0, max_iterations: int = 20
    ) -> EmbeddingClassifier:
        """Fit the model with MLlib.

        Regularization is relative to the summed loss, so its effect decreases with more data.
        """
        train_df = docs.filter("in_training")
        topic_counts = count_topics(train_df)
        topics = list(topic_counts)
        if len(topics) < 2:
            return cls(topics, [], [0.0])
        reg_param = regularization / sum(topic_counts.values())
        estimator = LogisticRegression(
            family="multinomial", regParam=reg_param, maxIter=max_iterations, tol=1e-4
        )
        features = array_to_vector(col("embedding")).alias("features")
        model = estimator.fit(
            train_df.select(features, topic_index(topics).alias("label"))
        )
        coefficients = model.coefficientMatrix
        intercepts = model.interceptVector
        return cls(
            topics, coefficients.toArray().tolist(), intercepts.toArray().tolist()
        )

    def predict(self, docs: DataFrame, keep: Sequence[str]) -> DataFrame:
        coefficients = np.array(self.coefficients or [[0.0]])
        intercepts = np.array(self.intercepts)

        # Unlike matmul, einsum returns bitwise-identical results for identical vectors.
        def compute_logits(embeddings: np.ndarray) -> tuple:
            return (
                from_matrix(
                    np.einsum("ij,kj->ik", embeddings, coefficients) + intercepts
                ),
            )

        return _select_predictions(
            with_vector_columns(docs, compute_logits, logits="array<double>"),
            keep,
            self.topics,
        )

    def save(self, folder: Location) -> None:
        storage.write_json(storage.join(folder, "model.json"), asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: Location) -> EmbeddingClassifier:
        return cls(**storage.read_json(storage.join(folder, "model.json")))


@dataclass(frozen=True)
class TermClassifier:
    """Logistic regression on the L2-normalized TF-IDF vector of each document's ``text``.

    Term statistics are computed over all documents and include ``coefficients`` for every term in
    the training set. They stay in a DataFrame, even in training, so vocabulary size is not limited.

    Terms far outnumber labelled documents, so the coefficients are regularized towards each
    topic's mean weights rather than towards zero (Zhang, 2004). MLlib does not support this prior,
    and its feature scaling lets rare terms dominate.
    """

    topics: list[str]
    statistics: TermStatistics

    @classmethod
    def fit(
        cls, docs: DataFrame, regularization: float = 1.0, max_iterations: int = 5
    ) -> TermClassifier:
        train_df = docs.filter("in_training")
        topic_counts = count_topics(train_df)
        # Most frequent first: a text with no known terms ties on all topics and gets the first.
        topics = sorted(topic_counts, key=topic_counts.get, reverse=True)
        statistics = TermStatistics.fit(docs)
        key_cols = ["doc_id", "label"]
        weights = statistics.weigh_corpus(
            train_df.withColumn("label", topic_index(topics)), key_cols
        )
        n_topics = max(len(topics), 1)
        cells = TermCells.of(unit_vectors(weights, key_cols), n_topics, "embedding")
        coefficients = _fit_softmax(cells, n_topics, regularization, max_iterations)
        terms = statistics.terms.join(coefficients, "term_id", "left")
        return cls(topics, replace(statistics, terms=terms))

    def predict(self, docs: DataFrame, keep: Sequence[str]) -> DataFrame:
        projected_df = self.statistics.project(
            docs, keep, "coefficients", max(len(self.topics), 1)
        )
        return _select_predictions(
            projected_df.withColumnRenamed("vector", "logits"), keep, self.topics
        )

    def save(self, folder: Location) -> None:
        self.statistics.save(folder)
        storage.write_json(storage.join(folder, "topics.json"), self.topics)

    @classmethod
    def load(cls, spark: SparkSession, folder: Location) -> TermClassifier:
        topics = storage.read_json(storage.join(folder, "topics.json"))
        return cls(topics, TermStatistics.load(spark, folder))


def _select_predictions(
    scored_df: DataFrame, keep: Sequence[str], topics: Sequence[str]
) -> DataFrame:
    sum_exp = "aggregate(logits, 0D, (total, logit) -> total + exp(logit - array_max(logits)))"
    best_index = expr("array_position(logits, array_max(logits)) - 1")
    return scored_df.filter(lit(bool(topics))).select(
        *keep,
        topic_at(topics, best_index).alias("predicted"),
        expr(f"1 / {sum_exp} AS probability"),
    )


def _compute_topic_means(cells: TermCells, n_topics: int) -> DataFrame:
    """Return each term's ``prior``: its weight in each topic's mean vector.

    The mean vectors are scaled to the same L2 norm.
    """

    def sum_by_topic(
        docs: pa.Table, terms: np.ndarray, weights: SparseRows
    ) -> np.ndarray:
        return weights.transposed_times(np.eye(n_topics)[docs["label"]], len(terms))

    def sum_squares(batch: pa.RecordBatch) -> np.ndarray:
        return np.square(to_matrix(batch["embedding"])).sum(axis=0)

    terms = cells.uses.selectExpr("term_id", "array(0D) AS embedding").distinct()
    sums = checkpoint(cells.sum_by_term(terms, sum_by_topic))
    scales = _PRIOR_SCALE / np.sqrt(sum_arrays(sums, sum_squares, (n_topics,))).clip(
        1e-12
    )
    return with_vector_columns(
        sums, lambda matrix: (from_matrix(matrix * scales),), prior="array<double>"
    )


def _fit_softmax(
    cells: TermCells, n_topics: int, regularization: float, max_iterations: int
) -> DataFrame:
    """Fit softmax regression on sparse vectors with a ``label``; return term_id and coefficients.

    Each term's gradient is divided by its own curvature bound (Böhning, 1992), so updates need
    neither a line search nor an aggregation over the vocabulary.
    """

    def compute_gradient_and_bound(
        docs: pa.Table, coefficients: np.ndarray, weights: SparseRows
    ) -> np.ndarray:
        logits = weights.times(coefficients)
        probabilities = np.exp(
            logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        )
        residuals = probabilities - np.eye(n_topics)[docs["label"]]
        doc_contributions = np.column_stack(
            [residuals, weights.row_sums(weights.values) / 2]
        )
        return weights.transposed_times(doc_contributions, len(coefficients))

    gradient = f"sums[i] + {regularization}D * (embedding[i] - prior[i])"
    scaled_gradient = f"({gradient}) / (sums[{n_topics}] + {regularization}D)"
    next_step = expr(f"transform(step, (s, i) -> {_MOMENTUM} * s - {scaled_gradient})")
    with rolling_table() as save_state:
        state = save_state(
            _compute_topic_means(cells, n_topics).selectExpr(
                "term_id",
                "prior",
                "prior AS embedding",
                f"array_repeat(0D, {n_topics}) AS step",
            )
        )
        for _ in range(max_iterations):
            sums = cells.sum_by_term(state, compute_gradient_and_bound).toDF(
                "term_id", "sums"
            )
            state = save_state(
                state.join(sums, "term_id")
                .withColumn("step", next_step)
                .withColumn(
                    "embedding", expr("zip_with(embedding, step, (x, s) -> x + s)")
                )
                .drop("sums")
            )
            if state.filter(f"exists(step, s -> abs(s) > {_STEP_TOLERANCE})").isEmpty():
                break
        return checkpoint(state.selectExpr("term_id", "embedding AS coefficients"))
