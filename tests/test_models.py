from __future__ import annotations

import json
import math

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from shardloom.operators.models.logistic import EmbeddingClassifier, TermClassifier
from shardloom.operators.models.naive_bayes import NaiveBayesModel, cross_validate
from shardloom.plans.classify import (
    classify_shards,
    train_logistic_model,
    train_ranking_model,
)
from shardloom.queries import inputs
from shardloom.sources.tables import SCHEMAS, read_table
from tests.support.compare import assert_same_rows
from tests.support.made_up import document

LABELLED_DOC_SCHEMA = "doc_id bigint, text string, topic string"


def test_naive_bayes_matches_manual_calculation(spark):
    training_rows = [(1, "x x y", "b"), (2, "y", "a"), (3, None, "b")]
    model = NaiveBayesModel.fit(
        spark.createDataFrame(training_rows, LABELLED_DOC_SCHEMA)
    )
    docs = spark.createDataFrame(
        [(1, "y y new"), (2, None)], "doc_id bigint, text string"
    )
    joint_a = 1 / 3 * (2 / 3) ** 2
    joint_b = 2 / 3 * (2 / 5) ** 2
    assert_same_rows(
        model.predict(docs, ["doc_id"]).collect(),
        [
            (1, "a", math.log(joint_a), joint_a / (joint_a + joint_b)),
            (2, "b", math.log(2 / 3), 2 / 3),
        ],
    )


def test_empty_vocabulary_breaks_ties_by_smallest_topic(spark):
    docs = spark.createDataFrame([(1, "", "b"), (2, "?", "a")], LABELLED_DOC_SCHEMA)
    predictions = NaiveBayesModel.fit(docs).predict(docs, ["doc_id"])
    assert [row.predicted for row in predictions.collect()] == ["a", "a"]


def test_cross_validation_skips_fold_without_training_data(spark):
    single_fold_docs = spark.createDataFrame(
        [(5, "x", "a"), (10, "y", "b")], LABELLED_DOC_SCHEMA
    )
    assert cross_validate(single_fold_docs, [1.0]).isEmpty()


def test_classifiers_support_hundreds_of_topics(spark):
    docs = spark.range(1005).selectExpr(
        "id AS doc_id", "'word' || id % 201 AS text", "string(id % 201) AS topic"
    )
    assert {row.accuracy for row in cross_validate(docs, [0.1, 1.0]).collect()} == {1.0}
    training_docs = docs.withColumn("in_training", lit(True))
    for model in (
        NaiveBayesModel.fit(training_docs),
        TermClassifier.fit(training_docs),
    ):
        predictions = model.predict(docs, ["doc_id", "topic"]).collect()
        assert sum(row.predicted == row.topic for row in predictions) == 1005


def test_classifiers_support_over_1000_topics(spark):
    docs = spark.range(1025).selectExpr(
        "id AS doc_id",
        "'word' || id AS text",
        "string(id) AS topic",
        "true AS in_training",
    )
    sample_docs = docs.filter("doc_id % 256 = 0")
    for model in (NaiveBayesModel.fit(docs), TermClassifier.fit(docs)):
        predictions = sorted(model.predict(sample_docs, ["doc_id"]).collect())
        assert [row.predicted for row in predictions] == [
            "0",
            "256",
            "512",
            "768",
            "1024",
        ]


def test_classify_shards_quarantines_malformed_members(spark, tmp_path):
    NaiveBayesModel.fit(
        spark.createDataFrame([(1, "x", "a")], LABELLED_DOC_SCHEMA)
    ).save(tmp_path / "model")
    rows = [("s", 0, "good", True, document("x")), ("s", 1, "bad", True, b"{")]
    members = spark.createDataFrame(rows, SCHEMAS["shard_members"])
    assert classify_shards(members, tmp_path / "model", tmp_path).count() == 1
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert quarantine.collect() == [("s", 1, "bad", "malformed", b"{")]


@pytest.fixture
def two_kinds(spark):
    return spark.range(40).selectExpr(
        "id AS doc_id",
        "if(id % 2 = 0, 'even words', 'odd words') AS text",
        "array(float(id % 2), 1F) AS embedding",
    )


@pytest.mark.parametrize("classifier", [EmbeddingClassifier, TermClassifier])
def test_held_out_labels_do_not_leak_into_logistic_model(
    two_kinds, tmp_path, classifier
):
    topic_expr = (
        "CASE WHEN doc_id % 10 = 0 THEN 'unseen' ELSE split(text, ' ')[0] END AS topic"
    )
    labels = two_kinds.selectExpr("doc_id", topic_expr)
    rows = train_logistic_model(two_kinds, labels, tmp_path, classifier).collect()
    assert all(row.predicted == ["even", "odd"][row.doc_id % 2] for row in rows)
    assert len({(row.predicted, row.probability) for row in rows}) == 2
    report = json.loads((tmp_path / "held_out.json").read_text())
    assert report == {"n_documents": 8, "accuracy": 0.5}


@pytest.mark.parametrize("classifier", [EmbeddingClassifier, TermClassifier])
def test_single_topic_is_predicted_with_probability_one(two_kinds, classifier):
    docs = two_kinds.selectExpr("*", "'only' AS topic", "true AS in_training")
    predictions = classifier.fit(docs).predict(docs, ["doc_id"]).drop("doc_id")
    assert predictions.collect() == [("only", 1.0)] * 40


def test_rare_corpus_terms_get_coefficients(spark):
    labelled = spark.range(1200).selectExpr(
        "id AS doc_id", "'word' || id % 84 AS text", "string(id % 12) AS topic"
    )
    filler_expr = (
        "array_join(transform(sequence(1, 1000), i -> 'f' || id % 45 || 'x' || i), ' ')"
    )
    unlabelled = spark.range(2000, 2000 + 45 * 16).selectExpr("id", filler_expr, "NULL")
    docs = labelled.union(unlabelled).withColumn(
        "in_training", expr("topic IS NOT NULL AND doc_id % 5 != 0")
    )
    model = TermClassifier.fit(docs)
    predictions = model.predict(
        labelled.filter("doc_id % 5 = 0"), ["doc_id", "topic"]
    ).collect()
    assert [row.predicted for row in predictions] == [row.topic for row in predictions]


def test_held_out_grades_do_not_leak_into_ranker(spark, awkward_tables, tmp_path):
    judgments = read_table(spark, awkward_tables, "query_judgments")
    altered_judgments = judgments.withColumn(
        "grade", expr("if(query_id % 5 = 0, -grade, grade)")
    )
    queries = inputs.read_vector_queries(spark, awkward_tables)
    vectors = inputs.read_document_vectors(spark, awkward_tables)
    baseline_rows, altered_rows = (
        train_ranking_model(labels, queries, vectors, tmp_path / name)
        .drop("grade")
        .collect()
        for name, labels in (("first", judgments), ("second", altered_judgments))
    )
    assert_same_rows(baseline_rows, altered_rows)
    report = json.loads((tmp_path / "first" / "held_out.json").read_text())
    assert set(report["agreement"]) == {"score", "inner_product"}
