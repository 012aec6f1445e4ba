"""Jobs that train a model, save it, and score with the reloaded model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shardloom.operators.members import MEMBER_KEY, decode_members, get_documents
from shardloom.operators.models.labels import accuracy, fold_of, held_out, with_topics
from shardloom.operators.models.logistic import EmbeddingClassifier, TermClassifier
from shardloom.operators.models.naive_bayes import NaiveBayesModel
from shardloom.operators.models.ranker import Ranker, agreement, judged_pairs
from shardloom.plans.shards import quarantine_members
from shardloom.runtime import storage
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import cached, checkpoint
from shardloom.sources.tables import range_partition_for_write, write_table


def train_naive_bayes_model(
    docs: DataFrame, labels: DataFrame, output_dir: Location, smoothing: float = 1.0
) -> DataFrame:
    """Train and save a naive Bayes ``model``; write and return its ``predictions`` for all docs."""
    model_dir = storage.join(output_dir, "model")
    labelled = with_topics(docs.select("doc_id", "text"), labels)
    NaiveBayesModel.fit(labelled.filter("in_training"), smoothing).save(model_dir)
    model = NaiveBayesModel.load(docs.sparkSession, model_dir)
    predictions = model.predict(labelled, keep=["doc_id", "in_training"])
    return write_table(predictions, storage.join(output_dir, "predictions"))


def classify_shards(
    members: DataFrame, model_dir: Location, output_dir: Location
) -> DataFrame:
    """Classify documents with a saved naive Bayes model, partitioning the output by shard."""
    model = NaiveBayesModel.load(members.sparkSession, model_dir)
    with cached(decode_members(members)) as decoded:
        quarantine_members(decoded, output_dir)
        predictions = model.predict(get_documents(decoded), keep=[*MEMBER_KEY, "url"])
        partitioned = range_partition_for_write(checkpoint(predictions), *MEMBER_KEY)
        return write_table(
            partitioned, storage.join(output_dir, "predictions"), "shard"
        )


def train_logistic_model(
    docs: DataFrame,
    labels: DataFrame,
    output_dir: Location,
    classifier: type[EmbeddingClassifier | TermClassifier],
) -> DataFrame:
    """Like ``train_naive_bayes_model``, but train one of the logistic classifiers.

    Accuracy on the held-out documents is written to ``held_out.json``.
    """
    model_dir = storage.join(output_dir, "model")
    labelled = checkpoint(with_topics(docs, labels))
    classifier.fit(labelled).save(model_dir)
    model = classifier.load(docs.sparkSession, model_dir)
    scored = model.predict(labelled, keep=["doc_id", "topic", "in_training"])
    predictions = write_table(scored, storage.join(output_dir, "predictions"))
    storage.write_json(
        storage.join(output_dir, "held_out.json"), accuracy(held_out(predictions))
    )
    return predictions


def train_ranking_model(
    judgments: DataFrame, queries: DataFrame, vectors: DataFrame, output_dir: Location
) -> DataFrame:
    """Train a ranker, save it as ``model.json``, and return its score for every judged pair.

    Queries in fold 0 are held out. Ranking agreement on those queries, for both the ranker and
    the inner-product baseline, is written to ``held_out.json``.
    """
    model_path = storage.join(output_dir, "model.json")
    pairs = judged_pairs(judgments, queries, vectors)
    pairs = checkpoint(pairs.withColumn("held_out", fold_of("query_id") == 0))
    Ranker.fit(pairs.filter("NOT held_out")).save(model_path)
    scored = checkpoint(Ranker.load(model_path).score(pairs).drop("features"))
    report = agreement(scored.filter("held_out"), "score", "inner_product")
    storage.write_json(storage.join(output_dir, "held_out.json"), {"agreement": report})
    return scored.select("query_id", "doc_id", "grade", "held_out", "score")
