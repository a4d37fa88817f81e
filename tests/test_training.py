"""Training, evaluation and model storage on the stored labelled examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from brandpulse.models import evaluation, training
from brandpulse.operators.scoring import LinearModel, argmax
from brandpulse.plans import training as jobs
from brandpulse.sources.tables import read_table


@pytest.fixture(scope="module")
def trained(spark, sf001):
    prepared, labels = training.prepare_sets(read_table(spark, sf001, "labelled_tweets"))
    return prepared, labels, training.train_model(prepared, labels)


def test_labels_are_fitted_by_frequency(spark, sf001, trained):
    _, labels, _ = trained
    counts = {r.label: r.train_count for r in jobs.index_labels(spark, sf001).collect()}
    assert labels == sorted(counts, key=lambda k: (-counts[k], k))


def test_accuracy_beats_majority(spark, trained):
    prepared, _, model = trained
    valid = prepared.where(F.col("split") == "validation")
    scored = model.pipeline.transform(valid.withColumnRenamed("clean_text", "text"))
    metrics = {r.metric: r.value for r in evaluation.metrics(
        evaluation.confusion_matrix(scored, "label", "predicted_label")).collect()}
    majority = valid.groupBy("label").count().agg(F.max("count")).first()[0] / valid.count()
    assert metrics["accuracy"] >= majority + 0.15
    assert metrics["weightedRecall"] == pytest.approx(metrics["accuracy"])


def test_exported_weights_reproduce_the_model(spark, trained):
    prepared, _, model = trained
    linear = LinearModel.from_table(model.weights(spark), stop_words=())
    valid = prepared.where(F.col("split") == "validation")
    scored = model.pipeline.transform(valid.withColumnRenamed("clean_text", "text"))
    check = scored.withColumn("w", linear.class_name(argmax(linear.margins(F.col("filtered")))))
    assert check.where(F.col("w") != F.col("predicted_label")).count() == 0


def test_saved_model_scores_as_before(spark, sf001):
    rows = jobs.save_and_reload_model(spark, sf001).collect()
    assert rows and all(r.prediction == r.reloaded_prediction for r in rows)
    assert {r.prediction for r in rows} <= {"Negative", "Positive", "Neutral", "Irrelevant"}


def test_vocabulary_order_and_bounds(spark, sf001):
    vocab = jobs.fit_vocabulary(spark, sf001).orderBy("term_index").collect()
    assert all(r.doc_freq >= 5 for r in vocab)
    keys = [(-r.term_count, r.term) for r in vocab]
    assert keys == sorted(keys) and [r.term_index for r in vocab] == list(range(len(vocab)))


def test_csv_round_trips_keep_every_value(spark, sf001):
    source = read_table(spark, sf001, "labelled_tweets")
    for back in (jobs.headered_csv_roundtrip(spark, sf001),
                 jobs.labelled_csv_scan(spark, sf001).toDF("tweet_id", "product", "label", "text", "split")):
        a = source.select("tweet_id", "product", "label", "text", "split")
        b = back.select(*a.columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_compare_classifiers(spark, sf001):
    got = {r.model: r for r in jobs.compare_classifiers(spark, sf001).collect()}
    assert set(got) == {"logistic_regression", "decision_tree", "random_forest"}
    labels = [r["count"] for r in jobs.prepare_training_sets(spark, sf001).where("split = 'validation'")
              .groupBy("label").count().collect()]
    majority = max(labels) / sum(labels)
    assert all(majority <= r.accuracy <= 1 and 0 < r.weighted_f1 <= 1 for r in got.values())
    assert got["logistic_regression"].accuracy >= majority + 0.15
