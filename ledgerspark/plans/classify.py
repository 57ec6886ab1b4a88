"""Classifier jobs: features, training, scoring and the review queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.text import merchant_key
from ledgerspark.operators import classifier as nb
from ledgerspark.operators.edits import review_decisions
from ledgerspark.plans import common
from ledgerspark.session import output_dir, setting
from ledgerspark.sources.sinks import write_table


def trained_model(spark: SparkSession, ledger: DataFrame) -> nb.NaiveBayesModel:
    """Train on ``ledger`` and store the model tables; scoring then reads the
    stored tables instead of re-deriving the training plan."""
    return nb.classifier_train(ledger).save(output_dir(spark, "classifier_model"))


def tfidf_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF weights of the labelled training descriptions."""
    return nb.tfidf_features(common.table(spark, base_dir, "ledger"))[0]


def classifier_train_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive Bayes model trained on the ledger, as one (category, term) table."""
    return nb.model_table(nb.classifier_train(common.table(spark, base_dir, "ledger")))


def classifier_predict_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most probable category and its probability for every ledger row."""
    ledger = common.table(spark, base_dir, "ledger")
    return nb.classifier_predict(ledger, trained_model(spark, ledger))


def next_best_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best non-dismissed suggestion for every Uncategorized row."""
    ledger = common.table(spark, base_dir, "ledger")
    return nb.next_best_category(ledger, trained_model(spark, ledger)).select("seq", "suggestion", "confidence")


def review_queue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person's 50 most confident suggestions for review."""
    ledger = common.table(spark, base_dir, "ledger")
    return nb.review_queue(nb.next_best_category(ledger, trained_model(spark, ledger)))


def review_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retrain on the ledger, keep the model tables, score Uncategorized
    rows without their dismissed classes and write every person's queue."""
    ledger = common.table(spark, base_dir, "ledger")
    model = trained_model(spark, ledger)
    queue = nb.review_queue(nb.next_best_category(ledger, model))
    return write_table(queue, output_dir(spark, "review_queue"))


def review_decisions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirm edits from every person's review queue and the categories and
    exclusions that were chosen while reviewing it."""
    ledger = common.table(spark, base_dir, "ledger")
    queue = nb.review_queue(nb.next_best_category(ledger, trained_model(spark, ledger)))
    group = (queue.join(ledger.select("seq", "description"), "seq")
             .select("seq", "txn_id", merchant_key(F.col("description")).alias("merchant"), "suggestion"))
    stored = common.table(spark, base_dir, "review_overrides")
    chosen = F.trim("category")
    decisions = (stored.groupBy("seq").agg(F.max_by(F.struct("category", "excluded"), "decided_at").alias("d"),
                                           F.max("decided_at").alias("decided_at"))
                 .select("seq", "decided_at", "d.*")
                 .select("seq", "decided_at", "excluded", F.when(chosen != "", chosen).alias("override")))
    return review_decisions(group, decisions, key="seq")


def classifier_backtest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well a model trained on the past labels what came after, per
    category."""
    past, later = nb.backtest_rows(common.table(spark, base_dir, "ledger"), setting(spark, "test_from"))
    return nb.backtest_scores(later, trained_model(spark, past))
