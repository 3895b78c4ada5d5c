"""Queries that train and compare customer type classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.models import classifiers, scaling
from hearthwatt.operators.features import customer_features
from hearthwatt.operators.readings import (
    merge_day_totals,
    compute_day_totals,
    localize_readings,
)
from hearthwatt.plans import scoring, selection, training
from hearthwatt.queries import inputs
from hearthwatt.queries.behaviour import CUSTOMER_FEATURES_SQL
from hearthwatt.queries.labels import LOAD_LABELS_SQL
from hearthwatt.session import make_unique_path
from hearthwatt.sources.exports import readings_in
from hearthwatt.sources.tables import read_input, overwrite_table


def _classify_holdout(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    study = inputs.create_study(spark, data_dir, keep_days=False)
    predictions_df = classifiers.classify(study.trainer.fit(name), study.holdout)
    return predictions_df.select(
        "id", "reference_label", "is_test", "cluster_label", "probability", "prediction"
    )


def classify_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cluster labels for training and test meters with a class-balanced logistic regression."""
    return _classify_holdout(spark, data_dir, classifiers.LOGISTIC)


def classify_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cluster labels for training and test meters with a class-balanced random forest of 300 trees."""
    return _classify_holdout(spark, data_dir, classifiers.FOREST)


def classify_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cluster labels for training and test meters with an MLP (hidden layers of 32 and 16 units)."""
    return _classify_holdout(spark, data_dir, classifiers.NETWORK)


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three classifiers on a balanced holdout against reference and cluster labels, and save the best."""
    results = inputs.create_results(spark)
    training.publish_classifiers(
        inputs.create_study(spark, data_dir, keep_days=False), results
    )
    return results.read("compare_classifiers")


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrices for the segmentation and each classifier on the same test set."""
    study = inputs.create_study(spark, data_dir, keep_days=False)
    return classifiers.confusion_matrices(
        study.trainer.fit_all(), study.holdout.filter("is_test")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance for the logistic regression and random forest, flagging each model's top 12."""
    trainer = inputs.create_study(spark, data_dir, keep_days=False).trainer
    models = trainer.fit_all([classifiers.LOGISTIC, classifiers.FOREST])
    return classifiers.feature_importance(spark, models)


def classify_unlabelled_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled meters and predict the customer type of meters without a valid label."""
    predictions_df = classifiers.predict_missing_labels(
        inputs.create_study(spark, data_dir, keep_days=False).labelled_features
    )
    return predictions_df.select(
        "id", "reference_label", "n_days", "probability", "predicted_name"
    )


def rule_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate two rule-based second-home classifiers as baselines for the trained models."""
    return classifiers.rule_metrics(
        inputs.create_study(spark, data_dir, keep_days=False).labelled_features
    )


RULE_CLASSIFIER_METRICS_SQL = f"""
WITH answers AS (
    SELECT reference_label = 1 AS truth, unnest(['low_activity', 'long_gap']) AS model,
        unnest([active_day_rate < 0.6, max_gap_len >= 14]) AS answer
    FROM ({CUSTOMER_FEATURES_SQL}) JOIN ({LOAD_LABELS_SQL}) USING (id)
    WHERE reference_label IN (0, 1)
),
counts AS (
    SELECT model, count(*) FILTER (NOT truth AND NOT answer) AS tn, count(*) FILTER (NOT truth AND answer) AS fp,
        count(*) FILTER (truth AND NOT answer) AS fn, count(*) FILTER (truth AND answer) AS tp
    FROM answers
    GROUP BY model
)
SELECT *, (tn + tp) / (tn + fp + fn + tp) AS accuracy,
    list_avg([tn / nullif(tn + fp, 0), tp / nullif(tp + fn, 0)]) AS balanced_accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    row_number() OVER (ORDER BY f1 DESC, model <> 'low_activity') = 1 AS is_best
FROM counts
"""


def _load_incoming_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_day_totals(
        localize_readings(readings_in(read_input(spark, data_dir, "reading_files")))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift after merging new files, to indicate when the saved models need retraining."""
    study = inputs.create_unlabelled_study(spark, data_dir)
    current_features_df = customer_features(
        merge_day_totals(study.totals.union(_load_incoming_day_totals(spark, data_dir)))
    )
    return scaling.feature_drift(study.scaler, study.features, current_features_df)


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score existing and new meters after merging new files, using models saved before those files arrived."""
    study = inputs.create_study(spark, data_dir)
    results = inputs.create_results(spark)
    training.publish_segments(study, results)
    training.publish_classifiers(study, results)
    scores_df = scoring.rescore_meters(
        results, study.totals, _load_incoming_day_totals(spark, data_dir)
    )
    return overwrite_table(scores_df, make_unique_path(spark, "scores"))


def nested_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and select classifiers and forecasters with nested cross-validation to avoid optimistic scores."""
    return selection.run_nested_cross_validation(inputs.create_study(spark, data_dir))
