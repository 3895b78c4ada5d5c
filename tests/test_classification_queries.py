"""Validate the sampling and classification queries against brute-force references and held-out meters."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from hearthwatt.operators.metrics import CONFUSION_CELLS, SCORES
from hearthwatt.queries.loading import REFRESH_CUSTOMER_FEATURES_SQL
from tests import brute_force
from tests.support import FEATURES, find_queries_without_sql

RUN_AHEAD = find_queries_without_sql("classification", "labels", "segments")
QUERY_BY_MODEL = {
    "Logistic regression": "classify_logistic",
    "Random forest": "classify_forest",
    "MLP": "classify_mlp",
}


def test_cohort_has_equal_class_sizes(tables):
    cohort = tables.run("balanced_cohort")
    n_per_class = min(60, tables.labels.reference_label_name.value_counts().min())
    assert set(cohort.reference_label) == {0, 1} and cohort.id.is_unique
    for _, class_sample in cohort.groupby("reference_label"):
        assert list(class_sample.position) == list(range(1, n_per_class + 1))
        assert class_sample.id.is_monotonic_increasing
    assert list(cohort.reference_label_name) == list(
        tables.labels.reference_label_name[cohort.id]
    )


def test_holdout_balances_test_counts_and_training_weights(tables):
    holdout = tables.run("balanced_holdout")
    labels = tables.meters.reference_label_name.dropna()
    minority_count = labels.value_counts().min()
    n_test = min(max(12, minority_count // 4), minority_count - 1)
    assert list(holdout.id) == list(labels.index)
    assert list(holdout.groupby("reference_label").is_test.sum()) == [n_test, n_test]
    assert set(holdout.n_test_per_class) == {n_test}
    train = holdout[~holdout.is_test]
    assert_allclose(train.groupby("reference_label").class_weight.sum(), len(train) / 2)


@pytest.mark.parametrize("name", QUERY_BY_MODEL.values())
def test_classifiers_learn_segment_labels(tables, name):
    result = tables.run(name)
    assert result[["id", "is_test"]].equals(
        tables.run("balanced_holdout")[["id", "is_test"]]
    )
    assert list(result.cluster_label) == list(tables.learned_labels[result.id])
    assert (
        result.probability.between(0, 1).all()
        and (result.prediction == (result.probability > 0.5)).all()
    )
    accuracy = (
        (result.prediction == result.cluster_label).groupby(result.is_test).mean()
    )
    assert accuracy[False] >= 0.95 and accuracy[True] >= 0.8


def test_logistic_regression_converges_to_exact_optimum(tables):
    result = tables.run("classify_logistic").set_index("id")
    train = result[~result.is_test]
    features = tables.meters.loc[result.index, FEATURES]
    coefficients, probabilities = brute_force.fit_balanced_logistic(
        features.loc[train.index], train.cluster_label, features
    )
    assert_allclose(result.probability, probabilities, atol=1e-3)
    importance = (
        tables.run("feature_importance").set_index(["model", "feature"]).importance
    )
    assert_allclose(
        importance["Logistic regression"][FEATURES], np.abs(coefficients), atol=1e-3
    )


def test_feature_importances_are_ranked_per_model(tables):
    importances = tables.run("feature_importance")
    assert importances.groupby("model").size().to_dict() == {
        "Logistic regression": 19,
        "Random forest": 19,
    }
    assert importances[
        importances.model == "Random forest"
    ].importance.sum() == pytest.approx(1)
    assert list(importances[importances.feature == "r_global"].importance) == [0, 0]
    for _, ranked in importances.sort_values(
        ["importance", "feature"], ascending=[False, True]
    ).groupby("model"):
        assert list(ranked.position) == list(range(1, 20))
        assert list(ranked.is_top) == [True] * 12 + [False] * 7


def test_comparison_metrics_match_individual_classifier_queries(tables):
    comparison = tables.run("compare_classifiers").set_index("model")
    for model, query_name in QUERY_BY_MODEL.items():
        test, row = tables.run(query_name).query("is_test"), comparison.loc[model]
        assert row.n_test == len(test)
        for prefix, true_labels in (
            ("target", test.cluster_label),
            ("reference", test.reference_label),
        ):
            expected = brute_force.scores(true_labels, test.prediction)
            assert [row[f"{prefix}_{score}"] for score in SCORES] == pytest.approx(
                [expected[s] for s in SCORES]
            )
        assert [row[cell] for cell in CONFUSION_CELLS] == [
            expected[cell] for cell in CONFUSION_CELLS
        ]
    ranking = sorted(QUERY_BY_MODEL, key=lambda model: -comparison.reference_f1[model])
    assert list(comparison.position[ranking]) == [1, 2, 3]
    assert list(comparison.is_best[ranking]) == [True, False, False]


def test_model_trained_on_labelled_meters_classifies_unlabelled_meters(tables):
    is_labelled = tables.meters.reference_label.isin([0, 1])
    train = tables.meters[is_labelled]
    unlabelled = tables.meters[~is_labelled]
    _, probabilities = brute_force.fit_balanced_logistic(
        train[FEATURES], train.reference_label, unlabelled[FEATURES]
    )
    result = tables.run("classify_unlabelled_meters")
    assert list(result.id) == list(unlabelled.index)
    assert_allclose(result.probability, probabilities, atol=1e-3)
    assert list(result.predicted_name) == [
        "RS" if probability > 0.5 else "RP" for probability in result.probability
    ]


def test_saved_models_score_new_and_changed_meters_without_refitting(tables):
    scores = tables.run("score_with_saved_models").set_index("id")
    current_features = tables.sql(REFRESH_CUSTOMER_FEATURES_SQL).set_index("id")
    assert scores[["n_days", "is_refreshed"]].equals(
        current_features[["n_days", "is_refreshed"]]
    )
    assert_allclose(scores.previous_label, tables.learned_labels.reindex(scores.index))

    centroids = tables.scaled.groupby(tables.learned_labels).mean().to_numpy()
    points = brute_force.standardize(
        current_features[FEATURES], tables.meters[FEATURES]
    ).to_numpy()
    assert list(scores.cluster_label) == list(
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    )

    (best_model,) = tables.run("compare_classifiers").query("is_best").model
    previous_predictions = (
        tables.run(QUERY_BY_MODEL[best_model]).set_index("id").prediction
    )
    unchanged_ids = previous_predictions.index.difference(
        scores.index[scores.is_refreshed]
    )
    assert set(scores.model) == {best_model}
    assert list(scores.prediction[unchanged_ids]) == list(
        previous_predictions[unchanged_ids]
    )


def test_nested_selection_tests_only_best_validation_candidate(tables):
    report = tables.run("nested_model_selection")
    assert set(report.task) == {"classification", "forecasting"}
    for (task, _), fold in report.groupby(["task", "fold"]):
        best_score = (
            fold.validation_score.max()
            if task == "classification"
            else fold.validation_score.min()
        )
        assert list(fold[fold.is_selected].validation_score) == [best_score]
        assert (fold.test_score.notna() == fold.is_selected).all()
    assert_allclose(
        report.nested_score, report.groupby("task").test_score.transform("mean")
    )

    selected = report[report.is_selected & (report.task == "classification")]
    assert selected.n_test.sum() == tables.meters.reference_label_name.count()
    assert selected.n_train.sum() == 2 * len(tables.meters)
    assert selected.test_score.mean() > 0.3


def test_confusion_matrices_count_test_meters_per_model(tables):
    predictions = {
        model: tables.run(query_name).query("is_test")
        for model, query_name in QUERY_BY_MODEL.items()
    }
    predictions["Segments"] = predictions["MLP"].assign(
        prediction=lambda df: df.cluster_label
    )
    matrices = tables.run("confusion_matrices").groupby("model").n.agg(list)
    for model, test in predictions.items():
        expected = brute_force.scores(test.reference_label, test.prediction)
        assert matrices[model] == [expected[cell] for cell in CONFUSION_CELLS]


def test_drift_compares_features_before_and_after_refresh(tables):
    drift = tables.run("feature_drift").set_index("feature")
    refreshed = brute_force.standardize(
        tables.sql(REFRESH_CUSTOMER_FEATURES_SQL)[FEATURES], tables.meters[FEATURES]
    )
    assert_allclose(drift.mean_shift[FEATURES], refreshed.mean(), atol=1e-8)
    for feature in FEATURES:
        histograms = [
            np.floor(2 * df[feature].clip(-3, 3)).value_counts()
            for df in (tables.scaled, refreshed)
        ]
        counts = pd.concat(histograms, axis=1).fillna(0).to_numpy() + 0.5
        baseline, current = (counts / counts.sum(axis=0)).T
        assert drift.stability_index[feature] == pytest.approx(
            (current - baseline) @ np.log(current / baseline)
        )
