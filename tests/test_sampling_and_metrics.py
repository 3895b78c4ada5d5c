"""Tests for balanced sampling, evaluation metrics and model ranking."""

import pytest

from hearthwatt.operators import metrics, sampling
from hearthwatt.operators.labels import supplied_labels
from tests.support import to_sorted_pandas, assert_same_rows

RAW_LABELS_SCHEMA = "id bigint, label int, cluster int"


@pytest.mark.parametrize("smallest_class, n_test", [(60, 15), (34, 12), (4, 3), (1, 0)])
def test_holdout_size(smallest_class, n_test):
    assert sampling.compute_holdout_size(smallest_class) == n_test


def test_sampling_depends_on_seed_but_not_row_order_or_duplicates(table):
    rows = [(meter_id, meter_id % 3, 0) for meter_id in range(600)]
    labels = supplied_labels(table(RAW_LABELS_SCHEMA, rows))
    shuffled = supplied_labels(
        table(RAW_LABELS_SCHEMA, rows[::-1] + rows[:50]).repartition(7)
    )
    assert_same_rows(
        sampling.balanced_holdout(labels), sampling.balanced_holdout(shuffled)
    )
    cohort = to_sorted_pandas(sampling.balanced_cohort(labels))
    assert_same_rows(sampling.balanced_cohort(shuffled), cohort)
    assert set(to_sorted_pandas(sampling.balanced_cohort(labels, seed=1)).id) != set(
        cohort.id
    )
    assert len(cohort) == 120 and 240 < cohort.id.mean() < 360


@pytest.mark.parametrize(
    "cells, expected",
    [
        (
            {(0, 0): 60, (1, 0): 43, (1, 1): 17, (2, 1): 5, (None, 0): 5},
            [0.641667, 0.641667, 1, 0.283333, 0.441558],
        ),
        ({(0, 0): 3, (0, 1): 1}, [0.75, 0.75, 0, 0, 0]),
        ({}, [0, 0, 0, 0, 0]),
    ],
)
def test_classification_metrics_and_confusion_matrix(table, cells, expected):
    predictions = table(
        "truth int, said int", [pair for pair, n in cells.items() for _ in range(n)]
    )
    (row,) = metrics.compute_classification_metrics(
        predictions, "truth", {"only": "said"}
    ).collect()
    assert [row[name] for name in metrics.SCORES] == pytest.approx(expected, abs=1e-6)
    matrix = {
        (label, prediction): n
        for label, prediction, n in metrics.confusion_matrix(
            predictions, "truth", "said"
        ).collect()
    }
    assert matrix == {
        (label, prediction): cells.get((label, prediction), 0)
        for label in (0, 1)
        for prediction in (0, 1)
    }


def test_rank_models_breaks_ties_by_list_order(table):
    errors = table(
        "model string, rmse double", [("a", 1.0), ("b", 1.0), ("c", 1.0 + 1e-12)]
    )
    assert list(
        to_sorted_pandas(metrics.rank_models(errors, "rmse", ["c", "b", "a"])).position
    ) == [2, 1, 3]
    assert (
        metrics.get_best_model_name(
            metrics.rank_models(errors, "rmse", ["c", "b", "a"], tolerance=1e-9)
        )
        == "c"
    )
    assert (
        metrics.get_best_model_name(
            metrics.rank_models(errors.limit(0), "rmse", ["a"]), default="none"
        )
        == "none"
    )


def test_union_reports_preserves_columns_for_empty_input(spark):
    result = metrics.union_reports(spark, [], "model string, importance double")
    assert result.columns == ["model", "importance"] and result.isEmpty()
