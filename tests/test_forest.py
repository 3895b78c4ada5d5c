"""Tests for random forests: synthetic signal recovery, outlier handling and model persistence."""

import numpy as np
import pytest

from hearthwatt.models import forest as forests
from hearthwatt.models.forest import (
    ForestSettings,
    fit_classification_forest,
    fit_regression_forest,
)
from hearthwatt.models.predictors import load_predictor, save_predictor
from hearthwatt.session import get_heap_bytes_per_task, materialize
from tests.brute_force import rmse
from tests.support import to_sorted_pandas

FEATURE_COLUMNS = ["a", "b", "noise"]
SETTINGS = ForestSettings(n_trees=30, max_depth=7)


@pytest.fixture(scope="module")
def planted(table):
    rng = np.random.default_rng(1)
    a, b, noise = rng.uniform(-1, 1, (3, 24_000))
    signal = 10 * (a > 0.25) + 5 * b * (a < 0)
    rows = zip(range(24_000), a, b, noise, signal, rng.normal(signal, 0.5), strict=True)
    return materialize(
        table(
            "id bigint, a double, b double, noise double, signal double, y double", rows
        )
    )


@pytest.fixture(scope="module")
def forest(planted):
    return fit_regression_forest(
        planted.where("id < 22000"), FEATURE_COLUMNS, "y", ["id"], SETTINGS
    )


def predict_held_out(model, planted):
    return to_sorted_pandas(model.predict(planted.where("id >= 22000"), "prediction"))


def test_forest_recovers_synthetic_signal(planted, forest):
    held_out = predict_held_out(forest, planted)
    assert rmse(held_out.prediction - held_out.signal) < 0.1 * held_out.signal.std()
    trees = [tree for subforest in forest.groves for tree in subforest.trees]
    assert [tree.depth for tree in trees] == [7] * 30
    assert len({tree.toDebugString.partition("\n")[2] for tree in trees}) == 30
    importances = forest.importances()
    assert importances["a"] > importances["b"] > importances["noise"]


def test_trees_bootstrap_from_all_rows_and_reloaded_predictions_match(
    spark, planted, forest, tmp_path
):
    save_predictor(spark, "forest", forest, str(tmp_path))
    root_nodes_df = spark.read.parquet(str(tmp_path / "grove-*" / "data")).where(
        "nodeData.id = 0"
    )
    assert [
        row[0] for row in root_nodes_df.select("nodeData.rawCount").collect()
    ] == pytest.approx([22_000] * 30, rel=0.04)
    _, loaded_model = load_predictor(spark, str(tmp_path))
    assert predict_held_out(loaded_model, planted).equals(
        predict_held_out(forest, planted)
    )


def test_forest_is_independent_of_input_partitioning(planted, forest):
    refitted_model = fit_regression_forest(
        planted.where("id < 22000").repartition(5, "b"),
        FEATURE_COLUMNS,
        "y",
        ["id"],
        SETTINGS,
    )
    assert predict_held_out(refitted_model, planted).equals(
        predict_held_out(forest, planted)
    )


def test_larger_memory_budget_fits_same_forest_in_fewer_jobs(
    spark, planted, forest, monkeypatch
):
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    job_counts = []
    for budget_mb in (1, 64):
        monkeypatch.setattr(forests, "pass_megabytes", lambda _: budget_mb)
        first_job_id = scheduler.nextJobId()
        refitted_model = fit_regression_forest(
            planted.where("id < 22000"), FEATURE_COLUMNS, "y", ["id"], SETTINGS
        )
        job_counts.append(scheduler.nextJobId() - first_job_id)
        assert predict_held_out(refitted_model, planted).equals(
            predict_held_out(forest, planted)
        )
    assert job_counts[1] < job_counts[0]


def test_memory_budget_scales_with_heap_and_large_tables_use_one_subforest(spark):
    assert [
        forests.pass_megabytes(heap_mb << 20) for heap_mb in (50, 800, 100_000)
    ] == [16, 100, 512]
    assert 50 << 20 < get_heap_bytes_per_task(spark) <= 3 << 30
    assert [
        forests.trees_per_subforest(200, n_partitions)
        for n_partitions in (1, 2, 4, 8, 5000)
    ] == [25, 50, 100, 200, 200]


def test_forest_isolates_rare_outliers_from_faulty_meter(planted):
    df = planted.selectExpr(
        "id", "IF(id < 20, 1e4, a) AS a", "b", "noise", "IF(id < 20, 1e4, y) AS y"
    )
    result = to_sorted_pandas(
        fit_regression_forest(df, FEATURE_COLUMNS, "y", ["id"], SETTINGS).predict(
            df, "prediction"
        )
    )
    assert (
        list(result.prediction[:20]) == pytest.approx([1e4] * 20)
        and result.prediction[20:].max() < 15
    )


def test_class_weights_rebalance_predicted_probabilities(planted):
    df = planted.selectExpr("*", "int(id % 10 = 0) AS is_rare")
    balanced_model = fit_classification_forest(
        df,
        FEATURE_COLUMNS,
        "is_rare",
        ["id"],
        ForestSettings(10, 1),
        "1D + 8 * is_rare",
    )
    assert predict_held_out(balanced_model, planted).prediction.mean() == pytest.approx(
        0.5, abs=0.02
    )


def test_fit_accepts_single_row_and_rejects_empty_input(planted):
    single_row_model = fit_regression_forest(
        planted.where("id = 0"), FEATURE_COLUMNS, "y", ["id"], ForestSettings(5, 3)
    )
    assert set(predict_held_out(single_row_model, planted).prediction) == {
        planted.where("id = 0").first().y
    }
    with pytest.raises(ValueError, match="at least one"):
        fit_regression_forest(planted.limit(0), FEATURE_COLUMNS, "y", ["id"], SETTINGS)
