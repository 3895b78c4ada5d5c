"""Tests for scaling, clustering, silhouette scores and model persistence on synthetic and degenerate data."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from hearthwatt.domain import METER_FEATURES
from hearthwatt.models import classifiers
from hearthwatt.models.kmeans import KMeans
from hearthwatt.models.linear import LinearModel
from hearthwatt.models.predictors import Baseline, load_predictor, save_predictor
from hearthwatt.models.scaling import Scaler
from hearthwatt.models.segmentation import SegmentModel, refine_labels, silhouette_sweep
from hearthwatt.session import materialize
from tests import brute_force
from tests.support import to_sorted_pandas

POINTS_SCHEMA = "id bigint, kind int, x double, y double"


@pytest.fixture(scope="module")
def points_table(table):
    return lambda labels, points: materialize(
        table(POINTS_SCHEMA, [(i, labels[i], *point) for i, point in enumerate(points)])
    )


@pytest.fixture(scope="module")
def two_kinds_of_meter(table):
    """Return features for 90 meters, a third of which have a lower mean in every feature."""
    labels = (np.arange(90) % 3 == 0).astype(int)
    values = np.random.default_rng(2).normal(
        -3.0 * labels[:, None], 1, (90, len(METER_FEATURES))
    )
    schema = "id bigint, reference_label int, " + ", ".join(
        f"{name} double" for name in METER_FEATURES
    )
    return materialize(
        table(schema, [(i, labels[i], *row) for i, row in enumerate(values)])
    )


def test_scaler_uses_population_stddev_and_zeroes_constant_columns(table):
    df = table("a double, b double", [(1, 0.1), (3, 0.1)])
    scaler = Scaler.fit(df, ["a", "b"])
    assert to_sorted_pandas(scaler.transform(df)).values.tolist() == [[-1, 0], [1, 0]]
    assert tuple(scaler.transform(table("a double, b double", [(6, 9)])).first()) == (
        4,
        0,
    )


def test_linear_model_handles_constant_and_collinear_features(table):
    df = table(
        "a double, twice double, fixed double, y double",
        [(a, 2 * a, 0.3, 3 * a + 1) for a in range(6)],
    )
    model = LinearModel.fit(df, ["a", "twice", "fixed"], "y")
    predictions = to_sorted_pandas(model.predict(df, "prediction"))
    assert model.coefficients["fixed"] == 0
    assert_allclose(predictions.prediction, predictions.y)


def test_kmeans_isolates_single_outlier(points_table):
    rng = np.random.default_rng(3)
    points = np.vstack(
        [rng.normal(centre, 1, (1000, 2)) for centre in ([0, 0], [6, 0], [0, 6])]
        + [[300, 300]]
    )
    clustering = KMeans(
        points_table([0] * len(points), points), ["x", "y"], ["id"]
    ).best(4, 10)
    assert clustering.sizes.min() == 1 and clustering.sizes.sum() == len(points)
    assert clustering.cost == pytest.approx(
        brute_force.best_kmeans_cost(points, 4, 10), rel=1e-3
    )


def test_kmeans_caps_cluster_count_at_distinct_point_count(points_table):
    df = points_table([0] * 502, [(0, 0)] * 500 + [(1e-3, 0), (50, 0)])
    assert sorted(KMeans(df, ["x", "y"], ["id"]).best(8, 3).sizes) == [1, 1, 500]
    assert KMeans(df.limit(0), ["x", "y"], ["id"]).best(2, 3) is None


@pytest.fixture(scope="module")
def many_points():
    """Return points sampled from overlapping, heavy-tailed clusters of unequal size."""
    rng = np.random.default_rng(5)
    centres = rng.uniform(-8, 8, (6, 2))
    return centres[
        rng.choice(6, 21_000, p=[0.4, 0.25, 0.2, 0.1, 0.04, 0.01])
    ] + rng.standard_t(4, (21_000, 2))


def test_kmeans_on_large_input_matches_reference_cost_regardless_of_partitioning(
    points_table, many_points
):
    points_df = points_table([0] * len(many_points), many_points)
    original, repartitioned = (
        KMeans(df, ["x", "y"], ["id"]).best(2, 50)
        for df in (points_df, points_df.repartition(3, "y"))
    )
    assert original.sizes.sum() == len(
        many_points
    ) and original.cost <= 1.01 * brute_force.best_kmeans_cost(many_points, 2, 50)
    assert sorted(original.sizes) == sorted(
        repartitioned.sizes
    ) and original.cost == pytest.approx(repartitioned.cost)


def test_with_ties_to_primary_labels_equidistant_meter_as_primary_residence(table):
    model = SegmentModel(
        Scaler({"x": 0.0}, {"x": 1.0}), centres=[[-1.0], [1.0]], cluster_labels=[1, 0]
    )
    meters = table("id bigint, x double", [(0, -0.5), (1, 0.0), (2, 0.5)])
    assert list(
        to_sorted_pandas(model.with_ties_to_primary().assign(meters)).cluster_label
    ) == [1, 0, 0]


def test_segment_model_recovers_true_labels_and_round_trips(
    spark, two_kinds_of_meter, tmp_path
):
    model = SegmentModel.fit(two_kinds_of_meter)
    model.save(spark, str(tmp_path))
    assert SegmentModel.load(spark, str(tmp_path)) == model
    assert (
        model.assign(two_kinds_of_meter)
        .where("cluster_label != reference_label")
        .isEmpty()
    )


def test_save_and_load_preserves_predictions_for_all_predictor_types(
    spark, two_kinds_of_meter, tmp_path
):
    predictors = classifiers.Trainer(two_kinds_of_meter, "reference_label").fit_all()
    predictors |= {
        "line": LinearModel(0.5, {"n_runs": -1 / 3}),
        "baseline": Baseline("n_runs"),
    }
    for name, predictor in predictors.items():
        save_predictor(spark, name, predictor, str(tmp_path))
        loaded_name, loaded = load_predictor(spark, str(tmp_path))
        assert loaded_name == name
        assert (
            loaded.predict(two_kinds_of_meter, "p").collect()
            == predictor.predict(two_kinds_of_meter, "p").collect()
        )


def test_single_class_training_data_yields_constant_classifiers(
    spark, two_kinds_of_meter
):
    second_homes = two_kinds_of_meter.where("reference_label = 1")
    models = classifiers.Trainer(second_homes, "reference_label").fit_all()
    for classifier in models.values():
        predictions = classifiers.classify(classifier, two_kinds_of_meter)
        assert set(predictions.select("probability", "prediction").collect()) == {
            (1, 1)
        }
    assert (
        list(to_sorted_pandas(classifiers.feature_importance(spark, models)).importance)
        == [0] * 38
    )
    assert refine_labels(second_homes).isEmpty()
    assert classifiers.predict_missing_labels(
        two_kinds_of_meter.replace(0, 9, "reference_label")
    ).isEmpty()
