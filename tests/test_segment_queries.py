"""Tests comparing the clustering queries with brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from hearthwatt.queries.behaviour import ACTIVE_DAYS_SQL
from hearthwatt.queries.consumption import VALID_READINGS_SQL
from hearthwatt.queries.shapes import PROFILE_TEMPLATES_SQL
from tests import brute_force
from tests.support import FEATURES, assert_same_rows, find_queries_without_sql

RUN_AHEAD = find_queries_without_sql("segments", "shapes")


def test_segments_minimize_kmeans_cost_and_are_labelled_by_activity(tables):
    segments = tables.run("segment_meters").set_index("id")
    points = tables.scaled.to_numpy()
    assert list(segments.index) == list(tables.meters.index)
    cost = brute_force.cluster_cost(points, segments.cluster.to_numpy())
    assert cost <= 1.001 * brute_force.best_kmeans_cost(points, 2, n_starts=50)
    activity = tables.meters.active_day_rate.groupby(segments.cluster_label_name).mean()
    assert activity["RS"] <= activity["RP"]
    assert (segments.cluster_label == (segments.cluster_label_name == "RS")).all()
    assert_allclose(segments.reference_label, tables.meters.reference_label)


def test_cluster_profiles_match_segment_means(tables):
    profiles = tables.run("cluster_profiles")
    assert list(profiles.cluster_label_name) == ["RP", "RS"]
    assert list(profiles.n_meters) == list(np.bincount(tables.learned_labels))
    assert_allclose(
        profiles[FEATURES],
        tables.meters[FEATURES].groupby(tables.learned_labels).mean(),
        atol=1e-8,
    )


def test_segment_agreement_counts_only_valid_labels(tables):
    true_labels = tables.meters.reference_label[lambda label: label.isin([0, 1])]
    expected = brute_force.scores(true_labels, tables.learned_labels[true_labels.index])
    expected |= {"n_rp": (true_labels == 0).sum(), "n_rs": (true_labels == 1).sum()}
    assert tables.run("segment_agreement").to_dict("records") == [
        pytest.approx(expected)
    ]


def test_pca_projection_matches_svd(tables):
    components = np.linalg.svd(tables.scaled, full_matrices=False).Vh[:2]
    components *= np.sign(components[[0, 1], np.abs(components).argmax(axis=1)])[
        :, None
    ]
    projection = tables.run("pca_projection")
    assert_allclose(projection[["pc1", "pc2"]], tables.scaled @ components.T, atol=1e-7)
    assert list(projection.cluster_label) == list(tables.learned_labels)


def test_silhouette_sweep_approximates_reference_cost_for_every_k(tables):
    sweep = tables.run("silhouette_sweep")
    points = tables.scaled.to_numpy()
    assert list(sweep.k) == list(range(2, 9))
    for row in sweep.itertuples():
        sizes = list(row.cluster_sizes)
        assert (
            len(sizes) == row.k
            and sizes == sorted(sizes, reverse=True)
            and min(sizes) > 0
        )
        assert sum(sizes) == row.n_meters == len(points)
        assert row.cost == pytest.approx(
            brute_force.best_kmeans_cost(points, row.k, n_starts=30), rel=0.08
        )
    two_segment_scores = brute_force.silhouettes(
        points, tables.learned_labels.to_numpy()
    )
    assert sweep.silhouette_score[0] == pytest.approx(
        two_segment_scores.mean(), abs=0.005
    )


def test_silhouette_of_labels_is_exact(tables):
    labels = tables.meters.reference_label_name.dropna()
    points = tables.scaled.loc[labels.index].to_numpy()
    scores = pd.Series(brute_force.silhouettes(points, labels.to_numpy()), labels.index)
    result = tables.run("silhouette_of_labels")
    assert list(result.scope) == ["RP", "RS", "all"]
    assert list(result.n_meters) == [*scores.groupby(labels).size(), len(scores)]
    assert_allclose(
        result.silhouette_score,
        [*scores.groupby(labels).mean(), scores.mean()],
        atol=1e-10,
    )


def test_approx_silhouette_of_reference_clusters_is_close_to_exact(tables):
    clusters = tables.meters.reference_cluster.dropna()
    points = tables.scaled.loc[clusters.index].to_numpy()
    scores = pd.Series(
        brute_force.silhouettes(points, clusters.to_numpy()), clusters.index
    )
    result = tables.run("approx_silhouette")
    assert list(result.n_meters) == list(scores.groupby(clusters).size())
    assert_allclose(result.group_score, scores.groupby(clusters).mean(), atol=0.01)
    assert_allclose(result.overall_score, scores.mean(), atol=0.005)


def test_refined_labels_match_lloyd_algorithm_initialized_from_class_means(tables):
    reference_labels = tables.meters.reference_label
    points = tables.scaled.to_numpy()
    initial_centres = np.array(
        [points[reference_labels == label].mean(axis=0) for label in (0, 1)]
    )
    clusters, centres, n_assignments = brute_force.run_lloyd(points, initial_centres)
    result = tables.run("refine_supplied_labels")
    assert list(result.refined_label) == list(clusters)
    assert set(result.n_rounds) == {n_assignments}
    assert list(result.is_changed) == list(
        reference_labels.isin([0, 1]) & (reference_labels != clusters)
    )
    assert_allclose(
        result.distance, np.linalg.norm(points - centres[clusters], axis=1), atol=1e-7
    )


def test_daily_shape_clustering_cost_is_close_to_brute_force(tables):
    days = tables.sql(
        f"""
        SELECT id, date, list(watts ORDER BY slot) AS slots
        FROM (SELECT id, date, slot, sum(watts) AS watts FROM ({VALID_READINGS_SQL}) GROUP BY ALL)
        GROUP BY id, date HAVING count(watts) = 48 AND min(watts) >= 0 AND sum(watts) > 0"""
    )
    slots = np.stack(days.slots)
    shapes = slots / slots.sum(axis=1, keepdims=True)
    result = tables.run("daily_shape_clusters")
    assert result[["id", "date"]].equals(days[["id", "date"]])
    assert list(result.peak_slot) == list(slots.argmax(axis=1))
    assert set(result.shape_cluster) == set(range(8))
    means = pd.DataFrame(shapes).groupby(result.shape_cluster).transform("mean")
    assert_allclose(result.daily_kwh, slots.sum(axis=1) / 2000)
    assert_allclose(result.distance, np.linalg.norm(shapes - means, axis=1), atol=1e-10)
    assert (result.distance**2).sum() <= 1.05 * brute_force.best_kmeans_cost(
        shapes, 8, n_starts=10
    )


def test_segment_profile_templates_include_every_meter(tables):
    second_home_ids = list(tables.learned_labels[tables.learned_labels == 1].index)
    labels_sql = f"SELECT DISTINCT id, (id IN {second_home_ids})::INT AS label, 0 AS cluster FROM meter_readings"
    expected = tables.sql(
        f"WITH meter_labels AS ({labels_sql}) {PROFILE_TEMPLATES_SQL}"
    )
    result = tables.run("segment_profile_templates")
    assert_same_rows(
        result, expected.rename(columns={"customer_type": "cluster_label"})
    )
