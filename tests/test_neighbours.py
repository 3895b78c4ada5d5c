"""Tests comparing the nearest-neighbour meter search with a brute-force search."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from hearthwatt.models.neighbours import NeighbourSearch
from hearthwatt.session import materialize
from tests.support import to_sorted_pandas


def find_exact_neighbours(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and distances of each point's k nearest neighbours, excluding itself."""
    indices, distances = [], []
    for i, point in enumerate(points):
        all_distances = np.linalg.norm(points - point, axis=1).round(8)
        all_distances[i] = np.inf
        indices.append(
            np.argsort(all_distances, kind="stable")[: min(k, len(points) - 1)]
        )
        distances.append(all_distances[indices[-1]])
    return np.array(indices), np.array(distances)


def assert_neighbour_recall(
    result: pd.DataFrame, points: pd.DataFrame, share: float
) -> None:
    _, exact_distances = find_exact_neighbours(points.to_numpy(), 10)
    assert list(result.id) == list(points.index.repeat(exact_distances.shape[1]))
    assert result.equals(result.sort_values(["id", "distance", "neighbour_id"]))
    assert (
        not result.duplicated(["id", "neighbour_id"]).any()
        and (result.id != result.neighbour_id).all()
    )
    differences = (
        points.loc[result.id].to_numpy() - points.loc[result.neighbour_id].to_numpy()
    )
    assert_allclose(result.distance, np.linalg.norm(differences, axis=1), atol=1e-6)
    assert (
        result.distance.to_numpy().reshape(exact_distances.shape)
        <= exact_distances[:, -1:] + 1e-6
    ).mean() >= share
    assert result.distance.sum() <= 1.005 * exact_distances.sum()


@pytest.fixture(scope="module")
def search(table):
    def run_search(
        points: np.ndarray, n_partitions: int = 4, **settings
    ) -> pd.DataFrame:
        columns = [f"x{i}" for i in range(points.shape[1])]
        schema = ", ".join(["id bigint", *(f"{name} double" for name in columns)])
        meters = materialize(
            table(schema, [(i, *point) for i, point in enumerate(points)]).repartition(
                n_partitions
            )
        )
        return to_sorted_pandas(NeighbourSearch(**settings).neighbours(meters, columns))

    return run_search


def test_similar_meters_returns_neighbour_labels_and_kwh_differences(tables):
    result = tables.run("similar_meters")
    assert_neighbour_recall(result, tables.scaled, share=0.97)
    neighbours = tables.meters.loc[result.neighbour_id]
    query_meters = tables.meters.loc[result.id]
    assert_allclose(result.neighbour_label, neighbours.reference_label)
    assert_allclose(
        result.kwh_difference,
        query_meters.mean_daily_kwh.to_numpy() - neighbours.mean_daily_kwh,
        atol=1e-8,
    )


def test_search_probes_few_cells_when_a_third_of_points_are_duplicates(
    search, monkeypatch
):
    rng = np.random.default_rng(0)
    points = rng.standard_t(3, (4500, 6)) @ rng.normal(size=(6, 19))
    points[::3] = points[0]
    probed_fractions = []
    cells_for_recall = NeighbourSearch._cells_for_recall

    def spy_cells_for_recall(self, members, centres):
        probed_fractions.append(cells_for_recall(self, members, centres) / len(centres))
        return round(probed_fractions[-1] * len(centres))

    monkeypatch.setattr(NeighbourSearch, "_cells_for_recall", spy_cells_for_recall)
    result = search(points)
    assert_neighbour_recall(result, pd.DataFrame(points), share=0.98)
    assert (
        search(points, n_partitions=7, max_block_rows=100).equals(result)
        and max(probed_fractions) < 0.25
    )


def test_full_recall_is_exact_and_breaks_ties_by_id(search):
    points = np.random.default_rng(1).integers(4, size=(300, 3)).astype(float)
    indices, distances = find_exact_neighbours(points, 7)
    result = search(points, k=7, recall=1)
    assert list(result.neighbour_id) == list(indices.ravel()) and list(
        result.distance
    ) == list(distances.ravel())


@pytest.mark.parametrize("n_meters", [0, 1, 3])
def test_search_returns_all_other_meters_when_fewer_than_k(search, n_meters):
    result = search(np.zeros((n_meters, 2)))
    assert list(result.columns) == ["id", "position", "neighbour_id", "distance"]
    assert len(result) == n_meters * (n_meters - 1)
