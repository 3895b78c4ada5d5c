"""Row-wise vector operations on columns and fitted model parameters."""

from __future__ import annotations

from collections.abc import Iterable

from hearthwatt.functions.sql import literal
from hearthwatt.functions.sums import array_sum


def weighted_sum(
    columns: Iterable[str], weights: Iterable[float], intercept: float = 0.0
) -> str:
    """Return the dot product of `columns` and `weights`, plus `intercept`."""
    terms = [
        f"({column}) * {literal(weight)}"
        for column, weight in zip(columns, weights, strict=True)
    ]
    return f"({' + '.join([literal(intercept), *terms])})"


def euclidean_distance(left: str, right: str) -> str:
    """Return the Euclidean distance between two arrays of equal length."""
    return (
        f"sqrt({array_sum(f'zip_with({left}, {right}, (x, y) -> (x - y) * (x - y))')})"
    )


def nearest_row(point: str, matrix: Iterable[Iterable[float]]) -> str:
    """Return the zero-based index of the `matrix` row nearest to `point`, breaking ties by lowest index."""
    candidate = f"named_struct('distance', {euclidean_distance(point, 'centre')}, 'index', centre_no)"
    return f"array_min(transform({literal(matrix)}, (centre, centre_no) -> {candidate})).index"
