"""Vectorised operations on a column of points, using NumPy per Arrow batch and a Spark aggregation across batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hearthwatt.functions.sql import array_of, aliased_columns


def point_expr(coordinates: Sequence[str]) -> str:
    """Return a SQL expression that packs `coordinates` into a point, represented as an array of doubles."""
    return array_of(f"double({value})" for value in coordinates)


def as_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return pc.list_flatten(points).to_numpy().reshape(len(points), -1)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two matrices; exactly 0 for equal rows."""
    sq_norms = np.einsum("ij,ij->i", points, points)[:, None]
    sq_distances = (-2.0 * points) @ other_points.T
    sq_distances += sq_norms
    sq_distances += np.einsum("ij,ij->i", other_points, other_points)
    sq_distances[sq_distances < 1e-13 * sq_norms] = 0.0
    return sq_distances


def find_nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre. Ties go to the lowest index."""
    return (0.5 * (centres**2).sum(axis=1) - points @ centres.T).argmin(axis=1)


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the equal-length vectors `batch_fn(batch)` over all batches of `df`. Empty input gives an empty array."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches))
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"cell": np.arange(len(total)), "value": total})

    sums = (
        df.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .agg(*aliased_columns(value="sum(value)"))
    )
    return sums.toArrow().sort_by("cell")["value"].to_numpy()
