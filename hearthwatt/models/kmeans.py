"""Multi-start k-means in which all starts share each pass over the data.

MLlib's KMeans runs one initialisation per fit, so 50 starts would scan the data 50 times per iteration.
Here a single pass samples the next k-means++ centre for every start, or runs a Lloyd iteration for
every start and every k. The lowest-cost result is kept for each k.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthwatt.domain import DEFAULT_SEED
from hearthwatt.functions import draws
from hearthwatt.functions.sql import aliased_exprs, aliased_columns
from hearthwatt.models.passes import (
    as_matrix,
    find_nearest_centre,
    point_expr,
    squared_distances,
    sum_over_batches,
)
from hearthwatt.session import materialize

MAX_STEPS = 300

# A start has converged when updating its centres reduces its cost by less than this fraction.
CONVERGENCE_TOLERANCE = 1e-4

# Relative centre shifts below this are floating-point noise caused by summation order.
_MIN_CENTRE_SHIFT = 1e-12


@dataclass(frozen=True)
class Clustering:
    """The result of assigning every row to the nearest of `centres`."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    cost: float
    """The sum of squared distances to the `means`."""

    @property
    def is_converged(self) -> bool:
        return (
            float(self.sizes @ ((self.means - self.centres) ** 2).sum(axis=1))
            <= CONVERGENCE_TOLERANCE * self.cost
        )

    @property
    def is_settled(self) -> bool:
        """True if the centres equal their cluster means, so another iteration would change nothing."""
        return np.abs(self.means - self.centres).max() <= _MIN_CENTRE_SHIFT * max(
            1.0, np.abs(self.centres).max()
        )


def lloyd_step(
    points_df: DataFrame, centre_sets: Sequence[np.ndarray]
) -> list[Clustering]:
    """Run one Lloyd iteration for each set of centres in a single pass over `point`. The input must be non-empty."""

    def compute_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
        points = as_matrix(batch["point"])
        point_stats = np.column_stack(
            [np.ones(len(points)), (points**2).sum(axis=1), points]
        )
        memberships = (
            find_nearest_centre(points, centres) == np.arange(len(centres))[:, None]
            for centres in centre_sets
        )
        return np.vstack(
            [membership @ point_stats for membership in memberships]
        ).ravel()

    end_offsets = np.cumsum([len(centres) for centres in centre_sets])
    totals = sum_over_batches(points_df.select("point"), compute_partial_sums).reshape(
        end_offsets[-1], -1
    )
    results = []
    for centres, cluster_stats in zip(
        centre_sets, np.split(totals, end_offsets[:-1]), strict=True
    ):
        sizes = cluster_stats[:, 0]
        sums_of_squares = cluster_stats[:, 1]
        sums = cluster_stats[:, 2:]
        # An empty cluster keeps its previous centre.
        means = np.divide(
            sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0
        )
        cost = max(0.0, float(sums_of_squares.sum() - sizes @ (means**2).sum(axis=1)))
        results.append(Clustering(centres, sizes.astype(np.int64), means, cost))
    return results


def run_lloyd_iterations(
    points_df: DataFrame, clustering: Clustering, max_steps: int = MAX_STEPS
) -> tuple[Clustering, int]:
    """Iterate until assignments stop changing, up to `max_steps`. Return the clustering and the iteration count."""
    n_steps = 0
    while n_steps < max_steps:
        (clustering,) = lloyd_step(points_df, [clustering.means])
        n_steps += 1
        if clustering.is_settled:
            break
    return clustering, n_steps


class KMeans:
    """Multi-start k-means over a DataFrame. `keys` identify a row and make initialisation independent of row order."""

    def __init__(
        self,
        df: DataFrame,
        coordinates: Sequence[str],
        keys: Sequence[str],
        seed: int = DEFAULT_SEED,
    ):
        columns = aliased_exprs(
            point=point_expr(coordinates), bits=draws.random_bits("kmeans", seed, *keys)
        )
        points_df = materialize(df.selectExpr(*columns))
        # coalesce(1) tells the planner there is a single partition, so Spark skips the shuffle in every pass.
        self.points = (
            points_df.coalesce(1)
            if points_df.rdd.getNumPartitions() == 1
            else points_df
        )

    def best(self, k: int, n_starts: int) -> Clustering | None:
        """Return the lowest-cost clustering, with k capped at the number of distinct points, or None for empty input."""
        seeds = self._seeds(k, n_starts)
        return self._cheapest(seeds, [len(seeds)])[len(seeds)] if seeds else None

    def best_per_k(
        self, k_values: Sequence[int], n_starts: int
    ) -> dict[int, Clustering]:
        """Return the lowest-cost of `n_starts` clusterings for each k below the number of distinct points."""
        seeds = self._seeds(max(k_values) + 1, n_starts)
        return self._cheapest(seeds, [k for k in k_values if k < len(seeds)])

    def _cheapest(
        self, seeds: list[np.ndarray], k_values: Sequence[int]
    ) -> dict[int, Clustering]:
        active_centres = [
            centres for k in k_values for centres in np.stack(seeds[:k], axis=1)
        ]
        finished: list[Clustering] = []
        for step in range(1, MAX_STEPS + 1):
            if not active_centres:
                break
            results = lloyd_step(self.points, active_centres)
            active_centres = []
            for result in results:
                if result.is_converged or result.is_settled or step == MAX_STEPS:
                    finished.append(result)
                else:
                    active_centres.append(result.means)
        finished.sort(key=lambda result: (not result.sizes.all(), result.cost))
        return {
            k: next(result for result in finished if len(result.centres) == k)
            for k in k_values
        }

    def _seeds(self, k: int, n_starts: int) -> list[np.ndarray]:
        """Return k rounds of k-means++ seeds, each with one seed per start; fewer if there are too few distinct points."""
        seeds: list[np.ndarray] = []
        while (
            len(seeds) < k
            and len(next_seeds := self._draw_seeds(seeds, n_starts)) == n_starts
        ):
            seeds.append(next_seeds)
        return seeds

    def _draw_seeds(
        self, previous_seeds: list[np.ndarray], n_starts: int
    ) -> np.ndarray:
        """Sample one point per start from all rows, weighted by squared distance to that start's nearest seed.

        Each row gets an exponentially distributed key with its weight as the rate, and the smallest key is selected.
        """

        def sample_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points, sample_keys = as_matrix(batch["point"]), -np.log1p(
                    -as_matrix(batch["draws"])
                )
                if previous_seeds:
                    weights = np.min(
                        [squared_distances(points, seeds) for seeds in previous_seeds],
                        axis=0,
                    )
                    sample_keys = np.divide(
                        sample_keys,
                        weights,
                        out=np.full_like(sample_keys, np.inf),
                        where=weights > 0,
                    )
                candidates = list(points[sample_keys.argmin(axis=0)])
                yield pa.record_batch(
                    {
                        "start": np.arange(n_starts),
                        "wait": sample_keys.min(axis=0),
                        "point": candidates,
                    }
                )

        uniform_expr = draws.uniform(f"xxhash64(bits, start, {len(previous_seeds)})")
        draws_df = self.points.selectExpr(
            "point",
            f"transform(sequence(1, {n_starts}), start -> {uniform_expr}) AS draws",
        )
        candidates_df = draws_df.mapInArrow(
            sample_candidates, "start bigint, wait double, point array<double>"
        )
        seeds_df = (
            candidates_df.filter("wait < double('inf')")
            .groupBy("start")
            .agg(*aliased_columns(point="min_by(point, wait)"))
        )
        return np.array([row.point for row in sorted(seeds_df.collect())])
