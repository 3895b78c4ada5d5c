"""Means and covariances across multiple columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthwatt.functions.sql import aliased_exprs, array_of, aliased_columns
from hearthwatt.models.passes import as_matrix, point_expr, sum_over_batches


@dataclass(frozen=True)
class Moments:
    """Row count, column means and the scatter matrix (centred cross products) of a set of rows."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of rows."""
        n = self.n + other.n
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        return Moments(n, self.mean + delta * (other.n / n), scatter)


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], group_expr: str
) -> dict[int, Moments]:
    """Compute the moments of `columns` in two passes, grouped by the low-cardinality integer `group_expr`."""
    # Rounding error in avg() could give a constant column non-zero scatter, so use its exact value instead.
    mean_expr = array_of(
        f"double(IF(min({name}) = max({name}), min({name}), avg({name})))"
        for name in columns
    )
    groups = (
        df.groupBy(*aliased_columns(code=f"bigint({group_expr})"))
        .agg(*aliased_columns(n="count(*)", mean=mean_expr))
        .collect()
    )
    means = {row.code: np.array(row.mean) for row in groups}

    def compute_cross_products(batch: pa.RecordBatch) -> np.ndarray:
        points = as_matrix(batch["point"])
        codes = batch["code"].to_numpy()
        centred = (
            points[codes == code] - group_mean for code, group_mean in means.items()
        )
        return np.ravel([rows.T @ rows for rows in centred])

    points = df.selectExpr(
        *aliased_exprs(code=f"bigint({group_expr})", point=point_expr(columns))
    )
    scatters = sum_over_batches(points, compute_cross_products).reshape(
        -1, len(columns), len(columns)
    )
    return {
        row.code: Moments(row.n, means[row.code], scatter)
        for row, scatter in zip(groups, scatters, strict=True)
    }


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute the moments of `columns` over all rows, or return None if `df` is empty."""
    return compute_moments_by_group(df, columns, "0").get(0)
