"""Least-squares regression fitted from the moments of the training data.

Moments from separate periods can be merged, so the same passes support any number of cutoffs. Solving with
a pseudo-inverse also handles constant and collinear inputs, which are common among calendar features.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hearthwatt.functions.sql import with_columns
from hearthwatt.functions.vectors import weighted_sum
from hearthwatt.models.moments import Moments, compute_moments

# Directions of the standardised inputs with less than this fraction of the largest variance are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """Linear model with an intercept and one coefficient per unscaled feature."""

    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str], target: str) -> LinearModel:
        """Fit ordinary least squares on all rows of `train`. If `train` is empty, the model predicts 0."""
        return cls.from_moments(compute_moments(train, [*features, target]), features)

    @classmethod
    def from_moments(
        cls, moments: Moments | None, features: Sequence[str], ridge: float = 0.0
    ) -> LinearModel:
        """Fit with the last column of `moments` as the target. `ridge` is a per-row L2 penalty on standardised coefficients."""
        if moments is None:
            return cls(0.0, dict.fromkeys(features, 0.0))
        norms = np.sqrt(np.diag(moments.scatter)[:-1])
        has_variance = norms > _COLLINEARITY_TOLERANCE * np.sqrt(
            moments.n
        ) * np.maximum(np.abs(moments.mean[:-1]), 1.0)
        scale = np.divide(1.0, norms, out=np.zeros_like(norms), where=has_variance)
        correlation = moments.scatter[:-1, :-1] * np.outer(
            scale, scale
        ) + ridge * np.eye(len(scale))
        slopes = scale * (
            np.linalg.pinv(correlation, _COLLINEARITY_TOLERANCE, hermitian=True)
            @ (scale * moments.scatter[:-1, -1])
        )
        intercept = moments.mean[-1] - slopes @ moments.mean[:-1]
        return cls(float(intercept), dict(zip(features, slopes.tolist(), strict=True)))

    def value(self, inputs: Mapping[str, str] | None = None) -> str:
        """Return a SQL expression for the prediction, using the feature columns or their replacements in `inputs`."""
        columns = [inputs[name] if inputs else name for name in self.coefficients]
        return weighted_sum(columns, self.coefficients.values(), self.intercept)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        return with_columns(df, **{output_col: self.value()})

    def save(self, spark: SparkSession, folder: str) -> dict:
        return asdict(self)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, **parameters) -> LinearModel:
        return cls(**parameters)
