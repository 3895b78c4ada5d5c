"""Feature standardisation, principal component analysis and drift detection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hearthwatt.domain import METER_FEATURES
from hearthwatt.functions.sql import (
    array_of,
    literal,
    aliased_columns,
    explode_with_index,
    with_columns,
)
from hearthwatt.functions.vectors import weighted_sum
from hearthwatt.models.moments import compute_moments
from hearthwatt.sources import files

# A standard deviation this small relative to the mean is rounding error, so the column is treated as constant.
_ZERO_VARIANCE_TOLERANCE = 1e-15


@dataclass(frozen=True)
class Scaler:
    """Standardises columns using fitted means and population standard deviations.

    MLlib's StandardScaler is not used because it divides by the sample standard deviation and requires vectors.
    """

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str] = METER_FEATURES) -> Scaler:
        values = df.selectExpr(
            explode_with_index(array_of(columns), "index", "value")
        ).dropna()
        stats = (
            values.groupBy("index")
            .agg(*aliased_columns(mean="avg(value)", deviation="stddev_pop(value)"))
            .collect()
        )
        defaults = dict.fromkeys(columns, 0.0)
        return cls(
            means=defaults | {columns[index]: mean for index, mean, _ in stats},
            deviations=defaults
            | {columns[index]: stddev for index, _, stddev in stats},
        )

    def z_scores(self) -> dict[str, str]:
        """Return a SQL expression for each column's z-score; 0 for columns that were constant during fitting."""
        return {
            name: (
                f"({name} - {literal(mean)}) / {literal(stddev)}"
                if stddev > _ZERO_VARIANCE_TOLERANCE * abs(mean)
                else "0D"
            )
            for (name, mean), stddev in zip(
                self.means.items(), self.deviations.values(), strict=True
            )
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their z-scores."""
        return with_columns(df, **self.z_scores())

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_json(spark, f"{folder}/scaler.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Scaler:
        return cls(**files.read_json(spark, f"{folder}/scaler.json"))


def pca_projection(
    scaled: DataFrame, columns: Sequence[str] = METER_FEATURES, n_components: int = 2
) -> DataFrame:
    """Add `pc1`, `pc2`, ... by projecting already centred columns onto their principal axes.

    The sign of each axis is chosen so that its largest-magnitude loading is positive.
    """
    moments = compute_moments(scaled, columns)
    _, eigenvectors = np.linalg.eigh(
        moments.scatter if moments else np.eye(len(columns))
    )
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in eigenvectors.T[::-1][:n_components]
    ]
    return with_columns(
        scaled,
        **{f"pc{i}": weighted_sum(columns, axis) for i, axis in enumerate(axes, 1)},
    )


def feature_drift(scaler: Scaler, before: DataFrame, after: DataFrame) -> DataFrame:
    """Measure distribution drift between two sets of meters for each of the scaler's features.

    `mean_shift` is in units of the scaler's standard deviations. `stability_index` is the population stability index
    (PSI) over bins of half a standard deviation; above about 0.25, models fitted on `before` should be retrained.
    """
    stack_args = ", ".join(
        f"{literal(name)}, {z_score}" for name, z_score in scaler.z_scores().items()
    )
    unpivot_expr = f"stack({len(scaler.means)}, {stack_args}) AS (feature, z)"
    combined = before.selectExpr("false AS is_after", unpivot_expr).union(
        after.selectExpr("true", unpivot_expr)
    )
    bins = combined.groupBy(
        "feature", *aliased_columns(band="floor(2 * least(greatest(z, -3), 3))")
    ).agg(
        *aliased_columns(
            n_before="count_if(NOT is_after)", z_before="sum(IF(is_after, 0, z))"
        ),
        *aliased_columns(
            n_after="count_if(is_after)", z_after="sum(IF(is_after, z, 0))"
        ),
    )
    # Add a pseudocount of 0.5 to each bin so the PSI stays finite when a bin is empty on either side.
    share_exprs = {
        side: f"(n_{side} + 0.5D) / sum(n_{side} + 0.5D) OVER (PARTITION BY feature)"
        for side in ("before", "after")
    }
    metrics = aliased_columns(
        mean_shift="try_divide(sum(z_after), sum(n_after)) - try_divide(sum(z_before), sum(n_before))",
        stability_index="sum((after - before) * ln(after / before))",
    )
    return with_columns(bins, **share_exprs).groupBy("feature").agg(*metrics)
