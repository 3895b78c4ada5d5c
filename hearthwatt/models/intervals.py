"""Prediction intervals for daily forecasts, using adaptive conformal prediction (Gibbs and Candès, 2021)."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hearthwatt.domain import SERIES_FEATURES
from hearthwatt.functions.sql import literal, aliased_columns, with_columns
from hearthwatt.models.linear import LinearModel
from hearthwatt.operators import history
from hearthwatt.session import materialize, create_small_dataframe

LEVEL = 0.9
FITTED_FRACTION = Fraction(3, 5)

# Calibration window in dates, and the step size for updating the quantile level from each date's coverage error.
_CALIBRATION_DATES = 14
_CORRECTION = 0.25

# Errors are counted in log-spaced bins that grow by 2%, from about 0.001 to 10,000 times the volatility scale.
_GROWTH, _LOWEST_BIN, _N_BINS = 1.02, -350, 820


def forecast_intervals(series_df: DataFrame, level: float = LEVEL) -> DataFrame:
    """Return linear forecasts and intervals with target coverage `level` for the test rows of `build_series_dataset`.

    The model is fitted on the first 60% of the dates. Each later date's interval width is a quantile of the errors
    on the preceding dates; the quantile level increases after undercoverage and decreases after overcoverage.
    Actuals from the same or later dates are never used. Intervals are wider for meters with high volatility over
    the previous week, and null on dates with no earlier errors to calibrate on.
    """
    series_df = materialize(series_df)
    dates = history.collect_distinct_dates(series_df)
    fit_cutoff, test_cutoff = (
        literal(history.cutoff_date(dates, f))
        for f in (FITTED_FRACTION, history.TRAIN_FRACTION)
    )
    model = LinearModel.fit(
        series_df.filter(f"date <= {fit_cutoff}"), SERIES_FEATURES, "daily_kwh"
    )
    holdout_df = model.predict(series_df.filter(f"date > {fit_cutoff}"), "prediction")
    scored_df = with_columns(
        holdout_df, miss="abs(prediction - daily_kwh)", unsteadiness="1 + rolling_std_7"
    )

    error_bin = f"least(greatest(ceil(log({_GROWTH}D, miss / unsteadiness)) - ({_LOWEST_BIN}), 0), {_N_BINS - 1})"
    # Safe to collect and broadcast: these tables are bounded by the number of dates, regardless of the meter count.
    histograms = defaultdict(lambda: np.zeros(_N_BINS))
    for date, bin_index, count in (
        scored_df.groupBy("date", *aliased_columns(error_bin=error_bin))
        .count()
        .collect()
    ):
        histograms[date][bin_index] = count
    widths_df = create_small_dataframe(
        series_df.sparkSession,
        _interval_widths(histograms, level).items(),
        "date date, width double",
    )

    test_df = scored_df.filter(f"date > {test_cutoff}").join(
        broadcast(widths_df), "date", "left"
    )
    return with_columns(test_df, margin="width * unsteadiness").selectExpr(
        "id",
        "date",
        "daily_kwh",
        "prediction",
        "prediction - margin AS lower_kwh",
        "prediction + margin AS upper_kwh",
        "miss <= margin AS is_covered",
    )


def _interval_widths(
    histograms: dict[dt.date, np.ndarray], level: float
) -> dict[dt.date, float]:
    """Compute the interval width for every date except the first from the error histograms of earlier dates."""
    dates = sorted(histograms)
    widths = {}
    quantile = level
    for index, date in enumerate(dates[1:], 1):
        calibration_dates = dates[max(0, index - _CALIBRATION_DATES) : index]
        cumulative_counts = np.mean(
            [histograms[day] for day in calibration_dates], axis=0
        ).cumsum()
        quantile_bin = int(
            cumulative_counts.searchsorted(
                np.clip(quantile, 0, 1) * cumulative_counts[-1]
            )
        )
        widths[date] = _GROWTH ** (_LOWEST_BIN + quantile_bin)
        coverage_deficit = (
            level * histograms[date].sum() - histograms[date][: quantile_bin + 1].sum()
        )
        quantile += _CORRECTION * coverage_deficit / cumulative_counts[-1]
    return widths
