"""Time series features and the temporal train/test split for the daily forecasters.

Lags and rolling statistics count a meter's observed days, not calendar days,
and never include the current day or future days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from hearthwatt.domain import HISTORY_DAYS
from hearthwatt.functions import calendar
from hearthwatt.functions.sql import (
    aliased_exprs,
    literal,
    aliased_columns,
    with_columns,
)
from hearthwatt.functions.values import label_name
from hearthwatt.operators.activity import METER_DATE_WINDOW

LAGS = (1, 2, 7, 14)
TRAIN_FRACTION = Fraction(4, 5)


def _mean_and_stddev_exprs(values: Sequence[str]) -> tuple[str, str]:
    """Build mean and sample stddev SQL, null if any input is. Shifting by the first value keeps constant series exact."""
    n, first = len(values), values[0]
    shifted_sum = " + ".join(f"({value} - {first})" for value in values[1:])
    sum_of_squares = " + ".join(f"pow({value} - {first}, 2)" for value in values[1:])
    return (
        f"({first} + ({shifted_sum}) / {n})",
        f"sqrt(({sum_of_squares} - pow({shifted_sum}, 2) / {n}) / {n - 1})",
    )


def _lag_exprs(
    lagged_values: Sequence[str], lags: Sequence[int] = LAGS
) -> dict[str, str]:
    return {f"lag_{lag}": lagged_values[lag - 1] for lag in lags}


def _rolling_exprs(lagged_values: Sequence[str]) -> dict[str, str]:
    mean_7, stddev_7 = _mean_and_stddev_exprs(lagged_values[:7])
    mean_14, _ = _mean_and_stddev_exprs(lagged_values[:14])
    return {
        "rolling_mean_7": mean_7,
        "rolling_std_7": stddev_7,
        "rolling_mean_14": mean_14,
    }


def series_feature_exprs(
    lagged_values: Sequence[str], date_expr: str
) -> dict[str, str]:
    """Build lag, rolling and calendar feature expressions for a date from the 14 prior daily values, latest first."""
    flags = {"is_weekend": f"int({calendar.is_weekend(date_expr)})"}
    return (
        _lag_exprs(lagged_values)
        | _rolling_exprs(lagged_values)
        | flags
        | calendar.cyclic_columns(date_expr)
    )


def _with_lagged_values(
    daily_df: DataFrame, n_days: int = HISTORY_DAYS
) -> tuple[DataFrame, list[str]]:
    lag_columns = {
        f"_past_{lag}": f"lag(daily_kwh, {lag}) OVER ({METER_DATE_WINDOW})"
        for lag in range(1, n_days + 1)
    }
    return with_columns(daily_df, **lag_columns), list(lag_columns)


def add_lag_features(daily_df: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add `lag_n`, the meter's consumption n observed days earlier."""
    lagged_df, lag_columns = _with_lagged_values(daily_df, max(lags))
    return with_columns(lagged_df, **_lag_exprs(lag_columns, lags)).drop(*lag_columns)


def add_rolling_features(daily_df: DataFrame) -> DataFrame:
    """Add the mean and stddev of the previous 7 days and the mean of the previous 14; null until the window is full."""
    lagged_df, lag_columns = _with_lagged_values(daily_df)
    return with_columns(lagged_df, **_rolling_exprs(lag_columns)).drop(*lag_columns)


def build_series_dataset(daily_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return consumption, history and calendar features and the `keep` columns for rows with 14 days of history."""
    lagged_df, lag_columns = _with_lagged_values(daily_df)
    feature_exprs = aliased_exprs(**series_feature_exprs(lag_columns, "date"))
    return lagged_df.filter(f"{lag_columns[-1]} IS NOT NULL").selectExpr(
        "id", "date", "daily_kwh", *feature_exprs, *keep
    )


def with_segments(daily_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Join the learned `cluster_label` and its name `customer_type_name`. Meters without a segment are dropped."""
    name_exprs = aliased_exprs(customer_type_name=label_name("cluster_label"))
    # The daily rows are already sorted by meter. Without the hint, Spark may underestimate them and broadcast them.
    return daily_df.join(
        segments_df.selectExpr("id", "cluster_label", *name_exprs).hint("merge"), "id"
    )


def forecast_dataset(daily_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Build the forecasters' training dataset: `build_series_dataset` output joined with each meter's segment."""
    return with_segments(build_series_dataset(daily_df), segments_df)


def get_recent_days(daily_df: DataFrame, value_column: str = "daily_kwh") -> DataFrame:
    """Collect up to 14 (`date`, `value_column`) structs per meter into `recent`, latest first."""
    latest_first = f"sort_array(collect_list(struct(date, {value_column})), false)"
    return daily_df.groupBy("id").agg(
        *aliased_columns(recent=f"slice({latest_first}, 1, {HISTORY_DAYS})")
    )


def build_next_day_features(recent_df: DataFrame) -> DataFrame:
    """Build next-day features for each meter that has a full 14 days in the output of `get_recent_days`."""
    next_date = "date_add(recent[0].date, 1)"
    lagged_values = [f"recent[{index}].daily_kwh" for index in range(HISTORY_DAYS)]
    feature_exprs = aliased_exprs(
        date=next_date, **series_feature_exprs(lagged_values, next_date)
    )
    return recent_df.filter(f"size(recent) = {HISTORY_DAYS}").selectExpr(
        "id", *feature_exprs
    )


def collect_distinct_dates(df: DataFrame) -> list[dt.date]:
    """Collect the distinct dates, ascending. The result size is bounded by the date range, regardless of meter count."""
    return sorted(row.date for row in df.select("date").distinct().collect())


def cutoff_date(
    dates: Sequence[dt.date], train_fraction: Fraction = TRAIN_FRACTION
) -> dt.date | None:
    """Return the last training date when the ascending `dates` are split at `train_fraction`."""
    return dates[int(len(dates) * train_fraction)] if dates else None


def temporal_split(
    df: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> DataFrame:
    """Add a `cutoff_date` shared by all meters, and `is_test` for the rows after it. Reads `df` twice."""
    cutoff = f"date({literal(cutoff_date(collect_distinct_dates(df), train_fraction))})"
    return with_columns(df, cutoff_date=cutoff, is_test=f"date > {cutoff}")
