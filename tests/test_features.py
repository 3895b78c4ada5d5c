"""Tests for behavioural and forecast features, using hand-computed expected values."""

import datetime as dt
import math

import pytest

from hearthwatt.operators import activity, features, history
from tests.support import DAILY_SCHEMA, to_sorted_pandas, make_daily_rows

JANUARY_DAILY_ROWS = make_daily_rows(1, "2024-01-01", [0, 10, 20, 0, 0, 1, 30, 40])


def compute_first_meter_features(table, rows) -> dict:
    return to_sorted_pandas(
        features.customer_features(table(DAILY_SCHEMA, rows))
    ).to_dict("records")[0]


def test_customer_features_for_single_meter(table):
    expected = {
        "id": 1,
        "n_days": 8,
        "n_active_days": 4,
        "active_day_rate": 0.5,
        "n_runs": 2,
        "mean_run_len": 2,
        "max_run_len": 2,
        "mean_gap_len": 2,
        "max_gap_len": 3,
        "mean_daily_kwh": 12.625,
        "p95_daily_kwh": 36.5,
        "cv_daily_kwh": 1.243725,
        "active_rate_weekday": 0.5,
        "active_rate_weekend": 0.5,
        "mean_kwh_weekday": 11.666667,
        "mean_kwh_weekend": 15.5,
        "winter_minus_summer": 1,
        "seasonality_amp": 1,
        "r_global": 1,
        "r_mid": 0,
        "r_summer": 0,
        "r_winter": 1,
    }
    assert compute_first_meter_features(table, JANUARY_DAILY_ROWS) == pytest.approx(
        expected
    )


def test_seasonal_contrast_ignores_seasons_present_only_for_other_meters(table):
    other_meter_rows = make_daily_rows(2, "2024-04-01", [5]) + make_daily_rows(
        2, "2024-07-01", [5]
    )
    result = compute_first_meter_features(table, JANUARY_DAILY_ROWS + other_meter_rows)
    assert (
        result["seasonality_amp"],
        result["winter_minus_summer"],
        result["r_summer"],
    ) == (0, 0, 0)


def test_activity_threshold_uses_positive_days_and_is_inclusive(table):
    daily_df = table(
        DAILY_SCHEMA,
        JANUARY_DAILY_ROWS
        + make_daily_rows(2, "2024-01-01", [0, -1, 0])
        + make_daily_rows(3, "2024-01-01", [0.7] * 4),
    )
    assert list(
        to_sorted_pandas(activity.compute_activity_threshold(daily_df)).th_pdl
    ) == pytest.approx([8.2, math.nan, 0.7], nan_ok=True)
    assert list(
        to_sorted_pandas(
            activity.compute_activity_stats(activity.flag_active_days(daily_df))
        ).n_active_days
    ) == [4, 0, 4]


def test_missing_dates_do_not_break_streaks_or_count_as_gaps(table):
    flagged_df = activity.flag_active_days(
        table(
            DAILY_SCHEMA,
            make_daily_rows(1, "2024-01-01", [5, None, 5, 0, None, None, 0]),
        )
    )
    assert tuple(activity.compute_streak_stats(flagged_df).first()) == (
        1,
        1,
        2,
        2,
        2,
        2,
    )
    assert activity.find_absence_periods(flagged_df).collect() == [
        (1, dt.date(2024, 1, 4), dt.date(2024, 1, 7), 2, 4, 0, True)
    ]


def test_coefficient_of_variation_is_zero_for_single_day_or_zero_mean(table):
    daily_df = table(
        DAILY_SCHEMA,
        make_daily_rows(1, "2024-01-01", [3])
        + make_daily_rows(2, "2024-01-01", [0.1, 0.2, -0.3]),
    )
    assert list(
        to_sorted_pandas(
            features.compute_consumption_stats(activity.flag_active_days(daily_df))
        ).cv_daily_kwh
    ) == [0, 0]


def test_sanitize_features_replaces_null_and_non_finite_values_with_zero(table):
    df = table(
        "n int, x double", enumerate([None, math.nan, math.inf, -math.inf, -2.5])
    )
    assert list(to_sorted_pandas(features.sanitize_features(df, ["x"])).x) == [
        0,
        0,
        0,
        0,
        -2.5,
    ]


def test_forecast_dataset_requires_14_days_of_history(table):
    increasing_rows = make_daily_rows(
        1, "2024-01-01", [*range(1, 8), None, *range(8, 16)]
    )
    daily_df = table(
        DAILY_SCHEMA, increasing_rows + make_daily_rows(2, "2024-01-01", [9] * 15)
    )
    segments_df = table("id bigint, cluster_label int", [(1, 1)])
    (row,) = history.forecast_dataset(daily_df, segments_df).collect()
    assert (row.daily_kwh, row.lag_1, row.lag_2, row.lag_7, row.lag_14) == (
        15,
        14,
        13,
        8,
        1,
    )
    assert (
        row.rolling_mean_7,
        row.rolling_std_7,
        row.rolling_mean_14,
    ) == pytest.approx((11, 2.160247, 7.5))
    assert row.customer_type_name == "RS"


@pytest.mark.parametrize("n_dates, n_test_dates", [(10, 1), (11, 2), (5, 0), (0, 0)])
def test_temporal_split_includes_cutoff_date_in_training_set(
    table, n_dates, n_test_dates
):
    rows = make_daily_rows(1, "2024-01-01", [1] * n_dates) + make_daily_rows(
        2, "2024-01-01", [1] * n_dates
    )
    assert (
        history.temporal_split(table(DAILY_SCHEMA, rows)).where("is_test").count()
        == 2 * n_test_dates
    )
