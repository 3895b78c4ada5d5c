"""Active (occupied) and inactive day flags, and streaks of such days.

Each window partition holds one meter's daily rows, so its size is bounded by the date range
regardless of the number of readings. Streaks count observed days only: a missing date
neither breaks a streak nor counts as inactive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthwatt.functions.sql import (
    aliased_exprs,
    literal,
    aliased_columns,
    with_columns,
)
from hearthwatt.functions.values import ratio_or_zero

# A home is considered occupied on days that reach this quantile of its own positive daily consumption.
ACTIVITY_QUANTILE = 0.2

METER_DATE_WINDOW = "PARTITION BY id ORDER BY date"

# Per-meter aggregates over the output of `flag_active_days`.
ACTIVITY_AGGREGATES = {
    "n_days": "count(*)",
    "n_active_days": "count_if(is_active_day)",
    "active_day_rate": "count_if(is_active_day) / count(*)",
}

# Per-meter aggregates over the output of `with_streaks`. Runs are active streaks; gaps are inactive streaks.
STREAK_AGGREGATES = {
    "n_runs": "double(count_if(is_active_day AND streak_day = 1))",
    "mean_run_len": ratio_or_zero(
        "count_if(is_active_day)", "count_if(is_active_day AND streak_day = 1)"
    ),
    "max_run_len": "double(max(IF(is_active_day, streak_day, 0)))",
    "mean_gap_len": ratio_or_zero(
        "count_if(NOT is_active_day)", "count_if(NOT is_active_day AND streak_day = 1)"
    ),
    "max_gap_len": "double(max(IF(is_active_day, 0, streak_day)))",
}


def _threshold_expr(quantile: float) -> str:
    return f"percentile(IF(daily_kwh > 0, daily_kwh, NULL), {literal(quantile)})"


def compute_activity_threshold(
    daily_df: DataFrame, quantile: float = ACTIVITY_QUANTILE
) -> DataFrame:
    """Compute `th_pdl` per meter: the exact quantile of its positive `daily_kwh` values, or null if there are none."""
    return daily_df.groupBy("id").agg(
        *aliased_columns(th_pdl=_threshold_expr(quantile))
    )


def flag_active_days(
    daily_df: DataFrame,
    quantile: float = ACTIVITY_QUANTILE,
    by: Sequence[str] = ("id",),
) -> DataFrame:
    """Add the threshold `th_pdl` for each `by` group, and `is_active_day`, true for days at or above it."""
    threshold_df = with_columns(
        daily_df,
        th_pdl=f"{_threshold_expr(quantile)} OVER (PARTITION BY {', '.join(by)})",
    )
    return with_columns(
        threshold_df, is_active_day="coalesce(daily_kwh >= th_pdl, false)"
    )


def with_streaks(activity_df: DataFrame, by: Sequence[str] = ("id",)) -> DataFrame:
    """Add `streak_start` (a date), `streak_day` (1-based) and `is_last_day` to the output of `flag_active_days`."""
    window_spec = f"PARTITION BY {', '.join(by)} ORDER BY date"

    def streak_start_expr(column: str) -> str:
        return f"max(IF(_starts_streak, {column}, NULL)) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"

    boundaries_df = with_columns(
        activity_df,
        _day_no=f"bigint(row_number() OVER ({window_spec}))",
        _starts_streak=f"is_active_day IS DISTINCT FROM lag(is_active_day) OVER ({window_spec})",
        is_last_day=f"lead(date) OVER ({window_spec}) IS NULL",
    )
    streak_day = f"_day_no - {streak_start_expr('_day_no')} + 1"
    streaks_df = with_columns(
        boundaries_df, streak_start=streak_start_expr("date"), streak_day=streak_day
    )
    return streaks_df.drop("_day_no", "_starts_streak")


def compute_activity_stats(activity_df: DataFrame) -> DataFrame:
    """Compute `n_days`, `n_active_days` and `active_day_rate` per meter."""
    return activity_df.groupBy("id").agg(*aliased_columns(**ACTIVITY_AGGREGATES))


def compute_streak_stats(activity_df: DataFrame) -> DataFrame:
    """Compute the run count and the mean and maximum run and gap lengths per meter, or 0 if there are none."""
    return (
        with_streaks(activity_df)
        .groupBy("id")
        .agg(*aliased_columns(**STREAK_AGGREGATES))
    )


def find_absence_periods(activity_df: DataFrame) -> DataFrame:
    """Return one row per inactive streak. `is_open` is true if the streak includes the meter's last observed day."""
    inactive_df = (
        with_streaks(activity_df)
        .filter("NOT is_active_day")
        .withColumnRenamed("streak_start", "start_date")
    )
    return inactive_df.groupBy("id", "start_date").agg(
        *aliased_columns(
            end_date="max(date)",
            n_days="count(*)",
            n_calendar_days="datediff(max(date), start_date) + 1L",
            total_kwh="sum(daily_kwh)",
            is_open="bool_or(is_last_day)",
        )
    )


def get_current_streak(activity_df: DataFrame) -> DataFrame:
    """Return each meter's activity status on its latest day, with the start date and length of that streak."""
    streak_exprs = aliased_exprs(
        last_date="date",
        is_active="is_active_day",
        since_date="streak_start",
        streak_days="streak_day",
    )
    return (
        with_streaks(activity_df)
        .filter("is_last_day")
        .selectExpr("id", "th_pdl", *streak_exprs)
    )
