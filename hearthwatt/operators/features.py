"""Per-meter behavioural features derived from daily energy consumption."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from hearthwatt.domain import METER_FEATURES, SEASONS
from hearthwatt.functions import calendar
from hearthwatt.functions.sql import literal, aliased_columns, with_columns
from hearthwatt.functions.values import finite_or, ratio_or_zero
from hearthwatt.operators.activity import (
    ACTIVITY_AGGREGATES,
    STREAK_AGGREGATES,
    flag_active_days,
    with_streaks,
)
from hearthwatt.operators.ranking import with_global_row_number
from hearthwatt.session import materialize

# Added to a meter's mean consumption so that the season ratios of an idle meter are 0.
_RATIO_EPSILON = 1e-9

# Snap the mean to exactly 0 when positive and negative values cancel, to avoid dividing by a rounding error.
_MEAN_ENERGY = (
    "IF(abs(avg(daily_kwh)) > 1e-14 * avg(abs(daily_kwh)), avg(daily_kwh), 0)"
)

_CONSUMPTION_AGGREGATES = {
    "mean_daily_kwh": _MEAN_ENERGY,
    "p95_daily_kwh": "percentile(daily_kwh, 0.95D)",
    "cv_daily_kwh": ratio_or_zero("stddev_samp(daily_kwh)", _MEAN_ENERGY),
}
_WEEK_AGGREGATES = {
    f"{metric}_{day_type}": f"coalesce(avg({value}) FILTER (WHERE {calendar.is_weekend('date')} = {flag}), 0)"
    for metric, value in (
        ("active_rate", "double(is_active_day)"),
        ("mean_kwh", "daily_kwh"),
    )
    for day_type, flag in (("weekday", "false"), ("weekend", "true"))
}
_SEASON_AGGREGATES = {
    name: f"avg(daily_kwh) FILTER (WHERE {calendar.season('date')} = '{name}')"
    for name in SEASONS
}


def add_calendar_features(daily_df: DataFrame) -> DataFrame:
    """Add `dow` (Monday is 0), `month`, `is_weekend` and `season`."""
    return with_columns(
        daily_df,
        dow="weekday(date)",
        month="month(date)",
        is_weekend=calendar.is_weekend("date"),
        season=calendar.season("date"),
    )


def add_cyclic_encoding(daily_df: DataFrame) -> DataFrame:
    """Add sine and cosine encodings of weekday and month."""
    return with_columns(daily_df, **calendar.cyclic_columns("date"))


def compute_consumption_stats(activity_df: DataFrame) -> DataFrame:
    """Aggregate `flag_active_days` output per meter: threshold, activity, and mean, p95 and CV of consumption."""
    return activity_df.groupBy("id").agg(
        *aliased_columns(
            th_pdl="max(th_pdl)", **ACTIVITY_AGGREGATES, **_CONSUMPTION_AGGREGATES
        )
    )


def compute_weekly_pattern(activity_df: DataFrame) -> DataFrame:
    """Aggregate `flag_active_days` output per meter: weekday and weekend activity rate and mean kWh, 0 if no data."""
    return activity_df.groupBy("id").agg(*aliased_columns(**_WEEK_AGGREGATES))


def compute_season_means(daily_df: DataFrame) -> DataFrame:
    """Compute `mean_daily_kwh` and the `winter`, `summer` and `mid` means per meter; null for seasons with no data."""
    return daily_df.groupBy("id").agg(
        *aliased_columns(mean_daily_kwh=_MEAN_ENERGY, **_SEASON_AGGREGATES)
    )


def get_observed_seasons(means_df: DataFrame) -> frozenset[str]:
    """Return the seasons for which at least one meter has data in the output of `compute_season_means`."""
    (counts,) = means_df.selectExpr(*[f"count({name})" for name in SEASONS]).collect()
    return frozenset(
        name for name, n_meters in zip(SEASONS, counts, strict=True) if n_meters
    )


def add_season_ratios(
    means_df: DataFrame, observed_seasons: Collection[str]
) -> DataFrame:
    """Add the ratio of each season's mean to the meter's overall mean.

    A season not in `observed_seasons` is 0 for all meters. An observed season stays null for meters that lack it.
    """
    denominator = f"mean_daily_kwh + {literal(_RATIO_EPSILON)}"
    ratios = {
        f"r_{name}": (
            f"try_divide({name}, {denominator})" if name in observed_seasons else "0D"
        )
        for name in SEASONS
    }
    return with_columns(means_df, r_global="1D", **ratios)


def add_season_contrast(ratios_df: DataFrame) -> DataFrame:
    """Add the range of the non-null season ratios and the difference between winter and summer."""
    return with_columns(
        ratios_df,
        seasonality_amp="greatest(r_winter, r_summer, r_mid) - least(r_winter, r_summer, r_mid)",
        winter_minus_summer="r_winter - r_summer",
    )


def compute_season_profile(daily_df: DataFrame) -> DataFrame:
    """Compute season means, ratios and contrast per meter, leaving undefined values null."""
    means_df = materialize(compute_season_means(daily_df))
    observed_seasons = get_observed_seasons(means_df)
    profile_df = add_season_contrast(
        add_season_ratios(means_df, observed_seasons)
    ).drop("mean_daily_kwh")
    return with_columns(
        profile_df, **{name: "0D" for name in SEASONS if name not in observed_seasons}
    )


def sanitize_features(
    df: DataFrame, columns: Sequence[str] = METER_FEATURES
) -> DataFrame:
    """Replace null, NaN and infinite values in `columns` with 0."""
    return with_columns(df, **{name: finite_or(name, "0D") for name in columns})


def compute_meter_statistics(
    daily_df: DataFrame, by: Sequence[str] = ("id",)
) -> DataFrame:
    """Compute all per-meter aggregates in one shuffle. Extra columns in `by` distinguish versions of a meter."""
    aggregates = (
        ACTIVITY_AGGREGATES
        | STREAK_AGGREGATES
        | _CONSUMPTION_AGGREGATES
        | _WEEK_AGGREGATES
        | _SEASON_AGGREGATES
    )
    return (
        with_streaks(flag_active_days(daily_df, by=by), by)
        .groupBy(*by)
        .agg(*aliased_columns(**aggregates))
    )


def add_seasonal_features(
    stats_df: DataFrame, observed_seasons: Collection[str]
) -> DataFrame:
    """Add the features that depend on the population-wide `observed_seasons` to `compute_meter_statistics` output."""
    return sanitize_features(
        add_season_contrast(add_season_ratios(stats_df, observed_seasons))
    )


def customer_features(daily_df: DataFrame) -> DataFrame:
    """Build one row per meter with `n_days`, `n_active_days` and the 19 features, all non-null."""
    stats_df = materialize(compute_meter_statistics(daily_df))
    features_df = add_seasonal_features(stats_df, get_observed_seasons(stats_df))
    return features_df.selectExpr("id", "n_days", "n_active_days", *METER_FEATURES)


def compute_feature_means(features_df: DataFrame, group_column: str) -> DataFrame:
    """Compute `n_meters` and the mean of each feature, grouped by `group_column`."""
    return features_df.groupBy(group_column).agg(
        *aliased_columns(
            n_meters="count(*)", **{name: f"avg({name})" for name in METER_FEATURES}
        )
    )


def rank_second_home_candidates(daily_df: DataFrame) -> DataFrame:
    """Rank all meters by lowest occupancy rate, then by longest absence."""
    occupancy_df = compute_meter_statistics(daily_df).select(
        "id", "n_days", "active_day_rate", "max_gap_len"
    )
    return with_global_row_number(
        occupancy_df, ["active_day_rate", "-max_gap_len", "id"]
    )
