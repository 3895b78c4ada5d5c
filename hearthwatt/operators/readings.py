"""Parse raw readings into local half-hour slots and aggregate daily consumption.

Raw readings have the columns `id` (meter), `horodate` (timestamp string) and `valeur` (mean
watts over half an hour). Duplicate and negative readings are included in the totals, and no
correction is made for missing days or daylight saving time (DST) transitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthwatt.domain import LOCAL_ZONE
from hearthwatt.functions import calendar, times
from hearthwatt.functions.sql import evaluate_once, aliased_columns, with_columns
from hearthwatt.functions.values import finite_or, to_kwh


def parse_readings(readings: DataFrame) -> DataFrame:
    """Add `ts` (null for invalid timestamps) and `watts` (null for missing power) without dropping any rows."""
    return with_columns(
        readings,
        ts=evaluate_once(times.parse_timestamp("horodate")),
        watts=finite_or("valeur"),
    )


def add_local_time_columns(parsed: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add `local_ts`, `date`, `slot` and `is_weekend` based on the local time in `zone`."""
    local_seconds = times.wall_clock_seconds("ts", zone)
    return with_columns(
        parsed,
        local_ts=times.wall_clock_time("ts", zone),
        date=times.date_of(local_seconds),
        slot=times.slot_of(local_seconds),
        is_weekend=calendar.is_weekend(times.date_of(local_seconds)),
    )


def power_to_energy(parsed: DataFrame) -> DataFrame:
    """Add `step_kwh`, the energy consumed during the reading's half-hour interval."""
    return with_columns(parsed, step_kwh=to_kwh("watts"))


def localize_readings(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Parse readings, drop those with invalid timestamps, and add the local date, slot and energy."""
    return power_to_energy(
        add_local_time_columns(parse_readings(readings).filter("ts IS NOT NULL"), zone)
    )


def _aggregate_totals(
    df: DataFrame, watts_column: str, count_expr: str, extra_aggregates: dict[str, str]
) -> DataFrame:
    day_watts = f"coalesce(sum({watts_column}), 0)"
    totals = aliased_columns(
        daily_kwh=to_kwh(day_watts),
        day_watts=day_watts,
        n_readings=count_expr,
        **extra_aggregates,
    )
    return df.groupBy("id", "date").agg(*totals)


def compute_day_totals(localized: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Compute `daily_kwh`, `day_watts`, `n_readings` and any extra aggregates per meter and local date.

    Partial aggregation runs before the shuffle, so even a heavily skewed meter
    shuffles only one row per day and task.
    """
    return _aggregate_totals(localized, "watts", "count(*)", extra_aggregates)


def merge_day_totals(parts: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Sum partial `compute_day_totals` rows per meter and date, such as stored totals and late-arriving data."""
    return _aggregate_totals(parts, "day_watts", "sum(n_readings)", extra_aggregates)


def compute_daily_consumption(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return `id`, `date` and `daily_kwh` per meter and local date. Days with only missing power values total 0."""
    return compute_day_totals(localize_readings(readings, zone)).drop(
        "day_watts", "n_readings"
    )
