"""Fleet-wide occupancy and load aggregates by customer type."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthwatt.domain import LOCAL_ZONE, SLOTS_PER_DAY
from hearthwatt.functions import times
from hearthwatt.functions.sql import (
    array_of,
    aliased_columns,
    explode_with_index,
    with_columns,
)
from hearthwatt.functions.sums import sum_per_slot
from hearthwatt.functions.values import to_kwh
from hearthwatt.operators.joins import Lookup
from hearthwatt.operators.labels import with_type_name
from hearthwatt.session import materialize


def occupancy_by_day(activity_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Compute the occupancy and consumption of observed meters per date and customer type."""
    aggregates = aliased_columns(
        n_meters="count(*)",
        n_active="count_if(is_active_day)",
        active_rate="count_if(is_active_day) / count(*)",
        total_kwh="sum(daily_kwh)",
        mean_kwh="avg(daily_kwh)",
    )
    return (
        with_type_name(activity_df, labels_df)
        .groupBy("date", "type_name")
        .agg(*aggregates)
    )


def fleet_load_curve(
    localized_df: DataFrame, labels_df: DataFrame, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute distinct meters, consumption and a daily peak flag per customer type and half hour of absolute time.

    Each meter's readings are first packed into one row per 48 half hours. This deduplicates
    meters, and lets the shuffle and the label join process daily rows instead of readings.
    """
    half_hour = times.half_hour_index("ts")
    day_bucket = f"floor({half_hour} / {SLOTS_PER_DAY})"
    slot = f"pmod({half_hour}, {SLOTS_PER_DAY})"
    slotted_df = with_columns(localized_df, pack=day_bucket, slot=slot)
    packed_df = slotted_df.groupBy("id", "pack").agg(
        *aliased_columns(slot_watts=sum_per_slot("watts"))
    )
    exploded_df = with_type_name(packed_df, labels_df).selectExpr(
        "*", explode_with_index("slot_watts", "slot", "watts")
    )
    half_hourly_df = with_columns(
        exploded_df.filter("watts IS NOT NULL"),
        window_start=times.half_hour_start(f"pack * {SLOTS_PER_DAY} + slot"),
    )
    totals_df = half_hourly_df.groupBy("type_name", "window_start").agg(
        *aliased_columns(
            date=times.local_date("window_start", time_zone),
            n_meters="count(*)",
            total_kwh=to_kwh("sum(watts)"),
        )
    )
    return with_columns(
        totals_df,
        kwh_per_meter="total_kwh / n_meters",
        is_peak="row_number() OVER (PARTITION BY type_name, date ORDER BY total_kwh DESC, window_start) = 1",
    )


def coincident_peak_load(
    localized_df: DataFrame, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute each meter's mean power during the fleet's daily peak half hours, and overall.

    A `peak_ratio` above 1 means the home contributes more to the grid peak than its average consumption suggests.
    Readings are averaged per meter and half hour, so resent readings are not double-counted.
    """
    readings_df = with_columns(
        localized_df.filter("watts IS NOT NULL"), half_hour=times.half_hour_index("ts")
    )
    slotted_df = with_columns(readings_df, slot=f"pmod(half_hour, {SLOTS_PER_DAY})")
    slot_means = array_of(
        f"avg(watts) FILTER (WHERE slot = {slot})" for slot in range(SLOTS_PER_DAY)
    )
    packed_df = materialize(
        slotted_df.groupBy("id", *aliased_columns(first="half_hour - slot")).agg(
            *aliased_columns(means=slot_means)
        )
    )
    exploded_df = packed_df.selectExpr(
        "*", explode_with_index("means", "slot", "watts")
    ).filter("watts IS NOT NULL")
    half_hourly_df = with_columns(exploded_df, half_hour="first + slot")

    fleet_load_df = half_hourly_df.groupBy("half_hour").agg(
        *aliased_columns(load="sum(watts)")
    )
    grouped_by_date = fleet_load_df.groupBy(
        *aliased_columns(
            date=times.local_date(times.half_hour_start("half_hour"), time_zone)
        )
    )
    peaks_df = grouped_by_date.agg(
        *aliased_columns(
            half_hour="min_by(half_hour, struct(-round(load, 6), half_hour))",
            is_peak="true",
        )
    )
    peak_filter = "FILTER (WHERE is_peak)"
    aggregates = aliased_columns(
        n_peak_half_hours=f"count(*) {peak_filter}",
        peak_watts=f"avg(watts) {peak_filter}",
        mean_watts="avg(watts)",
        peak_ratio=f"IF(avg(watts) > 0, avg(watts) {peak_filter} / avg(watts), NULL)",
    )
    return (
        Lookup(peaks_df, ["half_hour"])
        .join(half_hourly_df, "left")
        .groupBy("id")
        .agg(*aggregates)
    )
