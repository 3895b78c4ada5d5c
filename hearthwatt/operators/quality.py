"""Data quality metrics, completeness checks and deduplication for raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthwatt.domain import LOCAL_ZONE
from hearthwatt.functions import times
from hearthwatt.functions.sql import (
    aliased_exprs,
    array_of,
    literal,
    aliased_columns,
    explode_with_index,
    with_columns,
)
from hearthwatt.functions.values import to_kwh
from hearthwatt.operators.activity import METER_DATE_WINDOW
from hearthwatt.operators.readings import localize_readings, parse_readings

MIN_COVERAGE = 0.8

_INSTANTS_PER_GROUP = 16


def _with_time_buckets(parsed: DataFrame) -> DataFrame:
    """Split `ts` into a bucket of 16 half hours (`stretch`), an index within it (`place`) and an offset (`phase`)."""
    half_hour = times.half_hour_index("ts")
    return with_columns(
        parsed,
        place=f"int(pmod({half_hour}, {_INSTANTS_PER_GROUP}))",
        stretch=f"floor({half_hour} / {_INSTANTS_PER_GROUP})",
        phase=times.micros_past_half_hour("ts"),
    )


def _latest_delivery_aggregates(condition: str = "true") -> list[str]:
    """Return aggregates for the latest reading matching `condition` at each bucket index. Higher power breaks ties."""
    latest = "max(struct(received_at, watts))"
    return [
        f"{latest} FILTER (WHERE place = {index} AND {condition})"
        for index in range(_INSTANTS_PER_GROUP)
    ]


def get_latest_readings(localized: DataFrame) -> DataFrame:
    """Deduplicate by `id` and `ts`, keeping the latest `received_at` and its `watts`. Ties prefer non-null power.

    Timestamps are shuffled and sorted in buckets of 16, as in `meter_data_quality`. `stretch` is the
    leading sort key, so each task emits its rows day by day.
    """
    buckets = (
        _with_time_buckets(localized)
        .groupBy("stretch", "id", "phase")
        .agg(*aliased_columns(last=array_of(_latest_delivery_aggregates())))
    )
    latest = buckets.selectExpr(
        "*", explode_with_index("last", "place", "winner")
    ).filter("winner IS NOT NULL")
    micros = f"(stretch * {_INSTANTS_PER_GROUP} + place) * {times.SLOT_SECONDS * times.MICROS} + phase"
    return latest.selectExpr("id", f"timestamp_micros({micros}) AS ts", "winner.*")


def meter_data_quality(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Count invalid timestamps, missing power values, duplicates, conflicts and late arrivals per meter.

    Detecting duplicates and conflicts requires grouping rows by timestamp. Each bucket holds 16 timestamps half
    an hour apart, which shuffles far fewer rows while still distributing a skewed meter across all tasks.
    """
    bucketed = _with_time_buckets(parse_readings(readings))
    conflicts = [
        f"IF(min(watts) FILTER (WHERE place = {index}) < max(watts) FILTER (WHERE place = {index}), 1L, 0L)"
        for index in range(_INSTANTS_PER_GROUP)
    ]
    counts = {
        "n_rows": "count(*)",
        "n_bad_time": "count(*) - count(ts)",
        "n_missing_power": "count(ts) FILTER (WHERE watts IS NULL)",
        "n_negative": "count(ts) FILTER (WHERE watts < 0)",
        "n_off_grid": "IF(phase = 0, 0, count(ts))",
        "n_repeats": "count(ts) - coalesce(bit_count(bit_or(shiftleft(1, place))), 0)",
        "n_conflicts": " + ".join(conflicts),
        "n_late": f"count(ts) FILTER (WHERE {times.is_late('received_at', 'ts')})",
    }
    date_range = aliased_columns(
        first_date=times.local_date("min(earliest)", zone),
        last_date=times.local_date("max(latest)", zone),
    )
    return (
        bucketed.groupBy("id", "stretch", "phase")
        .agg(*aliased_columns(**counts, earliest="min(ts)", latest="max(ts)"))
        .groupBy("id")
        .agg(*aliased_columns(**{name: f"sum({name})" for name in counts}), *date_range)
    )


def compute_day_completeness(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Count expected and covered half hours for every date from a meter's first reading to its last."""
    # A day spans at most 50 consecutive half hours, so each maps to a distinct bit of a 64-bit mask.
    half_hour_bit = f"IF(watts IS NULL, 0L, shiftleft(1L, int(pmod({times.half_hour_index('ts')}, 64))))"
    day_aggregates = aliased_columns(
        n_readings="count(*)", n_covered=f"bit_count(bit_or({half_hour_bit}))"
    )
    observed = (
        localize_readings(readings, zone).groupBy("id", "date").agg(*day_aggregates)
    )

    # Fill date gaps by generating rows for the missing dates after each observed day.
    with_gaps = with_columns(
        observed,
        n_absent=f"coalesce(datediff(lead(date) OVER ({METER_DATE_WINDOW}), date) - 1, 0)",
    )
    date = "date_add(date, days_later)"
    dates = with_columns(
        with_gaps, days_later="explode(sequence(0, n_absent))"
    ).selectExpr(
        "id",
        *aliased_exprs(
            date=date,
            n_expected=times.half_hours_in_day(date, zone),
            n_readings="IF(days_later = 0, n_readings, 0)",
            n_covered="IF(days_later = 0, n_covered, 0)",
        ),
    )
    return with_columns(dates, is_complete="n_covered = n_expected")


def corrected_daily_consumption(
    readings: DataFrame, min_coverage: float = MIN_COVERAGE, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute raw daily consumption alongside deduplicated and coverage-adjusted totals.

    `measured_kwh` uses the most recently received finite value for each half hour. `corrected_kwh` extrapolates
    it to the full day, and is null if the day's coverage is below `min_coverage`.
    """
    latest_watts = [
        f"({expr}).watts" for expr in _latest_delivery_aggregates("watts IS NOT NULL")
    ]
    # Deduplicate 16 half hours per row, so both shuffles move a few rows per day instead of one per half hour.
    bucket_aggregates = aliased_columns(
        delivered="sum(watts)",
        measured=" + ".join(f"coalesce({watts}, 0)" for watts in latest_watts),
        n_measured=" + ".join(f"int({watts} IS NOT NULL)" for watts in latest_watts),
    )
    buckets = (
        _with_time_buckets(localize_readings(readings, zone))
        .groupBy("id", "date", "stretch")
        .agg(*bucket_aggregates)
    )
    days = buckets.groupBy("id", "date").agg(
        *aliased_columns(
            daily_kwh=to_kwh("coalesce(sum(delivered), 0)"),
            measured_kwh=to_kwh("coalesce(sum(measured), 0)"),
            coverage=f"sum(n_measured) / {times.half_hours_in_day('date', zone)}",
        )
    )
    corrected = f"IF(coverage >= {literal(min_coverage)}, try_divide(measured_kwh, coverage), NULL)"
    return with_columns(days, corrected_kwh=corrected)
