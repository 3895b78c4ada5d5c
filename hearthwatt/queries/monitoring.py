"""Queries for monitoring the meter fleet and its data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.operators import fleet, quality, sketches
from hearthwatt.operators.profiles import energy_pool
from hearthwatt.operators.readings import compute_day_totals
from hearthwatt.queries import inputs
from hearthwatt.queries.behaviour import ACTIVE_DAYS_SQL
from hearthwatt.queries.consumption import (
    DAILY_CONSUMPTION_SQL,
    PARSED_READINGS_SQL,
    VALID_READINGS_SQL,
)
from hearthwatt.queries.labels import LOAD_LABELS_SQL
from hearthwatt.session import make_unique_path
from hearthwatt.sources.tables import overwrite_table


def meter_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality per meter: invalid timestamps, missing power, duplicates, conflicts and late arrivals."""
    return quality.meter_data_quality(inputs.readings(spark, data_dir))


METER_DATA_QUALITY_SQL = f"""
SELECT id, count(*) AS n_rows, count(*) - count(ts) AS n_bad_time,
    count(ts) FILTER (watts IS NULL) AS n_missing_power,
    count(ts) FILTER (watts < 0) AS n_negative,
    count(ts) FILTER (ts <> time_bucket(INTERVAL 30 MINUTE, ts)) AS n_off_grid,
    count(ts) - count(DISTINCT ts) AS n_repeats,
    count(DISTINCT ts) FILTER (watts < greatest_watts) AS n_conflicts,
    count(ts) FILTER (timezone('UTC', received_at) > ts + INTERVAL 48 HOUR) AS n_late,
    min(date) AS first_date, max(date) AS last_date
FROM (SELECT *, max(watts) OVER (PARTITION BY id, ts) AS greatest_watts FROM ({PARSED_READINGS_SQL}))
GROUP BY id
"""


def day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the measured half-hour slots per day over each meter's date range, including days without readings."""
    return quality.compute_day_completeness(inputs.readings(spark, data_dir))


DAY_COMPLETENESS_SQL = f"""
WITH valid AS ({VALID_READINGS_SQL}),
span AS (
    SELECT id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM valid GROUP BY id
)
SELECT id, date,
    ((epoch(timezone('Europe/Paris', (date + 1)::TIMESTAMP)) - epoch(timezone('Europe/Paris', date::TIMESTAMP)))
        / 1800)::INT AS n_expected,
    count(ts) AS n_readings,
    (count(DISTINCT time_bucket(INTERVAL 30 MINUTE, ts)) FILTER (watts IS NOT NULL))::INT AS n_covered,
    n_covered = n_expected AS is_complete
FROM span LEFT JOIN valid USING (id, date)
GROUP BY id, date
"""


def corrected_daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily consumption before and after correcting for duplicate and missing readings."""
    return quality.corrected_daily_consumption(inputs.readings(spark, data_dir))


CORRECTED_DAILY_CONSUMPTION_SQL = f"""
WITH latest AS (
    SELECT id, date, watts FROM ({VALID_READINGS_SQL})
    WHERE watts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, time_bucket(INTERVAL 30 MINUTE, ts) ORDER BY received_at DESC, watts DESC) = 1
)
SELECT id, date, daily_kwh, coalesce(watts, 0) / 2000 AS measured_kwh, n_covered / n_expected AS coverage,
    CASE WHEN coverage >= 0.8 THEN measured_kwh / coverage END AS corrected_kwh
FROM ({DAILY_CONSUMPTION_SQL})
JOIN ({DAY_COMPLETENESS_SQL}) USING (id, date)
LEFT JOIN (SELECT id, date, sum(watts) AS watts FROM latest GROUP BY ALL) USING (id, date)
"""


def occupancy_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily inferred occupancy and consumption for primary and secondary residences."""
    return fleet.occupancy_by_day(
        inputs.load_flagged_days(spark, data_dir), inputs.labels(spark, data_dir)
    )


OCCUPANCY_BY_DAY_SQL = f"""
SELECT date, coalesce(reference_label_name, 'other') AS type_name,
    count(*) AS n_meters, count(*) FILTER (is_active_day) AS n_active, n_active / n_meters AS active_rate,
    sum(daily_kwh) AS total_kwh, avg(daily_kwh) AS mean_kwh
FROM ({ACTIVE_DAYS_SQL}) LEFT JOIN ({LOAD_LABELS_SQL}) USING (id)
GROUP BY date, type_name
"""


def fleet_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate half-hourly fleet load by residence type and flag each daily peak."""
    return fleet.fleet_load_curve(
        inputs.localized(spark, data_dir), inputs.labels(spark, data_dir)
    )


FLEET_LOAD_CURVE_SQL = f"""
SELECT *, total_kwh / n_meters AS kwh_per_meter,
    row_number() OVER (PARTITION BY type_name, date ORDER BY total_kwh DESC, window_start) = 1 AS is_peak
FROM (
    SELECT coalesce(reference_label_name, 'other') AS type_name, time_bucket(INTERVAL 30 MINUTE, ts) AS window_start,
        date, count(DISTINCT id) AS n_meters, sum(watts) / 2000 AS total_kwh
    FROM ({VALID_READINGS_SQL}) LEFT JOIN ({LOAD_LABELS_SQL}) USING (id)
    WHERE watts IS NOT NULL
    GROUP BY ALL
)
"""


def coincident_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's load during the daily fleet peaks with its mean load."""
    return fleet.coincident_peak_load(inputs.localized(spark, data_dir))


COINCIDENT_PEAK_LOAD_SQL = f"""
WITH measured AS (
    SELECT id, date, time_bucket(INTERVAL 30 MINUTE, ts) AS start, avg(watts) AS watts
    FROM ({VALID_READINGS_SQL}) WHERE watts IS NOT NULL GROUP BY ALL
),
peaks AS (
    SELECT start, true AS is_peak FROM measured GROUP BY date, start
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY round(sum(watts), 6) DESC, start) = 1
)
SELECT id, count(is_peak) AS n_peak_half_hours, avg(watts) FILTER (is_peak) AS peak_watts, avg(watts) AS mean_watts,
    CASE WHEN mean_watts > 0 THEN peak_watts / mean_watts END AS peak_ratio
FROM measured LEFT JOIN peaks USING (start)
GROUP BY id
"""


def approx_power_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each meter's base, typical and high load using approximate percentiles."""
    return sketches.estimate_power_percentiles(inputs.localized(spark, data_dir))


def approx_energy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 99 approximate percentiles of daily consumption per residence type and day type."""
    return sketches.estimate_energy_quantiles(
        energy_pool(inputs.daily(spark, data_dir), inputs.labels(spark, data_dir))
    )


def approx_reporting_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct meter counts per day, per month and overall from stored daily sketches."""
    daily_sketches_df = sketches.build_daily_meter_sketches(
        compute_day_totals(inputs.localized(spark, data_dir))
    )
    return sketches.estimate_reporting_meters(
        overwrite_table(daily_sketches_df, make_unique_path(spark, "meter-sketches"))
    )
