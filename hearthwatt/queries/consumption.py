"""Queries for meter readings and daily consumption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.functions.values import finite_or
from hearthwatt.operators import features
from hearthwatt.operators.joins import filter_readings_by_meters
from hearthwatt.queries import inputs
from hearthwatt.session import make_unique_path
from hearthwatt.sources.tables import read_input, overwrite_table

PARSED_READINGS_SQL = r"""
SELECT *,
    CASE WHEN isfinite(valeur) THEN valeur END AS watts,
    CASE WHEN regexp_full_match(
            horodate,
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?')
        THEN timezone('UTC', TRY_CAST(
            horodate || CASE WHEN regexp_matches(horodate, '(Z|[+-]\d\d:\d\d)$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ))
    END AS ts,
    timezone('Europe/Paris', timezone('UTC', ts)) AS local_ts,
    local_ts::DATE AS date,
    (hour(local_ts) * 2 + minute(local_ts) // 30)::INT AS slot,
    isodow(local_ts) >= 6 AS is_weekend
FROM meter_readings
"""
VALID_READINGS_SQL = f"SELECT * FROM ({PARSED_READINGS_SQL}) WHERE ts IS NOT NULL"


def localize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that have a valid timestamp, with their local date, half-hour slot and energy."""
    return inputs.localized(spark, data_dir).select(
        "id", "ts", "local_ts", "date", "slot", "is_weekend", "step_kwh"
    )


LOCALIZE_READINGS_SQL = f"""
SELECT id, ts, local_ts, date, slot, is_weekend, watts / 2000 AS step_kwh FROM ({VALID_READINGS_SQL})
"""


def daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate consumption by meter and local date, and write it as the base table for downstream jobs."""
    return overwrite_table(
        inputs.daily(spark, data_dir), make_unique_path(spark, "daily")
    )


DAILY_CONSUMPTION_SQL = f"""
SELECT id, date, coalesce(sum(watts), 0) / 2000 AS daily_kwh FROM ({VALID_READINGS_SQL}) GROUP BY id, date
"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add day of week, month, season and cyclic encodings to each meter-day."""
    return features.add_cyclic_encoding(
        features.add_calendar_features(inputs.daily(spark, data_dir))
    )


SEASON_OF_DATE_SQL = "CASE WHEN month(date) IN (12, 1, 2) THEN 'winter' WHEN month(date) IN (6, 7, 8) THEN 'summer' ELSE 'mid' END"
CALENDAR_FEATURES_SQL = f"""
SELECT *, (isodow(date) - 1)::INT AS dow, month(date)::INT AS month, dow >= 5 AS is_weekend,
    {SEASON_OF_DATE_SQL} AS season,
    sin(2 * pi() * dow / 7) AS dow_sin, cos(2 * pi() * dow / 7) AS dow_cos,
    sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos
FROM ({DAILY_CONSUMPTION_SQL})
"""


def requested_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw readings for the meters in `extract_requests`, with missing or non-finite power as null."""
    readings_df = inputs.readings(spark, data_dir).selectExpr(
        "id", "horodate", f"{finite_or('valeur')} AS valeur"
    )
    return filter_readings_by_meters(
        readings_df, read_input(spark, data_dir, "extract_requests")
    )


REQUESTED_READINGS_SQL = """
SELECT id, horodate, CASE WHEN isfinite(valeur) THEN valeur END AS valeur
FROM meter_readings SEMI JOIN extract_requests USING (id)
"""
