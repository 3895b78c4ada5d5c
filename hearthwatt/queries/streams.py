"""Streaming queries that replay the input tables and run until all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.plans import maintenance
from hearthwatt.queries import inputs
from hearthwatt.queries.behaviour import STREAKS_SQL
from hearthwatt.queries.consumption import DAILY_CONSUMPTION_SQL, VALID_READINGS_SQL
from hearthwatt.queries.labels import LOAD_LABELS_SQL
from hearthwatt.queries.loading import VALID_FILE_READINGS_SQL
from hearthwatt.queries.shapes import PROFILE_TEMPLATES_SQL
from hearthwatt.session import scratch_folder
from hearthwatt.sources.landing import unpack_files
from hearthwatt.sources.store import Store
from hearthwatt.sources.tables import read_input
from hearthwatt.streaming import curves, days, exports, fleet, runner, templates


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    update: runner.Update,
    table: str = "meter_readings",
) -> Store:
    with runner.replay_input(spark, data_dir, table) as stream:
        return runner.process_available(stream, inputs.create_store(spark), update)


def stream_daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily consumption table, applying corrections for late-arriving readings."""
    return (
        _replay_stream(spark, data_dir, days.update_daily)
        .read(days.DAILY)
        .drop("day_watts")
    )


STREAM_DAILY_CONSUMPTION_SQL = f"""
SELECT id, date, coalesce(sum(watts), 0) / 2000 AS daily_kwh, count(*) AS n_readings,
    timezone('UTC', max(received_at)) AS last_received_at
FROM ({VALID_READINGS_SQL})
GROUP BY id, date
"""


def stream_current_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each meter's current active or inactive streak and its start date as readings arrive."""
    return _replay_stream(spark, data_dir, days.update_streaks).read(days.STREAKS)


STREAM_CURRENT_STREAK_SQL = f"""
SELECT id, th_pdl, end_date AS last_date, is_active_day AS is_active, start_date AS since_date, n_days AS streak_days
FROM ({STREAKS_SQL})
WHERE is_open
"""


def stream_next_day_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each meter's lag and rolling features for the next-day forecast as readings arrive."""
    return _replay_stream(spark, data_dir, days.update_next_day_inputs).read(
        days.NEXT_DAY_INPUTS
    )


STREAM_NEXT_DAY_INPUTS_SQL = f"""
SELECT id, latest + 1 AS date, past[1] AS lag_1, past[2] AS lag_2, past[7] AS lag_7, past[14] AS lag_14,
    list_avg(past[1:7]) AS rolling_mean_7, list_stddev_samp(past[1:7]) AS rolling_std_7,
    list_avg(past[1:14]) AS rolling_mean_14
FROM (
    SELECT id, max(date) AS latest, list(daily_kwh ORDER BY date DESC) AS past
    FROM ({DAILY_CONSUMPTION_SQL})
    GROUP BY id
)
WHERE len(past) >= 14
"""


def stream_fleet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum half-hourly load by residence type. Windows close after two days; late readings are counted, not summed."""
    store = _replay_stream(
        spark, data_dir, fleet.fleet_load_update(inputs.labels(spark, data_dir))
    )
    return store.read(fleet.FLEET_LOAD).drop("total_watts")


STREAM_FLEET_LOAD_SQL = f"""
SELECT type_name, window_start, count(*) FILTER (NOT is_late) AS n_on_time, count(*) FILTER (is_late) AS n_late,
    coalesce(sum(watts) FILTER (NOT is_late), 0) / 2000 AS total_kwh
FROM (
    SELECT watts, coalesce(reference_label_name, 'other') AS type_name,
        time_bucket(INTERVAL 30 MINUTE, ts) AS window_start,
        timezone('UTC', received_at) > window_start + INTERVAL 48 HOUR AS is_late
    FROM ({VALID_READINGS_SQL}) LEFT JOIN ({LOAD_LABELS_SQL}) USING (id)
)
GROUP BY type_name, window_start
"""


def stream_profile_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the profile templates as readings arrive, revising them whenever a daily total changes."""
    store = _replay_stream(
        spark, data_dir, templates.templates_update(inputs.labels(spark, data_dir))
    )
    return maintenance.finalize_templates(store.read(maintenance.TEMPLATES))


STREAM_PROFILE_TEMPLATES_SQL = PROFILE_TEMPLATES_SQL


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream export files from a directory, appending valid readings exactly once and quarantining invalid lines."""
    store = inputs.create_store(spark)
    with scratch_folder(spark, "landing") as landing_dir:
        n_files = unpack_files(
            read_input(spark, data_dir, "reading_files"), landing_dir
        )
        stream = exports.watch_exports(
            spark, landing_dir, runner.compute_files_per_batch(n_files)
        )
        runner.process_available(stream, store, exports.update_clean_readings)
    return store.read(exports.CLEAN_READINGS)


STREAM_INGEST_FILES_SQL = f"""
SELECT file_name, id, ts, date, slot, watts / 2000 AS step_kwh FROM ({VALID_FILE_READINGS_SQL})
"""


def stream_curve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each synthetic curve request exactly once as it arrives and return one receipt per request."""
    update = curves.make_curves_update(
        inputs.create_shape_study(spark, data_dir).generator
    )
    return _replay_stream(spark, data_dir, update, "curve_requests").read(
        curves.RECEIPTS
    )
