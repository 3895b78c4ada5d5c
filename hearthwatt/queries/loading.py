"""Queries for ingesting export files and incrementally updating stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.plans import ingestion, maintenance
from hearthwatt.queries import inputs
from hearthwatt.queries.behaviour import CUSTOMER_FEATURES_SQL
from hearthwatt.queries.consumption import VALID_READINGS_SQL
from hearthwatt.session import scratch_folder
from hearthwatt.sources.exports import audit_files
from hearthwatt.sources.landing import unpack_files
from hearthwatt.sources.tables import read_input

EXPORT_LINES_SQL = r"""
WITH numbered AS (
    SELECT file_name, generate_subscripts(lines, 1) AS line_no, regexp_replace(unnest(lines), '\r$', '') AS line
    FROM (SELECT file_name, string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10)) AS lines FROM reading_files)
),
split AS (
    SELECT *, list_transform(
        regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;]*)', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM numbered
)
SELECT file_name, list_has_all(header.fields, ['id', 'horodate', 'valeur']) AS header_ok,
    body.fields[list_position(header.fields, 'id')] AS id_text,
    body.fields[list_position(header.fields, 'horodate')] AS time_text,
    body.fields[list_position(header.fields, 'valeur')] AS value_text,
    CASE WHEN body.line_no = 1 OR body.line = '' THEN 'empty'
        WHEN NOT header_ok OR len(body.fields) <> len(header.fields) THEN 'bad_shape'
        WHEN NOT regexp_full_match(id_text, '[0-9]+') OR TRY_CAST(id_text AS BIGINT) IS NULL THEN 'bad_id'
        WHEN NOT regexp_full_match(value_text, '|NaN|-?[0-9]+(\.[0-9]+)?') THEN 'bad_value'
        ELSE 'accepted'
    END AS outcome
FROM split body JOIN (SELECT * FROM split WHERE line_no = 1) header USING (file_name)
"""


def ingest_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a directory of export files into a typed readings table, quarantining malformed lines."""
    store = inputs.create_store(spark)
    with scratch_folder(spark, "landing") as landing_dir:
        unpack_files(read_input(spark, data_dir, "reading_files"), landing_dir)
        ingestion.ingest_folder(store, landing_dir)
    return store.read(ingestion.READINGS)


INGEST_READING_FILES_SQL = f"""
SELECT file_name, TRY_CAST(id_text AS BIGINT) AS id, nullif(time_text, '') AS horodate,
    TRY_CAST(nullif(value_text, 'NaN') AS DOUBLE) AS valeur
FROM ({EXPORT_LINES_SQL})
WHERE outcome = 'accepted'
"""
VALID_FILE_READINGS_SQL = (
    f"WITH meter_readings AS ({INGEST_READING_FILES_SQL}) {VALID_READINGS_SQL}"
)


def reading_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted and rejected lines in each export file, with a breakdown by rejection reason."""
    return audit_files(read_input(spark, data_dir, "reading_files"))


READING_FILE_AUDIT_SQL = f"""
SELECT file_name, header_ok,
    count(*) FILTER (outcome <> 'empty') AS n_lines,
    count(*) FILTER (outcome = 'bad_shape') AS n_bad_shape,
    count(*) FILTER (outcome = 'bad_id') AS n_bad_id,
    count(*) FILTER (outcome = 'bad_value') AS n_bad_value,
    count(*) FILTER (outcome = 'accepted') AS n_accepted,
    n_accepted - coalesce(any_value(n_valid), 0) AS n_bad_time,
    count(DISTINCT TRY_CAST(id_text AS BIGINT)) FILTER (outcome = 'accepted') AS n_meters
FROM ({EXPORT_LINES_SQL})
LEFT JOIN (SELECT file_name, count(*) AS n_valid FROM ({VALID_FILE_READINGS_SQL}) GROUP BY file_name) USING (file_name)
GROUP BY file_name, header_ok
"""


def merge_files_into_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new export files into the stored daily table in batches and return the updated table."""
    store = inputs.create_store(spark)
    maintenance.initialize(store, inputs.readings(spark, data_dir))
    for batch_df in ingestion.split_into_file_batches(
        read_input(spark, data_dir, "reading_files"), n_batches=2
    ):
        maintenance.apply_files(store, batch_df)
    return maintenance.read_daily_table(store)


MERGE_FILES_INTO_DAILY_SQL = f"""
SELECT id, date, coalesce(sum(watts), 0) / 2000 AS daily_kwh, count(*) AS n_readings,
    CASE WHEN bool_and(from_file) THEN 'inserted' WHEN bool_or(from_file) THEN 'updated' ELSE 'kept' END AS status
FROM (
    SELECT id, date, watts, false AS from_file FROM ({VALID_READINGS_SQL})
    UNION ALL
    SELECT id, date, watts, true FROM ({VALID_FILE_READINGS_SQL})
)
GROUP BY id, date
"""


def refresh_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored feature table from new export files, recomputing only the affected meters."""
    store = inputs.create_store(spark)
    maintenance.initialize(store, inputs.readings(spark, data_dir), keep_features=True)
    maintenance.apply_files(store, read_input(spark, data_dir, "reading_files"))
    return maintenance.read_feature_table(store)


REFRESH_CUSTOMER_FEATURES_SQL = f"""
WITH both_sources AS (
    SELECT id, horodate, valeur FROM meter_readings
    UNION ALL
    SELECT id, horodate, valeur FROM ({INGEST_READING_FILES_SQL})
)
SELECT id, id IN (SELECT id FROM ({VALID_FILE_READINGS_SQL})) AS is_refreshed, * EXCLUDE (id)
FROM (WITH meter_readings AS (SELECT * FROM both_sources) {CUSTOMER_FEATURES_SQL})
"""


def upsert_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert readings over three delivery periods, keeping the last received value per meter and timestamp."""
    store = inputs.create_store(spark)
    for batch_df in ingestion.split_by_delivery_period(
        inputs.readings(spark, data_dir), n_periods=3
    ):
        ingestion.upsert_latest_readings(store, batch_df)
    return store.read(ingestion.LATEST_READINGS)


UPSERT_LATEST_READINGS_SQL = f"""
SELECT id, ts, watts AS valeur, timezone('UTC', received_at) AS received_at
FROM ({VALID_READINGS_SQL})
QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY received_at DESC, watts DESC NULLS LAST) = 1
"""
