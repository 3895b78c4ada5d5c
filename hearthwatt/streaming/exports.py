"""Ingest and clean readings from export files as they arrive in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.functions.sql import with_columns
from hearthwatt.operators.readings import (
    parse_readings,
    power_to_energy,
    add_local_time_columns,
)
from hearthwatt.plans.ingestion import QUARANTINE
from hearthwatt.sources import exports
from hearthwatt.sources.export_lines import LISTING_SCHEMA, deliveries, delivery_lines
from hearthwatt.sources.store import Batch, Table
from hearthwatt.streaming.runner import MAX_FILES_PER_BATCH, create_file_stream_reader

CLEAN_READINGS = Table(
    "clean_readings",
    "file_name string, id bigint, ts timestamp, date date, slot int, step_kwh double",
)


def watch_exports(
    spark: SparkSession, folder: str, files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Return a stream of the export files that arrive in a directory (see `deliveries`)."""
    reader = create_file_stream_reader(spark, LISTING_SCHEMA, files_per_batch).format(
        "binaryFile"
    )
    return deliveries(reader.option("recursiveFileLookup", True).load(folder), [folder])


def update_clean_readings(batch: Batch, delivered: DataFrame) -> None:
    """Append parseable lines with a valid timestamp to `CLEAN_READINGS`, and all others to `QUARANTINE`."""
    lines = parse_readings(exports.parse_lines(delivery_lines(delivered)))
    lines = with_columns(
        lines, outcome="IF(outcome = 'accepted' AND ts IS NULL, 'bad_time', outcome)"
    )
    batch.write(
        CLEAN_READINGS,
        power_to_energy(add_local_time_columns(lines.filter("outcome = 'accepted'"))),
    )
    batch.write(QUARANTINE, exports.rejected_lines(lines))
