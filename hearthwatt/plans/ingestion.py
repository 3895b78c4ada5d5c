"""Idempotent, incremental ingestion of deliveries into the stored readings tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros

from hearthwatt.domain import DEFAULT_SEED
from hearthwatt.functions.draws import random_bits, uniform
from hearthwatt.functions.sql import literal, aliased_columns, struct_of, with_columns
from hearthwatt.functions.times import DAY_SECONDS
from hearthwatt.operators.quality import get_latest_readings
from hearthwatt.operators.readings import localize_readings
from hearthwatt.session import collect_aggregates
from hearthwatt.sources import exports, files
from hearthwatt.sources.export_lines import (
    delivery_lines,
    file_location,
    read_deliveries,
)
from hearthwatt.sources.store import Batch, Store, Table

# Files ingested from table rows have only a name. Files that are not read whole have no digest.
APPLIED_FILES = Table(
    "applied_files",
    "file_name string, location string, length bigint, digest bigint, copy_of string",
)
READINGS = Table(
    "readings", "file_name string, id bigint, horodate string, valeur double"
)
QUARANTINE = Table("quarantine", "file_name string, line string, reason string")

# Nulls sort first, so a non-null power value takes precedence when deliveries tie on `received_at`.
LATEST_READINGS = Table(
    "latest_readings",
    "id bigint, ts timestamp, valeur double, received_at timestamp",
    keys=("id", "ts"),
    precedence=("received_at", "valeur"),
    day_number=f"(unix_seconds(ts) DIV {DAY_SECONDS})",
    indexed_by_day=True,
)


def register_new_files(batch: Batch, incoming_files: DataFrame) -> DataFrame:
    """Return the rows whose `file_name` no earlier batch has applied, and register those names in this batch."""
    new_files = incoming_files.join(batch.read(APPLIED_FILES), "file_name", "left_anti")
    batch.write(APPLIED_FILES, new_files.select("file_name").distinct())
    return new_files


def register_and_parse_new_files(batch: Batch, paths: str | Sequence[str]) -> DataFrame:
    """Register the export files at `paths` that no earlier batch has applied, and return their parsed lines.

    The store tracks each file's location, so input folders may overlap and be ingested in any order:

    - A file at a known location is skipped, whichever input folder it is listed under.
    - A file with the same base name and content as one applied from outside the input folder is a moved or copied
      duplicate. If its size or compression prevents comparing the content, a `ValueError` aborts the batch.
    - Any other file is new. It is named by its path relative to the input folder, or by its location on a collision.
    """
    spark = batch.spark
    paths = [paths] if isinstance(paths, str) else list(paths)
    incoming_files = with_columns(
        read_deliveries(spark, paths), location=file_location("path")
    )
    if not batch.has(APPLIED_FILES):
        batch.write(APPLIED_FILES, _extract_file_metadata(incoming_files))
        return exports.parse_lines(delivery_lines(incoming_files))

    applied_files = batch.read(APPLIED_FILES)
    applied_from_tables = applied_files.filter("location IS NULL")
    unseen_files = incoming_files.join(applied_files, "location", "left_anti").join(
        applied_from_tables, "file_name", "left_anti"
    )
    # This filter is pushed down to the file listing, so most previously loaded files are never opened.
    (min_mtime,) = collect_aggregates(
        unseen_files, "unix_micros(min(modificationTime))"
    )
    is_recent = f"modificationTime >= timestamp_micros({literal(min_mtime)})"
    resolved_files = _resolve_file_identities(
        _extract_file_metadata(unseen_files.filter(is_recent)),
        applied_files,
        files.find_common_folder(spark, paths),
    )
    registered_files = batch.write(APPLIED_FILES, resolved_files)
    if ambiguous := registered_files.filter(
        "copy_of IS NOT NULL AND digest IS NULL"
    ).first():
        raise ValueError(
            f"{ambiguous.location} has the name and size of {ambiguous.copy_of}, which is already loaded. "
            "If it is the same file, leave it out. If not, rename it or offer a folder that holds both places."
        )
    new_files = registered_files.filter("copy_of IS NULL").select(
        "location", "file_name"
    )
    return exports.parse_lines(
        delivery_lines(
            incoming_files.filter(is_recent)
            .drop("file_name")
            .join(new_files, "location")
        )
    )


def _extract_file_metadata(delivered: DataFrame) -> DataFrame:
    digest = "IF(is_whole, xxhash64(content), NULL) AS digest"
    return delivered.selectExpr(
        "file_name", "location", "length", digest
    ).dropDuplicates(["location"])


def _resolve_file_identities(
    metadata: DataFrame, applied_files: DataFrame, folder: str
) -> DataFrame:
    """Set `copy_of` for apparent duplicates of applied files outside `folder`, and resolve file name collisions."""
    fingerprint = struct_of(
        base_name="substring_index(location, '/', -1)", length="length", digest="digest"
    )
    external_files = applied_files.filter(
        f"NOT startswith(location, {literal(f'{folder}/')})"
    )
    originals = external_files.groupBy(*aliased_columns(likeness=fingerprint)).agg(
        *aliased_columns(copy_of="min(location)")
    )
    existing_names = applied_files.selectExpr(
        "file_name", "true AS is_taken"
    ).distinct()
    matched = with_columns(metadata, likeness=fingerprint).join(
        originals, "likeness", "left"
    )
    return with_columns(
        matched.join(existing_names, "file_name", "left"),
        file_name="IF(is_taken, location, file_name)",
    )


def ingest_folder(store: Store, paths: str | Sequence[str]) -> None:
    """Append readings from the new export files at `paths` to `READINGS`, and rejected lines to `QUARANTINE`.

    Each file is loaded once, regardless of input folder; see `register_and_parse_new_files` for deduplication rules.
    """
    with store.batch() as batch:
        parsed = register_and_parse_new_files(batch, paths)
        batch.write(READINGS, exports.accepted_readings(parsed))
        batch.write(QUARANTINE, exports.rejected_lines(parsed))


def upsert_latest_readings(store: Store, readings: DataFrame) -> None:
    """Upsert the last delivered value per meter and timestamp into `LATEST_READINGS`, regardless of batch order."""
    latest_readings = get_latest_readings(localize_readings(readings))
    with store.batch() as batch:
        batch.write(
            LATEST_READINGS, latest_readings.withColumnRenamed("watts", "valeur")
        )


def split_by_delivery_period(readings: DataFrame, n_periods: int) -> list[DataFrame]:
    """Split readings into equal-length `received_at` intervals, for loading a backlog incrementally."""
    first, last = collect_aggregates(
        readings, "unix_micros(min(received_at))", "unix_micros(max(received_at))"
    )
    if first is None:
        return []
    bounds = [
        timestamp_micros(lit(first + (last + 1 - first) * n // n_periods))
        for n in range(n_periods + 1)
    ]
    received_at = col("received_at")
    return [
        readings.filter((received_at >= start) & (received_at < end))
        for start, end in pairwise(bounds)
    ]


def split_into_file_batches(contents: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split files into batches of similar size, for loading a backlog incrementally."""
    batch_index = f"floor({uniform(random_bits('batch', DEFAULT_SEED, 'file_name'))} * {n_batches})"
    return [contents.filter(f"{batch_index} = {index}") for index in range(n_batches)]
