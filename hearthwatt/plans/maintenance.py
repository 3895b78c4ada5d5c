"""Incrementally update the stored daily totals, features and templates without recomputing history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hearthwatt.domain import METER_FEATURES, SEASONS
from hearthwatt.functions import calendar
from hearthwatt.functions.sql import aliased_columns, with_columns
from hearthwatt.operators import features, profiles
from hearthwatt.operators.readings import (
    merge_day_totals,
    compute_day_totals,
    localize_readings,
)
from hearthwatt.operators.slots import (
    DAY_SCHEMA,
    SLOT_SCHEMA,
    merge_slot_days,
    restore_derivable_sums,
    drop_derivable_sums,
)
from hearthwatt.plans.ingestion import register_new_files, register_and_parse_new_files
from hearthwatt.session import materialize, create_small_dataframe
from hearthwatt.sources.exports import accepted_readings, readings_in
from hearthwatt.sources.results import TABLE_SCHEMAS
from hearthwatt.sources.store import BY_WEEK, Batch, PartitionLayout, Store, Table


def define_day_totals_table(
    extra_columns: str, name: str = "daily", layout: PartitionLayout = BY_WEEK
) -> Table:
    """Define a table for the output of `compute_day_totals` plus `extra_columns`."""
    schema = f"{DAY_SCHEMA}, {extra_columns}"
    return Table(
        name, schema, keys=("id", "date"), day_number="unix_date(date)", layout=layout
    )


DAILY = define_day_totals_table("n_from_files bigint")

# These rows are shuffled on both write and lookup, so they may be shrunk with `drop_derivable_sums`.
SLOT_DAYS = define_day_totals_table(SLOT_SCHEMA, "slot_days")

# Templates with their running sums. A cell with no remaining positive days is retained with `n_obs` 0.
TEMPLATES = Table(
    "templates",
    ", ".join(
        [
            TABLE_SCHEMAS["profile_templates"],
            *(f"{name} double" for name in profiles.SUM_PARTS),
        ]
    ),
    keys=("customer_type", *profiles.CELL),
)

# Season means are stored with the features so that season ratios can be recomputed without reading the daily rows.
FEATURES = Table(
    "features",
    "id bigint, is_refreshed boolean, n_days bigint, n_active_days bigint, "
    + ", ".join(f"{name} double" for name in (*METER_FEATURES, *SEASONS)),
    keys=("id",),
)

# The seasons observed for at least one meter in `FEATURES`.
KNOWN_SEASONS = Table("known_seasons", "season string")


def upsert_day_totals(
    batch: Batch, table: Table, incoming: DataFrame, **extra_aggregates: str
) -> DataFrame:
    """Merge incoming day totals into a stored daily table and return the upserted rows."""
    if not batch.has(table):
        return batch.write(table, incoming)
    incoming = materialize(incoming)
    existing = batch.read(table, matching=incoming.select("id", "date"))
    return batch.write(
        table, merge_day_totals(existing.unionByName(incoming), **extra_aggregates)
    )


def _write_slot_days(batch: Batch, days: DataFrame, lean: bool) -> DataFrame:
    if not lean:
        return batch.write(SLOT_DAYS, days)
    return restore_derivable_sums(batch.write(SLOT_DAYS, drop_derivable_sums(days)))


def update_templates(
    batch: Batch, incoming: DataFrame, customer_types: DataFrame, lean: bool = False
) -> DataFrame:
    """Merge incoming `slot_days` into `SLOT_DAYS` and `TEMPLATES`, and return the upserted daily rows.

    Shares are relative to the daily total, so a late-arriving reading changes every share of its day. The day's old
    contribution is subtracted from the running sums and its new one is added. Unaffected days are not read.
    If `lean` is set, `drop_derivable_sums` is applied before the days are written.
    """
    if batch.has(SLOT_DAYS):
        incoming = materialize(incoming)
        existing = materialize(
            restore_derivable_sums(
                batch.read(SLOT_DAYS, matching=incoming.select("id", "date"))
            )
        )
        changed = _write_slot_days(batch, merge_slot_days(incoming, existing), lean)
        signed_days = with_columns(changed, sign="1").union(
            with_columns(existing, sign="-1")
        )
    else:
        changed = _write_slot_days(batch, incoming, lean)
        signed_days = with_columns(changed, sign="1")
    delta = profiles.compute_template_sums(
        signed_days, customer_types, "customer_type", "sign"
    )
    aggregates = aliased_columns(
        **{name: f"sum({name})" for name in (*profiles.SUM_PARTS, "n_obs")}
    )
    sums = (
        batch.read(TEMPLATES)
        .select(*delta.columns)
        .union(delta)
        .groupBy(*TEMPLATES.keys)
        .agg(*aggregates)
    )
    batch.write(TEMPLATES, profiles.build_templates_from_sums(sums, "customer_type"))
    return changed


def finalize_templates(stored_templates: DataFrame) -> DataFrame:
    """Drop empty cells and running sums from `TEMPLATES` rows to match the output of `profile_templates`."""
    return stored_templates.filter("n_obs > 0").drop(*profiles.SUM_PARTS)


def initialize(store: Store, readings: DataFrame, keep_features: bool = False) -> None:
    """Initialize `DAILY`, and optionally `FEATURES`, from historical readings. No-op if the store has any batch."""
    if store.n_batches():
        return
    with store.batch() as batch:
        days = batch.write(
            DAILY, compute_day_totals(localize_readings(readings), n_from_files="0L")
        )
        if keep_features:
            upsert_features(batch, days, is_refreshed=False)


def apply_files(store: Store, contents: DataFrame) -> None:
    """Merge readings from files (`file_name`, `content`) into `DAILY`, and refresh the affected features.

    Idempotent: each file name is applied only once.
    """
    with store.batch() as batch:
        _apply_readings(
            batch,
            readings_in(
                register_new_files(batch, contents).dropDuplicates(["file_name"])
            ),
        )


def apply_folder(store: Store, paths: str | Sequence[str]) -> None:
    """Like `apply_files`, but read the export files from `paths`."""
    with store.batch() as batch:
        _apply_readings(
            batch, accepted_readings(register_and_parse_new_files(batch, paths))
        )


def _apply_readings(batch: Batch, readings: DataFrame) -> None:
    incoming = compute_day_totals(localize_readings(readings), n_from_files="count(*)")
    changed = upsert_day_totals(
        batch, DAILY, incoming, n_from_files="sum(n_from_files)"
    )
    if batch.has(FEATURES):
        upsert_features(
            batch,
            batch.read(DAILY, matching=changed.select("id").distinct()),
            is_refreshed=True,
        )


def _read_known_seasons(batch: Batch) -> frozenset[str]:
    return frozenset(season for (season,) in batch.read(KNOWN_SEASONS).collect())


def has_new_season(batch: Batch, days: DataFrame) -> bool:
    """Return whether any day falls in a season not yet in `KNOWN_SEASONS`, which affects every meter's features."""
    seasons = days.selectExpr(calendar.season("date")).distinct()
    return not _read_known_seasons(batch).issuperset(
        season for (season,) in seasons.collect()
    )


def upsert_features(batch: Batch, days: DataFrame, is_refreshed: bool) -> DataFrame:
    """Recompute the features of the meters in `days` and return the upserted rows.

    `days` must contain the full history of those meters. Stored features are read only if a new season appears.
    """
    statistics = materialize(features.compute_meter_statistics(days)).withColumn(
        "is_refreshed", lit(is_refreshed)
    )
    known_seasons = _read_known_seasons(batch)
    observed_seasons = known_seasons | features.get_observed_seasons(statistics)
    if observed_seasons != known_seasons:
        if batch.has(FEATURES):
            # The first day of a new season changes that season's ratio from 0 to undefined for all other meters.
            other_meters = (
                batch.read(FEATURES)
                .select(*statistics.columns)
                .join(statistics, "id", "left_anti")
            )
            statistics = materialize(statistics.unionByName(other_meters))
            observed_seasons = features.get_observed_seasons(statistics)
        batch.write(
            KNOWN_SEASONS,
            create_small_dataframe(
                batch.spark, zip(observed_seasons - known_seasons), KNOWN_SEASONS.schema
            ),
        )
    return batch.write(
        FEATURES, features.add_seasonal_features(statistics, observed_seasons)
    )


def read_daily_table(store: Store) -> DataFrame:
    """Read the daily table with a `status` per row: 'kept' from the initial load, 'inserted' or 'updated' by files."""
    status = "CASE n_from_files WHEN 0 THEN 'kept' WHEN n_readings THEN 'inserted' ELSE 'updated' END AS status"
    return store.read(DAILY).selectExpr("id", "date", "daily_kwh", "n_readings", status)


def drop_season_means(stored_features: DataFrame) -> DataFrame:
    """Drop the season means from `FEATURES` rows; they are needed only for incremental updates."""
    return stored_features.drop(*SEASONS)


def read_feature_table(store: Store) -> DataFrame:
    """Read the feature table. `is_refreshed` flags meters with a valid reading from an applied file."""
    return drop_season_means(store.read(FEATURES))
