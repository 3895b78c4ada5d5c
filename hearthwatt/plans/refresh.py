"""Recurring job that refreshes tables, labels and forecasts from new export files between training runs.

All tables are kept in one store inside the run's folder. Each delivery is committed as one batch, so readers see a
consistent snapshot across tables and an interrupted job can be safely rerun. No model is fitted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.functions.sql import literal, aliased_columns, with_columns
from hearthwatt.models.predictors import load_predictor_name
from hearthwatt.operators import profiles
from hearthwatt.operators.labels import get_customer_types
from hearthwatt.operators.readings import localize_readings
from hearthwatt.operators.slots import slot_days
from hearthwatt.plans.ingestion import QUARANTINE, register_and_parse_new_files
from hearthwatt.plans.maintenance import (
    FEATURES,
    SLOT_DAYS,
    TEMPLATES,
    update_templates,
    drop_season_means,
    finalize_templates,
    has_new_season,
    upsert_features,
)
from hearthwatt.plans.scoring import SavedModels
from hearthwatt.session import materialize, run_concurrently
from hearthwatt.sources import exports
from hearthwatt.sources.results import TABLE_SCHEMAS, Results
from hearthwatt.sources.store import BY_WEEK, Batch, Store, Table

ENERGY_POOL = Table(
    "energy_pool",
    TABLE_SCHEMAS["energy_pool"],
    keys=("id", "date"),
    day_number="unix_date(date)",
    layout=BY_WEEK,
)
METER_LABELS = Table(
    "meter_labels",
    "id bigint, cluster_label int, model string, probability double, prediction int",
    keys=("id",),
)
FORECASTS = Table(
    "forecasts",
    "id bigint, date date, lag_7 double, model string, prediction double",
    keys=("id",),
)


def refresh_and_publish(
    spark: SparkSession, paths: str | Sequence[str], run_folder: str
) -> dict[str, DataFrame]:
    """Merge the new export files at `paths` into a completed run and return its published tables.

    Only the affected meters are recomputed, from a single read of their daily rows. Rejected lines are quarantined.
    """
    results = Results(spark, run_folder)
    results.read_all()
    models = SavedModels(results).load_all()
    labels = results.supplied_labels()
    store = _get_run_store(results)
    if not store.n_batches():
        with store.batch() as batch:
            _publish(batch, results.slot_days(), labels, models, is_refreshed=False)
    with store.batch() as batch:
        lines = register_and_parse_new_files(batch, paths)
        batch.write(QUARANTINE, exports.rejected_lines(lines))
        incoming = slot_days(localize_readings(exports.accepted_readings(lines)))
        _publish(batch, incoming, labels, models, is_refreshed=True)
    return read_published_tables(results)


def _get_run_store(results: Results) -> Store:
    """Return this training run's dedicated store, so that newer models never update an earlier run's tables."""
    return Store(results.spark, f"{results.folder}/refreshed/{results.run_id()}")


def _publish(
    batch: Batch,
    incoming: DataFrame,
    labels: DataFrame,
    models: SavedModels,
    is_refreshed: bool,
) -> None:
    changed = update_templates(batch, incoming, get_customer_types(labels))
    affected_ids = (
        None if has_new_season(batch, changed) else changed.select("id").distinct()
    )
    days = materialize(
        batch.read(SLOT_DAYS, matching=affected_ids).select("id", "date", "daily_kwh")
    )
    features = upsert_features(batch, days, is_refreshed)
    updates = {
        ENERGY_POOL: profiles.energy_pool(changed, labels),
        METER_LABELS: models.score_meters(features),
        FORECASTS: models.forecast_next_day(days, features),
    }
    run_concurrently(
        batch.spark,
        {table: partial(batch.write, table, df) for table, df in updates.items()},
    )


def read_published_tables(results: Results) -> dict[str, DataFrame]:
    """Read a consistent snapshot of a run's refreshed tables as of its latest delivery."""
    snapshot = _get_run_store(results).snapshot()
    return {
        "daily_consumption": snapshot.read(SLOT_DAYS).select("id", "date", "daily_kwh"),
        "customer_features": drop_season_means(snapshot.read(FEATURES)).drop(
            "is_refreshed"
        ),
        "energy_pool": snapshot.read(ENERGY_POOL),
        "profile_templates": finalize_templates(snapshot.read(TEMPLATES)),
        "meter_labels": snapshot.read(METER_LABELS),
        "forecasts": snapshot.read(FORECASTS),
        "quarantine": snapshot.read(QUARANTINE),
    }


def build_meter_overview(results: Results) -> DataFrame:
    """Summarize each meter's consumption, labels and next-day forecast (null with fewer than 14 days of history)."""
    tables = read_published_tables(results)
    aggregates = {
        "n_days": "count(*)",
        "last_date": "max(date)",
        "total_kwh": "sum(daily_kwh)",
    }
    consumption = (
        tables["daily_consumption"].groupBy("id").agg(*aliased_columns(**aggregates))
    )
    labels = tables["meter_labels"].selectExpr(
        "id", "cluster_label", "prediction AS predicted_label"
    )
    meters = consumption.join(
        tables["customer_features"].select("id", "active_day_rate"), "id"
    ).join(labels, "id")
    forecaster = literal(load_predictor_name(results.spark, results.forecaster_folder))
    forecasts = tables["forecasts"].selectExpr(
        "id", "lag_7", "prediction AS forecast_kwh"
    )
    return with_columns(meters, forecaster=forecaster).join(forecasts, "id", "left")
