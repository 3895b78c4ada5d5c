"""Backfill point-in-time features and segments for every meter at each month end.

A monthly snapshot contains the valid readings received before the end of that month, regardless of event time, so
late-arriving readings never change an earlier month. Readings are scanned once for all months. A meter's statistics
are computed only for the months in which it delivered data, and forward-filled for the rest.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from hearthwatt.domain import DEFAULT_SEED, METER_FEATURES, SEASONS
from hearthwatt.functions import times
from hearthwatt.functions.sql import literal, aliased_columns, with_columns
from hearthwatt.functions.values import to_kwh
from hearthwatt.models.segmentation import SegmentModel
from hearthwatt.operators import features
from hearthwatt.operators.readings import localize_readings
from hearthwatt.session import (
    materialize,
    collect_aggregates,
    create_small_dataframe,
    get_task_count,
)
from hearthwatt.sources.store import Store, Table

_MONTHLY_FEATURES_SCHEMA = (
    "month date, id bigint, n_days bigint, n_active_days bigint, "
    + ", ".join(f"{name} double" for name in METER_FEATURES)
)
SEGMENT_HISTORY = Table(
    "segment_history",
    f"{_MONTHLY_FEATURES_SCHEMA}, cluster_label int, is_changed boolean",
    keys=("month", "id"),
    day_number="unix_date(month)",
)

_METER_MONTH_WINDOW = "PARTITION BY id ORDER BY month"


def _compute_monthly_statistics(localized: DataFrame) -> DataFrame:
    """Compute meter statistics as of each `month` with a delivery; `until` is the meter's next delivery month."""
    received_month = f"trunc({times.local_date('received_at')}, 'month')"
    partial_sums = localized.groupBy(
        "id", "date", *aliased_columns(received=received_month)
    ).agg(*aliased_columns(watts="coalesce(sum(watts), 0)"))
    # This is the last shuffle. Days are exploded into later snapshots only afterwards, within each meter's partition.
    by_meter = partial_sums.repartition(get_task_count(localized), "id")
    with_months = with_columns(
        by_meter, months="collect_set(received) OVER (PARTITION BY id)"
    )
    exploded = with_columns(with_months, month="explode(months)").filter(
        "month >= received"
    )
    days = exploded.groupBy("id", "month", "date").agg(
        *aliased_columns(daily_kwh=to_kwh("sum(watts)"))
    )
    statistics = features.compute_meter_statistics(days, by=["id", "month"])
    return materialize(
        with_columns(statistics, until=f"lead(month) OVER ({_METER_MONTH_WINDOW})")
    )


def _group_months_by_observed_seasons(
    statistics: DataFrame,
) -> dict[frozenset[str], list[dt.date]]:
    """Group months by the seasons observed in their snapshot. Collects only one row per calendar month."""
    counts = statistics.groupBy("month").agg(
        *aliased_columns(**{name: f"count({name})" for name in SEASONS})
    )
    observed_seasons = frozenset()
    months_by_seasons = defaultdict(list)
    for row in sorted(counts.collect()):
        observed_seasons |= {name for name in SEASONS if row[name]}
        months_by_seasons[observed_seasons].append(row.month)
    return months_by_seasons


def build_monthly_features(readings: DataFrame) -> DataFrame:
    """Build a snapshot of the customer features for every local `month` in which a valid reading was received.

    `readings` are raw readings with a `received_at` column; rows where it is null are excluded from all snapshots.
    """
    statistics = _compute_monthly_statistics(localize_readings(readings))

    def build_snapshots(
        seasons: frozenset[str], months: Sequence[dt.date]
    ) -> DataFrame:
        effective_months = f"filter({literal(months)}, later -> later >= month AND coalesce(later < until, true))"
        snapshots = features.add_seasonal_features(
            with_columns(statistics, month=f"explode({effective_months})"), seasons
        )
        return snapshots.select(
            "month", "id", "n_days", "n_active_days", *METER_FEATURES
        )

    period_snapshots = [
        build_snapshots(*period)
        for period in _group_months_by_observed_seasons(statistics).items()
    ]
    return reduce(
        DataFrame.union,
        period_snapshots,
        create_small_dataframe(readings.sparkSession, [], _MONTHLY_FEATURES_SCHEMA),
    )


def assign_monthly_segments(
    monthly_features: DataFrame, model: SegmentModel
) -> DataFrame:
    """Assign each row its nearest segment; `is_changed` flags a change from the meter's previous row."""
    labelled = (
        model.with_ties_to_primary()
        .assign(monthly_features)
        .select(*monthly_features.columns, "cluster_label")
    )
    label_changed = f"cluster_label != lag(cluster_label) OVER ({_METER_MONTH_WINDOW})"
    return with_columns(labelled, is_changed=f"coalesce({label_changed}, false)")


def backfill_segment_history(
    readings: DataFrame,
    store: Store,
    model_folder: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Upsert all months into `SEGMENT_HISTORY` and return the stored table.

    Every month is labelled by the segment model saved in `model_folder`. If no folder is given, a model is fitted on
    all readings and saved in the store's folder.
    """
    spark = store.spark
    with store.batch() as batch:
        monthly_features = materialize(build_monthly_features(readings))
        if model_folder is None:
            model_folder = f"{store.folder}/models/{store.n_batches():08d}"
            (last_month,) = collect_aggregates(monthly_features, "max(month)")
            latest_snapshot = materialize(
                monthly_features.filter(f"month = {literal(last_month)}").hint(
                    "rebalance"
                )
            )
            SegmentModel.fit(latest_snapshot, seed=seed).save(spark, model_folder)
        batch.write(
            SEGMENT_HISTORY,
            assign_monthly_segments(
                monthly_features, SegmentModel.load(spark, model_folder)
            ),
        )
    return store.read(SEGMENT_HISTORY)
