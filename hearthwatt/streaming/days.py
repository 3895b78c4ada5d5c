"""Incrementally update daily energy, occupancy streaks and forecast features from a stream of readings.

Readings are accepted no matter how late they arrive, so a watermark could never evict state. The stored
tables serve as the state instead, and each micro-batch reads and upserts only the affected rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthwatt.domain import HISTORY_FEATURES
from hearthwatt.functions.sql import aliased_columns, struct_of, with_columns
from hearthwatt.functions.values import to_kwh
from hearthwatt.operators import activity, history
from hearthwatt.operators.readings import compute_day_totals, localize_readings
from hearthwatt.plans.maintenance import upsert_day_totals, define_day_totals_table
from hearthwatt.session import materialize
from hearthwatt.sources.store import BY_METER, Batch, Table

DAILY = define_day_totals_table("last_received_at timestamp")
DAYS_BY_METER = define_day_totals_table(
    "last_received_at timestamp", "days_by_meter", BY_METER
)
STREAKS = Table(
    "streaks",
    "id bigint, th_pdl double, last_date date, is_active boolean, since_date date, streak_days bigint",
    keys=("id",),
)
RECENT_DAYS = Table(
    "recent_days",
    "id bigint, recent array<struct<date date, day_watts double>>",
    keys=("id",),
)
NEXT_DAY_INPUTS = Table(
    "next_day_inputs",
    "id bigint, date date, " + ", ".join(f"{name} double" for name in HISTORY_FEATURES),
    keys=("id",),
)


def update_daily(batch: Batch, readings: DataFrame, table: Table = DAILY) -> DataFrame:
    """Merge readings into the daily totals table and return the upserted rows."""
    incoming_totals = compute_day_totals(
        localize_readings(readings), last_received_at="max(received_at)"
    )
    return upsert_day_totals(
        batch, table, incoming_totals, last_received_at="max(last_received_at)"
    )


def update_streaks(batch: Batch, readings: DataFrame) -> None:
    """Merge readings into `DAYS_BY_METER` and recompute `STREAKS` for the affected meters.

    A new day shifts the meter's threshold, which can flip any past day's activity flag, so all its days are reflagged.
    """
    meter_ids = update_daily(batch, readings, DAYS_BY_METER).select("id").distinct()
    batch.write(
        STREAKS,
        activity.get_current_streak(
            activity.flag_active_days(batch.read(DAYS_BY_METER, matching=meter_ids))
        ),
    )


def update_next_day_inputs(batch: Batch, readings: DataFrame) -> None:
    """Recompute `NEXT_DAY_INPUTS` for the meters in `readings`.

    Only the latest 14 days are retained per meter. The result is still exact: days are never deleted,
    so a day that has left the window cannot re-enter it, even if late data arrives for that day.
    """
    incoming_totals = materialize(
        compute_day_totals(localize_readings(readings)).select(
            "id", "date", "day_watts"
        )
    )
    existing_totals = batch.read(
        RECENT_DAYS, matching=incoming_totals.select("id").distinct()
    ).selectExpr("id", "inline(recent)")
    merged_totals = (
        existing_totals.union(incoming_totals)
        .repartition("id")
        .groupBy("id", "date")
        .agg(*aliased_columns(day_watts="sum(day_watts)"))
    )
    recent_days = batch.write(
        RECENT_DAYS, history.get_recent_days(merged_totals, "day_watts")
    )
    recent_kwh_expr = f"transform(recent, day -> {struct_of(date='day.date', daily_kwh=to_kwh('day.day_watts'))})"
    batch.write(
        NEXT_DAY_INPUTS,
        history.build_next_day_features(
            with_columns(recent_days, recent=recent_kwh_expr)
        ),
    )
