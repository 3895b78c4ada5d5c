"""Daily aggregates at half-hour resolution: one row per meter and date with arrays of per-slot sums.

The sums are sufficient to derive daily consumption and load profiles. They are additive, so late-arriving
data can be merged incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthwatt.functions.sql import (
    aliased_exprs,
    literal,
    aliased_columns,
    explode_with_index,
    with_columns,
)
from hearthwatt.functions.sums import sum_per_slot
from hearthwatt.functions.values import to_kwh

DAY_TOTAL_COLUMNS = ("id", "date", "daily_kwh", "day_watts", "n_readings")
DAY_SCHEMA = (
    "id bigint, date date, daily_kwh double, day_watts double, n_readings bigint"
)

# Per-slot sum of watts, sum of squares and reading count. All three are null for a slot with no readings.
_SLOT_SUMS = {
    "slot_watts": "power",
    "slot_squares": "power * power",
    "slot_readings": "1L",
}
SLOT_SCHEMA = (
    "slot_watts array<double>, slot_squares array<double>, slot_readings array<bigint>"
)


def _with_totals(days: DataFrame) -> DataFrame:
    sum_expr = "aggregate({}, {}, (so_far, term) -> so_far + coalesce(term, 0))".format
    summed = with_columns(
        days,
        day_watts=sum_expr("slot_watts", "0D"),
        n_readings=sum_expr("slot_readings", "0L"),
    )
    return with_columns(summed, daily_kwh=to_kwh("day_watts")).select(
        *DAY_TOTAL_COLUMNS, *_SLOT_SUMS
    )


def slot_days(localized: DataFrame) -> DataFrame:
    """Return the `compute_day_totals` columns plus per-slot sums. Readings are pre-aggregated by day before the shuffle."""
    sums = aliased_columns(
        **{name: sum_per_slot(value) for name, value in _SLOT_SUMS.items()}
    )
    return _with_totals(
        with_columns(localized, power="coalesce(watts, 0)")
        .groupBy("id", "date")
        .agg(*sums)
    )


def merge_slot_days(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the `incoming` rows with any `existing` sums for the same meter and date added. Scans both inputs twice.

    Rows whose date does not appear in `existing` are not shuffled.
    """
    # Safe to collect: the number of distinct dates does not grow with the number of meters.
    dates = ", ".join(
        literal(date) for (date,) in existing.select("date").distinct().collect()
    )
    is_existing_date = f"date IN ({dates})" if dates else "false"
    existing_sums = existing.selectExpr(
        "id", "date", f"struct({', '.join(_SLOT_SUMS)}) AS earlier"
    )
    merge_expr = "coalesce(zip_with({0}, earlier.{0}, (new, old) -> coalesce(new + old, new, old)), {0})".format
    sums = aliased_exprs(**{name: merge_expr(name) for name in _SLOT_SUMS})
    joined = (
        incoming.filter(is_existing_date)
        .join(existing_sums, ["id", "date"], "left")
        .selectExpr("id", "date", *sums)
    )
    return _with_totals(
        joined.union(
            incoming.filter(f"NOT ({is_existing_date})").select(*joined.columns)
        )
    )


def drop_derivable_sums(days: DataFrame) -> DataFrame:
    """Null out squares and counts for days with at most one reading per slot, as both can be derived from the watts."""
    keep_if_duplicates = "IF(array_max(slot_readings) > 1, {}, NULL)".format
    return with_columns(
        days,
        slot_squares=keep_if_duplicates("slot_squares"),
        slot_readings=keep_if_duplicates("slot_readings"),
    )


def restore_derivable_sums(days: DataFrame) -> DataFrame:
    """Reverse `drop_derivable_sums` losslessly. Rows that already have all their sums are unchanged."""
    return with_columns(
        days,
        slot_squares="coalesce(slot_squares, transform(slot_watts, watts -> watts * watts))",
        slot_readings="coalesce(slot_readings, transform(slot_watts, watts -> IF(watts IS NULL, NULL, 1L)))",
    )


def explode_slots(days: DataFrame) -> DataFrame:
    """Explode each day into one row per non-empty `slot`, with its `watts`, `squares` and `n_obs`."""
    slots = days.selectExpr(
        "*", explode_with_index("slot_readings", "slot", "n_obs")
    ).filter("n_obs IS NOT NULL")
    return with_columns(
        slots, watts="slot_watts[slot]", squares="slot_squares[slot]"
    ).drop(*_SLOT_SUMS)
