"""Daily load profiles: how a household's consumption is distributed over the 48 half-hour slots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hearthwatt.domain import PRIMARY, SECONDARY
from hearthwatt.functions import calendar
from hearthwatt.functions.sql import aliased_exprs, aliased_columns, with_columns
from hearthwatt.functions.sums import split_for_summing, sum_per_slot
from hearthwatt.functions.values import label_name, to_kwh
from hearthwatt.operators.joins import MAX_BROADCAST_ROWS, Lookup
from hearthwatt.operators.labels import get_customer_types
from hearthwatt.operators.slots import explode_slots
from hearthwatt.session import materialize

UNNAMED_TYPE = "Type"
CELL = ("is_weekend", "slot")

# Days with more readings than this are salted into multiple rows for the shuffle.
_READINGS_PER_PACK = 50_000

# Contribution of one day's slot to each template sum. Missing power counts as a share of 0.
_TERMS = {
    "share_sum": "watts / day_watts",
    "share_sq_sum": "squares / pow(day_watts, 2)",
    "step_sum": to_kwh("watts"),
}

# Each template sum is stored as a coarse and a fine component; see `split_for_summing`.
SUM_PARTS = {
    f"{name}_{suffix}": part
    for name, term in _TERMS.items()
    for suffix, part in zip(("coarse", "fine"), split_for_summing(term), strict=True)
}


def reading_shares(
    localized: DataFrame, day_totals: DataFrame, customer_types: DataFrame
) -> DataFrame:
    """Compute each reading's `share` of daily consumption, for days with positive consumption.

    `day_totals` is the `compute_day_totals` output for the same readings. `customer_types` has at
    most one row per meter and is joined to the totals first, so the readings are joined only once.
    Readings are shuffled as per-day arrays to avoid repeating the meter ID and date.
    """
    days = day_totals.select("id", "date", "daily_kwh", "n_readings").join(
        customer_types, "id", "left"
    )
    day_lookup = Lookup(
        days,
        ["id", "date"],
        count_column="n_readings",
        rows_per_salt=_READINGS_PER_PACK,
    )
    # collect_list drops nulls, so encode missing power as NaN to keep the two arrays aligned.
    array_aggregates = aliased_columns(
        slot="collect_list(tinyint(slot))",
        watts="collect_list(coalesce(watts, double('NaN')))",
    )
    grouped = day_lookup.join_groups(
        localized.select("id", "date", "slot", "watts"), *array_aggregates
    )
    day_columns = [
        f"`{name}`" for name in days.drop("id", "date", "n_readings").columns
    ]
    exploded = grouped.selectExpr(
        "id", "date", "inline(arrays_zip(slot, watts))", *day_columns
    )
    reading_exprs = aliased_exprs(
        slot="int(slot)", step_kwh=to_kwh("nanvl(watts, NULL)")
    )
    readings = exploded.selectExpr("id", "date", *reading_exprs, *day_columns)
    share = "(step_kwh / daily_kwh)"
    return with_columns(
        readings.filter("daily_kwh > 0"),
        is_weekend=calendar.is_weekend("date"),
        share=share,
        share_sq=f"{share} * {share}",
    )


def _explode_positive_day_slots(days: DataFrame) -> DataFrame:
    return explode_slots(
        with_columns(
            days.filter("daily_kwh > 0"), is_weekend=calendar.is_weekend("date")
        )
    )


def compute_template_sums(
    days: DataFrame, customer_types: DataFrame, type_column: str, sign: str = "1"
) -> DataFrame:
    """Aggregate `slot_days` output into additive template sums per customer type, weekend flag and slot.

    `customer_types` must have at most one row per meter. Only meters with a type and days with positive
    consumption are included. A `sign` of -1 retracts a day's earlier contribution.
    """
    typed_days = days.join(customer_types.select("id", type_column).dropna(), "id")
    sums = {
        name: f"sum({part} * {sign})"
        for name, part in {**SUM_PARTS, "n_obs": "n_obs"}.items()
    }
    return (
        _explode_positive_day_slots(typed_days)
        .groupBy(type_column, *CELL)
        .agg(*aliased_columns(**sums))
    )


def build_templates_from_sums(sums: DataFrame, type_column: str) -> DataFrame:
    """Add combined sums, means and the share's population standard deviation to `compute_template_sums` output."""
    combined_sums = [f"{name}_coarse + {name}_fine AS {name}" for name in _TERMS]
    mean_share = "try_divide(share_sum, n_obs)"
    return with_columns(
        sums.selectExpr(type_column, *CELL, *SUM_PARTS, *combined_sums, "n_obs"),
        mean_share=mean_share,
        mean_step_kwh="try_divide(step_sum, n_obs)",
        std_share=f"sqrt(greatest(try_divide(share_sq_sum, n_obs) - {mean_share} * {mean_share}, 0))",
        type_name=label_name(type_column, UNNAMED_TYPE),
    )


def profile_templates(
    days: DataFrame, customer_types: DataFrame, type_column: str = "customer_type"
) -> DataFrame:
    """Compute the mean and standard deviation of each slot's share per customer type and weekend flag.

    `days` is the output of `slot_days`. Meters without a type are excluded.
    """
    customer_types = materialize(customer_types.select("id", type_column).dropna())
    # Broadcast explicitly: based on its own size estimate, Spark may shuffle and sort all days and their slots again.
    if customer_types.count() <= MAX_BROADCAST_ROWS:
        customer_types = broadcast(customer_types)
    return build_templates_from_sums(
        compute_template_sums(days, customer_types, type_column), type_column
    ).drop(*SUM_PARTS)


def energy_pool(daily: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the sampling pool for synthetic days: each observed day with its supplied customer type and weekend flag."""
    derived_exprs = aliased_exprs(
        is_weekend=calendar.is_weekend("date"),
        customer_type_name=label_name("customer_type"),
    )
    typed_days = daily.join(get_customer_types(labels), "id", "left")
    return typed_days.selectExpr(
        "id", "date", "daily_kwh", "customer_type", *derived_exprs
    )


def meter_shape_match(days: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the RMSE of each meter's mean profile in `slot_days` against the primary and secondary templates."""

    def template_share_expr(code: int) -> str:
        type_filter = f"FILTER (WHERE customer_type = {code})"
        return f"sum(share_sum) {type_filter} / sum(n_obs) {type_filter}"

    def rmse_expr(template_column: str) -> str:
        return f"sqrt(avg(pow(share_sum / n_obs - {template_column}, 2)))"

    # Repartition by meter before exploding. Otherwise every task would hold and shuffle partial sums for all meters.
    meter_sums = materialize(
        _explode_positive_day_slots(
            days.repartition("id").join(get_customer_types(labels), "id", "left")
        )
        .groupBy("id", "customer_type", *CELL)
        .agg(
            *aliased_columns(
                share_sum=f"sum({_TERMS['share_sum']})", n_obs="sum(n_obs)"
            )
        )
    )
    # Safe to broadcast: at most 96 rows, one per weekend flag and slot.
    templates = meter_sums.groupBy(*CELL).agg(
        *aliased_columns(
            rp=template_share_expr(PRIMARY), rs=template_share_expr(SECONDARY)
        )
    )
    distances = (
        meter_sums.join(broadcast(templates), list(CELL))
        .groupBy("id")
        .agg(
            *aliased_columns(
                n_cells="int(count(*))",
                rmse_rp=rmse_expr("rp"),
                rmse_rs=rmse_expr("rs"),
            )
        )
    )
    nearest_type = f"CASE least(rmse_rp, rmse_rs) WHEN rmse_rp THEN {PRIMARY} WHEN rmse_rs THEN {SECONDARY} END"
    return with_columns(distances, nearest_name=label_name(nearest_type))


def compute_day_shapes(localized: DataFrame) -> DataFrame:
    """Compute the 48 `shares` and `peak_slot` for each day with positive consumption and no missing or negative slot."""
    days = localized.groupBy("id", "date").agg(
        *aliased_columns(total="sum(watts)", slots=sum_per_slot("watts"))
    )
    shape_exprs = aliased_exprs(
        daily_kwh=to_kwh("total"),
        peak_slot="int(array_position(slots, array_max(slots)) - 1)",
        shares="transform(slots, watts -> watts / total)",
    )
    return days.filter("total > 0 AND forall(slots, watts -> watts >= 0)").selectExpr(
        "id", "date", *shape_exprs
    )
