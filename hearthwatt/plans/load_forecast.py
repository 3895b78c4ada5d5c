"""Forecast day-ahead half-hourly load per customer type by scaling learned load profiles by daily forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthwatt.domain import SERIES_FEATURES, SLOTS_PER_DAY
from hearthwatt.functions import calendar
from hearthwatt.functions.sql import (
    aliased_exprs,
    array_of,
    literal,
    aliased_columns,
    explode_with_index,
    with_columns,
)
from hearthwatt.functions.values import is_known_label, label_name, to_kwh
from hearthwatt.models.linear import LinearModel
from hearthwatt.operators import history, profiles
from hearthwatt.operators.activity import METER_DATE_WINDOW
from hearthwatt.operators.labels import with_labels
from hearthwatt.operators.synthesis import DayShapeResolver
from hearthwatt.session import materialize

# Customer type for homes whose supplied label is neither primary nor secondary residence.
_OTHER_TYPE = -1


def run_half_hourly_backtest(days: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the predicted, actual and baseline load per customer type, date and slot after the cutoff.

    `days` are stored `slot_days`. The linear model and the load profiles are fitted on the days up to the cutoff.
    The baseline is each meter's load from seven observed days earlier.
    """
    daily = days.select("id", "date", "daily_kwh")
    with_baseline_date = with_columns(
        daily, baseline_date=f"lag(date, 7) OVER ({METER_DATE_WINDOW})"
    )
    series = materialize(
        history.build_series_dataset(with_baseline_date, keep=["baseline_date"])
    )
    is_train = f"date <= {literal(history.cutoff_date(history.collect_distinct_dates(series)))}"
    model = LinearModel.fit(series.filter(is_train), SERIES_FEATURES, "daily_kwh")

    type_expr = f"IF({is_known_label('reference_label')}, reference_label, {_OTHER_TYPE}) AS customer_type"
    customer_types = materialize(
        with_labels(daily.select("id").distinct(), labels).selectExpr("id", type_expr)
    )
    shape_resolver = DayShapeResolver(
        profiles.profile_templates(days.filter(is_train), customer_types)
    )

    predictions = model.predict(series.filter(f"NOT {is_train}"), "prediction").join(
        customer_types, "id"
    )
    curves = predictions.join(
        days.selectExpr("id", "date", "slot_watts AS actual"), ["id", "date"]
    ).join(
        days.selectExpr("id", "date AS baseline_date", "slot_watts AS baseline"),
        ["id", "baseline_date"],
    )
    load_sums = {
        name: array_of(f"sum({name}[{slot}])" for slot in range(SLOTS_PER_DAY))
        for name in ("actual", "baseline")
    }
    totals = curves.groupBy("customer_type", "date").agg(
        *aliased_columns(n_meters="count(*)", energy="sum(prediction)", **load_sums)
    )

    with_shapes = shape_resolver.attach(
        with_columns(totals, is_weekend=calendar.is_weekend("date"))
    )
    return with_shapes.selectExpr(
        "*", explode_with_index("base_shares", "slot", "share")
    ).selectExpr(
        *aliased_exprs(type_name=label_name("customer_type", default="other")),
        "date",
        "slot",
        "n_meters",
        "energy * share AS predicted_kwh",
        *aliased_exprs(
            **{
                f"{name}_kwh": to_kwh(f"coalesce({name}[slot], 0)")
                for name in load_sums
            }
        ),
    )
