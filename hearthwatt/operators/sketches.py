"""Approximate quantiles and distinct counts from bounded-size sketches, for groups too large to sort or collect."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthwatt.functions.sql import literal, aliased_columns, with_columns

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
POWER_ACCURACY = 500
ENERGY_ACCURACY = 10_000

# 2**14 registers give a distinct count with a standard error under 1%.
METER_SKETCH_BITS = 14


def estimate_power_percentiles(
    localized: DataFrame, accuracy: int = POWER_ACCURACY
) -> DataFrame:
    """Compute the exact count and maximum and the approximate 5th, 50th and 95th percentiles of power per meter."""
    quantiles = {"p05_watts": 0.05, "p50_watts": 0.5, "p95_watts": 0.95}
    estimates = f"percentile_approx(watts, {literal(quantiles.values())}, {accuracy})"
    summaries = (
        localized.filter("watts IS NOT NULL")
        .groupBy("id")
        .agg(
            *aliased_columns(
                n_values="count(*)", max_watts="max(watts)", estimates=estimates
            )
        )
    )
    columns = {name: f"estimates[{index}]" for index, name in enumerate(quantiles)}
    return with_columns(summaries, **columns).drop("estimates")


def estimate_energy_quantiles(
    pool: DataFrame, accuracy: int = ENERGY_ACCURACY
) -> DataFrame:
    """Estimate percentiles 1 to 99 of the energy pool per customer type and weekend flag."""
    estimates = f"percentile_approx(daily_kwh, {literal(pct / 100 for pct in range(1, 100))}, {accuracy})"
    return (
        pool.filter("customer_type IS NOT NULL")
        .groupBy("customer_type", "is_weekend")
        .agg(*aliased_columns(n_days="count(*)", estimates=estimates))
        .selectExpr("*", "posexplode(estimates) AS (index, daily_kwh)")
        .selectExpr(
            "customer_type", "is_weekend", "index + 1 AS pct", "n_days", "daily_kwh"
        )
    )


def build_daily_meter_sketches(
    day_totals: DataFrame, precision: int = METER_SKETCH_BITS
) -> DataFrame:
    """Aggregate `compute_day_totals` output into a reading count and a HyperLogLog sketch of meter IDs per date."""
    return day_totals.groupBy("date").agg(
        *aliased_columns(
            n_readings="sum(n_readings)", meters=f"hll_sketch_agg(id, {precision})"
        )
    )


def estimate_reporting_meters(sketches: DataFrame) -> DataFrame:
    """Roll up `build_daily_meter_sketches` output to daily, monthly and overall reading and approximate meter counts."""
    aggregates = aliased_columns(
        n_readings="coalesce(sum(n_readings), 0)",
        n_meters="hll_sketch_estimate(hll_union_agg(meters))",
    )
    report = sketches.agg(*aliased_columns(grain="'all'", period="'all'"), *aggregates)
    for grain, period in (
        ("'month'", "left(string(date), 7)"),
        ("'day'", "string(date)"),
    ):
        report = report.union(
            sketches.groupBy(*aliased_columns(grain=grain, period=period)).agg(
                *aggregates
            )
        )
    return report
