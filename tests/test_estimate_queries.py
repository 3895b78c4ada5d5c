"""Tests that compare sketch-based approximate queries with exact results."""

import numpy as np
import pytest

from hearthwatt.queries.consumption import VALID_READINGS_SQL
from hearthwatt.queries.shapes import ENERGY_POOL_SQL


@pytest.fixture(scope="module")
def readings(tables):
    return tables.sql(
        f"SELECT id, date::VARCHAR AS day, watts FROM ({VALID_READINGS_SQL})"
    )


def assert_rank_within(
    values: np.ndarray, estimate: float, quantile: float, relative_error: float
) -> None:
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - relative_error) * len(values) - 1


def test_power_percentiles(tables, readings):
    result = tables.run("approx_power_percentiles")
    watts_by_meter = readings.dropna().groupby("id").watts
    for row, (meter_id, watts) in zip(result.itertuples(), watts_by_meter, strict=True):
        assert (row.id, row.n_values, row.max_watts) == (
            meter_id,
            len(watts),
            watts.max(),
        )
        for estimate, quantile in (
            (row.p05_watts, 0.05),
            (row.p50_watts, 0.5),
            (row.p95_watts, 0.95),
        ):
            assert_rank_within(watts.to_numpy(), estimate, quantile, 0.005)


def test_energy_quantiles(tables):
    keys = ["customer_type", "is_weekend"]
    estimates = tables.run("approx_energy_quantiles").groupby(keys)
    pool = tables.sql(ENERGY_POOL_SQL).groupby(keys)
    for (_, quantiles), (_, days) in zip(estimates, pool, strict=True):
        assert list(quantiles.pct) == list(range(1, 100)) and set(quantiles.n_days) == {
            len(days)
        }
        assert quantiles.daily_kwh.is_monotonic_increasing
        for row in quantiles.itertuples():
            assert_rank_within(
                days.daily_kwh.to_numpy(), row.daily_kwh, row.pct / 100, 0.001
            )


def test_reporting_meters(tables, readings):
    result = tables.run("approx_reporting_meters")
    for grain, period in (
        ("day", readings.day),
        ("month", readings.day.str[:7]),
        ("all", "all"),
    ):
        ids_by_period = readings.assign(period=period).groupby("period").id
        estimates = result[result.grain == grain]
        assert (
            dict(zip(estimates.period, estimates.n_readings, strict=True))
            == ids_by_period.size().to_dict()
        )
        assert list(estimates.n_meters) == pytest.approx(
            list(ids_by_period.nunique()), rel=0.03
        )
