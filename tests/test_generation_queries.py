"""Tests for the generation queries: cross-query consistency and sample distributions."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from hearthwatt.plans.realism import build_real_and_synthetic_days
from hearthwatt.queries import inputs
from hearthwatt.queries.generation import RESOLVE_PROFILES_SQL
from hearthwatt.queries.shapes import ENERGY_POOL_SQL
from tests.support import to_sorted_pandas, find_queries_without_sql

RUN_AHEAD = find_queries_without_sql("generation")
STRATIFICATION_COLUMNS = ["customer_type", "is_weekend"]


@pytest.fixture(scope="module")
def requests(tables):
    valid_requests = tables.sql(
        """
        SELECT * REPLACE (coalesce(random_state, 42) AS random_state) FROM curve_requests
        WHERE customer_type IS NOT NULL AND start_date IS NOT NULL AND n_days >= 1"""
    ).set_index("curve_id")
    canonical_ids = (
        valid_requests.reset_index()
        .groupby(list(valid_requests.columns))
        .curve_id.transform("min")
    )
    return valid_requests.assign(first_equal=canonical_ids.to_numpy())


@pytest.fixture(scope="module")
def candidates(tables):
    """Return a function that looks up the daily kWh sampling pool for a customer type and day type."""
    pool = tables.sql(ENERGY_POOL_SQL)

    def get_candidates(customer_type: int, is_weekend: bool) -> np.ndarray:
        type_pool = pool[pool.customer_type == customer_type]
        stratum_pool = type_pool[type_pool.is_weekend == is_weekend]
        return np.sort((stratum_pool if len(stratum_pool) else type_pool).daily_kwh)

    return get_candidates


@pytest.fixture(scope="module")
def shapes(tables):
    return dict(iter(tables.sql(RESOLVE_PROFILES_SQL).groupby(STRATIFICATION_COLUMNS)))


def test_valid_requests_expand_to_one_row_per_date(tables, requests):
    expected = [
        [row.Index, row.start_date + dt.timedelta(n)]
        for row in requests.itertuples()
        for n in range(row.n_days)
    ]
    for query_name in ("synthetic_daily_energy", "perturb_profiles"):
        days = tables.run(query_name)
        assert days[["curve_id", "date"]].values.tolist() == expected
        assert list(days.is_weekend) == [date.weekday() >= 5 for date in days.date]


def test_daily_energy_is_sampled_uniformly_from_pool(tables, requests, candidates):
    days = tables.run("synthetic_daily_energy")
    for stratum, samples in days[days.curve_id.isin(requests.first_equal)].groupby(
        STRATIFICATION_COLUMNS
    ):
        observed = candidates(*stratum)
        assert set(samples.n_candidates) == {len(observed)}
        observed = observed if len(observed) else np.array([10.0])
        assert samples.daily_kwh.isin(observed).all()
        sample_cdf = np.searchsorted(
            np.sort(samples.daily_kwh), observed, "right"
        ) / len(samples)
        pool_cdf = np.searchsorted(observed, observed, "right") / len(observed)
        assert np.abs(sample_cdf - pool_cdf).max() <= 2.5 / np.sqrt(len(samples))


def test_perturbed_profiles_match_monte_carlo_simulation(tables, requests, shapes):
    days = tables.run("perturb_profiles")
    rng = np.random.default_rng(0)
    n_compared = 0
    for stratum, samples in days[days.curve_id.isin(requests.first_equal)].groupby(
        STRATIFICATION_COLUMNS
    ):
        shares = np.stack(samples.shares)
        profile = shapes[stratum]
        assert shares.min() >= 0
        assert_allclose(shares.sum(axis=1), 1)
        if (profile["std"] == 0).all():
            assert (shares == profile.share.to_numpy()).all()
        elif len(shares) >= 200:
            simulated = np.maximum(
                rng.normal(profile.share, 0.25 * profile["std"], (100_000, 48)), 0
            )
            simulated /= simulated.sum(axis=1, keepdims=True)
            standard_error = simulated.std(axis=0) / np.sqrt(len(shares))
            assert (
                np.abs(shares.mean(axis=0) - simulated.mean(axis=0))
                <= 5 * standard_error
            ).all()
            assert_allclose(shares.std(axis=0), simulated.std(axis=0), rtol=0.25)
            n_compared += 1
    assert n_compared


def test_curves_scale_shares_by_daily_energy_and_match_for_duplicate_requests(
    tables, requests
):
    curves = tables.run("synthetic_curves")
    daily_kwh = tables.run("synthetic_daily_energy").daily_kwh.to_numpy()
    shares = np.stack(tables.run("perturb_profiles").shares)
    assert_allclose(
        curves.step_kwh.to_numpy().reshape(-1, 48),
        shares * daily_kwh[:, None],
        atol=1e-12,
    )
    assert (
        curves.local_ts
        == pd.to_datetime(curves.date) + curves.slot * pd.Timedelta(minutes=30)
    ).all()
    kwh_by_curve = curves.groupby("curve_id").step_kwh.agg(tuple)
    assert list(kwh_by_curve) == list(kwh_by_curve[requests.first_equal])


def test_mean_profile_averages_each_curve(tables, requests):
    result = tables.run("synthetic_mean_profile")
    assert_allclose(
        result.step_kwh,
        tables.run("synthetic_curves").groupby(["curve_id", "slot"]).step_kwh.mean(),
    )
    assert list(result.n_days) == list(requests.n_days[result.curve_id])


def test_fleet_load_sums_synthetic_and_expected_energy(tables, candidates, shapes):
    mean_daily_kwh = {
        stratum: candidates(*stratum).mean() if len(candidates(*stratum)) else 10.0
        for stratum in shapes
    }
    expected = pd.concat(
        profile.assign(expected_kwh=profile.share * mean_daily_kwh[stratum])
        for stratum, profile in shapes.items()
    )
    slots = (
        tables.run("synthetic_curves")
        .merge(expected, on=[*STRATIFICATION_COLUMNS, "slot"])
        .groupby(["date", "slot"])
    )
    result = tables.run("synthetic_fleet_load")
    assert list(result.n_curves) == list(slots.size())
    assert_allclose(
        result[["total_kwh", "expected_kwh"]],
        slots[["step_kwh", "expected_kwh"]].sum(),
        atol=1e-9,
    )


def test_streaming_receipts_match_batch_curves(tables):
    receipts = tables.run("stream_curve_requests")
    assert list(receipts.curve_id) == list(
        tables.sql("SELECT curve_id FROM curve_requests").curve_id
    )
    completed = receipts[receipts.status == "done"]
    rejected = receipts[receipts.status == "rejected"]
    curves = tables.run("synthetic_curves").groupby("curve_id")
    assert list(completed.n_rows) == list(curves.size())
    assert list(completed.first_date) == list(curves.date.min()) and list(
        completed.last_date
    ) == list(curves.date.max())
    assert_allclose(completed.total_kwh, curves.step_kwh.sum())
    assert len(completed) + len(rejected) == len(receipts)
    assert (rejected.n_rows == 0).all() and rejected[
        ["first_date", "last_date", "total_kwh"]
    ].isna().all(axis=None)


def test_generator_metrics_compare_small_sample_with_pool(tables, candidates, shapes):
    result = tables.run("generator_metrics")
    assert (
        len(result)
        == tables.sql(ENERGY_POOL_SQL).groupby(STRATIFICATION_COLUMNS).ngroups
    )
    for row in result.itertuples():
        real_kwh = candidates(row.customer_type, row.is_weekend)
        assert row.n_samples == min(30, len(real_kwh))
        assert (row.daily_mean_real, row.daily_std_real) == pytest.approx(
            (real_kwh.mean(), real_kwh.std())
        )
        assert (
            abs(row.daily_mean_synth - real_kwh.mean())
            <= 5 * real_kwh.std() / np.sqrt(row.n_samples) + 1e-9
        )
        assert row.daily_std_synth <= np.ptp(real_kwh) / 2 + 1e-9
        rms_std = np.sqrt(
            (shapes[row.customer_type, row.is_weekend]["std"] ** 2).mean()
        )
        assert (row.profile_rmse > 0) == (rms_std > 0)
        assert row.profile_rmse <= rms_std / np.sqrt(row.n_samples)


def test_realism_check_detects_overly_smooth_synthetic_days(spark, tables):
    report = (
        tables.run("synthetic_realism_check").set_index("trait").sort_values("position")
    )
    assert (
        report.importance.is_monotonic_decreasing
        and report.importance.sum() == pytest.approx(1)
    )
    assert report.test_auc.min() > 0.9 and report.test_accuracy.min() > 0.8
    assert report.position["roughness"] < report.position["daily_kwh"]

    days = to_sorted_pandas(
        build_real_and_synthetic_days(inputs.create_study(spark, tables.folder))
    )
    assert (days.groupby("id").fold.nunique() == 1).all() and days.id.nunique() <= len(
        tables.meters
    ) / 2
    real_roughness, synthetic_roughness = (
        np.abs(np.diff(np.stack(group.shares))).sum(axis=1)
        for _, group in days.groupby("is_synthetic")
    )
    effect_size = (synthetic_roughness.mean() - real_roughness.mean()) / np.sqrt(
        (real_roughness.var() + synthetic_roughness.var()) / 2
    )
    reported = report.loc[
        "roughness", ["real_mean", "synthetic_mean", "standardized_difference"]
    ]
    assert (
        list(reported)
        == pytest.approx(
            [real_roughness.mean(), synthetic_roughness.mean(), effect_size]
        )
        and effect_size < 0
    )
