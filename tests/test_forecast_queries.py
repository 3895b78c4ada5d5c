"""Tests for the forecasting queries, using brute-force reference implementations and held-out dates."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from hearthwatt.domain import FORECAST_FEATURES, SERIES_FEATURES
from hearthwatt.models.forecasters import (
    FORECASTERS,
    fit_forecaster,
    recursive_forecast,
)
from hearthwatt.models.intervals import forecast_intervals
from hearthwatt.queries.consumption import DAILY_CONSUMPTION_SQL, VALID_READINGS_SQL
from hearthwatt.queries.forecasting import SPLIT_SERIES_SQL
from hearthwatt.queries.inputs import create_unlabelled_study
from hearthwatt.queries.streams import STREAM_NEXT_DAY_INPUTS_SQL
from tests.brute_force import fit_least_squares, rmse
from tests.support import (
    DAILY_SCHEMA,
    CachedQueryRunner,
    to_sorted_pandas,
    assert_same_rows,
    make_daily_rows,
    find_queries_without_sql,
)

RUN_AHEAD = find_queries_without_sql("forecasting")


def add_calendar_features(df: pd.DataFrame) -> pd.DataFrame:
    dates = pd.to_datetime(df.date).dt
    dow_angle = 2 * np.pi * dates.weekday / 7
    month_angle = 2 * np.pi * dates.month / 12
    cyclical_features = {
        "dow_sin": np.sin(dow_angle),
        "dow_cos": np.cos(dow_angle),
        "month_sin": np.sin(month_angle),
        "month_cos": np.cos(month_angle),
    }
    return df.assign(
        is_weekend=(dates.weekday >= 5).astype("int32"), **cyclical_features
    )


@pytest.fixture(scope="module")
def dataset(tables):
    df = add_calendar_features(tables.sql(SPLIT_SERIES_SQL))
    return df.assign(cluster_label=tables.learned_labels[df.id].to_numpy())


def test_dataset_has_all_13_features_for_days_with_enough_history(tables, dataset):
    result = tables.run("forecast_dataset")
    columns = ["id", "date", "daily_kwh", *FORECAST_FEATURES]
    assert_same_rows(result[columns], dataset[columns])
    assert_allclose(result.reference_label, tables.meters.reference_label[result.id])
    assert ((result.customer_type_name == "RS") == result.cluster_label).all()


def test_linear_forecast_matches_least_squares_fit_on_training_set(tables, dataset):
    train = dataset[~dataset.is_test]
    result = tables.run("forecast_linear")
    assert result.is_test.equals(dataset.is_test)
    predict = fit_least_squares(train[list(FORECAST_FEATURES)], train.daily_kwh)
    assert_allclose(result.prediction, predict(dataset), atol=1e-6)


def test_forest_outperforms_baselines_on_training_and_test_sets(tables, dataset):
    result = tables.run("forecast_forest")
    y_train = dataset.daily_kwh[~dataset.is_test]
    assert result.prediction.between(y_train.min(), y_train.max()).all()
    for _, split in dataset.assign(prediction=result.prediction).groupby("is_test"):
        forest_rmse = rmse(split.prediction - split.daily_kwh)
        assert forest_rmse < rmse(split.lag_7 - split.daily_kwh) and forest_rmse < rmse(
            y_train.mean() - split.daily_kwh
        )


def test_backtest_matches_individual_forecasters_on_test_set(tables, dataset):
    backtest = tables.run("forecast_backtest")
    test = dataset[dataset.is_test]
    common_columns = ["id", "date", "daily_kwh", "cluster_label"]
    assert_same_rows(backtest[common_columns], test[common_columns])
    assert list(backtest.seasonal_naive) == list(test.lag_7)
    assert_allclose(
        backtest.linear_regression,
        tables.run("forecast_linear").prediction[test.index],
        atol=1e-9,
    )
    assert list(backtest.random_forest) == list(
        tables.run("forecast_forest").prediction[test.index]
    )


def test_error_metrics_match_backtest(tables, dataset):
    backtest = tables.run("forecast_backtest")
    leaderboard = tables.run("forecast_leaderboard")
    metrics_by_type = tables.run("forecast_metrics_by_type")
    cases = [(row, backtest) for row in leaderboard.itertuples()]
    cases += [
        (row, backtest[backtest.customer_type_name == row.customer_type_name])
        for row in metrics_by_type.itertuples()
    ]
    assert len(cases) == 3 + 3 * backtest.cluster_label.nunique()
    for row, subset in cases:
        errors = subset[FORECASTERS[row.model]] - subset.daily_kwh
        assert (row.n_rows, row.mae, row.rmse) == pytest.approx(
            (len(subset), errors.abs().mean(), rmse(errors))
        )
    assert list(leaderboard.sort_values("rmse").position) == [1, 2, 3]
    assert set(leaderboard.cutoff_date) == set(dataset.cutoff_date)


def test_requested_meter_forecasts_match_backtest(tables):
    backtest = tables.run("forecast_backtest")
    series = tables.run("requested_meter_forecasts")
    expected = backtest[
        backtest.id.isin(tables.sql("SELECT id FROM extract_requests").id)
    ]
    value_columns = ["daily_kwh", *FORECASTERS.values()]
    assert series.id.is_unique and len(series)
    assert (
        series.explode(["dates", *value_columns]).values.tolist()
        == expected[["id", "date", *value_columns]].values.tolist()
    )


def test_saved_forecaster_predicts_next_day_for_each_meter(spark, tables):
    result = tables.run("forecast_with_saved_model")
    inputs = tables.sql(STREAM_NEXT_DAY_INPUTS_SQL)
    common_columns = ["id", "date", "lag_1", "lag_7", "rolling_mean_14"]
    assert_same_rows(result[common_columns], inputs[common_columns])
    assert list(result.cluster_label) == list(tables.learned_labels[result.id])
    assert set(result.model) == set(
        tables.run("forecast_leaderboard").query("is_best").model
    )

    refitted_model = fit_forecaster(
        result.model[0],
        create_unlabelled_study(spark, tables.folder).forecast_training_rows,
    )
    features_df = spark.createDataFrame(
        add_calendar_features(inputs).assign(cluster_label=result.cluster_label)
    )
    assert_allclose(
        result.prediction,
        to_sorted_pandas(refitted_model.predict(features_df, "prediction")).prediction,
        atol=1e-8,
    )


def test_recursive_forecast_is_empty_without_training_rows(table):
    short_history_df = table(
        DAILY_SCHEMA,
        make_daily_rows(1, "2025-01-01", range(14))
        + make_daily_rows(2, "2025-01-01", [5] * 14),
    )
    result = recursive_forecast(short_history_df)
    assert result.collect() == []
    assert result.dtypes == [
        ("id", "bigint"),
        ("horizon", "int"),
        ("date", "date"),
        ("prediction", "double"),
    ]


def test_recursive_forecast_matches_iterative_reference(tables, dataset):
    predict = fit_least_squares(dataset[list(SERIES_FEATURES)], dataset.daily_kwh)
    daily_by_meter = (
        tables.sql(DAILY_CONSUMPTION_SQL)
        .groupby("id")
        .filter(lambda days: len(days) >= 14)
        .groupby("id")
    )
    history, last_dates = (
        np.stack([days.daily_kwh.to_numpy()[-14:] for _, days in daily_by_meter]),
        daily_by_meter.date.max(),
    )
    result = tables.run("recursive_forecast")
    assert len(result) == 14 * len(last_dates)
    for horizon in range(1, 15):
        lags = {f"lag_{n}": history[:, -n] for n in (1, 2, 7, 14)}
        inputs = pd.DataFrame({"date": last_dates + dt.timedelta(horizon), **lags})
        inputs["rolling_mean_7"], inputs["rolling_mean_14"] = history[:, -7:].mean(
            axis=1
        ), history[:, -14:].mean(axis=1)
        inputs["rolling_std_7"] = history[:, -7:].std(axis=1, ddof=1)
        history = np.column_stack([history, predict(add_calendar_features(inputs))])
        forecast = result[result.horizon == horizon]
        assert list(forecast.date) == list(inputs.date)
        assert_allclose(forecast.prediction, history[:, -1], atol=1e-5)


def test_rolling_backtest_refits_at_each_cutoff(tables, dataset):
    dates = sorted(set(dataset.date))
    result = tables.run("rolling_origin_backtest").set_index(["fold", "model"])
    cutoffs = [dates[len(dates) * decile // 10] for decile in range(5, 10)] + [
        dates[-1]
    ]
    assert len(result) == 10
    for fold in range(1, 6):
        train = dataset[dataset.date <= cutoffs[fold - 1]]
        test = dataset[
            (dataset.date > cutoffs[fold - 1]) & (dataset.date <= cutoffs[fold])
        ]
        linear_prediction = fit_least_squares(
            train[list(SERIES_FEATURES)], train.daily_kwh
        )(test)
        for model, prediction in (
            ("Seasonal naive", test.lag_7),
            ("Linear regression", linear_prediction),
        ):
            row = result.loc[fold, model]
            errors = prediction - test.daily_kwh
            assert (row.cutoff_date, row.n_train, row.n_test) == (
                cutoffs[fold - 1],
                len(train),
                len(test),
            )
            assert (row.mae, row.rmse) == pytest.approx(
                (errors.abs().mean(), rmse(errors))
            )


def test_nested_selection_validates_before_and_tests_after_each_cutoff(tables, dataset):
    dates = sorted(set(dataset.date))
    bounds = [dates[len(dates) * decile // 10] for decile in range(6, 10)] + [dates[-1]]
    baseline = tables.run("nested_model_selection").query("model == 'Seasonal naive'")
    assert list(baseline.fold) == [1, 2, 3]
    for row in baseline.itertuples():
        start, cutoff, end = bounds[row.fold - 1 : row.fold + 2]
        validation = dataset[(dataset.date > start) & (dataset.date <= cutoff)]
        assert row.validation_score == pytest.approx(
            rmse(validation.lag_7 - validation.daily_kwh)
        )
        assert (row.n_train, row.n_train + row.n_test) == (
            (dataset.date <= cutoff).sum(),
            (dataset.date <= end).sum(),
        )


def test_fleet_backtest_sums_meter_level_results(tables):
    value_columns = ["daily_kwh", *FORECASTERS.values()]
    expected = tables.run("forecast_backtest").groupby(["date", "customer_type_name"])
    result = tables.run("fleet_forecast_backtest")
    assert list(result.n_meters) == list(expected.size())
    assert_allclose(result[value_columns], expected[value_columns].sum(), atol=1e-9)


def test_intervals_are_symmetric_around_forecast_fitted_on_earlier_dates(
    tables, dataset
):
    dates = sorted(set(dataset.date))
    is_train = dataset.date <= dates[len(dates) * 3 // 5]
    prediction = fit_least_squares(
        dataset.loc[is_train, list(SERIES_FEATURES)], dataset.daily_kwh[is_train]
    )(dataset)
    result = tables.run("forecast_intervals")
    assert_allclose(result.prediction, prediction[dataset.is_test], atol=1e-6)
    assert_allclose(
        result.upper_kwh - result.prediction, result.prediction - result.lower_kwh
    )
    assert (
        result.is_covered
        == result.daily_kwh.between(result.lower_kwh, result.upper_kwh)
    ).all()


def test_intervals_have_90_percent_coverage_in_heating_season(spark, data_root):
    assert (
        0.88
        <= CachedQueryRunner(spark, data_root / "sf0.1")
        .run("forecast_intervals")
        .is_covered.mean()
        <= 0.92
    )


def test_intervals_do_not_leak_current_or_future_actuals(spark, tables, dataset):
    test_dates = sorted(set(dataset.date[dataset.is_test]))
    shift_date = test_dates[len(test_dates) // 2]
    shifted = dataset.assign(
        daily_kwh=dataset.daily_kwh + 50 * (dataset.date >= shift_date)
    )
    before = tables.run("forecast_intervals")
    after = to_sorted_pandas(forecast_intervals(spark.createDataFrame(shifted)))
    is_post_shift = before.date > shift_date
    assert_allclose(after.upper_kwh[~is_post_shift], before.upper_kwh[~is_post_shift])
    assert (
        after.upper_kwh[is_post_shift].mean()
        > before.upper_kwh[is_post_shift].mean() + 10
    )


def test_half_hourly_forecast_disaggregates_daily_forecast_with_training_profiles(
    tables, dataset
):
    def add_type_name(df: pd.DataFrame) -> pd.DataFrame:
        return df.assign(
            type_name=df.id.map(tables.labels.reference_label_name).fillna("other")
        )

    readings = tables.sql(
        f"SELECT id, date, slot, coalesce(watts, 0) / 2000 AS kwh FROM ({VALID_READINGS_SQL})"
    )
    curves = readings.pivot_table("kwh", ["id", "date"], "slot", "sum", fill_value=0)
    readings["total"] = readings.groupby(["id", "date"]).kwh.transform("sum").round(9)
    train_readings = add_calendar_features(
        add_type_name(
            readings[(readings.total > 0) & (readings.date <= dataset.cutoff_date[0])]
        )
    )
    profiles = train_readings.assign(
        share=train_readings.kwh / train_readings.total
    ).pivot_table("share", ["type_name", "is_weekend"], "slot")

    train = dataset[~dataset.is_test]
    test = add_type_name(dataset[dataset.is_test])
    daily_forecast = fit_least_squares(train[list(SERIES_FEATURES)], train.daily_kwh)(
        test
    )
    shares = profiles.div(profiles.sum(axis=1), axis=0).loc[
        list(zip(test.type_name, test.is_weekend))
    ]
    meter_day_keys = list(zip(test.id, test.date))
    expected = {
        "n_meters": np.ones(shares.shape),
        "predicted_kwh": shares.to_numpy() * daily_forecast[:, None],
        "actual_kwh": curves.loc[meter_day_keys].to_numpy(),
        "baseline_kwh": curves.groupby("id").shift(7).loc[meter_day_keys].to_numpy(),
    }
    result = tables.run("half_hourly_forecast").set_index(["type_name", "date", "slot"])
    assert list(result.columns) == list(expected)
    for column, values in expected.items():
        totals = (
            pd.DataFrame(values, test.index)
            .groupby([test.type_name, test.date])
            .sum()
            .stack()
        )
        assert list(result.index) == list(totals.index)
        assert_allclose(result[column], totals, atol=1e-6)
