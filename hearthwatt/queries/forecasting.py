"""Queries for daily consumption forecasts and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.domain import FORECAST_FEATURES
from hearthwatt.models import forecasters, intervals
from hearthwatt.operators import history, metrics
from hearthwatt.operators.labels import with_labels, with_type_name
from hearthwatt.plans import load_forecast, reports, scoring, training
from hearthwatt.queries import inputs
from hearthwatt.queries.consumption import DAILY_CONSUMPTION_SQL
from hearthwatt.queries.labels import LOAD_LABELS_SQL
from hearthwatt.session import materialize, make_unique_path
from hearthwatt.sources.tables import read_input, overwrite_table


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lag and rolling features to each meter-day, using only earlier days to avoid leakage."""
    return history.add_rolling_features(
        history.add_lag_features(inputs.daily(spark, data_dir))
    )


LAG_ROLLING_FEATURES_SQL = f"""
SELECT *, lag(daily_kwh, 1) OVER days AS lag_1, lag(daily_kwh, 2) OVER days AS lag_2,
    lag(daily_kwh, 7) OVER days AS lag_7, lag(daily_kwh, 14) OVER days AS lag_14,
    CASE WHEN count(*) OVER week = 7 THEN avg(daily_kwh) OVER week END AS rolling_mean_7,
    CASE WHEN count(*) OVER week = 7 THEN stddev_samp(daily_kwh) OVER week END AS rolling_std_7,
    CASE WHEN count(*) OVER fortnight = 14 THEN avg(daily_kwh) OVER fortnight END AS rolling_mean_14
FROM ({DAILY_CONSUMPTION_SQL})
WINDOW days AS (PARTITION BY id ORDER BY date),
    week AS (PARTITION BY id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    fortnight AS (PARTITION BY id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
"""
SPLIT_SERIES_SQL = f"""
WITH series AS (SELECT * FROM ({LAG_ROLLING_FEATURES_SQL}) WHERE lag_14 IS NOT NULL)
SELECT *, date > cutoff_date AS is_test
FROM (
    SELECT *, (SELECT list_sort(list(DISTINCT date))[count(DISTINCT date) * 4 // 5 + 1] FROM series) AS cutoff_date
    FROM series
)
"""


def _split_series(spark: SparkSession, data_dir: str, *features: str) -> DataFrame:
    series_df = history.build_series_dataset(inputs.daily(spark, data_dir))
    return history.temporal_split(
        materialize(series_df.select("id", "date", "daily_kwh", *features))
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split meter-days with sufficient history into training and test sets at a global cutoff date."""
    return _split_series(spark, data_dir)


TEMPORAL_SPLIT_SQL = (
    f"SELECT id, date, daily_kwh, cutoff_date, is_test FROM ({SPLIT_SERIES_SQL})"
)


def baseline_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest and rank three naive baseline forecasts, overall and by reference label."""
    test_df = _split_series(spark, data_dir, *forecasters.BASELINES).filter("is_test")
    return forecasters.baseline_metrics(
        with_type_name(test_df, inputs.labels(spark, data_dir))
    )


BASELINE_FORECAST_METRICS_SQL = f"""
WITH scoped AS (
    SELECT *, unnest([coalesce(reference_label_name, 'other'), 'all']) AS type_name
    FROM ({SPLIT_SERIES_SQL}) LEFT JOIN ({LOAD_LABELS_SQL}) USING (id)
    WHERE is_test
),
errors AS (
    SELECT type_name, unnest([1, 2, 3]) AS turn, unnest(['lag_7', 'lag_1', 'rolling_mean_7']) AS model,
        unnest([lag_7, lag_1, rolling_mean_7]) - daily_kwh AS miss
    FROM scoped
)
SELECT model, type_name, count(*) AS n_rows, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    row_number() OVER (PARTITION BY type_name ORDER BY round(rmse, 9), turn)::INT AS position
FROM errors
GROUP BY model, turn, type_name
"""


def forecast_error_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal baseline's error metrics per meter and each meter's share of the total squared error."""
    return metrics.compute_errors_by_meter(
        _split_series(spark, data_dir, "lag_7").filter("is_test"), "lag_7"
    )


FORECAST_ERROR_BY_METER_SQL = f"""
SELECT id, count(*) AS n_rows, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    sum(abs(miss)) / nullif(sum(abs(daily_kwh)), 0) AS wape,
    sum(miss * miss) / nullif(sum(sum(miss * miss)) OVER (), 0) AS error_share
FROM (SELECT *, lag_7 - daily_kwh AS miss FROM ({SPLIT_SERIES_SQL}) WHERE is_test)
GROUP BY id
"""


def forecast_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecast dataset: consumption per meter-day with 13 lag, rolling, calendar and segment features."""
    study = inputs.create_study(spark, data_dir)
    dataset_df = with_labels(
        history.forecast_dataset(study.daily, study.segments), study.labels
    )
    return dataset_df.select(
        "id",
        "date",
        "daily_kwh",
        *FORECAST_FEATURES,
        "customer_type_name",
        "reference_label",
    )


def _forecast_all_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    study = inputs.create_unlabelled_study(spark, data_dir)
    forecaster = forecasters.fit_forecaster(name, study.forecast_training_rows)
    predictions_df = forecaster.predict(study.forecast_rows, "prediction")
    return predictions_df.select(
        "id", "date", "daily_kwh", "is_test", "cluster_label", "prediction"
    )


def forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-step-ahead forecasts for training and test rows from a global least-squares model."""
    return _forecast_all_rows(spark, data_dir, forecasters.LINEAR)


def forecast_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-step-ahead forecasts for training and test rows from a global random forest of 200 trees."""
    return _forecast_all_rows(spark, data_dir, forecasters.FOREST)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three forecasters' one-step-ahead predictions for every meter-day after the cutoff.

    Predictions and error metrics are written as tables, and the best forecaster is saved.
    """
    results = inputs.create_results(spark)
    training.publish_forecasters(inputs.create_study(spark, data_dir), results)
    return results.read("forecast_backtest")


def forecast_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three forecasters by their error on the full test set."""
    return forecasters.leaderboard(
        inputs.create_unlabelled_study(spark, data_dir).backtest
    )


def forecast_metrics_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's error metrics per learned segment (primary and secondary homes)."""
    return forecasters.metrics_by_type(
        inputs.create_unlabelled_study(spark, data_dir).backtest
    )


def fleet_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the backtest by date and segment, so per-meter errors cancel out and expose systematic bias."""
    return forecasters.fleet_totals(
        inputs.create_unlabelled_study(spark, data_dir).backtest
    )


def requested_meter_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the backtest and return each requested meter's actual and predicted series for plotting."""
    predictions_df = overwrite_table(
        inputs.create_unlabelled_study(spark, data_dir).backtest,
        make_unique_path(spark, "predictions"),
    )
    return reports.meter_series(
        predictions_df, read_input(spark, data_dir, "extract_requests")
    )


def forecast_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the best forecaster, then predict each meter's next-day consumption."""
    study = inputs.create_unlabelled_study(spark, data_dir)
    results = inputs.create_results(spark)
    study.segment_model.save(spark, results.segments_folder)
    training.publish_forecasters(study, results)
    forecasts_df = scoring.SavedModels(results).forecast_next_day(
        study.daily, study.features
    )
    return overwrite_table(forecasts_df, make_unique_path(spark, "forecasts"))


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each meter's next 14 days recursively, feeding a linear model's predictions back as inputs."""
    return forecasters.recursive_forecast(inputs.daily(spark, data_dir))


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest at five successive cutoffs to check whether the linear model performs best in every season."""
    return forecasters.rolling_origin_backtest(
        history.build_series_dataset(inputs.daily(spark, data_dir))
    )


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test day's linear forecast with a 90% prediction interval and a coverage flag."""
    return intervals.forecast_intervals(
        history.build_series_dataset(inputs.daily(spark, data_dir))
    )


def half_hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return half-hourly load per customer type on the test dates: day-ahead forecast, actual and previous week."""
    study = inputs.create_shape_study(spark, data_dir)
    return load_forecast.run_half_hourly_backtest(study.slot_days, study.labels)
