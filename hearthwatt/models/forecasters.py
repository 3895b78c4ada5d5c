"""Forecasts of a meter's daily energy. Each forecaster is one model for all meters."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import DataFrame

from hearthwatt.domain import (
    DEFAULT_SEED,
    FORECAST_FEATURES,
    HISTORY_DAYS,
    SERIES_FEATURES,
)
from hearthwatt.functions.sql import array_of, literal, aliased_columns, with_columns
from hearthwatt.models.forest import ForestSettings, fit_regression_forest
from hearthwatt.models.linear import LinearModel
from hearthwatt.models.moments import compute_moments_by_group, compute_moments
from hearthwatt.models.predictors import Baseline, Predictor
from hearthwatt.operators import history, metrics
from hearthwatt.session import materialize, run_concurrently, create_small_dataframe

# Display names and prediction columns, in the order in which they win ties.
NAIVE = "Seasonal naive"
LINEAR = "Linear regression"
FOREST = "Random forest"
FORECASTERS = {
    NAIVE: "seasonal_naive",
    LINEAR: "linear_regression",
    FOREST: "random_forest",
}

# Features that are forecasts in themselves, in the order in which they win ties.
BASELINES = ("lag_7", "lag_1", "rolling_mean_7")

# The size of the forest.
FOREST_TREES = 200
FOREST_DEPTH = 12

ROLLING_FRACTIONS = tuple(Fraction(tenths, 10) for tenths in range(5, 10))
HORIZON_DAYS = 14


def fit_forecaster(
    name: str,
    train: DataFrame,
    seed: int = DEFAULT_SEED,
    n_trees: int = FOREST_TREES,
    max_depth: int = FOREST_DEPTH,
) -> Predictor:
    """Fit the forecaster with that display name on rows of `forecast_dataset`. The sizes apply to the forest."""
    if name not in FORECASTERS:
        raise ValueError(
            f"Unknown forecaster {name!r}; choose from {', '.join(FORECASTERS)}."
        )
    if name == NAIVE:
        return Baseline("lag_7")
    if name == LINEAR or train.isEmpty():
        return LinearModel.fit(train, FORECAST_FEATURES, "daily_kwh")
    settings = ForestSettings(n_trees, max_depth, seed=seed)
    return fit_regression_forest(
        train, FORECAST_FEATURES, "daily_kwh", ["id", "date"], settings
    )


def fit_forecasters(train: DataFrame, seed: int = DEFAULT_SEED) -> dict[str, Predictor]:
    """Fit all forecasters side by side."""
    fits = {name: partial(fit_forecaster, name, train, seed) for name in FORECASTERS}
    return run_concurrently(train.sparkSession, fits)


def forecast_predictions(
    forecasters: Mapping[str, Predictor], rows: DataFrame
) -> DataFrame:
    """Add each forecaster's one-step-ahead prediction as its own column."""
    for name, forecaster in forecasters.items():
        rows = forecaster.predict(rows, FORECASTERS[name])
    return rows


def leaderboard(predictions: DataFrame) -> DataFrame:
    """Rank the forecasters by their root mean square error over all rows of `forecast_predictions`."""
    errors = metrics.compute_forecast_metrics(
        predictions, FORECASTERS, by=["cutoff_date"]
    )
    table = errors.select("model", "n_rows", "cutoff_date", "mae", "rmse")
    return metrics.rank_models(table, "rmse", list(FORECASTERS))


def metrics_by_type(predictions: DataFrame) -> DataFrame:
    """Each forecaster's errors per learned segment."""
    return metrics.compute_forecast_metrics(
        predictions, FORECASTERS, by=["customer_type_name"]
    )


def fleet_totals(predictions: DataFrame) -> DataFrame:
    """Per date and learned segment, the actual and the predicted energy of all its meters together."""
    totals = aliased_columns(
        n_meters="count(*)",
        **{name: f"sum({name})" for name in ("daily_kwh", *FORECASTERS.values())},
    )
    return predictions.groupBy("date", "customer_type_name").agg(*totals)


def baseline_metrics(test: DataFrame) -> DataFrame:
    """Rank three forecasts that need no training, per `type_name` and for 'all' rows."""
    scoped = with_columns(test, type_name="explode(array(type_name, 'all'))")
    errors = metrics.compute_forecast_metrics(
        scoped, {name: name for name in BASELINES}, by=["type_name"]
    )
    return metrics.rank_models(
        errors, "rmse", BASELINES, by=["type_name"], tolerance=1e-9
    ).drop("is_best")


def rolling_origin_backtest(
    series: DataFrame, fractions: Sequence[Fraction] = ROLLING_FRACTIONS
) -> DataFrame:
    """Errors of the baseline and a refitted linear model between successive cutoffs of `series_dataset`.

    The moments for all folds are gathered together, and one more pass scores them all.
    """
    series = materialize(series)
    dates = history.collect_distinct_dates(series)
    if not dates:
        schema = "fold int, model string, cutoff_date date, n_train bigint, n_test bigint, mae double, rmse double"
        return create_small_dataframe(series.sparkSession, [], schema)

    cutoffs = [history.cutoff_date(dates, fraction) for fraction in fractions]
    # A row is tested in the fold whose number is the number of cutoffs before it, and trains all later folds.
    fold = " + ".join(f"int(date > {literal(cutoff)})" for cutoff in cutoffs)
    periods = sorted(
        compute_moments_by_group(series, [*SERIES_FEATURES, "daily_kwh"], fold).items()
    )
    trained_on = [
        reduce(
            operator.add, [moments for period, moments in periods if period <= index]
        )
        for index in range(len(cutoffs))
    ]
    per_fold = {
        "cutoff_date": literal(cutoffs),
        "n_train": array_of(f"{moments.n}L" for moments in trained_on),
        "linear": array_of(
            LinearModel.from_moments(moments, SERIES_FEATURES).value()
            for moments in trained_on
        ),
    }
    test = with_columns(series, fold=fold).filter("fold > 0")
    test = with_columns(
        test,
        **{name: f"element_at({values}, fold)" for name, values in per_fold.items()},
    )
    errors = metrics.compute_forecast_metrics(
        test, {NAIVE: "lag_7", LINEAR: "linear"}, by=["fold", "cutoff_date", "n_train"]
    )
    return errors.selectExpr(
        "fold", "model", "cutoff_date", "n_train", "n_rows AS n_test", "mae", "rmse"
    )


def recursive_forecast(daily: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast `horizon` days after each meter's latest one, feeding every prediction into the next.

    One linear model is fitted on all days that have 14 earlier ones; without such days there are no rows.
    The recursion is a fold over a short array within the meter's row, so it needs no job per day.
    """
    daily = materialize(daily)
    moments = compute_moments(
        materialize(history.build_series_dataset(daily)),
        [*SERIES_FEATURES, "daily_kwh"],
    )
    if moments is None:
        return create_small_dataframe(
            daily.sparkSession,
            [],
            "id bigint, horizon int, date date, prediction double",
        )
    model = LinearModel.from_moments(moments, SERIES_FEATURES)
    inputs = history.series_feature_exprs(
        [f"past[{index}]" for index in range(HISTORY_DAYS)],
        "date_add(last_date, ahead)",
    )
    step = f"(past, ahead) -> concat(array({model.value(inputs)}), past)"
    extended = f"aggregate(sequence(1, {horizon}), observed, {step})"
    return (
        history.get_recent_days(daily)
        .filter(f"size(recent) = {HISTORY_DAYS}")
        .selectExpr(
            "id",
            "recent[0].date AS last_date",
            "transform(recent, day -> day.daily_kwh) AS observed",
        )
        .selectExpr(
            "id",
            "last_date",
            f"posexplode(reverse(slice({extended}, 1, {horizon}))) AS (index, prediction)",
        )
        .selectExpr(
            "id",
            "index + 1 AS horizon",
            "date_add(last_date, index + 1) AS date",
            "prediction",
        )
    )
