"""Evaluation metrics and model ranking for classifiers and forecasters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.domain import PRIMARY, SECONDARY
from hearthwatt.functions.sql import (
    array_of,
    literal,
    aliased_columns,
    struct_of,
    with_columns,
)
from hearthwatt.functions.values import ratio_or_zero
from hearthwatt.session import materialize, collect_aggregates, create_small_dataframe

# (actual, predicted) labels for each confusion matrix cell. A secondary residence is the positive class.
CONFUSION_CELLS = {
    "tn": (PRIMARY, PRIMARY),
    "fp": (PRIMARY, SECONDARY),
    "fn": (SECONDARY, PRIMARY),
    "tp": (SECONDARY, SECONDARY),
}
SCORES = ("accuracy", "balanced_accuracy", "precision", "recall", "f1")


def confusion_aggregates(label: str, prediction: str) -> dict[str, str]:
    """Return aggregate expressions for `tn`, `fp`, `fn` and `tp`. Rows with an unknown class code are ignored."""
    return {
        name: f"count(*) FILTER (WHERE {label} = {actual} AND {prediction} = {predicted})"
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    }


def classification_score_exprs(tn: str, fp: str, fn: str, tp: str) -> dict[str, str]:
    """Return SQL expressions that compute `SCORES` from confusion matrix counts. A zero denominator yields 0."""
    recall = ratio_or_zero(tp, f"{tp} + {fn}")
    specificity = ratio_or_zero(tn, f"{tn} + {fp}")
    classes_present = f"signum({tn} + {fp}) + signum({fn} + {tp})"
    return {
        "accuracy": ratio_or_zero(f"{tn} + {tp}", f"{tn} + {fp} + {fn} + {tp}"),
        "balanced_accuracy": ratio_or_zero(
            f"{specificity} + {recall}", classes_present
        ),
        "precision": ratio_or_zero(tp, f"{tp} + {fp}"),
        "recall": recall,
        "f1": ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def aggregate_per_model(
    df: DataFrame, aggregates: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Compute each model's named aggregates in a single pass. Return one row per `model`, even if `df` is empty."""
    model_structs = array_of(
        struct_of(model=literal(model), **fields)
        for model, fields in aggregates.items()
    )
    return df.selectExpr(f"{model_structs} AS models").selectExpr(
        "inline_outer(models)"
    )


def compute_classification_metrics(
    df: DataFrame, label: str, predictions: Mapping[str, str]
) -> DataFrame:
    """Compute the confusion matrix counts and `SCORES` for each model in `predictions`."""
    counts = aggregate_per_model(
        df,
        {
            model: confusion_aggregates(label, expr)
            for model, expr in predictions.items()
        },
    )
    return with_columns(counts, **classification_score_exprs(*CONFUSION_CELLS))


def confusion_matrix(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Return the confusion matrix as four rows of `truth`, `prediction` and `n`, including zero counts."""
    cells = array_of(
        struct_of(truth=literal(actual), prediction=literal(predicted), n=name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return df.agg(
        *aliased_columns(**confusion_aggregates(label, prediction))
    ).selectExpr(f"inline({cells})")


def error_aggregates(error: str) -> dict[str, str]:
    """Return aggregate expressions for `mae` and `rmse`, weighting all rows equally."""
    return {"mae": f"avg(abs({error}))", "rmse": f"sqrt(avg(({error}) * ({error})))"}


def compute_forecast_metrics(
    df: DataFrame, predictions: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows`, MAE and RMSE against `daily_kwh` for each model in `predictions` and each `by` group."""
    errors = array_of(
        struct_of(model=literal(model), error=f"{prediction} - daily_kwh")
        for model, prediction in predictions.items()
    )
    per_model = df.selectExpr(*by, f"inline({errors})").groupBy("model", *by)
    return per_model.agg(
        *aliased_columns(n_rows="count(*)", **error_aggregates("error"))
    )


def compute_errors_by_meter(df: DataFrame, prediction: str) -> DataFrame:
    """Compute each meter's bias, MAE, RMSE, WAPE and share of the total squared error."""
    aggregates = aliased_columns(
        n_rows="count(*)",
        bias="avg(error)",
        **error_aggregates("error"),
        wape="try_divide(sum(abs(error)), sum(abs(daily_kwh)))",
        squared="sum(error * error)",
    )
    meter_errors = materialize(
        with_columns(df, error=f"{prediction} - daily_kwh")
        .groupBy("id")
        .agg(*aggregates)
    )
    (total_squared_error,) = collect_aggregates(meter_errors, "sum(squared)")
    return with_columns(
        meter_errors, error_share=f"try_divide(squared, {literal(total_squared_error)})"
    ).drop("squared")


def rank_models(
    metrics: DataFrame,
    loss: str,
    precedence: Sequence[str],
    by: Sequence[str] = (),
    tolerance: float = 0.0,
) -> DataFrame:
    """Rank models (one row each) by ascending `loss` within each `by` group, adding a 1-based `position` and `is_best`.

    Losses within `tolerance` are treated as equal, and ties are broken by the model order in `precedence`.
    """
    entry = struct_of(
        loss=loss,
        turn=f"array_position({literal(precedence)}, model)",
        scores="struct(*)",
    )
    comparator = f"int(IF(abs(a.loss - b.loss) > {literal(tolerance)}, signum(a.loss - b.loss), a.turn - b.turn))"
    return (
        metrics.selectExpr(*by, f"{entry} AS entry")
        .groupBy(*by)
        .agg(
            *aliased_columns(
                ranked=f"array_sort(collect_list(entry), (a, b) -> {comparator})"
            )
        )
        .selectExpr("posexplode(ranked) AS (index, entry)")
        .selectExpr("entry.scores.*", "index + 1 AS position", "index = 0 AS is_best")
    )


def get_best_model_name(ranked: DataFrame, default: str | None = None) -> str | None:
    """Return the name of the best model in the `rank_models` output, or `default` if it is empty."""
    return next((row.model for row in ranked.filter("is_best").collect()), default)


def union_reports(
    spark: SparkSession, reports: Sequence[DataFrame], schema: str
) -> DataFrame:
    """Union `reports` by column name. Return an empty DataFrame with `schema` if there are none."""
    return reduce(
        lambda acc, report: acc.unionByName(report),
        reports,
        create_small_dataframe(spark, [], schema),
    )
