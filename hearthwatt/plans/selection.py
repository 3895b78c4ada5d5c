"""Select classifiers and forecasters with nested cross-validation.

The training job fits its segments on all data and selects its best models on the test set, so its
scores are optimistic. Here, models are selected on validation data within each fold, segments are
refitted on each fold's training data, and a fold's test data is used only to score the selected
candidate, never to select it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from functools import partial
from itertools import combinations, pairwise
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame

from hearthwatt.domain import PRIMARY
from hearthwatt.functions.sql import array_of, literal, aliased_columns, with_columns
from hearthwatt.functions.values import is_known_label
from hearthwatt.models import classifiers, forecasters
from hearthwatt.models.forest import LargeForest
from hearthwatt.models.predictors import Predictor
from hearthwatt.models.segmentation import SegmentModel
from hearthwatt.operators import history, metrics
from hearthwatt.operators.features import customer_features
from hearthwatt.operators.sampling import assign_stratified_folds
from hearthwatt.plans.study import Study
from hearthwatt.session import (
    materialize,
    collect_aggregates,
    run_concurrently,
    create_small_dataframe,
    get_task_count,
)


@dataclass(frozen=True)
class Candidate:
    """A model name and the hyperparameters to evaluate it with."""

    model: str
    settings: dict = field(default_factory=dict)

    def describe_settings(self) -> str:
        return ", ".join(f"{name}={value}" for name, value in self.settings.items())

    @property
    def depth(self) -> int:
        """The configured `max_depth`, or 0 if unset."""
        return self.settings.get("max_depth", 0)

    def is_shallower_form_of(self, other: Candidate) -> bool:
        with_other_depth = Candidate(
            self.model, {**self.settings, "max_depth": other.depth}
        )
        return 0 < self.depth < other.depth and with_other_depth == other


CLASSIFIER_CANDIDATES = (
    Candidate(classifiers.LOGISTIC, {"inverse_penalty": 1.0}),
    Candidate(classifiers.LOGISTIC, {"inverse_penalty": 0.01}),
    Candidate(classifiers.FOREST, {"max_depth": 10}),
    Candidate(classifiers.FOREST, {"max_depth": 3}),
    Candidate(classifiers.NETWORK, {"hidden_layers": (32, 16)}),
)
FORECASTER_CANDIDATES = (
    Candidate(forecasters.NAIVE),
    Candidate(forecasters.LINEAR),
    Candidate(forecasters.FOREST, {"max_depth": 12}),
    Candidate(forecasters.FOREST, {"max_depth": 6}),
)
N_METER_FOLDS = 3
CUTOFF_FRACTIONS = tuple(Fraction(tenths, 10) for tenths in range(6, 10))

_REPORT_SCHEMA = (
    "task string, metric string, fold int, model string, settings string, validation_score double, "
    "is_selected boolean, n_train bigint, n_test bigint, test_score double"
)


class _EvaluationResult(NamedTuple):
    """Row counts and per-candidate scores for one train/test split."""

    n_train: int
    n_test: int
    scores: list[float]


def _build_fold_report_rows(
    fold: int,
    candidates: Sequence[Candidate],
    validation_scores: Sequence[float],
    best_index: int,
    test_result: _EvaluationResult,
    test_score: float,
) -> list[tuple]:
    return [
        (
            fold,
            candidate.model,
            candidate.describe_settings(),
            validation_scores[index],
            index == best_index,
        )
        + (
            test_result.n_train,
            test_result.n_test,
            test_score if index == best_index else None,
        )
        for index, candidate in enumerate(candidates)
    ]


def _fit_candidates(
    fit: Callable[..., Predictor], candidates: Sequence[Candidate]
) -> list[Predictor]:
    """Return a fitted model for each candidate, using `fit(model, **settings)`.

    A `LargeForest` is trained level by level, so it is pruned for candidates that differ only by a lower depth
    instead of being refitted.
    """
    fitted: dict[int, Predictor] = {}
    for index, candidate in sorted(
        enumerate(candidates), key=lambda item: -item[1].depth
    ):
        deeper_models = (
            model
            for other_index, model in fitted.items()
            if candidate.is_shallower_form_of(candidates[other_index])
        )
        deeper_forest = next(
            (model for model in deeper_models if isinstance(model, LargeForest)), None
        )
        fitted[index] = (
            deeper_forest.pruned(candidate.depth)
            if deeper_forest
            else fit(candidate.model, **candidate.settings)
        )
    return [fitted[index] for index in range(len(candidates))]


def _evaluate_classifiers(
    meters: DataFrame,
    held_out: Sequence[int],
    candidates: Sequence[Candidate],
    seed: int,
) -> dict[int, _EvaluationResult]:
    """Fit segments and classifiers on the training folds; score F1 against supplied labels per `held_out` fold."""
    is_held_out = f"array_contains({literal(held_out)}, fold)"
    train = meters.filter(f"NOT {is_held_out}")
    test = meters.filter(is_held_out).filter(is_known_label("reference_label"))
    trainer = classifiers.Trainer(
        SegmentModel.fit(train, seed=seed).assign(train), "cluster_label", seed
    )
    f1_exprs = []
    for index, classifier in enumerate(_fit_candidates(trainer.fit, candidates)):
        test = classifier.predict(test, f"probability_{index}")
        counts = metrics.confusion_aggregates(
            "reference_label", classifiers.predicted_class(f"probability_{index}")
        )
        f1_exprs.append(metrics.classification_score_exprs(**counts)["f1"])
    fold_metrics = (
        test.groupBy("fold")
        .agg(*aliased_columns(n_test="count(*)", f1s=array_of(f1_exprs)))
        .collect()
    )
    return {
        fold: _EvaluationResult(trainer.n_meters, n_test, f1_scores)
        for fold, n_test, f1_scores in fold_metrics
    }


def _select_classifiers(
    study: Study, candidates: Sequence[Candidate], n_folds: int
) -> list[tuple]:
    meters = assign_stratified_folds(study.labelled_features, n_folds, study.seed)
    # Each fold in a held-out pair is the validation set when the other is the test fold, which halves the inner fits.
    inner_tasks = {
        pair: partial(_evaluate_classifiers, meters, pair, candidates, study.seed)
        for pair in combinations(range(n_folds), 2)
    }
    inner_results = run_concurrently(study.spark, inner_tasks)

    def evaluate_outer_fold(fold: int) -> list[tuple]:
        validation_results = [
            result
            for pair in inner_results
            if fold in pair
            for other_fold, result in inner_results[pair].items()
            if other_fold != fold
        ]
        if not validation_results:
            return []
        validation_scores = [
            fmean(scores)
            for scores in zip(
                *[result.scores for result in validation_results], strict=True
            )
        ]
        best_index = validation_scores.index(max(validation_scores))
        test_result = _evaluate_classifiers(
            meters, [fold], [candidates[best_index]], study.seed
        ).get(fold)
        return (
            _build_fold_report_rows(
                fold + 1,
                candidates,
                validation_scores,
                best_index,
                test_result,
                test_result.scores[0],
            )
            if test_result
            else []
        )

    rows_by_fold = run_concurrently(
        study.spark,
        {fold: partial(evaluate_outer_fold, fold) for fold in range(n_folds)},
    )
    return [
        ("classification", "f1", *row) for rows in rows_by_fold.values() for row in rows
    ]


def _split_by_cutoff(
    study: Study, series: DataFrame, cutoff: dt.date, until: dt.date
) -> tuple[DataFrame, DataFrame]:
    """Split into train (through `cutoff`) and test (after it, through `until`), fitting segments on train days."""
    is_train = f"date <= {literal(cutoff)}"
    train_features = materialize(customer_features(study.daily.filter(is_train)))
    segments = (
        SegmentModel.fit(train_features, seed=study.seed)
        .assign(train_features)
        .select("id", "cluster_label")
    )
    # A meter that first reports after the cutoff has no segment yet and defaults to primary residence.
    rows = series.filter(f"date <= {literal(until)}").join(segments, "id", "left")
    rows = materialize(rows.fillna({"cluster_label": PRIMARY}))
    return rows.filter(is_train), rows.filter(f"NOT {is_train}")


def _evaluate_forecasters(
    train: DataFrame, test: DataFrame, candidates: Sequence[Candidate], seed: int
) -> _EvaluationResult:
    fit = partial(forecasters.fit_forecaster, train=train, seed=seed)
    rmse_exprs = []
    for index, forecaster in enumerate(_fit_candidates(fit, candidates)):
        test = forecaster.predict(test, f"prediction_{index}")
        rmse_exprs.append(
            metrics.error_aggregates(f"prediction_{index} - daily_kwh")["rmse"]
        )
    return _EvaluationResult(
        train.count(), *collect_aggregates(test, "count(*)", array_of(rmse_exprs))
    )


def _select_forecasters(
    study: Study, candidates: Sequence[Candidate], fractions: Sequence[Fraction]
) -> list[tuple]:
    series = materialize(
        history.build_series_dataset(
            study.daily.repartition(get_task_count(study.daily), "id")
        )
    )
    dates = history.collect_distinct_dates(series)
    bounds = (
        sorted(
            {
                *(history.cutoff_date(dates, fraction) for fraction in fractions),
                dates[-1],
            }
        )
        if dates
        else []
    )
    split_tasks = {
        period: partial(_split_by_cutoff, study, series, *period)
        for period in pairwise(bounds)
    }
    # One forest saturates all cores, so periods are evaluated sequentially, with only one period's trees in memory.
    splits = run_concurrently(study.spark, split_tasks).values()
    results = [
        _evaluate_forecasters(train, test, candidates, study.seed)
        for train, test in splits
    ]
    rows = []
    # Walk-forward validation: select the best candidate on each period and test it on the next.
    for fold, (validation_result, test_result) in enumerate(pairwise(results), 1):
        best_index = validation_result.scores.index(min(validation_result.scores))
        rows += _build_fold_report_rows(
            fold,
            candidates,
            validation_result.scores,
            best_index,
            test_result,
            test_result.scores[best_index],
        )
    return [("forecasting", "rmse", *row) for row in rows]


def run_nested_cross_validation(
    study: Study,
    classifier_candidates: Sequence[Candidate] = CLASSIFIER_CANDIDATES,
    forecaster_candidates: Sequence[Candidate] = FORECASTER_CANDIDATES,
    n_meter_folds: int = N_METER_FOLDS,
    cutoff_fractions: Sequence[Fraction] = CUTOFF_FRACTIONS,
) -> DataFrame:
    """Return one row per task, fold and candidate. Only a fold's selected candidate has a `test_score`.

    `nested_score`, the mean of a task's test scores, estimates how well the model selection procedure generalizes.
    """
    study.prepare("features")
    tasks = {
        "classification": partial(
            _select_classifiers, study, classifier_candidates, n_meter_folds
        ),
        "forecasting": partial(
            _select_forecasters, study, forecaster_candidates, cutoff_fractions
        ),
    }
    rows = [
        row
        for task_rows in run_concurrently(study.spark, tasks).values()
        for row in task_rows
    ]
    report = create_small_dataframe(study.spark, rows, _REPORT_SCHEMA)
    return with_columns(report, nested_score="avg(test_score) OVER (PARTITION BY task)")
