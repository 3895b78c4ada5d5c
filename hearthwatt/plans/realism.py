"""Measure how well a classifier distinguishes synthetic days from real ones, and which features it uses."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame

from hearthwatt.domain import SLOTS_PER_DAY
from hearthwatt.functions import calendar, draws
from hearthwatt.functions.sql import aliased_columns, struct_of, with_columns
from hearthwatt.functions.sums import array_sum
from hearthwatt.functions.values import is_known_label, ratio_or_zero
from hearthwatt.models.classifiers import predicted_class
from hearthwatt.models.forest import ForestSettings, fit_classification_forest
from hearthwatt.operators import profiles
from hearthwatt.operators.labels import get_customer_types
from hearthwatt.operators.sampling import assign_stratified_folds
from hearthwatt.operators.synthesis import CurveGenerator
from hearthwatt.plans.study import Study
from hearthwatt.session import materialize, collect_aggregates, create_small_dataframe

# Meters are split into four folds: two to fit the generator, one to train the detector, and one to test it.
_N_FOLDS = 4
_DETECTOR_FOLD = 2
_TEST_FOLD = 3

_REPORT_SCHEMA = (
    "trait string, position int, importance double, real_mean double, synthetic_mean double, "
    "standardized_difference double, n_train_days bigint, n_test_days bigint, test_accuracy double, test_auc double"
)


def day_feature_exprs() -> dict[str, str]:
    """Return SQL expressions for interpretable load curve features, based on a day's `daily_kwh` and 48 `shares`."""
    previous_shares = f"slice(shares, 1, {SLOTS_PER_DAY - 1})"
    next_shares = f"slice(shares, 2, {SLOTS_PER_DAY - 1})"
    mean_share = f"1 / {SLOTS_PER_DAY}"
    sum_of_squares = array_sum(f"transform(shares, x -> pow(x - {mean_share}, 2))")
    lag_product_sum = array_sum(
        f"zip_with({previous_shares}, {next_shares}, (x, y) -> (x - {mean_share}) * (y - {mean_share}))"
    )

    def sum_shares_between(from_hour: int, to_hour: int) -> str:
        return array_sum(
            f"slice(shares, {2 * from_hour + 1}, {2 * (to_hour - from_hour)})"
        )

    return {
        "daily_kwh": "daily_kwh",
        "peak_share": "array_max(shares)",
        "base_share": "array_min(shares)",
        "peak_slot": "array_position(shares, array_max(shares)) - 1",
        "night_share": sum_shares_between(0, 6),
        "daytime_share": sum_shares_between(9, 17),
        "evening_share": sum_shares_between(18, 22),
        "idle_slots": "size(filter(shares, x -> x = 0))",
        "share_deviation": f"sqrt({sum_of_squares} / {SLOTS_PER_DAY})",
        "roughness": array_sum(
            f"zip_with({previous_shares}, {next_shares}, (x, y) -> abs(y - x))"
        ),
        "autocorrelation": ratio_or_zero(lag_product_sum, sum_of_squares),
    }


def build_real_and_synthetic_days(study: Study) -> DataFrame:
    """Return each complete day of the held-out meters, plus a synthetic day of the same customer type and day type.

    The generator is fitted on all days of the other meters. Only days with positive consumption are included,
    whether real or synthetic.
    """
    labelled = study.labels.filter(is_known_label("reference_label")).join(
        study.daily, "id", "left_semi"
    )
    meters = assign_stratified_folds(labelled, _N_FOLDS, study.seed)
    generator_meters = meters.filter(f"fold < {_DETECTOR_FOLD}")
    held_out = meters.filter(f"fold >= {_DETECTOR_FOLD}")

    templates = profiles.profile_templates(
        study.slot_days, get_customer_types(generator_meters)
    )
    generator = CurveGenerator(
        templates, profiles.energy_pool(study.daily, generator_meters)
    )
    customer_types = held_out.selectExpr(
        "id", "fold", "reference_label AS customer_type"
    )
    real = materialize(
        profiles.compute_day_shapes(study.localized).join(customer_types, "id")
    )
    draw = draws.random_bits("twin", study.seed, "id", "date")
    requests = with_columns(
        real.drop("daily_kwh", "shares"),
        is_weekend=calendar.is_weekend("date"),
        draw=draw,
    )
    columns = ["id", "date", "fold", "daily_kwh", "shares"]
    synthetic = (
        generator.generate(requests)
        .filter("daily_kwh > 0")
        .selectExpr(*columns, "1 AS is_synthetic")
    )
    return real.selectExpr(*columns, "0 AS is_synthetic").union(synthetic)


def detect_synthetic_days(days: DataFrame, seed: int) -> DataFrame:
    """Train a random forest on the output of `build_real_and_synthetic_days` and rank its features by importance.

    A `test_auc` near 0.5 means that real days of unseen meters are indistinguishable from synthetic ones.
    `standardized_difference` is the synthetic mean minus the real mean, divided by the pooled standard deviation.
    """
    feature_exprs = day_feature_exprs()
    columns = [f"double({expr}) AS {name}" for name, expr in feature_exprs.items()]
    day_features = materialize(
        days.selectExpr("id", "date", "fold", "is_synthetic", *columns)
    )
    fold_sizes = dict(day_features.groupBy("fold").count().collect())
    if len(fold_sizes) < 2:
        return create_small_dataframe(days.sparkSession, [], _REPORT_SCHEMA)

    train, test = (
        day_features.filter(f"fold = {fold}") for fold in (_DETECTOR_FOLD, _TEST_FOLD)
    )
    settings = ForestSettings(n_trees=100, max_depth=8, seed=seed)
    keys = ["id", "date", "is_synthetic"]
    detector = fit_classification_forest(
        train, list(feature_exprs), "is_synthetic", keys, settings, weight="1D"
    )
    predictions = materialize(
        detector.predict(test, "suspicion").select("is_synthetic", "suspicion")
    )
    (accuracy,) = collect_aggregates(
        predictions, f"avg(double({predicted_class('suspicion')} = is_synthetic))"
    )
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="suspicion", labelCol="is_synthetic"
    ).evaluate(predictions)

    moments = aliased_columns(
        mean=struct_of(**{name: f"avg({name})" for name in feature_exprs}),
        variance=struct_of(**{name: f"var_pop({name})" for name in feature_exprs}),
    )
    real, synthetic = sorted(
        day_features.groupBy("is_synthetic").agg(*moments).collect()
    )
    ranked = sorted(
        detector.importances().items(), key=lambda item: (-item[1], item[0])
    )
    rows = []
    for rank, (feature, importance) in enumerate(ranked, 1):
        pooled_std = math.sqrt(
            (real.variance[feature] + synthetic.variance[feature]) / 2
        )
        standardized_diff = (
            (synthetic.mean[feature] - real.mean[feature]) / pooled_std
            if pooled_std
            else None
        )
        comparison = (
            feature,
            rank,
            importance,
            real.mean[feature],
            synthetic.mean[feature],
            standardized_diff,
        )
        rows.append(
            (
                *comparison,
                fold_sizes[_DETECTOR_FOLD],
                fold_sizes[_TEST_FOLD],
                accuracy,
                auc,
            )
        )
    return create_small_dataframe(days.sparkSession, rows, _REPORT_SCHEMA)
