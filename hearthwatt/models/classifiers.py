"""Classifiers that predict a home's type from its 19 meter features."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassifier,
)
from pyspark.sql import DataFrame, SparkSession

from hearthwatt.domain import DEFAULT_SEED, METER_FEATURES, PRIMARY
from hearthwatt.functions.sql import aliased_exprs, literal, with_columns
from hearthwatt.functions.values import is_known_label, label_name
from hearthwatt.models.forest import (
    Forest,
    ForestSettings,
    LargeForest,
    fit_classification_forest,
)
from hearthwatt.models.linear import LinearModel
from hearthwatt.models.predictors import Predictor, ScaledClassifier
from hearthwatt.models.scaling import Scaler
from hearthwatt.operators import metrics
from hearthwatt.operators.sampling import class_sizes, class_weight
from hearthwatt.session import materialize, run_concurrently, create_small_dataframe

# Display names, in tie-break order.
LOGISTIC = "Logistic regression"
FOREST = "Random forest"
NETWORK = "MLP"
CLASSIFIERS = (LOGISTIC, FOREST, NETWORK)

# Hyperparameters of the three classifiers, and the number of top features flagged per model.
LOGISTIC_ITERATIONS = 2000
FOREST_TREES = 300
FOREST_DEPTH = 10
NETWORK_LAYERS = (32, 16)
NETWORK_ITERATIONS = 1500
N_TOP_FEATURES = 12

# The optimisers run one job per iteration. A task needs this many rows to outweigh its startup overhead.
_NETWORK_TASK_ROWS = 1000
_LOGISTIC_TASK_ROWS = 50_000


class Trainer:
    """Fits classifiers on meters with a binary `target`, preparing the training data once for reuse.

    If the data contains a single class, every fit returns a constant model that predicts that class.
    """

    def __init__(self, train: DataFrame, target: str, seed: int = DEFAULT_SEED):
        self.class_sizes = class_sizes(train, target)
        self.n_meters = sum(self.class_sizes.values())
        n_partitions = max(
            1,
            min(
                train.sparkSession.sparkContext.defaultParallelism,
                self.n_meters // _NETWORK_TASK_ROWS,
            ),
        )
        label_weight_exprs = aliased_exprs(
            label=f"double({target})", weight=class_weight(target, self.class_sizes)
        )
        train_df = train.selectExpr("id", *METER_FEATURES, *label_weight_exprs)
        # Deterministic partitioning and row order make the iterative fits reproducible.
        self._rows = materialize(
            train_df.repartition(n_partitions, "id").sortWithinPartitions("id")
        )
        self._scaler = Scaler.fit(self._rows)
        self._seed = seed

    def logistic(self, inverse_penalty: float = 1.0) -> Predictor:
        """Fit a class-balanced, L2-regularised logistic regression on scaled features."""
        if len(self.class_sizes) < 2:
            return self._only_class()
        estimator = LogisticRegression(
            regParam=1.0 / (inverse_penalty * self.n_meters),
            standardization=False,
            weightCol="weight",
            maxIter=LOGISTIC_ITERATIONS,
            tol=1e-10,
        )
        train_df = self._rows.coalesce(math.ceil(self.n_meters / _LOGISTIC_TASK_ROWS))
        return ScaledClassifier.fit(estimator, train_df, self._scaler)

    def forest(
        self, n_trees: int = FOREST_TREES, max_depth: int = FOREST_DEPTH
    ) -> Predictor:
        """Fit a class-balanced random forest on unscaled features."""
        if len(self.class_sizes) < 2:
            return self._only_class()
        settings = ForestSettings(n_trees, max_depth, self._seed)
        return fit_classification_forest(
            self._rows, METER_FEATURES, "label", ["id"], settings, "weight"
        )

    def network(self, hidden_layers: Sequence[int] = NETWORK_LAYERS) -> Predictor:
        """Fit a small multilayer perceptron on scaled features, without class weights."""
        if len(self.class_sizes) < 2:
            return self._only_class()
        layers = [len(METER_FEATURES), *hidden_layers, 2]
        estimator = MultilayerPerceptronClassifier(
            layers=layers, maxIter=NETWORK_ITERATIONS, seed=self._seed
        )
        return ScaledClassifier.fit(estimator, self._rows, self._scaler)

    def fit(self, name: str, **parameters) -> Predictor:
        """Fit the classifier with the given display name."""
        return {LOGISTIC: self.logistic, FOREST: self.forest, NETWORK: self.network}[
            name
        ](**parameters)

    def fit_all(self, names: Sequence[str] = CLASSIFIERS) -> dict[str, Predictor]:
        """Fit the named classifiers concurrently."""
        return run_concurrently(
            self._rows.sparkSession, {name: partial(self.fit, name) for name in names}
        )

    def _only_class(self) -> Predictor:
        return LinearModel(
            intercept=float(next(iter(self.class_sizes), PRIMARY)), coefficients={}
        )


def predicted_class(probability_col: str) -> str:
    """Build a SQL expression that is 1 if the second-home probability exceeds 0.5, else 0."""
    return f"int({probability_col} > 0.5D)"


def classify(classifier: Predictor, features_df: DataFrame) -> DataFrame:
    """Add the second-home `probability` and the corresponding class `prediction`."""
    return with_columns(
        classifier.predict(features_df, "probability"),
        prediction=predicted_class("probability"),
    )


def compare_classifiers(
    classifiers: Mapping[str, Predictor], test_df: DataFrame
) -> DataFrame:
    """Evaluate classifiers against the cluster (`target_*`) and reference (`reference_*`) labels, and rank them.

    The confusion counts and the ranking use the reference labels.
    """
    count_exprs = {}
    for index, (name, classifier) in enumerate(classifiers.items()):
        test_df = classifier.predict(test_df, f"_probability_{index}")
        prediction_expr = predicted_class(f"_probability_{index}")
        target_count_exprs = metrics.confusion_aggregates(
            "cluster_label", prediction_expr
        )
        count_exprs[name] = {
            "n_test": "count(*)",
            **{f"target_{cell}": count for cell, count in target_count_exprs.items()},
            **metrics.confusion_aggregates("reference_label", prediction_expr),
        }
    cells = list(metrics.CONFUSION_CELLS)
    score_exprs = {
        f"{label_source}_{name}": score
        for label_source, prefix in (("target", "target_"), ("reference", ""))
        for name, score in metrics.classification_score_exprs(
            *[prefix + cell for cell in cells]
        ).items()
    }
    metrics_df = metrics.aggregate_per_model(test_df, count_exprs).selectExpr(
        "model", "n_test", *aliased_exprs(**score_exprs), *cells
    )
    return metrics.rank_models(metrics_df, "-reference_f1", list(classifiers))


def confusion_matrices(
    classifiers: Mapping[str, Predictor], test_df: DataFrame
) -> DataFrame:
    """Count meters by reference and predicted label, giving four rows per `model`, including the cluster segments."""
    predictions = {"Segments": with_columns(test_df, prediction="cluster_label")}
    predictions |= {
        name: classify(classifier, test_df) for name, classifier in classifiers.items()
    }
    matrices = [
        with_columns(
            metrics.confusion_matrix(df, "reference_label", "prediction"),
            model=literal(name),
        )
        for name, df in predictions.items()
    ]
    return metrics.union_reports(
        test_df.sparkSession,
        matrices,
        "model string, truth int, prediction int, n bigint",
    )


def _importances(classifier: Predictor) -> Sequence[float]:
    if isinstance(classifier, Forest | LargeForest):
        return list(classifier.importances().values())
    if isinstance(classifier, ScaledClassifier) and isinstance(
        classifier.model.stages[0], LogisticRegressionModel
    ):
        return abs(classifier.model.stages[0].coefficients.toArray()).tolist()
    return [0.0] * len(METER_FEATURES)


def feature_importance(
    spark: SparkSession, classifiers: Mapping[str, Predictor]
) -> DataFrame:
    """Rank the features by absolute scaled coefficient (regression) or impurity decrease (forest).

    The MLP has no importance measure and is omitted.
    """
    rows = [
        (name, feature, importance)
        for name, classifier in classifiers.items()
        if name != NETWORK
        for feature, importance in zip(
            METER_FEATURES, _importances(classifier), strict=True
        )
    ]
    rank_expr = (
        "row_number() OVER (PARTITION BY model ORDER BY importance DESC, feature)"
    )
    importances_df = create_small_dataframe(
        spark, rows, "model string, feature string, importance double"
    )
    return with_columns(
        importances_df, position=rank_expr, is_top=f"{rank_expr} <= {N_TOP_FEATURES}"
    )


def top_features(
    importances_df: DataFrame, model_name: str, k: int = N_TOP_FEATURES
) -> DataFrame:
    """Return one model's top k features from the output of `feature_importance`, ordered by rank."""
    return importances_df.filter(
        f"model = {literal(model_name)} AND position <= {k}"
    ).orderBy("position")


def rule_metrics(
    labelled_df: DataFrame, max_active_rate: float = 0.6, min_gap_days: int = 14
) -> DataFrame:
    """Evaluate two second-home heuristics against the reference labels."""
    rules = {
        "low_activity": f"int(active_day_rate < {literal(max_active_rate)})",
        "long_gap": f"int(max_gap_len >= {min_gap_days})",
    }
    metrics_df = metrics.compute_classification_metrics(
        labelled_df, "reference_label", rules
    )
    return metrics.rank_models(metrics_df, "-f1", list(rules)).drop("position")


def predict_missing_labels(meters_df: DataFrame) -> DataFrame:
    """Train on meters with a valid reference label and classify the rest. Return no rows unless both classes occur."""
    meters_df = materialize(meters_df)
    is_labelled = is_known_label("reference_label")
    trainer = Trainer(meters_df.filter(is_labelled), "reference_label")
    unlabelled_df = meters_df.filter(
        f"NOT {is_labelled}" if len(trainer.class_sizes) == 2 else "false"
    )
    return with_columns(
        classify(trainer.logistic(), unlabelled_df),
        predicted_name=label_name("prediction"),
    )
