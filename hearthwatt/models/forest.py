"""Random forests, fitted on all training rows, for classes and for quantities.

MLlib splits only between bins that it takes from quantiles of a sample, which would hide a rare but extreme
meter among ordinary ones. Features are therefore binned here first, on a grid that also resolves the tails.

MLlib also caches a count and a node for every row and tree, and shuffles a full histogram for every node and
partition. Tables of more than one partition are therefore left to `trees.grow_trees`, which does neither. So are
classifiers with too many rows and trees for the one task that MLlib would give them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import batched

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, greatest, least, lit

from hearthwatt.domain import DEFAULT_SEED
from hearthwatt.functions.sql import aliased_exprs, literal
from hearthwatt.models.trees import TreeEnsemble, fit_trees
from hearthwatt.session import (
    get_heap_bytes_per_task,
    materialize,
    collect_aggregates,
    run_concurrently,
)

# Bin edges are placed at these quantiles, and at equal intervals between a feature's minimum and maximum.
_EDGE_QUANTILES = (*np.linspace(0, 1, 25)[1:-1], 0.985, 0.995)
_EVEN_STEPS = 8

# MLlib samples maxBins ** 2 rows to find its bins. This is the largest value whose square fits a 32-bit int.
_MAX_BINS = 46_340

# Each partition adds one histogram per tree node, so partitions should be large.
_ROWS_PER_PARTITION = 250_000

# MLlib fits all trees of a classifier in one task per partition, which is slow once rows * trees exceeds this.
_MAX_DRAWS_PER_TASK = 8_000_000

# `TreeEnsemble` allocates every possible node, which would be wasteful beyond this depth.
_MAX_COMPLETE_DEPTH = 14

# With fewer partitions than this, a regression forest is fitted as concurrent sub-forests, each on all rows.
# This increases parallelism without adding histograms.
_MIN_TASKS, _MIN_TREES_PER_GROVE = 8, 25

# Fraction of a task's heap available for histograms, which limits the number of nodes split per pass.
_PASS_SHARE_OF_HEAP = 1 / 8
_MIN_PASS_MB, _MAX_PASS_MB = 16, 512

# A classifier samples each node's features in pass order, so the memory per pass must not depend on the cluster.
_CLASSIFIER_PASS_MB = 32

_INPUTS = {"maxBins": _MAX_BINS, "featuresCol": "_bins", "labelCol": "_target"}

SubForest = RandomForestClassificationModel | RandomForestRegressionModel


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. The model has at most `n_trees * 2 ** (max_depth + 1)` nodes, regardless of row count."""

    n_trees: int
    max_depth: int
    seed: int = DEFAULT_SEED


@dataclass(frozen=True, eq=False)
class Forest:
    """MLlib sub-forests with each feature's bin `edges`. Predicts a regression value or the probability of class 1."""

    edges: dict[str, list[float]]
    target_range: Sequence[float]
    groves: Sequence[SubForest]

    @property
    def is_classifier(self) -> bool:
        return isinstance(self.groves[0], RandomForestClassificationModel)

    def predict(self, df: DataFrame, output: str) -> DataFrame:
        scored_df = _with_bins(df, self.edges)
        for subforest in self.groves:
            scored_df = subforest.transform(scored_df)
        if self.is_classifier:
            mean = vector_to_array(col("_probabilities"))[1]
        else:
            weighted_sum = sum(
                col(subforest.getPredictionCol()) * subforest.getNumTrees
                for subforest in self.groves
            )
            mean = weighted_sum / sum(
                subforest.getNumTrees for subforest in self.groves
            )
        return scored_df.select(
            *df.columns, _clamp(mean, self.target_range).alias(output)
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's normalised impurity decrease, averaged over the trees."""
        tree_counts = [subforest.getNumTrees for subforest in self.groves]
        mean_importances = np.average(
            [subforest.featureImportances.toArray() for subforest in self.groves],
            axis=0,
            weights=tree_counts,
        )
        return dict(zip(self.edges, mean_importances.tolist(), strict=True))

    def save(self, spark: SparkSession, folder: str) -> dict:
        writers = {
            index: subforest.write().overwrite()
            for index, subforest in enumerate(self.groves)
        }
        run_concurrently(
            spark,
            {
                n: partial(writer.save, f"{folder}/grove-{n}")
                for n, writer in writers.items()
            },
        )
        metadata = {"n_groves": len(self.groves), "is_classifier": self.is_classifier}
        return {"edges": self.edges, "target_range": self.target_range, **metadata}

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        n_groves: int,
        is_classifier: bool,
        **fields,
    ) -> Forest:
        model_cls = (
            RandomForestClassificationModel
            if is_classifier
            else RandomForestRegressionModel
        )
        subforests = run_concurrently(
            spark,
            {
                n: partial(model_cls.load, f"{folder}/grove-{n}")
                for n in range(n_groves)
            },
        )
        return cls(**fields, groves=list(subforests.values()))


@dataclass(frozen=True, eq=False)
class LargeForest:
    """Counterpart of `Forest` for large datasets, backed by a `TreeEnsemble`."""

    edges: dict[str, list[float]]
    target_range: Sequence[float]
    trees: TreeEnsemble

    def predict(self, df: DataFrame, output: str) -> DataFrame:
        mean = self.trees.mean(list(map(_bin_column, self.edges)))
        return _with_bins(df, self.edges).select(
            *df.columns, _clamp(mean, self.target_range).alias(output)
        )

    def pruned(self, max_depth: int) -> LargeForest:
        """Return a pruned copy, equivalent to refitting on the same data and settings with a lower `max_depth`."""
        return replace(self, trees=self.trees.pruned(max_depth))

    def importances(self) -> dict[str, float]:
        """Return each feature's normalised impurity decrease, averaged over the trees."""
        importance_sums = sum(gains / (gains.sum() or 1) for gains in self.trees.gains)
        return dict(
            zip(
                self.edges,
                (importance_sums / (importance_sums.sum() or 1)).tolist(),
                strict=True,
            )
        )

    def save(self, spark: SparkSession, folder: str) -> dict:
        self.trees.save(spark, f"{folder}/trees")
        return {"edges": self.edges, "target_range": self.target_range}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, **fields) -> LargeForest:
        return cls(**fields, trees=TreeEnsemble.load(spark, f"{folder}/trees"))


def fit_classification_forest(
    train: DataFrame,
    features: Sequence[str],
    target: str,
    keys: Sequence[str],
    settings: ForestSettings,
    weight: str,
) -> Forest | LargeForest:
    """Fit a classifier on a 0/1 `target` containing both classes. `keys` identify a row; `weight` is a SQL expression."""
    binned_df, edges, target_range = _bin_training_rows(
        train, features, target, keys, weight
    )
    if _is_large(
        binned_df,
        settings,
        overloads_task=train.count() * settings.n_trees > _MAX_DRAWS_PER_TASK,
    ):
        return LargeForest(
            edges,
            target_range,
            _fit_trees(binned_df, edges, settings, math.ceil(math.sqrt(len(features)))),
        )
    estimator = RandomForestClassifier(
        numTrees=settings.n_trees,
        maxDepth=settings.max_depth,
        featureSubsetStrategy="sqrt",
        seed=settings.seed,
        weightCol="_weight",
        probabilityCol="_probabilities",
        rawPredictionCol="_votes",
        predictionCol="_class",
        maxMemoryInMB=_CLASSIFIER_PASS_MB,
        **_INPUTS,
    )
    return Forest(edges, target_range, [estimator.fit(_as_vectors(binned_df))])


def fit_regression_forest(
    train: DataFrame,
    features: Sequence[str],
    target: str,
    keys: Sequence[str],
    settings: ForestSettings,
) -> Forest | LargeForest:
    """Fit a squared-error regressor on `target`, considering every feature at every split. `keys` identify a row."""
    binned_df, edges, target_range = _bin_training_rows(
        train, features, target, keys, "1D"
    )
    if _is_large(binned_df, settings):
        return LargeForest(
            edges, target_range, _fit_trees(binned_df, edges, settings, len(features))
        )
    binned_df = _as_vectors(binned_df)
    subforest_size = trees_per_subforest(
        settings.n_trees, binned_df.rdd.getNumPartitions()
    )
    max_memory_mb = pass_megabytes(get_heap_bytes_per_task(train.sparkSession))

    def fit_subforest(tree_offset: int) -> SubForest:
        estimator = RandomForestRegressor(
            numTrees=min(subforest_size, settings.n_trees - tree_offset),
            maxDepth=settings.max_depth,
            featureSubsetStrategy="all",
            # MLlib adds the partition index to the seed, so space the sub-forest seeds far apart.
            seed=settings.seed + (tree_offset << 32),
            predictionCol=f"_mean_from_tree_{tree_offset}",
            maxMemoryInMB=max_memory_mb,
            # Cache each row's node IDs to avoid sending and traversing the partial trees on every pass.
            cacheNodeIds=True,
            **_INPUTS,
        )
        return estimator.fit(binned_df)

    fit_tasks = {
        offset: partial(fit_subforest, offset)
        for offset in range(0, settings.n_trees, subforest_size)
    }
    return Forest(
        edges,
        target_range,
        list(run_concurrently(train.sparkSession, fit_tasks).values()),
    )


def trees_per_subforest(n_trees: int, n_partitions: int) -> int:
    """Return the sub-forest size. It is independent of cluster resources, so every cluster fits the same forest."""
    return max(
        math.ceil(n_trees / math.ceil(_MIN_TASKS / n_partitions)), _MIN_TREES_PER_GROVE
    )


def pass_megabytes(task_heap_bytes: int) -> int:
    """Return the per-task memory budget, in MB, for the histograms of one pass."""
    return min(
        max(int(task_heap_bytes * _PASS_SHARE_OF_HEAP) >> 20, _MIN_PASS_MB),
        _MAX_PASS_MB,
    )


def _is_large(
    df: DataFrame, settings: ForestSettings, overloads_task: bool = False
) -> bool:
    return (
        overloads_task or df.rdd.getNumPartitions() > 1
    ) and 0 < settings.max_depth <= _MAX_COMPLETE_DEPTH


def _fit_trees(
    df: DataFrame,
    edges: dict[str, list[float]],
    settings: ForestSettings,
    features_per_node: int,
) -> TreeEnsemble:
    n_bins = {
        _bin_column(feature): len(feature_edges) + 1
        for feature, feature_edges in edges.items()
    }
    return fit_trees(
        df,
        n_bins,
        settings.n_trees,
        settings.max_depth,
        features_per_node,
        settings.seed,
    )


def _as_vectors(df: DataFrame) -> DataFrame:
    return materialize(df.select("_bins", "_target", "_weight"))


def _clamp(value: Column, bounds: Sequence[float]) -> Column:
    lower, upper = map(lit, bounds)
    return least(greatest(value, lower), upper)


def _bin_training_rows(
    train: DataFrame,
    features: Sequence[str],
    target: str,
    keys: Sequence[str],
    weight: str,
) -> tuple[DataFrame, dict[str, list[float]], list[float]]:
    """Return the binned training rows, the bin edges per feature, and the target's minimum and maximum."""
    n_rows = train.count()
    if not n_rows:
        raise ValueError("A forest needs at least one training row.")
    # Deterministic partitioning and row order make the quantiles and the bootstrap reproducible.
    partitioned_df = train.repartition(
        math.ceil(n_rows / _ROWS_PER_PARTITION), *keys
    ).sortWithinPartitions(*keys)
    df = materialize(
        partitioned_df.selectExpr(
            *keys,
            *features,
            *aliased_exprs(_target=f"double({target})", _weight=weight),
        )
    )

    quantile_levels = literal([0.0, *_EDGE_QUANTILES, 1.0])
    quantile_exprs = [
        f"percentile_approx(double({name}), {quantile_levels})" for name in features
    ]
    *quantiles, target_range = collect_aggregates(
        df, *quantile_exprs, "array(min(_target), max(_target))"
    )
    edges = {
        name: _bin_edges(values)
        for name, values in zip(features, quantiles, strict=True)
    }
    # Rows with similar bins follow similar tree paths, so sorting by bin keeps the histograms in the CPU cache.
    return (
        _with_bins(df, edges).sortWithinPartitions(*_bin_sort_keys(features), *keys),
        edges,
        target_range,
    )


def _bin_sort_keys(features: Sequence[str]) -> list[Column]:
    """Build sort keys that order rows by bin. Each key packs seven bins, so the first resolves most comparisons."""
    bin_cols = [col(_bin_column(feature)).cast("bigint") for feature in features]
    return [
        reduce(lambda acc, bin_col: acc * 256 + bin_col, group)
        for group in batched(bin_cols, 7)
    ]


def _bin_edges(quantiles: list[float]) -> list[float]:
    """Compute bin edges, offset slightly upwards so that values differing only by rounding error share a bin."""
    min_value, max_value = quantiles[0], quantiles[-1]
    values = np.append(
        quantiles[:-1], np.linspace(min_value, max_value, _EVEN_STEPS, endpoint=False)
    )
    return np.unique(values + 1e-9 * max(abs(min_value), abs(max_value))).tolist()


def _bin_column(feature: str) -> str:
    return f"_bin_of_{feature}"


def _with_bins(df: DataFrame, edges: dict[str, list[float]]) -> DataFrame:
    bin_cols = list(map(_bin_column, edges))
    splits = [[-math.inf, *feature_edges, math.inf] for feature_edges in edges.values()]
    binned_df = Bucketizer(
        inputCols=list(edges), outputCols=bin_cols, splitsArray=splits
    ).transform(df)
    return binned_df.withColumn("_bins", array_to_vector(array(*bin_cols)))
