"""Tests for random forests on multi-partition tables, using a small partition size to force multiple partitions."""

import numpy as np
import pytest

from hearthwatt.models import forest as forests
from hearthwatt.models import trees
from hearthwatt.models.forest import ForestSettings
from hearthwatt.models.predictors import load_predictor, save_predictor
from hearthwatt.plans import selection
from hearthwatt.session import materialize
from tests.brute_force import rmse
from tests.support import to_sorted_pandas

FEATURE_COLUMNS = ["a", "b", "noise"]
SETTINGS = ForestSettings(n_trees=12, max_depth=7)


@pytest.fixture(scope="module", autouse=True)
def small_partitions():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forests, "_ROWS_PER_PARTITION", 2000)
        yield


@pytest.fixture(scope="module")
def planted(table):
    rng = np.random.default_rng(1)
    a, b, noise = rng.uniform(-1, 1, (3, 18_000))
    signal = 10 * (a > 0.25) + 5 * b * (a < 0)
    rows = zip(range(18_000), a, b, noise, signal, rng.normal(signal, 0.5), strict=True)
    return materialize(
        table(
            "id bigint, a double, b double, noise double, signal double, y double", rows
        )
    )


@pytest.fixture(scope="module")
def forest(planted):
    return forests.fit_regression_forest(
        planted, FEATURE_COLUMNS, "y", ["id"], SETTINGS
    )


def predict_with_reference_tree(
    bins: np.ndarray, y: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a regression tree by exhaustive split search on unaggregated rows and return its in-sample predictions."""
    splits = [
        feature_bins <= threshold
        for feature_bins in bins
        for threshold in np.unique(feature_bins)[:-1]
    ]
    predictions = np.full(len(y), y.mean())
    if depth and splits:
        best_split = min(
            splits,
            key=lambda left: sum(y[mask].var() * mask.sum() for mask in (left, ~left)),
        )
        for mask in (best_split, ~best_split):
            predictions[mask] = predict_with_reference_tree(
                bins[:, mask], y[mask], depth - 1
            )
    return predictions


def test_trees_fitted_on_multiple_blocks_match_reference_tree(table):
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 12, (2, 1500))
    df = table(
        "a int, b int, _target double, _weight double",
        zip(a, b, rng.normal(a * b, 9), np.ones(1500)),
    )
    partitioned_df = materialize(df.repartition(10))
    ensemble = trees.fit_trees(
        partitioned_df,
        {"a": 12, "b": 12},
        n_trees=2,
        depth=6,
        features_per_node=2,
        seed=7,
    )

    pdf = partitioned_df.selectExpr("*", "spark_partition_id() AS part").toPandas()
    bins = pdf[["a", "b"]].to_numpy(np.uint8).T
    partition_sizes = pdf.groupby("part").size()
    for tree in range(2):
        random_bits = np.concatenate(
            [
                trees._draw_random_uint16(
                    trees._create_rng(7, tree, partition_id, 0), n
                )
                for partition_id, n in partition_sizes.items()
            ]
        )
        bootstrap_indices = np.repeat(
            np.arange(1500), trees._BOOTSTRAP_COUNTS[random_bits]
        )
        expected = predict_with_reference_tree(
            bins[:, bootstrap_indices],
            pdf["_target"].to_numpy()[bootstrap_indices],
            depth=6,
        )
        assert ensemble.means[
            tree, ensemble.leaves(tree, bins, bootstrap_indices)
        ] == pytest.approx(expected, abs=1e-9)


def test_trees_bootstrap_from_all_rows_and_reloaded_predictions_match(
    spark, planted, forest, tmp_path
):
    assert forest.trees.weights.sum(axis=1) == pytest.approx([18_000] * 12, rel=0.04)
    assert len(np.unique(forest.trees.thresholds, axis=0)) == 12
    result = to_sorted_pandas(forest.predict(planted, "prediction"))
    importances = forest.importances()
    assert rmse(result.prediction - result.signal) < 0.1 * result.signal.std()
    assert importances["a"] > importances["b"] > importances["noise"]

    save_predictor(spark, "forest", forest, str(tmp_path))
    _, loaded_model = load_predictor(spark, str(tmp_path))
    assert to_sorted_pandas(loaded_model.predict(planted, "prediction")).equals(result)
    assert loaded_model.predict(planted.where("id < 0"), "prediction").collect() == []


def test_forest_is_independent_of_input_partitioning(planted, forest):
    refitted_model = forests.fit_regression_forest(
        planted.repartition(5, "b"), FEATURE_COLUMNS, "y", ["id"], SETTINGS
    )
    assert np.array_equal(refitted_model.trees.means, forest.trees.means)


def test_large_classifier_applies_class_weights_and_samples_features_per_node(planted):
    df = planted.selectExpr("*", "int(a > 0 AND id % 5 = 0) AS is_rare")
    settings = ForestSettings(30, 1)
    weight_expr = "(1D + 8 * is_rare) / 3"
    balanced_model = forests.fit_classification_forest(
        df, FEATURE_COLUMNS, "is_rare", ["id"], settings, weight_expr
    )
    assert (
        10
        < (balanced_model.trees.features[:, 1] == FEATURE_COLUMNS.index("a")).sum()
        < 30
    )
    result = to_sorted_pandas(balanced_model.predict(df, "prediction"))
    assert np.average(
        result.prediction, weights=1 + 8 * result.is_rare
    ) == pytest.approx(0.5, abs=0.02)
    assert (
        result.prediction[result.a < -0.1].max()
        < 0.5
        < result.prediction[result.a > 0.1].min()
    )


def test_pack_blocks_groups_similar_rows_across_partitions(spark):
    chunk_size = trees._ROWS_PER_CHUNK
    select_exprs = [f"id DIV {chunk_size} % 2 AS a", "1D AS _target", "1D AS _weight"]
    chunks = trees._pack_blocks(
        spark.range(8 * chunk_size, numPartitions=4).selectExpr(*select_exprs),
        ["a"],
        n_blocks=2,
    ).collect()
    assert [(row.block, row.part, set(row.bins)) for row in chunks] == [
        (a, n, {a}) for a in (0, 1) for n in range(4)
    ]


def test_candidates_differing_only_in_depth_are_fitted_once(planted):
    fit_calls = []

    def fit(model, max_depth, n_trees=4):
        fit_calls.append((max_depth, n_trees))
        return forests.fit_regression_forest(
            planted, FEATURE_COLUMNS, "y", ["id"], ForestSettings(n_trees, max_depth)
        )

    param_grid = [{"max_depth": 2}, {"max_depth": 4}, {"max_depth": 1, "n_trees": 2}]
    models = selection._fit_candidates(
        fit, [selection.Candidate("forest", params) for params in param_grid]
    )
    assert fit_calls == [(4, 4), (1, 2)] and [
        model.trees.n_leaves for model in models
    ] == [4, 16, 2]
    for name, expected in vars(fit("forest", 2).trees).items():
        assert getattr(models[0].trees, name) == pytest.approx(expected, rel=1e-9)


def test_classifier_too_large_for_one_task_is_parallelized_by_tree(
    planted, monkeypatch
):
    monkeypatch.setattr(forests, "_ROWS_PER_PARTITION", 250_000)
    df = planted.selectExpr("*", "int(a > 0) AS side")
    model = forests.fit_classification_forest(
        df, FEATURE_COLUMNS, "side", ["id"], ForestSettings(500, 2), "1D"
    )
    assert model.trees.weights.sum(axis=1) == pytest.approx([18_000] * 500, rel=0.04)
    result = to_sorted_pandas(model.predict(df, "prediction"))
    assert ((result.prediction > 0.5) == result.side).mean() > 0.98


@pytest.mark.parametrize("n_nodes, sizes", [(1, [2, 3]), (500, [1, 1, 3])])
def test_bundled_feature_histograms_match_per_feature_histograms(n_nodes, sizes):
    rng = np.random.default_rng(3)
    day_of_week = rng.integers(0, 7, 16_000)
    bins = np.array(
        [
            *rng.integers(0, 20, (2, 16_000)),
            day_of_week > 4,
            3 * day_of_week,
            day_of_week % 4,
        ],
        np.uint8,
    )
    nodes = rng.integers(0, n_nodes, 16_000)
    row_stats = 1 + 1j * rng.integers(-9, 9, 16_000)
    bundles = trees._bundle_features(np.split(bins, [10, 9000], axis=1), 20, n_nodes)
    histograms = []
    assert [len(bundle.bins) for bundle in bundles] == sizes
    for bundle in bundles:
        joint_histogram = np.zeros((n_nodes, bundle.n_codes), complex)
        np.add.at(joint_histogram, (nodes, np.concatenate(bundle.codes)), row_stats)
        histograms.extend(bundle.per_feature(joint_histogram.ravel(), 20))
    for feature_bins, histogram in zip(bins, histograms, strict=True):
        expected = np.zeros((n_nodes, 20), complex)
        np.add.at(expected, (nodes, feature_bins), row_stats)
        assert np.array_equal(histogram, expected.ravel())


@pytest.mark.parametrize(
    "depth, n_rows", [(0, 5), (3, 0), (7, 1), (8, 1003), (12, 1003)]
)
def test_bitset_leaf_assignment_matches_naive_tree_traversal(depth, n_rows):
    rng = np.random.default_rng(4)
    shape = (3, 1 << depth)
    features = rng.integers(0, 30, shape, np.uint8)
    thresholds = rng.choice(np.uint8([3, 4, 5] * 5 + [255]), shape)
    ensemble = trees.TreeEnsemble(
        features, thresholds, np.zeros(shape), np.zeros(shape), np.zeros((3, 30))
    )
    bins = rng.integers(0, 10, (30, n_rows), np.uint8)
    row_indices = np.arange(0, n_rows, 2)
    bitset_cache = trees._SplitBitsetCache(bins)
    for tree in range(3):
        nodes = np.ones(len(row_indices), int)
        for _ in range(depth):
            nodes = 2 * nodes + (
                bins[features[tree, nodes], row_indices] > thresholds[tree, nodes]
            )
        assert np.array_equal(
            ensemble.leaves(tree, bins, row_indices, bitset_cache),
            nodes - ensemble.n_leaves,
        )


def test_two_packed_sort_keys_preserve_ordering_of_13_bin_columns(table):
    features = [f"f{i}" for i in range(13)]
    bins = np.random.default_rng(5).choice([0.0, 1.0, 254.0], (3000, 13)).tolist()
    df = table(
        ", ".join(f"{forests._bin_column(feature)} double" for feature in features),
        bins,
    )
    sort_keys = forests._bin_sort_keys(features)
    assert len(sort_keys) == 2 and [
        list(row) for row in df.orderBy(*sort_keys).collect()
    ] == sorted(bins)
