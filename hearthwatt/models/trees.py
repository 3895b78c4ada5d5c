"""Bagged decision trees on binned features, trained with one Spark job per level. Every tree samples from all rows.

Each job builds histograms of weights and targets per tree, node, feature and bin within each block of rows, shuffles
them by tree, and picks each node's best split. No state is stored per row and tree: bootstrap counts are regenerated
from the same seed, and node assignments are recomputed from the existing splits. Only the lower-weight sibling is
aggregated; the other's histogram is derived by subtraction from the parent's. Features with few distinct bin
combinations are bundled and aggregated once per row, then the joint histogram is marginalized per feature.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from hearthwatt.functions.sql import with_columns
from hearthwatt.models.passes import as_matrix
from hearthwatt.session import materialize, released_checkpoints, create_small_dataframe

# Each block shuffles its own histograms, so a block holds several partitions' worth of rows.
_PARTITIONS_PER_BLOCK = 8

# Blocks are processed in chunks whose working arrays fit in the CPU cache.
_ROWS_PER_CHUNK = 50_000

# Feature bundling is worthwhile when a block has at least this many rows per joint histogram cell.
_ROWS_PER_JOINT_SUM = 32

# Up to this many non-empty nodes, splitting a bitset at every node is cheaper than looking up each row's node.
_MAX_BIT_SETS = 16

# No bin exceeds this threshold, so an unsplit node routes all its rows to its left child.
_NO_SPLIT = 255

# Lookup table from 16 random bits to a row's bootstrap count: the quantiles of a Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_BOOTSTRAP_COUNTS = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)
_IN_BAG_THRESHOLD = int(np.searchsorted(_BOOTSTRAP_COUNTS, 1))

# Sentinel block ID for the parent level's histograms.
_PARENTS = -1

_CHUNK_SCHEMA = "block bigint, part bigint, start bigint, bins binary, terms binary"
_HISTOGRAM_SCHEMA = "tree bigint, block bigint, is_filled binary, sums binary"
_TREE_SCHEMA = (
    "tree bigint, features array<int>, thresholds array<int>, "
    "means array<double>, weights array<double>, gains array<double>"
)


class _SplitBitsetCache(dict):
    """Lazy cache mapping (feature, threshold) to the bitset of rows in `bins` that exceed the threshold."""

    def __init__(self, bins: np.ndarray):
        super().__init__()
        self._bins = bins

    def __missing__(self, split: tuple[int, int]) -> np.ndarray:
        feature, threshold = split
        return self.setdefault(split, _to_bitset(self._bins[feature] > threshold))


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Complete binary trees, stored one per array row. Node 1 is the root, and node n has children 2n and 2n + 1.

    A row goes right if its bin for the node's feature exceeds the node's threshold. `means` and `weights` hold each
    leaf's mean target and total weight, and `gains` holds each feature's total reduction in squared error.
    """

    features: np.ndarray
    thresholds: np.ndarray
    means: np.ndarray
    weights: np.ndarray
    gains: np.ndarray

    @property
    def n_leaves(self) -> int:
        return self.means.shape[1]

    def is_lighter(self, tree: int) -> np.ndarray:
        """Return a mask selecting the lower-weight leaf of each sibling pair, or the root if it is the only node."""
        sibling_weights = self.weights[tree].reshape(-1, min(self.n_leaves, 2))
        return (
            sibling_weights.argmin(axis=1)[:, None]
            == np.arange(sibling_weights.shape[1])
        ).ravel()

    def pruned(self, depth: int) -> TreeEnsemble:
        """Return the ensemble truncated to `depth`, with leaf statistics and gains recomputed."""
        n_nodes = min(1 << depth, self.n_leaves)
        sums = self.weights * (1 + 1j * self.means)
        gains = np.zeros_like(self.gains)
        leaf_sums = sums = sums.reshape(len(sums), n_nodes, -1).sum(axis=2)
        while (level_start := sums.shape[1] // 2) > 0:
            left, right = sums[:, ::2], sums[:, 1::2]
            sums = left + right
            indices = (
                np.arange(len(sums))[:, None],
                self.features[:, level_start : 2 * level_start],
            )
            np.add.at(
                gains,
                indices,
                _compute_split_gains(left, right)
                / np.where(sums.real > 0, sums.real, 1),
            )
        return TreeEnsemble(
            self.features[:, :n_nodes],
            self.thresholds[:, :n_nodes],
            _mean_target(leaf_sums),
            leaf_sums.real,
            gains,
        )

    def leaves(
        self,
        tree: int,
        bins: np.ndarray,
        row_indices: np.ndarray,
        bitset_cache: _SplitBitsetCache | None = None,
    ) -> np.ndarray:
        """Return the zero-based leaf index for each of `row_indices`. `bins` has shape (n_features, n_rows).

        Share `bitset_cache` between calls on the same `bins` to avoid recomputing bitsets.
        """
        features = self.features[tree]
        thresholds = self.thresholds[tree]
        depth = self.n_leaves.bit_length() - 1
        upper_nodes, n_levels = self._descend(
            tree,
            _SplitBitsetCache(bins) if bitset_cache is None else bitset_cache,
            bins.shape[1],
            depth,
        )
        nodes = _take_unchecked(upper_nodes, row_indices).astype(np.intp)
        feature_offsets = features.astype(np.intp) * bins.shape[1]
        for _ in range(depth - n_levels):
            goes_right = _take_unchecked(
                bins, _take_unchecked(feature_offsets, nodes) + row_indices
            ) > _take_unchecked(thresholds, nodes)
            nodes += nodes
            nodes += goes_right
        nodes -= self.n_leaves
        return nodes

    def _descend(
        self, tree: int, bitset_cache: _SplitBitsetCache, n_rows: int, depth: int
    ) -> tuple[np.ndarray, int]:
        """Traverse with bitsets while few nodes are non-empty. Return each row's node and the depth reached."""
        features = self.features[tree].tobytes()
        thresholds = self.thresholds[tree].tobytes()
        nodes = np.ones(n_rows, np.min_scalar_type(2 * self.n_leaves - 1))
        active_nodes, node_bitsets = [1], _to_bitset(np.ones(n_rows, bool))[None]
        for n_levels in range(1, depth + 1):
            right = np.array(
                [
                    bitset_cache[features[node], thresholds[node]]
                    for node in active_nodes
                ]
            )
            right &= node_bitsets
            nodes += nodes
            nodes += np.unpackbits(
                np.bitwise_or.reduce(right).view(np.uint8), count=n_rows
            )
            if n_levels == depth:
                break
            node_bitsets ^= right
            node_bitsets = np.concatenate([node_bitsets, right])
            nonempty_children = np.bitwise_or.reduce(node_bitsets, axis=1).nonzero()[0]
            if not 0 < len(nonempty_children) <= _MAX_BIT_SETS:
                return nodes, n_levels
            active_nodes = [
                2 * active_nodes[child % len(active_nodes)] + child // len(active_nodes)
                for child in nonempty_children.tolist()
            ]
            node_bitsets = node_bitsets.take(nonempty_children, axis=0)
        return nodes, depth

    def mean(self, bin_columns: Sequence[str]) -> Column:
        """Return a column with each row's prediction averaged over all trees."""

        def predict(*columns: pa.Array) -> pa.Array:
            bins = _to_bin_matrix(columns)
            row_indices = np.arange(len(columns[0]))
            bitset_cache = _SplitBitsetCache(bins)
            total = sum(
                _take_unchecked(
                    means, self.leaves(tree, bins, row_indices, bitset_cache)
                )
                for tree, means in enumerate(self.means)
            )
            return pa.array(total / len(self.means))

        return arrow_udf(predict, "double")(*bin_columns)

    def save(self, spark: SparkSession, path: str) -> None:
        columns = {
            "tree": np.arange(len(self.means)),
            **{name: list(array) for name, array in vars(self).items()},
        }
        for name in ("features", "thresholds"):
            columns[name] = pa.array(columns[name]).cast(pa.list_(pa.int32()))
        spark.createDataFrame(pa.table(columns)).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeEnsemble:
        return cls.from_rows(spark.read.schema(_TREE_SCHEMA).parquet(path))

    @classmethod
    def from_rows(cls, trees_df: DataFrame) -> TreeEnsemble:
        _, features, thresholds, *stat_columns = (
            trees_df.toArrow().sort_by("tree").columns
        )
        splits = (
            as_matrix(column).astype(np.uint8) for column in (features, thresholds)
        )
        return cls(*splits, *map(as_matrix, stat_columns))


@dataclass(frozen=True, eq=False)
class _FeatureBundle:
    """Jointly encoded adjacent features. `codes` holds row codes per chunk; `bins` maps codes to bins per feature."""

    codes: list[np.ndarray]
    bins: np.ndarray

    @property
    def n_codes(self) -> int:
        return self.bins.shape[1]

    def joined(self, other: _FeatureBundle, max_codes: int) -> _FeatureBundle | None:
        """Merge with `other`, assigning one code per observed code pair. Return None if too many codes are needed."""
        n_pairs = self.n_codes * other.n_codes
        if n_pairs > np.iinfo(np.uint16).max:
            return None
        pair_codes = [
            left_codes * np.uint16(other.n_codes) + right_codes
            for left_codes, right_codes in zip(self.codes, other.codes, strict=True)
        ]
        is_observed = np.zeros(n_pairs, bool)
        for chunk_codes in pair_codes:
            is_observed[chunk_codes] = True
            if np.count_nonzero(is_observed) > max_codes:
                return None
        dense_codes = (is_observed.cumsum() - 1).astype(np.uint16)
        left_codes, right_codes = np.divmod(np.flatnonzero(is_observed), other.n_codes)
        return _FeatureBundle(
            [_take_unchecked(dense_codes, chunk_codes) for chunk_codes in pair_codes],
            np.vstack([self.bins[:, left_codes], other.bins[:, right_codes]]),
        )

    def per_feature(self, joint_histogram: np.ndarray, width: int) -> np.ndarray:
        """Marginalize a (node, code) histogram into one flattened (node, bin) histogram per feature."""
        if len(self.bins) == 1:
            return joint_histogram[None]
        nonempty_indices = np.flatnonzero(joint_histogram.real > 0)
        (nodes, codes), terms = np.divmod(
            nonempty_indices, self.n_codes
        ), _take_unchecked(joint_histogram, nonempty_indices)
        histograms = np.zeros(
            (len(self.bins), len(joint_histogram) // self.n_codes * width), complex
        )
        for histogram, feature_bins in zip(histograms, self.bins, strict=True):
            np.add.at(
                histogram, nodes * width + _take_unchecked(feature_bins, codes), terms
            )
        return histograms


def fit_trees(
    df: DataFrame,
    n_bins: dict[str, int],
    n_trees: int,
    depth: int,
    features_per_node: int,
    seed: int,
) -> TreeEnsemble:
    """Fit an ensemble minimizing squared error, using `_target`, `_weight` and the bin columns named in `n_bins`.

    For a 0/1 target this is equivalent to minimizing Gini impurity. The result depends on the partitioning of `df` and
    the row order within partitions, but not on the cluster.
    """
    spark = df.sparkSession
    n_partitions = df.rdd.getNumPartitions()
    n_cores = spark.sparkContext.defaultParallelism
    n_blocks = math.ceil(n_partitions / _PARTITIONS_PER_BLOCK)
    # With few blocks, each block is read by several tasks that handle different subsets of the trees.
    n_teams = min(n_trees, math.ceil(min(n_blocks, 3) * n_cores / n_blocks))
    n_reducers = min(n_trees, max(n_cores, n_partitions))
    width = max(n_bins.values())

    padding = np.zeros((n_trees, 1), np.uint8)
    trees = TreeEnsemble(
        padding, padding, *np.zeros((2, n_trees, 1)), np.zeros((n_trees, len(n_bins)))
    )
    with released_checkpoints(spark):
        blocks_df = _pack_blocks(df, list(n_bins), n_blocks)
        replicated_df = reduce(
            DataFrame.union,
            [
                with_columns(blocks_df, team=str(tree_group))
                for tree_group in range(n_teams)
            ],
        )
        parent_histograms_df = create_small_dataframe(spark, [], _HISTOGRAM_SCHEMA)
        for n_levels in range(1, depth + 1):
            histograms_df = replicated_df.mapInArrow(
                partial(_compute_block_histograms, trees, width, n_teams, seed),
                _HISTOGRAM_SCHEMA,
            ).union(parent_histograms_df)
            by_tree_df = histograms_df.repartitionById(
                n_reducers, col("tree").cast("int")
            ).sortWithinPartitions("tree", "block")
            grow_level = partial(
                _grow_next_level,
                trees,
                width,
                features_per_node,
                seed,
                n_levels == depth,
            )
            level_df = materialize(
                by_tree_df.mapInArrow(
                    grow_level, f"{_TREE_SCHEMA}, is_filled binary, sums binary"
                )
            )
            parent_histograms_df = level_df.selectExpr(
                "tree", f"{_PARENTS}L AS block", "is_filled", "sums"
            )
            level = TreeEnsemble.from_rows(level_df.drop("is_filled", "sums"))
            splits = np.hstack([trees.features, level.features]), np.hstack(
                [trees.thresholds, level.thresholds]
            )
            trees = TreeEnsemble(
                *splits, level.means, level.weights, trees.gains + level.gains
            )
    return trees


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at flat `indices`, which must be valid. Wrap mode is about twice as fast as bounds checking."""
    return values.take(indices, mode="wrap")


def _to_bitset(mask: np.ndarray) -> np.ndarray:
    packed = np.packbits(mask)
    return np.append(packed, np.zeros(-len(packed) % 8, np.uint8)).view(np.uint64)


def _to_bin_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], np.uint8
    )


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(batch.num_rows)
    )


def _to_single_row_batch(**values) -> pa.RecordBatch:
    return pa.record_batch({name: [value] for name, value in values.items()})


def _create_rng(seed: int, *spawn_key: int) -> np.random.Generator:
    return np.random.default_rng(
        np.random.SeedSequence(seed % 2**64, spawn_key=spawn_key)
    )


def _draw_random_uint16(rng: np.random.Generator, n_rows: int) -> np.ndarray:
    return rng.bit_generator.random_raw(math.ceil(n_rows / 4)).view(np.uint16)[:n_rows]


def _pack_blocks(df: DataFrame, bin_columns: Sequence[str], n_blocks: int) -> DataFrame:
    """Pack rows into binary chunks, with one partition per block.

    A block takes the same relative row range from many partitions. If those are sorted by bin, its rows are similar
    and reach only part of each tree, so shuffle volume grows sublinearly with the number of blocks.

    A row's weight and weighted target are stored as one complex number, so a single scatter-add sums both.
    Weights are rounded to single precision so that their sums are exact and subtraction leaves no rounding error.
    """
    n_partitions = df.rdd.getNumPartitions()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = (
            pa.Table.from_batches(batch_list)
            if (batch_list := list(batches))
            else pa.table({})
        )
        for start in range(0, table.num_rows, _ROWS_PER_CHUNK):
            partition_ids, targets, weights, *bins = table.slice(
                start, _ROWS_PER_CHUNK
            ).columns
            terms = weights.to_numpy().astype(np.float32) * (
                1 + 1j * targets.to_numpy()
            )
            partition_id = partition_ids[0].as_py()
            block = (
                (start * n_partitions + partition_id * len(terms))
                * n_blocks
                // (table.num_rows * n_partitions)
            )
            packed = {"bins": _to_bin_matrix(bins).tobytes(), "terms": terms.tobytes()}
            yield _to_single_row_batch(
                block=block, part=partition_id, start=start, **packed
            )

    projected_df = df.selectExpr(
        "spark_partition_id() AS part", "_target", "double(_weight)", *bin_columns
    )
    chunks_df = with_columns(
        projected_df.mapInArrow(pack_partition, _CHUNK_SCHEMA), block="int(block)"
    )
    return materialize(
        chunks_df.repartitionById(n_blocks, "block").sortWithinPartitions(
            "block", "part", "start"
        )
    )


def _pack_histograms(histograms: np.ndarray) -> dict[str, bytes]:
    is_filled = histograms.real > 0
    return {
        "is_filled": np.packbits(is_filled).tobytes(),
        "sums": _take_unchecked(histograms, np.flatnonzero(is_filled)).tobytes(),
    }


def _bundle_features(
    chunk_bins: Sequence[np.ndarray], width: int, n_nodes: int
) -> list[_FeatureBundle]:
    """Greedily bundle adjacent features, in order, while their joint histogram over `n_nodes` nodes stays small."""
    max_codes = max(
        width,
        sum(bins.shape[1] for bins in chunk_bins) // (n_nodes * _ROWS_PER_JOINT_SUM),
    )
    bundles: list[_FeatureBundle] = []
    for feature_chunks in zip(*chunk_bins, strict=True):
        singleton = _FeatureBundle(list(feature_chunks), np.arange(width)[None])
        if bundles and (merged := bundles[-1].joined(singleton, max_codes)):
            bundles[-1] = merged
        else:
            bundles.append(singleton)
    return bundles


def _compute_block_histograms(
    trees: TreeEnsemble,
    width: int,
    n_teams: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield histograms of the in-bag rows per block and tree, indexed by feature, lower-weight sibling leaf and bin."""
    n_trees, n_features = trees.gains.shape
    for (block, tree_group), records in groupby(
        _iter_records(batches), itemgetter("block", "team")
    ):
        chunks, n_nodes = list(records), math.ceil(trees.n_leaves / 2)
        chunk_bins = [
            np.frombuffer(chunk["bins"], np.uint8).reshape(n_features, -1)
            for chunk in chunks
        ]
        bundles, bitset_caches = _bundle_features(chunk_bins, width, n_nodes), list(
            map(_SplitBitsetCache, chunk_bins)
        )
        for tree in range(tree_group, n_trees, n_teams):
            is_lighter = trees.is_lighter(tree)
            joint_histograms = {
                bundle: np.zeros(n_nodes * bundle.n_codes, complex)
                for bundle in bundles
            }
            for chunk_index, (chunk, bins) in enumerate(
                zip(chunks, chunk_bins, strict=True)
            ):
                random_bits = _draw_random_uint16(
                    _create_rng(seed, tree, chunk["part"], chunk["start"]),
                    bins.shape[1],
                )
                in_bag_indices = np.flatnonzero(random_bits >= _IN_BAG_THRESHOLD)
                nodes = trees.leaves(
                    tree, bins, in_bag_indices, bitset_caches[chunk_index]
                )
                lighter_indices = np.flatnonzero(_take_unchecked(is_lighter, nodes))
                row_indices = _take_unchecked(in_bag_indices, lighter_indices)
                parent_nodes = _take_unchecked(nodes, lighter_indices) >> 1
                terms = _take_unchecked(
                    np.frombuffer(chunk["terms"], complex), row_indices
                ) * _take_unchecked(
                    _BOOTSTRAP_COUNTS, _take_unchecked(random_bits, row_indices)
                )
                for bundle, histogram in joint_histograms.items():
                    np.add.at(
                        histogram,
                        parent_nodes * bundle.n_codes
                        + _take_unchecked(bundle.codes[chunk_index], row_indices),
                        terms,
                    )
            feature_histograms = np.vstack(
                [
                    bundle.per_feature(histogram, width)
                    for bundle, histogram in joint_histograms.items()
                ]
            )
            yield _to_single_row_batch(
                tree=tree, block=block, **_pack_histograms(feature_histograms)
            )


def _grow_next_level(
    trees: TreeEnsemble,
    width: int,
    features_per_node: int,
    seed: int,
    is_last: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the best split of each leaf per tree, plus the leaf histograms if the next level needs them."""
    n_features = trees.gains.shape[1]
    for tree, records in groupby(_iter_records(batches), itemgetter("tree")):
        is_lighter = trees.is_lighter(tree)
        lighter_histograms, parent_histograms = np.zeros(
            (2, n_features, is_lighter.sum(), width), complex
        )
        for record in records:
            nonempty_indices = np.flatnonzero(
                np.unpackbits(np.frombuffer(record["is_filled"], np.uint8)).view(bool)
            )
            accumulator = (
                parent_histograms if record["block"] == _PARENTS else lighter_histograms
            )
            np.add.at(
                accumulator.reshape(-1),
                nonempty_indices,
                np.frombuffer(record["sums"], complex),
            )
        histograms = np.empty((n_features, trees.n_leaves, width), complex)
        histograms[:, is_lighter], histograms[:, ~is_lighter] = (
            lighter_histograms,
            np.where(
                parent_histograms.real > lighter_histograms.real,
                parent_histograms - lighter_histograms,
                0,
            ),
        )
        packed_histograms = _pack_histograms(histograms[:0] if is_last else histograms)
        feature_ranks = (
            _create_rng(seed, tree, trees.n_leaves)
            .random((n_features, trees.n_leaves))
            .argsort(axis=0)
        )
        yield _to_single_row_batch(
            tree=tree,
            **_find_best_splits(histograms, feature_ranks < features_per_node),
            **packed_histograms,
        )


def _mean_target(sums: np.ndarray) -> np.ndarray:
    return sums.imag / np.where(sums.real > 0, sums.real, 1)


def _compute_split_gains(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each split's reduction in squared error, multiplied by the combined weight of both sides."""
    return left.real * right.real * (_mean_target(left) - _mean_target(right)) ** 2


def _find_best_splits(
    histograms: np.ndarray, is_eligible: np.ndarray
) -> dict[str, np.ndarray]:
    """Find the split that most reduces each node's squared error. Ties go to the first feature and lowest bin."""
    nodes = np.arange(histograms.shape[1])
    gains = np.zeros(is_eligible.shape)
    thresholds = np.zeros(is_eligible.shape, np.int32)
    cumulative_sums = histograms.cumsum(axis=2, out=histograms)
    for feature, left in enumerate(cumulative_sums):
        scores = _compute_split_gains(left, left[:, -1:] - left)
        thresholds[feature], gains[feature] = (
            scores.argmax(axis=1),
            scores.max(axis=1) * is_eligible[feature],
        )

    features = gains.argmax(axis=0).astype(np.int32)
    gain = gains[features, nodes]
    threshold = thresholds[features, nodes]
    total = cumulative_sums[features, nodes, -1]
    left = np.where(gain > 0, cumulative_sums[features, nodes, threshold], total)
    child_sums = np.column_stack([left, total - left]).ravel()
    return {
        "features": features,
        "thresholds": np.where(gain > 0, threshold, _NO_SPLIT),
        "means": _mean_target(child_sums),
        "weights": child_sums.real,
        "gains": np.bincount(
            features, gain / np.where(gain > 0, total.real, 1), len(histograms)
        ),
    }
