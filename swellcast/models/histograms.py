"""Histogram-based gradient boosting that follows MLlib's algorithm and returns an MLlib model.

Each tree level takes one aggregation over the binned blocks, computing the row count and residual
sum per node, feature and bin. Only the smaller of two siblings is aggregated; the other's histogram
is obtained by subtraction from the parent's (Ke et al., 2017).

Statistics are packed as complex numbers, ``sum + count * 1j``, so one scatter-add updates both.
"""

import itertools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import SparkSession

# All histograms for a level are transferred together, which is practical up to this depth.
MAX_TREE_DEPTH = 8

# Above this task count, merge histograms in two stages instead of directly on the driver.
DIRECT_MERGE_TASKS = 48

# Each tree's RDD derives from the previous one. Checkpoint at this interval to truncate lineage.
CHECKPOINT_TREES = 25

# Relative differences below this tolerance are treated as floating-point error.
ROUNDING_TOLERANCE = 1e-10


@dataclass
class _Node:
    """A tree node. Bins up to ``last_bin`` at ``position`` go to ``left``, else ``left + 1``."""

    tally: complex = 0j
    gain: float = 0.0
    position: int = 0
    last_bin: int = np.iinfo(np.int32).max
    left: int | None = None

    @property
    def mean(self) -> float:
        return self.tally.real / max(self.tally.imag, 1)


def _make_leaf_router(
    tree: Sequence[_Node],
) -> Callable[[np.ndarray], dict[int, np.ndarray]]:
    """Return an executor-side function that groups a block's row indices by leaf."""
    splits = [
        (node_id, node.position, node.last_bin, node.left)
        for node_id, node in enumerate(tree)
        if node.left
    ]

    def route(bins):
        node_rows = {0: np.arange(bins.shape[1])}
        for node_id, feature_index, last_bin, left in splits:
            rows = node_rows.pop(node_id)
            is_left = bins[feature_index].take(rows) <= last_bin
            node_rows[left], node_rows[left + 1] = rows.compress(
                is_left
            ), rows.compress(~is_left)
        return node_rows

    return route


def _aggregate_histograms(
    blocks: RDD,
    tree: Sequence[_Node],
    leaves: list[int],
    stats_fn: Callable,
    max_bins: int,
) -> np.ndarray:
    """Aggregate histograms over all blocks, indexed by position in ``leaves``, feature and bin."""
    route = _make_leaf_router(tree)

    def aggregate_partition(partition):
        histograms = None
        for block in partition:
            bins = block[0]
            if histograms is None:
                histograms = np.zeros((len(bins), len(leaves) * max_bins), complex)
            leaf_rows = route(bins)
            groups = [leaf_rows[leaf] for leaf in leaves]
            rows = np.concatenate(groups)
            offsets = np.repeat(np.arange(len(leaves)) * max_bins, [*map(len, groups)])
            stats = stats_fn(block, rows)
            for histogram, feature_bins in zip(histograms, bins):
                np.add.at(
                    histogram,
                    (
                        feature_bins
                        if leaves == [0]
                        else offsets + feature_bins.take(rows)
                    ),
                    stats,
                )
        if histograms is not None:
            yield histograms

    reduce_depth = 1 if blocks.getNumPartitions() <= DIRECT_MERGE_TASKS else 2
    histograms = blocks.mapPartitions(aggregate_partition).treeReduce(
        operator.add, reduce_depth
    )
    return histograms.reshape(-1, len(leaves), max_bins).swapaxes(0, 1)


def _try_split_leaf(
    tree: list[_Node], node: _Node, histogram: np.ndarray, min_samples_leaf: int
) -> bool:
    """Apply the split that reduces variance most (first on ties). Return False if none does."""
    # Histogram subtraction can leave rounding error in empty bins, which must not break ties.
    left = np.where(histogram.imag > 0, histogram, 0).cumsum(axis=1)
    right = left[:, -1:] - left
    node.tally = complex(left[0, -1])
    mean_diffs = left.real / np.maximum(left.imag, 1) - right.real / np.maximum(
        right.imag, 1
    )
    gains = np.where(
        np.minimum(left.imag, right.imag) >= min_samples_leaf, left.imag * right.imag, 0
    )
    gains *= mean_diffs**2
    best_split = np.unravel_index(
        np.argmax(gains >= gains.max() * (1 - ROUNDING_TOLERANCE)), gains.shape
    )
    if gains[best_split] == 0 or abs(
        mean_diffs[best_split]
    ) <= ROUNDING_TOLERANCE * abs(node.mean):
        return False
    node.gain, node.left = float(gains[best_split]) / node.tally.imag**2, len(tree)
    node.position, node.last_bin = map(int, best_split)
    tree += [_Node(complex(left[best_split])), _Node(complex(right[best_split]))]
    return True


def _grow(
    blocks: RDD,
    stats_fn: Callable,
    max_depth: int,
    min_samples_leaf: int,
    max_bins: int,
) -> list[_Node]:
    """Grow a tree level-wise and return its nodes, root first and parents before children."""
    tree = [_Node()]
    level_hists = {0: _aggregate_histograms(blocks, tree, [0], stats_fn, max_bins)[0]}
    for remaining_levels in reversed(range(max_depth)):
        parents = [
            n
            for n, hist in level_hists.items()
            if _try_split_leaf(tree, tree[n], hist, min_samples_leaf)
        ]
        if not parents or not remaining_levels:
            break
        children = ((tree[parent].left, tree[parent].left + 1) for parent in parents)
        siblings = [
            sorted(pair, key=lambda child: tree[child].tally.imag) for pair in children
        ]
        smaller_hists = _aggregate_histograms(
            blocks, tree, [pair[0] for pair in siblings], stats_fn, max_bins
        )
        parent_hists, level_hists = level_hists, {}
        for parent, (smaller, larger), histogram in zip(
            parents, siblings, smaller_hists
        ):
            level_hists |= {
                smaller: histogram,
                larger: parent_hists[parent] - histogram,
            }
    return tree


def _make_residual_stats_fn(tree_index: int, is_classifier: bool) -> Callable:
    """Return an executor-side function that computes per-row residual statistics for one tree."""

    def compute_stats(block, rows):
        _, targets, sample_masks, predictions = block
        residuals = 2 * targets[rows] - 1 if is_classifier else targets[rows]
        if tree_index and is_classifier:
            residuals = 4 * residuals / (1 + np.exp(2 * residuals * predictions[rows]))
        elif tree_index:
            residuals = 2 * (residuals - predictions[rows])
        return (
            (residuals + 1j) * np.unpackbits(sample_masks[tree_index])[rows]
            if len(sample_masks)
            else residuals + 1j
        )

    return compute_stats


def _add_tree_predictions(blocks: RDD, tree: Sequence[_Node], weight: float) -> RDD:
    """Return the blocks with the tree's weighted output added to each row's prediction."""
    route = _make_leaf_router(tree)
    weighted_values = [node.mean * weight for node in tree]

    def update_predictions(block):
        bins, targets, sample_masks, predictions = block
        predictions = predictions.copy()
        for leaf, rows in route(bins).items():
            predictions[rows] += weighted_values[leaf]
        return bins, targets, sample_masks, predictions

    return blocks.map(update_predictions)


def _as_mllib_tree(
    spark: SparkSession, tree: Sequence[_Node], thresholds: Sequence[np.ndarray]
) -> JavaObject:
    # PySpark does not expose MLlib's tree constructors.
    package = spark._jvm.org.apache.spark
    parse_vector = package.mllib.linalg.Vectors.parse
    variance_calculator = package.mllib.tree.impurity.VarianceCalculator
    ml_tree = package.ml.tree
    leaf_node = ml_tree.LeafNode
    internal_node = ml_tree.InternalNode
    continuous_split = ml_tree.ContinuousSplit

    def convert(node: _Node) -> JavaObject:
        # The sum of squares is not tracked: predictions and importances do not need the variance.
        count, total = node.tally.imag, node.tally.real
        impurity_stats = variance_calculator(
            parse_vector(f"[{count},{total},NaN]").toArray(), int(count)
        )
        if not node.left:
            return leaf_node(node.mean, np.nan, impurity_stats)
        split = continuous_split(
            node.position, float(thresholds[node.position][node.last_bin])
        )
        children = map(convert, tree[node.left : node.left + 2])
        return internal_node(
            node.mean, np.nan, node.gain, *children, split, impurity_stats
        )

    return package.ml.regression.DecisionTreeRegressionModel(
        convert(tree[0]), len(thresholds)
    )


def fit_boosted_trees(
    spark: SparkSession,
    learner: GBTRegressor | GBTClassifier,
    binned: RDD,
    thresholds: Sequence[np.ndarray],
) -> GBTRegressionModel | GBTClassificationModel:
    """Fit a model on the ``binned`` blocks, equivalent to fitting ``learner`` on their rows."""
    is_classifier = isinstance(learner, GBTClassifier)
    weights = [1.0, *itertools.repeat(learner.getStepSize(), learner.getMaxIter() - 1)]
    limits = (
        learner.getMaxDepth(),
        learner.getMinInstancesPerNode(),
        max(map(len, thresholds)) + 1,
    )
    blocks = binned.map(lambda block: (*block, np.zeros_like(block[1])))
    trees, persisted_rdds = [], []
    try:
        for tree_index, weight in enumerate(weights):
            persisted_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if tree_index and tree_index % CHECKPOINT_TREES == 0:
                blocks.checkpoint()
            tree = _grow(
                blocks, _make_residual_stats_fn(tree_index, is_classifier), *limits
            )
            if tree_index:
                persisted_rdds.pop(0).unpersist()
            trees.append(_as_mllib_tree(spark, tree, thresholds))
            blocks = _add_tree_predictions(blocks, tree, weight)
    finally:
        for rdd in persisted_rdds:
            rdd.unpersist()

    package = spark._jvm.org.apache.spark.ml
    java_class = package.regression.GBTRegressionModel
    if is_classifier:
        java_class = package.classification.GBTClassificationModel
    java_model = java_class(
        learner.uid,
        learner._new_java_array(trees, package.regression.DecisionTreeRegressionModel),
        learner._new_java_array(weights, spark._jvm.double),
        len(thresholds),
    )
    model = learner._copyValues(learner._create_model(java_model))
    model._transfer_params_to_java()
    return model
