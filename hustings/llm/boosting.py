"""Histogram-based gradient-boosted trees for logistic loss, aggregated over all rows with Spark.

Scanning the data is the expensive step on a cluster, so tree construction is pipelined: each pass
adds a level to every unfinished tree, completes the oldest and starts a new one. Fitting takes one
pass per tree instead of one per level. A tree's final splits and all its leaf values use gradients
that reflect every preceding tree; only its upper splits use stale gradients.

Gradients are summed as fixed-point integers, so the model is independent of row order and
partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIXED_POINT_SCALE = 1 << 20


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for ``n_trees`` trees of ``depth`` levels, with up to ``n_bins`` bins per feature.

    A leaf's value is ``learning_rate`` times the Newton step, with ``l2`` added to the Hessian. A
    split must give each child a Hessian of at least ``min_hessian`` and reduce the loss by at least
    ``min_gain``.
    """

    n_trees: int = 32
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.3
    l2: float = 1.0
    min_hessian: float = 0.5
    min_gain: float = 1.0


@dataclass(frozen=True, eq=False)
class BoostedTrees:
    """Complete binary trees stored as arrays, one row per tree; node k has children 2k and 2k + 1.

    A row goes to the right child if its value of ``feature`` exceeds ``threshold``. Unsplit nodes
    have an infinite threshold. ``value`` holds the leaf log odds.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def reached(
        self, features: np.ndarray, trees: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the within-level index of the node reached at ``depth``, for each row and tree."""
        nodes = np.ones((len(features), len(trees)), np.intp)
        for _ in range(depth):
            flat_idx = trees * self.feature.shape[1] + nodes
            values = np.take_along_axis(features, self.feature.take(flat_idx), axis=1)
            nodes = 2 * nodes + (values > self.threshold.take(flat_idx))
        return nodes - (1 << depth)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        trees = np.arange(len(self.value))
        depth = self.value.shape[1].bit_length() - 1
        log_odds = self.base + self.value[
            trees, self.reached(features, trees, depth)
        ].sum(axis=1)
        return 0.5 + 0.5 * np.tanh(log_odds / 2)


def as_matrix(list_array: pa.Array, n_columns: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, n_columns)


def fit_boosted_trees(
    train_df: DataFrame, n_features: int, config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Fit on materialized rows of ``features`` (an array of small integers) and ``target`` in [0, 1].

    With empty input, the model always predicts 0.5.
    """
    bin_edges, prior = _compute_bin_edges_and_prior(train_df, n_features, config.n_bins)
    shape = (config.n_trees, 1 << config.depth)
    model = BoostedTrees(
        prior, np.zeros(shape, np.intp), np.full(shape, np.inf), np.zeros(shape)
    )
    for step in range(config.n_trees + config.depth - 1):
        level_by_tree = {
            step - k: k for k in range(config.depth) if 0 <= step - k < config.n_trees
        }
        histograms = _build_histograms(train_df, model, bin_edges, level_by_tree)
        for tree, level in level_by_tree.items():
            nodes = slice(1 << level, 2 << level)
            feature, split_bin, child_sums = _find_best_splits(
                histograms[nodes], config
            )
            model.feature[tree, nodes], model.threshold[tree, nodes] = (
                feature,
                bin_edges[feature, split_bin],
            )
            if level == config.depth - 1:
                gradient, hessian = child_sums.reshape(-1, 2).T
                model.value[tree] = (
                    -config.learning_rate * gradient / (hessian + config.l2)
                )
    return model


def _compute_bin_edges_and_prior(
    train_df: DataFrame, n_features: int, n_bins: int
) -> tuple[np.ndarray, float]:
    """Compute each feature's upper bin edges from exact quantiles, and the prior log odds.

    A feature has at most 65,536 distinct values, which bounds the counts collected to the driver.
    """
    exploded_df = train_df.select(
        "target", F.posexplode("features").alias("feature", "value")
    )
    counts_df = exploded_df.groupBy("feature", "value").agg(
        F.count("*"), F.sum(F.round(F.col("target") * _FIXED_POINT_SCALE).cast("long"))
    )
    table = counts_df.toArrow().sort_by("value")
    feature, value, n_rows, target_sums = (
        column.to_numpy() for column in table.columns
    )
    bin_edges = np.full((n_features, n_bins), np.inf)
    for feature_idx in np.unique(feature):
        edges = value[feature == feature_idx]
        cum_counts = n_rows[feature == feature_idx].cumsum()
        if len(edges) >= n_bins:
            edges = np.unique(
                edges[
                    cum_counts.searchsorted(
                        cum_counts[-1] * np.arange(1, n_bins) / n_bins
                    )
                ]
            )
        bin_edges[feature_idx, : len(edges)] = edges
    n_positive = target_sums[feature == 0].sum() / _FIXED_POINT_SCALE
    n_total = n_rows[feature == 0].sum()
    return bin_edges, float(np.log((n_positive + 1) / (n_total - n_positive + 1)))


def _build_histograms(
    train_df: DataFrame,
    model: BoostedTrees,
    bin_edges: np.ndarray,
    level_by_tree: dict[int, int],
) -> np.ndarray:
    """Sum gradients and Hessians by node, feature and bin, for each tree at its current level.

    Every tree in ``level_by_tree`` is at a different level, so a node index also identifies its tree.
    """
    n_cells = model.value.shape[1] * bin_edges.size

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, n_cells), np.int64)
        for batch in batches:
            features = as_matrix(batch["features"], len(bin_edges))
            probs = model.probabilities(features)
            grad_hess = np.stack(
                [probs - batch["target"].to_numpy(), probs * (1 - probs)]
            )
            weights = np.rint(grad_hess * _FIXED_POINT_SCALE).repeat(
                len(bin_edges), axis=1
            )
            bins = np.stack(
                [np.searchsorted(*pair) for pair in zip(bin_edges, features.T)], axis=1
            )
            bins += np.arange(len(bin_edges)) * bin_edges.shape[1]
            for tree, level in level_by_tree.items():
                nodes = (1 << level) + model.reached(features, np.array([tree]), level)
                cells = (nodes * bin_edges.size + bins).ravel()
                sums += np.array(
                    [np.bincount(cells, w, n_cells) for w in weights], np.int64
                )
        nonzero_cells = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_cells, *sums[:, nonzero_cells]], ["cell", "gradient", "hessian"]
        )

    partial_df = train_df.mapInArrow(
        aggregate_partition, "cell long, gradient long, hessian long"
    )
    cell, *totals = (
        partial_df.groupBy("cell").sum("gradient", "hessian").toArrow().columns
    )
    histograms = np.zeros((n_cells, 2))
    histograms[cell.to_numpy()] = np.stack(totals, axis=1) / _FIXED_POINT_SCALE
    return histograms.reshape(-1, *bin_edges.shape, 2)


def _find_best_splits(
    histograms: np.ndarray, config: BoostingConfig
) -> tuple[np.ndarray, ...]:
    """Return each node's best split feature and bin, and its children's gradient and Hessian sums.

    Ties go to the lowest feature index, then the lowest bin. An unsplit node gets the last bin,
    which leaves its right child empty.
    """

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[..., 0] ** 2 / (sums[..., 1] + config.l2) / 2

    left = histograms.cumsum(axis=2)
    right = left[:, :, -1:] - left
    gain = score(left) + score(right) - score(left + right)
    gain[np.minimum(left, right)[..., 1] < config.min_hessian] = -np.inf
    nodes = np.arange(len(histograms))
    n_bins = histograms.shape[2]
    feature, split_bin = np.divmod(gain.reshape(len(nodes), -1).argmax(axis=1), n_bins)
    split_bin[gain[nodes, feature, split_bin] < config.min_gain] = n_bins - 1
    return (
        feature,
        split_bin,
        np.stack([child[nodes, feature, split_bin] for child in (left, right)], axis=1),
    )
