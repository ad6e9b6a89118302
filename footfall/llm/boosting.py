"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. ``l2`` regularizes leaf values; ``min_gain`` is the minimum split gain."""

    n_trees: int = 80
    depth: int = 4
    n_bins: int = 128
    learning_rate: float = 0.15
    l2: float = 1.0
    min_gain: float = 1.0


class TreeEnsemble(NamedTuple):
    """An ensemble of complete binary trees, with one tree per row of each array.

    Node ``i`` routes a sample to node ``2i + 2`` if its feature value exceeds the threshold, and
    to ``2i + 1`` otherwise. A node that does not split has an infinite threshold. A sample's
    log-odds is the sum of the ``leaves`` it reaches.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, vectorized over samples and trees at each level."""
        n_trees, n_internal = self.features.shape
        tree_idx = np.arange(n_trees)
        sample_idx = np.arange(len(samples))[:, None]
        node_idx = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            goes_right = (
                samples[sample_idx, self.features[tree_idx, node_idx]]
                > self.thresholds[tree_idx, node_idx]
            )
            node_idx = 2 * node_idx + 1 + goes_right
        return _sigmoid(self.leaves[tree_idx, node_idx - n_internal].sum(axis=1))


def fit_ensemble(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> TreeEnsemble:
    """Fit trees to minimize log loss on labels in [0, 1]. With no samples, predictions are 0.5."""
    edges = np.stack([_bin_edges(column, params.n_bins) for column in samples.T])
    bins = np.stack([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    n_internal = 2**params.depth - 1
    ensemble = TreeEnsemble(
        np.zeros((params.n_trees, n_internal), np.intp),
        np.zeros((params.n_trees, n_internal)),
        np.zeros((params.n_trees, n_internal + 1)),
    )
    log_odds = np.zeros(len(samples))
    for features, thresholds, leaves in zip(*ensemble):
        probs = _sigmoid(log_odds)
        residuals, hessians = labels - probs, probs * (1 - probs)
        node_idx = np.zeros(len(samples), np.intp)
        for n_nodes in 2 ** np.arange(params.depth):
            split_feature, split_bin = _find_best_splits(
                bins, node_idx, n_nodes, residuals, hessians, params
            )
            features[n_nodes - 1 : 2 * n_nodes - 1] = split_feature
            thresholds[n_nodes - 1 : 2 * n_nodes - 1] = edges[split_feature, split_bin]
            node_idx = 2 * node_idx + (
                bins[split_feature[node_idx], np.arange(len(samples))]
                > split_bin[node_idx]
            )
        residual_sums, hessian_sums = (
            np.bincount(node_idx, x, len(leaves)) for x in (residuals, hessians)
        )
        leaves[:] = params.learning_rate * residual_sums / (hessian_sums + params.l2)
        log_odds += leaves[node_idx]
    return ensemble


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges, midway between each quantile and the next value; the last is inf."""
    edges = np.full(n_bins, np.inf)
    if len(values):
        distinct_values = np.append(np.unique(values), np.inf)
        quantiles = np.unique(
            np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
        )
        next_values = distinct_values[
            np.searchsorted(distinct_values, quantiles, side="right")
        ]
        edges[: len(quantiles)] = (quantiles + next_values) / 2
    return edges


def _find_best_splits(
    bins: np.ndarray,
    node_idx: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    n_bins = params.n_bins
    flat_bins = bins + node_idx * n_bins

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = np.stack(
            [np.bincount(indices, values, n_nodes * n_bins) for indices in flat_bins]
        )
        return histograms.reshape(-1, n_nodes, n_bins).swapaxes(0, 1).cumsum(axis=2)

    def node_score(residual_sums: np.ndarray, hessian_sums: np.ndarray) -> np.ndarray:
        return residual_sums**2 / (hessian_sums + params.l2)

    left_sums = np.stack(
        [cumulative_histograms(residuals), cumulative_histograms(hessians)]
    )
    totals = left_sums[..., -1:]
    gains = (
        node_score(*left_sums) + node_score(*(totals - left_sums)) - node_score(*totals)
    ).reshape(n_nodes, -1)
    split_feature, split_bin = np.divmod(gains.argmax(axis=1), n_bins)
    return split_feature, np.where(
        gains.max(axis=1) >= params.min_gain, split_bin, n_bins - 1
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
