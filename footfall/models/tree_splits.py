"""The split criterion that :mod:`footfall.models.tree_growth` uses for nodes of every size."""

from typing import NamedTuple

import numpy as np

LEAF = -1

_CELLS_PER_STEP = 2**13

# A gain below this fraction of a node's squared label sum is treated as floating-point noise.
_MIN_GAIN = 1e-20

# Relative tolerance that widens the gain bounds to allow for rounding error.
_GAIN_TOLERANCE = 1e-6


class Rows(NamedTuple):
    """Features, labels and integer-valued weights."""

    x: np.ndarray
    y: np.ndarray
    weight: np.ndarray

    def take(self, index: np.ndarray | slice) -> "Rows":
        """Select rows by index array, boolean mask or slice."""
        return Rows(self.x[index], self.y[index], self.weight[index])


class Bins(NamedTuple):
    """A node's training rows, aggregated and sorted by feature and then value."""

    feature: np.ndarray
    value: np.ndarray
    weight: np.ndarray
    total: np.ndarray


class Splits(NamedTuple):
    """For each query, the best split of its node (or ``LEAF``) and the node's mean label.

    The left and right weights include the query's held-out row.
    """

    feature: np.ndarray
    threshold: np.ndarray
    prediction: np.ndarray
    gain: np.ndarray
    left_weight: np.ndarray
    right_weight: np.ndarray


class NodeVisits(NamedTuple):
    """Visited nodes: one entry per internal node, with an arbitrary query, and per query at a leaf."""

    question: np.ndarray
    position: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    prediction: np.ndarray


def traverse_tree(train: Rows, queries: Rows, depth: int, position: int) -> NodeVisits:
    """Route the queries from a node to their leaves, computing splits along the way."""
    visits = []
    stack = [(train, np.arange(len(queries.y)), depth, position)]
    while stack:
        rows, query_idx, remaining_depth, position = stack.pop()
        splits = find_best_splits(
            _build_exact_bins(rows), queries.take(query_idx), remaining_depth
        )
        emit_mask = (splits.feature == LEAF) | (query_idx == query_idx[0])
        visits.append(
            [
                field[emit_mask]
                for field in (query_idx, np.full(len(query_idx), position), *splits[:3])
            ]
        )

        goes_right = queries.x[query_idx, splits.feature] > splits.threshold
        for feature, threshold, is_right in set(
            zip(splits.feature, splits.threshold, goes_right)
        ):
            if feature != LEAF:
                same_split = (splits.feature == feature) & (
                    splits.threshold == threshold
                )
                child_rows = rows.take((rows.x[:, feature] > threshold) == is_right)
                child = 2 * position + int(is_right)
                stack.append(
                    (
                        child_rows,
                        query_idx[same_split & (goes_right == is_right)],
                        remaining_depth - 1,
                        child,
                    )
                )
    return NodeVisits(*map(np.concatenate, zip(*visits)))


def find_best_splits(bins: Bins, queries: Rows, remaining_depth: int) -> Splits:
    """For each query, find the split that minimizes squared error with its own row held out.

    Removing one row barely changes most gains, so few candidate splits can be optimal for a batch
    of similar queries. Batches are bisected by label, and their candidates pruned, until few remain
    to score. This keeps the cost roughly linear in the node size.
    """
    scorer = _SplitCandidates(bins)
    all_candidates = np.arange(len(bins.value) if remaining_depth > 0 else 1)
    if not queries.weight.any():
        shared_split = scorer.best_of(
            all_candidates, queries.take(slice(1)), remaining_depth
        )
        return Splits(*(field.repeat(len(queries.y)) for field in shared_split))

    label_order = queries.y.argsort()
    weights = queries.weight[label_order]
    stack = [
        (label_order[weights == weight], all_candidates)
        for weight in np.unique(weights)
    ]
    batches, batch_splits = [], []
    while stack:
        batch, candidates = stack.pop()
        candidates = scorer.contenders(candidates, queries.take(batch))
        if len(batch) > 1 and len(batch) * len(candidates) > _CELLS_PER_STEP:
            stack += [(half, candidates) for half in np.array_split(batch, 2)]
        else:
            batches.append(batch)
            batch_splits.append(
                scorer.best_of(candidates, queries.take(batch), remaining_depth)
            )
    original_order = np.concatenate(batches).argsort()
    return Splits(
        *(np.concatenate(field)[original_order] for field in zip(*batch_splits))
    )


class _SplitCandidates:
    """A node's candidate splits, one after each bin, with cumulative left weights and label sums."""

    def __init__(self, bins: Bins):
        self.bins = bins
        is_first_feature = bins.feature == 0
        self.weight = bins.weight[is_first_feature].sum()
        self.total = bins.total[is_first_feature].sum()
        self.left_weight = bins.weight.cumsum() - bins.feature * self.weight
        self.left_total = bins.total.cumsum() - bins.feature * self.total

    def contenders(self, candidates: np.ndarray, batch: Rows) -> np.ndarray:
        """Prune candidates that cannot be optimal for any held-out row of an equal-weight batch.

        On either side of a split, the signed square root of the gain is linear in the held-out
        label. It is therefore bounded by its values at the batch's minimum and maximum labels, on
        each side where the batch has rows.
        """
        holdout_weight = batch.weight[0]
        label_bounds = np.array([batch.y.min(), batch.y.max()]).reshape(2, 1, 1)
        x_bounds = np.stack([batch.x.min(axis=0), batch.x.max(axis=0)])
        holdout_left = (
            x_bounds[:, self.bins.feature[candidates]] <= self.bins.value[candidates]
        ) * holdout_weight
        contrast, balance = self._without(
            candidates, holdout_weight, label_bounds, holdout_left
        )
        roots = contrast / np.sqrt(np.where(balance > 0, balance, np.inf))
        lower_bounds = np.where(roots[0] * roots[1] > 0, abs(roots).min(axis=0), 0).min(
            axis=0
        )
        keep_mask = abs(roots).max(axis=(0, 1)) > lower_bounds.max() * (
            1 - _GAIN_TOLERANCE
        )
        keep_mask[0] = True
        return candidates[keep_mask]

    def best_of(
        self, candidates: np.ndarray, queries: Rows, remaining_depth: int
    ) -> Splits:
        """Return each query's highest-gain candidate split, taking the first on ties."""
        bins, (x, y, holdout_weight) = self.bins, queries
        holdout_left = (
            x[:, bins.feature[candidates]] <= bins.value[candidates]
        ) * holdout_weight[:, None]
        contrast, balance = self._without(
            candidates, holdout_weight[:, None], y[:, None], holdout_left
        )
        gains = contrast**2 / np.where(balance > 0, balance, np.inf)
        best = candidates[gains.argmax(axis=1)]
        gain = gains.max(axis=1)

        # The threshold is the midpoint to the next value, skipping a bin with only the held-out row.
        holdout_value = x[np.arange(len(y)), bins.feature[best]]
        next_bin = np.minimum(best + 1, len(bins.value) - 1)
        is_next_empty = (bins.value[next_bin] == holdout_value) & (
            bins.weight[next_bin] == holdout_weight
        )
        threshold = (
            bins.value[best] + bins.value.take(next_bin + is_next_empty, mode="clip")
        ) / 2
        left_weight = self.left_weight[best] + holdout_weight * (
            is_next_empty & (holdout_value <= threshold)
        )

        total = self.total - holdout_weight * y
        should_split = (remaining_depth > 0) & (gain > _MIN_GAIN * total**2)
        feature = np.where(should_split, bins.feature[best], LEAF)
        mean = total / (self.weight - holdout_weight)
        return Splits(
            feature, threshold, mean, gain, left_weight, self.weight - left_weight
        )

    def _without(
        self, candidates, holdout_weight, label, holdout_left
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms of each candidate's gain, ``contrast**2 / balance``, with a row held out.

        ``holdout_left`` is the part of the held-out weight that lies left of the split.
        """
        weight = self.weight - holdout_weight
        total = self.total - holdout_weight * label
        left_weight = self.left_weight[candidates] - holdout_left
        left_total = self.left_total[candidates] - holdout_left * label
        return left_total * weight - left_weight * total, left_weight * (
            weight - left_weight
        )


def _group_by_weight_and_residual(queries: Rows) -> list[np.ndarray]:
    """Group query indices by weight and by log-scale distance from the median label."""
    residual = queries.y - np.median(queries.y)
    scale = 3 * np.median(abs(residual)) + 1
    distance = np.sign(residual) * np.floor(np.log2(1 + abs(residual) / scale))
    order = np.lexsort((distance, queries.weight))
    is_boundary = (np.diff(distance[order]) != 0) | (
        np.diff(queries.weight[order]) != 0
    )
    return np.split(order, np.flatnonzero(is_boundary) + 1)


def _build_exact_bins(rows: Rows) -> Bins:
    order = rows.x.T.argsort(axis=1)
    values = np.sort(rows.x.T, axis=1)
    is_bin_start = np.ones(values.shape, bool)
    is_bin_start[:, 1:] = values[:, 1:] > values[:, :-1]
    starts = np.flatnonzero(is_bin_start)
    weights = np.add.reduceat(rows.weight[order.ravel()], starts)
    totals = np.add.reduceat((rows.weight * rows.y)[order.ravel()], starts)
    return Bins(starts // len(rows.y), values[is_bin_start], weights, totals)
