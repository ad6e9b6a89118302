"""Slow, obvious, single-machine versions of the load features and models."""

from typing import NamedTuple

import numpy as np
import pandas as pd


class LoadSeries(NamedTuple):
    """Bucket start times and per-bucket counts of users, user-backend pairs, non-GETs and GETs."""

    starts: np.ndarray
    counts: np.ndarray

    def features(self, window: int = 5) -> np.ndarray:
        """Return one feature row per bucket with a full window, including the last bucket."""
        window_ends = range(window, len(self.counts) + 1)
        rows = [trailing_sums(self.counts[end - window : end]) for end in window_ends]
        return np.reshape(rows, (-1, 4 * window))

    def training(self, window: int = 5) -> tuple[np.ndarray, np.ndarray]:
        return self.features(window)[:-1], self.counts[window:, 2:].sum(axis=1) / 60


def trailing_sums(buckets) -> np.ndarray:
    return np.cumsum(np.array(buckets, float)[::-1], axis=0).ravel()


def build_load_series(requests: pd.DataFrame, bucket_seconds: int = 60) -> LoadSeries:
    starts, buckets = [], []
    for request in requests.sort_values("ts_sec").itertuples():
        if not starts or request.ts_sec >= starts[-1] + bucket_seconds:
            starts.append(request.ts_sec)
            buckets.append([])
        buckets[-1].append(request)
    counts = [
        (
            len({r.client_ip for r in bucket}),
            len({(r.client_ip, r.backend) for r in bucket}),
            sum(r.method != "GET" for r in bucket),
            sum(r.method == "GET" for r in bucket),
        )
        for bucket in buckets
    ]
    return LoadSeries(np.array(starts), np.reshape(counts, (-1, 4)))


def least_squares(x: np.ndarray, y: np.ndarray):
    x_mean, y_mean = x.mean(axis=0), y.mean(axis=0)
    weights = np.linalg.pinv(x - x_mean, rcond=1e-11) @ (y - y_mean)
    return lambda rows: y_mean + (rows - x_mean) @ weights


def lasso(x: np.ndarray, y: np.ndarray, penalty: float):
    """Fit a lasso by accelerated proximal gradient descent with restarts, until convergence."""
    x_mean = x.mean(axis=0)
    gram = np.cov(x.T, bias=True)
    xy_cov = (x - x_mean).T @ (y - y.mean()) / len(y)
    step_size = 1 / max(np.linalg.norm(gram, 2), 1e-9)
    weights = np.zeros_like(xy_cov)
    lookahead = np.zeros_like(xy_cov)
    momentum_steps = 0
    for _ in range(500_000):
        unshrunk_weights = lookahead + step_size * (xy_cov - gram @ lookahead)
        new_weights = np.sign(unshrunk_weights) * np.maximum(
            abs(unshrunk_weights) - step_size * penalty, 0
        )
        if abs(new_weights - lookahead).max() <= 1e-14 * abs(new_weights).max():
            break
        momentum_steps = (
            0
            if (lookahead - new_weights) @ (new_weights - weights) > 0
            else momentum_steps + 1
        )
        weights, lookahead = new_weights, new_weights + momentum_steps / (
            momentum_steps + 3
        ) * (new_weights - weights)
    return lambda rows: y.mean() + (rows - x_mean) @ new_weights


def tree(x: np.ndarray, y: np.ndarray, depth: int):
    """Fit a greedy regression tree, evaluating every split threshold."""
    best_gain, best_split = 1e-9, None
    left_sizes = np.arange(1, len(y))
    for feature in range(x.shape[1] if depth and len(y) > 1 else 0):
        order = np.argsort(x[:, feature])
        values = x[order, feature]
        residual_sums = np.cumsum(y[order] - y.mean())[:-1]
        gains = (
            residual_sums**2 / left_sizes + residual_sums**2 / left_sizes[::-1]
        ) * (np.diff(values) > 0)
        split_index = gains.argmax()
        if gains[split_index] > best_gain * (1 + 1e-9):
            best_gain = gains[split_index]
            best_split = (feature, values[split_index : split_index + 2].mean())
    if best_split is None:
        return lambda rows: np.full(len(rows), y.mean())
    feature, threshold = best_split
    is_left = x[:, feature] <= threshold
    left_tree = tree(x[is_left], y[is_left], depth - 1)
    right_tree = tree(x[~is_left], y[~is_left], depth - 1)
    return lambda rows: np.where(
        rows[:, feature] <= threshold, left_tree(rows), right_tree(rows)
    )


def forest(x: np.ndarray, y: np.ndarray):
    bootstrap_samples = np.random.default_rng(0).integers(len(y), size=(10, len(y)))
    trees = [tree(x[sample], y[sample], 30) for sample in bootstrap_samples]
    return lambda rows: np.mean([predict(rows) for predict in trees], axis=0)


def held_out(
    fit, x: np.ndarray, y: np.ndarray, folds: np.ndarray | None = None
) -> np.ndarray:
    """Return out-of-fold predictions, using leave-one-out cross-validation by default."""
    folds = np.arange(len(y)) if folds is None else folds
    predictions = np.empty(len(y))
    for fold in np.unique(folds):
        is_test = folds == fold
        predictions[is_test] = fit(x[~is_test], y[~is_test])(x[is_test])
    return predictions


def mse(predictions: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean((np.asarray(predictions) - y) ** 2))
