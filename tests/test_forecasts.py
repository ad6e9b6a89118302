"""Tests comparing the forecasting queries with brute-force reference models."""

from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from footfall.jobs.training import tune_and_deploy
from footfall.models import tree_growth
from footfall.models.forecast import LoadModel
from footfall.models.selection import Grid
from footfall.models.trees import bootstrap_weight
from footfall.models.validation import ModelSettings
from footfall.plans import get_query_catalog, forecasts, log_sql, streams
from footfall.plans.common_sql import ON_TIME_REQUESTS_CTE
from footfall.sources import replay, tables
from tests import brute_force as brute
from tests.awkward_data import write_awkward_data
from tests.support import (
    Request,
    to_utc_datetime,
    to_sorted_rows,
    run_duckdb,
    write_data_dir,
)

close = partial(approx, rel=1e-6, abs=1e-8)


class ForecastCase:
    """A test data directory and the reference load series built from its stored requests."""

    def __init__(self, spark, data_dir):
        self.spark, self.data_dir = spark, data_dir
        self.requests = pd.read_parquet(Path(data_dir, "web_requests.parquet"))
        self.series = brute.build_load_series(self.requests)
        self.x, self.y = self.series.training()
        self.folds = 5 * np.arange(len(self.y)) // max(len(self.y), 1)

    def run(self, query, *sort_cols):
        result = query(self.spark, self.data_dir).toArrow().to_pandas()
        return result.sort_values(
            list(sort_cols) or result.columns[0], ignore_index=True
        )

    def log_series(self, sql=log_sql.PARSE_ACCESS_LOG):
        return brute.build_load_series(run_duckdb(sql, self.data_dir).to_pandas())


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return ForecastCase(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return ForecastCase(spark, write_awkward_data(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(params=["sample", "awkward"])
def case(request):
    return request.getfixturevalue(request.param)


def create_short_log_case(spark, data_dir, n_buckets):
    requests = [
        Request(100 * bucket, client_ip=f"ip{n % 3}", method="GET" if n % 4 else "POST")
        for bucket in range(n_buckets)
        for n in range(1 + bucket * 5 % 7)
    ]
    lines = [
        ("a.log", n, to_utc_datetime(r.ts_sec), r.as_line())
        for n, r in enumerate(requests)
    ]
    return ForecastCase(
        spark, write_data_dir(data_dir, web_requests=requests, raw_log=lines)
    )


def test_linear_forecast(case):
    result = case.run(forecasts.forecast_linear)
    assert list(result.bucket_start) == list(case.series.starts[4:])
    assert list(result.next_rps) == close([*case.y, np.nan], nan_ok=True)
    expected = brute.least_squares(case.x, case.y)(case.series.features())
    assert list(result.prediction) == close(expected)


def test_lasso_forecast(case):
    result = case.run(forecasts.forecast_lasso)
    assert list(result.prediction) == close([case.y.mean()] * len(result))
    expected = brute.lasso(case.x, case.y, 0.01)(case.series.features())
    assert list(result.light_prediction) == close(expected)


def test_tree_forecast_is_comparable_to_exhaustive_split_search(case):
    train_rows = case.run(forecasts.forecast_tree).dropna()
    leaf_means = train_rows.groupby("prediction").next_rps.mean()
    assert len(leaf_means) <= 16
    assert list(leaf_means) == close(list(leaf_means.index))
    reference_mse = brute.mse(brute.tree(case.x, case.y, 4)(case.x), case.y)
    assert brute.mse(train_rows.prediction, case.y) <= 1.05 * reference_mse


def test_forest_forecast_is_deterministic_and_beats_linear_on_training_data(sample):
    result = sample.run(forecasts.forecast_forest)
    assert result.equals(sample.run(forecasts.forecast_forest))
    assert result.prediction.between(sample.y.min(), sample.y.max()).all()
    linear_predictions = brute.least_squares(sample.x, sample.y)(sample.x)
    assert brute.mse(result.prediction[:-1], sample.y) < brute.mse(
        linear_predictions, sample.y
    )


def test_multi_step_forecast_is_recursive(case):
    counts = case.series.counts
    model = brute.least_squares(case.x, counts[5:])
    expected = []
    for end in range(5, len(counts) + 1):
        recent_counts = list(counts[end - 5 : end])
        for _ in range(10):
            recent_counts.append(model(brute.trailing_sums(recent_counts[-5:])))
            expected.append(recent_counts[-1][2:].sum() / 60)
    result = case.run(forecasts.multi_step_load_forecast, "bucket_start", "step")
    assert list(result.step[:10]) == list(range(1, 11))
    assert list(result.prediction) == close(expected)


def test_fits_one_model_per_backend(case):
    expected = []
    for backend, requests in case.requests.groupby("backend"):
        series = brute.build_load_series(requests)
        x, y = series.training()
        if len(y) >= 50:
            predictions = brute.least_squares(x, y)(series.features())
            train_mse = brute.mse(predictions[:-1], y)
            expected.append(
                (
                    backend,
                    len(y),
                    close(train_mse),
                    series.starts[-1],
                    close(predictions[-1]),
                )
            )
    result = case.run(forecasts.backend_load_forecasts)
    assert expected and list(result.itertuples(index=False, name=None)) == expected


def test_saved_model_scores_new_log(case):
    series = case.log_series()
    result = case.run(forecasts.score_new_log)
    assert list(result.bucket_start) == list(series.starts[4:])
    assert list(result.prediction) == close(
        brute.least_squares(case.x, case.y)(series.features())
    )


def test_saved_model_scores_streaming_log(case):
    series = case.log_series(f"WITH {ON_TIME_REQUESTS_CTE} FROM requests")
    result = case.run(streams.stream_load_forecast)
    assert list(result.bucket_start) == list(series.starts[4:])
    assert list(result.current_rps) == close(series.counts[4:, 2:].sum(axis=1) / 60)
    assert list(result.prediction) == close(
        brute.least_squares(case.x, case.y)(series.features())
    )


def test_linear_leave_one_out(case):
    expected = brute.held_out(brute.least_squares, case.x, case.y)
    result = case.run(forecasts.cross_validate_linear)
    assert list(result.held_out_prediction) == close(expected)
    assert list(result.neg_mse.unique()) == close([-brute.mse(expected, case.y)])


def fit_leave_one_out_forests(spark, x, y, n_trees=10, seed=0):
    """Return each row's mean prediction from ``n_trees`` out-of-bag trees.

    The trees are fully grown by brute force on the library's own bootstrap samples.
    """
    sample_ids = F.sequence(F.lit(1), F.lit(80))
    weights_col = F.transform(sample_ids, lambda n: bootstrap_weight(n, F.lit(seed)))
    weights = np.array(
        [row[0] for row in spark.range(4, 4 + len(y)).select(weights_col).collect()],
        int,
    )
    predictions = np.transpose(
        [brute.tree(x.repeat(n, axis=0), y.repeat(n), 30)(x) for n in weights.T]
    )
    return [
        row[row_weights == 0][:n_trees].sum() / n_trees
        for row, row_weights in zip(predictions, weights)
    ]


def test_shared_trees_have_similar_mse_to_refitted_forests(sample):
    x, y = sample.log_series().training()
    refitted_predictions = brute.held_out(brute.forest, x, y, np.arange(len(y)) % 20)
    shared_predictions = sample.run(forecasts.cross_validate).forest
    assert (
        0.7
        < brute.mse(shared_predictions, y) / brute.mse(refitted_predictions, y)
        < 1.4
    )


def test_leave_one_out_model_comparison(case):
    x, y = case.log_series().training()

    def compute_neg_mse(fit):
        return -brute.mse(brute.held_out(fit, x, y), y)

    result = case.run(forecasts.compare_load_models).iloc[0]
    assert result.n_folds == len(y)
    assert result.linear_neg_mse == close(compute_neg_mse(brute.least_squares))
    assert result.lasso_neg_mse == close(
        compute_neg_mse(partial(brute.lasso, penalty=5000))
    )
    assert result.tree_neg_mse == close(compute_neg_mse(partial(brute.tree, depth=4)))
    assert result.forest_neg_mse == close(
        -brute.mse(fit_leave_one_out_forests(case.spark, x, y), y)
    )
    assert (
        f"{result.best_model}_neg_mse"
        == result.filter(like="neg_mse").astype(float).idxmax()
    )


@pytest.mark.usefixtures("as_if_large")
def test_leave_one_out_with_nodes_too_large_for_one_task(awkward, monkeypatch):
    monkeypatch.setattr(tree_growth, "MAX_NODE_WEIGHT", 100)
    x, y = awkward.x, awkward.y
    predictions = {
        "forest": fit_leave_one_out_forests(awkward.spark, x, y),
        "lasso": brute.held_out(partial(brute.lasso, penalty=5000), x, y),
        "linear": brute.held_out(brute.least_squares, x, y),
        "tree": brute.held_out(partial(brute.tree, depth=4), x, y),
    }
    expected = [
        (model, len(y), close(-brute.mse(p, y))) for model, p in predictions.items()
    ]
    assert (
        to_sorted_rows(forecasts.compare_models(awkward.spark, awkward.data_dir))
        == expected
    )


def test_cross_validation_uses_custom_model_settings(awkward):
    x, y = awkward.x, awkward.y
    predictions = {
        "forest": fit_leave_one_out_forests(awkward.spark, x, y, n_trees=3, seed=7),
        "lasso": brute.held_out(partial(brute.lasso, penalty=0.5), x, y),
        "linear": brute.held_out(brute.least_squares, x, y),
        "tree": brute.held_out(partial(brute.tree, depth=2), x, y),
    }
    expected = [
        (model, len(y), close(-brute.mse(p, y))) for model, p in predictions.items()
    ]
    settings = ModelSettings(penalty=0.5, depth=2, n_trees=3, seed=7)
    assert (
        to_sorted_rows(
            forecasts.compare_models(awkward.spark, awkward.data_dir, settings)
        )
        == expected
    )


def test_tuning_saves_best_model_and_forecasts_new_log(awkward, tmp_path):
    spark, x, y = awkward.spark, awkward.x, awkward.y
    log_path = replay.write_temp_log_files(tables.raw_log(spark, awkward.data_dir))
    history_df = tables.web_requests(spark, awkward.data_dir)
    grid = Grid([5000.0, 0.05], [2, 4], [10])
    result = tune_and_deploy(history_df, log_path, str(tmp_path), grid).toPandas()

    test_x, test_y = awkward.log_series().training()
    fit_functions = [
        brute.least_squares,
        *(partial(brute.lasso, penalty=p) for p in grid.penalties),
    ]
    fit_functions += [partial(brute.tree, depth=depth) for depth in grid.depths]
    for row, fit in zip(result.itertuples(), fit_functions):
        assert row.cv_mse == close(
            brute.mse(brute.held_out(fit, x, y, awkward.folds), y)
        )
        assert row.test_mse == close(brute.mse(fit(x, y)(test_x), test_y))
    assert list(result.model) == ["linear", "lasso", "lasso", "tree", "tree", "forest"]
    assert list(result.candidate[result.is_best]) == [
        best_index := result.cv_mse.idxmin()
    ]
    assert (
        LoadModel.load(spark, str(tmp_path / "model")).candidate
        == grid.candidates[best_index]
    )
    saved_forecasts = pd.read_parquet(tmp_path / "forecasts")
    assert brute.mse(saved_forecasts.prediction, saved_forecasts.next_rps) == close(
        result.test_mse[best_index]
    )


def test_blocked_model_comparison(case):
    def neg_mse_by_fold(fit):
        squared_errors = (brute.held_out(fit, case.x, case.y, case.folds) - case.y) ** 2
        return -pd.Series(squared_errors).groupby(case.folds).mean().to_numpy()

    result = case.run(forecasts.blocked_model_comparison)
    assert list(result.n_test) == list(np.bincount(case.folds))
    fold_offsets = case.folds.searchsorted(range(5))
    assert list(result.first_bucket) == list(case.series.starts[4 + fold_offsets])
    assert list(result.linear_neg_mse) == close(neg_mse_by_fold(brute.least_squares))
    assert list(result.lasso_neg_mse) == close(
        neg_mse_by_fold(partial(brute.lasso, penalty=5000))
    )
    assert list(result.tree_neg_mse) == close(
        neg_mse_by_fold(partial(brute.tree, depth=4))
    )
    assert (
        0.7 < result.forest_neg_mse.mean() / neg_mse_by_fold(brute.forest).mean() < 1.4
    )


def test_fold_count_is_configurable(awkward):
    result = awkward.run(partial(forecasts.blocked_model_comparison, n_folds=3))
    assert list(result.fold) == [0, 1, 2]
    assert result.n_test.sum() == len(awkward.y)


def test_window_selection(case):
    training_sets = [case.series.training(window) for window in range(1, 11)]
    scores = [
        -brute.mse(brute.held_out(brute.least_squares, x, y), y)
        for x, y in training_sets
    ]
    result = case.run(forecasts.feature_window_selection)
    assert list(result.n_folds) == [len(y) for _, y in training_sets]
    assert list(result.neg_mse) == close(scores)
    assert list(result.window_size[result.is_best]) == [np.argmax(scores) + 1]


def test_penalty_search(case):
    result = case.run(forecasts.lasso_penalty_search)
    assert list(result.penalty) == [5000 / 10**step for step in range(8)]
    for row in result.itertuples():
        fit = partial(brute.lasso, penalty=row.penalty)
        cv_predictions = brute.held_out(fit, case.x, case.y, case.folds)
        assert row.cv_mse == close(brute.mse(cv_predictions, case.y))
        assert row.train_mse == close(brute.mse(fit(case.x, case.y)(case.x), case.y))
    assert list(result.step[result.is_best]) == [result.cv_mse.idxmin()]


def test_walk_forward_trains_only_on_completed_target_buckets(case):
    hours = case.series.starts[4:-1] // 3600 * 3600
    target_starts = case.series.starts[5:]
    expected = []
    for hour in np.unique(hours):
        test_mask, train_mask = hours == hour, target_starts <= hour - 60
        if train_mask.sum() >= 100:
            model = brute.least_squares(case.x[train_mask], case.y[train_mask])
            predictions = (
                model(case.x[test_mask]),
                case.x[test_mask, 2:4].sum(axis=1) / 60,
            )
            expected_mses = (
                close(brute.mse(y_pred, case.y[test_mask])) for y_pred in predictions
            )
            expected.append((hour, train_mask.sum(), test_mask.sum(), *expected_mses))
    result = case.run(forecasts.walk_forward_backtest)
    assert expected and list(result.itertuples(index=False, name=None)) == expected


@pytest.mark.parametrize("n_buckets", [7, 12])
def test_fewer_rows_than_features(spark, tmp_path, n_buckets):
    case = create_short_log_case(spark, tmp_path, n_buckets)
    cv_predictions = brute.held_out(brute.least_squares, case.x, case.y)
    assert list(case.run(forecasts.cross_validate_linear).held_out_prediction) == close(
        cv_predictions
    )
    scores = case.run(forecasts.compare_load_models).iloc[0]
    assert scores.linear_neg_mse == close(-brute.mse(cv_predictions, case.y))
    assert scores.notna().all()
    window_scores = case.run(forecasts.feature_window_selection)
    assert list(window_scores.n_folds) == [
        max(n_buckets - window, 0) for window in range(1, 11)
    ]
    assert list(window_scores.neg_mse.notna()) == list(window_scores.n_folds >= 2)


def test_one_training_row_can_be_fitted_but_not_validated(spark, tmp_path):
    case = create_short_log_case(spark, tmp_path, 6)
    for query in (
        forecasts.forecast_linear,
        forecasts.forecast_tree,
        forecasts.forecast_forest,
    ):
        assert list(case.run(query).prediction) == close([case.y[0]] * 2)
    assert case.run(forecasts.cross_validate_linear).empty
    assert case.run(forecasts.blocked_model_comparison).empty
    assert to_sorted_rows(forecasts.compare_load_models(spark, case.data_dir)) == [
        (1, *[None] * 5)
    ]


FORECAST_QUERIES = [
    *(
        name
        for name, query in get_query_catalog().items()
        if query.__module__ == forecasts.__name__
    ),
    "stream_load_forecast",
]


@pytest.mark.parametrize("name", FORECAST_QUERIES)
def test_handles_empty_training_set(spark, tmp_path, name):
    expected = {
        "compare_load_models": [(0, *[None] * 5)],
        "feature_window_selection": [
            (w, max(2 - w, 0), None, False) for w in range(1, 11)
        ],
    }
    result = get_query_catalog()[name](
        spark, create_short_log_case(spark, tmp_path, 2).data_dir
    )
    assert to_sorted_rows(result) == to_sorted_rows(expected.get(name, []))
