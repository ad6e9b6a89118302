"""Trees and forests try every threshold at every size, and leave-one-out stays about linear."""

from functools import partial
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from footfall.models import tree_growth, tree_splits
from footfall.models.forecast import ModelCandidate, LoadModel, tree_forecast
from footfall.models.tree_splits import LEAF, Rows, traverse_tree
from footfall.models.trees import Trees
from footfall.operators.load import feature_names
from footfall.sources.formats import create_literal_table
from tests import brute_force as brute


def generate_traffic(
    n_buckets: int, surge: slice, factor: float
) -> tuple[np.ndarray, np.ndarray]:
    """Features and targets of a made-up daily wave with one surge."""
    level = 1.5 + np.sin(np.arange(n_buckets) * 2 * np.pi / 1440)
    level[surge] *= factor
    counts = np.random.default_rng(0).poisson(np.outer(level, [3e4, 4e4, 2e4, 2e5]))
    return brute.LoadSeries(np.arange(n_buckets), counts).training()


def create_features_df(spark, folder, x, y):
    rows = pd.DataFrame(x, columns=feature_names(5)).assign(
        next_rps=y, bucket_no=range(len(y))
    )
    rows.to_parquet(folder / "features.parquet")
    return spark.read.parquet(str(folder / "features.parquet"))


def predictions(rows) -> np.ndarray:
    return (
        rows.select("bucket_no", "prediction")
        .toArrow()
        .sort_by("bucket_no")[1]
        .to_numpy()
    )


@pytest.mark.parametrize(
    "node_limit", [1000, 30, 1], ids=["roots only", "mixed", "all in Spark"]
)
def test_one_descent_equals_a_tree_without_each_row(spark, monkeypatch, node_limit):
    monkeypatch.setattr(tree_growth, "MAX_NODE_WEIGHT", node_limit)
    monkeypatch.setattr(tree_growth, "QUESTIONS_PER_TASK", 50)
    chance = np.random.default_rng(1)
    x = chance.integers(0, 200, (120, 3)).astype(float)
    y = x[:, 0] * 3 + (x[:, 1] > 90) * 400 + chance.integers(0, 300, len(x))
    x += 1e6
    rows = create_literal_table(
        spark,
        [(0, 3, n, list(x[n]), y[n], 1.0) for n in range(len(y))],
        "tree INT, depth INT, id BIGINT, features ARRAY<DOUBLE>, label DOUBLE, weight DOUBLE",
    )
    leaves = tree_growth.grow_trees(rows, rows).where(f"feature = {LEAF}").collect()
    expected = brute.held_out(partial(brute.tree, depth=3), x, y)
    assert {leaf.id: leaf.prediction for leaf in leaves} == approx(
        dict(enumerate(expected))
    )


@pytest.mark.parametrize("seed", range(12))
def test_no_best_cut_is_pruned_among_ties_and_outliers(seed):
    chance = np.random.default_rng(seed)
    x = chance.integers(0, [4, 30, 1000], (90, 3)).astype(float)
    y = np.rint(chance.pareto(1 + seed % 3, len(x)) * 1000 + x[:, 1] * (seed % 2) * 50)
    rows = Rows(x, y, np.ones(len(y)))
    steps = traverse_tree(rows, rows, 3, 1)
    leaves = steps.feature == LEAF
    found = steps.prediction[leaves][steps.question[leaves].argsort()]
    assert found == approx(brute.held_out(partial(brute.tree, depth=3), x, y))


def test_leave_one_out_scores_few_cuts_for_each_row():
    def scores_per_row(n_buckets: int) -> float:
        x, y = generate_traffic(n_buckets, slice(700, 704), 200)
        rows = Rows(x, np.rint(60 * y), np.ones(len(y)))
        best_of = tree_splits._SplitCandidates.best_of
        with patch.object(
            tree_splits._SplitCandidates, "best_of", autospec=True, side_effect=best_of
        ) as spy:
            traverse_tree(rows, rows, 4, 1)
        return sum(
            len(call.args[1]) * len(call.args[2].y) for call in spy.mock_calls
        ) / len(y)

    # Scoring every cut would take some 300,000 scores for each of 8,000 rows.
    assert scores_per_row(2000) < 1000 and scores_per_row(8000) < 1000


def test_a_tree_isolates_a_short_spike_in_thirty_days(spark, tmp_path):
    x, y = generate_traffic(30 * 1440, slice(20_000, 20_004), 200)
    found = predictions(tree_forecast(create_features_df(spark, tmp_path, x, y)))
    assert brute.mse(found, y) == approx(brute.mse(brute.tree(x, y, 4)(x), y))


def test_a_forest_beats_the_line_under_an_hour_of_surge(spark, tmp_path):
    x, y = generate_traffic(1440, slice(600, 660), 30)
    found = predictions(
        tree_forecast(create_features_df(spark, tmp_path, x, y), Trees.forest())
    )
    assert brute.mse(found, y) < brute.mse(brute.least_squares(x, y)(x), y)


@pytest.mark.parametrize(
    "candidate", [ModelCandidate("tree", 3), ModelCandidate("forest", 3, seed=5)]
)
def test_saved_trees_forecast_as_freshly_grown_ones(spark, tmp_path, candidate):
    x, y = generate_traffic(200, slice(50, 60), 3)
    rows = create_features_df(
        spark, tmp_path, x, np.where(np.arange(len(y)) % 3, y, np.nan)
    )
    LoadModel.fit(rows, candidate=candidate).save(spark, str(tmp_path / "model"))
    loaded = LoadModel.load(spark, str(tmp_path / "model"))
    assert (loaded.candidate, loaded.window) == (candidate, 5)
    fresh = tree_forecast(rows, candidate.trees)
    assert predictions(loaded.apply(rows)) == approx(predictions(fresh))
