"""Tests for the numerical routines and the clustering models."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from footfall.models import linear, moments
from footfall.models.forecast import LoadModel
from footfall.models.held_out_linear import DOMINANT_LEVERAGE, HeldOutFits, leverages
from footfall.models.moments import Moments
from footfall.models.segments import segment_visitors
from footfall.models.validation import cross_validate_linear_loo
from footfall.operators.load import feature_names
from footfall.plans import sessions, visitors
from footfall.sources.formats import create_literal_table
from tests import brute_force as brute
from tests.support import Request, to_sorted_rows, write_data_dir

LINEAR_DATA = np.array([[1, 2], [2, 4], [3, 5], [4, 4], [5, 5]], float)


def generate_collinear_rows(seed, n_rows):
    """Return collinear count features and a noisy target.

    The features include a duplicate column, the sum of two columns, a constant, and an
    indicator that is nonzero in a single row.
    """
    rng = np.random.default_rng(seed)
    a, b, c = rng.poisson(30, (3, n_rows))
    x = np.column_stack([a, b, c, a, a + b, np.full(n_rows, 7), np.arange(n_rows) == 1])
    return x.astype(float), a - 0.5 * c + rng.normal(size=n_rows)


def compute_held_out_fits(matrix):
    """Return the in-memory equivalent of ``HeldOutFits.of``, plus the row IDs and rows to predict."""
    is_high_leverage = leverages(Moments.of(matrix), matrix) > DOMINANT_LEVERAGE
    low_leverage_moments = (
        None if is_high_leverage.all() else Moments.of(matrix[~is_high_leverage])
    )
    row_ids = np.arange(len(matrix))
    return (
        HeldOutFits(
            low_leverage_moments,
            dict(zip(row_ids[is_high_leverage], matrix[is_high_leverage])),
        ),
        row_ids,
        matrix,
    )


@pytest.mark.parametrize(
    ("fit", "slope", "intercept"),
    [
        (linear.least_squares, 0.6, 2.2),
        (partial(linear.lasso, penalty=0.4), 0.4, 2.8),
        (partial(linear.lasso, penalty=5000), 0.0, 4.0),
    ],
)
def test_linear_fit_matches_closed_form(fit, slope, intercept):
    model = fit(Moments.of(LINEAR_DATA))
    assert (model.weights[0], model.intercept) == approx((slope, intercept))


def test_leave_one_out_matches_closed_form():
    predictions = HeldOutFits.least_squares(*compute_held_out_fits(LINEAR_DATA))
    assert brute.mse(predictions, LINEAR_DATA[:, 1]) == approx(1.456377551)


@pytest.mark.parametrize("n_rows", [2, 3, 5, 40])
@pytest.mark.parametrize("seed", range(5))
def test_leave_one_out_matches_brute_force_refitting(seed, n_rows):
    x, y = generate_collinear_rows(seed, n_rows)
    matrix = np.column_stack([x, y])
    expected = brute.held_out(brute.least_squares, x, y)
    assert HeldOutFits.least_squares(*compute_held_out_fits(matrix)) == approx(expected)


@pytest.mark.parametrize("penalty", [20, 1, 0.001])
@pytest.mark.parametrize("seed", range(5))
def test_lasso_with_collinear_features(seed, penalty):
    x, y = generate_collinear_rows(seed, 25)
    matrix = np.column_stack([x, y])
    fit = partial(brute.lasso, penalty=penalty)
    model = linear.lasso(Moments.of(matrix), penalty)
    assert model.predict(x) == approx(fit(x, y)(x))
    loo_predictions = HeldOutFits.lasso(*compute_held_out_fits(matrix), penalty)
    assert loo_predictions == approx(brute.held_out(fit, x, y))


def test_fits_are_numerically_stable_at_100m_requests_per_bucket():
    x, y = generate_collinear_rows(0, 300)
    scaled_moments = Moments.of(np.column_stack([x * 1e4 + 1e8, y]))
    expected = brute.mse(brute.least_squares(x, y)(x), y)
    assert linear.least_squares(scaled_moments).mse(scaled_moments) == approx(expected)
    assert linear.lasso(scaled_moments, 0.0005).mse(scaled_moments) == approx(expected)


def test_leave_one_out_with_high_leverage_bucket(spark):
    rng = np.random.default_rng(0)
    users, extra_pairs, non_get, get = rng.poisson([3e5, 3e3, 2e5, 1e6], (300, 4)).T
    get[150] += get.sum() // 2
    counts = np.column_stack([users, users + extra_pairs, non_get, get])
    x, y = brute.LoadSeries(np.arange(300), counts).training()
    pdf = pd.DataFrame(x, columns=feature_names(5)).assign(next_rps=y)
    pdf = pdf.assign(bucket_no=pdf.index, bucket_start=pdf.index)
    result = (
        cross_validate_linear_loo(spark.createDataFrame(pdf))
        .orderBy("bucket_start")
        .collect()
    )
    expected = brute.held_out(brute.least_squares, x, y)
    assert [row.held_out_prediction for row in result] == approx(expected)


def test_merged_block_moments_match_global_moments(spark, monkeypatch):
    monkeypatch.setattr(moments, "ROWS_PER_BLOCK", 7)
    matrix = np.column_stack(generate_collinear_rows(0, 50))
    pdf = pd.DataFrame(matrix).add_prefix("c")
    df = spark.createDataFrame(pdf.reset_index(names="bucket_no"))
    merged = moments.total_moments(df, pdf.columns)
    assert merged.n == 50
    assert merged.mean == approx(matrix.mean(axis=0))
    assert merged.root.T @ merged.root / 50 == approx(
        np.cov(matrix.T, bias=True), abs=1e-9
    )


def test_model_save_and_load_preserves_window_and_weights(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved load model"):
        LoadModel.load(spark, str(tmp_path))
    weights = np.linspace(-1, 1, 8) / 3
    LoadModel(2, linear.LinearModel(0.1, weights)).save(spark, str(tmp_path))
    loaded = LoadModel.load(spark, str(tmp_path))
    assert (loaded.window, loaded.linear.intercept) == (2, 0.1)
    assert list(loaded.linear.weights) == list(weights)


def test_gap_mixture_matches_reference_expectation_maximisation(spark, data_root):
    requests_pdf = pd.read_parquet(
        data_root / "sf0.01" / "web_requests.parquet",
        columns=["client_ip", "backend", "ts_sec"],
    )
    by_visitor = (
        requests_pdf.drop_duplicates()
        .sort_values("ts_sec")
        .groupby(["client_ip", "backend"])
    )
    x = np.log(by_visitor.ts_sec.diff().dropna().to_numpy())[:, None]
    weight, mean, variance = np.full(2, 0.5), np.log([1800, 10]), np.ones(2)
    for _ in range(20):
        density = (
            weight * np.exp(-((x - mean) ** 2) / (2 * variance)) / np.sqrt(variance)
        )
        posterior = density / density.sum(axis=1, keepdims=True)
        weight, mean = posterior.mean(axis=0), (posterior * x).sum(
            axis=0
        ) / posterior.sum(axis=0)
        variance = np.maximum(
            (posterior * (x - mean) ** 2).sum(axis=0) / posterior.sum(axis=0), 0.01
        )
    fitted = to_sorted_rows(
        sessions.session_gap_mixture(spark, str(data_root / "sf0.01"))
    )
    assert fitted == [
        (name, approx(weight[n]), approx(mean[n]), approx(variance[n] ** 0.5), len(x))
        for n, name in enumerate(["between", "within"])
    ]


def test_gap_mixture_with_constant_or_no_gaps(spark, tmp_path):
    constant_gap_dir = write_data_dir(
        tmp_path / "steady", web_requests=[Request(n) for n in range(9)]
    )
    between, within = to_sorted_rows(
        sessions.session_gap_mixture(spark, constant_gap_dir)
    )
    assert within == ("within", approx(1), approx(0), approx(0.1), 8)
    assert between[1] + within[1] == approx(1)
    no_gap_dir = write_data_dir(
        tmp_path / "single", web_requests=[Request(0), Request(0)]
    )
    assert sessions.session_gap_mixture(spark, no_gap_dir).isEmpty()


def assert_valid_clustering(
    profiles: pd.DataFrame, result: pd.DataFrame, n_segments: int
):
    joined = profiles.merge(result, on="client_ip", validate="1:1")
    assert len(joined) == len(profiles)
    points = np.log1p(joined[["avg_length", "hits"]].to_numpy(float))
    centroids = joined[["segment", "center_length", "center_hits"]].drop_duplicates()
    centroids = centroids.sort_values(["center_length", "center_hits"]).set_index(
        "segment"
    )
    assert list(centroids.index) == list(range(n_segments))
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assert distances[np.arange(len(joined)), joined.segment] == approx(
        distances.min(axis=1)
    )
    means = pd.DataFrame(points).groupby(joined.segment).mean().to_numpy()
    assert np.linalg.norm(means - centroids.to_numpy(), axis=1).max() < 0.02


def test_segmentation_converges_and_is_deterministic(spark, data_root):
    data_dir = data_root / "sf0.01"
    first, second = (visitors.visitor_segments(spark, str(data_dir)) for _ in range(2))
    assert to_sorted_rows(first) == to_sorted_rows(second)
    assert_valid_clustering(
        pd.read_parquet(data_dir / "stored_profiles.parquet"), first.toPandas(), 5
    )


@pytest.mark.parametrize(
    "lengths",
    [
        [0.0],
        [1.0, 2.0, 3.0],
        [1.0, 2.0, 3.0, 4.0, 5.0, 1e300],
        [1 + n * 1e-9 for n in range(7)],
    ],
    ids=["one point", "three points", "an outlier", "nearly equal points"],
)
def test_segmentation_with_few_distinct_points(spark, lengths):
    rows = [(f"ip{n}", length, 3) for n, length in enumerate(lengths * 3)]
    profiles = create_literal_table(
        spark, rows, "client_ip STRING, avg_length DOUBLE, hits BIGINT"
    )
    result = segment_visitors(profiles).toPandas()
    assert_valid_clustering(profiles.toPandas(), result, min(len(lengths), 5))
    assert segment_visitors(profiles.where(F.lit(False))).isEmpty()
