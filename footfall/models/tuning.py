"""Cross-validated tuning of the lasso penalty and the feature window."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.models.held_out_linear import (
    HeldOutFits,
    apply_row_functions,
    collect_rows_by_bucket,
)
from footfall.models.linear import lasso
from footfall.models.moments import Moments, collect_moments_by_key
from footfall.models.validation import (
    N_FOLDS,
    neg_mse,
    assign_folds,
    compute_training_moments,
)
from footfall.operators.load import (
    MODEL_WINDOW,
    SIGNALS,
    TARGET,
    feature_names,
    filter_labelled,
)
from footfall.sources.formats import create_literal_table


def search_lasso_penalties(
    train_df: DataFrame,
    penalties: Sequence[float],
    n_folds: int = N_FOLDS,
    window: int = MODEL_WINDOW,
) -> DataFrame:
    """Return each penalty's blocked cross-validation and training MSE, reusing per-fold moments."""
    folds = collect_moments_by_key(
        assign_folds(train_df, n_folds), [*feature_names(window), TARGET], "fold"
    )
    results = []
    if folds:
        total = Moments.merge(folds.values())
        train_moments = compute_training_moments(folds)
        for step, penalty in enumerate(penalties):
            fold_sses = (
                lasso(train_moments[f], penalty).mse(holdout) * holdout.n
                for f, holdout in folds.items()
            )
            results.append(
                (
                    step,
                    penalty,
                    sum(fold_sses) / total.n,
                    lasso(total, penalty).mse(total),
                )
            )
    schema = "step INT, penalty DOUBLE, cv_mse DOUBLE, train_mse DOUBLE"
    return mark_best(
        train_df.sparkSession, results, schema, [-row[2] for row in results]
    )


def search_feature_windows(features_df: DataFrame, max_window: int) -> DataFrame:
    """Return the leave-one-out least squares score for each feature window up to ``max_window``.

    ``features_df`` is the output of :func:`footfall.operators.load.add_features` for the largest
    window. A smaller window uses a prefix of its columns and starts a few rows earlier, so all
    windows share the same passes over the data.
    """
    columns = [*feature_names(max_window), TARGET]
    labelled_df = filter_labelled(features_df)
    has_full_window = F.col("bucket_no") >= max_window - 1
    shared_fits = HeldOutFits.of(labelled_df.filter(has_full_window), columns)
    warmup_rows = collect_rows_by_bucket(labelled_df.filter(~has_full_window), columns)

    row_counts, predictors, score_exprs = {}, {}, []
    for window in range(1, max_window + 1):
        extra_rows = {
            bucket: row for bucket, row in warmup_rows.items() if bucket >= window - 1
        }
        fits = HeldOutFits(shared_fits.ordinary, {**extra_rows, **shared_fits.dominant})
        row_counts[window] = fits.n
        if fits.n >= 2:
            col_name = str(window)
            predictors[col_name] = partial(_predict_held_out_for_window, window, fits)
            score_exprs.append(neg_mse(F.nanvl(col_name, F.lit(None))).alias(col_name))

    predictions_df = apply_row_functions(
        labelled_df, columns, predictors, keep=[TARGET]
    )
    scores = predictions_df.agg(*score_exprs).first().asDict() if score_exprs else {}
    results = [
        (window, n_rows, scores.get(str(window)))
        for window, n_rows in row_counts.items()
    ]
    schema = "window_size INT, n_folds BIGINT, neg_mse DOUBLE"
    return mark_best(
        features_df.sparkSession, results, schema, [row[2] for row in results]
    )


def mark_best(
    spark: SparkSession,
    results: Sequence[tuple],
    schema: str,
    scores: Sequence[float | None],
) -> DataFrame:
    """Return search results as a DataFrame, flagging the first top-scoring row as ``is_best``."""
    scored_indices = [i for i, score in enumerate(scores) if score is not None]
    best_idx = max(scored_indices, key=scores.__getitem__, default=None)
    rows = [(*row, i == best_idx) for i, row in enumerate(results)]
    return create_literal_table(spark, rows, f"{schema}, is_best BOOLEAN")


def _predict_held_out_for_window(
    window: int, fits: HeldOutFits, numbers: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return leave-one-out predictions for one window size, or NaN for rows without a full window."""
    col_idx = [*range(window * len(SIGNALS)), -1]
    is_valid = numbers >= window - 1
    predictions = np.full(len(rows), np.nan)
    predictions[is_valid] = fits.select(col_idx).least_squares(
        numbers[is_valid], rows[is_valid][:, col_idx]
    )
    return predictions
