"""Model selection and hyperparameter search across the four load model families."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.models.forecast import LASSO_PENALTY, ModelCandidate
from footfall.models.moments import Moments, collect_moments_by_key, total_moments
from footfall.models.trees import FOREST_SEED, predict_by_folds
from footfall.models.tuning import mark_best
from footfall.models.validation import (
    N_FOLDS,
    expand_training_folds,
    assign_folds,
    compute_training_moments,
)
from footfall.operators.load import MODEL_WINDOW, TARGET, feature_names

PENALTY_PATH = tuple(LASSO_PENALTY / 10**step for step in range(8))

_CandidateErrors = dict[ModelCandidate, tuple[float, float | None]]


@dataclass(frozen=True)
class Grid:
    """The lasso penalties, tree depths and forest sizes to evaluate alongside least squares."""

    penalties: Sequence[float] = PENALTY_PATH
    depths: Sequence[int] = (2, 4, 8)
    tree_counts: Sequence[int] = (10, 20)
    seed: int = FOREST_SEED

    @property
    def candidates(self) -> list[ModelCandidate]:
        return [
            ModelCandidate("linear"),
            *(ModelCandidate("lasso", penalty) for penalty in self.penalties),
            *(ModelCandidate("tree", depth) for depth in self.depths),
            *(
                ModelCandidate("forest", n_trees, self.seed)
                for n_trees in self.tree_counts
            ),
        ]


def compare_candidates(
    train_df: DataFrame,
    test_df: DataFrame,
    candidates: Sequence[ModelCandidate],
    n_folds: int = N_FOLDS,
    window: int = MODEL_WINDOW,
) -> DataFrame:
    """Return each candidate's blocked cross-validation MSE and test MSE.

    The test MSE comes from a fit on all folds of ``train_df``. Only the cross-validation MSE
    determines ``is_best``. The result is empty if there are fewer rows than folds.
    """
    train_df, results = assign_folds(train_df, n_folds), []
    if not train_df.isEmpty():
        errors = _evaluate_linear_candidates(
            train_df, test_df, [c for c in candidates if not c.trees], window
        )
        errors |= _evaluate_tree_candidates(
            train_df, test_df, [c for c in candidates if c.trees], n_folds, window
        )
        results = [
            (i, c.model, c.setting, *errors[c]) for i, c in enumerate(candidates)
        ]
    schema = (
        "candidate INT, model STRING, setting DOUBLE, cv_mse DOUBLE, test_mse DOUBLE"
    )
    return mark_best(
        train_df.sparkSession, results, schema, [-row[3] for row in results]
    )


def _evaluate_linear_candidates(
    train_df: DataFrame,
    test_df: DataFrame,
    candidates: Sequence[ModelCandidate],
    window: int,
) -> _CandidateErrors:
    """Fit and score all linear candidates from the moments of each fold and of the test set."""
    columns = [*feature_names(window), TARGET]
    folds = collect_moments_by_key(train_df, columns, "fold")
    test_moments = total_moments(test_df, columns)
    total = Moments.merge(folds.values())
    train_moments = compute_training_moments(folds)
    errors = {}
    for candidate in candidates:
        fold_mses = [
            candidate.solve(train_moments[f]).mse(holdout)
            for f, holdout in folds.items()
        ]
        cv_mse = float(
            np.average(fold_mses, weights=[holdout.n for holdout in folds.values()])
        )
        errors[candidate] = cv_mse, (
            candidate.solve(total).mse(test_moments) if test_moments else None
        )
    return errors


def _evaluate_tree_candidates(
    train_df: DataFrame,
    test_df: DataFrame,
    candidates: Sequence[ModelCandidate],
    n_folds: int,
    window: int,
) -> _CandidateErrors:
    """Score the tree and forest candidates.

    The test set is an extra fold that is never trained on, so all trees grow in a single traversal.
    """
    if not candidates:
        return {}
    columns = ["fold", "bucket_no", *feature_names(window), TARGET]
    test_df = test_df.withColumn("fold", F.lit(n_folds))
    query_df = train_df.select(*columns).union(test_df.select(*columns))
    models = {f"model_{i}": candidate.trees for i, candidate in enumerate(candidates)}
    predictions_df = predict_by_folds(
        expand_training_folds(train_df, n_folds + 1), query_df, models, window
    )
    mse_exprs = (F.avg((F.col(name) - F.col(TARGET)) ** 2) for name in models)
    mses = dict(
        predictions_df.groupBy(F.col("fold") == n_folds)
        .agg(F.array(*mse_exprs))
        .collect()
    )
    return dict(zip(candidates, zip(mses[False], mses.get(True, [None] * len(models)))))
