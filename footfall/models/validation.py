"""Cross-validation of the load models.

The functions take labelled feature rows with a ``bucket_no``, from :mod:`footfall.operators.load`.
Inputs are read more than once, so checkpoint or persist them first. Adjacent rows share buckets,
which makes leave-one-out scores optimistic. Blocked cross-validation is stricter, and walk-forward
validation is the strictest.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.models import trees
from footfall.models.forecast import LASSO_PENALTY
from footfall.models.held_out_linear import HeldOutFits, apply_row_functions
from footfall.models.linear import LinearModel, lasso, least_squares
from footfall.models.moments import Moments, collect_moments_by_key
from footfall.models.vectors import linear_prediction
from footfall.operators.load import MODEL_WINDOW, TARGET, feature_names
from footfall.operators.spread import spread
from footfall.sources.scratch import checkpoint

MODELS = ("linear", "lasso", "tree", "forest")
N_FOLDS = 5


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters: lasso penalty, tree depth, and forest size and seed."""

    penalty: float = LASSO_PENALTY
    depth: int = trees.TREE_DEPTH
    n_trees: int = trees.FOREST_TREES
    seed: int = trees.FOREST_SEED

    @property
    def forest(self) -> trees.Trees:
        return trees.Trees.forest(self.n_trees, self.seed)


def cross_validate_linear_loo(
    training_df: DataFrame, window: int = MODEL_WINDOW
) -> DataFrame:
    """Return each row's least-squares ``held_out_prediction`` and the overall ``neg_mse``."""
    columns = [*feature_names(window), TARGET]
    fits = HeldOutFits.of(training_df, columns)
    if fits.n < 2:
        training_df = training_df.limit(0)
    predictors = {"held_out_prediction": fits.least_squares}
    predictions = checkpoint(
        apply_row_functions(training_df, columns, predictors, ["bucket_start", TARGET])
    )
    return predictions.withColumn(
        "neg_mse", predictions.agg(neg_mse("held_out_prediction")).scalar()
    )


def cross_validate_loo(
    training_df: DataFrame,
    window: int = MODEL_WINDOW,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return each row's target and its leave-one-out prediction from each of ``MODELS``.

    Models are not refitted per row. They either subtract the held-out row from shared statistics
    or reuse shared trees, so the cost is roughly linear in the row count.
    """
    columns = [*feature_names(window), TARGET]
    passthrough_columns = ["bucket_no", "bucket_start", TARGET]
    fits = HeldOutFits.of(training_df, columns)
    if fits.n < 2:
        null_predictions = (F.lit(None).cast("double").alias(model) for model in MODELS)
        return training_df.select(*passthrough_columns, *null_predictions)
    linear_models = {
        "linear": fits.least_squares,
        "lasso": partial(fits.lasso, penalty=settings.penalty),
    }
    linear_predictions = apply_row_functions(
        spread(training_df, "bucket_no"), columns, linear_models, passthrough_columns
    )
    tree_predictions = trees.predict_leave_one_out(
        training_df, settings.depth, settings.forest, window
    )
    return linear_predictions.join(tree_predictions, "bucket_no")


def cross_validate_blocked(
    training_df: DataFrame,
    n_folds: int = N_FOLDS,
    window: int = MODEL_WINDOW,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Like :func:`cross_validate_loo`, but hold out each ``fold`` from :func:`assign_folds`."""
    feature_columns = feature_names(window)
    training_df = assign_folds(training_df, n_folds)
    training_moments = compute_training_moments(
        collect_moments_by_key(training_df, [*feature_columns, TARGET], "fold")
    )

    def predict_out_of_fold(fit: Callable[[Moments], LinearModel]) -> Column:
        coefficients = F.array(
            *(F.lit(fit(moments).coefficients) for moments in training_moments.values())
        )
        return linear_prediction(
            F.get(coefficients.cast("array<array<double>>"), "fold"), feature_columns
        )

    tree_models = {"tree": trees.Trees(settings.depth), "forest": settings.forest}
    training_folds = expand_training_folds(training_df, n_folds)
    return trees.predict_by_folds(
        training_folds, training_df, tree_models, window
    ).select(
        "bucket_no",
        "bucket_start",
        "fold",
        TARGET,
        predict_out_of_fold(least_squares).alias("linear"),
        predict_out_of_fold(partial(lasso, penalty=settings.penalty)).alias("lasso"),
        *tree_models,
    )


def compute_overall_scores(predictions: DataFrame) -> DataFrame:
    """Return one row with each model's leave-one-out score and the best model (first on ties)."""
    scores = predictions.agg(F.count("*").alias("n_folds"), *_score_columns())
    best_score = F.greatest(*(f"{model}_neg_mse" for model in MODELS))
    best_models = (
        F.when(F.col(f"{model}_neg_mse") == best_score, model) for model in MODELS
    )
    return scores.withColumn("best_model", F.coalesce(*best_models))


def compute_model_scores(predictions: DataFrame) -> DataFrame:
    """Return the scores of :func:`compute_overall_scores` as one row per ``model``."""
    return (
        predictions.unpivot(TARGET, list(MODELS), "model", "prediction")
        .groupBy("model")
        .agg(F.count("*").alias("n_folds"), neg_mse("prediction").alias("neg_mse"))
    )


def compute_fold_scores(predictions: DataFrame) -> DataFrame:
    """Return each model's score per fold, given the output of :func:`cross_validate_blocked`."""
    return predictions.groupBy("fold").agg(
        F.count("*").alias("n_test"),
        F.min("bucket_start").alias("first_bucket"),
        *_score_columns(),
    )


def neg_mse(prediction: Column | str) -> Column:
    """Return an aggregate expression for the negative mean squared error (higher is better)."""
    prediction = F.col(prediction) if isinstance(prediction, str) else prediction
    return -F.avg((prediction - F.col(TARGET)) ** 2)


def assign_folds(training_df: DataFrame, n_folds: int) -> DataFrame:
    """Split consecutive rows evenly into ``n_folds`` folds that are contiguous in time.

    Returns an empty DataFrame if there are fewer rows than folds.
    """
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}.")
    min_bucket_no, n_rows = training_df.agg(F.min("bucket_no"), F.count("*")).first()
    if n_rows < n_folds:
        return training_df.limit(0).withColumn("fold", F.lit(0))
    fold = F.floor((F.col("bucket_no") - min_bucket_no) * n_folds / n_rows)
    return training_df.withColumn("fold", fold.cast("int"))


def compute_training_moments(fold_moments: Mapping[int, Moments]) -> dict[int, Moments]:
    """Map each fold to the merged moments of all other folds."""
    return {
        fold: Moments.merge(
            fold_moments[other] for other in fold_moments if other != fold
        )
        for fold in fold_moments
    }


def expand_training_folds(training_df: DataFrame, n_folds: int) -> DataFrame:
    """Build each fold's training set by replicating every row for each ``fold`` but its own."""
    other_folds = F.array_remove(F.lit(list(range(n_folds))), F.col("fold"))
    return training_df.withColumn("fold", F.explode(other_folds))


def _score_columns() -> list[Column]:
    return [neg_mse(model).alias(f"{model}_neg_mse") for model in MODELS]
