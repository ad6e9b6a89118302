"""Forecast next-minute requests per second from 20 trailing features and evaluate the models."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import training
from footfall.models import forecast, tuning, validation
from footfall.models.selection import PENALTY_PATH, Grid
from footfall.models.trees import Trees
from footfall.models.validation import ModelSettings
from footfall.models.walk_forward import evaluate_walk_forward
from footfall.operators.load import (
    FEATURE_WINDOW,
    TARGET,
    compute_bucket_counters,
    filter_labelled,
    build_load_features,
    training_columns,
    add_features,
)
from footfall.sources import replay, tables
from footfall.sources.scratch import checkpoint, create_scratch_folder

LIGHT_PENALTY = 0.01

_FORECAST = ("bucket_start", TARGET, "prediction")


def forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-minute load with least-squares linear regression."""
    return forecast.linear_forecast(_build_features(spark, data_dir)).select(*_FORECAST)


def forecast_lasso(
    spark: SparkSession, data_dir: str, penalty: float = forecast.LASSO_PENALTY
) -> DataFrame:
    """Forecast next-minute load with lasso regression at ``penalty`` and ``LIGHT_PENALTY``."""
    penalties = {"prediction": penalty, "light_prediction": LIGHT_PENALTY}
    forecasts = forecast.lasso_forecast(_build_features(spark, data_dir), penalties)
    return forecasts.select("bucket_start", TARGET, *penalties)


def forecast_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-minute load with a regression tree of depth 4."""
    return forecast.tree_forecast(_build_features(spark, data_dir)).select(*_FORECAST)


def forecast_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-minute load with a random forest of ten trees."""
    return forecast.tree_forecast(
        _build_features(spark, data_dir), Trees.forest()
    ).select(*_FORECAST)


def multi_step_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast ten minutes ahead recursively, using each prediction as the latest bucket."""
    forecasts = forecast.multi_step_forecast(_build_features(spark, data_dir), steps=10)
    return forecasts.select("bucket_start", "step", "prediction")


def backend_load_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-minute load with a linear model per backend with at least 50 training rows."""
    features = build_load_features(tables.web_requests(spark, data_dir), by=["backend"])
    return forecast.forecast_by_group(checkpoint(features), "backend", min_rows=50)


def score_new_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the stored requests, save it, and use it to score the raw log."""
    model_path = create_scratch_folder(spark)
    training_features = build_load_features(tables.web_requests(spark, data_dir))
    forecast.LoadModel.fit(training_features).save(spark, model_path)
    log_path = replay.write_temp_log_files(tables.raw_log(spark, data_dir))
    return training.score_log(spark, model_path, log_path, create_scratch_folder(spark))


def compare_load_models(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Select the best of the four load models by leave-one-out cross-validation on the raw log."""
    return validation.compute_overall_scores(cross_validate(spark, data_dir, settings))


def cross_validate(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return the four models' leave-one-out predictions for the raw log's training set."""
    log_path = replay.write_temp_log_files(tables.raw_log(spark, data_dir))
    work_dir = create_scratch_folder(spark)
    output_dir = create_scratch_folder(spark)
    training_set = training.build_training_set(spark, log_path, work_dir, output_dir)
    predictions = validation.cross_validate_loo(training_set, settings=settings)
    return predictions.select("bucket_start", TARGET, *validation.MODELS)


def cross_validate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's leave-one-out predictions, to identify poorly fitted minutes."""
    return validation.cross_validate_linear_loo(
        filter_labelled(_build_features(spark, data_dir))
    )


def blocked_model_comparison(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = validation.N_FOLDS,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Compare the four load models by blocked cross-validation on contiguous time ranges."""
    training_set = filter_labelled(_build_features(spark, data_dir))
    return validation.compute_fold_scores(
        validation.cross_validate_blocked(training_set, n_folds, settings=settings)
    )


def compare_models(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return leave-one-out cross-validation scores on the stored requests, one row per model."""
    predictions = validation.cross_validate_loo(
        filter_labelled(_build_features(spark, data_dir)), settings=settings
    )
    return validation.compute_model_scores(predictions)


def feature_window_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trailing window size, from one to ten buckets, that best predicts the next minute."""
    features = add_features(
        compute_bucket_counters(tables.web_requests(spark, data_dir)), FEATURE_WINDOW
    )
    features = checkpoint(
        features.select("bucket_no", *training_columns(FEATURE_WINDOW))
    )
    return tuning.search_feature_windows(features, FEATURE_WINDOW)


def lasso_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the lasso penalty, which depends on traffic volume, by blocked cross-validation."""
    return tuning.search_lasso_penalties(
        filter_labelled(_build_features(spark, data_dir)), PENALTY_PATH
    )


def tune_and_deploy_load_model(
    spark: SparkSession, data_dir: str, grid: Grid = Grid()
) -> DataFrame:
    """Tune the four load models on the stored requests, save the best, and score the raw log."""
    log_path = replay.write_temp_log_files(tables.raw_log(spark, data_dir))
    history = tables.web_requests(spark, data_dir)
    return training.tune_and_deploy(
        history, log_path, create_scratch_folder(spark), grid
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest hourly retraining on past data only, against a naive last-value baseline."""
    return evaluate_walk_forward(_build_features(spark, data_dir), min_history=100)


def _build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(build_load_features(tables.web_requests(spark, data_dir)))
