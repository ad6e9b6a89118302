"""Jobs that maintain the load models' training set, train models and score new logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import utc_date
from footfall.jobs.ingest import ingest_log
from footfall.jobs.outcomes import outcomes_table_name
from footfall.models.forecast import LoadModel
from footfall.models.selection import Grid, compare_candidates
from footfall.models.validation import cross_validate_blocked, compute_fold_scores
from footfall.operators.buckets import BUCKET_SECONDS
from footfall.operators.load import (
    MODEL_WINDOW,
    TARGET,
    filter_labelled,
    build_load_features,
    training_columns,
)
from footfall.sources.formats import write_table
from footfall.sources.scratch import checkpoint
from footfall.sources.store import Append, Replace, TableStore

TRAINING_SET = "training_set"

# Each row's position in the time series, stored for fold assignment and incremental updates.
_POSITION_COLUMNS = ("bucket_no", "window_start", "next_start")


def build_training_set(
    spark: SparkSession,
    log_path: str,
    work_dir: str,
    output_dir: str,
    window: int = MODEL_WINDOW,
) -> DataFrame:
    """Build the training set from log files, replacing any existing one in ``output_dir``.

    Parsed requests and quarantined records are written to the new directory ``work_dir``.
    """
    store = TableStore(spark, output_dir)
    store_training_set(store, ingest_log(spark, log_path, work_dir), "build", window)
    return store.read(TRAINING_SET)


def store_training_set(
    store: TableStore,
    requests: DataFrame,
    commit_label: str,
    window: int = MODEL_WINDOW,
) -> None:
    """Overwrite the stored training set with the features and target built from ``requests``."""
    training_df = _build_training_rows(requests, window)
    store.commit(
        commit_label,
        {TRAINING_SET: Replace(training_df, "log_date")},
        feature_window=window,
    )


def update_training_set(
    store: TableStore, batch_df: DataFrame, requests: DataFrame, commit_label: str
) -> None:
    """Incrementally update the training set with one batch, matching the result of a full rebuild.

    ``requests`` must already include the batch. A late-arriving request can shift all later
    buckets but no earlier ones, so the series is recomputed from the last row that was complete
    before the batch's earliest request. Rows that differ get the outcome ``new`` or ``changed``.
    """
    if store.has_commit(commit_label):
        return
    window = store.properties["feature_window"]
    stored_df = store.read(TRAINING_SET)
    min_batch_ts = batch_df.agg(F.min("ts_sec")).scalar()
    is_complete = F.coalesce(
        F.col("next_start") + BUCKET_SECONDS <= min_batch_ts, F.lit(True)
    )
    resume_row = (
        stored_df.filter(is_complete)
        .agg(F.max(F.struct("bucket_start", *_POSITION_COLUMNS)))
        .first()[0]
    )

    stale_df, retained_df, first_bucket_no = stored_df, stored_df.limit(0), 0
    if resume_row:
        requests = requests.filter(F.col("ts_sec") >= resume_row.window_start)
        stale_df = stored_df.filter(
            F.col("log_date") >= utc_date(F.lit(resume_row.bucket_start))
        )
        retained_df = stale_df.filter(F.col("bucket_start") < resume_row.bucket_start)
        first_bucket_no = resume_row.bucket_no - (window - 1)
    recomputed_df = _build_training_rows(requests, window)
    recomputed_df = checkpoint(
        recomputed_df.withColumn("bucket_no", F.col("bucket_no") + first_bucket_no)
    )

    stale_dates = [
        day
        for (day,) in stale_df.select(F.col("log_date").cast("string"))
        .distinct()
        .collect()
    ]
    changes = {
        TRAINING_SET: Append(
            retained_df.unionByName(recomputed_df), "log_date", replacing=stale_dates
        ),
        outcomes_table_name(TRAINING_SET): Replace(
            _classify_changes(recomputed_df, stale_df, window)
        ),
    }
    store.commit(commit_label, changes)


def train_model(store: TableStore, model_path: str) -> DataFrame:
    """Fit the linear model on the stored training set and save it.

    Returns blocked cross-validation scores for all four load models, to show how much accuracy
    the simpler linear model trades away.
    """
    training_df = store.read(TRAINING_SET)
    window = store.properties["feature_window"]
    LoadModel.fit(training_df, window).save(store.spark, model_path)
    return compute_fold_scores(cross_validate_blocked(training_df, window=window))


def tune_and_deploy(
    history: DataFrame,
    log_path: str,
    output_dir: str,
    grid: Grid = Grid(),
    window: int = MODEL_WINDOW,
) -> DataFrame:
    """Select a load model on ``history``, score a new log and return the candidate comparison.

    The best model is saved to ``<output_dir>/model`` and reloaded to write
    ``<output_dir>/forecasts``. The new log is held out from both fitting and model selection.
    """
    spark = history.sparkSession
    training_df = checkpoint(_build_training_rows(history, window))
    test_df = checkpoint(
        _build_training_rows(ingest_log(spark, log_path, output_dir), window)
    )
    comparison = compare_candidates(
        training_df, test_df, grid.candidates, window=window
    )
    if best_row := comparison.filter("is_best").first():
        model_path = f"{output_dir}/model"
        LoadModel.fit(training_df, window, grid.candidates[best_row.candidate]).save(
            spark, model_path
        )
        forecasts = LoadModel.load(spark, model_path).apply(test_df)
        write_table(
            forecasts.select("bucket_start", TARGET, "prediction"),
            f"{output_dir}/forecasts",
        )
    return comparison


def score_log(
    spark: SparkSession, model_path: str, log_path: str, output_dir: str
) -> DataFrame:
    """Apply a saved :class:`LoadModel` to log files, writing ``<output_dir>/forecasts``."""
    model = LoadModel.load(spark, model_path)
    features = build_load_features(
        ingest_log(spark, log_path, output_dir), model.window
    )
    forecasts = model.apply(features).select("bucket_start", TARGET, "prediction")
    return write_table(forecasts, f"{output_dir}/forecasts")


def _build_training_rows(requests: DataFrame, window: int) -> DataFrame:
    return filter_labelled(build_load_features(requests, window)).select(
        *training_columns(window),
        *_POSITION_COLUMNS,
        utc_date("bucket_start").alias("log_date"),
    )


def _classify_changes(
    recomputed_df: DataFrame, stale_df: DataFrame, window: int
) -> DataFrame:
    values = F.struct(*training_columns(window))
    previous_values = F.col("before")
    outcome = F.when(previous_values.isNull(), "new").when(
        previous_values != values, "changed"
    )
    return (
        recomputed_df.join(
            stale_df.select("bucket_start", values.alias("before")),
            "bucket_start",
            "left",
        )
        .select("bucket_start", outcome.alias("outcome"))
        .dropna()
    )
