"""Walk-forward validation of the linear load model, retrained hourly on past data only."""

from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import DAY, HOUR, floor_to_multiple
from footfall.models.linear import LinearModel, least_squares
from footfall.models.moments import MOMENT_FIELDS, Moments, aggregate_moments
from footfall.operators.buckets import BUCKET_SECONDS
from footfall.operators.load import MODEL_WINDOW, TARGET, feature_names, filter_labelled

_SCORES_SCHEMA = "hour_start BIGINT, n_train BIGINT, n_test BIGINT, model_mse DOUBLE, naive_mse DOUBLE"


def evaluate_walk_forward(
    features: DataFrame, min_history: int, window: int = MODEL_WINDOW
) -> DataFrame:
    """Return the hourly MSE of least squares fitted on past data and of a naive baseline.

    The baseline predicts that the current load stays unchanged. A row enters the training set at
    the first hour boundary by which its target bucket has ended. Rows are aggregated into hourly
    moments, and each day is evaluated in its own task, starting from the moments of prior days.
    Hours with fewer than ``min_history`` training rows are skipped.
    """
    feature_columns = feature_names(window)
    naive_model = LinearModel(
        0.0, np.isin(feature_columns, ["non_get_1", "get_1"]) / BUCKET_SECONDS
    )

    label_available_hour = floor_to_multiple(
        F.col("next_start") + BUCKET_SECONDS + (HOUR - 1), HOUR
    )
    hour_by_split = F.create_map(
        F.lit(False),
        label_available_hour,
        F.lit(True),
        floor_to_multiple("bucket_start", HOUR),
    )
    samples = filter_labelled(features).select(
        "*", F.explode(hour_by_split).alias("is_test", "hour_start")
    )
    samples = samples.withColumn("day", floor_to_multiple("hour_start", DAY))
    hourly_moments = aggregate_moments(
        samples, [*feature_columns, TARGET], ["day", "hour_start", "is_test"]
    )
    prior_day_moments = (
        aggregate_moments(samples, [*feature_columns, TARGET], ["day", "is_test"])
        .groupBy()
        .applyInArrow(_accumulate_daily_history, f"day BIGINT, {MOMENT_FIELDS}")
        .withColumns({"hour_start": F.col("day") - HOUR, "is_test": F.lit(False)})
    )

    def evaluate_day(moments_table: pa.Table) -> pa.Table:
        history, scores = None, []
        for row in sorted(
            moments_table.to_pylist(), key=itemgetter("hour_start", "is_test")
        ):
            moments = Moments.from_row(row)
            if not row["is_test"]:
                history = Moments.merge([history, moments]) if history else moments
            elif history and history.n >= min_history:
                scores.append(
                    {
                        "hour_start": row["hour_start"],
                        "n_train": history.n,
                        "n_test": moments.n,
                        "model_mse": least_squares(history).mse(moments),
                        "naive_mse": naive_model.mse(moments),
                    }
                )
        return pa.Table.from_pylist(scores)

    return (
        hourly_moments.unionByName(prior_day_moments)
        .groupBy("day")
        .applyInArrow(evaluate_day, _SCORES_SCHEMA)
    )


def _accumulate_daily_history(moments_table: pa.Table) -> pa.Table:
    """Return, for each day, the merged training moments of all prior days.

    This is the only serial step, and it reads just two rows per day of logs.
    """
    day_key = itemgetter("day")
    history, history_rows = None, []
    for day, rows in groupby(sorted(moments_table.to_pylist(), key=day_key), day_key):
        if history:
            history_rows.append({"day": day, **history.to_row()})
        for training_moments in (
            Moments.from_row(row) for row in rows if not row["is_test"]
        ):
            history = (
                Moments.merge([history, training_moments])
                if history
                else training_moments
            )
    return pa.Table.from_pylist(history_rows)
