"""Forecast requests per second for the next minute.

Each function takes the output of :func:`footfall.operators.load.build_load_features`, fits on the
labelled rows and predicts for all rows, so the last row holds the out-of-sample forecast. The input
is scanned more than once, so checkpoint it first. The result is empty if no row is labelled.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.models.linear import LinearModel, lasso, least_squares
from footfall.models.moments import Moments, aggregate_moments, total_moments
from footfall.models.trees import (
    FOREST_SEED,
    Trees,
    predict_from_nodes,
    fit_node_table,
    predict_by_folds,
)
from footfall.models.vectors import linear_prediction
from footfall.operators.buckets import BUCKET_SECONDS
from footfall.operators.load import (
    MODEL_WINDOW,
    SIGNALS,
    TARGET,
    feature_names,
    filter_labelled,
)
from footfall.sources.folders import Folder
from footfall.sources.scratch import checkpoint

LASSO_PENALTY = 5000.0

_MODEL_FILE = "model.json"
_NODES_DIR = "nodes"


class ModelCandidate(NamedTuple):
    """A model type and its hyperparameter: lasso penalty, tree depth or number of trees."""

    model: str = "linear"
    setting: float | None = None
    seed: int = FOREST_SEED

    @property
    def trees(self) -> Trees | None:
        """The tree configuration for a ``tree`` or ``forest`` model, otherwise ``None``."""
        if self.model == "tree":
            return Trees(int(self.setting))
        return (
            Trees.forest(int(self.setting), self.seed)
            if self.model == "forest"
            else None
        )

    def solve(self, moments: Moments) -> LinearModel:
        """Fit a ``linear`` or ``lasso`` model."""
        return (
            lasso(moments, self.setting)
            if self.model == "lasso"
            else least_squares(moments)
        )


@dataclass(frozen=True)
class LoadModel:
    """A fitted forecasting model and the feature window it expects.

    Holds either ``linear`` weights or a DataFrame of tree ``nodes``. A model fitted without any
    training rows returns an empty forecast.
    """

    window: int
    linear: LinearModel | None = None
    nodes: DataFrame | None = None
    candidate: ModelCandidate = ModelCandidate()

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        window: int = MODEL_WINDOW,
        candidate: ModelCandidate = ModelCandidate(),
    ) -> "LoadModel":
        """Fit on the labelled rows, using least squares by default."""
        if candidate.trees:
            nodes = fit_node_table(filter_labelled(features), candidate.trees, window)
            return cls(window, nodes=nodes, candidate=candidate)
        moments = total_moments(
            filter_labelled(features), [*feature_names(window), TARGET]
        )
        return cls(
            window, candidate.solve(moments) if moments else None, candidate=candidate
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LoadModel":
        """Load a model written by :meth:`save`."""
        folder = Folder(spark, path)
        if _MODEL_FILE not in folder.names():
            raise FileNotFoundError(f"There is no saved load model in {path}.")
        metadata = json.loads(folder.read_text(_MODEL_FILE))
        window = metadata["window"]
        candidate = ModelCandidate(**metadata.get("candidate", {}))
        if candidate.trees:
            return cls(
                window,
                nodes=spark.read.parquet(f"{path}/{_NODES_DIR}"),
                candidate=candidate,
            )
        if "weights" not in metadata:
            return cls(window, candidate=candidate)
        weights = np.array(
            [metadata["weights"][name] for name in feature_names(window)]
        )
        return cls(
            window, LinearModel(metadata["intercept"], weights), candidate=candidate
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save tree nodes as Parquet and the rest as JSON. ``path`` must not contain a model."""
        metadata = {"window": self.window, "candidate": self.candidate._asdict()}
        if self.linear:
            metadata["intercept"] = self.linear.intercept
            metadata["weights"] = dict(
                zip(feature_names(self.window), self.linear.weights.tolist())
            )
        if self.nodes is not None:
            self.nodes.write.parquet(f"{path}/{_NODES_DIR}")
        Folder(spark, path).create_text(_MODEL_FILE, json.dumps(metadata, indent=2))

    def apply(self, features: DataFrame) -> DataFrame:
        """Add the model's ``prediction`` column to ``features``."""
        if self.nodes is not None:
            return predict_from_nodes(self.nodes, checkpoint(features), self.window)
        if self.linear is None:
            return _empty_forecast(features, "prediction")
        return features.withColumn(
            "prediction", self.linear.prediction(feature_names(self.window))
        )


def linear_forecast(features: DataFrame, window: int = MODEL_WINDOW) -> DataFrame:
    """Fit a least squares model and add its ``prediction`` column."""
    return LoadModel.fit(features, window).apply(features)


def lasso_forecast(
    features: DataFrame, penalties: Mapping[str, float], window: int = MODEL_WINDOW
) -> DataFrame:
    """Add a lasso prediction column per entry in ``penalties``, fitting all models in one pass."""
    feature_cols = feature_names(window)
    moments = total_moments(filter_labelled(features), [*feature_cols, TARGET])
    if moments is None:
        return _empty_forecast(features, *penalties)
    return features.withColumns(
        {
            column: lasso(moments, penalty).prediction(feature_cols)
            for column, penalty in penalties.items()
        }
    )


def tree_forecast(
    features: DataFrame, trees: Trees = Trees(), window: int = MODEL_WINDOW
) -> DataFrame:
    """Fit a regression tree or forest and add its ``prediction`` column."""
    df = features.withColumn("fold", F.lit(0))
    return predict_by_folds(
        filter_labelled(df), df, {"prediction": trees}, window
    ).drop("fold")


def multi_step_forecast(
    features: DataFrame, steps: int, window: int = MODEL_WINDOW
) -> DataFrame:
    """Return a recursive multi-step forecast, with one row per bucket and ``step`` ahead.

    Each forecast is fed back in as the latest bucket. One linear model per signal maps a feature
    row to the next, so every step is itself linear in the original features. The per-step models
    are composed up front and applied in a single projection.
    """
    feature_cols = feature_names(window)
    n_features = len(feature_cols)
    moments = total_moments(
        filter_labelled(features),
        [*feature_cols, *(f"next_{signal}" for signal in SIGNALS)],
    )
    if moments is None:
        return _empty_forecast(features.withColumn("step", F.lit(0)), "prediction")

    models = [
        least_squares(moments.select([*range(n_features), n_features + i]))
        for i in range(len(SIGNALS))
    ]
    signal_coefs = np.array([model.coefficients for model in models])

    # Transition matrix on (features, 1): each trailing sum becomes the predicted bucket plus the
    # previous trailing sum that is one bucket shorter.
    transition = np.eye(n_features + 1)
    transition[:n_features] = np.tile(signal_coefs, (window, 1)) + np.eye(
        n_features, n_features + 1, -len(SIGNALS)
    )

    load_coefs = (
        signal_coefs[SIGNALS.index("non_get")] + signal_coefs[SIGNALS.index("get")]
    ) / BUCKET_SECONDS
    step_coefs = F.array(
        *(
            F.lit(load_coefs @ np.linalg.matrix_power(transition, n))
            for n in range(steps)
        )
    )
    return (
        features.select("*", F.posexplode(step_coefs).alias("position", "coefficients"))
        .withColumn("step", F.col("position") + 1)
        .withColumn(
            "prediction", linear_prediction(F.col("coefficients"), feature_cols)
        )
        .drop("position", "coefficients")
    )


def forecast_by_group(
    features: DataFrame, key: str, min_rows: int, window: int = MODEL_WINDOW
) -> DataFrame:
    """Fit least squares per value of the string column ``key`` and forecast from its last bucket.

    Models are fitted on the executors, so this scales to any number of groups. Groups with fewer
    than ``min_rows`` training rows are dropped.
    """
    feature_cols = feature_names(window)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_moments = [Moments.from_row(row) for row in batch.to_pylist()]
            models = [least_squares(moments) for moments in group_moments]
            errors = [
                model.mse(moments) for model, moments in zip(models, group_moments)
            ]
            results = {
                "train_mse": errors,
                "coefficients": [model.coefficients for model in models],
            }
            yield pa.record_batch({key: batch[key], "n_train": batch["n"]} | results)

    schema = (
        f"{key} STRING, n_train BIGINT, train_mse DOUBLE, coefficients ARRAY<DOUBLE>"
    )
    moments_df = aggregate_moments(
        filter_labelled(features), [*feature_cols, TARGET], [key]
    )
    models_df = moments_df.filter(F.col("n") >= min_rows).mapInArrow(
        fit_partition, schema
    )
    return models_df.join(features.filter(F.col(TARGET).isNull()), key).select(
        key,
        "n_train",
        "train_mse",
        F.col("bucket_start").alias("last_bucket"),
        linear_prediction(F.col("coefficients"), feature_cols).alias("prediction"),
    )


def _empty_forecast(features: DataFrame, *columns: str) -> DataFrame:
    return features.limit(0).withColumns(
        {name: F.lit(None).cast("double") for name in columns}
    )
