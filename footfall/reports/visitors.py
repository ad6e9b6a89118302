"""Fallback means and backtest metrics for the visitor predictor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.geo import geolocate
from footfall.operators.prediction import Predictor
from footfall.sources.scratch import stage


def compute_country_means(profiles: DataFrame) -> DataFrame:
    """Compute the profile count and unweighted mean session length and hits per country."""
    return profiles.groupBy("country").agg(*_profile_aggregates())


def compute_overall_means(profiles: DataFrame) -> DataFrame:
    """Return one row with the metrics of :func:`compute_country_means` across all profiles."""
    return profiles.agg(*_profile_aggregates())


def compute_fallback_means(profiles: DataFrame) -> DataFrame:
    """Union :func:`compute_country_means` and :func:`compute_overall_means`, tagged by ``scope``."""
    country_means = compute_country_means(profiles).select(
        F.lit("country").alias("scope"), "*"
    )
    overall_means = compute_overall_means(profiles).withColumn("scope", F.lit("global"))
    return country_means.unionByName(overall_means, allowMissingColumns=True)


def backtest(activity: DataFrame, profiles: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute per-tier errors of predicting ``activity`` from earlier profiles, vs. a mean baseline."""
    actual = activity.select(F.col("client_ip").alias("ip"), "avg_length", "hits")
    predictor = Predictor(profiles)
    predicted = predictor.predict(stage(geolocate(actual, ranges, "ip")))
    target_cols = {"length": "avg_length", "hits": "hits"}
    errors = {
        name: F.col(f"pred_{name}") - F.col(column)
        for name, column in target_cols.items()
    }
    baseline_errors = {
        name: F.col(f"mean.{column}") - F.col(column)
        for name, column in target_cols.items()
    }
    return (
        predicted.withColumn("mean", predictor.global_means())
        .groupBy("tier")
        .agg(
            F.count("*").alias("n_ips"),
            *(F.avg(error**2).alias(f"mse_{name}") for name, error in errors.items()),
            *(
                F.avg(F.abs(error)).alias(f"mae_{name}")
                for name, error in errors.items()
            ),
            *(
                F.avg(error**2).alias(f"base_mse_{name}")
                for name, error in baseline_errors.items()
            ),
        )
    )


def _profile_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_ips"),
        F.avg("avg_length").alias("mean_length"),
        F.avg("hits").alias("mean_hits"),
    ]
