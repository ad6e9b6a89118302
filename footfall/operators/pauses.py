"""Inactivity gaps between the consecutive seconds in which a key made requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import HOUR, floor_to_multiple
from footfall.operators.sessions import SESSION_KEYS


def compute_request_gaps(
    requests: DataFrame, keys: Sequence[str] = SESSION_KEYS
) -> DataFrame:
    """Return ``last_sec``, ``next_sec`` and ``gap_seconds`` per pair of consecutive active seconds.

    Each key is bucketed by hour into arrays of at most 3,600 seconds. Gaps that cross an hour
    boundary are computed with a window over one row per hour.
    """
    hourly = requests.groupBy(
        *keys, floor_to_multiple("ts_sec", HOUR).alias("hour")
    ).agg(F.sort_array(F.collect_set("ts_sec")).alias("seconds"))
    within_hour_gaps = hourly.select(
        *keys, "seconds", F.posexplode("seconds").alias("position", "next_sec")
    ).select(
        *keys, F.get("seconds", F.col("position") - 1).alias("last_sec"), "next_sec"
    )
    ordered_window = Window.partitionBy(*keys).orderBy("hour")
    cross_hour_gaps = hourly.select(
        *keys,
        "hour",
        F.array_min("seconds").alias("next_sec"),
        F.array_max("seconds").alias("end")
    ).select(*keys, F.lag("end").over(ordered_window).alias("last_sec"), "next_sec")
    return (
        within_hour_gaps.unionByName(cross_hour_gaps)
        .filter(F.col("last_sec").isNotNull())
        .withColumn("gap_seconds", F.col("next_sec") - F.col("last_sec"))
    )


def compute_gap_histogram(
    requests: DataFrame, keys: Sequence[str] = SESSION_KEYS
) -> DataFrame:
    """Count the gaps (``n_gaps``) of each length (``gap_seconds``)."""
    return (
        compute_request_gaps(requests, keys)
        .groupBy("gap_seconds")
        .agg(F.count("*").alias("n_gaps"))
    )
