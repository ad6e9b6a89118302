"""Engagement segmentation: k-means on each profile's log-scaled session length and hit count."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.sources.scratch import stage

N_SEGMENTS = 5

_POINTS_PER_TASK = 250_000
_MAX_ITERATIONS = 100

# A centroid has converged when it is within this distance of its cluster's mean.
_TOLERANCE = 0.005

# Round centroids to this many decimals so that floating-point summation order does not affect them.
_DECIMALS = 6

_Centroid = tuple[float, float]


def segment_visitors(
    profiles_df: DataFrame, k: int = N_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return each profile's ``segment`` and centroid, with segments in ascending centroid order.

    Produces ``k`` non-empty segments, or one per distinct point if there are fewer than ``k``.
    """
    visitors_df = profiles_df.withColumns(
        {"x": F.log1p("avg_length"), "y": F.log1p("hits")}
    )
    points_df = stage(visitors_df.groupBy("x", "y").agg(F.count("*").alias("n")))
    n_points = points_df.count()
    if n_points <= k:
        centroids = sorted((point.x, point.y) for point in points_df.take(k)) or [
            (0.0, 0.0)
        ]
    else:
        centroids = _refine_centroids(
            points_df, _fit_kmeans(points_df, n_points, k, seed), k
        )
    return visitors_df.select(
        "client_ip", _nearest_centroid(centroids).alias("nearest")
    ).select(
        "client_ip", "nearest.segment", "nearest.center_length", "nearest.center_hits"
    )


def _fit_kmeans(
    points_df: DataFrame, n_points: int, k: int, seed: int
) -> list[_Centroid]:
    """Fit Spark ML k-means and return its centroids.

    Its random initialization depends on partitioning and row order, so both are made deterministic.
    """
    vectors_df = (
        points_df.repartition(n_points // _POINTS_PER_TASK + 1, "x", "y")
        .sortWithinPartitions("x", "y")
        .select(array_to_vector(F.array("x", "y")).alias("features"), "n")
    )
    kmeans = KMeans(
        k=k, seed=seed, weightCol="n", tol=_TOLERANCE, maxIter=_MAX_ITERATIONS
    )
    return [
        _round_centroid(*centroid)
        for centroid in kmeans.fit(vectors_df).clusterCenters()
    ]


def _refine_centroids(
    points_df: DataFrame, centroids: list[_Centroid], k: int
) -> list[_Centroid]:
    """Iterate until all ``k`` clusters are non-empty and converged; usually they already are.

    Spark ML may return an empty cluster, which is reseeded at the point farthest from its centroid.
    """
    for _ in range(_MAX_ITERATIONS):
        centroids = sorted(centroids)
        segments = (
            points_df.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.segment")
            .agg(
                *(
                    (F.sum(F.col(axis) * F.col("n")) / F.sum("n")).alias(axis)
                    for axis in "xy"
                ),
                F.max(F.struct("nearest.distance", "x", "y")).alias("farthest"),
            )
            .collect()
        )
        max_shift = max(
            math.dist(centroids[row.segment], (row.x, row.y)) for row in segments
        )
        if len(segments) == k and max_shift <= 2 * _TOLERANCE:
            return centroids
        if len(segments) == k:
            centroids = [_round_centroid(row.x, row.y) for row in segments]
        else:
            outlier = max(row.farthest for row in segments)
            centroids = [
                *(centroids[row.segment] for row in segments),
                (outlier.x, outlier.y),
            ]
    raise ArithmeticError(f"The {k} segments did not settle.")


def _nearest_centroid(centroids: list[_Centroid]) -> Column:
    candidates = (
        F.struct(
            F.hypot(F.col("x") - x, F.col("y") - y).alias("distance"),
            F.lit(segment).alias("segment"),
            F.lit(x).alias("center_length"),
            F.lit(y).alias("center_hits"),
        )
        for segment, (x, y) in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))


def _round_centroid(x: float, y: float) -> _Centroid:
    return round(float(x), _DECIMALS), round(float(y), _DECIMALS)
