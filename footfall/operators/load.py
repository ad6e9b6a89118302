"""Per-bucket load counters, and the rolling-window features and target for the load models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.log_lines import is_get
from footfall.operators.buckets import BUCKET, BUCKET_SECONDS, assign_buckets

COUNTERS = ("n_users", "n_backends", "n_pairs", "n_elbs", "n_non_get", "n_get")

# Counters used as features, in their column order within each trailing span.
SIGNALS = ("users", "pairs", "non_get", "get")
TARGET = "next_rps"

# Trailing window sizes, in buckets, for the full feature table and for model training.
FEATURE_WINDOW = 10
MODEL_WINDOW = 5

BUCKETS_PER_STRETCH = 1024


def compute_load_counters(requests: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count requests and distinct users, backends, user-backend pairs and ELBs per group."""
    route_counts = _count_methods(requests, [*by, "client_ip", "backend", "elb"])
    return route_counts.groupBy(*by).agg(
        F.count_distinct("client_ip").alias("n_users"),
        F.count_distinct("backend").alias("n_backends"),
        F.count_distinct("client_ip", "backend").alias("n_pairs"),
        F.count_distinct("elb").alias("n_elbs"),
        F.sum("n_non_get").alias("n_non_get"),
        F.sum("n_get").alias("n_get"),
    )


def compute_bucket_counters(
    requests: DataFrame, by: Sequence[str] = (), width: int = BUCKET_SECONDS
) -> DataFrame:
    """Return one row per request-aligned bucket with the four counters used as features.

    Pairs roll up into users and users into buckets, which is cheaper than
    :func:`compute_load_counters`.
    """
    bucket_keys = [*by, *BUCKET]
    pair_counts = _count_methods(
        assign_buckets(requests, by, width), [*bucket_keys, "client_ip", "backend"]
    )
    return pair_counts.groupBy(*bucket_keys).agg(
        F.count_distinct("client_ip").alias("n_users"),
        F.count("*").alias("n_pairs"),
        F.sum("n_non_get").alias("n_non_get"),
        F.sum("n_get").alias("n_get"),
    )


def feature_names(window: int) -> list[str]:
    """Return ``users_1, pairs_1, non_get_1, get_1, users_2, ...`` for spans up to ``window``."""
    return [f"{signal}_{span}" for span in range(1, window + 1) for signal in SIGNALS]


def add_features(
    buckets: DataFrame, window: int, by: Sequence[str] = (), width: int = BUCKET_SECONDS
) -> DataFrame:
    """Add rolling features and the target to the output of :func:`compute_bucket_counters`.

    Features are trailing sums: ``users_3`` sums ``n_users`` over the current bucket and the two
    before it. ``window_start`` is the start of the oldest bucket in the window, or null if the
    window is incomplete. The lead columns (``next_start``, ``next_<signal>`` and the target
    ``next_rps``) are null for the last bucket.

    The series is partitioned into chunks that overlap by one window, so no task holds all of it.
    """
    if window < 1:
        raise ValueError(
            f"The feature window must hold at least one bucket, not {window}."
        )

    def chunk_id(offset: int) -> Column:
        return F.floor((F.col("bucket_no") + offset) / BUCKETS_PER_STRETCH)

    chunk_window = Window.partitionBy(*by, "_stretch").orderBy("bucket_no")
    columns = {
        "window_start": F.lag("bucket_start", window - 1).over(chunk_window),
        "next_start": F.lead("bucket_start").over(chunk_window),
        **{
            f"next_{signal}": F.lead(f"n_{signal}").over(chunk_window)
            for signal in SIGNALS
        },
    }
    for span in range(1, window + 1):
        trailing_window = chunk_window.rowsBetween(1 - span, 0)
        columns |= {
            f"{signal}_{span}": F.sum(f"n_{signal}").over(trailing_window)
            for signal in SIGNALS
        }
    return (
        buckets.withColumn(
            "_stretch", F.explode(F.sequence(chunk_id(-1), chunk_id(window - 1)))
        )
        .withColumns(columns)
        .filter(F.col("_stretch") == chunk_id(0))
        .withColumn(TARGET, (F.col("next_non_get") + F.col("next_get")) / width)
        .drop("_stretch")
    )


def build_load_features(
    requests: DataFrame, window: int = MODEL_WINDOW, by: Sequence[str] = ()
) -> DataFrame:
    """Return :func:`add_features` rows for all buckets with a full window, including the last."""
    features = add_features(compute_bucket_counters(requests, by), window, by)
    return features.filter(F.col("window_start").isNotNull())


def filter_labelled(features: DataFrame) -> DataFrame:
    """Keep the feature rows with a non-null target."""
    return features.filter(F.col(TARGET).isNotNull())


def training_columns(window: int) -> list[str]:
    """Return the column names of a published training set."""
    return ["bucket_start", *feature_names(window), TARGET]


def current_rps() -> Column:
    """Return the requests per second in a feature row's current bucket."""
    return (F.col("non_get_1") + F.col("get_1")) / BUCKET_SECONDS


def _count_methods(requests: DataFrame, by: Sequence[str]) -> DataFrame:
    is_get_request = is_get(F.col("method"))
    return requests.groupBy(*dict.fromkeys(by)).agg(
        F.count_if(~is_get_request).alias("n_non_get"),
        F.count_if(is_get_request).alias("n_get"),
    )
