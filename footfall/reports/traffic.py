"""Traffic reports: request volume over time, daily peaks, and backend load and latency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import HOUR, MINUTE, floor_to_multiple, utc_date
from footfall.operators.buckets import BUCKET, assign_buckets
from footfall.operators.cumulative import (
    exact_percentile,
    add_running_totals,
    generate_value_range,
)
from footfall.operators.joins import join_lookup
from footfall.operators.load import (
    COUNTERS,
    FEATURE_WINDOW,
    TARGET,
    compute_load_counters,
    add_features,
)
from footfall.sources.scratch import checkpoint, stage


def compute_bucket_metrics(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compute the counters of each request-anchored bucket and the load of the next bucket."""
    buckets = compute_load_counters(assign_buckets(requests), BUCKET)
    return add_features(buckets, 1).select("bucket_start", *COUNTERS, TARGET, *keep)


def compute_minute_counters(requests: DataFrame) -> DataFrame:
    """Compute the load counters for each clock minute that has requests."""
    with_minute = requests.withColumn(
        "minute_start", floor_to_multiple("ts_sec", MINUTE)
    )
    return compute_load_counters(with_minute, ["minute_start"])


def build_minute_series(requests: DataFrame) -> DataFrame:
    """Zero-fill idle minutes in :func:`compute_minute_counters` and add the next minute's load."""
    counters = checkpoint(compute_minute_counters(requests))
    minute = F.col("minute_start")
    minutes = generate_value_range(
        counters, F.min(minute), F.max(minute), MINUTE, "minute_start"
    )
    series = minutes.join(counters, "minute_start", "left").fillna(0, list(COUNTERS))
    next_minute_load = series.select(
        (minute - MINUTE).alias("minute_start"),
        ((F.col("n_non_get") + F.col("n_get")) / MINUTE).alias(TARGET),
    )
    return series.join(next_minute_load, "minute_start", "left")


def count_trailing_distinct(
    requests: DataFrame, window: int = FEATURE_WINDOW
) -> DataFrame:
    """Count exact distinct users and user-backend pairs over the last 1 to ``window`` buckets.

    Each window counts a user at their first occurrence in it, i.e. the one whose previous
    occurrence falls outside it. Occurrences are therefore pre-aggregated by the distance to the
    previous one, and only those counts, not the user rows, are replicated across windows.
    """
    bucket = F.col("bucket_no")
    bucketed = assign_buckets(requests).select(
        "bucket_no", "bucket_start", "client_ip", "backend"
    )
    user_window = Window.partitionBy("client_ip", "stretch").orderBy("bucket_no")
    pair_window = Window.partitionBy("client_ip", "stretch", "backend").orderBy(
        "bucket_no"
    )

    # Split each user's history into overlapping chunks to avoid a skewed sort for proxy IPs.
    chunk_size = 32 * window
    chunk_ids = F.sequence(
        F.floor(bucket / chunk_size), F.floor((bucket + window) / chunk_size)
    )
    gap_cols = {
        "user_absence": F.least(
            bucket - F.lag(bucket).over(user_window), F.lit(window)
        ),
        "pair_absence": F.least(
            bucket - F.lag(bucket).over(pair_window), F.lit(window)
        ),
    }
    occurrence_counts = (
        bucketed.distinct()
        .withColumn("stretch", F.explode(chunk_ids))
        .withColumns(gap_cols)
        .filter(F.col("stretch") == F.floor(bucket / chunk_size))
        .groupBy("bucket_no", "bucket_start", *gap_cols)
        .agg(F.count("*").alias("n"))
    )

    # ``depth`` is the occurrence's offset, in buckets, from the start of the window.
    depth = F.col("depth")
    n_buckets = F.col("n_buckets")
    return (
        occurrence_counts.withColumn(
            "n_buckets", F.explode(F.sequence(F.lit(1), F.lit(window)))
        )
        .withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.least(n_buckets - 1, bucket)))
        )
        .groupBy((bucket - depth).alias("first_bucket"), "n_buckets")
        .agg(
            F.max(F.when(depth == n_buckets - 1, F.col("bucket_start"))).alias(
                "bucket_start"
            ),
            F.sum(F.when(F.col("user_absence") > depth, F.col("n"))).alias("n_users"),
            F.sum(F.when(F.col("pair_absence") > depth, F.col("n"))).alias("n_pairs"),
        )
        .filter(F.col("bucket_start").isNotNull())
        .select("bucket_start", "n_buckets", "n_users", "n_pairs")
    )


def compute_backend_shares(requests: DataFrame) -> DataFrame:
    """Compute each backend's request share, users and multi-backend users per minute and ELB."""
    minute = floor_to_multiple("ts_sec", MINUTE).alias("minute_start")
    route_counts = requests.groupBy(minute, "elb", "backend", "client_ip").agg(
        F.count("*").alias("n")
    )
    backends_per_user = F.count("*").over(
        Window.partitionBy("minute_start", "elb", "client_ip")
    )
    backend_stats = (
        route_counts.withColumn("is_split", backends_per_user > 1)
        .groupBy("minute_start", "elb", "backend")
        .agg(
            F.sum("n").alias("n_requests"),
            F.count("*").alias("n_users"),
            F.count_if("is_split").alias("n_split_users"),
        )
    )
    balancer_total = F.sum("n_requests").over(Window.partitionBy("minute_start", "elb"))
    share = (F.col("n_requests") / balancer_total).alias("request_share")
    return backend_stats.select(
        "minute_start",
        "elb",
        "backend",
        "n_requests",
        "n_users",
        share,
        "n_split_users",
    )


def find_daily_peaks(requests: DataFrame) -> DataFrame:
    """Find the peak 60-second sliding window and peak one-second load per ELB and UTC day."""
    second = F.col("ts_sec")

    # Sliding windows that start in one hour also need the first 59 seconds of the next hour.
    hours = F.sequence(
        floor_to_multiple(second - (MINUTE - 1), HOUR),
        floor_to_multiple(second, HOUR),
        F.lit(HOUR),
    )
    lookahead_window = (
        Window.partitionBy("elb", "hour").orderBy(second).rangeBetween(0, MINUTE - 1)
    )
    peak = F.min(F.struct((-F.col("n_ahead")).alias("negated_requests"), "ts_sec"))
    daily_peaks = (
        requests.groupBy("elb", second)
        .agg(F.count("*").alias("n"))
        .withColumn("hour", F.explode(hours))
        .withColumn("n_ahead", F.sum("n").over(lookahead_window))
        .filter(F.col("hour") == floor_to_multiple(second, HOUR))
        .groupBy("elb", utc_date(second).alias("log_date"))
        .agg(
            peak["ts_sec"].alias("peak_start"),
            (-peak["negated_requests"]).alias("peak_requests"),
            F.max("n").alias("max_second_requests"),
        )
    )

    peak_start = F.col("peak_start")
    peak_end = F.col("peak_start") + (MINUTE - 1)
    minutes = F.sequence(floor_to_multiple(peak_start, MINUTE), peak_end, F.lit(MINUTE))
    peak_minutes = daily_peaks.withColumn("minute", F.explode(minutes))
    client_requests = requests.select(
        "elb", second, "client_ip", floor_to_multiple(second, MINUTE).alias("minute")
    )
    return (
        join_lookup(client_requests, checkpoint(peak_minutes), ["elb", "minute"])
        .filter(second.between(peak_start, peak_end))
        .groupBy("elb", "log_date", "peak_start", "peak_requests")
        .agg(
            (F.col("peak_requests") / MINUTE).alias("peak_rps"),
            F.count_distinct("client_ip").alias("peak_users"),
            F.max("max_second_requests").alias("max_second_requests"),
        )
    )


def compute_backend_latency(records: DataFrame) -> DataFrame:
    """Compute requests, 5xx errors, and mean and exact p95 latency per minute and backend."""
    group_keys = ["minute_start", "backend"]
    latency = F.col("backend_time")
    histogram = records.groupBy(
        floor_to_multiple("ts_sec", MINUTE).alias("minute_start"), "backend", latency
    )
    histogram = histogram.agg(
        F.count("*").alias("n"),
        F.count(latency).alias("n_timed"),
        F.count_if(F.col("elb_status").between(500, 599)).alias("n_errors"),
    )
    # Log-scale blocks partition a busy backend's many distinct latencies roughly evenly.
    block = F.floor(F.log2(F.least(latency, F.lit(float(HOUR)))) * 8)
    cumulative = add_running_totals(
        stage(histogram),
        ["n_timed"],
        order=["backend_time"],
        block=block,
        by=group_keys,
    )
    return cumulative.groupBy(*group_keys).agg(
        F.sum("n").alias("n_requests"),
        F.sum("n_errors").alias("n_errors"),
        F.try_divide(F.sum(latency * F.col("n_timed")), F.sum("n_timed")).alias(
            "mean_time"
        ),
        exact_percentile("backend_time", "n_timed", 95).alias("p95_time"),
    )
