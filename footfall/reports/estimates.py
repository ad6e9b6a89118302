"""Approximate dashboard metrics from bounded-size sketches, for when exact counts cost too much."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import DAY, HOUR, MINUTE, floor_to_multiple, utc_date
from footfall.operators.joins import join_lookup
from footfall.operators.sessions import PAGE_KEYS
from footfall.operators.spread import spread
from footfall.sources.scratch import checkpoint

# HyperLogLog with 2^14 registers: at most 16 KiB per sketch and a standard error of 0.8 percent.
_SKETCH_BITS = 14

# The rank error of an approximate quantile is at most 1 / accuracy of the group's row count.
_QUANTILE_ACCURACY = 2000


def build_visitor_sketches(requests: DataFrame, period: int) -> DataFrame:
    """Return the request count and a mergeable HLL sketch of client IPs per tumbling window."""
    return requests.groupBy(
        floor_to_multiple("ts_sec", period).alias("period_start")
    ).agg(F.count("*").alias("n_requests"), _hll_sketch("client_ip").alias("sketch"))


def estimate_visitors_by_period(hourly_sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches to estimate distinct IPs per ``hour``, per ``day`` and for ``all``."""
    hour = F.col("period_start")
    scope_starts = {
        "hour": hour,
        "day": floor_to_multiple(hour, DAY),
        "all": F.lit(0).cast("long"),
    }
    periods = F.map_from_arrays(
        F.lit(list(scope_starts)), F.array(*scope_starts.values())
    )
    return (
        hourly_sketches.select(
            F.explode(periods).alias("scope", "period_start"), "n_requests", "sketch"
        )
        .groupBy("scope", "period_start")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            _hll_union_estimate().alias("est_ips"),
        )
    )


def estimate_trailing_users(
    requests: DataFrame, window_minutes: Sequence[int] = (5, 10, 60)
) -> DataFrame:
    """Estimate distinct IPs over each trailing window, for every minute that has requests.

    The log is scanned once; only the per-minute sketches are replicated across windows. Adjacent
    minutes are co-located first, so partial aggregation merges most copies before the shuffle.
    """
    minute = F.col("period_start")
    window_ends = F.sequence(
        minute, minute + (F.col("n_minutes") - 1) * MINUTE, F.lit(MINUTE)
    )
    return (
        build_visitor_sketches(requests, MINUTE)
        .transform(spread, floor_to_multiple(minute, HOUR))
        .withColumn("n_minutes", F.explode(F.lit(list(window_minutes))))
        .withColumn("minute_start", F.explode(window_ends))
        .groupBy("minute_start", "n_minutes")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            _hll_union_estimate().alias("est_users"),
            F.max(minute).alias("latest_minute"),
        )
        .filter(F.col("latest_minute") == F.col("minute_start"))
        .drop("latest_minute")
    )


def estimate_balancer_load(requests: DataFrame) -> DataFrame:
    """Count requests and estimate distinct users, user-backend pairs and pages per ELB and minute."""
    return requests.groupBy(
        "elb", floor_to_multiple("ts_sec", MINUTE).alias("minute_start")
    ).agg(
        F.count("*").alias("n_requests"),
        _hll_estimate("client_ip").alias("est_users"),
        _hll_estimate("client_ip", "backend").alias("est_pairs"),
        _hll_estimate(*PAGE_KEYS).alias("est_urls"),
    )


def estimate_pages_by_address(requests: DataFrame) -> DataFrame:
    """Count requests and estimate distinct pages per client IP, without shuffling URLs."""
    return requests.groupBy("client_ip").agg(
        F.count("*").alias("n_requests"), _hll_estimate(*PAGE_KEYS).alias("est_urls")
    )


def estimate_length_quantiles(
    sessions: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate session length percentiles for each ``backend`` and for ``all``."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = sessions.rollup("backend").agg(
        F.when(F.grouping("backend") == 1, "all").otherwise("backend").alias("scope"),
        F.count("*").alias("n_sessions"),
        F.percentile_approx("session_length", fractions, _QUANTILE_ACCURACY).alias(
            "lengths"
        ),
    )
    exploded = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "lengths")).alias(
        "pct", "est_length"
    )
    return quantiles.select("*", exploded).select(
        "scope", "backend", "pct", "n_sessions", "est_length"
    )


def find_heavy_hitters(requests: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Return the IPs that make at least ``1 / share_denominator`` of a UTC day's requests.

    Counts are exact, since partial aggregation already reduces a hot key to one row per task.
    ``est_requests`` therefore has no estimation error.
    """
    dated_requests = requests.select(utc_date("ts_sec").alias("log_date"), "client_ip")
    daily_totals = dated_requests.groupBy("log_date").agg(
        F.count("*").alias("day_requests")
    )
    ip_counts = dated_requests.groupBy("log_date", "client_ip").agg(
        F.count("*").alias("est_requests")
    )
    return (
        join_lookup(ip_counts, checkpoint(daily_totals), ["log_date"])
        .filter(F.col("est_requests") * share_denominator >= F.col("day_requests"))
        .select("log_date", "client_ip", "day_requests", "est_requests")
    )


def _hll_sketch(*columns: str) -> Column:
    # Hash first to support multi-column keys and empty strings, which the sketch would skip.
    return F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS)


def _hll_estimate(*columns: str) -> Column:
    return F.hll_sketch_estimate(_hll_sketch(*columns))


def _hll_union_estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch"))
