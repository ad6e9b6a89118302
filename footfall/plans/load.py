"""Load time series and training data for the load models.

A bucket is a 60-second window starting at the earliest request not covered by a previous bucket.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import training
from footfall.jobs.outcomes import read_with_outcomes
from footfall.operators.buckets import assign_buckets
from footfall.operators.load import (
    FEATURE_WINDOW,
    MODEL_WINDOW,
    filter_labelled,
    build_load_features,
    training_columns,
)
from footfall.operators.parsing import LINE_KEY, parse_records, parse_requests
from footfall.reports import places, traffic
from footfall.sources import replay, tables
from footfall.sources.scratch import create_scratch_folder, stage
from footfall.sources.store import TableStore


def load_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each request with its bucket's start time and number."""
    return assign_buckets(tables.web_requests(spark, data_dir))


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bucket's six load counters and the next bucket's requests per second."""
    return traffic.compute_bucket_metrics(tables.web_requests(spark, data_dir))


def trailing_load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 40 trailing load features of a ten-bucket window from the stored requests."""
    features = build_load_features(tables.web_requests(spark, data_dir), FEATURE_WINDOW)
    return filter_labelled(features).select(*training_columns(FEATURE_WINDOW))


def build_training_set(
    spark: SparkSession, data_dir: str, window: int = MODEL_WINDOW
) -> DataFrame:
    """Build and store the features and target for next-minute load from the raw log."""
    log_path = replay.write_temp_log_files(tables.raw_log(spark, data_dir))
    work_dir = create_scratch_folder(spark)
    output_dir = create_scratch_folder(spark)
    training_set = training.build_training_set(
        spark, log_path, work_dir, output_dir, window
    )
    return training_set.select(*training_columns(window))


def extend_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored training set from the raw log, recomputing rows affected by late data."""
    history = tables.web_requests(spark, data_dir)
    new_requests = stage(parse_requests(tables.raw_log(spark, data_dir)))
    store = TableStore(spark, create_scratch_folder(spark))
    training.store_training_set(store, history, "history")
    training.update_training_set(
        store, new_requests, history.unionByName(new_requests), "delivery"
    )
    training_set = read_with_outcomes(store, training.TRAINING_SET, "unchanged")
    return training_set.select(*training_columns(MODEL_WINDOW), "outcome")


def trailing_distinct_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users and user-backend pairs exactly over the last one to ten buckets."""
    return traffic.count_trailing_distinct(tables.web_requests(spark, data_dir))


def clock_minute_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load counters per clock minute, filling idle minutes with zeros."""
    return traffic.build_minute_series(tables.web_requests(spark, data_dir))


def backend_load_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each load balancer distributes requests and users across backends per minute."""
    return traffic.compute_backend_shares(tables.web_requests(spark, data_dir))


def peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak 60-second window and peak second per load balancer and day."""
    return traffic.find_daily_peaks(tables.web_requests(spark, data_dir))


def country_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly load by visitor country."""
    requests = tables.web_requests(spark, data_dir)
    geo_ranges = tables.geo_ranges(spark, data_dir)
    return places.compute_hourly_load(requests, geo_ranges)


def backend_latency_under_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request counts, latency and server errors per backend and minute."""
    records = parse_records(tables.raw_log(spark, data_dir), keep=LINE_KEY)
    timings = records.select(
        *LINE_KEY, "ts_sec", "backend", "backend_time", "elb_status"
    )
    return traffic.compute_backend_latency(timings.distinct())
