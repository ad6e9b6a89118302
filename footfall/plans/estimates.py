"""Approximate metrics for dashboards. Distinct counts are typically within one or two percent."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.times import HOUR
from footfall.operators.sessions import build_session_spans
from footfall.reports import estimates
from footfall.sources import tables
from footfall.sources.formats import write_table
from footfall.sources.scratch import create_scratch_folder


def approx_unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per hour, per day and overall from stored hourly sketches."""
    sketches = estimates.build_visitor_sketches(
        tables.web_requests(spark, data_dir), HOUR
    )
    stored_sketches = write_table(
        sketches, f"{create_scratch_folder(spark)}/hourly_visitors"
    )
    return estimates.estimate_visitors_by_period(stored_sketches)


def approx_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, user-backend pairs and URLs per load balancer and minute."""
    return estimates.estimate_balancer_load(tables.web_requests(spark, data_dir))


def approx_trailing_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users over trailing 5-, 10- and 60-minute windows for each minute."""
    return estimates.estimate_trailing_users(tables.web_requests(spark, data_dir))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session-length percentiles per backend and overall."""
    return estimates.estimate_length_quantiles(
        build_session_spans(tables.web_requests(spark, data_dir))
    )


def approx_heavy_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IPs, such as proxies, with at least 0.2 percent of a day's requests."""
    return estimates.find_heavy_hitters(tables.web_requests(spark, data_dir))


def approx_urls_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct URLs per client IP over the whole log."""
    return estimates.estimate_pages_by_address(tables.web_requests(spark, data_dir))
