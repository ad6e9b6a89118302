"""Traffic and engagement reports by visitor location. IPs are geolocated after aggregation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.log_lines import is_get
from footfall.functions.places import has_location_name, name_or_unknown
from footfall.functions.times import HOUR, floor_to_multiple
from footfall.operators.cumulative import top_n_with_ties
from footfall.operators.geo import geolocate
from footfall.operators.profiles import get_longest_sessions


def compute_hourly_load(requests: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count users and requests per hour and country, using ``NONE`` for unknown countries."""
    is_get_request = is_get(F.col("method"))
    ip_counts = requests.groupBy(
        floor_to_multiple("ts_sec", HOUR).alias("hour_start"), "client_ip"
    ).agg(
        F.count_if(is_get_request).alias("n_get"),
        F.count_if(~is_get_request).alias("n_non_get"),
    )
    country_counts = (
        geolocate(ip_counts, ranges)
        .groupBy("hour_start", name_or_unknown(F.col("country")).alias("country"))
        .agg(
            F.count("*").alias("n_users"),
            F.sum("n_get").alias("n_get"),
            F.sum("n_non_get").alias("n_non_get"),
        )
    )
    n_requests = F.col("n_get") + F.col("n_non_get")
    hour_total = F.sum(n_requests).over(Window.partitionBy("hour_start"))
    return country_counts.withColumn("request_share", n_requests / hour_total)


def get_top_engaged(
    sessions: DataFrame, ranges: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` IPs per country by longest session, including ties."""
    longest_sessions = (
        geolocate(get_longest_sessions(sessions), ranges)
        .filter(has_location_name(F.col("country")))
        .select("country", "client_ip", "max_length", "start_sec")
    )
    top_ips = top_n_with_ties(
        longest_sessions, "max_length", limit, "engagement_rank", by=["country"]
    )
    return top_ips.select(
        "country", "client_ip", "engagement_rank", "max_length", "start_sec"
    )


def compute_engagement_rollup(sessions: DataFrame, ranges: DataFrame) -> DataFrame:
    """Roll up session metrics of geolocated IPs by ``city``, by ``country`` and for ``all``."""
    ip_stats = sessions.groupBy("client_ip").agg(
        F.count("*").alias("n_sessions"),
        F.sum("session_length").alias("total_length"),
        F.sum("url_hits").alias("hits"),
        F.max("session_length").alias("max_length"),
    )
    scope = F.get(F.lit(["city", "country", "all"]), F.bit_count(F.grouping_id()))
    metrics = {
        "n_ips": F.count("*"),
        "n_sessions": F.sum("n_sessions"),
        "mean_length": F.sum("total_length") / F.sum("n_sessions"),
        "mean_hits": F.sum("hits") / F.sum("n_sessions"),
        "max_length": F.max("max_length"),
    }
    return (
        geolocate(ip_stats, ranges)
        .filter("located")
        .withColumns(
            {column: name_or_unknown(F.col(column)) for column in ("country", "city")}
        )
        .rollup("country", "city")
        .agg(
            scope.alias("scope"),
            *(metric.alias(name) for name, metric in metrics.items())
        )
        .select("scope", "country", "city", *metrics)
    )
