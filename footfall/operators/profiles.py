"""Visitor profiles: session metrics and geolocation per IP address."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.places import name_or_unknown
from footfall.sources import schemas


def aggregate_address_activity(sessions: DataFrame) -> DataFrame:
    """Compute each address's session count, mean session length, and total and mean URL hits."""
    return sessions.groupBy("client_ip").agg(
        F.count("*").alias("n_sessions"),
        F.avg("session_length").alias("avg_length"),
        F.sum("url_hits").alias("hits"),
        F.avg("url_hits").alias("avg_hits"),
    )


def get_longest_sessions(sessions: DataFrame) -> DataFrame:
    """Return ``max_length`` and ``start_sec`` of each address's longest session, earliest if tied."""
    longest = F.min(
        F.struct((-F.col("session_length")).alias("negated_length"), "start_sec")
    )
    return sessions.groupBy("client_ip").agg(
        (-longest["negated_length"]).alias("max_length"),
        longest["start_sec"].alias("start_sec"),
    )


def as_profiles(located_activity: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project geolocated addresses onto the profile schema, dropping unlocated ones."""
    return (
        located_activity.filter("located")
        .withColumn("city", name_or_unknown(F.col("city")))
        .select(*schemas.columns(schemas.PROFILES_SCHEMA), *keep)
    )


def get_unlocated_addresses(located_activity: DataFrame) -> DataFrame:
    """Return the addresses that :func:`as_profiles` drops, as ``malformed`` or ``uncovered``."""
    reason = F.when(F.col("ip_num").isNull(), "malformed").otherwise("uncovered")
    return located_activity.filter("NOT located").select(
        "client_ip", reason.alias("reason"), "avg_length", "hits"
    )
