"""Look up requests by IP address and time range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import DAY, MINUTE, floor_to_multiple, log_seconds
from footfall.operators.joins import join_lookup
from footfall.sources.scratch import stage

_TIME_BIN_SECONDS = 5 * MINUTE

# Queried addresses are broadcast as hashes modulo this value, which bounds the broadcast size.
_ADDRESS_HASH_BUCKETS = 2**22


def filter_requests_by_address(
    requests: DataFrame, address: str, start: str, end: str
) -> DataFrame:
    """Return one address's requests between two log timestamps (inclusive) using a scan filter."""
    start_sec, end_sec = (
        log_seconds(F.trim(F.lit(timestamp))) for timestamp in (start, end)
    )
    return requests.filter(
        (F.col("client_ip") == address) & F.col("ts_sec").between(start_sec, end_sec)
    )


def run_batch_lookups(lookups: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requests that match each row of ``lookups``, tagged with its ``lookup_id``.

    This is the batch version of :func:`filter_requests_by_address`. Each lookup is exploded into
    the five-minute bins in which its address was active, so long ranges stay cheap and a request is
    joined only to lookups that overlap its bin. Requests are prefiltered by address hash before any
    shuffle. Lookups with an unparseable or reversed time range match nothing.
    """
    start_sec = F.col("from_sec")
    end_sec = F.col("to_sec")
    ranges = lookups.select(
        "lookup_id",
        "client_ip",
        log_seconds(F.trim("start_time")).alias("from_sec"),
        log_seconds(F.trim("end_time")).alias("to_sec"),
    ).filter(start_sec <= end_sec)

    address_hash = F.pmod(F.hash("client_ip"), F.lit(_ADDRESS_HASH_BUCKETS))
    queried_hashes = F.broadcast(ranges.select(address_hash.alias("asked")).distinct())
    candidate_requests = requests.join(
        queried_hashes, address_hash == F.col("asked"), "left_semi"
    )
    binned_requests = candidate_requests.withColumn(
        "cell", floor_to_multiple("ts_sec", _TIME_BIN_SECONDS)
    )
    active_days = stage(
        binned_requests.select("client_ip", "cell")
        .distinct()
        .groupBy("client_ip", floor_to_multiple("cell", DAY).alias("day"))
        .agg(F.collect_list("cell").alias("cells"))
    )
    activity_bounds = active_days.groupBy("client_ip").agg(
        F.min(F.array_min("cells")).alias("first_cell"), F.max("day").alias("last_day")
    )
    first_day = floor_to_multiple(F.greatest(start_sec, "first_cell"), DAY)
    last_day = F.least(end_sec, "last_day")
    binned_lookups = (
        ranges.join(activity_bounds, "client_ip")
        .filter(first_day <= last_day)
        .withColumn("day", F.explode(F.sequence(first_day, last_day, F.lit(DAY))))
        .join(active_days, ["client_ip", "day"])
        .select(*ranges.columns, F.explode("cells").alias("cell"))
        .filter(
            F.col("cell").between(
                floor_to_multiple(start_sec, _TIME_BIN_SECONDS), end_sec
            )
        )
    )
    return (
        join_lookup(binned_requests, stage(binned_lookups), ["client_ip", "cell"])
        .filter(F.col("ts_sec").between(start_sec, end_sec))
        .select("lookup_id", *requests.columns)
    )
