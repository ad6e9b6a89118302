"""Diff two releases of the geolocation database and measure the affected traffic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.addresses import address_number
from footfall.functions.places import name_or_unknown
from footfall.operators.cumulative import add_running_totals
from footfall.operators.geo import address_block, join_ip_ranges
from footfall.sources.scratch import stage


def compare_editions(
    old_ranges: DataFrame, new_ranges: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return one row per maximal contiguous IP range with the same location change.

    Each row is labelled ``added``, ``dropped`` or ``moved`` and includes its request and distinct
    IP counts. Ranges within each release must not overlap. Only country and city are compared, so
    splitting a range or updating its coordinates does not count as a change.
    """
    changed_ranges = stage(_find_changed_ranges(old_ranges, new_ranges))
    ip_counts = requests.groupBy("client_ip").count()
    ip_counts = ip_counts.withColumn("number", address_number(F.col("client_ip")))
    traffic = (
        join_ip_ranges(ip_counts, changed_ranges.select("ip_start", "ip_end"), "number")
        .groupBy("ip_start")
        .agg(F.sum("count").alias("n_requests"), F.count("*").alias("n_ips"))
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "dropped")
        .otherwise("moved")
    )
    return changed_ranges.join(traffic, "ip_start", "left").select(
        "ip_start",
        "ip_end",
        change_type.alias("change"),
        *(
            F.col(release)[c].alias(f"{release}_{c}")
            for release in ("old", "new")
            for c in ("country", "city")
        ),
        *(F.zeroifnull(c).alias(c) for c in ("n_requests", "n_ips")),
    )


def _find_changed_ranges(old_ranges: DataFrame, new_ranges: DataFrame) -> DataFrame:
    """Split the IP space where either release's location changes and keep the differing ranges."""
    bounds = old_ranges.unionByName(new_ranges).selectExpr(
        "explode(array(ip_start, ip_end + 1)) AS bound"
    )
    boundary_ips = bounds.distinct().selectExpr(
        "bound", "explode(array(bound - 1, bound)) AS number"
    )
    location = F.struct("country", name_or_unknown(F.col("city")).alias("city"))
    for release, ranges in (("old", old_ranges), ("new", new_ranges)):
        range_locations = ranges.select("ip_start", "ip_end", location.alias(release))
        boundary_ips = join_ip_ranges(boundary_ips, range_locations, "number").drop(
            "ip_start", "ip_end"
        )

    def get_locations_at(ip_num: Column) -> Column:
        return F.max(F.when(F.col("number") == ip_num, F.struct("old", "new")))

    bound = F.col("bound")
    change_points = stage(
        boundary_ips.groupBy(bound)
        .agg(
            get_locations_at(bound - 1).alias("below"),
            get_locations_at(bound).alias("above"),
        )
        .filter("NOT below <=> above")
        .selectExpr("bound", "above.*", "1 AS n")
    )
    indexed_points = add_running_totals(
        change_points, ["n"], order=["bound"], block=address_block("bound")
    )

    # Change point N starts range N and ends range N - 1, so emit a row for each.
    range_endpoints = indexed_points.withColumn(
        "run", F.explode(F.array("cum_n", F.col("cum_n") - 1))
    )
    next_bound = F.lead(bound).over(Window.partitionBy("run").orderBy(bound))
    candidate_ranges = range_endpoints.select(
        bound.alias("ip_start"), (next_bound - 1).alias("ip_end"), "old", "new"
    )
    return candidate_ranges.filter("ip_end IS NOT NULL AND NOT old <=> new")
