"""Nearest-neighbour search over a city's address profiles, by numeric IP distance.

Sorting a city's queries together with its profiles places each query next to its neighbours, but
would process a large city in a single task. Cities are therefore partitioned into /16 address
blocks, and the nearest profiles on either side are replicated into each block, at any distance.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.addresses import address_number
from footfall.functions.places import is_known_city
from footfall.operators.cumulative import add_running_totals

_CITY_KEYS = ("country", "city")
_BLOCK_BITS = 16


def rank_in_city(profiles: DataFrame) -> DataFrame:
    """Add ``ip_num``, ``city_size`` and a 1-based ``city_rank`` by ``ip_num``, then ``client_ip``."""
    ip_num_df = profiles.withColumns(
        {"ip_num": address_number(F.col("client_ip")), "n": F.lit(1)}
    )
    order = ["ip_num", "client_ip"]
    ranked_df = add_running_totals(
        ip_num_df, ["n"], order=order, block=_ip_block(), by=_CITY_KEYS
    )
    return ranked_df.withColumnsRenamed(
        {"cum_n": "city_rank", "all_n": "city_size"}
    ).drop("n")


def mark_block_edges(profiles: DataFrame) -> DataFrame:
    """Add ``block`` and ``is_edge``, which flags each city's lowest and highest IP in a block."""
    ip_num = F.col("ip_num")
    block_window = Window.partitionBy("block", *_CITY_KEYS)
    return (
        profiles.withColumn("ip_num", address_number(F.col("client_ip")))
        .withColumn("block", _ip_block())
        .withColumn(
            "is_edge",
            ip_num.isin(
                F.min(ip_num).over(block_window), F.max(ip_num).over(block_window)
            ),
        )
    )


def filter_neighbor_candidates(
    marked_profiles: DataFrame, queries: DataFrame
) -> DataFrame:
    """Keep the rows of :func:`mark_block_edges` that could be a query's exact or nearest match."""
    # There are only 2^16 blocks, so their IDs are always small enough to broadcast.
    queried_blocks = F.broadcast(
        queries.select(_ip_block().alias("asked_block")).distinct()
    )
    return (
        marked_profiles.join(
            queried_blocks, F.col("block") == F.col("asked_block"), "left"
        )
        .filter(F.col("is_edge") | F.col("asked_block").isNotNull())
        .drop("asked_block", "block", "is_edge", "ip_num")
    )


def add_nearest_neighbors(queries: DataFrame, profiles: DataFrame, k: int) -> DataFrame:
    """Add ``neighbors``: up to ``k`` profiles in each query's city, nearest by ``ip_num`` first.

    Each neighbour has ``distance``, ``ip_num``, ``client_ip``, ``avg_length`` and ``hits``. Ties
    are broken by ascending ``ip_num``, then ``client_ip``. Queries without a known city have no
    neighbours.
    """
    has_known_city = is_known_city(F.col("country"), F.col("city"))
    profile = F.struct("ip_num", "client_ip", "avg_length", "hits")
    keyed_profiles = (
        profiles.filter(has_known_city)
        .withColumn("ip_num", address_number(F.col("client_ip")))
        .select(*_CITY_KEYS, _ip_block().alias("block"), profile.alias("profile"))
    )
    # Queries with a null ip_num match nothing; hash them across blocks to avoid skew.
    fallback_block = F.pmod(F.xxhash64(*queries.columns), F.lit(2**_BLOCK_BITS))
    keyed_queries = queries.select(
        *_CITY_KEYS,
        F.coalesce(_ip_block(), fallback_block).alias("block"),
        F.struct(*queries.columns).alias("question"),
    )
    combined_df = keyed_profiles.unionByName(keyed_queries, allowMissingColumns=True)
    combined_df = combined_df.unionByName(
        _get_cross_block_neighbors(combined_df.filter(has_known_city), k),
        allowMissingColumns=True,
    )

    # Both sort orders place the best match last before the query row. A profile with the same
    # ip_num as the query counts as a lower neighbour.
    ip_num = F.coalesce("profile.ip_num", "question.ip_num")
    client_ip = F.col("profile.client_ip")
    block_window = Window.partitionBy("block", *_CITY_KEYS)
    lower_neighbors = _preceding_values(
        "profile", k, block_window.orderBy(ip_num, client_ip.desc_nulls_last())
    )
    upper_neighbors = _preceding_values(
        "profile", k, block_window.orderBy(ip_num.desc(), client_ip.desc_nulls_first())
    )

    def add_distance(candidate: Column) -> Column:
        distance = F.abs(candidate["ip_num"] - F.col("question.ip_num")).alias(
            "distance"
        )
        field_names = ("ip_num", "client_ip", "avg_length", "hits")
        return F.struct(
            distance, *(candidate[name].alias(name) for name in field_names)
        )

    nearest_neighbors = F.slice(
        F.sort_array(F.transform("candidates", add_distance)), 1, k
    )
    return (
        combined_df.withColumn("candidates", F.concat(lower_neighbors, upper_neighbors))
        .filter(F.col("question").isNotNull())
        .select("question.*", nearest_neighbors.alias("neighbors"))
    )


def _get_cross_block_neighbors(combined_df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest profiles on either side of each block that contains a query."""

    def get_edge_profiles(direction: int) -> Column:
        def add_sort_key(profile: Column) -> Column:
            return F.struct(
                (profile["ip_num"] * direction).alias("key"), profile.alias("profile")
            )

        edge_profiles = F.slice(
            F.sort_array(F.transform("profiles", add_sort_key)), 1, k
        )
        return F.when(F.size("profiles") > 0, edge_profiles["profile"])

    blocks = (
        combined_df.groupBy("block", *_CITY_KEYS)
        .agg(
            F.collect_list("profile").alias("profiles"),
            F.count("question").alias("n_asked"),
        )
        .select(
            *_CITY_KEYS,
            "block",
            "n_asked",
            get_edge_profiles(1).alias("lowest"),
            get_edge_profiles(-1).alias("highest"),
        )
    )
    city_window = Window.partitionBy(*_CITY_KEYS)
    lower_neighbors = F.flatten(
        _preceding_values("highest", k, city_window.orderBy("block"))
    )
    upper_neighbors = F.flatten(
        _preceding_values("lowest", k, city_window.orderBy(F.desc("block")))
    )
    return (
        blocks.withColumn(
            "near",
            F.concat(F.slice(lower_neighbors, 1, k), F.slice(upper_neighbors, 1, k)),
        )
        .filter("n_asked > 0")
        .select(*_CITY_KEYS, "block", F.explode("near").alias("profile"))
    )


def _preceding_values(column: str, k: int, window: WindowSpec) -> Column:
    """Return the last ``k`` non-null values before the current row, nearest first."""
    lags = (
        F.expr(f"lag({column}, {n}) IGNORE NULLS").over(window) for n in range(1, k + 1)
    )
    return F.array_compact(F.array(*lags))


def _ip_block() -> Column:
    return F.shiftright("ip_num", _BLOCK_BITS)
