"""Predict an IP address's session length and URL hits from historical visitor profiles."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.addresses import address_number
from footfall.functions.places import UNKNOWN_LOCATION, has_location_name
from footfall.operators.geo import geolocate
from footfall.operators.joins import join_lookup
from footfall.operators.neighbors import (
    mark_block_edges,
    add_nearest_neighbors,
    filter_neighbor_candidates,
)
from footfall.operators.sites import COORDINATES, find_nearest_site
from footfall.sources.scratch import checkpoint, stage

# Maps each prediction column to the profile metric that it estimates.
PREDICTION_SOURCE_COLUMNS = {"pred_length": "avg_length", "pred_hits": "hits"}
_METRIC_COLUMNS = tuple(PREDICTION_SOURCE_COLUMNS.values())


def predict_for_probes(
    probes: DataFrame, ranges: DataFrame, predict_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Predict once per distinct ``ip`` and join the result back to each ``probe_id``.

    ``predict_fn`` receives the geolocated addresses and adds flat columns to them. If it omits an
    address, the probes for that address are dropped.
    """
    probes = probes.select("probe_id", "ip").distinct()
    addresses = probes.groupBy("ip").agg(F.count("*").alias("n_probes"))
    predictions = predict_fn(stage(geolocate(addresses, ranges, "ip")))
    return join_lookup(probes, stage(predictions), ["ip"], weight="n_probes")


class Predictor:
    """Predicts from the first fallback tier that applies to an address.

    The tiers are its own profile (``exact``), the numerically nearest profile in its city
    (``neighbor``), its country's means (``country``) and the means of all profiles (``global``).
    """

    def __init__(self, profiles: DataFrame):
        self.profiles = profiles
        sums = (
            F.sum(F.col(metric).cast("double")).alias(metric)
            for metric in _METRIC_COLUMNS
        )
        self._totals = checkpoint(
            profiles.groupBy("country").agg(F.count("*").alias("n"), *sums)
        )

    def answer(self, probes: DataFrame, ranges: DataFrame) -> DataFrame:
        """Return a prediction for every distinct ``probe_id``, even if its ``ip`` is invalid."""
        predictions = predict_for_probes(probes, ranges, self.predict)
        return predictions.select("probe_id", "ip", "tier", *PREDICTION_SOURCE_COLUMNS)

    def predict(self, addresses: DataFrame) -> DataFrame:
        """Add ``tier``, ``pred_length`` and ``pred_hits`` to geolocated addresses (column ``ip``)."""
        profiles = self.candidates(addresses)
        exact_matches = profiles.select(
            F.col("client_ip").alias("ip"), F.struct(*_METRIC_COLUMNS).alias("own")
        )
        means = F.struct(
            *((F.col(metric) / F.col("n")).alias(metric) for metric in _METRIC_COLUMNS)
        )
        country_means = _filter_known_countries(self._totals).select(
            "country", means.alias("national")
        )
        tiers = {
            "exact": F.col("own"),
            "neighbor": F.get("neighbors", 0),
            "country": F.col("national"),
            "global": self.global_means(),
        }
        return (
            join_lookup(
                add_nearest_neighbors(addresses, profiles, 1),
                country_means,
                ["country"],
                "left",
            )
            .join(exact_matches, "ip", "left")
            .select(*addresses.columns, *_coalesce_tiers(tiers))
        )

    def candidates(self, addresses: DataFrame) -> DataFrame:
        """Return the profiles to search for exact matches and nearest neighbors."""
        return self.profiles

    def global_means(self) -> Column:
        """Return a scalar subquery: a struct of the global mean ``avg_length`` and ``hits``."""
        means = (
            (F.sum(metric) / F.sum("n")).alias(metric) for metric in _METRIC_COLUMNS
        )
        return self._totals.agg(F.struct(*means)).scalar()


class IndexedPredictor(Predictor):
    """Indexes the profiles once, so that each of many small batches shuffles only a few of them."""

    def __init__(self, profiles: DataFrame):
        super().__init__(stage(mark_block_edges(profiles)))

    def candidates(self, addresses: DataFrame) -> DataFrame:
        return stage(filter_neighbor_candidates(self.profiles, addresses))


def predict_held_out(profiles: DataFrame) -> DataFrame:
    """Add each profile's leave-one-out :class:`Predictor` prediction, using its stored location."""
    addresses = profiles.withColumn("ip_num", address_number(F.col("client_ip")))
    other_neighbors = F.filter(
        "neighbors", lambda neighbor: neighbor["client_ip"] != F.col("client_ip")
    )
    tiers = {
        "neighbor": F.get(other_neighbors, 0),
        "country": _leave_one_out_means(F.col("national")),
        "global": _leave_one_out_means(F.col("overall")),
    }

    maxima = F.struct(*(F.max(metric).alias(metric) for metric in _METRIC_COLUMNS))
    country_maxima = (
        _filter_known_countries(profiles).groupBy("country").agg(maxima.alias("peaks"))
    )
    country_stats = join_lookup(profiles, checkpoint(country_maxima), ["country"])
    country_stats = checkpoint(
        _compute_stable_totals(country_stats, ["country"], "national")
    )
    global_stats = profiles.withColumn("peaks", profiles.agg(maxima).scalar())
    global_stats = checkpoint(_compute_stable_totals(global_stats, [], "overall"))
    return (
        join_lookup(
            add_nearest_neighbors(addresses, profiles, 2),
            country_stats,
            ["country"],
            "left",
        )
        .withColumn("overall", global_stats.scalar())
        .select(*profiles.columns, *_coalesce_tiers(tiers))
    )


def nearest_in_city(addresses: DataFrame, profiles: DataFrame) -> DataFrame:
    """Match each geolocated address to the numerically nearest profile in its city.

    Addresses whose city has no profile are dropped.
    """
    return (
        add_nearest_neighbors(addresses, profiles, 1)
        .withColumn("nearest", F.explode("neighbors"))
        .select(
            *addresses.columns,
            F.col("nearest.client_ip").alias("neighbor_ip"),
            F.col("nearest.distance").alias("ip_distance"),
            *(f"nearest.{metric}" for metric in _METRIC_COLUMNS),
        )
    )


def predict_from_neighbors(
    addresses: DataFrame, profiles: DataFrame, k: int = 5
) -> DataFrame:
    """Predict for each geolocated address the means of the ``k`` nearest profiles in its city.

    Addresses whose city has no profile are dropped.
    """
    n_neighbors = F.size("neighbors")

    def mean(metric: str) -> Column:
        return (
            F.aggregate(f"neighbors.{metric}", F.lit(0.0), lambda acc, x: acc + x)
            / n_neighbors
        )

    return (
        add_nearest_neighbors(addresses, profiles, k)
        .filter(n_neighbors > 0)
        .select(
            *addresses.columns,
            n_neighbors.alias("n_neighbors"),
            F.array_max("neighbors.distance").alias("max_distance"),
            *(
                mean(metric).alias(name)
                for name, metric in PREDICTION_SOURCE_COLUMNS.items()
            ),
        )
    )


def predict_from_sites(addresses: DataFrame, profiles: DataFrame) -> DataFrame:
    """Predict for each geolocated address the means of the profiles at the nearest site.

    A site is a distinct coordinate pair among the profiles with a known city. Addresses without
    coordinates are dropped.
    """
    sites = (
        profiles.filter(F.col("city") != UNKNOWN_LOCATION)
        .groupBy(*COORDINATES)
        .agg(
            *(
                F.avg(metric).alias(name)
                for name, metric in PREDICTION_SOURCE_COLUMNS.items()
            )
        )
    )
    return join_lookup(
        addresses, checkpoint(find_nearest_site(addresses, sites)), COORDINATES
    )


def _filter_known_countries(profiles: DataFrame) -> DataFrame:
    return profiles.filter(has_location_name(F.col("country")))


def _coalesce_tiers(tiers: Mapping[str, Column]) -> list[Column]:
    """Return ``tier`` and the predictions of the first non-null struct, defaulting to the last."""
    *preferred_tiers, fallback_tier = tiers
    tier_labels = (F.when(tiers[name].isNotNull(), name) for name in preferred_tiers)
    return [
        F.coalesce(*tier_labels, F.lit(fallback_tier)).alias("tier"),
        *(
            F.coalesce(
                *(source[metric].cast("double") for source in tiers.values())
            ).alias(name)
            for name, metric in PREDICTION_SOURCE_COLUMNS.items()
        ),
    ]


def _compute_stable_totals(
    profiles: DataFrame, group_keys: Sequence[str], output_column: str
) -> DataFrame:
    """Compute each group's count and sums, tracking values equal to its maxima (``peaks``) apart.

    Subtracting a dominant value from a plain floating-point sum would lose the smaller values to
    catastrophic cancellation.
    """

    def aggregate_metric(metric: str) -> Column:
        value = F.col(metric)
        max_value = F.col(f"peaks.{metric}")
        return F.struct(
            F.max(value).alias("peak"),
            F.count_if(value == max_value).alias("n_peak"),
            F.sum(F.when(value < max_value, value.cast("double")).otherwise(0.0)).alias(
                "rest"
            ),
        ).alias(metric)

    totals = F.struct(F.count("*").alias("n"), *map(aggregate_metric, _METRIC_COLUMNS))
    return profiles.groupBy(*group_keys).agg(totals.alias(output_column))


def _leave_one_out_means(totals: Column) -> Column:
    """Compute group means from :func:`_compute_stable_totals`, excluding the current profile.

    The result is null if the group has no other profile.
    """

    def mean(metric: str) -> Column:
        value, stats = F.col(metric), totals[metric]
        max_value = stats["peak"].cast("double")
        remaining_sum = F.when(
            value == stats["peak"], stats["rest"] + (stats["n_peak"] - 1) * max_value
        ).otherwise(stats["rest"] - value + stats["n_peak"] * max_value)
        return (remaining_sum / (totals["n"] - 1)).alias(metric)

    return F.when(totals["n"] > 1, F.struct(*map(mean, _METRIC_COLUMNS)))
