"""Queries for visitor geolocation, engagement and per-IP behavior prediction."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import profiles as profile_jobs
from footfall.jobs.geo_release import load_release
from footfall.jobs.outcomes import read_with_outcomes
from footfall.models.segments import segment_visitors
from footfall.operators import geo, prediction
from footfall.operators.neighbors import rank_in_city
from footfall.operators.profiles import (
    aggregate_address_activity,
    as_profiles,
    get_unlocated_addresses,
)
from footfall.operators.sessions import build_session_spans, session_table
from footfall.reports import editions, places, visitors
from footfall.sources import replay, tables
from footfall.sources.scratch import create_scratch_folder, stage
from footfall.sources.store import TableStore


def build_ip_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each geolocated IP's location, session length and hits from the raw log."""
    return profile_jobs.load_profiles(spark, _save_fresh_profiles(spark, data_dir))


def geo_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles for the geolocated IPs in the stored requests without persisting them."""
    return as_profiles(
        geo.geolocate(
            _compute_activity(spark, data_dir), tables.geo_ranges(spark, data_dir)
        )
    )


def unlocated_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List IPs that cannot be geolocated, with their activity, which the profiles exclude."""
    return get_unlocated_addresses(
        geo.geolocate(
            _compute_activity(spark, data_dir), tables.geo_ranges(spark, data_dir)
        )
    )


def upsert_ip_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert profiles built from the raw log into the stored profiles, keeping unmatched rows."""
    store = TableStore(spark, create_scratch_folder(spark))
    profile_jobs.import_profiles(
        store, tables.stored_profiles(spark, data_dir), "history"
    )
    profile_jobs.upsert_profiles(store, build_ip_profiles(spark, data_dir), "delivery")
    return read_with_outcomes(store, profile_jobs.PROFILES, "kept")


def load_geo_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a new geolocation database release and store the accepted IP ranges."""
    csv_path = replay.write_temp_release_files(tables.geo_release(spark, data_dir))
    validated = load_release(spark, csv_path, create_scratch_folder(spark))
    return validated.select(
        "line_no", "verdict", "ip_start", "ip_end", *geo.LOCATION_COLUMNS
    )


def compare_geo_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the IP ranges that the new release adds, drops or relocates, with their traffic."""
    old_ranges = geo.require_disjoint(tables.geo_ranges(spark, data_dir))
    new_ranges = _load_release_ranges(spark, data_dir)
    return editions.compare_editions(
        old_ranges, new_ranges, tables.web_requests(spark, data_dir)
    )


def relocate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate profiles against the new release and flag those that moved or no longer match."""
    profiles = tables.stored_profiles(spark, data_dir)
    ranges = _load_release_ranges(spark, data_dir)
    return profile_jobs.relocate_profiles(
        profiles, ranges, create_scratch_folder(spark)
    )


def locate_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every probe with country, city and coordinates, keeping unmatched probes."""
    located = _run_probe_predictions(spark, data_dir, lambda addresses, _: addresses)
    return located.select("probe_id", "ip", "ip_num", "located", *geo.LOCATION_COLUMNS)


def predict_ip_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from each probe IP's profile, falling back to city, country and then global data."""
    predictor = prediction.Predictor(tables.stored_profiles(spark, data_dir))
    return predictor.answer(
        tables.probes(spark, data_dir), tables.geo_ranges(spark, data_dir)
    )


def predict_from_fresh_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save profiles from the raw log, then reload them to predict for each probe."""
    return profile_jobs.predict_from_saved(
        _save_fresh_profiles(spark, data_dir),
        tables.probes(spark, data_dir),
        tables.geo_ranges(spark, data_dir),
    )


def nearest_ip_in_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the numerically nearest profiled IP in the same city as each probe."""
    return _run_probe_predictions(spark, data_dir, prediction.nearest_in_city).select(
        "probe_id",
        "country",
        "city",
        "neighbor_ip",
        "ip_distance",
        "avg_length",
        "hits",
    )


def k_nearest_ip_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from the five nearest profiled IPs in the city, for lower variance than using one."""
    predictions = _run_probe_predictions(
        spark, data_dir, prediction.predict_from_neighbors
    )
    return predictions.select(
        "probe_id", "n_neighbors", "max_distance", *prediction.PREDICTION_SOURCE_COLUMNS
    )


def nearest_site_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from the geographically nearest profiled site, even for cities without profiles."""
    return _run_probe_predictions(
        spark, data_dir, prediction.predict_from_sites
    ).select(
        "probe_id",
        "site_latitude",
        "site_longitude",
        "distance_km",
        *prediction.PREDICTION_SOURCE_COLUMNS,
    )


def fallback_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-country and global means that the predictor uses as fallbacks."""
    return visitors.compute_fallback_means(tables.stored_profiles(spark, data_dir))


def city_ip_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the profiled IPs within each city by numeric value."""
    return rank_in_city(tables.stored_profiles(spark, data_dir)).select(
        "country",
        "city",
        "city_rank",
        "city_size",
        "client_ip",
        "ip_num",
        "avg_length",
        "hits",
    )


def ip_prediction_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a leave-one-out prediction for every profiled IP."""
    predictions = prediction.predict_held_out(tables.stored_profiles(spark, data_dir))
    return predictions.select(
        "client_ip", "tier", *prediction.PREDICTION_SOURCE_COLUMNS, "avg_length", "hits"
    )


def ip_prediction_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest predictions from historical profiles against later activity, per tier."""
    profiles = tables.stored_profiles(spark, data_dir)
    ranges = tables.geo_ranges(spark, data_dir)
    return visitors.backtest(_compute_activity(spark, data_dir), profiles, ranges)


def top_engaged_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 10 IPs per country by longest single session, including ties."""
    sessions = build_session_spans(tables.web_requests(spark, data_dir))
    return places.get_top_engaged(sessions, tables.geo_ranges(spark, data_dir))


def geo_engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up visitor, session and engagement metrics by city, by country and overall."""
    sessions = session_table(tables.web_requests(spark, data_dir))
    return places.compute_engagement_rollup(
        sessions, tables.geo_ranges(spark, data_dir)
    )


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the profiled visitors into five engagement segments by session length and hits."""
    return segment_visitors(tables.stored_profiles(spark, data_dir))


def _compute_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_address_activity(
        session_table(tables.web_requests(spark, data_dir))
    )


def _load_release_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(
        geo.get_accepted_ranges(
            geo.validate_release(tables.geo_release(spark, data_dir))
        )
    )


def _save_fresh_profiles(spark: SparkSession, data_dir: str) -> str:
    log_path = replay.write_temp_log_files(tables.raw_log(spark, data_dir))
    work_dir = create_scratch_folder(spark)
    output_path = f"{create_scratch_folder(spark)}/profiles"
    profile_jobs.build_profiles(
        spark, log_path, tables.geo_ranges(spark, data_dir), work_dir, output_path
    )
    return output_path


def _run_probe_predictions(
    spark: SparkSession,
    data_dir: str,
    method: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    profiles = tables.stored_profiles(spark, data_dir)
    return prediction.predict_for_probes(
        tables.probes(spark, data_dir),
        tables.geo_ranges(spark, data_dir),
        lambda addresses: method(addresses, profiles),
    )
