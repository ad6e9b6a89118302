"""Individual job steps, each runnable on its own to inspect its output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import addresses, log_lines
from footfall.functions.places import name_or_unknown
from footfall.functions.times import log_seconds
from footfall.jobs import profiles, training
from footfall.operators.joins import join_lookup
from footfall.operators.load import (
    MODEL_WINDOW,
    TARGET,
    filter_labelled,
    build_load_features,
    training_columns,
)
from footfall.operators.parsing import LINE_KEY
from footfall.operators.profiles import aggregate_address_activity
from footfall.operators.sessions import SESSION_KEYS, build_session_spans, session_table
from footfall.reports import sessions, visitors
from footfall.sources import replay, tables
from footfall.sources.formats import read_log_text
from footfall.sources.scratch import create_scratch_folder, stage
from footfall.sources.store import TableStore


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log text files as one row per line, including invalid lines."""
    return read_log_text(
        spark, replay.write_temp_log_files(tables.raw_log(spark, data_dir))
    )


def extract_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first four fields of each log line as strings, with a validity flag."""
    field_names = ("time", "elb", "client", "backend")
    fields = (
        _log_field(position).alias(name) for position, name in enumerate(field_names)
    )
    is_valid = log_lines.is_valid_line(F.col("value")).alias("is_valid")
    return tables.raw_log(spark, data_dir).select(*LINE_KEY, *fields, is_valid)


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's timestamp into whole epoch seconds, or null if parsing fails."""
    fields = extract_log_fields(spark, data_dir)
    return fields.select(*LINE_KEY, "time", log_seconds(F.col("time")).alias("ts_sec"))


def split_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each valid line's client endpoint into IP address and port."""
    client = F.col("client")
    client_ip = addresses.endpoint_address(client).alias("client_ip")
    client_port = addresses.endpoint_port(client).alias("client_port")
    valid_lines = extract_log_fields(spark, data_dir).filter("is_valid")
    return valid_lines.select(*LINE_KEY, client, client_ip, client_port)


def endpoint_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored requests per client endpoint, formatted as ``ip:port``."""
    endpoint = addresses.format_endpoint(F.col("client_ip"), F.col("client_port"))
    requests = tables.web_requests(spark, data_dir)
    return requests.groupBy(endpoint.alias("endpoint")).agg(
        F.count("*").alias("n_requests")
    )


def ipv4_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each distinct probe IP to an integer, or null if it is malformed."""
    probe_ips = tables.probes(spark, data_dir).select("ip").distinct()
    return probe_ips.withColumn("ip_num", addresses.address_number(F.col("ip")))


def project_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the stored request columns needed by the load counters."""
    return tables.web_requests(spark, data_dir).select(
        "ts_sec", "elb", *SESSION_KEYS, "method"
    )


def classify_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per HTTP method and flag whether the load counters treat it as a GET."""
    is_get = log_lines.is_get(F.col("method")).alias("is_get")
    requests = tables.web_requests(spark, data_dir)
    return requests.groupBy("method", is_get).agg(F.count("*").alias("n_requests"))


def session_url_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct URLs per session."""
    all_sessions = session_table(tables.web_requests(spark, data_dir))
    return all_sessions.select(*SESSION_KEYS, "start_sec", "url_hits")


def avg_hits_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of distinct URLs per session for each IP."""
    activity = aggregate_address_activity(
        session_table(tables.web_requests(spark, data_dir))
    )
    return activity.select("client_ip", "avg_hits")


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions for each length from 0 seconds to the maximum."""
    return sessions.compute_length_histogram(
        build_session_spans(tables.web_requests(spark, data_dir))
    )


def next_minute_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every bucket except the last with the next bucket's requests per second."""
    features = build_load_features(tables.web_requests(spark, data_dir), window=1)
    return filter_labelled(features).select("bucket_start", TARGET)


def store_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training set built from the stored requests and read it back."""
    store = TableStore(spark, create_scratch_folder(spark))
    training.store_training_set(store, tables.web_requests(spark, data_dir), "history")
    return store.read(training.TRAINING_SET).select(*training_columns(MODEL_WINDOW))


def read_geo_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the geolocation database with its declared schema."""
    return tables.geo_ranges(spark, data_dir)


def default_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP ranges with missing cities set to ``NONE``, as they are in profiles."""
    return tables.geo_ranges(spark, data_dir).withColumn(
        "city", name_or_unknown(F.col("city"))
    )


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored profiles with their declared schema."""
    return tables.stored_profiles(spark, data_dir)


def write_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored profiles to a new Parquet directory and read them back."""
    return profiles.write_profiles(
        tables.stored_profiles(spark, data_dir), create_scratch_folder(spark)
    )


def lookup_known_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each probe's stored session length and hits by exact IP, or null if unmatched."""
    probes = tables.probes(spark, data_dir).select("probe_id", "ip").distinct()
    profile_metrics = tables.stored_profiles(spark, data_dir).selectExpr(
        "client_ip ip", "avg_length", "hits"
    )
    ip_lookup = probes.groupBy("ip").count().join(profile_metrics, "ip", "left")
    return join_lookup(probes, stage(ip_lookup), ["ip"], weight="count")


def country_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean session length and hits across each country's profiles."""
    return visitors.compute_country_means(tables.stored_profiles(spark, data_dir))


def global_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean session length and hits across all profiles."""
    return visitors.compute_overall_means(tables.stored_profiles(spark, data_dir))


def _log_field(position: int) -> Column:
    return F.get(log_lines.split_line(F.col("value")), position)
