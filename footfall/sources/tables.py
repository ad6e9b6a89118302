"""Readers for a data directory that stores each input table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from footfall.sources import schemas


def raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read newly delivered log lines with their source file, line number and delivery time."""
    return _read_table(spark, data_dir, "raw_log", schemas.LOG_LINES_SCHEMA)


def web_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requests parsed from earlier log deliveries."""
    return _read_table(spark, data_dir, "web_requests", schemas.REQUESTS_SCHEMA)


def geo_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current geolocation database of inclusive, non-overlapping IP ranges."""
    return _read_table(spark, data_dir, "geo_ranges", schemas.GEO_RANGES_SCHEMA)


def geo_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the next release of the geolocation database as unvalidated string fields."""
    return _read_table(spark, data_dir, "geo_release", schemas.GEO_RELEASE_SCHEMA)


def stored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the visitor profiles saved from an earlier log, one per IP address."""
    return _read_table(spark, data_dir, "stored_profiles", schemas.PROFILES_SCHEMA)


def probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the IP addresses submitted for prediction."""
    return _read_table(spark, data_dir, "probes", schemas.PROBES_SCHEMA)


def ip_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read analyst queries, each for the requests from one IP address in one time range."""
    return _read_table(spark, data_dir, "ip_lookups", schemas.LOOKUPS_SCHEMA)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
