"""Build, store and update visitor profiles, and use them for predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.places import name_or_unknown
from footfall.jobs.ingest import ingest_log
from footfall.jobs.outcomes import outcomes_table_name
from footfall.operators.geo import LOCATION_COLUMNS, geolocate
from footfall.operators.prediction import Predictor
from footfall.operators.profiles import (
    aggregate_address_activity,
    as_profiles,
    get_unlocated_addresses,
)
from footfall.operators.sessions import SESSION_GAP, session_table
from footfall.sources import schemas
from footfall.sources.folders import Folder
from footfall.sources.formats import replace_table
from footfall.sources.scratch import stage
from footfall.sources.store import Replace, TableStore, Upsert

PROFILES = "ip_profiles"
UNLOCATED = "unlocated"


def build_profiles(
    spark: SparkSession,
    log_path: str,
    ranges: DataFrame,
    work_dir: str,
    output: str,
    *,
    gap: int = SESSION_GAP,
    overwrite: bool = False,
) -> DataFrame:
    """Build profiles from log files, write them as plain Parquet and return the saved table.

    Unlocated addresses are written to ``<output>_unlocated``, and requests and quarantined lines to
    the new directory ``work_dir``. Raises ``FileExistsError`` if an output directory is not empty,
    unless ``overwrite`` is set.
    """
    unlocated_path = f"{output.rstrip('/')}_{UNLOCATED}"
    if not overwrite:
        _require_empty_paths(spark, output, unlocated_path)
    sessions = session_table(ingest_log(spark, log_path, work_dir), gap=gap)
    activity = stage(geolocate(aggregate_address_activity(sessions), ranges))
    _write_parquet(get_unlocated_addresses(activity), unlocated_path)
    return write_profiles(as_profiles(activity), output, overwrite)


def store_profiles(
    store: TableStore, sessions: DataFrame, ranges: DataFrame, label: str
) -> None:
    """Replace the store's profiles and unlocated addresses with those built from ``sessions``."""
    activity = stage(geolocate(aggregate_address_activity(sessions), ranges))
    changes = {
        PROFILES: Replace(as_profiles(activity)),
        UNLOCATED: Replace(get_unlocated_addresses(activity)),
    }
    store.commit(label, changes)


def write_profiles(
    profiles: DataFrame, output: str, overwrite: bool = False
) -> DataFrame:
    """Write precomputed profiles, with the same overwrite rules as :func:`build_profiles`."""
    if not overwrite:
        _require_empty_paths(profiles.sparkSession, output)
    _write_parquet(profiles.select(*schemas.columns(schemas.PROFILES_SCHEMA)), output)
    return load_profiles(profiles.sparkSession, output)


def import_profiles(store: TableStore, profiles: DataFrame, label: str) -> None:
    """Replace the store's profiles with precomputed ones that :func:`upsert_profiles` can update."""
    if not store.has_commit(label):
        df = profiles.select(*schemas.columns(schemas.PROFILES_SCHEMA))
        store.commit(label, {PROFILES: Replace(df)})


def load_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Load profiles from plain Parquet or a store. Raises ``FileNotFoundError`` if none exist."""
    if any(name.endswith(".parquet") for name in Folder(spark, path).names()):
        return spark.read.schema(schemas.PROFILES_SCHEMA).parquet(path)
    return TableStore(spark, path).read(PROFILES)


def predict_from_saved(
    profiles_path: str, probes: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Generate predictions for ``probes`` from saved profiles, without reading the source log."""
    return Predictor(load_profiles(probes.sparkSession, profiles_path)).answer(
        probes, ranges
    )


def upsert_profiles(store: TableStore, updates: DataFrame, label: str) -> None:
    """Upsert profiles by ``client_ip``, recording each outcome as ``updated`` or ``inserted``."""
    if store.has_commit(label):
        return
    existing = store.read(PROFILES).select(
        "client_ip", F.lit("updated").alias("outcome")
    )
    outcomes = (
        updates.select("client_ip")
        .join(existing, "client_ip", "left")
        .fillna("inserted")
    )
    changes = {
        PROFILES: Upsert(updates, "client_ip"),
        outcomes_table_name(PROFILES): Replace(outcomes),
    }
    store.commit(label, changes)


def relocate_profiles(profiles: DataFrame, ranges: DataFrame, output: str) -> DataFrame:
    """Geolocate profiles again using ``ranges``, save them and return each profile's outcome.

    The ``outcome`` is ``same``, ``moved`` or ``unlocated``; unlocated profiles are not saved.
    """
    old_profiles = profiles.selectExpr(
        "client_ip", "country AS old_country", "city AS old_city", "avg_length", "hits"
    )
    geolocated = geolocate(old_profiles, ranges)
    write_profiles(as_profiles(geolocated), output)

    is_located = F.col("located")
    is_same_location = F.expr("country <=> old_country AND city <=> old_city")
    outcome = (
        F.when(~is_located, "unlocated")
        .when(is_same_location, "same")
        .otherwise("moved")
    )
    return geolocated.withColumn(
        "city", F.when(is_located, name_or_unknown(F.col("city")))
    ).select(
        "client_ip",
        "old_country",
        "old_city",
        *LOCATION_COLUMNS,
        outcome.alias("outcome"),
    )


def _require_empty_paths(spark: SparkSession, *paths: str) -> None:
    for path in paths:
        if Folder(spark, path).names():
            raise FileExistsError(
                f"{path} is in use. Ask to overwrite it or choose another."
            )


def _write_parquet(df: DataFrame, path: str) -> None:
    if Folder(df.sparkSession, path).names():
        replace_table(df, path)
    else:
        df.write.mode("append").parquet(path)
