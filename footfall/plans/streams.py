"""Streaming jobs, backfilled from the stored tables in several batches with a restart per batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.models.forecast import LoadModel
from footfall.operators.load import build_load_features
from footfall.operators.parsing import LINE_KEY
from footfall.sources import replay, schemas, tables
from footfall.sources.scratch import create_scratch_folder
from footfall.streaming import load, visitors
from footfall.streaming.backfill import backfill
from footfall.streaming.ingest import IngestStream
from footfall.streaming.job import StreamJob
from footfall.streaming.sessions import SessionStream


def stream_ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming log files into the request table exactly once, quarantining invalid lines."""
    requests = _backfill_from_raw_log(IngestStream(spark, *_folders(spark)), data_dir)
    return requests.select(*LINE_KEY, *schemas.columns(schemas.DATED_REQUESTS_SCHEMA))


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the log stream, emitting each session after it closes."""
    return _backfill_from_raw_log(SessionStream(spark, *_folders(spark)), data_dir)


def stream_minute_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-minute load counters, excluding lines that arrive over ten minutes late."""
    return _backfill_from_raw_log(
        load.MinuteLoadStream(spark, *_folders(spark)), data_dir
    )


def stream_load_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build training data (load buckets and their targets) from the log stream."""
    return _backfill_from_raw_log(
        load.BucketLoadStream(spark, *_folders(spark)), data_dir
    )


def stream_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-minute load from the log stream with a model trained on stored requests."""
    model_path = create_scratch_folder(spark)
    LoadModel.fit(build_load_features(tables.web_requests(spark, data_dir))).save(
        spark, model_path
    )
    job = load.ForecastStream(
        spark, *_folders(spark), LoadModel.load(spark, model_path)
    )
    return _backfill_from_raw_log(job, data_dir)


def stream_ip_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain geolocated visitor profiles, correcting them when late requests arrive."""
    job = visitors.ProfileStream(
        spark, *_folders(spark), tables.geo_ranges(spark, data_dir)
    )
    return _backfill_from_requests(job, data_dir)


def stream_new_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of IPs that have no stored profile yet."""
    profiles = tables.stored_profiles(spark, data_dir)
    return _backfill_from_requests(
        visitors.NewAddressStream(spark, *_folders(spark), profiles), data_dir
    )


def stream_engaged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of the top 100 IPs by longest single session."""
    return _backfill_from_requests(
        visitors.LeaderboardStream(spark, *_folders(spark)), data_dir
    )


def stream_probe_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict session length and hits for a stream of probes, once per probe."""
    profiles = tables.stored_profiles(spark, data_dir)
    ranges = tables.geo_ranges(spark, data_dir)
    job = visitors.PredictionStream(spark, *_folders(spark), profiles, ranges)
    return backfill(job, tables.probes(spark, data_dir), F.unix_micros("asked_at"))


def _folders(spark: SparkSession) -> tuple[str, str]:
    root = create_scratch_folder(spark)
    return f"{root}/inbox", f"{root}/output"


def _backfill_from_raw_log(job: StreamJob, data_dir: str) -> DataFrame:
    return backfill(
        job, tables.raw_log(job.spark, data_dir), F.unix_micros("delivered_at")
    )


def _backfill_from_requests(job: StreamJob, data_dir: str) -> DataFrame:
    return backfill(
        job, tables.web_requests(job.spark, data_dir), replay.file_row_order()
    )
