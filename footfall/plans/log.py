"""Parse, validate, ingest, search and export the access log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.addresses import address_number
from footfall.functions.log_lines import is_get
from footfall.jobs import ingest, run_all
from footfall.operators.lookups import run_batch_lookups
from footfall.operators.ordering import sort_and_rank, sort_and_rank_by_time
from footfall.operators.parsing import (
    LINE_KEY,
    parse_records,
    parse_requests,
    get_rejected_lines,
)
from footfall.reports import audit
from footfall.sources import replay, tables
from footfall.sources.formats import write_table
from footfall.sources.scratch import create_scratch_folder
from footfall.sources.store import TableStore


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw log files, store requests partitioned by day and quarantine invalid lines."""
    log_path = replay.write_temp_log_files(tables.raw_log(spark, data_dir))
    return ingest.ingest_log(spark, log_path, create_scratch_folder(spark))


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw log's valid lines into requests, without storing anything."""
    return parse_requests(tables.raw_log(spark, data_dir))


def rejected_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable lines with their source file, line number and rejection reason."""
    lines = tables.raw_log(spark, data_dir).select(*LINE_KEY, "value")
    return write_table(
        get_rejected_lines(lines), f"{create_scratch_folder(spark)}/{ingest.QUARANTINE}"
    )


def parse_full_log_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate log lines and parse the valid ones into typed records with all 15 fields."""
    lines = tables.raw_log(spark, data_dir).select(*LINE_KEY, "value").distinct()
    return parse_records(lines, keep=LINE_KEY).drop("ts_sec")


def append_new_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered files to the stored requests in batches, each line exactly once."""
    store_dir = create_scratch_folder(spark)
    ingest.import_requests(
        TableStore(spark, store_dir), tables.web_requests(spark, data_dir), "history"
    )
    lines = tables.raw_log(spark, data_dir)
    batch_col = replay.delivery_number(lines, F.unix_micros("delivered_at"))
    for batch_no in range(replay.N_DELIVERIES):
        ingest.ingest_batch(
            TableStore(spark, store_dir),
            lines.filter(batch_col == batch_no),
            f"run-{batch_no}",
        )
    return TableStore(spark, store_dir).read(ingest.REQUESTS)


def run_all_log_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline through the sessions step, resume it, and count the rows in each output."""
    settings = run_all.PipelineSettings(
        log_path=replay.write_temp_log_files(tables.raw_log(spark, data_dir)),
        ranges_path=tables.table_path(data_dir, "geo_ranges"),
        probes_path=tables.table_path(data_dir, "probes"),
    )
    output_dir = create_scratch_folder(spark)
    run_all.run_all(spark, settings, output_dir, until="sessions")
    return run_all.count_output_rows(run_all.run_all(spark, settings, output_dir))


def log_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file for duplicate, missing, invalid and late-arriving lines."""
    return audit.audit_deliveries(tables.raw_log(spark, data_dir))


def log_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of two minutes or more in each load balancer's log."""
    return audit.find_silences(tables.web_requests(spark, data_dir))


def requests_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests matching the client IP and time range of each analyst lookup."""
    matches = run_batch_lookups(
        tables.ip_lookups(spark, data_dir), tables.web_requests(spark, data_dir)
    )
    return matches.select("lookup_id", "client_ip", "ts_sec", "url", "protocol")


def unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct client IPs with their integer values, null for malformed addresses."""
    client_ips = tables.web_requests(spark, data_dir).select("client_ip").distinct()
    return client_ips.withColumn("ip_num", address_number(F.col("client_ip")))


def client_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all requests sorted by client IP, backend and time, to keep each history in order."""
    requests = tables.web_requests(spark, data_dir).select(
        "client_ip", "client_port", "backend", "url", "protocol", "ts_sec"
    )
    sorted_requests = sort_and_rank(requests, ["client_ip", "backend", "ts_sec"])
    return write_table(
        sorted_requests, f"{create_scratch_folder(spark)}/client_timeline"
    )


def request_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all requests, including late-arriving ones, sorted by event time for replay."""
    is_get_col = is_get(F.col("method")).alias("is_get")
    requests = tables.web_requests(spark, data_dir).select(
        "ts_sec", "client_ip", "backend", "elb", "method", is_get_col, "url", "protocol"
    )
    sorted_requests = sort_and_rank_by_time(requests)
    return write_table(
        sorted_requests, f"{create_scratch_folder(spark)}/request_timeline"
    )
