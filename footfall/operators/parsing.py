"""Parse raw log lines in a ``value`` column into typed tables. Malformed lines never fail a job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.log_lines import (
    detail_fields,
    is_valid_line,
    rejection_reason,
    request_fields,
    split_line,
)
from footfall.functions.times import utc_date

# Deduplication key for log lines. A redelivered file repeats these values.
LINE_KEY = ("log_file", "line_no")

# A line is late if it is delivered more than this many seconds after its request.
MAX_DELAY = 600

RECORD_COLUMNS = (
    "ts_micros",
    "elb",
    "client_ip",
    "client_port",
    "backend",
    "request_time",
    "backend_time",
    "response_time",
    "elb_status",
    "backend_status",
    "received_bytes",
    "sent_bytes",
    "method",
    "url",
    "protocol",
    "user_agent",
    "ssl_cipher",
    "ssl_protocol",
)


def parse_requests(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each valid line into a request, passing the ``keep`` columns through first."""
    fields = request_fields(F.col("_fields"))
    return _split_valid(lines).withColumns(fields).select(*keep, *fields)


def parse_records(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Like :func:`parse_requests`, with timings, statuses, bytes, user agent and TLS as well."""
    fields = request_fields(F.col("_fields")) | detail_fields(F.col("_fields"))
    return (
        _split_valid(lines).withColumns(fields).select(*keep, "ts_sec", *RECORD_COLUMNS)
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that the parsers reject, unchanged, with a ``reason`` column."""
    value = F.col("value")
    return lines.filter(~is_valid_line(value)).withColumn(
        "reason", rejection_reason(value)
    )


def classify_lines(lines: DataFrame, late: Column | None = None) -> DataFrame:
    """Add the request columns and a rejection ``reason``, which is null for accepted lines.

    A line is rejected if it is invalid or matches the ``late`` condition. Only rejected lines
    retain their raw ``value``.
    """
    value = F.col("value")
    reason = F.when(F.col("ts_sec").isNull(), rejection_reason(value))
    return (
        lines.withColumn("_fields", F.when(is_valid_line(value), split_line(value)))
        .withColumns(request_fields(F.col("_fields")))
        .withColumn("reason", reason if late is None else reason.when(late, "late"))
        .withColumn("value", F.when(F.col("reason").isNotNull(), value))
        .drop("_fields")
    )


def add_log_date(requests: DataFrame) -> DataFrame:
    """Add the UTC date by which request tables are partitioned."""
    return requests.withColumn("log_date", utc_date("ts_sec"))


def delivery_delay() -> Column:
    """Return the whole seconds from request to log delivery. Clock skew can make it negative."""
    return F.unix_seconds("delivered_at") - F.col("ts_sec")


def _split_valid(lines: DataFrame) -> DataFrame:
    value = F.col("value")
    return lines.filter(is_valid_line(value)).withColumn("_fields", split_line(value))
