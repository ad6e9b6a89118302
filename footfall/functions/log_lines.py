"""Validation and field extraction for load-balancer access-log lines.

Fields are separated by single spaces: timestamp, load balancer, client ``ip:port``, backend, three
processing times, two status codes, two byte counts, ``"method url protocol"``, ``"user agent"``,
cipher and TLS version. All fields after the request are optional.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.addresses import endpoint_address, endpoint_port
from footfall.functions.times import log_seconds, parse_log_timestamp

# Any character except ASCII whitespace. Java matches this class several times faster than \S.
_NON_WHITESPACE = r"[^ \t\n\x0B\f\r]"

_FIELD = f"{_NON_WHITESPACE}++"
_CLIENT = r"[^ \t\n\x0B\f\r:]++:[0-9]{1,5}"
_REQUEST = f'"{_FIELD} {_FIELD} {_NON_WHITESPACE}+"'
_LINE_PATTERN = (
    rf"\A{_FIELD} {_FIELD} {_CLIENT}(?: {_FIELD}){{4}}(?: [0-9]++){{4}} {_REQUEST}"
)

_BLANK_PATTERN = r"\A\s*\z"
_DURATION_PATTERN = r"\A[0-9]+(?:\.[0-9]+)?\z"

# Both patterns match the tail of the line, starting at the protocol. The possessive quantifiers
# prevent a stack overflow in the regex engine on long user agents.
_PROTOCOL_PATTERN = rf'\A({_NON_WHITESPACE}+)"'
_TAIL_PATTERN = (
    rf'(?s)\A{_NON_WHITESPACE}+" "((?:[^"\\]++|\\.)*+)" ({_FIELD}) ({_FIELD})'
)


def parse_epoch_seconds(line: Column) -> Column:
    """Return a line's timestamp in epoch seconds, or null if the line is invalid."""
    return F.when(
        line.rlike(_LINE_PATTERN), log_seconds(F.substring_index(line, " ", 1))
    )


def is_valid_line(line: Column) -> Column:
    """Check whether a line matches the log format and starts with a valid timestamp."""
    return parse_epoch_seconds(line).isNotNull()


def rejection_reason(line: Column) -> Column:
    """Return the rejection reason for an invalid line: ``blank``, ``layout`` or ``time``."""
    return (
        F.when(line.rlike(_BLANK_PATTERN), "blank")
        .when(line.rlike(_LINE_PATTERN), "time")
        .otherwise("layout")
    )


def split_line(line: Column) -> Column:
    """Split a valid line into its first 13 fields (through the URL) and the unsplit remainder."""
    return F.split(line, " ", 14)


def request_fields(fields: Column) -> dict[str, Column]:
    """Extract the request table's columns from the output of :func:`split_line`."""
    return {
        "ts_sec": log_seconds(F.get(fields, 0)),
        "elb": F.get(fields, 1),
        "client_ip": endpoint_address(F.get(fields, 2)),
        "client_port": endpoint_port(F.get(fields, 2)),
        "backend": F.get(fields, 3),
        "method": F.substr(F.get(fields, 11), F.lit(2)),
        "url": F.get(fields, 12),
        "protocol": F.regexp_extract(F.get(fields, 13), _PROTOCOL_PATTERN, 1),
    }


def detail_fields(fields: Column) -> dict[str, Column]:
    """Extract the fields not in the request table. Placeholders such as -1 and - become null."""
    tail = F.get(fields, 13)

    def parse_duration(index: int) -> Column:
        raw_value = F.get(fields, index)
        return F.when(raw_value.rlike(_DURATION_PATTERN), raw_value.try_cast("double"))

    def extract_tail_field(group: int) -> Column:
        return F.when(
            tail.rlike(_TAIL_PATTERN),
            F.nullif(F.regexp_extract(tail, _TAIL_PATTERN, group), F.lit("-")),
        )

    return {
        "ts_micros": F.unix_micros(parse_log_timestamp(F.get(fields, 0))),
        "request_time": parse_duration(4),
        "backend_time": parse_duration(5),
        "response_time": parse_duration(6),
        "elb_status": F.get(fields, 7).try_cast("int"),
        "backend_status": F.get(fields, 8).try_cast("int"),
        "received_bytes": F.get(fields, 9).try_cast("long"),
        "sent_bytes": F.get(fields, 10).try_cast("long"),
        "user_agent": extract_tail_field(1),
        "ssl_cipher": extract_tail_field(2),
        "ssl_protocol": extract_tail_field(3),
    }


def is_get(method: Column) -> Column:
    """Check whether the method is exactly ``GET``, the only method counted as a read."""
    return method == "GET"
