"""Tests for log line, timestamp and IP address parsing. All lines, valid or not, are synthetic."""

import pytest
from pyspark.sql import functions as F

from footfall.functions.addresses import address_number
from footfall.functions.times import log_seconds
from footfall.operators.parsing import parse_records, parse_requests, get_rejected_lines
from footfall.session import session_settings
from footfall.sources.formats import create_literal_table
from tests.support import to_sorted_rows

TIME = "2015-07-22T09:00:28.919143Z"
URL = "https://shop.example.com:443/a?x=1"
METRIC_FIELDS = "0.00002 0.026 0.00002 200 200 0 699"
HEAD = f'{TIME} shop 192.0.2.1:54635 10.0.6.1:80 {METRIC_FIELDS} "GET {URL} HTTP/1.1"'
LOG_LINE = f'{HEAD} "Agent/1.0 (test)" ECDHE-RSA-AES128-SHA TLSv1.2'


def create_strings_df(spark, values):
    return create_literal_table(spark, [(value,) for value in values], "value STRING")


def evaluate_column_function(spark, function, values):
    return dict(
        create_strings_df(spark, values)
        .select("value", function(F.col("value")))
        .collect()
    )


def test_parses_request_fields(spark):
    expected = (
        1437555628,
        "shop",
        "192.0.2.1",
        54635,
        "10.0.6.1:80",
        "GET",
        URL,
        "HTTP/1.1",
    )
    lines = [LOG_LINE, HEAD, HEAD + "\tjunk", HEAD + ' "cut off', LOG_LINE + LOG_LINE]
    assert to_sorted_rows(parse_requests(create_strings_df(spark, lines))) == [
        expected
    ] * len(lines)


def test_every_line_is_parsed_or_rejected_with_reason(spark):
    expected_reasons = {
        "": "blank",
        " \t\x0b": "blank",
        "\u00a0": "layout",
        " " + LOG_LINE: "layout",
        LOG_LINE.replace("200 200", "- -"): "layout",
        LOG_LINE.replace("x=1", "x 1"): "layout",
        LOG_LINE.replace(" shop ", "  shop "): "layout",
        LOG_LINE.replace("192.0.2.1", "2001:db8::1"): "layout",
        LOG_LINE.replace(":54635", ""): "layout",
        LOG_LINE.replace(":54635", ":546350"): "layout",
        LOG_LINE.replace(TIME, "not-a-time"): "time",
        LOG_LINE.replace("07-22", "02-30"): "time",
    }
    valid_lines = [
        LOG_LINE,
        LOG_LINE.replace("192.0.2.1", "unknown"),
        LOG_LINE.replace("x=1", "x\u00a0\u20281"),
    ]
    lines_df = create_strings_df(spark, [*expected_reasons, *valid_lines])
    assert dict(get_rejected_lines(lines_df).collect()) == expected_reasons
    assert parse_requests(lines_df).count() == len(valid_lines)


def test_parses_user_agent_and_ssl_fields(spark):
    long_agent = '\\"a' * 50_000
    expected_by_suffix = {
        ' "A (b)" c t': ("A (b)", "c", "t"),
        ' "A" c t further fields': ("A", "c", "t"),
        r' "say \"hi\" \\" - t': (r"say \"hi\" \\", None, "t"),
        ' "" - -': ("", None, None),
        ' "-" c t': (None, "c", "t"),
        f' "{long_agent}" c t': (long_agent, "c", "t"),
        r' "open\" c t': (None, None, None),
        ' "A" c': (None, None, None),
        "": (None, None, None),
    }
    records_df = parse_records(
        create_strings_df(spark, [HEAD + suffix for suffix in expected_by_suffix]),
        keep=["value"],
    )
    actual = records_df.select(
        "value", "user_agent", "ssl_cipher", "ssl_protocol"
    ).collect()
    assert {
        row.value.removeprefix(HEAD): row[1:] for row in actual
    } == expected_by_suffix


def test_placeholders_and_overflowing_numbers_become_null(spark):
    line = LOG_LINE.replace(
        "0.00002 0.026 0.00002 200 200 0", f"-1 1e3 7 2147483648 0504 {2**63}"
    )
    record = parse_records(create_strings_df(spark, [line])).first()
    assert record.ts_micros == 1437555628919143
    assert (record.request_time, record.backend_time, record.response_time) == (
        None,
        None,
        7.0,
    )
    assert (record.elb_status, record.backend_status) == (None, 504)
    assert (record.received_bytes, record.sent_bytes) == (None, 699)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_timestamps_to_epoch_seconds(spark, ansi):
    expected = {
        "1970-01-01T00:00:01.999999Z": 1,
        "1969-12-31T23:59:59.5Z": -1,
        "1970-01-01T05:30:00+05:30": 0,
        "1970-01-01T00:00:00-18:00": 64800,
        "1972-02-29T00:00:00Z": 68169600,
        "1582-10-10T00:00:00Z": -12219724800,
        "1970-02-29T00:00:00Z": None,
        "1970-01-01T24:00:00Z": None,
        "1970-01-01T00:00:60Z": None,
        "1970-01-01T00:00:00+18:01": None,
        "1970-01-01T00:00:00.1234567Z": None,
        "1970-01-01T00:00:00": None,
        "1970-01-01 00:00:00Z": None,
        "1970-01-01T00:00:00Z\n": None,
        None: None,
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_column_function(spark, log_seconds, expected) == expected


def test_converts_ipv4_addresses_to_integers(spark):
    well_formed = {
        "192.0.2.1": 3221225985,
        "255.255.255.255": 2**32 - 1,
        "000.0.0.010": 10,
    }
    malformed = [
        "1.2.3",
        "1.2.3.256",
        "a.b.c.d",
        "1.2.3.4.5",
        "1.2.3.0004",
        "1.2.3.4\n",
        "",
        None,
    ]
    expected = well_formed | dict.fromkeys(malformed)
    assert evaluate_column_function(spark, address_number, expected) == expected
