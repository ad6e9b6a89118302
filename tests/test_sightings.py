"""Tests for session page counts, with and without pre-aggregation. All requests are synthetic."""

import pytest

from footfall.operators.sessions import session_table
from tests.support import Request, create_requests_df, to_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("polls", [1, 200])
def test_only_hot_keys_are_preaggregated_before_shuffle(spark, capsys, polls):
    rows = [
        Request(0, client_ip=str(n), url=f"/{page}")
        for n in range(20)
        for page in range(12)
    ]
    rows += [Request(60 * n, client_ip="poller") for n in range(polls)]
    sessions_df = session_table(create_requests_df(spark, rows))
    sessions_df.explain()
    assert ("partial_collect_set" in capsys.readouterr().out) == (polls == 200)
    assert sorted(row.url_hits for row in sessions_df.collect()) == [1, *[12] * 20]


@pytest.mark.parametrize("dominant", [None, "other"])
def test_null_empty_and_duplicate_values_count_equally_for_hot_and_regular_keys(
    spark, dominant
):
    pages = [(None, "1.1"), ("", "1.1"), ("/a", None), ("/a", "1.1"), ("/A", "1.1")]
    rows = [
        Request(ts_sec, client_ip=client_ip, url=url, protocol=protocol)
        for client_ip in (None, "other")
        for ts_sec in (None, -5, 5, 9000)
        for url, protocol in pages
    ]
    rows += [Request(0, client_ip=dominant, url="/a", protocol="1.1")] * 400
    sessions_df = session_table(create_requests_df(spark, rows * 2))
    session_hits = [(None, None), (-5, 5), (9000, 5)]
    expected = [
        (client_ip, *session)
        for client_ip in (None, "other")
        for session in session_hits
    ]
    assert to_sorted_rows(
        sessions_df.select("client_ip", "start_sec", "url_hits")
    ) == to_sorted_rows(expected)


def test_empty_input_produces_no_sessions(spark):
    assert session_table(create_requests_df(spark, [])).isEmpty()
