"""Tests for approximate aggregations against exact results, and for automated client scoring."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from footfall.plans import estimates, estimates_sql, sessions_sql
from footfall.reports.automation import score_clients
from footfall.reports.estimates import estimate_pages_by_address
from tests.awkward_data import write_awkward_data
from tests.support import (
    Request,
    create_requests_df,
    to_sorted_rows,
    run_duckdb,
    write_data_dir,
)

# Query name -> (number of leading columns that must match exactly, SQL for the exact values).
EXACT_COUNTS = {
    "approx_unique_ips": (3, estimates_sql.EXACT_UNIQUE_IPS),
    "approx_load_metrics": (3, estimates_sql.EXACT_LOAD_METRICS),
    "approx_trailing_users": (3, estimates_sql.EXACT_TRAILING_USERS),
    "approx_urls_by_ip": (2, estimates_sql.EXACT_URLS_BY_IP),
    "approx_heavy_ips": (4, estimates_sql.EXACT_HEAVY_IPS),
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    write_data = write_awkward_data if request.param == "awkward" else write_data_dir
    return write_data(tmp_path_factory.mktemp(request.param))


@pytest.mark.parametrize("name", EXACT_COUNTS)
def test_approx_counts_are_within_tolerance(spark, data_dir, name):
    n_exact_cols, exact_sql = EXACT_COUNTS[name]
    expected = [
        (
            *row[:n_exact_cols],
            *(approx(count, rel=0.05, abs=2) for count in row[n_exact_cols:]),
        )
        for row in sorted(to_sorted_rows(run_duckdb(exact_sql, data_dir)))
    ]
    assert sorted(to_sorted_rows(getattr(estimates, name)(spark, data_dir))) == expected


def test_page_sketch_handles_high_cardinality_and_empty_url(spark):
    requests_df = spark.range(1_000_001).select(
        F.when(F.col("id") == 0, "quiet").otherwise("proxy").alias("client_ip"),
        F.when(F.col("id") == 0, "").otherwise(F.concat(F.lit("/"), "id")).alias("url"),
        F.lit("").alias("protocol"),
    )
    expected = [("proxy", 1_000_000, approx(1_000_000, rel=0.03)), ("quiet", 1, 1)]
    assert to_sorted_rows(estimate_pages_by_address(requests_df)) == expected


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sessions = run_duckdb(sessions_sql.SESSION_TABLE, data_dir).to_pandas()
    groups = pd.concat([sessions, sessions.assign(backend="all")]).groupby("backend")
    result = estimates.approx_session_length_quantiles(spark, data_dir).collect()
    assert len(result) == 4 * len(groups)
    for row in result:
        lengths = np.sort(groups.get_group(row.backend or row.scope).session_length)
        ranks = np.flatnonzero(lengths == row.est_length) + 1
        assert row.n_sessions == len(lengths)
        assert (
            abs(ranks - row.pct / 100 * len(lengths)).min() <= 0.005 * len(lengths) + 1
        )


def test_distinguishes_synthetic_automated_clients_from_humans(spark):
    rng = random.Random(0)

    def generate_session(client_ip, start_sec, n_pages, port, url_pool_size=30):
        timestamps = start_sec + np.cumsum(
            [rng.choice([1, 2, 5, 20, 90]) for _ in range(n_pages)]
        )
        urls = (f"/{rng.randrange(url_pool_size)}" for _ in timestamps)
        return [
            Request(int(ts), "e1", client_ip, port, url=url)
            for ts, url in zip(timestamps, urls)
        ]

    requests = [
        Request(5, client_ip="once"),
        *generate_session("person", 0, 25, 1)
        + generate_session("person", 50_000, 40, 2),
        *generate_session("crawler", 0, 600, 1, url_pool_size=5000),
        *(
            Request(n * 300 + n % 3, "e1", "monitor", n, url="/health")
            for n in range(200)
        ),
        *(
            request
            for n in range(400)
            for request in generate_session("proxy", n * 150, 6, n, 500)
        ),
        *generate_session("crawler behind a gateway", 0, 600, 1, url_pool_size=5000),
        *(Request(n * 97, "e1", "crawler behind a gateway", n) for n in range(99)),
    ]
    scored_clients = score_clients(create_requests_df(spark, requests)).collect()
    assert {row.client_ip: row.client_type for row in scored_clients} == {
        "once": "human",
        "person": "human",
        "crawler": "crawler",
        "monitor": "monitor",
        "proxy": "proxy",
        "crawler behind a gateway": "proxy",
    }
    assert all(0 <= row.automation_score <= 1 for row in scored_clients)
