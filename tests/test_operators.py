"""Operator tests using hand-computed cases and brute-force checks across block boundaries."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from footfall.operators import buckets, load, sites
from footfall.operators.cumulative import add_running_totals, top_n_with_ties
from footfall.operators.joins import join_lookup
from footfall.operators.lookups import filter_requests_by_address
from footfall.operators.ordering import sort_and_rank
from footfall.operators.prediction import IndexedPredictor, Predictor, predict_held_out
from footfall.operators.sessions import SESSION_COLUMNS, session_table, tag_sessions
from footfall.reports.sessions import (
    compute_length_distribution,
    get_most_engaged,
    build_sessions_with_endpoint,
    build_visits,
)
from footfall.reports.traffic import compute_bucket_metrics
from footfall.session import session_settings
from footfall.sources import schemas
from footfall.sources.formats import create_literal_table
from tests import brute_force as brute
from tests.support import (
    Request,
    assert_same_rows,
    format_log_time,
    ip_to_int,
    create_requests_df,
    to_sorted_rows,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

SAMPLE_REQUESTS = [
    Request(second, "e1", address, port, backend, url=url)
    for address, port, backend, second, url in [
        ("A", 1001, "b1", 0, "/a"),
        ("A", 1001, "b1", 10, "/a"),
        ("A", 1002, "b1", 1809, "/b"),
        ("A", 1003, "b1", 3609, "/c"),
        ("A", 1004, "b2", 5, "/a"),
        ("B", 2001, "b1", 0, "/x"),
        ("B", 2001, "b1", 1000, "/y"),
        ("B", 2002, "b1", 2000, "/y"),
        ("C", 3001, "b1", 50, "/z"),
    ]
]


def test_session_continues_at_1799_second_gap_and_ends_at_1800(spark):
    sessions = session_table(create_requests_df(spark, SAMPLE_REQUESTS)).select(
        *SESSION_COLUMNS
    )
    assert to_sorted_rows(sessions) == [
        ("A", "b1", 0, 1809, 2, 3),
        ("A", "b1", 3609, 1, 1, 1),
        ("A", "b2", 5, 1, 1, 1),
        ("B", "b1", 0, 2000, 2, 3),
        ("C", "b1", 50, 1, 1, 1),
    ]


def test_most_engaged_user_and_length_distribution(spark):
    sessions = build_sessions_with_endpoint(create_requests_df(spark, SAMPLE_REQUESTS))
    assert to_sorted_rows(get_most_engaged(sessions)) == [
        ("B:2001", 5, 3812, 762.4, 2000)
    ]
    cdf = dict(
        compute_length_distribution(sessions)
        .select("session_length", "cum_fraction")
        .collect()
    )
    assert len(cdf) == 2001
    assert [cdf[length] for length in (0, 1, 1808, 1809, 2000)] == [0, 0.6, 0.6, 0.8, 1]


@pytest.mark.parametrize("port", [-(2**31), 0, 2**31 - 1])
def test_session_endpoint_uses_lowest_port_at_first_timestamp(spark, port):
    starts = (-(10**10), 10**12)
    offsets_and_ports = [(0, 2**31 - 1), (0, port), (1, -(2**31))]
    rows = [
        Request(start + offset, client_port=client_port)
        for start in starts
        for offset, client_port in offsets_and_ports
    ]
    endpoints = build_sessions_with_endpoint(create_requests_df(spark, rows)).select(
        "start_sec", "endpoint"
    )
    assert sorted(endpoints.collect()) == [
        (start, f"192.0.2.1:{port}") for start in starts
    ]


@pytest.mark.usefixtures("as_if_large")
def test_entry_and_exit_pages_break_ties_by_lowest_url_for_hot_key(spark):
    rows = [
        Request(s, backend=f"b{s % 3}", url=url)
        for s in range(100)
        for url in ("/m", "/z")
    ]
    rows += [Request(0, url="/in"), Request(50, url="/a"), Request(1899, url="/z")]
    assert to_sorted_rows(
        build_visits(create_requests_df(spark, rows)).drop("client_ip")
    ) == [
        (0, 99, 202, 4, 3, "/in", "/m"),
        (1899, 1, 1, 1, 1, "/z", "/z"),
    ]


def test_session_keys_and_gap_are_configurable(spark):
    tagged = tag_sessions(
        create_requests_df(spark, SAMPLE_REQUESTS), keys=["client_ip"], gap=1799
    )
    actual = tagged.where("client_ip = 'A'").select("ts_sec", "session_no", "start_sec")
    expected = [(0, 1, 0), (5, 1, 0), (10, 1, 0), (1809, 2, 1809), (3609, 3, 3609)]
    assert sorted(actual.collect()) == expected


@pytest.mark.parametrize("gap", [2, 7, 100])
def test_sessions_match_spark_session_window(spark, gap):
    rng = random.Random(gap)
    seconds = rng.choices(range(-40 * gap, 40 * gap), k=200)
    rows = [
        Request(s, client_ip=rng.choice("AAB"), url=rng.choice("uvw")) for s in seconds
    ]
    requests = create_requests_df(spark, rows)
    window = F.session_window(F.timestamp_seconds("ts_sec"), f"{gap - 1} seconds")
    expected = requests.groupBy("client_ip", window).agg(
        F.min("ts_sec"), F.max("ts_sec"), F.size(F.collect_set("url")), F.count("*")
    )
    actual = session_table(requests, ["client_ip"], gap)
    actual = actual.select(
        "client_ip", "start_sec", "end_sec", "url_hits", "n_requests"
    )
    assert to_sorted_rows(actual) == to_sorted_rows(expected.drop("session_window"))


def test_address_filter_time_bounds_are_inclusive(spark):
    result = filter_requests_by_address(
        create_requests_df(spark, SAMPLE_REQUESTS),
        "A",
        format_log_time(0),
        f"{format_log_time(10)} ",
    )
    assert sorted(row.ts_sec for row in result.collect()) == [0, 5, 10]


def test_buckets_align_to_request_times_not_clock_minutes(spark):
    rows = [
        Request(10, "e1", "A"),
        Request(40, "e1", "B", method="POST"),
        Request(69, "e2", "A", backend="b2", method="HEAD"),
        Request(70, "e1", "A"),
        Request(135, "e1", "A"),
        Request(194, "e1", "B"),
        Request(400, "e1", "C", backend="b2", method="get"),
    ]
    assert sorted(
        compute_bucket_metrics(create_requests_df(spark, rows)).collect()
    ) == [
        (10, 2, 2, 3, 2, 2, 1, 1 / 60),
        (70, 1, 1, 1, 1, 0, 1, 2 / 60),
        (135, 2, 1, 2, 1, 0, 2, 1 / 60),
        (400, 1, 1, 1, 1, 1, 0, None),
    ]


@pytest.mark.parametrize(
    ("width", "slots_per_block"), [(60, 1), (60, 3), (1, 4), (7, 2), (300, 5)]
)
def test_buckets_and_features_match_brute_force_across_blocks(
    spark, monkeypatch, width, slots_per_block
):
    monkeypatch.setattr(buckets, "SLOTS_PER_BLOCK", slots_per_block)
    monkeypatch.setattr(load, "BUCKETS_PER_STRETCH", 2)
    rng = random.Random(width)
    gaps = [0, 1, width // 3, width // 2, width - 1, width, width + 1] * 4 + [
        20 * width
    ]
    seconds = np.cumsum(rng.choices(gaps, k=300)) - 50 * width
    rows = [Request(int(second), client_ip=rng.choice("ABC")) for second in seconds]
    series = brute.build_load_series(pd.DataFrame(rows), width)

    counters = load.compute_bucket_counters(
        create_requests_df(spark, rows), width=width
    )
    features = load.add_features(counters, 4).toPandas().sort_values("bucket_start")
    assert list(features.bucket_start) == list(series.starts)
    assert list(features.bucket_no) == list(range(len(series.starts)))
    assert (features[load.feature_names(4)][3:] == series.features(4)).all(axis=None)


@pytest.mark.parametrize("predictor", [Predictor, IndexedPredictor])
def test_prediction_fallback_tiers(spark, predictor):
    locations = [
        ("X", "Alpha"),
        ("X", None),
        ("X", "Beta"),
        ("Y", "Gamma"),
        ("Z", "Delta"),
    ]
    locations += [("Z", None), ("Y", "Alpha")]
    ranges = [
        (ip_to_int(f"10.0.{n}.0"), ip_to_int(f"10.0.{n}.255"), *location)
        for n, location in enumerate(locations)
    ]
    ranges.append((ip_to_int("10.2.0.0"), ip_to_int("10.3.255.255"), "Y", None))
    profiles = [
        ("10.0.0.10", None, None, "X", "Alpha", 100.0, 1),
        ("10.0.0.20", None, None, "X", "Alpha", 200.0, 2),
        ("10.0.0.90", None, None, "X", "Alpha", 600.0, 6),
        ("10.0.1.5", None, None, "X", "NONE", 500.0, 5),
        ("10.0.3.5", None, None, "Y", "Gamma", 800.0, 8),
    ]
    expected = [
        ("10.0.0.20", "exact", 200.0, 2.0),
        ("10.0.0.020", "neighbor", 200.0, 2.0),
        ("10.0.0.1", "neighbor", 100.0, 1.0),
        ("10.0.0.15", "neighbor", 100.0, 1.0),
        ("10.0.0.21", "neighbor", 200.0, 2.0),
        ("10.0.0.200", "neighbor", 600.0, 6.0),
        ("10.0.1.9", "country", 350.0, 3.5),
        ("10.0.2.1", "country", 350.0, 3.5),
        ("10.0.6.1", "country", 800.0, 8.0),
        ("10.3.0.1", "country", 800.0, 8.0),
        ("10.0.4.1", "global", 440.0, 4.4),
        ("10.0.5.1", "global", 440.0, 4.4),
        ("10.9.9.9", "global", 440.0, 4.4),
        (None, "global", 440.0, 4.4),
    ]
    predictions = predictor(
        create_literal_table(spark, profiles, schemas.PROFILES_SCHEMA)
    ).answer(
        create_literal_table(
            spark,
            [(n, row[0]) for n, row in enumerate(expected)],
            schemas.PROBES_SCHEMA,
        ),
        create_literal_table(spark, ranges, schemas.GEO_RANGES_SCHEMA),
    )
    assert_same_rows(predictions.drop("probe_id"), expected)


@pytest.mark.parametrize("predictor", [Predictor, IndexedPredictor])
def test_finds_nearest_profile_across_distant_blocks(spark, predictor):
    profile_ips = ["1.0.0.0", "1.0.0.9", "1.0.0.09", "9.0.0.1", "9.0.0.5", "9.0.0.9"]
    profiles = [
        (ip, None, None, "X", "Alpha", 1.0, hits) for hits, ip in enumerate(profile_ips)
    ]
    predictions = predictor(
        create_literal_table(spark, profiles, schemas.PROFILES_SCHEMA)
    ).answer(
        create_literal_table(
            spark,
            [(0, "5.0.0.5"), (1, "5.0.0.6"), (2, "200.0.0.0")],
            schemas.PROBES_SCHEMA,
        ),
        create_literal_table(
            spark, [(-(2**62), 2**62, "X", "Alpha")], schemas.GEO_RANGES_SCHEMA
        ),
    )
    assert to_sorted_rows(predictions.select("probe_id", "pred_hits")) == [
        (0, 2.0),
        (1, 3.0),
        (2, 5.0),
    ]


def test_outlier_profile_does_not_leak_into_its_own_held_out_prediction(spark):
    profiles = [
        ("1.0.0.1", None, None, "X", "NONE", 1e30, 2**63 - 1),
        ("1.0.0.2", None, None, "X", "NONE", 3.0, 2**63 - 1),
        ("1.0.0.3", None, None, "X", "NONE", 4.0, 1),
    ]
    predictions = predict_held_out(
        create_literal_table(spark, profiles, schemas.PROFILES_SCHEMA)
    )
    row = predictions.where("client_ip = '1.0.0.1'").first()
    assert (row.tier, row.pred_length, row.pred_hits) == ("country", 3.5, 2.0**62)
    single_profile_row = predict_held_out(
        create_literal_table(spark, profiles[:1], schemas.PROFILES_SCHEMA)
    ).first()
    assert (single_profile_row.tier, single_profile_row.pred_length) == ("global", None)


@pytest.mark.parametrize("sites_per_cube", [1, 32])
def test_nearest_site_matches_brute_force(spark, monkeypatch, sites_per_cube):
    monkeypatch.setattr(sites, "SITES_PER_CUBE", sites_per_cube)
    rng = np.random.default_rng(0)

    def generate_points():
        clusters = [((0, 0), (89, 180)), ((10, 180), (1, 1))]
        clusters += [((89, 0), (1, 180)), ((5, 5), (1e-3,) * 2)]
        points = np.vstack(
            [
                center + rng.uniform(-1, 1, (60, 2)) * spread
                for center, spread in clusters
            ]
        )
        points[:, 1] = (points[:, 1] + 180) % 360 - 180
        return points

    def to_cartesian(points):
        lat, lon = np.radians(points).T
        cos_lat = np.cos(lat)
        return np.column_stack(
            [cos_lat * np.cos(lon), cos_lat * np.sin(lon), np.sin(lat)]
        )

    query_points = generate_points()
    site_points = generate_points()
    chords = np.linalg.norm(
        to_cartesian(query_points)[:, None] - to_cartesian(site_points), axis=2
    )
    distances = 2 * 6371 * np.arcsin(chords.min(axis=1) / 2)
    schema = "latitude DOUBLE, longitude DOUBLE"
    input_dfs = (
        create_literal_table(spark, points.tolist(), schema)
        for points in (query_points, site_points)
    )
    expected = np.column_stack(
        [query_points, site_points[chords.argmin(axis=1)], distances]
    ).tolist()
    assert_same_rows(sites.find_nearest_site(*input_dfs), expected)


def test_running_totals_span_blocks_and_keep_null_groups(spark):
    df = create_literal_table(
        spark, [(g, n) for g in ("a", None) for n in range(10)], "g STRING, n INT"
    )
    totals = add_running_totals(
        df, ["n"], order=["n"], block=F.floor(F.col("n") / 3), by=["g"]
    )
    expected = [(g, n, n * (n + 1) // 2, 45) for g in ("a", None) for n in range(10)]
    assert to_sorted_rows(totals) == to_sorted_rows(expected)


def test_top_n_keeps_all_ties_at_cutoff(spark):
    df = create_literal_table(
        spark, list(enumerate([9, 9, 7, 7, 7, 5])), "id INT, score INT"
    )
    top = top_n_with_ties(df, "score", 3, "place").select("id", "place")
    assert to_sorted_rows(top) == [(0, 1), (1, 1), (2, 3), (3, 3), (4, 3)]


def test_sort_is_global_and_spreads_hot_key_across_files(spark, tmp_path):
    key = F.when(F.col("id") % 2 == 0, 500).otherwise(F.col("id") * 7 % 1000)
    df = spark.range(0, 6000, numPartitions=12).select("id", key.alias("key"))
    with session_settings(
        spark, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "12"}
    ):
        sort_and_rank(df, ["key"]).write.parquet(str(tmp_path / "sorted"))
    part_pdfs = [
        pd.read_parquet(path)
        for path in sorted((tmp_path / "sorted").glob("*.parquet"))
    ]
    pdf = pd.concat(part_pdfs)
    assert sorted(pdf.id) == list(range(6000))
    assert pdf.key.is_monotonic_increasing
    assert list(pdf.sort_rank) == list(pdf.key.rank(method="min"))
    assert max(map(len, part_pdfs)) < 1200


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_key_is_known", [True, False])
def test_skewed_join_spreads_duplicate_rows_across_partitions(spark, hot_key_is_known):
    key = F.when(F.col("id") % 2 == 0, None).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 8000, numPartitions=64).select(key)
    lookup = df.groupBy("key").count().withColumn("double", F.col("key") * 2)
    with session_settings(spark, NO_COALESCE_CONF):
        if hot_key_is_known:
            joined = join_lookup(df, lookup, ["key"], weight="count")
        else:
            joined = join_lookup(df, lookup.dropna(), ["key"], "left")
        pdf = joined.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(pdf) == 8000
    assert pdf.double.sum() == approx(2 * pdf.key.sum())
    assert pdf.task.value_counts().max() < 2000
