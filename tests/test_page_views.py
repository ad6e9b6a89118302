"""Tests for assigning page views to sessions and counting distinct pages, on synthetic requests."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from footfall.functions.times import DAY
from footfall.jobs.sessions import SESSIONS, merge_session_batch
from footfall.operators.joins import find_hot_keys, bloom_prefilter
from footfall.operators.page_views import assign_views_to_sessions
from footfall.operators.sessions import (
    PAGE_KEYS,
    SESSION_GAP,
    SESSION_KEYS,
    build_session_spans,
)
from footfall.sources.store import TableStore
from tests.support import Request, create_requests_df, to_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_hot_key_is_salted_by_page_and_repeat_views_collapse_to_first_and_last(spark):
    rows = [Request(second, url="/poll") for second in [*range(200), 9000]]
    rows += [Request(50, url=f"/{n}") for n in range(100)]
    requests = create_requests_df(spark, rows)
    views = requests.select(*SESSION_KEYS, "ts_sec", *PAGE_KEYS)
    assigned_views = assign_views_to_sessions(
        views, build_session_spans(requests), SESSION_KEYS, PAGE_KEYS, SESSION_GAP
    ).collect()

    poll_views = [row for row in assigned_views if row.url == "/poll"]
    assert sorted((row.ts_sec, row.start_sec) for row in poll_views) == [
        (0, 0),
        (199, 0),
        (9000, 9000),
    ]
    assert len({row.share for row in poll_views}) == 1
    assert (
        len(assigned_views) == 103 and len({row.share for row in assigned_views}) > 20
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-50_000, 50_000)
    matched_ids = {
        row.id
        for row in bloom_prefilter(
            df, df.filter(F.col("id") % 10 == 0), ["id"]
        ).collect()
    }
    assert matched_ids >= set(range(-50_000, 50_000, 10)) and len(matched_ids) < 10_200


def test_page_shared_by_merged_sessions_counts_once_in_later_batches(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    batches = [
        (
            [(0, "/a"), (5, "/b"), (3000, "/a"), (5300, "/c")],
            [(0, 2), (3000, 1), (5300, 1)],
        ),
        ([(1500, "/b")] * 30, [(0, 2), (5300, 1)]),
        ([(3100, "/a"), (3200, "/c")], [(0, 3), (5300, 1)]),
    ]
    for batch_id, (views, expected_hits) in enumerate(batches):
        batch_df = create_requests_df(
            spark, [Request(second, url=url) for second, url in views]
        )
        merge_session_batch(store, batch_df, str(batch_id))
        assert (
            to_sorted_rows(store.read(SESSIONS).select("start_sec", "url_hits"))
            == expected_hits
        )


def test_hot_key_detection_counts_new_requests_and_stored_pages(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    history = [Request(start, url=f"/{n}") for start in (0, 9000) for n in range(4)]
    merge_session_batch(store, create_requests_df(spark, history), "history")
    with patch(
        "footfall.operators.page_views.find_hot_keys", wraps=find_hot_keys
    ) as hot_keys_spy:
        merge_session_batch(
            store,
            create_requests_df(spark, [Request(5), Request(9005)] * 2),
            "delivery",
        )
    counts, _ = hot_keys_spy.call_args.args
    assert to_sorted_rows(counts) == [("192.0.2.1", "b1", 12)]
    assert to_sorted_rows(store.read(SESSIONS).select("start_sec", "url_hits")) == [
        (0, 5),
        (9000, 5),
    ]


def test_merge_handles_nulls_duplicates_and_empty_batches(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    history = [
        Request(0, url=None),
        Request(1, url=""),
        Request(None),
        Request(2, backend=None),
    ]
    batch = [
        Request(9, url=None),
        Request(9, protocol=None),
        Request(None, url="/timeless"),
    ]
    batch += [Request(7, backend=None), Request(8, client_ip=None)]
    for batch_id, rows in enumerate([[], history * 2, [], batch * 12]):
        merge_session_batch(store, create_requests_df(spark, rows), str(batch_id))
    merged = store.read(SESSIONS).select("start_sec", "end_sec", "url_hits")
    assert to_sorted_rows(merged) == [(0, 9, 3), (2, 2, 1), (7, 7, 1), (8, 8, 1)]


def test_session_merged_twice_counts_shared_pages_once(spark, tmp_path):
    def make_requests(offset_sec, page_ids):
        return [Request(DAY + offset_sec, url=f"/{n}") for n in page_ids]

    store = TableStore(spark, str(tmp_path))
    history = (
        make_requests(-3000, range(30))
        + make_requests(0, range(20, 50))
        + make_requests(3000, range(25, 60))
    )
    batches = [
        (history, [30, 30, 35]),
        (make_requests(-1500, [0, 45, 59]), [51, 35]),
        (make_requests(1500, [22]), [60]),
    ]
    for batch_id, (rows, expected_hits) in enumerate(batches):
        merge_session_batch(store, create_requests_df(spark, rows), str(batch_id))
        assert [
            row.url_hits for row in store.read(SESSIONS).sort("start_sec").collect()
        ] == expected_hits
