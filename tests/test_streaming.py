"""Tests for streaming jobs under crashes, redelivery and out-of-order data, with SQL cross-checks."""

import random
from itertools import count

import numpy as np
import pyarrow.parquet as pq
import pytest

from footfall.jobs.ingest import QUARANTINE
from footfall.models.forecast import LoadModel
from footfall.models.linear import LinearModel
from footfall.plans import log_sql, streams_sql
from footfall.sources import tables
from footfall.streaming import load, visitors
from footfall.streaming.ingest import IngestStream
from footfall.streaming.live_log import QUARANTINE_TABLE
from footfall.streaming.sessions import SessionStream
from tests.awkward_data import write_awkward_data
from tests.support import (
    Request,
    assert_same_rows,
    to_utc_datetime,
    to_sorted_rows,
    run_duckdb,
    stopped_at_commit,
    write_parquet,
)

T = 1_700_000_040


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_awkward_data(tmp_path_factory.mktemp("awkward"), seed=2)


class StreamingJobHarness:
    """Test harness that recreates a streaming job for each run to simulate a restart."""

    def __init__(self, spark, base_dir, job_type, *job_args):
        self.job = lambda: job_type(
            spark, str(base_dir / "inbox"), str(base_dir / "out"), *job_args
        )
        self._files = (base_dir / "inbox" / f"{n}.parquet" for n in count())
        self._schema = job_type.schema

    def feed(self, rows):
        write_parquet(next(self._files), rows, self._schema)
        self.job().catch_up()
        return self.job()

    def feed_with_stops(self, first_batch, second_batch, third_batch):
        """Process three batches, crashing the second before its commit and again just after it."""
        self.feed(first_batch)
        with stopped_at_commit():
            self.feed(second_batch)
        with stopped_at_commit(recorded=True):
            self.job().catch_up()
        return self.feed(third_batch)


def split_into_thirds(rows):
    return [rows[len(rows) * n // 3 : len(rows) * (n + 1) // 3] for n in range(3)]


def read_shuffled_rows(table, data_dir):
    rows = to_sorted_rows(run_duckdb(f"FROM {table}", data_dir))
    return random.Random(0).sample(rows, len(rows))


def assert_job_matches_sql(job, reference_sql, data_dir):
    expected = run_duckdb(reference_sql, data_dir)
    assert_same_rows(job.result().select(*expected.schema.names), expected)


@pytest.mark.parametrize(
    ("job_type", "definition"),
    [
        (SessionStream, streams_sql.STREAM_SESSIONS),
        (load.MinuteLoadStream, streams_sql.STREAM_MINUTE_LOAD),
        (load.BucketLoadStream, streams_sql.STREAM_LOAD_BUCKETS),
    ],
    ids=["sessions", "minutes", "buckets"],
)
def test_log_streams_match_sql_after_crashes_and_redelivery(
    spark, tmp_path, data_dir, job_type, definition
):
    first_batch, second_batch, third_batch = split_into_thirds(
        sorted(read_shuffled_rows("raw_log", data_dir), key=lambda row: row[2])
    )
    harness = StreamingJobHarness(spark, tmp_path, job_type)
    job = harness.feed_with_stops(
        first_batch,
        second_batch + first_batch[-40:],
        third_batch + second_batch + first_batch,
    )
    assert_job_matches_sql(job, definition, data_dir)


@pytest.mark.parametrize(
    ("job_type", "table", "fixed_inputs", "definition"),
    [
        (IngestStream, "raw_log", [], streams_sql.STREAM_INGEST_LOG),
        (
            visitors.ProfileStream,
            "web_requests",
            ["geo_ranges"],
            streams_sql.STREAM_IP_PROFILES,
        ),
        (
            visitors.LeaderboardStream,
            "web_requests",
            [],
            streams_sql.STREAM_ENGAGED_USERS,
        ),
        (
            visitors.NewAddressStream,
            "web_requests",
            ["stored_profiles"],
            streams_sql.STREAM_NEW_IPS,
        ),
        (
            visitors.PredictionStream,
            "probes",
            ["stored_profiles", "geo_ranges"],
            streams_sql.STREAM_PROBE_PREDICTIONS,
        ),
    ],
    ids=["ingest", "profiles", "leaderboard", "new addresses", "predictions"],
)
def test_streams_match_sql_after_crashes_and_out_of_order_input(
    spark, tmp_path, data_dir, job_type, table, fixed_inputs, definition
):
    static_dfs = (getattr(tables, name)(spark, data_dir) for name in fixed_inputs)
    harness = StreamingJobHarness(spark, tmp_path, job_type, *static_dfs)
    job = harness.feed_with_stops(
        *split_into_thirds(read_shuffled_rows(table, data_dir))
    )
    assert_job_matches_sql(job, definition, data_dir)
    if job_type is IngestStream:
        expected_rejected = run_duckdb(
            f"SELECT DISTINCT * FROM ({log_sql.REJECTED_LOG_LINES})", data_dir
        )
        assert_same_rows(job.store.read(QUARANTINE), expected_rejected)


def log_file(delivery_offset, *request_offsets):
    """Build synthetic log file rows, one per request offset. All offsets are seconds from T."""
    return [
        (
            f"{delivery_offset}.log",
            line_no,
            to_utc_datetime(T + delivery_offset),
            Request(T + offset).as_line(),
        )
        for line_no, offset in enumerate(request_offsets, 1)
    ]


def test_session_is_emitted_once_it_can_no_longer_be_extended(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, SessionStream)
    harness.feed(log_file(10, 0))
    job = harness.feed(
        [*log_file(2399, 1799, 1798), ("bad.log", 1, to_utc_datetime(T + 2399), "")]
    )
    assert job.closed_sessions().isEmpty()
    assert sorted(row.reason for row in job.store.read(QUARANTINE_TABLE).collect()) == [
        "blank",
        "late",
    ]

    job = harness.feed(log_file(5000, 4990))
    assert to_sorted_rows(job.closed_sessions()) == [("192.0.2.1", "b1", T, 1799, 1, 2)]
    assert job.result().count() == 2


def test_buckets_are_finalized_incrementally_and_not_rewritten(spark, tmp_path):
    def get_bucket_states(job):
        series = job.store.read(load.SERIES_TABLE).collect()
        return sorted((row.bucket_start - T, row.period != "open") for row in series)

    harness = StreamingJobHarness(spark, tmp_path, load.BucketLoadStream)
    assert get_bucket_states(harness.feed(log_file(200, 50, 100, 150))) == [
        (50, False),
        (150, False),
    ]
    assert get_bucket_states(harness.feed(log_file(400, 0))) == [
        (0, False),
        (100, False),
    ]
    job = harness.feed(log_file(3000, 2990))
    assert get_bucket_states(job) == [(0, True), (100, False), (2990, False)]
    finalized_files = {
        path for path in job.result().inputFiles() if "period=open" not in path
    }
    job = harness.feed(log_file(6000, 5990))
    assert get_bucket_states(job) == [
        (0, True),
        (100, True),
        (2990, False),
        (5990, False),
    ]
    assert finalized_files and finalized_files < set(job.result().inputFiles())


@pytest.mark.parametrize(
    "job",
    [
        [SessionStream],
        [load.MinuteLoadStream],
        [load.BucketLoadStream],
        [load.ForecastStream, LoadModel(2, LinearModel(0.5, np.arange(8.0)))],
    ],
    ids=["sessions", "minutes", "buckets", "forecasts"],
)
def test_on_time_lines_are_counted_regardless_of_file_order(spark, tmp_path, job):
    in_order_rows = log_file(-90_000, -90_300, -90_200, -90_100) + log_file(
        300, 0, 70, 140, 210
    )
    in_order_rows += log_file(3300, 3000, 3100) + log_file(200_000, 199_900)
    out_of_order_rows = (
        log_file(1500, 1400, 1450, 5) + log_file(200, 65) + log_file(199_680, 199_600)
    )
    harness = StreamingJobHarness(spark, tmp_path / "disordered", *job)
    harness.feed(in_order_rows)
    out_of_order_job = harness.feed(out_of_order_rows + in_order_rows)

    single_batch_job = StreamingJobHarness(spark, tmp_path / "at_once", *job).feed(
        in_order_rows + out_of_order_rows
    )
    assert_same_rows(out_of_order_job.result(), single_batch_job.result())
    assert to_sorted_rows(
        out_of_order_job.store.read(QUARANTINE_TABLE).select("line_no", "reason")
    ) == [(3, "late")]
    if job == [SessionStream]:
        n_counted = sum(row.n_requests for row in out_of_order_job.result().collect())
    else:
        n_counted = out_of_order_job.store.read(load.COUNTED_REQUESTS_TABLE).count()
    assert n_counted == len(in_order_rows + out_of_order_rows) - 1


@pytest.mark.parametrize("job_type", [SessionStream, visitors.ProfileStream])
def test_long_running_session_writes_constant_row_count_per_batch(
    spark, tmp_path, data_dir, job_type
):
    static_dfs = (
        [] if job_type is SessionStream else [tables.geo_ranges(spark, data_dir)]
    )
    harness = StreamingJobHarness(spark, tmp_path, job_type, *static_dfs)
    cumulative_row_counts = [0]
    for batch_id in range(10):
        rows = [
            Request(T + 900 * batch_id + n, url=f"/{100 * batch_id + n}")
            for n in range(120)
        ]
        if job_type is SessionStream:
            rows = [
                (f"{batch_id}.log", n, to_utc_datetime(r.ts_sec), r.as_line())
                for n, r in enumerate(rows)
            ]
        job = harness.feed(rows)
        files = (tmp_path / "out").rglob("*.parquet")
        cumulative_row_counts.append(
            sum(pq.read_metadata(file).num_rows for file in files)
        )
    assert to_sorted_rows(job.store.read("sessions").select("url_hits")) == [(1020,)]
    assert (
        len(set(np.diff(cumulative_row_counts[1:]))) == 1
        and cumulative_row_counts[-1] < 1100
    )


def test_new_address_stream_does_not_use_state_store(spark, tmp_path, data_dir):
    profiles_df = tables.stored_profiles(spark, data_dir)
    StreamingJobHarness(spark, tmp_path, visitors.NewAddressStream, profiles_df).feed(
        [Request(1)]
    )
    assert {folder.name for folder in tmp_path.glob("out/_checkpoint/*/")} >= {
        "offsets"
    }
    assert not (tmp_path / "out" / "_checkpoint" / "state").exists()


def test_evicted_address_can_reenter_top_n_leaderboard(spark, tmp_path):
    def make_requests(client_ip, *timestamps):
        return [Request(ts_sec, client_ip=client_ip) for ts_sec in timestamps]

    harness = StreamingJobHarness(spark, tmp_path, visitors.LeaderboardStream, 1)
    assert to_sorted_rows(harness.feed(make_requests("A", 0, 10, 3000)).result()) == [
        ("A", 1, 10, 0)
    ]
    assert to_sorted_rows(harness.feed(make_requests("B", 5, 105)).result()) == [
        ("B", 1, 100, 5)
    ]
    assert to_sorted_rows(harness.feed(make_requests("A", 1500)).result()) == [
        ("A", 1, 3000, 0)
    ]
