"""Sessionization and engagement metrics.

Unless stated otherwise, a session groups requests by client IP and backend, with a new session
starting after an inactivity gap of 1,800 seconds or more. Session length is at least one second,
and hits are the number of distinct pages in the session.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import sessions as session_jobs
from footfall.jobs.ingest import QUARANTINE
from footfall.jobs.outcomes import read_with_outcomes
from footfall.models.pause_mixture import fit_pause_mixture
from footfall.operators import sessions
from footfall.operators.parsing import (
    LINE_KEY,
    parse_records,
    parse_requests,
    get_rejected_lines,
)
from footfall.operators.pauses import compute_gap_histogram
from footfall.operators.profiles import aggregate_address_activity
from footfall.reports import automation, navigation, timeouts, views
from footfall.reports import sessions as reports
from footfall.sources import replay, tables
from footfall.sources.formats import write_table
from footfall.sources.scratch import create_scratch_folder, stage
from footfall.sources.store import TableStore


def session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean and maximum session length and the most engaged users from the raw log."""
    log_path = replay.write_temp_log_files(tables.raw_log(spark, data_dir))
    return session_jobs.report_sessions(spark, log_path, create_scratch_folder(spark))


def sessionize(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = sessions.SESSION_KEYS,
    gap: int = sessions.SESSION_GAP,
) -> DataFrame:
    """Tag each request with its session's number and start time."""
    return sessions.tag_sessions(tables.web_requests(spark, data_dir), keys, gap)


def session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's start time, length, distinct page count and request count."""
    requests = tables.web_requests(spark, data_dir)
    return sessions.session_table(requests).select(*sessions.SESSION_COLUMNS)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session count and total, mean and maximum length for the stored requests."""
    return reports.summarize_sessions(_build_spans(spark, data_dir))


def most_engaged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``ip:port`` endpoints of the longest sessions in the stored requests."""
    endpoint_sessions = reports.build_sessions_with_endpoint(
        tables.web_requests(spark, data_dir), count_hits=False
    )
    return reports.get_most_engaged(stage(endpoint_sessions)).select(
        "endpoint", "max_length"
    )


def ip_session_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean session length, total hits and mean hits per session for each client IP."""
    return aggregate_address_activity(session_table(spark, data_dir))


def session_length_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram and cumulative distribution of session lengths in one-second bins."""
    return reports.compute_length_distribution(_build_spans(spark, data_dir))


def sql_views(
    spark: SparkSession, data_dir: str, statement: str = views.COUNTRY_OVERVIEW_SQL
) -> DataFrame:
    """Run SQL against request, session and profile views, by default aggregating by country."""
    requests = tables.web_requests(spark, data_dir)
    geo_ranges = tables.geo_ranges(spark, data_dir)
    return views.run_sql(requests, geo_ranges, statement)


def merge_new_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw log into the stored sessions, extending or combining them as needed."""
    history = tables.web_requests(spark, data_dir)
    new_requests = stage(parse_requests(tables.raw_log(spark, data_dir)))
    store = TableStore(spark, create_scratch_folder(spark))
    session_jobs.merge_session_batch(store, history, "history")
    session_jobs.merge_session_batch(store, new_requests, "delivery")
    return read_with_outcomes(store, session_jobs.SESSIONS, "unchanged").select(
        *sessions.SESSION_KEYS,
        "start_sec",
        "end_sec",
        "session_length",
        "url_hits",
        "outcome",
    )


def session_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session statistics across inactivity timeouts from one minute to one hour."""
    return timeouts.sweep_session_gaps(tables.web_requests(spark, data_dir))


def request_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of gaps between requests and the session count at each timeout."""
    return timeouts.compute_gap_distribution(tables.web_requests(spark, data_dir))


def session_gap_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture model of gaps within and between visits, to help choose the session timeout."""
    return fit_pause_mixture(
        compute_gap_histogram(tables.web_requests(spark, data_dir))
    )


def ip_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize by client IP only, so that a visit spanning several backends is not split."""
    return reports.build_visits(tables.web_requests(spark, data_dir))


def sessions_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize with the user agent added to the key, to distinguish visitors sharing an IP."""
    keys = [*sessions.SESSION_KEYS, "user_agent"]
    records = parse_records(tables.raw_log(spark, data_dir))
    requests = stage(records.select(*keys, "ts_sec", *sessions.PAGE_KEYS))
    agent_sessions = sessions.session_table(requests, keys)
    return agent_sessions.select(*keys, "start_sec", "session_length", "url_hits")


def fixed_window_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hits per IP in 15-minute tumbling windows, a simple alternative to sessions."""
    return reports.aggregate_fixed_windows(tables.web_requests(spark, data_dir))


def daily_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily session counts, exact length percentiles and share of single-page sessions."""
    return reports.summarize_sessions_by_day(session_table(spark, data_dir))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open sessions and peak concurrent sessions per minute, for capacity planning."""
    return reports.compute_concurrency(_build_spans(spark, data_dir))


def url_session_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests, distinct sessions and distinct visitors for each URL."""
    return reports.compute_page_reach(tables.web_requests(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page entries, page-to-page transitions and exits in the raw log."""
    lines = stage(tables.raw_log(spark, data_dir).select(*LINE_KEY, "value").distinct())
    write_table(
        get_rejected_lines(lines), f"{create_scratch_folder(spark)}/{QUARANTINE}"
    )
    return navigation.count_page_transitions(parse_records(lines, keep=LINE_KEY))


def returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for cohorts of client IPs grouped by first-seen date."""
    return reports.compute_retention(_build_spans(spark, data_dir))


def automated_client_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each client IP by how much it behaves like a crawler, an uptime checker or a proxy."""
    return automation.score_clients(tables.web_requests(spark, data_dir))


def _build_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.build_session_spans(tables.web_requests(spark, data_dir))
