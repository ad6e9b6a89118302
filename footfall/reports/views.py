"""Temporary views of requests, sessions and profiles for ad hoc SQL queries."""

from pyspark.sql import DataFrame

from footfall.operators.geo import geolocate
from footfall.operators.profiles import aggregate_address_activity, as_profiles
from footfall.operators.sessions import SESSION_COLUMNS, SESSION_GAP, session_table
from footfall.sources.scratch import stage

# Aggregate both large views to one row per IP before joining, to avoid a sessions-by-requests
# fan-out on hot keys such as proxies.
COUNTRY_OVERVIEW_SQL = """
    WITH visited AS (
        SELECT client_ip, count(*) AS n_sessions, sum(session_length) AS total_length
        FROM sessions GROUP BY client_ip
    ), requested AS (
        SELECT client_ip, count(*) AS n_requests FROM requests GROUP BY client_ip
    )
    SELECT country, count(*) AS n_ips, sum(n_sessions) AS n_sessions, sum(n_requests) AS n_requests,
           sum(total_length) / sum(n_sessions) AS mean_length
    FROM profiles JOIN visited USING (client_ip) JOIN requested USING (client_ip)
    GROUP BY country
"""


def register_views(
    requests: DataFrame, ranges: DataFrame, gap: int = SESSION_GAP
) -> None:
    """Create the temporary views ``requests``, ``sessions`` and ``profiles``.

    Sessions are materialized eagerly, so later queries do not have to sessionize the log again.
    """
    sessions = stage(session_table(requests, gap=gap).select(*SESSION_COLUMNS))
    requests.createOrReplaceTempView("requests")
    sessions.createOrReplaceTempView("sessions")
    as_profiles(
        geolocate(aggregate_address_activity(sessions), ranges)
    ).createOrReplaceTempView("profiles")


def run_sql(requests: DataFrame, ranges: DataFrame, statement: str) -> DataFrame:
    """Register the views and run one SQL statement against them."""
    register_views(requests, ranges)
    return requests.sparkSession.sql(statement)
