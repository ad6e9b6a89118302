"""DuckDB reference SQL for the queries in :mod:`footfall.plans.sessions`."""

from footfall.plans.common_sql import (
    ACTIVITY_CTE,
    ALL_REQUESTS_CTE,
    DELIVERED_REQUESTS_CTE,
    PROFILES_CTE,
    RECORDS_CTE,
    REQUEST_COLUMNS,
    SESSIONS_CTE,
    STORED_REQUESTS_CTE,
    floor_to,
    build_sessions_cte,
    utc_date,
)

_LENGTHS = """count(*) AS n_sessions, sum(session_length)::BIGINT AS total_length,
    avg(session_length) AS mean_length, max(session_length) AS max_length"""

_MOST_ENGAGED = f"""
SELECT DISTINCT client_ip || ':' || first_port AS endpoint, overall.*
FROM sessions JOIN (SELECT {_LENGTHS} FROM sessions) overall ON session_length = max_length
"""

SESSION_REPORT = f"WITH {DELIVERED_REQUESTS_CTE}, {SESSIONS_CTE} {_MOST_ENGAGED}"

MOST_ENGAGED_USERS = f"""
WITH {STORED_REQUESTS_CTE}, {SESSIONS_CTE} SELECT endpoint, max_length FROM ({_MOST_ENGAGED})
"""

SESSION_SUMMARY = (
    f"WITH {STORED_REQUESTS_CTE}, {SESSIONS_CTE} SELECT {_LENGTHS} FROM sessions"
)

SESSIONIZE = f"""
WITH {STORED_REQUESTS_CTE}, {SESSIONS_CTE} SELECT {REQUEST_COLUMNS}, session_no, start_sec FROM tagged
"""

SESSION_TABLE = f"""
WITH {STORED_REQUESTS_CTE}, {SESSIONS_CTE} SELECT * EXCLUDE (end_sec, first_port) FROM sessions
"""

IP_SESSION_PROFILE = f"""
WITH {STORED_REQUESTS_CTE}, {ACTIVITY_CTE}
SELECT client_ip, n_sessions, avg_length, hits, avg_hits FROM activity
"""

SESSION_LENGTH_CDF = f"""
WITH {STORED_REQUESTS_CTE}, {SESSIONS_CTE},
lengths AS (SELECT unnest(generate_series(0, max(session_length))) AS session_length FROM sessions)
SELECT session_length, count(start_sec) AS n_sessions,
    sum(n_sessions) OVER (ORDER BY session_length) / sum(n_sessions) OVER () AS cum_fraction
FROM lengths LEFT JOIN sessions USING (session_length) GROUP BY session_length
"""

SQL_VIEWS = f"""
WITH {STORED_REQUESTS_CTE}, {PROFILES_CTE}
SELECT country, count(DISTINCT client_ip) AS n_ips, count(*) AS n_sessions,
    sum(n_requests)::BIGINT AS n_requests, avg(session_length) AS mean_length
FROM profiles JOIN sessions USING (client_ip) GROUP BY country
"""

MERGE_NEW_SESSIONS = f"""
WITH stored AS ({SESSION_TABLE}), {ALL_REQUESTS_CTE}, {SESSIONS_CTE},
touched AS (
    SELECT client_ip, backend, start_sec, bool_or(is_new) AS is_new FROM tagged GROUP BY ALL
)
SELECT s.client_ip, s.backend, s.start_sec, s.end_sec, s.session_length, s.url_hits,
    CASE WHEN NOT bool_or(is_new) THEN 'unchanged' WHEN count(stored.start_sec) = 0 THEN 'new'
        WHEN count(stored.start_sec) = 1 THEN 'extended' ELSE 'joined' END AS outcome
FROM sessions s JOIN touched USING (client_ip, backend, start_sec)
LEFT JOIN stored ON stored.client_ip = s.client_ip AND stored.backend = s.backend
    AND stored.start_sec BETWEEN s.start_sec AND s.end_sec
GROUP BY ALL
"""

SESSION_GAP_SWEEP = f"""
WITH requests AS (
    SELECT *, unnest([60, 300, 600, 900, 1800, 3600]) AS gap_seconds FROM web_requests
), {build_sessions_cte("gap_seconds, client_ip, backend", "gap_seconds")}
SELECT gap_seconds, {_LENGTHS}, avg(url_hits) AS mean_hits,
    avg((session_length <= 600)::INT) AS share_within_600
FROM sessions GROUP BY gap_seconds
"""

REQUEST_GAP_HISTOGRAM = """
WITH gaps AS (
    SELECT ts_sec - lag(ts_sec) OVER (PARTITION BY client_ip, backend ORDER BY ts_sec)
        AS gap_seconds
    FROM (SELECT DISTINCT client_ip, backend, ts_sec FROM web_requests)
)
SELECT gap_seconds, count(*) AS n_gaps,
    sum(n_gaps) OVER (ORDER BY gap_seconds) / sum(n_gaps) OVER () AS cum_fraction,
    (sum(n_gaps) OVER (ORDER BY gap_seconds DESC))::BIGINT
        + (SELECT count(*) FROM gaps WHERE gap_seconds IS NULL) AS sessions_at_timeout
FROM gaps WHERE gap_seconds IS NOT NULL GROUP BY gap_seconds
"""

IP_VISITS = f"""
WITH {STORED_REQUESTS_CTE}, {build_sessions_cte("client_ip")}
SELECT client_ip, start_sec, session_length AS visit_length, n_requests, url_hits,
    count(DISTINCT backend) AS n_backends, min(url) FILTER (ts_sec = start_sec) AS entry_url,
    min(url) FILTER (ts_sec = end_sec) AS exit_url
FROM sessions JOIN tagged USING (client_ip, start_sec) GROUP BY ALL
"""

SESSIONS_BY_AGENT = f"""
WITH {RECORDS_CTE}, requests AS (FROM records), {build_sessions_cte("client_ip, backend, user_agent")}
SELECT client_ip, backend, user_agent, start_sec, session_length, url_hits FROM sessions
"""

FIXED_WINDOW_VISITS = f"""
SELECT client_ip, {floor_to("ts_sec", 900)} AS window_start, count(*) AS n_requests,
    count(DISTINCT (url, protocol)) AS url_hits, min(ts_sec) AS first_sec, max(ts_sec) AS last_sec
FROM web_requests GROUP BY ALL
"""

DAILY_SESSION_SUMMARY = f"""
WITH {STORED_REQUESTS_CTE}, {SESSIONS_CTE},
ranked AS (
    SELECT *, {utc_date("start_sec")} AS log_date,
        100 * count(*) OVER (PARTITION BY log_date ORDER BY session_length)
            // count(*) OVER (PARTITION BY log_date) AS reached
    FROM sessions
)
SELECT log_date, {_LENGTHS}, min(session_length) FILTER (reached >= 50) AS p50_length,
    min(session_length) FILTER (reached >= 90) AS p90_length,
    min(session_length) FILTER (reached >= 99) AS p99_length,
    avg((url_hits = 1)::INT) AS single_url_share
FROM ranked GROUP BY log_date
"""

CONCURRENT_SESSIONS = f"""
WITH {STORED_REQUESTS_CTE}, {SESSIONS_CTE},
minutes AS (
    SELECT unnest(generate_series({floor_to("min(ts_sec)", 60)}, max(ts_sec), 60)) AS minute_start
    FROM requests
), covered AS (
    SELECT *, {floor_to("sec", 60)} AS minute_start, count(*) OVER (PARTITION BY sec) AS n
    FROM (SELECT *, unnest(generate_series(start_sec, end_sec)) AS sec FROM sessions)
)
SELECT minute_start, count(*) FILTER (sec = start_sec) AS n_started,
    count(*) FILTER (sec = end_sec) AS n_ended,
    count(DISTINCT (client_ip, backend, start_sec)) FILTER (n > 0) AS n_open,
    coalesce(max(n), 0) AS peak_open
FROM minutes LEFT JOIN covered USING (minute_start) GROUP BY minute_start
"""

URL_SESSION_REACH = f"""
WITH {STORED_REQUESTS_CTE}, {SESSIONS_CTE}
SELECT url, protocol, count(*) AS n_requests,
    count(DISTINCT (client_ip, backend, start_sec)) AS n_sessions,
    count(DISTINCT client_ip) AS n_ips,
    count(DISTINCT (client_ip, backend, start_sec)) FILTER (ts_sec = start_sec) AS n_entries
FROM tagged GROUP BY url, protocol
"""

RETURNING_VISITORS = f"""
WITH {STORED_REQUESTS_CTE}, {SESSIONS_CTE},
dated AS (
    SELECT *, {utc_date("start_sec")} AS log_date,
        min(log_date) OVER (PARTITION BY client_ip) AS first_date
    FROM sessions
), cohorts AS (SELECT first_date, count(DISTINCT client_ip) AS size FROM dated GROUP BY first_date)
SELECT first_date, log_date, count(DISTINCT client_ip) AS n_ips, count(*) AS n_sessions,
    avg(session_length) AS mean_length, n_ips / max(size) AS retention
FROM dated JOIN cohorts USING (first_date) GROUP BY first_date, log_date
"""

PAGE_TRANSITIONS = f"""
WITH {RECORDS_CTE}, requests AS (SELECT *, url || ' ' || protocol AS page FROM records), {SESSIONS_CTE},
steps AS (
    SELECT (client_ip, backend, start_sec) AS visit, page,
        lag(page, 1, '') OVER in_order AS previous, lead(page) OVER in_order IS NULL AS is_last
    FROM tagged WINDOW in_order AS (
        PARTITION BY client_ip, backend, start_sec ORDER BY ts_micros, log_file, line_no)
), moves AS (
    SELECT visit, previous AS from_page, page AS to_page FROM steps
    UNION ALL SELECT visit, page, '' FROM steps WHERE is_last
)
SELECT from_page, to_page, count(*) AS n_moves, count(DISTINCT visit) AS n_sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM moves GROUP BY from_page, to_page
"""
