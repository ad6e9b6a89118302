"""DuckDB reference SQL for the queries in :mod:`footfall.plans.log`."""

from footfall.plans.common_sql import (
    DELIVERED_REQUESTS_CTE,
    LINES_CTE,
    RECORDS_CTE,
    REQUEST_COLUMNS,
    SESSIONS_CTE,
    address_number,
    log_seconds,
    utc_date,
)
from footfall.plans.load_sql import BUILD_TRAINING_SET
from footfall.plans.visitors_sql import BUILD_IP_PROFILES, PREDICT_FROM_FRESH_LOG

PARSE_ACCESS_LOG = f"WITH {DELIVERED_REQUESTS_CTE} SELECT * FROM requests"

INGEST_ACCESS_LOG = (
    f"SELECT *, {utc_date('ts_sec')} AS log_date FROM ({PARSE_ACCESS_LOG})"
)

REJECTED_LOG_LINES = rf"""
WITH {LINES_CTE}
SELECT log_file, line_no, value,
    CASE WHEN regexp_full_match(value, '\s*') THEN 'blank'
        WHEN coalesce(f.time, '') = '' THEN 'layout' ELSE 'time' END AS reason
FROM lines WHERE ts_sec IS NULL
"""

PARSE_FULL_LOG_RECORD = f"WITH {RECORDS_CTE} SELECT * EXCLUDE (ts_sec) FROM records"

APPEND_NEW_LOG_FILES = f"""
WITH {LINES_CTE}
SELECT {REQUEST_COLUMNS}, {utc_date("ts_sec")} AS log_date, log_file, line_no
FROM distinct_lines WHERE ts_sec IS NOT NULL
UNION ALL SELECT {REQUEST_COLUMNS}, {utc_date("ts_sec")}, NULL, NULL FROM web_requests
"""

RUN_ALL_LOG_JOBS = f"""
SELECT 'requests' AS output_name, count(*) AS n_rows FROM ({PARSE_ACCESS_LOG})
UNION ALL SELECT 'rejects', count(*) FROM ({REJECTED_LOG_LINES})
UNION ALL SELECT 'sessions', count(*) FROM (WITH {DELIVERED_REQUESTS_CTE}, {SESSIONS_CTE} FROM sessions)
UNION ALL SELECT 'training_set', count(*) FROM ({BUILD_TRAINING_SET})
UNION ALL SELECT 'ip_profiles', count(*) FROM ({BUILD_IP_PROFILES})
UNION ALL SELECT 'predictions', count(*) FROM ({PREDICT_FROM_FRESH_LOG})
"""

LOG_DELIVERY_AUDIT = f"""
WITH {LINES_CTE}
SELECT log_file, (SELECT count(*) FROM raw_log r WHERE r.log_file = l.log_file) AS n_rows,
    count(*) AS n_lines, greatest(max(line_no), 0) - count(*) FILTER (line_no > 0) AS n_missing,
    count(*) - count(ts_sec) AS n_invalid, min(ts_sec) AS first_sec, max(ts_sec) AS last_sec,
    max(delay) AS max_delay, count(*) FILTER (delay > 600) AS n_late
FROM distinct_lines l GROUP BY log_file
"""

LOG_SILENCES = """
WITH gaps AS (
    SELECT elb, lag(ts_sec) OVER (PARTITION BY elb ORDER BY ts_sec) AS last_sec,
        ts_sec AS next_sec, next_sec - last_sec AS gap_seconds
    FROM web_requests QUALIFY gap_seconds >= 120
)
SELECT g.*, count(r.elb) AS other_requests
FROM gaps g LEFT JOIN web_requests r ON r.elb <> g.elb AND ts_sec > last_sec AND ts_sec < next_sec
GROUP BY ALL
"""

REQUESTS_BY_IP = f"""
WITH ranges AS MATERIALIZED (
    SELECT lookup_id, client_ip, {log_seconds("trim(start_time, ' ')")} AS from_sec,
        {log_seconds("trim(end_time, ' ')")} AS to_sec
    FROM ip_lookups
)
SELECT lookup_id, client_ip, ts_sec, url, protocol
FROM ranges JOIN web_requests USING (client_ip) WHERE ts_sec BETWEEN from_sec AND to_sec
"""

UNIQUE_IPS = f"SELECT DISTINCT client_ip, {address_number('client_ip')} AS ip_num FROM web_requests"

CLIENT_TIMELINE = """
SELECT rank() OVER (ORDER BY client_ip, backend, ts_sec) AS sort_rank,
    client_ip, client_port, backend, url, protocol, ts_sec
FROM web_requests
"""

REQUEST_TIMELINE = """
SELECT rank() OVER (ORDER BY ts_sec) AS sort_rank,
    ts_sec, client_ip, backend, elb, method, method = 'GET' AS is_get, url, protocol
FROM web_requests
"""
