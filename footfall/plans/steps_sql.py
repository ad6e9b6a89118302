"""DuckDB SQL equivalents of the queries in :mod:`footfall.plans.steps`."""

from footfall.plans.common_sql import (
    LINES_CTE,
    STORED_REQUESTS_CTE,
    address_number,
    log_seconds,
)
from footfall.plans.load_sql import LOAD_METRICS, training_set
from footfall.plans.sessions_sql import (
    IP_SESSION_PROFILE,
    SESSION_LENGTH_CDF,
    SESSION_TABLE,
)
from footfall.plans.visitors_sql import FALLBACK_AVERAGES

READ_LOG_LINES = "SELECT value FROM raw_log"

EXTRACT_LOG_FIELDS = f"""
WITH {LINES_CTE}
SELECT log_file, line_no, parts[1] AS time, parts[2] AS elb, parts[3] AS client,
    parts[4] AS backend, ts_sec IS NOT NULL AS is_valid
FROM (SELECT *, string_split(value, ' ') AS parts FROM lines)
"""

EPOCH_SECONDS = f"""
SELECT log_file, line_no, time, {log_seconds("time")} AS ts_sec FROM ({EXTRACT_LOG_FIELDS})
"""

SPLIT_ENDPOINT = f"""
WITH {LINES_CTE}
SELECT log_file, line_no, f.ip || ':' || f.port AS client, client_ip, client_port
FROM lines WHERE ts_sec IS NOT NULL
"""

ENDPOINT_LABEL = """
SELECT client_ip || ':' || client_port AS endpoint, count(*) AS n_requests
FROM web_requests GROUP BY ALL
"""

IPV4_TO_LONG = f"SELECT DISTINCT ip, {address_number('ip')} AS ip_num FROM probes"

PROJECT_REQUESTS = "SELECT ts_sec, elb, client_ip, backend, method FROM web_requests"

CLASSIFY_METHOD = """
SELECT method, method = 'GET' AS is_get, count(*) AS n_requests FROM web_requests GROUP BY method
"""

SESSION_URL_HITS = (
    f"SELECT client_ip, backend, start_sec, url_hits FROM ({SESSION_TABLE})"
)

AVG_HITS_BY_IP = f"SELECT client_ip, avg_hits FROM ({IP_SESSION_PROFILE})"

SESSION_LENGTH_HISTOGRAM = (
    f"SELECT session_length, n_sessions FROM ({SESSION_LENGTH_CDF})"
)

NEXT_MINUTE_LOAD = (
    f"SELECT bucket_start, next_rps FROM ({LOAD_METRICS}) WHERE next_rps IS NOT NULL"
)

STORE_TRAINING_SET = training_set(STORED_REQUESTS_CTE, 5)

READ_GEO_RANGES = "SELECT * FROM geo_ranges"

DEFAULT_CITY = (
    "SELECT * REPLACE (coalesce(nullif(city, ''), 'NONE') AS city) FROM geo_ranges"
)

READ_PROFILES = "SELECT * FROM stored_profiles"

WRITE_PROFILES = READ_PROFILES

LOOKUP_KNOWN_IP = """
SELECT DISTINCT probe_id, ip, avg_length, hits
FROM probes LEFT JOIN stored_profiles ON client_ip = ip
"""

COUNTRY_AVERAGES = (
    f"SELECT * EXCLUDE (scope) FROM ({FALLBACK_AVERAGES}) WHERE scope = 'country'"
)

GLOBAL_AVERAGES = f"""
SELECT n_ips, mean_length, mean_hits FROM ({FALLBACK_AVERAGES}) WHERE scope = 'global'
"""
