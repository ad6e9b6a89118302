"""DuckDB SQL for the final results of the queries in :mod:`footfall.plans.streams`."""

from footfall.plans.common_sql import (
    ACTIVITY_CTE,
    BUCKETS_CTE,
    COUNTER_AGGREGATES,
    LINES_CTE,
    ON_TIME_REQUESTS_CTE,
    REQUEST_COLUMNS,
    SESSIONS_CTE,
    STORED_REQUESTS_CTE,
    floor_to,
    utc_date,
)
from footfall.plans.visitors_sql import GEO_ENRICH, PREDICT_IP_BEHAVIOR

STREAM_INGEST_LOG = f"""
WITH {LINES_CTE}
SELECT log_file, line_no, {REQUEST_COLUMNS}, {utc_date("ts_sec")} AS log_date
FROM distinct_lines WHERE ts_sec IS NOT NULL
"""

STREAM_SESSIONS = f"""
WITH {ON_TIME_REQUESTS_CTE}, {SESSIONS_CTE} SELECT * EXCLUDE (end_sec, first_port) FROM sessions
"""

STREAM_MINUTE_LOAD = f"""
WITH {ON_TIME_REQUESTS_CTE}
SELECT {floor_to("ts_sec", 60)} AS minute_start, {COUNTER_AGGREGATES} FROM requests GROUP BY minute_start
"""

STREAM_LOAD_BUCKETS = f"""
WITH {ON_TIME_REQUESTS_CTE}, {BUCKETS_CTE} SELECT * EXCLUDE (bucket_no) FROM buckets
"""

STREAM_IP_PROFILES = GEO_ENRICH

STREAM_PROBE_PREDICTIONS = PREDICT_IP_BEHAVIOR

STREAM_NEW_IPS = """
SELECT client_ip, min(ts_sec) AS first_sec, max(ts_sec) AS last_sec, count(*) AS n_requests
FROM web_requests ANTI JOIN stored_profiles USING (client_ip) GROUP BY client_ip
"""

STREAM_ENGAGED_USERS = f"""
WITH {STORED_REQUESTS_CTE}, {ACTIVITY_CTE}
SELECT client_ip, rank() OVER (ORDER BY max_length DESC) AS engagement_rank, max_length, start_sec
FROM activity QUALIFY engagement_rank <= 100
"""
