"""DuckDB SQL for the exact counts that :mod:`footfall.plans.estimates` approximates."""

from footfall.plans.common_sql import floor_to, utc_date

EXACT_UNIQUE_IPS = f"""
SELECT scope, {floor_to("ts_sec", "width")} AS period_start, count(*), count(DISTINCT client_ip)
FROM (
    SELECT *, unnest(['hour', 'day', 'all']) AS scope, unnest([3600, 86400, 9e15::BIGINT]) AS width
    FROM web_requests
)
GROUP BY ALL
"""

EXACT_LOAD_METRICS = f"""
SELECT elb, {floor_to("ts_sec", 60)} AS minute_start, count(*), count(DISTINCT client_ip),
    count(DISTINCT (client_ip, backend)), count(DISTINCT (url, protocol))
FROM web_requests GROUP BY ALL
"""

EXACT_TRAILING_USERS = f"""
WITH spans AS (
    SELECT DISTINCT {floor_to("ts_sec", 60)} AS minute_start, unnest([5, 10, 60]) AS n_minutes
    FROM web_requests
)
SELECT minute_start, n_minutes, count(*), count(DISTINCT client_ip)
FROM spans JOIN web_requests
    ON ts_sec BETWEEN minute_start - 60 * (n_minutes - 1) AND minute_start + 59
GROUP BY ALL
"""

EXACT_URLS_BY_IP = """
SELECT client_ip, count(*), count(DISTINCT (url, protocol)) FROM web_requests GROUP BY ALL
"""

EXACT_HEAVY_IPS = f"""
SELECT {utc_date("ts_sec")} AS log_date, client_ip,
    (sum(count(*)) OVER (PARTITION BY log_date))::BIGINT AS day_requests, count(*) AS n_requests
FROM web_requests GROUP BY 1, 2 QUALIFY n_requests >= 0.002 * day_requests
"""
