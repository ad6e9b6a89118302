"""DuckDB reference SQL for the queries in :mod:`footfall.plans.load`."""

from footfall.plans.common_sql import (
    ALL_REQUESTS_CTE,
    BUCKETS_CTE,
    COUNTER_AGGREGATES,
    DELIVERED_REQUESTS_CTE,
    RECORDS_CTE,
    REQUEST_COLUMNS,
    STORED_REQUESTS_CTE,
    address_number,
    floor_to,
    utc_date,
)


def training_set(requests_cte: str, window: int) -> str:
    """Return SQL that computes the features and target from the given ``requests`` CTE."""
    features = ", ".join(
        f"(sum(n_{metric}) OVER (ORDER BY bucket_no ROWS {n_buckets - 1} PRECEDING))::BIGINT"
        f" AS {metric}_{n_buckets}"
        for n_buckets in range(1, window + 1)
        for metric in ("users", "pairs", "non_get", "get")
    )
    return f"""
WITH {requests_cte}, {BUCKETS_CTE}
SELECT bucket_start, {features}, next_rps
FROM buckets QUALIFY bucket_no >= {window - 1} AND next_rps IS NOT NULL
"""


LOAD_BUCKETS = f"""
WITH {STORED_REQUESTS_CTE}, {BUCKETS_CTE} SELECT {REQUEST_COLUMNS}, bucket_start, bucket_no FROM bucketed
"""

LOAD_METRICS = f"WITH {STORED_REQUESTS_CTE}, {BUCKETS_CTE} SELECT * EXCLUDE (bucket_no) FROM buckets"

TRAILING_LOAD_FEATURES = training_set(STORED_REQUESTS_CTE, 10)

BUILD_TRAINING_SET = training_set(DELIVERED_REQUESTS_CTE, 5)

EXTEND_TRAINING_SET = f"""
SELECT rebuilt.*, CASE WHEN stored.bucket_start IS NULL THEN 'new'
    WHEN rebuilt <> stored THEN 'changed' ELSE 'unchanged' END AS outcome
FROM ({training_set(ALL_REQUESTS_CTE, 5)}) rebuilt
LEFT JOIN ({training_set(STORED_REQUESTS_CTE, 5)}) stored ON stored.bucket_start = rebuilt.bucket_start
"""

TRAILING_DISTINCT_LOAD = f"""
WITH {STORED_REQUESTS_CTE}, {BUCKETS_CTE},
spans AS (
    SELECT *, unnest(generate_series(1, least(bucket_no + 1, 10)))::INT AS n_buckets FROM starts
)
SELECT s.bucket_start, n_buckets, count(DISTINCT client_ip) AS n_users,
    count(DISTINCT (client_ip, backend)) AS n_pairs
FROM spans s JOIN (SELECT DISTINCT bucket_no, client_ip, backend FROM bucketed) b
    ON b.bucket_no BETWEEN s.bucket_no - n_buckets + 1 AND s.bucket_no
GROUP BY ALL
"""

CLOCK_MINUTE_LOAD = f"""
WITH minutes AS (
    SELECT unnest(generate_series({floor_to("min(ts_sec)", 60)}, max(ts_sec), 60)) AS minute_start
    FROM web_requests
)
SELECT minute_start, {COUNTER_AGGREGATES}, lead(count(ts_sec)) OVER (ORDER BY minute_start) / 60 AS next_rps
FROM minutes LEFT JOIN web_requests ON minute_start = {floor_to("ts_sec", 60)}
GROUP BY minute_start
"""

BACKEND_LOAD_SHARE = f"""
WITH marked AS (
    SELECT *, {floor_to("ts_sec", 60)} AS minute_start,
        count(DISTINCT backend) OVER (PARTITION BY minute_start, elb, client_ip) > 1 AS is_split
    FROM web_requests
)
SELECT minute_start, elb, backend, count(*) AS n_requests, count(DISTINCT client_ip) AS n_users,
    n_requests / sum(n_requests) OVER (PARTITION BY minute_start, elb) AS request_share,
    count(DISTINCT client_ip) FILTER (is_split) AS n_split_users
FROM marked GROUP BY minute_start, elb, backend
"""

PEAK_LOAD = f"""
WITH candidates AS (
    SELECT elb, ts_sec AS peak_start, unnest(generate_series(ts_sec, ts_sec + 59)) AS sec
    FROM (SELECT DISTINCT elb, ts_sec FROM web_requests)
), windows AS (
    SELECT c.elb, {utc_date("peak_start")} AS log_date, peak_start, count(*) AS peak_requests,
        count(*) / 60 AS peak_rps, count(DISTINCT client_ip) AS peak_users,
        count(*) FILTER (ts_sec = peak_start) AS n_first
    FROM candidates c JOIN web_requests r ON r.elb = c.elb AND ts_sec = sec GROUP BY ALL
)
SELECT * EXCLUDE (n_first), max(n_first) OVER (PARTITION BY elb, log_date) AS max_second_requests
FROM windows
QUALIFY row_number() OVER (PARTITION BY elb, log_date ORDER BY peak_requests DESC, peak_start) = 1
"""

COUNTRY_HOURLY_LOAD = f"""
WITH numbered AS MATERIALIZED (
    SELECT DISTINCT client_ip, {address_number("client_ip")} AS ip_num FROM web_requests
), covered AS MATERIALIZED (
    SELECT client_ip, country FROM numbered JOIN geo_ranges ON ip_num BETWEEN ip_start AND ip_end
), placed AS (
    SELECT {floor_to("ts_sec", 3600)} AS hour_start, client_ip, method,
        coalesce(nullif(country, ''), 'NONE') AS country
    FROM web_requests LEFT JOIN covered USING (client_ip)
)
SELECT hour_start, country, count(DISTINCT client_ip) AS n_users,
    count(*) FILTER (method = 'GET') AS n_get, count(*) FILTER (method <> 'GET') AS n_non_get,
    count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS request_share
FROM placed GROUP BY hour_start, country
"""

BACKEND_LATENCY_UNDER_LOAD = f"""
WITH {RECORDS_CTE}
SELECT {floor_to("ts_sec", 60)} AS minute_start, backend, count(*) AS n_requests,
    count(*) FILTER (elb_status BETWEEN 500 AND 599) AS n_errors, avg(backend_time) AS mean_time,
    list(backend_time ORDER BY backend_time)[(95 * count(backend_time) + 99) // 100] AS p95_time
FROM records GROUP BY minute_start, backend
"""
