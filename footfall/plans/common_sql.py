"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They favour clarity and assume small data, using unpartitioned windows, recursion and brute force.
Any CTE they reference must be defined earlier in the same ``WITH`` clause.
"""


def log_micros(expr: str) -> str:
    """Return SQL that parses a log timestamp to epoch microseconds, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr},
            '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?'
            || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
        THEN epoch_us(try_cast({expr} AS TIMESTAMPTZ)) END"""


def log_seconds(expr: str) -> str:
    """Return SQL that parses a log timestamp to whole epoch seconds, or null if invalid."""
    return f"floor(({log_micros(expr)}) / 1e6)::BIGINT"


def address_number(expr: str) -> str:
    """Return SQL that converts an IPv4 address to an integer, or null if malformed."""
    octets = [f"try_cast(split_part({expr}, '.', {n}) AS BIGINT)" for n in range(1, 5)]
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{1,3}}(\.\d{{1,3}}){{3}}')
            AND greatest({", ".join(octets)}) <= 255
        THEN (({octets[0]} * 256 + {octets[1]}) * 256 + {octets[2]}) * 256 + {octets[3]} END"""


def floor_to(seconds: str, width: int | str) -> str:
    """Return SQL that rounds an integer down to a multiple of ``width``."""
    return f"(floor({seconds} / {width})::BIGINT * {width})"


def utc_date(seconds: str) -> str:
    """Return SQL that converts epoch seconds to a UTC date."""
    return f"(DATE '1970-01-01' + floor({seconds} / 86400)::INT)"


REQUEST_COLUMNS = "ts_sec, elb, client_ip, client_port, backend, method, url, protocol"

LINES_CTE = rf"""
matched AS (
    SELECT *, regexp_extract(value,
        '(?s)^(\S+) (\S+) ([^\s:]+):(\d{{1,5}}) (\S+) (\S+) (\S+) (\S+) (\d+) (\d+) (\d+) (\d+) '
        || '"(\S+) (\S+) (\S+)"(.*)',
        ['time', 'elb', 'ip', 'port', 'backend', 'request_time', 'backend_time', 'response_time',
         'elb_status', 'backend_status', 'received', 'sent', 'method', 'url', 'protocol', 'tail']
    ) AS f FROM raw_log
), lines AS (
    SELECT *, {log_seconds("f.time")} AS ts_sec, f.elb AS elb, f.ip AS client_ip,
        try_cast(f.port AS INT) AS client_port, f.backend AS backend, f.method AS method,
        f.url AS url, f.protocol AS protocol, floor(epoch(delivered_at))::BIGINT - ts_sec AS delay
    FROM matched
), distinct_lines AS (SELECT DISTINCT * FROM lines)"""

RECORDS_CTE = rf"""{LINES_CTE},
tails AS (
    SELECT *, '(?s)^ "((?:[^"\\]|\\.)*)" (\S+) (\S+)' AS tail_pattern,
        CASE WHEN regexp_matches(f.tail, tail_pattern) THEN f.tail END AS tail
    FROM distinct_lines WHERE ts_sec IS NOT NULL
), records AS (
    SELECT log_file, line_no, ts_sec, {log_micros("f.time")} AS ts_micros,
        elb, client_ip, client_port, backend,
        try_cast(regexp_extract(f.request_time, '^\d+(\.\d+)?$') AS DOUBLE) AS request_time,
        try_cast(regexp_extract(f.backend_time, '^\d+(\.\d+)?$') AS DOUBLE) AS backend_time,
        try_cast(regexp_extract(f.response_time, '^\d+(\.\d+)?$') AS DOUBLE) AS response_time,
        try_cast(f.elb_status AS INT) AS elb_status,
        try_cast(f.backend_status AS INT) AS backend_status,
        try_cast(f.received AS BIGINT) AS received_bytes, try_cast(f.sent AS BIGINT) AS sent_bytes,
        method, url, protocol,
        nullif(regexp_extract(tail, tail_pattern, 1), '-') AS user_agent,
        nullif(regexp_extract(tail, tail_pattern, 2), '-') AS ssl_cipher,
        nullif(regexp_extract(tail, tail_pattern, 3), '-') AS ssl_protocol
    FROM tails
)"""

# Four definitions of the ``requests`` CTE: stored, newly delivered, both, and delivered on time.
STORED_REQUESTS_CTE = "requests AS (SELECT * FROM web_requests)"
DELIVERED_REQUESTS_CTE = f"""{LINES_CTE},
requests AS (SELECT {REQUEST_COLUMNS} FROM lines WHERE ts_sec IS NOT NULL)"""
ALL_REQUESTS_CTE = f"""{LINES_CTE},
requests AS (
    SELECT {REQUEST_COLUMNS}, true AS is_new FROM lines WHERE ts_sec IS NOT NULL
    UNION ALL SELECT {REQUEST_COLUMNS}, false FROM web_requests
)"""
ON_TIME_REQUESTS_CTE = f"""{LINES_CTE},
requests AS (SELECT {REQUEST_COLUMNS} FROM distinct_lines WHERE delay <= 600)"""


def build_sessions_cte(keys: str = "client_ip, backend", gap: str = "1800") -> str:
    """Return CTEs that sessionize requests (``tagged``) and aggregate them (``sessions``)."""
    return f"""
opened AS (
    SELECT *, coalesce(ts_sec - lag(ts_sec) OVER visitor >= {gap}, true) AS opens
    FROM requests WINDOW visitor AS (PARTITION BY {keys} ORDER BY ts_sec)
), tagged AS (
    SELECT *, (sum(opens::INT) OVER visitor)::BIGINT AS session_no,
        max(CASE WHEN opens THEN ts_sec END) OVER visitor AS start_sec
    FROM opened WINDOW visitor AS (PARTITION BY {keys} ORDER BY ts_sec)
), sessions AS (
    SELECT {keys}, start_sec, max(ts_sec) AS end_sec,
        greatest(max(ts_sec) - start_sec, 1) AS session_length,
        count(DISTINCT (url, protocol)) AS url_hits, count(*) AS n_requests,
        min(client_port) FILTER (ts_sec = start_sec) AS first_port
    FROM tagged GROUP BY {keys}, start_sec
)"""


SESSIONS_CTE = build_sessions_cte()

ACTIVITY_CTE = f"""{SESSIONS_CTE},
activity AS (
    SELECT client_ip, count(*) AS n_sessions, avg(session_length) AS avg_length,
        sum(url_hits)::BIGINT AS hits, avg(url_hits) AS avg_hits,
        max(session_length) AS max_length,
        first(start_sec ORDER BY session_length DESC, start_sec) AS start_sec,
        {address_number("client_ip")} AS ip_num
    FROM sessions GROUP BY client_ip
)"""

PROFILES_CTE = f"""{ACTIVITY_CTE},
profiles AS (
    SELECT client_ip, latitude, longitude, country, coalesce(nullif(city, ''), 'NONE') AS city,
        avg_length, hits
    FROM activity JOIN geo_ranges ON ip_num BETWEEN ip_start AND ip_end
)"""

COUNTER_AGGREGATES = """count(DISTINCT client_ip) AS n_users, count(DISTINCT backend) AS n_backends,
    count(DISTINCT (client_ip, backend)) FILTER (client_ip IS NOT NULL) AS n_pairs,
    count(DISTINCT elb) AS n_elbs, count(*) FILTER (method <> 'GET') AS n_non_get,
    count(*) FILTER (method = 'GET') AS n_get"""

BUCKETS_CTE = f"""
seconds AS MATERIALIZED (SELECT DISTINCT ts_sec FROM requests),
starts AS (
    WITH RECURSIVE chain(bucket_no, bucket_start) AS (
        SELECT 0::BIGINT, min(ts_sec) FROM seconds
        UNION ALL
        SELECT bucket_no + 1, (SELECT min(ts_sec) FROM seconds WHERE ts_sec >= bucket_start + 60)
        FROM chain WHERE bucket_start IS NOT NULL
    )
    SELECT * FROM chain WHERE bucket_start IS NOT NULL
), bucketed AS (
    SELECT * FROM requests JOIN starts ON ts_sec BETWEEN bucket_start AND bucket_start + 59
), buckets AS (
    SELECT bucket_no, bucket_start, {COUNTER_AGGREGATES},
        lead(count(*)) OVER (ORDER BY bucket_start) / 60 AS next_rps
    FROM bucketed GROUP BY bucket_no, bucket_start
)"""
