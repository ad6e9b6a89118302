"""DuckDB SQL equivalents of the queries in :mod:`footfall.plans.visitors`."""

from footfall.plans.common_sql import (
    ACTIVITY_CTE,
    DELIVERED_REQUESTS_CTE,
    PROFILES_CTE,
    STORED_REQUESTS_CTE,
    address_number,
)

_STORED_PROFILES = "profiles AS (SELECT * FROM stored_profiles)"


def _build_located_probes_cte(probes_sql: str) -> str:
    """Build CTEs that geolocate a query's ``probe_id`` and ``ip`` rows, exposed as ``asked``."""
    return f"""
numbered AS MATERIALIZED (SELECT *, {address_number("ip")} AS ip_num FROM ({probes_sql})),
covered AS MATERIALIZED (
    SELECT probe_id, r.* FROM numbered JOIN geo_ranges r ON ip_num BETWEEN ip_start AND ip_end
), asked AS MATERIALIZED (SELECT * FROM numbered LEFT JOIN covered USING (probe_id))"""


_ASKED_PROBES = _build_located_probes_cte("SELECT DISTINCT probe_id, ip FROM probes")

_CANDIDATES = f"""
known AS MATERIALIZED (SELECT *, {address_number("client_ip")} AS ip_num FROM profiles),
candidates AS (
    SELECT probe_id, k.*, abs(k.ip_num - a.ip_num) AS distance,
        row_number() OVER (PARTITION BY probe_id ORDER BY distance, k.ip_num, k.client_ip) AS place
    FROM asked a JOIN known k ON k.country = a.country AND k.city = a.city
    WHERE a.country <> '' AND a.city NOT IN ('', 'NONE')
)"""

_PREDICTIONS = f"""{_CANDIDATES},
offers AS (
    SELECT probe_id, 1 AS preference, 'exact' AS tier, avg_length, hits::DOUBLE AS hits
    FROM asked JOIN profiles ON client_ip = ip
    UNION ALL SELECT probe_id, 2, 'neighbor', avg_length, hits FROM candidates WHERE place = 1
    UNION ALL SELECT probe_id, 3, 'country', avg(avg_length), avg(hits)
    FROM asked JOIN profiles USING (country) WHERE country <> '' GROUP BY probe_id
    UNION ALL SELECT probe_id, 4, 'global',
        (SELECT avg(avg_length) FROM profiles), (SELECT avg(hits) FROM profiles) FROM asked
), predictions AS (
    SELECT probe_id, ip, tier, avg_length AS pred_length, hits AS pred_hits
    FROM asked JOIN offers USING (probe_id)
    QUALIFY preference = min(preference) OVER (PARTITION BY probe_id)
)"""

BUILD_IP_PROFILES = (
    f"WITH {DELIVERED_REQUESTS_CTE}, {PROFILES_CTE} SELECT * FROM profiles"
)

GEO_ENRICH = f"WITH {STORED_REQUESTS_CTE}, {PROFILES_CTE} SELECT * FROM profiles"

UNLOCATED_IPS = f"""
WITH {STORED_REQUESTS_CTE}, {PROFILES_CTE}
SELECT client_ip, CASE WHEN ip_num IS NULL THEN 'malformed' ELSE 'uncovered' END AS reason,
    avg_length, hits
FROM activity ANTI JOIN profiles USING (client_ip)
"""

UPSERT_IP_PROFILES = f"""
WITH {DELIVERED_REQUESTS_CTE}, {PROFILES_CTE}
SELECT *, 'updated' AS outcome FROM profiles SEMI JOIN stored_profiles USING (client_ip)
UNION ALL SELECT *, 'inserted' FROM profiles ANTI JOIN stored_profiles USING (client_ip)
UNION ALL SELECT *, 'kept' FROM stored_profiles ANTI JOIN profiles USING (client_ip)
"""

LOAD_GEO_RELEASE = rf"""
WITH parsed AS (
    SELECT *, {address_number("first_ip")} AS ip_start, {address_number("last_ip")} AS ip_end,
        try_cast(regexp_extract(latitude, '^-?\d+(\.\d+)?$') AS DOUBLE) AS north,
        try_cast(regexp_extract(longitude, '^-?\d+(\.\d+)?$') AS DOUBLE) AS east
    FROM geo_release
), checked AS MATERIALIZED (
    SELECT *, CASE WHEN ip_start IS NULL OR ip_end IS NULL THEN 'bad_address'
        WHEN ip_start > ip_end THEN 'reversed'
        WHEN latitude <> '' AND (north IS NULL OR abs(north) > 90)
            OR longitude <> '' AND (east IS NULL OR abs(east) > 180) THEN 'bad_coordinate'
        WHEN line_no > min(line_no) OVER (
            PARTITION BY first_ip, last_ip, country, city, latitude, longitude) THEN 'repeat'
        END AS defect
    FROM parsed
), sound AS (SELECT * FROM checked WHERE defect IS NULL),
touching AS (
    SELECT a.line_no, count(*) AS n
    FROM sound a JOIN sound b ON a.ip_start <= b.ip_end AND b.ip_start <= a.ip_end GROUP BY ALL
)
SELECT line_no, coalesce(defect, if(n > 1, 'overlap', 'accepted')) AS verdict,
    ip_start, ip_end, country, city, CASE WHEN verdict = 'accepted' THEN north END AS latitude,
    CASE WHEN verdict = 'accepted' THEN east END AS longitude
FROM checked LEFT JOIN touching USING (line_no)
"""

COMPARE_GEO_EDITIONS = f"""
WITH accepted AS MATERIALIZED (SELECT * FROM ({LOAD_GEO_RELEASE}) WHERE verdict = 'accepted'),
bounds AS (
    SELECT unnest([ip_start, ip_end + 1]) AS low FROM geo_ranges
    UNION SELECT unnest([ip_start, ip_end + 1]) FROM accepted
), pieces AS (
    SELECT low, lead(low) OVER (ORDER BY low) - 1 AS high,
        o.country AS old_country,
        if(o.ip_start IS NULL, NULL, coalesce(nullif(o.city, ''), 'NONE')) AS old_city,
        n.country AS new_country,
        if(n.ip_start IS NULL, NULL, coalesce(nullif(n.city, ''), 'NONE')) AS new_city
    FROM bounds LEFT JOIN geo_ranges o ON low BETWEEN o.ip_start AND o.ip_end
    LEFT JOIN accepted n ON low BETWEEN n.ip_start AND n.ip_end
), islands AS (
    SELECT *, row_number() OVER (ORDER BY low) - row_number() OVER (
        PARTITION BY old_country, old_city, new_country, new_city ORDER BY low) AS island
    FROM pieces
), runs AS MATERIALIZED (
    SELECT min(low) AS ip_start, max(high) AS ip_end,
        CASE WHEN old_city IS NULL THEN 'added' WHEN new_city IS NULL THEN 'dropped'
            ELSE 'moved' END AS change,
        old_country, old_city, new_country, new_city
    FROM islands
    WHERE old_country IS DISTINCT FROM new_country OR old_city IS DISTINCT FROM new_city
    GROUP BY island, old_country, old_city, new_country, new_city
), numbered AS MATERIALIZED (
    SELECT client_ip, {address_number("client_ip")} AS ip_num FROM web_requests
)
SELECT runs.*, count(client_ip) AS n_requests, count(DISTINCT client_ip) AS n_ips
FROM runs LEFT JOIN numbered ON ip_num BETWEEN ip_start AND ip_end GROUP BY ALL
"""

RELOCATE_PROFILES = f"""
WITH accepted AS (SELECT * FROM ({LOAD_GEO_RELEASE}) WHERE verdict = 'accepted'),
known AS MATERIALIZED (SELECT *, {address_number("client_ip")} AS ip_num FROM stored_profiles),
placed AS (
    SELECT client_ip, k.country AS old_country, k.city AS old_city, a.country,
        CASE WHEN ip_start IS NOT NULL THEN coalesce(nullif(a.city, ''), 'NONE') END AS city,
        a.latitude, a.longitude
    FROM known k LEFT JOIN accepted a ON ip_num BETWEEN ip_start AND ip_end
)
SELECT *, CASE WHEN city IS NULL THEN 'unlocated'
    WHEN country IS DISTINCT FROM old_country OR city <> old_city THEN 'moved'
    ELSE 'same' END AS outcome
FROM placed
"""

LOCATE_PROBES = f"""
WITH {_ASKED_PROBES}
SELECT probe_id, ip, ip_num, ip_start IS NOT NULL AS located, country, city, latitude, longitude
FROM asked
"""

PREDICT_IP_BEHAVIOR = (
    f"WITH {_STORED_PROFILES}, {_ASKED_PROBES}, {_PREDICTIONS} FROM predictions"
)

PREDICT_FROM_FRESH_LOG = f"""
WITH {DELIVERED_REQUESTS_CTE}, {PROFILES_CTE}, {_ASKED_PROBES}, {_PREDICTIONS} FROM predictions
"""

NEAREST_IP_IN_CITY = f"""
WITH {_STORED_PROFILES}, {_ASKED_PROBES}, {_CANDIDATES}
SELECT probe_id, country, city, client_ip AS neighbor_ip, distance AS ip_distance, avg_length, hits
FROM candidates WHERE place = 1
"""

K_NEAREST_IP_PREDICTION = f"""
WITH {_STORED_PROFILES}, {_ASKED_PROBES}, {_CANDIDATES}
SELECT probe_id, count(*)::INT AS n_neighbors, max(distance) AS max_distance,
    avg(avg_length) AS pred_length, avg(hits) AS pred_hits
FROM candidates WHERE place <= 5 GROUP BY probe_id
"""

NEAREST_SITE_PREDICTION = f"""
WITH {_ASKED_PROBES},
sites AS (
    SELECT latitude AS site_latitude, longitude AS site_longitude,
        avg(avg_length) AS pred_length, avg(hits) AS pred_hits
    FROM stored_profiles WHERE city <> 'NONE' AND latitude + longitude IS NOT NULL GROUP BY ALL
),
points AS (SELECT DISTINCT latitude, longitude FROM asked WHERE latitude + longitude IS NOT NULL),
nearest AS (
    SELECT * FROM points, LATERAL (
        SELECT *, 2 * 6371 * asin(least(1, sqrt(sin(radians(site_latitude - latitude) / 2) ** 2
            + cos(radians(latitude)) * cos(radians(site_latitude))
            * sin(radians(site_longitude - longitude) / 2) ** 2))) AS distance_km
        FROM sites ORDER BY round(distance_km, 9), site_latitude, site_longitude LIMIT 1
    )
)
SELECT probe_id, site_latitude, site_longitude, distance_km, pred_length, pred_hits
FROM asked JOIN nearest USING (latitude, longitude)
"""

FALLBACK_AVERAGES = """
SELECT if(grouping(country) = 1, 'global', 'country') AS scope, country, count(*) AS n_ips,
    avg(avg_length) AS mean_length, avg(hits) AS mean_hits
FROM stored_profiles GROUP BY ROLLUP (country)
"""

CITY_IP_INDEX = f"""
SELECT country, city, row_number() OVER (place ORDER BY ip_num, client_ip) AS city_rank,
    count(*) OVER place AS city_size, client_ip, ip_num, avg_length, hits
FROM (SELECT *, {address_number("client_ip")} AS ip_num FROM stored_profiles)
WINDOW place AS (PARTITION BY country, city)
"""

IP_PREDICTION_HOLDOUT = f"""
WITH {_STORED_PROFILES},
asked AS (SELECT *, client_ip AS probe_id, {address_number("client_ip")} AS ip_num FROM profiles),
{_CANDIDATES},
offers AS (
    SELECT probe_id, 1 AS preference, 'neighbor' AS tier,
        arg_min(avg_length, place) AS pred_length, arg_min(hits, place)::DOUBLE AS pred_hits
    FROM candidates WHERE client_ip <> probe_id GROUP BY probe_id
    UNION ALL SELECT probe_id, 2, 'country', avg(p.avg_length), avg(p.hits)
    FROM asked a JOIN profiles p ON p.country = a.country AND p.client_ip <> probe_id
    WHERE a.country <> '' GROUP BY probe_id
    UNION ALL SELECT probe_id, 3, 'global', avg(p.avg_length), avg(p.hits)
    FROM asked LEFT JOIN profiles p ON p.client_ip <> probe_id GROUP BY probe_id
)
SELECT client_ip, tier, pred_length, pred_hits, avg_length, hits
FROM asked JOIN offers USING (probe_id)
QUALIFY preference = min(preference) OVER (PARTITION BY probe_id)
"""

IP_PREDICTION_BACKTEST = f"""
WITH {STORED_REQUESTS_CTE}, {ACTIVITY_CTE}, {_STORED_PROFILES},
{_build_located_probes_cte("SELECT client_ip AS probe_id, client_ip AS ip FROM activity")}, {_PREDICTIONS}
SELECT tier, count(*) AS n_ips,
    avg((pred_length - avg_length) ** 2) AS mse_length, avg((pred_hits - hits) ** 2) AS mse_hits,
    avg(abs(pred_length - avg_length)) AS mae_length, avg(abs(pred_hits - hits)) AS mae_hits,
    avg((avg_length - (SELECT avg(avg_length) FROM profiles)) ** 2) AS base_mse_length,
    avg((hits - (SELECT avg(hits) FROM profiles)) ** 2) AS base_mse_hits
FROM predictions JOIN activity ON client_ip = ip GROUP BY tier
"""

TOP_ENGAGED_BY_COUNTRY = f"""
WITH {STORED_REQUESTS_CTE}, {PROFILES_CTE}
SELECT country, client_ip,
    rank() OVER (PARTITION BY country ORDER BY max_length DESC) AS engagement_rank,
    max_length, start_sec
FROM activity JOIN profiles USING (client_ip) WHERE country <> '' QUALIFY engagement_rank <= 10
"""

GEO_ENGAGEMENT_ROLLUP = f"""
WITH {STORED_REQUESTS_CTE}, {PROFILES_CTE},
places AS (SELECT client_ip, coalesce(nullif(country, ''), 'NONE') AS country, city FROM profiles)
SELECT ['city', 'country', 'all'][1 + grouping(country) + grouping(city)] AS scope,
    country, city, count(DISTINCT client_ip) AS n_ips, count(*) AS n_sessions,
    avg(session_length) AS mean_length, avg(url_hits) AS mean_hits,
    max(session_length) AS max_length
FROM sessions JOIN places USING (client_ip) GROUP BY ROLLUP (country, city) HAVING count(*) > 0
"""
