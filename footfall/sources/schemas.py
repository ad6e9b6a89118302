"""DDL schemas of the tables that the library reads and writes."""

LOG_LINES_SCHEMA = (
    "log_file STRING, line_no BIGINT, delivered_at TIMESTAMP_LTZ, value STRING"
)

REQUESTS_SCHEMA = (
    "ts_sec BIGINT, elb STRING, client_ip STRING, client_port INT, backend STRING, "
    "method STRING, url STRING, protocol STRING"
)

DATED_REQUESTS_SCHEMA = f"{REQUESTS_SCHEMA}, log_date DATE"

GEO_RANGES_SCHEMA = "ip_start BIGINT, ip_end BIGINT, country STRING, city STRING, latitude DOUBLE, longitude DOUBLE"

GEO_RELEASE_SCHEMA = (
    "line_no BIGINT, first_ip STRING, last_ip STRING, country STRING, city STRING, "
    "latitude STRING, longitude STRING"
)

PROFILES_SCHEMA = (
    "client_ip STRING, latitude DOUBLE, longitude DOUBLE, country STRING, city STRING, "
    "avg_length DOUBLE, hits BIGINT"
)

PROBES_SCHEMA = "probe_id BIGINT, ip STRING, asked_at TIMESTAMP_LTZ"

LOOKUPS_SCHEMA = (
    "lookup_id BIGINT, client_ip STRING, start_time STRING, end_time STRING"
)


def columns(schema: str) -> list[str]:
    """Return the column names of one of the DDL schemas above."""
    return [field.split()[0] for field in schema.split(",")]
