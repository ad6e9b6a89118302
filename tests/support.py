"""Helpers for building small test inputs and comparing tables. All sample values are synthetic."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from footfall.sources import schemas
from footfall.sources.folders import Folder
from footfall.sources.formats import create_literal_table

TABLES = {
    "raw_log": schemas.LOG_LINES_SCHEMA,
    "web_requests": schemas.REQUESTS_SCHEMA,
    "geo_ranges": schemas.GEO_RANGES_SCHEMA,
    "geo_release": schemas.GEO_RELEASE_SCHEMA,
    "stored_profiles": schemas.PROFILES_SCHEMA,
    "probes": schemas.PROBES_SCHEMA,
    "ip_lookups": schemas.LOOKUPS_SCHEMA,
}

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP_LTZ": pa.timestamp("us", "UTC"),
}


class Request(NamedTuple):
    ts_sec: int
    elb: str = "e1"
    client_ip: str = "192.0.2.1"
    client_port: int = 1000
    backend: str = "b1"
    method: str = "GET"
    url: str = "/"
    protocol: str = "HTTP/1.1"

    def as_line(
        self, suffix: str = ' "Agent" - -', metrics: str = "0.1 0.2 0.3 200 200 0 9"
    ) -> str:
        return (
            f"{format_log_time(self.ts_sec)} {self.elb} {self.client_ip}:{self.client_port} "
            f'{self.backend} {metrics} "{self.method} {self.url} {self.protocol}"{suffix}'
        )


def to_utc_datetime(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, timezone.utc)


def format_log_time(seconds: int) -> str:
    return to_utc_datetime(seconds).strftime("%Y-%m-%dT%H:%M:%S.900000Z")


def ip_to_int(address: str) -> int:
    return int.from_bytes(bytes(int(octet) for octet in address.split(".")), "big")


def int_to_ip(value: int) -> str:
    return ".".join(map(str, value.to_bytes(4, "big")))


def create_requests_df(spark: SparkSession, rows: Iterable[Request]) -> DataFrame:
    return create_literal_table(spark, list(rows), schemas.REQUESTS_SCHEMA)


def write_parquet(path: Path, rows: Iterable[tuple], schema: str) -> None:
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_data_dir(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the given tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def run_duckdb(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values first so rounding errors don't affect the order."""
    if isinstance(table, DataFrame):
        table = table.collect()
    elif isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))

    def sort_key(row: tuple) -> tuple:
        non_float_values = [(v is not None, v) for v in row if not isinstance(v, float)]
        return repr(non_float_values), [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, table), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both tables have the same rows in any order, comparing floats within ``tolerance``."""

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at_commit(recorded: bool = False) -> Iterator[None]:
    """Inject a failure at the next commit, after its data is written, and assert that the job fails.

    The failure occurs after the commit is recorded if ``recorded`` is true, and before it otherwise.
    """
    original_create_text = Folder.create_text

    def fail_commit(*args) -> None:
        if recorded:
            original_create_text(*args)
        raise SimulatedJobFailure("stopped at commit")

    with (
        patch.object(Folder, "create_text", fail_commit),
        pytest.raises(
            (SimulatedJobFailure, StreamingQueryException), match="stopped at commit"
        ),
    ):
        yield
