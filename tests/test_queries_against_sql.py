"""Tests that every query with an exact result matches its reference SQL run in DuckDB."""

import pytest

from footfall.plans import (
    get_query_catalog,
    load_sql,
    log_sql,
    sessions_sql,
    steps_sql,
    streams_sql,
    visitors_sql,
)
from tests.awkward_data import write_awkward_data
from tests.support import assert_same_rows, run_duckdb, write_data_dir

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for name in get_query_catalog()
    for module in (
        log_sql,
        sessions_sql,
        load_sql,
        visitors_sql,
        streams_sql,
        steps_sql,
    )
    if hasattr(module, name.upper())
}

pytestmark = pytest.mark.parametrize("name", REFERENCE_SQL)


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_awkward_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


def assert_query_matches_sql(spark, query_name, data_dir):
    actual = get_query_catalog()[query_name](spark, data_dir).toArrow()
    expected = run_duckdb(REFERENCE_SQL[query_name], data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    return actual.num_rows


def test_matches_sql_on_sample_data(spark, name, data_root):
    assert assert_query_matches_sql(spark, name, str(data_root / "sf0.01")) > 0


@pytest.mark.usefixtures("as_if_large")
def test_matches_sql_on_edge_cases_without_broadcast_joins(spark, name, awkward_dir):
    assert assert_query_matches_sql(spark, name, awkward_dir) > 0


def test_matches_sql_on_empty_tables(spark, name, empty_dir):
    assert_query_matches_sql(spark, name, empty_dir)
