"""Tests that the physical plans of the core operators scale to large logs."""

import re

import pytest

from footfall.functions.times import DAY
from footfall.jobs.ingest import REQUESTS, import_requests
from footfall.operators.geo import geolocate
from footfall.operators.load import build_load_features
from footfall.operators.lookups import filter_requests_by_address
from footfall.operators.neighbors import add_nearest_neighbors
from footfall.operators.parsing import parse_records
from footfall.operators.sessions import build_session_spans, session_table, tag_sessions
from footfall.plans import get_query_catalog
from footfall.sources import tables
from footfall.sources.store import TableStore
from tests.awkward_data import write_awkward_data
from tests.support import Request, format_log_time, create_requests_df


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_awkward_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def plans_run_by(spark, data_dir):
    """Return a function that runs a named query and lists its executed plans, including staging."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    def capture_plans(query_name, input_dir=data_dir):
        spark.range(1).collect()
        baseline_id = get_latest_execution_id()
        get_query_catalog()[query_name](spark, input_dir).collect()
        executions = (
            status_store.execution(n + 1).get()
            for n in range(baseline_id, get_latest_execution_id())
        )
        return [execution.physicalPlanDescription() for execution in executions]

    return capture_plans


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.usefixtures("as_if_large")
def test_plans_avoid_python_udfs_nested_loop_joins_and_single_partitions(
    spark, data_dir, plan_of
):
    requests_df = tables.web_requests(spark, data_dir)
    geolocated_df = geolocate(
        tables.probes(spark, data_dir), tables.geo_ranges(spark, data_dir), "ip"
    )
    for df in (
        parse_records(tables.raw_log(spark, data_dir)),
        session_table(requests_df),
        tag_sessions(requests_df),
        build_load_features(requests_df),
        add_nearest_neighbors(
            geolocated_df, tables.stored_profiles(spark, data_dir), 5
        ),
    ):
        assert not re.search(
            "Python|Arrow|NestedLoop|Cartesian|SinglePartition", plan_of(df)
        )


def test_session_spans_prune_url_column(spark, data_dir, plan_of):
    plan = plan_of(build_session_spans(tables.web_requests(spark, data_dir)))
    assert get_scanned_columns(plan) == [{"ts_sec", "client_ip", "backend"}]


def test_session_table_scans_and_shuffles_urls_once(spark, data_dir, plan_of):
    plan = plan_of(session_table(tables.web_requests(spark, data_dir)))
    assert sum("url" in columns for columns in get_scanned_columns(plan)) == 1
    assert len(re.findall(r"\) Exchange\nInput .*\burl#", plan)) == 1


def test_ip_and_time_range_filters_are_pushed_down(spark, data_dir, plan_of):
    requests_df = tables.web_requests(spark, data_dir)
    plan = plan_of(
        filter_requests_by_address(
            requests_df, "192.0.2.1", format_log_time(5), format_log_time(9)
        )
    )
    pushed_filters = re.search("PushedFilters: (.*)", plan)[1]
    assert "EqualTo(client_ip,192.0.2.1)" in pushed_filters
    assert (
        "GreaterThanOrEqual(ts_sec,5)" in pushed_filters
        and "LessThanOrEqual(ts_sec,9)" in pushed_filters
    )


def test_stored_tables_use_partition_pruning(spark, tmp_path, plan_of):
    store = TableStore(spark, str(tmp_path))
    import_requests(
        store, create_requests_df(spark, [Request(0), Request(DAY)]), "history"
    )
    plan = plan_of(store.read(REQUESTS).filter("log_date = DATE '1970-01-02'"))
    assert "1970-01-02" in re.search("PartitionFilters: (.*)", plan)[1]


def get_url_shuffle_partitionings(plans):
    """Return the distinct partitionings of the exchanges that shuffle the ``url`` column."""
    partitionings = re.findall(
        r"\) Exchange\nInput .*\burl#.*\nArguments: (\w+\(.*\)),", "\n".join(plans)
    )
    return set(partitionings)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["load_metrics", "backend_load_forecasts"])
def test_load_queries_prune_url_column_even_with_salted_join(plans_run_by, name):
    scanned_columns = get_scanned_columns("\n".join(plans_run_by(name)))
    assert scanned_columns and not any("url" in columns for columns in scanned_columns)


def test_request_timeline_shuffles_rows_once(plans_run_by):
    (partitioning,) = get_url_shuffle_partitionings(plans_run_by("request_timeline"))
    assert partitioning.startswith("rangepartitioning(ts_sec")


@pytest.mark.usefixtures("as_if_large")
def test_lookups_prefilter_with_broadcast_semi_join_and_join_on_ip_and_day(
    plans_run_by,
):
    plans = plans_run_by("requests_by_ip")
    scan_plans = [plan for plan in plans if "web_requests" in plan]
    assert scan_plans and all(
        re.search("BroadcastHashJoin LeftSemi", plan) for plan in scan_plans
    )
    assert any(
        re.search(r"Left keys \[2\]: \[client_ip#\d+, day#", plan) for plan in plans
    )


def test_lookups_scan_requests_once_for_timestamps_and_once_for_urls(plans_run_by):
    scan_pattern = r"Output \[\d+\]: (.*)\nBatched: .*\nLocation: .*web_requests"
    plans = plans_run_by("requests_by_ip")
    outputs = [
        output for plan in plans for output in set(re.findall(scan_pattern, plan))
    ]
    assert ["url#" in output for output in outputs] == [False, True]


@pytest.mark.usefixtures("as_if_large")
def test_profile_stream_shuffles_pages_in_one_plan_per_batch_without_shuffle_join(
    plans_run_by, awkward_dir
):
    plans = plans_run_by("stream_ip_profiles", awkward_dir)
    shuffle_plans = [
        plan for plan in plans if re.search(r"\) Exchange\nInput .*\bpage#", plan)
    ]
    assert len(shuffle_plans) == 3
    assert not any(
        re.search("SortMergeJoin|ShuffledHashJoin", plan) for plan in shuffle_plans
    )


def test_profile_stream_scans_batch_once_for_sessions_and_once_for_pages(
    plans_run_by, awkward_dir
):
    plans = plans_run_by("stream_ip_profiles", awkward_dir)
    batch_scan_pattern = r"\) Scan ExistingRDD.*\nOutput .*\burl#"
    assert sum(bool(re.search(batch_scan_pattern, plan)) for plan in plans) == 2 * 3
    assert (
        sum(bool(re.search(r"PushedFilters: .*\(cell,", plan)) for plan in plans) == 2
    )


def test_session_merge_writes_pages_once_without_extra_sort(plans_run_by, awkward_dir):
    plans = plans_run_by("merge_new_sessions", awkward_dir)
    write_plans = [
        plan for plan in plans if re.search(r"\) WriteFiles\nInput .*\bpage#", plan)
    ]
    assert len(write_plans) == 2
    assert (
        sum(
            any("page" in columns for columns in get_scanned_columns(plan))
            for plan in plans
        )
        == 1
    )
    for plan in write_plans:
        assert (
            len(re.findall(r"\bSort \(", plan.partition("== Initial Plan ==")[0])) == 2
        )


def sorts_scanned_rows(plans):
    """Return whether a task sorts its entire scan output, so memory use grows with split size."""
    plan_trees = (plan.split("\n\n")[0] for plan in plans)
    operator_chains = (
        " ".join(re.findall(r"(?m)^[ :+*-]*(\w+)", tree)) for tree in plan_trees
    )
    sorted_scan_pattern = r"\bSort (?:(?:Project|Filter|ColumnarToRow) )*Scan\b"
    return any(re.search(sorted_scan_pattern, chain) for chain in operator_chains)


@pytest.mark.parametrize("name", ["ip_visits", "most_engaged_users"])
def test_session_boundaries_are_computed_without_sorting_scanned_rows(
    plans_run_by, awkward_dir, name
):
    assert not sorts_scanned_rows(plans_run_by(name, awkward_dir))


def test_backtest_shuffles_scanned_urls_without_aggregating_or_presorting(
    plans_run_by, awkward_dir
):
    plans = plans_run_by("ip_prediction_backtest", awkward_dir)
    aggregate_inputs = re.findall(r"\) \w+Aggregate\b.*\nInput (.*)", "\n".join(plans))
    assert aggregate_inputs and not any(
        "url#" in columns for columns in aggregate_inputs
    )
    assert len(get_url_shuffle_partitionings(plans)) == 1 and not sorts_scanned_rows(
        plans
    )


def test_timeout_sweep_does_not_group_by_session(plans_run_by, awkward_dir):
    plans = plans_run_by("session_gap_sweep", awkward_dir)
    grouping_keys = re.findall(r"Keys \[\d+\]: (.*)", "\n".join(plans))
    assert grouping_keys and not any("start_sec" in keys for keys in grouping_keys)


def test_leaderboard_input_is_staged_without_sorting_requests(
    plans_run_by, awkward_dir
):
    plans = plans_run_by("stream_engaged_users", awkward_dir)
    staging_plans = [plan for plan in plans if "row_index" in plan]
    assert staging_plans and not sorts_scanned_rows(staging_plans)


def test_new_address_stream_never_sorts_shuffles_or_aggregates_urls(
    plans_run_by, awkward_dir
):
    plans = "\n".join(plans_run_by("stream_new_ips", awkward_dir))
    operator_inputs = re.findall(
        r"\) (?:Sort|Exchange|\w+Aggregate)\b.*\nInput (.*)", plans
    )
    assert operator_inputs and not any("url#" in columns for columns in operator_inputs)
