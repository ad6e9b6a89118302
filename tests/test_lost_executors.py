"""Tests that results stay correct when shuffle files are lost and only some tasks are rerun."""

import pytest
from pyspark.sql import DataFrame, Row

from footfall.operators.load import build_load_features
from footfall.operators.ordering import sort_and_rank
from footfall.operators.sessions import session_table, tag_sessions
from footfall.session import session_settings
from footfall.sources import tables
from tests.support import to_sorted_rows


def collect_with_shuffle_loss(df: DataFrame) -> list[Row]:
    """Collect half the partitions, unregister all shuffle outputs, then collect the other half."""
    sc, rdd = df.sparkSession.sparkContext, df.rdd
    partition_ids = list(range(rdd.getNumPartitions()))
    rows_before_loss = sc.runJob(rdd, list, partition_ids[::2])

    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    rows_after_loss = sc.runJob(rdd, list, partition_ids[1::2])
    assert rows_before_loss and rows_after_loss
    return rows_before_loss + rows_after_loss


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "operator",
    [
        tag_sessions,
        session_table,
        lambda requests: build_load_features(requests, by=["backend"]),
        lambda requests: sort_and_rank(requests, ["backend"]),
    ],
    ids=["salted join", "sessions", "load features", "global rank"],
)
def test_result_is_unchanged_after_shuffle_loss(spark, data_root, operator):
    requests = tables.web_requests(spark, str(data_root / "sf0.001")).repartition(
        6, "ts_sec"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert to_sorted_rows(
            collect_with_shuffle_loss(operator(requests))
        ) == to_sorted_rows(operator(requests))
