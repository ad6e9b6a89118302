import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from footfall.session import RECOMMENDED_SETTINGS, session_settings


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a non-UTC time zone, since results must not depend on the zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    """Disable broadcasts and lower the salting threshold to exercise the large-table code paths."""
    large_table_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.footfall.maxBroadcastBytes": "-1",
        "spark.footfall.rowsPerSalt": "10",
    }
    with session_settings(spark, large_table_settings):
        yield
