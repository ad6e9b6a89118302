"""Named queries over a data directory: each takes ``(spark, data_dir)`` and returns a DataFrame.

They run the reports, models and jobs on the input tables with default settings. Queries write to
a scratch directory that lasts as long as the application; to persist outputs, call the functions
in :mod:`footfall.jobs` with your own paths. The ``*_sql`` modules reimplement the queries in plain
DuckDB SQL, as reference implementations for the tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import (
    estimates,
    forecasts,
    load,
    log,
    sessions,
    steps,
    streams,
    visitors,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_query_catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in (
            log,
            sessions,
            load,
            forecasts,
            visitors,
            estimates,
            streams,
            steps,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
