"""Run the session, load and visitor jobs as a single resumable pipeline."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.ingest import REQUESTS, parse_log
from footfall.jobs.profiles import PROFILES, store_profiles
from footfall.jobs.sessions import SESSIONS, store_sessions
from footfall.jobs.training import TRAINING_SET, store_training_set
from footfall.operators.load import MODEL_WINDOW
from footfall.operators.prediction import Predictor
from footfall.operators.sessions import SESSION_GAP
from footfall.sources.formats import create_literal_table, read_probes, read_ranges
from footfall.sources.store import Replace, TableStore

REJECTS = "rejects"
PREDICTIONS = "predictions"

# Outputs in build order, mapped to the settings they depend on. Each is written to a subdirectory
# of the same name under the output path.
_OUTPUT_DEPENDENCIES = {
    REQUESTS: ("log_path",),
    REJECTS: ("log_path",),
    SESSIONS: ("log_path", "gap"),
    TRAINING_SET: ("log_path", "window"),
    PROFILES: ("log_path", "gap", "ranges_path"),
    PREDICTIONS: ("log_path", "gap", "ranges_path", "probes_path"),
}
OUTPUTS = tuple(_OUTPUT_DEPENDENCIES)


@dataclass(frozen=True)
class PipelineSettings:
    """Input paths and parameters for a run. Logs are text files; ranges and probes are Parquet."""

    log_path: str
    ranges_path: str
    probes_path: str
    gap: int = SESSION_GAP
    window: int = MODEL_WINDOW


def run_all(
    spark: SparkSession,
    settings: PipelineSettings,
    output: str,
    until: str = OUTPUTS[-1],
) -> TableStore:
    """Build each missing or outdated output, up to and including ``until``.

    An output is complete once its commit is recorded, so partial output from an interrupted run is
    rebuilt, as is output built with different settings. New files under the same paths are not
    detected; load those with :func:`footfall.jobs.ingest.ingest_batch`.
    """
    store = TableStore(spark, output)
    for name in OUTPUTS[: OUTPUTS.index(until) + 1]:
        label = ", ".join(
            f"{key}={getattr(settings, key)}" for key in _OUTPUT_DEPENDENCIES[name]
        )
        if store.last_label(name) != label:
            _build_output(store, settings, name, label)
    return store


def count_output_rows(store: TableStore) -> DataFrame:
    """Return the row count of each committed output."""
    row_counts = [(name, store.read(name).count()) for name in OUTPUTS if name in store]
    return create_literal_table(
        store.spark, row_counts, "output_name STRING, n_rows BIGINT"
    )


def _build_output(
    store: TableStore, settings: PipelineSettings, name: str, label: str
) -> None:
    """Build and commit one output. Requests and rejects share one commit and one log scan."""
    spark = store.spark
    if name in (REQUESTS, REJECTS):
        requests, rejects = parse_log(spark, settings.log_path)
        store.commit(
            label, {REQUESTS: Replace(requests, "log_date"), REJECTS: Replace(rejects)}
        )
    elif name == SESSIONS:
        store_sessions(store, store.read(REQUESTS), label, settings.gap)
    elif name == TRAINING_SET:
        store_training_set(store, store.read(REQUESTS), label, settings.window)
    elif name == PROFILES:
        store_profiles(
            store, store.read(SESSIONS), read_ranges(spark, settings.ranges_path), label
        )
    else:
        probes = read_probes(spark, settings.probes_path)
        ranges = read_ranges(spark, settings.ranges_path)
        store.commit(
            label,
            {name: Replace(Predictor(store.read(PROFILES)).answer(probes, ranges))},
        )
