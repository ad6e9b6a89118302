"""Session reporting and incremental updates to the stored session table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import DAY, HOUR, floor_to_multiple, utc_date
from footfall.jobs.ingest import ingest_log
from footfall.jobs.outcomes import outcomes_table_name
from footfall.jobs.periods import OPEN_PARTITION, partition_may_contain_since, period
from footfall.operators import session_merge
from footfall.operators.profiles import aggregate_address_activity
from footfall.operators.session_merge import SESSION_ID
from footfall.operators.sessions import (
    SESSION_GAP,
    SESSION_KEYS,
    build_session_spans,
    session_table,
)
from footfall.reports.sessions import get_most_engaged, build_sessions_with_endpoint
from footfall.sources.formats import write_table
from footfall.sources.scratch import stage
from footfall.sources.store import Append, Change, Replace, TableStore

SESSIONS = "sessions"
SESSION_PAGES = "session_pages"

# Partition sessions by end date: a request cannot affect sessions that ended a full gap or more
# before it, regardless of when they started.
_PARTITION_COLUMN = "end_date"

# Sessions stay in the open partition this long so that typical late data rewrites no daily partition.
_EXPECTED_LATENESS_SECONDS = 3 * HOUR

# Number of shards for each day's page markers, assigned by hashing the session keys.
_NUM_SHARDS = 64


class SessionUpdate(NamedTuple):
    """The sessions changed by a batch, the sessions they supersede and the changes to commit."""

    changed: DataFrame
    superseded: DataFrame
    changes: dict[str, Change]


class _AffectedScope(NamedTuple):
    """The partitions and page-marker day/shard keys of the superseded sessions."""

    days: Sequence[str] = ()
    cells: Sequence[int] = ()


def report_sessions(
    spark: SparkSession, log_path: str, output: str, gap: int = SESSION_GAP
) -> DataFrame:
    """Sessionize log files and return the most engaged users, with mean and max session length.

    Writes requests, quarantined lines, sessions and each address's mean hits per session under
    ``output``. Registers the temp views ``log_requests`` and ``log_sessions`` for ad hoc queries.
    """
    requests = ingest_log(spark, log_path, output)
    sessions = write_table(
        build_sessions_with_endpoint(requests, gap), f"{output}/{SESSIONS}"
    )
    requests.createOrReplaceTempView("log_requests")
    sessions.createOrReplaceTempView("log_sessions")
    write_table(
        aggregate_address_activity(sessions).select("client_ip", "avg_hits"),
        f"{output}/avg_hits",
    )
    return get_most_engaged(sessions)


def store_sessions(
    store: TableStore, requests: DataFrame, label: str, gap: int = SESSION_GAP
) -> None:
    """Replace the store's session table with a snapshot built from ``requests``."""
    sessions = session_table(requests, gap=gap).withColumn(
        _PARTITION_COLUMN, utc_date("end_sec")
    )
    store.commit(
        label, {SESSIONS: Replace(_repartition_by_time(sessions), _PARTITION_COLUMN)}
    )


def merge_session_batch(
    store: TableStore, batch: DataFrame, label: str, gap: int = SESSION_GAP
) -> None:
    """Merge a batch of requests into the stored sessions. Later batches reuse the first ``gap``.

    A changed session's outcome is ``new``, ``extended`` or ``joined`` if it contains zero, one or
    multiple stored sessions, respectively. Replaying already merged requests changes no sessions.
    """
    if store.has_commit(label):
        return
    if SESSIONS in store and SESSION_PAGES not in store:
        raise ValueError(
            f"The sessions in {store.root} are a snapshot. Merge into a new store."
        )
    gap = store.properties.get("session_gap", gap)
    changed, _, changes = compute_session_update(store, batch, gap, ["url_hits"])
    outcome = F.get(
        F.lit(["new", "extended", "joined"]), F.least("n_stored", F.lit(2)).cast("int")
    )
    outcomes = Replace(changed.select(*SESSION_ID, outcome.alias("outcome")))
    store.commit(
        label, changes | {outcomes_table_name(SESSIONS): outcomes}, session_gap=gap
    )


def compute_session_update(
    store: TableStore,
    batch: DataFrame,
    gap: int,
    measures: Sequence[str] = (),
    watermark: int | None = None,
) -> SessionUpdate:
    """Compute a batch's incremental update to the stored sessions. Cost scales with the batch.

    ``measures`` lists which of ``n_requests`` and ``url_hits`` the table stores. Sessions that no
    request at or after ``watermark`` can extend move from the open partition to their daily
    partition. A daily partition is rewritten only if late data changes one of its sessions.
    """
    incoming = build_session_spans(batch, gap=gap).withColumn(
        "url_hits", F.lit(0).cast("long")
    )
    columns = [*SESSION_ID, "end_sec", "session_length", *measures]
    incoming = stage(incoming.select(*columns, F.col("n_requests").alias("n_arrived")))
    stored = (
        incoming.select(*columns)
        .limit(0)
        .withColumn(_PARTITION_COLUMN, F.lit(OPEN_PARTITION))
    )
    if SESSIONS in store:
        stored = store.read(SESSIONS)
    min_start_sec, max_end_sec = _time_bounds(incoming, stored)

    changed = incoming.withColumn("n_stored", F.lit(0))
    superseded = stored
    scope = _AffectedScope()
    if SESSIONS in store:
        candidates = stored.filter(
            partition_may_contain_since(_PARTITION_COLUMN, min_start_sec - gap)
        )
        changed, superseded = session_merge.find_session_changes(
            candidates, incoming, gap, measures
        )
        scope = _get_affected_scope(superseded)

    changes = {}
    if "url_hits" in measures:
        stored_markers = _read_session_pages(store, superseded, scope.cells, gap)
        layout_cols = {
            "day": floor_to_multiple("ts_sec", DAY),
            "cell": _day_shard_key("ts_sec"),
        }
        new_markers = session_merge.build_new_page_markers(
            changed, batch, stored_markers, gap, layout_cols
        )
        changes[SESSION_PAGES] = store.write_ahead(
            SESSION_PAGES, Append(new_markers, "day")
        )
        changed = session_merge.update_url_hits(changed, changes[SESSION_PAGES].rows)

    overwrite_partitions = [OPEN_PARTITION, *scope.days]
    unchanged = stored.filter(F.col(_PARTITION_COLUMN).isin(overwrite_partitions))
    unchanged = unchanged.join(superseded, list(SESSION_ID), "left_anti")
    watermark = (
        max_end_sec - _EXPECTED_LATENESS_SECONDS if watermark is None else watermark
    )
    merged = changed.select(*columns).unionByName(unchanged.select(*columns))
    merged = merged.withColumn(
        _PARTITION_COLUMN, period("end_sec", F.col("end_sec") + gap <= watermark)
    )
    changes[SESSIONS] = Append(
        merged.hint("rebalance", _PARTITION_COLUMN),
        _PARTITION_COLUMN,
        overwrite_partitions,
    )
    return SessionUpdate(changed, superseded, changes)


def _time_bounds(incoming: DataFrame, stored: DataFrame) -> tuple[int, int]:
    """Return the batch's earliest start time and the latest end time of any session so far."""
    open_sessions = stored.filter(F.col(_PARTITION_COLUMN) == OPEN_PARTITION).select(
        "end_sec"
    )
    combined = incoming.unionByName(open_sessions, allowMissingColumns=True)
    min_start_sec, max_end_sec = combined.agg(
        F.min("start_sec"), F.zeroifnull(F.max("end_sec"))
    ).first()
    return max_end_sec if min_start_sec is None else min_start_sec, max_end_sec


def _get_affected_scope(superseded: DataFrame) -> _AffectedScope:
    shard_keys = F.explode(
        F.sequence(_day_shard_key("start_sec"), _day_shard_key("end_sec"), F.lit(DAY))
    )
    affected = superseded.select(_PARTITION_COLUMN, shard_keys.alias("cell"))
    return _AffectedScope(*affected.agg(*map(F.collect_set, affected.columns)).first())


def _read_session_pages(
    store: TableStore, sessions: DataFrame, shard_keys: Sequence[int], gap: int
) -> DataFrame | None:
    """Read the sessions' page markers in ``shard_keys``, or return ``None`` if there are no keys."""
    if not shard_keys:
        return None
    in_scope = (F.col("day") > min(shard_keys) - DAY) & F.col("cell").isin(shard_keys)
    return session_merge.find_candidate_page_markers(
        sessions, store.read(SESSION_PAGES).filter(in_scope), gap
    )


def _day_shard_key(time_col: str) -> Column:
    """Combine the day and visitor shard into one key, so scans can skip unrelated page markers."""
    return floor_to_multiple(time_col, DAY) + F.pmod(
        F.xxhash64(*SESSION_KEYS), F.lit(_NUM_SHARDS)
    )


def _repartition_by_time(sessions: DataFrame) -> DataFrame:
    """Range-partition by end time so that each task does not write a file for every day."""
    return sessions.repartitionByRange("end_sec", "client_ip")
