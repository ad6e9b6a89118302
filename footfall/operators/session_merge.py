"""Incrementally merge new requests, including arbitrarily late ones, into stored sessions.

URL hits are maintained with *page markers*: one row per page and session, timestamped with the
session's last second at the time of writing. An incoming page is new to its session if it has no
marker within the session's time range. Sessions only grow or merge, so markers stay valid.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import floor_to_multiple
from footfall.operators.joins import bloom_prefilter
from footfall.operators.page_views import assign_views_to_sessions, session_page_window
from footfall.operators.sessions import (
    PAGE_KEYS,
    SESSION_KEYS,
    session_length,
    build_session_slots,
)
from footfall.sources.scratch import stage

SESSION_ID = (*SESSION_KEYS, "start_sec")
PAGE_MARKER_COLUMNS = (*SESSION_KEYS, "page", "ts_sec")

# Columns of a changed session that are not copied to its page markers.
_RECOMPUTED_COLUMNS = ("session_length", "n_arrived", "url_hits")


class SessionChanges(NamedTuple):
    """The sessions that contain a new request, and the stored rows that they replace."""

    changed: DataFrame
    superseded: DataFrame


def find_session_changes(
    stored: DataFrame, incoming: DataFrame, gap: int, sums: Sequence[str]
) -> SessionChanges:
    """Merge the ``incoming`` sessions, built from new requests only, into the ``stored`` ones.

    A changed session has the total of each column in ``sums`` and of ``n_arrived``, the number of
    new requests. ``n_stored`` is the number of stored sessions merged into it.
    """
    span_exprs = (*SESSION_KEYS, "start_sec AS first_sec", "end_sec AS last_sec", *sums)
    matched = stored.join(incoming, list(SESSION_KEYS), "left_semi")
    spans = matched.selectExpr(*span_exprs, "start_sec AS stored_start").unionByName(
        incoming.selectExpr(*span_exprs, "n_arrived"), allowMissingColumns=True
    )
    slots = build_session_slots(
        spans, SESSION_KEYS, gap, sums=[*sums, "n_arrived"], least=["stored_start"]
    )
    session_window = Window.partitionBy(*SESSION_ID)
    totals = {
        "end_sec": F.max("last_sec").over(session_window),
        **{name: F.sum(name).over(session_window) for name in (*sums, "n_arrived")},
        "n_stored": F.count("stored_start").over(session_window),
    }
    slots = stage(
        slots.withColumns(totals).filter("n_arrived > 0").drop("slot", "last_sec")
    )

    changed = slots.filter("first_sec <=> start_sec").select(*SESSION_ID, *totals)
    superseded_ids = slots.selectExpr(*SESSION_KEYS, "stored_start AS start_sec")
    return SessionChanges(
        changed.withColumn("session_length", session_length()),
        stage(stored.join(superseded_ids, list(SESSION_ID), "left_semi")),
    )


def find_candidate_page_markers(
    sessions: DataFrame, markers: DataFrame, gap: int
) -> DataFrame:
    """Return all page markers of the given sessions, possibly with a few false positives."""
    slots = F.explode(
        F.sequence(floor_to_multiple("start_sec", gap), "end_sec", F.lit(gap))
    ).alias("slot")
    slotted = markers.withColumn("slot", floor_to_multiple("ts_sec", gap))
    candidates = bloom_prefilter(
        slotted, sessions.select(*SESSION_KEYS, slots), [*SESSION_KEYS, "slot"]
    )
    return candidates.select(*PAGE_MARKER_COLUMNS)


def build_new_page_markers(
    sessions: DataFrame,
    batch: DataFrame,
    markers: DataFrame | None,
    gap: int,
    partition_columns: Mapping[str, Column],
) -> DataFrame:
    """Build a batch's new page markers, each with its session columns and hit count ``n_pages``.

    A new page counts as one hit. Merged sessions may have pages in common, so their stored hits
    cannot be summed. Instead, one marker per salt bucket is re-emitted with the bucket's number
    of distinct stored pages.

    ``markers`` must include all markers of the stored sessions that were merged into ``sessions``.
    ``partition_columns`` are derived from a marker's visitor and timestamp. They lead the sort
    that deduplicates pages, so each task's output is ordered by them at no extra cost.
    """
    n_views = (F.col("n_arrived") + F.col("url_hits")).alias("n_views")
    session_columns = sessions.drop("end_sec", *_RECOMPUTED_COLUMNS).columns
    weighted_sessions = sessions.select(*session_columns, "end_sec", n_views)
    views = batch.withColumn("page", _page_digest()).select(
        *PAGE_MARKER_COLUMNS, F.lit(True).alias("delivered")
    )
    if markers is not None:
        views = views.unionByName(markers.withColumn("delivered", F.lit(False)))

    keys = [*partition_columns, *SESSION_KEYS]
    pages = (
        assign_views_to_sessions(
            views, weighted_sessions, SESSION_KEYS, ["page"], gap, weight="n_views"
        )
        .filter("ts_sec <= end_sec")
        .withColumn("ts_sec", F.col("end_sec"))
        .withColumns(partition_columns)
        .withColumn(
            "view_no",
            F.row_number().over(
                session_page_window(keys, ["page"]).orderBy("delivered")
            ),
        )
        .filter("view_no = 1")
        .filter(F.col("delivered") | ~_can_reuse_stored_hits())
    )
    n_pages = F.lit(1).cast("long")
    if markers is not None:
        salt_window = session_page_window(keys, [])
        stored_page = F.when(~F.col("delivered"), F.col("page"))
        n_stored_pages = F.when(
            stored_page == F.max(stored_page).over(salt_window),
            F.count(stored_page).over(salt_window),
        )
        n_pages = F.when(F.col("delivered"), n_pages).otherwise(n_stored_pages)
    pages = pages.select(
        *session_columns, "page", "ts_sec", *partition_columns, n_pages.alias("n_pages")
    )
    return pages.filter("n_pages > 0")


def update_url_hits(sessions: DataFrame, new_markers: DataFrame) -> DataFrame:
    """Update the changed sessions' ``url_hits`` from :func:`build_new_page_markers` output."""
    session_columns = sessions.drop(*_RECOMPUTED_COLUMNS).columns
    stored_hits = sessions.filter(_can_reuse_stored_hits()).select(
        *session_columns, "url_hits"
    )
    new_hits = new_markers.withColumnRenamed("ts_sec", "end_sec").select(
        *session_columns, "n_pages"
    )
    total_hits = (
        stored_hits.union(new_hits)
        .groupBy(*session_columns)
        .agg(F.sum("url_hits").alias("url_hits"))
    )
    return stage(total_hits).withColumn("session_length", session_length())


def _can_reuse_stored_hits() -> Column:
    """Check whether a changed session's stored hits are still valid, so only new pages are added."""
    return F.col("n_stored") == 1


def _page_digest() -> Column:
    """Return a page's 128-bit digest, which replaces the full URL in distinct counts."""
    url, protocol = PAGE_KEYS
    return F.unhex(F.md5(F.concat_ws(" ", F.length(url), url, protocol)))
