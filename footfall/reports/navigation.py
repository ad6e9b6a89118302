"""Clickstream reports on page-to-page transitions within sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import MINUTE, floor_to_multiple
from footfall.operators.joins import join_lookup
from footfall.operators.parsing import LINE_KEY
from footfall.operators.sessions import (
    PAGE_KEYS,
    SESSION_GAP,
    SESSION_KEYS,
    session_start,
)
from footfall.sources.scratch import stage

# Sentinel used as ``from_page`` on session entry and as ``to_page`` on session exit.
ENTRY_EXIT_PAGE = ""


def count_page_transitions(records: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Count transitions and sessions per ``from_page, to_page``, with the share of outgoing ones.

    ``records`` are parsed log lines, ordered by ``ts_micros``, file and line number. Requests are
    sorted within slots of at most a minute, so a hot key such as a proxy is never sorted as a
    whole. Sessions and cross-slot transitions are derived from one row per visitor and slot.
    """
    slot_keys = [*SESSION_KEYS, "slot"]
    slot_window = Window.partitionBy(*slot_keys).orderBy("ts_micros", *LINE_KEY)
    page_views = stage(
        records.withColumn("slot", floor_to_multiple("ts_sec", min(gap, MINUTE)))
        .withColumn("page", F.concat_ws(" ", *PAGE_KEYS))
        .select(
            *slot_keys,
            "ts_sec",
            "page",
            F.lag("page").over(slot_window).alias("previous"),
            F.lead("ts_sec").over(slot_window).isNull().alias("is_last"),
        )
    )
    slots = stage(_get_slot_boundaries(page_views, gap))
    intra_slot_views = join_lookup(
        page_views.filter(F.col("previous").isNotNull()),
        slots.filter("n > 1").select(*slot_keys, "start_sec", "n"),
        slot_keys,
        weight="n",
    )

    def select_transitions(
        df: DataFrame, from_page: Column | str, to_page: Column | str
    ) -> DataFrame:
        session_key = F.struct(*SESSION_KEYS, "start_sec")
        return df.select(session_key, from_page, to_page).toDF(
            "session", "from_page", "to_page"
        )

    counts = stage(
        select_transitions(intra_slot_views, "previous", "page")
        .union(select_transitions(slots, "entered_from", "first_page"))
        .union(
            select_transitions(
                slots.filter("ends_session"), "last_page", F.lit(ENTRY_EXIT_PAGE)
            )
        )
        .groupBy("from_page", "to_page")
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("session").alias("n_sessions"),
        )
    )
    totals = counts.groupBy("from_page").agg(
        F.sum("n_moves").alias("all"), F.count("*").alias("n")
    )
    with_totals = join_lookup(counts, stage(totals), ["from_page"], weight="n")
    return with_totals.select(
        *counts.columns, (F.col("n_moves") / F.col("all")).alias("share")
    )


def _get_slot_boundaries(page_views: DataFrame, gap: int) -> DataFrame:
    """Return each visitor's slots with their first, last and preceding page and session bounds."""
    visitor_window = Window.partitionBy(*SESSION_KEYS).orderBy("slot")
    start_sec = F.col("start_sec")
    previous_page = F.when(
        start_sec < F.col("first_sec"), F.lag("last_page").over(visitor_window)
    )
    return (
        page_views.groupBy(*SESSION_KEYS, "slot")
        .agg(
            F.min("ts_sec").alias("first_sec"),
            F.max("ts_sec").alias("last_sec"),
            F.max(F.when(F.col("previous").isNull(), F.col("page"))).alias(
                "first_page"
            ),
            F.max(F.when(F.col("is_last"), F.col("page"))).alias("last_page"),
            F.count("*").alias("n"),
        )
        .withColumn("start_sec", session_start(SESSION_KEYS, gap))
        .withColumn("entered_from", previous_page.otherwise(ENTRY_EXIT_PAGE))
        .withColumn(
            "ends_session",
            ~F.lead(start_sec).over(visitor_window).eqNullSafe(start_sec),
        )
    )
