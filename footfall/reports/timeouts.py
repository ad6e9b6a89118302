"""Reports for tuning the session inactivity timeout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import DAY, floor_to_multiple
from footfall.operators.cumulative import add_running_totals
from footfall.operators.pauses import compute_gap_histogram
from footfall.operators.sessions import (
    PAGE_KEYS,
    SESSION_KEYS,
    requests_to_spans,
    count_slot_occurrences,
    is_first_in_session,
    session_length,
    build_session_slots,
    session_start,
    propagate_within_slot,
    find_slot_occurrences,
)
from footfall.sources.scratch import checkpoint

CANDIDATE_GAPS = (60, 300, 600, 900, 1800, 3600)
SHORT_SESSION_SECONDS = 600


def sweep_session_gaps(
    requests: DataFrame, gaps: Sequence[int] = CANDIDATE_GAPS
) -> DataFrame:
    """Compute session metrics for each candidate timeout, one row per timeout.

    The log is pre-aggregated once into slots as wide as the shortest timeout, and all timeouts are
    then applied to those slots. Adding a timeout does not add a pass over the requests.
    """
    slot_width = min(gaps)
    spans = requests_to_spans(requests)
    session_starts = F.array(*(session_start(SESSION_KEYS, gap) for gap in gaps)).alias(
        "starts"
    )
    next_sec = F.lead("first_sec").over(
        Window.partitionBy(*SESSION_KEYS).orderBy("slot")
    )
    slots = build_session_slots(spans, SESSION_KEYS, slot_width)
    exploded_starts = F.posexplode("starts").alias("choice", "start_sec")
    gap_seconds = F.get(F.lit(list(gaps)), "choice")

    # Take each session's length from its last slot, so no task holds a row per session and timeout.
    length_stats = (
        slots.select(
            F.col("last_sec").alias("end_sec"),
            next_sec.alias("next_sec"),
            session_starts,
        )
        .select("end_sec", "next_sec", exploded_starts)
        .filter(
            F.coalesce(F.col("next_sec") - F.col("end_sec") >= gap_seconds, F.lit(True))
        )
        .groupBy("choice")
        .agg(
            F.count("*").alias("n_sessions"),
            F.sum(session_length()).alias("total_length"),
            F.max(session_length()).alias("max_length"),
            F.count_if(session_length() <= SHORT_SESSION_SECONDS).alias("n_short"),
        )
    )
    page_counts = count_slot_occurrences(
        find_slot_occurrences(spans, [*SESSION_KEYS, *PAGE_KEYS], slot_width),
        SESSION_KEYS,
        "n",
    )
    is_hit = is_first_in_session(F.col("start_sec"), slot_width)
    hit_counts = (
        slots.select(*SESSION_KEYS, "slot", session_starts)
        .unionByName(page_counts, allowMissingColumns=True)
        .withColumn("starts", propagate_within_slot("starts", SESSION_KEYS))
        .select("previous_slot", "n", exploded_starts)
        .groupBy("choice")
        .agg(F.sum(F.when(is_hit, F.col("n"))).alias("hits"))
    )
    n_sessions = F.col("n_sessions")
    return length_stats.join(hit_counts, "choice").select(
        gap_seconds.alias("gap_seconds"),
        n_sessions,
        "total_length",
        (F.col("total_length") / n_sessions).alias("mean_length"),
        "max_length",
        (F.col("hits") / n_sessions).alias("mean_hits"),
        (F.col("n_short") / n_sessions).alias(f"share_within_{SHORT_SESSION_SECONDS}"),
    )


def compute_gap_distribution(requests: DataFrame) -> DataFrame:
    """Return each inactivity gap's frequency and the session count if it were the timeout."""
    histogram = checkpoint(compute_gap_histogram(requests))
    block = floor_to_multiple("gap_seconds", DAY)
    cumulative = add_running_totals(
        histogram, ["n_gaps"], order=["gap_seconds"], block=block
    )
    n_visitors = requests.select(*SESSION_KEYS).distinct().agg(F.count("*")).scalar()
    n_gaps_at_or_above = F.col("all_n_gaps") - F.col("cum_n_gaps") + F.col("n_gaps")
    return cumulative.select(
        "gap_seconds",
        "n_gaps",
        (F.col("cum_n_gaps") / F.col("all_n_gaps")).alias("cum_fraction"),
        (n_visitors + n_gaps_at_or_above).alias("sessions_at_timeout"),
    )
