"""Session reports: length, concurrency, page reach, engagement and retention."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.addresses import format_endpoint
from footfall.functions.times import DAY, HOUR, MINUTE, floor_to_multiple, utc_date
from footfall.operators.cumulative import (
    exact_percentile,
    add_running_totals,
    generate_value_range,
)
from footfall.operators.joins import join_lookup
from footfall.operators.page_views import assign_views_to_sessions, session_page_window
from footfall.operators.sessions import (
    PAGE_KEYS,
    SESSION_GAP,
    SESSION_KEYS,
    requests_to_spans,
    is_first_in_session,
    merge_spans,
    build_session_slots,
)
from footfall.sources.scratch import checkpoint, stage


def summarize_sessions(sessions: DataFrame) -> DataFrame:
    """Return one row with the session count and the total, mean and maximum session length."""
    return sessions.agg(
        F.count("*").alias("n_sessions"),
        F.sum("session_length").alias("total_length"),
        F.avg("session_length").alias("mean_length"),
        F.max("session_length").alias("max_length"),
    )


def build_sessions_with_endpoint(
    requests: DataFrame, gap: int = SESSION_GAP, count_hits: bool = True
) -> DataFrame:
    """Build sessions with the ``ip:port`` of their first request, breaking ties by lowest port."""
    # Pack timestamp and port into one number, since min() over a struct would sort all requests.
    ts_multiplier = F.lit(2**33).cast("decimal(10, 0)")
    null_port_sentinel = F.lit(-(2**32))
    packed_ts_port = F.col("ts_sec") * ts_multiplier + F.coalesce(
        "client_port", null_port_sentinel
    )
    spans = requests_to_spans(requests).withColumn("opener", packed_ts_port)
    distinct_counts = {"url_hits": PAGE_KEYS} if count_hits else {}
    sessions = merge_spans(spans, gap=gap, least=["opener"], distinct=distinct_counts)
    port = (F.col("opener") - F.col("start_sec") * ts_multiplier).try_cast("int")
    endpoint = format_endpoint(F.col("client_ip"), port)
    return sessions.withColumn("endpoint", endpoint).drop("opener")


def get_most_engaged(sessions: DataFrame) -> DataFrame:
    """Return each ``endpoint`` tied for the longest session, with :func:`summarize_sessions`."""
    return (
        sessions.withColumn(
            "overall", summarize_sessions(sessions).select(F.struct("*")).scalar()
        )
        .filter(F.col("session_length") == F.col("overall.max_length"))
        .select("endpoint", "overall.*")
        .distinct()
    )


def compute_length_histogram(sessions: DataFrame) -> DataFrame:
    """Count sessions of each length from 0 seconds to the maximum, including zero counts."""
    counts = checkpoint(
        sessions.groupBy("session_length").agg(F.count("*").alias("n_sessions"))
    )
    lengths = generate_value_range(
        counts, F.lit(0), F.max("session_length"), 1, "session_length"
    )
    return lengths.join(counts, "session_length", "left").fillna({"n_sessions": 0})


def compute_length_distribution(sessions: DataFrame) -> DataFrame:
    """Return :func:`compute_length_histogram` with the cumulative fraction of sessions."""
    block = floor_to_multiple("session_length", DAY)
    cumulative = add_running_totals(
        compute_length_histogram(sessions),
        ["n_sessions"],
        order=["session_length"],
        block=block,
    )
    cum_fraction = F.col("cum_n_sessions") / F.col("all_n_sessions")
    return cumulative.select(
        "session_length", "n_sessions", cum_fraction.alias("cum_fraction")
    )


def summarize_sessions_by_day(
    sessions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Aggregate session metrics by UTC start date. Percentiles are computed from a histogram."""
    histogram = sessions.groupBy(
        utc_date("start_sec").alias("log_date"), "session_length"
    ).agg(F.count("*").alias("n"), F.count_if(F.col("url_hits") == 1).alias("n_single"))
    block = floor_to_multiple("session_length", HOUR)
    cumulative = add_running_totals(
        checkpoint(histogram),
        ["n"],
        order=["session_length"],
        block=block,
        by=["log_date"],
    )
    total_length = F.sum(F.col("session_length") * F.col("n"))
    return cumulative.groupBy("log_date").agg(
        F.sum("n").alias("n_sessions"),
        total_length.alias("total_length"),
        (total_length / F.sum("n")).alias("mean_length"),
        F.max("session_length").alias("max_length"),
        *(
            exact_percentile("session_length", "n", p).alias(f"p{p}_length")
            for p in percentiles
        ),
        (F.sum("n_single") / F.sum("n")).alias("single_url_share"),
    )


def compute_concurrency(sessions: DataFrame) -> DataFrame:
    """Count started, ended, open and peak concurrent sessions for every clock minute.

    Sessions are never exploded into the minutes they cover: starts and ends are counted per second,
    and the number of open sessions is the difference between the two running totals.
    """
    count_cols = ("started", "ended")
    events = sessions.selectExpr("stack(2, start_sec, 1, 0, end_sec, 0, 1)").toDF(
        "second", *count_cols
    )
    events = checkpoint(
        events.groupBy("second").agg(*(F.sum(c).alias(c) for c in count_cols))
    )

    # Add a row at the start of each minute, so minutes without events still count open sessions.
    first_minute = floor_to_multiple(F.min("second"), MINUTE)
    minutes = generate_value_range(
        events, first_minute, F.max("second"), MINUTE, "second"
    )
    timeline = minutes.join(events, "second", "full").fillna(0, list(count_cols))

    cumulative = add_running_totals(
        timeline, count_cols, order=["second"], block=floor_to_multiple("second", DAY)
    )
    ended_earlier = F.col("cum_ended") - F.col("ended")
    return cumulative.groupBy(
        floor_to_multiple("second", MINUTE).alias("minute_start")
    ).agg(
        F.sum("started").alias("n_started"),
        F.sum("ended").alias("n_ended"),
        (F.max("cum_started") - F.min(ended_earlier)).alias("n_open"),
        F.max(F.col("cum_started") - ended_earlier).alias("peak_open"),
    )


def build_visits(requests: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessionize by client IP only, adding the backend count and the entry and exit pages.

    Visits are computed without URLs. Page views are then shuffled to their visit, where one pass
    computes hits, entry and exit, so no task has to sort all the URLs that it reads.
    """
    keys = ["client_ip"]
    spans = merge_spans(
        requests_to_spans(requests), keys, gap, distinct={"n_backends": ["backend"]}
    )
    page_views = requests.select(*keys, "ts_sec", *PAGE_KEYS)
    view_no = F.row_number().over(
        session_page_window(keys, PAGE_KEYS).orderBy("ts_sec")
    )
    negated_sec = (-F.col("ts_sec")).alias("negated_sec")
    return (
        assign_views_to_sessions(
            page_views, spans.drop("end_sec"), keys, PAGE_KEYS, gap
        )
        .withColumn("view_no", view_no)
        .groupBy(*keys, "start_sec")
        .agg(
            F.max("session_length").alias("visit_length"),
            F.max("n_requests").alias("n_requests"),
            F.count_if(F.col("view_no") == 1).alias("url_hits"),
            F.max("n_backends").alias("n_backends"),
            F.min(F.struct("ts_sec", "url"))["url"].alias("entry_url"),
            F.min(F.struct(negated_sec, "url"))["url"].alias("exit_url"),
        )
    )


def aggregate_fixed_windows(
    requests: DataFrame, window_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Count requests and distinct pages per client IP and tumbling window."""
    return requests.groupBy(
        "client_ip", floor_to_multiple("ts_sec", window_seconds).alias("window_start")
    ).agg(
        F.count("*").alias("n_requests"),
        F.count_distinct(*PAGE_KEYS).alias("url_hits"),
        F.min("ts_sec").alias("first_sec"),
        F.max("ts_sec").alias("last_sec"),
    )


def compute_page_reach(requests: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Count requests, sessions, distinct IPs and session entries per page."""
    visitor_page_keys = [*SESSION_KEYS, *PAGE_KEYS]
    ip_page_window = Window.partitionBy(
        F.xxhash64("client_ip", *PAGE_KEYS), "client_ip", *PAGE_KEYS
    )
    ordered_window = ip_page_window.orderBy("backend", "slot")
    previous_backend = F.lag("backend").over(ordered_window)
    previous_slot = F.when(
        previous_backend == F.col("backend"), F.lag("slot").over(ordered_window)
    )
    page_occurrences = (
        requests.groupBy(
            *visitor_page_keys, floor_to_multiple("ts_sec", gap).alias("slot")
        )
        .agg(F.count("*").alias("n"), F.min("ts_sec").alias("first_sec"))
        .withColumns(
            {"previous_slot": previous_slot, "new_address": previous_backend.isNull()}
        )
    )
    slot_keys = [*SESSION_KEYS, "slot"]
    slots = build_session_slots(requests_to_spans(requests), SESSION_KEYS, gap)
    slots = stage(slots.select(*slot_keys, "start_sec", "n_requests"))
    return (
        join_lookup(page_occurrences, slots, slot_keys, weight="n_requests")
        .groupBy(*PAGE_KEYS)
        .agg(
            F.sum("n").alias("n_requests"),
            F.count_if(is_first_in_session(F.col("start_sec"), gap)).alias(
                "n_sessions"
            ),
            F.count_if("new_address").alias("n_ips"),
            F.count_if(F.col("first_sec") == F.col("start_sec")).alias("n_entries"),
        )
    )


def compute_retention(sessions: DataFrame) -> DataFrame:
    """Compute daily retention by session start date, for cohorts of IPs by first-seen date."""
    daily_activity = sessions.groupBy(
        "client_ip", utc_date("start_sec").alias("log_date")
    ).agg(
        F.count("*").alias("n_sessions"), F.sum("session_length").alias("total_length")
    )
    cohorts = (
        daily_activity.withColumn(
            "first_date", F.min("log_date").over(Window.partitionBy("client_ip"))
        )
        .groupBy("first_date", "log_date")
        .agg(
            F.count("*").alias("n_ips"),
            F.sum("n_sessions").alias("n_sessions"),
            (F.sum("total_length") / F.sum("n_sessions")).alias("mean_length"),
        )
    )
    cohort_size = F.max("n_ips").over(Window.partitionBy("first_date"))
    return cohorts.withColumn("retention", F.col("n_ips") / cohort_size)
