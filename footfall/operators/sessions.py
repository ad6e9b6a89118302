"""Sessionization: split each visitor's time-ordered requests after ``gap`` seconds of inactivity.

The usual per-visitor window sorts all requests of a hot key, such as a proxy, in one task. Here
time is first bucketed into *slots* one gap wide. No gap within a slot is long enough to end a
session, so each slot is pre-aggregated to its first and last second before the shuffle. With the
default gap, the session window sees at most 48 rows per visitor and day, regardless of traffic.

The operators work on *spans* (``first_sec``, ``last_sec``, ``n_requests``). A request is a span
of one second and a stored session is a longer one, so the same code also extends sessions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import floor_to_multiple
from footfall.operators.joins import find_hot_keys, join_lookup
from footfall.sources.scratch import stage

SESSION_KEYS = ("client_ip", "backend")
SESSION_GAP = 1800

# Two requests hit the same page if they match on these columns, query string included.
PAGE_KEYS = ("url", "protocol")

# Output columns of a published session table.
SESSION_COLUMNS = (
    *SESSION_KEYS,
    "start_sec",
    "session_length",
    "url_hits",
    "n_requests",
)

# Shuffling requests with their URLs moves more data than shuffling slots, so use more partitions.
_PARTITION_MULTIPLIER = 4


def session_table(
    requests: DataFrame, keys: Sequence[str] = SESSION_KEYS, gap: int = SESSION_GAP
) -> DataFrame:
    """Like :func:`build_session_spans`, plus ``url_hits``, each session's distinct page count."""
    return merge_spans(
        requests_to_spans(requests),
        keys,
        gap,
        distinct={"url_hits": PAGE_KEYS},
        few_repeats=True,
    )


def build_session_spans(
    requests: DataFrame, keys: Sequence[str] = SESSION_KEYS, gap: int = SESSION_GAP
) -> DataFrame:
    """Return each session's keys, ``start_sec``, ``end_sec``, ``n_requests``, ``session_length``."""
    return merge_spans(requests_to_spans(requests), keys, gap)


def tag_sessions(
    requests: DataFrame, keys: Sequence[str] = SESSION_KEYS, gap: int = SESSION_GAP
) -> DataFrame:
    """Tag each request with its session's ``start_sec`` and ``session_no`` (1-based per key)."""
    session_no = F.dense_rank().over(Window.partitionBy(*keys).orderBy("start_sec"))
    slots = build_session_slots(requests_to_spans(requests), keys, gap).select(
        *keys,
        "slot",
        session_no.cast("long").alias("session_no"),
        "start_sec",
        "n_requests",
    )
    slotted = requests.withColumn("slot", floor_to_multiple("ts_sec", gap))
    return join_lookup(
        slotted, stage(slots), [*keys, "slot"], weight="n_requests"
    ).drop("slot")


def requests_to_spans(requests: DataFrame) -> DataFrame:
    """Convert each request to a single-request span."""
    ts_sec = F.col("ts_sec")
    n_requests = F.lit(1).cast("long")
    return requests.withColumns(
        {"first_sec": ts_sec, "last_sec": ts_sec, "n_requests": n_requests}
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    gap: int = SESSION_GAP,
    *,
    sums: Sequence[str] = ("n_requests",),
    least: Sequence[str] = (),
    distinct: Mapping[str, Sequence[str]] | None = None,
    few_repeats: bool = False,
) -> DataFrame:
    """Merge each key's spans that are less than ``gap`` seconds apart into sessions.

    A session gets the sum of each column in ``sums``, the minimum of each in ``least`` and, for
    each name in ``distinct``, the exact distinct count of the columns listed there.

    ``few_repeats`` hints that those values have few duplicates for most keys, so a map-side combine
    is not worthwhile. It does not affect the result, and requires ``n_requests`` in ``sums``.
    """
    distinct = distinct or {}
    slots = build_session_slots(spans, keys, gap, sums=sums, least=least)
    map_side_combine = True
    if few_repeats:
        requests_per_key = F.sum("n_requests").over(Window.partitionBy(*keys))
        slots = stage(slots.drop("first_sec").withColumn("count", requests_per_key))
        map_side_combine = _is_hot_key(slots, keys)
    for name, columns in distinct.items():
        counts = count_slot_occurrences(
            find_slot_occurrences(spans, [*keys, *columns], gap, map_side_combine),
            keys,
            name,
        )
        slots = slots.unionByName(counts, allowMissingColumns=True)
    if distinct:
        slots = slots.withColumn("start_sec", propagate_within_slot("start_sec", keys))

    is_new = is_first_in_session(F.col("start_sec"), gap)
    sessions = slots.groupBy(*keys, "start_sec").agg(
        F.max("last_sec").alias("end_sec"),
        *_span_aggregates(sums, least),
        *(F.sum(F.when(is_new, F.col(name))).alias(name) for name in distinct),
    )
    return sessions.withColumn("session_length", session_length())


def build_session_slots(
    spans: DataFrame,
    keys: Sequence[str],
    gap: int,
    *,
    sums: Sequence[str] = ("n_requests",),
    least: Sequence[str] = (),
) -> DataFrame:
    """Aggregate spans by key and starting ``slot``, and add each slot's session ``start_sec``."""
    if gap < 1:
        raise ValueError(f"The session gap must be at least one second, not {gap}.")
    slots = spans.groupBy(*keys, floor_to_multiple("first_sec", gap).alias("slot")).agg(
        F.min("first_sec").alias("first_sec"),
        F.max("last_sec").alias("last_sec"),
        *_span_aggregates(sums, least),
    )
    return slots.withColumn("start_sec", session_start(keys, gap))


def session_start(keys: Sequence[str], gap: int) -> Column:
    """Return a window expression for a slot's session start. Slots may be narrower than ``gap``."""
    ordered_window = Window.partitionBy(*keys).orderBy("slot")
    previous_end = F.max("last_sec").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(F.col("first_sec") - previous_end >= gap, F.lit(True))
    new_session_start = F.when(is_new_session, F.col("first_sec"))
    return F.max(new_session_start).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    )


def session_length() -> Column:
    """Return the seconds from ``start_sec`` to ``end_sec``, with a minimum of one."""
    return F.greatest(F.col("end_sec") - F.col("start_sec"), F.lit(1))


def find_slot_occurrences(
    spans: DataFrame,
    columns: Sequence[str],
    width: int,
    map_side_combine: Column | bool = True,
) -> DataFrame:
    """Return one row per distinct value of ``columns`` and ``slot``, with its ``previous_slot``.

    This allows distinct counts per session without joining requests to sessions: a value is new
    to a session exactly if it has no previous slot within that session. Rows are partitioned by
    value, so a hot key is distributed by its URLs, and each URL is shuffled only once.

    A map-side combine makes a task buffer and sort all of its input. ``map_side_combine`` can
    restrict it to some rows, and must be the same for all rows of a value. The other rows are
    shuffled directly.
    """
    if isinstance(map_side_combine, bool):
        return (
            _find_occurrences_by_aggregation
            if map_side_combine
            else _find_occurrences_by_repartition
        )(spans, columns, width)
    aggregated = _find_occurrences_by_aggregation(
        spans.filter(map_side_combine), columns, width
    )
    return _find_occurrences_by_repartition(
        spans.filter(~map_side_combine), columns, width
    ).unionByName(aggregated)


def count_slot_occurrences(
    occurrences: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Count the rows of :func:`find_slot_occurrences` per key, slot and previous slot."""
    return occurrences.groupBy(*keys, "slot", "previous_slot").agg(
        F.count("*").alias(output_column)
    )


def propagate_within_slot(column: str, keys: Sequence[str]) -> Column:
    """Return a window expression that copies a slot's value to its occurrence count rows."""
    return F.max(column).over(
        Window.partitionBy(F.xxhash64(*keys, "slot"), *keys, "slot")
    )


def is_first_in_session(start: Column, width: int) -> Column:
    """Check whether a row is its value's first occurrence in the session beginning at ``start``."""
    return F.coalesce(
        F.col("previous_slot") < floor_to_multiple(start, width), F.lit(True)
    )


def _is_hot_key(slots: DataFrame, keys: Sequence[str]) -> Column | bool:
    """Check whether a row's key is hot, with a ``count`` above the average shuffle partition size.

    Only such a key can overload a task with duplicates of one value. There are always fewer hot
    keys than partitions.
    """
    n_partitions = int(slots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    avg_partition_size = slots.agg(F.sum("n_requests") / n_partitions).first()[0] or 0
    key_hash = F.xxhash64(*keys)
    hot_keys = find_hot_keys(
        slots.filter(F.col("count") > int(avg_partition_size)), key_hash
    ).collect()
    return key_hash.isin([row["_hot_key"] for row in hot_keys]) if hot_keys else False


def _find_occurrences_by_aggregation(
    spans: DataFrame, columns: Sequence[str], width: int
) -> DataFrame:
    # The hash does not affect grouping. It leads the key so that sorting rarely compares strings.
    slots = spans.groupBy(F.xxhash64(*columns), *columns).agg(
        F.sort_array(F.collect_set(floor_to_multiple("first_sec", width))).alias(
            "slots"
        )
    )
    return slots.select(
        *columns, "slots", F.posexplode("slots").alias("position", "slot")
    ).select(
        *columns, "slot", F.get("slots", F.col("position") - 1).alias("previous_slot")
    )


def _find_occurrences_by_repartition(
    spans: DataFrame, columns: Sequence[str], width: int
) -> DataFrame:
    conf = spans.sparkSession.conf
    shuffle_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    # Above this many partitions, Spark's shuffle writer buffers and sorts a task's rows.
    bypass_threshold = int(conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    ordered_window = Window.partitionBy(F.xxhash64(*columns), *columns).orderBy("slot")
    return (
        spans.select(*columns, floor_to_multiple("first_sec", width).alias("slot"))
        .filter("slot IS NOT NULL")
        .repartition(
            max(
                shuffle_partitions,
                min(_PARTITION_MULTIPLIER * shuffle_partitions, bypass_threshold),
            ),
            *columns,
        )
        .withColumn("previous_slot", F.lag("slot").over(ordered_window))
        .filter("previous_slot IS DISTINCT FROM slot")
    )


def _span_aggregates(sums: Sequence[str], least: Sequence[str]) -> list[Column]:
    return [*(F.sum(c).alias(c) for c in sums), *(F.min(c).alias(c) for c in least)]
