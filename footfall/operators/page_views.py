"""Assign page views to sessions, using one shuffle for both the assignment and page counting.

Views and sessions are unioned and sorted by visitor and time, so each view follows its session.
Hot keys are salted by page (the ``share`` column), and their sessions are replicated to every salt
bucket. A visitor's views of one page thus stay in one partition, where they can be compared
without another shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.times import floor_to_multiple
from footfall.operators.joins import find_hot_keys


def assign_views_to_sessions(
    views: DataFrame,
    sessions: DataFrame,
    keys: Sequence[str],
    page_keys: Sequence[str],
    gap: int,
    *,
    weight: str | None = None,
) -> DataFrame:
    """As-of join each view to its key's latest session start, and add the salt column ``share``.

    For hot keys, views that differ only in ``ts_sec`` are reduced to the first and last per slot.
    The views in between belong to the same session and would all be shuffled to one task.

    Detecting hot keys requires a scan of ``views``, unless ``weight`` names a column of
    ``sessions`` that holds their view counts. That column is dropped from the result.
    """
    if weight:
        counts = sessions.groupBy(*keys).agg(F.sum(weight).alias("count"))
        sessions = sessions.drop(weight)
    else:
        counts = views.groupBy(*keys).count()
    key_hash = F.xxhash64(*keys)
    hot_keys = F.broadcast(find_hot_keys(counts, key_hash))
    is_hot = key_hash == F.col("_hot_key")

    group_columns = [name for name in views.columns if name != "ts_sec"]
    salt = F.pmod(F.xxhash64(*page_keys), F.col("_salts")).alias("share")
    hot_views = (
        views.join(hot_keys, is_hot)
        .groupBy(*group_columns, salt, floor_to_multiple("ts_sec", gap))
        .agg(F.array(F.min("ts_sec"), F.max("ts_sec")).alias("ends"))
        .select(
            *group_columns, "share", F.explode(F.array_distinct("ends")).alias("ts_sec")
        )
    )
    regular_views = views.join(hot_keys, is_hot, "left_anti").withColumn(
        "share", F.lit(0)
    )
    session_starts = sessions.join(hot_keys, is_hot, "left").select(
        *keys,
        F.col("start_sec").alias("ts_sec"),
        F.struct(*(name for name in sessions.columns if name not in keys)).alias(
            "opening"
        ),
        F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1)).alias(
            "share"
        ),
    )

    ordered_window = Window.partitionBy(*keys, "share").orderBy("ts_sec", "is_view")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        regular_views.unionByName(hot_views)
        .unionByName(session_starts, allowMissingColumns=True)
        .withColumn("is_view", F.col("opening").isNull())
        .withColumn("session", F.last("opening", ignorenulls=True).over(running_window))
        .filter("is_view")
        .select(*views.columns, "share", "session.*")
    )


def session_page_window(keys: Sequence[str], page_keys: Sequence[str]) -> WindowSpec:
    """Return a window over the views of one page in one session.

    It requires no extra shuffle on the output of :func:`assign_views_to_sessions`.
    """
    return Window.partitionBy(*keys, "start_sec", "share", *page_keys)
