"""Global sorting and ranking without moving the whole table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import DAY, floor_to_multiple
from footfall.operators.cumulative import add_running_totals
from footfall.operators.joins import join_lookup
from footfall.sources.scratch import checkpoint, stage


def sort_and_rank(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by ``keys`` and prepend ``sort_rank``: 1 plus the number of rows with a smaller key.

    The output partitions are in key order, so the files written from them are ordered by name.
    Tied rows get the same rank even if they span several partitions.
    """
    sort_key = F.struct(*keys)

    # Range bounds are resampled on every execution, so materialize the partition assignment.
    partitioned = stage(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*keys, "_origin")
        .select(*df.columns, F.spark_partition_id().alias("_part"))
    )
    bounds = checkpoint(
        partitioned.groupBy("_part").agg(
            F.min(sort_key).alias("_first"), F.max(sort_key).alias("_last")
        )
    )
    n_partitions = (bounds.agg(F.max("_part")).first()[0] or 0) + 1
    sizes = (
        join_lookup(partitioned, bounds, ["_part"])
        .groupBy("_part", "_first", "_last")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(sort_key < F.col("_last")).alias("n_below_last"),
        )
    )
    offsets = checkpoint(_compute_partition_offsets(sizes))

    local_rank = F.rank().over(Window.partitionBy("_part").orderBy(*keys))
    sort_rank = F.when(F.col("_rank") == 1, F.col("_before_first") + 1).otherwise(
        F.col("_before_part") + F.col("_rank")
    )
    return (
        join_lookup(partitioned, offsets, ["_part"])
        .repartitionById(n_partitions, "_part")
        .withColumn("_rank", local_rank)
        .sortWithinPartitions("_part", *keys)
        .select(sort_rank.alias("sort_rank"), *df.columns)
    )


def sort_and_rank_by_time(requests: DataFrame) -> DataFrame:
    """Like :func:`sort_and_rank` on ``ts_sec``, but derive the ranks from per-second counts."""
    counts = checkpoint(requests.groupBy("ts_sec").agg(F.count("*").alias("n")))
    totals = add_running_totals(
        counts, ["n"], order=["ts_sec"], block=floor_to_multiple("ts_sec", DAY)
    )
    ranks = checkpoint(totals.selectExpr("ts_sec", "n", "cum_n - n + 1 AS sort_rank"))
    return (
        join_lookup(requests, ranks, ["ts_sec"], weight="n")
        .withColumn("_origin", F.spark_partition_id())
        .repartitionByRange("ts_sec", "_origin")
        .sortWithinPartitions("ts_sec")
        .select("sort_rank", *requests.columns)
    )


def _compute_partition_offsets(sizes: DataFrame) -> DataFrame:
    """For each partition, count the rows in earlier partitions and the rows below its first key."""
    preceding_window = Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sizes = sizes.withColumn(
        "_before_part", F.coalesce(F.sum("n_rows").over(preceding_window), F.lit(0))
    )
    last_key_window = Window.partitionBy("_last")
    last_key_offset = F.min(F.col("_before_part") + F.col("n_below_last")).over(
        last_key_window
    )
    ordered_window = Window.orderBy("_part")
    continues_tie = F.lag("_last").over(ordered_window) == F.col("_first")
    first_key_offset = F.when(continues_tie, F.lag("before_last").over(ordered_window))
    return sizes.withColumn("before_last", last_key_offset).select(
        "_part",
        "_before_part",
        F.coalesce(first_key_offset, "_before_part").alias("_before_first"),
    )
