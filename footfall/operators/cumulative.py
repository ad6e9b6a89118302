"""Running totals, exact percentiles and top-N rankings that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.joins import join_lookup
from footfall.operators.spread import spread
from footfall.sources.scratch import checkpoint, stage

_VALUES_PER_CHUNK = 4096


def add_running_totals(
    df: DataFrame,
    columns: Sequence[str],
    *,
    order: Sequence[str],
    block: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """For each column ``c``, add its running sum ``cum_c`` and its group's total ``all_c``.

    ``block`` partitions the sort order into contiguous ranges of bounded size, so it must be
    non-decreasing in ``order``. Blocks are summed in parallel; only their totals, one row per
    block, are accumulated serially.
    """
    df = df.withColumn("_block", F.struct(*by, block.alias("position")))
    group_window = Window.partitionBy(*(f"_block.{key}" for key in by))
    prior_blocks_window = group_window.orderBy("_block.position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = (
        df.groupBy("_block")
        .agg(*(F.sum(c).alias(c) for c in columns))
        .select(
            "_block",
            *(
                F.coalesce(F.sum(c).over(prior_blocks_window), F.lit(0)).alias(
                    f"cum_{c}"
                )
                for c in columns
            ),
            *(F.sum(c).over(group_window).alias(f"all_{c}") for c in columns),
        )
    )
    running_window = (
        Window.partitionBy("_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        f"cum_{c}": F.col(f"cum_{c}") + F.sum(c).over(running_window) for c in columns
    }
    return df.join(block_offsets, "_block").withColumns(totals).drop("_block")


def exact_percentile(value_col: str, count_col: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile of a histogram.

    The result is the smallest value with at least ``percent`` percent of the total at or below it.
    Apply :func:`add_running_totals` to ``count_col`` first.
    """
    meets_threshold = (
        F.col(f"cum_{count_col}") * 100 >= F.col(f"all_{count_col}") * percent
    )
    return F.min(F.when(meets_threshold, F.col(value_col)))


def generate_value_range(
    df: DataFrame, low: Column, high: Column, step: int, output_col: str
) -> DataFrame:
    """Generate every ``step``-th integer between two aggregates of ``df``, in parallel."""
    chunk_span = step * _VALUES_PER_CHUNK
    chunks = (
        df.agg(low.alias("low"), high.alias("high"))
        .select(
            F.explode(F.sequence("low", "high", F.lit(chunk_span))).alias("start"),
            "high",
        )
        .transform(spread, "start")
    )
    chunk_end = F.least(F.col("start") + chunk_span - step, "high")
    return chunks.select(
        F.explode(F.sequence("start", chunk_end, F.lit(step))).alias(output_col)
    )


def top_n_with_ties(
    df: DataFrame, score_col: str, limit: int, rank_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's top ``limit`` rows by descending score, with ties, adding ``rank_col``.

    Distinct scores are ranked instead of rows, so a score shared by millions of rows contributes
    only one row to the sort.
    """
    df = stage(df)
    rank_window = Window.partitionBy(*by).orderBy(F.desc(score_col))
    top_scores = (
        df.groupBy(*by, score_col)
        .agg(F.count("*").alias("n_tied"))
        .withColumn(rank_col, F.row_number().over(rank_window))
        .filter(F.col(rank_col) <= limit)
        .withColumn(rank_col, F.sum("n_tied").over(rank_window) - F.col("n_tied") + 1)
        .filter(F.col(rank_col) <= limit)
    )
    return join_lookup(df, checkpoint(top_scores.drop("n_tied")), [*by, score_col])
