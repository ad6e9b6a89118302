"""Repartitioning for small tables that are expensive to process."""

from pyspark.sql import Column, DataFrame


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` across all cores.

    Adaptive query execution coalesces partitions by input size, so it would send a small input to
    a single task even before an explode or a costly computation. It does not override an explicit
    partition count.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
