"""Partitioning for tables whose recent rows can change: one open partition plus daily partitions.

Each update rewrites the small open partition and appends finalized rows to the daily partitions.
A daily partition is rewritten only when late-arriving data changes a finalized row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.times import utc_date

OPEN_PARTITION = "open"


def period(time_col: str, is_finalized: Column) -> Column:
    """Return a row's partition: the UTC date of ``time_col`` if finalized, else ``OPEN_PARTITION``."""
    return F.when(is_finalized, utc_date(time_col).cast("string")).otherwise(
        OPEN_PARTITION
    )


def partition_may_contain_since(partition_col: str, since_sec: int) -> Column:
    """Check whether a partition can contain rows at or after the epoch second ``since_sec``."""
    partition_date = F.col(partition_col).try_cast("date")
    return partition_date.isNull() | (
        partition_date >= utc_date(F.lit(since_sec).cast("long"))
    )
