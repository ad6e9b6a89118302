"""Replay stored tables in their original delivery format for backfills, leaving rows unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.sources.formats import write_log_text, write_release_csv
from footfall.sources.scratch import create_scratch_folder

N_DELIVERIES = 3


def delivery_number(
    df: DataFrame, arrival_order: Column, n_batches: int = N_DELIVERIES
) -> Column:
    """Return each row's batch index, split at approximate quantiles of integer ``arrival_order``."""
    fractions = [i / n_batches for i in range(1, n_batches)]
    boundaries = df.select(arrival_order.alias("arrival")).approxQuantile(
        "arrival", fractions, 0.01
    )
    return sum(
        ((arrival_order > int(boundary)).cast("int") for boundary in boundaries),
        F.lit(0),
    )


def write_deliveries(
    df: DataFrame, arrival_order: Column, n_batches: int = N_DELIVERIES
) -> list[str]:
    """Write each delivery batch to a scratch Parquet directory and return the paths in order.

    Each batch is written by a separate filtered scan, which streams rows without buffering. A
    single partitioned write would make every task buffer and sort all the rows that it reads.
    """
    batch_index = delivery_number(df, arrival_order, n_batches)
    root = f"{create_scratch_folder(df.sparkSession)}/deliveries"
    paths = [f"{root}/delivery={i}" for i in range(n_batches)]
    for i, path in enumerate(paths):
        df.filter(batch_index == i).write.parquet(path)
    return paths


def file_row_order() -> Column:
    """Return the row index within the Parquet file, the arrival order for tables without one."""
    return F.col("_metadata.row_index")


def write_temp_log_files(lines: DataFrame) -> str:
    """Write log lines as text files to a scratch directory and return its path."""
    path = f"{create_scratch_folder(lines.sparkSession)}/log"
    write_log_text(lines, path)
    return path


def write_temp_release_files(release: DataFrame) -> str:
    """Write release records as CSV files to a scratch directory and return its path."""
    path = f"{create_scratch_folder(release.sparkSession)}/release"
    write_release_csv(release, path)
    return path
