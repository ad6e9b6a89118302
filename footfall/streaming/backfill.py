"""Backfill a streaming job from an existing table."""

from pyspark.sql import Column, DataFrame

from footfall.sources.folders import Folder
from footfall.sources.replay import N_DELIVERIES, write_deliveries
from footfall.streaming.job import StreamJob


def backfill(
    job: StreamJob, df: DataFrame, arrival_order: Column, n_batches: int = N_DELIVERIES
) -> DataFrame:
    """Replay a DataFrame into a job's inbox by ``arrival_order`` and return the job's result.

    The job runs to completion once per delivery, so every batch resumes from the checkpoint and
    deliveries are processed in order. The inbox must be on the same file system as the shared
    scratch directory.
    """
    for delivery in write_deliveries(df, arrival_order, n_batches):
        Folder(job.spark, job.inbox).take_in(delivery)
        job.catch_up()
    return job.result()
