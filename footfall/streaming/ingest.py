"""Streaming ingestion into the requests table."""

from pyspark.sql import DataFrame

from footfall.jobs.ingest import REQUESTS, ingest_batch
from footfall.sources import schemas
from footfall.streaming.job import StreamJob


class IngestStream(StreamJob):
    """Parses incoming log lines into the requests table or the quarantine table, exactly once.

    Redelivered lines are deduplicated against the store's record of loaded files, so there is no
    time limit on deduplication and executors hold no state.
    """

    schema = schemas.LOG_LINES_SCHEMA

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        ingest_batch(self.store, batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.store.read(REQUESTS)
