"""Base class for streaming jobs: a Parquet file source, a table store and exactly-once batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.sources.scratch import scratch_scope
from footfall.sources.store import TableStore


class StreamJob(ABC):
    """A job that reads files arriving in ``inbox`` and updates the tables in ``output``.

    Each micro-batch makes one commit, labelled with the batch ID. After a restart Spark replays
    the unfinished batch, which is skipped if it was already committed, so no data is lost or
    duplicated. The streaming checkpoint is stored in ``<output>/_checkpoint``. All other state is
    in the store's tables, so executors are stateless.
    """

    schema: str

    def __init__(self, spark: SparkSession, inbox: str, output: str):
        self.spark = spark
        self.inbox = inbox
        self.store = TableStore(spark, output)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before :meth:`update`."""
        return stream_df

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the store in a single commit labelled ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table for all data processed so far."""

    def start(self, interval: str | None = "5 minutes") -> StreamingQuery:
        """Trigger every ``interval``. If it is ``None``, process the available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return (
            self.prepare(reader.parquet(self.inbox))
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", f"{self.store.root}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process the files that have arrived since the last run, blocking until done."""
        self.start(interval=None).awaitTermination()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.store.has_commit(batch_id):
            with scratch_scope():
                self.update(batch_df, batch_id)
