"""Base class for live log jobs, which quarantine late lines so that results can be finalized."""

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.jobs.ingest import LOADED_FILES, compute_line_ranges, filter_new_lines
from footfall.operators.parsing import MAX_DELAY, classify_lines, delivery_delay
from footfall.sources import schemas
from footfall.sources.scratch import stage
from footfall.sources.store import Append, Change
from footfall.streaming.job import StreamJob

QUARANTINE_TABLE = "set_aside"

# Expected tolerance, in seconds, for files reaching the inbox out of delivery-time order.
# Finalization is delayed by this much; a file that arrives even later triggers a correction.
OUT_OF_ORDER_SECONDS = 300

_MIN_TIMESTAMP = -(2**40)


class LiveLogJob(StreamJob):
    """Counts each valid, on-time log line exactly once, regardless of file arrival order.

    Lateness depends on a line's own delivery time, not on the rest of its batch, so batch
    boundaries do not affect results and a future-dated request cannot make others late. Redelivered
    lines are deduplicated against the ``loaded_files`` table. Every other line is either counted or
    quarantined in the ``set_aside`` table with a rejection reason.

    The watermark (:attr:`frontier`) is the epoch second before which no more requests are expected.
    It determines when a row is finalized, but never which requests are counted.
    """

    schema = schemas.LOG_LINES_SCHEMA

    @abstractmethod
    def absorb(self, requests_df: DataFrame, watermark: int) -> Mapping[str, Change]:
        """Return the table changes for a batch's valid, on-time requests."""

    @property
    def frontier(self) -> int:
        """The watermark as of the latest committed batch."""
        return self.store.properties.get("frontier", _MIN_TIMESTAMP)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_lines_df = filter_new_lines(self.store, batch_df)
        lines_df = stage(
            classify_lines(new_lines_df, late=delivery_delay() > MAX_DELAY),
            reader=self.spark,
        )
        batch_watermark = (
            F.max(F.unix_seconds("delivered_at")) - OUT_OF_ORDER_SECONDS - MAX_DELAY
        )
        watermark = lines_df.agg(
            F.greatest(batch_watermark, F.lit(self.frontier))
        ).first()[0]

        is_valid = F.col("reason").isNull()
        requests_df = lines_df.filter(is_valid).select(
            *schemas.columns(schemas.REQUESTS_SCHEMA)
        )
        changes = {
            **self.absorb(requests_df, watermark),
            QUARANTINE_TABLE: Append(
                lines_df.filter(~is_valid).select(*batch_df.columns, "reason")
            ),
            LOADED_FILES: Append(compute_line_ranges(lines_df)),
        }
        self.store.commit(batch_id, changes, frontier=watermark)
