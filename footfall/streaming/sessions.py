"""Streaming sessionization of the live log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.periods import OPEN_PARTITION
from footfall.jobs.sessions import SESSIONS, compute_session_update
from footfall.operators.sessions import SESSION_COLUMNS, SESSION_GAP
from footfall.sources.store import Change
from footfall.streaming.live_log import LiveLogJob


class SessionStream(LiveLogJob):
    """Appends each session to its date partition once no more requests are expected to extend it.

    An open session is one small row, and each batch adds only the session's new pages. Spark's
    built-in session windows would accumulate every URL of a proxy's unbounded session in a single
    state row.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, output: str, gap: int = SESSION_GAP
    ):
        super().__init__(spark, inbox, output)
        self.gap = gap

    def absorb(self, requests_df: DataFrame, watermark: int) -> Mapping[str, Change]:
        metrics = ["n_requests", "url_hits"]
        return compute_session_update(
            self.store, requests_df, self.gap, metrics, watermark
        ).changes

    def closed_sessions(self) -> DataFrame:
        """Return the closed sessions. Only a file arriving far out of order can still change one."""
        return (
            self.store.read(SESSIONS)
            .filter(F.col("end_date") != OPEN_PARTITION)
            .select(*SESSION_COLUMNS)
        )

    def result(self) -> DataFrame:
        """Return the closed sessions and the current state of the open sessions."""
        return self.store.read(SESSIONS).select(*SESSION_COLUMNS)
