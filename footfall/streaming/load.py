"""Streaming load time series and forecasts over the live log."""

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import DAY, MINUTE, floor_to_multiple
from footfall.jobs.periods import OPEN_PARTITION, period
from footfall.models.forecast import LoadModel
from footfall.operators.buckets import BUCKET_SECONDS
from footfall.operators.load import current_rps, build_load_features
from footfall.reports.traffic import compute_bucket_metrics, compute_minute_counters
from footfall.sources.store import Append, Change
from footfall.streaming.live_log import LiveLogJob

SERIES_TABLE = "series"
COUNTED_REQUESTS_TABLE = "counted_requests"


class LoadSeriesStream(LiveLogJob):
    """Maintains a time series, writing finalized rows once and rewriting open rows every batch.

    Each batch recomputes the series from the last finalized row that its requests cannot affect.
    This reads about twenty minutes of counted requests, unless a file arrives far out of order. The
    batch operators run on those requests unchanged, so distinct counts stay exact.
    """

    @abstractmethod
    def series(self, requests_df: DataFrame) -> DataFrame:
        """Compute the time series rows for the given requests, with two bookkeeping columns.

        ``final_at`` is the watermark at which the row can no longer change, and ``resume_at`` is
        the earliest request timestamp needed to compute the subsequent rows.
        """

    def absorb(self, requests_df: DataFrame, watermark: int) -> Mapping[str, Change]:
        new_df = requests_df.select("ts_sec", "elb", "client_ip", "backend", "method")
        new_df = new_df.withColumn("day", floor_to_multiple("ts_sec", DAY))
        cutoff_sec = new_df.agg(F.least(F.min("ts_sec"), F.lit(self.frontier))).first()[
            0
        ]
        is_unaffected = (F.col("period") != OPEN_PARTITION) & (
            F.col("final_at") <= cutoff_sec
        )
        resume_at, stale_partitions = self._resumption(is_unaffected)

        input_df = self.store.read_with(COUNTED_REQUESTS_TABLE, new_df)
        if resume_at is not None:
            input_df = input_df.filter(
                (F.col("day") > resume_at - DAY) & (F.col("ts_sec") >= resume_at)
            )
        is_final = F.col("final_at") <= watermark
        series_df = self.series(input_df).withColumn(
            "period", period("final_at", is_final)
        )
        if stale_partitions:
            retained_df = self.store.read(SERIES_TABLE).filter(
                F.col("period").isin(stale_partitions) & is_unaffected
            )
            series_df = series_df.unionByName(retained_df)
        return {
            SERIES_TABLE: Append(series_df, "period", replacing=stale_partitions),
            COUNTED_REQUESTS_TABLE: Append(new_df, "day"),
        }

    def result(self) -> DataFrame:
        """Return the finalized rows and the current values of the open rows."""
        return self.store.read(SERIES_TABLE).drop("period", "final_at", "resume_at")

    def _resumption(self, is_unaffected: Column) -> tuple[int | None, list[str]]:
        """Return the timestamp to recompute from and the partitions that contain affected rows."""
        if SERIES_TABLE not in self.store:
            return None, []
        resume_at = F.max(F.when(is_unaffected, F.col("resume_at")))
        stale_partitions = F.collect_set(F.when(~is_unaffected, F.col("period")))
        return self.store.read(SERIES_TABLE).agg(resume_at, stale_partitions).first()


class MinuteLoadStream(LoadSeriesStream):
    """Maintains load counters for each clock minute."""

    def series(self, requests_df: DataFrame) -> DataFrame:
        minute_end = F.col("minute_start") + MINUTE
        return compute_minute_counters(requests_df).withColumns(
            {"final_at": minute_end, "resume_at": minute_end}
        )


class BucketLoadStream(LoadSeriesStream):
    """Maintains request-anchored buckets and targets. A row is final once the next bucket ends."""

    def series(self, requests_df: DataFrame) -> DataFrame:
        boundary_cols = {
            "final_at": F.col("next_start") + BUCKET_SECONDS,
            "resume_at": F.col("bucket_start") + BUCKET_SECONDS,
        }
        return (
            compute_bucket_metrics(requests_df, keep=["next_start"])
            .withColumns(boundary_cols)
            .drop("next_start")
        )


class ForecastStream(LoadSeriesStream):
    """Maintains each bucket's current load and its forecast. The model is never retrained."""

    def __init__(self, spark: SparkSession, inbox: str, output: str, model: LoadModel):
        super().__init__(spark, inbox, output)
        self.model = model

    def series(self, requests_df: DataFrame) -> DataFrame:
        return self.model.apply(
            build_load_features(requests_df, self.model.window)
        ).select(
            "bucket_start",
            current_rps().alias("current_rps"),
            "prediction",
            (F.col("bucket_start") + BUCKET_SECONDS).alias("final_at"),
            (F.col("window_start") + BUCKET_SECONDS).alias("resume_at"),
        )
