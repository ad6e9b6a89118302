"""Streaming visitor tables. These jobs accept arbitrarily late rows and correct earlier results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.profiles import PROFILES
from footfall.jobs.sessions import compute_session_update
from footfall.operators.cumulative import top_n_with_ties
from footfall.operators.geo import geolocate
from footfall.operators.prediction import IndexedPredictor
from footfall.operators.profiles import as_profiles, get_longest_sessions
from footfall.operators.sessions import (
    PAGE_KEYS,
    SESSION_GAP,
    SESSION_KEYS,
    requests_to_spans,
)
from footfall.sources import schemas
from footfall.sources.store import Append, Replace, Upsert
from footfall.streaming.job import StreamJob

LEADERBOARD_TABLE = "leaderboard"
REGISTER_TABLE = "register"
PREDICTIONS_TABLE = "answers"


class ProfileStream(StreamJob):
    """Maintains the profiles of geolocated visitors, upserting only those that a batch changes.

    The job also stores sessions, which a late request can extend or merge, and each session's
    viewed pages, which determine whether a request is a new URL hit.
    """

    schema = schemas.REQUESTS_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        ranges: DataFrame,
        gap: int = SESSION_GAP,
    ):
        super().__init__(spark, inbox, output)
        self.ranges = ranges
        self.gap = gap

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*SESSION_KEYS, "ts_sec", *PAGE_KEYS)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_df, superseded_df, changes = compute_session_update(
            self.store, batch_df, self.gap, ["url_hits"]
        )
        profile_upsert = Upsert(self._profiles(changed_df, superseded_df), "client_ip")
        self.store.commit(batch_id, changes | {PROFILES: profile_upsert})

    def result(self) -> DataFrame:
        return self.store.read(PROFILES).select(
            *schemas.columns(schemas.PROFILES_SCHEMA)
        )

    def _profiles(self, changed_df: DataFrame, superseded_df: DataFrame) -> DataFrame:
        """Compute profiles as stored totals plus changed sessions minus superseded sessions."""
        total_cols = ("n_sessions", "total_length", "hits")
        contributions_df = changed_df.selectExpr(
            "client_ip", "1", "session_length", "url_hits"
        )
        if PROFILES in self.store:
            stored_df = self.store.read(PROFILES, only=changed_df.select("client_ip"))
            retractions_df = superseded_df.selectExpr(
                "client_ip", "-1", "-session_length", "-url_hits"
            )
            contributions_df = contributions_df.union(
                stored_df.select("client_ip", *total_cols)
            ).union(retractions_df)
        activity_df = (
            contributions_df.toDF("client_ip", *total_cols)
            .groupBy("client_ip")
            .agg(*(F.sum(name).alias(name) for name in total_cols))
            .withColumn("avg_length", F.try_divide("total_length", "n_sessions"))
        )
        return as_profiles(
            geolocate(activity_df, self.ranges), keep=["n_sessions", "total_length"]
        )


class LeaderboardStream(StreamJob):
    """Maintains the top IP addresses by longest session, including open sessions and ties.

    Sessions only grow, so only the previous leaderboard and the changed sessions need to be ranked.
    """

    schema = schemas.REQUESTS_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        size: int = 100,
        gap: int = SESSION_GAP,
    ):
        super().__init__(spark, inbox, output)
        self.size = size
        self.gap = gap

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*SESSION_KEYS, "ts_sec")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_df, _, changes = compute_session_update(self.store, batch_df, self.gap)
        candidates_df = changed_df.select("client_ip", "session_length", "start_sec")
        if LEADERBOARD_TABLE in self.store:
            leaders_df = self.result().select("client_ip", "max_length", "start_sec")
            candidates_df = candidates_df.union(leaders_df)
        longest_df = get_longest_sessions(candidates_df)
        leaderboard_change = Replace(
            top_n_with_ties(longest_df, "max_length", self.size, "engagement_rank")
        )
        self.store.commit(batch_id, changes | {LEADERBOARD_TABLE: leaderboard_change})

    def result(self) -> DataFrame:
        leaderboard_df = self.store.read(LEADERBOARD_TABLE)
        return leaderboard_df.select(
            "client_ip", "engagement_rank", "max_length", "start_sec"
        )


class NewAddressStream(StreamJob):
    """Tracks the IP addresses that have no profile, with their first-seen and last-seen times.

    Requests are aggregated before the join with profiles, so a hot key such as a proxy is reduced
    to one row and cannot skew the join.
    """

    schema = schemas.REQUESTS_SCHEMA

    def __init__(
        self, spark: SparkSession, inbox: str, output: str, profiles: DataFrame
    ):
        super().__init__(spark, inbox, output)
        self.profiles = profiles

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        def aggregate_by_ip(df: DataFrame) -> DataFrame:
            return df.groupBy("client_ip").agg(
                F.min("first_sec").alias("first_sec"),
                F.max("last_sec").alias("last_sec"),
                F.sum("n_requests").alias("n_requests"),
            )

        new_ips_df = aggregate_by_ip(requests_to_spans(batch_df)).join(
            self.profiles, "client_ip", "left_anti"
        )
        if REGISTER_TABLE in self.store:
            stored_df = self.store.read(
                REGISTER_TABLE, only=new_ips_df.select("client_ip")
            )
            new_ips_df = aggregate_by_ip(new_ips_df.unionByName(stored_df))
        self.store.commit(batch_id, {REGISTER_TABLE: Upsert(new_ips_df, "client_ip")})

    def result(self) -> DataFrame:
        return self.store.read(REGISTER_TABLE)


class PredictionStream(StreamJob):
    """Appends one prediction per ``probe_id``, deduplicating against the stored predictions."""

    schema = schemas.PROBES_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        profiles: DataFrame,
        ranges: DataFrame,
    ):
        super().__init__(spark, inbox, output)
        self.predictor = IndexedPredictor(profiles)
        self.ranges = ranges

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        if PREDICTIONS_TABLE in self.store:
            min_id, max_id = batch_df.agg(F.min("probe_id"), F.max("probe_id")).first()
            stored_df = self.result().filter(F.col("probe_id").between(min_id, max_id))
            batch_df = batch_df.distinct().join(stored_df, "probe_id", "left_anti")
        predictions_df = self.predictor.answer(batch_df, self.ranges)
        self.store.commit(batch_id, {PREDICTIONS_TABLE: Append(predictions_df)})

    def result(self) -> DataFrame:
        return self.store.read(PREDICTIONS_TABLE)
