"""Data quality checks on the log, to review before relying on metrics derived from it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.log_lines import parse_epoch_seconds
from footfall.functions.times import DAY, floor_to_multiple
from footfall.operators.cumulative import add_running_totals
from footfall.operators.parsing import LINE_KEY, MAX_DELAY, delivery_delay
from footfall.sources.scratch import checkpoint

MIN_SILENCE_SECONDS = 120


def audit_deliveries(lines: DataFrame) -> DataFrame:
    """Summarize duplicate, missing, invalid and late lines and the time range per log file."""
    distinct_lines = (
        lines.withColumn("ts_sec", parse_epoch_seconds(F.col("value")))
        .groupBy(*LINE_KEY, "ts_sec", "delivered_at")
        .agg(F.count("*").alias("n_copies"))
    )
    expected_line_count = F.greatest(F.max("line_no"), F.lit(0))
    return distinct_lines.groupBy("log_file").agg(
        F.sum("n_copies").alias("n_rows"),
        F.count("*").alias("n_lines"),
        (expected_line_count - F.count_if(F.col("line_no") >= 1)).alias("n_missing"),
        F.count_if(F.col("ts_sec").isNull()).alias("n_invalid"),
        F.min("ts_sec").alias("first_sec"),
        F.max("ts_sec").alias("last_sec"),
        F.max(delivery_delay()).alias("max_delay"),
        F.count_if(delivery_delay() > MAX_DELAY).alias("n_late"),
    )


def find_silences(
    requests: DataFrame, min_gap_seconds: int = MIN_SILENCE_SECONDS
) -> DataFrame:
    """Find logging gaps per load balancer and count other balancers' requests during each gap."""
    ts_sec = F.col("ts_sec")
    elb_counts = checkpoint(
        requests.groupBy("elb", ts_sec).agg(F.count("*").alias("n"))
    )

    # A qualifying gap cannot fit inside one slot, so only each slot's min and max times are needed.
    gaps = (
        elb_counts.groupBy(
            "elb", floor_to_multiple(ts_sec, min_gap_seconds).alias("slot")
        )
        .agg(F.min(ts_sec).alias("next_sec"), F.max(ts_sec).alias("slot_end"))
        .withColumn(
            "last_sec",
            F.lag("slot_end").over(Window.partitionBy("elb").orderBy("slot")),
        )
        .withColumn("gap_seconds", F.col("next_sec") - F.col("last_sec"))
        .filter(F.col("gap_seconds") >= min_gap_seconds)
    )

    totals = elb_counts.groupBy(ts_sec).agg(F.sum("n").alias("n"))
    totals = checkpoint(
        add_running_totals(
            totals, ["n"], order=["ts_sec"], block=floor_to_multiple(ts_sec, DAY)
        )
    )

    def select_running_total(join_key: str, running_total: Column) -> DataFrame:
        return totals.select(
            ts_sec.alias(join_key), running_total.alias(f"n_by_{join_key}")
        )

    requests_during_gap = F.col("n_by_next_sec") - F.col("n_by_last_sec")
    return (
        gaps.join(select_running_total("last_sec", F.col("cum_n")), "last_sec")
        .join(select_running_total("next_sec", F.col("cum_n") - F.col("n")), "next_sec")
        .select(
            "elb",
            "last_sec",
            "next_sec",
            "gap_seconds",
            requests_during_gap.alias("other_requests"),
        )
    )
