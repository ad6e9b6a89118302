"""Bot and proxy detection scores for client IPs whose traffic skews session metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.pauses import compute_request_gaps
from footfall.operators.sessions import session_table

# Half-saturation points: the value at which each feature scores 0.5.
CRAWLER_PAGES_PER_VISIT = 120
PROXY_PORTS = 100
MONITOR_GAP_COUNT = 8
MONITOR_GAP_SECONDS = 5
MONITOR_GAP_DISPERSION = 0.6

AUTOMATION_THRESHOLD = 0.5


def score_clients(requests: DataFrame) -> DataFrame:
    """Return one row per IP with its features, three scores from 0 to 1 and a ``client_type``.

    * A ``crawler`` requests far more distinct URLs in one session than a human would.
    * A ``monitor``, such as an uptime checker, polls many times at a regular, low rate.
      ``pause_spread`` is the standard deviation of the logarithm of its gaps between requests.
    * A ``proxy`` opens connections for many users, each from a different client port.

    The three scores sum to ``automation_score``. Below 0.5 the client is classified as ``human``;
    otherwise it gets the highest-scoring type. All scales are absolute, so a client's score does
    not depend on other clients.
    """
    features = _compute_client_features(requests)
    regularity_score = 1 - _saturate(F.col("pause_spread"), MONITOR_GAP_DISPERSION)
    gap_length_score = _saturate(F.col("typical_pause"), MONITOR_GAP_SECONDS)
    gap_count_score = _saturate(F.col("n_pauses"), MONITOR_GAP_COUNT)
    monitor_score = F.coalesce(
        regularity_score * gap_length_score * gap_count_score, F.lit(0.0)
    )

    # Monitors also use a new port per request, and proxies also accumulate many URLs, so each
    # score is scaled by the share not already attributed to the preceding types.
    proxy_score = _saturate(F.col("n_ports"), PROXY_PORTS) * (1 - monitor_score)
    crawler_score = _saturate(F.col("max_visit_pages"), CRAWLER_PAGES_PER_VISIT) * (
        1 - monitor_score - proxy_score
    )
    score_exprs = {
        "crawler": crawler_score,
        "monitor": monitor_score,
        "proxy": proxy_score,
    }

    score_cols = {label: F.col(f"{label}_score") for label in score_exprs}
    human_label = F.when(F.col("automation_score") < AUTOMATION_THRESHOLD, "human")
    automated_labels = (
        F.when(score == F.greatest(*score_cols.values()), label)
        for label, score in score_cols.items()
    )
    return (
        features.withColumns(
            {f"{label}_score": expr for label, expr in score_exprs.items()}
        )
        .withColumn("automation_score", sum(score_cols.values()))
        .withColumn("client_type", F.coalesce(human_label, *automated_labels))
    )


def _compute_client_features(requests: DataFrame) -> DataFrame:
    session_stats = (
        session_table(requests, keys=["client_ip"])
        .groupBy("client_ip")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.count("*").alias("n_visits"),
            F.max("session_length").alias("max_visit_length"),
            F.max("url_hits").alias("max_visit_pages"),
        )
    )
    port_counts = requests.groupBy("client_ip").agg(
        F.count_distinct("client_port").alias("n_ports")
    )
    log_gap = F.log("gap_seconds")
    gap_stats = (
        compute_request_gaps(requests, keys=["client_ip"])
        .groupBy("client_ip")
        .agg(
            F.count("*").alias("n_pauses"),
            F.exp(F.avg(log_gap)).alias("typical_pause"),
            F.stddev_pop(log_gap).alias("pause_spread"),
        )
    )
    return (
        session_stats.join(port_counts, "client_ip")
        .join(gap_stats, "client_ip", "left")
        .fillna({"n_pauses": 0})
    )


def _saturate(value: Column, midpoint: float) -> Column:
    """Map ``value`` onto a smooth saturation curve from 0 to 1 that equals 0.5 at ``midpoint``."""
    return value**2 / (value**2 + midpoint**2)
