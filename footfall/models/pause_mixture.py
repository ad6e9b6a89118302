"""A mixture model that separates within-session gaps from between-session gaps."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.sources.formats import create_literal_table
from footfall.sources.scratch import checkpoint

ITERATIONS = 20
MIN_VARIANCE = 0.01

_SCHEMA = (
    "component STRING, weight DOUBLE, mean_log DOUBLE, sd_log DOUBLE, n_gaps BIGINT"
)


class MixtureComponent(NamedTuple):
    """A weighted Gaussian component over the log of the gap length."""

    weight: float
    mean: float
    variance: float

    def log_density(self, x: Column) -> Column:
        """Return the weighted log density, omitting the constant shared by all components."""
        log_coeff = (
            math.log(self.weight / math.sqrt(self.variance))
            if self.weight
            else -math.inf
        )
        return log_coeff - (x - self.mean) ** 2 / (2 * self.variance)


INITIAL_COMPONENTS = {
    "within": MixtureComponent(0.5, math.log(10), 1.0),
    "between": MixtureComponent(0.5, math.log(1800), 1.0),
}


def fit_pause_mixture(
    histogram_df: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Fit two log-normal components to a gap histogram by expectation-maximisation.

    Each iteration is one aggregation over the distinct gap lengths, never over the raw log. Spark
    ML's Gaussian mixture supports neither initial parameters nor a variance floor.
    """
    points_df = checkpoint(
        histogram_df.select(F.log("gap_seconds").alias("x"), "n_gaps")
    )
    n_gaps = points_df.agg(F.sum("n_gaps")).first()[0]
    if not n_gaps:
        return create_literal_table(histogram_df.sparkSession, [], _SCHEMA)
    components = tuple(INITIAL_COMPONENTS.values())
    for _ in range(iterations):
        components = _run_em_step(points_df, n_gaps, *components)
    rows = [
        (name, weight, mean, math.sqrt(variance), n_gaps)
        for name, (weight, mean, variance) in zip(INITIAL_COMPONENTS, components)
    ]
    return create_literal_table(histogram_df.sparkSession, rows, _SCHEMA)


def _run_em_step(
    points_df: DataFrame, n_gaps: int, first: MixtureComponent, second: MixtureComponent
) -> tuple[MixtureComponent, ...]:
    x = F.col("x")
    scored_df = points_df.withColumn(
        "log_odds", first.log_density(x) - second.log_density(x)
    )
    soft_counts_df = scored_df.selectExpr(
        "x",
        "n_gaps / (1 + exp(-log_odds)) AS first",
        "n_gaps / (1 + exp(log_odds)) AS second",
    )
    sums = soft_counts_df.selectExpr(
        *(
            f"array(sum({c}), sum({c} * x), sum({c} * x * x))"
            for c in ("first", "second")
        )
    ).first()

    def refit(
        old: MixtureComponent, count: float, sum_x: float, sum_sq: float
    ) -> MixtureComponent:
        if count == 0:
            return old._replace(weight=0.0)
        mean = sum_x / count
        return MixtureComponent(
            count / n_gaps, mean, max(sum_sq / count - mean**2, MIN_VARIANCE)
        )

    return tuple(refit(old, *moments) for old, moments in zip((first, second), sums))
