"""Leave-one-out predictions for linear models, without rescanning the data for each row.

An ordinary row can be removed by downdating the moments of the full dataset. This is numerically
unstable for a dominant (high-leverage) row, such as a spike, because of catastrophic cancellation.
Leverages sum to the number of columns plus one, so only a few rows can be dominant. Those rows are
excluded from the moments, and the model is explicitly refitted without each of them.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.models.linear import RANK_TOLERANCE, LinearModel, lasso, least_squares
from footfall.models.moments import Moments, total_moments
from footfall.models.vectors import as_matrix, as_vector

DOMINANT_LEVERAGE = 0.99

# Maps a batch's ``bucket_no`` values and its matrix of features and target to one value per row.
RowFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class HeldOutFits:
    """Training data as moments of the ordinary rows, plus dominant rows keyed by ``bucket_no``."""

    ordinary: Moments | None
    dominant: Mapping[int, np.ndarray]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "HeldOutFits":
        """Summarize ``df`` in two passes, or three if it contains dominant rows."""
        moments = total_moments(df, columns)
        if moments is None:
            return cls(None, {})
        functions = {"leverage": lambda _, matrix: leverages(moments, matrix)}
        leverage_df = apply_row_functions(
            df, columns, functions, keep=["bucket_no", *columns]
        )
        dominant = collect_rows_by_bucket(
            leverage_df.filter(F.col("leverage") > DOMINANT_LEVERAGE), columns
        )
        if dominant:
            moments = total_moments(
                df.filter(~F.col("bucket_no").isin(*dominant)), columns
            )
        return cls(moments, dominant)

    @property
    def n(self) -> int:
        """The number of training rows."""
        return len(self.dominant) + (self.ordinary.n if self.ordinary else 0)

    def select(self, columns: Sequence[int]) -> "HeldOutFits":
        """Return a copy restricted to the given column indices."""
        dominant = {
            bucket_no: row[list(columns)] for bucket_no, row in self.dominant.items()
        }
        return HeldOutFits(self.ordinary and self.ordinary.select(columns), dominant)

    def least_squares(self, bucket_nos: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return leave-one-out least squares predictions for the given training rows.

        An ordinary row's held-out error is ``residual / (1 - leverage)`` (Allen, 1974).
        """
        predictions, is_ordinary = self._refit_dominant(least_squares, bucket_nos, rows)
        moments = self._without(None)
        features = rows[is_ordinary, :-1]
        target = rows[is_ordinary, -1]
        residuals = target - least_squares(moments).predict(features)
        leverage = leverages(moments.select(range(features.shape[1])), features)
        predictions[is_ordinary] = target - residuals / (1 - leverage)
        return predictions

    def lasso(
        self, bucket_nos: np.ndarray, rows: np.ndarray, penalty: float
    ) -> np.ndarray:
        """Return leave-one-out lasso predictions for the given training rows."""
        fit = partial(lasso, penalty=penalty)
        predictions, is_ordinary = self._refit_dominant(fit, bucket_nos, rows)
        rows = rows[is_ordinary]
        downdated = _downdates(self._without(None), rows)
        predictions[is_ordinary] = [
            fit(moments).predict(row[:-1]) for moments, row in zip(downdated, rows)
        ]
        return predictions

    def _refit_dominant(
        self,
        fit: Callable[[Moments], LinearModel],
        bucket_nos: np.ndarray,
        rows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return predictions filled in for dominant rows only, and a mask of the ordinary rows."""
        predictions = np.empty(len(rows))
        is_dominant = np.isin(bucket_nos, list(self.dominant))
        for i in np.flatnonzero(is_dominant):
            predictions[i] = fit(self._without(bucket_nos[i])).predict(rows[i, :-1])
        return predictions, ~is_dominant

    def _without(self, excluded: int | None) -> Moments:
        parts = [self.ordinary] if self.ordinary else []
        if remaining := [
            row for bucket_no, row in self.dominant.items() if bucket_no != excluded
        ]:
            parts.append(Moments.of(np.array(remaining)))
        return Moments.merge(parts)


def leverages(moments: Moments, rows: np.ndarray) -> np.ndarray:
    """Return each row's leverage, from 0 to 1, within the data summarized by ``moments``."""
    whitened = (rows - moments.mean) @ np.linalg.pinv(
        moments.root, rcond=RANK_TOLERANCE
    )
    return 1 / moments.n + np.sum(whitened**2, axis=1)


def apply_row_functions(
    df: DataFrame,
    columns: Sequence[str],
    functions: Mapping[str, RowFunction],
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns plus one column per function, computed on Arrow batches."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            args = batch["number"].to_numpy(), as_matrix(batch["vector"])
            results = {name: function(*args) for name, function in functions.items()}
            yield pa.record_batch({name: batch[name] for name in keep} | results)

    input_cols = F.col("bucket_no").alias("number"), as_vector(columns).alias("vector")
    placeholder_cols = (F.lit(None).cast("double").alias(name) for name in functions)
    return df.select(*keep, *input_cols).mapInArrow(
        compute, df.select(*keep, *placeholder_cols).schema
    )


def collect_rows_by_bucket(
    df: DataFrame, columns: Sequence[str]
) -> dict[int, np.ndarray]:
    """Collect rows to the driver by ``bucket_no``. The row count must be bounded by model size."""
    rows = sorted(df.select("bucket_no", as_vector(columns)).collect())
    return {bucket_no: np.array(vector) for bucket_no, vector in rows}


def _downdates(moments: Moments, rows: np.ndarray) -> Iterator[Moments]:
    """Yield the moments without each ordinary row in turn, using a rank-one factor downdate."""
    inverse = np.linalg.pinv(moments.root, rcond=RANK_TOLERANCE)
    for row in rows:
        deviation = (row - moments.mean) * np.sqrt(moments.n / (moments.n - 1))
        whitened = deviation @ inverse
        root = moments.root - np.outer(whitened, deviation) / (
            1 + np.sqrt(1 - whitened @ whitened)
        )
        yield Moments(
            moments.n - 1, (moments.mean * moments.n - row) / (moments.n - 1), root
        )
