"""Mergeable sufficient statistics for fitting and scoring linear models.

Each task reduces a block of rows to the R factor of its QR decomposition, and R factors merge into
one of the same size (Demmel et al., "Communication-optimal parallel and sequential QR and LU
factorizations", 2012). A fold, a backend or an hour of history therefore costs one 21 x 21 matrix
rather than another pass over the data, and nearly collinear features keep their precision.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.models.vectors import as_matrix, as_vector

ROWS_PER_BLOCK = 1024

MOMENT_FIELDS = "n BIGINT, mean ARRAY<DOUBLE>, root ARRAY<DOUBLE>"


@dataclass(frozen=True)
class Moments:
    """The row count, column means and a square root of the centred scatter matrix of a dataset."""

    n: int
    mean: np.ndarray
    root: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        """Compute the moments of a matrix with at least one row."""
        mean = matrix.mean(axis=0)
        return cls(len(matrix), mean, _square_factor(matrix - mean))

    @classmethod
    def merge(cls, parts: Iterable["Moments"]) -> "Moments":
        """Merge partial moments into the moments of all their rows."""
        parts = list(parts)
        counts = np.array([part.n for part in parts])
        means = np.array([part.mean for part in parts])
        mean = counts @ means / counts.sum()
        mean_offsets = np.sqrt(counts)[:, None] * (means - mean)
        root = _square_factor(np.vstack([mean_offsets, *(part.root for part in parts)]))
        return cls(int(counts.sum()), mean, root)

    @classmethod
    def from_row(cls, row: Row | Mapping[str, Any]) -> "Moments":
        """Deserialize the ``MOMENT_FIELDS`` of a Spark or Arrow row."""
        n_cols = len(row["mean"])
        return cls(
            row["n"], np.array(row["mean"]), np.reshape(row["root"], (n_cols, n_cols))
        )

    def to_row(self) -> dict[str, Any]:
        """Serialize to a dict matching ``MOMENT_FIELDS``."""
        return {"n": self.n, "mean": self.mean, "root": self.root.ravel()}

    def select(self, columns: Sequence[int]) -> "Moments":
        """Return the moments of the given columns only, in the given order."""
        columns = list(columns)
        return Moments(
            self.n, self.mean[columns], _square_factor(self.root[:, columns])
        )


def aggregate_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the :class:`Moments` of ``columns``, returning one row per group.

    Blocks are keyed on ``bucket_no``, so the result does not depend on the input partitioning.
    """
    block = F.floor(F.col("bucket_no") / ROWS_PER_BLOCK).alias("block")
    blocked_df = df.select(*by, block, "bucket_no", as_vector(columns).alias("vector"))
    keys = [*by, "block"]
    schema = StructType(
        [*blocked_df.select(*keys).schema, *StructType.fromDDL(MOMENT_FIELDS)]
    )

    def to_table(group: pa.Table, moments: Moments) -> pa.Table:
        fields = {name: [value] for name, value in moments.to_row().items()}
        return pa.table({key: group[key][:1] for key in keys} | fields)

    def reduce_block(group: pa.Table) -> pa.Table:
        return to_table(
            group, Moments.of(as_matrix(group.sort_by("bucket_no")["vector"]))
        )

    def merge_blocks(group: pa.Table) -> pa.Table:
        blocks = map(Moments.from_row, group.sort_by("block").to_pylist())
        return to_table(group, Moments.merge(blocks))

    partial_df = blocked_df.groupBy(*keys).applyInArrow(reduce_block, schema)
    return partial_df.groupBy(*by).applyInArrow(merge_blocks, schema).drop("block")


def total_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Return the moments of all rows, or ``None`` if the input is empty."""
    rows = aggregate_moments(df, columns).collect()
    return Moments.from_row(rows[0]) if rows else None


def collect_moments_by_key(
    df: DataFrame, columns: Sequence[str], key: str
) -> dict[int, Moments]:
    """Collect each group's moments in key order. Only for low-cardinality keys, such as folds."""
    rows = sorted(
        aggregate_moments(df, columns, [key]).collect(), key=lambda row: row[key]
    )
    return {row[key]: Moments.from_row(row) for row in rows}


def _square_factor(matrix: np.ndarray) -> np.ndarray:
    factor = np.linalg.qr(matrix, mode="r")
    return np.pad(factor, ((0, matrix.shape[1] - len(factor)), (0, 0)))
