"""Feature vector helpers for Spark array expressions and NumPy matrices in Arrow tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def as_vector(columns: Sequence[str]) -> Column:
    """Combine numeric columns into a single array of doubles."""
    return F.array(*columns).cast("array<double>")


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def linear_prediction(coefficients: Column, feature_columns: Sequence[str]) -> Column:
    """Evaluate a linear model whose ``coefficients`` are its weights followed by its intercept."""
    products = F.zip_with(
        coefficients, F.array(*feature_columns, F.lit(1)), lambda a, b: a * b
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
