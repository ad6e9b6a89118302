"""Helpers for running vectorised code over text columns in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from footfall.llm.ragged import lengths_to_offsets

T = TypeVar("T")

# Intermediate arrays take tens of bytes per byte of text, so batches are processed in blocks.
BLOCK_SIZE = 2**21

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def block_slices(sizes: np.ndarray) -> list[slice]:
    """Group consecutive rows into slices of about ``BLOCK_SIZE`` in total, never splitting a row."""
    _, starts = np.unique(
        lengths_to_offsets(sizes)[:-1] // BLOCK_SIZE, return_index=True
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def iter_text_blocks(texts: pa.Array) -> Iterator[pa.LargeStringArray]:
    """Split a batch into blocks of whole texts, replacing nulls with empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    return (
        texts[block_slice]
        for block_slice in block_slices(pc.binary_length(texts).to_numpy())
    )


def map_texts(
    text: Column | str,
    func: Callable[[pa.LargeStringArray], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` to blocks of texts in an Arrow UDF, giving one ``return_type`` value per text.

    Spark keeps several off-heap copies of each Arrow batch, so this sets the session's maximum
    batch size to a few blocks unless one is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, 4 * BLOCK_SIZE)

    @F.arrow_udf(return_type)
    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_text_blocks(batch))

    # Mark the UDF nondeterministic so the optimizer does not repeat it in each filter on its result.
    return map_blocks.asNondeterministic()(text)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def broadcast_with_worker_cache(
    spark: SparkSession, build: Callable[[Any], T], source: Any
) -> Callable[[], T]:
    """Broadcast a ``source`` of bounded size and return a getter for ``build(source)`` in tasks.

    Each worker process builds the value once and caches it for the lifetime of the broadcast.
    """
    broadcast_var = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> T:
        if "built" not in broadcast_var.value:
            broadcast_var.value["built"] = build(broadcast_var.value["source"])
        return broadcast_var.value["built"]

    return get_or_build
