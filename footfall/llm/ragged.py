"""Ragged arrays: variable-length rows in one flat array, to vectorise NumPy code across texts."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class Ragged:
    """A ragged array. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; the rows cover all values."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow list array. Null lists become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the given values and the same row offsets."""
        return Ragged(values, self.offsets)

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, indices: pa.Array | np.ndarray) -> "Ragged":
        """Select the rows at ``indices``, in that order."""
        return Ragged.from_lists(self.to_lists().take(indices))

    def join_rows(self, row_offsets: np.ndarray) -> "Ragged":
        """Concatenate the rows from each index in ``row_offsets`` up to the next into one row."""
        return Ragged(self.values, self.offsets[row_offsets])

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each row with a ufunc such as ``np.add``. Empty rows reduce to 0."""
        is_non_empty = self.lengths > 0
        result = np.zeros(len(self))
        result[is_non_empty] = ufunc.reduceat(
            self.values, self.offsets[:-1][is_non_empty], dtype=float
        )
        return result

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.keep(is_first[:-1]), np.diff(np.flatnonzero(is_first))

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Serialise each row as the raw bytes of its values."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def utf8_bytes(texts: pa.LargeStringArray) -> Ragged:
    """Return a zero-copy view of each text's UTF-8 bytes. The texts must not be null."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return Ragged(
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
