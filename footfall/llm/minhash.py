"""MinHash LSH banding and exact Jaccard comparison of candidate sets."""

import math
from typing import NamedTuple

import numpy as np

from footfall.llm.ragged import Ragged

_SEED = 20_011
_COLUMN_BATCH_SIZE = 4096


class Banding(NamedTuple):
    """LSH banding parameters.

    Two sets are candidates if all ``rows`` MinHash values match in at least one of ``bands`` bands.
    """

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}."
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def band_hashes(self, sets: Ragged) -> Ragged:
        """Compute one hash per band for each non-empty set. Different bands never share hashes."""
        rng = np.random.RandomState(_SEED)
        shape = (self.bands, self.rows)
        multipliers = rng.randint(2**32, size=shape, dtype=np.uint32) | np.uint32(1)
        weights = rng.randint(2**64, size=shape, dtype=np.uint64) | np.uint64(1)

        elements = sets.values.astype(np.uint32)
        permuted = np.empty_like(elements)
        hashes = np.zeros((len(sets), self.bands), np.uint64)
        for band, row in np.ndindex(shape):
            np.multiply(elements, multipliers[band, row], out=permuted)
            hashes[:, band] += (
                np.minimum.reduceat(permuted, sets.offsets[:-1]) * weights[band, row]
            )
        return Ragged(
            hashes.view(np.int64).ravel(), np.arange(len(sets) + 1) * self.bands
        )


def jaccard_matrix(sets: Ragged) -> np.ndarray:
    """Compute the pairwise Jaccard similarity matrix. Intended for a few hundred non-empty sets."""
    order = np.argsort(sets.values, kind="stable")
    is_repeat = np.concatenate([[False], np.diff(sets.values[order]) == 0, [False]])
    # Only elements that occur in more than one set get a column in the incidence matrix.
    is_shared = is_repeat[1:] | is_repeat[:-1]
    rows = np.repeat(np.arange(len(sets)), sets.lengths)[order[is_shared]]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    n_columns = columns.max(initial=-1) + 1

    intersection_sizes = np.zeros((len(sets), len(sets)))
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        intersection_sizes += incidence @ incidence.T
    np.fill_diagonal(intersection_sizes, sets.lengths)
    return intersection_sizes / (
        np.add.outer(sets.lengths, sets.lengths) - intersection_sizes
    )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
