"""Vectorised byte-pair encoding (BPE) merges over many words, using an index of pair positions."""

import heapq
from itertools import pairwise

import numpy as np

from footfall.llm.ragged import Ragged

_NONE = -1


class MergeTable:
    """BPE merges as rows of token ids ``(left, right, merged)``, ranked by row index."""

    def __init__(self, merges: np.ndarray):
        merges = merges.astype(np.int64).reshape(-1, 3)
        creation_ranks = np.full(merges.max(initial=0) + 1, _NONE)
        np.maximum.at(creation_ranks, merges[:, 2], np.arange(len(merges)))
        if (creation_ranks[merges[:, :2]] >= np.arange(len(merges))[:, None]).any():
            raise ValueError("A merge uses a token that a later merge makes.")
        self.merges = merges.tolist()
        pair_keys = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(pair_keys)
        self._pairs = np.append(pair_keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NONE)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or -1 if the pair has no merge."""
        pair_keys = left << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(self._pairs[indices] == pair_keys, self._ranks[indices], _NONE)


def apply_merges(words: Ragged, table: MergeTable) -> Ragged:
    """Merge each word's single-character ids into token ids."""
    symbols = _PairIndex(words, table).merge_all()
    return words.with_values(symbols.astype(words.values.dtype)).keep(symbols != _NONE)


class _PairIndex:
    """The symbols of all words as linked lists, with an index of mergeable pair positions.

    Only ranks that occur are processed, in ascending order, and each merge is applied to all its
    positions in one step. Pairs created by a merge always have a higher rank, so one pass is
    enough. Pairs invalidated by a merge stay in the index and are dropped lazily when their rank
    is processed.
    """

    def __init__(self, words: Ragged, table: MergeTable):
        self.table = table
        # An extra sentinel position with no symbol is the neighbour of both ends of every word.
        sentinel = len(words.values)
        self.symbols = np.append(words.values.astype(np.int64), _NONE)
        self.before = np.arange(-1, sentinel)
        self.after = np.arange(1, sentinel + 2)
        self.before[words.offsets] = self.after[words.offsets - 1] = sentinel
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._list_pairs(np.arange(sentinel))

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the symbol at each position, or -1 if it was merged away."""
        while self.active_ranks:
            self._merge(heapq.heappop(self.active_ranks))
        return self.symbols[:-1]

    def _merge(self, rank: int) -> None:
        left, right, merged = self.table.merges[rank]
        left_pos = np.concatenate(self.positions.pop(rank))
        left_pos = left_pos[
            (self.symbols[left_pos] == left)
            & (self.symbols[self.after[left_pos]] == right)
        ]
        if not len(left_pos):
            return
        if left == right:
            left_pos = self._without_overlaps(np.unique(left_pos))
        right_pos = self.after[left_pos]
        next_pos = self.after[right_pos]
        self.symbols[left_pos], self.symbols[right_pos] = merged, _NONE
        self.after[left_pos], self.before[next_pos] = next_pos, left_pos
        self._list_pairs(np.concatenate([self.before[left_pos], left_pos]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of one symbol, keeping every second pair from the left."""
        index = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self.after[positions[:-1]] == positions[1:]
        )
        run_start = np.maximum.accumulate(np.where(overlaps_previous, 0, index))
        return positions[(index - run_start) % 2 == 0]

    def _list_pairs(self, positions: np.ndarray) -> None:
        """Add the pairs that start at ``positions`` to the index, grouped by rank."""
        ranks = self.table.ranks(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        order = np.argsort(ranks)
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=_NONE))
        bounds = pairwise([*starts.tolist(), len(positions)])
        for rank, (start, end) in zip(ranks[starts].tolist(), bounds):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.positions[rank].append(positions[start:end])
