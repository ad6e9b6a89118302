"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Each pass finds the maximum length at which unmarked windows still match, and marks all tiles of
that length. Matching window pairs are never enumerated, so the cost is linear in the text length
even if both sequences are highly repetitive, as numeric tables are.
"""

from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

# Rolling hash parameters: a Mersenne prime modulus and an arbitrary smaller base.
_MODULUS = 2**61 - 1
_HASH_BASE = 1_000_000_007


class Tile(NamedTuple):
    """A contiguous run of tokens common to two sequences."""

    item_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    item: list[int], text: list[int], min_match: int
) -> list[Tile]:
    """Cover ``item`` with matches of at least ``min_match`` tokens from ``text``, longest first.

    No token of either sequence is used twice, and matches may occur in any order. Ties in length
    are broken by the earliest position in the item, then in the text.
    """
    sequences = (_MarkableTokens(item), _MarkableTokens(text))
    tiles = []
    length = min(len(item), len(text))
    while length >= min_match:
        tiles += _mark_tiles(*sequences, length)
        length = _longest_match_length(*sequences, range(min_match, length))
    return tiles


class _MarkableTokens:
    """A token sequence that marks the tokens already covered by a tile."""

    def __init__(self, tokens: list[int]):
        # Marked tokens are set to None.
        self.free: list[int | None] = list(tokens)
        hashes = accumulate(
            tokens, lambda acc, token: (acc * _HASH_BASE + token) % _MODULUS
        )
        self._prefix_hashes = [0, *hashes]

    def windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the start index and Karp-Rabin hash of every window of unmarked tokens."""
        base_power = pow(_HASH_BASE, length, _MODULUS)
        run_length = 0
        for end, token in enumerate(self.free, 1):
            run_length = 0 if token is None else run_length + 1
            if run_length >= length:
                shifted_prefix = self._prefix_hashes[end - length] * base_power
                yield end - length, (
                    self._prefix_hashes[end] - shifted_prefix
                ) % _MODULUS

    def is_occluded(self, start: int, length: int) -> bool:
        """Return whether a tile overlaps the window.

        No existing tile is shorter than the window, so checking both ends is sufficient.
        """
        return self.free[start] is None or self.free[start + length - 1] is None

    def mark(self, start: int, length: int) -> None:
        self.free[start : start + length] = [None] * length


def _longest_match_length(
    item: _MarkableTokens, text: _MarkableTokens, lengths: range
) -> int:
    """Binary search ``lengths`` for the longest at which unmarked item and text windows share a hash.

    Returns ``lengths.start - 1`` if there is no match.
    """

    def has_no_match(length: int) -> bool:
        item_hashes = {window_hash for _, window_hash in item.windows(length)}
        return not item_hashes or item_hashes.isdisjoint(
            window_hash for _, window_hash in text.windows(length)
        )

    return lengths.start - 1 + bisect_left(lengths, True, key=has_no_match)


def _mark_tiles(
    item: _MarkableTokens, text: _MarkableTokens, length: int
) -> Iterator[Tile]:
    """Mark and yield a tile for each unmarked item window and its earliest unmarked text match."""
    item_windows = list(item.windows(length))
    text_starts_by_hash = {window_hash: deque() for _, window_hash in item_windows}
    for text_start, window_hash in text.windows(length):
        if window_hash in text_starts_by_hash:
            text_starts_by_hash[window_hash].append(text_start)

    for item_start, window_hash in item_windows:
        candidate_starts = text_starts_by_hash[window_hash]
        while candidate_starts and text.is_occluded(candidate_starts[0], length):
            candidate_starts.popleft()
        for text_start in (
            () if item.is_occluded(item_start, length) else candidate_starts
        ):
            item_tokens = item.free[item_start : item_start + length]
            if item_tokens == text.free[text_start : text_start + length]:
                item.mark(item_start, length)
                text.mark(text_start, length)
                yield Tile(item_start, text_start, length)
                break
