"""Vectorised suffix array construction and search for one shard of words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallgrove.llm.arrays import run_start_mask

# Marks the end of a text. It matches no symbol, not even another separator, so matches never span texts.
SEPARATOR = -1


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array over ``symbols``.

    ``order`` lists the suffixes in ascending order. ``rank`` is each suffix's position in that order, shared by ties.
    """

    symbols: np.ndarray
    order: np.ndarray
    rank: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray, depth: int | None = None) -> SuffixArray:
        """Build by prefix doubling, re-sorting only the suffixes that are still tied (Larsson and Sadakane, 2007).

        ``symbols`` must end with a separator. If ``depth`` is given, suffixes are compared on that many symbols,
        so two have the same rank if and only if they share a prefix of that length.
        """
        size = len(symbols)
        depth = depth or size
        order = np.argsort(symbols)
        rank = np.empty(size, np.int64)
        unresolved = np.arange(size)
        is_group_start = run_start_mask(symbols[order]) | (symbols[order] == SEPARATOR)
        prefix_length = 1
        while True:
            rank[order[unresolved]] = np.maximum.accumulate(
                np.where(is_group_start, unresolved, 0)
            )
            unresolved = unresolved[~(is_group_start & np.roll(is_group_start, -1))]
            if len(unresolved) == 0 or prefix_length >= depth:
                return cls(symbols, order, rank)
            step = min(prefix_length, depth - prefix_length)
            tied = order[unresolved]
            keys = rank[tied] * size + rank[tied + step]
            key_order = np.argsort(keys)
            order[unresolved], is_group_start = tied[key_order], run_start_mask(
                keys[key_order]
            )
            prefix_length += step

    def search(
        self, patterns: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the longest prefix of each ``patterns[start : start + limit]`` that occurs in the shard.

        Returns its length and the range ``low .. high - 1`` of ``order`` that lists its occurrences. All
        ranges are narrowed together, with two binary searches per symbol.
        """
        length = np.zeros(len(starts), np.int64)
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        active, depth = np.flatnonzero(limits > 0), 0
        while len(active):
            targets = patterns[starts[active] + depth]
            lower_bound = self._first_at_least(
                targets, depth, low[active], high[active]
            )
            upper_bound = self._first_at_least(
                targets + 1, depth, lower_bound.copy(), high[active]
            )
            is_match = lower_bound < upper_bound
            active, depth = active[is_match], depth + 1
            length[active], low[active], high[active] = (
                depth,
                lower_bound[is_match],
                upper_bound[is_match],
            )
            active = active[limits[active] > depth]
        return length, low, high

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[mid] + depth] < targets[active]
            low[active] = np.where(is_below, mid + 1, low[active])
            high[active] = np.where(is_below, high[active], mid)
            active = active[low[active] < high[active]]
        return low
