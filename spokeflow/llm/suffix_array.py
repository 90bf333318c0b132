"""A suffix array over the token ids of one shard, with vectorized multi-pattern search."""

import numpy as np

from spokeflow.llm.arrays import find_run_bounds


class SuffixArray:
    """A suffix array over positive ``tokens``; ``order`` holds the start positions of the sorted suffixes.

    Zero is a sentinel: it matches nothing, no suffix starts at it, and ``tokens`` must end with one.
    """

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.order = _sort_suffixes(tokens)

    def search(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching range of ``order`` for each slice of ``patterns`` given by ``starts`` and ``lengths``."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (depth < lengths))
            targets = patterns[starts[active] + depth]
            low[active] = self._bisect(low[active], high[active], depth, targets)
            high[active] = self._bisect(low[active], high[active], depth, targets + 1)
        return low, high

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """In each range of suffixes sharing ``depth`` leading tokens, find the first whose next token is >= the target."""
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            is_less = self.tokens[self.order[middle] + depth] < targets[active]
            low[active[is_less]], high[active[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
        return low


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort by prefix doubling, skipping sorted suffixes (Larsson and Sadakane, "Faster suffix sorting", 2007)."""
    size, order = len(tokens), np.flatnonzero(tokens)
    # Give each sentinel a unique rank below all suffix ranks, so that ties never extend past it.
    rank = np.arange(size)
    tied = np.arange(len(order))
    keys = tokens[order]
    depth = 1
    while tied.size:
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        starts, ends = find_run_bounds(keys[key_order])
        rank[suffixes] = size + np.repeat(tied[starts], ends - starts)
        tied = tied[np.repeat(ends - starts > 1, ends - starts)]
        keys = rank[order[tied]] * (2 * size) + rank[order[tied] + depth]
        depth *= 2
    return order
