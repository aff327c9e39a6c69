"""Trees as balanced parentheses, with range min-max blocks for navigation."""

from __future__ import annotations

import numpy as np

BLOCK = 64                # parentheses of a block


class Parentheses:
    """``steps``: 1 for an opening and -1 for a closing parenthesis, in depth-first
    order.  The nodes of a subtree lie between a node's two parentheses."""

    def __init__(self, steps: np.ndarray):
        self.steps = steps
        self.opens = np.flatnonzero(steps > 0)
        excess = np.cumsum(steps)
        blocks = 1 << max(0, int(np.ceil(np.log2(max(1, -(-len(steps) // BLOCK))))))
        self.excess = np.full(blocks * BLOCK, np.iinfo(np.int64).max)
        self.excess[:len(excess)] = excess
        # least[level][k]: the smallest excess in 2 ** level neighbouring blocks.
        self.least = [self.excess.reshape(-1, BLOCK).min(1)]
        while len(self.least[-1]) > 1:
            self.least.append(self.least[-1].reshape(-1, 2).min(1))

    def _within_block(self, start: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The first place from ``start`` to the end of its block where the excess is
        ``wanted``, or -1."""
        found, open_ones = np.full(len(start), -1), np.arange(len(start))
        at = start.copy()
        while len(open_ones):
            hit = self.excess[at[open_ones]] == wanted[open_ones]
            found[open_ones[hit]] = at[open_ones[hit]]
            open_ones = open_ones[~hit]
            at[open_ones] += 1
            open_ones = open_ones[at[open_ones] % BLOCK != 0]
        return found

    def closes(self) -> np.ndarray:
        """For each opening parenthesis the place of the closing one: the next place
        with an excess one lower, sought in its block, then up and down the blocks."""
        wanted = self.excess[self.opens] - 1
        close = self._within_block(self.opens, wanted)
        far = np.flatnonzero(close < 0)
        if len(far):
            target, node, level = wanted[far], self.opens[far] // BLOCK, np.zeros(len(far), int)
            rising = np.arange(len(far))
            height = 0
            while len(rising):  # to the first later neighbour that reaches the excess
                left = node[rising] % 2 == 0
                hit = left & (self.least[height][np.minimum(node[rising] + 1, len(self.least[height]) - 1)] <= target[rising])
                node[rising[hit]] += 1
                level[rising[hit]] = height
                rising = rising[~hit]
                node[rising] //= 2
                height += 1
            for height in range(len(self.least) - 1, 0, -1):
                at = np.flatnonzero(level == height)
                node[at] *= 2
                node[at] += self.least[height - 1][node[at]] > target[at]
                level[at] -= 1
            close[far] = self._within_block(node * BLOCK, target)
        return close

    def leaf_pairs(self) -> np.ndarray:
        """Places of opening parentheses that are closed at once."""
        return np.flatnonzero((self.steps[:-1] > 0) & (self.steps[1:] < 0))
