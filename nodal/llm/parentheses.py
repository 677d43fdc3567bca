"""A tree held as balanced parentheses: each node opens one, holds its children, and closes it."""

from __future__ import annotations

import numpy as np

_BLOCK = 64


class BalancedParentheses:
    """Finds where the subtree of a node ends, over blocks of parentheses.

    ``signs`` has 1 for an opening and -1 for a closing parenthesis. The excess
    at a position is the number of parentheses still open after it. A binary
    tree holds the least excess of each block and of each pair of blocks below
    it, so a search skips blocks that cannot hold what it looks for.
    """

    def __init__(self, signs: np.ndarray) -> None:
        self.signs = signs
        self.opens = np.flatnonzero(signs > 0)
        excess = np.cumsum(signs, dtype=np.int64)
        blocks = -(-len(signs) // _BLOCK)
        beyond = len(signs) + 1
        self._blocks = np.full(blocks * _BLOCK, beyond, np.int64)
        self._blocks[: len(signs)] = excess
        self._blocks = self._blocks.reshape(blocks, _BLOCK)
        self._leaves = 1 << (blocks - 1).bit_length()
        self._least = np.full(2 * self._leaves, beyond, np.int64)
        self._least[self._leaves : self._leaves + blocks] = self._blocks.min(axis=1)
        level = self._leaves
        while level > 1:
            self._least[level // 2 : level] = self._least[level : 2 * level].reshape(-1, 2).min(axis=1)
            level //= 2

    def _first_below(self, block: np.ndarray, target: np.ndarray, after: np.ndarray) -> np.ndarray:
        """First place in each block, past ``after``, whose excess is below the target; -1 if there is none."""
        found = (self._blocks[block] < target[:, None]) & (np.arange(_BLOCK) > after[:, None])
        return np.where(found.any(axis=1), found.argmax(axis=1), -1)

    def closings(self) -> np.ndarray:
        """Position of the closing parenthesis of every node, in preorder."""
        block, offset = np.divmod(self.opens, _BLOCK)
        target = self._blocks[block, offset]
        place = self._first_below(block, target, offset)
        out = block * _BLOCK + place
        far = np.flatnonzero(place < 0)
        at, target = block[far] + self._leaves, target[far]
        # Climb until a block range to the right reaches below the target, then go down to its first such block.
        climbing = np.arange(len(far))
        while len(climbing):
            here = at[climbing]
            turns = (here % 2 == 0) & (self._least[here | 1] < target[climbing])
            at[climbing] = np.where(turns, here + 1, here // 2)
            climbing = climbing[~turns]
        while (at < self._leaves).any():
            inner = at < self._leaves
            left = 2 * at
            at = np.where(inner, left + (self._least[np.where(inner, left, 0)] >= target), at)
        block = at - self._leaves
        out[far] = block * _BLOCK + self._first_below(block, target, np.full(len(far), -1))
        return out
