"""A minimal perfect hash over distinct 128-bit digests, with numpy."""

from __future__ import annotations

import numpy as np

from scholarspark.llm.words import mix


class NodeSlots:
    """Gives each of n distinct digests its own slot from 0 to n - 1.

    Every level hashes the digests left over into a bit array. Those alone in their place
    stay there, and the rest go on to the next level. A slot is the number of places taken
    before it. Each slot remembers its digest, so a digest that is not in the table is
    told from one that is.
    """

    def __init__(self, digests: np.ndarray):
        self.levels, self.before, left, taken = [], [], digests, 0
        while len(left):
            size = 2 * len(left)
            place = self._place(left, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            self.levels.append(alone)
            self.before.append(taken + np.cumsum(alone) - alone)
            taken += int(alone.sum())
            left = left[~alone[place]]
        self.digests = np.zeros_like(digests)
        self.digests[self._slots(digests)] = digests

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64(0x9E3779B97F4A7C15 * (level + 1) & (2**64 - 1))
        return (mix(digests["a"] + seed ^ mix(digests["b"] + seed)) % np.uint64(size)).astype(np.int64)

    def _slots(self, digests: np.ndarray) -> np.ndarray:
        slots = np.zeros(len(digests), np.int64)
        left = np.arange(len(digests))
        for level, (alone, before) in enumerate(zip(self.levels, self.before)):
            place = self._place(digests[left], level, len(alone))
            here = alone[place]
            slots[left[here]] = before[place[here]]
            left = left[~here]
        return slots

    def find(self, digests: np.ndarray) -> np.ndarray:
        """Slot of each digest; -1 for one that is not in the table."""
        if not len(self.digests):
            return np.full(len(digests), -1)
        slots = self._slots(digests)
        return np.where(self.digests[slots] == digests, slots, -1)
