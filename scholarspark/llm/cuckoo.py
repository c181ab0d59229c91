"""A cuckoo filter in numpy: set membership in two bytes a key, with deletions."""

from __future__ import annotations

import numpy as np

from scholarspark.llm.words import mix

SLOTS = 4
_MOVES = 500


class CuckooFilter:
    """Holds 16-bit marks of 64-bit keys in buckets of four.

    A key has two possible buckets, and either follows from the other and the mark, so
    marks can move to make room and can be taken out again. A key that was added is
    always found; one that was not is found with a chance of about 1 in 8,000.
    """

    def __init__(self, keys: int = 0, table: bytes | None = None):
        if table is None:
            buckets = 1 << max(4, int(np.ceil(np.log2(max(keys, 1) / SLOTS / 0.8))))
            self.table = np.zeros((buckets, SLOTS), np.uint16)
        else:
            self.table = np.frombuffer(table, np.uint16).reshape(-1, SLOTS).copy()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = mix(keys.astype(np.uint64))
        marks = np.maximum(keys >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        first = (keys & np.uint64(len(self.table) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(marks.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(keys)
        held = (self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])
        return held.any(axis=1)

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Add keys; returns those that found no room."""
        marks, first, second = self._places(keys)
        left = np.arange(len(marks))
        for bucket in (first, second):
            order = left[np.argsort(bucket[left], kind="stable")]
            at = bucket[order]
            turn = np.arange(len(at)) - np.searchsorted(at, at)
            free = np.sort(self.table[at] != 0, axis=1).sum(axis=1)
            fits = turn < SLOTS - free
            # The n-th newcomer of a bucket takes its n-th free slot.
            slots = np.argsort(self.table[at[fits]] != 0, axis=1, kind="stable")
            self.table[at[fits], slots[np.arange(fits.sum()), turn[fits]]] = marks[order[fits]]
            left = order[~fits]
        random = np.random.default_rng(len(left))
        return np.array([keys[k] for k in left if not self._push(marks[k], second[k], random)], dtype=keys.dtype)

    def _push(self, mark: np.uint16, bucket: int, random: np.random.Generator) -> bool:
        path = []
        for slot in random.integers(0, SLOTS, _MOVES):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
            path.append((bucket, slot, self.table[bucket, slot]))
            self.table[bucket, slot], mark = mark, self.table[bucket, slot]
            bucket = int(self._other(np.array([bucket]), np.array([mark], np.uint16))[0])
        for bucket, slot, mark in reversed(path):  # no room: put every mark back
            self.table[bucket, slot] = mark
        return False

    def remove(self, keys: np.ndarray) -> np.ndarray:
        """Take out one mark per key; returns the keys that were not held."""
        missing = []
        for key, mark, *places in zip(keys, *self._places(keys)):
            for bucket in places:
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break
            else:
                missing.append(key)
        return np.array(missing, dtype=keys.dtype)

    def to_bytes(self) -> bytes:
        return self.table.tobytes()
