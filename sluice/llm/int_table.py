"""A hash table from integers to integers that is read an array at a time."""

from __future__ import annotations

import numpy as np

EMPTY = -1


class IntTable:
    """Maps distinct non-negative int64 keys to int32 values; ``get`` gives ``missing`` for other keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int = EMPTY):
        bits = max(4, int(len(keys)).bit_length() + 1)
        self._shift, self._mask, self._missing = np.uint64(64 - bits), (1 << bits) - 1, missing
        self._keys = np.full(1 << bits, EMPTY, np.int64)
        self._values = np.full(1 << bits, missing, np.int32)
        keys, values = np.asarray(keys, np.int64), np.asarray(values, np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = self._keys[slot] == EMPTY
            self._keys[slot[free]] = keys[free]
            placed = self._keys[slot] == keys
            self._values[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + 1) & self._mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        keys = np.ascontiguousarray(keys, np.int64)
        slot = self._slot(keys)
        held = self._keys[slot]
        out = np.where(held == keys, self._values[slot], self._missing)
        todo = np.nonzero((held != keys) & (held != EMPTY))
        slot = slot[todo]
        while len(slot):
            slot = (slot + 1) & self._mask
            held, wanted = self._keys[slot], keys[todo]
            hit = held == wanted
            out[tuple(t[hit] for t in todo)] = self._values[slot[hit]]
            on = ~hit & (held != EMPTY)
            todo, slot = tuple(t[on] for t in todo), slot[on]
        return out
