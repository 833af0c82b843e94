"""Numbers by 64-bit key, looked up for millions of keys at once."""

from __future__ import annotations

import numpy as np


class KeyTable:
    """A hash table in plain arrays: a key that finds its place taken goes to the next, smaller array."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.levels = []
        while len(keys):
            bits = int(len(keys)).bit_length()
            at = self._place(keys, bits, len(self.levels))
            held, value = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits)
            held[at], value[at] = keys, values
            self.levels.append((bits, held, value))
            left = held[at] != keys
            keys, values = keys[left], values[left]

    @staticmethod
    def _place(keys: np.ndarray, bits: int, level: int) -> np.ndarray:
        factor = np.uint64((0x9E3779B97F4A7C15 + 2 * level * 0x632BE59BD9B4E019) % (1 << 64))
        return ((keys.view(np.uint64) * factor) >> np.uint64(64 - bits)).view(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, NaN where there is none."""
        values = np.full(len(keys), np.nan)
        left = None
        for level, (bits, held, value) in enumerate(self.levels):
            asked = keys if left is None else keys[left]
            at = self._place(asked, bits, level)
            found = held[at] == asked
            if left is None:
                values[found] = value[at[found]]
                left = np.flatnonzero(~found)
            else:
                values[left[found]] = value[at[found]]
                left = left[~found]
        return values
