"""A minimal perfect hash: distinct keys to the numbers 0 to n-1, in a few bits per key."""

from __future__ import annotations

import numpy as np

#: Bits of a level per key that reaches it. More bits settle more keys at once.
SPREAD = 2


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """A fresh pseudo-random place below ``size`` for each key and level."""
    x = keys + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Levels of bits: a key settles at the first level where it has a place to itself.

    Its number is the count of set bits before that place, over all levels.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.before = np.cumsum(bits) - bits

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """For distinct 64-bit keys; equal keys can't be told apart and raise an error."""
        if len(np.unique(keys)) != len(keys):
            raise ValueError("keys must be distinct")
        sizes, levels = [], []
        while len(keys):
            size = SPREAD * len(keys) + 1
            places = _places(keys, len(sizes), size)
            alone = np.bincount(places, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[places]]
        bits = np.concatenate(levels) if levels else np.zeros(0, bool)
        return cls(np.array(sizes, np.int64), bits.astype(np.int64))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; any number, or -1, for a key that was not built in."""
        numbers = np.full(len(keys), -1, np.int64)
        open_keys = np.arange(len(keys))
        for level, size in enumerate(self.sizes.tolist()):
            if not len(open_keys):
                break
            at = self.starts[level] + _places(keys[open_keys], level, size)
            settled = self.bits[at] == 1
            numbers[open_keys[settled]] = self.before[at[settled]]
            open_keys = open_keys[~settled]
        return numbers
