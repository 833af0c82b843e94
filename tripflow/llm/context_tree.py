"""Context-tree weighting over bytes, each byte decomposed into eight binary decisions.

A decision is named by the bits of the byte before it.  For every context of up to
``DEPTH`` preceding bytes and every decision, a Krichevsky-Trofimov estimator counts
zeros and ones.  The probability of the counts under a context is weighted half by its
own estimator and half by the product over the contexts one byte longer; after
learning, these weights tell how far each depth is to be trusted for each decision.

The counts of all contexts follow from the counts of (context, next byte) at full depth.
Keys of these have the latest byte first, so that all contexts that end in the same three
bytes form one range of keys: a subtree that one task weights on its own.  What subtrees
hand up is summed by shorter context, which gives the crown of the tree.
"""

from __future__ import annotations

import numpy as np

DEPTH = 5
ROOT_DEPTH = 3


def gram_keys(stream: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Keys of the bytes at some places: the ``DEPTH`` bytes before each, latest first, then the byte."""
    keys = np.zeros(len(at), np.int64)
    for back in (*range(1, DEPTH + 1), 0):
        keys = keys << 8 | stream[at - back]
    return keys


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for positive numbers, by Stirling's series."""
    shifted = x + 7
    below = np.log(x)
    for k in range(1, 7):
        below += np.log(x + k)
    series = (1 / 12 - (1 / 360 - 1 / 1260 / shifted**2) / shifted**2) / shifted
    return (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi) + series - below


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability of so many zeros and ones under the Krichevsky-Trofimov estimator."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


class Level:
    """The decisions of one bit place in all contexts of one depth."""

    def __init__(self, names: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None):
        self.names, self.zeros, self.ones = names, zeros, ones
        own = log_kt(zeros, ones)
        #: Log of the odds of this depth's estimator against all longer contexts.
        self.odds = None if longer is None else own - longer
        self.weighted = own if longer is None else np.logaddexp(own, longer) - np.log(2)

    def handed_up(self) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
        """What makes the level one byte up, and the place there of each decision here."""
        names, up = np.unique((self.names >> 16 << 8) | (self.names & 255), return_inverse=True)
        return (names, *(np.bincount(up, w, len(names)) for w in (self.zeros, self.ones, self.weighted))), up

    def shorter(self) -> tuple[Level, np.ndarray]:
        """The level one byte up, and the place there of each decision here."""
        parts, up = self.handed_up()
        return Level(*parts), up

    def mixed(self, at: np.ndarray, bit: np.ndarray, longer: np.ndarray | None, known: np.ndarray | None) -> np.ndarray:
        """Probability of each bit, mixed with that of the longer contexts where those are known."""
        zeros, ones = self.zeros[at], self.ones[at]
        own = (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1)
        if longer is None:
            return own
        trust = 1 / (1 + np.exp(-np.clip(self.odds[at], -500, 500)))
        return np.where(known, trust * own + (1 - trust) * longer, own)


def _bottom(keys: np.ndarray, counts: np.ndarray, place: int) -> tuple[Level, np.ndarray, np.ndarray]:
    """The deepest level of one bit place, where each key is in it, and each key's bit."""
    byte = keys & 255
    bit = (byte >> (7 - place) & 1).astype(bool)
    names, at = np.unique((keys >> 8 << 8) | (1 << place) | (byte >> (8 - place)), return_inverse=True)
    zeros, ones = (np.bincount(at, counts * side, len(names)) for side in (~bit, bit))
    return Level(names, zeros, ones, None), at, bit


def handed_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """What whole subtrees add to the decisions one byte above their roots.

    Names, zeros, ones and the weighted log-probability of the longer contexts.
    """
    parts = []
    for place in range(8):
        level = _bottom(keys, counts, place)[0]
        for _ in range(DEPTH - ROOT_DEPTH):
            level = level.shorter()[0]
        parts.append(level.handed_up()[0])
    return tuple(map(np.concatenate, zip(*parts)))


class Crown:
    """The tree above the subtrees; at most 65,536 contexts of 255 decisions, whatever the corpus."""

    def __init__(self, names: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray):
        order = np.argsort(names)
        self.levels = [Level(names[order], zeros[order], ones[order], longer[order])]
        for _ in range(ROOT_DEPTH - 1):
            self.levels.append(self.levels[-1].shorter()[0])


def log_probabilities(keys: np.ndarray, counts: np.ndarray, crown: Crown) -> np.ndarray:
    """Base-10 logarithm of each key's byte given its context, for the keys of whole subtrees.

    A key may have a count of zero: it is scored, not learned from.
    """
    total = np.zeros(len(keys))
    for place in range(8):
        level, at, bit = _bottom(keys, counts, place)
        p = level.mixed(at, bit, None, None)
        for depth in range(DEPTH - 1, -1, -1):
            known = (level.zeros + level.ones)[at] > 0
            if depth >= ROOT_DEPTH:
                level, up = level.shorter()
                at = up[at]
            else:
                names = (level.names[at] >> 16 << 8) | (level.names[at] & 255)
                level = crown.levels[ROOT_DEPTH - 1 - depth]
                at = np.searchsorted(level.names, names)
            p = level.mixed(at, bit, p, known)
        total += np.log10(p)
    return total
