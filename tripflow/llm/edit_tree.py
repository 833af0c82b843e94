"""Sequences of edits as linked nodes, compared without spelling them out."""

from __future__ import annotations

_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class EditTree:
    """Sequences of letters that share their common beginnings.

    A sequence is its last node.  A node knows its letter, a rolling hash of the whole
    sequence, and its ancestors 1, 2, 4, ... nodes back.
    """

    def __init__(self):
        self.letters, self.lengths, self.hashes = [""], [0], [0]
        self.above: list[list[int]] = [[]]

    def extend(self, node: int, letters: str) -> int:
        """The sequence of ``node`` followed by ``letters``."""
        for letter in letters:
            above = [node]
            while len(self.above[above[-1]]) >= len(above):
                above.append(self.above[above[-1]][len(above) - 1])
            self.letters.append(letter)
            self.lengths.append(self.lengths[node] + 1)
            self.hashes.append((self.hashes[node] * _BASE + ord(letter)) % _PRIME)
            self.above.append(above)
            node = len(self.letters) - 1
        return node

    def _first(self, node: int, length: int) -> int:
        """The first ``length`` letters of a sequence."""
        while self.lengths[node] > length:
            step = (self.lengths[node] - length).bit_length() - 1
            node = self.above[node][step]
        return node

    def spelled(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letters[node])
            node = self.above[node][0]
        return "".join(reversed(letters))

    def _same(self, a: int, b: int) -> bool:
        """Whether two sequences of one length are equal, letter by letter up to a shared node."""
        while a != b:
            if self.letters[a] != self.letters[b]:
                return False
            a, b = self.above[a][0], self.above[b][0]
        return True

    def precedes(self, a: int, b: int) -> bool:
        """Whether the first sequence comes before the second in ASCII order.

        The longest common prefix is found by halving steps over the hashes; equal hashes
        are checked, and sequences that collide are compared in full.
        """
        length = min(self.lengths[a], self.lengths[b])
        x, y = self._first(a, length), self._first(b, length)
        if self.hashes[x] == self.hashes[y]:
            if self._same(x, y):
                return self.lengths[a] < self.lengths[b]
            return self.spelled(a) < self.spelled(b)
        for step in reversed(range(len(self.above[x]))):
            if step < len(self.above[x]):
                up, across = self.above[x][step], self.above[y][step]
                if self.hashes[up] != self.hashes[across]:
                    x, y = up, across
        if self._same(self.above[x][0], self.above[y][0]):
            return self.letters[x] < self.letters[y]
        return self.spelled(a) < self.spelled(b)
