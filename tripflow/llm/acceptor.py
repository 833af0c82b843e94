"""Minimised acceptors of word lists, and their composition with one edit between them."""

from __future__ import annotations

from collections.abc import Iterator


class Acceptor:
    """The smallest automaton without cycles that accepts a sorted list of distinct words.

    A state is a number; its arcs map a letter to the next state and to the count of
    accepted words that come before those behind the arc.  So a path through the automaton
    adds up to the place of its word in the list, and no word is spelled out.
    """

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self._sizes: list[int] = []
        self._known: dict[tuple, int] = {}
        path: list[tuple[bool, dict[str, int]]] = [(False, {})]
        letters: list[str] = []
        for word in words:
            shared = 0
            for shared, (a, b) in enumerate(zip(word, letters)):
                if a != b:
                    break
            else:
                shared = min(len(word), len(letters))
            self._close(path, letters, shared)
            path += [(False, {}) for _ in word[shared:]]
            letters += word[shared:]
            path[-1] = (True, path[-1][1])
        self._close(path, letters, 0)
        self.start = self._state(*path[0])
        del self._known

    def _close(self, path: list, letters: list[str], length: int) -> None:
        """Makes states of the end of the current path; no later word passes through them."""
        while len(letters) > length:
            state = self._state(*path.pop())
            path[-1][1][letters.pop()] = state

    def _state(self, final: bool, following: dict[str, int]) -> int:
        key = (final, *following.items())
        if key not in self._known:
            arcs, before = {}, int(final)
            for letter, state in following.items():
                arcs[letter] = (state, before)
                before += self._sizes[state]
            self._known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
            self._sizes.append(before)
        return self._known[key]


def _alike(left: Acceptor, right: Acceptor, p: int, q: int, a: int, b: int, but: str = "") -> Iterator[tuple[int, int]]:
    """Places of words with equal endings behind two states; ``but`` is a letter that they don't begin with."""
    if left.final[p] and right.final[q]:
        yield a, b
    found = [(p, q, a, b)]
    while found:
        p, q, a, b = found.pop()
        arcs, others = left.arcs[p], right.arcs[q]
        for letter in arcs if len(arcs) <= len(others) else others:
            if letter != but and letter in arcs and letter in others:
                (p2, a2), (q2, b2) = arcs[letter], others[letter]
                a2, b2 = a + a2, b + b2
                if left.final[p2] and right.final[q2]:
                    yield a2, b2
                found.append((p2, q2, a2, b2))
        but = ""


def one_edit_apart(left: Acceptor, right: Acceptor) -> Iterator[tuple[int, int]]:
    """Places of all word pairs that differ by one inserted, deleted or replaced letter.

    Both automata read the same letters until the edit, which stands where the words first
    differ; so each pair is accepted by one path alone.
    """
    found = [(left.start, right.start, 0, 0)]
    while found:
        p, q, a, b = found.pop()
        arcs, others = left.arcs[p], right.arcs[q]
        for letter, (p2, a2) in arcs.items():
            yield from _alike(left, right, p2, q, a + a2, b, letter)
            for other, (q2, b2) in others.items():
                if letter != other:
                    yield from _alike(left, right, p2, q2, a + a2, b + b2)
                else:
                    found.append((p2, q2, a + a2, b + b2))
        for letter, (q2, b2) in others.items():
            yield from _alike(left, right, p, q2, a, b + b2, letter)
