"""Exact token counts under a unigram vocabulary, without building any token.

An Aho-Corasick automaton enumerates every vocabulary piece that ends at each
character of a word; dynamic programming carries the best score and its number of
pieces along the word.  Ties follow the tokenizers library: of equal scores, the one
whose last piece starts first stays.  A character that is no piece by itself costs ten
more than the worst piece and counts as its bytes, or one for each run of them if the
vocabulary has no byte pieces.

Words are split at white space and marked by a leading ``▁``, as in T5 and XLM-R, so a
text's count is the sum over its words and each distinct word is solved once per task.

Defined results: null, empty and blank texts have 0 tokens; repeated documents count
alike; an empty table gives an empty result.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripflow.llm.batches import by_text
from tripflow.llm.words import unicode_words

MARK = "▁"
UNKNOWN_PENALTY = 10.0
#: Distinct words whose counts a task remembers; at the limit it starts anew.
REMEMBERED_WORDS = 1_000_000


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces with their log-probabilities."""

    pieces: tuple[tuple[str, float], ...]
    byte_pieces: bool

    @classmethod
    def ranked(cls, pieces: list[str]) -> UnigramVocabulary:
        """From pieces in order of frequency, scored by Zipf's law."""
        scored = [(piece, -float(np.log(rank))) for rank, piece in enumerate(pieces, 1)]
        return cls(tuple(scored), "<0x00>" in pieces and "<0xFF>" in pieces)


class Counter:
    """Solves words under one vocabulary and remembers their counts."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self.matcher = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self.matcher.add_word(piece, (len(piece), score))
        self.matcher.make_automaton()
        self.unknown = min(score for _, score in vocabulary.pieces) - UNKNOWN_PENALTY
        self.byte_pieces = vocabulary.byte_pieces
        self.known: dict[str, int] = {}

    def solve(self, word: str) -> int:
        """Pieces of the best segmentation of one marked word."""
        scores, counts, unknown = [0.0], [0], [False]
        matches = self.matcher.iter(word)
        at, match = next(matches, (-1, None))
        for end, character in enumerate(word):
            best = start = None
            size = 0
            while at == end:
                size, score = match
                score += scores[end + 1 - size]
                if best is None or score > best:
                    best, start = score, end + 1 - size
                at, match = next(matches, (-1, None))
            # Shorter pieces come later, so the last one tells if the character is a piece.
            if size != 1 and (best is None or scores[end] + self.unknown > best):
                scores.append(scores[end] + self.unknown)
                more = len(character.encode("utf-8", "replace")) if self.byte_pieces else 1 - unknown[end]
                counts.append(counts[end] + more)
                unknown.append(True)
            else:
                scores.append(best)
                counts.append(counts[start] + 1)
                unknown.append(False)
        return counts[-1]

    def _marked(self, word: str) -> int:
        """A word gets a mark unless it has one; each further mark begins a word of its own."""
        if MARK not in word:
            return self.solve(MARK + word)
        first, *rest = word.split(MARK)
        return sum(self.solve(MARK + part) for part in ([first] if first else []) + rest)

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text."""
        split = [unicode_words(text) for text in texts]
        new = set(itertools.chain.from_iterable(split)).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = set(itertools.chain.from_iterable(split))
        self.known.update((word, self._marked(word)) for word in new)
        return [sum(map(self.known.__getitem__, words)) for words in split]


def token_counts(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(vocabulary)
        for batch in by_text(batches):
            counts = pa.array(counter.count(batch.column("text").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), counts], ["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long")
