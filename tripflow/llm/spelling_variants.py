"""Spelling variants: which words differ by one letter, and which form each probably stands for.

The vocabulary is composed with a one-edit transducer and with itself again, as minimised
acceptors (see ``acceptor``).  The composition is cut at its first states: words one edit apart
share either their first or their last ``HEAD`` letters, so each beginning, read forwards or
backwards, is a part of its own.  A part with very many words is dealt out in slices, and each
pair of slices is composed, so that nothing depends on how words begin.

Defined results: a null text has no words; equal texts count each time; an empty table or
one without a frequent word gives an empty result.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.acceptor import Acceptor, one_edit_apart
from tripflow.llm.batches import by_text
from tripflow.llm.stage import staged

HEAD = 3
#: A word needs this many letters; only then do all pairs share a beginning or an end.
MIN_LETTERS = 2 * HEAD
MIN_COUNT = 5
#: How many times as frequent a word's form must be.
FORM_RATIO = 5
SLICE_WORDS = 20_000
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 1_000_000
#: Latin-1 bytes as letters (A-Z in lower case) or as blanks.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """Runs of the letters A-Z, a-z and U+00C0 to U+00FF in Latin-1, with A-Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words that are long and frequent enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> Iterator[pa.RecordBatch]:
            rows = ((word.decode("latin-1"), n) for word, n in counts.items() if len(word) >= MIN_LETTERS)
            while part := list(itertools.islice(rows, 50_000)):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part)], ["word", "n"])
            counts.clear()

        for batch in by_text(batches):
            for text in batch.column("text"):
                counts.update(letter_runs(text.as_py()))
            if len(counts) > HELD_WORDS:
                yield from flush()
        yield from flush()

    counted = docs.select("text").mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)


def _parts(words: DataFrame) -> DataFrame:
    """Each word under its first and its last letters, in every pair of slices that it belongs to."""
    ends = F.array(
        *(
            F.struct(F.lit(back).alias("back"), F.substring(spelled, 1, HEAD).alias("head"), spelled.alias("spelled"))
            for back, spelled in ((False, F.col("word")), (True, F.reverse("word")))
        )
    )
    ends = words.select("word", "n", F.inline(ends))
    sizes = ends.groupBy("back", "head").agg(F.ceil(F.count("*") / SLICE_WORDS).alias("slices"))
    cut = ends.join(sizes, ["back", "head"]).withColumn("slice", F.pmod(F.xxhash64("word"), "slices"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))
    return cut.select("*", other.alias("other")).select(
        "back",
        "head",
        F.least("slice", "other").alias("low"),
        F.greatest("slice", "other").alias("high"),
        (F.col("slice") > F.least("slice", "other")).alias("right"),
        "spelled",
        "word",
        "n",
    )


def _near_in_part(key: tuple, rows: list[tuple]) -> Iterator[tuple[str, int, int, str]]:
    """For each word of a part: its near words there, and the most frequent of them with its count."""
    back, _, low, high = key
    left = [row for row in rows if not row[0]]
    right = [row for row in rows if row[0]] if low != high else left
    if not left or not right or len(left) + len(right) < 3:
        return
    first = Acceptor([spelled for _, spelled, _, _ in left])
    second = first if right is left else Acceptor([spelled for _, spelled, _, _ in right])
    found: dict[str, tuple[int, int, str]] = {}
    for a, b in one_edit_apart(first, second):
        (_, _, word, n), (_, _, near, near_n) = left[a], right[b]
        # Pairs that also begin alike are found forwards.
        if back and word[:HEAD] == near[:HEAD]:
            continue
        both = [(word, near, near_n)] if right is left else [(word, near, near_n), (near, word, n)]
        for one, other, count in both:
            held, most, form = found.get(one, (0, 0, ""))
            if count > most or count == most and other < form:
                most, form = count, other
            found[one] = (held + 1, most, form)
    for word, (held, most, form) in found.items():
        yield word, held, most, form


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, and of its near words the most frequent: ``near`` and ``near_count``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        parts = itertools.groupby(rows, key=lambda row: row[:4])
        found = (near for key, part in parts for near in _near_in_part(key, [row[4:] for row in part]))
        while some := list(itertools.islice(found, 50_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some)], ["word", "n_near", "near_count", "near"])

    key = ["back", "head", "low", "high"]
    parts = _parts(words).repartition(*key).sortWithinPartitions(*key, "right", "spelled")
    found = parts.mapInArrow(run, "word string, n_near long, near_count long, near string")
    best = F.min(F.struct((-F.col("near_count")).alias("rank"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_count")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follows ``word`` to ``form`` to the last; each round doubles the steps taken.

    A form is at least ``FORM_RATIO`` times as frequent, so a chain has few links and no ring.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        next_step = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = reached.join(next_step, "root", "left")
        reached = staged(
            joined.select("word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")),
            "word-roots",
        )
        if reached.filter("moved").isEmpty():
            return reached.drop("moved")
        reached = reached.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word with its form and root.

    ``word``, ``form`` (the most frequent near word, if it is ``FORM_RATIO`` times as frequent),
    ``root`` (the end of the chain of forms), ``n``, ``n_near`` and ``form_n``.
    """
    words = staged(word_counts(docs), "vocabulary")
    far_more = F.col("near_count") >= FORM_RATIO * F.col("n")
    found = staged(
        words.join(near_words(words), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(far_more, F.col("near")).alias("form"),
            F.when(far_more, F.col("near_count")).alias("form_n"),
        ),
        "near-words",
    )
    roots = _roots(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
