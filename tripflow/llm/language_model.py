"""Scoring documents by context-tree weighting, beside a unigram model of words.

A text is its words in lower case (A-Z), each followed by a space but the last, then an
end mark.  Every byte is predicted from the few before it; see ``context_tree``.
The base score takes each word, and the end as one more, by its count among all learned
words.  Scores are base-10 logarithms of the probability of the whole text.

Both models are statistics per key (a word, or a byte with its context), and both need
them for every key of every document.  The most frequent keys, a fixed number of them,
are sent to all tasks and cover nearly all of a text.  For the others, tasks write one
row per document and key, and a join on the key brings the statistics.  So nothing is
left out, and what is sent does not grow with the corpus.

Defined results: null and blank texts consist of the end alone; each of several rows
with one ``doc_id`` is scored as a document; with nothing to learn from, the tree gives
each byte 1/256; an empty table gives an empty result.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm import context_tree as tree
from tripflow.llm.batches import by_text
from tripflow.llm.key_table import KeyTable
from tripflow.llm.stage import staged
from tripflow.llm.words import python_words

#: Keys of each kind that are sent to every task, 16 to 32 bytes each there.
SENT_KEYS = 1 << 20
#: Distinct keys that a task holds before it passes their counts on.
HELD_KEYS = 1 << 21
#: Keys that a group of subtrees has on average; a task weights one group at a time.
GROUP_KEYS = 1 << 16
WORD, BYTE = 0, 1
END = b"\n"


class Batch:
    """The words and the predicted bytes of some texts, as keys with the text each is in."""

    def __init__(self, texts: list[str | None]):
        split = [python_words(t) for t in texts]
        self.n_words = np.array([len(w) for w in split], np.int64)
        flat = itertools.chain.from_iterable(split)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, flat), np.uint64, int(self.n_words.sum()))
        places = np.arange(len(texts), dtype=np.int32)
        self.words, self.word_text = hashes.view(np.int64), np.repeat(places, self.n_words)
        bodies = [b" ".join(words) + END for words in split]
        start = END * tree.DEPTH
        stream = np.frombuffer(start + start.join(bodies), np.uint8)
        lengths = np.array([len(b) for b in bodies], np.int64)
        self.byte_text = np.repeat(places, lengths)
        self.bytes = tree.gram_keys(stream, np.arange(len(self.byte_text)) + tree.DEPTH * (self.byte_text + 1))


class Tally:
    """Counts by key, merged as they come."""

    def __init__(self):
        self.keys, self.learned, self.seen = [], [], []

    def add(self, keys: np.ndarray, learn: np.ndarray) -> None:
        for part, learned in ((keys[learn], 1), (keys[~learn], 0)):
            names, counts = np.unique(part, return_counts=True)
            self.keys.append(names)
            self.learned.append(counts * learned)
            self.seen.append(counts)

    def merge(self) -> int:
        """Adds up equal keys; returns how many are distinct."""
        names, at = np.unique(np.concatenate(self.keys), return_inverse=True)
        self.learned, self.seen = (
            [np.bincount(at, np.concatenate(c), len(names)).astype(np.int64)] for c in (self.learned, self.seen)
        )
        self.keys = [names]
        return len(names)


def _counts(docs: DataFrame) -> DataFrame:
    """``kind``, ``key``, ``learned`` and ``seen`` for all keys of all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = {WORD: Tally(), BYTE: Tally()}

        def flush() -> Iterator[pa.RecordBatch]:
            for kind, tally in tallies.items():
                for start in range(0, len(tally.keys[0]) if tally.keys else 0, 1 << 17):
                    part = slice(start, start + (1 << 17))
                    columns = [c[0][part] for c in (tally.keys, tally.learned, tally.seen)]
                    kinds = pa.array(np.full(len(columns[0]), kind, np.int8))
                    yield pa.RecordBatch.from_arrays(
                        [kinds, *map(pa.array, columns)], ["kind", "key", "learned", "seen"]
                    )
                tallies[kind] = Tally()

        for batch in by_text(batches):
            made = Batch(batch.column("text").to_pylist())
            learn = batch.column("learn").to_numpy(zero_copy_only=False).astype(bool)
            tallies[WORD].add(made.words, learn[made.word_text])
            tallies[BYTE].add(made.bytes, learn[made.byte_text])
            del made
            if sum(t.merge() for t in tallies.values()) > HELD_KEYS:
                yield from flush()
        yield from flush()

    parts = docs.mapInArrow(run, "kind byte, key long, learned long, seen long")
    return parts.groupBy("kind", "key").agg(F.sum("learned").alias("learned"), F.sum("seen").alias("seen"))


def _byte_values(counts: DataFrame) -> DataFrame:
    """``key``, ``seen`` and ``value`` (log-probability) for every byte in its context."""
    grams = counts.filter(F.col("kind") == BYTE)
    groups = 1 + grams.count() // GROUP_KEYS
    root = F.shiftright("key", 8 * (tree.DEPTH - tree.ROOT_DEPTH + 1))
    grams = grams.select(F.pmod(F.xxhash64(root), F.lit(groups)).alias("group"), "key", "learned", "seen")

    def up(table: pa.Table) -> pa.Table:
        parts = tree.handed_up(table["key"].to_numpy(), table["learned"].to_numpy())
        return pa.table(dict(zip(("name", "zeros", "ones", "longer"), parts)))

    parts = grams.groupBy("group").applyInArrow(up, "name long, zeros double, ones double, longer double")
    # Decimals add up to the same sum in any order, so that every run weights alike.
    longer = F.sum(F.col("longer").cast("decimal(28, 9)")).cast("double")
    top = parts.groupBy("name").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), longer.alias("longer"))
    top = top.toArrow()
    crown = tree.Crown(*(top[c].to_numpy() for c in ("name", "zeros", "ones", "longer")))

    def down(table: pa.Table) -> pa.Table:
        values = tree.log_probabilities(table["key"].to_numpy(), table["learned"].to_numpy(), crown)
        return pa.table({"key": table["key"], "seen": table["seen"], "value": values})

    return grams.groupBy("group").applyInArrow(down, "key long, seen long, value double")


def _frequent(values: DataFrame, kind: int, most: int) -> KeyTable:
    """The most frequent keys of a kind, at most so many, for every task."""
    mine = values.filter(F.col("kind") == kind)
    # Counts in steps of an eighth of a doubling: a few hundred rows tell where to cut.
    steps = mine.groupBy(F.floor(F.log2("seen") * 8).alias("step")).count().orderBy(F.desc("step")).collect()
    held = itertools.accumulate(row["count"] for row in steps)
    cut = min((row["step"] for row, n in zip(steps, held) if n <= most), default=1 << 20)
    rows = mine.filter(F.floor(F.log2("seen") * 8) >= cut).select("key", "value").toArrow()
    return KeyTable(rows["key"].to_numpy(), rows["value"].to_numpy())


def _looked_up(docs: DataFrame, words: KeyTable, grams: KeyTable) -> DataFrame:
    """A row per document with sums over its frequent keys, and a row for each other key it has."""
    doc_kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {doc_kind}, n_words long, n_known long, base double, score double, kind byte, key long, n long"
    names = [part.split()[0] for part in schema.split(", ")]
    # As broadcast variables the tables are read straight into place; inside the function, each
    # Python worker would hold them twice, packed and unpacked.
    sent_words, sent_grams = map(docs.sparkSession.sparkContext.broadcast, (words, grams))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, grams = sent_words.value, sent_grams.value
        row = TaskContext.get().partitionId() << 40
        for batch in by_text(batches):
            made, n = Batch(batch.column("text").to_pylist()), batch.num_rows
            counts, logs = words(made.words), grams(made.bytes)
            base = np.nan_to_num(np.log10(counts + 0.1))
            missing = []
            for kind, found, keys, text in (
                (WORD, counts, made.words, made.word_text),
                (BYTE, logs, made.bytes, made.byte_text),
            ):
                left = np.isnan(found)
                pairs = np.stack([text[left], keys[left]], 1)
                order = np.lexsort((pairs[:, 1], pairs[:, 0]))
                pairs = pairs[order]
                first = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]).any(axis=1)])[: len(pairs)])
                missing.append((kind, pairs[first], np.diff(np.append(first, len(pairs)))))
                found[left] = 0
            sums = [
                np.bincount(made.word_text, counts > 0, n).astype(np.int64),
                np.bincount(made.word_text, base, n),
                np.bincount(made.byte_text, logs, n),
            ]
            rows = row + np.arange(n)
            empty = [pa.nulls(n, kind) for kind in (pa.int8(), pa.int64(), pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), batch.column("doc_id"), *map(pa.array, (made.n_words, *sums)), *empty], names
            )
            for kind, pairs, times in missing:
                m = len(pairs)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(rows[pairs[:, 0]]),
                        pa.nulls(m, batch.column("doc_id").type),
                        *(pa.nulls(m, k) for k in (pa.int64(), pa.int64(), pa.float64(), pa.float64())),
                        *map(pa.array, (np.full(m, kind, np.int8), pairs[:, 1], times)),
                    ],
                    names,
                )
            row += n

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """Scores every document by models of those where ``learn`` holds.

    Returns ``doc_id``, ``n_tokens`` (with the end), ``n_known`` (of these, learned ones),
    ``train_tokens`` (all learned tokens), ``base_score`` and ``score``.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = staged(_counts(docs), "key-counts")
    ends = docs.filter("learn").count()
    learned = counts.filter((F.col("kind") == WORD) & (F.col("learned") > 0))
    total, distinct = learned.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)

    word_values = counts.filter(F.col("kind") == WORD).select("kind", "key", "seen", F.col("learned").cast("double").alias("value"))
    byte_values = _byte_values(counts).select(F.lit(BYTE).cast("byte").alias("kind"), "key", "seen", "value")
    values = staged(word_values.unionByName(byte_values), "key-values")
    found = staged(_looked_up(docs, _frequent(values, WORD, SENT_KEYS), _frequent(values, BYTE, SENT_KEYS)), "key-sums")

    word, n, value = F.col("kind") == WORD, F.col("n"), F.col("value")
    rest = (
        found.filter("key IS NOT NULL")
        .join(values.select("kind", "key", "value"), ["kind", "key"])
        .groupBy(F.col("row").alias("of"))
        .agg(
            F.sum(F.when(word & (value > 0), n).otherwise(0)).alias("more_known"),
            F.sum(F.when(word, n * F.log10(value + 0.1)).otherwise(0)).alias("more_base"),
            F.sum(F.when(word, 0).otherwise(n * value)).alias("more_score"),
        )
    )
    tokens = F.col("n_words") + 1
    whole = F.lit(float(np.log10(total + 0.1 * (distinct + 1))))
    return (
        found.filter("key IS NULL")
        .join(rest, F.col("row") == F.col("of"), "left")
        .na.fill(0, ["more_known", "more_base", "more_score"])
        .select(
            "doc_id",
            tokens.alias("n_tokens"),
            (F.col("n_known") + F.col("more_known") + int(ends > 0)).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("base") + F.col("more_base") + float(np.log10(ends + 0.1)) - tokens * whole).alias("base_score"),
            (F.col("score") + F.col("more_score")).alias("score"),
        )
    )
