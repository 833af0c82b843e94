"""Finding benchmark items in documents, with word edits, by CGK embedding and LSH.

An item counts as leaked where a passage of a document turns into it with word edits
of at most a fifth of its length.  Windows as long as the item are embedded by the CGK
random walk (Chakraborty, Goldenberg, Koucky): the walk copies a word and then, by a
random bit of that word and step, stays or moves on, so that few edits leave few
differing places.  Bit sampling compares a few random places where the walks still read
words; it is repeated with fresh walks until an item at the limit is met with the target
recall.  Few other pairs meet, and every pair that does is verified by its exact edit distance.

Only windows that can match are embedded: of ``k + 1`` separate pieces of an item, ``k``
edits leave one intact, so a window starts where such a piece puts it.  No window
within the limit is lost by that.

Items are dealt to blocks of bounded size.  Tasks index each block and store it in the shared
folder, from where the tasks that search documents read it; so the benchmark may be of any
size, and none of it passes through the driver.

Defined results: null and blank texts hold and are no item; equal items are found
each under its own id; repeated documents are reported once for each row.
"""

from __future__ import annotations

import itertools
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.batches import by_text
from tripflow.llm.stage import file_system, new_path, shared_folder
from tripflow.llm.words import python_words

EDITS = 0.2
TARGET_RECALL = 0.99
#: Places compared in one repetition; they lie in so many steps per word, while walks read words.
SAMPLED, STEPS_A_WORD = 3, 1.6
PIECE_WORDS = 4
BLOCK_BYTES = 16 << 20
#: Words of passages compared with items at once.
COMPARED_WORDS = 1 << 18
SEED = 11


def meeting(length: int) -> float:
    """The chance that one walk brings an item at the limit of edits to its window.

    Measured on random texts with word frequencies as in prose: 0.40 for 5 words, 0.26 for 20,
    0.18 for 40, 0.11 for 80 and 0.06 for 150; this falls below all of them.
    """
    return 10 / (length + 22)


def repetitions(length: int, recall: float = TARGET_RECALL) -> int:
    """Walks needed for an item of this length at the limit to meet its window with the target recall."""
    return math.ceil(math.log(1 - recall) / math.log(1 - meeting(length)))


class Items:
    """A block of benchmark items, indexed for windows of documents."""

    def __init__(self, rows: list[tuple], edits: float = EDITS, recall: float = TARGET_RECALL):
        rows = [(item, python_words(text)) for item, text in rows]
        rows = [(item, words) for item, words in rows if words]
        self.ids = [item for item, _ in rows]
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for _, ws in rows for w in ws}), 1)}
        self.words = [np.array([self.vocabulary[w] for w in ws]) for _, ws in rows]
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        self.limits = (self.lengths * edits).astype(np.int64)
        self.recall = recall
        self._index_pieces()
        self._index_walks()

    def _index_pieces(self) -> None:
        """Per piece length: sorted piece codes, and where each puts a window of which length."""
        found: dict[int, set] = {}
        for words, n, k in zip(self.words, self.lengths.tolist(), self.limits.tolist()):
            size = min(PIECE_WORDS, n // (k + 1))
            for piece in range(k + 1):
                code = self.code(words[piece * size : (piece + 1) * size], size)
                found.setdefault(size, set()).add((int(code[0]), piece * size, n))
        self.pieces = {
            size: np.array(sorted(rows), np.int64).reshape(-1, 3) for size, rows in found.items()
        }

    @staticmethod
    def code(words: np.ndarray, size: int) -> np.ndarray:
        """One number for each run of so many words."""
        code = np.zeros(len(words) - size + 1, np.int64)
        for k in range(size):
            code = code * np.int64(0x9E3779B97F4A7C1 | 1) + words[k : len(words) - size + 1 + k]
        return code

    def _index_walks(self) -> None:
        self.meetings: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for n in np.unique(self.lengths).tolist():
            of = np.flatnonzero(self.lengths == n)
            keys = self.embedded(np.concatenate([self.words[i] for i in of]), np.arange(len(of)) * n, n)
            self.meetings[n] = [(np.sort(k), of[np.argsort(k, kind="stable")]) for k in keys]

    def embedded(self, words: np.ndarray, starts: np.ndarray, n: int) -> list[np.ndarray]:
        """For windows of ``n`` words: the sampled places of each CGK walk, as one number."""
        rng = np.random.default_rng((SEED, n))
        keys, span = [], int(STEPS_A_WORD * n)
        for _ in range(repetitions(n, self.recall)):
            places = set(rng.choice(span, min(SAMPLED, span), replace=False).tolist())
            steps = rng.integers(1, 1 << 62, span, np.int64) | 1
            at, key = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
            for j in range(max(places) + 1):
                symbol = np.where(at < n, words[starts + np.minimum(at, n - 1)], -1)
                if j in places:
                    key = key * np.int64(0x100000001B3) + symbol
                at += ((symbol + 2) * steps[j]) >> 37 & 1  # never the same bit for all steps
            keys.append(key)
        return keys

    def distances(self, words: np.ndarray, low, high, starts: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Fewest word edits between each item and any passage about its window.

        All items have one length.  ``low`` and ``high`` bound each window's document.
        """
        n, k = int(self.lengths[items[0]]), int(self.limits[items[0]])
        place = starts[:, None] + np.arange(-k, n + k)
        inside = (place >= low[:, None]) & (place < high[:, None])
        passage = np.where(inside, words[np.clip(place, 0, len(words) - 1)], -1)
        wanted = np.stack([self.words[i] for i in items])
        across = np.arange(passage.shape[1] + 1)
        row = np.zeros((len(items), passage.shape[1] + 1), np.int64)
        for i in range(n):
            best = row + 1
            best[:, 1:] = np.minimum(best[:, 1:], row[:, :-1] + (passage != wanted[:, i : i + 1]))
            row = np.minimum.accumulate(best - across, axis=1) + across
        return row.min(axis=1)

    def find(self, texts: list[str | None]) -> list[tuple[int, int, int, int]]:
        """(text, item, edits, first word) for every item that a text holds, places counted from 0."""
        split = [python_words(t) for t in texts]
        ends = np.cumsum([len(w) for w in split])
        flat = itertools.chain.from_iterable(split)
        words = np.fromiter(map(self.vocabulary.get, flat, itertools.repeat(0)), np.int64, int(ends[-1]))
        windows = []
        for size, pieces in self.pieces.items():
            if len(words) < size:
                continue
            known = words != 0
            known = np.logical_and.reduce([known[i : len(words) - size + 1 + i] for i in range(size)])
            at = np.flatnonzero(known)
            codes = self.code(words, size)[at]
            first = np.searchsorted(pieces[:, 0], codes, "left")
            count = np.searchsorted(pieces[:, 0], codes, "right") - first
            each = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            windows.append(np.stack([np.repeat(at, count) - pieces[each, 1], np.repeat(at, count), pieces[each, 2]], 1))
        windows = np.concatenate(windows) if windows else np.zeros((0, 3), np.int64)
        text = np.searchsorted(ends, windows[:, 1], "right")
        low = np.concatenate([[0], ends])[text]
        # A window that edits push over an end of its text starts or stops at that end.
        start = np.maximum(np.minimum(windows[:, 0], ends[text] - windows[:, 2]), low) if len(text) else low
        found: dict[tuple[int, int], tuple[int, int]] = {}
        for n in np.unique(windows[:, 2]).tolist():
            mine = np.unique(np.stack([start, text], 1)[windows[:, 2] == n], axis=0)
            padded = np.concatenate([words, np.full(n, -1)])
            pairs = [np.zeros((0, 2), np.int64)]
            for key, (keys, items) in zip(self.embedded(padded, mine[:, 0], n), self.meetings[n]):
                first = np.searchsorted(keys, key, "left")
                count = np.searchsorted(keys, key, "right") - first
                each = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                pairs.append(np.stack([np.repeat(np.arange(len(key)), count), items[each]], 1))
            pairs = np.unique(np.concatenate(pairs), axis=0)
            for part in np.array_split(pairs, len(pairs) * n // COMPARED_WORDS + 1):
                if not len(part):
                    continue
                begin, of = mine[part[:, 0], 0], mine[part[:, 0], 1]
                low, high = np.concatenate([[0], ends])[of], ends[of]
                edits = self.distances(words, low, high, begin, part[:, 1])
                for i in np.flatnonzero(edits <= self.limits[part[:, 1]]).tolist():
                    pair = (int(of[i]), int(part[i, 1]))
                    hit = (int(edits[i]), int(begin[i] - low[i]))
                    found[pair] = min(hit, found.get(pair, hit))
        return [(*pair, *hit) for pair, hit in sorted(found.items())]


def item_blocks(items: DataFrame, block_bytes: int = BLOCK_BYTES) -> list[str]:
    """Indexes the benchmark table (``item_id``, ``text``) in blocks; returns the path of each."""
    spark = items.sparkSession
    folder = new_path(spark, "benchmark-blocks")
    rows = items.select("item_id", "text").filter("text IS NOT NULL")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("text", "item_id"), F.lit(size // block_bytes + 1))

    def index(table: pa.Table) -> pa.Table:
        made = Items(list(zip(table["item_id"].to_pylist(), table["text"].to_pylist())))
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        name = f"{path}/{uuid.uuid4().hex}"
        with system.open_output_stream(name) as out:
            out.write(cloudpickle.dumps(made))
        return pa.table({"path": [name]})

    found = rows.withColumn("block", block).groupBy("block").applyInArrow(index, "path string")
    return [row["path"] for row in found.collect()]


def read_block(folder: str, path: str) -> Items:
    """A stored block, inside a task."""
    with file_system(folder)[0].open_input_file(path) as file:
        return cloudpickle.loads(file.read())


def leaks(docs: DataFrame, items: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits`` and ``first_word`` for each item that a document holds."""
    spark: SparkSession = docs.sparkSession
    shared = shared_folder(spark)
    doc_kind, item_kind = (df.schema[c].dataType for df, c in ((docs, "doc_id"), (items, "item_id")))
    schema = f"doc_id {doc_kind.simpleString()}, item_id {item_kind.simpleString()}, edits int, first_word long"
    out = spark.createDataFrame([], schema)
    for path in item_blocks(items, block_bytes):

        def run(batches: Iterator[pa.RecordBatch], path=path) -> Iterator[pa.RecordBatch]:
            block = read_block(shared, path)
            for batch in by_text(batches):
                hits = block.find(batch.column("text").to_pylist())
                if hits:
                    texts, found, edits, first = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("doc_id").take(pa.array(texts)),
                            pa.array([block.ids[i] for i in found]),
                            pa.array(edits, pa.int32()),
                            pa.array(first, pa.int64()),
                        ],
                        ["doc_id", "item_id", "edits", "first_word"],
                    )

        out = out.unionByName(docs.select("doc_id", "text").mapInArrow(run, schema))
    return out


def without_leaks(docs: DataFrame, items: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents that hold no item, with their own columns."""
    shared = shared_folder(docs.sparkSession)
    for path in item_blocks(items, block_bytes):

        def run(batches: Iterator[pa.RecordBatch], path=path) -> Iterator[pa.RecordBatch]:
            block = read_block(shared, path)
            for batch in by_text(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[hit[0] for hit in block.find(batch.column("text").to_pylist())]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
