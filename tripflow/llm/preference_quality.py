"""Document quality from preferences: a Bradley-Terry model over text features.

A document labelled good is preferred to one labelled bad.  The model gives each
document a strength, a weighted sum of features, such that the logistic function of a
difference of strengths is the probability of the preference.  The strength at the
quantile that bad documents make up among the labelled rows becomes the threshold.

Features are measured on whole texts, then cut into ranges at quantiles of the
labelled rows, so that the sum can follow thresholds and not only slopes.

All labelled rows are learned from.  They are dealt into blocks, in which every good
document is preferred to every bad one; tasks add up what the blocks say about the
weights, and only these sums, whose size does not grow with the rows, are collected.

Defined results: null and blank texts have features of zero and get a score; without
labels of both kinds every document scores the share of good labels, or 1 if there
are none; repeated documents score alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.logistic import known_labels, newton, sigmoid
from tripflow.llm.stage import staged

FEATURES = (
    "log_words", "word_length", "distinct_words", "repeated_neighbours", "repeated_windows",
    "repeated_lines", "line_length", "capitals", "digits", "symbols", "exclamations", "punctuation", "not_ascii",
)
#: Score that a document at the threshold gets.
AT_THRESHOLD = 0.7
RANGES = 12
#: Weight in the fit of all preferences that a labelled document of the rarer kind is in.
PAIRS_PER_ROW = 8
#: Documents of the commoner kind in a block, and the least of the rarer kind, on average.
BLOCK_ROWS, RARE_ROWS = 1024, 32
#: Blocks that a task adds up.
TASK_BLOCKS = 64

_KINDS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#*$%&|<>",
    "exclamations": b"!",
    "punctuation": b".,;:?\"'()-",
}


def features(text: str | None) -> list[float]:
    """The features of one text, in the order of ``FEATURES``."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    letters = sum(map(len, words))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = len(set(zip(words, islice(words, 1, None), islice(words, 2, None))))
    neighbours = sum(map(bytes.__eq__, words, islice(words, 1, None)))
    return [
        float(np.log(n)),
        letters / n,
        len(set(words)) / n,
        neighbours / n,
        1 - windows / max(1, n - 2) if n > 2 else 0.0,
        1 - len(set(lines)) / len(lines),
        float(np.log(n / len(lines))),
        *(counts[list(kind)].sum() / letters for kind in _KINDS.values()),
        counts[128:].sum() / letters,
    ]


def with_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``features`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([features(t.as_py()) for t in batch.column(1)], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], ["doc_id", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, features array<float>")


class QualityModel:
    """Strengths by range of each feature; a document at the threshold scores ``AT_THRESHOLD``."""

    def __init__(self, edges: list[np.ndarray]):
        self.edges = edges
        self.weights = np.zeros(sum(map(len, edges)))
        self.threshold = 0.0

    def cut(self, features: pa.Array) -> np.ndarray:
        """A row per document with one column per edge: whether the feature reaches it."""
        x = features.to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
        return np.concatenate([x[:, j : j + 1] >= edges for j, edges in enumerate(self.edges)], 1).astype(np.float32)

    def strengths(self, features: pa.Array) -> np.ndarray:
        return np.round(self.cut(features) @ self.weights, 4)

    def scores(self, features: pa.Array) -> np.ndarray:
        return sigmoid(self.strengths(features) - self.threshold + np.log(AT_THRESHOLD / (1 - AT_THRESHOLD)))


def _edges(labelled: DataFrame) -> list[np.ndarray]:
    """Where to cut each feature: at quantiles of good and of bad documents.

    Bad documents are rare, so their quantiles are needed to cut where they begin.
    Equal values, to four decimals, are counted first, so that no task holds all rows.
    """
    values = labelled.select("good", F.posexplode("features").alias("feature", "value"))
    counts = values.groupBy("good", "feature", (F.floor(F.col("value") * 10_000) / 10_000).alias("value")).count()
    inner = [k / RANGES for k in range(1, RANGES)]
    found = counts.groupBy("good", "feature").agg(F.percentile("value", inner, F.col("count")).alias("edges")).collect()
    return [np.unique([e for row in found if row["feature"] == j for e in row["edges"]]) for j in range(len(FEATURES))]


def _blocks(labelled: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """Blocks of labelled documents: the features of the good ones and of the bad ones, each in one array.

    Documents of the commoner kind are in one block each, those of the rarer kind in
    as many as are needed for every block to have some.
    """
    rare, common = sorted((n_good, n_bad))
    blocks = -(-common // BLOCK_ROWS)
    copies = min(blocks, -(-blocks * RARE_ROWS // rare))
    turns = F.when(F.col("good") == F.lit(n_good < n_bad), copies).otherwise(1)
    first = F.pmod(F.xxhash64("doc_id"), F.lit(blocks))
    dealt = labelled.select("good", "features", first.alias("first"), F.explode(F.sequence(F.lit(0), turns - 1)).alias("turn"))
    block = (F.col("first") + F.col("turn") * (blocks // copies)) % blocks
    good, bad = (F.flatten(F.collect_list(F.when(kind, F.col("features")))) for kind in (F.col("good"), ~F.col("good")))
    tasks = max(labelled.sparkSession.sparkContext.defaultParallelism, blocks // TASK_BLOCKS)
    dealt = dealt.select(block.alias("block"), "good", "features").repartition(tasks, "block")
    return dealt.groupBy("block").agg(good.alias("better"), bad.alias("worse")).select("better", "worse")


def _fit(blocks: DataFrame, model: QualityModel, n_good: int, n_bad: int) -> np.ndarray:
    """The weights under which the preferences in all blocks are likeliest."""
    size = len(model.weights)
    per_row = PAIRS_PER_ROW * min(n_good, n_bad) / max(n_good, n_bad)

    def sums(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            slope, curve = np.zeros(size), np.zeros((size, size))
            for better, worse in (pair for batch in batches for pair in zip(*batch.columns)):
                good, bad = model.cut(better.values), model.cut(worse.values)
                weight = per_row / max(1, len(good) if n_good < n_bad else len(bad))
                wrong = sigmoid((bad @ weights)[None, :] - (good @ weights)[:, None])
                slope += weight * (wrong.sum(axis=0) @ bad - wrong.sum(axis=1) @ good)
                unsure = (weight * wrong * (1 - wrong)).astype(np.float32)
                across = good.T @ (unsure @ bad)
                curve += (good.T * unsure.sum(axis=1)) @ good + (bad.T * unsure.sum(axis=0)) @ bad - across - across.T
            values = np.concatenate([slope, curve.ravel()])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

        parts = blocks.mapInArrow(run, "place long, value double")
        table = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")
        total = table["value"].to_numpy()
        return total[:size], total[size:].reshape(size, size)

    return newton(sums, size)


def fit_quality(labelled: DataFrame, n_good: int, n_bad: int) -> QualityModel:
    """The model of labelled documents of both kinds: ``doc_id``, ``good`` and ``features``."""
    model = QualityModel(_edges(labelled))
    model.weights = _fit(staged(_blocks(labelled, n_good, n_bad), "quality-blocks"), model, n_good, n_bad)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.strengths(batch.column(0).flatten()))], ["strength"])

    counts = labelled.select("features").mapInArrow(run, "strength double").groupBy("strength").count()
    model.threshold = counts.agg(F.percentile("strength", n_bad / (n_good + n_bad), F.col("count"))).first()[0]
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id`` and ``score`` of every document.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); all its rows are learned from
    but those where ``held_out`` holds.
    """
    measured = staged(with_features(docs), "quality-features")
    known = known_labels(labels, "quality", held_out)
    labelled = measured.join(known, F.col("doc_id") == F.col("labelled_id"))
    labelled = staged(labelled.select("doc_id", (F.col("label") == 1).alias("good"), "features"), "quality-labelled")
    n_good, n_rows = labelled.agg(F.count_if("good"), F.count("*")).first()
    if n_good in (0, n_rows):
        return measured.select("doc_id", F.lit(1.0 if n_good == n_rows else 0.0).alias("score"))
    model = fit_quality(labelled, n_good, n_rows - n_good)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column(1).flatten())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return measured.mapInArrow(run, f"doc_id {kind}, score double")
