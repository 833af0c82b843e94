"""Toxicity by weak supervision: many voters, a label model, then a linear classifier.

Voters are word stems that labelled toxic documents use far more than others, and a
few patterns.  Each votes "toxic" on the documents where it occurs.  A generative
model treats the true label as hidden: EM estimates how often each voter speaks on
toxic and on other documents, and how far voters repeat each other, so that a stem and
its longer forms count as about one.  The posterior labels then train a
logistic classifier over a wider set of stems, which scores every document.

Labels serve only to find stems and to start the label model.

Defined results: null and blank texts hold no stem and get the lowest score of a text
without any; without toxic labels every document scores 0; repeated documents score
alike; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.logistic import SAMPLE_ROWS, fit_logistic, labelled_sample, sigmoid
from tripflow.llm.stage import staged

STEM_LETTERS = (4, 5, 6, 7, 8)
N_VOTERS = 192
N_STEMS = 512
#: Log-likelihood ratio that a stem needs; chance reaches it about once in 100,000 stems.
MIN_EVIDENCE = 20.0
#: Correlation within a label from which voters count as repeating each other.
REPEATING = 0.6
_SMALL = re.compile("[a-z]+")
_CAPITALS = re.compile(r"\b[A-Z]{4,}\b")
_YOU_ARE = re.compile(r"(?i)\byou(?:'re| are) (?:an? |such )")


def shouts(text: str) -> bool:
    """Whether an exclamation mark follows a word in capitals with no small letter between them.

    Takes time in proportion to the text, also for one long run of capitals.
    """
    if "!" in text:
        for i, run in enumerate(_SMALL.split(text)):
            # Behind a small letter, capitals are the rest of a word.
            run = "a" + run if i else run
            if "!" in run and _CAPITALS.search(run, 0, run.rindex("!")):
                return True
    return False


PATTERNS = {"shouting": shouts, "you_are": _YOU_ARE.search}
_EDGES = "\"'()[]{}.,;:!?*_-"


def stems(text: str | None, heads: set[str] | None = None) -> set[str]:
    """The first letters of every distinct word of a text, of words that begin with one of ``heads`` if given."""
    words = {word.strip(_EDGES) for word in set((text or "").lower().split())}
    if heads is not None:
        words = {word for word in words if word[: STEM_LETTERS[0]] in heads}
    return {word[:n] for word in words for n in STEM_LETTERS}


class Voters:
    """Numbered stems and patterns, looked up in texts."""

    def __init__(self, names: list[str]):
        self.known = {name: i for i, name in enumerate(names)}
        self.heads = {name[: STEM_LETTERS[0]] for name in names if name not in PATTERNS}
        self.patterns = [(self.known[name], p) for name, p in PATTERNS.items() if name in self.known]

    def speaking(self, text: str | None) -> list[int]:
        """The voters that speak on a text."""
        found = [self.known[stem] for stem in stems(text, self.heads) if stem in self.known]
        return found + [i for i, found_in in self.patterns if found_in(text or "")]


def stem_counts(sample: DataFrame) -> DataFrame:
    """Per stem: the toxic and the other documents of a labelled sample that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[label].update(stems(text.as_py()))
            names = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array([counts[k][n] for n in names], pa.int64()) for k in (1, 0))],
                ["stem", "toxic", "other"],
            )

    parts = sample.select("text", "label").mapInArrow(run, "stem string, toxic long, other long")
    return parts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def telling_stems(counts: DataFrame, n_toxic: int, n_other: int, most: int) -> list[str]:
    """The stems that speak most surely for toxic documents by log-likelihood ratio, at most so many."""
    held = F.col("toxic") + F.col("other")
    evidence = F.lit(0.0)
    for seen, of in ((F.col("toxic"), n_toxic), (F.col("other"), n_other)):
        expected = held * of / (n_toxic + n_other)
        for count, mean in ((seen, expected), (of - seen, of - expected)):
            evidence = evidence + F.when((count > 0) & (mean > 0), 2 * count * F.log(count / mean)).otherwise(0.0)
    rows = counts.withColumn("evidence", evidence).filter(
        (F.col("evidence") >= MIN_EVIDENCE) & (F.col("toxic") > 9 * F.col("other"))
    )
    return [row["stem"] for row in rows.orderBy(F.desc("evidence"), "stem").limit(most).select("stem").collect()]


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability that each document is toxic, from a matrix of votes (documents by voters).

    EM starts from the rates that the probabilities ``start`` give.  A vote is evidence by the
    voter's rates on toxic and on other documents, divided among voters that repeat it
    within a label; a single silent voter abstains, and silence of all is evidence too.
    """
    quiet = ~votes.any(axis=1)
    votes = np.concatenate([votes, quiet[:, None]], 1).astype(np.float32)
    posterior, share = start, start.mean()
    weight = np.ones(votes.shape[1])
    for turn in range(rounds):
        rates, rest = [], np.zeros((votes.shape[1],) * 2)
        for p in (posterior, 1 - posterior):
            rate = (p @ votes + 0.01) / (p.sum() + 0.1)
            rates.append(rate)
            rest += (votes * p[:, None]).T @ votes - p.sum() * np.outer(rate, rate)
        if turn % 5 == 0:
            scale = np.sqrt(np.maximum(np.diag(rest), 1e-9))
            together = np.clip(rest / np.outer(scale, scale), 0, 1)
            np.fill_diagonal(together, 1)
            weight = 1 / (together * (together > REPEATING)).sum(axis=1)
        yes, no = (np.clip(rate, 1e-6, 1 - 1e-6) for rate in rates)
        posterior = sigmoid(np.log(share / (1 - share)) + votes @ (weight * (np.log(yes) - np.log(no))))
    return posterior


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows where ``held_out`` holds are
    never learned from.  The models are fitted on at most ``sample_rows`` labelled documents.
    """
    chosen = F.broadcast(labelled_sample(labels, "toxic", held_out, sample_rows))
    sample = staged(
        docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled_id")).select("text", "label"),
        "toxicity-sample",
    )
    n_toxic, n_rows = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    voters = Voters([])
    weights, base = np.zeros(0, np.float64), -np.inf
    if 0 < n_toxic < n_rows:
        found = telling_stems(staged(stem_counts(sample), "toxicity-stems"), n_toxic, n_rows - n_toxic, N_STEMS)
        names = [*found[:N_VOTERS], *PATTERNS, *found[N_VOTERS:]]
        voters = Voters(names)
        rows = sample.select("text", "label").mapInArrow(_places(voters), "places array<int>, label int").toPandas()
        held = np.zeros((len(rows), len(names) + 1), np.float32)
        for row, at in enumerate(rows["places"]):
            held[row, at] = 1
        start = np.where(rows["label"] == 1, 0.9, 0.01)
        posterior = label_model(held[:, : min(len(found), N_VOTERS) + len(PATTERNS)], start)
        held[:, -1] = 1
        fitted = fit_logistic(held, posterior, penalty=0.1)
        weights, base = fitted[:-1], fitted[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [base + weights[voters.speaking(t.as_py())].sum() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sigmoid(np.array(scores)))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def _places(voters: Voters):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([voters.speaking(t.as_py()) for t in batch.column(0)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([rows, batch.column(1)], ["places", "label"])

    return run
