"""Language identification with one character model per language.

Each language has an interpolated Kneser-Ney model of the letters in its texts: a letter is
predicted from the four before it, every shorter context lending what the longer one discounts.
Its statistics lie in arrays sorted by the hash of the letters.  The language of a text is the
one whose model needs the fewest bits per letter; how sure that is, and whether the text looks
like that language at all, is calibrated on labelled texts that the models did not see.

The models are fitted on whole labelled texts, at most about ``SAMPLE_BYTES`` in all, chosen by
a hash of their id and shared evenly by the languages.  So the models are of bounded size, and
every task gets them.

Defined results: null texts and texts without a letter are ``und`` with score 0; without any
labelled text every text is; repeated documents get equal results; an empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import by_text
from tripflow.llm.logistic import fit_logistic, sigmoid
from tripflow.llm.stage import staged

ORDER = 5
SAMPLE_BYTES = 24 << 20
#: Every such labelled text, by a hash, is kept from the models to calibrate them.
CALIBRATION = 8
#: Share of a language's own texts that its limit of bits per letter accepts.
ACCEPTED = 0.999
UNKNOWN = "und"
BLANK = 32
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def letter_codes() -> np.ndarray:
    """The code of each character below U+10000: its lower case for a letter, 0 for NUL, else a blank."""
    codes = [ord(c.lower()[0]) if (c := chr(i)).isalpha() else BLANK for i in range(1 << 16)]
    return np.array([0, *codes[1:]], np.uint32)


def letters(texts: list[str | None], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of codes, one blank between words, and where each text begins.

    ``ORDER`` zeros stand before each text.
    """
    start = "\0" * ORDER
    raw = np.frombuffer((start + start.join(t or "" for t in texts)).encode("utf-32-le"), np.uint32)
    rare = np.flatnonzero(raw >= len(codes))
    stream = codes[np.minimum(raw, len(codes) - 1)]
    stream[rare] = [c if chr(c).isalpha() else BLANK for c in raw[rare].tolist()]
    starts = np.cumsum([0] + [len(t or "") + ORDER for t in texts[:-1]]) if texts else np.zeros(0, np.int64)
    keep = np.ones(len(stream), bool)
    keep[1:] = (stream[1:] != BLANK) | (stream[:-1] != BLANK)
    moved = np.cumsum(keep) - keep
    return stream[keep], moved[starts]


def gram_hashes(stream: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` codes that end at each place."""
    key = np.zeros(len(at), np.uint64)
    for back in reversed(range(length)):
        key = (key + stream[at - back].astype(np.uint64) + np.uint64(1)) * _FACTOR
        key ^= key >> np.uint64(29)
    return key


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key first stands once sorted, and each key's number among them."""
    order = np.argsort(keys)
    new = np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]]) if len(keys) else np.zeros(0, bool)
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


class LetterModel:
    """Interpolated Kneser-Ney over letters, from counted sequences of ``ORDER`` codes."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.levels = []
        stream = np.ascontiguousarray(grams).reshape(-1)
        ends = np.arange(len(grams)) * ORDER + ORDER - 1
        for length in range(ORDER, 0, -1):
            keys, contexts = gram_hashes(stream, ends, length), gram_hashes(stream, ends - 1, length - 1)
            first, number = _distinct(keys)
            counts = np.bincount(number, counts, len(first))
            ends, keys, contexts = ends[first], keys[first], contexts[first]
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once else 0.5
            held, owner = _distinct(contexts)
            total = np.bincount(owner, counts, len(held))
            kinds = np.bincount(owner, minlength=len(held))
            self.levels.append((keys, (counts - discount) / total[owner], contexts[held], discount * kinds / total))
            # A shorter sequence counts once for each letter seen before it.
            counts = np.ones(len(ends))
        self.levels.reverse()
        self.other = 1 / (len(self.levels[0][0]) + 1)

    @staticmethod
    def _found(keys: np.ndarray, values: np.ndarray, asked: np.ndarray, absent: float) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
        return np.where(keys[at] == asked, values[at], absent)

    def bits(self, stream: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The code length of the letter at each place, given those before it."""
        chance = np.full(len(at), self.other)
        for length, (keys, shares, contexts, lent) in enumerate(self.levels, 1):
            own = self._found(keys, shares, gram_hashes(stream, at, length), 0.0)
            chance = own + self._found(contexts, lent, gram_hashes(stream, at - 1, length - 1), 1.0) * chance
        return -np.log2(chance)


class Identifier:
    """The models of all languages and their calibration."""

    def __init__(self, models: dict[str, LetterModel]):
        self.names, self.models = sorted(models), models
        self.sure, self.limits = np.array([1.0, 0.0]), np.full(len(models), np.inf)

    def bits_per_letter(self, texts: list[str | None], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A row per text and a column per language, and how many letters each text has."""
        stream, starts = letters(texts, codes)
        at = np.flatnonzero(stream)
        first, number = _distinct(gram_hashes(stream, at, ORDER))
        text = np.searchsorted(starts, at, "right") - 1
        size = np.maximum(np.bincount(text, minlength=len(texts)), 1)
        each = [np.bincount(text, self.models[n].bits(stream, at[first])[number], len(texts)) / size for n in self.names]
        return np.stack(each, 1), np.bincount(text, stream[at] != BLANK, len(texts)).astype(np.int64)

    @staticmethod
    def _lead(bits: np.ndarray, size: np.ndarray) -> np.ndarray:
        """How far the best language leads: in bits over the whole text, on a scale that grows slowly."""
        ranked = np.sort(bits, 1)
        lead = ranked[:, 1] - ranked[:, 0] if bits.shape[1] > 1 else np.ones(len(bits))
        return np.stack([np.log1p(lead * size), np.ones(len(bits))], 1)

    def calibrate(self, bits: np.ndarray, size: np.ndarray, truth: np.ndarray) -> None:
        """Learns how sure a lead is, and each language's limit of bits per letter."""
        right = bits.argmin(1) == truth
        # As many rights and wrongs are added as a flat prior would expect, so no text is quite certain.
        hope = np.where(right, (right.sum() + 1) / (right.sum() + 2), 1 / ((~right).sum() + 2))
        self.sure = fit_logistic(self._lead(bits, size), hope, penalty=0.01)
        for i in range(len(self.names)):
            if (truth == i).any():
                self.limits[i] = np.quantile(bits[truth == i, i], ACCEPTED)

    def identify(self, texts: list[str | None], codes: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and whether the text looks like that language, for each text."""
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        bits, size = self.bits_per_letter(texts, codes)
        best = bits.argmin(1)
        score = np.where(size > 0, sigmoid(self._lead(bits, size) @ self.sure), 0.0)
        names = [self.names[i] if n else UNKNOWN for i, n in zip(best.tolist(), size.tolist())]
        return names, score, (size > 0) & (bits[np.arange(len(best)), best] <= self.limits[best])


def _sample(docs: DataFrame, held_out: Column, sample_bytes: int) -> DataFrame:
    """Whole labelled texts: ``lang``, ``text`` and whether they serve to ``check`` the models."""
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~F.coalesce(held_out, F.lit(True)))
    sizes = known.groupBy(F.col("lang").alias("of")).agg(F.sum(F.octet_length("text")).alias("bytes"))
    shares = {row["of"]: row["bytes"] for row in sizes.collect()}
    drawn = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1 << 20))
    limit = F.lit(0)
    for lang, size in shares.items():
        share = min(1.0, sample_bytes / len(shares) / max(size, 1))
        limit = F.when(F.col("lang") == lang, int(share * (1 << 20))).otherwise(limit)
    check = F.pmod(F.xxhash64(F.lit("check"), "doc_id"), F.lit(CALIBRATION)) == 0
    return staged(known.filter(drawn < limit).select("lang", "text", check.alias("check")), "language-sample")


def _gram_counts(sample: DataFrame) -> DataFrame:
    """``lang``, ``gram`` (``ORDER`` codes of four bytes) and ``n``, over the texts that models learn from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = letter_codes()
        for batch in by_text(batches):
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts = batch.column("text").to_pylist()
            for lang in set(langs.tolist()):
                stream, _ = letters([texts[i] for i in np.flatnonzero(langs == lang)], codes)
                at = np.flatnonzero(stream)
                first, number = _distinct(gram_hashes(stream, at, ORDER))
                grams = np.stack([stream[at[first] - back] for back in reversed(range(ORDER))], 1).astype("<u4")
                for start in range(0, len(grams), 1 << 16):
                    part = grams[start : start + (1 << 16)]
                    fixed = pa.FixedSizeBinaryArray.from_buffers(
                        pa.binary(4 * ORDER), len(part), [None, pa.py_buffer(part.tobytes())]
                    )
                    counts = np.bincount(number, minlength=len(first))[start : start + (1 << 16)]
                    columns = [pa.array([lang] * len(part)), fixed.cast(pa.binary()), pa.array(counts)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    rows = sample.filter("NOT check").select("lang", "text").mapInArrow(run, "lang string, gram binary, n long")
    return rows.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame, held_out: Column, sample_bytes: int = SAMPLE_BYTES) -> Identifier:
    """Models of all languages in ``docs.lang``, never learned from rows where ``held_out`` holds."""
    sample = _sample(docs, held_out, sample_bytes)
    counted = _gram_counts(sample).toArrow()
    langs = np.array(counted["lang"].to_pylist(), object)
    grams = np.frombuffer(b"".join(counted["gram"].to_pylist()), "<u4").reshape(-1, ORDER)
    counts = counted["n"].to_numpy()
    found = Identifier({n: LetterModel(grams[langs == n], counts[langs == n]) for n in set(langs.tolist())})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = letter_codes()
        for batch in by_text(batches):
            bits, size = found.bits_per_letter(batch.column("text").to_pylist(), codes)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(list(bits)), pa.array(size)], ["lang", "bits", "size"])

    if found.names:
        checks = sample.filter("`check`").select("lang", "text").mapInArrow(measure, "lang string, bits array<double>, size long")
        rows = checks.filter(F.col("size") > 0).filter(F.col("lang").isin(found.names)).toPandas()
        if len(rows):
            truth = np.searchsorted(found.names, rows["lang"].to_list())
            found.calibrate(np.stack(rows["bits"]), rows["size"].to_numpy(), truth)
    return found


def languages(docs: DataFrame, identifier: Identifier) -> DataFrame:
    """``doc_id``, ``language``, ``score`` (0 to 1) and ``accepted`` of every document.

    A text that needs more bits per letter than its language's own texts do is not accepted.
    """
    sent = docs.sparkSession.sparkContext.broadcast(identifier)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = letter_codes()
        for batch in by_text(batches):
            found = sent.value.identify(batch.column("text").to_pylist(), codes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, found)], ["doc_id", "language", "score", "accepted"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, language string, score double, accepted boolean")
