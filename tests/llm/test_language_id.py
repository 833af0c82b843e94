"""Character models against sums worked out in plain Python, and accuracy on texts held out."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.llm import language_id
from tripflow.llm.logistic import fold

CODES = language_id.letter_codes()


def plain_chance(text: str, context: str, letter: str) -> float:
    """Interpolated Kneser-Ney by its definition, over one text without marks."""
    n = language_id.ORDER
    padded = "\0" * n + text
    grams = Counter(padded[i - n + 1 : i + 1] for i in range(n, len(padded)))
    chance, levels = 0.0, []
    for _ in range(n):
        levels.append(grams)
        grams = Counter(gram[1:] for gram in grams)
    chance = 1 / (len(levels[-1]) + 1)
    for length, counts in enumerate(reversed(levels), 1):
        values = list(counts.values())
        once, twice = values.count(1), values.count(2)
        discount = once / (once + 2 * twice) if once else 0.5
        after = defaultdict(dict)
        for gram, count in counts.items():
            after[gram[:-1]][gram[-1]] = count
        seen = after.get(context[len(context) - length + 1 :] if length > 1 else "", {})
        if seen:
            total = sum(seen.values())
            own = max(seen.get(letter, 0) - discount, 0) / total
            chance = own + discount * len(seen) / total * chance
    return chance


def model_of(text: str) -> language_id.LetterModel:
    stream, _ = language_id.letters([text], CODES)
    at = np.flatnonzero(stream)
    grams = np.stack([stream[at - back] for back in reversed(range(language_id.ORDER))], 1)
    kinds, counts = np.unique(grams, axis=0, return_counts=True)
    return language_id.LetterModel(kinds, counts)


def test_code_lengths_follow_the_definition():
    learned, asked = "the other theme is there then he rested", "then other zeal"
    stream, starts = language_id.letters([asked], CODES)
    at = np.flatnonzero(stream)
    bits = model_of(learned).bits(stream, at)
    padded = "\0" * language_id.ORDER + asked
    for place, found in zip(at.tolist(), bits.tolist()):
        context = padded[place - language_id.ORDER + 1 : place]
        assert found == pytest.approx(-math.log2(plain_chance(learned, context, padded[place])))


def test_letters_fold_case_and_join_blanks():
    stream, starts = language_id.letters(["Ab,  c!", None, "É𐐷 1", ""], CODES)
    n = language_id.ORDER
    parts = np.split(stream, starts[1:])
    assert ["".join(map(chr, part[n:])) for part in parts] == ["ab c ", "", "é𐐷 ", ""]


def test_held_out_texts_get_their_language(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    held_out = fold("doc_id", 3) == 1
    found = language_id.languages(docs, language_id.fit(docs, held_out))
    rows = found.join(docs.filter(held_out & F.col("lang").isNotNull()).select("doc_id", "lang"), "doc_id")
    counted = rows.agg(
        F.avg((F.col("language") == F.col("lang")).cast("int")).alias("right"),
        F.avg(F.col("accepted").cast("int")).alias("accepted"),
        F.min("score").alias("low"),
        F.max("score").alias("high"),
    ).first()
    assert counted["right"] > 0.98 and counted["accepted"] > 0.95
    assert 0 <= counted["low"] <= counted["high"] <= 1


def test_odd_rows_and_nothing_to_learn_from(spark):
    schema = "doc_id long, text string, lang string, language string"
    rows = [(i, "der hund und die katze " * 9, "de", "x") for i in range(20)]
    rows += [(i, "the dog and the cat then " * 9, "en", "x") for i in range(20, 40)]
    odd = [(40, None, "de", "x"), (41, "12 .!", "en", "x"), (42, "the cat", None, "x"), (43, "漢字漢字漢字", None, "x")]
    docs = spark.createDataFrame(rows + odd + [odd[2]], schema)
    found = language_id.languages(docs, language_id.fit(docs, F.lit(False))).collect()
    assert len(found) == 45
    by_id = {row["doc_id"]: row for row in found}
    assert [by_id[i]["language"] for i in (0, 20, 40, 41, 42)] == ["de", "en", "und", "und", "en"]
    assert by_id[0]["accepted"] and not by_id[43]["accepted"]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r["language"] for r in language_id.languages(unlabelled, language_id.fit(unlabelled, F.lit(False))).collect()} == {"und"}
    empty = spark.createDataFrame([], schema)
    assert language_id.languages(empty, language_id.fit(empty, F.lit(False))).count() == 0
