"""Quality rules kept as a ledger of failure bits and measurements.

Every rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule, so a policy (a named set of rules that reject) is
applied, compared or changed later with bitwise operations alone, without
reading a text again.

Repeated lines count by their share of the text, not of its lines: a short line that
occurs twice says little about a text of three long ones.

Defined results: a null or blank text has zero words and fails ``few_words``;
repeated rows are judged alike, one by one; an empty table gives an empty ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.words import SPACE_RUN, split_words

#: Name and failing condition of each rule, over the measurements. A rule's bit is its place here.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * dup_line_chars > 3 * word_chars",
    "word_length": "word_chars < 2 * n_words OR word_chars > 25 * n_words",
    "capitals": "2 * n_capitals > word_chars",
    "exclamations": "10 * n_exclamations > n_words",
}

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "dup_line_chars",
    "n_repeat_words",
    "n_capitals",
    "n_exclamations",
)


@dataclass(frozen=True)
class Policy:
    """A version of the rules that reject a document."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy(1, ("few_words", "repeated_windows"))
STRICT = Policy(2, tuple(RULES))


def _characters(text: Column, pattern: str) -> Column:
    """How many characters of the text belong to runs of a character class."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def _repeated_positions(docs: DataFrame) -> DataFrame:
    """Adds ``twice``: the sorted positions of three-word windows that occur again in the text.

    Sorting the windows by their hash, which keeps all its bits, brings equal ones together.
    """
    words, windows = F.col("words"), F.col("windows")

    def window(i: Column) -> Column:
        return F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(3))).alias("hash"), i.cast("long").alias("at"))

    def again(x: Column, i: Column) -> Column:
        beside = [F.when(i > 0, F.get(windows, i - 1)), F.get(windows, i + 1)]
        return F.coalesce(x["hash"] == beside[0]["hash"], F.lit(False)) | F.coalesce(
            x["hash"] == beside[1]["hash"], F.lit(False)
        )

    starts = F.when(F.size(words) > 2, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(
        F.array().cast("array<int>")
    )
    return docs.withColumn("windows", F.sort_array(F.transform(starts, window))).withColumn(
        "twice", F.sort_array(F.transform(F.filter(windows, again), lambda x: x["at"]))
    )


def judged(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each document as a struct ``doc``, its measurements and its ``failed_rules`` bits.

    The observed count also keeps the optimizer from moving a later filter below the
    measurements, where it would take every one of them again for each use.
    """
    rows = docs.select(F.struct("*").alias("doc"))
    rows = rows.withColumn("body", F.coalesce(F.col("doc").getField(text), F.lit("")))
    rows = rows.withColumn("words", split_words(F.col("body"))).withColumn(
        "lines",
        F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    )
    rows = _repeated_positions(rows)
    # A repeated window covers its three words, less those that the next repeated one covers too.
    covered = F.transform(
        "twice", lambda p, i: F.least(F.lit(3).cast("long"), F.get("twice", i + 1) - p)
    )
    word_chars = F.length(F.array_join("words", "")).cast("long")
    once = F.regexp_replace(F.array_join(F.array_distinct("lines"), ""), SPACE_RUN, "")
    measured = rows.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        word_chars.alias("word_chars"),
        _characters(F.col("body"), "[#*$%&|<>]+").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        (word_chars - F.length(once)).alias("dup_line_chars"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_repeat_words"),
        _characters(F.col("body"), "[A-Z]+").alias("n_capitals"),
        _characters(F.col("body"), "!+").alias("n_exclamations"),
    )
    bits = F.lit(0).cast("long")
    for place, condition in enumerate(RULES.values()):
        bits = bits + F.when(F.expr(condition), F.lit(1 << place)).otherwise(F.lit(0))
    counted = measured.observe("quality rules", F.count("*").alias("judged"))
    return counted.withColumn("failed_rules", bits)


def ledger(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The measurements and failure bits of every document, without its text."""
    return judged(docs.select(key, text), text).select(f"doc.{key}", *MEASUREMENTS, "failed_rules")


def passes(policy: Policy) -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) == 0


def keep(docs: DataFrame, policy: Policy = STRICT, text: str = "text") -> DataFrame:
    """The documents that a policy keeps, with their own columns."""
    return judged(docs, text).filter(passes(policy)).select("doc.*")


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that only it rejects.

    One pass over a ledger.  The second figure is what the policy would keep in
    addition if the rule were dropped.
    """
    failed = F.col("failed_rules").bitwiseAND(F.lit(policy.mask))
    figures = []
    for rule in policy.rules:
        bit = F.lit(1 << list(RULES).index(rule))
        figures.append(
            F.struct(
                F.lit(rule).alias("rule"),
                F.count_if(failed.bitwiseAND(bit) != 0).alias("n_failed"),
                F.count_if(failed == bit).alias("n_only"),
            )
        )
    return rows.agg(F.array(*figures).alias("rules")).select(F.inline("rules"))
