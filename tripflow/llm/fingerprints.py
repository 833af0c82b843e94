"""SimHash near-duplicates, with pivot distance tables to discard pairs.

A fingerprint has 64 bits; two documents link if theirs differ in few bits.  Equal
fingerprints are one from the start.  Two that differ in at most ``d`` bits agree on
at least ``blocks - d`` of so many blocks of bits, so each fingerprint goes to a bucket
for every choice of that many blocks, and every link meets in some bucket.  There,
each fingerprint has a row of Hamming distances to many reference fingerprints (the
pivots).  Distances obey the triangle inequality, so a pair whose rows differ by more
than ``d`` anywhere is discarded; what survives is verified on the bits.

A bucket yields links that connect what belongs together, not all its pairs, so a
group of thousands of near copies costs as many links as it has members.  A crowded
bucket is dealt out again, in the same way, by the bits that its members don't share;
what then meets agrees on all but 15 bits, so no task ever holds more than 32,768 of a
bucket's fingerprints, however many near copies there are.

Defined results: null and blank texts have the fingerprint zero and link like any
other; repeated rows share their component; an empty table gives an empty result.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.components import components
from tripflow.llm.stage import staged
from tripflow.llm.words import python_words

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCKS = 5
N_PIVOTS = 32
SEED = 42
#: Fingerprints from which a bucket is dealt out again; sets the size of tasks, not what links.
CROWDED = 1 << 15
#: Fingerprints compared at once; bounds memory, not what is compared.
CHUNK = 1 << 16


def simhash(words: list[bytes], shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a word sequence: per bit, the majority over its shingles' XXH64."""
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    ones, total = np.zeros(64, np.int64), len(words) - shingle + 1
    for start in range(0, total, CHUNK):
        part = words[start : min(start + CHUNK, total) + shingle - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(python_words(t.as_py()), shingle) for t in batch.column(1)]
            bits = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), bits], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def pivot_table(codes: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Hamming distances of every fingerprint to every pivot."""
    return np.bitwise_count(codes[:, None] ^ pivots[None, :])


def _close(code, row, codes: np.ndarray, table: np.ndarray, most: int) -> np.ndarray:
    """Places of the fingerprints within ``most`` bits of one of them."""
    gap = np.abs(table.astype(np.int8) - row.astype(np.int8)).max(axis=1)
    left = np.flatnonzero(gap <= most)
    return left[np.bitwise_count(codes[left] ^ code) <= most]


def bucket_links(codes: np.ndarray, pivots: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that connect a bucket's fingerprints as all pairs within ``most`` bits would.

    Grows one component at a time: a member is compared only with what no component
    holds yet, so a dense group is used up by its first members.
    """
    links, table = [], pivot_table(codes, pivots)
    while len(codes):
        waiting = [(codes[0], table[0])]
        codes, table = codes[1:], table[1:]
        while waiting and len(codes):
            code, row = waiting.pop()
            near = _close(code, row, codes, table, most)
            links += [(int(code), int(codes[i])) for i in near]
            waiting += [(codes[i], table[i]) for i in near]
            codes, table = np.delete(codes, near), np.delete(table, near, axis=0)
    return links


def _agreeing(places: list[int], parts: int, most: int) -> list[int]:
    """Masks over some bit places, cut into parts: codes that differ in ``most`` of them are equal under one."""
    edges = np.linspace(0, len(places), parts + 1).astype(int)
    masks = [sum(1 << place for place in places[lo:hi]) for lo, hi in itertools.pairwise(edges)]
    return [sum(pick) for pick in itertools.combinations(masks, parts - most)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _buckets(codes: DataFrame, most: int, blocks: int, crowded: int) -> DataFrame:
    """``mask``, ``bucket`` and ``fingerprint``: every two codes within ``most`` bits share some bucket."""
    masks = _agreeing(list(range(64)), blocks, most)
    dealt = codes.select("fingerprint", F.explode(F.lit(list(map(_signed, masks)))).alias("mask"))
    dealt = dealt.withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask")))
    full = staged(dealt.groupBy("mask", "bucket").count().filter(F.col("count") > crowded), "crowded-buckets")
    if full.isEmpty():
        return dealt
    finer = [
        (_signed(mask), _signed(mask | more))
        for mask in masks
        for more in _agreeing([place for place in range(64) if not mask >> place & 1], 2 * most + 2, most)
    ]
    finer = F.broadcast(codes.sparkSession.createDataFrame(finer, "mask long, finer long"))
    full = full.select("mask", "bucket")
    again = dealt.join(full, ["mask", "bucket"], "left_semi").join(finer, "mask")
    again = again.select(
        "fingerprint", F.col("finer").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("finer")).alias("bucket")
    )
    return dealt.join(full, ["mask", "bucket"], "left_anti").unionByName(again)


def links(
    codes: DataFrame,
    most: int = MAX_DISTANCE,
    blocks: int = BLOCKS,
    n_pivots: int = N_PIVOTS,
    crowded: int = CROWDED,
) -> DataFrame:
    """Links ``a``, ``b`` among distinct fingerprints (column ``fingerprint``)."""
    pivots = np.random.default_rng(SEED).integers(0, 1 << 64, n_pivots, np.uint64, endpoint=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for members in batch.column(0):
                codes = np.array(members.values.to_numpy(zero_copy_only=False)).view(np.uint64)
                found += bucket_links(codes, pivots, most)
        pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    buckets = _buckets(codes, most, blocks, crowded)
    members = buckets.groupBy("mask", "bucket").agg(F.collect_list("fingerprint").alias("members"))
    return members.filter(F.size("members") > 1).select("members").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, most: int = MAX_DISTANCE, blocks: int = BLOCKS
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``: the smallest ``doc_id`` that links reach."""
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    found = components(links(distinct.select("fingerprint"), most, blocks))
    grouped = distinct.join(found, distinct["fingerprint"] == found["member"], "left").select(
        F.col("fingerprint").alias("code"),
        "first_id",
        F.coalesce("component", "fingerprint").alias("component"),
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = grouped.join(smallest, "component").select("code", "component_id")
    return prints.join(ids, F.col("fingerprint") == F.col("code")).select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, most: int = MAX_DISTANCE) -> DataFrame:
    """The document with the smallest id of each component, with its own columns.

    Rows that share a ``doc_id`` count as one document and stay or go together.
    """
    found = near_duplicates(docs, shingle, most)
    copies = found.filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(staged(copies, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)
