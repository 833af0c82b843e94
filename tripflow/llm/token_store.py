"""Token ids of documents as raw binary shards, with a minimal perfect hash index over them.

A store is a folder:

``payload/*.ids``
    Raw little-endian ids, 2 bytes each if the vocabulary fits, else 4; documents in
    ascending ``doc_id`` order within a shard and over the shards, each closed by an end id.
    A shard ends with the batch of texts that takes it to ``SHARD_TEXT_BYTES``.
``documents/``
    Parquet: ``doc_id``, ``shard`` (number), ``file``, ``first`` (ids before it in its
    shard) and ``n_tokens``, for scans.
``index/*.npz`` and ``parts/``
    Numpy archives, each for the keys of one hash part: the bits of a minimal perfect
    hash and, by its numbers, each key's fingerprint, shard file, first id and length;
    ``parts/`` names the file of each part.

A key is found with one archive and one read of its range, whatever the store's size;
the fingerprint tells a key that isn't there.  Files are written under names of their
own, and only those that a finished task reports are ever read, so tasks may be repeated.

Defined results: a null or empty text is stored as the end id alone; rows that share a
``doc_id`` are all stored, side by side, and the index leads to the first; an empty
table gives a store without shards.
"""

from __future__ import annotations

import io
import itertools
import os
import string
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripflow.llm.batches import by_text
from tripflow.llm.perfect_hash import PerfectHash
from tripflow.llm.stage import file_system
from tripflow.llm.words import unicode_words

END_ID = 1
SHARD_TEXT_BYTES = 32 << 20
KEYS_PER_PART = 100_000
#: Distinct words whose ids a task remembers; at the limit it starts anew.
REMEMBERED_WORDS = 600_000
#: Marks that may close a word; most words that aren't letters alone end in some of them.
CLOSING = string.punctuation.replace("'", "")


class WordEncoder:
    """Ids of texts under a tokenizer that never joins words across white space.

    Each distinct word is encoded once.  Words of letters alone are encoded many at a
    time; their ids are cut apart at the tokens that end a word.  Where the tokenizer itself
    parts closing marks from a word, they are encoded apart, and where it takes A-Z for a-z,
    both are one word.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        size = self.tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2") if size <= 1 << 16 else np.dtype("<u4")
        self.ends = np.zeros(size, bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.ends[i] = token.endswith("</w>")
        # A word of letters ends before the marks only if the tokenizer cuts there, by kinds of characters.
        whole, word, marks = self._encode([f"word{CLOSING}", "word", CLOSING])
        self.closing = CLOSING if [*whole] == [*word, *marks] else ""
        large, small = self._encode([" ".join(string.ascii_uppercase), " ".join(string.ascii_lowercase)])
        self.folds = [*large] == [*small]
        self.specials = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.kind) for e in encoded]

    def _learn(self, words: set[str]) -> None:
        mixed = [w for w in words if not w.isalpha()]
        plain, rest, closed = words.difference(mixed), [], []
        for word in mixed:
            stem = word.rstrip(self.closing)
            # The dot of U+0130 parts from its letter in lower case and would join the marks.
            if len(stem) < len(word) and stem.isalpha() and stem[-1] != "\u0130":
                closed.append((word, stem, word[len(stem) :]))
            else:
                rest.append(word)
        plain = list(plain.union(stem for _, stem, _ in closed).difference(self.known))
        rest += {marks for _, _, marks in closed}.difference(self.known, rest)
        groups = [plain[i : i + 256] for i in range(0, len(plain), 256)]
        for group, ids in zip(groups, self._encode([" ".join(g) for g in groups])):
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) != len(group) or cuts[-1] != len(ids):
                rest += group
                continue
            raw, size = ids.tobytes(), self.kind.itemsize
            starts = itertools.chain([0], (cuts[:-1] * size).tolist())
            self.known.update((w, raw[a:b]) for w, a, b in zip(group, starts, (cuts * size).tolist()))
        self.known.update((w, ids.tobytes()) for w, ids in zip(rest, self._encode(rest)))
        self.known.update((word, self.known[stem] + self.known[marks]) for word, stem, marks in closed)

    def _folded(self, text: str | None) -> str:
        """The text with A-Z in lower case, unless that makes a special token of it."""
        if not text or not self.folds:
            return text or ""
        small = text.encode().lower().decode()
        return text if any(small.count(s) != text.count(s) for s in self.specials) else small

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as raw bytes."""
        split = [unicode_words(self._folded(text)) for text in texts]
        new = set(itertools.chain.from_iterable(split)).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = set(itertools.chain.from_iterable(split))
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def _key_hashes(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each document id."""
    both = b"".join(xxhash.xxh3_128_digest(str(i)) for i in ids.to_pylist())
    both = np.frombuffer(both, ">u8").reshape(-1, 2).astype(np.uint64)
    return both[:, 0], both[:, 1]


def _folder(uri: str, name: str) -> tuple[fs.FileSystem, str]:
    system, path = file_system(uri)
    system.create_dir(f"{path}/{name}", recursive=True)
    return system, f"{path}/{name}"


def write_store(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = END_ID) -> int:
    """Encodes all texts and writes a store to a new folder that every executor can reach.

    Returns the bytes that an id takes.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, shard = None, None, TaskContext.get().partitionId() << 32
        system, path = _folder(folder, "payload")
        for batch in by_text(batches):
            encoder = encoder or WordEncoder(tokenizer_json)
            if out is None:
                name, first, held = f"{shard:016x}-{uuid.uuid4().hex[:8]}.ids", 0, 0
                out = system.open_output_stream(f"{path}/{name}")
            end = np.array([end_id], encoder.kind).tobytes()
            texts = batch.column("text").to_pylist()
            rows = [ids + end for ids in encoder.encode(texts)]
            out.write(b"".join(rows))
            lengths = np.array([len(r) for r in rows], np.int64) // encoder.kind.itemsize
            starts = first + np.cumsum(lengths) - lengths
            first, held = first + int(lengths.sum()), held + sum(len(t or "") for t in texts)
            columns = [np.full(len(rows), shard), [name] * len(rows), starts, lengths]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "shard", "file", "first", "n_tokens"]
            )
            if held >= SHARD_TEXT_BYTES:
                out.close()
                out, shard = None, shard + 1
        if out:
            out.close()

    rows = docs.select("doc_id", "text").repartitionByRange(size // SHARD_TEXT_BYTES + 1, "doc_id")
    rows = rows.sortWithinPartitions("doc_id", F.xxhash64("text"))
    written = rows.mapInArrow(write, f"doc_id {kind}, shard long, file string, first long, n_tokens long")
    written.write.parquet(f"{folder}/documents")
    _write_index(spark, folder)
    return WordEncoder(tokenizer_json).kind.itemsize


def n_parts(documents: int) -> int:
    return documents // KEYS_PER_PART + 1


def _write_index(spark: SparkSession, folder: str) -> None:
    catalog = spark.read.parquet(f"{folder}/documents")
    parts = n_parts(catalog.count())

    def build(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("shard", "ascending"), ("first", "ascending")])
        low, high = _key_hashes(table["doc_id"])
        _, each = np.unique(low, return_index=True)
        low, high, table = low[each], high[each], table.take(pa.array(each))
        number = PerfectHash.build(low)
        order = np.argsort(number(low))
        names, file = np.unique(np.array(table["file"].to_pylist(), str), return_inverse=True)
        data = io.BytesIO()
        np.savez(
            data,
            sizes=number.sizes,
            bits=np.packbits(number.bits.astype(bool)),
            fingerprint=(high >> np.uint64(32)).astype(np.uint32)[order],
            names=names,
            name=file[order].astype(np.uint32),
            first=table["first"].to_numpy()[order],
            n_tokens=table["n_tokens"].to_numpy()[order],
        )
        system, path = _folder(folder, "index")
        name = f"{key[0].as_py():06d}-{uuid.uuid4().hex[:8]}.npz"
        with system.open_output_stream(f"{path}/{name}") as out:
            out.write(data.getvalue())
        return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "archive": [name]})

    keyed = _with_part(catalog, parts)
    keyed.groupBy("part").applyInArrow(build, "part long, archive string").write.parquet(f"{folder}/parts")


def _with_part(df: DataFrame, parts: int) -> DataFrame:
    return df.withColumn("part", F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(parts)))


def locate(keys: DataFrame, folder: str) -> DataFrame:
    """Looks up every ``doc_id`` in the index: ``file``, ``first`` and ``n_tokens``; absent keys are left out."""
    archives = keys.sparkSession.read.parquet(f"{folder}/parts")
    parts = n_parts(keys.sparkSession.read.parquet(f"{folder}/documents").count())

    def find(table: pa.Table) -> pa.Table:
        system, path = _folder(folder, "index")
        with system.open_input_file(f"{path}/{table['archive'][0].as_py()}") as file:
            index = np.load(io.BytesIO(file.read()))
        sizes = index["sizes"]
        number = PerfectHash(sizes, np.unpackbits(index["bits"], count=int(sizes.sum())).astype(np.int64))
        low, high = _key_hashes(table["doc_id"])
        at = number(low)
        there = (at >= 0) & (index["fingerprint"][at] == (high >> np.uint64(32)).astype(np.uint32))
        at = at[there]
        return pa.table(
            {
                "doc_id": table["doc_id"].filter(pa.array(there)),
                "file": pa.array(index["names"][index["name"][at]].tolist(), pa.string()),
                "first": index["first"][at],
                "n_tokens": index["n_tokens"][at],
            }
        )

    kind = keys.schema["doc_id"].dataType.simpleString()
    asked = _with_part(keys.select("doc_id"), parts).join(archives, "part")
    return asked.groupBy("part").applyInArrow(find, f"doc_id {kind}, file string, first long, n_tokens long")


def read_documents(places: DataFrame, folder: str, id_bytes: int, digest, kind: str) -> DataFrame:
    """Reads located documents back, a shard at a time, and adds ``digest(ids)`` of type ``kind`` as ``value``."""

    def read(table: pa.Table) -> pa.Table:
        system, path = _folder(folder, "payload")
        values, table = [], table.sort_by("first")
        with system.open_input_file(f"{path}/{table['file'][0].as_py()}") as file:
            for first, count in zip(table["first"].to_pylist(), table["n_tokens"].to_pylist()):
                raw = file.read_at(count * id_bytes, first * id_bytes)
                values.append(digest(np.frombuffer(raw, f"<u{id_bytes}")))
        return table.append_column("value", pa.array(values))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in places.schema.fields)
    return places.groupBy("file").applyInArrow(read, f"{schema}, value {kind}")


def shard_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids before each shard: ``file`` and ``before``."""
    shards = spark.read.parquet(f"{folder}/documents").groupBy("shard", "file").agg(F.sum("n_tokens").alias("ids"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select("file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
