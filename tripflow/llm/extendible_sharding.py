"""Sharding by extendible hashing: only shards that are too large split on another hash bit.

A document's hash names its path; a shard is a prefix of that path.  Starting from
one shard, every shard above the byte limit splits on its next bit, until each fits.
Sizes are summed once per cell, a prefix somewhat longer than most shards need, and
every level of the directory is a sum over those cells.  Only cells that are still
too large are summed again with more bits.

Defined results: a null text has 0 bytes; a document larger than the limit ends in a
shard of its own; rows that are equal in id and text share a path that no bit can
split, so a shard of nothing but such copies is dealt out evenly to numbered parts, each
of as many whole copies as fit the limit at most, and ``shard_bytes`` is the part's own;
an empty table has no shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.stage import staged

SHARD_BYTES = 64 << 20
#: Full shards that a writing task gets on average.
TASK_SHARDS = 8
#: A cell has so many bits more than it takes to give every shard the limit on average.
SPARE_BITS = 3
PATH_BITS = 63
#: Bytes of a copy times the copies that a part gets when they take turns.
PART_BYTES = """
    found.shard_bytes div found.copies
    * (found.copies div found.parts + int(part < found.copies % found.parts))
"""


def _shift(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits.cast("int"))


def path(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A document's place in the hash space."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 1)


def _cell(bits: int) -> Column:
    return F.shiftright("path", PATH_BITS - bits)


def _undivided() -> tuple[Column, Column]:
    """``parts`` and ``copies`` of a shard that is not dealt out."""
    return F.lit(1).cast("long").alias("parts"), F.lit(1).cast("long").alias("copies")


def _fitting(cells: DataFrame, top: int, bits: int, limit: int) -> DataFrame:
    """Each cell's shard: the shortest prefix, from ``top`` to ``bits`` long, that fits the limit."""
    levels = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(top), F.lit(bits))).alias("depth"))
    levels = levels.withColumn("prefix", _shift(F.col("cell"), F.lit(bits) - F.col("depth")))
    fits = (
        levels.groupBy("depth", "prefix")
        .agg(F.sum("bytes").alias("shard_bytes"))
        .filter(F.col("shard_bytes") <= limit)
    )
    return (
        levels.join(fits, ["depth", "prefix"])
        .groupBy("cell")
        .agg(F.min(F.struct("depth", "prefix", "shard_bytes", *_undivided())).alias("shard"))
    )


def directory(sized: DataFrame, limit: int = SHARD_BYTES) -> list[tuple[int, DataFrame]]:
    """The directory for a stored table of ``path`` and ``bytes``.

    A list of (bits, table); each table maps the cells of so many bits to their
    ``shard``: depth, prefix, bytes, parts and copies.  Cells that need more bits are in the
    next table.  Almost always there is one.
    """
    total = sized.agg(F.sum("bytes")).first()[0] or 0
    top, bits = 0, min(PATH_BITS, (total // limit).bit_length() + SPARE_BITS)
    levels, left = [], sized
    while True:
        cells = staged(
            left.groupBy(_cell(bits).alias("cell")).agg(
                F.sum("bytes").alias("bytes"),
                F.count("*").alias("rows"),
                (F.min("path") == F.max("path")).alias("alone"),
            ),
            "shard-cells",
        )
        fitting_copies = F.greatest(F.lit(1), F.expr(f"{limit} * rows div greatest(bytes, 1)"))
        whole = F.struct(
            F.lit(bits).alias("depth"),
            F.col("cell").alias("prefix"),
            F.col("bytes").alias("shard_bytes"),
            F.ceil(F.col("rows") / fitting_copies).alias("parts"),
            F.col("rows").alias("copies"),
        )
        found = cells.join(_fitting(cells, top, bits, limit), "cell", "left")
        found = found.select("cell", F.coalesce("shard", F.when(F.col("alone"), whole)).alias("shard"))
        found = staged(found, "shard-directory")
        levels.append((bits, found.filter("shard IS NOT NULL")))
        too_large = found.filter("shard IS NULL").select("cell")
        if too_large.isEmpty():
            return levels
        left = left.withColumn("cell", _cell(bits)).join(too_large, "cell", "left_semi").drop("cell")
        top, bits = bits + 1, min(PATH_BITS, bits + 8)


def _dealt(rows: DataFrame) -> DataFrame:
    """Adds ``part``: copies that exceed the limit together take turns, other rows have none.

    The copies are stored first, which fixes the number that tells them apart.
    """
    divided = F.coalesce(F.col("found.parts") > 1, F.lit(False))
    copies = staged(rows.filter(divided).withColumn("at", F.monotonically_increasing_id()), "shard-copies")
    turn = F.row_number().over(Window.partitionBy("found.depth", "found.prefix").orderBy("at")) - 1
    turns = copies.select("at", F.pmod(turn, F.col("found.parts")).alias("part"))
    dealt = copies.join(turns, "at").drop("at")
    return rows.filter(~divided).withColumn("part", F.lit(None).cast("long")).unionByName(dealt)


def assign(rows: DataFrame, levels: list[tuple[int, DataFrame]]) -> DataFrame:
    """Replaces the column ``path`` by ``shard`` (its bits as text), ``depth`` and ``shard_bytes``."""
    rows = rows.withColumn("found", F.lit(None))
    for bits, level in levels:
        level = level.withColumnRenamed("shard", "next")
        rows = (
            rows.join(level, _cell(bits) == F.col("cell"), "left")
            .withColumn("found", F.coalesce("found", "next"))
            .drop("cell", "next")
        )
    if any(not level.filter("shard.parts > 1").isEmpty() for _, level in levels):
        rows = _dealt(rows)
    else:
        rows = rows.withColumn("part", F.lit(None).cast("long"))
    bits = F.lpad(F.bin("found.prefix"), F.col("found.depth"), F.lit("0"))
    bits = F.when(F.col("found.depth") == 0, "").otherwise(bits)
    return rows.select(
        *(c for c in rows.columns if c not in ("found", "path", "part")),
        F.when(F.col("part").isNotNull(), F.concat_ws("-", bits, F.col("part").cast("string"))).otherwise(bits).alias("shard"),
        F.col("found.depth").alias("depth"),
        F.when(F.col("part").isNotNull(), F.expr(PART_BYTES)).otherwise(F.col("found.shard_bytes")).alias("shard_bytes"),
    )


def sizes(docs: DataFrame) -> DataFrame:
    """The stored table that a directory is built from, one narrow row per document."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return staged(docs.select("doc_id", size.alias("bytes"), path().alias("path")), "shard-sizes")


def sharded(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The documents with the columns ``shard``, ``depth`` and ``shard_bytes`` in place of any of these names."""
    return _with_shards(docs, directory(sizes(docs), limit))


def _with_shards(docs: DataFrame, levels: list[tuple[int, DataFrame]]) -> DataFrame:
    rows = docs.select(F.struct("*").alias("doc"), path().alias("path"))
    own = [F.col(f"doc.`{c}`") for c in docs.columns if c not in ("shard", "depth", "shard_bytes")]
    return assign(rows, levels).select(*own, "shard", "depth", "shard_bytes")


def write_shards(docs: DataFrame, folder: str, limit: int = SHARD_BYTES) -> None:
    """Writes each shard as one Parquet file in a folder ``shard=<bits>`` of a new ``folder``.

    Tasks follow the input: each writes a few shards, one after the other.  A lone shard has
    no bits and stands in Spark's folder for an empty value.  Name ``shard`` as a string in the
    schema when reading the folder, or Spark may take the bits for numbers.
    """
    sized = sizes(docs)
    total = sized.agg(F.sum("bytes")).first()[0] or 0
    rows = _with_shards(docs, directory(sized, limit))
    rows.repartition(1 + total // (TASK_SHARDS * limit), "shard").write.partitionBy("shard").parquet(folder)
