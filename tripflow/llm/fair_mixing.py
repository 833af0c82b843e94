"""Mixing sources to target weights by weighted fair queueing.

Every document of a source waits in a queue in a shuffled order that its content
fixes.  A document is stamped with a virtual time: the words its source has sent
when half of the document is out, divided by the source's target.  Sorting all
stamps over all sources and stopping at the word budget gives each source its
share, to within half a document.  A source whose target is above its size sends
its queue again, up to ``max_repeats`` times.

Because a source's queue is cut at one place, the outcome is a small table with a
row per source: how often its whole queue is sent, and the last shuffle key of the
pass that is cut.  Texts are never shuffled, and no task holds a whole source:
running sums are taken within slices of a queue and carried over from slice totals,
which are summed the same way when there are many.

Defined results: a null source is a source of its own, last in order; null and
blank texts have size 0 and are sent with their place in the queue; rows that are
equal in id and text are sent or left out together; an empty table stays empty.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.stage import staged
from tripflow.llm.words import count_words

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Rows that one task sorts; slices of this size follow the input, so it sets tasks, not results.
SLICE_ROWS = 1_000
#: Slices whose totals one task sums, as a power of two.
BLOCK_BITS = 10
#: Steps that a span of virtual time is cut into when looking for the place where the budget runs out.
STEPS = 4_096


def targets(sources: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds each source's ``target`` to a table of ``source`` and ``source_size``.

    Weights are dealt to the sources in code-point order, null last.  A target
    stops at ``max_repeats`` times its source's size, and what is over goes to the
    others by weight.  With the sources in order of size per weight, those that
    stop are the first ones, so running sums find the level of the rest.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(in_order) - 1) % len(weights)
    filled = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rows = (
        sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place))
        .withColumn("most", F.lit(max_repeats) * F.col("source_size"))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
        .withColumn("waiting", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("level", F.col("left") / F.col("waiting"))
        .withColumn("turn", F.row_number().over(filled))
        .withColumn("first", F.when(F.col("level") <= F.col("fills_at"), F.struct("turn", "level")))
        .withColumn("first", F.min("first").over(everything))
    )
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.coalesce("first.level", F.lit(0.0)))
    return rows.select("source", "source_size", target.alias("target"))


def _running(queue: DataFrame, bits: int, block_bits: int) -> DataFrame:
    """Adds ``running``: the sum of ``size`` up to each row of its source's queue, in order of ``key``.

    Rows are dealt to parts in order; a part's number has so many bits.  Part totals form a
    shorter queue, whose running sums are found the same way until one block holds them.
    """
    totals = queue.groupBy("source", "part").agg(F.sum("size").alias("size")).withColumnRenamed("part", "key")
    if bits > block_bits:
        blocks = totals.withColumn("part", F.shiftright("key", block_bits))
        totals = _running(blocks, bits - block_bits, block_bits)
    else:
        totals = totals.withColumn("running", F.sum("size").over(Window.partitionBy("source").orderBy("key")))
    carried = totals.select(
        F.col("source").alias("of"), F.col("key").alias("of_part"), (F.col("running") - F.col("size")).alias("carried")
    )
    within = F.sum("size").over(Window.partitionBy("source", "part").orderBy("key"))
    return (
        queue.withColumn("within", within)
        .join(carried, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
        .withColumn("running", F.col("within") + F.col("carried"))
        .drop("within", "carried", "of", "of_part")
    )


def shuffle_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A document's place in its source's shuffled queue."""
    return F.xxhash64(doc_id, text)


def _within_budget(sent: DataFrame, budget: float, slice_rows: int) -> DataFrame:
    """The rows of a stored table that come first by ``stamp`` and hold ``budget`` words, to within half a row.

    Words are summed by step of virtual time.  The step in which the budget runs out is
    cut into steps again, until one task can sort its rows.
    """
    edge, earlier, left = sent, [], budget
    span = sent.agg(F.min("stamp").alias("low"), F.max("stamp").alias("high"), F.count("*").alias("rows")).first()
    while span["rows"] > slice_rows and span["low"] < span["high"]:
        step = F.floor((F.col("stamp") - span["low"]) / (span["high"] - span["low"]) * STEPS)
        by_step = edge.groupBy(step.alias("step")).agg(
            F.sum("size").alias("words"),
            F.min("stamp").alias("low"),
            F.max("stamp").alias("high"),
            F.count("*").alias("rows"),
        )
        upto = F.sum("words").over(Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0))
        span = by_step.withColumn("upto", upto).filter(F.col("upto") > F.floor(F.lit(left))).orderBy("step").first()
        if span is None:
            return sent
        earlier.append(edge.filter(step < span["step"]))
        edge = edge.filter(step == span["step"])
        left -= span["upto"] - span["words"]
    in_time = Window.orderBy("stamp", F.col("source").asc_nulls_last(), "pass", "key")
    upto = F.sum("size").over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    edge = edge.withColumn("upto", upto).filter(F.col("upto") - F.col("size") / 2 <= left).drop("upto")
    return functools.reduce(DataFrame.unionByName, earlier, edge)


def plan_mix(
    sized: DataFrame,
    weights=WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    slice_rows: int = SLICE_ROWS,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """What to send of each source, from a stored table of ``source``, ``size`` and ``key``.

    Returns a row per source: ``source_size``, ``target``, ``passes`` (times the
    whole queue is sent) and ``last_key`` (the next pass is sent up to here).
    """
    sources = staged(
        targets(
            sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats
        ),
        "mix-targets",
    )
    largest = sized.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    bits = (largest // slice_rows).bit_length()
    # High bits of the key, so that parts follow the order of the queue.
    part = F.shiftright("key", 64 - bits) if bits else F.lit(0).cast("long")
    queue = sized.groupBy("source", "key").agg(F.sum("size").alias("size")).withColumn("part", part)
    queue = _running(queue, bits, block_bits)
    sources_again = sources.withColumnRenamed("source", "of")
    sent = (
        queue.join(sources_again, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .withColumn("served", F.col("pass") * F.col("source_size") + F.col("running") - F.col("size") / 2)
        .withColumn("stamp", F.try_divide("served", "target"))
        .filter("stamp IS NOT NULL")
        .select("source", "pass", "key", "size", "stamp")
    )
    sent = staged(sent, "mix-stamps")
    budget = sources.agg(F.sum("target")).first()[0] or 0.0
    sent = _within_budget(sent, budget, slice_rows)
    cuts = sent.groupBy(F.col("source").alias("of")).agg(F.max(F.struct("pass", "key")).alias("last"))
    return staged(
        sources.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source",
            "source_size",
            "target",
            F.coalesce("last.pass", F.lit(0)).alias("passes"),
            F.col("last.key").alias("last_key"),
        ),
        "mix-plan",
    )


def with_copies(docs: DataFrame, plan: DataFrame, source: Column, key: Column) -> DataFrame:
    """Adds the plan's columns and ``copies``: how often each document is sent."""
    plan = plan.withColumnRenamed("source", "plan_source")
    copies = F.col("passes") + F.when(key <= F.col("last_key"), 1).otherwise(0)
    return (
        docs.join(plan, source.eqNullSafe(F.col("plan_source")))
        .withColumn("copies", copies)
        .drop("plan_source", "passes", "last_key")
    )


def sizes(docs: DataFrame) -> DataFrame:
    """The stored table that a mix is planned from; the only pass over the texts."""
    return staged(
        docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), shuffle_key().alias("key")),
        "mix-sizes",
    )


def mixed(docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents that the mix sends, one row for each time, with their own columns."""
    plan = plan_mix(sizes(docs), weights, max_repeats)
    rows = docs.select(F.struct("*").alias("doc"))
    key = F.xxhash64("doc.doc_id", "doc.text")
    sent = with_copies(rows, plan, F.col("doc.source"), key)
    return sent.filter("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
