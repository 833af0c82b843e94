"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.stage import staged


def components(links: DataFrame) -> DataFrame:
    """``member`` and ``component`` for every end of a link ``a``, ``b``; a component is its smallest member.

    Alternates two steps until nothing moves: each node's larger neighbours link to
    its smallest neighbour, then its smaller neighbours do.  Paths shrink by half or
    more each time, and the number of links never grows.
    """
    pairs = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = staged(pairs.distinct(), "links")
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.filter("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        pairs = staged(
            smaller.select("a", F.col("low").alias("b"))
            .union(smaller.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct(),
            "links",
        )
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return pairs.select(F.col("a").alias("member"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct()
    )
