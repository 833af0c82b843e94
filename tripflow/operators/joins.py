"""Joins with a side that is worked out once and stored before it is joined."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripflow.session import work_dir


def join_stored(big: DataFrame, small: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """Joins ``big`` with ``small`` after writing ``small`` to a new folder.

    Spark then knows its size in bytes and broadcasts it only below its own
    threshold; beyond that, adaptive execution splits skewed keys.  Every call
    works ``small`` out anew, so rows that arrived since the last one are in it.
    """
    spark = big.sparkSession
    path = f"{work_dir(spark)}/join-sides/{uuid.uuid4().hex}"
    small.write.parquet(path)
    return big.join(spark.read.schema(small.schema).parquet(path), list(on), how)
