"""File outputs for batch results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_report(lines: DataFrame, path: str) -> None:
    """Overwrites a text report, one line per row in section then position order.

    A global sort range-partitions the rows, so the part files, read in name
    order, hold the lines in report order.
    """
    lines.orderBy("section", "position").select(F.col("line")).write.mode("overwrite").text(path)
