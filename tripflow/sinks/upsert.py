"""An upsert table on plain Parquet for micro-batch results keyed by window.

Every micro-batch writes its rows into its own ``version=<n>`` folder with
``overwrite``, so a batch that is replayed after a failure replaces its own
earlier output instead of adding to it.  Readers keep, for every key, the row
of the highest version, so a window emitted again later (for example after a
restart) replaces the earlier row.  Stream batches use even versions
(``2 * batch_id``); a closing write at the end of a bounded run uses the odd
version after its last batch, so any later batch still wins over it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class UpsertTable:
    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write(self, rows: DataFrame, version: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/version={int(version)}")

    def batch_writer(self):
        """A ``foreachBatch`` function writing micro-batch ``n`` as version ``2n``."""

        def write_batch(rows: DataFrame, batch_id: int) -> None:
            self.write(rows, 2 * int(batch_id))

        return write_batch

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows: per key, the row of the highest version."""
        stored = spark.read.parquet(self.path)
        value_cols = [c for c in stored.columns if c not in self.keys and c != "version"]
        # The version is compared as a number even where the session reads
        # partition values as text.
        latest = stored.groupBy(*self.keys).agg(
            F.max_by(F.struct(*value_cols), F.col("version").cast("long")).alias("row")
        )
        return latest.select(*self.keys, *[F.col(f"row.{c}").alias(c) for c in value_cols])
