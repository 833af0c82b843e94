"""The trip table: reading it into the canonical schema and storing it.

The trip table holds the fifteen export columns with times and birth year
still as text.  ``read_rides`` parses them; the parse is a pure projection, so
Parquet column pruning and filter pushdown on the untouched columns still
reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.schema import RAW_TRIP_SCHEMA, TIME_COLUMNS, TRIP_SCHEMA, canonical_from_raw


def read_raw_rides(spark: SparkSession, path: str) -> DataFrame:
    """The trip table as stored: times and birth year as text."""
    return spark.read.schema(RAW_TRIP_SCHEMA).parquet(path)


def read_rides(spark: SparkSession, path: str, started_after: str | None = None) -> DataFrame:
    """The trip table in the canonical schema.

    ``started_after`` (``yyyy-MM-dd HH:mm:ss``) adds a filter on the start-time
    *text* that Parquet can push to the scan.  It only drops rows that the
    exact timestamp test would drop as well: text in the exact shape orders
    the same way as the time it names, and text in any other shape parses to
    null.  Callers still apply the exact test on the parsed column.
    """
    raw = read_raw_rides(spark, path)
    if started_after is not None:
        raw = raw.filter(F.col("starttime") > F.lit(started_after))
    return raw.select(*canonical_from_raw())


def with_start_date(trips: DataFrame) -> DataFrame:
    """Adds ``start_date``, the UTC calendar date of ``starttime``."""
    return trips.withColumn("start_date", utc_date("starttime"))


def utc_date(column: str):
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(column)) / 86400).cast("int"))


def write_canonical_rides(trips: DataFrame, path: str) -> None:
    """Stores canonical trips partitioned by ``start_date``, replacing old output.

    A rebalance on ``start_date`` groups each date's rows into few tasks, so
    the table does not get one small file per task and date; adaptive
    execution splits a date that holds an outsized share of the trips over
    several tasks instead of funnelling it into one.
    """
    (
        with_start_date(trips)
        .hint("rebalance", "start_date")
        .write.mode("overwrite")
        # Replace the whole table, also where the session overwrites
        # partitions dynamically.
        .option("partitionOverwriteMode", "static")
        .partitionBy("start_date")
        .parquet(path)
    )


CANONICAL_TABLE_SCHEMA = T.StructType([*TRIP_SCHEMA.fields, T.StructField("start_date", T.DateType())])


def read_canonical_rides(spark: SparkSession, path: str) -> DataFrame:
    """Reads the stored canonical table; filters on ``start_date`` prune folders.

    The schema is given, so the partition column is a date whatever the
    session's partition type inference.
    """
    return spark.read.schema(CANONICAL_TABLE_SCHEMA).parquet(path)


def parse_failures(raw: DataFrame) -> DataFrame:
    """Raw time and birth-year texts that fail to parse, with their counts.

    One aggregation over an unpivot of the three checked fields; the partial
    aggregate runs before the shuffle, so a frequent bad value costs one row
    per task.
    """
    from tripflow.schema import parse_birth_year, parse_time

    checks = [
        F.struct(F.lit(c).alias("field"), F.col(c).alias("raw"), parse_time(c).isNull().alias("bad"))
        for c in TIME_COLUMNS
    ]
    checks.append(
        F.struct(
            F.lit("birthyear").alias("field"),
            F.col("birthyear").alias("raw"),
            ((F.col("birthyear") != F.lit("\\N")) & parse_birth_year("birthyear").isNull()).alias("bad"),
        )
    )
    # Explode and filter stay in generated code; valid fields are dropped
    # before the partial aggregate, so they add nothing to the shuffle.
    return (
        raw.select(F.explode(F.array(*checks)).alias("c"))
        .select("c.*")
        .filter(F.col("raw").isNotNull() & F.col("bad"))
        .groupBy("field", "raw")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
