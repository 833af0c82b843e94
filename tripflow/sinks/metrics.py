"""Monitoring points as lines of a time-series database's text protocol.

A line is ``measurement field=value,... timestamp``: integer fields carry an
``i`` suffix, the timestamp is in nanoseconds, and null fields are left out
(the protocol has no null).  Spaces and commas in the measurement name are
escaped with a backslash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FLOAT_FIELDS = [
    "start_station_latitude",
    "start_station_longitude",
    "end_station_latitude",
    "end_station_longitude",
    "accuracy",
]
INT_FIELDS = ["tripduration", "predictions", "correct"]


def _escape_measurement(c: Column) -> Column:
    return F.regexp_replace(c, r"([ ,])", r"\\$1")


def _field(name: str) -> Column:
    value = F.col(name)
    if name in INT_FIELDS:
        text = F.concat(value.cast("string"), F.lit("i"))
    else:
        text = F.when(~F.isnan(value), value.cast("string"))
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}="), text))


def metric_lines(points: DataFrame, time_col: str = "window_start") -> DataFrame:
    """``(window_start, line)`` for every point."""
    fields = F.concat_ws(",", *[_field(n) for n in INT_FIELDS + FLOAT_FIELDS if n in points.columns])
    nanos = (F.unix_micros(F.col(time_col)) * F.lit(1000)).cast("string")
    line = F.concat_ws(" ", _escape_measurement(F.col("measurement")), fields, nanos)
    return points.select(time_col, line.alias("line"))


def write_metric_points(points: DataFrame, path: str, version: int) -> None:
    """Writes one batch of points as text-protocol lines, in time order, to its own folder under ``path``.

    A batch that runs again replaces its own lines, so none is there twice.
    """
    lines = metric_lines(points).orderBy("window_start").select("line")
    lines.write.mode("overwrite").text(f"{path}/version={int(version)}")


def read_metric_points(spark: SparkSession, path: str) -> DataFrame:
    """The stored points as columns, one per measurement and time: ``time``, ``measurement`` and every field.

    As in a time-series database, a point written again replaces the earlier one.
    """
    stored = spark.read.schema("value string, version long").text(path)
    # The fields hold no blank, so the last two blanks part name, fields and time.
    name, fields, nanos = (F.regexp_extract("value", r"^(.*) (\S*) (-?\d+)$", i) for i in (1, 2, 3))
    points = stored.select(
        F.timestamp_micros((nanos.cast("long") / 1000).cast("long")).alias("time"),
        F.regexp_replace(name, r"\\([ ,])", "$1").alias("measurement"),
        F.str_to_map(fields, F.lit(","), F.lit("=")).alias("fields"),
        "version",
    )
    latest = points.groupBy("time", "measurement").agg(F.max_by("fields", "version").alias("fields"))
    ints = [F.regexp_replace(F.col("fields")[n], "i$", "").cast("long").alias(n) for n in INT_FIELDS]
    return latest.select("time", "measurement", *[F.col("fields")[n].cast("double").alias(n) for n in FLOAT_FIELDS], *ints)
