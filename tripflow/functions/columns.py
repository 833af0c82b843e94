"""Derived columns on trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_locations(trips: DataFrame) -> DataFrame:
    """Adds ``start_location`` and ``end_location``, each ``[[lat, lon]]``.

    A null coordinate stays a null element; the arrays are never null.
    """
    return trips.withColumns(
        {
            "start_location": F.array(F.array("start_station_latitude", "start_station_longitude")),
            "end_location": F.array(F.array("end_station_latitude", "end_station_longitude")),
        }
    )


def with_age(df: DataFrame, as_of_year: int = 2013) -> DataFrame:
    """Age in a fixed year from the birth year."""
    return df.withColumn("age", F.lit(int(as_of_year)) - F.col("birth_year"))


def with_duration_units(df: DataFrame, column: str = "tripduration") -> DataFrame:
    """Adds ``<column>_minutes`` and ``<column>_hours`` from seconds."""
    return df.withColumns(
        {
            f"{column}_minutes": F.col(column) / F.lit(60.0),
            f"{column}_hours": F.col(column) / F.lit(3600.0),
        }
    )


def with_emit_time(df: DataFrame, column: str = "emitted_at") -> DataFrame:
    """Stamps rows with the wall clock of the job that writes them."""
    return df.withColumn(column, F.current_timestamp())


def iso_utc_seconds(column: str):
    """A timestamp as ISO-8601 UTC text to the second, e.g. ``2013-09-02T08:00:00Z``."""
    since_epoch = F.make_dt_interval(secs=F.unix_seconds(F.col(column)))
    utc = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return F.concat(F.translate(utc.cast("string"), " ", "T"), F.lit("Z"))
