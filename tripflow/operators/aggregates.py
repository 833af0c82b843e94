"""Grouped statistics over trips.

All of these are single ``groupBy().agg()`` calls: Spark computes a partial
aggregate in every task before the shuffle, so a station or bike that holds a
large share of the trips sends one partial row per task, not its trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.filters import destination_contains

def _duration():
    return F.col("tripduration")


def route_variability(trips: DataFrame) -> DataFrame:
    """Trips and sample deviation of duration per directed pair of station names."""
    return trips.groupBy("start_station_name", "end_station_name").agg(
        F.count(F.lit(1)).alias("trips"),
        F.stddev_samp(_duration()).alias("stddev_samp_duration"),
    )


def usertype_duration(trips: DataFrame) -> DataFrame:
    """Trips, mean duration and mean minutes per rider type."""
    return (
        trips.groupBy("usertype")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg(_duration()).alias("mean_duration"))
        .withColumn("mean_minutes", F.col("mean_duration") / F.lit(60.0))
    )


def cohort_stats(trips: DataFrame) -> DataFrame:
    """Trips and mean duration per birth year."""
    return trips.groupBy("birth_year").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(_duration()).alias("mean_duration")
    )


def destination_stats(trips: DataFrame) -> DataFrame:
    """Per end station: trips with a known bike, all trips, mean duration of all."""
    return trips.groupBy("end_station_name").agg(
        F.count("bikeid").alias("bikes_counted"),
        F.count(F.lit(1)).alias("trips"),
        F.avg(_duration()).alias("mean_duration"),
    )


def bike_usage(trips: DataFrame) -> DataFrame:
    """Trips, longest, shortest and total (64-bit) duration per bike and gender."""
    return trips.groupBy("bikeid", "gender").agg(
        F.count(F.lit(1)).alias("trips"),
        F.max(_duration()).alias("max_duration"),
        F.min(_duration()).alias("min_duration"),
        F.sum(_duration().cast("bigint")).alias("total_duration"),
    )


def duration_stats(trips: DataFrame, by: Sequence = ()) -> DataFrame:
    """Count, max, min and population deviation of duration over non-null durations."""
    return trips.filter(_duration().isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("trips"),
        F.max(_duration()).alias("max_duration"),
        F.min(_duration()).alias("min_duration"),
        F.stddev_pop(_duration()).alias("stddev_pop_duration"),
    )


def duration_stats_containing(trips: DataFrame, contains: str = "Avenue") -> DataFrame:
    """One row of duration statistics for trips whose end station contains a text.

    A global aggregate always yields one row, so an empty match still reports
    zero trips.
    """
    return (
        trips.filter(destination_contains(contains) & _duration().isNotNull())
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.max(_duration()).alias("max_duration"),
            F.min(_duration()).alias("min_duration"),
            F.stddev_pop(_duration()).alias("stddev_pop_duration"),
        )
        .select(
            F.lit(contains).alias("contains"),
            "trips",
            "max_duration",
            "min_duration",
            "stddev_pop_duration",
        )
    )


def duration_summary(trips: DataFrame, contains: str = "Ave") -> DataFrame:
    """Min, max, mean and population deviation per matching end station and overall.

    One pass: ``rollup`` on the station name adds the all-stations row (name
    null) to the per-station rows without a second scan.  The group of trips
    whose name itself is null never matches ``contains``, so a null name marks
    the total unambiguously.
    """
    return (
        trips.filter(destination_contains(contains) & _duration().isNotNull())
        .rollup("end_station_name")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.min(_duration()).alias("min_duration"),
            F.max(_duration()).alias("max_duration"),
            F.avg(_duration()).alias("mean_duration"),
            F.stddev_pop(_duration()).alias("stddev_pop_duration"),
        )
    )


def destination_counts(trips: DataFrame, by: Sequence = ()) -> DataFrame:
    """Trips per end station name (null is a group of its own)."""
    return trips.groupBy(*by, "end_station_name").agg(F.count(F.lit(1)).alias("trips"))


def cohort_speed(view: DataFrame) -> DataFrame:
    """Trips, mean speed and mean duration per birth year of a speed view."""
    return view.groupBy("birth_year").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("speed_mps").alias("mean_speed_mps"),
        F.avg(_duration()).alias("mean_duration"),
    )


def usertype_distance(view: DataFrame) -> DataFrame:
    """Trips, longest and shortest duration and total distance per rider type."""
    return view.groupBy("usertype").agg(
        F.count(F.lit(1)).alias("trips"),
        F.max(_duration()).alias("max_duration"),
        F.min(_duration()).alias("min_duration"),
        F.sum("distance_m").alias("total_distance_m"),
    )


def prediction_counts(scored: DataFrame, by: Sequence = ()) -> DataFrame:
    """Rows scored, rows predicted correctly and their ratio."""
    return (
        scored.groupBy(*by)
        .agg(
            F.count("prediction").alias("scored"),
            F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
        )
        .withColumn("accuracy", F.try_divide(F.col("correct"), F.col("scored")).cast("double"))
    )
