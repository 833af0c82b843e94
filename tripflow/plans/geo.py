"""Distance and speed jobs over the trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions import geo
from tripflow.operators import aggregates as agg
from tripflow.plans.reports import filtered, trips


def station_pair_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Ellipsoidal metres for every distinct pair of start and end positions."""
    return geo.station_pair_distances(trips(spark, folder))


def trip_speed_view(spark: SparkSession, folder: str) -> DataFrame:
    """Filtered trips with distance, duration and mean speed."""
    return geo.trip_speed_view(filtered(spark, folder))


def cohort_speed(spark: SparkSession, folder: str) -> DataFrame:
    return agg.cohort_speed(geo.trip_speed_view(filtered(spark, folder)))


def usertype_distance(spark: SparkSession, folder: str) -> DataFrame:
    return agg.usertype_distance(geo.trip_speed_view(filtered(spark, folder)))


# The jobs this module offers, by name.
JOBS = [
    "station_pair_distances",
    "trip_speed_view",
    "cohort_speed",
    "usertype_distance",
]
