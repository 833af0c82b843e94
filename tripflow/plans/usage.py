"""Station and rider usage over the trip table.

* ``station_daily_flow``: per station and UTC day, bikes leaving and arriving
  and the difference, which is what a rebalancing crew has to move.
* ``hourly_usertype_mix``: per hour of the day (UTC) and rider type, trips,
  mean duration and the type's share of the hour's trips.
* ``route_duration_quantiles``: per route of the filtered trips, the median and
  90th percentile of duration, steadier than the mean under the long tail of
  durations.
* ``station_name_history``: station ids that appear under more than one name,
  with the first and last day of each name, so reports can group by a stable
  station key and cleaning rules can map old names to new ones.

Each is one aggregation with partial aggregation before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.plans.reports import TRIPS_CTE, filtered, trips
from tripflow.sources.tables import utc_date

# Relative rank error of the percentiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def station_flow(trips_df: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow per (day, station name).

    Every trip is one departure on the day it started at its start station and
    one arrival on the day it ended at its end station.  One pass: each trip
    becomes two events, aggregated together.  Events without a day are left
    out; a null station name is a station of its own.
    """
    events = trips_df.select(
        F.explode(
            F.array(
                F.struct(
                    utc_date("starttime").alias("day"),
                    F.col("start_station_name").alias("station_name"),
                    F.lit(1).alias("departure"),
                    F.lit(0).alias("arrival"),
                ),
                F.struct(
                    utc_date("stoptime").alias("day"),
                    F.col("end_station_name").alias("station_name"),
                    F.lit(0).alias("departure"),
                    F.lit(1).alias("arrival"),
                ),
            )
        ).alias("e")
    ).select("e.*")
    return (
        events.filter(F.col("day").isNotNull())
        .groupBy("day", "station_name")
        .agg(F.sum("departure").cast("bigint").alias("departures"), F.sum("arrival").cast("bigint").alias("arrivals"))
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
    )


def usertype_mix(trips_df: DataFrame) -> DataFrame:
    """Trips, mean duration and share of the hour per (UTC hour, rider type).

    The share divides by the hour's total with a window over the aggregate,
    which holds at most 24 hours times the rider types.
    """
    hour = F.pmod(F.floor(F.unix_seconds("starttime") / 3600), F.lit(24)).cast("int")
    counts = (
        trips_df.filter(F.col("starttime").isNotNull())
        .groupBy(hour.alias("hour"), "usertype")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("tripduration").alias("mean_duration"))
    )
    per_hour = Window.partitionBy("hour")
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(per_hour))


def route_quantiles(trips_df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Trips, median and 90th percentile of duration per directed route.

    ``percentile_approx`` keeps a bounded summary per route, so a route with a
    large share of all trips costs no more memory than any other.  The values
    are durations that occur in the route.
    """
    d = F.col("tripduration")
    return trips_df.groupBy("start_station_name", "end_station_name").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx(d, 0.5, accuracy).alias("median_duration"),
        F.percentile_approx(d, 0.9, accuracy).alias("p90_duration"),
    )


def station_names(trips_df: DataFrame) -> DataFrame:
    """Per station id and exact name: trips seen (as start or end), first and
    last UTC day, for ids that carry more than one name.

    Every trip contributes its start and its end station.  The per-(id, name)
    table is bounded by the stations and their names; the names per id are
    counted with a window over it.
    """
    ends = trips_df.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("start_station_id").alias("station_id"),
                    F.col("start_station_name").alias("station_name"),
                    utc_date("starttime").alias("day"),
                ),
                F.struct(
                    F.col("end_station_id").alias("station_id"),
                    F.col("end_station_name").alias("station_name"),
                    utc_date("stoptime").alias("day"),
                ),
            )
        ).alias("e")
    ).select("e.*")
    per_name = (
        ends.filter(F.col("station_id").isNotNull() & F.col("station_name").isNotNull())
        .groupBy("station_id", "station_name")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("station_id"))
    return per_name.withColumn("names", names).filter(F.col("names") > 1).drop("names")


def station_daily_flow(spark: SparkSession, folder: str) -> DataFrame:
    return station_flow(trips(spark, folder))


def hourly_usertype_mix(spark: SparkSession, folder: str) -> DataFrame:
    return usertype_mix(trips(spark, folder))


def route_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return route_quantiles(filtered(spark, folder))


def station_name_history(spark: SparkSession, folder: str) -> DataFrame:
    return station_names(trips(spark, folder))


STATION_DAILY_FLOW_SQL = TRIPS_CTE + """
, events AS (
  SELECT CAST(starttime AS DATE) AS day, start_station_name AS station_name, 1 AS departure, 0 AS arrival FROM trips
  UNION ALL
  SELECT CAST(stoptime AS DATE), end_station_name, 0, 1 FROM trips
)
SELECT day, station_name, sum(departure)::BIGINT AS departures, sum(arrival)::BIGINT AS arrivals,
       (sum(arrival) - sum(departure))::BIGINT AS net_flow
FROM events WHERE day IS NOT NULL GROUP BY day, station_name"""

STATION_NAME_HISTORY_SQL = TRIPS_CTE + """
, ends AS (
  SELECT start_station_id AS station_id, start_station_name AS station_name, CAST(starttime AS DATE) AS day FROM trips
  UNION ALL
  SELECT end_station_id, end_station_name, CAST(stoptime AS DATE) FROM trips
), per_name AS (
  SELECT station_id, station_name, count(*)::BIGINT AS trips, min(day) AS first_day, max(day) AS last_day
  FROM ends WHERE station_id IS NOT NULL AND station_name IS NOT NULL
  GROUP BY station_id, station_name
)
SELECT station_id, station_name, trips, first_day, last_day FROM (
  SELECT *, count(*) OVER (PARTITION BY station_id) AS names FROM per_name
) WHERE names > 1"""

HOURLY_USERTYPE_MIX_SQL = TRIPS_CTE + """
, counts AS (
  SELECT hour(starttime) AS hour, usertype, count(*)::BIGINT AS trips, avg(tripduration) AS mean_duration
  FROM trips WHERE starttime IS NOT NULL GROUP BY ALL
)
SELECT hour, usertype, trips, mean_duration, trips / sum(trips) OVER (PARTITION BY hour) AS share
FROM counts"""


# The jobs this module offers, by name.
JOBS = [
    "station_daily_flow",
    "hourly_usertype_mix",
    "route_duration_quantiles",
    "station_name_history",
]
