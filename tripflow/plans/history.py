"""Jobs over the histories of bikes, stations and routes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import history
from tripflow.plans.ingest import unified_trips
from tripflow.plans.reports import TRIPS_CTE, table, trips
from tripflow.schema import TRIP_COLUMNS, canonical_from_raw
from tripflow.sources.tables import read_raw_rides


def single_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical trips, rows that are equal in all columns of the trip table taken once."""
    return read_raw_rides(spark, table(folder, "rides")).distinct().select(*canonical_from_raw())


def bike_idle_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per bike, the time between docking and the next undocking, to find bikes standing unused."""
    return history.idle_gaps(trips(spark, folder))


def station_bike_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes and free docks that each station needs at midnight so that it never runs empty or full."""
    return history.station_balance(single_trips(spark, folder))


def _day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def station_demand_forecast(
    spark: SparkSession,
    folder: str,
    history_from: str = "2013-07-01",
    forecast_from: str = "2013-08-25",
    forecast_to: str = "2013-09-01",
) -> DataFrame:
    """Departures expected per station and hour of the coming week, beside those that took place."""
    days = (_day(text) for text in (history_from, forecast_from, forecast_to))
    return history.departure_forecast(trips(spark, folder), *days)


def merged_trip_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip of the trip table, the export files and both topics once, with its rows in each source.

    Trips are the same when all fifteen columns are equal, nulls included.
    """
    stored = trips(spark, folder).select(F.lit("rides").alias("source"), *TRIP_COLUMNS)
    rows = stored.unionByName(unified_trips(spark, folder).select("source", *TRIP_COLUMNS))
    held = [F.count_if(F.col("source") == s).alias(f"{s}_rows") for s in ("rides", "csv", "text", "typed")]
    return rows.groupBy(*TRIP_COLUMNS).agg(*held)


# ---------------------------------------------------------------- DuckDB statements

BIKE_IDLE_GAPS_SQL = TRIPS_CTE + """
, known AS (
  SELECT DISTINCT bikeid, starttime, stoptime, start_station_id, end_station_id FROM trips
  WHERE bikeid IS NOT NULL AND starttime IS NOT NULL AND stoptime IS NOT NULL
), linked AS (
  SELECT *, lead(starttime) OVER w AS next_start, lead(start_station_id) OVER w AS next_station_id FROM known
  WINDOW w AS (PARTITION BY bikeid ORDER BY starttime, stoptime, start_station_id NULLS LAST, end_station_id NULLS LAST)
)
SELECT bikeid, end_station_id AS station_id, stoptime AS docked_at, next_station_id, next_start,
       (epoch(next_start) - epoch(stoptime))::BIGINT AS idle_seconds, end_station_id <> next_station_id AS moved
FROM linked WHERE next_start IS NOT NULL"""

_SINGLE_TRIPS_CTE = TRIPS_CTE.replace("FROM rides", "FROM (SELECT DISTINCT * FROM rides)")

STATION_BIKE_BALANCE_SQL = _SINGLE_TRIPS_CTE + """
, changes AS (
  SELECT start_station_id AS station_id, starttime AS t, -1 AS change FROM trips
  UNION ALL SELECT end_station_id, stoptime, 1 FROM trips
), run AS (
  SELECT station_id, CAST(t AS DATE) AS day, change,
         sum(change) OVER (PARTITION BY station_id, CAST(t AS DATE) ORDER BY t) AS stock
  FROM changes WHERE station_id IS NOT NULL AND t IS NOT NULL
)
SELECT day, station_id, greatest(0, -min(stock))::BIGINT AS bikes_needed,
       greatest(0, max(stock))::BIGINT AS docks_needed, sum(change)::BIGINT AS closing_balance
FROM run GROUP BY day, station_id"""


# The jobs this module offers, by name.
JOBS = [
    "bike_idle_gaps",
    "station_bike_balance",
    "station_demand_forecast",
    "merged_trip_history",
]
