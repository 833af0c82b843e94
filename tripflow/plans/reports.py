"""Batch jobs over the trip table: the report sections and their building blocks.

Each job takes a Spark session and the folder holding the tables and returns a
lazy DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL
over views named after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.columns import with_locations
from tripflow.operators import aggregates as agg
from tripflow.operators import filters as flt
from tripflow.operators import ranking
from tripflow.operators.report import report_aggregates, report_lines
from tripflow.session import job_dir
from tripflow.sinks.files import write_report
from tripflow.sources.csv_lines import read_trips_csv
from tripflow.sources.tables import (
    parse_failures,
    read_canonical_rides,
    read_raw_rides,
    read_rides,
    write_canonical_rides,
)


def table(folder: str, name: str) -> str:
    """Path of one table in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def trips(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical trips of the trip table."""
    return read_rides(spark, table(folder, "rides"))


def filtered(
    spark: SparkSession,
    folder: str,
    started_after: str = flt.STARTED_AFTER,
    exports: str | None = None,
    **bounds: float,
) -> DataFrame:
    """Trips passing the report filter, with a pushable prefilter on the start text.

    The report jobs pass on the bounds of ``filter_trips``: ``min_start_lat``,
    ``max_end_lon`` and ``started_after``.  With ``exports``, a path or pattern of
    export files of any dialect, they report on those instead of the trip table.
    """
    if exports:
        rides = read_trips_csv(spark, exports)
    else:
        rides = read_rides(spark, table(folder, "rides"), started_after=started_after)
    return flt.filter_trips(rides, started_after=started_after, **bounds)


# ---------------------------------------------------------------- jobs


def filtered_rides(spark: SparkSession, folder: str, **bounds) -> DataFrame:
    """Trips north of 40.70, west of -73.96 at the end, started after 2013-08-15."""
    return filtered(spark, folder, **bounds)


def canonical_rides_table(spark: SparkSession, folder: str) -> DataFrame:
    """Writes canonical trips partitioned by start date and returns the stored table."""
    out = job_dir(spark, "canonical_rides", folder)
    write_canonical_rides(trips(spark, folder), out)
    return read_canonical_rides(spark, out)


def ride_locations(spark: SparkSession, folder: str) -> DataFrame:
    return with_locations(trips(spark, folder))


def preview_filtered_rides(spark: SparkSession, folder: str, **bounds) -> DataFrame:
    return ranking.preview_trips(filtered(spark, folder, **bounds), 50)


def ride_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    return parse_failures(read_raw_rides(spark, table(folder, "rides")))


def route_duration_spread(spark: SparkSession, folder: str, **bounds) -> DataFrame:
    return agg.route_variability(filtered(spark, folder, **bounds))


def steadiest_routes(spark: SparkSession, folder: str, **bounds) -> DataFrame:
    return ranking.steadiest_routes(filtered(spark, folder, **bounds), k=1, min_trips=2)


def usertype_mean_duration(spark: SparkSession, folder: str, **bounds) -> DataFrame:
    return ranking.slow_usertypes(filtered(spark, folder, **bounds), 600)


def birth_year_cohorts(spark: SparkSession, folder: str, **bounds) -> DataFrame:
    return agg.cohort_stats(filtered(spark, folder, **bounds))


def ranked_cohorts(spark: SparkSession, folder: str, **bounds) -> DataFrame:
    return ranking.rank_cohorts(filtered(spark, folder, **bounds), "199", 2013)


def destination_duration_stats(spark: SparkSession, folder: str, **bounds) -> DataFrame:
    return agg.destination_stats(filtered(spark, folder, **bounds))


def ranked_avenue_destinations(spark: SparkSession, folder: str, **bounds) -> DataFrame:
    return ranking.rank_destinations(filtered(spark, folder, **bounds), "%Avenue%")


def bike_gender_usage(spark: SparkSession, folder: str, **bounds) -> DataFrame:
    return agg.bike_usage(filtered(spark, folder, **bounds))


def top_female_bikes(spark: SparkSession, folder: str, **bounds) -> DataFrame:
    return ranking.top_bikes(filtered(spark, folder, **bounds), gender=2, k=1)


def trip_report_batch(spark: SparkSession, folder: str, **bounds) -> DataFrame:
    """Builds the five-section report and returns its rows.

    The trips are scanned once: the aggregates of all five sections (a table
    bounded by the stations, bikes and cohorts) are written as a table in the
    job folder, and the sections are ranked from there.  The rows are
    stored as a table; the text report (one line per row, section then position
    order) is written from that table, overwriting the previous report.
    """
    return _report(spark, filtered(spark, folder, **bounds), job_dir(spark, "trip_report", folder))


def export_trip_report(spark: SparkSession, folder: str, report: str | None = None, **bounds) -> DataFrame:
    """The report of ``trip_report_batch`` straight from a folder of export files, in any mix of dialects.

    ``report`` names the folder that gets the report as ``rows`` and ``text``.
    """
    return _report(
        spark, filtered(spark, folder, exports=folder, **bounds), report or job_dir(spark, "export_trip_report", folder)
    )


def _report(spark: SparkSession, trips_kept: DataFrame, base: str) -> DataFrame:
    report_aggregates(trips_kept).write.mode("overwrite").parquet(f"{base}/aggregates")
    shared = spark.read.parquet(f"{base}/aggregates")
    report_lines(trips_kept, aggregates=shared).write.mode("overwrite").parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")
    write_report(rows, f"{base}/text")
    return rows


def avenue_duration_stats(spark: SparkSession, folder: str, contains: str = "Avenue") -> DataFrame:
    return agg.duration_stats_containing(trips(spark, folder), contains)


def ave_duration_summary(spark: SparkSession, folder: str, contains: str = "Ave") -> DataFrame:
    return agg.duration_summary(trips(spark, folder), contains)


def destination_counts(spark: SparkSession, folder: str) -> DataFrame:
    return agg.destination_counts(trips(spark, folder))


def top_destinations(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_destinations(trips(spark, folder), 3)


def top_destinations_wide(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.widen_top_destinations(ranking.top_destinations(trips(spark, folder), 3), 3)


# ---------------------------------------------------------------- DuckDB statements

# Canonical trips and the report filter, as leading common table expressions.
TRIPS_CTE = r"""
WITH trips AS (
  SELECT tripduration,
         CASE WHEN regexp_full_match(starttime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(starttime, '%Y-%m-%d %H:%M:%S') END AS starttime,
         CASE WHEN regexp_full_match(stoptime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(stoptime, '%Y-%m-%d %H:%M:%S') END AS stoptime,
         start_station_id, start_station_name, start_station_latitude, start_station_longitude,
         end_station_id, end_station_name, end_station_latitude, end_station_longitude,
         bikeid, usertype, TRY_CAST(birthyear AS INTEGER) AS birth_year, gender
  FROM rides
), filtered AS (
  SELECT * FROM trips
  WHERE start_station_latitude > 40.70 AND end_station_longitude < -73.96
    AND starttime > TIMESTAMP '2013-08-15 00:00:00'
)
"""

FILTERED_RIDES_SQL = TRIPS_CTE + "SELECT * FROM filtered"

CANONICAL_RIDES_TABLE_SQL = TRIPS_CTE + "SELECT *, CAST(starttime AS DATE) AS start_date FROM trips"

RIDE_LOCATIONS_SQL = TRIPS_CTE + """
SELECT *, [[start_station_latitude, start_station_longitude]] AS start_location,
          [[end_station_latitude, end_station_longitude]] AS end_location
FROM trips"""

RIDE_PARSE_FAILURES_SQL = TRIPS_CTE + r"""
SELECT field, raw, count(*)::BIGINT AS rows FROM (
  SELECT 'starttime' AS field, r.starttime AS raw, t.starttime IS NULL AS bad
  FROM rides r, LATERAL (SELECT CASE WHEN regexp_full_match(r.starttime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                     THEN try_strptime(r.starttime, '%Y-%m-%d %H:%M:%S') END AS starttime) t
  UNION ALL
  SELECT 'stoptime', r.stoptime, t.stoptime IS NULL
  FROM rides r, LATERAL (SELECT CASE WHEN regexp_full_match(r.stoptime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                     THEN try_strptime(r.stoptime, '%Y-%m-%d %H:%M:%S') END AS stoptime) t
  UNION ALL
  SELECT 'birthyear', birthyear, birthyear <> '\N' AND TRY_CAST(birthyear AS INTEGER) IS NULL FROM rides
) WHERE raw IS NOT NULL AND bad
GROUP BY field, raw"""

ROUTE_DURATION_SPREAD_SQL = TRIPS_CTE + """
SELECT start_station_name, end_station_name, count(*)::BIGINT AS trips,
       stddev_samp(tripduration) AS stddev_samp_duration
FROM filtered GROUP BY start_station_name, end_station_name"""

STEADIEST_ROUTES_SQL = TRIPS_CTE + """
, spread AS (
  SELECT start_station_name, end_station_name, count(*)::BIGINT AS trips,
         stddev_samp(tripduration) AS stddev_samp_duration
  FROM filtered GROUP BY start_station_name, end_station_name
)
SELECT (row_number() OVER (ORDER BY stddev_samp_duration, start_station_name, end_station_name))::INTEGER AS rank,
       start_station_name, end_station_name, trips, stddev_samp_duration
FROM spread WHERE trips >= 2 AND stddev_samp_duration IS NOT NULL
ORDER BY rank LIMIT 1"""

USERTYPE_MEAN_DURATION_SQL = TRIPS_CTE + """
SELECT usertype, count(*)::BIGINT AS trips, avg(tripduration) AS mean_duration,
       avg(tripduration) / 60.0 AS mean_minutes
FROM filtered GROUP BY usertype HAVING avg(tripduration) > 600"""

BIRTH_YEAR_COHORTS_SQL = TRIPS_CTE + """
SELECT birth_year, count(*)::BIGINT AS trips, avg(tripduration) AS mean_duration
FROM filtered GROUP BY birth_year"""

RANKED_COHORTS_SQL = TRIPS_CTE + """
, cohorts AS (
  SELECT birth_year, count(*)::BIGINT AS trips, avg(tripduration) AS mean_duration
  FROM filtered GROUP BY birth_year
)
SELECT (row_number() OVER (ORDER BY mean_duration DESC NULLS LAST, birth_year))::INTEGER AS rank,
       birth_year, 2013 - birth_year AS age, trips, mean_duration
FROM cohorts WHERE CAST(birth_year AS VARCHAR) LIKE '199%'"""

DESTINATION_DURATION_STATS_SQL = TRIPS_CTE + """
SELECT end_station_name, count(bikeid)::BIGINT AS bikes_counted, count(*)::BIGINT AS trips,
       avg(tripduration) AS mean_duration
FROM filtered GROUP BY end_station_name"""

RANKED_AVENUE_DESTINATIONS_SQL = TRIPS_CTE + """
, stations AS (
  SELECT end_station_name, count(bikeid)::BIGINT AS bikes_counted, count(*)::BIGINT AS trips,
         avg(tripduration) AS mean_duration
  FROM filtered GROUP BY end_station_name
)
SELECT (row_number() OVER (ORDER BY mean_duration ASC NULLS LAST, end_station_name))::INTEGER AS rank,
       end_station_name, bikes_counted, trips, mean_duration
FROM stations WHERE end_station_name LIKE '%Avenue%'"""

BIKE_GENDER_USAGE_SQL = TRIPS_CTE + """
SELECT bikeid, gender, count(*)::BIGINT AS trips, max(tripduration) AS max_duration,
       min(tripduration) AS min_duration, sum(tripduration)::BIGINT AS total_duration
FROM filtered GROUP BY bikeid, gender"""

TOP_FEMALE_BIKES_SQL = TRIPS_CTE + """
, usage AS (
  SELECT bikeid, count(*)::BIGINT AS trips, max(tripduration) AS max_duration,
         sum(tripduration)::BIGINT AS total_duration
  FROM filtered WHERE gender = 2 GROUP BY bikeid, gender
)
SELECT (row_number() OVER (ORDER BY max_duration DESC, bikeid))::INTEGER AS rank,
       bikeid, trips, max_duration, total_duration, total_duration / 3600.0 AS total_hours
FROM usage WHERE bikeid IS NOT NULL AND max_duration IS NOT NULL
ORDER BY rank LIMIT 1"""

AVENUE_DURATION_STATS_SQL = TRIPS_CTE + """
SELECT 'Avenue' AS contains, count(*)::BIGINT AS trips, max(tripduration) AS max_duration,
       min(tripduration) AS min_duration, stddev_pop(tripduration) AS stddev_pop_duration
FROM trips WHERE contains(end_station_name, 'Avenue') AND tripduration IS NOT NULL"""

AVE_DURATION_SUMMARY_SQL = TRIPS_CTE + """
SELECT end_station_name, count(*)::BIGINT AS trips, min(tripduration) AS min_duration,
       max(tripduration) AS max_duration, avg(tripduration) AS mean_duration,
       stddev_pop(tripduration) AS stddev_pop_duration
FROM trips WHERE contains(end_station_name, 'Ave') AND tripduration IS NOT NULL
GROUP BY ROLLUP (end_station_name)"""

DESTINATION_COUNTS_SQL = TRIPS_CTE + """
SELECT end_station_name, count(*)::BIGINT AS trips FROM trips GROUP BY end_station_name"""

TOP_DESTINATIONS_SQL = TRIPS_CTE + """
, counts AS (
  SELECT end_station_name, count(*)::BIGINT AS trips FROM trips
  WHERE end_station_name IS NOT NULL GROUP BY end_station_name
)
SELECT (row_number() OVER (ORDER BY trips DESC, end_station_name))::INTEGER AS rank,
       end_station_name, trips
FROM counts ORDER BY rank LIMIT 3"""

TOP_DESTINATIONS_WIDE_SQL = TRIPS_CTE + """
, counts AS (
  SELECT end_station_name, count(*)::BIGINT AS trips FROM trips
  WHERE end_station_name IS NOT NULL GROUP BY end_station_name
), ranked AS (
  SELECT row_number() OVER (ORDER BY trips DESC, end_station_name) AS rank, end_station_name, trips
  FROM counts
)
SELECT coalesce(max(CASE WHEN rank = 1 THEN end_station_name END), '') AS station_1,
       coalesce(max(CASE WHEN rank = 1 THEN trips END), 0)::BIGINT AS trips_1,
       coalesce(max(CASE WHEN rank = 2 THEN end_station_name END), '') AS station_2,
       coalesce(max(CASE WHEN rank = 2 THEN trips END), 0)::BIGINT AS trips_2,
       coalesce(max(CASE WHEN rank = 3 THEN end_station_name END), '') AS station_3,
       coalesce(max(CASE WHEN rank = 3 THEN trips END), 0)::BIGINT AS trips_3
FROM ranked"""


# The jobs this module offers, by name.
JOBS = [
    "filtered_rides",
    "canonical_rides_table",
    "ride_locations",
    "preview_filtered_rides",
    "ride_parse_failures",
    "route_duration_spread",
    "steadiest_routes",
    "usertype_mean_duration",
    "birth_year_cohorts",
    "ranked_cohorts",
    "destination_duration_stats",
    "ranked_avenue_destinations",
    "bike_gender_usage",
    "top_female_bikes",
    "trip_report_batch",
    "export_trip_report",
    "avenue_duration_stats",
    "ave_duration_summary",
    "destination_counts",
    "top_destinations",
    "top_destinations_wide",
]
