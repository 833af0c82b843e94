"""Ordering, ranking and top-k over aggregated trips.

Ties are broken on the group key, ascending, so every ranking is
deterministic.  Top-k is ``orderBy().limit(k)``, which Spark runs as a
per-task top-k followed by a merge of k rows per task
(``TakeOrderedAndProject``), never a full sort.  Full rankings number the rows
of an aggregate whose size is bounded by a dimension (stations, birth years),
not by the number of trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators import aggregates as agg
from tripflow.operators import filters as flt


def numbered(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Adds a 1-based ``rank`` column in ``order``; the input must be small."""
    w = Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).select(name, *[c for c in df.columns])


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1."""
    return numbered(df.orderBy(*order).limit(int(k)), order)


def steadiest_routes_from(spread: DataFrame, k: int = 1, min_trips: int = 2) -> DataFrame:
    """Top ``k`` routes of a route-deviation table (``route_variability``)."""
    candidates = spread.filter(
        (F.col("trips") >= F.lit(int(min_trips))) & F.col("stddev_samp_duration").isNotNull()
    )
    order = [
        F.col("stddev_samp_duration").asc(),
        F.col("start_station_name").asc_nulls_last(),
        F.col("end_station_name").asc_nulls_last(),
    ]
    return top_k(candidates, order, k).select(
        "rank", "start_station_name", "end_station_name", "trips", "stddev_samp_duration"
    )


def steadiest_routes(trips: DataFrame, k: int = 1, min_trips: int = 2) -> DataFrame:
    """Routes with the lowest sample deviation of duration among those with at
    least ``min_trips`` trips and a deviation."""
    return steadiest_routes_from(agg.route_variability(trips), k, min_trips)


def slow_usertypes_from(usertypes: DataFrame, seconds: float = 600) -> DataFrame:
    """Rows of a per-rider-type table (``usertype_duration``) above ``seconds``."""
    return flt.filter_mean_above(usertypes, seconds).select("usertype", "trips", "mean_duration", "mean_minutes")


def slow_usertypes(trips: DataFrame, seconds: float = 600) -> DataFrame:
    """Rider types whose mean duration is strictly above ``seconds``."""
    return slow_usertypes_from(agg.usertype_duration(trips), seconds)


def rank_cohorts_from(cohorts: DataFrame, prefix: str = "199", as_of_year: int = 2013) -> DataFrame:
    """Ranks a per-birth-year table (``cohort_stats``) within one decade."""
    decade = flt.filter_birth_prefix(cohorts, prefix).withColumn(
        "age", F.lit(int(as_of_year)) - F.col("birth_year")
    )
    order = [F.col("mean_duration").desc_nulls_last(), F.col("birth_year").asc()]
    return numbered(decade, order).select("rank", "birth_year", "age", "trips", "mean_duration")


def rank_cohorts(trips: DataFrame, prefix: str = "199", as_of_year: int = 2013) -> DataFrame:
    """Birth-year cohorts of one decade by mean duration, longest first, with age."""
    return rank_cohorts_from(agg.cohort_stats(trips), prefix, as_of_year)


def rank_destinations_from(stations: DataFrame, pattern: str = "%Avenue%") -> DataFrame:
    """Ranks a per-end-station table (``destination_stats``) matching a pattern."""
    matching = flt.filter_destination_like(stations, pattern)
    order = [F.col("mean_duration").asc_nulls_last(), F.col("end_station_name").asc()]
    return numbered(matching, order).select(
        "rank", "end_station_name", "bikes_counted", "trips", "mean_duration"
    )


def rank_destinations(trips: DataFrame, pattern: str = "%Avenue%") -> DataFrame:
    """End stations matching a ``LIKE`` pattern by mean duration, shortest first."""
    return rank_destinations_from(agg.destination_stats(trips), pattern)


def top_bikes_from(usage: DataFrame, gender: int = 2, k: int = 1) -> DataFrame:
    """Top ``k`` bikes of a per-bike-and-gender table (``bike_usage``)."""
    candidates = flt.filter_gender(usage, gender).filter(
        F.col("bikeid").isNotNull() & F.col("max_duration").isNotNull()
    )
    order = [F.col("max_duration").desc(), F.col("bikeid").asc()]
    return top_k(candidates, order, k).select(
        "rank",
        "bikeid",
        "trips",
        "max_duration",
        "total_duration",
        (F.col("total_duration") / F.lit(3600.0)).alias("total_hours"),
    )


def top_bikes(trips: DataFrame, gender: int = 2, k: int = 1) -> DataFrame:
    """Bikes with the longest single trip by riders of a gender, with total time."""
    return top_bikes_from(agg.bike_usage(trips), gender, k)


def top_destinations(trips: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent non-null end stations, ties by name."""
    counts = agg.destination_counts(trips).filter(F.col("end_station_name").isNotNull())
    order = [F.col("trips").desc(), F.col("end_station_name").asc()]
    return top_k(counts, order, k).select("rank", "end_station_name", "trips")


def widen_top_destinations(top: DataFrame, k: int = 3) -> DataFrame:
    """One row of ``station_i``/``trips_i`` pairs from a ranking, padded with ('', 0).

    The ranking has at most ``k`` rows, so gathering them into one row is a
    bounded collect.
    """
    ranked = top.agg(
        F.sort_array(F.collect_list(F.struct("rank", "end_station_name", "trips"))).alias("r")
    )
    return ranked.select(*pair_columns(F.col("r"), k, name_field="end_station_name"))


def pair_columns(ranked: Column, k: int = 3, name_field: str = "name", count_field: str = "trips") -> list[Column]:
    """``station_i``/``trips_i`` columns from an ordered array of structs."""
    cols = []
    for i in range(k):
        item = F.get(ranked, i)
        cols.append(F.coalesce(item[name_field], F.lit("")).alias(f"station_{i + 1}"))
        cols.append(F.coalesce(item[count_field], F.lit(0)).cast("bigint").alias(f"trips_{i + 1}"))
    return cols


def preview_trips(trips: DataFrame, n: int = 50) -> DataFrame:
    """Up to ``n`` trips in no set order; a limit, not a sort."""
    return trips.limit(int(n))
