"""The batch trip report: five sections of sentences over filtered trips.

All five sections come from one aggregation over the trips: ``groupingSets``
groups by route, rider type, birth year, end station and (bike, gender) in a
single scan, with partial aggregation before the one shuffle.  Each section
takes its grouping set from that result and ranks it.  Catalyst would push
each section's grouping-set filter below the aggregation and so scan once per
section; a caller that passes the aggregates already materialised (as
``trip_report_batch`` does, through a checkpoint) gets one scan.  The sections are laid out as rows of
``(section, position, subject, trips, seconds, line)`` and unioned; every
section is an aggregate, so the union holds a handful of rows whatever the
input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators import ranking

REPORT_COLUMNS = ["section", "position", "subject", "trips", "seconds", "line"]


def _section(df: DataFrame, section: int, position, subject, trips, seconds, line) -> DataFrame:
    return df.select(
        F.lit(section).cast("int").alias("section"),
        position.cast("int").alias("position"),
        subject.cast("string").alias("subject"),
        trips.cast("bigint").alias("trips"),
        seconds.cast("double").alias("seconds"),
        line.alias("line"),
    )


_GROUP_COLUMNS = ["start_station_name", "end_station_name", "usertype", "birth_year", "bikeid", "gender"]
_SETS = {
    "routes": ["start_station_name", "end_station_name"],
    "usertypes": ["usertype"],
    "cohorts": ["birth_year"],
    "stations": ["end_station_name"],
    "bikes": ["bikeid", "gender"],
}


def _grouping_id(columns: list[str]) -> int:
    # Spark sets bit (n - 1 - i) of grouping_id() when column i is not grouped.
    n = len(_GROUP_COLUMNS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(_GROUP_COLUMNS) if c not in columns)


def report_aggregates(trips: DataFrame) -> DataFrame:
    """Every statistic the report needs, for all five groupings, in one pass."""
    d = F.col("tripduration")
    return trips.groupingSets(list(_SETS.values()), *_GROUP_COLUMNS).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("trips"),
        F.count("bikeid").alias("bikes_counted"),
        F.avg(d).alias("mean_duration"),
        F.stddev_samp(d).alias("stddev_samp_duration"),
        F.max(d).alias("max_duration"),
        F.min(d).alias("min_duration"),
        F.sum(d.cast("bigint")).alias("total_duration"),
    )


def grouping(aggregates: DataFrame, name: str) -> DataFrame:
    """The rows of one grouping set of ``report_aggregates``."""
    return aggregates.filter(F.col("gid") == F.lit(_grouping_id(_SETS[name])))


def report_lines(
    trips: DataFrame,
    min_trips: int = 2,
    slow_seconds: float = 600,
    cohort_prefix: str = "199",
    as_of_year: int = 2013,
    destination_pattern: str = "%Avenue%",
    gender: int = 2,
    aggregates: DataFrame | None = None,
) -> DataFrame:
    """Report rows for already filtered trips, in section and position order.

    ``aggregates`` may hold ``report_aggregates(trips)`` already computed.
    """
    shared = aggregates if aggregates is not None else report_aggregates(trips)
    routes = ranking.steadiest_routes_from(grouping(shared, "routes"), k=1, min_trips=min_trips)
    route_subject = F.concat(
        F.coalesce(F.col("start_station_name"), F.lit("")),
        F.lit("-"),
        F.coalesce(F.col("end_station_name"), F.lit("")),
    )
    s1 = _section(
        routes,
        1,
        F.col("rank"),
        route_subject,
        F.col("trips"),
        F.col("stddev_samp_duration"),
        F.format_string(
            "The steadiest route is %s: %d trips with a duration deviation of %.3f seconds.",
            route_subject,
            F.col("trips"),
            F.col("stddev_samp_duration"),
        ),
    )

    usertypes = grouping(shared, "usertypes").withColumn("mean_minutes", F.col("mean_duration") / F.lit(60.0))
    slow = ranking.slow_usertypes_from(usertypes, slow_seconds)
    slow_pos = F.row_number().over(Window.orderBy(F.col("usertype").asc_nulls_last()))
    s2 = _section(
        slow,
        2,
        slow_pos,
        F.col("usertype"),
        F.col("trips"),
        F.col("mean_duration"),
        F.format_string(
            "Rider type %s averages %.3f minutes per trip over %d trips.",
            F.coalesce(F.col("usertype"), F.lit("")),
            F.col("mean_minutes"),
            F.col("trips"),
        ),
    )

    cohorts = ranking.rank_cohorts_from(grouping(shared, "cohorts"), cohort_prefix, as_of_year)
    s3 = _section(
        cohorts,
        3,
        F.col("rank"),
        F.col("birth_year"),
        F.col("trips"),
        F.col("mean_duration"),
        F.format_string(
            "Riders born in %d (aged %d in %d) took %d trips averaging %.3f seconds.",
            F.col("birth_year"),
            F.col("age"),
            F.lit(int(as_of_year)),
            F.col("trips"),
            F.col("mean_duration"),
        ),
    )

    stations = ranking.rank_destinations_from(grouping(shared, "stations"), destination_pattern)
    s4 = _section(
        stations,
        4,
        F.col("rank"),
        F.col("end_station_name"),
        F.col("bikes_counted"),
        F.col("mean_duration"),
        F.format_string(
            "Trips ending at '%s': %d with a known bike, mean duration %.3f seconds.",
            F.col("end_station_name"),
            F.col("bikes_counted"),
            F.col("mean_duration"),
        ),
    )

    bikes = ranking.top_bikes_from(grouping(shared, "bikes"), gender, k=1)
    s5 = _section(
        bikes,
        5,
        F.col("rank"),
        F.col("bikeid"),
        F.col("trips"),
        F.col("total_duration"),
        F.format_string(
            "Bike %d rode the longest single trip for gender %d riders and %.3f hours in all over %d trips.",
            F.col("bikeid"),
            F.lit(int(gender)),
            F.col("total_hours"),
            F.col("trips"),
        ),
    )
    return s1.unionByName(s2).unionByName(s3).unionByName(s4).unionByName(s5)
