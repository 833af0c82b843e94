"""Row filters over canonical trips.

Each is a plain ``DataFrame -> DataFrame`` built from Catalyst predicates, so
comparisons on stored columns reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.schema import time_literal

# Default bounds of the batch report: start north of 40.70, end west of
# -73.96 and start after 2013-08-15 00:00:00 UTC.
MIN_START_LAT = 40.70
MAX_END_LON = -73.96
STARTED_AFTER = "2013-08-15 00:00:00"


def filter_trips(
    trips: DataFrame,
    min_start_lat: float = MIN_START_LAT,
    max_end_lon: float = MAX_END_LON,
    started_after: str = STARTED_AFTER,
) -> DataFrame:
    """Trips starting north of a latitude, ending west of a longitude and
    starting after a cutoff.  All tests are strict; a null drops the row."""
    return trips.filter(
        (F.col("start_station_latitude") > F.lit(float(min_start_lat)))
        & (F.col("end_station_longitude") < F.lit(float(max_end_lon)))
        & (F.col("starttime") > time_literal(started_after))
    )


def destination_contains(text: str):
    """Case-sensitive literal substring test on the end station name."""
    return F.col("end_station_name").contains(F.lit(text))


def filter_destination_contains(df: DataFrame, contains: str) -> DataFrame:
    return df.filter(destination_contains(contains))


def filter_destination_like(df: DataFrame, pattern: str = "%Avenue%") -> DataFrame:
    """SQL ``LIKE`` on the end station name; null never matches."""
    return df.filter(F.col("end_station_name").like(pattern))


def filter_birth_prefix(df: DataFrame, prefix: str = "199") -> DataFrame:
    """Birth years whose decimal text starts with ``prefix``; null never matches."""
    return df.filter(F.col("birth_year").cast("string").startswith(prefix))


def filter_gender(df: DataFrame, gender: int = 2) -> DataFrame:
    return df.filter(F.col("gender") == F.lit(gender))


def filter_mean_above(df: DataFrame, seconds: float = 600, column: str = "mean_duration") -> DataFrame:
    """Strict lower bound on an aggregated mean (a HAVING clause)."""
    return df.filter(F.col(column) > F.lit(float(seconds)))


def filter_correct(scored: DataFrame) -> DataFrame:
    """Scored rows whose prediction equals their label."""
    return scored.filter(F.col("label") == F.col("prediction"))
