"""The canonical trip record and the column expressions that produce it.

Every source (the trip table, CSV export lines, both message topics) is
normalised into the same fifteen typed columns, so that every report and
stream works on one schema.  Conversions never raise: text that does not
convert becomes null, which keeps a dirty row from failing a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fifteen trip fields, in export order.
TRIP_COLUMNS = [
    "tripduration",
    "starttime",
    "stoptime",
    "start_station_id",
    "start_station_name",
    "start_station_latitude",
    "start_station_longitude",
    "end_station_id",
    "end_station_name",
    "end_station_latitude",
    "end_station_longitude",
    "bikeid",
    "usertype",
    "birth_year",
    "gender",
]

INT_COLUMNS = ["tripduration", "start_station_id", "end_station_id", "bikeid", "gender"]
DOUBLE_COLUMNS = [
    "start_station_latitude",
    "start_station_longitude",
    "end_station_latitude",
    "end_station_longitude",
]
TIME_COLUMNS = ["starttime", "stoptime"]
STRING_COLUMNS = ["start_station_name", "end_station_name", "usertype"]

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("tripduration", T.IntegerType()),
        T.StructField("starttime", T.TimestampType()),
        T.StructField("stoptime", T.TimestampType()),
        T.StructField("start_station_id", T.IntegerType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_station_latitude", T.DoubleType()),
        T.StructField("start_station_longitude", T.DoubleType()),
        T.StructField("end_station_id", T.IntegerType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_station_latitude", T.DoubleType()),
        T.StructField("end_station_longitude", T.DoubleType()),
        T.StructField("bikeid", T.IntegerType()),
        T.StructField("usertype", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
    ]
)

# Raw layout of the trip export as stored in the trip table: times and the
# birth year are still text, and the birth year is spelled ``birthyear``.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("tripduration", T.IntegerType()),
        T.StructField("starttime", T.StringType()),
        T.StructField("stoptime", T.StringType()),
        T.StructField("start_station_id", T.IntegerType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_station_latitude", T.DoubleType()),
        T.StructField("start_station_longitude", T.DoubleType()),
        T.StructField("end_station_id", T.IntegerType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_station_latitude", T.DoubleType()),
        T.StructField("end_station_longitude", T.DoubleType()),
        T.StructField("bikeid", T.IntegerType()),
        T.StructField("usertype", T.StringType()),
        T.StructField("birthyear", T.StringType()),
        T.StructField("gender", T.IntegerType()),
    ]
)

# Field names of the spaced dialect (header of quoted exports and keys of
# the text topic), in export order.
SPACED_NAMES = [
    "tripduration",
    "starttime",
    "stoptime",
    "start station id",
    "start station name",
    "start station latitude",
    "start station longitude",
    "end station id",
    "end station name",
    "end station latitude",
    "end station longitude",
    "bikeid",
    "usertype",
    "birth year",
    "gender",
]

# Marker for an unknown birth year in exports and the text topic.
MISSING_YEAR_TEXT = "\\N"
# Marker for an unknown birth year in the typed topic.
MISSING_YEAR_NUMBER = -1

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` read as UTC; anything else is null.

    The zone is part of the parsed text, so the result does not depend on the
    session time zone.  Impossible dates (``2013-08-32``) give null.
    """
    c = _col(c)
    parsed = F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(TIME_FORMAT + "X"))
    return F.when(c.rlike(_TIME_SHAPE), parsed)


def time_literal(text: str) -> Column:
    """A UTC timestamp constant written as ``yyyy-MM-dd HH:mm:ss``."""
    return parse_time(F.lit(text))


def parse_int(c: str | Column) -> Column:
    return _col(c).try_cast(T.IntegerType())


def parse_double(c: str | Column) -> Column:
    """The number (or ``NaN``) that the whole text is; type suffixes and hexadecimal give null."""
    c = _col(c)
    return F.when(c.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$|^\s*NaN\s*$"), c.try_cast(T.DoubleType()))


def parse_birth_year(c: str | Column) -> Column:
    """The integer in a birth-year text; ``\\N`` and other text give null."""
    return _col(c).try_cast(T.IntegerType())


def whole_int(c: str | Column) -> Column:
    """A double that holds a whole number within 32-bit range, as int."""
    c = _col(c)
    ok = (c == F.floor(c)) & (c >= F.lit(-2147483648.0)) & (c <= F.lit(2147483647.0))
    return F.when(ok, c.cast(T.IntegerType()))


def from_text_fields(df, names: dict[str, str] | None = None):
    """Convert fifteen text columns into the canonical typed trip columns.

    ``names`` maps canonical name to the input column holding its text; by
    default the canonical names themselves.  Columns not named here are kept
    in front, unchanged.
    """
    names = names or {c: c for c in TRIP_COLUMNS}
    exprs = []
    for c in TRIP_COLUMNS:
        src = F.col(names[c]) if c in names else F.lit(None).cast("string")
        if c in INT_COLUMNS:
            exprs.append(parse_int(src).alias(c))
        elif c in DOUBLE_COLUMNS:
            exprs.append(parse_double(src).alias(c))
        elif c in TIME_COLUMNS:
            exprs.append(parse_time(src).alias(c))
        elif c == "birth_year":
            exprs.append(parse_birth_year(src).alias(c))
        else:
            exprs.append(src.cast("string").alias(c))
    return exprs


def canonical_from_raw() -> list[Column]:
    """Projection from the raw trip-table layout to the canonical columns."""
    out = []
    for c in TRIP_COLUMNS:
        if c in TIME_COLUMNS:
            out.append(parse_time(c).alias(c))
        elif c == "birth_year":
            out.append(parse_birth_year("birthyear").alias(c))
        else:
            out.append(F.col(c))
    return out


def parse_trip_times(df):
    """Parses ``starttime`` and ``stoptime`` text into UTC timestamps (null
    when the text is not exactly ``yyyy-MM-dd HH:mm:ss`` or names no real time)."""
    return df.withColumns({c: parse_time(c) for c in TIME_COLUMNS})


def normalize_birth_year(df, column: str = "birth_year"):
    """Reads a birth year given as text (``\\N`` when unknown) or as a number
    (-1 when unknown) into an integer that is null when unknown."""
    year = F.col(column).try_cast(T.IntegerType())
    return df.withColumn(column, F.when(year != F.lit(MISSING_YEAR_NUMBER), year))


def cast_trip_columns(df):
    """Converts trips whose fields are all text (canonical names) into the
    canonical types; a field that does not convert becomes null."""
    keep = [c for c in df.columns if c not in TRIP_COLUMNS]
    return df.select(*keep, *from_text_fields(df, {c: c for c in TRIP_COLUMNS if c in df.columns}))
