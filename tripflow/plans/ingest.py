"""Ingest jobs: export lines and both message topics into canonical trips,
rejects, the unified trip table, and the replay of trips as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.plans.reports import table
from tripflow.schema import TRIP_COLUMNS
from tripflow.session import job_dir
from tripflow.sources import csv_lines
from tripflow.sources import messages as msg
from tripflow.sources.tables import read_raw_rides
from tripflow.streaming.store import TripStore


def csv_lines_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table(folder, "ride_csv_lines"))


def text_topic(spark: SparkSession, folder: str) -> DataFrame:
    return msg.read_messages(spark, table(folder, "ride_text_messages"))


def typed_topic(spark: SparkSession, folder: str) -> DataFrame:
    return msg.read_messages(spark, table(folder, "ride_typed_messages"))


def rides_from_positional_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines by position into the fifteen typed trip columns."""
    return csv_lines.positional_rows(csv_lines_table(spark, folder))


def rides_from_named_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Headed export lines by header name, values as text."""
    return csv_lines.named_rows(csv_lines_table(spark, folder))


def rides_from_text_messages(spark: SparkSession, folder: str) -> DataFrame:
    return msg.decode_text_messages(text_topic(spark, folder)).drop("topic")


def rides_from_typed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return msg.decode_typed_messages(typed_topic(spark, folder)).drop("topic")


def message_rejects(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Undecodable messages of both topics, stored apart from the trips while these are taken in."""
    state = state or job_dir(spark, "message_rejects", folder, fresh=True)
    topics = {"ride_text_messages": msg.classify_text_messages, "ride_typed_messages": msg.classify_typed_messages}
    stores = [TripStore(f"{state}/{name}", classify, table(folder, name)) for name, classify in topics.items()]
    for running in [store.start(spark) for store in stores]:
        running.awaitTermination()
    text, typed = (store.rejects(spark) for store in stores)
    return text.unionByName(typed)


def unified_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines and both topics in one canonical table, with each row's source."""
    csv = rides_from_positional_csv(spark, folder).select(
        F.lit("csv").alias("source"),
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("origin"),
        F.lit(None).cast("timestamp").alias("arrival_ts"),
        *TRIP_COLUMNS,
    )

    def from_topic(decoded: DataFrame, source: str) -> DataFrame:
        return decoded.select(
            F.lit(source).alias("source"),
            F.concat_ws(":", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("origin"),
            "arrival_ts",
            *TRIP_COLUMNS,
        )

    text = from_topic(msg.decode_text_messages(text_topic(spark, folder)), "text")
    typed = from_topic(msg.decode_typed_messages(typed_topic(spark, folder)), "typed")
    return csv.unionByName(text).unionByName(typed)


def text_message_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes every trip row to a text-topic folder; returns the published messages."""
    out = job_dir(spark, "text_message_replay", folder, fresh=True)
    encoded = msg.encode_text_messages(read_raw_rides(spark, table(folder, "rides")))
    msg.write_messages(encoded, msg.TEXT_TOPIC, out)
    return msg.read_messages(spark, out).select("key", "value")


def typed_message_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes every trip row to a typed-topic folder; returns the published messages."""
    out = job_dir(spark, "typed_message_replay", folder, fresh=True)
    encoded = msg.encode_typed_messages(read_raw_rides(spark, table(folder, "rides")))
    msg.write_messages(encoded, msg.TYPED_TOPIC, out)
    return msg.read_messages(spark, out).select("key", "value")


# ---------------------------------------------------------------- DuckDB statements

# Conversions shared by the statements below: strict time text, whole-number
# text for integer columns, numeric text for doubles.
_TIME = r"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END"
_INT = r"CASE WHEN regexp_full_match({x}, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST({x} AS INTEGER) END"
_DOUBLE = "TRY_CAST({x} AS DOUBLE)"

# Each message with its text ``s`` (null when not UTF-8) and ``obj``, the text
# only when it holds a JSON object, so that field extraction never meets
# malformed text, whatever order the engine evaluates the filters in.
_MESSAGE_CHECK = r"""
  SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS obj
  FROM (SELECT topic, "partition", "offset", "timestamp" AS arrival_ts, value, try(decode(value)) AS s
        FROM {table})
"""

_REASON = r"""CASE WHEN value IS NULL THEN 'null value'
            WHEN s IS NULL THEN 'value is not UTF-8'
            WHEN obj IS NULL AND json_valid(s) THEN 'JSON value is not an object'
            WHEN obj IS NULL THEN 'value is not valid JSON' END"""


def _text_field(name: str, kind: str) -> str:
    x = f"json_extract_string(obj, '$.\"{name}\"')"
    if kind == "int":
        return _INT.format(x=x)
    if kind == "double":
        return _DOUBLE.format(x=x)
    if kind == "time":
        return _TIME.format(x=x)
    return x


def _typed_field(name: str, kind: str) -> str:
    j = f"json_extract(obj, '$.{name}')"
    number = f"json_type({j}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
    if kind == "int":
        d = f"CAST({j} AS DOUBLE)"
        return (
            f"CASE WHEN {number} AND {d} = floor({d}) AND {d} BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST({d} AS INTEGER) END"
        )
    if kind == "double":
        return f"CASE WHEN {number} THEN CAST({j} AS DOUBLE) END"
    text = f"CASE WHEN json_type({j}) = 'VARCHAR' THEN json_extract_string(obj, '$.{name}') END"
    return _TIME.format(x=f"({text})") if kind == "time" else text


_KINDS = {
    "tripduration": "int",
    "starttime": "time",
    "stoptime": "time",
    "start_station_id": "int",
    "start_station_name": "text",
    "start_station_latitude": "double",
    "start_station_longitude": "double",
    "end_station_id": "int",
    "end_station_name": "text",
    "end_station_latitude": "double",
    "end_station_longitude": "double",
    "bikeid": "int",
    "usertype": "text",
    "birth_year": "int",
    "gender": "int",
}


def _text_select() -> str:
    cols = []
    for spaced, canonical in msg.SPACED_TO_CANONICAL.items():
        cols.append(f"{_text_field(spaced, _KINDS[canonical])} AS {canonical}")
    return ",\n         ".join(cols)


def _typed_select() -> str:
    cols = []
    for c in TRIP_COLUMNS:
        expr = _typed_field(c, _KINDS[c])
        if c == "birth_year":
            expr = f"nullif({expr}, -1)"
        cols.append(f"{expr} AS {c}")
    return ",\n         ".join(cols)


# Decoded text-topic trips, as a leading common table expression.
TEXT_TRIPS_CTE = f"""
WITH checked AS ({_MESSAGE_CHECK.format(table="ride_text_messages")}),
text_trips AS (
  SELECT topic, "partition", "offset", arrival_ts,
         {_text_select()}
  FROM checked WHERE ({_REASON}) IS NULL
)
"""

TYPED_TRIPS_CTE = f"""
WITH checked AS ({_MESSAGE_CHECK.format(table="ride_typed_messages")}),
typed_trips AS (
  SELECT topic, "partition", "offset", arrival_ts,
         {_typed_select()}
  FROM checked WHERE ({_REASON}) IS NULL
)
"""

_TRIP_LIST = ", ".join(TRIP_COLUMNS)

RIDES_FROM_TEXT_MESSAGES_SQL = TEXT_TRIPS_CTE + f'SELECT "partition", "offset", arrival_ts, {_TRIP_LIST} FROM text_trips'

RIDES_FROM_TYPED_MESSAGES_SQL = TYPED_TRIPS_CTE + f'SELECT "partition", "offset", arrival_ts, {_TRIP_LIST} FROM typed_trips'

MESSAGE_REJECTS_SQL = f"""
WITH checked AS (
  {_MESSAGE_CHECK.format(table="ride_text_messages")}
  UNION ALL
  {_MESSAGE_CHECK.format(table="ride_typed_messages")}
)
SELECT topic, "partition", "offset", arrival_ts, value, reason
FROM (SELECT *, {_REASON} AS reason FROM checked) AS r
WHERE reason IS NOT NULL
"""


# The jobs this module offers, by name.
JOBS = [
    "rides_from_positional_csv",
    "rides_from_named_csv",
    "rides_from_text_messages",
    "rides_from_typed_messages",
    "message_rejects",
    "unified_trips",
    "text_message_replay",
    "typed_message_replay",
]
