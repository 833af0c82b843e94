"""Windowed jobs over the message topics, as batch jobs and as streams.

The batch jobs compute windows over a stored topic.  The stream jobs run the
same builders as checkpointed Structured Streaming queries: one stores the topic's
messages as trips and rejects, one upserts each closed window into a results table.

``*_job`` functions set a job up over a topic and a ``state`` folder that keeps its store,
checkpoints and results; started again with that folder, a job goes on where it
stopped.  The functions named after a result run a job over all that a topic holds and
return the stored results, in a new folder unless ``state`` is given.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.history import exact_medians
from tripflow.plans.ingest import TEXT_TRIPS_CTE, TYPED_TRIPS_CTE
from tripflow.plans.reports import table
from tripflow.session import job_dir
from tripflow.sinks.upsert import UpsertTable
from tripflow.sources import messages as msg
from tripflow.sources.tables import read_raw_rides
from tripflow.streaming import windows as win
from tripflow.streaming.jobs import WindowJob
from tripflow.streaming.store import TripStore, trigger

TEXT = "ride_text_messages"
TYPED = "ride_typed_messages"

ROUTE = ["start_station_id", "end_station_id"]
ALERT_SCHEMA = (
    "partition int, offset long, arrival_ts timestamp, bikeid int, start_station_id int, end_station_id int, "
    "tripduration int, usual_duration double"
)
TOP_COLUMNS = ["station_1", "trips_1", "station_2", "trips_2", "station_3", "trips_3"]


def decoded_text(spark: SparkSession, folder: str) -> DataFrame:
    return msg.decode_text_messages(msg.read_messages(spark, table(folder, TEXT)))


# ---------------------------------------------------------------- batch windows


def window_destination_counts(spark: SparkSession, folder: str) -> DataFrame:
    return win.window_destination_counts(decoded_text(spark, folder), "2 seconds")


def window_middle_trip(spark: SparkSession, folder: str) -> DataFrame:
    return win.middle_trip(decoded_text(spark, folder), "2 seconds")


def padded_top_destination_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Top three destinations for every 2 s window of the topic's time span,
    windows without trips filled with ('', 0); stored keyed by window start."""
    messages = msg.read_messages(spark, table(folder, TEXT))
    starts = win.window_starts(spark, messages, 2, "timestamp")
    top = win.windowed_top_destinations(msg.decode_text_messages(messages), 3, "2 seconds")
    padded = win.fill_empty_windows(top, starts, 2)
    out = UpsertTable(job_dir(spark, "padded_top_destination_windows", folder), ["window_start"])
    out.write(padded, 0)
    return out.read(spark).select("window_start", "window_end", *TOP_COLUMNS)


# ---------------------------------------------------------------- streams


def window_job(spark: SparkSession, classify, source: str | None, state: str, build, every: str, **reading) -> WindowJob:
    """A job over the topic in ``source``; ``reading`` gives ``source_format`` and ``source_options``."""
    return WindowJob(
        store=TripStore(f"{state}/store", classify, source, **reading),
        build=build,
        every=every,
        results=f"{state}/results",
        checkpoint=f"{state}/checkpoint",
        state_partitions=state_partitions(spark),
    )


def state_partitions(spark: SparkSession) -> int:
    """Aggregation state partitions for a new stream: one per core of the cluster.

    Per-window state is small (aggregation buffers per window and station), so
    more partitions than cores only add per-batch overhead.
    """
    return max(1, spark.sparkContext.defaultParallelism)


def avenue_stats_job(
    spark: SparkSession,
    source: str | None,
    state: str,
    contains: str = "Avenue",
    every: str = "2 seconds",
    **reading,
) -> WindowJob:
    """Duration statistics of text-topic trips ending at a station that contains a text."""
    return window_job(
        spark,
        msg.classify_text_messages,
        source,
        state,
        lambda t: win.windowed_duration_stats(t, contains, every),
        every,
        **reading,
    )


def avenue_duration_stats_stream(
    spark: SparkSession, folder: str, contains: str = "Avenue", every: str = "2 seconds", state: str | None = None
) -> DataFrame:
    state = state or job_dir(spark, "avenue_duration_stats_stream", folder, fresh=True)
    job = avenue_stats_job(spark, table(folder, TEXT), state, contains, every)
    job.run_available(spark)
    return job.read_results(spark).select(
        "window_start", "window_end", "end_station", "max_duration", "min_duration", "trips", "stddev_pop_duration"
    )


def top_destinations_job(
    spark: SparkSession, source: str | None, state: str, every: str = "2 seconds", **reading
) -> WindowJob:
    """The three most frequent end stations of text-topic trips."""
    return window_job(
        spark,
        msg.classify_text_messages,
        source,
        state,
        lambda t: win.windowed_top_destinations(t, 3, every),
        every,
        **reading,
    )


def top_destinations_stream(
    spark: SparkSession, folder: str, every: str = "2 seconds", state: str | None = None
) -> DataFrame:
    state = state or job_dir(spark, "top_destinations_stream", folder, fresh=True)
    job = top_destinations_job(spark, table(folder, TEXT), state, every)
    job.run_available(spark)
    return job.read_results(spark).select("window_start", "window_end", *TOP_COLUMNS)


def window_summary_job(
    spark: SparkSession, source: str | None, state: str, contains: str = "Ave", every: str = "5 seconds", **reading
) -> WindowJob:
    """Durations and top destinations of typed-topic trips ending at a station that contains a text."""
    return window_job(
        spark,
        msg.classify_typed_messages,
        source,
        state,
        lambda t: win.windowed_summary(t, contains, 3, every),
        every,
        **reading,
    )


def window_summary_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    state = state or job_dir(spark, "window_summary_stream", folder, fresh=True)
    job = window_summary_job(spark, table(folder, TYPED), state)
    job.run_available(spark)
    return job.read_results(spark).select(
        "window_start",
        "window_end",
        "min_duration",
        "max_duration",
        "mean_duration",
        "stddev_pop_duration",
        *TOP_COLUMNS,
    )


def _duration_stats_rows(combined: DataFrame) -> DataFrame:
    return combined.filter(F.col("avenue_trips") > 0).select(
        "window_start",
        "window_end",
        "end_station",
        F.col("avenue_max_duration").alias("max_duration"),
        F.col("avenue_min_duration").alias("min_duration"),
        F.col("avenue_trips").alias("trips"),
        F.col("avenue_stddev_pop_duration").alias("stddev_pop_duration"),
    )


def _top_rows(combined: DataFrame) -> DataFrame:
    return combined.select("window_start", "window_end", *TOP_COLUMNS)


def trip_statistics_job(
    spark: SparkSession, source: str | None, state: str, contains: str = "Avenue", every: str = "2 seconds", **reading
) -> WindowJob:
    """Duration statistics and top destinations of text-topic trips, each in its own table."""
    job = window_job(
        spark,
        msg.classify_text_messages,
        source,
        state,
        lambda t: win.trip_statistics(t, contains, 3, every),
        every,
        **reading,
    )
    job.splits = {"duration_stats": _duration_stats_rows, "top_destinations": _top_rows}
    return job


def trip_statistics_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """One read of the text topic feeds the Avenue duration statistics and the
    top destinations; every micro-batch upserts both tables by window.

    Returns the combined rows: one per window with a trip, the top three
    destinations beside the Avenue statistics (zero trips and nulls when no
    trip ended at an Avenue station).
    """
    state = state or job_dir(spark, "trip_statistics_stream", folder, fresh=True)
    job = trip_statistics_job(spark, table(folder, TEXT), state)
    job.run_available(spark)
    return job.read_results(spark).select(
        "window_start",
        "window_end",
        *TOP_COLUMNS,
        "end_station",
        "avenue_trips",
        "avenue_max_duration",
        "avenue_min_duration",
        "avenue_stddev_pop_duration",
    )


@dataclass
class AlertJob:
    """Reports trips that took far longer than usual on their route, as they arrive.

    ``usual`` holds each route's median duration; Spark broadcasts it only if it is small.
    """

    store: TripStore
    usual: DataFrame
    state: str
    factor: float = 3

    def _start(self, spark: SparkSession, available_now: bool) -> StreamingQuery:
        trips = self.store.trip_stream(spark)
        late = trips.join(self.usual, ROUTE).filter(F.col("tripduration") > self.factor * F.col("usual_duration"))
        writer = (
            late.select("partition", "offset", "arrival_ts", "bikeid", *ROUTE, "tripduration", "usual_duration")
            .writeStream.format("parquet")
            .option("path", f"{self.state}/alerts")
            .option("checkpointLocation", f"{self.state}/checkpoint/alerts")
        )
        return trigger(writer, available_now).start()

    def start(self, spark: SparkSession) -> tuple[StreamingQuery, StreamingQuery]:
        return self.store.start(spark, available_now=False), self._start(spark, available_now=False)

    def run_available(self, spark: SparkSession, close_open_windows: bool = True) -> None:
        self.store.run_available(spark)
        self._start(spark, available_now=True).awaitTermination()

    def alerts(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(ALERT_SCHEMA).parquet(f"{self.state}/alerts")


def long_trip_alerts_job(
    spark: SparkSession,
    source: str | None,
    state: str,
    rides: str,
    factor: float = 3,
    min_trips: int = 5,
    **reading,
) -> AlertJob:
    """Alerts on text-topic trips over ``factor`` times the median of their route in the trip table ``rides``.

    Only routes with ``min_trips`` durations or more have a median.
    """
    usual = exact_medians(read_raw_rides(spark, rides), ROUTE, "tripduration", int(min_trips))
    usual = usual.withColumnRenamed("median", "usual_duration")
    usual.write.mode("overwrite").parquet(f"{state}/usual_durations")
    stored = spark.read.schema(usual.schema).parquet(f"{state}/usual_durations")
    store = TripStore(f"{state}/store", msg.classify_text_messages, source, **reading)
    return AlertJob(store, stored, state, float(factor))


def long_trip_alerts_stream(
    spark: SparkSession, folder: str, factor: float = 3, min_trips: int = 5, state: str | None = None
) -> DataFrame:
    """Trips of the text topic that took far longer than usual on their route, so that staff can check the bike."""
    state = state or job_dir(spark, "long_trip_alerts_stream", folder, fresh=True)
    job = long_trip_alerts_job(spark, table(folder, TEXT), state, table(folder, "rides"), factor, min_trips)
    job.run_available(spark)
    return job.alerts(spark)


# ---------------------------------------------------------------- DuckDB statements

WINDOW_DESTINATION_COUNTS_SQL = TEXT_TRIPS_CTE + """
SELECT time_bucket(INTERVAL 2 SECOND, arrival_ts) AS window_start,
       time_bucket(INTERVAL 2 SECOND, arrival_ts) + INTERVAL 2 SECOND AS window_end,
       end_station_name, count(*)::BIGINT AS trips
FROM text_trips GROUP BY ALL"""

WINDOW_MIDDLE_TRIP_SQL = TEXT_TRIPS_CTE + """
, numbered AS (
  SELECT *, time_bucket(INTERVAL 2 SECOND, arrival_ts) AS window_start,
         row_number() OVER (PARTITION BY time_bucket(INTERVAL 2 SECOND, arrival_ts)
                            ORDER BY arrival_ts, "partition", "offset") - 1 AS pos,
         count(*) OVER (PARTITION BY time_bucket(INTERVAL 2 SECOND, arrival_ts)) AS n
  FROM text_trips
)
SELECT window_start, window_start + INTERVAL 2 SECOND AS window_end, n::BIGINT AS n, "partition", "offset",
       start_station_latitude, start_station_longitude, end_station_latitude, end_station_longitude, tripduration
FROM numbered WHERE pos = n // 2"""

_TOP3 = """
, per_station AS (
  SELECT time_bucket(INTERVAL {secs} SECOND, arrival_ts) AS window_start, end_station_name, count(*) AS n
  FROM {source} {where} GROUP BY ALL
), ranked AS (
  SELECT window_start, end_station_name, n,
         row_number() OVER (PARTITION BY window_start ORDER BY n DESC, end_station_name) AS r
  FROM per_station WHERE end_station_name IS NOT NULL
), windows AS (SELECT DISTINCT window_start FROM per_station)
, top3 AS (
  SELECT w.window_start,
         coalesce(max(CASE WHEN r = 1 THEN end_station_name END), '') AS station_1,
         coalesce(max(CASE WHEN r = 1 THEN n END), 0)::BIGINT AS trips_1,
         coalesce(max(CASE WHEN r = 2 THEN end_station_name END), '') AS station_2,
         coalesce(max(CASE WHEN r = 2 THEN n END), 0)::BIGINT AS trips_2,
         coalesce(max(CASE WHEN r = 3 THEN end_station_name END), '') AS station_3,
         coalesce(max(CASE WHEN r = 3 THEN n END), 0)::BIGINT AS trips_3
  FROM windows w LEFT JOIN ranked k ON k.window_start = w.window_start
  GROUP BY w.window_start
)"""

TOP_DESTINATIONS_STREAM_SQL = TEXT_TRIPS_CTE + _TOP3.format(secs=2, source="text_trips", where="") + """
SELECT window_start, window_start + INTERVAL 2 SECOND AS window_end,
       station_1, trips_1, station_2, trips_2, station_3, trips_3
FROM top3"""

AVENUE_DURATION_STATS_STREAM_SQL = TEXT_TRIPS_CTE + """
SELECT time_bucket(INTERVAL 2 SECOND, arrival_ts) AS window_start,
       time_bucket(INTERVAL 2 SECOND, arrival_ts) + INTERVAL 2 SECOND AS window_end,
       'Avenue' AS end_station, max(tripduration) AS max_duration, min(tripduration) AS min_duration,
       count(*)::BIGINT AS trips, stddev_pop(tripduration) AS stddev_pop_duration
FROM text_trips WHERE contains(end_station_name, 'Avenue') AND tripduration IS NOT NULL
GROUP BY ALL"""

WINDOW_SUMMARY_STREAM_SQL = TYPED_TRIPS_CTE + """
, counting AS (
  SELECT * FROM typed_trips WHERE contains(end_station_name, 'Ave') AND tripduration IS NOT NULL
)""" + _TOP3.format(secs=5, source="counting", where="") + """
, stats AS (
  SELECT time_bucket(INTERVAL 5 SECOND, arrival_ts) AS window_start,
         min(tripduration) AS min_duration, max(tripduration) AS max_duration,
         avg(tripduration) AS mean_duration, stddev_pop(tripduration) AS stddev_pop_duration
  FROM counting GROUP BY ALL
)
SELECT s.window_start, s.window_start + INTERVAL 5 SECOND AS window_end,
       min_duration, max_duration, mean_duration, stddev_pop_duration,
       station_1, trips_1, station_2, trips_2, station_3, trips_3
FROM stats s JOIN top3 t ON t.window_start = s.window_start"""

LONG_TRIP_ALERTS_SQL = TEXT_TRIPS_CTE + """
, usual AS (
  SELECT start_station_id, end_station_id, median(tripduration)::DOUBLE AS usual_duration FROM rides
  WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND tripduration IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 5
)
SELECT "partition", "offset", arrival_ts, bikeid, start_station_id, end_station_id, tripduration, usual_duration
FROM text_trips JOIN usual USING (start_station_id, end_station_id)
WHERE tripduration > 3 * usual_duration"""

PADDED_TOP_DESTINATION_WINDOWS_SQL = TEXT_TRIPS_CTE + _TOP3.format(secs=2, source="text_trips", where="") + """
, span AS (
  SELECT time_bucket(INTERVAL 2 SECOND, min("timestamp")) AS lo,
         time_bucket(INTERVAL 2 SECOND, max("timestamp")) AS hi
  FROM ride_text_messages
), starts AS (
  SELECT unnest(generate_series(lo, hi, INTERVAL 2 SECOND)) AS window_start FROM span
)
SELECT s.window_start, s.window_start + INTERVAL 2 SECOND AS window_end,
       coalesce(station_1, '') AS station_1, coalesce(trips_1, 0)::BIGINT AS trips_1,
       coalesce(station_2, '') AS station_2, coalesce(trips_2, 0)::BIGINT AS trips_2,
       coalesce(station_3, '') AS station_3, coalesce(trips_3, 0)::BIGINT AS trips_3
FROM starts s LEFT JOIN top3 t ON t.window_start = s.window_start"""


# The jobs this module offers, by name.
JOBS = [
    "window_destination_counts",
    "window_middle_trip",
    "padded_top_destination_windows",
    "avenue_duration_stats_stream",
    "top_destinations_stream",
    "window_summary_stream",
    "trip_statistics_stream",
    "long_trip_alerts_stream",
]
