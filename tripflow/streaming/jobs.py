"""Running windowed statistics as checkpointed Structured Streaming queries.

A job has two queries.  The first stores the topic's messages, decoded once, as
trips and rejects (see ``store``).  The second reads the stored trips as a stream and
keeps windowed results in an upsert table keyed by ``window_start``:

* results are emitted in append mode, so a window is written once, after the
  watermark (the latest arrival minus the allowed lateness) has passed it;
* the checkpoints record offsets and aggregation state, so a stopped job
  resumes where it stopped, and a batch that ran but was not committed runs
  again with the same messages and overwrites its own output;
* when the input is bounded, its end closes every window that is still open:
  those windows are computed from the stored trips by the same builder and written
  after the last batch.  Should more messages come after all, the stream's own
  rows for these windows replace them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.sinks.upsert import UpsertTable
from tripflow.streaming.store import TripStore, trigger

LATENESS = "2 minutes"

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def _interval(text: str) -> dt.timedelta:
    """A window length such as ``2 seconds`` or ``5 minutes``."""
    amount, unit = text.split()
    return dt.timedelta(seconds=float(amount) * _UNITS[unit.rstrip("s")])


Builder = Callable[[DataFrame], DataFrame]


@dataclass
class WindowJob:
    """A windowed statistics job over the stored trips of one topic.

    ``build`` turns trips into one row per window with ``window_start`` and
    ``window_end``; ``every`` is its window length, used to find the windows
    still open at the end of a bounded input.
    """

    store: TripStore
    build: Builder
    every: str
    results: str
    checkpoint: str
    lateness: str = LATENESS
    # Extra upsert tables fed from the same rows: folder name -> projection.
    splits: dict | None = None
    # Partitions of the aggregation state; fixed for the life of a checkpoint.
    state_partitions: int | None = None
    # Adds columns to closed-window rows before they are written (runs as a
    # batch step on each micro-batch's closed windows).
    enrich: Callable[[DataFrame], DataFrame] | None = None
    # Gets each batch's written rows and its version; a batch that runs again has the same version.
    publish: Callable[[DataFrame, int], None] | None = None

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(self.results, ["window_start"])

    def split_table(self, name: str) -> UpsertTable:
        return UpsertTable(f"{self.results.rsplit('/', 1)[0]}/{name}", ["window_start"])

    def write(self, rows: DataFrame, version: int) -> None:
        """Writes one batch of window rows to the results and every split.

        The batch is persisted while it is written, so enriching it and
        writing several tables run its plan once.
        """
        cached = [rows.persist()]
        try:
            out = cached[0]
            if self.enrich is not None:
                out = self.enrich(out).persist()
                cached.append(out)
            # The first batch gives the tables their columns; later ones without a closed window add nothing.
            if version > 0 and out.isEmpty():
                return
            self.table.write(out, version)
            for name, project in (self.splits or {}).items():
                self.split_table(name).write(project(out), version)
            if self.publish is not None:
                self.publish(out, version)
        finally:
            for df in cached:
                df.unpersist()

    def start_results(self, spark: SparkSession, available_now: bool = True) -> StreamingQuery:
        """Windowed results, appended as windows close, upserted by window."""
        trips = self.store.trip_stream(spark).withWatermark("arrival_ts", self.lateness)
        writer = (
            self.build(trips)
            .writeStream.outputMode("append")
            .foreachBatch(lambda rows, batch_id: self.write(rows, 2 * int(batch_id)))
            .option("checkpointLocation", f"{self.checkpoint}/results")
        )
        if self.state_partitions is None:
            return trigger(writer, available_now).start()
        # A query takes its shuffle partitions from the session when it starts
        # (and keeps them in its checkpoint), so set them just for the start.
        key = "spark.sql.shuffle.partitions"
        previous = spark.conf.get(key)
        spark.conf.set(key, str(int(self.state_partitions)))
        try:
            return trigger(writer, available_now).start()
        finally:
            spark.conf.set(key, previous)

    def start(self, spark: SparkSession) -> tuple[StreamingQuery, StreamingQuery]:
        """Starts the job for good: both queries run every 2 seconds until
        stopped, and a window is written once the watermark passes it.

        Returns the query that stores messages and the one that writes results.
        """
        stored = self.store.start(spark, available_now=False)
        try:
            return stored, self.start_results(spark, available_now=False)
        except Exception:
            stored.stop()
            raise

    def run_available(self, spark: SparkSession, close_open_windows: bool = True) -> None:
        """Processes everything available now, then stops.

        With ``close_open_windows`` the end of the input closes the windows the
        watermark has not yet passed.
        """
        self.store.run_available(spark)
        results = self.start_results(spark)
        try:
            results.awaitTermination()
        finally:
            if results.isActive:
                results.stop()
        if close_open_windows:
            self.close_open_windows(spark, results)

    def close_open_windows(self, spark: SparkSession, query: StreamingQuery) -> None:
        """Writes the windows that the last run left open, from the stored trips."""
        progress = [p for p in query.recentProgress if p.get("batchId") is not None]
        last_batch = max((int(p["batchId"]) for p in progress), default=-1)
        watermark = _watermark(progress)
        # Rows of windows that end after the watermark; one window length of
        # slack keeps every row of such a window.
        start = (watermark - _interval(self.every)) if watermark is not None else None
        rows = self.build(self.store.trips(spark, start))
        if watermark is not None:
            rows = rows.filter(F.col("window_end") > F.lit(watermark))
        self.write(rows, 2 * last_batch + 1)

    def read_results(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


def _watermark(progress: list[dict]) -> dt.datetime | None:
    """The event-time watermark used by the last batch, if any batch ran."""
    for p in reversed(progress):
        text = (p.get("eventTime") or {}).get("watermark")
        if text:
            value = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=dt.timezone.utc)
            if value.year > 1970:
                return value
            return None
    return None


def for_each_batch(stream: DataFrame, fn, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Runs ``fn(batch, batch_id)`` on every micro-batch of ``stream``.

    The batch is persisted for the call, so one read can feed several writes,
    and released afterwards.  ``fn`` should write idempotently per batch id,
    since a batch that ran without being committed runs again after a restart.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now).start()


def write_console(stream: DataFrame, output_mode: str = "append", available_now: bool = False) -> StreamingQuery:
    """Prints each micro-batch's rows in full (no truncation)."""
    writer = stream.writeStream.format("console").outputMode(output_mode).option("truncate", False)
    return trigger(writer, available_now).start()
