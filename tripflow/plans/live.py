"""Stream jobs that run until they are stopped, started from the command line.

Each function takes a Spark session, the ``state`` folder that keeps what the job has stored
and where it stopped, and the job's settings.  Started again with the same folder, a
job goes on without losing or repeating a message or a window.
"""

from __future__ import annotations

import signal
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripflow.plans import model, streams
from tripflow.sources import messages as msg
from tripflow.streaming.jobs import WindowJob
from tripflow.streaming.store import TripStore


@dataclass
class StoreJob:
    """Keeps several topics as tables of trips and rejects."""

    stores: list[TripStore]

    def start(self, spark: SparkSession) -> tuple[StreamingQuery, ...]:
        return tuple(store.start(spark, available_now=False) for store in self.stores)

    def run_available(self, spark: SparkSession, close_open_windows: bool = True) -> None:
        for store in self.stores:
            store.run_available(spark)

    def holdings(self, spark: SparkSession) -> DataFrame:
        """What is stored of each topic and partition; see ``TripStore.holdings``."""
        found = [store.holdings(spark) for store in self.stores]
        for other in found[1:]:
            found[0] = found[0].unionByName(other)
        return found[0]


def reading(topic: str, options: dict[str, str]) -> dict:
    """How to read a topic: by name where ``options`` name a message bus, else as a folder in the bus layout."""
    if options:
        return {"source": None, "source_format": "kafka", "source_options": {**options, "subscribe": topic}}
    return {"source": topic}


def message_store(
    spark: SparkSession, state: str, text: str | None = None, typed: str | None = None, **options: str
) -> StoreJob:
    """Stores the topic ``text`` of string-valued messages and the topic ``typed`` of typed ones."""
    kinds = [("text", text, msg.classify_text_messages), ("typed", typed, msg.classify_typed_messages)]
    stores = [TripStore(f"{state}/{kind}", how, **reading(topic, options)) for kind, topic, how in kinds if topic]
    if not stores:
        raise ValueError("name a topic with text=... or typed=...")
    return StoreJob(stores)


def monitoring_points(
    spark: SparkSession, state: str, topic: str, model_path: str, every: str = "2 seconds", **options: str
) -> WindowJob:
    """Scores the topic's trips with a saved model and writes one monitoring point per window."""
    return model.scoring_job(spark, state=state, model=model_path, every=every, **reading(topic, options))


def trip_statistics(
    spark: SparkSession, state: str, topic: str, contains: str = "Avenue", every: str = "2 seconds", **options: str
) -> WindowJob:
    """Duration statistics and top destinations per window."""
    return streams.trip_statistics_job(spark, state=state, contains=contains, every=every, **reading(topic, options))


def window_summary(
    spark: SparkSession, state: str, topic: str, contains: str = "Ave", every: str = "5 seconds", **options: str
) -> WindowJob:
    """Duration summary and top destinations of the typed topic per window."""
    return streams.window_summary_job(spark, state=state, contains=contains, every=every, **reading(topic, options))


def long_trip_alerts(
    spark: SparkSession, state: str, topic: str, rides: str, factor: str = "3", min_trips: str = "5", **options: str
) -> streams.AlertJob:
    """Trips that took far longer than usual on their route, by the trip table ``rides``."""
    return streams.long_trip_alerts_job(
        spark, state=state, rides=rides, factor=float(factor), min_trips=int(min_trips), **reading(topic, options)
    )


LIVE = {
    job.__name__: job
    for job in (message_store, monitoring_points, trip_statistics, window_summary, long_trip_alerts)
}


def run_until_stopped(spark: SparkSession, job: WindowJob | StoreJob | streams.AlertJob) -> None:
    """Runs a job until the process is told to stop (SIGINT or SIGTERM) or one of its queries fails."""
    told = threading.Event()
    before = {sign: signal.signal(sign, lambda *_: told.set()) for sign in (signal.SIGINT, signal.SIGTERM)}
    queries = job.start(spark)
    try:
        while not told.is_set() and all(query.isActive for query in queries):
            told.wait(0.5)
        failures = [query.exception() for query in queries if not query.isActive]
    finally:
        for query in queries:
            query.stop()
        for sign, handler in before.items():
            signal.signal(sign, handler)
    for failure in filter(None, failures):
        raise failure
