"""Idle gaps, station balances, medians, forecasts, alerts and the merged history."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from tripflow.operators import history as ops
from tripflow.plans import history, ingest, streams
from tripflow.plans.reports import trips
from tripflow.schema import TRIP_COLUMNS

DAY = dt.datetime(2013, 8, 1)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2013-08-{text}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (history.bike_idle_gaps, history.BIKE_IDLE_GAPS_SQL),
        (history.station_bike_balance, history.STATION_BIKE_BALANCE_SQL),
        (streams.long_trip_alerts_stream, streams.LONG_TRIP_ALERTS_SQL),
    ],
)
def test_jobs_agree_with_their_statement(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_same(job(spark, path), path, sql)


def test_gaps_link_days_and_repeated_rows_once(spark):
    # Bike 1 docks at station 5, is carried to 6 and taken there two days later.
    rows = [
        (1, at("01 08:00"), at("01 08:10"), 4, 5),
        (1, at("01 08:00"), at("01 08:10"), 4, 5),
        (1, at("03 09:00"), at("03 09:05"), 6, None),
        (1, at("03 09:05"), at("03 09:30"), 7, 7),
        (2, at("01 08:00"), at("01 08:10"), 4, 5),
        (None, at("01 08:00"), at("01 08:10"), 4, 5),
    ]
    schema = "bikeid int, starttime timestamp, stoptime timestamp, start_station_id int, end_station_id int"
    found = ops.idle_gaps(spark.createDataFrame(rows, schema)).orderBy("docked_at").collect()
    assert [(r.station_id, r.next_station_id, r.idle_seconds, r.moved) for r in found] == [
        (5, 6, 2 * 86400 + 50 * 60, True),
        (None, 7, 0, None),
    ]


def test_balance_reads_a_second_after_all_its_changes(spark):
    # Station 1 gives two bikes before the hour, gets three after it, one in the second when one leaves.
    rows = [
        (1, at("01 08:00:00"), 2, at("01 23:59:59")),
        (1, at("01 08:59:59"), 2, None),
        (2, None, 1, at("01 09:00:00")),
        (3, None, 1, at("01 09:00:01")),
        (1, at("01 09:00:02"), 1, at("01 09:00:02")),
        (None, at("01 09:00:00"), 1, at("01 10:00:00")),
    ]
    schema = "start_station_id int, starttime timestamp, end_station_id int, stoptime timestamp"
    found = {r.station_id: r for r in ops.station_balance(spark.createDataFrame(rows, schema)).collect()}
    assert [found[1][c] for c in ("bikes_needed", "docks_needed", "closing_balance")] == [2, 1, 1]
    assert [found[2][c] for c in ("bikes_needed", "docks_needed", "closing_balance")] == [0, 1, 1]


def test_medians_are_exact(spark):
    rows = [("a", v) for v in (5, 1, 1, 9)] + [("b", v) for v in (7, 7, 2)] + [("c", 1), ("a", None), (None, 3)]
    found = ops.exact_medians(spark.createDataFrame(rows, "route string, seconds int"), ["route"], "seconds", 2)
    assert {r.route: r.median for r in found.collect()} == {"a": 3.0, "b": 7.0}


def test_forecast_rests_on_the_history_alone_and_beats_the_mean(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    known, days = trips(spark, folder), [dt.datetime(2013, m, d, tzinfo=dt.timezone.utc) for m, d in ((7, 1), (8, 25), (9, 1))]
    found = ops.departure_forecast(known, *days).persist()
    plain = found.groupBy("station_id").agg(F.count("*").alias("hours")).join(
        known.filter(F.col("starttime") < F.lit(days[1])).groupBy(F.col("start_station_id").alias("station_id")).count(),
        "station_id",
    )
    assert plain.filter("hours <> 168").isEmpty()
    errors = found.join(plain, "station_id").agg(
        F.sum((F.col("departures") - F.col("forecast")) ** 2), F.sum((F.col("departures") - F.col("count") / 1320) ** 2)
    )
    error, plain_error = errors.first()
    assert error < 0.5 * plain_error
    assert found.filter("forecast IS NULL OR forecast < 0").isEmpty()
    fewer = ops.departure_forecast(known.filter(F.col("starttime") < F.lit(days[1])), *days)
    moved = fewer.select("station_id", "hour", F.col("forecast").alias("other")).join(found, ["station_id", "hour"])
    assert moved.filter("abs(other - forecast) > 1e-9").isEmpty() and moved.count() == found.count()


def test_merged_history_counts_every_row_of_every_source(spark, data_root):
    folder = os.path.join(data_root, "odd")
    merged = history.merged_trip_history(spark, folder).persist()
    sources = {r.source: r["count"] for r in ingest.unified_trips(spark, folder).groupBy("source").count().collect()}
    sources["rides"] = trips(spark, folder).count()
    sums = merged.agg(*[F.sum(f"{s}_rows").alias(s) for s in sources]).first().asDict()
    assert sums == sources
    assert merged.select(*TRIP_COLUMNS).distinct().count() == merged.count()


def test_an_alert_job_goes_on_without_losing_or_repeating_alerts(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    messages = ingest.text_topic(spark, folder)
    topic, state = str(tmp_path / "topic"), str(tmp_path / "state")
    for half in (F.col("offset") % 2 == 0, F.col("offset") % 2 == 1):
        messages.filter(half).write.mode("append").parquet(topic)
        job = streams.long_trip_alerts_job(spark, topic, state, f"{folder}/rides.parquet")
        job.run_available(spark)
    assert_same(job.alerts(spark), folder, streams.LONG_TRIP_ALERTS_SQL)
