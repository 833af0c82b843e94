"""Lasting stores and live jobs: decoded once, stopped, started again, read back."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import signal
import subprocess
import sys
import time

import pytest
from pyspark.sql import functions as F

from tripflow.__main__ import main
from tripflow.operators import ml
from tripflow.plans import model
from tripflow.sinks.metrics import read_metric_points, write_metric_points
from tripflow.sources import csv_lines
from tripflow.sources import messages as msg
from tripflow.sinks.upsert import UpsertTable
from tripflow.streaming.jobs import write_console
from tripflow.streaming.store import TripStore

START = dt.datetime(2013, 9, 2, 8, 59, 0, tzinfo=dt.timezone.utc)


def publish(spark, folder: str, first: int, count: int) -> None:
    """One made-up trip per second, with a broken message after every ten."""
    rows = []
    for i in range(first, first + count):
        trip = {"tripduration": str(60 + i), "end station name": "Elm Avenue"}
        value = b"{broken" if i % 10 == 9 else json.dumps(trip).encode()
        rows.append((None, value, "trips", 0, i, START + dt.timedelta(seconds=i)))
    spark.createDataFrame(rows, msg.BUS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_a_store_keeps_every_message_once_and_reads_only_the_hours_asked_for(spark, tmp_path):
    topic = str(tmp_path / "topic")
    store = TripStore(str(tmp_path / "store"), msg.classify_text_messages, topic)
    for part in range(3):
        publish(spark, topic, 40 * part, 40)
        store.run_available(spark)
    held = store.holdings(spark).first()
    assert (held.trips, held.rejects, held.first_offset, held.last_offset, held.missing_offsets) == (108, 12, 0, 119, 0)
    assert {r.reason for r in store.rejects(spark).collect()} == {"value is not valid JSON"}
    late = store.trips(spark, START + dt.timedelta(seconds=100))
    assert sorted(r.offset for r in late.collect()) == [i for i in range(100, 120) if i % 10 != 9]
    scanned = late._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(kind" in scanned and "arrival_hour" in scanned.split("PartitionFilters")[1]


def test_a_live_job_stopped_by_a_signal_goes_on_in_the_next_process(spark, tmp_path):
    topic, state = str(tmp_path / "topic"), str(tmp_path / "state")
    publish(spark, topic, 0, 300)
    command = ["live", "trip_statistics", "--state", state, "--set", f"topic={topic}", "--set", "every=10 seconds"]
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    quiet = "--master local[2] --conf spark.ui.enabled=false --conf spark.sql.session.timeZone=UTC pyspark-shell"
    running = subprocess.Popen(
        [sys.executable, "-m", "tripflow", *command], cwd=root, env={**os.environ, "PYSPARK_SUBMIT_ARGS": quiet}
    )
    table = UpsertTable(f"{state}/results", ["window_start"])
    try:
        for _ in range(120):
            # The first version only gives the table its columns.
            if glob.glob(f"{state}/results/version=[1-9]*/_SUCCESS"):
                break
            time.sleep(0.5)
        running.send_signal(signal.SIGTERM)
        assert running.wait(60) == 0
    finally:
        running.kill()
    before = table.read(spark).count()
    publish(spark, topic, 300, 300)
    main([*command, "--drain", "--close"])
    found = table.read(spark)
    assert 0 < before < found.count() == 60
    assert found.agg(F.sum("avenue_trips")).first()[0] == 540


def test_metric_points_read_back_as_written(spark, tmp_path):
    fields = "window_start timestamp, measurement string, accuracy double, predictions long, start_station_latitude double"
    first = [(START, "bike trips,text", 0.1, 3, 40.7), (START + dt.timedelta(seconds=2), "other", None, 0, None)]
    write_metric_points(spark.createDataFrame(first, fields), str(tmp_path), 0)
    write_metric_points(spark.createDataFrame([(START, "bike trips,text", 0.25, 4, None)], fields), str(tmp_path), 2)
    found = read_metric_points(spark, str(tmp_path)).orderBy("time").collect()
    assert [(r.measurement, r.accuracy, r.predictions, r.start_station_latitude) for r in found] == [
        ("bike trips,text", 0.25, 4, None),
        ("other", None, 0, None),
    ]


def test_scoring_with_a_missing_model_fails_clearly(spark, data_root, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        model.score_rides(spark, os.path.join(data_root, "sf0.001"), model=str(tmp_path / "none"))


def test_export_files_of_all_dialects_read_alike(spark, tmp_path):
    # Made-up exports: a quoted header, a snake_case header with a carriage return, and no header.
    trip = "600,2013-08-16 08:00:00,2013-08-16 08:10:00,1,{},40.72,-73.99,2,B St,40.7d,0x1p3,7,Subscriber,1990,1"
    quoted = ",".join(f'"{field}"' for field in trip.format("A St").split(","))
    spaced = ",".join(f'"{name}"' for name in csv_lines.TRIP_COLUMNS).replace("_", " ")
    (tmp_path / "1.csv").write_text(f"{spaced}\n{quoted}\n")
    (tmp_path / "2.csv").write_text(",".join(csv_lines.TRIP_COLUMNS) + "\r\n" + trip.format('"A, ""St"""') + "\r\n\r\n")
    (tmp_path / "3.csv").write_text(trip.format("A St") + '\n"60","2013-08-16 08:00:00","20')
    rows = csv_lines.read_trips_csv(spark, str(tmp_path)).orderBy("tripduration", "start_station_name").collect()
    assert [(r.tripduration, r.start_station_name) for r in rows] == [(60, None), (600, "A St"), (600, "A St"), (600, 'A, "St"')]
    assert rows[0].starttime is not None and rows[0].stoptime is None
    assert {(r.end_station_latitude, r.end_station_longitude, r.start_station_latitude) for r in rows[1:]} == {(None, None, 40.72)}


def test_training_leaves_out_what_is_not_a_number(spark):
    rows = [("f", i, "40.7", "-73.9", "Subscriber") for i in range(3)] + [("f", 9, "40.7d", "-73.9", "Customer")]
    schema = "file_name string, line_no long, start_station_latitude string, start_station_longitude string, usertype string"
    assert [r.line_no for r in ml.training_rows(spark.createDataFrame(rows, schema)).collect()] == [0, 1, 2]


def test_console_prints_every_batch(spark, tmp_path):
    publish(spark, str(tmp_path / "topic"), 0, 5)
    query = write_console(msg.read_message_stream(spark, str(tmp_path / "topic")), available_now=True)
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == 5
