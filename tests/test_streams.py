"""Stream jobs: closing windows, late rows, rejects, restarts and replays."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tripflow.sources import messages as msg
from tripflow.streaming import windows as win
from tripflow.streaming.jobs import WindowJob
from tripflow.streaming.store import TripStore

BASE = dt.datetime(2013, 9, 2, 8, 0, 0, tzinfo=dt.timezone.utc)


def _trip(seconds: int, station: str = "Elm Ave", duration: int = 600) -> bytes:
    # A made-up text-topic trip.
    return json.dumps(
        {"tripduration": str(duration), "end station name": station, "starttime": "2013-08-16 08:00:00"}
    ).encode()


def _write_file(spark, folder, rows):
    df = spark.createDataFrame(rows, msg.BUS_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(folder)


def _rows(offsets_seconds, station="Elm Ave", value=None):
    return [
        (None, value if value is not None else _trip(s, station), "bike-trips-text", 0, o, BASE + dt.timedelta(seconds=s))
        for o, s in offsets_seconds
    ]


def _job(tmp, folder, lateness="0 seconds", contains="Ave"):
    return WindowJob(
        store=TripStore(f"{tmp}/store", msg.classify_text_messages, folder, max_files_per_trigger=1),
        build=lambda t: win.windowed_duration_stats(t, contains, "5 seconds"),
        every="5 seconds",
        results=f"{tmp}/results",
        checkpoint=f"{tmp}/checkpoint",
        lateness=lateness,
    )


def _counts(spark, job):
    rows = job.read_results(spark).collect()
    return {int((r.window_start - BASE.replace(tzinfo=None)).total_seconds()) if r.window_start.tzinfo is None else int((r.window_start - BASE).total_seconds()): r.trips for r in rows}


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def test_windows_close_with_the_watermark_and_late_rows_drop(spark, scratch):
    folder = f"{scratch}/topic"
    job = _job(scratch, folder)
    # Five files, one per trigger: arrivals at 1 and 7 s, 12 s, 13 s, a late
    # row at 2 s, and a row at 59 s that passes the filter.
    offsets = iter(range(100))
    for seconds in ([1, 7], [12], [13], [2], [59]):
        _write_file(spark, folder, _rows([(next(offsets), s) for s in seconds]))
    job.run_available(spark, close_open_windows=False)
    assert _counts(spark, job) == {0: 1, 5: 1, 10: 2}


def test_end_of_input_closes_the_open_windows(spark, scratch):
    folder = f"{scratch}/topic"
    job = _job(scratch, folder, lateness="2 minutes")
    _write_file(spark, folder, _rows([(0, 1), (1, 7), (2, 12), (3, 13)]))
    job.run_available(spark)
    assert _counts(spark, job) == {0: 1, 5: 1, 10: 2}


def test_rejects_go_to_their_folder_and_the_stream_goes_on(spark, scratch):
    folder = f"{scratch}/topic"
    job = _job(scratch, folder, lateness="2 minutes")
    # "{oops" is a made-up malformed message.
    _write_file(spark, folder, _rows([(0, 1), (1, 2)]) + _rows([(2, 3)], value=b"{oops"))
    job.run_available(spark)
    rejects = job.store.rejects(spark).collect()
    assert [(r.offset, r.reason) for r in rejects] == [(2, "value is not valid JSON")]
    assert _counts(spark, job) == {0: 2}


def test_restart_and_replayed_batch_leave_one_row_per_window(spark, scratch):
    folder = f"{scratch}/topic"
    job = _job(scratch, folder, lateness="0 seconds")
    _write_file(spark, folder, _rows([(0, 1), (1, 6)]))
    _write_file(spark, folder, _rows([(2, 11), (3, 16)]))
    job.run_available(spark, close_open_windows=False)
    commits = os.path.join(job.checkpoint.replace("file:", ""), "results", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # A failure after the batch ran but before its commit was recorded.
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    _write_file(spark, folder, _rows([(4, 21), (5, 22)]))
    job.run_available(spark)
    assert _counts(spark, job) == {0: 1, 5: 1, 10: 1, 15: 1, 20: 2}
    stored = spark.read.parquet(job.results)
    assert stored.select("version").distinct().count() >= 2


def test_top_destinations_pad_and_skip_null_names(spark):
    # Made-up messages: two stations tied in one window, a nameless trip in the next.
    rows = [
        (None, _trip(1, "B St"), "t", 0, 0, BASE + dt.timedelta(seconds=1)),
        (None, _trip(1, "A St"), "t", 0, 1, BASE + dt.timedelta(seconds=1)),
        (None, json.dumps({"tripduration": "5"}).encode(), "t", 0, 2, BASE + dt.timedelta(seconds=3)),
    ]
    trips = msg.decode_text_messages(spark.createDataFrame(rows, msg.BUS_SCHEMA))
    got = {r.window_start.replace(tzinfo=None): r for r in win.windowed_top_destinations(trips, 3, "2 seconds").collect()}
    first, second = (got[k] for k in sorted(got))
    assert (first.station_1, first.trips_1, first.station_2, first.trips_2, first.station_3) == ("A St", 1, "B St", 1, "")
    assert (second.station_1, second.trips_1) == ("", 0)


def test_trip_statistics_equal_the_separate_results(spark, data_root):
    from tripflow.plans.streams import decoded_text

    trips = decoded_text(spark, os.path.join(data_root, "sf0.01"))
    both = win.trip_statistics(trips, "Avenue", 3, "2 seconds")
    tops = win.windowed_top_destinations(trips, 3, "2 seconds")
    stats = win.windowed_duration_stats(trips, "Avenue", "2 seconds")
    top_cols = ["window_start", "station_1", "trips_1", "station_2", "trips_2", "station_3", "trips_3"]
    assert both.select(*top_cols).exceptAll(tops.select(*top_cols)).count() == 0
    assert both.count() == tops.count()
    joined = both.filter(F.col("avenue_trips") > 0).join(stats, "window_start")
    assert joined.count() == stats.count()
    bad = joined.filter(
        (F.col("avenue_trips") != F.col("trips"))
        | (F.col("avenue_max_duration") != F.col("max_duration"))
        | (F.col("avenue_min_duration") != F.col("min_duration"))
        | (F.abs(F.col("avenue_stddev_pop_duration") - F.col("stddev_pop_duration")) > 1e-6)
    )
    assert bad.count() == 0


def test_middle_trip_agrees_with_duckdb(spark, data_root):
    from compare import assert_same
    from tripflow.plans import streams

    path = os.path.join(data_root, "odd")
    picked = win.middle_trip(streams.decoded_text(spark, path), "2 seconds")
    assert_same(picked, path, streams.WINDOW_MIDDLE_TRIP_SQL)


def test_middle_trip_among_equal_arrivals(spark):
    start = dt.datetime(2013, 9, 2, 8, 0, 0)
    late = start + dt.timedelta(seconds=1)
    # One early trip, then nine that arrive together over three partitions.
    rows = [(start, 5, 0)] + [(late, i % 3, i) for i in range(9)]
    trips = spark.createDataFrame(rows, "arrival_ts timestamp, partition int, offset bigint")
    trips = trips.withColumns({c: F.lit(1.0) for c in win.MIDDLE_FIELDS})
    expected = sorted(rows)[len(rows) // 2]
    picked = win.middle_trip(trips, "2 seconds").collect()
    assert [(r.n, r.partition, r.offset) for r in picked] == [(10, *expected[1:])]


def test_upsert_table_keeps_the_highest_version(spark, scratch):
    from tripflow.sinks.upsert import UpsertTable

    table = UpsertTable(f"{scratch}/table", ["window_start"])
    stamp = dt.datetime(2013, 9, 2, 8, 0, 0)
    for version, trips in ((9, 1), (10, 2), (3, 7)):
        table.write(spark.createDataFrame([(stamp, trips)], "window_start timestamp, trips bigint"), version)
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    try:
        assert [r.trips for r in table.read(spark).collect()] == [2]
    finally:
        spark.conf.unset("spark.sql.sources.partitionColumnTypeInference.enabled")


def test_started_job_writes_closed_windows_as_data_arrives(spark, scratch):
    from tripflow.sinks.metrics import write_metric_points

    def publish(rows, version):
        named = rows.select("window_start", F.lit("trips").alias("measurement"), F.col("trips").alias("predictions"))
        write_metric_points(named, f"{scratch}/metrics", version)

    folder = f"{scratch}/topic"
    job = _job(scratch, folder, lateness="0 seconds")
    job.publish = publish
    _write_file(spark, folder, _rows([(0, 1), (1, 7)]))
    stored, results = job.start(spark)
    try:
        stored.processAllAvailable()
        results.processAllAvailable()
        # A later file moves the watermark past the first two windows.
        _write_file(spark, folder, _rows([(2, 12)]))
        stored.processAllAvailable()
        results.processAllAvailable()
        points = [r.value for r in spark.read.text(f"{scratch}/metrics").collect()]
    finally:
        results.stop()
        stored.stop()
    assert _counts(spark, job) == {0: 1, 5: 1}
    start = int(BASE.timestamp())
    assert sorted(points) == [f"trips predictions=1i {start + at}000000000" for at in (0, 5)]
