"""Jobs without a SQL statement, checked against brute-force or batch forms."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from tripflow.operators import ml
from tripflow.plans import ingest, model, reports, streams
from tripflow.sources import messages as msg
from tripflow.streaming import windows as win


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def test_preview_is_a_sub_multiset_of_the_filtered_trips(spark, odd):
    preview = reports.preview_filtered_rides(spark, odd)
    rows = preview.count()
    assert rows == min(50, reports.filtered_rides(spark, odd).count())
    assert preview.exceptAll(reports.filtered_rides(spark, odd)).count() == 0


def test_unified_trips_keep_every_row_with_its_origin(spark, odd):
    unified = ingest.unified_trips(spark, odd)
    by_source = {r.source: r["count"] for r in unified.groupBy("source").count().collect()}
    assert by_source == {
        "csv": ingest.rides_from_positional_csv(spark, odd).count(),
        "text": ingest.rides_from_text_messages(spark, odd).count(),
        "typed": ingest.rides_from_typed_messages(spark, odd).count(),
    }
    assert unified.select("source", "origin").distinct().count() == unified.count()
    origins = unified.select("source", "origin", "arrival_ts").collect()
    for r in origins:
        if r.source == "csv":
            assert re.fullmatch(r".+:\d+", r.origin) and r.arrival_ts is None
        else:
            assert re.fullmatch(r"bike-trips-(text|typed):\d+:\d+", r.origin) and r.arrival_ts is not None


def _batch_scoring(spark, folder):
    decoded = streams.decoded_text(spark, folder)
    return ml.windowed_scoring(decoded, model.saved_model(spark, folder), "2 seconds")


def test_window_prediction_counts_stream_equals_batch(spark, small):
    stream = model.window_prediction_counts(spark, small)
    batch = _batch_scoring(spark, small)
    assert stream.count() == batch.count()
    assert stream.exceptAll(batch).count() == 0


def test_scoring_points_carry_the_middle_trip_and_counts(spark, small):
    points = model.rider_type_scoring_stream(spark, small)
    middle = win.middle_trip(streams.decoded_text(spark, small), "2 seconds")
    fields = ["window_start", *win.MIDDLE_FIELDS]
    assert points.select(*fields).exceptAll(middle.select(*fields)).count() == 0
    assert points.count() == middle.count()
    counts = _batch_scoring(spark, small).select(
        "window_start", F.col("scored").alias("predictions"), "correct", "accuracy"
    )
    scored_points = points.filter(F.col("predictions") > 0).select("window_start", "predictions", "correct", "accuracy")
    assert scored_points.exceptAll(counts).count() == 0
    assert set(r.measurement for r in points.select("measurement").distinct().collect()) == {msg.TEXT_TOPIC}


def test_metric_lines_read_back_as_the_points(spark, small):
    lines = model.metric_point_lines(spark, small).collect()
    points = {r.window_start: r for r in model.rider_type_scoring_stream(spark, small).collect()}
    assert len(lines) == len(points)
    for row in lines:
        measurement, fields, stamp = row.line.split(" ")
        assert measurement == msg.TEXT_TOPIC
        parsed = dict(f.split("=") for f in fields.split(","))
        point = points[row.window_start]
        assert int(stamp) % 2_000_000_000 == 0
        assert parsed["predictions"] == f"{point.predictions}i"
        assert parsed["correct"] == f"{point.correct}i"
        if point.tripduration is not None:
            assert parsed["tripduration"] == f"{point.tripduration}i"
        else:
            assert "tripduration" not in parsed
        if point.start_station_latitude is not None:
            assert float(parsed["start_station_latitude"]) == point.start_station_latitude


def test_text_report_lines_follow_section_and_position(spark, odd):
    from tripflow.session import job_dir

    rows = reports.trip_report_batch(spark, odd).orderBy("section", "position").collect()
    folder = f"{job_dir(spark, 'trip_report', odd)}/text".replace("file:", "")
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    written = [line for p in parts for line in open(os.path.join(folder, p), encoding="utf-8").read().splitlines()]
    assert written == [r.line for r in rows]
    assert [r.section for r in rows] == sorted(r.section for r in rows)
