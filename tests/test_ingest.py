"""Export lines and messages into canonical trips, checked against plain Python."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripflow.plans import ingest
from tripflow.schema import TRIP_COLUMNS
from tripflow.sources import messages as msg

INTS = {"tripduration", "start_station_id", "end_station_id", "bikeid", "gender", "birth_year"}
DOUBLES = {"start_station_latitude", "start_station_longitude", "end_station_latitude", "end_station_longitude"}
TIMES = {"starttime", "stoptime"}
TIME_SHAPE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")


def _int(text):
    if text is None or not re.fullmatch(r"\s*[+-]?\d+\s*", text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def _double(text):
    try:
        return float(text) if text is not None else None
    except ValueError:
        return None


def _time(text):
    if text is None or not TIME_SHAPE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _convert(name, text):
    if name in INTS:
        return _int(text)
    if name in DOUBLES:
        return _double(text)
    if name in TIMES:
        return _time(text)
    return text


def _fields(line):
    text = line[:-1] if line.endswith("\r") else line
    return next(csv.reader([text]))


def _lines(folder):
    table = pq.read_table(os.path.join(folder, "ride_csv_lines.parquet")).to_pylist()
    by_file = {}
    for row in table:
        by_file.setdefault(row["file_name"], {})[row["line_no"]] = row["line"]
    return by_file


def _is_header(first_line):
    return _fields(first_line)[:1] == ["tripduration"]


def _utc_naive(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _spark_rows(df):
    return {(r["file_name"], r["line_no"]): tuple(_utc_naive(r[c]) for c in TRIP_COLUMNS) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_positional_csv_matches_python(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    expected = {}
    for name, lines in _lines(path).items():
        header = _is_header(lines[1]) if 1 in lines else False
        for no, line in lines.items():
            if (no == 1 and header) or line.rstrip("\r").strip() == "":
                continue
            fields = _fields(line) + [None] * 15
            values = [f if f != "" else None for f in fields[:15]]
            expected[(name, no)] = tuple(_convert(c, v) for c, v in zip(TRIP_COLUMNS, values))
    got = _spark_rows(ingest.rides_from_positional_csv(spark, path))
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key] == row, key


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_named_csv_matches_python(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    expected = {}
    for name, lines in _lines(path).items():
        if 1 not in lines or not _is_header(lines[1]):
            continue
        names = [n.replace(" ", "_") for n in _fields(lines[1])]
        names = ["birth_year" if n == "birthyear" else n for n in names]
        for no, line in lines.items():
            if no == 1 or line.rstrip("\r").strip() == "":
                continue
            fields = _fields(line)
            record = {}
            for i, n in enumerate(names):
                v = fields[i] if i < len(fields) else None
                record[n] = v if v != "" else None
            expected[(name, no)] = tuple(record.get(c) for c in TRIP_COLUMNS)
    got = _spark_rows(ingest.rides_from_named_csv(spark, path))
    assert got == expected


def test_every_message_is_a_trip_or_a_reject(spark, data_root):
    path = os.path.join(data_root, "odd")
    text = ingest.rides_from_text_messages(spark, path).select(F.lit("bike-trips-text").alias("t"), "partition", "offset")
    typed = ingest.rides_from_typed_messages(spark, path).select(F.lit("bike-trips-typed").alias("t"), "partition", "offset")
    rejects = ingest.message_rejects(spark, path).select(F.col("topic").alias("t"), "partition", "offset")
    seen = [tuple(r) for r in text.union(typed).union(rejects).collect()]
    every = [tuple(r) for r in ingest.text_topic(spark, path).unionByName(ingest.typed_topic(spark, path)).select("topic", "partition", "offset").collect()]
    assert sorted(seen) == sorted(every)


def _messages(spark, values, topic="bike-trips-typed"):
    rows = [(None, v, topic, 0, i, dt.datetime(2013, 9, 2, 8, 0, i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, msg.BUS_SCHEMA)


def test_typed_decoding_of_odd_values(spark):
    # Values made up for the test: numbers in several notations, wrong JSON
    # types, a missing field, an unknown field, and undecodable messages.
    values = [
        b'{"tripduration": 12.0, "bikeid": 12.5, "gender": "2", "start_station_id": true, "end_station_id": 3000000000, "birth_year": -1, "note": "x"}',
        b'{"tripduration": 7, "birth_year": 1990, "start_station_latitude": 40, "starttime": "2013-08-01 10:00:00"}',
        b"{oops",
        b'[{"tripduration": 1}]',
        b"\xff\xfe{}",
        None,
        b'{"tripduration": 1} trailing',
    ]
    df = _messages(spark, values)
    trips = {r["offset"]: r for r in msg.decode_typed_messages(df).collect()}
    assert sorted(trips) == [0, 1]
    first = trips[0]
    assert (first.tripduration, first.bikeid, first.gender, first.start_station_id, first.end_station_id) == (12, None, None, None, None)
    assert first.birth_year is None and first.end_station_name is None
    second = trips[1]
    assert (second.tripduration, second.birth_year, second.start_station_latitude) == (7, 1990, 40.0)
    assert _utc_naive(second.starttime) == dt.datetime(2013, 8, 1, 10, 0, 0)
    reasons = {r["offset"]: r["reason"] for r in msg.message_rejects(df).collect()}
    assert reasons == {
        2: "value is not valid JSON",
        3: "JSON value is not an object",
        4: "value is not UTF-8",
        5: "null value",
        6: "value is not valid JSON",
    }


def test_text_decoding_of_odd_values(spark):
    # Values made up for the test.
    values = [
        b'{"tripduration": " 12 ", "bikeid": "12.5", "gender": "x", "birth year": "\\\\N", "start station latitude": "NaN", "starttime": "2013-02-30 01:00:00"}',
        b'{"tripduration": "600", "end station name": "Oak Avenue ", "usertype": "subscriber", "stoptime": "2013-08-16 08:10:00"}',
    ]
    rows = {r["offset"]: r for r in msg.decode_text_messages(_messages(spark, values, "bike-trips-text")).collect()}
    a, b = rows[0], rows[1]
    assert (a.tripduration, a.bikeid, a.gender, a.birth_year, a.starttime) == (12, None, None, None, None)
    assert a.start_station_latitude != a.start_station_latitude
    assert (b.tripduration, b.end_station_name, b.usertype) == (600, "Oak Avenue ", "subscriber")
    assert _utc_naive(b.stoptime) == dt.datetime(2013, 8, 16, 8, 10, 0)


@pytest.mark.parametrize("kind", ["text", "typed"])
def test_replay_then_decode_gives_the_trips_back(spark, data_root, kind):
    path = os.path.join(data_root, "odd")
    from tripflow.plans.reports import trips

    if kind == "text":
        published = ingest.text_message_replay(spark, path)
        decoded = msg.decode_text_messages(published.withColumns({"topic": F.lit("t"), "partition": F.lit(0), "offset": F.lit(0).cast("bigint"), "timestamp": F.current_timestamp()}))
    else:
        published = ingest.typed_message_replay(spark, path)
        decoded = msg.decode_typed_messages(published.withColumns({"topic": F.lit("t"), "partition": F.lit(0), "offset": F.lit(0).cast("bigint"), "timestamp": F.current_timestamp()}))
    original = trips(spark, path).select(*TRIP_COLUMNS)
    back = decoded.select(*TRIP_COLUMNS)
    # Empty text reads back as null in the text topic, so compare with empty
    # names turned into nulls.
    if kind == "text":
        original = original.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if c in ("start_station_name", "end_station_name", "usertype") else F.col(c) for c in TRIP_COLUMNS])
        back = back.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if c in ("start_station_name", "end_station_name", "usertype") else F.col(c) for c in TRIP_COLUMNS])
    assert original.count() == back.count()
    assert original.exceptAll(back).count() == 0
    assert back.exceptAll(original).count() == 0
