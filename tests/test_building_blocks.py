"""Small building blocks on rows the tests build, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripflow.functions.columns import iso_utc_seconds, with_age, with_duration_units, with_emit_time
from tripflow.operators import filters as flt
from tripflow.operators import ml
from tripflow.schema import cast_trip_columns, normalize_birth_year, parse_trip_times
from tripflow.sources import csv_lines
from tripflow.sources import messages as msg
from tripflow.streaming.jobs import for_each_batch


def _utc(value):
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_parse_trip_times_is_strict(spark):
    rows = [("2013-08-15 00:00:00",), ("2013-08-32 07:15:00",), ("8/14/2013 17:02",), ("",), (None,), (" 2013-08-15 00:00:00",)]
    df = spark.createDataFrame(rows, "starttime string").withColumn("stoptime", F.col("starttime"))
    got = [r.starttime for r in parse_trip_times(df).collect()]
    assert _utc(got[0]) == dt.datetime(2013, 8, 15)
    assert got[1:] == [None] * 5


def test_birth_year_markers(spark):
    df = spark.createDataFrame([("1990",), ("\\N",), ("-1",), ("19x0",), (None,)], "birth_year string")
    assert [r.birth_year for r in normalize_birth_year(df).collect()] == [1990, None, None, None, None]


def test_cast_trip_columns_keeps_other_columns(spark):
    df = spark.createDataFrame([("a.csv", "600", "40.7", "x", "Oak Avenue")], "file_name string, tripduration string, start_station_latitude string, gender string, end_station_name string")
    row = cast_trip_columns(df).first()
    assert (row.file_name, row.tripduration, row.start_station_latitude, row.gender, row.end_station_name) == ("a.csv", 600, 40.7, None, "Oak Avenue")
    assert row.bikeid is None


def test_derived_columns(spark):
    df = spark.createDataFrame([(1990, 5400), (None, None)], "birth_year int, tripduration int")
    rows = with_duration_units(with_age(df)).collect()
    assert (rows[0].age, rows[0].tripduration_minutes, rows[0].tripduration_hours) == (23, 90.0, 1.5)
    assert (rows[1].age, rows[1].tripduration_minutes) == (None, None)
    stamped = with_emit_time(df).select("emitted_at").first().emitted_at
    assert stamped is not None
    iso = spark.createDataFrame([(dt.datetime(2013, 9, 2, 8, 0, 1, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert iso.select(iso_utc_seconds("t").alias("s")).first().s == "2013-09-02T08:00:01Z"


def test_filter_correct(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0), (2.0, None)], "label double, prediction double")
    assert flt.filter_correct(df).count() == 1


def test_split_trips_shares(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    train, test = ml.split_trips(df, ["k"])
    n_train, n_test = train.count(), test.count()
    assert n_train + n_test == 20000 and abs(n_test / 20000 - 0.2) < 0.02


def test_read_named_csv_and_positional_csv_files(spark, tmp_path):
    # A made-up export file in the spaced dialect, with a missing birth year
    # and a name holding a comma.
    text = (
        '"tripduration","starttime","stoptime","start station id","start station name","start station latitude",'
        '"start station longitude","end station id","end station name","end station latitude","end station longitude",'
        '"bikeid","usertype","birth year","gender"\n'
        '"600","2013-08-16 08:00:00","2013-08-16 08:10:00","1","Mill St","40.75","-73.99","2","Oak, Avenue","40.72",'
        '"-73.98","11","Customer","\\N","0"\n'
    )
    path = tmp_path / "trips.csv"
    path.write_text(text)
    named = csv_lines.read_named_csv(spark, str(path)).first()
    assert (named.start_station_name, named.end_station_name, named.birth_year) == ("Mill St", "Oak, Avenue", "\\N")
    (typed,) = csv_lines.read_trips_csv(spark, str(path)).collect()
    assert (typed.tripduration, typed.end_station_name, typed.birth_year, typed.end_station_latitude) == (600, "Oak, Avenue", None, 40.72)


def test_for_each_batch_feeds_two_outputs(spark, tmp_path):
    folder = str(tmp_path / "topic")
    # Three made-up messages.
    rows = [(None, b'{"tripduration": "5"}', "t", 0, i, dt.datetime(2013, 9, 2, 8, 0, i)) for i in range(3)]
    spark.createDataFrame(rows, msg.BUS_SCHEMA).write.parquet(folder)
    out_a, out_b = str(tmp_path / "a"), str(tmp_path / "b")

    def write_both(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{out_a}/batch={batch_id}")
        batch.select("offset").write.mode("overwrite").parquet(f"{out_b}/batch={batch_id}")

    query = for_each_batch(msg.read_message_stream(spark, folder), write_both, str(tmp_path / "ck"), available_now=True)
    query.awaitTermination()
    assert spark.read.parquet(out_a).count() == 3
    assert sorted(r.offset for r in spark.read.parquet(out_b).collect()) == [0, 1, 2]


def test_command_line_lists_and_runs_jobs(spark, data_root, tmp_path, capsys):
    from tripflow.__main__ import jobs, main

    assert len(jobs()) == 59
    assert main(["list"]) == 0
    assert "trip_report_batch" in capsys.readouterr().out
    out = str(tmp_path / "steadiest")
    assert main(["run", "steadiest_routes", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_join_stored_sees_new_rows(spark, tmp_path):
    from tripflow.operators.joins import join_stored

    big, path = spark.createDataFrame([(1,), (2,), (2,)], "k int"), str(tmp_path / "side")
    spark.createDataFrame([(1, "a")], "k int, v string").write.parquet(path)
    first = join_stored(big, spark.read.parquet(path), ["k"], "left")
    assert sorted(r["v"] or "" for r in first.collect()) == ["", "", "a"]
    spark.createDataFrame([(2, "b")], "k int, v string").write.mode("append").parquet(path)
    assert join_stored(big, spark.read.parquet(path), ["k"], "inner").count() == 3


def test_numbers_are_whole_texts(spark):
    from tripflow.schema import parse_double

    texts = ["40.7", " -73.96 ", "1e3", ".5", "40.7d", "0x1p3", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = rows.select("i", parse_double("t").alias("x")).orderBy("i").collect()
    assert [r["x"] for r in found] == [40.7, -73.96, 1000.0, 0.5, None, None, None, None]


def test_wide_header_keeps_all_fields(spark):
    from tripflow.schema import TRIP_COLUMNS
    from tripflow.sources.csv_lines import named_rows

    names = ["tripduration", *(f"extra{i}" for i in range(40)), *(c for c in TRIP_COLUMNS if c != "tripduration")]
    lines = [("f", 1, ",".join(names)), ("f", 2, ",".join(f"v{i}" for i in range(len(names))))]
    row = named_rows(spark.createDataFrame(lines, "file_name string, line_no long, line string")).first()
    assert all(row[name] == f"v{i}" for i, name in enumerate(names) if name in TRIP_COLUMNS)



def test_canonical_table_replaces_every_earlier_date(spark, tmp_path):
    from tripflow.sources.tables import read_canonical_rides, write_canonical_rides

    out = str(tmp_path / "canonical")
    first = spark.createDataFrame([(dt.datetime(2013, 8, 1, 10, tzinfo=dt.timezone.utc),)], "starttime timestamp")
    second = spark.createDataFrame([(dt.datetime(2013, 8, 2, 10, tzinfo=dt.timezone.utc),)], "starttime timestamp")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_canonical_rides(first, out)
        write_canonical_rides(second, out)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [str(r.start_date) for r in read_canonical_rides(spark, out).collect()] == ["2013-08-02"]


def test_empty_inputs(spark):
    from tripflow.operators import aggregates as agg
    from tripflow.operators import ranking
    from tripflow.operators.report import report_lines
    from tripflow.schema import TRIP_SCHEMA
    from tripflow.streaming import windows as win

    trips = spark.createDataFrame([], TRIP_SCHEMA)
    assert report_lines(trips).count() == 0
    row = agg.duration_stats_containing(trips, "Avenue").first()
    assert (row.trips, row.max_duration, row.stddev_pop_duration) == (0, None, None)
    wide = ranking.widen_top_destinations(ranking.top_destinations(trips, 3), 3).collect()
    assert [tuple(r) for r in wide] == [("", 0, "", 0, "", 0)]
    timed = trips.withColumns({"arrival_ts": F.col("starttime"), "partition": F.lit(0), "offset": F.lit(0).cast("bigint")})
    assert win.windowed_summary(timed, "Ave", 3, "5 seconds").count() == 0
    assert win.middle_trip(timed, "2 seconds").count() == 0
    messages = spark.createDataFrame([], msg.BUS_SCHEMA)
    assert win.window_starts(spark, messages, 2, "timestamp").count() == 0


def _messages(spark, values):
    """Messages with made-up values, the offset being the place in the list."""
    rows = [(v if v is None or isinstance(v, bytes) else v.encode(), i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "value binary, offset bigint")
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit("topic").alias("topic"),
        F.lit(0).alias("partition"),
        "offset",
        F.timestamp_seconds(F.lit(0)).alias("timestamp"),
    )


def test_only_one_whole_json_object_is_a_trip(spark):
    broken, other = "value is not valid JSON", "JSON value is not an object"
    cases = {  # deliberately corrupted for the test
        '{"bikeid": "7"}': None,
        " {} ": None,
        '{"bikeid": "7"}{"bikeid": "8"}': broken,
        '{"bikeid": "7"} x}': broken,
        '{"bikeid": "7"}, {"bikeid": "8"}': broken,
        '{"bikeid": "7"}], [{"bikeid": "8"}': broken,
        "{'bikeid': '7'}": broken,
        '{"usertype": "a\nb"}': broken,
        '{"bikeid": "7"': broken,
        "{oops": broken,
        "": broken,
        '[{"bikeid": "7"}]': other,
        '"text"': other,
        "12": other,
        b"\xff{}": "value is not UTF-8",
        None: "null value",
    }
    messages = _messages(spark, list(cases))
    reasons = {r.offset: r.reason for r in msg.message_rejects(messages).collect()}
    assert reasons == {i: reason for i, reason in enumerate(cases.values()) if reason}
    for decode in (msg.decode_text_messages, msg.decode_typed_messages):
        assert {r.offset for r in decode(messages).collect()} == set(range(len(cases))) - set(reasons)


def test_typed_fields_take_only_their_json_type(spark):
    values = [
        '{"end_station_name": 12, "usertype": true, "starttime": 5, "start_station_latitude": "NaN", "bikeid": 7}',
        '{"end_station_name": "12", "usertype": "a", "start_station_latitude": 40.5, "bikeid": "7", "gender": 1.0}',
    ]
    wrong, right = msg.decode_typed_messages(_messages(spark, values)).orderBy("offset").collect()
    assert (wrong.end_station_name, wrong.usertype, wrong.starttime, wrong.start_station_latitude) == (None,) * 4
    assert wrong.bikeid == 7
    assert (right.end_station_name, right.usertype, right.start_station_latitude) == ("12", "a", 40.5)
    assert (right.bikeid, right.gender) == (None, 1)


def test_a_second_publish_continues_the_offsets(spark, tmp_path):
    encoded = _messages(spark, ["{}", "{}"]).select("key", "value").coalesce(1)
    for _ in range(2):
        msg.write_messages(encoded, "topic", str(tmp_path / "topic"))
    stored = msg.read_messages(spark, str(tmp_path / "topic")).collect()
    assert sorted((r.partition, r.offset) for r in stored) == [(0, 0), (0, 1), (0, 2), (0, 3)]


def test_utc_hours_in_the_gap_of_the_session_zone(spark):
    from tripflow.plans.usage import usertype_mix

    # 02:30 UTC on this day is an hour that New York's clocks skip as local time.
    trips = spark.createDataFrame([(1362882600, "a", 60)], "at long, usertype string, tripduration int")
    trips = trips.withColumn("starttime", F.timestamp_seconds("at"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [tuple(r) for r in usertype_mix(trips).collect()] == [(2, "a", 1, 60.0, 1.0)]
        assert trips.select(iso_utc_seconds("starttime")).first()[0] == "2013-03-10T02:30:00Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_stored_state_is_under_the_configured_folder(spark):
    from tripflow.session import model_path

    assert model_path(spark, "/data").startswith(spark.conf.get("spark.checkpoint.dir") + "/models/")


def test_command_line_takes_the_bounds_of_a_report(spark, tmp_path):
    from tripflow.__main__ import main
    from tripflow.schema import RAW_TRIP_SCHEMA

    day = "2013-08-{} 08:00:00".format
    rows = [
        (600, day(16), day(16), 1, "A", 40.72, -73.97, 2, "B", 40.7, -73.97, bike, "Subscriber", "1980", 1)
        for bike in (1, 2)
    ]
    rows[1] = (*rows[1][:1], day(21), day(21), *rows[1][3:])
    spark.createDataFrame(rows, RAW_TRIP_SCHEMA).write.parquet(str(tmp_path / "rides.parquet"))
    for options, bikes in (
        ([], {1, 2}),
        (["--set", f"started_after={day(20)}"], {2}),
        (["--set", "min_start_lat=40.75"], set()),
    ):
        out = str(tmp_path / "out")
        assert main(["run", "filtered_rides", str(tmp_path), "--out", out, *options]) == 0
        assert {r.bikeid for r in spark.read.parquet(out).collect()} == bikes


def test_command_line_reports_on_export_files(spark, tmp_path):
    from tripflow.__main__ import main

    # Made-up export lines: two fast trips to one station, one that the bounds leave out.
    header = "tripduration,starttime,stoptime,start_station_id,start_station_name,start_lat,start_lon,end_station_id,end_station_name,end_lat,end_lon,bikeid,usertype,birth_year,gender"
    line = "{},2013-08-20 08:00:00,2013-08-20 08:10:00,1,A,{},-73.97,2,\"B, north\",40.7,-73.97,7,Subscriber,\\N,1".format
    (tmp_path / "trips.csv").write_text("\n".join([header, line(600, 40.76), line(800, 40.77), line(5, 40.72)]) + "\n")
    out = str(tmp_path / "out")
    options = ["--set", f"exports={tmp_path}/trips.csv", "--set", "min_start_lat=40.75"]
    assert main(["run", "destination_duration_stats", str(tmp_path), "--out", out, *options]) == 0
    row = spark.read.parquet(out).first().asDict()
    assert "B, north" in row.values() and 700.0 in row.values()
