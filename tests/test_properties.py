"""Properties over generated trips (Hypothesis): codecs round-trip, results
do not depend on partitioning, pooled variance equals the population variance,
and distance is symmetric and zero for a round trip."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripflow.functions import geo
from tripflow.operators import aggregates as agg
from tripflow.schema import RAW_TRIP_SCHEMA, TRIP_COLUMNS, canonical_from_raw
from tripflow.sources import messages as msg
from tripflow.streaming import windows as win

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up station names, including ones that need JSON and CSV escaping.
NAMES = ["Oak Avenue", "Elm Ave", "King's Avenue", 'Pier "North"', "Café, Quay Rd", "AVE St", "avenue"]

time_text = st.datetimes(min_value=dt.datetime(2013, 7, 1), max_value=dt.datetime(2013, 8, 31)).map(
    lambda t: t.strftime("%Y-%m-%d %H:%M:%S")
)
raw_trip = st.tuples(
    st.one_of(st.none(), st.integers(0, 3_000_000)),
    st.one_of(st.none(), time_text, st.sampled_from(["", "not recorded", "2013-08-32 07:15:00"])),
    st.one_of(st.none(), time_text),
    st.one_of(st.none(), st.integers(1, 4000)),
    st.one_of(st.none(), st.sampled_from(NAMES)),
    st.one_of(st.none(), st.floats(40.6, 40.9, allow_nan=False)),
    st.one_of(st.none(), st.floats(-74.1, -73.9, allow_nan=False)),
    st.one_of(st.none(), st.integers(1, 4000)),
    st.one_of(st.none(), st.sampled_from(NAMES)),
    st.one_of(st.none(), st.floats(40.6, 40.9, allow_nan=False)),
    st.one_of(st.none(), st.floats(-74.1, -73.9, allow_nan=False)),
    st.one_of(st.none(), st.integers(14000, 22000)),
    st.one_of(st.none(), st.sampled_from(["Subscriber", "Customer", "subscriber"])),
    st.one_of(st.none(), st.just("\\N"), st.integers(1899, 2000).map(str)),
    st.one_of(st.none(), st.integers(0, 2)),
)
trips_strategy = st.lists(raw_trip, min_size=1, max_size=40)


def _bus(df):
    return df.withColumns(
        {
            "topic": F.lit("t"),
            "partition": F.lit(0),
            "offset": F.monotonically_increasing_id(),
            "timestamp": F.current_timestamp(),
        }
    )


@SETTINGS
@given(rows=trips_strategy)
def test_typed_messages_round_trip(spark, rows):
    raw = spark.createDataFrame(rows, RAW_TRIP_SCHEMA)
    decoded = msg.decode_typed_messages(_bus(msg.encode_typed_messages(raw))).select(*TRIP_COLUMNS)
    original = raw.select(*canonical_from_raw())
    assert decoded.exceptAll(original).count() == 0 and original.exceptAll(decoded).count() == 0


@SETTINGS
@given(rows=trips_strategy)
def test_text_messages_round_trip(spark, rows):
    raw = spark.createDataFrame(rows, RAW_TRIP_SCHEMA)
    decoded = msg.decode_text_messages(_bus(msg.encode_text_messages(raw))).select(*TRIP_COLUMNS)
    # Null text fields travel as empty strings in the text topic.
    original = raw.select(*canonical_from_raw()).fillna("", subset=["start_station_name", "end_station_name", "usertype"])
    assert decoded.exceptAll(original).count() == 0 and original.exceptAll(decoded).count() == 0


@SETTINGS
@given(rows=trips_strategy, parts=st.integers(1, 7))
def test_aggregates_ignore_partitioning(spark, rows, parts):
    trips = spark.createDataFrame(rows, RAW_TRIP_SCHEMA).select(*canonical_from_raw())
    for build in (agg.route_variability, agg.bike_usage, agg.destination_stats):
        a = build(trips).collect()
        b = build(trips.repartition(parts)).collect()
        assert sorted(map(_rounded, a), key=repr) == sorted(map(_rounded, b), key=repr)


def _rounded(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


@SETTINGS
@given(groups=st.lists(st.lists(st.integers(0, 100_000), min_size=1, max_size=8), min_size=1, max_size=6))
def test_pooled_variance_equals_population_variance(spark, groups):
    stamp = dt.datetime(2013, 9, 2, 8, 0, 1)
    rows = [(d, f"Dock {i} Ave", stamp) for i, g in enumerate(groups) for d in g]
    trips = spark.createDataFrame(rows, "tripduration int, end_station_name string, arrival_ts timestamp")
    got = win.windowed_summary(trips, "Ave", 3, "5 seconds").first()
    values = [d for g in groups for d in g]
    mean = sum(values) / len(values)
    std = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
    assert got.mean_duration == pytest.approx(mean)
    assert got.stddev_pop_duration == pytest.approx(std, rel=1e-9, abs=1e-6)
    assert (got.min_duration, got.max_duration) == (min(values), max(values))


@SETTINGS
@given(
    points=st.lists(
        st.tuples(st.floats(-80, 80), st.floats(-179, 179), st.floats(-80, 80), st.floats(-179, 179)),
        min_size=1,
        max_size=20,
    )
)
def test_distance_is_symmetric_and_zero_for_round_trips(spark, points):
    df = spark.createDataFrame(points, "a double, b double, c double, d double")
    rows = df.select(
        geo.vincenty_metres("a", "b", "c", "d").alias("ab"),
        geo.vincenty_metres("c", "d", "a", "b").alias("ba"),
        geo.vincenty_metres("a", "b", "a", "b").alias("aa"),
    ).collect()
    for r in rows:
        assert r.aa == 0.0
        if r.ab is not None and r.ba is not None:
            assert r.ab == pytest.approx(r.ba, abs=1e-3)
