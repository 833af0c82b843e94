"""Ellipsoidal distances and the speed views."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tripflow.functions import geo
from tripflow.plans import geo as geo_jobs
from tripflow.plans.reports import filtered, trips

KNOWN = [
    ((40.75, -73.99, 40.75, -73.99), 0.0),
    ((0.0, 0.0, 0.0, 1.0), 111319.491),
    ((0.0, 0.0, 90.0, 0.0), 10001965.729),
    ((40.75, -73.99, 40.72, -73.98), 3436.887),
]


def _points(spark, rows):
    return spark.createDataFrame(rows, "a double, b double, c double, d double")


def test_known_distances_both_forms(spark):
    df = _points(spark, [p for p, _ in KNOWN])
    out = df.select(
        geo.vincenty_metres("a", "b", "c", "d").alias("fast"),
        geo.vincenty_distance(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("expr"),
    ).collect()
    for row, (_, metres) in zip(out, KNOWN):
        assert row.fast == pytest.approx(metres, abs=1e-3)
        assert row.expr == pytest.approx(metres, abs=1e-3)


def test_nulls_and_non_convergence_give_null(spark):
    df = _points(spark, [(None, 0.0, 1.0, 1.0), (0.0, 0.0, 0.5, 179.7)])
    out = df.select(
        geo.vincenty_metres("a", "b", "c", "d").alias("fast"),
        geo.vincenty_distance(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("expr"),
    ).collect()
    assert [(r.fast, r.expr) for r in out] == [(None, None), (None, None)]


def test_pair_distances_are_symmetric_and_agree_with_the_expression(spark, data_root):
    pairs = geo_jobs.station_pair_distances(spark, os.path.join(data_root, "sf0.01"))
    swapped = pairs.select(
        F.col("end_station_latitude").alias("a"),
        F.col("end_station_longitude").alias("b"),
        F.col("start_station_latitude").alias("c"),
        F.col("start_station_longitude").alias("d"),
        "distance_m",
    )
    check = swapped.select(
        (F.abs(geo.vincenty_metres("a", "b", "c", "d") - F.col("distance_m"))).alias("sym"),
        (F.abs(geo.vincenty_distance(F.col("c"), F.col("d"), F.col("a"), F.col("b")) - F.col("distance_m"))).alias("expr"),
    ).agg(F.max("sym").alias("sym"), F.max("expr").alias("expr")).first()
    assert check.sym < 1e-3 and check.expr < 1e-3
    assert pairs.count() == pairs.select(*geo.POSITION_COLUMNS).distinct().count()


def test_speed_view_keeps_every_filtered_trip(spark, data_root):
    path = os.path.join(data_root, "odd")
    view = geo_jobs.trip_speed_view(spark, path)
    assert view.count() == filtered(spark, path).count()
    bad = view.filter(
        (F.col("tripduration") == 0) & F.col("speed_mps").isNotNull()
        | (F.col("speed_mps").isNotNull() & (F.abs(F.col("speed_mps") - F.col("distance_m") / F.col("tripduration")) > 1e-9))
    )
    assert bad.count() == 0


def test_cohort_speed_and_usertype_distance_sum_up(spark, data_root):
    path = os.path.join(data_root, "odd")
    cohorts = geo_jobs.cohort_speed(spark, path)
    types = geo_jobs.usertype_distance(spark, path)
    n = filtered(spark, path).count()
    assert cohorts.agg(F.sum("trips")).first()[0] == n
    assert types.agg(F.sum("trips")).first()[0] == n
    total = geo_jobs.trip_speed_view(spark, path).agg(F.sum("distance_m")).first()[0]
    assert types.agg(F.sum("total_distance_m")).first()[0] == pytest.approx(total)
    assert trips(spark, path).count() > n
