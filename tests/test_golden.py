"""Nine hand-written trips with known answers for the report operators.

The trips are made up for this test.  Rows 6-9 each fail the report filter
for one reason: exactly on the start cutoff, too far south, too far east, and
a start time that is not a time.
"""

from __future__ import annotations

import math

import pytest

from tripflow.operators import aggregates as agg
from tripflow.operators import filters as flt
from tripflow.operators import ranking
from tripflow.sources.csv_lines import read_trips_csv
from tripflow.streaming import windows as win

GOLDEN = """tripduration,starttime,stoptime,start station id,start station name,start station latitude,start station longitude,end station id,end station name,end station latitude,end station longitude,bikeid,usertype,birth year,gender
600,2013-08-16 08:00:00,2013-08-16 08:10:00,1,Mill St,40.75,-73.99,2,Oak Avenue,40.72,-73.98,11,Subscriber,1990,2
800,2013-08-16 08:01:00,2013-08-16 08:14:20,1,Mill St,40.75,-73.99,2,Oak Avenue,40.72,-73.98,11,Subscriber,1990,2
1000,2013-08-16 08:02:00,2013-08-16 08:18:40,1,Mill St,40.75,-73.99,3,Elm Ave,40.73,-74.00,12,Subscriber,1995,2
400,2013-08-16 08:03:00,2013-08-16 08:09:40,1,Mill St,40.75,-73.99,3,Elm Ave,40.73,-74.00,13,Subscriber,1985,1
60000,2013-08-16 08:04:00,2013-08-17 00:44:00,3,Elm Ave,40.73,-74.00,4,King's Avenue,40.71,-73.97,,Customer,\\N,0
300,2013-08-15 00:00:00,2013-08-15 00:05:00,1,Mill St,40.75,-73.99,2,Oak Avenue,40.72,-73.98,14,Subscriber,1991,1
500,2013-08-16 08:05:00,2013-08-16 08:13:20,5,Pier Rd,40.65,-73.90,1,Mill St,40.75,-73.99,15,Customer,\\N,0
700,2013-08-16 08:06:00,2013-08-16 08:17:40,1,Mill St,40.75,-73.99,5,Pier Rd,40.65,-73.90,16,Subscriber,1970,1
900,not a time,2013-08-16 08:22:00,1,Mill St,40.75,-73.99,1,Mill St,40.75,-73.99,17,Subscriber,1992,1
"""


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("golden") / "trips.csv"
    path.write_text(GOLDEN)
    return read_trips_csv(spark, str(path)).cache()


@pytest.fixture(scope="module")
def kept(golden):
    return flt.filter_trips(golden).cache()


def test_filter_keeps_rows_one_to_five(golden, kept):
    assert golden.count() == 9
    assert sorted(r.tripduration for r in kept.collect()) == [400, 600, 800, 1000, 60000]


def test_route_deviation(kept):
    rows = {(r.start_station_name, r.end_station_name): r for r in agg.route_variability(kept).collect()}
    assert rows[("Mill St", "Oak Avenue")].stddev_samp_duration == pytest.approx(141.421356, abs=1e-6)
    assert rows[("Mill St", "Elm Ave")].stddev_samp_duration == pytest.approx(424.264069, abs=1e-6)
    assert rows[("Elm Ave", "King's Avenue")].stddev_samp_duration is None


def test_steadiest_route_needs_two_trips(kept):
    two = ranking.steadiest_routes(kept, k=1, min_trips=2).collect()
    assert [(r.start_station_name, r.end_station_name) for r in two] == [("Mill St", "Oak Avenue")]


def test_slow_usertypes(kept):
    rows = {r.usertype: r.mean_duration for r in ranking.slow_usertypes(kept, 600).collect()}
    assert rows == {"Customer": 60000.0, "Subscriber": 700.0}


def test_ranked_cohorts(kept):
    rows = [(r.rank, r.birth_year, r.age, r.trips, r.mean_duration) for r in ranking.rank_cohorts(kept).collect()]
    assert rows == [(1, 1995, 18, 1, 1000.0), (2, 1990, 23, 2, 700.0)]


def test_ranked_destinations_count_known_bikes(kept):
    rows = [(r.rank, r.end_station_name, r.bikes_counted, r.trips, r.mean_duration) for r in ranking.rank_destinations(kept).collect()]
    assert rows == [(1, "Oak Avenue", 2, 2, 700.0), (2, "King's Avenue", 0, 1, 60000.0)]


def test_top_bike_by_longest_trip(kept):
    rows = ranking.top_bikes(kept, gender=2, k=1).collect()
    assert [(r.bikeid, r.max_duration, r.total_duration) for r in rows] == [(12, 1000, 1000)]
    assert rows[0].total_hours == pytest.approx(1000 / 3600)


def test_avenue_duration_stats_over_all_rows(golden):
    row = agg.duration_stats_containing(golden, "Avenue").first()
    assert (row.trips, row.min_duration, row.max_duration) == (4, 300, 60000)
    assert row.stddev_pop_duration == pytest.approx(25736.003478, abs=1e-5)


def test_ave_summary_over_all_rows(golden):
    rows = {r.end_station_name: r for r in agg.duration_summary(golden, "Ave").collect()}
    total = rows[None]
    assert (total.trips, total.min_duration, total.max_duration) == (6, 300, 60000)
    assert total.mean_duration == pytest.approx(10516.666667, abs=1e-5)
    assert total.stddev_pop_duration == pytest.approx(22130.854530, abs=1e-5)
    # The overall variance is the trip-weighted pooled variance of the stations.
    parts = [r for k, r in rows.items() if k is not None]
    pooled = sum(r.trips * (r.stddev_pop_duration**2 + (r.mean_duration - total.mean_duration) ** 2) for r in parts)
    assert math.sqrt(pooled / total.trips) == pytest.approx(total.stddev_pop_duration, rel=1e-9)


def test_top_destinations_break_ties_by_name(golden):
    rows = [(r.rank, r.end_station_name, r.trips) for r in ranking.top_destinations(golden, 3).collect()]
    assert rows == [(1, "Oak Avenue", 3), (2, "Elm Ave", 2), (3, "Mill St", 2)]


def test_window_summary_pools_station_statistics(golden):
    from pyspark.sql import functions as F

    one_window = golden.withColumn("arrival_ts", F.to_timestamp(F.lit("2013-09-01 00:00:01")))
    row = win.windowed_summary(one_window, "Ave", 3, "5 seconds").first()
    assert (row.min_duration, row.max_duration) == (300, 60000)
    assert row.mean_duration == pytest.approx(10516.666667, abs=1e-5)
    assert row.stddev_pop_duration == pytest.approx(22130.854530, abs=1e-5)
    assert (row.station_1, row.trips_1) == ("Oak Avenue", 3)
    assert (row.station_2, row.trips_2) == ("Elm Ave", 2)


def test_window_with_one_long_trip_is_padded(golden):
    from pyspark.sql import functions as F

    only = golden.filter(F.col("tripduration") == 60000).withColumn(
        "arrival_ts", F.to_timestamp(F.lit("2013-09-01 00:00:01"))
    )
    row = win.windowed_summary(only, "Ave", 3, "5 seconds").first()
    assert (row.min_duration, row.max_duration, row.stddev_pop_duration) == (60000, 60000, 0.0)
    assert (row.station_2, row.trips_2, row.station_3, row.trips_3) == ("", 0, "", 0)


def test_report_sections_match_the_separate_rankings(spark, data_root):
    import os

    from tripflow.operators.report import report_lines
    from tripflow.plans import reports

    path = os.path.join(data_root, "sf0.01")
    kept = reports.filtered(spark, path)
    lines = report_lines(kept).collect()
    by_section = {}
    for r in lines:
        by_section.setdefault(r.section, []).append(r)
    for rows in by_section.values():
        assert [r.position for r in sorted(rows, key=lambda r: r.position)] == list(range(1, len(rows) + 1))
        assert all(r.subject in r.line for r in rows if r.subject)
    route = ranking.steadiest_routes(kept, 1, 2).first()
    s1 = by_section[1][0]
    assert s1.subject == f"{route.start_station_name}-{route.end_station_name}"
    assert (s1.trips, s1.seconds) == (route.trips, pytest.approx(route.stddev_samp_duration))
    slow = sorted(ranking.slow_usertypes(kept, 600).collect(), key=lambda r: (r.usertype is None, r.usertype))
    assert [(r.subject, r.trips) for r in sorted(by_section[2], key=lambda r: r.position)] == [(r.usertype, r.trips) for r in slow]
    cohorts = ranking.rank_cohorts(kept).collect()
    assert [(int(r.subject), r.trips) for r in sorted(by_section[3], key=lambda r: r.position)] == [(r.birth_year, r.trips) for r in sorted(cohorts, key=lambda r: r.rank)]
    stations = ranking.rank_destinations(kept).collect()
    assert [(r.subject, r.trips) for r in sorted(by_section[4], key=lambda r: r.position)] == [(r.end_station_name, r.bikes_counted) for r in sorted(stations, key=lambda r: r.rank)]
    bike = ranking.top_bikes(kept, 2, 1).first()
    assert (int(by_section[5][0].subject), by_section[5][0].trips, by_section[5][0].seconds) == (bike.bikeid, bike.trips, float(bike.total_duration))
