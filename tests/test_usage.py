"""Station flow, hourly rider mix and route duration quantiles."""

from __future__ import annotations

import os

import duckdb
import pytest

from compare import assert_same
from tripflow.plans import usage
from tripflow.plans.reports import TRIPS_CTE


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["station_daily_flow", "hourly_usertype_mix", "station_name_history"])
def test_matches_duckdb(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    assert_same(getattr(usage, name)(spark, path), path, getattr(usage, name.upper() + "_SQL"))


def test_flow_balances(spark, data_root):
    from pyspark.sql import functions as F

    flow = usage.station_daily_flow(spark, os.path.join(data_root, "odd"))
    total = flow.agg(F.sum("departures"), F.sum("arrivals"), F.sum("net_flow")).first()
    assert total[2] == total[1] - total[0]


def test_route_quantiles_are_within_their_rank_error(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    got = {(r.start_station_name, r.end_station_name): r for r in usage.route_duration_quantiles(spark, path).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW rides AS SELECT * FROM read_parquet('{os.path.join(path, 'rides.parquet')}')")
    rows = con.execute(
        TRIPS_CTE
        + "SELECT start_station_name, end_station_name, list(tripduration ORDER BY tripduration) FILTER (WHERE tripduration IS NOT NULL) FROM filtered GROUP BY ALL"
    ).fetchall()
    assert len(rows) == len(got)
    for start, end, durations in rows:
        r = got[(start, end)]
        if not durations:
            assert r.median_duration is None
            continue
        for q, value in ((0.5, r.median_duration), (0.9, r.p90_duration)):
            # The exact answer at this size: the smallest value with at least
            # q of the values at or below it.
            n = len(durations)
            below = sum(1 for d in durations if d <= value)
            above = sum(1 for d in durations if d < value)
            assert value in durations
            assert above / n <= q + 1 / usage.QUANTILE_ACCURACY and below / n >= q - 1 / usage.QUANTILE_ACCURACY
