"""Plan shapes that matter at scale: pushed filters, top-k, no Python in hot paths."""

from __future__ import annotations

import os

import pytest

from tripflow.plans import ingest, reports, streams


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_report_filter_reaches_the_scan(spark, folder):
    plan = _plan(reports.filtered_rides(spark, folder))
    assert "PushedFilters" in plan
    assert "GreaterThan(start_station_latitude,40.7)" in plan
    assert "LessThan(end_station_longitude,-73.96)" in plan
    assert "GreaterThan(starttime,2013-08-15 00:00:00)" in plan


def test_only_needed_columns_are_read(spark, folder):
    plan = _plan(reports.ranked_cohorts(spark, folder))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "end_station_name" not in read and "bikeid" not in read


def test_top_k_is_not_a_full_sort(spark, folder):
    for job in (reports.top_destinations, reports.steadiest_routes, reports.top_female_bikes):
        assert "TakeOrderedAndProject" in _plan(job(spark, folder))


@pytest.mark.parametrize(
    "job",
    [reports.trip_report_batch, ingest.rides_from_positional_csv, ingest.rides_from_text_messages, streams.window_middle_trip],
)
def test_no_python_in_relational_plans(spark, folder, job):
    df = job(spark, folder)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
