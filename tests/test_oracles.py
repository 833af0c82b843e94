"""Every job with a DuckDB statement gives the statement's rows."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from tripflow.plans import ingest, model, reports, streams

CASES = [
    (reports, "filtered_rides"),
    (reports, "canonical_rides_table"),
    (model, "rider_features"),
    (model, "rider_type_labels"),
    (reports, "ride_locations"),
    (reports, "ride_parse_failures"),
    (reports, "route_duration_spread"),
    (reports, "steadiest_routes"),
    (reports, "usertype_mean_duration"),
    (reports, "birth_year_cohorts"),
    (reports, "ranked_cohorts"),
    (reports, "destination_duration_stats"),
    (reports, "ranked_avenue_destinations"),
    (reports, "bike_gender_usage"),
    (reports, "top_female_bikes"),
    (reports, "avenue_duration_stats"),
    (reports, "ave_duration_summary"),
    (reports, "destination_counts"),
    (reports, "top_destinations"),
    (reports, "top_destinations_wide"),
    (ingest, "rides_from_text_messages"),
    (ingest, "rides_from_typed_messages"),
    (ingest, "message_rejects"),
    (streams, "window_destination_counts"),
    (streams, "window_middle_trip"),
    (streams, "padded_top_destination_windows"),
    (streams, "top_destinations_stream"),
    (streams, "avenue_duration_stats_stream"),
    (streams, "window_summary_stream"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_duckdb(spark, data_root, folder, module, name):
    path = os.path.join(data_root, folder)
    job = getattr(module, name)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(job(spark, path), path, sql)
