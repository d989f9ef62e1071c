"""Dashboard measures against their DuckDB restatements, plus slicer and year-gap cases."""

from __future__ import annotations

import pytest

from immunolytics import jobs
from immunolytics.plans import measures
from immunolytics.plans import measures_sql as q
from tests.conftest import assert_same_rows, duck_for, sf_dir

CASES = {
    "coverage_measures": q.COVERAGE_MEASURES_SQL,
    "disease_measures": q.DISEASE_MEASURES_SQL,
    "yoy_coverage_change": q.YOY_COVERAGE_CHANGE_SQL,
    "overview_kpis": q.OVERVIEW_KPIS_SQL,
    "country_map": q.COUNTRY_MAP_SQL,
    "regions_vs_target": q.REGIONS_VS_TARGET_SQL,
    "country_dropoff": q.COUNTRY_DROPOFF_SQL,
    "schedule_detail": q.SCHEDULE_DETAIL_SQL,
    "dashboard_cards": q.DASHBOARD_CARDS_SQL,
    "coverage_forecast_2030": q.COVERAGE_FORECAST_2030_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, folder, name):
    d = sf_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, d), duck_for(d), CASES[name])
