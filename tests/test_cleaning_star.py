"""Cleaning and star-schema jobs against their DuckDB restatements, on sampled and odd data."""

from __future__ import annotations

import re

import pytest

from immunolytics import jobs
from immunolytics.plans import star_sql
from tests.conftest import assert_same_rows, duck_for, sf_dir

CASES = {
    "clean_coverage": star_sql.CLEAN_COVERAGE_QUERY_SQL,
    "clean_incidence": star_sql.CLEAN_INCIDENCE_QUERY_SQL,
    "clean_reported_cases": star_sql.CLEAN_REPORTED_CASES_QUERY_SQL,
    "clean_vaccine_introduction": star_sql.CLEAN_VACCINE_INTRODUCTION_QUERY_SQL,
    "clean_vaccine_schedule": star_sql.CLEAN_VACCINE_SCHEDULE_QUERY_SQL,
    "dim_country": star_sql.DIM_COUNTRY_SQL,
    "dim_antigen": star_sql.DIM_ANTIGEN_SQL,
    "dim_disease": star_sql.DIM_DISEASE_SQL,
    "dim_vaccine": star_sql.DIM_VACCINE_SQL,
    "fact_coverage": star_sql.FACT_COVERAGE_SQL,
    "fact_incidence": star_sql.FACT_INCIDENCE_SQL,
    "fact_reported_cases": star_sql.FACT_REPORTED_CASES_SQL,
    "fact_vaccine_introduction": star_sql.FACT_VACCINE_INTRODUCTION_SQL,
    "fact_vaccine_schedule": star_sql.FACT_VACCINE_SCHEDULE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, folder, name):
    d = sf_dir(folder)
    df = getattr(jobs, name)(spark, d)
    assert_same_rows(df, duck_for(d), CASES[name])
