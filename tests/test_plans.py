"""Physical-plan checks: no Cartesian products or nested-loop joins, no Python evaluation in the
analyses, and filters and column pruning reaching the Parquet scans."""

from __future__ import annotations

import pytest

from immunolytics import jobs
from tests.conftest import sf_dir

ANALYSES = [
    "regional_coverage", "cases_around_introduction", "low_coverage_despite_availability",
    "low_coverage_countries_distinct", "dose_dropoff", "coverage_measures", "disease_measures", "overview_kpis",
    "adoption_curve", "indicator_correlations", "pair_density", "top_burden", "check_constraints",
    "above_median_despite_coverage", "method_spread", "coverage_forecast_2030", "cases_first_vs_last",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYSES)
def test_no_cartesian_or_python(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, (name, bad)


def test_filters_and_pruning_reach_the_scan(spark):
    df = jobs.regional_coverage(spark, sf_dir("sf0.001"))
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "EqualTo(antigen_code,DTPCV3)" in text.split("PushedFilters:")[1].split("\n")[0]
    assert "coverage_category_description" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_band_join_is_an_equi_join_on_country_and_year(spark):
    plan = plan_of(jobs.cases_around_introduction(spark, sf_dir("sf0.001")))
    assert ("BroadcastHashJoin" in plan or "SortMergeJoin" in plan) and "case_year" in plan
