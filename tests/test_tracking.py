"""Tracking over the years, coverage history and code recovery. Hand-worked rows are made up for the test."""

from __future__ import annotations

import pytest

from immunolytics import jobs
from immunolytics.plans import code_recovery, tracking
from immunolytics.plans import tracking_sql as q
from tests.conftest import assert_same_rows, duck_for, sf_dir
from tests.test_edge_cases import cov, make_star

CASES = {
    "forecast_accuracy": q.FORECAST_ACCURACY_SQL,
    "disease_free_periods": q.DISEASE_FREE_PERIODS_SQL,
    "schedule_patterns": q.SCHEDULE_PATTERNS_SQL,
}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, folder, name):
    assert_same_rows(getattr(jobs, name)(spark, sf_dir(folder)), duck_for(sf_dir(folder)), CASES[name])


def test_forecasts_know_nothing_of_later_years(spark):
    series = {2000: 10.0, 2001: 20.0, 2002: 30.0, 2003: 40.0, 2004: 50.0, 2006: 60.0, 2012: 100.0}
    star = make_star(spark, fact_coverage=[cov(i, "AAA", y, "BCG", "WUENIC", c) for i, (y, c) in enumerate(series.items())])
    found = {r.horizon: r for r in tracking.forecast_accuracy(star).collect()}
    assert set(found) == {2, 6}
    assert (found[2].n_forecasts, found[2].mae_last) == (1, 10.0)
    assert found[2].bias_trend == found[2].mae_trend == pytest.approx(10.0)


def test_a_year_without_report_ends_a_disease_free_period(spark):
    reported = {2000: 0, 2001: 0, 2002: 0, 2004: 0, 2005: 0, 2006: 3, 2007: 0, 2008: 0, 2009: 0, 2010: 0}
    star = make_star(spark, fact_reported_cases=[(i, "AAA", y, "POLIO", n) for i, (y, n) in enumerate(reported.items())])
    assert rows(tracking.disease_free_periods(star)) == [
        ("AAA", "POLIO", 2000, 2002, 3, 2006, False), ("AAA", "POLIO", 2007, 2010, 4, None, True),
    ]


def test_schedules_follow_rounds_of_the_latest_year(spark):
    def dose(country, year, number, age, target="B"):
        return (0, country, year, "DTP", number, target, None, None, age)

    star = make_star(spark, fact_vaccine_schedule=[
        dose("AAA", 2022, 1.0, "W6"), dose("AAA", 2023, 2.0, "M4"), dose("AAA", 2023, 10.0, "M6"), dose("AAA", 2023, 1.0, "M2"), dose("AAA", 2023, 1.0, "M2"),
        dose("BBB", 2020, 1.0, "M2"), dose("BBB", 2020, 2.0, "M4"), dose("BBB", 2020, 3.0, "M6"), dose("CCC", 2020, 1.0, "M2"), dose("CCC", 2020, None, "M9"),
    ])
    assert rows(tracking.schedule_patterns(star)) == [("DTP", "B", "M2 > M4 > M6", 2, 2 / 3), ("DTP", "B", "M2", 1, 1 / 3)]


def test_codes_come_only_from_names_with_one_code(spark):
    schema = "country_code string, country_name string, _src_file string, _src_row long"
    pairs = [("AAA", "Aland"), ("BBB", "Twin"), ("CCC", "Twin"), (None, "Aland"), ("", "Twin"), ("", None), (None, "aland"), ("DDD", "Aland ")]
    tables = {
        "x": spark.createDataFrame([(*p, "f", i) for i, p in enumerate(pairs)], schema),
        "y": spark.createDataFrame([(None, "Aland", "g", 1), ("AAA", "", "g", 2), (None, "", "g", 3)], schema),
    }
    names = code_recovery.codes_by_name(tables)
    assert rows(code_recovery.rows_without_code(tables, names)) == sorted([
        ("x", "f", 3, "Aland", 1, "AAA"), ("x", "f", 4, "Twin", 2, None), ("x", "f", 5, None, 0, None), ("x", "f", 6, "aland", 0, None),
        ("y", "g", 1, "Aland", 1, "AAA"), ("y", "g", 3, "", 0, None),
    ], key=repr)
    codes = [r.country_code for r in code_recovery.filled(tables["x"], names).orderBy("_src_row").collect()]
    assert codes == ["AAA", "BBB", "CCC", "AAA", "", "", None, "DDD"]


def test_recovered_tables_keep_every_cleaned_row(spark):
    folder = sf_dir("odd")
    found = jobs.recover_country_codes(spark, folder)
    assert found.select("table_name", "_src_file", "_src_row").distinct().count() == found.count() > 0
    known = {"coverage_data": jobs.clean_coverage, "vaccine_introduction_data": jobs.clean_vaccine_introduction}
    for table, cleaned in known.items():
        written = spark.table(f"{jobs.RECOVERED}.{table}")
        coded = cleaned(spark, folder).where("country_code != ''")
        assert coded.select(written.columns).exceptAll(written).count() == 0
        still_missing = found.where(f"table_name = '{table}' AND country_code IS NULL").count()
        assert written.where("coalesce(country_code, '') = ''").count() == still_missing
