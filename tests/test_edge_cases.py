"""Hand-worked edge cases on small stars built here (all rows made up for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from immunolytics.functions.numeric import clip
from immunolytics.functions.text import normalize_text, parse_year, title_domain
from immunolytics.operators.cleaning import fill_name_from_code
from immunolytics.operators.stats import box_stats, pearson
from immunolytics.plans import analyses, explore, measures
from immunolytics.plans.star import Star
from immunolytics.schemas import STAR_COLUMNS, star_schema


def make_star(spark, **rows) -> Star:
    tables = {}
    for name in STAR_COLUMNS:
        data = rows.get(name, [])
        width = len(STAR_COLUMNS[name])
        data = [tuple(r) + (None,) * (width - len(r)) for r in data]
        tables[name] = spark.createDataFrame(data, star_schema(name))
    return Star(**tables)


def cov(i, code, year, antigen, category, coverage, target=None, doses=None):
    return (i, code, year, antigen, category, None, target, doses, coverage)


COUNTRIES = [("AAA", "Aland", "EURO"), ("BBB", "Bland", "EURO"), ("CCC", "Cland", None)]


def test_text_rules(spark):
    df = spark.createDataFrame(
        [("\ta ", "2023", "yes"), ("nan", "2023.0", "NO"), ("None", "unknown", "Yes (P)"), ("Nan", "2023.5", None)],
        "s string, y string, i string",
    )
    out = df.select(normalize_text(F.col("s")), parse_year(F.col("y")), title_domain(F.col("i"))).collect()
    assert [tuple(r) for r in out] == [("a", 2023, "Yes"), (None, 2023, "No"), (None, None, None), ("Nan", None, None)]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(-5.0,), (50.0,), (120.0,), (None,)], "c double")
    assert [r[0] for r in df.select(clip(F.col("c"), 0, 100)).collect()] == [0.0, 50.0, 100.0, None]


def test_fill_name_takes_first_non_null_in_file_order(spark):
    df = spark.createDataFrame(
        [("AAA", None, "f", 2), ("AAA", "Zed", "f", 3), ("AAA", "Abe", "f", 4)],
        "CODE string, NAME string, _src_file string, _src_row long",
    )
    out = sorted(fill_name_from_code(df).collect(), key=lambda r: r._src_row)
    assert [r.NAME for r in out] == ["Zed", "Zed", "Abe"]


def test_dose_dropoff_pairs_every_method(spark):
    star = make_star(spark, dim_country=COUNTRIES, fact_coverage=[
        cov(1, "AAA", 2020, "DTPCV1", "ADMIN", 95.0), cov(2, "AAA", 2020, "DTPCV1", "WUENIC", 90.0),
        cov(3, "AAA", 2020, "DTPCV3", "ADMIN", 85.0), cov(4, "AAA", 2020, "DTPCV3", "WUENIC", 70.0),
    ])
    rows = analyses.dose_dropoff(star).collect()
    assert [r.drop_off_pp for r in rows] == [25.0, 20.0, 10.0, 5.0]
    assert [r.drop_off_pp for r in analyses.dose_dropoff(star, category="WUENIC").collect()] == [20.0]


def test_cases_around_introduction_window(spark):
    star = make_star(
        spark,
        fact_vaccine_introduction=[(1, "AAA", 2010, "HPV vaccine", "Yes")],
        fact_reported_cases=[(i, "AAA", y, "MEASLES", 10) for i, y in enumerate((2004, 2005, 2015, 2016))],
    )
    rows = analyses.cases_around_introduction(star).collect()
    assert [r.years_since_introduction for r in rows] == [-5, 5]


def test_cases_around_introduction_are_sorted_before_they_multiply(spark):
    star = make_star(
        spark,
        fact_vaccine_introduction=[(i, c, y, v, "Yes") for i, (c, y, v) in enumerate([
            ("BBB", 2010, "HPV vaccine"), ("AAA", 2012, None), ("AAA", 2010, "HPV vaccine"), ("AAA", 2010, "HPV vaccine"), ("AAA", 2030, "HPV vaccine"), ("AAA", None, "HPV vaccine")])],
        fact_reported_cases=[(1, "AAA", 2011, "MEASLES", 10), (2, "AAA", 2011, "MEASLES", 10), (3, "AAA", 2006, None, None), (4, "BBB", 2010, "POLIO", 1), (5, "AAA", None, "POLIO", 1)],
    )
    out = analyses.cases_around_introduction(star)
    assert [tuple(r) for r in out.collect()] == [
        *[("AAA", None, 2012, 2011, "MEASLES", 10, -1)] * 2,
        *[("AAA", "HPV vaccine", 2010, 2006, None, None, -4)] * 2,
        *[("AAA", "HPV vaccine", 2010, 2011, "MEASLES", 10, 1)] * 4,
        ("BBB", "HPV vaccine", 2010, 2010, "POLIO", 1, 0),
    ]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate inline") < plan.index("Sort [")


def test_cases_first_vs_last(spark):
    star = make_star(spark, fact_reported_cases=[
        (1, "AAA", 2000, "MEASLES", 100), (2, "AAA", 2010, "MEASLES", 10), (3, "BBB", 2005, "MEASLES", 7)])
    r = analyses.cases_first_vs_last(star).collect()[0]
    assert (r.cases_first_year, r.cases_last_year) == (107, 17)


def test_share_of_target_definitions(spark):
    rows = [cov(1, "AAA", 2023, "DTPCV3", "ADMIN", 80.0, 100, 80), cov(2, "AAA", 2023, "DTPCV3", "ADMIN", 50.0, 100, None),
            cov(3, "AAA", 2023, "DTPCV3", "ADMIN", 50.0, 0, 50), cov(4, "AAA", 2023, "DTPCV3", "ADMIN", 50.0, None, 20)]
    star = make_star(spark, dim_country=COUNTRIES, fact_coverage=rows)
    assert analyses.pct_target_covered(star).first().pct_target_covered == 40.0
    assert explore.target_coverage_extremes(star).filter("side = 'top'").first().pct == 75.0
    assert measures.coverage_measures(star).first().share_of_target == 0.75


def test_low_coverage_repeats_per_introduction(spark):
    star = make_star(
        spark, dim_country=COUNTRIES,
        fact_coverage=[cov(1, "AAA", 2022, "MCV1", "WUENIC", 40.0)],
        fact_vaccine_introduction=[(i, "AAA", y, "HPV vaccine", "Yes") for i, y in enumerate((2020, 2021, 2023))],
    )
    assert analyses.low_coverage_despite_availability(star).count() == 2
    assert analyses.low_coverage_countries_distinct(star).count() == 1


def test_null_region_group(spark):
    star = make_star(spark, dim_country=COUNTRIES, fact_coverage=[
        cov(1, "AAA", 2023, "DTPCV3", "WUENIC", 90.0), cov(2, "CCC", 2023, "DTPCV3", "WUENIC", 50.0)])
    assert analyses.regional_coverage(star).count() == 2
    assert explore.region_ranking(star).count() == 1


def test_latest_year_is_not_per_antigen(spark):
    star = make_star(spark, dim_country=COUNTRIES, fact_coverage=[
        cov(1, "AAA", 2022, "DTPCV3", "WUENIC", 90.0), cov(2, "AAA", 2023, "BCG", "WUENIC", 50.0)])
    assert analyses.regional_coverage(star).count() == 0


def test_exact_and_pattern_antigen(spark):
    star = make_star(spark, fact_coverage=[
        cov(1, "AAA", 2020, "MCV1", "WUENIC", 80.0), cov(2, "AAA", 2020, "x_mcv1", "WUENIC", 60.0)])
    assert analyses.campaign_trend(star).first().avg_measles_coverage == 80.0
    assert analyses.target_progress(star).first().avg_measles_coverage == 70.0


def test_adoption_curve_counts_rows_and_first_years(spark):
    intro = [(1, "AAA", 2020, "HPV vaccine", "Yes"), (2, "AAA", 2021, "HPV vaccine", "Yes"),
             (3, "AAA", 2022, "HPV vaccine", "Yes"), (4, "BBB", 2022, "HPV vaccine", "Yes")]
    star = make_star(spark, dim_country=COUNTRIES, fact_vaccine_introduction=intro)
    rows = sorted(explore.adoption_curve(star).collect(), key=lambda r: r.year)
    assert [r.cumulative_yes for r in rows] == [1, 2, 4]
    first = sorted(explore.adoption_curve(star, first_only=True).collect(), key=lambda r: r.year)
    assert [r.cumulative_yes for r in first] == [1, 1, 2]


def test_box_stats_and_whiskers(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 10)], "g string, v double")
    r = box_stats(df, ["g"], "v").first()
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.outliers) == (1.75, 2.5, 4.75, 1.0, 3.0, [10.0])


def test_pearson_pairwise_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 7.0, 5.0), (4.0, None, 5.0)], "x double, y double, c double")
    r = df.agg(pearson(F.col("x"), F.col("y")).alias("r"), pearson(F.col("x"), F.col("c")).alias("k")).first()
    assert round(r.r, 3) == 0.993 and r.k is None


def test_yoy_never_bridges_a_gap(spark):
    star = make_star(spark, fact_coverage=[
        cov(1, "AAA", 2020, "MCV1", "WUENIC", 80.0), cov(2, "AAA", 2022, "MCV1", "WUENIC", 90.0),
        cov(3, "AAA", 2023, "MCV1", "WUENIC", 93.0)])
    rows = sorted(measures.yoy_coverage_change(star).collect(), key=lambda r: r.year)
    assert [r.yoy_change for r in rows] == [None, None, pytest.approx(3.0)]
    assert measures.yoy_coverage_change(star, years=[2023]).first().yoy_change == pytest.approx(3.0)


def test_first_only_timeline(spark):
    intro = [(1, "AAA", 2018, "HPV vaccine", "Yes"), (2, "AAA", 2019, "HPV vaccine", "Yes")]
    star = make_star(spark, dim_country=COUNTRIES, fact_vaccine_introduction=intro)
    assert analyses.introduction_timeline(star).first().latest_intro == 2019
    assert analyses.introduction_timeline(star, first_only=True).first().latest_intro == 2018
