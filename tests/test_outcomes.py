"""Programme outcomes on small hand-worked stars (all rows made up for the test)."""

from __future__ import annotations

from immunolytics.plans import analyses, explore, measures, outcomes
from tests.test_edge_cases import COUNTRIES, cov, make_star


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_dropoff_trend_counts_pairs_and_leaves_out_unknown_regions(spark):
    star = make_star(spark, dim_country=COUNTRIES, fact_coverage=[
        cov(1, "AAA", 2020, "DTPCV1", "WUENIC", 90.0), cov(2, "AAA", 2020, "DTPCV3", "WUENIC", 80.0),
        cov(3, "BBB", 2020, "DTPCV1", "WUENIC", 70.0), cov(4, "BBB", 2020, "DTPCV3", "WUENIC", 74.0),
        cov(5, "CCC", 2020, "DTPCV1", "WUENIC", 90.0), cov(6, "CCC", 2020, "DTPCV3", "WUENIC", 10.0),
        cov(7, "AAA", 2021, "DTPCV1", "WUENIC", 90.0),
    ])
    assert rows(outcomes.dropoff_trend_by_region(star)) == [("EURO", 2020, 3.0, 2)]


def test_introduction_effect_leaves_out_the_year_itself(spark):
    star = make_star(
        spark, dim_country=COUNTRIES,
        fact_vaccine_introduction=[(1, "AAA", 2010, "HPV vaccine", "Yes"), (2, "AAA", 2011, "HPV vaccine", "Yes"), (3, "BBB", 2010, "HPV vaccine", "Yes")],
        fact_reported_cases=[(1, "AAA", 2009, "MEASLES", 100), (2, "AAA", 2010, "MEASLES", 999), (3, "AAA", 2015, "MEASLES", 50), (4, "BBB", 2009, "MEASLES", 7)],
    )
    assert rows(outcomes.intro_effect_on_cases(star)) == [("HPV vaccine", "MEASLES", 1, 100.0, 50.0, -50.0)]


def test_missed_people_shares_add_up(spark):
    star = make_star(spark, dim_country=COUNTRIES, fact_coverage=[
        cov(1, "AAA", 2020, "BCG", "WUENIC", 90.0), cov(2, "AAA", 2020, "BCG", "ADMIN", 99.0, 1000),
        cov(3, "BBB", 2020, "BCG", "WUENIC", 70.0), cov(4, "BBB", 2020, "BCG", "ADMIN", 99.0, 1000),
        cov(5, "CCC", 2020, "BCG", "WUENIC", 70.0), cov(6, "CCC", 2020, "BCG", "ADMIN", 99.0, 0),
    ])
    assert [(r.country_code, r.missed, r.share_of_missed) for r in outcomes.missed_people(star).collect()] == [
        ("BBB", 300.0, 0.75), ("AAA", 100.0, 0.25),
    ]


def test_outbreaks_need_three_earlier_years(spark):
    cases = [(i, "AAA", y, "MEASLES", n) for i, (y, n) in enumerate([(2001, 10), (2002, 90), (2003, 11), (2005, 12), (2006, 500)])]
    found = outcomes.outbreak_years(make_star(spark, fact_reported_cases=cases)).collect()
    assert [(r.year, r.cases, r.n_baseline, r.baseline_mean) for r in found] == [(2006, 500, 4, 30.75)]


def test_vaccine_reach_never_falls_and_keeps_zeros(spark):
    star = make_star(spark, dim_country=COUNTRIES, fact_vaccine_introduction=[
        (1, "AAA", 2010, "HPV vaccine", "Yes"), (2, "AAA", 2011, "HPV vaccine", "No"), (3, "BBB", 2009, "HPV vaccine", "No"),
    ])
    assert rows(outcomes.vaccine_reach_by_region(star)) == [
        ("HPV vaccine", "EURO", 2009, 0, 2, 0.0), ("HPV vaccine", "EURO", 2010, 1, 2, 0.5), ("HPV vaccine", "EURO", 2011, 1, 2, 0.5),
    ]


def test_empty_star_still_gives_one_overview_row_and_all_correlations(spark):
    star = make_star(spark)
    assert rows(measures.overview_kpis(star)) == [(None, None, None, 0, None)]
    matrix = explore.indicator_correlations(star).collect()
    assert len(matrix) == 64 and all(r.r is None and r.n == 0 for r in matrix)


def test_regional_coverage_uses_the_latest_year(spark):
    star = make_star(spark, dim_country=COUNTRIES, fact_coverage=[
        cov(1, "AAA", 2019, "DTPCV3", "WUENIC", 10.0), cov(2, "AAA", 2020, "DTPCV3", "WUENIC", 80.0), cov(3, "BBB", 2020, "DTPCV3", "WUENIC", 90.0),
    ])
    first = analyses.regional_coverage(star).first()
    assert first.who_region == "EURO" and 85.0 in tuple(first)
