"""Analyses on a star whose results are worked out by hand. All rows are made up for the test."""

from __future__ import annotations

import pytest

from immunolytics.plans import analyses, explore, measures
from tests.test_edge_cases import COUNTRIES, cov, make_star

COVERAGE = [
    cov(1, "AAA", 2020, "DTPCV3", "WUENIC", 95.0), cov(2, "AAA", 2020, "DTPCV3", "ADMIN", 97.0, 1000, 970),
    cov(3, "BBB", 2020, "DTPCV3", "WUENIC", 90.0), cov(4, "BBB", 2020, "DIPHCV4", "ADMIN", 70.0),
    cov(5, "AAA", 2023, "BCG", "WUENIC", 80.0), cov(6, "BBB", 2023, "BCG", "WUENIC", 81.0), cov(7, "CCC", 2023, "HEPB3", "WUENIC", 60.0),
    cov(8, "AAA", 2023, "DTPCV3", "WUENIC", 91.25), cov(9, "BBB", 2023, "DTPCV3", "ADMIN", 80.1, 50, 40),
]
INCIDENCE = [
    (1, "AAA", 2020, "PERTUSSIS", None, 5.0), (2, "BBB", 2020, "PERTUSSIS", None, 0.0),
    (3, "CCC", 2020, "PERTUSSIS", None, 1.0), (4, "BBB", 2020, "MEASLES", None, 3.0),
]
INTRODUCED = [(1, "AAA", 2019, "HPV", "Yes"), (2, "AAA", 2018, "HPV", "Yes"), (3, "AAA", 2017, "HPV", "No")]

EXPECTED = {
    analyses.coverage_vs_incidence: [("AAA", 2020, 95.0, 5.0), ("AAA", 2020, 97.0, 5.0), ("BBB", 2020, 90.0, 0.0)],
    analyses.booster_trend: [(2020, 70.0)],
    analyses.coverage_by_target_size: [("AAA", 2020, 1000, 97.0), ("BBB", 2023, 50, 80.1)],
    analyses.incidence_despite_coverage: [("AAA", "Aland", 2020, 95.0, 5.0), ("AAA", "Aland", 2020, 97.0, 5.0)],
    analyses.priority_gaps: [("EURO", "BCG", 80.5), (None, "HEPB3", 60.0)],
    analyses.incidence_by_region: [("EURO", "MEASLES", 3.0), ("EURO", "PERTUSSIS", 2.5), (None, "PERTUSSIS", 1.0)],
    analyses.load_sanity: [("EURO", 85.7)],
    analyses.first_introductions: [("AAA", "HPV", 2018, 2, "EURO")],
    explore.priority_comparison: [("EURO", "BCG", 80.5)],
    explore.country_year_association_pairs: [("AAA", 2020, "EURO", 95.0, 5.0), ("BBB", 2020, "EURO", 90.0, 0.0)],
    explore.country_year_association_corr: [(2, 1.0)],
    measures.above_median_despite_coverage: [("AAA", "Aland", "EURO", 2020, 95.0, 5.0, 1.0)],
}


@pytest.mark.parametrize("analysis", EXPECTED, ids=lambda f: f.__name__)
def test_result(spark, analysis):
    star = make_star(spark, dim_country=COUNTRIES, fact_coverage=COVERAGE, fact_incidence=INCIDENCE, fact_vaccine_introduction=INTRODUCED)
    assert sorted(map(tuple, analysis(star).collect()), key=repr) == sorted(EXPECTED[analysis], key=repr)
