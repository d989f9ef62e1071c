"""Exploratory analyses: the tables behind the coverage, drop-off, adoption and burden charts.

Coverage is the WUENIC series unless stated and "latest" is the latest
WUENIC year. Grouping by region leaves out the NULL region where a chart
would (region rankings, box plots), and keeps it where a listing is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunolytics.functions.numeric import round_half_up
from immunolytics.operators.stats import box_stats, corr_matrix, kde_density, pearson, ranked_top, seeded_sample
from immunolytics.plans.common import (
    admin,
    latest_admin_year,
    latest_wuenic_year,
    latest_year,
    wuenic,
    with_country,
    yes_rows,
)
from immunolytics.plans.star import Star

CY = ["country_code", "year"]


def _latest_wuenic(star: Star) -> DataFrame:
    return wuenic(star.fact_coverage).filter(F.col("year") == latest_wuenic_year(star))


def coverage_trend(star: Star, antigens: tuple[str, ...] = ("DTPCV3", "MCV1", "BCG")) -> DataFrame:
    """Mean WUENIC coverage per year and antigen (trend lines), unrounded."""
    rows = wuenic(star.fact_coverage).filter(F.col("antigen_code").isin(*antigens) & F.col("year").isNotNull())
    return rows.groupBy("year", "antigen_code").agg(F.avg("coverage").alias("avg_coverage"))


def global_association_series(star: Star, antigen: str = "MCV1", disease: str = "MEASLES") -> DataFrame:
    """Yearly mean coverage beside yearly mean incidence, each over its own countries; full outer on year."""
    cov = (
        wuenic(star.fact_coverage)
        .filter((F.col("antigen_code") == antigen) & F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.avg("coverage").alias(f"{antigen.lower()}_coverage"))
    )
    inc = (
        star.fact_incidence.filter((F.col("disease_code") == disease) & F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.avg("incidence_rate").alias(f"{disease.lower()}_incidence"))
    )
    return cov.join(inc, "year", "full").select("year", f"{antigen.lower()}_coverage", f"{disease.lower()}_incidence")


def global_association_corr(star: Star, antigen: str = "MCV1", disease: str = "MEASLES") -> DataFrame:
    """Correlation of the two yearly series over years where both exist, 3 decimals."""
    s = global_association_series(star, antigen, disease)
    x, y = F.col(f"{antigen.lower()}_coverage"), F.col(f"{disease.lower()}_incidence")
    both = s.filter(x.isNotNull() & y.isNotNull())
    return both.agg(
        F.count(F.lit(1)).alias("n_years"), round_half_up(pearson(x, y), 3).alias("correlation")
    )


def dropoff_latest_by_country(star: Star, first: str = "DTPCV1", last: str = "DTPCV3") -> DataFrame:
    """Latest-year first-to-last dose drop-off per country pair of WUENIC rows, with name and region."""
    latest = _latest_wuenic(star)
    d1 = latest.filter(F.col("antigen_code") == first).select("country_code", F.col("coverage").alias("dtpcv1"))
    d3 = latest.filter(F.col("antigen_code") == last).select("country_code", F.col("coverage").alias("dtpcv3"))
    pairs = with_country(d1.join(d3, "country_code"), star.dim_country)
    return pairs.select(
        "country_code", "country_name", "who_region", "dtpcv1", "dtpcv3",
        (F.col("dtpcv1") - F.col("dtpcv3")).alias("drop_off"),
    )


def dropoff_box_by_region(star: Star) -> DataFrame:
    """Box statistics of latest-year drop-off per region (NULL region left out)."""
    d = dropoff_latest_by_country(star).filter(F.col("who_region").isNotNull())
    return box_stats(d, ["who_region"], "drop_off")


def dropoff_global_median(star: Star) -> DataFrame:
    """Median latest-year drop-off over all countries, one decimal."""
    d = dropoff_latest_by_country(star)
    return d.agg(F.count("drop_off").alias("n"), round_half_up(F.median("drop_off"), 1).alias("median_drop_off"))


def worst_dropoff_countries(star: Star, k: int = 5) -> DataFrame:
    """The k largest latest-year drop-offs; ties by country code, then first-dose coverage descending."""
    d = dropoff_latest_by_country(star)
    top = ranked_top(d, [F.desc("drop_off"), F.asc("country_code"), F.desc("dtpcv1")], k)
    return top.select("rank", "country_code", "country_name", "who_region", "drop_off")


def booster_uptake_admin(star: Star, antigen: str = "DIPHCV4") -> DataFrame:
    """Yearly mean ADMIN coverage of the booster dose, unrounded."""
    rows = admin(star.fact_coverage).filter((F.col("antigen_code") == antigen) & F.col("year").isNotNull())
    return rows.groupBy("year").agg(F.avg("coverage").alias("avg_coverage"))


def region_ranking(star: Star, antigen: str = "DTPCV3") -> DataFrame:
    """Latest-year mean WUENIC coverage per region, lowest first (NULL region left out)."""
    rows = with_country(_latest_wuenic(star).filter(F.col("antigen_code") == antigen), star.dim_country, ("who_region",))
    return (
        rows.filter(F.col("who_region").isNotNull())
        .groupBy("who_region")
        .agg(F.avg("coverage").alias("avg_coverage"), F.count(F.lit(1)).alias("n_rows"))
        .orderBy("avg_coverage")
    )


def lowest_countries(star: Star, antigen: str = "DTPCV3", k: int = 10) -> DataFrame:
    """The k lowest latest-year WUENIC values of the antigen, ties by country code."""
    rows = with_country(_latest_wuenic(star).filter(F.col("antigen_code") == antigen), star.dim_country)
    top = ranked_top(rows, [F.asc("coverage"), F.asc("country_code")], k)
    return top.select("rank", "country_code", "country_name", "who_region", "coverage")


def adoption_curve(star: Star, pattern: str = "HPV", first_only: bool = False) -> DataFrame:
    """Cumulative 'Yes' rows per region over a zero-filled grid of observed years x regions.

    The grid comes from a pivot (regions as columns, zeros filled) unpivoted
    back to long form, so no cross join is needed; the running total is a
    window per region over at most one row per year. With ``first_only`` a
    country and vaccine count once, in their earliest 'Yes' year, on the same
    grid of years.
    """
    rows = yes_rows(star.fact_vaccine_introduction).filter(F.col("vaccine_description").ilike(f"%{pattern}%"))
    rows = rows.join(star.dim_country.select("country_code", "who_region"), "country_code", "left")
    rows = rows.filter(F.col("who_region").isNotNull() & F.col("year").isNotNull())
    counted = rows
    if first_only:
        counted = rows.groupBy("country_code", "vaccine_description", "who_region").agg(F.min("year").alias("year"))
    weighted = rows.select("year", "who_region", F.lit(0).alias("_w")).unionByName(
        counted.select("year", "who_region", F.lit(1).alias("_w"))
    )
    wide = weighted.groupBy("year").pivot("who_region").agg(F.sum("_w")).fillna(0)
    regions = [c for c in wide.columns if c != "year"]
    if not regions:
        return rows.select(
            "who_region", "year", F.lit(0).cast("long").alias("n_yes"), F.lit(0).cast("long").alias("cumulative_yes")
        ).limit(0)
    grid = wide.unpivot("year", regions, "who_region", "n_yes")
    running = Window.partitionBy("who_region").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return grid.select(
        "who_region", "year", F.col("n_yes").cast("long").alias("n_yes"),
        F.sum("n_yes").over(running).cast("long").alias("cumulative_yes"),
    )


def target_coverage_extremes(star: Star, k: int = 8) -> DataFrame:
    """Antigens with the highest and lowest share of target reached in the latest ADMIN year."""
    rows = admin(star.fact_coverage).filter(F.col("year") == latest_admin_year(star))
    per = rows.groupBy("antigen_code").agg(
        F.coalesce(F.sum("doses"), F.lit(0)).cast("long").alias("doses"),
        F.coalesce(F.sum("target_number"), F.lit(0)).cast("long").alias("target"),
    )
    per = per.filter(F.col("target") > 0).withColumn(
        "pct", F.lit(100.0) * F.col("doses").cast("double") / F.col("target").cast("double")
    )
    top = ranked_top(per, [F.desc("pct"), F.asc("antigen_code")], k).withColumn("side", F.lit("top"))
    bottom = ranked_top(per, [F.asc("pct"), F.asc("antigen_code")], k).withColumn("side", F.lit("bottom"))
    cols = ["side", "rank", "antigen_code", "doses", "target", "pct"]
    return top.select(*cols).unionByName(bottom.select(*cols))


def priority_comparison(star: Star, antigens: tuple[str, ...] = ("BCG", "HEPB3")) -> DataFrame:
    """Latest-year mean WUENIC coverage per region and antigen (NULL region left out)."""
    rows = with_country(
        _latest_wuenic(star).filter(F.col("antigen_code").isin(*antigens)), star.dim_country, ("who_region",)
    )
    return (
        rows.filter(F.col("who_region").isNotNull())
        .groupBy("who_region", "antigen_code")
        .agg(F.avg("coverage").alias("avg_coverage"))
    )


def case_trend(star: Star, disease: str = "MEASLES") -> DataFrame:
    """Total reported cases of the disease per year."""
    rows = star.fact_reported_cases.filter((F.col("disease_code") == disease) & F.col("year").isNotNull())
    return rows.groupBy("year").agg(F.sum("cases").cast("long").alias("total_cases"))


def country_year_association_pairs(star: Star, antigen: str = "DTPCV3", disease: str = "PERTUSSIS") -> DataFrame:
    """Every WUENIC coverage row of the antigen paired with each incidence row of the disease, with region."""
    cov = wuenic(star.fact_coverage).filter(F.col("antigen_code") == antigen).select(*CY, "coverage")
    inc = star.fact_incidence.filter(F.col("disease_code") == disease).select(*CY, "incidence_rate")
    pairs = with_country(cov.join(inc, CY), star.dim_country, ("who_region",))
    return pairs.select("country_code", "year", "who_region", "coverage", "incidence_rate")


def country_year_association_corr(star: Star, antigen: str = "DTPCV3", disease: str = "PERTUSSIS") -> DataFrame:
    """Correlation of coverage and incidence over the country-year pairs, 3 decimals."""
    p = country_year_association_pairs(star, antigen, disease)
    return p.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        round_half_up(pearson(F.col("coverage"), F.col("incidence_rate")), 3).alias("correlation"),
    )


def method_spread(star: Star, antigen: str = "DTPCV3") -> DataFrame:
    """Box statistics of the antigen's coverage per estimation method, all years."""
    rows = star.fact_coverage.filter((F.col("antigen_code") == antigen) & F.col("coverage_category").isNotNull())
    return box_stats(rows, ["coverage_category"], "coverage")


def top_burden(star: Star, disease: str = "MEASLES", antigen: str = "MCV1", k: int = 10) -> DataFrame:
    """The k country rows with most cases in the disease's latest year, beside their WUENIC coverage."""
    cases = star.fact_reported_cases.filter(F.col("disease_code") == disease)
    ld = latest_year(star.case_years.filter(F.col("disease_code") == disease))
    at_ld = cases.filter(F.col("year") == ld)
    top = ranked_top(at_ld, [F.desc("cases"), F.asc("country_code")], k)
    cov = (
        wuenic(star.fact_coverage)
        .filter((F.col("antigen_code") == antigen) & (F.col("year") == ld))
        .select("country_code", F.col("coverage").alias("mcv1_coverage"))
    )
    out = top.join(cov, "country_code", "left").join(
        star.dim_country.select("country_code", "country_name"), "country_code", "left"
    )
    return out.select("rank", "country_code", "country_name", "cases", "mcv1_coverage")


INDICATOR_ANTIGENS = ("DTPCV3", "MCV1", "BCG", "HEPB3")
INDICATOR_DISEASES = ("PERTUSSIS", "MEASLES", "DIPHTHERIA")


def indicator_table(
    star: Star, antigens: tuple[str, ...] = INDICATOR_ANTIGENS, diseases: tuple[str, ...] = INDICATOR_DISEASES
) -> DataFrame:
    """Country-year wide table: mean WUENIC coverage per antigen and mean incidence per disease.

    Kept only where at least one antigen and one disease have a value (inner
    join of the two pivots); pivots take explicit value lists, so no extra
    pass is needed to discover the columns.
    """
    cov = (
        wuenic(star.fact_coverage)
        .filter(F.col("antigen_code").isin(*antigens) & F.col("country_code").isNotNull() & F.col("year").isNotNull())
        .groupBy(*CY)
        .pivot("antigen_code", list(antigens))
        .agg(F.avg("coverage"))
    )
    inc = (
        star.fact_incidence.filter(
            F.col("disease_code").isin(*diseases) & F.col("country_code").isNotNull() & F.col("year").isNotNull()
        )
        .groupBy(*CY)
        .pivot("disease_code", list(diseases))
        .agg(F.avg("incidence_rate"))
    )
    return cov.join(inc, CY)


def indicator_correlations(star: Star) -> DataFrame:
    """Pairwise-complete correlation matrix of year, four antigens and three diseases."""
    wide = indicator_table(star)
    return corr_matrix(wide, ["year", *INDICATOR_ANTIGENS, *INDICATOR_DISEASES])


def pair_sample(star: Star, n: int = 1500, seed: int = 42) -> DataFrame:
    """A reproducible sample of ``n`` country-years of the indicator table for a pair plot."""
    wide = indicator_table(star)
    sample = seeded_sample(wide, n, seed, CY)
    return sample.select(
        "country_code", "year",
        F.col("DTPCV3").alias("dtpcv3"), F.col("MCV1").alias("mcv1"),
        F.col("MEASLES").alias("measles"), F.col("PERTUSSIS").alias("pertussis"),
    )


def pair_density(star: Star, n: int = 1500, seed: int = 42) -> DataFrame:
    """Kernel density curves of the four pair-plot indicators over the pair sample."""
    return kde_density(pair_sample(star, n, seed), ["dtpcv3", "mcv1", "measles", "pertussis"])
