"""The analytical SQL workload, expressed as DataFrame plans over the star schema.

None of these filter on the coverage category: every estimation method counts
and repeated pairs multiply, as the questions are posed over all rows. Joins
are equi-joins on (country, year) wherever the question allows, so Spark
hash-partitions on a fine-grained key instead of a single country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunolytics.functions.numeric import exact_difference, exact_mean, round_half_up
from immunolytics.plans.common import latest_coverage_year, with_country, yes_rows
from immunolytics.plans.star import Star

CY = ["country_code", "year"]


def _coverage(star: Star, category: str | None) -> DataFrame:
    """Coverage rows of every estimation method, or of one method when ``category`` is given."""
    fc = star.fact_coverage
    return fc if category is None else fc.filter(F.col("coverage_category") == category)


def _introductions(star: Star, first_only: bool) -> DataFrame:
    """'Yes' rows; with ``first_only`` only the earliest 'Yes' year per country and vaccine."""
    yes = yes_rows(star.fact_vaccine_introduction)
    if not first_only:
        return yes
    return (
        yes.filter(F.col("year").isNotNull())
        .groupBy("country_code", "vaccine_description")
        .agg(F.min("year").alias("year"))
    )


def _series(fact: DataFrame, code_col: str, code: str, value: str, alias: str) -> DataFrame:
    return fact.filter(F.col(code_col) == code).select(*CY, F.col(value).alias(alias))


def coverage_vs_incidence(
    star: Star, antigen: str = "DTPCV3", disease: str = "PERTUSSIS", category: str | None = None
) -> DataFrame:
    """Every coverage row of the antigen paired with every incidence row of the disease, same country-year."""
    cov = _series(_coverage(star, category), "antigen_code", antigen, "coverage", f"{antigen.lower()}_coverage")
    inc = _series(star.fact_incidence, "disease_code", disease, "incidence_rate", f"{disease.lower()}_incidence")
    return cov.join(inc, CY).orderBy("country_code", "year")


def dose_dropoff(star: Star, first: str = "DTPCV1", last: str = "DTPCV3", category: str | None = None) -> DataFrame:
    """First-dose minus last-dose coverage for every pair of rows in a country-year, in points."""
    cov = _coverage(star, category)
    d1 = _series(cov, "antigen_code", first, "coverage", "dose1_coverage")
    d3 = _series(cov, "antigen_code", last, "coverage", "dose3_coverage")
    out = d1.join(d3, CY).withColumn(
        "drop_off_pp", exact_difference(F.col("dose1_coverage"), F.col("dose3_coverage"), 2)
    )
    return out.orderBy(F.desc("drop_off_pp"))


def yearly_mean(star: Star, antigen_filter, alias: str, digits: int = 2, category: str | None = None) -> DataFrame:
    """Mean coverage per year (a NULL year is its own group) over rows matching ``antigen_filter``."""
    return (
        _coverage(star, category).filter(antigen_filter)
        .groupBy("year")
        .agg(exact_mean(F.col("coverage"), digits).alias(alias))
        .orderBy("year")
    )


def booster_trend(star: Star, antigen: str = "DIPHCV4", category: str | None = None) -> DataFrame:
    """Yearly mean coverage of the first booster dose, all categories."""
    return yearly_mean(star, F.col("antigen_code") == antigen, "avg_booster_coverage", category=category)


def coverage_by_target_size(star: Star, antigen: str = "DTPCV3") -> DataFrame:
    """Rows of the antigen that carry a target population, largest target first."""
    return (
        star.fact_coverage.filter((F.col("antigen_code") == antigen) & F.col("target_number").isNotNull())
        .select("country_code", "year", "target_number", "coverage")
        .orderBy(F.desc("target_number"))
    )


def incidence_despite_coverage(
    star: Star, antigen: str = "DTPCV3", disease: str = "PERTUSSIS", threshold: float = 90
) -> DataFrame:
    """Country-years with high coverage of the antigen yet non-zero incidence of the disease."""
    cov = _series(star.fact_coverage, "antigen_code", antigen, "coverage", "coverage_pct").filter(
        F.col("coverage_pct") >= threshold
    )
    inc = _series(star.fact_incidence, "disease_code", disease, "incidence_rate", "incidence_rate").filter(
        F.col("incidence_rate") > 0
    )
    pairs = with_country(cov.join(inc, CY), star.dim_country, ("country_name",))
    return pairs.select("country_code", "country_name", "year", "coverage_pct", "incidence_rate").orderBy(
        F.desc("incidence_rate")
    )


def cases_around_introduction(star: Star, window: int = 5, first_only: bool = False) -> DataFrame:
    """Cases of every disease within +/- ``window`` years of each 'Yes' introduction year.

    The band condition is rewritten as an equi-join: the introduction years of a
    country and vaccine are expanded into all years that lie near one of them, and
    joined to the cases on (country, year). This keeps the shuffle key fine-grained (a hot
    country does not land in one task) and the result exactly the band join.
    The result has many rows per input row. So the introductions that share a
    country, vaccine and case year, and the cases of a country and year, are
    joined and sorted as one row with two lists, and only then written out in full.
    With ``first_only`` each country and vaccine counts only its earliest 'Yes' year.
    """
    around = f"array_distinct(flatten(transform(years, y -> sequence(y - {window}, y + {window}))))"
    intro = (
        _introductions(star, first_only)
        .filter(F.col("country_code").isNotNull() & F.col("year").isNotNull())
        .groupBy("country_code", "vaccine_description")
        .agg(F.collect_list("year").alias("years"))
        .withColumn("case_year", F.explode(F.expr(around)))
        .withColumn("intro_years", F.expr(f"filter(years, y -> abs(y - case_year) <= {window})"))
        .drop("years")
    )
    cases = (
        star.fact_reported_cases.filter(F.col("country_code").isNotNull() & F.col("year").isNotNull())
        .groupBy("country_code", F.col("year").alias("case_year"))
        .agg(F.collect_list(F.struct("disease_code", "cases")).alias("reports"))
    )
    ordered = intro.join(cases, ["country_code", "case_year"]).orderBy("country_code", "vaccine_description", "case_year")
    return ordered.withColumn("intro_year", F.explode("intro_years")).select("*", F.inline("reports")).select(
        "country_code",
        "vaccine_description",
        "intro_year",
        "case_year",
        "disease_code",
        "cases",
        (F.col("case_year") - F.col("intro_year")).alias("years_since_introduction"),
    )


def cases_first_vs_last(star: Star) -> DataFrame:
    """Per disease, cases summed over each country's own first and own last reported year.

    Cases are first summed per (disease, country, year), which collapses any
    hot country map-side; the first/last bounds are then a window over at most
    one row per year of each pair.
    """
    from pyspark.sql import Window

    per_year = (
        star.fact_reported_cases.filter(F.col("disease_code").isNotNull() & F.col("country_code").isNotNull())
        .groupBy("disease_code", "country_code", "year")
        .agg(F.sum("cases").alias("cases"))
    )
    pair = Window.partitionBy("disease_code", "country_code")
    bounded = per_year.withColumn("min_y", F.min("year").over(pair)).withColumn("max_y", F.max("year").over(pair))
    return bounded.groupBy("disease_code").agg(
        F.sum(F.when(F.col("year") == F.col("min_y"), F.col("cases")).otherwise(F.lit(0))).cast("long").alias(
            "cases_first_year"
        ),
        F.sum(F.when(F.col("year") == F.col("max_y"), F.col("cases")).otherwise(F.lit(0))).cast("long").alias(
            "cases_last_year"
        ),
    )


def pct_target_covered(star: Star) -> DataFrame:
    """Doses over targets per antigen in the latest year, rows with a positive target only."""
    rows = star.fact_coverage.filter((F.col("year") == latest_coverage_year(star)) & (F.col("target_number") > 0))
    pct = F.try_divide(F.sum("doses").cast("double") * F.lit(100.0), F.sum("target_number").cast("double"))
    return (
        rows.groupBy("antigen_code")
        .agg(round_half_up(pct, 2).alias("pct_target_covered"))
        .orderBy(F.desc("pct_target_covered"))
    )


def introduction_timeline(star: Star, first_only: bool = False) -> DataFrame:
    """Earliest, latest and mean 'Yes' year per region and vaccine (``first_only``: first years only)."""
    rows = with_country(_introductions(star, first_only), star.dim_country, ("who_region",))
    return (
        rows.groupBy("who_region", "vaccine_description")
        .agg(
            F.min("year").alias("earliest_intro"),
            F.max("year").alias("latest_intro"),
            exact_mean(F.col("year"), 1).alias("avg_intro_year"),
        )
        .orderBy("vaccine_description", "avg_intro_year")
    )


def _introductions_by_then(star: Star, low: DataFrame) -> DataFrame:
    """For each (country, year) of ``low``, the number of 'Yes' rows of that country up to that year.

    Both sides are first reduced to distinct country-years, so the inequality
    join runs over at most years x years pairs per country, never over fact rows.
    """
    yes = (
        yes_rows(star.fact_vaccine_introduction)
        .filter(F.col("country_code").isNotNull() & F.col("year").isNotNull())
        .groupBy("country_code", F.col("year").alias("intro_year"))
        .agg(F.count(F.lit(1)).alias("n_yes"))
    )
    keys = low.select(*CY).filter(F.col("year").isNotNull()).distinct()
    matched = keys.join(yes, "country_code").filter(F.col("intro_year") <= F.col("year"))
    return matched.groupBy(*CY).agg(F.sum("n_yes").alias("n_intro"))


def _low_coverage(star: Star, threshold: float) -> DataFrame:
    return with_country(star.fact_coverage.filter(F.col("coverage") < threshold), star.dim_country)


def low_coverage_despite_availability(star: Star, threshold: float = 50) -> DataFrame:
    """Low coverage rows repeated once per 'Yes' introduction row of the country in or before that year."""
    low = _low_coverage(star, threshold)
    counts = _introductions_by_then(star, low)
    out = low.join(counts, CY).select(
        "country_name",
        "who_region",
        "antigen_code",
        "year",
        "coverage",
        F.explode(F.sequence(F.lit(1), F.col("n_intro"))).alias("_copy"),
    )
    return out.drop("_copy").orderBy("coverage")


def low_coverage_countries_distinct(star: Star, threshold: float = 50) -> DataFrame:
    """Low coverage rows where some vaccine was already introduced, each row once (a semi join)."""
    low = _low_coverage(star, threshold)
    counts = _introductions_by_then(star, low)
    return (
        low.join(counts.select(*CY), CY, "left_semi")
        .select("coverage_id", "country_name", "who_region", "antigen_code", "year", "coverage")
        .orderBy("coverage")
    )


def priority_gaps(
    star: Star, antigens: tuple[str, ...] = ("BCG", "HEPB3"), category: str | None = None
) -> DataFrame:
    """Mean coverage per region and antigen in the latest year of all coverage."""
    rows = _coverage(star, category).filter(F.col("antigen_code").isin(*antigens))
    rows = rows.filter(F.col("year") == latest_coverage_year(star))
    return (
        with_country(rows, star.dim_country, ("who_region",))
        .groupBy("who_region", "antigen_code")
        .agg(exact_mean(F.col("coverage"), 2).alias("avg_coverage"))
        .orderBy("antigen_code", "avg_coverage")
    )


def incidence_by_region(star: Star) -> DataFrame:
    """Mean incidence rate per region and disease over all years (rates never pooled across diseases)."""
    return (
        with_country(star.fact_incidence, star.dim_country, ("who_region",))
        .groupBy("who_region", "disease_code")
        .agg(exact_mean(F.col("incidence_rate"), 3).alias("avg_incidence"))
        .orderBy("disease_code", F.desc("avg_incidence"))
    )


def regional_coverage(star: Star, antigen: str = "DTPCV3", category: str | None = None) -> DataFrame:
    """Latest-year mean coverage and number of countries per region, lowest first."""
    rows = _coverage(star, category).filter(F.col("antigen_code") == antigen)
    rows = rows.filter(F.col("year") == latest_coverage_year(star))
    return (
        with_country(rows, star.dim_country, ("who_region",))
        .groupBy("who_region")
        .agg(
            exact_mean(F.col("coverage"), 2).alias("avg_coverage"),
            F.count_distinct("country_code").alias("n_countries"),
        )
        .orderBy("avg_coverage")
    )


def campaign_trend(star: Star, antigen: str = "MCV1", category: str | None = None) -> DataFrame:
    """Yearly mean coverage of one antigen (exact code)."""
    return yearly_mean(star, F.col("antigen_code") == antigen, "avg_measles_coverage", category=category)


def target_progress(star: Star, pattern: str = "MCV1", category: str | None = None) -> DataFrame:
    """Yearly mean coverage over every antigen whose code contains ``pattern``, ignoring case."""
    return yearly_mean(star, F.col("antigen_code").ilike(f"%{pattern}%"), "avg_measles_coverage", category=category)


def load_sanity(star: Star, antigen: str = "DTPCV3", year: int = 2023, category: str | None = None) -> DataFrame:
    """Regional mean coverage of one antigen in a fixed year, one decimal, highest first."""
    rows = _coverage(star, category).filter((F.col("antigen_code") == antigen) & (F.col("year") == year))
    return (
        with_country(rows, star.dim_country, ("who_region",))
        .groupBy("who_region")
        .agg(exact_mean(F.col("coverage"), 1).alias("avg_coverage"))
        .orderBy(F.desc("avg_coverage"))
    )


def first_introductions(star: Star) -> DataFrame:
    """First 'Yes' year and number of 'Yes' years per country and vaccine, with the country's region."""
    rows = yes_rows(star.fact_vaccine_introduction).filter(
        F.col("country_code").isNotNull() & F.col("vaccine_description").isNotNull() & F.col("year").isNotNull()
    )
    firsts = rows.groupBy("country_code", "vaccine_description").agg(
        F.min("year").alias("first_intro_year"), F.count(F.lit(1)).alias("n_yes_years")
    )
    return firsts.join(star.dim_country.select("country_code", "who_region"), "country_code", "left").select(
        "country_code", "vaccine_description", "first_intro_year", "n_yes_years", "who_region"
    )
