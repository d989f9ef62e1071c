"""Follow-up questions on programmes: does drop-off narrow, do introductions work, who is missed, where are outbreaks?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunolytics.plans.analyses import first_introductions
from immunolytics.plans.common import admin, latest_wuenic_year, with_country, wuenic
from immunolytics.plans.star import Star

CY = ["country_code", "year"]


def dropoff_trend_by_region(star: Star, first: str = "DTPCV1", last: str = "DTPCV3") -> DataFrame:
    """Yearly mean drop-off between two doses per region, over all pairs of a country-year's WUENIC rows."""
    rows = wuenic(star.fact_coverage)
    doses = [rows.where(F.col("antigen_code") == a).select(*CY, F.col("coverage").alias(c)) for a, c in ((first, "a"), (last, "b"))]
    pairs = with_country(doses[0].join(doses[1], CY), star.dim_country, ("who_region",)).where("who_region IS NOT NULL")
    trend = pairs.groupBy("who_region", "year").agg(
        F.avg(F.col("a") - F.col("b")).alias("mean_drop_off"), F.countDistinct("country_code").alias("n_countries")
    )
    return trend.orderBy("who_region", "year")


def intro_effect_on_cases(star: Star, window: int = 5) -> DataFrame:
    """Mean yearly cases of each disease before and after countries first introduced each vaccine.

    Each introduction is expanded to the years around it, so cases join on
    country and year. Only countries with cases reported on both sides count.
    """
    offsets = F.explode(F.array(*[F.lit(k) for k in range(-window, window + 1) if k]))
    firsts = first_introductions(star).select("country_code", "vaccine_description", "first_intro_year", offsets.alias("k"))
    around = firsts.withColumn("year", F.col("first_intro_year") + F.col("k"))
    cases = star.fact_reported_cases.where("disease_code IS NOT NULL").select(*CY, "disease_code", "cases")
    sides = around.join(cases, CY).groupBy("country_code", "vaccine_description", "disease_code").agg(
        F.avg(F.when(F.col("k") < 0, F.col("cases"))).alias("before"), F.avg(F.when(F.col("k") > 0, F.col("cases"))).alias("after")
    )
    effect = sides.dropna(subset=["before", "after"]).groupBy("vaccine_description", "disease_code").agg(
        F.count("*").alias("n_countries"), F.avg("before").alias("mean_before"), F.avg("after").alias("mean_after")
    )
    return effect.withColumn("change_pct", F.try_divide(100 * (F.col("mean_after") - F.col("mean_before")), F.col("mean_before")))


def missed_people(star: Star) -> DataFrame:
    """Unvaccinated people of the target population per country and antigen in the latest WUENIC year."""
    keys = ["country_code", "antigen_code"]
    latest = star.fact_coverage.where((F.col("year") == latest_wuenic_year(star)) & F.col("antigen_code").isNotNull())
    coverage = wuenic(latest).groupBy(*keys).agg(F.avg("coverage").alias("coverage"))
    target = admin(latest).where("target_number > 0").groupBy(*keys).agg(F.avg("target_number").alias("target"))
    missed = F.col("target") * (100 - F.col("coverage")) / 100
    rows = with_country(coverage.join(target, keys), star.dim_country).withColumn("missed", missed)
    totals = rows.groupBy("antigen_code").agg(F.sum("missed").alias("_all"))
    shared = rows.join(totals, "antigen_code").withColumn("share_of_missed", F.try_divide("missed", "_all"))
    columns = ["country_code", "country_name", "who_region", "antigen_code", "coverage", "target", "missed", "share_of_missed"]
    return shared.select(columns).orderBy("antigen_code", F.desc("missed"))


def outbreak_years(star: Star, years: int = 5, at_least: int = 3, factor: float = 2.0) -> DataFrame:
    """Country-years whose cases exceed the mean of the country's preceding years by ``factor`` standard deviations."""
    rows = star.fact_reported_cases.dropna(subset=["country_code", "disease_code", "year"])
    sums = rows.groupBy("country_code", "disease_code", "year").agg(F.sum("cases").alias("cases"))
    recent = Window.partitionBy("country_code", "disease_code").orderBy("year").rangeBetween(-years, -1)
    spread = F.stddev_samp("cases").over(recent)
    based = sums.withColumns(
        {"n_baseline": F.count("cases").over(recent).cast("int"), "baseline_mean": F.avg("cases").over(recent), "_spread": spread}
    )
    limit = F.round(F.col("baseline_mean") + factor * F.col("_spread"), 6)
    return based.where(F.col("n_baseline") >= at_least).withColumn("threshold", limit).where("cases > threshold").drop("_spread")


def vaccine_reach_by_region(star: Star, vaccine: str | None = None) -> DataFrame:
    """Share of each region's countries that have introduced each vaccine by each year, zeros included."""
    countries = star.dim_country.dropna(subset=["country_code", "who_region"]).select("country_code", "who_region").distinct()
    facts = star.fact_vaccine_introduction
    chosen = F.col("vaccine_description") == vaccine if vaccine else F.col("vaccine_description").isNotNull()
    firsts = first_introductions(star).where(chosen).select("country_code", "vaccine_description", "first_intro_year")
    new = firsts.join(countries, "country_code").groupBy("vaccine_description", "who_region", F.col("first_intro_year").alias("year"))
    regions = star.dim_country.where("who_region IS NOT NULL").groupBy("who_region").agg(F.count("country_code").alias("n_countries"))
    years = facts.select(F.explode(F.collect_set("year")).alias("year"))
    listed = regions.select(F.sort_array(F.collect_list(F.struct("who_region", "n_countries"))).alias("r")).scalar()
    grid = (
        facts.where(chosen).select("vaccine_description").distinct()
        .withColumn("year", F.explode(years.select(F.collect_list("year")).scalar()))
        .withColumn("r", F.explode(listed))
        .select("vaccine_description", "r.who_region", "year", "r.n_countries")
    )
    keys = ["vaccine_description", "who_region", "year"]
    so_far = Window.partitionBy("vaccine_description", "who_region").orderBy("year")
    reached = grid.join(new.agg(F.count("*").alias("_new")), keys, "left").withColumn(
        "n_introduced", F.coalesce(F.sum("_new").over(so_far), F.lit(0)).cast("long")
    )
    return reached.select(*keys, "n_introduced", "n_countries", F.try_divide("n_introduced", "n_countries").alias("share"))
