"""Dashboard measures and datasets: named aggregates evaluated under optional slicers.

A slicer keeps fact rows whose year, region (through the country dimension),
item code or country is listed. Measures from different facts or estimation
methods are aggregated in one conditional pass where possible, so a page
costs one shuffle rather than one per measure plus joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immunolytics.functions.numeric import clip
from immunolytics.operators.stats import exact_median
from immunolytics.plans.common import latest_wuenic_year, wuenic, with_country
from immunolytics.plans.star import Star

CY = ["country_code", "year"]


@dataclass(frozen=True)
class Slicers:
    """Optional dashboard filters; ``None`` means no filter."""

    years: Sequence[int] | None = None
    regions: Sequence[str] | None = None
    antigens: Sequence[str] | None = None
    diseases: Sequence[str] | None = None
    countries: Sequence[str] | None = None
    vaccines: Sequence[str] | None = None
    methods: Sequence[str] | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter a fact already joined to the country dimension."""
        return self.of_fact(df if self.regions is None else df.filter(F.col("who_region").isin(*self.regions)))

    def of_fact(self, df: DataFrame) -> DataFrame:
        """Filter rows by those slicers whose column they have."""
        for col, values in (
            ("year", self.years),
            ("country_code", self.countries),
            ("antigen_code", self.antigens),
            ("disease_code", self.diseases),
            ("vaccine_code", self.vaccines),
            ("coverage_category", self.methods),
        ):
            if values is not None and col in df.columns:
                df = df.filter(F.col(col).isin(*values))
        return df

    def slice(self, star: Star) -> Star:
        """The star as every dashboard page sees it: all facts filtered, by region through the country dimension.

        Any dataset of the dashboard takes all slicers in this way, without a
        parameter of its own. Dimensions stay whole, so names are never lost. What a
        dataset compares countries with, such as a yearly median, is then that of
        the slice; filter the result instead to compare with all.
        """
        facts = {name: self.of_fact(df) for name, df in star.tables().items() if name.startswith("fact_")}
        if self.regions is not None:
            chosen = star.dim_country.filter(F.col("who_region").isin(*self.regions)).select("country_code")
            facts = {name: df.join(chosen, "country_code", "left_semi").select(df.columns) for name, df in facts.items()}
        return replace(star, **facts, coverage_periods=None, case_periods=None)


NO_SLICERS = Slicers()


def _on(value: str, when: Column | None) -> Column:
    return F.col(value) if when is None else F.when(when, F.col(value))


# The dashboard's named measures, as aggregate expressions over fact rows
# (optionally restricted to rows matching ``when``).


def avg_coverage(when: Column | None = None) -> Column:
    """Unweighted mean coverage."""
    return F.avg(_on("coverage", when))


def total_doses(when: Column | None = None) -> Column:
    """Sum of doses (NULL when no row has a value)."""
    return F.sum(_on("doses", when)).cast("long")


def total_target(when: Column | None = None) -> Column:
    """Sum of target populations (NULL when no row has a value)."""
    return F.sum(_on("target_number", when)).cast("long")


def share_of_target(when: Column | None = None) -> Column:
    """Doses over targets as a fraction; NULL on a zero or missing divisor, never clipped."""
    return F.try_divide(total_doses(when).cast("double"), total_target(when).cast("double"))


def total_cases(when: Column | None = None) -> Column:
    """Sum of reported cases."""
    return F.sum(_on("cases", when)).cast("long")


def avg_incidence(when: Column | None = None) -> Column:
    """Unweighted mean incidence rate (only meaningful within one disease)."""
    return F.avg(_on("incidence_rate", when))


def countries_below(threshold: float = 80, when: Column | None = None) -> Column:
    """Distinct countries with any coverage value under ``threshold``; 0 when none."""
    low = F.col("coverage") < threshold
    cond = low if when is None else (when & low)
    return F.count_distinct(F.when(cond, F.col("country_code")))


def dropoff_pp(first: str = "DTPCV1", last: str = "DTPCV3") -> Column:
    """Mean first-dose coverage minus mean last-dose coverage (a difference of means)."""
    return avg_coverage(F.col("antigen_code") == first) - avg_coverage(F.col("antigen_code") == last)


def coverage_measures(star: Star, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Per (year, region): mean WUENIC coverage, countries with any WUENIC value under 80,
    ADMIN doses and targets and their ratio (a fraction, never clipped)."""
    rows = slicers.apply(with_country(star.fact_coverage, star.dim_country, ("who_region",)))
    rows = rows.filter(F.col("year").isNotNull() & F.col("coverage_category").isin("WUENIC", "ADMIN"))
    is_w = F.col("coverage_category") == "WUENIC"
    is_a = F.col("coverage_category") == "ADMIN"
    return rows.groupBy("year", "who_region").agg(
        avg_coverage(is_w).alias("avg_coverage"),
        countries_below(80, is_w).alias("countries_below_80"),
        total_doses(is_a).alias("total_doses"),
        total_target(is_a).alias("total_target"),
        share_of_target(is_a).alias("share_of_target"),
    )


def disease_measures(star: Star, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Per (year, region, disease): total reported cases and mean incidence rate."""
    cases = star.fact_reported_cases.select(
        *CY, "disease_code", F.col("cases"), F.lit(None).cast("double").alias("incidence_rate"), F.lit(True).alias("_c")
    )
    rates = star.fact_incidence.select(
        *CY, "disease_code", F.lit(None).cast("long").alias("cases"), "incidence_rate", F.lit(False).alias("_c")
    )
    rows = slicers.apply(with_country(cases.unionByName(rates), star.dim_country, ("who_region",)))
    rows = rows.filter(F.col("year").isNotNull())
    return rows.groupBy("year", "who_region", "disease_code").agg(
        total_cases(F.col("_c")).alias("total_cases"),
        avg_incidence(~F.col("_c")).alias("avg_incidence"),
    )


def yearly_wuenic_mean(star: Star, antigen: str | None = None) -> DataFrame:
    rows = wuenic(star.fact_coverage).filter(F.col("year").isNotNull())
    if antigen is not None:
        rows = rows.filter(F.col("antigen_code") == antigen)
    return rows.groupBy("year").agg(F.avg("coverage").alias("avg_coverage"))


def yoy_coverage_change(star: Star, antigen: str | None = None, years: Sequence[int] | None = None) -> DataFrame:
    """Mean WUENIC coverage per year and its change from the calendar year before.

    The previous year is found by a range frame of exactly one year over the
    yearly means (at most one row per calendar year), so a gap yields NULL
    instead of bridging to the last reported year. A year slicer filters the
    output afterwards, so a sliced year keeps its change.
    """
    yearly = yearly_wuenic_mean(star, antigen)
    prev = Window.orderBy("year").rangeBetween(-1, -1)
    out = yearly.withColumn("yoy_change", F.col("avg_coverage") - F.max("avg_coverage").over(prev))
    if years is not None:
        out = out.filter(F.col("year").isin(*years))
    return out


def overview_kpis(star: Star) -> DataFrame:
    """One row, also without any WUENIC row: latest WUENIC year, its mean coverage, cases, countries under 80 and year-over-year change."""
    w = wuenic(star.fact_coverage)
    ly = latest_wuenic_year(star)
    latest = w.agg(F.max("year").alias("year"))
    base = w.filter(F.col("year") == ly).groupBy("year").agg(
        avg_coverage().alias("avg_coverage"), countries_below(80).alias("countries_below_80")
    )
    cases = star.fact_reported_cases.filter(F.col("year") == ly).groupBy("year").agg(total_cases().alias("total_cases"))
    yoy = yoy_coverage_change(star).select("year", "yoy_change")
    out = latest.join(base, "year", "left").join(cases, "year", "left").join(yoy, "year", "left")
    return out.select(
        F.col("year").alias("latest_year"),
        "avg_coverage",
        "total_cases",
        F.coalesce("countries_below_80", F.lit(0)).cast("long").alias("countries_below_80"),
        "yoy_change",
    )


def country_map(star: Star, antigen: str = "DTPCV3", disease: str = "MEASLES", year: int | None = None) -> DataFrame:
    """Per-country mean coverage of one antigen in one year with the disease's mean incidence, for a map."""
    w = wuenic(star.fact_coverage)
    yr = F.lit(year) if year is not None else latest_wuenic_year(star)
    cov = (
        w.filter((F.col("antigen_code") == antigen) & (F.col("year") == yr))
        .groupBy("country_code")
        .agg(F.avg("coverage").alias("avg_coverage"))
    )
    inc = (
        star.fact_incidence.filter((F.col("disease_code") == disease) & (F.col("year") == yr))
        .groupBy("country_code")
        .agg(F.avg("incidence_rate").alias("avg_incidence"))
    )
    out = with_country(cov, star.dim_country, ("country_name",)).join(inc, "country_code", "left")
    return out.select("country_code", "country_name", yr.cast("int").alias("year"), "avg_coverage", "avg_incidence")


def regions_vs_target(star: Star, antigen: str = "DTPCV3", target: float = 95.0) -> DataFrame:
    """Latest-year mean WUENIC coverage per region beside the coverage target, lowest first."""
    rows = with_country(wuenic(star.fact_coverage).filter((F.col("year") == latest_wuenic_year(star)) & (F.col("antigen_code") == antigen)),
                        star.dim_country, ("who_region",))
    out = rows.groupBy("who_region").agg(
        F.avg("coverage").alias("avg_coverage"), F.count_distinct("country_code").alias("n_countries")
    )
    return out.select(
        "who_region", "avg_coverage", "n_countries", F.lit(float(target)).alias("target"),
        (F.lit(float(target)) - F.col("avg_coverage")).alias("gap"),
    ).orderBy("avg_coverage")


def country_dropoff(
    star: Star, slicers: Slicers = NO_SLICERS, first: str = "DTPCV1", last: str = "DTPCV3"
) -> DataFrame:
    """Per country: mean first-dose minus mean last-dose WUENIC coverage (unpaired), largest first."""
    rows = slicers.apply(with_country(wuenic(star.fact_coverage), star.dim_country))
    rows = rows.filter(F.col("antigen_code").isin(first, last))
    out = rows.groupBy("country_code", "country_name").agg(
        avg_coverage(F.col("antigen_code") == first).alias("mean_dtpcv1"),
        avg_coverage(F.col("antigen_code") == last).alias("mean_dtpcv3"),
        dropoff_pp(first, last).alias("dropoff_pp"),
    )
    out = out.filter(F.col("mean_dtpcv1").isNotNull() & F.col("mean_dtpcv3").isNotNull())
    return out.orderBy(F.desc("dropoff_pp"))


def schedule_detail(star: Star, country: str | None = None, vaccine: str | None = None) -> DataFrame:
    """Schedule rounds, target group and age: the whole schedule, or that of one country or vaccine."""
    rows = star.fact_vaccine_schedule
    for column, value in (("country_code", country), ("vaccine_code", vaccine)):
        rows = rows if value is None else rows.filter(F.col(column) == value)
    rows = with_country(rows, star.dim_country, ("country_name",)).join(star.dim_vaccine, "vaccine_code")
    return rows.select(
        "schedule_id", "country_code", "country_name", "vaccine_code", "vaccine_description", "year",
        "schedule_rounds", "target_pop", "target_pop_description", "age_administered", "geoarea",
    )


def dashboard_cards(star: Star, antigen: str = "DTPCV3", disease: str = "PERTUSSIS") -> DataFrame:
    """The cards of all pages for each WUENIC year and each region, and for all countries where ``who_region`` is NULL.

    Each fact is read once: a row counts for its region and for all countries, and
    distinct countries are counted as such. Cards without matching rows are 0 for
    counts and NULL for other values.
    """
    def chosen(df: DataFrame) -> DataFrame:
        """Each row under its region, if it has one, and under the choice of all."""
        choices = F.array_compact(F.array(F.when(F.col("who_region").isNotNull(), F.struct("who_region")), F.struct(F.lit(None).cast("string").alias("who_region"))))
        return df.where("year IS NOT NULL").withColumn("_choice", F.explode(choices)).withColumn("who_region", F.col("_choice.who_region"))

    is_w, is_a = (F.col("coverage_category") == c for c in ("WUENIC", "ADMIN"))
    targeted = is_a & (F.col("antigen_code") == antigen) & (F.col("target_number") > 0)
    region = star.dim_country.select("country_code", "who_region")
    covered = chosen(star.fact_coverage.where(is_w | targeted).join(region, "country_code")).groupBy("year", "who_region").agg(
        avg_coverage(is_w).alias("avg_coverage"),
        countries_below(80, is_w).alias("countries_below_80"),
        (100.0 * share_of_target(targeted)).alias("pct_target"),
    )
    cases = chosen(star.fact_reported_cases.join(region, "country_code")).groupBy("year", "who_region").agg(total_cases().alias("total_cases"))
    high = chosen(above_median_despite_coverage(star, antigen, disease)).groupBy("year", "who_region").agg(
        F.count_distinct("country_code").alias("high_incidence_countries")
    )
    years = wuenic(star.fact_coverage).join(region, "country_code", "left_semi").where("year IS NOT NULL").select("year").distinct()
    regions = region.select(F.array_append(F.collect_set("who_region"), F.lit(None).cast("string"))).scalar()
    out = years.select("year", F.explode(regions).alias("who_region"))
    previous = covered.select((F.col("year") + 1).alias("year"), "who_region", F.col("avg_coverage").alias("_before"))
    for part in (covered, previous, cases, high):
        renamed = part.withColumnsRenamed({"year": "_year", "who_region": "_region"})
        out = out.join(renamed, (F.col("year") == F.col("_year")) & F.col("who_region").eqNullSafe(F.col("_region")), "left").drop("_year", "_region")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return out.select(
        "year", "who_region", "avg_coverage", (F.col("avg_coverage") - F.col("_before")).alias("yoy_change"), "total_cases",
        zero("countries_below_80"), "pct_target", zero("high_incidence_countries"),
    )


def above_median_despite_coverage(
    star: Star, antigen: str = "DTPCV3", disease: str = "PERTUSSIS", threshold: float = 90
) -> DataFrame:
    """Country-years with coverage at or above the threshold yet incidence above that year's median."""
    inc = star.fact_incidence.filter(F.col("disease_code") == disease)
    med = exact_median(inc, ["year"], "incidence_rate", "median_incidence")
    cov = wuenic(star.fact_coverage).filter((F.col("antigen_code") == antigen) & (F.col("coverage") >= threshold))
    pairs = cov.select(*CY, "coverage").join(inc.select(*CY, "incidence_rate"), CY).join(med, "year")
    pairs = pairs.filter(F.col("incidence_rate") > F.col("median_incidence"))
    return with_country(pairs, star.dim_country).select(
        "country_code", "country_name", "who_region", "year", "coverage", "incidence_rate", "median_incidence"
    )


def coverage_forecast(
    star: Star, horizon: int = 2030, target: float = 95.0, min_years: int = 5
) -> DataFrame:
    """Straight-line projection of each country's WUENIC coverage per antigen to ``horizon``.

    Yearly means are taken first (each year weighs the same), then an
    ordinary least-squares fit per series of at least ``min_years`` years.
    """
    rows = wuenic(star.fact_coverage).filter(
        F.col("country_code").isNotNull() & F.col("antigen_code").isNotNull() & F.col("year").isNotNull()
    )
    yearly = rows.groupBy("country_code", "antigen_code", "year").agg(F.avg("coverage").alias("y"))
    x = F.col("year").cast("double")
    fit = yearly.groupBy("country_code", "antigen_code").agg(
        F.count(F.lit(1)).cast("int").alias("n_years"),
        F.regr_slope(F.col("y"), x).alias("slope"),
        F.regr_intercept(F.col("y"), x).alias("intercept"),
    )
    fit = fit.filter(F.col("n_years") >= min_years)
    pred = clip(F.col("intercept") + F.col("slope") * F.lit(float(horizon)), 0, 100)
    return fit.select(
        "country_code", "antigen_code", "n_years", "slope", "intercept",
        pred.alias(f"predicted_{horizon}"), (pred >= target).alias("meets_target"),
    )
