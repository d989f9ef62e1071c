"""Tracking over the years: how far forecasts were off, where a disease stayed away, which schedules countries share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunolytics.functions.numeric import clip
from immunolytics.plans.common import wuenic
from immunolytics.plans.star import Star


def forecast_accuracy(star: Star, horizon: int = 7, min_years: int = 5) -> DataFrame:
    """Mean errors of past coverage forecasts per antigen and years ahead, by the trend and by the last value.

    Each year of a country's series from the ``min_years``-th on is an origin. Its
    trend is fitted to the years up to it, and the years after it are what the
    forecasts are held against. One shuffle brings a series together for both.
    """
    rows = wuenic(star.fact_coverage).dropna(subset=["country_code", "antigen_code", "year"])
    yearly = rows.groupBy("country_code", "antigen_code", "year").agg(F.avg("coverage").alias("y"))
    series = Window.partitionBy("country_code", "antigen_code").orderBy("year")
    so_far, ahead = series.rowsBetween(Window.unboundedPreceding, 0), series.rangeBetween(1, horizon)
    origins = yearly.select(
        "antigen_code", "year", F.col("y").alias("last"),
        F.count("*").over(so_far).alias("n"),
        F.regr_slope("y", "year").over(so_far).alias("slope"),
        F.regr_intercept("y", "year").over(so_far).alias("start"),
        F.collect_list(F.struct("year", "y")).over(ahead).alias("later"),
    ).where(F.col("n") >= min_years)
    forecasts = origins.withColumn("actual", F.explode("later"))
    trend = clip(F.col("start") + F.col("slope") * F.col("actual.year"), 0, 100)
    errors = forecasts.select(
        "antigen_code", (F.col("actual.year") - F.col("year")).alias("horizon"),
        (trend - F.col("actual.y")).alias("_trend"), (F.col("last") - F.col("actual.y")).alias("_last"),
    )
    return errors.groupBy("antigen_code", "horizon").agg(
        F.count("*").alias("n_forecasts"), F.avg(F.abs("_trend")).alias("mae_trend"), F.avg(F.abs("_last")).alias("mae_last"),
        F.avg("_trend").alias("bias_trend"),
    )


def disease_free_periods(star: Star, min_years: int = 3) -> DataFrame:
    """Runs of at least ``min_years`` calendar years in which a country reported zero cases, and what came after.

    A year without any report ends a run. ``ongoing`` marks runs that last until
    the country's last report of the disease.
    """
    key = ["country_code", "disease_code"]
    rows = star.fact_reported_cases.dropna(subset=[*key, "year"])
    sums = rows.groupBy(*key, "year").agg(F.sum("cases").alias("cases"))
    series = Window.partitionBy(*key)
    by_year = series.orderBy("year")
    free = F.col("cases") == 0
    # Within a run the year and the count of free years grow alike, so their difference names the run.
    marked = sums.select(
        *key, "year", free.alias("free"), (F.col("year") - F.count_if(free).over(by_year)).alias("run"),
        F.min(F.when(F.col("cases") > 0, F.col("year"))).over(by_year.rowsBetween(1, Window.unboundedFollowing)).alias("return_year"),
        F.max("year").over(series).alias("last_report"),
    )
    periods = marked.where("free").groupBy(*key, "run", "last_report").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count("*").cast("int").alias("n_years"),
        F.min("return_year").alias("return_year"),
    )
    return periods.where(F.col("n_years") >= min_years).select(
        *key, "first_year", "last_year", "n_years", "return_year", (F.col("last_year") == F.col("last_report")).alias("ongoing")
    )


def schedule_patterns(star: Star) -> DataFrame:
    """The distinct dose schedules per vaccine and target group, as ages in order of rounds, with the countries that follow each.

    Only the latest year of each country and vaccine counts. Repeats of a round at
    the same age are removed before the shuffle.
    """
    group = ["vaccine_code", "target_pop"]
    rows = star.fact_vaccine_schedule.dropna(subset=["country_code", "vaccine_code", "year", "schedule_rounds"])
    yearly = rows.groupBy("country_code", *group, "year").agg(F.collect_set(F.struct("schedule_rounds", "age_administered")).alias("doses"))
    latest = F.max("year").over(Window.partitionBy("country_code", "vaccine_code"))
    current = yearly.withColumn("_latest", latest).where(F.col("year") == F.col("_latest"))
    ages = F.array_join(F.sort_array("doses")["age_administered"], " > ")
    counts = current.groupBy(*group, ages.alias("ages")).agg(F.count("*").alias("n_countries"))
    return counts.withColumn("share", F.col("n_countries") / F.sum("n_countries").over(Window.partitionBy(*group)))
