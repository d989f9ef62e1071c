"""Small building blocks shared by the analyses: latest-period scalars and dimension joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_year(df: DataFrame) -> Column:
    """Maximum year of ``df`` as a scalar subquery (evaluated once, before the main plan)."""
    return df.select(F.max("year")).scalar()


def latest_coverage_year(star) -> Column:
    """Latest year over all coverage rows."""
    return latest_year(star.coverage_years)


def latest_wuenic_year(star) -> Column:
    """Latest year over the WUENIC coverage rows (any antigen)."""
    return latest_year(wuenic(star.coverage_years))


def latest_admin_year(star) -> Column:
    """Latest year over the ADMIN coverage rows (any antigen)."""
    return latest_year(admin(star.coverage_years))


def wuenic(fact_coverage: DataFrame) -> DataFrame:
    """The comparable modelled series: coverage rows estimated by WUENIC."""
    return fact_coverage.filter(F.col("coverage_category") == "WUENIC")


def admin(fact_coverage: DataFrame) -> DataFrame:
    """Administrative coverage rows, the only ones that carry doses and targets."""
    return fact_coverage.filter(F.col("coverage_category") == "ADMIN")


def with_country(fact: DataFrame, dim_country: DataFrame, cols: tuple[str, ...] = ("country_name", "who_region")) -> DataFrame:
    """Inner equi-join to the country dimension; rows with an unknown or NULL code drop out.

    The dimension is one row per country, so the optimizer broadcasts it when
    its estimated size is under the broadcast threshold and falls back to a
    shuffle join (with skew splitting) beyond it.
    """
    return fact.join(dim_country.select("country_code", *cols), on="country_code", how="inner")


def yes_rows(fact_vaccine_introduction: DataFrame) -> DataFrame:
    """Introduction rows whose status is 'Yes' (every such year, not only the first)."""
    return fact_vaccine_introduction.filter(F.col("introduced") == "Yes")
