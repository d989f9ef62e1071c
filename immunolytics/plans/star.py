"""Star schema: four dimensions and five facts built from the cleaned extracts.

Dimensions keep the first value per code in a fixed priority of sources and
file order (a partially aggregated ``min_by``). Facts are the cleaned rows
projected onto the warehouse columns, with an optional dense surrogate id in
file order. Analyses that never read the id build the star without it and so
skip the numbering shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunolytics.operators.cleaning import first_per_key
from immunolytics.operators.keys import add_dense_id
from immunolytics.plans.cleaning import Cleaned
from immunolytics.schemas import FILE_ORDER, SRC_FILE, SRC_ROW, STAR_COLUMNS


def first_values(sources: list[DataFrame], code: str, value: str) -> DataFrame:
    """The first ``value`` of each ``code``, source by source, each in file order."""
    rows = [_ranked(df, i, [code, value]) for i, df in enumerate(sources)]
    return first_per_key(reduce(DataFrame.unionByName, rows), [code], [value], _first_order())


def _ranked(df: DataFrame, priority: int, cols: list[str]) -> DataFrame:
    return df.select(*cols, F.lit(priority).alias("_priority"), *FILE_ORDER)


def _first_order() -> list:
    return ["_priority", SRC_FILE, SRC_ROW]


def build_dim_country(c: Cleaned) -> DataFrame:
    """One row per country code of the coverage, incidence and case rows.

    Name: the first candidate row's name (coverage, then incidence, then cases,
    each in file order), even if NULL. Region: the first introduction row, then
    schedule row, for the code, even if NULL; NULL when the code is in neither.
    """
    cols = ["country_code", "country_name"]
    names = _ranked(c.coverage, 0, cols).unionByName(_ranked(c.incidence, 1, cols)).unionByName(
        _ranked(c.cases, 2, cols)
    )
    countries = first_per_key(names, ["country_code"], ["country_name"], _first_order())
    return countries.join(first_regions(c), on="country_code", how="left").select("country_code", "country_name", "who_region")


def first_regions(c: Cleaned) -> DataFrame:
    """The region of each country code: that of its first introduction row, else of its first schedule row."""
    rcols = ["country_code", "who_region"]
    return first_per_key(
        _ranked(c.introduction, 0, rcols).unionByName(_ranked(c.schedule, 1, rcols)),
        ["country_code"],
        ["who_region"],
        _first_order(),
    )


def build_code_dim(df: DataFrame, code: str, description: str) -> DataFrame:
    """Distinct (code, description) pairs with a non-NULL code; a NULL description is its own value."""
    return df.select(code, description).filter(F.col(code).isNotNull()).distinct()


def build_dim_disease(c: Cleaned) -> DataFrame:
    """One row per disease code with the first description, incidence rows before case rows."""
    cols = ["disease_code", "disease_description"]
    both = _ranked(c.incidence, 0, cols).unionByName(_ranked(c.cases, 1, cols))
    return first_per_key(
        both.filter(F.col("disease_code").isNotNull()), ["disease_code"], ["disease_description"], _first_order()
    )


def _whole(c: str) -> F.Column:
    return F.round(F.col(c)).cast("long").alias(c)


def _fact(df: DataFrame, table: str, with_ids: bool, converted: dict[str, F.Column] | None = None) -> DataFrame:
    converted = converted or {}
    id_col, *rest = [name for name, _, _ in STAR_COLUMNS[table]]
    body = df.select(*(converted.get(c, F.col(c)) for c in rest), *FILE_ORDER)
    if with_ids:
        return add_dense_id(body, id_col).select(id_col, *rest)
    return body.select(*rest)


def build_facts(c: Cleaned, with_ids: bool = True) -> dict[str, DataFrame]:
    """The five fact tables; counts rounded to whole numbers."""
    return {
        "fact_coverage": _fact(
            c.coverage, "fact_coverage", with_ids, {"target_number": _whole("target_number"), "doses": _whole("doses")}
        ),
        "fact_incidence": _fact(c.incidence, "fact_incidence", with_ids),
        "fact_reported_cases": _fact(c.cases, "fact_reported_cases", with_ids, {"cases": _whole("cases")}),
        "fact_vaccine_introduction": _fact(c.introduction, "fact_vaccine_introduction", with_ids),
        "fact_vaccine_schedule": _fact(c.schedule, "fact_vaccine_schedule", with_ids),
    }


@dataclass(frozen=True)
class Star:
    """The nine star tables as DataFrames.

    ``coverage_periods`` and ``case_periods`` optionally hold lighter frames
    with the same (country, year, code, category) values as the facts, used
    only to find latest periods; when absent the facts themselves are used.
    """

    dim_country: DataFrame
    dim_antigen: DataFrame
    dim_disease: DataFrame
    dim_vaccine: DataFrame
    fact_coverage: DataFrame
    fact_incidence: DataFrame
    fact_reported_cases: DataFrame
    fact_vaccine_introduction: DataFrame
    fact_vaccine_schedule: DataFrame
    coverage_periods: DataFrame | None = None
    case_periods: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_COLUMNS}

    @property
    def coverage_years(self) -> DataFrame:
        return self.coverage_periods if self.coverage_periods is not None else self.fact_coverage

    @property
    def case_years(self) -> DataFrame:
        return self.case_periods if self.case_periods is not None else self.fact_reported_cases


def build_star(c: Cleaned, with_ids: bool = True) -> Star:
    """Dimensions and facts from the cleaned extracts."""
    return Star(
        dim_country=build_dim_country(c),
        dim_antigen=build_code_dim(c.coverage, "antigen_code", "antigen_description"),
        dim_disease=build_dim_disease(c),
        dim_vaccine=build_code_dim(c.schedule, "vaccine_code", "vaccine_description"),
        **build_facts(c, with_ids),
    )
