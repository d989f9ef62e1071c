"""Cleaning of the five raw extracts, in the order that defines the result.

Country-year extracts (coverage, incidence, cases):
  1. drop the footer row, keep rows whose GROUP is exactly 'COUNTRIES';
  2. parse YEAR (whole numbers only, else NULL, row kept);
  3. strip Unicode white space from every text column, 'nan'/'None' -> NULL;
  4. fill a NULL NAME from the first named row of the same CODE;
  5. drop rows without the measure; clip coverage into [0, 100];
  6. drop exact copies, keeping the first in file order.
Introduction and schedule extracts drop the footer and code-less rows, parse
the year, trim text, normalise Yes/No (introduction) or mark blank target
group and age (schedule), and drop exact copies.

Each step is a lazy transformation; the whole cleaning of a table is one plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunolytics.functions.numeric import clip
from immunolytics.functions.text import title_domain
from immunolytics.operators.cleaning import (
    drop_exact_duplicates,
    drop_footer,
    file_ranks,
    fill_name_from_code,
    normalize_text_columns,
    split_grain,
    with_year,
)
from immunolytics.schemas import FILE_ORDER, ITEM_CODE, MEASURE, SRC_FILE, SRC_ROW
from immunolytics.sources.raw import RawExtracts

NOT_SPECIFIED = "NOT_SPECIFIED"

_RENAMES = {
    "coverage_data": {
        "CODE": "country_code", "NAME": "country_name", "YEAR": "year", "ANTIGEN": "antigen_code",
        "ANTIGEN_DESCRIPTION": "antigen_description", "COVERAGE_CATEGORY": "coverage_category",
        "COVERAGE_CATEGORY_DESCRIPTION": "coverage_category_description", "TARGET_NUMBER": "target_number",
        "DOSES": "doses", "COVERAGE": "coverage",
    },
    "incidence_rate_data": {
        "CODE": "country_code", "NAME": "country_name", "YEAR": "year", "DISEASE": "disease_code",
        "DISEASE_DESCRIPTION": "disease_description", "DENOMINATOR": "denominator",
        "INCIDENCE_RATE": "incidence_rate",
    },
    "reported_cases_data": {
        "CODE": "country_code", "NAME": "country_name", "YEAR": "year", "DISEASE": "disease_code",
        "DISEASE_DESCRIPTION": "disease_description", "CASES": "cases",
    },
    "vaccine_introduction_data": {
        "ISO_3_CODE": "country_code", "COUNTRYNAME": "country_name", "WHO_REGION": "who_region",
        "YEAR": "year", "DESCRIPTION": "vaccine_description", "INTRO": "introduced",
    },
    "vaccine_schedule_data": {
        "ISO_3_CODE": "country_code", "COUNTRYNAME": "country_name", "WHO_REGION": "who_region",
        "YEAR": "year", "VACCINECODE": "vaccine_code", "VACCINE_DESCRIPTION": "vaccine_description",
        "SCHEDULEROUNDS": "schedule_rounds", "TARGETPOP": "target_pop",
        "TARGETPOP_DESCRIPTION": "target_pop_description", "GEOAREA": "geoarea",
        "AGEADMINISTERED": "age_administered", "SOURCECOMMENT": "source_comment",
    },
}


def cleaned_columns(table: str) -> list[str]:
    """Column names of a cleaned extract, in output order."""
    return [*_RENAMES[table].values(), *FILE_ORDER]


def _conform(df: DataFrame, table: str) -> DataFrame:
    """Rename to snake case in output order and keep the file-order columns."""
    renames = _RENAMES[table]
    return df.select(*(F.col(src).alias(dst) for src, dst in renames.items()), *FILE_ORDER)


def country_rows(raw: DataFrame) -> DataFrame:
    """Rows of a country-year extract that survive the footer and rollup split (before any parsing)."""
    countries, _ = split_grain(drop_footer(raw, "GROUP"))
    return countries


def rollup_rows(raw: DataFrame) -> DataFrame:
    """Aggregate rollup rows (regions, income groups, global, NULL or padded groups), YEAR parsed."""
    _, rollups = split_grain(drop_footer(raw, "GROUP"))
    return with_year(rollups)


def kept_rows(raw: DataFrame, table: str) -> DataFrame:
    """Country rows that reach the cleaned table, before name filling and copy removal.

    Removing copies never removes the first row of any code (a copy is always
    later than its original), and names do not decide whether a row is kept,
    so firsts, distinct pairs and year bounds can be taken from these rows
    without the two shuffles of the full cleaning.
    """
    return normalize_text_columns(with_year(country_rows(raw))).filter(F.col(MEASURE[table]).isNotNull())


def coded_kept_rows(raw: DataFrame) -> DataFrame:
    """Introduction or schedule rows that reach the cleaned table, before copy removal."""
    return normalize_text_columns(with_year(coded_rows(raw)))


def dimension_rows(raw: DataFrame, table: str) -> DataFrame:
    """The rows that a dimension can be taken from: those of the cleaned table with copies, names not filled."""
    return _conform(kept_rows(raw, table) if table in MEASURE else coded_kept_rows(raw), table)


def country_names(raw: DataFrame, table: str) -> DataFrame:
    """Each code and name of a cleaned country-year extract, names filled, with the first kept row of each per file."""
    rows = normalize_text_columns(country_rows(raw).select("CODE", "NAME", MEASURE[table], *FILE_ORDER))
    kept = F.when(F.col(MEASURE[table]).isNotNull(), F.col(SRC_ROW))
    names = rows.groupBy("CODE", "NAME", SRC_FILE).agg(F.min(SRC_ROW).alias(SRC_ROW), F.min(kept).alias("_kept"))
    return fill_name_from_code(names).filter("_kept IS NOT NULL").select(
        F.col("CODE").alias("country_code"), F.col("NAME").alias("country_name"), SRC_FILE, F.col("_kept").alias(SRC_ROW)
    )


def _clean_country_year(raw: DataFrame, table: str, keep_copies: bool = False) -> DataFrame:
    df = normalize_text_columns(with_year(country_rows(raw)))
    df = fill_name_from_code(df)
    df = df.filter(F.col(MEASURE[table]).isNotNull())
    if table == "coverage_data":
        df = df.withColumn("COVERAGE", clip(F.col("COVERAGE"), 0, 100))
    return _conform(df if keep_copies else drop_exact_duplicates(df, file_ranks(raw)), table)


def clean_coverage(raw: DataFrame, keep_copies: bool = False) -> DataFrame:
    """Cleaned coverage rows, one per kept raw row, with its source file and row.

    ``keep_copies`` leaves exact copies in, for releases whose last row counts.
    """
    return _clean_country_year(raw, "coverage_data", keep_copies)


def clean_incidence(raw: DataFrame, keep_copies: bool = False) -> DataFrame:
    """Cleaned incidence-rate rows; rates keep their own denominator, never clipped. ``keep_copies`` as for coverage."""
    return _clean_country_year(raw, "incidence_rate_data", keep_copies)


def clean_reported_cases(raw: DataFrame) -> DataFrame:
    """Cleaned reported-case rows."""
    return _clean_country_year(raw, "reported_cases_data")


def coded_rows(raw: DataFrame, keep_uncoded: bool = False) -> DataFrame:
    """Introduction or schedule rows without the footer and with a (raw) country code, unless ``keep_uncoded``."""
    rows = drop_footer(raw, "ISO_3_CODE")
    return rows if keep_uncoded else rows.filter(F.col("ISO_3_CODE").isNotNull())


def clean_vaccine_introduction(raw: DataFrame, keep_uncoded: bool = False) -> DataFrame:
    """Cleaned yearly introduction status rows; INTRO normalised to 'Yes', 'No' or NULL.

    ``keep_uncoded`` leaves rows without a country code in, for jobs that recover it.
    """
    df = normalize_text_columns(with_year(coded_rows(raw, keep_uncoded)))
    df = df.withColumn("INTRO", title_domain(F.col("INTRO")))
    return _conform(drop_exact_duplicates(df, file_ranks(raw)), "vaccine_introduction_data")


def clean_vaccine_schedule(raw: DataFrame, keep_uncoded: bool = False) -> DataFrame:
    """Cleaned schedule rows; blank target group and age marked 'NOT_SPECIFIED', comments kept. ``keep_uncoded`` as above."""
    df = normalize_text_columns(with_year(coded_rows(raw, keep_uncoded)))
    df = df.fillna(NOT_SPECIFIED, subset=["TARGETPOP", "AGEADMINISTERED"])
    return _conform(drop_exact_duplicates(df, file_ranks(raw)), "vaccine_schedule_data")


@dataclass(frozen=True)
class Cleaned:
    """The five cleaned extracts (snake-case columns plus _src_file and _src_row)."""

    coverage: DataFrame
    incidence: DataFrame
    cases: DataFrame
    introduction: DataFrame
    schedule: DataFrame


def clean_all(raw: RawExtracts) -> Cleaned:
    """The whole cleaning job over the five extracts."""
    return Cleaned(
        coverage=clean_coverage(raw.coverage),
        incidence=clean_incidence(raw.incidence),
        cases=clean_reported_cases(raw.cases),
        introduction=clean_vaccine_introduction(raw.introduction),
        schedule=clean_vaccine_schedule(raw.schedule),
    )


def rollups_long(raw: RawExtracts) -> DataFrame:
    """All rollup rows of the three country-year extracts in one long table."""
    parts = []
    for table, df in (
        ("coverage_data", raw.coverage),
        ("incidence_rate_data", raw.incidence),
        ("reported_cases_data", raw.cases),
    ):
        parts.append(
            rollup_rows(df).select(
                F.lit(table).alias("table_name"),
                F.col("GROUP").alias("group_name"),
                F.col("CODE").alias("code"),
                F.col("NAME").alias("name"),
                F.col("YEAR").alias("year"),
                F.col(ITEM_CODE[table]).alias("item_code"),
                F.col(MEASURE[table]).alias("value"),
                *FILE_ORDER,
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
