"""Declared schemas of the raw extracts and of the star schema.

Raw extracts keep their upper-case spreadsheet headers; every measure is a
double and YEAR is still text. Each row carries its source workbook name and
spreadsheet row number so that file order survives distributed processing.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

SRC_FILE = "_src_file"
SRC_ROW = "_src_row"
FILE_ORDER = (SRC_FILE, SRC_ROW)


def _schema(text: list[str], double: list[str], order: list[str]) -> StructType:
    kinds = {c: StringType() for c in text} | {c: DoubleType() for c in double}
    fields = [StructField(c, kinds[c], True) for c in order]
    fields += [StructField(SRC_FILE, StringType(), True), StructField(SRC_ROW, LongType(), True)]
    return StructType(fields)


COVERAGE_COLUMNS = [
    "GROUP", "CODE", "NAME", "YEAR", "ANTIGEN", "ANTIGEN_DESCRIPTION",
    "COVERAGE_CATEGORY", "COVERAGE_CATEGORY_DESCRIPTION", "TARGET_NUMBER", "DOSES", "COVERAGE",
]
INCIDENCE_COLUMNS = [
    "GROUP", "CODE", "NAME", "YEAR", "DISEASE", "DISEASE_DESCRIPTION", "DENOMINATOR", "INCIDENCE_RATE",
]
CASES_COLUMNS = ["GROUP", "CODE", "NAME", "YEAR", "DISEASE", "DISEASE_DESCRIPTION", "CASES"]
INTRODUCTION_COLUMNS = ["ISO_3_CODE", "COUNTRYNAME", "WHO_REGION", "YEAR", "DESCRIPTION", "INTRO"]
SCHEDULE_COLUMNS = [
    "ISO_3_CODE", "COUNTRYNAME", "WHO_REGION", "YEAR", "VACCINECODE", "VACCINE_DESCRIPTION",
    "SCHEDULEROUNDS", "TARGETPOP", "TARGETPOP_DESCRIPTION", "GEOAREA", "AGEADMINISTERED", "SOURCECOMMENT",
]

RAW_SCHEMAS: dict[str, StructType] = {
    "coverage_data": _schema(
        [c for c in COVERAGE_COLUMNS if c not in ("TARGET_NUMBER", "DOSES", "COVERAGE")],
        ["TARGET_NUMBER", "DOSES", "COVERAGE"],
        COVERAGE_COLUMNS,
    ),
    "incidence_rate_data": _schema(
        [c for c in INCIDENCE_COLUMNS if c != "INCIDENCE_RATE"], ["INCIDENCE_RATE"], INCIDENCE_COLUMNS
    ),
    "reported_cases_data": _schema([c for c in CASES_COLUMNS if c != "CASES"], ["CASES"], CASES_COLUMNS),
    "vaccine_introduction_data": _schema(INTRODUCTION_COLUMNS, [], INTRODUCTION_COLUMNS),
    "vaccine_schedule_data": _schema(
        [c for c in SCHEDULE_COLUMNS if c != "SCHEDULEROUNDS"], ["SCHEDULEROUNDS"], SCHEDULE_COLUMNS
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Key column of each extract: the footer row ("Created: <timestamp> UTC") sits in it.
FOOTER_KEY = {
    "coverage_data": "GROUP",
    "incidence_rate_data": "GROUP",
    "reported_cases_data": "GROUP",
    "vaccine_introduction_data": "ISO_3_CODE",
    "vaccine_schedule_data": "ISO_3_CODE",
}

# Outcome measure of each country-year extract; rows without it are dropped.
MEASURE = {
    "coverage_data": "COVERAGE",
    "incidence_rate_data": "INCIDENCE_RATE",
    "reported_cases_data": "CASES",
}

# Item code of each country-year extract (antigen or disease).
ITEM_CODE = {
    "coverage_data": "ANTIGEN",
    "incidence_rate_data": "DISEASE",
    "reported_cases_data": "DISEASE",
}


def data_columns(table: str) -> list[str]:
    """Data columns of a raw extract, without the source bookkeeping columns."""
    return [f.name for f in RAW_SCHEMAS[table].fields if f.name not in FILE_ORDER]


# Star schema: (column, Spark type, NOT NULL). The first column is the primary key.
STAR_COLUMNS: dict[str, list[tuple[str, object, bool]]] = {
    "dim_country": [
        ("country_code", StringType(), True),
        ("country_name", StringType(), True),
        ("who_region", StringType(), False),
    ],
    "dim_antigen": [
        ("antigen_code", StringType(), True),
        ("antigen_description", StringType(), True),
    ],
    "dim_disease": [
        ("disease_code", StringType(), True),
        ("disease_description", StringType(), True),
    ],
    "dim_vaccine": [
        ("vaccine_code", StringType(), True),
        ("vaccine_description", StringType(), True),
    ],
    "fact_coverage": [
        ("coverage_id", LongType(), True),
        ("country_code", StringType(), True),
        ("year", IntegerType(), True),
        ("antigen_code", StringType(), True),
        ("coverage_category", StringType(), False),
        ("coverage_category_description", StringType(), False),
        ("target_number", LongType(), False),
        ("doses", LongType(), False),
        ("coverage", DoubleType(), False),
    ],
    "fact_incidence": [
        ("incidence_id", LongType(), True),
        ("country_code", StringType(), True),
        ("year", IntegerType(), True),
        ("disease_code", StringType(), True),
        ("denominator", StringType(), False),
        ("incidence_rate", DoubleType(), False),
    ],
    "fact_reported_cases": [
        ("case_id", LongType(), True),
        ("country_code", StringType(), True),
        ("year", IntegerType(), True),
        ("disease_code", StringType(), True),
        ("cases", LongType(), False),
    ],
    "fact_vaccine_introduction": [
        ("intro_id", LongType(), True),
        ("country_code", StringType(), True),
        ("year", IntegerType(), True),
        ("vaccine_description", StringType(), True),
        ("introduced", StringType(), False),
    ],
    "fact_vaccine_schedule": [
        ("schedule_id", LongType(), True),
        ("country_code", StringType(), True),
        ("year", IntegerType(), True),
        ("vaccine_code", StringType(), True),
        ("schedule_rounds", DoubleType(), False),
        ("target_pop", StringType(), False),
        ("target_pop_description", StringType(), False),
        ("geoarea", StringType(), False),
        ("age_administered", StringType(), False),
        ("source_comment", StringType(), False),
    ],
}

STAR_TABLES = tuple(STAR_COLUMNS)

# Declared text lengths of the warehouse DDL, in characters.
TEXT_LENGTH = {
    "country_code": 3,
    "country_name": 150,
    "who_region": 10,
    "antigen_code": 30,
    "disease_code": 30,
    "vaccine_code": 30,
    "antigen_description": 255,
    "disease_description": 255,
    "vaccine_description": 255,
    "coverage_category_description": 255,
    "target_pop_description": 255,
    "coverage_category": 20,
    "introduced": 3,
    "source_comment": 500,
}
DEFAULT_TEXT_LENGTH = 60

# Foreign keys: fact column -> (dimension, dimension column).
FOREIGN_KEYS = {
    "fact_coverage": [("country_code", "dim_country"), ("antigen_code", "dim_antigen")],
    "fact_incidence": [("country_code", "dim_country"), ("disease_code", "dim_disease")],
    "fact_reported_cases": [("country_code", "dim_country"), ("disease_code", "dim_disease")],
    "fact_vaccine_introduction": [("country_code", "dim_country")],
    "fact_vaccine_schedule": [("country_code", "dim_country"), ("vaccine_code", "dim_vaccine")],
}

ROLLUP_TABLES = {
    "coverage_data": "aggregate_coverage_rollups",
    "incidence_rate_data": "aggregate_incidence_rollups",
    "reported_cases_data": "aggregate_cases_rollups",
}


def star_schema(table: str) -> StructType:
    """Spark schema of a star table (all fields nullable; NOT NULL is checked, not declared)."""
    return StructType([StructField(c, t, True) for c, t, _ in STAR_COLUMNS[table]])
