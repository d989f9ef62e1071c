"""DuckDB restatements (SQL) of the cleaned extracts and the star schema.

These statements restate the cleaning rules declaratively over the raw
extract tables registered as views under their own names (coverage_data,
incidence_rate_data, ...). Tests run them in DuckDB and compare with the Spark
jobs. ``STAR_CTES`` is a chain of common table expressions; ``star_query``
appends a final SELECT that may read any of them.
"""

from __future__ import annotations

from immunolytics.functions.text import WHITESPACE


def _n(col: str) -> str:
    s = f"trim({col}, '{WHITESPACE}')"
    return f"CASE WHEN {s} IN ('nan', 'None') THEN NULL ELSE {s} END"


def _y(col: str) -> str:
    d = f"TRY_CAST({col} AS DOUBLE)"
    return f"CASE WHEN {d} = floor({d}) AND {d} BETWEEN -2147483648 AND 2147483647 THEN CAST({d} AS INTEGER) END"


def rnd(expr: str, digits: int) -> str:
    """Round half away from zero on the decimal form of a double, as Spark's ROUND does."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 12)), {digits}) AS DOUBLE)"


def exact_mean(expr: str, digits: int) -> str:
    """Mean from an exact decimal sum, rounded like Spark's ROUND of a decimal average."""
    return rnd(f"CAST(SUM(CAST({expr} AS DECIMAL(28, 10))) AS DOUBLE) / COUNT({expr})", digits)


def exact_difference(a: str, b: str, digits: int) -> str:
    return rnd(f"CAST(CAST({a} AS DECIMAL(28, 10)) - CAST({b} AS DECIMAL(28, 10)) AS DOUBLE)", digits)


_FOOTER = "NOT coalesce(starts_with({k}, 'Created:'), false)"


def _country_year(raw: str, text: list[str], num: list[str], measure: str, renames: dict[str, str], clip: bool) -> str:
    sel = ", ".join([_n('"GROUP"') + ' AS "GROUP"'] + [f"{_n(c)} AS {c}" for c in text] + [f"{_y('YEAR')} AS YEAR"] + num)
    keys = ", ".join(['"GROUP"'] + text + ["YEAR"] + num)
    m = f"CASE WHEN {measure} < 0 THEN 0.0 WHEN {measure} > 100 THEN 100.0 ELSE {measure} END" if clip else measure
    out = ", ".join(f"{src} AS {dst}" for src, dst in renames.items())
    return f"""(
  WITH c AS (
    SELECT {sel}, _src_file, _src_row FROM {raw}
    WHERE {_FOOTER.format(k='"GROUP"')} AND "GROUP" = 'COUNTRIES'
  ), f AS (
    SELECT * REPLACE (CASE WHEN CODE IS NULL THEN NAME ELSE coalesce(NAME, first_value(NAME IGNORE NULLS) OVER (
      PARTITION BY CODE ORDER BY _src_file, _src_row ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) END AS NAME)
    FROM c
  ), m AS (
    SELECT * REPLACE ({m} AS {measure}) FROM f WHERE {measure} IS NOT NULL
  ), d AS (
    SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY _src_file, _src_row) = 1
  )
  SELECT {out}, _src_file, _src_row FROM d
)"""


def _coded(raw: str, text: list[str], num: list[str], renames: dict[str, str], extra: dict[str, str]) -> str:
    cols = []
    for c in text:
        e = extra.get(c, "{}").format(_n(c))
        cols.append(f"{e} AS {c}")
    sel = ", ".join(cols + [f"{_y('YEAR')} AS YEAR"] + num)
    keys = ", ".join(text + ["YEAR"] + num)
    out = ", ".join(f"{src} AS {dst}" for src, dst in renames.items())
    return f"""(
  WITH c AS (
    SELECT {sel}, _src_file, _src_row FROM {raw}
    WHERE {_FOOTER.format(k='ISO_3_CODE')} AND ISO_3_CODE IS NOT NULL
  ), d AS (
    SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY _src_file, _src_row) = 1
  )
  SELECT {out}, _src_file, _src_row FROM d
)"""


CLEAN_COVERAGE_SQL = _country_year(
    "coverage_data",
    ["CODE", "NAME", "ANTIGEN", "ANTIGEN_DESCRIPTION", "COVERAGE_CATEGORY", "COVERAGE_CATEGORY_DESCRIPTION"],
    ["TARGET_NUMBER", "DOSES", "COVERAGE"],
    "COVERAGE",
    {
        "CODE": "country_code", "NAME": "country_name", "YEAR": "year", "ANTIGEN": "antigen_code",
        "ANTIGEN_DESCRIPTION": "antigen_description", "COVERAGE_CATEGORY": "coverage_category",
        "COVERAGE_CATEGORY_DESCRIPTION": "coverage_category_description", "TARGET_NUMBER": "target_number",
        "DOSES": "doses", "COVERAGE": "coverage",
    },
    clip=True,
)

CLEAN_INCIDENCE_SQL = _country_year(
    "incidence_rate_data",
    ["CODE", "NAME", "DISEASE", "DISEASE_DESCRIPTION", "DENOMINATOR"],
    ["INCIDENCE_RATE"],
    "INCIDENCE_RATE",
    {
        "CODE": "country_code", "NAME": "country_name", "YEAR": "year", "DISEASE": "disease_code",
        "DISEASE_DESCRIPTION": "disease_description", "DENOMINATOR": "denominator",
        "INCIDENCE_RATE": "incidence_rate",
    },
    clip=False,
)

CLEAN_REPORTED_CASES_SQL = _country_year(
    "reported_cases_data",
    ["CODE", "NAME", "DISEASE", "DISEASE_DESCRIPTION"],
    ["CASES"],
    "CASES",
    {
        "CODE": "country_code", "NAME": "country_name", "YEAR": "year", "DISEASE": "disease_code",
        "DISEASE_DESCRIPTION": "disease_description", "CASES": "cases",
    },
    clip=False,
)

CLEAN_VACCINE_INTRODUCTION_SQL = _coded(
    "vaccine_introduction_data",
    ["ISO_3_CODE", "COUNTRYNAME", "WHO_REGION", "DESCRIPTION", "INTRO"],
    [],
    {
        "ISO_3_CODE": "country_code", "COUNTRYNAME": "country_name", "WHO_REGION": "who_region",
        "YEAR": "year", "DESCRIPTION": "vaccine_description", "INTRO": "introduced",
    },
    {"INTRO": "CASE WHEN lower({0}) = 'yes' THEN 'Yes' WHEN lower({0}) = 'no' THEN 'No' END"},
)

CLEAN_VACCINE_SCHEDULE_SQL = _coded(
    "vaccine_schedule_data",
    ["ISO_3_CODE", "COUNTRYNAME", "WHO_REGION", "VACCINECODE", "VACCINE_DESCRIPTION", "TARGETPOP",
     "TARGETPOP_DESCRIPTION", "GEOAREA", "AGEADMINISTERED", "SOURCECOMMENT"],
    ["SCHEDULEROUNDS"],
    {
        "ISO_3_CODE": "country_code", "COUNTRYNAME": "country_name", "WHO_REGION": "who_region",
        "YEAR": "year", "VACCINECODE": "vaccine_code", "VACCINE_DESCRIPTION": "vaccine_description",
        "SCHEDULEROUNDS": "schedule_rounds", "TARGETPOP": "target_pop",
        "TARGETPOP_DESCRIPTION": "target_pop_description", "GEOAREA": "geoarea",
        "AGEADMINISTERED": "age_administered", "SOURCECOMMENT": "source_comment",
    },
    {"TARGETPOP": "coalesce({0}, 'NOT_SPECIFIED')", "AGEADMINISTERED": "coalesce({0}, 'NOT_SPECIFIED')"},
)

_FIRST = "QUALIFY row_number() OVER (PARTITION BY {k} ORDER BY p, _src_file, _src_row) = 1"

STAR_CTES = f"""
clean_coverage AS {CLEAN_COVERAGE_SQL},
clean_incidence AS {CLEAN_INCIDENCE_SQL},
clean_reported_cases AS {CLEAN_REPORTED_CASES_SQL},
clean_vaccine_introduction AS {CLEAN_VACCINE_INTRODUCTION_SQL},
clean_vaccine_schedule AS {CLEAN_VACCINE_SCHEDULE_SQL},
country_names AS (
  SELECT country_code, country_name FROM (
    SELECT country_code, country_name, 0 AS p, _src_file, _src_row FROM clean_coverage
    UNION ALL SELECT country_code, country_name, 1, _src_file, _src_row FROM clean_incidence
    UNION ALL SELECT country_code, country_name, 2, _src_file, _src_row FROM clean_reported_cases
  ) {_FIRST.format(k='country_code')}
),
country_regions AS (
  SELECT country_code, who_region FROM (
    SELECT country_code, who_region, 0 AS p, _src_file, _src_row FROM clean_vaccine_introduction
    UNION ALL SELECT country_code, who_region, 1, _src_file, _src_row FROM clean_vaccine_schedule
  ) {_FIRST.format(k='country_code')}
),
dim_country AS (
  SELECT n.country_code, n.country_name, r.who_region
  FROM country_names n LEFT JOIN country_regions r ON r.country_code = n.country_code
),
dim_antigen AS (
  SELECT DISTINCT antigen_code, antigen_description FROM clean_coverage WHERE antigen_code IS NOT NULL
),
dim_disease AS (
  SELECT disease_code, disease_description FROM (
    SELECT disease_code, disease_description, 0 AS p, _src_file, _src_row FROM clean_incidence
    UNION ALL SELECT disease_code, disease_description, 1, _src_file, _src_row FROM clean_reported_cases
  ) WHERE disease_code IS NOT NULL {_FIRST.format(k='disease_code')}
),
dim_vaccine AS (
  SELECT DISTINCT vaccine_code, vaccine_description FROM clean_vaccine_schedule WHERE vaccine_code IS NOT NULL
),
fact_coverage AS (
  SELECT row_number() OVER (ORDER BY _src_file, _src_row) AS coverage_id, country_code, year, antigen_code,
         coverage_category, coverage_category_description, CAST(round(target_number) AS BIGINT) AS target_number,
         CAST(round(doses) AS BIGINT) AS doses, coverage
  FROM clean_coverage
),
fact_incidence AS (
  SELECT row_number() OVER (ORDER BY _src_file, _src_row) AS incidence_id, country_code, year, disease_code,
         denominator, incidence_rate
  FROM clean_incidence
),
fact_reported_cases AS (
  SELECT row_number() OVER (ORDER BY _src_file, _src_row) AS case_id, country_code, year, disease_code,
         CAST(round(cases) AS BIGINT) AS cases
  FROM clean_reported_cases
),
fact_vaccine_introduction AS (
  SELECT row_number() OVER (ORDER BY _src_file, _src_row) AS intro_id, country_code, year, vaccine_description,
         introduced
  FROM clean_vaccine_introduction
),
fact_vaccine_schedule AS (
  SELECT row_number() OVER (ORDER BY _src_file, _src_row) AS schedule_id, country_code, year, vaccine_code,
         schedule_rounds, target_pop, target_pop_description, geoarea, age_administered, source_comment
  FROM clean_vaccine_schedule
),
wuenic AS (SELECT * FROM fact_coverage WHERE coverage_category = 'WUENIC'),
latest_year AS (SELECT max(year) AS l FROM fact_coverage),
latest_wuenic_year AS (SELECT max(year) AS l FROM wuenic)
"""


def star_query(body: str, ctes: str = "") -> str:
    """A full statement: the star CTEs, optional extra CTEs, then ``body``."""
    extra = f",\n{ctes}" if ctes else ""
    return f"WITH {STAR_CTES}{extra}\n{body}"


CLEAN_COVERAGE_QUERY_SQL = star_query("SELECT * FROM clean_coverage")
CLEAN_INCIDENCE_QUERY_SQL = star_query("SELECT * FROM clean_incidence")
CLEAN_REPORTED_CASES_QUERY_SQL = star_query("SELECT * FROM clean_reported_cases")
CLEAN_VACCINE_INTRODUCTION_QUERY_SQL = star_query("SELECT * FROM clean_vaccine_introduction")
CLEAN_VACCINE_SCHEDULE_QUERY_SQL = star_query("SELECT * FROM clean_vaccine_schedule")
DIM_COUNTRY_SQL = star_query("SELECT * FROM dim_country")
DIM_ANTIGEN_SQL = star_query("SELECT * FROM dim_antigen")
DIM_DISEASE_SQL = star_query("SELECT * FROM dim_disease")
DIM_VACCINE_SQL = star_query("SELECT * FROM dim_vaccine")
FACT_COVERAGE_SQL = star_query("SELECT * FROM fact_coverage")
FACT_INCIDENCE_SQL = star_query("SELECT * FROM fact_incidence")
FACT_REPORTED_CASES_SQL = star_query("SELECT * FROM fact_reported_cases")
FACT_VACCINE_INTRODUCTION_SQL = star_query("SELECT * FROM fact_vaccine_introduction")
FACT_VACCINE_SCHEDULE_SQL = star_query("SELECT * FROM fact_vaccine_schedule")
