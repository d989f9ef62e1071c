"""The analytical workload as catalog views, so that any session can query each analysis by its name.

The views stand on the catalog names of the star tables. When a load publishes
new tables, the same views return the new results. Means are taken in decimals
before rounding, as in :mod:`immunolytics.plans.analyses`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from immunolytics.operators.concurrent import run_all
from immunolytics.plans.star import Star
from immunolytics.sources.warehouse import publish, write_version


def _mean(value: str, digits: int, name: str) -> str:
    return f"CAST(ROUND(AVG(CAST({value} AS DECIMAL(28, 10))), {digits}) AS DOUBLE) AS {name}"


def _yearly(condition: str, name: str) -> str:
    return f"SELECT year, {_mean('coverage', 2, name)} FROM fact_coverage WHERE {condition} GROUP BY year"


LATEST = "year = (SELECT MAX(year) FROM fact_coverage)"

#: One SELECT over the star tables per analysis.
ANALYSES = {
    "coverage_vs_incidence": """
        WITH dtp AS (SELECT country_code, year, coverage AS dtpcv3_coverage FROM fact_coverage WHERE antigen_code = 'DTPCV3'),
             pertussis AS (SELECT country_code, year, incidence_rate AS pertussis_incidence FROM fact_incidence WHERE disease_code = 'PERTUSSIS')
        SELECT * FROM dtp JOIN pertussis USING (country_code, year)""",
    "dose_dropoff": """
        WITH dose1 AS (SELECT country_code, year, coverage AS dose1_coverage FROM fact_coverage WHERE antigen_code = 'DTPCV1'),
             dose3 AS (SELECT country_code, year, coverage AS dose3_coverage FROM fact_coverage WHERE antigen_code = 'DTPCV3')
        SELECT *, CAST(ROUND(CAST(dose1_coverage AS DECIMAL(28, 10)) - CAST(dose3_coverage AS DECIMAL(28, 10)), 2) AS DOUBLE) AS drop_off_pp
        FROM dose1 JOIN dose3 USING (country_code, year)""",
    "booster_trend": _yearly("antigen_code = 'DIPHCV4'", "avg_booster_coverage"),
    "coverage_by_target_size": """
        SELECT country_code, year, target_number, coverage FROM fact_coverage
        WHERE target_number IS NOT NULL AND antigen_code = 'DTPCV3'""",
    "incidence_despite_coverage": """
        WITH covered AS (SELECT country_code, year, coverage AS coverage_pct FROM fact_coverage WHERE antigen_code = 'DTPCV3' AND coverage >= 90),
             ill AS (SELECT country_code, year, incidence_rate FROM fact_incidence WHERE disease_code = 'PERTUSSIS' AND incidence_rate > 0)
        SELECT country_code, country_name, year, coverage_pct, incidence_rate
        FROM covered JOIN ill USING (country_code, year) JOIN dim_country USING (country_code)""",
    "cases_around_introduction": """
        WITH started AS (
            SELECT country_code, vaccine_description, year AS intro_year, EXPLODE(SEQUENCE(year - 5, year + 5)) AS case_year
            FROM fact_vaccine_introduction WHERE introduced = 'Yes' AND year IS NOT NULL),
             reported AS (SELECT country_code, year AS case_year, disease_code, cases FROM fact_reported_cases)
        SELECT country_code, vaccine_description, intro_year, case_year, disease_code, cases, case_year - intro_year AS years_since_introduction
        FROM started JOIN reported USING (country_code, case_year)""",
    "cases_first_vs_last": """
        WITH yearly AS (
            SELECT disease_code, country_code, year, SUM(cases) AS cases FROM fact_reported_cases
            WHERE disease_code IS NOT NULL AND country_code IS NOT NULL GROUP BY ALL),
             bounded AS (
            SELECT *, MIN(year) OVER pair AS first_year, MAX(year) OVER pair AS last_year FROM yearly
            WINDOW pair AS (PARTITION BY disease_code, country_code))
        SELECT disease_code, SUM(IF(year = first_year, cases, 0)) AS cases_first_year, SUM(IF(year = last_year, cases, 0)) AS cases_last_year
        FROM bounded GROUP BY disease_code""",
    "pct_target_covered": f"""
        SELECT antigen_code, ROUND(TRY_DIVIDE(100.0D * SUM(doses), CAST(SUM(target_number) AS DOUBLE)), 2) AS pct_target_covered
        FROM fact_coverage WHERE target_number > 0 AND {LATEST} GROUP BY antigen_code""",
    "introduction_timeline": f"""
        SELECT who_region, vaccine_description, MIN(year) AS earliest_intro, MAX(year) AS latest_intro, {_mean('year', 1, 'avg_intro_year')}
        FROM fact_vaccine_introduction JOIN dim_country USING (country_code)
        WHERE introduced = 'Yes' GROUP BY who_region, vaccine_description""",
    "low_coverage_despite_availability": """
        WITH available AS (
            SELECT country_code, year AS intro_year, COUNT(*) AS vaccines FROM fact_vaccine_introduction WHERE introduced = 'Yes' GROUP BY ALL),
             low AS (SELECT * FROM fact_coverage WHERE coverage < 50),
             by_then AS (
            SELECT country_code, year, SUM(vaccines) AS vaccines
            FROM (SELECT DISTINCT country_code, year FROM low) JOIN available USING (country_code) WHERE intro_year <= year GROUP BY ALL)
        SELECT country_name, who_region, antigen_code, year, coverage
        FROM low JOIN by_then USING (country_code, year) JOIN dim_country USING (country_code) LATERAL VIEW EXPLODE(SEQUENCE(1, vaccines)) AS each""",
    "priority_gaps": f"""
        SELECT who_region, antigen_code, {_mean('coverage', 2, 'avg_coverage')} FROM fact_coverage JOIN dim_country USING (country_code)
        WHERE antigen_code IN ('BCG', 'HEPB3') AND {LATEST} GROUP BY who_region, antigen_code""",
    "incidence_by_region": f"""
        SELECT who_region, disease_code, {_mean('incidence_rate', 3, 'avg_incidence')}
        FROM fact_incidence JOIN dim_country USING (country_code) GROUP BY who_region, disease_code""",
    "regional_coverage": f"""
        SELECT who_region, {_mean('coverage', 2, 'avg_coverage')}, COUNT(DISTINCT country_code) AS n_countries
        FROM fact_coverage JOIN dim_country USING (country_code) WHERE antigen_code = 'DTPCV3' AND {LATEST} GROUP BY who_region""",
    "campaign_trend": _yearly("antigen_code = 'MCV1'", "avg_measles_coverage"),
    "target_progress": _yearly("antigen_code ILIKE '%MCV1%'", "avg_measles_coverage"),
}


def create_views(spark: SparkSession, database: str) -> None:
    """Give each analysis its lasting name in ``database``, beside the star tables that it reads."""
    before = spark.catalog.currentDatabase()
    spark.sql(f"USE {database}")
    try:
        for name, query in ANALYSES.items():
            spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
    finally:
        spark.sql(f"USE {before}")


def reader_session(spark: SparkSession) -> SparkSession:
    """Another session, which broadcasts a table for a join only once its true size is known to be small.

    The files of these tables are many times smaller than their rows. Judged by its
    files, a fact of many millions of rows would be sent through the driver.
    """
    other = spark.newSession()
    limit = other.conf.get("spark.sql.autoBroadcastJoinThreshold")
    other.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", limit)
    other.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return other


def publish_analyses(star: Star, database: str) -> DataFrame:
    """Publish the star's tables and the analyses over them, then query each by name from another session.

    Returns ``analysis``, ``n_rows`` and ``n_columns``, with a row for analyses without rows too.
    """
    spark = star.fact_coverage.sparkSession
    publish(spark, database, write_version(spark, database, star.tables()))
    create_views(spark, database)
    other = reader_session(spark)

    def size(name: str) -> tuple[str, int, int]:
        found = other.sql(f"SELECT * FROM {database}.{name}")
        return name, found.count(), len(found.columns)

    return spark.createDataFrame(run_all((lambda n=name: size(n)) for name in ANALYSES), "analysis string, n_rows bigint, n_columns int")
