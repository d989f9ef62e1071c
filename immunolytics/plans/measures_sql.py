"""DuckDB restatements (SQL) of the dashboard measures, over the star CTEs."""

from __future__ import annotations

from immunolytics.plans.star_sql import star_query

_COV = """cov AS (
  SELECT fc.*, c.who_region FROM fact_coverage fc JOIN dim_country c ON c.country_code = fc.country_code
  WHERE fc.year IS NOT NULL
)"""

COVERAGE_MEASURES_SQL = star_query("""
SELECT coalesce(w.year, a.year) AS year, CASE WHEN w.year IS NOT NULL THEN w.who_region ELSE a.who_region END AS who_region,
       w.avg_coverage, coalesce(w.countries_below_80, 0) AS countries_below_80,
       a.total_doses, a.total_target,
       CAST(a.total_doses AS DOUBLE) / NULLIF(CAST(a.total_target AS DOUBLE), 0) AS share_of_target
FROM (
  SELECT year, who_region, AVG(coverage) AS avg_coverage,
         COUNT(DISTINCT CASE WHEN coverage < 80 THEN country_code END) AS countries_below_80
  FROM cov WHERE coverage_category = 'WUENIC' GROUP BY year, who_region
) w
FULL OUTER JOIN (
  SELECT year, who_region, CAST(SUM(doses) AS BIGINT) AS total_doses, CAST(SUM(target_number) AS BIGINT) AS total_target
  FROM cov WHERE coverage_category = 'ADMIN' GROUP BY year, who_region
) a ON a.year = w.year AND a.who_region IS NOT DISTINCT FROM w.who_region
""", _COV)

DISEASE_MEASURES_SQL = star_query("""
SELECT coalesce(k.year, i.year) AS year,
       CASE WHEN k.year IS NOT NULL THEN k.who_region ELSE i.who_region END AS who_region,
       CASE WHEN k.year IS NOT NULL THEN k.disease_code ELSE i.disease_code END AS disease_code,
       k.total_cases, i.avg_incidence
FROM (
  SELECT rc.year, c.who_region, rc.disease_code, CAST(SUM(rc.cases) AS BIGINT) AS total_cases
  FROM fact_reported_cases rc JOIN dim_country c ON c.country_code = rc.country_code
  WHERE rc.year IS NOT NULL GROUP BY rc.year, c.who_region, rc.disease_code
) k
FULL OUTER JOIN (
  SELECT fi.year, c.who_region, fi.disease_code, AVG(fi.incidence_rate) AS avg_incidence
  FROM fact_incidence fi JOIN dim_country c ON c.country_code = fi.country_code
  WHERE fi.year IS NOT NULL GROUP BY fi.year, c.who_region, fi.disease_code
) i ON i.year = k.year AND i.who_region IS NOT DISTINCT FROM k.who_region
   AND i.disease_code IS NOT DISTINCT FROM k.disease_code
""")

_YEARLY = """yearly AS (
  SELECT year, AVG(coverage) AS avg_coverage FROM wuenic WHERE year IS NOT NULL GROUP BY year
),
yoy AS (
  SELECT y.year, y.avg_coverage, y.avg_coverage - p.avg_coverage AS yoy_change
  FROM yearly y LEFT JOIN yearly p ON p.year = y.year - 1
)"""

YOY_COVERAGE_CHANGE_SQL = star_query("SELECT * FROM yoy", _YEARLY)

OVERVIEW_KPIS_SQL = star_query("""
SELECT b.year AS latest_year, b.avg_coverage, k.total_cases, b.countries_below_80, y.yoy_change
FROM (
  SELECT year, AVG(coverage) AS avg_coverage, COUNT(DISTINCT CASE WHEN coverage < 80 THEN country_code END) AS countries_below_80
  FROM wuenic WHERE year = (SELECT l FROM latest_wuenic_year) GROUP BY year
) b
LEFT JOIN (SELECT year, CAST(SUM(cases) AS BIGINT) AS total_cases FROM fact_reported_cases GROUP BY year) k ON k.year = b.year
LEFT JOIN yoy y ON y.year = b.year
""", _YEARLY)

COUNTRY_MAP_SQL = star_query("""
SELECT a.country_code, c.country_name, (SELECT l FROM latest_wuenic_year) AS year, a.avg_coverage, i.avg_incidence
FROM (SELECT country_code, AVG(coverage) AS avg_coverage FROM wuenic
      WHERE antigen_code = 'DTPCV3' AND year = (SELECT l FROM latest_wuenic_year) GROUP BY country_code) a
JOIN dim_country c ON c.country_code = a.country_code
LEFT JOIN (SELECT country_code, AVG(incidence_rate) AS avg_incidence FROM fact_incidence
      WHERE disease_code = 'MEASLES' AND year = (SELECT l FROM latest_wuenic_year) GROUP BY country_code) i
  ON i.country_code = a.country_code
""")

REGIONS_VS_TARGET_SQL = star_query("""
SELECT c.who_region, AVG(w.coverage) AS avg_coverage, COUNT(DISTINCT w.country_code) AS n_countries,
       95.0::DOUBLE AS target, 95.0 - AVG(w.coverage) AS gap
FROM wuenic w JOIN dim_country c ON c.country_code = w.country_code
WHERE w.antigen_code = 'DTPCV3' AND w.year = (SELECT l FROM latest_wuenic_year)
GROUP BY c.who_region ORDER BY avg_coverage
""")

COUNTRY_DROPOFF_SQL = star_query("""
SELECT country_code, country_name, mean_dtpcv1, mean_dtpcv3, mean_dtpcv1 - mean_dtpcv3 AS dropoff_pp FROM (
  SELECT w.country_code, c.country_name,
         AVG(CASE WHEN w.antigen_code = 'DTPCV1' THEN w.coverage END) AS mean_dtpcv1,
         AVG(CASE WHEN w.antigen_code = 'DTPCV3' THEN w.coverage END) AS mean_dtpcv3
  FROM wuenic w JOIN dim_country c ON c.country_code = w.country_code
  GROUP BY w.country_code, c.country_name
) WHERE mean_dtpcv1 IS NOT NULL AND mean_dtpcv3 IS NOT NULL
ORDER BY dropoff_pp DESC
""")

SCHEDULE_DETAIL_SQL = star_query("""
SELECT s.schedule_id, s.country_code, c.country_name, s.vaccine_code, v.vaccine_description, s.year,
       s.schedule_rounds, s.target_pop, s.target_pop_description, s.age_administered, s.geoarea
FROM fact_vaccine_schedule s
JOIN dim_country c ON c.country_code = s.country_code
JOIN dim_vaccine v ON v.vaccine_code = s.vaccine_code
""")

DASHBOARD_CARDS_SQL = star_query("""
, known AS (SELECT f.*, who_region FROM fact_coverage f JOIN dim_country USING (country_code) WHERE year IS NOT NULL),
choices AS (
  SELECT year, who_region, false AS everyone FROM (SELECT DISTINCT year FROM known WHERE coverage_category = 'WUENIC'),
         (SELECT DISTINCT who_region FROM dim_country WHERE who_region IS NOT NULL)
  UNION ALL SELECT DISTINCT year, NULL, true FROM known WHERE coverage_category = 'WUENIC'),
estimates AS (
  SELECT c.year, c.who_region, AVG(coverage) AS avg_coverage, COUNT(DISTINCT CASE WHEN coverage < 80 THEN country_code END) AS low
  FROM choices c JOIN known k ON k.year = c.year AND k.coverage_category = 'WUENIC' AND (c.everyone OR k.who_region = c.who_region) GROUP BY ALL),
reached AS (
  SELECT c.year, c.who_region, 100.0 * SUM(doses) / SUM(target_number) AS pct
  FROM choices c JOIN known k ON k.year = c.year AND k.coverage_category = 'ADMIN' AND (c.everyone OR k.who_region = c.who_region)
  WHERE antigen_code = 'DTPCV3' AND target_number > 0 GROUP BY ALL),
reported AS (
  SELECT c.year, c.who_region, SUM(cases) AS cases
  FROM choices c JOIN fact_reported_cases r ON r.year = c.year JOIN dim_country d USING (country_code)
  WHERE c.everyone OR d.who_region = c.who_region GROUP BY ALL),
pertussis AS (
  SELECT *, MEDIAN(incidence_rate) OVER (PARTITION BY year) AS middle FROM fact_incidence WHERE disease_code = 'PERTUSSIS' AND year IS NOT NULL),
ill AS (
  SELECT c.year, c.who_region, COUNT(DISTINCT k.country_code) AS high
  FROM choices c JOIN known k ON k.year = c.year AND k.coverage_category = 'WUENIC' AND (c.everyone OR k.who_region = c.who_region)
  JOIN pertussis p ON p.year = k.year AND p.country_code = k.country_code
  WHERE k.antigen_code = 'DTPCV3' AND k.coverage >= 90 AND p.incidence_rate > p.middle GROUP BY ALL)
SELECT c.year, c.who_region, e.avg_coverage, e.avg_coverage - b.avg_coverage AS yoy_change, r.cases AS total_cases,
       COALESCE(e.low, 0) AS countries_below_80, t.pct AS pct_target, COALESCE(i.high, 0) AS high_incidence_countries
FROM choices c
LEFT JOIN estimates e ON e.year = c.year AND e.who_region IS NOT DISTINCT FROM c.who_region
LEFT JOIN estimates b ON b.year = c.year - 1 AND b.who_region IS NOT DISTINCT FROM c.who_region
LEFT JOIN reported r ON r.year = c.year AND r.who_region IS NOT DISTINCT FROM c.who_region
LEFT JOIN reached t ON t.year = c.year AND t.who_region IS NOT DISTINCT FROM c.who_region
LEFT JOIN ill i ON i.year = c.year AND i.who_region IS NOT DISTINCT FROM c.who_region
""")

COVERAGE_FORECAST_2030_SQL = star_query("""
SELECT country_code, antigen_code, n_years, slope, intercept, p AS predicted_2030, p >= 95 AS meets_target FROM (
  SELECT *, CASE WHEN intercept + slope * 2030 < 0 THEN 0.0 WHEN intercept + slope * 2030 > 100 THEN 100.0
                 ELSE intercept + slope * 2030 END AS p
  FROM (
    SELECT country_code, antigen_code, CAST(COUNT(*) AS INTEGER) AS n_years,
           regr_slope(y, CAST(year AS DOUBLE)) AS slope, regr_intercept(y, CAST(year AS DOUBLE)) AS intercept
    FROM (SELECT country_code, antigen_code, year, AVG(coverage) AS y FROM wuenic
          WHERE country_code IS NOT NULL AND antigen_code IS NOT NULL AND year IS NOT NULL
          GROUP BY country_code, antigen_code, year)
    GROUP BY country_code, antigen_code HAVING COUNT(*) >= 5
  )
)
""")
