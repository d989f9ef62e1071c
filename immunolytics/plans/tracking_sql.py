"""DuckDB restatements (SQL) of the questions tracked over the years, over the star CTEs."""

from __future__ import annotations

from immunolytics.plans.star_sql import star_query

FORECAST_ACCURACY_SQL = star_query("""
SELECT antigen_code, horizon, COUNT(*) AS n_forecasts, AVG(ABS(least(greatest(trend, 0), 100) - actual)) AS mae_trend,
       AVG(ABS(last - actual)) AS mae_last, AVG(least(greatest(trend, 0), 100) - actual) AS bias_trend
FROM (
  SELECT o.antigen_code, f.year - o.year AS horizon, o.start + o.slope * f.year AS trend, o.last, f.y AS actual
  FROM (
    SELECT a.country_code, a.antigen_code, a.year, a.y AS last, regr_slope(b.y, b.year) AS slope, regr_intercept(b.y, b.year) AS start
    FROM yearly a JOIN yearly b ON b.country_code = a.country_code AND b.antigen_code = a.antigen_code AND b.year <= a.year
    GROUP BY ALL HAVING COUNT(*) >= 5
  ) o JOIN yearly f ON f.country_code = o.country_code AND f.antigen_code = o.antigen_code AND f.year BETWEEN o.year + 1 AND o.year + 7
)
GROUP BY antigen_code, horizon
""", """yearly AS (
  SELECT country_code, antigen_code, year, AVG(coverage) AS y FROM wuenic
  WHERE country_code IS NOT NULL AND antigen_code IS NOT NULL AND year IS NOT NULL GROUP BY ALL
)""")

DISEASE_FREE_PERIODS_SQL = star_query("""
SELECT s.country_code, s.disease_code, s.year AS first_year, MIN(e.year) AS last_year,
       CAST(MIN(e.year) - s.year + 1 AS INTEGER) AS n_years,
       (SELECT MIN(t.year) FROM yearly t WHERE t.country_code = s.country_code AND t.disease_code = s.disease_code
        AND t.cases > 0 AND t.year > s.year) AS return_year,
       MIN(e.year) = (SELECT MAX(t.year) FROM yearly t WHERE t.country_code = s.country_code AND t.disease_code = s.disease_code) AS ongoing
FROM edges s JOIN edges e ON e.country_code = s.country_code AND e.disease_code = s.disease_code AND e.year >= s.year
WHERE s.starts AND e.ends
GROUP BY s.country_code, s.disease_code, s.year
HAVING MIN(e.year) - s.year >= 2
""", """yearly AS (
  SELECT country_code, disease_code, year, SUM(cases) AS cases FROM fact_reported_cases
  WHERE country_code IS NOT NULL AND disease_code IS NOT NULL AND year IS NOT NULL GROUP BY ALL
),
edges AS (
  SELECT country_code, disease_code, year,
         (country_code, disease_code, year - 1) NOT IN (SELECT (country_code, disease_code, year) FROM yearly WHERE cases = 0) AS starts,
         (country_code, disease_code, year + 1) NOT IN (SELECT (country_code, disease_code, year) FROM yearly WHERE cases = 0) AS ends
  FROM yearly WHERE cases = 0
)""")

SCHEDULE_PATTERNS_SQL = star_query("""
SELECT vaccine_code, target_pop, ages, COUNT(*) AS n_countries,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY vaccine_code, target_pop) AS share
FROM (
  SELECT country_code, vaccine_code, target_pop, string_agg(age_administered, ' > ' ORDER BY schedule_rounds, age_administered) AS ages
  FROM (SELECT DISTINCT country_code, vaccine_code, target_pop, schedule_rounds, age_administered FROM planned
        WHERE year = (SELECT MAX(year) FROM planned p WHERE p.country_code = planned.country_code AND p.vaccine_code = planned.vaccine_code))
  GROUP BY ALL
)
GROUP BY vaccine_code, target_pop, ages
""", """planned AS (
  SELECT * FROM fact_vaccine_schedule
  WHERE country_code IS NOT NULL AND vaccine_code IS NOT NULL AND year IS NOT NULL AND schedule_rounds IS NOT NULL
)""")
