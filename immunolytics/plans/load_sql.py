"""DuckDB restatements (SQL) of the ingest, rollup, audit, load and export summaries."""

from __future__ import annotations

from immunolytics.plans.constraints_sql import _rules
from immunolytics.plans.star_sql import _y, star_query
from immunolytics.schemas import FOOTER_KEY, ITEM_CODE, MEASURE, RAW_TABLES, ROLLUP_TABLES, STAR_COLUMNS

_FOOT = "coalesce(starts_with({k}, 'Created:'), false)"

INGEST_RAW_EXTRACTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, _src_file AS src_file, COUNT(*) AS n_rows, "
    f"COUNT(*) FILTER (WHERE {_FOOT.format(k=chr(34) + FOOTER_KEY[t] + chr(34))}) AS n_footer, "
    f"MIN(_src_row) AS min_src_row, MAX(_src_row) AS max_src_row FROM {t} GROUP BY _src_file"
    for t in RAW_TABLES
)

INGEST_RAW_EXTRACTS_STREAM_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, _src_file AS src_file, COUNT(*) AS n_rows, "
    f"COUNT(*) FILTER (WHERE {_FOOT.format(k=chr(34) + FOOTER_KEY[t] + chr(34))}) AS n_footer "
    f"FROM {t} GROUP BY _src_file"
    for t in RAW_TABLES
)


def _rollup_select(t: str) -> str:
    return (
        f"SELECT '{t}' AS table_name, \"GROUP\" AS group_name, CODE AS code, NAME AS name, {_y('YEAR')} AS year, "
        f"{ITEM_CODE[t]} AS item_code, {MEASURE[t]} AS value, _src_file, _src_row FROM {t} "
        f"WHERE NOT {_FOOT.format(k=chr(34) + 'GROUP' + chr(34))} AND \"GROUP\" IS DISTINCT FROM 'COUNTRIES'"
    )


ROLLUP_EXTRACTS_SQL = "\nUNION ALL ".join(_rollup_select(t) for t in MEASURE)

_CLEAN = {
    "coverage_data": "clean_coverage", "incidence_rate_data": "clean_incidence",
    "reported_cases_data": "clean_reported_cases", "vaccine_introduction_data": "clean_vaccine_introduction",
    "vaccine_schedule_data": "clean_vaccine_schedule",
}


def _audit() -> str:
    parts = []
    for t in RAW_TABLES:
        k = f'"{FOOTER_KEY[t]}"'
        foot = _FOOT.format(k=k)
        final = f"(SELECT COUNT(*) FROM {_CLEAN[t]})"
        if t in MEASURE:
            country = f"(NOT {foot} AND {k} = 'COUNTRIES')"
            stages = {
                "loaded": f"(SELECT COUNT(*) FROM {t})",
                "rollup_rows": f"(SELECT COUNT(*) FROM {t} WHERE NOT {foot} AND {k} IS DISTINCT FROM 'COUNTRIES')",
                "country_rows": f"(SELECT COUNT(*) FROM {t} WHERE {country})",
                "dropped_missing": f"(SELECT COUNT(*) FROM {t} WHERE {country} AND {MEASURE[t]} IS NULL)",
            }
            stages["dropped_duplicates"] = f"{stages['country_rows']} - {stages['dropped_missing']} - {final}"
        else:
            stages = {
                "loaded": f"(SELECT COUNT(*) FROM {t})",
                "dropped_footer_or_null_code": f"(SELECT COUNT(*) FROM {t} WHERE {foot} OR {k} IS NULL)",
            }
            stages["dropped_duplicates"] = f"{stages['loaded']} - {stages['dropped_footer_or_null_code']} - {final}"
        stages["final"] = final
        parts += [f"SELECT '{t}' AS table_name, '{s}' AS stage, CAST({e} AS BIGINT) AS n_rows" for s, e in stages.items()]
    parts.append("SELECT 'dim_country', 'final', CAST((SELECT COUNT(*) FROM dim_country) AS BIGINT)")
    parts.append("SELECT 'dim_country', 'with_region', CAST((SELECT COUNT(who_region) FROM dim_country) AS BIGINT)")
    return "\nUNION ALL ".join(parts)


CLEANING_AUDIT_SQL = star_query(_audit())

_ROLLUP_CTES = ",\n".join(
    f"{ROLLUP_TABLES[t]} AS ({_rollup_select(t)})" for t in MEASURE
)

_COUNTS = "\nUNION ALL ".join(
    [f"SELECT '{n}' AS table_name, COUNT(*) AS n_rows FROM {n}" for n in STAR_COLUMNS]
    + [f"SELECT '{n}', COUNT(*) FROM {n}" for n in ROLLUP_TABLES.values()]
)

BUILD_STAR_SCHEMA_SQL = star_query(
    """
SELECT c.table_name, c.n_rows, CAST(coalesce(b.n_blocking, 0) AS BIGINT) AS n_blocking,
       (SELECT SUM(n_violations) FILTER (WHERE blocking) FROM checks) = 0 AS written
FROM counts c LEFT JOIN (
  SELECT table_name, SUM(n_violations) FILTER (WHERE blocking) AS n_blocking FROM checks GROUP BY table_name
) b ON b.table_name = c.table_name
""",
    f"{_ROLLUP_CTES},\nchecks AS ({_rules()}),\ncounts AS ({_COUNTS})",
)

EXPORT_CLEANED_CSV_SQL = star_query(
    "SELECT table_name, n_rows AS n_written, n_rows AS n_read, CAST(0 AS BIGINT) AS n_mismatched FROM counts",
    f"{_ROLLUP_CTES},\ncounts AS ({_COUNTS})",
)
