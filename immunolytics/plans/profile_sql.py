"""DuckDB restatements (SQL) of the raw-extract profiles."""

from __future__ import annotations

from immunolytics.schemas import RAW_SCHEMAS, RAW_TABLES, data_columns


def _q(c: str) -> str:
    return f'"{c}"'


def _per_column(select_for) -> str:
    parts = []
    for t in RAW_TABLES:
        for i, f in enumerate(f for f in RAW_SCHEMAS[t].fields if f.name in data_columns(t)):
            parts.append(select_for(t, i + 1, f))
    return "\nUNION ALL ".join(parts)


TABLE_OVERVIEW_SQL = _per_column(
    lambda t, i, f: f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, CAST({i} AS INTEGER) AS ordinal, "
    f"'{f.dataType.simpleString()}' AS column_type, COUNT(*) AS n_rows, "
    f"CAST({len(data_columns(t))} AS INTEGER) AS n_columns, COUNT({_q(f.name)}) AS non_null FROM {t}"
)

NULL_COUNTS_SQL = _per_column(
    lambda t, i, f: f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
    f"COUNT(*) - COUNT({_q(f.name)}) AS n_null FROM {t}"
)

DISTINCT_COUNTS_SQL = _per_column(
    lambda t, i, f: f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
    f"COUNT(DISTINCT {_q(f.name)}) AS n_distinct FROM {t}"
)

DUPLICATE_COUNT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) - "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT {', '.join(_q(c) for c in data_columns(t))} FROM {t})) AS n_duplicates"
    for t in RAW_TABLES
)

MISSINGNESS_MAP_SQL = _per_column(
    lambda t, i, f: f"SELECT '{t}' AS table_name, _src_file AS src_file, CAST(floor((_src_row - 2) / 1000) AS BIGINT) AS block, "
    f"'{f.name}' AS column_name, COUNT(*) AS n_rows, (COUNT(*) - COUNT({_q(f.name)})) / COUNT(*) AS null_share "
    f"FROM {t} GROUP BY _src_file, floor((_src_row - 2) / 1000)"
)


def _describe(t: str, i: int, f) -> str:
    c = _q(f.name)
    if f.dataType.simpleString() == "double":
        return (
            f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean, "
            f"stddev_samp({c}) AS std, MIN({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
            f"quantile_cont({c}, 0.75) AS q75, MAX({c}) AS max, CAST(NULL AS BIGINT) AS \"unique\", "
            f"CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq FROM {t}"
        )
    return (
        f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, (SELECT COUNT({c}) FROM {t}) AS count, "
        "CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, "
        "CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75, CAST(NULL AS DOUBLE) AS max, "
        f"(SELECT COUNT(DISTINCT {c}) FROM {t}) AS \"unique\", "
        f"(SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY COUNT(*) DESC, {c} ASC LIMIT 1) AS top, "
        f"(SELECT COUNT(*) FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY COUNT(*) DESC LIMIT 1) AS freq"
    )


DESCRIBE_COLUMNS_SQL = _per_column(_describe)

RAW_PREVIEW_SQL = "SELECT * FROM coverage_data ORDER BY _src_file, _src_row LIMIT 3"
