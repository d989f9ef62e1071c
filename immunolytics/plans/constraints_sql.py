"""DuckDB restatements (SQL) of the star-schema constraint checks."""

from __future__ import annotations

from immunolytics.plans.star_sql import star_query
from immunolytics.schemas import DEFAULT_TEXT_LENGTH, FOREIGN_KEYS, STAR_COLUMNS, TEXT_LENGTH


def _rules() -> str:
    parts = []
    for t, cols in STAR_COLUMNS.items():
        pk = cols[0][0]
        parts.append(f"SELECT '{t}' AS table_name, 'pk_duplicate' AS rule, COUNT({pk}) - COUNT(DISTINCT {pk}) AS n_violations, true AS blocking FROM {t}")
        parts.append(f"SELECT '{t}', 'pk_null', COUNT(*) - COUNT({pk}), true FROM {t}")
        for c, typ, required in cols:
            if required:
                parts.append(f"SELECT '{t}', 'not_null:{c}', COUNT(*) - COUNT({c}), true FROM {t}")
        for c, typ, _ in cols:
            if typ.simpleString() == "string":
                n = TEXT_LENGTH.get(c, DEFAULT_TEXT_LENGTH)
                parts.append(f"SELECT '{t}', 'too_long:{c}', COUNT(*) FILTER (WHERE length({c}) > {n}), false FROM {t}")
    for fact, fks in FOREIGN_KEYS.items():
        for c, dim in fks:
            parts.append(
                f"SELECT '{fact}', 'fk:{c}', COUNT(*), false FROM {fact} f "
                f"WHERE f.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{c} = f.{c})"
            )
    return "\nUNION ALL ".join(parts)


CHECK_CONSTRAINTS_SQL = star_query(_rules())
