"""Raw-extract profiles against their DuckDB restatements."""

from __future__ import annotations

import pytest

from immunolytics import jobs
from immunolytics.plans import profile_sql as q
from tests.conftest import assert_same_rows, duck_for, sf_dir

CASES = {
    "table_overview": q.TABLE_OVERVIEW_SQL,
    "null_counts": q.NULL_COUNTS_SQL,
    "distinct_counts": q.DISTINCT_COUNTS_SQL,
    "duplicate_count": q.DUPLICATE_COUNT_SQL,
    "missingness_map": q.MISSINGNESS_MAP_SQL,
    "describe_columns": q.DESCRIBE_COLUMNS_SQL,
    "raw_preview": q.RAW_PREVIEW_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, folder, name):
    d = sf_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, d), duck_for(d), CASES[name])
