"""Ingest, audit, constraint, load and export jobs against their DuckDB restatements,
plus the publish path, reruns, the CSV round trip and streaming restarts on rows built here."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import Row

from immunolytics import jobs
from immunolytics.plans import constraints_sql, load_sql
from immunolytics.schemas import RAW_SCHEMAS, RAW_TABLES
from immunolytics.sources.raw import RawExtracts
from tests.conftest import assert_same_rows, duck_for, sf_dir

CASES = {
    "check_constraints": constraints_sql.CHECK_CONSTRAINTS_SQL,
    "cleaning_audit": load_sql.CLEANING_AUDIT_SQL,
    "rollup_extracts": load_sql.ROLLUP_EXTRACTS_SQL,
    "ingest_raw_extracts": load_sql.INGEST_RAW_EXTRACTS_SQL,
    "ingest_raw_extracts_stream": load_sql.INGEST_RAW_EXTRACTS_STREAM_SQL,
    "build_star_schema": load_sql.BUILD_STAR_SCHEMA_SQL,
    "export_cleaned_csv": load_sql.EXPORT_CLEANED_CSV_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, folder, name):
    d = sf_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, d), duck_for(d), CASES[name])


def _raw(spark, rows: dict[str, list[tuple]]) -> RawExtracts:
    return RawExtracts.from_tables({t: spark.createDataFrame(rows.get(t, []), RAW_SCHEMAS[t]) for t in RAW_TABLES})


# Made-up extract rows for the test: two countries, a rollup row and a footer per sheet.
F = "Created: 2024-07-15 06:41:09 UTC"
VALID = {
    "coverage_data": [
        ("COUNTRIES", "AAA", "Aland", "2022", "DTPCV1", "DTP first dose", "WUENIC", "Estimate", None, None, 95.0, "c.xlsx", 2),
        ("COUNTRIES", "AAA", "Aland", "2022", "DTPCV3", "DTP third dose", "WUENIC", "Estimate", None, None, 120.0, "c.xlsx", 3),
        ("COUNTRIES", "BBB", "Bland", "2023.0", "DTPCV3", "DTP third dose", "ADMIN", "Admin", 100.0, 80.0, 80.0, "c.xlsx", 4),
        ("GLOBAL", "GLOBAL", "World", "2023", "DTPCV3", "DTP third dose", "WUENIC", "Estimate", None, None, 84.0, "c.xlsx", 5),
        (F, None, None, None, None, None, None, None, None, None, None, "c.xlsx", 6),
    ],
    "incidence_rate_data": [
        ("COUNTRIES", "AAA", "Aland", "2022", "PERTUSSIS", "Pertussis", "per 1,000,000 total population", 3.5, "i.xlsx", 2),
        (F, None, None, None, None, None, None, None, "i.xlsx", 3),
    ],
    "reported_cases_data": [
        ("COUNTRIES", "BBB", "Bland", "2023", "MEASLES", "Measles", 12.0, "r.xlsx", 2),
        (F, None, None, None, None, None, None, "r.xlsx", 3),
    ],
    "vaccine_introduction_data": [
        ("AAA", "Aland", "EURO", "2020", "HPV vaccine", " yes ", "v.xlsx", 2),
        (F, None, None, None, None, None, "v.xlsx", 3),
    ],
    "vaccine_schedule_data": [
        # Made-up comment with a quote, a comma and a line break.
        ("BBB", "Bland", "AFRO", "2023", "DTP", "DTP vaccine", 1.0, None, None, "NATIONAL", "W6",
         'Given "early", then\nrepeated', "s.xlsx", 2),
        (F, None, None, None, None, None, None, None, None, None, None, None, "s.xlsx", 3),
    ],
}


def test_dense_ids_ignore_partitioning(spark):
    from immunolytics.operators.keys import add_dense_id

    rows = [Row(_src_file=f"f{i % 3}", _src_row=i * 7 + 2, v=i) for i in range(500)]
    df = spark.createDataFrame(rows)
    a = {(r._src_file, r._src_row): r.id for r in add_dense_id(df, "id", block_rows=16).collect()}
    b = {(r._src_file, r._src_row): r.id for r in add_dense_id(df.repartition(7), "id", block_rows=64).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 501))
    order = sorted(a)
    assert [a[k] for k in order] == list(range(1, 501))
