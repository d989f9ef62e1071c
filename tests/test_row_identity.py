"""Rows and codes that must come through cleaning, storage and streaming unchanged (made up for the test)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from immunolytics.functions.text import parse_year
from immunolytics.operators.cleaning import drop_exact_duplicates
from immunolytics.schemas import RAW_SCHEMAS
from immunolytics.sources.warehouse import write_table
from immunolytics.streaming.ingest import stream_stage


def test_long_files_keep_rows_and_row_numbers(spark):
    big = 2**62
    rows = [("a", "f1", big), ("a", "f2", 3), ("b", "f2", big + 1), ("c", "f2", 5_000_000_000), (None, "f1", 2)]
    df = spark.createDataFrame(rows, "v string, _src_file string, _src_row long")
    kept = {tuple(r) for r in drop_exact_duplicates(df).collect()}
    assert kept == {rows[0], rows[2], rows[3], rows[4]}


def test_codes_survive_storage(spark, tmp_path):
    rows = [("", "A", 1), (None, "A", 1), ("001", "A", 1)]
    df = spark.createDataFrame(rows, "antigen_code string, country_code string, year int")
    write_table(df, str(tmp_path / "t"), "antigen_code")
    assert {r[0] for r in spark.read.parquet(str(tmp_path / "t")).select("antigen_code").collect()} == {"", None, "001"}


def test_year_with_a_type_suffix_is_no_year(spark):
    df = spark.createDataFrame([("2015",), ("2015.0",), ("2015d",), ("2015f",), ("",), (" 2015 ",)], "y string")
    assert [r[0] for r in df.select(parse_year(F.col("y"))).collect()] == [2015, 2015, None, None, None, 2015]


def test_stream_takes_files_and_folders_once(spark, tmp_path):
    schema = RAW_SCHEMAS["coverage_data"]
    row = tuple("x" if f.dataType.typeName() == "string" else None for f in schema.fields)
    landing, out, marks = (str(tmp_path / x) for x in ("in", "out", "marks"))
    spark.createDataFrame([row] * 3, schema).repartition(3).write.parquet(f"{landing}/coverage_data.parquet")
    spark.createDataFrame([row], schema).coalesce(1).write.parquet(str(tmp_path / "one"))
    (part,) = (tmp_path / "one").glob("part-*.parquet")
    os.rename(part, f"{landing}/coverage_data_late.parquet")
    for _ in range(2):
        stream_stage(spark, landing, out, marks, tables=("coverage_data",))
        assert spark.read.parquet(f"{out}/coverage_data").count() == 4
