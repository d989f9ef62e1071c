"""Warehouse writes: fact layout for country-year joins and code filters, and publishing.

Every load writes its tables into folders of their own, ``<table>/load_version=<name>``.
One small file then says which version of each table counts. The catalog names are
views that look it up, all in the same place, so a query sees the tables of one
load and never a mix, whatever is being published meanwhile. No name ever changes
or goes missing, and sessions that were open before see the new rows too.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immunolytics.operators.concurrent import run_all
from immunolytics.session import warehouse_dir

POINTER = "published"

# Item column by which each fact is laid out: its rows are sorted by item, then
# country and year, so that Parquet statistics serve item filters and
# country-year lookups. The item stays a column of the files: folder names
# would lose the difference between an empty code and none, and between 001 and 1.
FACT_LAYOUT = {
    "fact_coverage": "antigen_code",
    "fact_incidence": "disease_code",
    "fact_reported_cases": "disease_code",
    "fact_vaccine_introduction": "introduced",
}


def write_table(df: DataFrame, path: str, layout_by: str | None = None) -> None:
    """Write one table as Parquet, facts laid out by item code, then country and year.

    A rebalance on the item code lets adaptive execution split a hot item (or
    a hot country within it) into several write tasks and merge small ones,
    so each task writes one file of a sensible size; unlike range
    partitioning, no sampling pass re-evaluates the input.
    """
    if layout_by is None:
        df.write.mode("overwrite").parquet(path)
        return
    laid = df.hint("rebalance", layout_by).sortWithinPartitions(layout_by, "country_code", "year")
    laid.write.mode("overwrite").parquet(path)


def write_version(spark: SparkSession, database: str, tables: dict[str, DataFrame], root: str | None = None) -> dict[str, str]:
    """Write a new version of some tables to folders of their own; returns each table's location for ``publish``."""
    base, version = f"{root or warehouse_dir(spark)}/{database}_tables", f"v{uuid.uuid4().hex}"
    locations = {name: f"{base}/{name}/load_version={version}" for name in tables}
    run_all((lambda n=name, df=df: write_table(df, locations[n], FACT_LAYOUT.get(n))) for name, df in tables.items())
    return locations


def write_changed(spark: SparkSession, database: str, tables: dict[str, tuple[str, DataFrame]]) -> dict[str, str]:
    """Write those tables whose key isn't that of the published version; returns the locations of all for ``publish``."""
    base = f"{warehouse_dir(spark)}/{database}_tables"
    current = published_versions(spark, base)[1]
    locations = {name: f"{base}/{name}/load_version=k{key}" for name, (key, _) in tables.items()}
    changed = {name: df for name, (key, df) in tables.items() if current.get(name) != f"k{key}"}
    run_all((lambda n=name, df=df: write_table(df, locations[n], FACT_LAYOUT.get(n))) for name, df in changed.items())
    return locations


def published_versions(spark: SparkSession, base: str) -> tuple[int, dict[str, str]]:
    """The number of the last publication under ``base`` and the version of each table that it named."""
    try:
        row = spark.read.parquet(f"{base}/{POINTER}").agg(F.max_by(F.struct("number", "versions"), "number")).first()[0]
    except AnalysisException:  # nothing is published yet
        return 0, {}
    return row["number"], row["versions"]


def publish(spark: SparkSession, database: str, locations: dict[str, str]) -> None:
    """Make freshly written tables the current ones of ``database``, all at once.

    The step that counts is one file appearing. Tables that ``locations`` doesn't
    name keep their version. Loads of one database must not run side by side.
    """
    base = next(iter(locations.values())).rsplit("/", 2)[0]
    number, versions = published_versions(spark, base)
    versions = versions | {name: path.rpartition("=")[2] for name, path in locations.items()}
    pointer = spark.createDataFrame([(number + 1, versions)], "number long, versions map<string, string>")
    pointer.coalesce(1).write.mode("append").parquet(f"{base}/{POINTER}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    current = f"(SELECT max_by(versions, number) FROM parquet.`{base}/{POINTER}`)"
    for name, path in locations.items():
        columns = ", ".join(f"`{c}`" for c in spark.read.parquet(path).columns)
        lookup = f"SELECT {columns} FROM parquet.`{base}/{name}` WHERE load_version = {current}['{name}']"
        if spark.catalog.tableExists(f"{database}.{name}") and spark.catalog.getTable(f"{database}.{name}").tableType != "VIEW":
            spark.sql(f"DROP TABLE {database}.{name}")
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {lookup}")


def saved_table(df: DataFrame, database: str, name: str) -> DataFrame:
    """Write one catalog table and read it back."""
    spark = df.sparkSession
    publish(spark, database, write_version(spark, database, {name: df}))
    return spark.table(f"{database}.{name}")


def read_table(spark: SparkSession, database: str, name: str, columns: list[str]) -> DataFrame:
    """A published table with its columns in declared order."""
    return spark.table(f"{database}.{name}").select(*(F.col(c) for c in columns))
