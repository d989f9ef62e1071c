"""Reading the five raw extracts with declared schemas.

A raw extract is stored as Parquet (one file or a folder of files) named after
the table, e.g. ``<data_dir>/coverage_data.parquet``. The schema is always the
declared one from :mod:`immunolytics.schemas`; nothing is inferred, so a
source with a drifted type fails loudly instead of changing results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from immunolytics.functions.numeric import nan_to_null
from immunolytics.schemas import RAW_SCHEMAS, RAW_TABLES, SRC_ROW


def table_path(data_dir: str, table: str) -> str:
    """Location of a raw extract inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def typed(df: DataFrame, table: str) -> DataFrame:
    """Project a frame onto the declared schema of a raw extract; NaN measures become NULL."""
    cols = []
    for f in RAW_SCHEMAS[table].fields:
        c = F.col(f"`{f.name}`").cast(f.dataType)
        if isinstance(f.dataType, DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def spread(df: DataFrame, parallelism: int) -> DataFrame:
    """Deal a frame out over ``parallelism`` tasks by row number when its source yields fewer splits.

    A workbook extract is one file with few row groups, so cleaning would run
    in one or two tasks; sources of many files already split widely and are
    left untouched (no extra shuffle).
    """
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, SRC_ROW)
    return df


def read_extract(spark: SparkSession, path: str, table: str, spread_rows: bool = False) -> DataFrame:
    """Read one raw extract from Parquet with its declared schema.

    ``spread_rows`` spreads a narrow source over the session's cores before
    CPU-heavy cleaning; scans that only aggregate leave it off.
    """
    df = spark.read.schema(RAW_SCHEMAS[table]).parquet(path)
    if spread_rows:
        df = spread(df, spark.sparkContext.defaultParallelism)
    return typed(df, table)


@dataclass(frozen=True)
class RawExtracts:
    """The five raw extracts as lazy DataFrames."""

    coverage: DataFrame
    incidence: DataFrame
    cases: DataFrame
    introduction: DataFrame
    schedule: DataFrame

    def by_table(self) -> dict[str, DataFrame]:
        return dict(zip(RAW_TABLES, (self.coverage, self.incidence, self.cases, self.introduction, self.schedule)))

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "RawExtracts":
        return cls(*(typed(tables[t], t) for t in RAW_TABLES))


def read_raw(spark: SparkSession, data_dir: str, spread_rows: bool = False) -> RawExtracts:
    """Read all five raw extracts from a data folder."""
    return RawExtracts(*(read_extract(spark, table_path(data_dir, t), t, spread_rows) for t in RAW_TABLES))
