"""Profiling of the raw extracts as read: footer rows and copies included.

Data columns exclude the bookkeeping columns ``_src_file`` and ``_src_row``.
Each profile is one aggregation per table (columns unpivoted to long form
where per-column rows are needed), unioned across the five tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from immunolytics.operators.stats import exact_quantiles
from immunolytics.schemas import FILE_ORDER, RAW_SCHEMAS, data_columns
from immunolytics.sources.raw import RawExtracts


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _q(name: str) -> F.Column:
    return F.col(f"`{name}`")


def _column_rows(table: str, values: dict[str, F.Column]) -> F.Column:
    """An array of one struct per data column (name, ordinal, type, and the given per-column values)."""
    cells = []
    for i, f in enumerate(f for f in RAW_SCHEMAS[table].fields if f.name not in FILE_ORDER):
        cells.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.dataType.simpleString()).alias("column_type"),
                *(expr(f.name).alias(k) for k, expr in values.items()),
            )
        )
    return F.array(*cells)


def raw_preview(raw: RawExtracts, table: str = "coverage_data", n: int = 3) -> DataFrame:
    """The first ``n`` rows of a raw extract in file order, all columns unchanged."""
    return raw.by_table()[table].orderBy(*FILE_ORDER).limit(n)


def table_overview(raw: RawExtracts) -> DataFrame:
    """Per table and data column: ordinal, declared type, row count, column count and non-NULL count."""
    parts = []
    for table, df in raw.by_table().items():
        cols = data_columns(table)
        counts = df.agg(F.count(F.lit(1)).alias("n_rows"), *(F.count(_q(c)).alias(c) for c in cols))
        rows = _column_rows(table, {"non_null": lambda c: F.col(f"`{c}`")})
        parts.append(
            counts.select(F.lit(table).alias("table_name"), "n_rows", F.inline(rows)).select(
                "table_name", "column_name", F.col("ordinal").cast("int"), "column_type", "n_rows",
                F.lit(len(cols)).cast("int").alias("n_columns"), F.col("non_null").cast("long"),
            )
        )
    return _union(parts)


def null_counts(raw: RawExtracts) -> DataFrame:
    """Per table and data column, the number of NULL values (empty text and 'nan' are values)."""
    parts = []
    for table, df in raw.by_table().items():
        cols = data_columns(table)
        counts = df.agg(*(F.count_if(_q(c).isNull()).alias(c) for c in cols))
        rows = _column_rows(table, {"n_null": lambda c: F.col(f"`{c}`")})
        parts.append(counts.select(F.lit(table).alias("table_name"), F.inline(rows)).select(
            "table_name", "column_name", F.col("n_null").cast("long")
        ))
    return _union(parts)


def duplicate_count(raw: RawExtracts) -> DataFrame:
    """Per table, rows that repeat an earlier row in every data column (NULLs equal, text exact)."""
    parts = []
    for table, df in raw.by_table().items():
        groups = df.groupBy(*(_q(c) for c in data_columns(table))).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("n_duplicates"))
                     .select(F.lit(table).alias("table_name"), "n_duplicates"))
    return _union(parts)


def missingness_map(raw: RawExtracts, bucket_rows: int = 1000) -> DataFrame:
    """NULL share per column for each block of ``bucket_rows`` consecutive spreadsheet rows per file."""
    parts = []
    for table, df in raw.by_table().items():
        cols = data_columns(table)
        block = F.floor((F.col("_src_row") - 2) / F.lit(bucket_rows)).cast("long")
        agg = df.groupBy(F.col("_src_file").alias("src_file"), block.alias("block")).agg(
            F.count(F.lit(1)).alias("n_rows"), *(F.count_if(_q(c).isNull()).alias(c) for c in cols)
        )
        rows = _column_rows(table, {"n_null": lambda c: F.col(f"`{c}`")})
        parts.append(
            agg.select(F.lit(table).alias("table_name"), "src_file", "block", "n_rows", F.inline(rows)).select(
                "table_name", "src_file", "block", "column_name", "n_rows",
                (F.col("n_null") / F.col("n_rows")).alias("null_share"),
            )
        )
    return _union(parts)


def distinct_counts(raw: RawExtracts) -> DataFrame:
    """Per table and data column, the exact number of distinct non-NULL values."""
    parts = []
    for table, df in raw.by_table().items():
        cols = data_columns(table)
        counts = df.agg(*(F.count_distinct(_q(c)).alias(c) for c in cols))
        rows = _column_rows(table, {"n_distinct": lambda c: F.col(f"`{c}`")})
        parts.append(counts.select(F.lit(table).alias("table_name"), F.inline(rows)).select(
            "table_name", "column_name", F.col("n_distinct").cast("long")
        ))
    return _union(parts)


def _long(df: DataFrame, cols: list[str], kind) -> DataFrame:
    pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), _q(c).cast(kind).alias("v")) for c in cols))
    return df.select(F.explode(pairs).alias("_p")).select("_p.column_name", "_p.v").filter(F.col("v").isNotNull())


def describe_columns(raw: RawExtracts) -> DataFrame:
    """Per table and data column: count; numeric mean, sample std, min, quartiles, max; text unique, top, freq.

    Text top values come from (column, value) counts aggregated map-side; the
    most frequent value is found by two aggregations (max count, then the
    smallest value at that count), never by collecting a column's values.
    """
    parts = []
    for table, df in raw.by_table().items():
        fields = [f for f in RAW_SCHEMAS[table].fields if f.name not in FILE_ORDER]
        num = [f.name for f in fields if isinstance(f.dataType, DoubleType)]
        txt = [f.name for f in fields if isinstance(f.dataType, StringType)]
        counts = df.agg(*(F.count(_q(c)).alias(c) for c in data_columns(table)))
        base = counts.select(F.inline(_column_rows(table, {"count": lambda c: F.col(f"`{c}`")}))).select(
            "column_name", F.col("count").cast("long").alias("count")
        )
        if num:
            long = _long(df, num, "double")
            moments = long.groupBy("column_name").agg(
                F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max")
            )
            quartiles = exact_quantiles(long, ["column_name"], "v", [0.25, 0.5, 0.75])
            q = F.col("quantiles")
            nstats = moments.join(quartiles, "column_name").select(
                "column_name", "mean", "std", "min", q[0].alias("q25"), q[1].alias("q50"), q[2].alias("q75"), "max"
            )
            base = base.join(nstats, "column_name", "left")
        else:
            for c in ("mean", "std", "min", "q25", "q50", "q75", "max"):
                base = base.withColumn(c, F.lit(None).cast("double"))
        if txt:
            vc = _long(df, txt, "string").groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("_n"))
            per = vc.groupBy("column_name").agg(F.count(F.lit(1)).alias("unique"), F.max("_n").alias("freq"))
            top = vc.join(per, "column_name").filter(F.col("_n") == F.col("freq")).groupBy("column_name").agg(
                F.min("v").alias("top")
            )
            tstats = per.join(top, "column_name")
            base = base.join(tstats, "column_name", "left")
        else:
            base = base.withColumn("unique", F.lit(None).cast("long")).withColumn("top", F.lit(None).cast("string"))
            base = base.withColumn("freq", F.lit(None).cast("long"))
        parts.append(base.select(
            F.lit(table).alias("table_name"), "column_name", "count", "mean", "std", "min", "q25", "q50", "q75",
            "max", F.col("unique").cast("long"), "top", F.col("freq").cast("long"),
        ))
    return _union(parts)
