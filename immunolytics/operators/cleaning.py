"""Cleaning steps as DataFrame -> DataFrame operators.

"First" always means file order ``(_src_file, _src_row)``: Spark has no row
order of its own, so every step that keeps a first row orders by those two
columns explicitly. Firsts are found as the least row number per value and file:
a buffer of fixed width, which Spark aggregates by hash and combines before the
shuffle, so a hot code never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunolytics.functions.text import normalize_text, parse_year, starts_with_footer
from immunolytics.schemas import FILE_ORDER, SRC_FILE, SRC_ROW


def drop_footer(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key starts with 'Created:' (the sheet footer); NULL keys are kept."""
    return df.filter(~starts_with_footer(F.col(key)))


def split_grain(df: DataFrame, column: str = "GROUP", value: str = "COUNTRIES") -> tuple[DataFrame, DataFrame]:
    """Country rows (exact match, untrimmed) and the rest; a NULL group goes to the rest."""
    is_country = F.col(column).eqNullSafe(value)
    return df.filter(is_country), df.filter(~is_country)


def with_year(df: DataFrame, column: str = "YEAR") -> DataFrame:
    """Parse the text year into a nullable integer; unparseable or fractional years become NULL."""
    return df.withColumn(column, parse_year(F.col(column)))


def normalize_text_columns(df: DataFrame, exclude: Iterable[str] = FILE_ORDER) -> DataFrame:
    """Strip Unicode white space and NULL the 'nan'/'None' tokens in every text column, in one projection."""
    skip = set(exclude)
    cols = [
        normalize_text(F.col(f.name)).alias(f.name)
        if f.dataType.typeName() == "string" and f.name not in skip
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def fill_name_from_code(df: DataFrame, code: str = "CODE", name: str = "NAME") -> DataFrame:
    """Fill a NULL name with the first non-NULL name of the same code, in file order.

    The lookup is one row per code and is broadcast, so the rows stay where they
    are. A NULL code never matches.
    """
    named = df.filter(F.col(code).isNotNull() & F.col(name).isNotNull())
    lookup = first_per_key(named, [code], [name], FILE_ORDER).withColumnRenamed(name, "_first_name")
    filled = df.join(F.broadcast(lookup), on=code, how="left").withColumn(
        name, F.coalesce(F.col(name), F.col("_first_name"))
    )
    return filled.select(*df.columns)


ROWS_PER_FILE = "10000000000000000000BD"


def file_ranks(df: DataFrame) -> DataFrame:
    """0-based rank of each source file name (one small row per file)."""
    files = df.select(SRC_FILE).filter(F.col(SRC_FILE).isNotNull()).distinct()
    return files.select(SRC_FILE, (F.row_number().over(Window.orderBy(SRC_FILE)) - 1).cast("long").alias("_fr"))


def drop_exact_duplicates(df: DataFrame, ranks: DataFrame | None = None) -> DataFrame:
    """Keep the first row (file order) of each group equal in all data columns; NULLs compare equal.

    File order is encoded as one decimal, ``file_rank * 10^19 + _src_row``, which
    holds any 64-bit row number. The aggregation buffer so is a fixed-width
    number: Spark aggregates by hash instead of sorting the wide rows. Few rows
    are copies, so the rows are dealt out before they are grouped: combining them
    in the tasks that read them would hold, and spill, nearly all rows of a task.
    ``ranks`` may come from the raw table (any superset of the files keeps the order).
    """
    ranks = F.broadcast(file_ranks(df) if ranks is None else ranks)
    data = [c for c in df.columns if c not in FILE_ORDER]
    order_key = F.expr(f"cast(cast(_fr as decimal(18,0)) * {ROWS_PER_FILE} + {SRC_ROW} as decimal(38,0))")
    keyed = df.join(ranks, SRC_FILE).select(*data, order_key.alias("_ok"))
    # Spark groups floating-point numbers in a normalised form, which would cost a second shuffle.
    if exact := [c for c, kind in keyed.dtypes if c in data and kind not in ("double", "float")]:
        keyed = keyed.repartition(*exact)
    kept = keyed.groupBy(*data).agg(F.min("_ok").alias("_ok"))
    kept = kept.withColumn("_fr", F.expr(f"cast(_ok div {ROWS_PER_FILE} as bigint)"))
    back = kept.join(ranks, "_fr")
    return back.select(*data, SRC_FILE, F.expr(f"cast(_ok % {ROWS_PER_FILE} as bigint)").alias(SRC_ROW))


def first_per_key(df: DataFrame, keys: list[str], values: list[str], order: list) -> DataFrame:
    """One row per key with the values of its first row under ``order`` (NULL values included).

    ``order`` ends with the row number. The first row of each distinct value and
    file is found before the values are compared.
    """
    *before, row = order
    firsts = df.groupBy(*keys, *values, *before).agg(F.min(row).alias(row))
    return firsts.groupBy(*keys).agg(*(F.min_by(v, F.struct(*order)).alias(v) for v in values))
