"""Dense surrogate keys in file order without a single-partition window over rows.

A global ``row_number()`` would pull every row into one task. Instead rows are
cut into blocks of consecutive spreadsheet rows per source file and numbered
inside each block in parallel. Block offsets come from a two-level prefix sum
over block counts: blocks within a file (a spreadsheet has at most 1,048,576
rows, so a file holds few blocks), then per-file totals across files (one
small row per file). The result is 1..N with no gaps, the same under any
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunolytics.schemas import SRC_FILE, SRC_ROW

DEFAULT_BLOCK_ROWS = 1 << 16


def add_dense_id(df: DataFrame, id_col: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Prepend ``id_col``: the 1-based position of each row in ``(_src_file, _src_row)`` order."""
    keyed = df.withColumn("_blk", F.floor(F.col(SRC_ROW) / F.lit(block_rows)))
    counts = keyed.groupBy(SRC_FILE, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    earlier_blocks = Window.partitionBy(SRC_FILE).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    within_file = counts.select(
        SRC_FILE, "_blk", F.coalesce(F.sum("_n").over(earlier_blocks), F.lit(0)).alias("_in_file")
    )
    totals = counts.groupBy(SRC_FILE).agg(F.sum("_n").alias("_file_n"))
    earlier_files = Window.orderBy(SRC_FILE).rowsBetween(Window.unboundedPreceding, -1)
    file_offsets = totals.select(SRC_FILE, F.coalesce(F.sum("_file_n").over(earlier_files), F.lit(0)).alias("_file_off"))
    offsets = within_file.join(file_offsets, SRC_FILE).select(
        SRC_FILE, "_blk", (F.col("_in_file") + F.col("_file_off")).alias("_offset")
    )
    in_block = Window.partitionBy(SRC_FILE, "_blk").orderBy(SRC_ROW)
    numbered = keyed.join(offsets, [SRC_FILE, "_blk"]).withColumn(
        id_col, (F.col("_offset") + F.row_number().over(in_block)).cast("long")
    )
    return numbered.select(id_col, *df.columns)
