"""Recovery of country codes: rows that carry only a country name get the code that stands beside this name elsewhere.

Names and codes compare exactly, as cleaned. A code is filled in only where the name
belongs to a single code; it is never guessed from a similar name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunolytics.schemas import FILE_ORDER

_MISSING = "coalesce(country_code, '') = ''"


def codes_by_name(tables: dict[str, DataFrame]) -> DataFrame:
    """Per country name: the number of distinct codes beside it in any of the cleaned tables, and the smallest."""
    pairs = [df.select("country_name", "country_code").where("country_name != '' AND country_code != ''") for df in tables.values()]
    distinct = reduce(DataFrame.unionByName, pairs).distinct()
    return distinct.groupBy("country_name").agg(F.count("*").alias("n_codes"), F.min("country_code").alias("found_code"))


def filled(df: DataFrame, names: DataFrame) -> DataFrame:
    """A cleaned table with recovered codes filled in; rows that have a code don't change."""
    recovered = F.expr(f"CASE WHEN {_MISSING} AND n_codes = 1 THEN found_code ELSE country_code END")
    return df.join(names, "country_name", "left").withColumn("country_code", recovered).select(df.columns)


def rows_without_code(tables: dict[str, DataFrame], names: DataFrame) -> DataFrame:
    """One row per cleaned row without a code: where it is, the number of codes that its name has, and the recovered code."""
    found = [
        df.where(_MISSING).select(F.lit(table).alias("table_name"), *FILE_ORDER, "country_name").join(names, "country_name", "left")
        for table, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, found).select(
        "table_name", *FILE_ORDER, "country_name", F.coalesce("n_codes", F.lit(0)).cast("long").alias("n_codes"),
        F.expr("CASE WHEN n_codes = 1 THEN found_code END").alias("country_code"),
    )
