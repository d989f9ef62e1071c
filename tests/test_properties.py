"""Property checks: white-space stripping equals Python's str.strip, cleaning counts add up,
and results do not depend on partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from immunolytics.functions.text import normalize_text
from immunolytics.plans import cleaning
from immunolytics.sources.raw import read_raw
from tests.conftest import sf_dir

SPACES = "\t\n\x0b\x0c\r\x1c\x1f \x85\xa0\u2002\u2009\u202f\u3000\u200b"  # U+200B is not white space
TEXT = st.text(alphabet=st.sampled_from(list(SPACES) + list("aZ9né-")), max_size=8)


@settings(max_examples=1, deadline=None)
@given(st.lists(TEXT, min_size=200, max_size=200))
def test_strip_matches_python(spark, values):
    values = values + ["nan", " None ", "Nan", ""]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(normalize_text(F.col("s"))).collect()]
    want = [None if v.strip() in ("nan", "None") else v.strip() for v in values]
    assert got == want


def test_cleaning_counts_add_up(spark):
    raw = read_raw(spark, sf_dir("odd"))
    for table, df in (("coverage_data", raw.coverage), ("incidence_rate_data", raw.incidence)):
        loaded = df.count()
        footer = df.filter(F.col("GROUP").startswith("Created:")).count()
        countries = cleaning.country_rows(df).count()
        rollups = cleaning.rollup_rows(df).count()
        assert loaded == footer + countries + rollups, table


def test_cleaning_ignores_partitioning(spark):
    raw = read_raw(spark, sf_dir("odd")).coverage
    a = cleaning.clean_coverage(raw)
    b = cleaning.clean_coverage(raw.repartition(13))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
