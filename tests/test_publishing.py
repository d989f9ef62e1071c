"""Tables published together, and analyses that other sessions query by name. All rows are made up for the test."""

from __future__ import annotations

import threading

import pytest
from immunolytics.plans import analyses
from immunolytics.plans.named_analyses import reader_session
from immunolytics.sources.warehouse import publish, write_version


def test_a_reader_meets_the_tables_of_one_load_only(spark):
    def load(k: int) -> None:
        tables = {name: spark.createDataFrame([(k,)], "v long") for name in ("first", "second")}
        publish(spark, "t_together", write_version(spark, "t_together", tables))

    load(0)
    reader = spark.newSession()
    both = "SELECT (SELECT MAX(v) FROM t_together.first) a, (SELECT MAX(v) FROM t_together.second) b"
    writer = threading.Thread(target=lambda: [load(k) for k in range(1, 6)])
    writer.start()
    seen = []
    while writer.is_alive() or not seen:
        seen.append(tuple(reader.sql(both).first()))
    writer.join()
    seen.append(tuple(reader.sql(both).first()))
    assert all(a == b for a, b in seen) and seen[-1] == (5, 5)


def test_readers_do_not_judge_a_table_by_its_compressed_files(spark, tmp_path):
    for name in ("a", "b"):
        spark.range(200_000).selectExpr("id % 1000 AS k", "repeat('x', 200) AS v").sort("k").write.parquet(str(tmp_path / name))
    reader = reader_session(spark)
    a, b = (reader.read.parquet(str(tmp_path / name)) for name in ("a", "b"))
    joined = a.join(b, ["k", "v"], "left_semi")
    assert joined.count() == 200_000
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
