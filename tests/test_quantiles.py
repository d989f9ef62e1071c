"""Exact quantiles against numpy, on values made up for the test: near-unique, heavily repeated, tiny and NULL groups."""

from __future__ import annotations

import numpy as np
import pytest

from immunolytics.operators import stats

SHARES = [0.0, 0.25, 0.5, 0.9, 1.0]


@pytest.mark.parametrize("margin", [stats.MARGIN, 0.0])
def test_equals_numpy_for_any_bounds(spark, monkeypatch, margin):
    monkeypatch.setattr(stats, "MARGIN", margin)
    rng = np.random.default_rng(5)
    groups = {
        "unique": rng.lognormal(0, 3, 20_000), "repeated": rng.integers(0, 4, 5_000).astype(float), "one": np.array([7.5]),
        "two": np.array([1.0, 2.0]), "hot": np.concatenate([np.full(9_000, 3.0), rng.normal(3, 1, 1_000)]),
    }
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("one", None), ("none", None), (None, 1.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    found = {r.g: (r.n, r.quantiles) for r in stats.exact_quantiles(df, ["g"], "v", SHARES).collect()}
    assert set(found) == set(groups)
    for g, values in groups.items():
        assert found[g][0] == len(values)
        assert found[g][1] == pytest.approx(list(np.quantile(values, SHARES)), rel=1e-12)
