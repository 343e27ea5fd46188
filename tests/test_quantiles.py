"""Distributed exact quantiles and medians equal numpy's linear-interpolated ones."""

from __future__ import annotations

import random

import numpy as np
import pytest

from courtside.ml import prep
from courtside.ml.prep import exact_medians
from courtside.operators.stats import approx_quantiles, exact_quantiles

PROBS = [0.1, 0.25, 0.5, 0.75, 0.9]


@pytest.mark.parametrize("n", [1, 2, 3, 4, 7, 79, 500, 2001])
def test_exact_quantiles_match_numpy(spark, n):
    rnd = random.Random(n)
    # Repeated integers mixed with continuous values, so ties and brackets both occur.
    vals = [float(rnd.randint(0, n)) if rnd.random() < 0.5 else rnd.random() * 100 for _ in range(n)]
    df = spark.createDataFrame([(v, i % 3) for i, v in enumerate(vals)] + [(None, 0)], "x double, g int")
    got = {r["p"]: r["quantile"] for r in exact_quantiles(df, "x", PROBS).collect()}
    for p in PROBS:
        assert got[p] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)
    assert exact_medians(df, ["x"])["x"] == pytest.approx(float(np.median(vals)), abs=1e-9)
    for r in exact_quantiles(df, "x", [0.25, 0.75], ["g"]).collect():
        group = [v for i, v in enumerate(vals) if i % 3 == r["g"]]
        assert r["quantile"] == pytest.approx(float(np.quantile(group, r["p"])), abs=1e-9)


def test_all_null_column_has_no_median(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert exact_medians(df, ["x"]) == {"x": None}


def test_medians_stay_exact_when_brackets_are_narrowed(spark, monkeypatch):
    monkeypatch.setattr(prep, "BRACKET", 3)
    rng = np.random.default_rng(7)
    x = np.stack([rng.normal(size=4000), rng.integers(0, 5, 4000), np.repeat([1.0, 9.0], 2000)], axis=1)
    table = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double")
    for accuracy in (50, 10_000):
        got = prep.exact_medians(table, ["a", "b", "c"], accuracy)
        assert list(got.values()) == pytest.approx(np.median(x, axis=0).tolist())


def test_approximate_deciles_are_close_in_rank(spark):
    x = np.random.default_rng(8).permutation(5000)
    table = spark.createDataFrame([(2000 + int(v) % 2, int(v)) for v in x], "season int, pts long")
    got = approx_quantiles(table, ["pts"]).collect()
    assert len(got) == 18 and all(abs(r.value - 500 * r.decile) <= 4 for r in got)
