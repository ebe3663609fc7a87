"""Exact quantiles and grouped medians against NumPy."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlens.operators import quantiles
from starlens.operators.quantiles import exact_quantiles, grouped_median, grouped_quantiles
from starlens.operators.running import running_totals


def _numpy_cuts(values, probs):
    return [float(np.quantile(np.array(values, dtype=float), p, method="linear")) for p in probs]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    # ties on purpose: a third of the rows share one value
    values = [float(v) for v in rng.integers(0, 400, 3000)] + [17.0] * 1500
    df = spark.createDataFrame([(v, None) for v in values] + [(None, None)], "x double, y double")
    probs = [0.2, 0.4, 0.6, 0.8]
    got = exact_quantiles(df, ["x", "y"], probs)
    assert got["x"] == pytest.approx(_numpy_cuts(values, probs))
    assert got["y"] == [None] * 4


def test_small_inputs(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    assert exact_quantiles(df, ["x"], [0.2, 0.4, 0.6, 0.8])["x"] == pytest.approx([1.6, 2.2, 2.8, 5.8])
    one = spark.createDataFrame([(5.0,)], "x double")
    assert exact_quantiles(one, ["x"], [0.2, 0.8])["x"] == [5.0, 5.0]


def test_grouped_median(spark):
    rows = [(1, 1.0, None), (1, 2.0, 5.0), (1, 3.0, None), (1, 10.0, None), (2, 4.0, None),
            (2, 4.0, 1.0), (2, 9.0, 3.0), (3, None, None)]
    df = spark.createDataFrame(rows, "k long, a double, b double")
    got = {r.k: (r.a, r.b) for r in grouped_median(df, ["k"], ["a", "b"]).collect()}
    assert got[1] == (2.5, 5.0)
    assert got[2] == (4.0, 2.0)
    assert 3 not in got


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=400))
def test_exact_quantiles_property(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    probs = [0.0, 0.2, 0.5, 0.8, 1.0]
    got = exact_quantiles(df, ["x"], probs)["x"]
    assert got == pytest.approx(_numpy_cuts(values, probs))


def test_one_large_group_among_small_ones(spark):
    rng = np.random.default_rng(5)
    rows = [(1, float(v)) for v in rng.integers(0, 1000, 3000)]
    rows += [(2, float(v)) for v in (5, 1, 9, 9)] + [(3, None), (4, 2.0)]
    df = spark.createDataFrame(rows, "k long, x double")
    probs = [0.2, 0.5, 0.8]
    got = {r.k: [r[f"x_{i}"] for i in range(3)] for r in grouped_quantiles(df, ["k"], ["x"], probs).collect()}
    assert got[1] == pytest.approx(_numpy_cuts([v for k, v in rows if k == 1], probs))
    assert got[2] == pytest.approx(_numpy_cuts([5, 1, 9, 9], probs))
    assert got[4] == [2.0] * 3
    assert 3 not in got


def test_only_values_near_the_wanted_ranks_are_ranked(spark, monkeypatch):
    ranked = []

    def watched(df, *args):
        ranked.append(df.count())
        return running_totals(df, *args)

    monkeypatch.setattr(quantiles, "running_totals", watched)
    values = [1.003 ** i for i in range(3000)] + [-float(i) for i in range(500)]
    got = exact_quantiles(spark.createDataFrame([(v,) for v in values], "x double"), ["x"], [0.2, 0.8])["x"]
    assert got == pytest.approx(_numpy_cuts(values, [0.2, 0.8]))
    assert ranked[0] < 100
