"""Median fill, standardization and principal components against NumPy."""

import datetime as dt

import numpy as np
import pytest

from starlens.operators import pca


def _frame(spark, data, names):
    rows = [(dt.date(2020 + i // 12, i % 12 + 1, 1), *[float(v) for v in r]) for i, r in enumerate(data)]
    schema = "month date, " + ", ".join(f"{n} double" for n in names)
    return spark.createDataFrame(rows, schema)


def test_impute_median_fills_with_interpolated_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert [r.x for r in pca.impute_median(df, ["x"]).collect()] == [1.0, 2.0, 3.0, 10.0, 2.5]
    empty = spark.createDataFrame([(None,), (None,)], "y double")
    with pytest.raises(ValueError, match="y"):
        pca.impute_median(empty, ["y"])


def test_standardize_population_and_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0)], "a double, c double")
    out = pca.standardize(df, ["a", "c"]).collect()
    a = np.array([1.0, 2.0, 3.0, 10.0])
    assert [r.a for r in out] == pytest.approx(list((a - a.mean()) / a.std()))
    assert [r.c for r in out] == [0.0] * 4


def test_standardize_keeps_tiny_spread(spark):
    # values that differ only in the tenth digit, like an overtime ratio near 1
    vals = [1 - 1e-9 / (m + 1e-9) for m in (1.0, 2.5, 3.0, 7.0, 4.0)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    z = np.array([r.x for r in pca.standardize(df, ["x"]).collect()])
    v = np.array(vals)
    assert z == pytest.approx((v - v.mean()) / v.std(), rel=1e-4)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 3))
    data = np.column_stack([base[:, 0] * 3, base[:, 0] + base[:, 1], base[:, 1] * 2 - base[:, 2],
                            base[:, 2], rng.normal(size=40) * 0.1])
    names = ["f1", "f2", "f3", "f4", "f5"]
    z = pca.standardize(_frame(spark, data, names), names)
    fit = pca.fit_pca(z, names, n_components=3)
    zn = (data - data.mean(0)) / data.std(0)
    vals, vecs = np.linalg.eigh(np.cov(zn, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    assert fit.k == 3
    assert fit.explained == pytest.approx(list(vals[:3] / vals.sum()), rel=1e-6)
    for j in range(3):
        v = vecs[:, j]
        v = v * (1 if v[np.argmax(np.abs(v))] > 0 else -1)
        assert fit.loadings[j] == pytest.approx(list(v), abs=1e-6)
        lead = max(range(5), key=lambda i: abs(fit.loadings[j][i]))
        assert fit.loadings[j][lead] > 0
    scores = np.array([[r[f"PC{j + 1}"] for j in range(3)]
                       for r in pca.pca_scores(z, fit).orderBy("month").collect()])
    assert np.abs(scores.mean(0)).max() < 1e-9
    cov = np.cov(scores, rowvar=False)
    assert np.abs(cov - np.diag(np.diag(cov))).max() < 1e-8


def test_k_is_capped_by_rows_and_variance_table(spark):
    data = np.array([[1.0, 2.0, 0.0], [2.0, 1.0, 1.0], [4.0, 0.0, 3.0]])
    names = ["a", "b", "c"]
    z = pca.standardize(_frame(spark, data, names), names)
    fit = pca.fit_pca(z, names, n_components=5)
    assert fit.k == 3
    var = pca.explained_variance(spark, fit).collect()
    assert [r.component for r in var] == ["PC1", "PC2", "PC3"]
    ratios = [r.explained_variance_ratio for r in var]
    assert ratios == sorted(ratios, reverse=True)
    assert var[-1].cumulative_variance == pytest.approx(1.0)


def test_top_loadings_rank_and_ties(spark):
    df = spark.createDataFrame([("b", 0.5, -0.1), ("a", -0.5, 0.3), ("c", 0.1, 0.2)],
                               "feature string, PC1 double, PC2 double")
    rows = pca.top_loadings(df, n=2).orderBy("component", "rank").collect()
    assert [(r.component, r.rank, r.feature) for r in rows] == [
        ("PC1", 1, "a"), ("PC1", 2, "b"), ("PC2", 1, "a"), ("PC2", 2, "c")]
    assert rows[0].abs_loading == 0.5
