"""Approximate quantiles, median fill and distinct counts stay within their stated bounds."""

import numpy as np
from pyspark.sql import functions as F

from starlens.operators import analytics, pca, rfm


def _rank_ok(values, v, p, err=0.01):
    values = np.asarray(values)
    n = len(values)
    return (values < v).sum() <= (p + err) * n and (values > v).sum() <= (1 - p + err) * n


def test_approx_cuts_within_rank_error(spark):
    rng = np.random.default_rng(11)
    vals = rng.lognormal(3, 1, 20_000)
    df = spark.createDataFrame([(float(v), int(v) % 50, float(v)) for v in vals],
                               "recency_days double, frequency long, monetary double")
    cuts = rfm.approx_quintile_cuts(df)
    for metric, column in [("recency_days", vals), ("frequency", vals.astype(int) % 50), ("monetary", vals)]:
        for p, v in zip(rfm.QUINTILE_PROBS, cuts[metric]):
            assert _rank_ok(column, v, p), (metric, p, v)


def test_approx_median_fill_within_rank_error(spark):
    vals = [float(i) for i in range(1001)]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    filled = pca.approx_impute_median(df, ["x"]).collect()[-1].x
    assert abs(vals.index(filled) - 500) <= 0.01 * 1001


def test_distinct_customers_estimate(spark):
    rows = [(20240100 + d % 28 + 1, c) for d in range(60) for c in range(d * 100, d * 100 + 3000)]
    fact = spark.createDataFrame(rows, "date_id int, customer_key long")
    est = analytics.approx_monthly_distinct_customers(fact).first().customers
    exact = fact.where(F.col("customer_key") != 0).select("customer_key").distinct().count()
    assert abs(est - exact) / exact < 0.06
