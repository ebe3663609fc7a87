"""Cases where totals, keys and labels are easily got wrong, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starlens.functions import exact_mean, exact_total, product_id_from_code
from starlens.operators import analytics, pca, rfm
from starlens.operators.cleaning import normalize_columns


@pytest.mark.parametrize("values, total", [([1e27, 2.0, 4.0], 1e27), ([9e25, 9e25], 1.8e26), ([1e-13, 2e-13], 3e-13),
                                           ([0.1, 0.2, None], 0.3), ([], 0.0)])
def test_totals_leave_nothing_out(spark, values, total):
    got = spark.createDataFrame([(v,) for v in values], "x double").agg(exact_total(F.col("x")), exact_mean(F.col("x"))).first()
    n = sum(v is not None for v in values)
    assert got[0] == pytest.approx(total, rel=1e-12)
    assert got[1] == (pytest.approx(total / n, rel=1e-12) if n else None)


def test_code_that_ends_in_a_line_break_has_no_id(spark):
    codes = spark.createDataFrame([("PRD_0084",), ("PRD_0084\n",)], "c string")
    assert [r[0] for r in codes.select(product_id_from_code(F.col("c"))).collect()] == [84, None]


def test_only_equal_values_count_as_constant(spark):
    rows = spark.createDataFrame([(1_000_000.0 + i % 2 * 0.001, 5.0) for i in range(4000)], "x double, y double")
    got = pca.standardize(rows).agg(F.max("x"), F.min("x"), F.max("y")).first()
    assert (got[0], got[1]) == pytest.approx((1.0, -1.0), rel=1e-3)
    assert got[2] == 0.0


def test_customer_with_key_zero_counts(spark):
    customers = spark.createDataFrame([(0, "Gold", 5.0, 1), (7, "Gold", 6.0, 3)],
                                      "customer_key long, segment_label string, monetary double, recency_days int")
    assert analytics.segment_summary(customers).first()["customers"] == 2


def test_today_ignores_the_time_zone(spark):
    sales = spark.sql("SELECT 1L customer_id, 1L sale_id, TIMESTAMP_NTZ'2024-01-01' sale_date, 2D sales_amount")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert rfm.rfm_metrics(sales, dt.datetime(2024, 1, 10)).first()["recency_days"] == 9
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_unmapped_header_like_a_canonical_name(spark):
    raw = spark.createDataFrame([("a", "b")], "Date string, Snapshot_Date string")
    got = normalize_columns(raw, [("Date", "snapshot_date", 1)])
    assert got.columns == ["snapshot_date", "Snapshot_Date_raw"] and got.first() == ("a", "b")
