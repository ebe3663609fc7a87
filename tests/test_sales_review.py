"""Misread numbers and the drivers of sales, worked out by hand on lines made up for the test."""

import datetime as dt

import pytest

from starlens.operators.sales_review import repair_misread_sales, sales_change_drivers


def test_only_a_single_way_to_repair_counts(spark):
    lines = [(1, 2.0, 10.0, 25.0, 15.0), (2, 2.0, 7500.0, 0.0, 15.0), (3, 2.0, 10.0, 7500.0, 18.5), (4, 1.0, 1.5, 0.0, 1500.0),
             (5, 1.0, None, 0.0, 1.0), (6, 1.0, 5.0, 0.0, 9.0), (7, 0.0, 4000.0, 0.0, 8.0), (8, 0.0, 4000.0, 9000.0, 8.0)]
    sales = spark.createDataFrame(lines, "sale_id long, quantity double, unit_price double, discount_percent double, sales_amount double")
    repaired = repair_misread_sales(sales)
    got = {r.sale_id: r for r in repaired.collect()}
    assert {i: (r.status, r.repaired_column) for i, r in got.items()} == {
        1: ("agrees", None), 2: ("repaired", "unit_price"), 3: ("repaired", "discount_percent"), 4: ("repaired", "sales_amount"),
        5: ("incomplete", None), 6: ("contradictory", None), 7: ("repaired", "sales_amount"), 8: ("repaired", "sales_amount")}
    assert (got[2].unit_price, got[3].discount_percent, got[4].sales_amount) == (7.5, 7.5, 1.5)
    numbers = lambda df: sorted(map(tuple, df.select(sales.columns).collect()))
    assert [r for r in numbers(repair_misread_sales(repaired.select(sales.columns))) if None not in r] == [r for r in numbers(repaired) if None not in r]


def test_effects_add_up_to_the_change(spark):
    day = lambda month: dt.datetime(2024, month, 9)
    lines = [(day(1), 1, 10.0, 100.0), (day(1), 2, 5.0, 50.0), (day(1), None, 1.0, 7.0),
             (day(2), 1, 20.0, 240.0), (day(2), 3, 1.0, 30.0), (day(2), 1, None, 5.0), (None, 1, 1.0, 1000.0),
             (day(4), 1, 1.0, 11.0), (day(4), 2, None, None)]
    sales = spark.createDataFrame(lines, "sale_date timestamp_ntz, product_id long, quantity double, sales_amount double")
    got = {r.month.month: tuple(r)[1:] for r in sales_change_drivers(sales).collect()}
    # sales, change, price (12 instead of 10 for 20 pieces), volume (10 pieces more at 10), added, dropped, other
    assert got == {1: pytest.approx((157, 157, 0, 0, 150, 0, 7)), 2: pytest.approx((275, 118, 40, 100, 30, -50, -2)),
                   4: pytest.approx((11, 11, 0, 0, 11, 0, 0))}  # nothing was sold in March
