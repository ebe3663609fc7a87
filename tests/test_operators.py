"""Hand-written edge cases for the cleaning, star-schema and feature operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starlens.config import INVENTORY, SALES
from starlens.operators import cleaning, features, rfm, star


def test_normalize_columns_is_exact_and_simultaneous(spark):
    # made-up headers: 'qty' differs from the mapped 'Qty' by case only
    df = spark.createDataFrame([(1, "a", 2.0, "x")], "A long, B string, qty double, Extra string")
    mapping = [("A", "B", 1), ("B", "A", 2), ("Qty", "quantity", 3), ("Missing", "gone", 4)]
    out = cleaning.normalize_columns(df, mapping, {"gone": "double", "quantity": "double"})
    assert out.columns == ["B", "A", "quantity", "gone", "qty", "Extra"]
    row = out.first()
    assert (row.B, row.A, row.quantity, row.gone, row.qty) == (1, "a", None, None, 2.0)
    assert dict(out.dtypes)["gone"] == "double"


def test_repeats_after_coercion_keep_first_landed_copy(spark):
    t = dt.datetime
    rows = [("1.234,56", "n", "f2", 1, t(2024, 1, 2)), ("1,234.56", "n", "f1", 9, t(2024, 1, 3)),
            ("1234.56", "n", "f1", 3, t(2024, 1, 2)), ("1234.56", "N", "f1", 4, t(2024, 1, 1)),
            (None, None, "f3", 1, t(2024, 1, 5)), (None, None, "f3", 2, t(2024, 1, 5))]
    df = spark.createDataFrame(rows, "amount string, note string, source_file string, source_row long, "
                                     "loaded_at timestamp_ntz")
    out = cleaning.drop_duplicate_rows(cleaning.coerce_numeric(df, ["amount"]))
    got = sorted((r.amount, r.note, r.source_file, r.source_row) for r in out.collect()
                 if r.amount is not None)
    assert got == [(1234.56, "N", "f1", 4), (1234.56, "n", "f1", 3)]
    nulls = [r for r in out.collect() if r.amount is None]
    assert [(r.source_file, r.source_row) for r in nulls] == [("f3", 1)]
    again = cleaning.drop_duplicate_rows(out)
    assert again.count() == out.count()


def test_add_unknown_row_once(spark):
    df = spark.createDataFrame([(5, "x"), (7, "y")], "k long, name string")
    once = star.add_unknown_row(df, "k", 0, name="UNKNOWN", ignored="z")
    twice = star.add_unknown_row(once, "k", 0, name="UNKNOWN")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert (0, "UNKNOWN") in [tuple(r) for r in once.collect()]
    with_zero = spark.createDataFrame([(0, "real")], "k long, name string")
    assert star.add_unknown_row(with_zero, "k", 0, name="UNKNOWN").collect() == with_zero.collect()


def _sales(spark, rows):
    schema = ("sale_id long, sale_date timestamp_ntz, product_id long, customer_id long, store_id long, "
              "quantity double, unit_price double, discount_percent double, sales_amount double, "
              "profit_margin double, Notes string, source_file string, source_row long, "
              "loaded_at timestamp_ntz")
    full = [(*r, *([None] * (14 - len(r)))) for r in rows]
    return spark.createDataFrame(full, schema)


def test_dim_date_range_and_weekdays(spark):
    t = dt.datetime
    sales = _sales(spark, [(1, t(2024, 2, 27, 23)), (2, t(2024, 3, 1, 1)), (3, None)])
    days = star.dim_date(sales).orderBy("date").collect()
    assert [d.date_id for d in days] == [20240227, 20240228, 20240229, 20240301]
    assert [d.day_of_week for d in days] == [2, 3, 4, 5]
    assert not any(d.is_weekend for d in days)
    assert star.dim_date(_sales(spark, [(1, None)])).count() == 0
    assert len(star.dim_date(_sales(spark, [(1, None)])).columns) == 8


def test_rfm_single_customer_and_unknown_sales(spark):
    t = dt.datetime
    sales = _sales(spark, [(1, t(2024, 1, 1), 1, 42, 1, 1.0, 1.0, 0.0, None),
                           (2, t(2024, 1, 10), 1, None, 1, 1.0, 1.0, 0.0, 5.0)])
    dim = {r.customer_key: r for r in rfm.dim_customer(sales).collect()}
    c = dim[42]
    assert (c.recency_days, c.frequency, c.monetary) == (10, 1, 0.0)
    assert (c.r_score, c.f_score, c.m_score, c.segment_score, c.segment_label) == (5, 1, 1, 7, "Regular")
    assert dim[0].recency_days is None and dim[0].segment_label is None


def test_dim_product_codes_and_categories(spark):
    sales = _sales(spark, [(1, None, 7), (2, None, 12345), (3, None, None)])
    inv = spark.createDataFrame([("PRD_0007", 1), ("prd-7", 2), ("PRD_NEW", 3), ("PRD_0009", 4)],
                                "product_code string, category_id long")
    rows = sorted((r.product_key, r.product_code, r.category_id) for r in star.dim_product(sales, inv).collect())
    assert rows == [(0, "UNKNOWN", None), (7, "PRD_0007", 1), (7, "prd-7", 2), (12345, "PRD_12345", None)]


def test_fact_inventory_keys(spark):
    rows = [(1, None, None, "PRD_NEW", 0.0), (2, dt.datetime(2024, 5, 6), 3, "PRD_0084", -1.0)]
    inv = spark.createDataFrame(rows, "inventory_id long, snapshot_date timestamp_ntz, warehouse_id long, "
                                      "product_code string, stock_qty double")
    for c in ["reorder_level", "unit_cost", "total_value", "source_file", "source_row"]:
        inv = inv.withColumn(c, F.lit(None).cast("double" if c not in ("source_file", "source_row") else
                                                 ("string" if c == "source_file" else "long")))
    out = sorted(star.fact_inventory_snapshot(inv).collect(), key=lambda r: r.inventory_id)
    assert (out[0].date_id, out[0].product_key, out[0].warehouse_key) == (None, 0, 0)
    assert (out[1].date_id, out[1].product_key, out[1].warehouse_key) == (20240506, 84, 3)


def test_stockouts_and_gap(spark):
    rows = [(20240101, 0.0, 1.0), (20240102, -1.0, None), (20240103, None, 2.0), (20240104, 5.0, 1.0)]
    fact = spark.createDataFrame(rows, "date_id int, stock_qty double, reorder_level double")
    fact = fact.withColumn("unit_cost", F.lit(None).cast("double")).withColumn("total_value", F.lit(None).cast("double"))
    m = features.monthly_inventory(fact).first()
    assert m.inv_stockouts == 2.0
    assert m.inv_reorder_gap_avg == pytest.approx(((0 - 1) + (5 - 1)) / 2)
    assert m.inv_value_total == 0.0 and m.unit_cost_avg is None


def test_monthly_features_empty_without_sales_and_zero_fill(spark):
    empty_sales = spark.createDataFrame([], "month date, sales_amount_total double, sales_qty_total double, "
                                            "avg_discount double, avg_profit_margin double")
    hr = spark.createDataFrame([(dt.date(2024, 1, 1), 1.0, 2.0, 0.5, 3.0, 4.0)],
                               "month date, perf_score_avg double, hours_worked_avg double, "
                               "overtime_ratio double, salary_avg double, bonus_avg double")
    out = features.monthly_features(empty_sales, hr, None)
    assert out.count() == 0 and len(out.columns) == 15
    sales = spark.createDataFrame([(dt.date(2024, 2, 1), 1.0, 1.0, 1.0, 1.0)], empty_sales.schema)
    filled = features.monthly_features(sales, None, None).collect()
    assert len(filled) == 1 and filled[0].perf_score_avg == 0.0 and filled[0].inv_value_total == 0.0


def test_missing_source_names_domain(spark, scratch):
    from starlens.plans import jobs

    with pytest.raises(FileNotFoundError, match="sales"):
        jobs.ingest(spark, scratch, f"{scratch}/staging")
    assert SALES.name == "sales" and INVENTORY.name == "inventory"


def test_overtime_share_option(spark):
    rows = [(dt.datetime(2024, 1, 3), 4.0, 40.0), (dt.datetime(2024, 1, 9), 0.0, 30.0)]
    hr = spark.createDataFrame(rows, "review_date timestamp_ntz, overtime_hours double, hours_worked double")
    for c in ["performance_score", "salary", "bonus"]:
        hr = hr.withColumn(c, F.lit(None).cast("double"))
    default = features.monthly_hr(hr).first().overtime_ratio
    share = features.monthly_hr(hr, overtime_share_of_hours=True).first().overtime_ratio
    assert default == pytest.approx(2.0 / (2.0 + 1e-9)) and share == pytest.approx(2.0 / 35.0)


def test_staging_format_parameter(spark, scratch):
    from starlens.sources import staging

    df = spark.createDataFrame([(1, "a")], "id long, name string")
    assert staging.write_staging(df, f"{scratch}/t", fmt="csv") == "csv"
    back = staging.read_staging(spark, f"{scratch}/t", df.schema, "t")
    assert back.collect() == df.collect()
    with pytest.raises(ValueError):
        staging.write_staging(df, f"{scratch}/u", fmt="xlsx")
