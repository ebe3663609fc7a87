"""Reports worked out by hand on small tables made up for the test."""

import datetime as dt

from starlens.config import SALES
from starlens.operators import analytics, cleaning, star
from starlens.operators.features import align_months


def day(month, d=1, hour=0, year=2024):
    return dt.datetime(year, month, d, hour)


def rows(df, *columns):
    """All rows as tuples in a fixed order, months as their number."""
    plain = lambda v: v.month if isinstance(v, dt.date) and not isinstance(v, dt.datetime) else v
    return sorted((tuple(map(plain, r)) for r in (df.select(*columns) if columns else df).collect()), key=str)


FACT = "sale_id long, date_id int, product_key long, customer_key long, store_key long, quantity double, sales_amount double"
LINES = [(1, 20240105, 1, 7, 1, 2.0, 10.0), (1, 20240105, 2, 7, 1, 1.0, None), (2, 20240120, 1, 0, 1, 1.0, 4.0),
         (3, 20240203, 1, 8, 2, -1.0, -5.0), (4, None, 1, 8, 2, 9.0, 99.0)]


def test_sales_by_segment_and_by_store(spark):
    fact = spark.createDataFrame(LINES, FACT)
    customers = spark.createDataFrame([(7, "Loyal"), (8, "Loyal"), (0, None)], "customer_key long, segment_label string")
    by_segment = rows(analytics.monthly_sales_by_segment(fact, customers), "month", "segment_label", "lines", "sales_amount_total")
    assert by_segment == [(1, "Loyal", 2, 10.0), (1, None, 1, 4.0), (2, "Loyal", 1, -5.0)]
    by_store = rows(analytics.store_monthly_sales(fact), "store_key", "month", "lines", "sales_amount_total", "sales_qty_total", "receipts")
    assert by_store == [(1, 1, 3, 14.0, 4.0, 2), (2, 2, 1, -5.0, -1.0, 1)]


def test_sql_report_counts_each_customer_once_a_level(spark):
    spark.createDataFrame([*LINES, (5, 20240501, 1, 7, 1, 1.0, 1.0)], FACT).createOrReplaceTempView("fact_sales")
    spark.createDataFrame([(7, "Loyal"), (8, "New"), (0, None)], "customer_key long, segment_label string").createOrReplaceTempView("dim_customer")
    calendar = [(20240105, 2024, 1), (20240120, 2024, 1), (20240203, 2024, 1), (20240501, 2024, 2)]
    spark.createDataFrame(calendar, "date_id int, year int, quarter int").createOrReplaceTempView("dim_date")
    try:
        got = set(map(tuple, spark.sql(analytics.SALES_BY_QUARTER_AND_SEGMENT).collect()))
    finally:
        for view in ("fact_sales", "dim_customer", "dim_date"):
            spark.catalog.dropTempView(view)
    assert got == {("segment", 2024, 1, "Loyal", 2, 1, 10.0), ("segment", 2024, 1, "New", 1, 1, -5.0), ("segment", 2024, 1, None, 1, 0, 4.0),
                   ("segment", 2024, 2, "Loyal", 1, 1, 1.0), ("quarter", 2024, 1, None, 4, 2, 9.0), ("quarter", 2024, 2, None, 1, 1, 1.0),
                   ("year", 2024, None, None, 5, 2, 10.0), ("all", None, None, None, 5, 2, 10.0)}


def test_arrival_lag_and_repeats(spark):
    sales = spark.createDataFrame([(day(1, 30), day(2, 2)), (day(1, 2), day(2, 2)), (day(3, 1, 12), day(3, 2, 6)), (None, day(3))],
                                  "sale_date timestamp_ntz, loaded_at timestamp_ntz")
    assert rows(analytics.sales_arrival_lag(sales)) == [(1, 2, 2, 31), (3, 3, 1, 0)]
    raw, kept = (spark.createDataFrame([(f,) for f in files], "source_file string") for files in ("aaabb", "aa"))
    assert rows(analytics.repeat_rows_by_file("sales", raw, kept)) == [("sales", "a", 3, 2, 1), ("sales", "b", 2, 0, 2)]


def test_coverage_and_orphans(spark):
    sales = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (None,)], "product_id long")
    stock = spark.createDataFrame([("PRD_0001",), ("prd-2 ",), ("PRD_0002",), ("PRD_0009",), ("PRD_NEW",), (None,)], "product_code string")
    assert rows(analytics.product_inventory_coverage(sales, stock)) == [(4, 3, 2, 0.5)]
    fact = spark.createDataFrame([(1, 5), (1, 6), (None, 6), (3, 6)], "a long, b long")
    keys = [("fact", "a", "dim_a", "id"), ("fact", "b", "dim_b", "id")]
    members = {"dim_a": [(1,), (1,)], "dim_b": [(5,)]}
    tables = {"fact": fact, **{name: spark.createDataFrame(ids, "id long") for name, ids in members.items()}}
    assert rows(analytics.fact_key_orphans(tables, keys)) == [("fact", "a", 1, 1), ("fact", "b", 3, 0)]


def test_cohorts_follow_the_first_purchase(spark):
    lines = [(1, day(1), 5.0), (1, day(1, 9), 5.0), (1, day(3), 1.0), (2, day(1, 31), 2.0), (3, day(3), 4.0), (None, day(1), 9.0), (4, None, 9.0)]
    sales = spark.createDataFrame(lines, "customer_id long, sale_date timestamp_ntz, sales_amount double")
    # cohort, months since, size, active customers, lines, spend
    assert rows(analytics.customer_cohorts(sales)) == [(1, 0, 2, 2, 3, 12.0), (1, 2, 2, 1, 1, 1.0), (3, 0, 1, 1, 1, 4.0)]


def test_months_of_all_sources(spark):
    sales = spark.createDataFrame([(20240105,), (None,)], "date_id int")
    hr = spark.createDataFrame([(day(1, 9),), (day(2),)], "review_date timestamp_ntz")
    stock = spark.createDataFrame([(20240301,)], "date_id int")
    assert rows(align_months(sales, hr, stock)) == [(1, True, True, False), (2, False, True, False), (3, False, False, True)]


def test_profile_tells_long_texts_apart(spark):
    long = "x" * 5000
    data = [(1, 2.0, day(1), long + "a", "f"), (1, None, day(2), long + "b", "f"), (3, -4.0, None, long + "a", "f"), (None, 2.0, None, "", "g"), (4, 2.0, None, None, "g")]
    df = spark.createDataFrame(data, "id long, amount double, at timestamp_ntz, note string, source_file string")
    got = {r.column_name: tuple(r)[2:] for r in analytics.profile_columns(df, "t").collect()}
    assert got == {"id": (5, 1, 3, 1.0, 4.0, None, None), "amount": (5, 1, 2, -4.0, 2.0, None, None),
                   "at": (5, 3, 2, None, None, day(1), day(2)), "note": (5, 1, 3, None, None, None, None)}


def test_profile_keeps_no_row_as_wide_as_the_table(spark):
    df = spark.createDataFrame([(i, float(i), day(1), "f") for i in range(3)], "id long, amount double, at timestamp_ntz, source_file string")
    profile = analytics.profile_columns(df, "t")
    assert "Expand" not in profile._jdf.queryExecution().optimizedPlan().toString()
    empty = {r.column_name: tuple(r)[2:5] for r in analytics.profile_columns(df.limit(0), "t").collect()}
    assert empty == dict.fromkeys(("id", "amount", "at"), (0, 0, 0))


def test_a_return_to_a_department_is_a_new_stay(spark):
    reviews = [(7, 1, day(1), 10.0), (7, 1, day(2), 30.0), (7, 2, day(3), 50.0), (7, 1, day(4), 70.0), (7, None, day(5), 90.0), (8, 3, day(1), None)]
    hr = spark.createDataFrame([(e, d, at, day(6), "made-up.xlsx", i, pay, 1.0) for i, (e, d, at, pay) in enumerate(reviews)],
                               "employee_id long, department_id long, review_date timestamp_ntz, loaded_at timestamp_ntz, "
                               "source_file string, source_row long, salary double, bonus double")
    got = rows(star.dim_employee_history(hr), "employee_key", "department_id", "valid_from", "valid_to", "is_current", "salary")
    assert sorted(got, key=lambda r: (r[0], r[2])) == [
        (7, 1, day(1), day(3), False, 20.0), (7, 2, day(3), day(4), False, 50.0), (7, 1, day(4), None, True, 70.0), (8, 3, day(1), None, True, None)]


def test_cells_that_lose_their_value(spark):
    cells = [("2024-01-05", "1.234,56", 1.0), ("31/02/2023", "n/a", float("nan")), (None, None, None), ("2024/01/05", "", 2.0)]
    raw = spark.createDataFrame([(*c, "made-up.xlsx", i) for i, c in enumerate(cells)],
                                "Sale_Date string, Sales_Amount string, Quantity double, source_file string, source_row long")
    mapping = [("Sale_Date", "sale_date", 1), ("Sales_Amount", "sales_amount", 2), ("Quantity", "quantity", 3)]
    assert rows(cleaning.bad_cells(raw, "sale_rows", mapping, SALES), "source_row", "column_name", "raw", "problem") == [
        (1, "Quantity", "NaN", "nan"), (1, "Sale_Date", "31/02/2023", "bad_date"), (1, "Sales_Amount", "n/a", "bad_number"),
        (3, "Sales_Amount", "", "bad_number")]


def test_stock_by_warehouse_and_reviews_by_department(spark):
    counts = [(1, 20240105, 10.0, 4.0, 2.0, 20.0), (1, 20240109, 0.0, 4.0, 4.0, 0.0), (2, 20240105, -2.0, None, None, 7.0), (1, None, 99.0, 1.0, 1.0, 1.0)]
    fact = spark.createDataFrame(counts, "warehouse_key long, date_id int, stock_qty double, reorder_level double, unit_cost double, total_value double")
    assert rows(analytics.warehouse_monthly_inventory(fact), "warehouse_key", "month", "inv_stock_avg", "inv_stockouts", "inv_reorder_gap_avg",
                "unit_cost_avg", "inv_value_total") == [(1, 1, 5.0, 1.0, 1.0, 3.0, 20.0), (2, 1, -2.0, 1.0, None, None, 7.0)]
    reviews = [(3, day(1), 4.0, 40.0, 0.0, 100.0, 10.0), (3, day(1, 8), 2.0, 20.0, 0.0, 300.0, None), (None, day(1), 1.0, 1.0, 1.0, 1.0, 1.0), (3, None, 1.0, 1.0, 1.0, 1.0, 1.0)]
    hr = spark.createDataFrame(reviews, "department_id long, review_date timestamp_ntz, performance_score double, hours_worked double, "
                                        "overtime_hours double, salary double, bonus double")
    assert rows(analytics.department_monthly_hr(hr), "department_id", "month", "perf_score_avg", "hours_worked_avg", "overtime_ratio",
                "salary_avg", "bonus_avg") == [(3, 1, 3.0, 30.0, 0.0, 200.0, 10.0)]
