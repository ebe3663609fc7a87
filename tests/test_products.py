"""Product reports on a few made-up rows, with results worked out by hand."""

import datetime as dt

from starlens.operators import products


def test_cover_takes_the_latest_snapshot_of_each_warehouse(spark):
    stock = spark.sql("""SELECT * FROM VALUES ('P_1', 1L, 9D, '2024-02-01', 1L), ('p-01', 1L, 20D, '2024-02-20', 2L),
        ('P_1', null, 9D, '2024-02-03', 3L), ('P_2', 1L, 5D, '2024-02-03', 4L), ('NEW', 1L, 5D, '2024-02-03', 5L)
        t(product_code, warehouse_id, stock_qty, day, source_row)""").selectExpr(
        "*", "cast(day as timestamp_ntz) snapshot_date", "timestamp_ntz'2024-03-01' loaded_at", "'f' source_file")
    sales = spark.sql("SELECT 1L product_id, timestamp_ntz'2024-02-09 10:00:00' sale_date, 14.5D quantity")
    got = {r.product_key: tuple(r)[2:] for r in products.stock_cover_days(sales, stock).collect()}
    assert got == {1: (29.0, 14.5, 58.0), 2: (5.0, 0.0, None)}


def test_a_product_counts_in_each_of_its_categories(spark):
    fact = spark.createDataFrame([(20240105, 1, 10.0, 1.0), (20240106, 1, 5.0, None), (20240107, 2, 1.0, 1.0), (None, 1, 9.0, 9.0)],
                                 "date_id int, product_key long, sales_amount double, quantity double")
    dim = spark.createDataFrame([(1, 7), (1, 7), (1, 8), (2, None)], "product_key long, category_id long")
    got = {r.category_id: tuple(r)[2:] for r in products.product_category_monthly(fact, dim).collect()}
    assert got == {7: (2, 1, 15.0, 1.0), 8: (2, 1, 15.0, 1.0), None: (1, 1, 1.0, 1.0)}


def test_pairs_count_receipts_once(spark):
    rows = [(1, 5), (1, 5), (1, 6), (2, 5), (2, 6), (3, 5), (4, 9), (None, 6), (4, None)]
    got = products.product_pairs(spark.createDataFrame(rows, "sale_id long, product_id long")).collect()
    assert [tuple(r) for r in got] == [(5, 6, 2, 2 * 4 / (3 * 2))]


def test_sales_are_costed_at_the_latest_known_cost(spark):
    stock = spark.sql("""SELECT *, 'f' source_file, timestamp_ntz'2024-03-01' loaded_at FROM VALUES
        ('P_1', timestamp_ntz'2024-01-05', 2D, 1L), ('P-01', timestamp_ntz'2024-01-05', 3D, 2L),
        ('P_1', timestamp_ntz'2024-01-20 12:00:00', 5D, 3L), ('P_1', timestamp_ntz'2024-01-25', null, 4L)
        t(product_code, snapshot_date, unit_cost, source_row)""")
    sales = spark.sql("""SELECT *, 'g' source_file, timestamp_ntz'2024-03-01' loaded_at FROM VALUES
        (1L, timestamp_ntz'2024-01-04', 1D, 10D, 1L), (1L, timestamp_ntz'2024-01-05', 2D, 10D, 2L),
        (1L, timestamp_ntz'2024-01-20 11:59:59', 1D, 10D, 3L), (1L, timestamp_ntz'2024-01-31', -1D, -9D, 4L),
        (2L, timestamp_ntz'2024-01-31', 1D, 9D, 5L), (null, timestamp_ntz'2024-02-01', 1D, 9D, 6L), (1L, null, 1D, 9D, 7L)
        t(product_id, sale_date, quantity, sales_amount, source_row)""")
    got = [tuple(r)[1:] for r in products.monthly_gross_profit(sales, stock).orderBy("month").collect()]
    assert got == [(5, 3, 11.0, 3.0 * 3 - 5.0, 7.0), (1, 0, 0.0, 0.0, 0.0)]


def test_demand_follows_the_season(spark):
    """Product 1 sells 10 a month and 20 each January; product 2 starts in November with 4 a month."""
    sales = spark.sql("""
        WITH months AS (SELECT explode(sequence(date'2022-01-01', date'2023-12-01', interval 1 month)) m)
        SELECT 1L product_id, m, if(month(m) = 1, 20D, 10D) quantity FROM months
        UNION ALL SELECT 2L, m, 4D FROM months WHERE m >= '2023-11-01'
        UNION ALL SELECT 1L, date'2033-01-01', 999D""").selectExpr(
        "product_id", "cast(date_add(m, 30 - if(month(m) = 12, 0, 5)) as timestamp_ntz) sale_date", "quantity",
        "timestamp_ntz'2024-01-02' loaded_at")
    stock = spark.sql("""SELECT 'P_1' product_code, 1L warehouse_id, 25D stock_qty, timestamp_ntz'2023-12-30' snapshot_date,
        timestamp_ntz'2024-01-02' loaded_at, 'f' source_file, 1L source_row""")
    rows = products.forecast_product_demand(sales, stock, horizon=2).orderBy("product_key", "month").collect()
    assert [(r.product_key, str(r.month)) for r in rows] == [
        (1, "2024-01-01"), (1, "2024-02-01"), (2, "2024-01-01"), (2, "2024-02-01")]
    january, february = rows[0].forecast_qty, rows[1].forecast_qty
    assert 18 < january < 21 and 9 < february < 11
    assert abs(rows[1].stock_after - (25 - january - february)) < 1e-9
    assert rows[2].stock_qty is None and 3 < rows[3].forecast_qty < 5
    assert products.forecast_product_demand(sales.limit(0), stock).count() == 0


def test_stock_ledger_by_hand(spark):
    day = lambda month, d=5: dt.datetime(2024, month, d)
    # made-up counts: product 7 in two warehouses, the second one counted in January only
    counts = [("P_7", 1, day(1), 10.0, 1), ("P_7", 1, day(1, 9), 8.0, 2), ("X7", 2, day(1), 5.0, 3), ("P_7", 1, day(3), 20.0, 4),
              ("P_7", 1, day(3), 21.0, 5), ("P_9", None, day(4), 3.0, 6), ("none", 1, day(6), 1.0, 7), ("P_7", 1, None, 1.0, 8), ("P_7", 1, day(6), None, 9)]
    inventory = spark.createDataFrame([(c, w, s, q, day(1), "f", r) for c, w, s, q, r in counts], "product_code string, warehouse_id long, "
                                      "snapshot_date timestamp_ntz, stock_qty double, loaded_at timestamp_ntz, source_file string, source_row long")
    sales = spark.createDataFrame([(7, day(1), 2.0), (7, day(2), 4.0), (7, day(2), None), (7, None, 9.0), (9, day(1), 1.0)],
                                  "product_id long, sale_date timestamp_ntz, quantity double")
    got = {(r.product_key, r.month.month): tuple(r)[2:] for r in products.stock_ledger(sales, inventory).collect()}
    # opening, sold, received, closing
    assert got == {(7, 1): (0, 2, 15, 13), (7, 2): (13, 4, 4, 13), (7, 3): (13, 0, 13, 26), (7, 4): (26, 0, 0, 26), (9, 4): (0, 0, 3, 3)}
