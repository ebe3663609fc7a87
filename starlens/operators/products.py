"""Reports that follow products from stock to sales: cover, profit, demand, categories and joint purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions import exact_total, month_floor, month_from_key, product_id_from_code
from starlens.functions.numbers import total_of_parts, total_parts
from starlens.operators.running import latest_earlier


def stock_cover_days(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per product and month, how many days of that month's sales the latest stock covers.

    Stock is the sum over warehouses of the latest snapshot in the month; ties
    go to the row that landed last. Cover is null when nothing was sold.
    """
    stocked = inventory.select(
        product_id_from_code(F.col("product_code")).alias("product_key"), "warehouse_id", "stock_qty",
        month_floor(F.col("snapshot_date")).alias("month"),
        F.struct("snapshot_date", "loaded_at", "source_file", "source_row").alias("at")).dropna(
        subset=["product_key", "stock_qty", "month"])
    latest = (stocked.groupBy("product_key", "month", "warehouse_id").agg(F.max_by("stock_qty", "at").alias("qty"))
              .groupBy("product_key", "month").agg(exact_total(F.col("qty")).alias("stock_qty")))
    sold = (sales.where("product_id is not null and sale_date is not null")
            .groupBy(F.col("product_id").alias("product_key"), month_floor(F.col("sale_date")).alias("month"))
            .agg(exact_total(F.col("quantity")).alias("sold_qty")))
    days = F.dayofmonth(F.last_day("month"))
    return (latest.join(sold, ["product_key", "month"], "left")
            .withColumn("sold_qty", F.coalesce("sold_qty", F.lit(0.0)))
            .withColumn("cover_days", F.when(F.col("sold_qty") > 0, F.col("stock_qty") / (F.col("sold_qty") / days)))
            .select("product_key", "month", "stock_qty", "sold_qty", "cover_days"))


def product_category_monthly(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sales per stocked category; a product of several categories counts in full in each.

    Products that were never stocked, and unknown ones, fall under a null
    category. Sales are summed per product before they meet the categories.
    """
    month = month_from_key(F.col("date_id")).alias("month")
    per_product = fact.where("date_id is not null").groupBy(month, "product_key").agg(
        F.count("*").alias("lines"), *total_parts(F.col("sales_amount"), "amount"),
        *total_parts(F.col("quantity"), "qty"))
    categories = products.select("product_key", "category_id").distinct()
    return (per_product.join(categories, "product_key", "left").groupBy("month", "category_id").agg(
        F.sum("lines").cast("long").alias("lines"), F.count("product_key").alias("products"),
        total_of_parts("amount").alias("sales_amount_total"), total_of_parts("qty").alias("sales_qty_total")))


def product_pairs(sales: DataFrame) -> DataFrame:
    """Products bought together: receipts that two products share, and how far that exceeds chance.

    A product counts once per receipt. Lift is receipts x all receipts over
    the product of the receipts that have either product.
    """
    bought = sales.select("sale_id", "product_id").dropna().distinct()
    receipts = bought.groupBy("sale_id").agg(F.collect_list("product_id").alias("products"))
    every = receipts.agg(F.count("*")).scalar()
    single = bought.groupBy("product_id").agg(F.count("*").alias("n"))
    pairs = (receipts.where(F.size("products") > 1)
             .select("products", F.explode("products").alias("product_a"))
             .select("product_a", F.explode("products").alias("product_b")).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("receipts")))
    return (pairs.join(single.toDF("product_a", "a"), "product_a").join(single.toDF("product_b", "b"), "product_b")
            .select("product_a", "product_b", "receipts",
                    (F.col("receipts") * every.cast("double") / (F.col("a").cast("double") * F.col("b"))).alias("lift")))


def monthly_gross_profit(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Monthly revenue, cost and gross profit, each sale costed at its product's latest known unit cost.

    The cost comes from the last snapshot of any warehouse up to the moment of
    the sale; of snapshots at the same moment, the one that landed last. Lines
    without a cost, a quantity or an amount count only in ``lines``.
    """
    landed = ["loaded_at", "source_file", "source_row"]
    costs = inventory.select(
        product_id_from_code(F.col("product_code")).alias("product_id"), F.col("snapshot_date").alias("at"),
        F.lit(0).alias("is_sale"), *landed, "unit_cost", F.lit(None).cast("double").alias("quantity"),
        F.lit(None).cast("double").alias("sales_amount")).dropna(subset=["product_id", "at", "unit_cost"])
    lines = sales.select(
        "product_id", F.col("sale_date").alias("at"), F.lit(1).alias("is_sale"), *landed,
        F.lit(None).cast("double").alias("unit_cost"), "quantity", "sales_amount").dropna(
        subset=["product_id", "at", "quantity", "sales_amount"])
    costed = (latest_earlier(costs.unionByName(lines), ["product_id"], ["at", "is_sale", *landed], "unit_cost", "cost")
              .where("is_sale = 1 and cost is not null"))
    profit = costed.groupBy(month_floor(F.col("at")).alias("month")).agg(
        F.count("*").alias("costed_lines"), exact_total(F.col("sales_amount")).alias("revenue"),
        exact_total(F.col("quantity") * F.col("cost")).alias("cost_total"))
    every = (sales.where("sale_date is not null").groupBy(month_floor(F.col("sale_date")).alias("month"))
             .agg(F.count("*").alias("lines")))
    return (every.join(profit, "month", "left").na.fill(0)
            .select("month", "lines", "costed_lines", "revenue", "cost_total",
                    (F.col("revenue") - F.col("cost_total")).alias("gross_profit")))


def seasonal_index(monthly: DataFrame) -> DataFrame:
    """How each calendar month's sales compare with its year's mean month, from (month, units) of the whole chain.

    Only years with all twelve months count; without one every index is 1.
    """
    year = Window.partitionBy(F.year("month"))
    ratios = (monthly.select(F.month("month").alias("month_of_year"), F.count("*").over(year).alias("months"),
                             (F.col("units") / F.avg("units").over(year)).alias("ratio"))
              .where("months = 12").groupBy("month_of_year").agg(F.avg("ratio").alias("ratio")))
    calendar = monthly.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month_of_year"))
    return (calendar.join(ratios, "month_of_year", "left")
            .select("month_of_year", F.greatest(F.coalesce("ratio", F.lit(1.0)), F.lit(0.01)).alias("season")))


def forecast_product_demand(sales: DataFrame, inventory: DataFrame, horizon: int = 3, history: int = 12) -> DataFrame:
    """Each product's expected unit sales in the coming months, and the stock left after them.

    A product's level is its units over the last ``history`` complete months (from
    its first sale on) divided by those months' seasonal indices; the forecast is
    the level times the coming month's index. Returns count against sales, and no
    forecast is below zero. Sales dated after their workbook landed are typing
    errors and left out. ``stock_qty`` is each warehouse's latest count, null when
    the product was never stocked; a negative ``stock_after`` is what to reorder.
    """
    sold = (sales.where("product_id is not null and quantity is not null and sale_date <= loaded_at")
            .groupBy(F.col("product_id").alias("product_key"), month_floor(F.col("sale_date")).alias("month"))
            .agg(exact_total(F.col("quantity")).alias("units"), F.max("sale_date").alias("last_sale")))
    # the month after the last complete one: the latest sale's own, unless that sale is on its last day
    start = sold.agg(F.trunc(F.date_add(F.max("last_sale").cast("date"), 1), "month")).scalar()
    monthly = sold.withColumn("start", start).where("month < start")
    season = seasonal_index(monthly.groupBy("month").agg(F.sum("units").alias("units")))

    def with_season(df: DataFrame) -> DataFrame:
        return df.withColumn("month_of_year", F.month("month")).join(season, "month_of_year")

    recent = F.add_months("start", -history)
    products = monthly.groupBy("product_key", "start").agg(
        F.greatest(F.min("month"), recent).alias("since"),
        F.coalesce(F.sum(F.when(F.col("month") >= recent, F.col("units"))), F.lit(0.0)).alias("units"))
    known = F.explode(F.expr("sequence(since, add_months(start, -1), interval 1 month)")).alias("month")
    level = (with_season(products.select("product_key", "start", "units", known)).groupBy("product_key", "start")
             .agg((F.greatest(F.max("units"), F.lit(0.0)) / F.sum("season")).alias("level")))
    coming = F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("n")
    forecast = with_season(level.select("product_key", "start", "level", coming)
                           .withColumn("month", F.add_months("start", F.col("n"))))
    stock = (inventory.select(product_id_from_code(F.col("product_code")).alias("product_key"), "warehouse_id", "stock_qty",
                              F.struct("snapshot_date", "loaded_at", "source_file", "source_row").alias("at"))
             .where("product_key is not null and stock_qty is not null and at.snapshot_date <= at.loaded_at")
             .groupBy("product_key", "warehouse_id").agg(F.max_by("stock_qty", "at").alias("qty"))
             .groupBy("product_key").agg(exact_total(F.col("qty")).alias("stock_qty")))
    so_far = Window.partitionBy("product_key").orderBy("month")
    return (forecast.withColumn("forecast_qty", F.col("level") * F.col("season"))
            .join(stock, "product_key", "left")
            .select("product_key", "month", "forecast_qty", "stock_qty",
                    (F.col("stock_qty") - F.sum("forecast_qty").over(so_far)).alias("stock_after")))


def stock_ledger(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Monthly opening stock, units sold, closing stock and what must have been received, per product.

    A month closes with each warehouse's latest count of the product up to its
    end, however old. Months run from the product's first count to the latest
    count of any product. A negative ``received_qty`` is a loss.
    """
    counted = (inventory.select(product_id_from_code(F.col("product_code")).alias("product_key"), "warehouse_id",
                                month_floor(F.col("snapshot_date")).alias("month"), "stock_qty",
                                F.struct("snapshot_date", "loaded_at", "source_file", "source_row").alias("at"))
               .dropna(subset=["product_key", "month", "stock_qty"]))
    latest = counted.groupBy("product_key", "warehouse_id", "month").agg(F.max_by("stock_qty", "at").alias("qty"))
    # a warehouse moves the product's stock by the difference from its own count before: at most one row a month
    earlier = Window.partitionBy("product_key", "warehouse_id").orderBy("month")
    moved = (latest.withColumn("moved", F.col("qty") - F.lag("qty", 1, 0.0).over(earlier))
             .groupBy("product_key", "month").agg(F.sum("moved").alias("moved")))
    last = counted.agg(F.max("month")).scalar()
    months = moved.groupBy("product_key").agg(F.min("month").alias("first")).select(
        "product_key", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    sold = (sales.groupBy(F.col("product_id").alias("product_key"), month_floor(F.col("sale_date")).alias("month"))
            .agg(exact_total(F.col("quantity")).alias("sold_qty")))
    by_month = Window.partitionBy("product_key").orderBy("month")
    closing = F.sum(F.coalesce("moved", F.lit(0.0))).over(by_month.rowsBetween(Window.unboundedPreceding, 0))
    ledger = (months.join(moved, ["product_key", "month"], "left").withColumn("closing_qty", closing)
              .withColumn("opening_qty", F.lag("closing_qty", 1, 0.0).over(by_month))
              .join(sold, ["product_key", "month"], "left").withColumn("sold_qty", F.coalesce("sold_qty", F.lit(0.0))))
    received = F.col("closing_qty") - F.col("opening_qty") + F.col("sold_qty")
    return ledger.select("product_key", "month", "opening_qty", "sold_qty", received.alias("received_qty"), "closing_qty")
