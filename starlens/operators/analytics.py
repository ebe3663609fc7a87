"""Reports over the star schema and staging: segments, stores, warehouses,
departments, best sellers, arrival lag, repeat rows and key integrity.

Each report aggregates before it joins, so a hot key (the web store, the
walk-in customer 0) is one row per group by the time it is shuffled to a
join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from starlens.config import PROVENANCE
from starlens.functions import (
    exact_total,
    month_floor,
    month_from_key,
    product_id_from_code,
    whole_days_between,
)
from starlens.functions.numbers import total_of_parts, total_parts
from starlens.operators import features as feat

# relative standard error allowed for distinct-customer estimates
DISTINCT_RSD = 0.01


def segment_summary(customers: DataFrame) -> DataFrame:
    """Customers, spend, mean recency and share of customers per segment; the unknown row, which has no label, is left out."""
    known = customers.where(F.col("segment_label").isNotNull())
    total = known.agg(F.count("*")).scalar()
    return (known.groupBy("segment_label")
            .agg(F.count("*").alias("customers"),
                 exact_total(F.col("monetary")).alias("monetary_total"),
                 F.avg("recency_days").alias("avg_recency_days"))
            .withColumn("share", F.col("customers") / total))


def monthly_sales_by_segment(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly lines and sales amount per customer segment.

    Facts are first summed per (month, customer_key), then joined to the
    customer dimension; key 0 (the unknown customer) has a null label.
    """
    per_customer = (fact.where(F.col("date_id").isNotNull())
                    .groupBy(month_from_key(F.col("date_id")).alias("month"), "customer_key")
                    .agg(F.count("*").alias("lines"),
                         *total_parts(F.col("sales_amount"), "amount")))
    labels = customers.select("customer_key", "segment_label")
    return (per_customer.join(labels, "customer_key", "left")
            .groupBy("month", "segment_label")
            .agg(F.sum("lines").cast("long").alias("lines"),
                 total_of_parts("amount").alias("sales_amount_total")))


def store_monthly_sales(fact: DataFrame) -> DataFrame:
    """Monthly lines, amount, quantity and distinct receipts per store."""
    return (fact.where(F.col("date_id").isNotNull())
            .groupBy("store_key", month_from_key(F.col("date_id")).alias("month"))
            .agg(F.count("*").alias("lines"),
                 exact_total(F.col("sales_amount")).alias("sales_amount_total"),
                 exact_total(F.col("quantity")).alias("sales_qty_total"),
                 F.count_distinct("sale_id").alias("receipts")))


def warehouse_monthly_inventory(fact: DataFrame) -> DataFrame:
    """The monthly inventory features within each warehouse."""
    return feat.monthly_inventory(fact, by=["warehouse_key"])


def department_monthly_hr(hr: DataFrame) -> DataFrame:
    """The monthly HR features within each department (rows with a department)."""
    return feat.monthly_hr(hr.where(F.col("department_id").isNotNull()), by=["department_id"])


def top_products_monthly(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products by amount per month, ties by product key."""
    totals = (fact.where(F.col("date_id").isNotNull() & (F.col("product_key") != 0))
              .groupBy(month_from_key(F.col("date_id")).alias("month"), "product_key")
              .agg(exact_total(F.col("sales_amount")).alias("sales_amount_total")))
    rank = Window.partitionBy("month").orderBy(F.desc("sales_amount_total"), F.asc("product_key"))
    return (totals.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= n)
            .select("month", F.col("rank").cast("int"), "product_key", "sales_amount_total"))


def approx_monthly_distinct_customers(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct known customers per month (HyperLogLog++, bounded memory)."""
    return (fact.where(F.col("date_id").isNotNull() & (F.col("customer_key") != 0))
            .groupBy(month_from_key(F.col("date_id")).alias("month"))
            .agg(F.approx_count_distinct("customer_key", rsd).alias("customers")))


def sales_arrival_lag(sales: DataFrame) -> DataFrame:
    """Staged lines by sale month and landing month, with the largest delay in days."""
    return (sales.where(F.col("sale_date").isNotNull())
            .groupBy(month_floor(F.col("sale_date")).alias("sale_month"),
                     month_floor(F.col("loaded_at")).alias("loaded_month"))
            .agg(F.count("*").alias("lines"),
                 F.max(whole_days_between(F.col("sale_date"), F.col("loaded_at"))).alias("late_days_max")))


def repeat_rows_by_file(domain: str, raw_rows: DataFrame, staged: DataFrame) -> DataFrame:
    """Per workbook: raw rows, rows staging kept, and rows dropped as repeats."""
    raw_counts = raw_rows.groupBy("source_file").agg(F.count("*").alias("raw_rows"))
    kept = staged.groupBy("source_file").agg(F.count("*").alias("kept_rows"))
    return (raw_counts.join(kept, "source_file", "left")
            .select(F.lit(domain).alias("domain"), "source_file", "raw_rows",
                    F.coalesce(F.col("kept_rows"), F.lit(0)).cast("long").alias("kept_rows"))
            .withColumn("repeats", F.col("raw_rows") - F.col("kept_rows")))


def product_inventory_coverage(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """How many sold products appear in inventory, and their share."""
    sold = (sales.select(F.col("product_id").alias("id")).where(F.col("id").isNotNull())
            .distinct().withColumn("sold", F.lit(True)))
    stocked = (inventory.select(product_id_from_code(F.col("product_code")).alias("id"))
               .where(F.col("id").isNotNull()).distinct().withColumn("stocked", F.lit(True)))
    both = sold.join(stocked, "id", "full")
    counts = both.agg(F.count_if(F.col("sold")).alias("sold_products"),
                      F.count_if(F.col("stocked")).alias("stocked_products"),
                      F.count_if(F.col("sold") & F.col("stocked")).alias("matched"))
    return counts.select(
        "sold_products", "stocked_products", "matched",
        F.when(F.col("sold_products") > 0, F.col("matched") / F.col("sold_products")).alias("coverage"))


# (fact table, key column, dimension table, dimension key)
FACT_KEYS = [
    ("fact_sales", "date_id", "dim_date", "date_id"),
    ("fact_sales", "product_key", "dim_product", "product_key"),
    ("fact_sales", "customer_key", "dim_customer", "customer_key"),
    ("fact_sales", "store_key", "dim_store", "store_key"),
    ("fact_sales", "employee_key", "dim_employee", "employee_key"),
    ("fact_inventory_snapshot", "date_id", "dim_date", "date_id"),
    ("fact_inventory_snapshot", "product_key", "dim_product", "product_key"),
]


def fact_key_orphans(tables: dict[str, DataFrame],
                     keys: Sequence[tuple[str, str, str, str]] = FACT_KEYS) -> DataFrame:
    """Per fact foreign key: rows whose key no dimension row holds, and null keys.

    Each fact is read once and counted per key value, so the join sees one row
    per distinct key, however many facts share it.
    """
    def named(fact: str, key: str, value: Column) -> Column:
        return F.struct(F.lit(fact).alias("fact_table"), F.lit(key).alias("key_column"), value.cast("long").alias("k"))

    counted = [tables[fact].select(F.explode(F.array(*[named(f, k, F.col(k)) for f, k, _, _ in keys if f == fact])).alias("_"))
               .groupBy("_.fact_table", "_.key_column", "_.k").agg(F.count("*").alias("n")) for fact in dict.fromkeys(k[0] for k in keys)]
    members = [tables[dim].select(named(fact, key, F.col(dim_key)).alias("_")).select("_.*") for fact, key, dim, dim_key in keys]
    # a fact without rows has no keys to count, but is reported
    every = tables[keys[0][0]].sparkSession.createDataFrame([(f, k, None, 0) for f, k, _, _ in keys],
                                                            "fact_table string, key_column string, k long, n long")
    known = reduce(DataFrame.union, members).distinct().withColumn("known", F.lit(True))
    return (reduce(DataFrame.union, [every, *counted]).join(known, ["fact_table", "key_column", "k"], "left")
            .groupBy("fact_table", "key_column")
            .agg(F.sum(F.when(F.col("k").isNotNull() & F.col("known").isNull(), F.col("n")).otherwise(0)).alias("orphan_rows"),
                 F.sum(F.when(F.col("k").isNull(), F.col("n")).otherwise(0)).alias("null_keys")))


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Monthly cohorts: customers by the month of their first dated purchase.

    One row per (cohort_month, months_since) with a purchase: active customers
    (distinct customers buying in that month), lines and spend, and the
    cohort's size. Sales are reduced to one row per (customer, month) first,
    so a customer with many lines is one row by the time of the join.
    """
    dated = sales.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    active = dated.groupBy("customer_id", month_floor(F.col("sale_date")).alias("month")).agg(
        F.count("*").alias("lines"), *total_parts(F.col("sales_amount"), "spent"))
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    months_since = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    return (active.join(first, "customer_id")
            .groupBy("cohort_month", months_since.alias("months_since"))
            .agg(F.count("*").alias("active_customers"), F.sum("lines").cast("long").alias("lines"),
                 total_of_parts("spent").alias("sales_amount_total"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active_customers", "lines",
                    "sales_amount_total"))


def profile_columns(df: DataFrame, table: str, ignore: Sequence[str] = tuple(PROVENANCE)) -> DataFrame:
    """One row per column of ``df`` but ``ignore``: rows, nulls, exact distinct values and range.

    Number columns have a smallest and largest number, date columns a first and
    last date; text has neither. Texts of over 64 characters are told apart by their
    SHA-256, so that long ones are never shuffled. Each cell becomes a narrow row of its own and equal ones are
    counted, so a task holds one value and a count for each distinct cell, however many columns there are.
    """
    def short(name: str) -> Column:
        return F.when(F.length(name) > 64, F.concat(F.lit("#"), F.sha2(name, 256))).otherwise(F.col(name))

    fields = [f for f in df.schema.fields if f.name not in ignore]
    types = sorted({f.dataType.simpleString() for f in fields})
    cells = [F.struct(F.lit(i).alias("_column"), *[
        (F.lit(None) if f.dataType.simpleString() != t else short(f.name) if t == "string" else F.col(f.name)).cast(t).alias(f"_{t}")
        for t in types]) for i, f in enumerate(fields)]
    counted = (df.select(F.inline(F.array(*cells))).groupBy("_column", *[F.col(f"`_{t}`") for t in types])
               .agg(F.count("*").alias("_n")))
    aggs, profiles = [F.coalesce(F.sum(F.when(F.col("_column") == 0, F.col("_n"))), F.lit(0)).alias("rows")], []
    for i, f in enumerate(fields):
        numeric, text = isinstance(f.dataType, NumericType), isinstance(f.dataType, StringType)
        value = F.when(F.col("_column") == i, F.col(f"`_{f.dataType.simpleString()}`"))
        aggs += [F.coalesce(F.sum(F.when(value.isNotNull(), F.col("_n"))), F.lit(0)).alias(f"n{i}"), F.count(value).alias(f"d{i}")]
        if not text:
            aggs += [F.min(value).alias(f"lo{i}"), F.max(value).alias(f"hi{i}")]
        number = [F.col(f"{end}{i}") if numeric else F.lit(None) for end in ("lo", "hi")]
        date = [F.lit(None) if numeric or text else F.col(f"{end}{i}") for end in ("lo", "hi")]
        profiles.append(F.struct(
            F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"), F.col("rows"),
            (F.col("rows") - F.col(f"n{i}")).alias("nulls"), F.col(f"d{i}").alias("distinct_values"),
            number[0].cast("double").alias("min_number"), number[1].cast("double").alias("max_number"),
            date[0].cast("timestamp_ntz").alias("min_date"), date[1].cast("timestamp_ntz").alias("max_date")))
    return counted.agg(*aggs).select(F.inline(F.array(*profiles)))


#: Sales by quarter and customer segment with subtotals, over the published star tables.
#: Each customer's sales are one row a quarter before they meet the customers.
SALES_BY_QUARTER_AND_SEGMENT = """
WITH quarterly AS (
  SELECT d.year, d.quarter, f.customer_key, count(*) AS lines, sum(f.sales_amount) AS amount
  FROM fact_sales f JOIN dim_date d ON d.date_id = f.date_id
  GROUP BY d.year, d.quarter, f.customer_key)
SELECT CASE grouping_id(q.year, q.quarter, c.segment_label)
         WHEN 0 THEN 'segment' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       q.year, q.quarter, c.segment_label,
       sum(q.lines) AS lines,
       count(DISTINCT nullif(q.customer_key, 0)) AS customers,
       coalesce(sum(q.amount), 0) AS sales_amount_total
FROM quarterly q
LEFT JOIN dim_customer c ON c.customer_key = q.customer_key
GROUP BY GROUPING SETS ((q.year, q.quarter, c.segment_label), (q.year, q.quarter), (q.year), ())
HAVING count(*) > 0
"""
