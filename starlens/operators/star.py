"""Star schema: five dimensions and two facts built from staged tables.

Facts are a single projection of their staged rows (no shuffle). Each
dimension aggregates on its own key. Keys equal the natural ids and key 0 is
the unknown member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starlens.functions import (
    date_key,
    default_key,
    product_code_from_id,
    product_id_from_code,
)
from starlens.operators.quantiles import grouped_median
from starlens.operators.running import latest_earlier, running_totals
from starlens.plans.workspace import materialize

PROVENANCE_ORDER = ["loaded_at", "source_file", "source_row"]


def add_unknown_row(df: DataFrame, key: str, unknown_id=0, **values) -> DataFrame:
    """Add one placeholder member with ``key = unknown_id`` unless it exists.

    Columns not given in ``values`` are null; values for columns the frame
    does not have are ignored. Applying it twice gives the same rows.
    """
    schema = StructType([StructField(f.name, f.dataType, True) for f in df.schema.fields])
    given = {key: unknown_id, **{k: v for k, v in values.items() if k in df.columns}}
    row = df.sparkSession.createDataFrame([tuple(given.get(f.name) for f in schema.fields)], schema)
    # the placeholder meets the members of its own key, so the dimension is worked out only once
    either = df.withColumn("_added", F.lit(False)).unionByName(row.withColumn("_added", F.lit(True)))
    taken = ~F.min("_added").over(Window.partitionBy(key))
    return either.withColumn("_taken", taken).where(~(F.col("_added") & F.col("_taken"))).select(*df.columns)


# -- dimensions -------------------------------------------------------------

def dim_date(sales: DataFrame, date_column: str = "sale_date") -> DataFrame:
    """One row per calendar day from the first to the last dated sale.

    Time of day is dropped first. Monday is 1 and Sunday 7; weekend days are
    6 and 7. No dated sale gives no rows; there is no unknown member.
    """
    bounds = sales.agg(F.min(F.col(date_column).cast("date")).alias("lo"),
                       F.max(F.col(date_column).cast("date")).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    dow = (F.weekday("date") + 1).cast("int")
    return days.select(
        date_key(F.col("date")).alias("date_id"),
        F.col("date"),
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day_of_month"),
        dow.alias("day_of_week"),
        (dow >= 6).alias("is_weekend"),
    )


def stocked_members(inventory: DataFrame) -> DataFrame:
    """Distinct (product_id from code, product_code, category_id), none null."""
    return (inventory.select(product_id_from_code(F.col("product_code")).alias("product_id"),
                             "product_code", F.col("category_id").cast("long").alias("category_id"))
            .dropna().distinct())


def sold_products(sales: DataFrame) -> DataFrame:
    return sales.select("product_id").where(F.col("product_id").isNotNull()).distinct()


def match_products(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Left join of distinct sold ids to distinct stocked members on product_id.

    A sold id stocked under several codes or categories gets several rows;
    an unmatched id gets one row with null code and category.
    """
    return sold_products(sales).join(stocked_members(inventory), "product_id", "left").distinct()


def dim_product(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each sold product with its stocked codes and categories.

    A product never stocked gets the code made from its id and a null
    category. Stocked products never sold are absent. ``product_key`` equals
    ``product_id`` and is not unique when a product has several codes.
    """
    matched = match_products(sales, inventory)
    dim = matched.select(
        F.col("product_id").alias("product_key"),
        "product_id",
        F.coalesce("product_code", product_code_from_id(F.col("product_id"))).alias("product_code"),
        "category_id",
    ).distinct()
    return add_unknown_row(dim, "product_key", 0, product_id=0, product_code="UNKNOWN")


def dim_store(sales: DataFrame) -> DataFrame:
    """Every store that sold: 'Store <id>', type 'retail', plus the unknown store."""
    stores = (sales.select("store_id").where(F.col("store_id").isNotNull()).distinct()
              .select(F.col("store_id").alias("store_key"), "store_id",
                      F.concat(F.lit("Store "), F.col("store_id").cast("string")).alias("store_name"),
                      F.lit("retail").alias("store_type")))
    return add_unknown_row(stores, "store_key", 0, store_id=0, store_name="UNKNOWN",
                           store_type="UNKNOWN")


def employee_profile(hr: DataFrame) -> DataFrame:
    """Per employee: first non-null department in file order, median salary and bonus.

    File order is loaded_at, then source_file, then source_row. Medians are
    exact, the mean of the two middle values for an even count.
    """
    rows = hr.where(F.col("employee_id").isNotNull())
    order = F.struct(*[F.col(c) for c in PROVENANCE_ORDER])
    first_dept = rows.groupBy("employee_id").agg(
        F.min_by("department_id", F.when(F.col("department_id").isNotNull(), order))
        .alias("department_id"))
    medians = grouped_median(rows, ["employee_id"], ["salary", "bonus"])
    return (first_dept.join(medians, "employee_id", "left")
            .select("employee_id", "department_id", "salary", "bonus"))


def dim_employee(hr: DataFrame) -> DataFrame:
    """Employee profile keyed by employee_id, plus the unknown employee."""
    profile = employee_profile(hr).select(F.col("employee_id").alias("employee_key"), "employee_id",
                                          "department_id", "salary", "bonus")
    return add_unknown_row(profile, "employee_key", 0, employee_id=0)


def dim_employee_history(hr: DataFrame) -> DataFrame:
    """One row per stay of an employee in a department, with validity dates and median pay.

    Reviews follow each other by date, then as they landed. A return to an
    earlier department is a new stay. Each stay ends where the next begins; the
    last one is open and current.
    """
    order = ["review_date", *PROVENANCE_ORDER]
    rows = (hr.select(F.col("employee_id").alias("employee_key"), "department_id", *order, "salary", "bonus")
            .dropna(subset=["employee_key", "department_id", "review_date"]))
    moves = latest_earlier(rows, ["employee_key"], order, "department_id", "previous").withColumn(
        "moved", (~F.col("department_id").eqNullSafe(F.col("previous"))).cast("int"))
    numbered = materialize(running_totals(moves, ["employee_key"], order, F.col("moved"), "moves").withColumn(
        "version", (F.col("moves") + F.col("moved")).cast("int")))
    stays = numbered.groupBy("employee_key", "version").agg(
        F.first("department_id").alias("department_id"), F.min("review_date").alias("valid_from"))
    following = stays.select("employee_key", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    pay = grouped_median(numbered, ["employee_key", "version"], ["salary", "bonus"])
    return (stays.join(following, ["employee_key", "version"], "left").join(pay, ["employee_key", "version"], "left")
            .select("employee_key", "version", "department_id", "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), "salary", "bonus"))


# -- facts ------------------------------------------------------------------

def fact_sales(sales: DataFrame) -> DataFrame:
    """One row per staged sale with a YYYYMMDD date key and defaulted keys.

    Ids become keys without a dimension lookup (null is 0); employee_key is
    always 0 because sales lines name no employee.
    """
    return sales.select(
        "sale_id",
        date_key(F.col("sale_date")).alias("date_id"),
        default_key(F.col("product_id")).alias("product_key"),
        default_key(F.col("customer_id")).alias("customer_key"),
        default_key(F.col("store_id")).alias("store_key"),
        F.lit(0).cast("long").alias("employee_key"),
        "quantity", "unit_price", "discount_percent", "sales_amount", "profit_margin",
        "source_file", "source_row",
    )


def fact_inventory_snapshot(inventory: DataFrame) -> DataFrame:
    """One row per staged snapshot with date key, product key from the code and warehouse key."""
    return inventory.select(
        "inventory_id",
        date_key(F.col("snapshot_date")).alias("date_id"),
        default_key(product_id_from_code(F.col("product_code"))).alias("product_key"),
        default_key(F.col("warehouse_id")).alias("warehouse_key"),
        "stock_qty", "reorder_level", "unit_cost", "total_value",
        "source_file", "source_row",
    )


def default_keys(sales: DataFrame) -> DataFrame:
    """Sales ids as foreign keys (0 for unknown), with the row's provenance."""
    return sales.select(
        "source_file", "source_row",
        default_key(F.col("product_id")).alias("product_key"),
        default_key(F.col("customer_id")).alias("customer_key"),
        default_key(F.col("store_id")).alias("store_key"),
    )
