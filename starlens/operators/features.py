"""Monthly rollups of the three domains and their alignment.

Each rollup is one ``groupBy(month)`` with partial aggregation, so the
shuffle carries one row per month per task whatever the input size. The
three monthly tables are then aligned with full outer joins on month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.config import FEATURES, HR_FEATURES, INVENTORY_FEATURES, SALES_FEATURES
from starlens.functions import exact_mean, exact_total, month_floor, month_from_key

# Added to the mean overtime so the ratio m / (m + e) is defined when m is 0.
OVERTIME_EPSILON = 1e-9


# Totals and means are exact (order-independent) so a month's features do not
# change with partitioning or between runs.


def sales_measures() -> list[Column]:
    return [
        exact_total(F.col("sales_amount")).alias("sales_amount_total"),
        exact_total(F.col("quantity")).alias("sales_qty_total"),
        exact_mean(F.col("discount_percent")).alias("avg_discount"),
        exact_mean(F.col("profit_margin")).alias("avg_profit_margin"),
    ]


def hr_measures(overtime_share_of_hours: bool = False) -> list[Column]:
    """Monthly HR measures.

    ``overtime_ratio`` is m / (m + 1e-9) with m the mean overtime, which is
    almost exactly 1 whenever there is overtime; with
    ``overtime_share_of_hours`` it is mean overtime over mean hours worked.
    """
    m = exact_mean(F.col("overtime_hours"))
    hours = exact_mean(F.col("hours_worked"))
    ratio = (F.when(hours != 0, m / hours) if overtime_share_of_hours
             else m / (m + F.lit(OVERTIME_EPSILON)))
    return [
        exact_mean(F.col("performance_score")).alias("perf_score_avg"),
        hours.alias("hours_worked_avg"),
        ratio.alias("overtime_ratio"),
        exact_mean(F.col("salary")).alias("salary_avg"),
        exact_mean(F.col("bonus")).alias("bonus_avg"),
    ]


def inventory_measures() -> list[Column]:
    stock = F.col("stock_qty")
    gap = F.when(stock.isNotNull() & F.col("reorder_level").isNotNull(),
                 stock - F.col("reorder_level"))
    return [
        exact_mean(stock).alias("inv_stock_avg"),
        F.count_if(stock <= 0).cast("double").alias("inv_stockouts"),
        exact_mean(gap).alias("inv_reorder_gap_avg"),
        exact_mean(F.col("unit_cost")).alias("unit_cost_avg"),
        exact_total(F.col("total_value")).alias("inv_value_total"),
    ]


def monthly_sales(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sales fact rows with a date key, by month (and ``by``)."""
    month = month_from_key(F.col("date_id")).alias("month")
    return (fact.where(F.col("date_id").isNotNull())
            .groupBy(*by, month).agg(*sales_measures()))


def monthly_hr(hr: DataFrame, by: Sequence[str] = (), overtime_share_of_hours: bool = False) -> DataFrame:
    """Staged HR reviews with a date, by review month (and ``by``)."""
    month = month_floor(F.col("review_date")).alias("month")
    return (hr.where(F.col("review_date").isNotNull())
            .groupBy(*by, month).agg(*hr_measures(overtime_share_of_hours)))


def monthly_inventory(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Inventory fact rows with a date key, by month (and ``by``)."""
    month = month_from_key(F.col("date_id")).alias("month")
    return (fact.where(F.col("date_id").isNotNull())
            .groupBy(*by, month).agg(*inventory_measures()))


def zero_fill_domain(months: DataFrame, columns: Sequence[str] = HR_FEATURES) -> DataFrame:
    """Stand-in for a domain that is not supplied: its features as 0.0 in every month."""
    return months.select("month", *[F.lit(0.0).alias(c) for c in columns]).distinct()


def has_rows(df: DataFrame) -> Column:
    """A scalar subquery that is true when ``df`` has at least one row."""
    return df.select(F.lit(1).alias("one")).limit(1).agg(F.count("*") > 0).scalar()


def monthly_features(sales_months: DataFrame, hr_months: DataFrame | None,
                     inventory_months: DataFrame | None) -> DataFrame:
    """One row per month present in any domain, with the fourteen features.

    A domain with no row in a month gives nulls there. A domain that is not
    supplied at all (None) is 0 in every month. No dated sales gives an empty
    table with the full schema. Ordered by month.
    """
    joined = sales_months.select("month", *SALES_FEATURES)
    for months, columns in ((hr_months, HR_FEATURES), (inventory_months, INVENTORY_FEATURES)):
        if months is not None:
            joined = joined.join(months.select("month", *columns), "month", "full")
    for months, columns in ((hr_months, HR_FEATURES), (inventory_months, INVENTORY_FEATURES)):
        if months is None:
            joined = joined.withColumns({c: F.lit(0.0) for c in columns})
    return (joined.where(has_rows(sales_months))
            .select("month", *[F.col(c).cast("double").alias(c) for c in FEATURES])
            .orderBy("month"))


def align_months(sales_fact: DataFrame, hr: DataFrame, inventory_fact: DataFrame) -> DataFrame:
    """Which domains have rows in each month; one row per month in any domain."""
    def months(df: DataFrame, month: Column, flag: str) -> DataFrame:
        return (df.select(month.alias("month")).where(F.col("month").isNotNull())
                .distinct().withColumn(flag, F.lit(True)))

    s = months(sales_fact, month_from_key(F.col("date_id")), "in_sales")
    h = months(hr, month_floor(F.col("review_date")), "in_hr")
    i = months(inventory_fact, month_from_key(F.col("date_id")), "in_inventory")
    joined = s.join(h, "month", "full").join(i, "month", "full")
    return (joined.select("month", *[F.coalesce(F.col(c), F.lit(False)).alias(c)
                                     for c in ("in_sales", "in_hr", "in_inventory")])
            .orderBy("month"))
