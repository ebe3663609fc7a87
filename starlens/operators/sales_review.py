"""Reviews of staged sales: numbers that contradict each other, and what moved a month's sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions import month_floor
from starlens.functions.numbers import exact_total

#: How far a line's amount may lie from quantity x price x discount.
TOLERANCE = 0.01
#: Columns whose text can have been read as thousands, such as 7.500 as 7500.
MISREAD = ["unit_price", "discount_percent", "sales_amount"]


def _agrees(changed: str | None = None) -> Column:
    """Whether a line's four numbers fit together, with ``changed`` divided by 1000."""
    price, discount, amount = [F.col(c) / 1000 if c == changed else F.col(c) for c in MISREAD]
    return F.abs(F.col("quantity") * price * (1 - discount / 100) - amount) <= TOLERANCE


def repair_misread_sales(sales: DataFrame) -> DataFrame:
    """Staged sales with values that were read a thousand times too large divided by 1000.

    A value is mended when its line's quantity, price, discount and amount don't
    fit together and dividing this one value alone makes them fit, while no other single one does.
    ``status`` tells incomplete lines, those that agree, repaired and contradictory
    ones apart; ``repaired_column`` names what was mended. Repairing the result again changes no number.
    """
    fits = F.filter(F.array(*[F.when(_agrees(c), F.lit(c)) for c in MISREAD]), lambda c: c.isNotNull())
    missing = F.col("quantity").isNull()
    for c in MISREAD:
        missing = missing | F.col(c).isNull()
    status = (F.when(missing, "incomplete").when(_agrees(), "agrees")
              .when(F.size("_fits") == 1, "repaired").otherwise("contradictory"))
    judged = sales.withColumn("_fits", fits).withColumn("status", status)
    found = judged.withColumn("repaired_column", F.when(F.col("status") == "repaired", F.get("_fits", F.lit(0))))
    mended = {c: F.when(F.col("repaired_column") == c, F.col(c) / 1000).otherwise(F.col(c)) for c in MISREAD}
    return found.withColumns(mended).select(*sales.columns, "status", "repaired_column")


def sales_change_drivers(sales: DataFrame) -> DataFrame:
    """Each month's sales against the month before, split by what moved them.

    Products sold in both months change sales by their average price and by
    their volume; others were added or dropped. Lines without a product, quantity or amount
    make up the rest, so the five effects add up to the change. A month before without sales counts as 0.
    """
    complete = F.col("product_id").isNotNull() & F.col("quantity").isNotNull() & F.col("sales_amount").isNotNull()
    lines = sales.where(F.col("sale_date").isNotNull()).select(
        month_floor(F.col("sale_date")).alias("month"), complete.alias("complete"),
        F.when(complete, F.col("product_id")).alias("product_id"), "quantity", "sales_amount")
    sold = lines.groupBy("month", "complete", "product_id").agg(
        exact_total(F.col("quantity")).alias("q"), exact_total(F.col("sales_amount")).alias("r"))
    # every month's totals count once as its own and once as the ones before the next month's
    times = F.explode(F.array(*[F.struct(F.add_months("month", n).alias("month"), F.lit(n == 0).alias("own")) for n in (0, 1)]))

    def of(column: str, own: bool) -> Column:
        return exact_total(F.when(F.col("time.own") == own, F.col(column)))

    pairs = sold.select(times.alias("time"), "complete", "product_id", "q", "r").groupBy(
        F.col("time.month").alias("month"), "complete", "product_id").agg(
        of("q", True).alias("q"), of("r", True).alias("r"), of("q", False).alias("q0"), of("r", False).alias("r0"),
        F.max("time.own").alias("present"))
    both = F.col("complete") & (F.col("q") > 0) & (F.col("q0") > 0)
    change, single = F.col("r") - F.col("r0"), F.col("complete") & ~both
    price_before = F.try_divide("r0", "q0")
    effects = {
        "price_effect": F.when(both, F.col("r") - price_before * F.col("q")),
        "volume_effect": F.when(both, (F.col("q") - F.col("q0")) * price_before),
        "added_effect": F.when(single, F.col("r")),
        "dropped_effect": F.when(single, -F.col("r0")),
        "other_effect": F.when(~F.col("complete"), change),
    }
    return (pairs.groupBy("month").agg(exact_total(F.col("r")).alias("sales"), exact_total(change).alias("sales_change"),
                                       *[exact_total(e).alias(n) for n, e in effects.items()], F.max("present").alias("present"))
            .where("present").drop("present"))
